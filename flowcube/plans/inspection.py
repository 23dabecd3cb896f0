"""Jobs on what is already stored: reports, forecasts and flow inspection without training again."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowcube import config
from flowcube.functions import columns as C
from flowcube.operators import evaluation as E
from flowcube.operators import forecast as FC
from flowcube.operators import mining
from flowcube.operators import sessions
from flowcube.operators import windows as W
from flowcube.operators.joins import shared_if_small
from flowcube.plans import features as feat_plans
from flowcube.plans import models as model_plans
from flowcube.plans import monitor, warehouse
from flowcube.plans.flows import flows_with_attributes, replayed_flows
from flowcube.sources import flows as src
from flowcube.sources.models import ModelStore

CLASSIFIER_RUN = 9001
ANOMALY_RUN = 9002


def stored_classifier_report(spark: SparkSession, base: str) -> DataFrame:
    """Quality of the stored classifier on its own stored test split."""
    store = ModelStore.for_data(spark, base)
    model = model_plans.load_or_fit_classifier(spark, base, store)
    test = store.load_table("classifier_test_split")
    rows = feat_plans.imputed_flows(spark, base).select("record_id", *config.FEATURES).join(test, "record_id")
    scored = model_plans.with_attack_proba(model, rows)
    return E.classification_report(
        scored.select("record_id", F.col("is_attack").alias("y"), F.col("rf_pred").alias("predicted"))
    )


def forecast_from_stored_fit(spark: SparkSession, base: str, steps: int = model_plans.FORECAST_STEPS) -> DataFrame:
    """The stored attack series with the stored model's forecast, each bucket once."""
    store = ModelStore.for_data(spark, base)
    if not store.has_table("forecast_model"):
        model_plans.fit_forecasts(spark, base)
    series = store.load_table("attack_series").withColumnRenamed("attack_count", "actual")
    # A series without a training part has no model to forecast from.
    fits = store.load_table("forecast_model").filter("train_points > 0")
    return series.join(FC.forecast(fits, steps=steps), "time_bucket", "full").select(
        "time_bucket", "actual", "step", "forecast", "lower_ci", "upper_ci"
    ).orderBy("time_bucket")


def match_attack_signatures(spark: SparkSession, base: str) -> DataFrame:
    """How many stored attack signatures each flow matches, and the strongest of them.

    Signatures are looked up for each distinct set of items, of which there
    are at most 2 to the number of items.
    """
    rules = feat_plans.saved_attack_rules(spark, base).select("antecedents", "lift")
    flows = feat_plans.discretize_flows(spark, base).withColumn("items", F.array_sort("items"))
    parts = flows.select("items").distinct().select("items", F.explode(mining.subsets("items")).alias("antecedents"))
    matched = (
        parts.join(rules, "antecedents")
        .groupBy("items")
        .agg(
            F.count("*").alias("matched_rules"),
            F.max("lift").alias("best_lift"),
            F.max_by(F.array_join("antecedents", " + "), F.struct("lift", "antecedents")).alias("best_rule"),
        )
    )
    return flows.join(matched, "items", "left").select(
        "record_id", F.coalesce("matched_rules", F.lit(0)).alias("matched_rules"), "best_lift", "best_rule"
    )


def inspect_flows(spark: SparkSession, base: str) -> DataFrame:
    """Each flow with its class, both detectors' stored verdicts and the alerts of its replay window."""
    numbered = W.tumbling(replayed_flows(spark, base))
    alerts = monitor.replay_alerts(spark, base).groupBy("batch_no").agg(
        F.sort_array(F.collect_list(F.struct("rule_no", "alert_type"))).alias("alerts")
    )
    scores = src.read_flow_scores(spark, base)

    def verdicts(run_id: int, score: str, predicted: str) -> DataFrame:
        # Null and NaN scores rank lowest.
        newest = F.struct("scored_at", F.when(~F.isnan("score"), F.col("score")), "predicted")
        last = scores.where(F.col("run_id") == run_id).groupBy("record_id").agg(
            F.max_by(F.struct("score", "predicted"), newest).alias("last")
        )
        return last.select("record_id", F.col("last.score").alias(score), F.col("last.predicted").alias(predicted))

    return (
        numbered.join(verdicts(CLASSIFIER_RUN, "attack_proba", "rf_pred"), "record_id", "left")
        .join(verdicts(ANOMALY_RUN, "anomaly_score", "iso_pred"), "record_id", "left")
        .join(shared_if_small(alerts), "batch_no", "left")
        .select(
            "record_id", "event_ts", "dst_port", "label", "service_type", "flow_type", "is_attack",
            "attack_proba", "rf_pred", "anomaly_score", "iso_pred", "batch_no",
            F.coalesce(F.col("alerts.alert_type"), F.array().cast("array<string>")).alias("window_alerts"),
        )
    )


def attack_sessions(spark: SparkSession, base: str) -> DataFrame:
    """Each source's attack flows in sessions without a pause of more than five minutes."""
    attacks = flows_with_attributes(spark, base).where("is_attack = 1").select("record_id", "event_ts", "dst_port")
    hosts = src.read_flow_records(spark, base, all_columns=True).select("record_id", "src_ip", "dst_ip")
    return sessions.activity_sessions(attacks.join(hosts.dropDuplicates(["record_id"]), "record_id"))


def build_and_train_all(spark: SparkSession, base: str, force: bool = False) -> DataFrame:
    """Store the warehouse of the present flows, train every model on its facts, and report what each holds."""
    store = warehouse.build_warehouse(spark, base, force)
    tables = {name: store.read(name) for name in warehouse.TABLES}
    facts = tables["fact_flows"].withColumns({"is_attack": C.is_attack("label"), "time_bucket": C.time_bucket("event_ts")})
    model_plans.train_all_models(spark, base, force, facts)
    models = ModelStore.for_data(spark, base)
    counts = [("warehouse", name, table.count()) for name, table in tables.items()]
    counts += [
        ("models", "scaler", len(models.load_params("scaler"))),
        ("models", "isolation_forest", facts.where("is_attack = 0").count()),
        ("models", "random_forest", sum(models.load_params("classifier_rows").values())),
        ("models", "arima", models.load_table("attack_series").count()),
        ("models", "association_rules", models.load_table("attack_rules").count()),
    ]
    return spark.createDataFrame(counts, "stage string, artifact string, item_count long")

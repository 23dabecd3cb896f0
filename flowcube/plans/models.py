"""Model jobs: anomaly detector, attack classifier, attack forecasts, summaries.

Fitted models and their parameter tables go to the model store under the
session's shared folder, so scoring jobs reuse them instead of refitting.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flowcube import config
from flowcube.operators import evaluation as E
from flowcube.operators import features as FT
from flowcube.operators import forecast as FC
from flowcube.operators import forest
from flowcube.operators import isoforest as ISO
from flowcube.operators import mining, olap
from flowcube.operators.quantiles import quantile_map
from flowcube.operators.sampling import stratified_split
from flowcube.plans import evaluation as eval_plans
from flowcube.plans import features as feat_plans
from flowcube.plans.flows import flows_with_attributes
from flowcube.sources.models import ModelStore
from flowcube.sources.store import written

FOREST_TREES = 100
FOREST_DEPTH = 12
ISO_TREES = 100
ISO_PSI = 256
CONTAMINATION = 0.15
HOLDOUT_BUCKETS = 12
FORECAST_STEPS = 18


# --- anomaly detector -------------------------------------------------------


def _fit_iso(spark, base, std: DataFrame, store: ModelStore):
    benign = std.filter(F.col("is_attack") == 0)
    nodes, psi = ISO.fit_forest(benign, config.FEATURES, ISO_TREES, ISO_PSI, config.SEED)
    # The node table is bounded by trees * (2 * psi - 1) rows.
    node_rows = [r.asDict() for r in nodes.collect()]
    scored = ISO.score(std, node_rows, psi, config.FEATURES, keep=("record_id", "is_attack"))
    scored = written(scored, "scored")
    cutoff = quantile_map(scored.filter(F.col("is_attack") == 0), ["anomaly_score"], CONTAMINATION)[
        "anomaly_score"
    ]
    store.save_table("isolation_forest", spark.createDataFrame(node_rows, ISO.NODE_SCHEMA))
    store.save_params("isolation_cutoff", {"cutoff": cutoff, "psi": psi, "trees": ISO_TREES})
    return node_rows, psi, cutoff, scored


def fit_isolation_forest(spark: SparkSession, base: str) -> DataFrame:
    """Fit the forest on benign scaled flows; report its size and cut-off."""
    store = ModelStore.for_data(spark, base)
    std = feat_plans.standardized_flows(spark, base)
    node_rows, psi, cutoff, scored = _fit_iso(spark, base, std, store)
    benign = scored.filter(F.col("is_attack") == 0)
    return benign.agg(
        F.lit(ISO_TREES).alias("trees"),
        F.lit(psi).alias("psi"),
        F.count(F.lit(1)).alias("benign_rows"),
        F.lit(len(node_rows)).cast("long").alias("nodes"),
        F.lit(cutoff).alias("cutoff"),
        F.avg((F.col("anomaly_score") < F.lit(cutoff)).cast("double")).alias("benign_flagged_share"),
    )


def score_anomalies(spark: SparkSession, base: str) -> DataFrame:
    store = ModelStore.for_data(spark, base)
    std = feat_plans.standardized_flows(spark, base)
    if store.has_table("isolation_forest") and store.has_table("isolation_cutoff"):
        node_rows = [r.asDict() for r in store.load_table("isolation_forest").collect()]
        params = store.load_params("isolation_cutoff")
        psi, cutoff = params["psi"], params["cutoff"]
        scored = ISO.score(std, node_rows, psi, config.FEATURES, keep=("record_id", "is_attack"))
    else:
        _, psi, cutoff, scored = _fit_iso(spark, base, std, store)
    return scored.select(
        "record_id",
        "anomaly_score",
        (F.col("anomaly_score") < F.lit(cutoff)).cast("int").alias("iso_pred"),
    )


# --- attack classifier ------------------------------------------------------


def with_attack_proba(model: forest.ForestModel, rows: DataFrame) -> DataFrame:
    """Rows with the classifier's attack probability and verdict."""
    return model.transform(rows, "attack_proba").withColumn("rf_pred", (F.col("attack_proba") > 0.5).cast("int"))


def _training_rows(imputed: DataFrame) -> DataFrame:
    rows = imputed.select("record_id", *config.FEATURES, "is_attack")
    return stratified_split(rows, "is_attack", 0.2, config.SEED)


# Most training rows of a partition for the forest, which take 14 bytes each. A partition adds up
# the classes of every node, so few large ones cost less than many small ones.
ROWS_PER_TRAINING_PARTITION = 4_000_000


def training_partitions(rows: int, cores: int) -> int:
    """As many partitions for every core, so that none waits while the last ones of a level are counted."""
    return cores * max(1, -(-rows // (cores * ROWS_PER_TRAINING_PARTITION)))


def training_input(spark: SparkSession, rows: DataFrame) -> tuple[DataFrame, int]:
    """Stored training rows, and the number of partitions that they are spread over."""
    parts = training_partitions(rows.count(), spark.sparkContext.defaultParallelism)
    return written(rows.repartition(parts), "training"), parts


def _fit_classifier(imputed: DataFrame, store: ModelStore):
    """Fit and store the classifier, its test split and the number of rows of both splits."""
    rows, parts = training_input(imputed.sparkSession, _training_rows(imputed))
    train = rows.filter(F.col("split") == "train")
    test = rows.filter(F.col("split") == "test")
    edges = forest.bin_edges(train, config.FEATURES)
    blocks = forest.binned_blocks(train, config.FEATURES, "is_attack", "record_id", edges)
    blocks = written(blocks.repartition(parts), "training-bins")
    model = forest.ForestModel.fit(blocks, config.FEATURES, edges, FOREST_TREES, FOREST_DEPTH, config.SEED)
    store.save_ml("attack_classifier", model)
    store.save_table("classifier_test_split", test.select("record_id", "is_attack"))
    store.save_params("classifier_rows", {r["split"]: r["count"] for r in rows.groupBy("split").count().collect()})
    return model, rows


def load_or_fit_classifier(spark, base, store: ModelStore) -> forest.ForestModel:
    if store.has_ml("attack_classifier"):
        return forest.ForestModel.load(spark, store.ml_path("attack_classifier"))
    return _fit_classifier(feat_plans.imputed_flows(spark, base), store)[0]


def fit_attack_classifier(spark: SparkSession, base: str) -> DataFrame:
    store = ModelStore.for_data(spark, base)
    model, rows = _fit_classifier(feat_plans.imputed_flows(spark, base), store)
    test = with_attack_proba(model, rows.filter(F.col("split") == "test"))
    ev = test.select("record_id", F.col("is_attack").alias("y"), F.col("attack_proba").alias("score"),
                     F.col("rf_pred").alias("predicted"))
    sizes = rows.agg(
        F.count(F.when(F.col("split") == "train", F.lit(1))).alias("train_rows"),
        F.count(F.when(F.col("split") == "test", F.lit(1))).alias("test_rows"),
    ).first()
    # Four metric scalars of the fitted model reach the driver.
    acc = E.accuracy(ev).first()["accuracy"]
    auc = E.roc_auc(ev).first()["auc"]
    return spark.createDataFrame(
        [(sizes.train_rows, sizes.test_rows, acc, auc)],
        "train_rows bigint, test_rows bigint, accuracy double, auc double",
    )


def score_attacks(spark: SparkSession, base: str) -> DataFrame:
    store = ModelStore.for_data(spark, base)
    model = load_or_fit_classifier(spark, base, store)
    imputed = feat_plans.imputed_flows(spark, base)
    return with_attack_proba(model, imputed.select("record_id", *config.FEATURES)).select(
        "record_id", "rf_pred", "attack_proba"
    )


def feature_importance(spark: SparkSession, base: str) -> DataFrame:
    store = ModelStore.for_data(spark, base)
    model = load_or_fit_classifier(spark, base, store)
    # One importance per input feature: a 13-value model parameter.
    df = spark.createDataFrame(list(zip(model.features, model.importances())), "feature string, importance double")
    w = Window.orderBy(F.desc("importance"), "feature")
    return df.withColumn("rank", F.row_number().over(w)).orderBy("rank")


# --- attack forecasts -------------------------------------------------------

FIT_COLUMNS = ["train_points", "status", *FC.PARAMETERS]


def _series(spark, base, keys=()):
    return olap.attack_series(flows_with_attributes(spark, base), keys)


def fit_forecasts(spark: SparkSession, base: str) -> DataFrame:
    store = ModelStore.for_data(spark, base)
    _store_forecast(store, _series(spark, base))
    return store.load_table("forecast_model").select(*FIT_COLUMNS)


def _store_forecast(store: ModelStore, series: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Fit the series and store it with the fit; returns both."""
    store.save_table("attack_series", series)
    # One row, kept as it is: sums added up in another order may differ in their last digits.
    fits = FC.fit(store.load_table("attack_series"), holdout=HOLDOUT_BUCKETS)
    fits = fits.sparkSession.createDataFrame(fits.collect(), fits.schema)
    store.save_table("forecast_model", fits)
    return series, fits


def forecasts_per_series(series: DataFrame, keys=(), steps=FORECAST_STEPS) -> DataFrame:
    """Forecasts of every series beside the held-out counts."""
    ahead = FC.forecast(FC.fit(series, keys, HOLDOUT_BUCKETS), keys, steps)
    actual = series.select(*keys, "time_bucket", F.col("attack_count").alias("actual"))
    return ahead.join(actual, [*keys, "time_bucket"], "left").select(
        *keys, "status", "step", "time_bucket", "forecast", "lower_ci", "upper_ci", "actual",
        F.col("actual").isNotNull().alias("is_holdout"),
    )


def forecast_attacks(spark: SparkSession, base: str, steps: int = FORECAST_STEPS) -> DataFrame:
    series = written(_series(spark, base), "attack-series")
    return forecasts_per_series(series, steps=steps).drop("status").orderBy("step")


def forecast_errors(spark: SparkSession, base: str) -> DataFrame:
    fc = forecast_attacks(spark, base).filter("is_holdout")
    err = F.col("actual") - F.col("forecast")
    return fc.agg(
        F.count(F.lit(1)).alias("holdout_points"),
        F.avg(F.abs(err)).alias("mae"),
        F.sqrt(F.avg(err * err)).alias("rmse"),
    )


def forecast_attacks_by_service(spark: SparkSession, base: str, steps: int = FORECAST_STEPS) -> DataFrame:
    """One ARIMA model per service type's attack series, fitted in parallel."""
    series = written(_series(spark, base, ["service_type"]), "attack-series")
    return forecasts_per_series(series, ["service_type"], steps).orderBy("service_type", "step")


# --- summaries and whole-suite training -------------------------------------


def model_summary(spark: SparkSession, base: str) -> DataFrame:
    acc = eval_plans.anomaly_detection_accuracy(spark, base).first()["accuracy"]
    auc = eval_plans.roc_auc(spark, base).first()["auc"]
    rmse = forecast_errors(spark, base).first()["rmse"]
    rules = feat_plans.attack_signatures(spark, base, store=False).count()
    rows = [
        ("Isolation Forest", "Unsupervised", "Anomaly detection", "accuracy", acc),
        ("Random Forest", "Supervised", "Attack classification", "roc_auc", auc),
        ("ARIMA", "Time-Series", "Traffic forecasting", "rmse", rmse),
        ("Apriori", "Pattern Mining", "Signature discovery", "attack_rules", float(rules)),
    ]
    return spark.createDataFrame(
        rows, "model string, model_type string, task string, metric string, metric_value double"
    )


def train_all_models(
    spark: SparkSession, base: str, force: bool = False, flows: DataFrame | None = None
) -> DataFrame:
    """Fit the four models and store them.

    `flows` are the rows to train on, with is_attack and time_bucket; the clean flows by
    default.  Skipped for models already stored, unless forced.
    """
    store = ModelStore.for_data(spark, base)
    view = flows_with_attributes(spark, base) if flows is None else flows
    done = []
    now = _dt.datetime.now()
    medians = feat_plans.feature_medians(spark, base, view)
    imputed = FT.impute_non_finite(view, medians)
    if force or not store.has_table("isolation_forest"):
        params = FT.scaler_params(imputed)
        store.save_params("scaler", {c: [mu, sd] for c, (mu, sd) in params.items()})
        std = FT.standardize(imputed, params, keep=("record_id", "is_attack"))
        _fit_iso(spark, base, std, store)
        done.append(("isolation_forest", "trained"))
    else:
        done.append(("isolation_forest", "kept"))
    if force or not store.has_ml("attack_classifier"):
        _fit_classifier(imputed, store)
        done.append(("attack_classifier", "trained"))
    else:
        done.append(("attack_classifier", "kept"))
    if force or not store.has_table("forecast_model"):
        _store_forecast(store, olap.attack_series(view))
        done.append(("attack_forecast", "trained"))
    else:
        done.append(("attack_forecast", "kept"))
    if force or not store.has_table("attack_rules"):
        items = feat_plans.discretized(view)
        sets = mining.frequent_itemsets(items, 0.1, 4)
        store.save_table("attack_rules", mining.signatures(mining.association_rules(sets, 0.7)))
        done.append(("attack_rules", "trained"))
    else:
        done.append(("attack_rules", "kept"))
    return spark.createDataFrame(
        [(m, s, now) for m, s in done], "model string, status string, checked_at timestamp_ntz"
    )


def differences(a: DataFrame, b: DataFrame) -> int:
    """Rows that one table has and the other has not."""
    return a.exceptAll(b).count() + b.exceptAll(a).count()


def model_store_round_trip(spark: SparkSession, base: str) -> DataFrame:
    """Fit and save every model, reload it, and compare with the one in memory.

    Classifiers are compared by their scores of the test split, the others by their parameters.
    """
    store = ModelStore.for_data(spark, base)
    model, rows = _fit_classifier(feat_plans.imputed_flows(spark, base), store)
    test = rows.filter(F.col("split") == "test")
    nodes = _fit_iso(spark, base, feat_plans.standardized_flows(spark, base), store)[0]
    series, fits = _store_forecast(store, _series(spark, base))
    rules = mining.signatures(feat_plans.association_rules(spark, base))
    store.save_table("attack_rules", rules)

    def scores(classifier: forest.ForestModel) -> DataFrame:
        return with_attack_proba(classifier, test).select("record_id", "attack_proba")

    in_memory = {
        "attack_classifier": scores(model),
        "isolation_forest": spark.createDataFrame(nodes, ISO.NODE_SCHEMA),
        "forecast_model": fits,
        "attack_series": series,
        "attack_rules": rules,
        "classifier_test_split": test.select("record_id", "is_attack"),
    }
    report = []
    for name, fitted in in_memory.items():
        classifier = name == "attack_classifier"
        back = scores(forest.ForestModel.load(spark, store.ml_path(name))) if classifier else store.load_table(name)
        apart = differences(fitted, back.select(fitted.columns))
        report.append((name, back.count(), apart, apart == 0))
    return spark.createDataFrame(report, "artifact string, rows_checked long, differences long, identical boolean")

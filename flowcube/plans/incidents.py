"""Jobs for incident response: incidents, scanners, origins of attacks, missed attacks and model drift."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flowcube import config
from flowcube.operators import drift, hosts
from flowcube.operators import windows as W
from flowcube.operators.joins import shared_if_small
from flowcube.operators.ordinals import running_sums
from flowcube.plans.flows import clean_flows, clean_partitions, flows_with_attributes, replayed_flows
from flowcube.plans.inspection import inspect_flows
from flowcube.plans.monitor import replay_alerts
from flowcube.sources import flows as src


def _addresses(spark: SparkSession, base: str) -> DataFrame:
    """Source and target address of each record, once."""
    records = src.read_flow_records(spark, base, all_columns=True)
    return records.select("record_id", "src_ip", "dst_ip").dropDuplicates(["record_id"])


def _most_frequent(flows: DataFrame, address: str, name: str) -> DataFrame:
    """The address with most flows of each incident, the first in order on a tie, and their number."""
    counts = flows.where(F.col(address).isNotNull()).groupBy("incident", address).agg(F.count("*").alias("n"))
    top = counts.groupBy("incident").agg(F.min(F.struct((-F.col("n")).alias("less"), F.col(address))).alias("top"))
    return top.select("incident", F.col("top")[address].alias(f"top_{name}"), (-F.col("top.less")).alias(f"{name}_flows"))


def incident_report(spark: SparkSession, base: str) -> DataFrame:
    """Unbroken runs of replay windows with alerts: when, which alerts, and the busiest attacker and victim."""
    fired = replay_alerts(spark, base).groupBy("batch_no")
    fired = fired.agg(F.count("*").alias("alerts"), F.collect_set("alert_type").alias("alert_types"))
    before = fired.select((F.col("batch_no") + 1).alias("batch_no"), F.lit(0).alias("opens"))
    runs = fired.join(before, "batch_no", "left").withColumn("opens", F.coalesce("opens", F.lit(1)))
    windows = running_sums(runs, ["batch_no"], ["opens"], prefix="count_").withColumnRenamed("count_opens", "incident")
    incidents = windows.groupBy("incident").agg(
        F.min("batch_no").alias("first_batch"),
        F.max("batch_no").alias("last_batch"),
        F.sum("alerts").alias("alerts"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_set("alert_types")))).alias("alert_types"),
    )
    attacks = W.tumbling(replayed_flows(spark, base).where("is_attack = 1")).select("batch_no", "record_id", "event_ts")
    attacks = attacks.join(shared_if_small(windows.select("batch_no", "incident")), "batch_no")
    attacks = attacks.join(_addresses(spark, base), "record_id", "left")
    times = attacks.groupBy("incident").agg(
        F.min("event_ts").alias("started_at"), F.max("event_ts").alias("ended_at"), F.count("*").alias("attack_flows")
    )
    report = incidents.join(times, "incident", "left")
    for address, name in (("src_ip", "source"), ("dst_ip", "target")):
        report = report.join(_most_frequent(attacks, address, name), "incident", "left")

    def count(name: str) -> Column:
        return F.coalesce(name, F.lit(0)).alias(name)

    return report.select(
        "first_batch", "last_batch", "started_at", "ended_at", "alerts", "alert_types", count("attack_flows"),
        "top_source", count("source_flows"), "top_target", count("target_flows"),
    )


def find_port_scanners(spark: SparkSession, base: str) -> DataFrame:
    """The most ports each source reached on one host within five minutes, whatever the flows' labels."""
    flows = clean_flows(spark, base).select("record_id", "event_ts", "dst_port").join(_addresses(spark, base), "record_id")
    return hosts.port_scans(flows.where("src_ip is not null and dst_ip is not null"))


def trace_attack_origins(spark: SparkSession, base: str) -> DataFrame:
    """Every host in an attack, with the host where its chain of first attackers begins."""
    attacks = flows_with_attributes(spark, base).where("is_attack = 1").select("record_id", "event_ts")
    return hosts.attack_origins(attacks.join(_addresses(spark, base), "record_id"))


def missed_attacks(spark: SparkSession, base: str) -> DataFrame:
    """Attack flows of each label that the classifier, the anomaly detector and the window alerts caught, or none did."""
    caught = {
        "by_classifier": F.col("rf_pred") == 1,
        "by_anomaly": F.col("iso_pred") == 1,
        "by_alert": F.size("window_alerts") > 0,
    }
    flags = [F.coalesce(value, F.lit(False)).alias(name) for name, value in caught.items()]
    flows = inspect_flows(spark, base).where("is_attack = 1").select("label", "rf_pred", *flags)
    return flows.groupBy("label").agg(
        F.count("*").alias("attack_flows"),
        F.count("rf_pred").alias("classified"),
        *(F.count_if(name).alias(name) for name in caught),
        F.count_if(~(F.col("by_classifier") | F.col("by_anomaly") | F.col("by_alert"))).alias("missed"),
    )


def feature_drift(spark: SparkSession, base: str) -> DataFrame:
    """How far each feature has moved in the later half of the flows from the earlier half, on which models were trained."""
    flows = clean_flows(spark, base)
    # Flow ids number the flows without gaps.
    half = flows.agg(F.floor(F.count("*") / 2)).first()[0]
    flows = flows.select(*config.FEATURES, (F.col("flow_id") > half).alias("is_new"))
    return drift.feature_drift(flows, config.FEATURES, "is_new", clean_partitions(spark, base))

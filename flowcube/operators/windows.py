"""Replay windows over the flow stream: numbering, per-window stats, alerts.

A replay cuts the flows, ordered by (time_bucket, flow_id), into windows of
a fixed number of rows.  In batch form the window number is derived from a
gap-free ordinal, so every window is one group of a hash aggregate: all the
per-window measures, including the packet-rate quantile the scan-burst rule
needs, come out of a single aggregation whose per-group state is bounded by
the window size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flowcube import config
from flowcube.functions import round_half_up
from flowcube.operators.ordinals import dense_row_number, running_sums
from flowcube.operators.ranking import top_k_per_group

STREAM_VIEW_COLUMNS = (
    ["stream_seq", "flow_id"]
    + config.STREAM_FEATURES
    + ["label", "is_attack", "time_bucket", "hour", "minute", "service_type", "is_privileged"]
)
STATS_COLUMNS = [
    "batch_no", "batch_ts", "batch_flows", "batch_attacks", "batch_benign",
    "attack_ratio", "avg_bytes", "avg_pkt_size",
]
ALERT_COLUMNS = ["seq", "batch_no", "rule_no", "alert_time", "alert_type", "severity", "match_count"]


# What the replay order, the window measures and the alert rules use.
MEASURED_COLUMNS = [
    "record_id", "time_bucket", "is_attack", "bytes_per_sec", "packets_per_sec", "pkt_len_mean", "pkt_size_avg",
    "syn_count", "ack_count",
]


def replay_order(flows: DataFrame, num_partitions=None) -> DataFrame:
    """Adds stream_seq: 1..n in (time_bucket, flow_id) order.

    flow_id rises with record_id, so ordering by (time_bucket, record_id)
    gives the same replay order without numbering flow_id first.
    """
    return dense_row_number(flows, ["time_bucket", "record_id"], "stream_seq", num_partitions)


def stream_view(flows: DataFrame, num_partitions=None) -> DataFrame:
    """Flows in replay order with flow_id (by record_id, unless present) and stream_seq."""
    numbered = (
        flows
        if "flow_id" in flows.columns
        else dense_row_number(flows, ["record_id"], "flow_id", num_partitions)
    )
    return replay_order(numbered, num_partitions).select(*STREAM_VIEW_COLUMNS)


def tumbling(view: DataFrame, size: int = config.BATCH_SIZE) -> DataFrame:
    """batch_no = (stream_seq - 1) div size, 0-based."""
    return view.withColumn("batch_no", F.floor((F.col("stream_seq") - 1) / F.lit(size)).cast("long"))


def window_aggregates(batched: DataFrame, attack: str = "is_attack") -> DataFrame:
    """One row per window with every measure the stats and the alert rules use."""
    a = F.col(attack) == 1
    candidate = a & (F.col("pkt_len_mean") < config.SCAN_SMALL_PACKET)
    agg = batched.groupBy("batch_no").agg(
        F.min_by("time_bucket", "stream_seq").alias("batch_ts"),
        F.count(F.lit(1)).alias("batch_flows"),
        F.count(F.when(a, F.lit(1))).alias("batch_attacks"),
        F.avg("bytes_per_sec").alias("mean_bytes"),
        F.avg("pkt_size_avg").alias("mean_pkt_size"),
        F.count(
            F.when(a & (F.col("syn_count") > 0) & (F.col("ack_count") == 0), F.lit(1))
        ).alias("syn_matches"),
        F.percentile("packets_per_sec", config.SCAN_RATE_QUANTILE).alias("rate_p75"),
        # At most one value per flow of the window: bounded by the window size.
        F.collect_list(F.when(candidate, F.col("packets_per_sec"))).alias("__cand"),
    )
    return agg.withColumn(
        "scan_matches",
        F.size(F.filter("__cand", lambda x: x > F.col("rate_p75"))).cast("long"),
    ).drop("__cand")


def batch_stats(agg: DataFrame) -> DataFrame:
    return agg.select(
        "batch_no",
        "batch_ts",
        "batch_flows",
        "batch_attacks",
        (F.col("batch_flows") - F.col("batch_attacks")).alias("batch_benign"),
        round_half_up(F.col("batch_attacks") / F.col("batch_flows"), 3).alias("attack_ratio"),
        round_half_up("mean_bytes", 2).alias("avg_bytes"),
        round_half_up("mean_pkt_size", 2).alias("avg_pkt_size"),
    )


def fired_alerts(agg: DataFrame) -> DataFrame:
    """(batch_no, rule_no, alert_time, alert_type, severity, match_count) of fired rules."""
    (r1, t1, s1), (r2, t2, s2), (r3, t3, s3) = config.ALERT_RULES
    ratio_fires = (F.col("batch_flows") > config.RATIO_MIN_FLOWS) & (
        F.col("batch_attacks") > F.lit(config.RATIO_SPIKE) * F.col("batch_flows")
    )

    def rule(no, kind, severity, fires, count):
        return F.struct(
            F.lit(no).alias("rule_no"),
            F.lit(kind).alias("alert_type"),
            F.lit(severity).alias("severity"),
            fires.alias("fires"),
            count.cast("long").alias("match_count"),
        )

    rules = F.array(
        rule(r1, t1, s1, F.col("syn_matches") > config.SYN_FLOOD_MIN, F.col("syn_matches")),
        rule(r2, t2, s2, F.col("scan_matches") > config.SCAN_BURST_MIN, F.col("scan_matches")),
        rule(r3, t3, s3, ratio_fires, F.col("batch_attacks")),
    )
    return (
        agg.select("batch_no", F.col("batch_ts").alias("alert_time"), F.inline(rules))
        .filter("fires")
        .select("batch_no", "rule_no", "alert_time", "alert_type", "severity", "match_count")
    )


def alert_log(alerts: DataFrame) -> DataFrame:
    """Alerts numbered 1..n in firing order (batch_no, rule_no)."""
    return dense_row_number(alerts, ["batch_no", "rule_no"], "seq").select(*ALERT_COLUMNS)


def cumulative_totals(agg: DataFrame) -> DataFrame:
    sums = running_sums(agg.select("batch_no", "batch_flows", "batch_attacks"), ["batch_no"],
                        ["batch_flows", "batch_attacks"])
    return sums.select(
        "batch_no",
        F.col("cum_batch_flows").alias("cum_flows"),
        F.col("cum_batch_attacks").alias("cum_attacks"),
        (F.col("cum_batch_flows") - F.col("cum_batch_attacks")).alias("cum_benign"),
        round_half_up(F.lit(100.0) * F.col("cum_batch_attacks") / F.col("cum_batch_flows"), 1).alias(
            "cum_attack_pct"
        ),
    ).orderBy("batch_no")


def rolling_history(agg: DataFrame, windows: int = config.HISTORY_WINDOWS) -> DataFrame:
    """The latest `windows` windows with counts and unrounded means."""
    return (
        agg.orderBy(F.desc("batch_no"))
        .limit(windows)
        .select(
            "batch_no",
            "batch_ts",
            "batch_flows",
            "batch_attacks",
            (F.col("batch_flows") - F.col("batch_attacks")).alias("batch_benign"),
            "mean_bytes",
            "mean_pkt_size",
        )
        .orderBy("batch_no")
    )


def recent(alerts: DataFrame, n: int = 5) -> DataFrame:
    """The last n alerts by seq, oldest first; n = 0 gives no rows."""
    if n <= 0:
        return alerts.limit(0)
    return alerts.orderBy(F.desc("seq")).limit(n).orderBy("seq")


def _rule_order(kind):
    expr = None
    for no, name, _ in config.ALERT_RULES:
        cond = kind == name
        expr = F.when(cond, F.lit(no)) if expr is None else expr.when(cond, F.lit(no))
    return expr.otherwise(F.lit(len(config.ALERT_RULES) + 1))


def distinct_alerts(log: DataFrame) -> DataFrame:
    """Persisted alerts with rewritten copies removed and alert_type trimmed."""
    return log.distinct().withColumn("alert_type", F.regexp_replace("alert_type", r"^\s+|\s+$", ""))


def alert_breakdown(log: DataFrame) -> DataFrame:
    alerts = distinct_alerts(log)
    per = alerts.groupBy("alert_type", "severity").agg(
        F.sum("match_count").cast("long").alias("total_flows"),
        F.count(F.lit(1)).alias("times_fired"),
    )
    # One row per (type, severity): a window over the whole small table
    # attaches the total without another pass over the log.
    total = F.sum("times_fired").over(Window.partitionBy()).cast("long")
    return per.withColumn("total_alerts", total).orderBy("alert_type", "severity")


def alert_log_latest(log: DataFrame, n: int = 5) -> DataFrame:
    """Each replay's last n distinct alerts, pos 1..n oldest first."""
    alerts = distinct_alerts(log).withColumn("__rule", _rule_order(F.col("alert_type")))
    newest_first = [
        F.desc("batch_no"), F.desc("__rule"), F.desc("alert_time"), F.desc("match_count"),
        F.desc("severity"), F.desc_nulls_last("details"),
    ]
    last = top_k_per_group(alerts, ["replay_id"], newest_first, n, rank_col="__back")
    counts = last.groupBy("replay_id").agg(F.count(F.lit(1)).alias("__kept"))
    return last.join(counts, "replay_id").select(
        "replay_id",
        (F.col("__kept") - F.col("__back") + 1).cast("int").alias("pos"),
        "batch_no", "alert_time", "alert_type", "severity", "match_count",
    )

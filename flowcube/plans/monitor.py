"""Replay-window monitoring jobs: windows, per-window stats, alerts, alert logs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowcube import config
from flowcube.operators import windows as W
from flowcube.operators.evaluation import latest_predictions
from flowcube.plans.flows import FLOW_ATTRIBUTES_SQL, flows_key, replayed_flows
from flowcube.sources import flows as src
from flowcube.sources.store import TableStore, workspace


def stream_view(spark: SparkSession, base: str) -> DataFrame:
    return replayed_flows(spark, base).select(*W.STREAM_VIEW_COLUMNS)


def _aggregates(spark, base, size=config.BATCH_SIZE):
    """Per-window measures."""
    flows = replayed_flows(spark, base).select("stream_seq", *W.MEASURED_COLUMNS)
    return W.window_aggregates(W.tumbling(flows, size))


def tumbling_batches(spark, base, size=config.BATCH_SIZE):
    return W.tumbling(stream_view(spark, base), size).select("flow_id", "stream_seq", "batch_no")


def batch_stats(spark, base):
    return W.batch_stats(_aggregates(spark, base)).orderBy("batch_no")


def cumulative_totals(spark, base):
    return W.cumulative_totals(_aggregates(spark, base))


def rolling_history(spark, base):
    return W.rolling_history(_aggregates(spark, base))


def _rule(spark, base, rule_no):
    alerts = W.fired_alerts(_aggregates(spark, base)).filter(F.col("rule_no") == rule_no)
    return alerts.select("batch_no", "alert_time", "alert_type", "severity", "match_count").orderBy(
        "batch_no"
    )


def alert_syn_flood(spark, base):
    return _rule(spark, base, 1)


def alert_scan_burst(spark, base):
    return _rule(spark, base, 2)


def alert_ratio_spike(spark, base):
    return _rule(spark, base, 3)


def replay_alerts(spark, base):
    """The alert log of the present flows, found in one batch and stored for jobs that build on it."""
    store = TableStore(spark, workspace(spark, f"alerts-{flows_key(spark, base)}"))
    if not store.is_complete():
        log = W.alert_log(W.fired_alerts(_aggregates(spark, base)))
        store.write_load({"stream_alerts": log}, kind="build", load_id=1)
    return store.read("stream_alerts").orderBy("seq")


def recent_alerts(spark, base, n=5):
    return W.recent(replay_alerts(spark, base), n)


def model_driven_alerts(spark, base, run_id=9002):
    """The three alert rules with a stored model's predictions as the attack flag."""
    flows = replayed_flows(spark, base).select("stream_seq", *W.MEASURED_COLUMNS)
    scores = latest_predictions(src.read_flow_scores(spark, base), run_id).select(
        "record_id", F.col("predicted").alias("model_flag")
    )
    flagged = flows.join(scores, "record_id", "left").withColumn("is_attack", F.coalesce("model_flag", F.lit(0)))
    agg = W.window_aggregates(W.tumbling(flagged))
    return W.alert_log(W.fired_alerts(agg)).orderBy("seq")


def alert_breakdown(spark, base):
    return W.alert_breakdown(src.read_alert_log(spark, base))


def alert_log_latest(spark, base, n=5):
    return W.alert_log_latest(src.read_alert_log(spark, base), n).orderBy("replay_id", "pos")


# --- SQL self-checks (DuckDB dialect) ---

STREAM_VIEW_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY time_bucket, record_id) AS BIGINT) AS stream_seq,
  CAST(row_number() OVER (ORDER BY record_id) AS BIGINT) AS flow_id,
  flow_duration, bytes_per_sec, packets_per_sec, pkt_len_mean, pkt_len_std, syn_count, ack_count,
  pkt_size_avg, down_up_ratio, label, is_attack, time_bucket, hour, minute, service_type, is_privileged
FROM ({FLOW_ATTRIBUTES_SQL})
"""

TUMBLING_BATCHES_SQL = f"""
SELECT flow_id, stream_seq, CAST((stream_seq - 1) // 500 AS BIGINT) AS batch_no FROM ({STREAM_VIEW_SQL})
"""


def _window_measures_sql(view_sql: str) -> str:
    return f"""
SELECT batch_no, arg_min(time_bucket, stream_seq) AS batch_ts, count(*) AS batch_flows,
  count(*) FILTER (WHERE is_attack = 1) AS batch_attacks,
  avg(bytes_per_sec) AS mean_bytes, avg(pkt_size_avg) AS mean_pkt_size,
  count(*) FILTER (WHERE is_attack = 1 AND syn_count > 0 AND ack_count = 0) AS syn_matches,
  quantile_cont(packets_per_sec, 0.75) AS p75,
  list(packets_per_sec) FILTER (WHERE is_attack = 1 AND pkt_len_mean < 50) AS cand
FROM (SELECT *, CAST((stream_seq - 1) // 500 AS BIGINT) AS batch_no FROM ({view_sql}))
GROUP BY batch_no
"""


WINDOW_MEASURES_SQL = _window_measures_sql(STREAM_VIEW_SQL)

WINDOW_STATS_SQL = f"""
SELECT batch_no, batch_ts, batch_flows, batch_attacks, batch_flows - batch_attacks AS batch_benign,
  CAST(round(batch_attacks / batch_flows * 1000.0) / 1000.0 AS DOUBLE) AS attack_ratio,
  CAST(round(mean_bytes * 100.0) / 100.0 AS DOUBLE) AS avg_bytes,
  CAST(round(mean_pkt_size * 100.0) / 100.0 AS DOUBLE) AS avg_pkt_size
FROM ({WINDOW_MEASURES_SQL})
"""


def _fired_sql(measures_sql: str) -> str:
    return f"""
WITH m AS ({measures_sql}),
s AS (SELECT *, CAST(coalesce(len(list_filter(cand, lambda x: x > p75)), 0) AS BIGINT) AS scan_matches FROM m)
SELECT batch_no, 1 AS rule_no, batch_ts AS alert_time, 'SYN Flood' AS alert_type, 'HIGH' AS severity,
       syn_matches AS match_count FROM s WHERE syn_matches > 50
UNION ALL
SELECT batch_no, 2, batch_ts, 'Port Scan Burst', 'MEDIUM', scan_matches FROM s WHERE scan_matches > 30
UNION ALL
SELECT batch_no, 3, batch_ts, 'Attack Ratio Spike', 'CRITICAL', batch_attacks FROM s
WHERE batch_flows > 100 AND batch_attacks > 0.8 * batch_flows
"""


FIRED_ALERTS_SQL = _fired_sql(WINDOW_MEASURES_SQL)


def _rule_sql(rule_no: int) -> str:
    return f"""
SELECT batch_no, alert_time, alert_type, severity, match_count FROM ({FIRED_ALERTS_SQL})
WHERE rule_no = {rule_no}
"""


SYN_FLOOD_ALERTS_SQL = _rule_sql(1)
SCAN_BURST_ALERTS_SQL = _rule_sql(2)
RATIO_SPIKE_ALERTS_SQL = _rule_sql(3)

ALERT_LOG_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY batch_no, rule_no) AS BIGINT) AS seq, batch_no,
  CAST(rule_no AS INTEGER) AS rule_no, alert_time, alert_type, severity, match_count
FROM ({FIRED_ALERTS_SQL})
"""

RECENT_ALERTS_SQL = f"SELECT * FROM ({ALERT_LOG_SQL}) ORDER BY seq DESC LIMIT 5"

CUMULATIVE_TOTALS_SQL = f"""
SELECT batch_no,
  CAST(sum(batch_flows) OVER w AS BIGINT) AS cum_flows,
  CAST(sum(batch_attacks) OVER w AS BIGINT) AS cum_attacks,
  CAST(sum(batch_flows - batch_attacks) OVER w AS BIGINT) AS cum_benign,
  CAST(round(100.0 * sum(batch_attacks) OVER w / sum(batch_flows) OVER w * 10.0) / 10.0 AS DOUBLE) AS cum_attack_pct
FROM ({WINDOW_MEASURES_SQL})
WINDOW w AS (ORDER BY batch_no ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""

MODEL_FLAGGED_VIEW_SQL = f"""
WITH s AS (
  SELECT record_id, arg_max(predicted, (scored_at, score)) AS predicted
  FROM (SELECT DISTINCT * FROM flow_scores
        WHERE run_id = 9002 AND predicted IN (0, 1))
  GROUP BY record_id)
SELECT CAST(row_number() OVER (ORDER BY f.time_bucket, f.record_id) AS BIGINT) AS stream_seq,
  f.time_bucket, f.bytes_per_sec, f.packets_per_sec, f.pkt_len_mean, f.pkt_size_avg, f.syn_count,
  f.ack_count, CAST(coalesce(s.predicted, 0) AS INTEGER) AS is_attack
FROM ({FLOW_ATTRIBUTES_SQL}) f LEFT JOIN s USING (record_id)
"""

MODEL_DRIVEN_ALERTS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY batch_no, rule_no) AS BIGINT) AS seq, batch_no,
  CAST(rule_no AS INTEGER) AS rule_no, alert_time, alert_type, severity, match_count
FROM ({_fired_sql(_window_measures_sql(MODEL_FLAGGED_VIEW_SQL))})
"""

ALERT_BREAKDOWN_SQL = """
WITH a AS (SELECT DISTINCT * FROM alert_log)
SELECT trim(alert_type) AS alert_type, severity, CAST(sum(match_count) AS BIGINT) AS total_flows,
  count(*) AS times_fired, (SELECT count(*) FROM a) AS total_alerts
FROM a GROUP BY trim(alert_type), severity
"""

LATEST_PERSISTED_ALERTS_SQL = """
WITH a AS (SELECT DISTINCT * FROM alert_log),
r AS (SELECT *, trim(alert_type) AS t,
        row_number() OVER (PARTITION BY replay_id ORDER BY batch_no DESC,
          CASE trim(alert_type) WHEN 'SYN Flood' THEN 1 WHEN 'Port Scan Burst' THEN 2
               WHEN 'Attack Ratio Spike' THEN 3 ELSE 4 END DESC,
          alert_time DESC, match_count DESC, severity DESC, details DESC NULLS LAST) AS back
      FROM a)
SELECT replay_id, CAST(count(*) OVER (PARTITION BY replay_id) - back + 1 AS INTEGER) AS pos,
  batch_no, alert_time, t AS alert_type, severity, match_count
FROM r WHERE back <= 5
"""

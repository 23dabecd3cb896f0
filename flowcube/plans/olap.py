"""OLAP jobs over clean flows: slice, dice, roll-up, drill-down, pivot, cube."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from flowcube.operators import olap
from flowcube.plans.flows import FLOW_ATTRIBUTES_SQL, NUMBERED_FLOWS_SQL, flows_with_attributes


def _flows(spark, base):
    return flows_with_attributes(spark, base)


def slice_attacks(spark: SparkSession, base: str) -> DataFrame:
    return olap.slice_attacks(_flows(spark, base))


def dice_attacks(spark, base, hour_start=14, hour_end=16, privileged_only=True):
    return olap.dice_attacks(_flows(spark, base), hour_start, hour_end, privileged_only)


def dice_detailed(spark, base):
    return olap.dice_attacks(_flows(spark, base), 14, 16, True, detailed=True)


def rollup_5min(spark, base):
    return olap.rollup(_flows(spark, base), "5min")


def rollup_hour(spark, base):
    return olap.rollup(_flows(spark, base), "hour")


def rollup_period(spark, base):
    return olap.rollup(_flows(spark, base), "period")


def rollup_totals(spark, base):
    return olap.rollup_totals(_flows(spark, base))


def drill_period(spark, base):
    return olap.drill_period(_flows(spark, base))


def drill_hour(spark, base):
    return olap.drill_hour(_flows(spark, base))


def drill_bucket(spark, base):
    return olap.drill_bucket(_flows(spark, base))


def busiest_members(spark, base):
    return olap.busiest_members(_flows(spark, base))


def pivot_hour_label(spark, base):
    return olap.pivot_hour_label(_flows(spark, base))


def pivot_service_metrics(spark, base):
    return olap.pivot_service_metrics(_flows(spark, base))


def top_cube_cells(spark, base):
    return olap.top_cube_cells(_flows(spark, base))


def label_counts(spark, base):
    return olap.label_counts(_flows(spark, base))


def class_balance(spark, base):
    return olap.class_balance(_flows(spark, base))


def ports_per_service(spark, base):
    return olap.ports_per_service(_flows(spark, base))


def time_span(spark, base):
    return olap.time_span(_flows(spark, base))


def attack_series(spark, base):
    return olap.attack_series(_flows(spark, base)).orderBy("time_bucket")


# --- SQL self-checks (DuckDB dialect) ---

_F = f"({FLOW_ATTRIBUTES_SQL})"


def _r(expr: str, digits: int) -> str:
    """Scaled half-up rounding, as the jobs do it."""
    scale = 10**digits
    return f"CAST(round(({expr}) * {scale}.0) / {scale}.0 AS DOUBLE)"


_PERIOD_ORDER = (
    "CASE period WHEN 'early_afternoon' THEN 0 WHEN 'mid_afternoon' THEN 1 "
    "WHEN 'late_afternoon' THEN 2 ELSE 3 END"
)

ATTACK_SLICE_SQL = f"""
SELECT flow_id, hour, time_bucket, dst_port, service_type, bytes_per_sec, packets_per_sec,
       pkt_size_avg, syn_count, ack_count
FROM ({NUMBERED_FLOWS_SQL}) WHERE is_attack = 1
"""

PRIVILEGED_ATTACK_DICE_SQL = f"""
SELECT hour, period, service_type, count(*) AS flow_count,
  {_r('avg(bytes_per_sec)', 2)} AS avg_bytes_sec,
  {_r('avg(syn_count)', 3)} AS avg_syn,
  {_r('avg(pkt_size_avg)', 2)} AS avg_pkt_size
FROM {_F} WHERE is_attack = 1 AND hour BETWEEN 14 AND 16 AND is_privileged = 1
GROUP BY hour, period, service_type
"""

DETAILED_ATTACK_DICE_SQL = f"""
SELECT hour, period, service_type, is_privileged, flow_type, count(*) AS flow_count,
  {_r('avg(bytes_per_sec)', 2)} AS avg_bytes_per_sec,
  {_r('avg(syn_count)', 3)} AS avg_syn_flags,
  {_r('avg(pkt_size_avg)', 2)} AS avg_pkt_size
FROM {_F} WHERE is_attack = 1 AND hour BETWEEN 14 AND 16 AND is_privileged = 1
GROUP BY hour, period, service_type, is_privileged, flow_type
"""


def _rollup_sql(key: str) -> str:
    return f"""
SELECT {key}, is_attack, count(*) AS flow_count,
  {_r('avg(bytes_per_sec)', 2)} AS avg_bytes_sec,
  {_r('avg(pkt_len_mean)', 2)} AS avg_pkt_len
FROM {_F} GROUP BY {key}, is_attack
"""


BUCKET_ROLLUP_SQL = _rollup_sql("time_bucket")
HOUR_ROLLUP_SQL = _rollup_sql("hour")
PERIOD_ROLLUP_SQL = _rollup_sql("period")

ALL_LEVEL_ROLLUP_SQL = f"""
SELECT '5min' AS level, time_bucket, CAST(NULL AS INTEGER) AS hour, CAST(NULL AS VARCHAR) AS period,
  is_attack, count(*) AS flow_count, {_r('sum(bytes_per_sec)', 2)} AS total_bytes_per_sec,
  {_r('avg(pkt_len_mean)', 2)} AS avg_pkt_len
FROM {_F} GROUP BY time_bucket, is_attack
UNION ALL
SELECT 'hour', CAST(NULL AS TIMESTAMP), hour, CAST(NULL AS VARCHAR), is_attack, count(*),
  {_r('sum(bytes_per_sec)', 2)}, {_r('avg(pkt_len_mean)', 2)}
FROM {_F} GROUP BY hour, is_attack
UNION ALL
SELECT 'period', CAST(NULL AS TIMESTAMP), CAST(NULL AS INTEGER), period, is_attack, count(*),
  {_r('sum(bytes_per_sec)', 2)}, {_r('avg(pkt_len_mean)', 2)}
FROM {_F} GROUP BY period, is_attack
"""

PERIOD_DRILL_SQL = f"""
SELECT period, count(*) AS attack_flows,
  CAST(row_number() OVER (ORDER BY count(*) DESC, {_PERIOD_ORDER}) AS INTEGER) AS rank
FROM {_F} WHERE is_attack = 1 GROUP BY period
"""

_BUSIEST_PERIOD = f"(SELECT period FROM ({PERIOD_DRILL_SQL}) WHERE rank = 1)"

HOUR_DRILL_SQL = f"""
SELECT hour, count(*) AS attack_flows, {_r('avg(packets_per_sec)', 2)} AS avg_pkt_per_sec
FROM {_F} WHERE is_attack = 1 AND period IS NOT DISTINCT FROM {_BUSIEST_PERIOD}
GROUP BY hour
"""

_BUSIEST_HOUR = (
    f"(SELECT hour FROM ({HOUR_DRILL_SQL}) ORDER BY attack_flows DESC, hour LIMIT 1)"
)

BUCKET_DRILL_SQL = f"""
SELECT time_bucket, count(*) AS attack_flows, {_r('avg(syn_count)', 3)} AS avg_syn,
  {_r('avg(bytes_per_sec)', 2)} AS avg_bytes_sec
FROM {_F} WHERE is_attack = 1 AND hour = {_BUSIEST_HOUR}
GROUP BY time_bucket
"""

BUSIEST_MEMBERS_SQL = f"""
SELECT {_BUSIEST_PERIOD} AS busiest_period, hour AS busiest_hour, attack_flows
FROM ({HOUR_DRILL_SQL}) ORDER BY attack_flows DESC, hour LIMIT 1
"""

HOURLY_ATTACK_SHARE_SQL = f"""
SELECT hour,
  count(*) FILTER (WHERE is_attack = 0) AS benign_flows,
  count(*) FILTER (WHERE is_attack = 1) AS attack_flows,
  count(*) AS total_flows,
  {_r('100.0 * count(*) FILTER (WHERE is_attack = 1) / count(*)', 2)} AS attack_pct
FROM {_F} GROUP BY hour
"""

SERVICE_ATTACK_METRICS_SQL = f"""
SELECT service_type, count(*) AS flow_count,
  {_r('avg(pkt_size_avg)', 2)} AS avg_pkt_size,
  {_r('avg(bytes_per_sec)', 2)} AS avg_bytes_sec,
  {_r('avg(syn_count)', 3)} AS avg_syn,
  {_r('avg(down_up_ratio)', 3)} AS avg_downup_ratio
FROM {_F} WHERE is_attack = 1 GROUP BY service_type
"""

TOP_CUBE_CELLS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY flow_count DESC, {_PERIOD_ORDER}, service_type, is_attack) AS INTEGER) AS rank,
  period, service_type, is_attack, flow_count, avg_bytes_per_sec, avg_pkt_size
FROM (
  SELECT period, service_type, is_attack, count(*) AS flow_count,
    {_r('avg(bytes_per_sec)', 2)} AS avg_bytes_per_sec,
    {_r('avg(pkt_size_avg)', 2)} AS avg_pkt_size
  FROM {_F} GROUP BY period, service_type, is_attack)
QUALIFY rank <= 10
"""

LABEL_COUNTS_SQL = f"""
SELECT label, count(*) AS flow_count,
  CAST(row_number() OVER (ORDER BY count(*) DESC, label) AS INTEGER) AS rank
FROM {_F} GROUP BY label
"""

CLASS_BALANCE_SQL = f"""
WITH t AS (SELECT count(*) FILTER (WHERE is_attack = 0) AS c0,
                  count(*) FILTER (WHERE is_attack = 1) AS c1, count(*) AS n FROM {_F})
SELECT 0 AS is_attack, c0 AS flow_count, {_r('100.0 * c0 / nullif(n, 0)', 1)} AS pct FROM t
UNION ALL
SELECT 1, c1, {_r('100.0 * c1 / nullif(n, 0)', 1)} FROM t
"""

PORTS_PER_SERVICE_SQL = f"""
SELECT service_type, count(DISTINCT dst_port) AS port_count FROM {_F} GROUP BY service_type
"""

TIME_SPAN_SQL = f"""
SELECT count(*) AS total_flows, min(time_bucket) AS first_bucket, max(time_bucket) AS last_bucket,
  CAST(count(*) // 500 AS BIGINT) AS full_batches, count(DISTINCT time_bucket) AS buckets
FROM {_F}
"""

ATTACK_SERIES_SQL = f"""
WITH c AS (SELECT time_bucket, count(*) AS n FROM {_F} WHERE is_attack = 1 GROUP BY time_bucket),
g AS (SELECT unnest(generate_series(min(time_bucket), max(time_bucket), INTERVAL 5 MINUTE)) AS time_bucket
      FROM c HAVING count(*) > 0)
SELECT g.time_bucket, CAST(coalesce(c.n, 0) AS BIGINT) AS attack_count
FROM g LEFT JOIN c USING (time_bucket)
"""

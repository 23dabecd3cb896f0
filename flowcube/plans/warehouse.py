"""Warehouse jobs: build, append, denormalise, export, inventory, SQL access."""

from __future__ import annotations

import datetime as _dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowcube import config
from flowcube.operators import dimensions as dims
from flowcube.operators.cleaning import UNTIMED_REQUIRED, complete_rows
from flowcube.operators.quantiles import quantile_map
from flowcube.operators.timeline import synthetic_times
from flowcube.plans.flows import FLOW_ATTRIBUTES_SQL, NUMBERED_FLOWS_SQL, clean_flows, clean_partitions, flows_key
from flowcube.sources import flows as src
from flowcube.sources.store import TableStore, workspace

# Times go to CSV with all their microseconds.
CSV_TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"

TABLES = ["dim_time", "dim_port", "dim_traffic", "fact_flows"]


def warehouse_store(spark: SparkSession, base: str, name: str = "warehouse") -> TableStore:
    return TableStore(spark, workspace(spark, f"{name}-{flows_key(spark, base)}"))


def build_warehouse(spark: SparkSession, base: str, force: bool = False) -> TableStore:
    """Build and store the star schema of a data folder's clean flows.

    Skipped when a complete warehouse exists, unless forced.  The fact keeps
    record_id as lineage so later appends can skip flows already loaded.
    """
    store = warehouse_store(spark, base)
    if force or not store.is_complete():
        parts = clean_partitions(spark, base)
        tables = dims.build_star(clean_flows(spark, base), parts, keep_record_id=True)
        store.write_load(tables, kind="build")
    return store


def build_flow_warehouse(spark: SparkSession, base: str, force: bool = False) -> DataFrame:
    return build_warehouse(spark, base, force).read("fact_flows").select(*dims.FACT_COLUMNS)


def build_dim_time(spark, base):
    """The stored time dimension; the warehouse is built if there is none."""
    return build_warehouse(spark, base).read("dim_time")


def build_dim_port(spark, base):
    return build_warehouse(spark, base).read("dim_port")


def build_dim_traffic(spark, base):
    return build_warehouse(spark, base).read("dim_traffic")


def star_join_flows(spark, base):
    """Every stored fact row with its attributes."""
    store = build_warehouse(spark, base)
    visible = store.visible()
    return dims.star_join({name: store.read(name, visible=visible) for name in TABLES})


def ml_training_view(spark, base):
    """Fact features and label with attack flag, time bucket and hour."""
    flows = dims.with_flow_attributes(clean_flows(spark, base))
    return flows.select(
        "flow_id", *config.FEATURES, "label", "is_attack", "time_bucket", "hour"
    )


def append_flows_to_warehouse(spark: SparkSession, base: str, split_record_id=None) -> DataFrame:
    """Build a warehouse from the flows below a record id, then append the rest.

    The split defaults to the median clean record_id.  Re-running appends
    nothing: flows already in the fact are skipped.
    """
    flows = clean_flows(spark, base)
    if split_record_id is None:
        split_record_id = quantile_map(flows, ["record_id"], 0.5)["record_id"]
    tag = f"{split_record_id:.1f}".replace(".", "_") if split_record_id is not None else "none"
    store = warehouse_store(spark, base, name=f"appended-{tag}")
    if split_record_id is None:
        old, new = flows, flows.limit(0)
    else:
        old = flows.filter(F.col("record_id") < F.lit(split_record_id))
        new = flows.filter(F.col("record_id") >= F.lit(split_record_id))
    parts = clean_partitions(spark, base)
    if not store.is_complete():
        store.write_load(dims.build_star(old, parts, keep_record_id=True), kind="build")
    append_to_warehouse(store, new, parts)
    return store.read("fact_flows").select(*dims.FACT_COLUMNS)


def append_to_warehouse(store: TableStore, batch: DataFrame, num_partitions=None) -> int | None:
    """Append a batch of clean flows to a stored warehouse; None when nothing is new."""
    current = {name: store.read(name) for name in TABLES}
    rows = dims.append_batch(current, batch, num_partitions)
    if rows["fact_flows"].isEmpty():
        return None
    return store.write_load(rows, kind="append")


def export_warehouse_csv(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """Write each warehouse table as CSV with a header; report rows per table.

    Every export goes to a new folder, so earlier exports are never touched.
    """
    store = build_warehouse(spark, base)
    if out_dir is None:
        stamp = _dt.datetime.now().strftime("%Y%m%dT%H%M%S")
        out_dir = workspace(spark, f"export-{flows_key(spark, base)}/{stamp}-{uuid.uuid4().hex[:8]}")
    tables = {name: store.read(name) for name in TABLES}
    tables["fact_flows"] = tables["fact_flows"].select(*dims.FACT_COLUMNS)
    return export_csv(spark, tables, out_dir)


def export_csv(spark: SparkSession, tables: dict, out_dir: str) -> DataFrame:
    """Write each table as CSV with a header (values kept verbatim); rows per table."""
    counts = []
    for name, df in tables.items():
        (
            df.write.option("header", True)
            .option("timestampNTZFormat", CSV_TIME_FORMAT)
            .option("ignoreLeadingWhiteSpace", False)
            .option("ignoreTrailingWhiteSpace", False)
            .csv(f"{out_dir}/{name}")
        )
        counts.append((name, df.count()))
    return spark.createDataFrame(counts, "table_name string, rows_written bigint")


def read_exported_csv(spark: SparkSession, path: str, schema) -> DataFrame:
    """Read an exported table back with its schema (infinities parse back)."""
    return (
        spark.read.option("header", True)
        .option("timestampNTZFormat", CSV_TIME_FORMAT)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .schema(schema)
        .csv(path)
    )


def warehouse_inventory(spark: SparkSession, base: str) -> DataFrame:
    """Row count and stored MiB of each warehouse table."""
    store = build_warehouse(spark, base)
    rows = []
    for name in TABLES:
        size = store.files_bytes(name)
        rows.append((name, store.read(name).count(), round(size / 1048576.0 * 100) / 100))
    return spark.createDataFrame(rows, "table_name string, row_count bigint, size_mib double")


def register_warehouse(spark: SparkSession, store: TableStore, prefix: str = "") -> list[str]:
    """Register the stored tables as temporary views named after the tables."""
    names = []
    for name in TABLES:
        df = store.read(name)
        if name == "fact_flows":
            df = df.select(*dims.FACT_COLUMNS)
        df.createOrReplaceTempView(prefix + name)
        names.append(prefix + name)
    return names


# A sanity query over the registered views: flows per period, service and class.
WAREHOUSE_CELLS_SQL = """
SELECT t.period, p.service_type, d.is_attack, count(*) AS flow_count,
       round(avg(f.bytes_per_sec) * 100) / 100 AS avg_bytes_per_sec
FROM fact_flows f
JOIN dim_time t ON f.time_id = t.time_id
JOIN dim_port p ON f.port_id = p.port_id
JOIN dim_traffic d ON f.traffic_id = d.traffic_id
GROUP BY t.period, p.service_type, d.is_attack
"""


def warehouse_sql(spark: SparkSession, base: str, query: str = WAREHOUSE_CELLS_SQL) -> DataFrame:
    """Run ad-hoc SQL against the stored warehouse tables by name."""
    register_warehouse(spark, build_warehouse(spark, base))
    return spark.sql(query)


def assign_event_time(
    spark: SparkSession,
    base: str,
    start: str = config.SYNTHETIC_START,
    hours: int = config.SYNTHETIC_HOURS,
    seed: int = config.SEED,
) -> DataFrame:
    """Synthetic, non-decreasing timestamps in record order over four hours.

    Flows complete in the 15 used columns (time not needed), one per record.
    """
    raw = src.read_flow_records(spark, base)
    flows = complete_rows(raw, UNTIMED_REQUIRED).select("record_id").distinct()
    return synthetic_times(flows, start, hours, seed, num_partitions=clean_partitions(spark, base))


# --- SQL self-checks (DuckDB dialect) ---

DIM_TIME_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY event_ts) AS BIGINT) AS time_id, event_ts, hour, minute, second,
       time_bucket, period
FROM (SELECT DISTINCT event_ts, hour, minute, second, time_bucket, period FROM ({FLOW_ATTRIBUTES_SQL}))
"""

DIM_PORT_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY dst_port) AS BIGINT) AS port_id, dst_port, service_type, is_privileged
FROM (SELECT DISTINCT dst_port, service_type, is_privileged FROM ({FLOW_ATTRIBUTES_SQL}))
"""

DIM_TRAFFIC_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY first_seen) AS BIGINT) AS traffic_id, label, flow_type, is_attack, direction
FROM (SELECT label, flow_type, is_attack, direction, min(record_id) AS first_seen
      FROM ({FLOW_ATTRIBUTES_SQL}) GROUP BY label, flow_type, is_attack, direction)
"""

FACT_FLOWS_SQL = f"""
SELECT f.flow_id, t.time_id, p.port_id, d.traffic_id,
  f.flow_duration, f.fwd_packets, f.bwd_packets, f.fwd_bytes, f.bwd_bytes, f.bytes_per_sec,
  f.packets_per_sec, f.pkt_len_mean, f.pkt_len_std, f.syn_count, f.ack_count, f.down_up_ratio,
  f.pkt_size_avg, f.label, f.event_ts
FROM ({NUMBERED_FLOWS_SQL}) f
JOIN ({DIM_TIME_SQL}) t ON f.event_ts = t.event_ts
JOIN ({DIM_PORT_SQL}) p ON f.dst_port = p.dst_port
JOIN ({DIM_TRAFFIC_SQL}) d ON f.label = d.label AND f.flow_type = d.flow_type
  AND f.is_attack = d.is_attack AND f.direction = d.direction
"""

STAR_JOIN_SQL = f"""
SELECT flow_id, event_ts, hour, minute, second, time_bucket, period, dst_port, service_type,
  is_privileged, label, flow_type, is_attack, direction, flow_duration, fwd_packets, bwd_packets,
  fwd_bytes, bwd_bytes, bytes_per_sec, packets_per_sec, pkt_len_mean, pkt_len_std, syn_count,
  ack_count, down_up_ratio, pkt_size_avg
FROM ({NUMBERED_FLOWS_SQL})
"""

ML_TRAINING_VIEW_SQL = f"""
SELECT flow_id, flow_duration, fwd_packets, bwd_packets, fwd_bytes, bwd_bytes, bytes_per_sec,
  packets_per_sec, pkt_len_mean, pkt_len_std, syn_count, ack_count, down_up_ratio, pkt_size_avg,
  label, is_attack, time_bucket, hour
FROM ({NUMBERED_FLOWS_SQL})
"""

EXPORTED_ROWS_SQL = f"""
SELECT 'dim_time' AS table_name, count(*) AS rows_written FROM ({DIM_TIME_SQL})
UNION ALL SELECT 'dim_port', count(*) FROM ({DIM_PORT_SQL})
UNION ALL SELECT 'dim_traffic', count(*) FROM ({DIM_TRAFFIC_SQL})
UNION ALL SELECT 'fact_flows', count(*) FROM ({FLOW_ATTRIBUTES_SQL})
"""

# Fact table after building from flows below the median record_id and
# appending the rest: new members numbered after each dimension's maximum.
APPENDED_FACT_SQL = f"""
WITH a AS ({FLOW_ATTRIBUTES_SQL}),
r AS (SELECT median(record_id) AS r FROM a),
old AS (SELECT a.* FROM a, r WHERE a.record_id < r.r),
new AS (SELECT a.* FROM a, r WHERE a.record_id >= r.r),
t_old AS (SELECT event_ts, row_number() OVER (ORDER BY event_ts) AS time_id FROM (SELECT DISTINCT event_ts FROM old)),
t_new AS (SELECT event_ts, (SELECT coalesce(max(time_id), 0) FROM t_old) + row_number() OVER (ORDER BY event_ts) AS time_id
          FROM (SELECT DISTINCT event_ts FROM new WHERE event_ts NOT IN (SELECT event_ts FROM t_old))),
p_old AS (SELECT dst_port, row_number() OVER (ORDER BY dst_port) AS port_id FROM (SELECT DISTINCT dst_port FROM old)),
p_new AS (SELECT dst_port, (SELECT coalesce(max(port_id), 0) FROM p_old) + row_number() OVER (ORDER BY dst_port) AS port_id
          FROM (SELECT DISTINCT dst_port FROM new WHERE dst_port NOT IN (SELECT dst_port FROM p_old))),
d_old AS (SELECT label, flow_type, is_attack, direction, row_number() OVER (ORDER BY min(record_id)) AS traffic_id
          FROM old GROUP BY label, flow_type, is_attack, direction),
d_new AS (SELECT n.label, n.flow_type, n.is_attack, n.direction,
            (SELECT coalesce(max(traffic_id), 0) FROM d_old) + row_number() OVER (ORDER BY min(n.record_id)) AS traffic_id
          FROM new n ANTI JOIN d_old o USING (label, flow_type, is_attack, direction)
          GROUP BY n.label, n.flow_type, n.is_attack, n.direction),
t AS (SELECT * FROM t_old UNION ALL SELECT * FROM t_new),
p AS (SELECT * FROM p_old UNION ALL SELECT * FROM p_new),
d AS (SELECT * FROM d_old UNION ALL SELECT * FROM d_new)
SELECT CAST(row_number() OVER (ORDER BY f.record_id) AS BIGINT) AS flow_id, CAST(t.time_id AS BIGINT) AS time_id,
  CAST(p.port_id AS BIGINT) AS port_id, CAST(d.traffic_id AS BIGINT) AS traffic_id,
  f.flow_duration, f.fwd_packets, f.bwd_packets, f.fwd_bytes, f.bwd_bytes, f.bytes_per_sec,
  f.packets_per_sec, f.pkt_len_mean, f.pkt_len_std, f.syn_count, f.ack_count, f.down_up_ratio,
  f.pkt_size_avg, f.label, f.event_ts
FROM a f JOIN t USING (event_ts) JOIN p USING (dst_port)
JOIN d ON f.label = d.label AND f.flow_type = d.flow_type AND f.is_attack = d.is_attack AND f.direction = d.direction
"""

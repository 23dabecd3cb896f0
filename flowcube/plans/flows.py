"""Ingest jobs: clean flows, quarantine, completeness filter, profile, CSV reader."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from flowcube.functions.columns import time_bucket
from flowcube.operators import cleaning
from flowcube.operators.dimensions import with_flow_attributes
from flowcube.operators.ordinals import dense_row_number
from flowcube.operators.windows import replay_order
from flowcube.sources import flows as src
from flowcube.sources.store import TableStore, input_key, stored_bytes, workspace

CLEAN_COLUMNS = src.USED_FLOW_COLUMNS


# Stored (compressed) input bytes per partition for data-sized shuffles. Sorting a
# partition takes 10 to 15 times its stored size in memory.
BYTES_PER_PARTITION = 16 * 1024 * 1024


def data_partitions(spark: SparkSession, input_bytes: int) -> int:
    """Partitions for a shuffle over a whole input: one per 16 MB stored, at least one per core."""
    per_bytes = -(-int(input_bytes) // BYTES_PER_PARTITION)
    return max(spark.sparkContext.defaultParallelism, per_bytes, 1)


def flows_key(spark: SparkSession, base: str) -> str:
    """Key of the flow records as they are now; new or changed files give another."""
    return input_key(spark, base, src.table_path(base, "flow_records"))


def ingest_store(spark: SparkSession, base: str) -> TableStore:
    return TableStore(spark, workspace(spark, f"ingest-{flows_key(spark, base)}"))


def clean_flows(spark: SparkSession, base: str) -> DataFrame:
    """The clean flow table of a data folder.

    Jobs read the stored output of the ingest, so redelivered copies are
    removed and flow ids numbered once for the present input files rather than
    once per query; the first job to need it runs the ingest.  Carries flow_id.
    """
    return _ingested(spark, base)


def clean_partitions(spark: SparkSession, base: str) -> int:
    """Range partitions for shuffles over the whole clean table, from its stored size."""
    store = ingest_store(spark, base)
    visible = store.visible()
    if not visible:
        _ingested(spark, base)
        visible = store.visible()
    return data_partitions(spark, store.files_bytes("clean_flows", visible))


def flows_with_attributes(spark: SparkSession, base: str) -> DataFrame:
    """Clean flows with time, port and traffic attributes derived inline."""
    return with_flow_attributes(clean_flows(spark, base))


def replayed_flows(spark: SparkSession, base: str) -> DataFrame:
    """Clean flows with their attributes and stream_seq, their place in the replay.

    The order is stored for the present input files, so all jobs on replay
    windows share one sort of the flows.  Attributes are derived again on reading,
    which costs less than sorting and storing them.
    """
    store = TableStore(spark, workspace(spark, f"replay-order-{flows_key(spark, base)}"))
    visible = store.visible()
    if not visible:
        flows = clean_flows(spark, base).withColumn("time_bucket", time_bucket("event_ts"))
        ordered = replay_order(flows, clean_partitions(spark, base))
        store.write_load({"replayed_flows": ordered.drop("time_bucket")}, kind="build", load_id=1)
        visible = None
    return with_flow_attributes(store.read("replayed_flows", visible=visible))


def ingest_flow_records(spark: SparkSession, base: str, force: bool = False) -> DataFrame:
    """Validate raw flows, write the clean table and its quarantine, return clean rows.

    The clean table and the quarantine are written as one load of a table
    store under the session's shared folder; the load marker goes last.  A
    completed ingest of the same files is reused unless forced.
    """
    return _ingested(spark, base, force).select(*CLEAN_COLUMNS)


def _ingested(spark: SparkSession, base: str, force: bool = False) -> DataFrame:
    """The stored clean table, with flow_id (1..n in record_id order) numbered once."""
    store = ingest_store(spark, base)
    visible = None if force else store.visible()
    if not visible:
        raw = src.read_flow_records(spark, base)
        # Copies share record_id, so one range shuffle on it both removes
        # them and numbers the flows.
        complete = cleaning.complete_rows(raw.select(*CLEAN_COLUMNS))
        parts = data_partitions(spark, stored_bytes(spark, src.table_path(base, "flow_records")))
        clean = dense_row_number(complete, ["record_id"], "flow_id", parts, distinct=True)
        store.write_load(
            {"clean_flows": clean, "quarantine": cleaning.quarantine(raw)},
            kind="build",
        )
        visible = None
    return store.read("clean_flows", visible=visible)


def quarantine_flow_records(spark: SparkSession, base: str) -> DataFrame:
    """Rejected record_ids with the first missing column, from the table that the ingest writes."""
    _ingested(spark, base)
    return ingest_store(spark, base).read("quarantine")


def drop_incomplete_flows(spark: SparkSession, base: str) -> DataFrame:
    """Raw rows complete in the 15 used columns (time not checked, copies kept)."""
    return cleaning.incomplete_flows(src.read_flow_records(spark, base)).select(*CLEAN_COLUMNS)


def profile_table(spark: SparkSession, base: str) -> DataFrame:
    """Type and present-value count of each raw column."""
    return cleaning.profile(spark.read.parquet(src.table_path(base, "flow_records")))


# --- SQL self-checks (DuckDB dialect, tables registered under their names) ---

# Predicate: the 13 features, port and label present (NaN counts as missing).
UNTIMED_COMPLETE_SQL = """
dst_port IS NOT NULL AND label IS NOT NULL
AND flow_duration IS NOT NULL AND fwd_packets IS NOT NULL AND bwd_packets IS NOT NULL
AND fwd_bytes IS NOT NULL AND bwd_bytes IS NOT NULL
AND bytes_per_sec IS NOT NULL AND NOT isnan(bytes_per_sec)
AND packets_per_sec IS NOT NULL AND NOT isnan(packets_per_sec)
AND pkt_len_mean IS NOT NULL AND NOT isnan(pkt_len_mean)
AND pkt_len_std IS NOT NULL AND NOT isnan(pkt_len_std)
AND syn_count IS NOT NULL AND ack_count IS NOT NULL
AND down_up_ratio IS NOT NULL AND NOT isnan(down_up_ratio)
AND pkt_size_avg IS NOT NULL AND NOT isnan(pkt_size_avg)
"""

USED_COLUMNS_SQL = ", ".join(CLEAN_COLUMNS)

# Clean flows: complete rows, one per record_id (copies are identical).
CLEAN_FLOWS_SQL = f"""
SELECT DISTINCT {USED_COLUMNS_SQL}
FROM flow_records
WHERE event_ts IS NOT NULL AND {UNTIMED_COMPLETE_SQL}
"""

# Clean flows with every dimension attribute.
FLOW_ATTRIBUTES_SQL = f"""
SELECT c.*,
  CAST(hour(event_ts) AS INTEGER) AS hour,
  CAST(minute(event_ts) AS INTEGER) AS minute,
  CAST(second(event_ts) AS INTEGER) AS second,
  date_trunc('hour', event_ts) + to_minutes(CAST(minute(event_ts) // 5 * 5 AS BIGINT)) AS time_bucket,
  CASE WHEN hour(event_ts) >= 12 AND hour(event_ts) < 14 THEN 'early_afternoon'
       WHEN hour(event_ts) >= 14 AND hour(event_ts) < 16 THEN 'mid_afternoon'
       WHEN hour(event_ts) >= 16 AND hour(event_ts) < 18 THEN 'late_afternoon' END AS period,
  CASE dst_port WHEN 21 THEN 'FTP' WHEN 22 THEN 'SSH' WHEN 25 THEN 'SMTP' WHEN 53 THEN 'DNS'
       WHEN 80 THEN 'HTTP' WHEN 110 THEN 'POP3' WHEN 143 THEN 'IMAP' WHEN 443 THEN 'HTTPS'
       WHEN 3306 THEN 'MySQL' WHEN 3389 THEN 'RDP' WHEN 8080 THEN 'HTTP-Alt'
       ELSE CASE WHEN dst_port = 0 THEN 'Unknown' WHEN dst_port < 1024 THEN 'Well-Known'
                 WHEN dst_port < 49152 THEN 'Registered' ELSE 'Dynamic/Private' END END AS service_type,
  CAST(CASE WHEN dst_port < 1024 THEN 1 ELSE 0 END AS INTEGER) AS is_privileged,
  CAST(CASE WHEN label = 'BENIGN' THEN 0 ELSE 1 END AS INTEGER) AS is_attack,
  CASE WHEN label <> 'BENIGN' THEN 'attack'
       WHEN syn_count > 0 AND ack_count = 0 THEN 'syn_only'
       WHEN ack_count > 0 THEN 'established' ELSE 'other' END AS flow_type,
  CASE WHEN fwd_packets > bwd_packets THEN 'outbound_heavy' ELSE 'inbound_heavy' END AS direction
FROM ({CLEAN_FLOWS_SQL}) c
"""

# Clean flows with attributes and flow_id (rank of record_id).
NUMBERED_FLOWS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY record_id) AS BIGINT) AS flow_id, a.*
FROM ({FLOW_ATTRIBUTES_SQL}) a
"""

INGESTED_FLOWS_SQL = f"SELECT * FROM ({CLEAN_FLOWS_SQL})"

QUARANTINED_FLOWS_SQL = """
SELECT DISTINCT record_id,
  CASE WHEN event_ts IS NULL THEN 'event_ts'
       WHEN flow_duration IS NULL THEN 'flow_duration'
       WHEN fwd_packets IS NULL THEN 'fwd_packets'
       WHEN bwd_packets IS NULL THEN 'bwd_packets'
       WHEN fwd_bytes IS NULL THEN 'fwd_bytes'
       WHEN bwd_bytes IS NULL THEN 'bwd_bytes'
       WHEN bytes_per_sec IS NULL OR isnan(bytes_per_sec) THEN 'bytes_per_sec'
       WHEN packets_per_sec IS NULL OR isnan(packets_per_sec) THEN 'packets_per_sec'
       WHEN pkt_len_mean IS NULL OR isnan(pkt_len_mean) THEN 'pkt_len_mean'
       WHEN pkt_len_std IS NULL OR isnan(pkt_len_std) THEN 'pkt_len_std'
       WHEN syn_count IS NULL THEN 'syn_count'
       WHEN ack_count IS NULL THEN 'ack_count'
       WHEN down_up_ratio IS NULL OR isnan(down_up_ratio) THEN 'down_up_ratio'
       WHEN pkt_size_avg IS NULL OR isnan(pkt_size_avg) THEN 'pkt_size_avg'
       WHEN dst_port IS NULL THEN 'dst_port'
       WHEN label IS NULL THEN 'label' END AS reason
FROM flow_records
WHERE NOT (event_ts IS NOT NULL AND {complete})
""".replace("{complete}", UNTIMED_COMPLETE_SQL)

COMPLETE_ROWS_SQL = f"""
SELECT {USED_COLUMNS_SQL} FROM flow_records WHERE {UNTIMED_COMPLETE_SQL}
"""


def _profile_sql() -> str:
    parts = []
    for name, dtype in src.FLOW_RECORD_COLUMNS:
        present = (
            f"count(*) FILTER (WHERE {name} IS NOT NULL AND NOT isnan({name}))"
            if dtype.simpleString() == "double"
            else f"count({name})"
        )
        parts.append(
            f"SELECT '{name}' AS column_name, '{dtype.simpleString()}' AS data_type, "
            f"{present} AS non_null, count(*) AS row_count, "
            f"CAST({len(src.FLOW_RECORD_COLUMNS)} AS BIGINT) AS column_count FROM flow_records"
        )
    return "\nUNION ALL\n".join(parts)


# Per raw column: declared type and present values (NaN is not present).
RAW_PROFILE_SQL = _profile_sql()

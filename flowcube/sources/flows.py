"""Readers for the raw flow records and their companion tables.

Each reader declares the columns and types it needs, fails when a needed
column is missing, and otherwise lets Catalyst prune the scan to the columns
a job uses (the declared projection is pushed into the Parquet reader).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Declared schema of a raw flow record: (column, type), in table order.
FLOW_RECORD_COLUMNS = [
    ("record_id", T.LongType()),
    ("event_ts", T.TimestampNTZType()),
    ("src_ip", T.StringType()),
    ("src_port", T.IntegerType()),
    ("dst_ip", T.StringType()),
    ("dst_port", T.IntegerType()),
    ("protocol", T.IntegerType()),
    ("flow_duration", T.LongType()),
    ("fwd_packets", T.LongType()),
    ("bwd_packets", T.LongType()),
    ("fwd_bytes", T.LongType()),
    ("bwd_bytes", T.LongType()),
    ("bytes_per_sec", T.DoubleType()),
    ("packets_per_sec", T.DoubleType()),
    ("pkt_len_mean", T.DoubleType()),
    ("pkt_len_std", T.DoubleType()),
    ("fwd_pkt_len_max", T.LongType()),
    ("flow_iat_mean", T.DoubleType()),
    ("fin_count", T.LongType()),
    ("syn_count", T.LongType()),
    ("rst_count", T.LongType()),
    ("psh_count", T.LongType()),
    ("ack_count", T.LongType()),
    ("down_up_ratio", T.DoubleType()),
    ("pkt_size_avg", T.DoubleType()),
    ("init_win_bytes_fwd", T.LongType()),
    ("label", T.StringType()),
]

# The columns every flow job uses: record id, time, the 13 features, port, label.
USED_FLOW_COLUMNS = [
    "record_id",
    "event_ts",
    "dst_port",
    "flow_duration",
    "fwd_packets",
    "bwd_packets",
    "fwd_bytes",
    "bwd_bytes",
    "bytes_per_sec",
    "packets_per_sec",
    "pkt_len_mean",
    "pkt_len_std",
    "syn_count",
    "ack_count",
    "down_up_ratio",
    "pkt_size_avg",
    "label",
]

FLOW_SCORE_COLUMNS = [
    ("run_id", T.LongType()),
    ("record_id", T.LongType()),
    ("score", T.DoubleType()),
    ("predicted", T.IntegerType()),
    ("scored_at", T.TimestampNTZType()),
]

ALERT_LOG_COLUMNS = [
    ("replay_id", T.LongType()),
    ("batch_no", T.LongType()),
    ("alert_time", T.TimestampNTZType()),
    ("alert_type", T.StringType()),
    ("severity", T.StringType()),
    ("match_count", T.LongType()),
    ("details", T.StringType()),
]

MODEL_RUN_COLUMNS = [
    ("run_id", T.LongType()),
    ("model_type", T.StringType()),
    ("task", T.StringType()),
    ("params", T.StringType()),
    ("trained_at", T.TimestampNTZType()),
    ("features", T.ArrayType(T.StringType())),
]


def struct_of(columns, names=None) -> T.StructType:
    """StructType of the declared (name, type) pairs, optionally a subset."""
    wanted = None if names is None else set(names)
    return T.StructType(
        [T.StructField(n, t, True) for n, t in columns if wanted is None or n in wanted]
    )


FLOW_RECORD_SCHEMA = struct_of(FLOW_RECORD_COLUMNS)
USED_FLOW_SCHEMA = struct_of(FLOW_RECORD_COLUMNS, USED_FLOW_COLUMNS)


def read_declared(spark: SparkSession, path: str, columns, required=None) -> DataFrame:
    """Read a Parquet table and conform it to a declared schema.

    Only the footer is read to validate names; a required column that is
    missing raises ValueError.  The result carries exactly the declared
    columns with their declared types (casts are no-ops when types match).
    """
    raw = spark.read.parquet(path)
    present = set(raw.columns)
    required = [n for n, _ in columns] if required is None else list(required)
    missing = [n for n in required if n not in present]
    if missing:
        raise ValueError(f"{path}: missing required column(s) {missing}")
    cols = []
    for name, dtype in columns:
        if name in present:
            cols.append(F.col(name).cast(dtype).alias(name))
        else:
            cols.append(F.lit(None).cast(dtype).alias(name))
    return raw.select(*cols)


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_flow_records(spark: SparkSession, base: str, all_columns: bool = False) -> DataFrame:
    """Raw flow records of a data folder, with the used columns (or all)."""
    if all_columns:
        return read_declared(spark, table_path(base, "flow_records"), FLOW_RECORD_COLUMNS)
    cols = [(n, t) for n, t in FLOW_RECORD_COLUMNS if n in USED_FLOW_COLUMNS]
    return read_declared(spark, table_path(base, "flow_records"), cols)


def read_flow_scores(spark: SparkSession, base: str) -> DataFrame:
    return read_declared(spark, table_path(base, "flow_scores"), FLOW_SCORE_COLUMNS)


def read_alert_log(spark: SparkSession, base: str) -> DataFrame:
    return read_declared(spark, table_path(base, "alert_log"), ALERT_LOG_COLUMNS)


def read_model_runs(spark: SparkSession, base: str) -> DataFrame:
    return read_declared(spark, table_path(base, "model_runs"), MODEL_RUN_COLUMNS)

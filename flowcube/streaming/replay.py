"""Replay of clean flows as a stream of fixed-size windows.

Raw flow records are read as a stream and their complete rows appended to a
table, one load per micro-batch.  Once all have arrived, stream_seq numbers them
gap-free in (time_bucket, record_id) order, without redelivered copies, and
each row carries the size its window will have, so the short last window is
known too.  The numbered rows land as shuffled files.  The consumer keys state by window number with
applyInPandasWithState: each window's state holds its running counts and
at most one packet rate per flow (bounded by the window size), and the
window is emitted and its state dropped as soon as all its rows have
arrived.  Results therefore do not depend on trigger size, file order, or a
stop and restart from the checkpoint.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from flowcube import config
from flowcube.operators import windows as W
from flowcube.operators.cleaning import complete_rows
from flowcube.operators.dimensions import with_flow_attributes
from flowcube.operators.ordinals import dense_row_number
from flowcube.sources.flows import USED_FLOW_COLUMNS, USED_FLOW_SCHEMA
from flowcube.sources.store import TableStore, stored_bytes, written
from flowcube.streaming.cubes import run_cubes
from flowcube.streaming.sources import flow_stream, run_available, state_partitions

WINDOW_SCHEMA = T.StructType(
    [
        T.StructField("batch_no", T.LongType()),
        T.StructField("batch_ts", T.TimestampNTZType()),
        T.StructField("batch_flows", T.LongType()),
        T.StructField("batch_attacks", T.LongType()),
        T.StructField("mean_bytes", T.DoubleType()),
        T.StructField("mean_pkt_size", T.DoubleType()),
        T.StructField("syn_matches", T.LongType()),
        T.StructField("rate_p75", T.DoubleType()),
        T.StructField("scan_matches", T.LongType()),
    ]
)
STATE_SCHEMA = T.StructType(
    [
        T.StructField("flows", T.LongType()),
        T.StructField("attacks", T.LongType()),
        T.StructField("sum_bytes", T.DoubleType()),
        T.StructField("sum_pkt", T.DoubleType()),
        T.StructField("syn", T.LongType()),
        T.StructField("first_seq", T.LongType()),
        T.StructField("first_bucket_us", T.LongType()),
        T.StructField("size", T.LongType()),
        T.StructField("rates", T.ArrayType(T.DoubleType())),
        T.StructField("cands", T.ArrayType(T.DoubleType())),
    ]
)
ALERT_SCHEMA = T.StructType(
    [
        T.StructField("batch_no", T.LongType()),
        T.StructField("rule_no", T.IntegerType()),
        T.StructField("alert_time", T.TimestampNTZType()),
        T.StructField("alert_type", T.StringType()),
        T.StructField("severity", T.StringType()),
        T.StructField("match_count", T.LongType()),
    ]
)
# Stored bytes of staged rows per state partition. A partition's rows are sorted by window, which takes
# about 6 times their stored size in memory.
BYTES_PER_WINDOW_PARTITION = 16 * 1024 * 1024
LANDING_COLUMNS = [
    "stream_seq", "time_bucket", "hour", "service_type", "is_attack", "label",
    "dst_port", "event_ts", "bytes_per_sec", "packets_per_sec", "pkt_len_mean", "pkt_size_avg",
    "syn_count", "ack_count", "window_size", "record_id",
]


def interpolated_quantile(values: np.ndarray, q: float) -> float:
    """Linear interpolation at q * (k - 1); equal neighbours (even infinite) need no weight."""
    v = np.sort(values)
    if len(v) == 0:
        return float("nan")
    pos = q * (len(v) - 1)
    lo, hi = math.floor(pos), math.ceil(pos)
    if lo == hi or v[lo] == v[hi]:
        return float(v[lo])
    return float(v[lo] + (v[hi] - v[lo]) * (pos - lo))


def _update(key, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    (batch_no,) = key
    if state.exists:
        (flows, attacks, sum_bytes, sum_pkt, syn, first_seq, first_us, size, rates, cands) = state.get
        rates, cands = list(rates), list(cands)
    else:
        flows = attacks = syn = 0
        sum_bytes = sum_pkt = 0.0
        first_seq, first_us, size, rates, cands = None, None, None, [], []
    for pdf in batches:
        a = pdf["is_attack"].to_numpy() == 1
        flows += len(pdf)
        attacks += int(a.sum())
        sum_bytes += float(pdf["bytes_per_sec"].sum())
        sum_pkt += float(pdf["pkt_size_avg"].sum())
        syn += int((a & (pdf["syn_count"].to_numpy() > 0) & (pdf["ack_count"].to_numpy() == 0)).sum())
        rates.extend(pdf["packets_per_sec"].astype(float).tolist())
        small = a & (pdf["pkt_len_mean"].to_numpy() < config.SCAN_SMALL_PACKET)
        cands.extend(pdf.loc[small, "packets_per_sec"].astype(float).tolist())
        i = int(pdf["stream_seq"].to_numpy().argmin())
        seq = int(pdf["stream_seq"].iloc[i])
        if first_seq is None or seq < first_seq:
            first_seq = seq
            first_us = int(pd.Timestamp(pdf["time_bucket"].iloc[i]).value // 1000)
        size = int(pdf["window_size"].iloc[0])
    if flows < size:
        state.update((flows, attacks, sum_bytes, sum_pkt, syn, first_seq, first_us, size, rates, cands))
        return
    p75 = interpolated_quantile(np.asarray(rates, dtype=float), config.SCAN_RATE_QUANTILE)
    scan = int(sum(1 for c in cands if c > p75))
    state.remove()
    yield pd.DataFrame(
        {
            "batch_no": [int(batch_no)],
            "batch_ts": [pd.Timestamp(first_us * 1000)],
            "batch_flows": [flows],
            "batch_attacks": [attacks],
            "mean_bytes": [sum_bytes / flows],
            "mean_pkt_size": [sum_pkt / flows],
            "syn_matches": [syn],
            "rate_p75": [p75],
            "scan_matches": [scan],
        }
    )


def land_flows(raw: DataFrame, arrived: TableStore, checkpoint: str) -> None:
    """Append the complete rows of a raw flow stream to the arrived_flows table.

    Each micro-batch is one load under its own number, so a batch that runs
    again after a stop adds nothing twice.
    """

    def publish(batch: DataFrame, batch_id: int) -> None:
        arrived.write_load({"arrived_flows": batch}, kind="stream", load_id=batch_id + 1)

    run_available(complete_rows(raw.select(*USED_FLOW_COLUMNS)).writeStream.foreachBatch(publish), checkpoint)


def arrived_in_order(arrived: TableStore, partitions: int) -> DataFrame:
    """Arrived flows with their attributes and stream_seq; one shuffle removes copies and numbers the rest."""
    flows = with_flow_attributes(arrived.read("arrived_flows", USED_FLOW_SCHEMA))
    return dense_row_number(flows, ["time_bucket", "record_id"], "stream_seq", partitions, distinct=True)


def replay_input(view: DataFrame, size: int = config.BATCH_SIZE, total: int | None = None) -> DataFrame:
    """Replay rows with each row's window size.

    `total` is the number of rows of the whole replay; it defaults to the
    rows of `view`, and must be given when the replay lands in parts.
    """
    n = view.count() if total is None else total
    batch_no = F.floor((F.col("stream_seq") - 1) / F.lit(size))
    return view.withColumn(
        "window_size", F.least(F.lit(size).cast("long"), F.lit(n) - batch_no * F.lit(size)).cast("long")
    ).select(*LANDING_COLUMNS)


def landing_schema(spark: SparkSession, landing: str) -> T.StructType:
    return spark.read.parquet(landing).select(*LANDING_COLUMNS).schema


def run_replay(
    spark: SparkSession,
    landing: str,
    store: TableStore,
    checkpoint: str,
    size: int = config.BATCH_SIZE,
    max_files_per_trigger: int | None = None,
    partitions: int | None = None,
) -> None:
    """Consume landed replay rows: per-window stats and fired alerts, as windows close."""
    stream = flow_stream(
        spark, landing, file_glob="*.parquet", max_files_per_trigger=max_files_per_trigger,
        schema=landing_schema(spark, landing),
    )
    keyed = stream.withColumn("batch_no", F.floor((F.col("stream_seq") - 1) / F.lit(size)).cast("long"))
    closed = keyed.groupBy("batch_no").applyInPandasWithState(
        _update, WINDOW_SCHEMA, STATE_SCHEMA, "append", GroupStateTimeout.NoTimeout
    )

    def publish(batch: DataFrame, batch_id: int) -> None:
        # Reading the batch twice would run the windows' state twice.
        windows = written(batch, "closed-windows")
        store.write_load(
            {"replay_windows": windows, "fired_alerts": W.fired_alerts(windows)},
            kind="stream",
            load_id=batch_id + 1,
        )

    run_available(closed.writeStream.outputMode("append").foreachBatch(publish), checkpoint, partitions)


def replay(
    spark: SparkSession,
    raw: DataFrame,
    root: str,
    files: int,
    max_files_per_trigger: int | None = None,
) -> TableStore:
    """Take in a raw flow stream, stage it (once) in order and replay it; keeps cubes and alerts beside the window stats.

    The staged rows become visible as one load, so a crash while staging
    leaves nothing that a later run would replay twice.
    """
    staged = TableStore(spark, f"{root}/staged")
    store = TableStore(spark, f"{root}/tables")
    if not staged.is_complete():
        arrived = TableStore(spark, f"{root}/arrived")
        land_flows(raw, arrived, f"{root}/_checkpoints/arrived")
        view = arrived_in_order(arrived, files)
        staged.write_load({"replay_input": replay_input(view).repartition(files)}, kind="build", load_id=1)
    landing = staged.load_path("replay_input", *staged.visible()[-1])
    parts = state_partitions(stored_bytes(spark, landing), BYTES_PER_WINDOW_PARTITION)
    run_replay(spark, landing, store, f"{root}/_checkpoints/replay",
               max_files_per_trigger=max_files_per_trigger, partitions=parts)
    landed = flow_stream(spark, landing, file_glob="*.parquet", schema=landing_schema(spark, landing))
    run_cubes(landed, cube_store(spark, root), f"{root}/_checkpoints/cubes", partitions=parts)
    # Windows close in any order, so alerts are numbered once all have closed.
    log = alert_store(spark, root)
    if not log.is_complete():
        log.write_load({"stream_alerts": W.alert_log(read_alerts(store))}, kind="build", load_id=1)
    return store


def cube_store(spark: SparkSession, root: str) -> TableStore:
    """The live cubes that a replay keeps."""
    return TableStore(spark, f"{root}/cubes")


def alert_store(spark: SparkSession, root: str) -> TableStore:
    """The numbered alert log that a replay leaves."""
    return TableStore(spark, f"{root}/alerts")


def read_windows(store: TableStore) -> DataFrame:
    return store.read("replay_windows", WINDOW_SCHEMA)


def read_alerts(store: TableStore) -> DataFrame:
    return store.read("fired_alerts", ALERT_SCHEMA)

"""Event-time windows over a live flow feed, closed by a watermark.

Flows are grouped into 5-minute windows of their own timestamps.  The
watermark trails the newest event time by an allowed lateness; a window is
emitted once, when the watermark passes its end, and its state is dropped
then, so state stays bounded by the windows still open.  Redelivered copies
are dropped within the same watermark.  Flows later than the watermark can't
change a closed window; `with_late_flows` tells how many each window lacks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from flowcube.functions import columns as C
from flowcube.operators.cleaning import complete_rows
from flowcube.sources.flows import USED_FLOW_COLUMNS
from flowcube.sources.store import TableStore
from flowcube.streaming.sources import run_available

WINDOW_STATS_SCHEMA = T.StructType(
    [
        T.StructField("window_start", T.TimestampNTZType()),
        T.StructField("window_end", T.TimestampNTZType()),
        T.StructField("flows", T.LongType()),
        T.StructField("attacks", T.LongType()),
        T.StructField("benign", T.LongType()),
    ]
)


WIDTH = "5 minutes"


def _timed(raw: DataFrame) -> DataFrame:
    return complete_rows(raw.select(*USED_FLOW_COLUMNS)).withColumn("__ts", F.col("event_ts").cast("timestamp"))


def window_counts(raw: DataFrame, width: str = WIDTH, lateness: str = "30 minutes") -> DataFrame:
    flows = _timed(raw)
    flows = flows.withWatermark("__ts", lateness).dropDuplicatesWithinWatermark(["record_id"])
    counted = flows.groupBy(F.window("__ts", width).alias("w")).agg(
        F.count(F.lit(1)).alias("flows"),
        F.count(F.when(C.is_attack("label") == 1, F.lit(1))).alias("attacks"),
    )
    return counted.select(
        F.col("w.start").cast("timestamp_ntz").alias("window_start"),
        F.col("w.end").cast("timestamp_ntz").alias("window_end"),
        "flows",
        "attacks",
        (F.col("flows") - F.col("attacks")).alias("benign"),
    )


def run_window_counts(
    raw: DataFrame, store: TableStore, checkpoint: str, partitions: int | None = None, **kw
) -> None:
    def publish(batch: DataFrame, batch_id: int) -> None:
        store.write_load({"window_stats": batch}, kind="stream", load_id=batch_id + 1)

    writer = window_counts(raw, **kw).writeStream.outputMode("append").foreachBatch(publish)
    run_available(writer, checkpoint, partitions)


def with_late_flows(windows: DataFrame, raw: DataFrame, width: str = WIDTH) -> DataFrame:
    """Add late_flows to closed windows: flows of the raw table that came after their window had closed.

    A closed window never changes, so these are all its flows less those it
    counted, copies aside.  A window that only late flows belong to has no
    counts of its own; it is returned with zeros.
    """
    last = windows.agg(F.max("window_end")).first()[0]
    arrived = _timed(raw).select("record_id", F.window("__ts", width).alias("w")).distinct().groupBy("w").agg(
        F.count(F.lit(1)).alias("arrived")
    )
    arrived = arrived.select(
        F.col("w.start").cast("timestamp_ntz").alias("window_start"),
        F.col("w.end").cast("timestamp_ntz").alias("window_end"),
        "arrived",
    ).where(F.col("window_end") <= F.lit(last).cast("timestamp_ntz"))
    counts = [F.coalesce(c, F.lit(0)).alias(c) for c in ("flows", "attacks", "benign")]
    late = (F.col("arrived") - F.coalesce("flows", F.lit(0))).alias("late_flows")
    return arrived.join(windows, ["window_start", "window_end"], "left").select("window_start", "window_end", *counts, late)

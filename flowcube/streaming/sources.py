"""Streaming sources with declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from flowcube.sources.flows import USED_FLOW_SCHEMA


def flow_stream(
    spark: SparkSession,
    path: str,
    file_glob: str | None = None,
    max_files_per_trigger: int | None = None,
    schema: T.StructType = USED_FLOW_SCHEMA,
) -> DataFrame:
    """A Parquet table, one file or a folder where files land, read as a stream with a declared schema."""
    reader = spark.readStream.schema(schema)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    # A stream takes a plain path for a folder, but a pattern also for a file.
    return reader.parquet(f"{path[:-1]}[{path[-1]}]")


# Input bytes per state partition when a stateful stream first starts.
BYTES_PER_STATE_PARTITION = 64 * 1024 * 1024


def state_partitions(input_bytes: int, partition_bytes: int = BYTES_PER_STATE_PARTITION) -> int:
    """State partitions for a new stateful stream, by input size.

    A stream fixes its state partitioning at its first start (later runs
    from the checkpoint keep it), so this only matters then.
    """
    return max(1, -(-int(input_bytes) // partition_bytes))


# State that outgrows memory, such as every record id seen, belongs on disk.
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def run_available(writer, checkpoint: str, partitions: int | None = None) -> None:
    """Start a query on everything available now, wait for it, and surface failures.

    `partitions` sets the state partitions of a stream starting for the
    first time, and keeps state on disk rather than in memory; the session's
    settings are restored once the query has started.
    """
    spark = SparkSession.getActiveSession()
    settings = {"spark.sql.streaming.stateStore.providerClass": ROCKSDB} if partitions else {}
    if partitions:
        settings["spark.sql.shuffle.partitions"] = str(partitions)
    previous = {key: spark.conf.get(key) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    finally:
        for key, value in previous.items():
            spark.conf.set(key, value)
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(f"streaming query failed: {query.exception()}")

"""Live cubes over a flow stream: totals, per-hour and per-service counts.

One streaming aggregation keyed by (hour, service_type, is_attack) holds at
most 24 x 15 x 2 keys, so it runs in complete mode without a watermark;
each trigger rolls it up into the three published tables and writes them as
one idempotent load (keyed by the micro-batch id) with an ingested_at time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from flowcube.functions import columns as C
from flowcube.operators.cleaning import complete_rows
from flowcube.sources.flows import USED_FLOW_COLUMNS
from flowcube.sources.store import TableStore, written
from flowcube.streaming.sources import run_available

HOUR_SCHEMA = T.StructType(
    [
        T.StructField("hour", T.IntegerType()),
        T.StructField("attack", T.LongType()),
        T.StructField("benign", T.LongType()),
        T.StructField("bytes", T.DoubleType()),
        T.StructField("ingested_at", T.TimestampType()),
    ]
)
PORT_SCHEMA = T.StructType(
    [
        T.StructField("service_type", T.StringType()),
        T.StructField("flow_count", T.LongType()),
        T.StructField("ingested_at", T.TimestampType()),
    ]
)
TOTALS_SCHEMA = T.StructType(
    [
        T.StructField("total_flows", T.LongType()),
        T.StructField("total_attacks", T.LongType()),
        T.StructField("total_benign", T.LongType()),
    ]
)


def clean_stream(raw: DataFrame) -> DataFrame:
    """Complete rows, redelivered copies dropped (state keyed by record_id)."""
    return complete_rows(raw.select(*USED_FLOW_COLUMNS)).dropDuplicates(["record_id"])


def cube_cells(flows: DataFrame) -> DataFrame:
    """Streaming aggregate of flows by (hour, service_type, is_attack)."""
    keyed = flows.select(
        C.hour_of_day("event_ts").alias("hour"),
        C.service_type("dst_port").alias("service_type"),
        C.is_attack("label").alias("is_attack"),
        "bytes_per_sec",
    )
    return keyed.groupBy("hour", "service_type", "is_attack").agg(
        F.count(F.lit(1)).alias("flows"), F.sum("bytes_per_sec").alias("bytes")
    )


def roll_up_cells(cells: DataFrame) -> dict:
    now = F.current_timestamp()
    hour = cells.groupBy("hour").agg(
        F.sum(F.when(F.col("is_attack") == 1, F.col("flows")).otherwise(0)).cast("long").alias("attack"),
        F.sum(F.when(F.col("is_attack") == 0, F.col("flows")).otherwise(0)).cast("long").alias("benign"),
        F.sum("bytes").alias("bytes"),
    ).withColumn("ingested_at", now)
    port = cells.groupBy("service_type").agg(
        F.sum("flows").cast("long").alias("flow_count")
    ).withColumn("ingested_at", now)
    totals = cells.agg(
        F.coalesce(F.sum("flows"), F.lit(0)).cast("long").alias("total_flows"),
        F.coalesce(F.sum(F.when(F.col("is_attack") == 1, F.col("flows"))), F.lit(0))
        .cast("long")
        .alias("total_attacks"),
    ).withColumn("total_benign", F.col("total_flows") - F.col("total_attacks"))
    return {"stream_olap_hour": hour, "stream_olap_port": port, "stream_totals": totals}


def run_cubes(flows: DataFrame, store: TableStore, checkpoint: str, partitions: int | None = None) -> None:
    """Maintain the three cube tables from a clean flow stream until input is consumed."""

    def publish(batch: DataFrame, batch_id: int) -> None:
        # Each table would otherwise read the stream's input again.
        store.write_load(roll_up_cells(written(batch, "cube-cells")), kind="build", load_id=batch_id + 1)

    writer = cube_cells(flows).writeStream.outputMode("complete").foreachBatch(publish)
    run_available(writer, checkpoint, partitions)


def read_cube(store: TableStore, name: str, visible=None) -> DataFrame:
    schema = {"stream_olap_hour": HOUR_SCHEMA, "stream_olap_port": PORT_SCHEMA,
              "stream_totals": TOTALS_SCHEMA}[name]
    return store.read(name, schema, visible)


def totals(spark: SparkSession, store: TableStore) -> DataFrame:
    """The stream totals; one row of zeros before any input."""
    t = read_cube(store, "stream_totals")
    if t.isEmpty():
        return spark.createDataFrame([(0, 0, 0)], TOTALS_SCHEMA)
    return t

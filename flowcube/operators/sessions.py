"""Sessions of continuous activity per source."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

PAUSE_MINUTES = 5


def activity_sessions(flows: DataFrame, minutes: int = PAUSE_MINUTES) -> DataFrame:
    """Sessions of flows (src_ip, event_ts, dst_port, dst_ip): a longer pause than `minutes` opens a new one.

    All flows of a source within one slot of that length belong together, so
    only slots are put in order: a busy source has no more of them than its
    time span allows, however many flows it has.
    """
    source = F.coalesce("src_ip", F.lit("")), F.col("src_ip").isNull()
    day = F.datediff(F.to_date("event_ts"), F.lit("1970-01-01").cast("date"))
    slot = F.floor((day * 1440 + F.hour("event_ts") * 60 + F.minute("event_ts")) / minutes)
    keyed = flows.select("*", source[0].alias("source"), source[1].alias("unknown"), slot.alias("slot"))
    slots = keyed.groupBy("source", "unknown", "slot").agg(F.min("event_ts").alias("first"), F.max("event_ts").alias("last"))
    in_time = Window.partitionBy("source", "unknown").orderBy("slot")
    pause = F.col("first") - F.lag("last").over(in_time)
    opens = F.coalesce(pause > F.expr(f"INTERVAL {minutes} MINUTES"), F.lit(True))
    numbered = slots.withColumn("opens", opens.cast("int")).withColumn("session", F.sum("opens").over(in_time))
    return (
        keyed.join(numbered.select("source", "unknown", "slot", "session"), ["source", "unknown", "slot"])
        .groupBy("source", "unknown", "session")
        .agg(
            F.min("event_ts").alias("session_start"),
            F.max("event_ts").alias("session_end"),
            F.count("*").alias("attack_flows"),
            F.count_distinct("dst_port").alias("ports"),
            F.count_distinct("dst_ip").alias("targets"),
        )
        .select(
            F.when(~F.col("unknown"), F.col("source")).alias("src_ip"),
            "session_start", "session_end", "attack_flows", "ports", "targets",
        )
    )

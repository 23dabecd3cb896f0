"""What hosts do to each other: port scans and the spread of attacks."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flowcube.operators.ordinals import running_sums
from flowcube.sources.store import written

SCAN_MINUTES = 5


def port_scans(flows: DataFrame, minutes: int = SCAN_MINUTES) -> DataFrame:
    """Most different ports that each source reached on one host within a span of `minutes`.

    `flows` has src_ip, dst_ip, dst_port and event_ts.  A span beginning at time t
    reaches a port if t lies in the `minutes` up to a flow to it.  These stretches
    are merged for each port, so the ports of a span are the stretches open at t: a
    running sum of openings less closings, over all pairs of hosts in one
    order.  Each pair's sum ends at 0, so the next one starts afresh.
    """
    span = F.expr(f"INTERVAL {minutes} MINUTES")
    pair = ["src_ip", "dst_ip"]
    # Flows to a port within one slot of that length share a stretch, however many they are.
    slot = F.window("event_ts", f"{minutes} minutes").start.alias("slot")
    slots = flows.groupBy(*pair, "dst_port", slot).agg(F.min("event_ts").alias("first"), F.max("event_ts").alias("last"))
    before = F.lag("last").over(Window.partitionBy(*pair, "dst_port").orderBy("slot"))
    stretches = slots.select(*pair, F.greatest(F.col("first") - span, before).alias("opens"), F.col("last").alias("closes"))
    both = [F.struct(F.col(end).alias("at"), F.lit(change).alias("change")) for end, change in (("opens", 1), ("closes", -1))]
    changes = stretches.select(*pair, F.inline(F.array(*both)))
    # A stretch excludes its opening and includes its closing time: flows are counted before changes.
    begins = flows.select(*pair, F.col("event_ts").alias("at"), F.lit(0).alias("change"), F.lit(False).alias("changes")).distinct()
    steps = begins.unionByName(
        changes.groupBy(*pair, "at").agg(F.sum("change").alias("change")).withColumn("changes", F.lit(True))
    )
    summed = running_sums(steps, [*pair, "at", "changes"], ["change"], prefix="open_")
    best = F.min(F.struct(-F.col("open_change"), F.col("at"), F.col("dst_ip"))).alias("best")
    peaks = summed.where("not changes").groupBy("src_ip").agg(best)
    targets = flows.select(*pair).distinct().groupBy("src_ip").agg(F.count("*").alias("targets"))
    return peaks.join(targets, "src_ip").select(
        "src_ip", (-F.col("best.col1")).alias("peak_ports"), F.col("best.at").alias("peak_start"),
        F.col("best.dst_ip").alias("peak_target"), "targets",
    )


def attack_origins(attacks: DataFrame) -> DataFrame:
    """Where the chain of first attackers of each host begins.

    `attacks` has src_ip, dst_ip and event_ts.  A host that attacked no later than it
    was attacked is an origin.  All others point to their first attacker.  In each
    round every host takes over the pointer of the one it points to, so a chain of n
    steps takes about log2(n) rounds.  Each round is stored.
    """
    attacks = attacks.where("src_ip <> dst_ip")
    sent = attacks.groupBy(F.col("src_ip").alias("host")).agg(F.min("event_ts").alias("sent_at"))
    received = attacks.groupBy(F.col("dst_ip").alias("host")).agg(F.min(F.struct("event_ts", "src_ip")).alias("first"))
    infected = F.col("first").isNotNull() & (F.col("sent_at").isNull() | (F.col("sent_at") > F.col("first.event_ts")))
    hosts = sent.join(received, "host", "full").select(
        "host",
        F.when(infected, F.col("first.src_ip")).alias("attacked_by"),
        F.when(infected, F.col("first.event_ts")).alias("attacked_at"),
    )
    chains = hosts.select("*", F.coalesce("attacked_by", "host").alias("origin"), F.col("attacked_by").isNotNull().cast("int").alias("hops"))
    chains = written(chains, "attack-chains")
    while True:
        ahead = chains.where("hops > 0").select(F.col("host").alias("origin"), F.col("origin").alias("next"), F.col("hops").alias("more"))
        if chains.join(ahead, "origin", "left_semi").isEmpty():
            return chains.select("host", "origin", "hops", "attacked_by", "attacked_at")
        further = chains.join(ahead, "origin", "left")
        chains = written(
            further.select(
                "host", "attacked_by", "attacked_at",
                F.coalesce("next", "origin").alias("origin"), (F.col("hops") + F.coalesce("more", F.lit(0))).alias("hops"),
            ),
            "attack-chains",
        )

"""Slice, dice, roll-up, drill-down, pivot and cube operators over flows.

Input is a flow table carrying the dimension attributes (see
``dimensions.with_flow_attributes``).  Every operator is one or two hash
aggregates with map-side partial aggregation, so hot keys (a port or an
attacker holding a large share of rows) are combined before the shuffle.
Anything ordered and small (ranks over periods, hours or top cells) is
ranked after aggregation, on bounded row counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flowcube.functions import period_order, round_half_up
from flowcube.operators.ordinals import dense_row_number

LEVELS = {"5min": "time_bucket", "hour": "hour", "period": "period"}


def level_column(level: str) -> str:
    try:
        return LEVELS[level]
    except KeyError:
        raise ValueError(f"unknown roll-up level {level!r}; expected one of {sorted(LEVELS)}")


def r(col, digits):
    return round_half_up(col, digits)


def _finite(col):
    c = F.col(col) if isinstance(col, str) else col
    return F.when((c != float("inf")) & (c != float("-inf")), c)


def mean(col, finite_only: bool = False):
    """Mean over all rows (one +Infinity makes it +Infinity), or over finite values only."""
    return F.avg(_finite(col)) if finite_only else F.avg(col)


def total(col, finite_only: bool = False):
    return F.sum(_finite(col)) if finite_only else F.sum(col)


def slice_attacks(flows: DataFrame) -> DataFrame:
    """Attack flows with time, port, service and key traffic measures."""
    # The label is a stored column, so this filter reaches the scan.
    return flows.filter(F.col("label") != "BENIGN").select(
        "flow_id",
        "hour",
        "time_bucket",
        "dst_port",
        "service_type",
        "bytes_per_sec",
        "packets_per_sec",
        "pkt_size_avg",
        "syn_count",
        "ack_count",
    )


def dice_attacks(
    flows: DataFrame,
    hour_start: int = 14,
    hour_end: int = 16,
    privileged_only: bool = True,
    detailed: bool = False,
    finite_only: bool = False,
) -> DataFrame:
    """Attacks in an inclusive hour range (optionally privileged ports only).

    Means run over every row unless `finite_only`, which leaves infinite
    rates out of the means (counts never change).
    """
    cond = (F.col("is_attack") == 1) & F.col("hour").between(hour_start, hour_end)
    if privileged_only:
        cond = cond & (F.col("is_privileged") == 1)
    keys = ["hour", "period", "service_type"]
    if detailed:
        keys += ["is_privileged", "flow_type"]
        names = ("avg_bytes_per_sec", "avg_syn_flags", "avg_pkt_size")
    else:
        names = ("avg_bytes_sec", "avg_syn", "avg_pkt_size")
    return (
        flows.filter(cond)
        .groupBy(*keys)
        .agg(
            F.count(F.lit(1)).alias("flow_count"),
            r(mean("bytes_per_sec", finite_only), 2).alias(names[0]),
            r(F.avg("syn_count"), 3).alias(names[1]),
            r(mean("pkt_size_avg", finite_only), 2).alias(names[2]),
        )
        .orderBy(F.desc("flow_count"), *keys)
    )


def rollup(flows: DataFrame, level: str = "hour", finite_only: bool = False) -> DataFrame:
    """One time level by attack flag: count, mean byte rate, mean packet length."""
    key = level_column(level)
    out = flows.groupBy(key, "is_attack").agg(
        F.count(F.lit(1)).alias("flow_count"),
        r(mean("bytes_per_sec", finite_only), 2).alias("avg_bytes_sec"),
        r(mean("pkt_len_mean", finite_only), 2).alias("avg_pkt_len"),
    )
    order = period_order(key) if key == "period" else F.col(key)
    return out.orderBy(order, "is_attack")


def rollup_totals(flows: DataFrame, finite_only: bool = False) -> DataFrame:
    """All three time levels in one pass (grouping sets), summed byte rate.

    One Expand plus one aggregate: the input is scanned once for the three
    levels.  grouping_id tells the levels apart, so a NULL period group is
    kept as its own row.
    """
    agg = (
        flows.groupingSets(
            [["time_bucket", "is_attack"], ["hour", "is_attack"], ["period", "is_attack"]],
            "time_bucket",
            "hour",
            "period",
            "is_attack",
        )
        .agg(
            F.grouping_id().alias("__gid"),
            F.count(F.lit(1)).alias("flow_count"),
            r(total("bytes_per_sec", finite_only), 2).alias("total_bytes_per_sec"),
            r(mean("pkt_len_mean", finite_only), 2).alias("avg_pkt_len"),
        )
    )
    # grouping_id bits over (time_bucket, hour, period, is_attack), most
    # significant first; a 0 bit means the row is grouped by that column.
    level = (
        F.when(F.col("__gid") == 6, F.lit("5min"))
        .when(F.col("__gid") == 10, F.lit("hour"))
        .when(F.col("__gid") == 12, F.lit("period"))
    )
    return agg.select(
        level.alias("level"),
        "time_bucket",
        "hour",
        "period",
        "is_attack",
        "flow_count",
        "total_bytes_per_sec",
        "avg_pkt_len",
    )


def drill_period(flows: DataFrame) -> DataFrame:
    """Attack flows per period (NULL kept), ranked busiest first."""
    agg = (
        flows.filter(F.col("is_attack") == 1)
        .groupBy("period")
        .agg(F.count(F.lit(1)).alias("attack_flows"))
    )
    # At most four rows (three periods and NULL): a global window is bounded.
    w = Window.orderBy(F.desc("attack_flows"), period_order("period"))
    return agg.withColumn("rank", F.row_number().over(w))


def _busiest_period(flows: DataFrame) -> DataFrame:
    return drill_period(flows).filter(F.col("rank") == 1).select("period")


def _attacks_in_busiest_period(flows: DataFrame) -> DataFrame:
    attacks = flows.filter(F.col("is_attack") == 1)
    busiest = _busiest_period(flows).withColumnRenamed("period", "__p")
    # One row at most: the broadcast is bounded.  NULL matches NULL.
    return attacks.join(
        F.broadcast(busiest), attacks["period"].eqNullSafe(F.col("__p")), "left_semi"
    )


def drill_hour(flows: DataFrame) -> DataFrame:
    """Attack flows and mean packet rate per hour inside the busiest period."""
    return _attacks_in_busiest_period(flows).groupBy("hour").agg(
        F.count(F.lit(1)).alias("attack_flows"),
        r(F.avg("packets_per_sec"), 2).alias("avg_pkt_per_sec"),
    )


def _busiest_cell(flows: DataFrame) -> DataFrame:
    """(period, hour, attack_flows) of the busiest hour in the busiest period."""
    per_hour = (
        _attacks_in_busiest_period(flows)
        .groupBy("period", "hour")
        .agg(F.count(F.lit(1)).alias("attack_flows"))
    )
    # At most 24 rows: a global window is bounded.
    w = Window.orderBy(F.desc("attack_flows"), "hour")
    return (
        per_hour.withColumn("__rank", F.row_number().over(w))
        .filter(F.col("__rank") == 1)
        .drop("__rank")
    )


def drill_bucket(flows: DataFrame) -> DataFrame:
    """Attack flows per 5-minute bucket inside the busiest hour."""
    attacks = flows.filter(F.col("is_attack") == 1)
    hour = _busiest_cell(flows).select("hour")
    return (
        attacks.join(F.broadcast(hour), "hour", "left_semi")
        .groupBy("time_bucket")
        .agg(
            F.count(F.lit(1)).alias("attack_flows"),
            r(F.avg("syn_count"), 3).alias("avg_syn"),
            r(F.avg("bytes_per_sec"), 2).alias("avg_bytes_sec"),
        )
    )


def busiest_members(flows: DataFrame) -> DataFrame:
    """The busiest period and, within it, the busiest hour (one row or none)."""
    return _busiest_cell(flows).select(
        F.col("period").alias("busiest_period"),
        F.col("hour").cast("int").alias("busiest_hour"),
        "attack_flows",
    )


def pivot_hour_label(flows: DataFrame) -> DataFrame:
    """Benign and attack flows per hour with the attack share in percent."""
    return (
        flows.groupBy("hour")
        .agg(
            F.count(F.when(F.col("is_attack") == 0, F.lit(1))).alias("benign_flows"),
            F.count(F.when(F.col("is_attack") == 1, F.lit(1))).alias("attack_flows"),
            F.count(F.lit(1)).alias("total_flows"),
        )
        .withColumn(
            "attack_pct",
            r(F.lit(100.0) * F.col("attack_flows") / F.col("total_flows"), 2),
        )
        .orderBy("hour")
    )


def pivot_service_metrics(flows: DataFrame) -> DataFrame:
    """Attack flows per service type with their mean measures."""
    return (
        flows.filter(F.col("is_attack") == 1)
        .groupBy("service_type")
        .agg(
            F.count(F.lit(1)).alias("flow_count"),
            r(F.avg("pkt_size_avg"), 2).alias("avg_pkt_size"),
            r(F.avg("bytes_per_sec"), 2).alias("avg_bytes_sec"),
            r(F.avg("syn_count"), 3).alias("avg_syn"),
            r(F.avg("down_up_ratio"), 3).alias("avg_downup_ratio"),
        )
        .orderBy(F.desc("flow_count"), "service_type")
    )


def top_cube_cells(flows: DataFrame, k: int = 10) -> DataFrame:
    """The k largest (period, service_type, is_attack) cells, ranked."""
    cells = flows.groupBy("period", "service_type", "is_attack").agg(
        F.count(F.lit(1)).alias("flow_count"),
        r(F.avg("bytes_per_sec"), 2).alias("avg_bytes_per_sec"),
        r(F.avg("pkt_size_avg"), 2).alias("avg_pkt_size"),
    )
    order = [F.desc("flow_count"), period_order("period"), "service_type", "is_attack"]
    top = cells.orderBy(*order).limit(k)
    # At most k rows remain, so the ranking window is bounded by k.
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order))).select(
        "rank", "period", "service_type", "is_attack", "flow_count",
        "avg_bytes_per_sec", "avg_pkt_size",
    )


def label_counts(flows: DataFrame) -> DataFrame:
    """Flows per exact label string, ranked by count then label."""
    counts = flows.groupBy("label").agg(F.count(F.lit(1)).alias("flow_count"))
    ranked = dense_row_number(counts, [F.desc("flow_count"), F.col("label")], "rank")
    return ranked.select("label", "flow_count", F.col("rank").cast("int"))


def class_balance(flows: DataFrame) -> DataFrame:
    """Attack and benign counts and shares; an empty class still has a row."""
    totals = flows.agg(
        F.count(F.when(F.col("is_attack") == 0, F.lit(1))).alias("c0"),
        F.count(F.when(F.col("is_attack") == 1, F.lit(1))).alias("c1"),
        F.count(F.lit(1)).alias("n"),
    )
    rows = F.array(
        F.struct(F.lit(0).alias("is_attack"), F.col("c0").alias("flow_count")),
        F.struct(F.lit(1).alias("is_attack"), F.col("c1").alias("flow_count")),
    )
    return totals.select(F.inline(rows), "n").select(
        "is_attack",
        "flow_count",
        r(F.try_divide(F.lit(100.0) * F.col("flow_count"), F.col("n")), 1).alias("pct"),
    )


def ports_per_service(flows: DataFrame) -> DataFrame:
    """Distinct destination ports per service type, largest first."""
    return (
        flows.select("dst_port", "service_type")
        .distinct()
        .groupBy("service_type")
        .agg(F.count(F.lit(1)).alias("port_count"))
        .orderBy(F.desc("port_count"), "service_type")
    )


def time_span(flows: DataFrame, batch_size: int = 500) -> DataFrame:
    """Flow count, first and last bucket, full batches and distinct buckets."""
    return flows.agg(
        F.count(F.lit(1)).alias("total_flows"),
        F.min("time_bucket").alias("first_bucket"),
        F.max("time_bucket").alias("last_bucket"),
        F.floor(F.count(F.lit(1)) / F.lit(batch_size)).cast("long").alias("full_batches"),
        F.count_distinct("time_bucket").alias("buckets"),
    )


def attack_series(flows: DataFrame, keys=(), minutes: int = 5) -> DataFrame:
    """Attack counts per bucket on a regular grid, zero-filled, per key.

    Each key's grid runs from its first to its last attack bucket; the grid
    has one row per step of the key's own time span, so it is bounded by
    the span, not by the number of flows.
    """
    keys = list(keys)
    counts = (
        flows.filter(F.col("is_attack") == 1)
        .groupBy(*keys, "time_bucket")
        .agg(F.count(F.lit(1)).alias("attack_count"))
    )
    spans = counts.groupBy(*keys).agg(
        F.min("time_bucket").alias("__lo"), F.max("time_bucket").alias("__hi")
    )
    grid = spans.select(
        *keys,
        F.explode(
            F.sequence("__lo", "__hi", F.expr(f"INTERVAL {minutes} MINUTES"))
        ).alias("time_bucket"),
    )
    return (
        grid.join(counts, keys + ["time_bucket"], "left")
        .select(*keys, "time_bucket", F.coalesce("attack_count", F.lit(0)).cast("long").alias("attack_count"))
    )

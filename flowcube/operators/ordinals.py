"""Gap-free ordinals and prefix sums without a single-partition window.

A plain ``row_number().over(Window.orderBy(...))`` moves every row into one
task.  Here the rows are range-partitioned on the order key instead, numbered
inside each partition, and shifted by the sizes of all earlier partitions.
The per-partition size table has one row per partition, so its broadcast is
bounded by the partition count, not by the data.

The range-partitioned rows are written to the shared folder before they are
read twice, once for the partition sizes and once for the numbering.  Both
reads then see the same partitions, also after an executor is lost.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flowcube.sources.store import written

_PID = "__pid"
_LOCAL = "__local"


def _range_partition(df: DataFrame, order_cols, num_partitions: int | None) -> DataFrame:
    """Range-partition on the order into an explicit number of ranges.

    The count defaults to the session's shuffle partitions; callers that know
    their input size (the ingest) pass a count derived from it.  An explicit
    count keeps every range its own task (adaptive execution leaves it).
    """
    spark = df.sparkSession
    parts = int(num_partitions or spark.conf.get("spark.sql.shuffle.partitions", "200"))
    return df.repartitionByRange(max(1, parts), *order_cols)


def _order_cols(order) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in order]


def dense_row_number(
    df: DataFrame, order, name: str, num_partitions: int | None = None, distinct: bool = False
) -> DataFrame:
    """Add `name` = 1..n in ascending `order` (the order must be total).

    One range shuffle, whose result is stored.
    With `distinct`, identical rows are removed first inside the same range
    partitions (equal rows share their order key, so they are co-located):
    deduplication and numbering then cost a single shuffle.
    """
    order_cols = _order_cols(order)
    ranged = _range_partition(df, order_cols, num_partitions)
    if distinct:
        ranged = ranged.distinct()
    ranged = ranged.sortWithinPartitions(*order_cols)
    ranged = written(
        ranged
        .withColumn(_PID, F.spark_partition_id())
        .withColumn(
            _LOCAL,
            F.monotonically_increasing_id() - F.shiftleft(F.col(_PID).cast("long"), 33),
        ),
        "numbered",
    )
    sizes = ranged.groupBy(_PID).agg(F.count(F.lit(1)).alias("__n"))
    offsets = sizes.select(
        _PID,
        F.coalesce(
            F.sum("__n").over(
                Window.orderBy(_PID).rowsBetween(Window.unboundedPreceding, -1)
            ),
            F.lit(0),
        ).alias("__offset"),
    )
    return (
        ranged.join(F.broadcast(offsets), _PID, "inner")
        .withColumn(name, (F.col("__offset") + F.col(_LOCAL) + 1).cast("long"))
        .drop(_PID, _LOCAL, "__offset")
    )


def running_sums(
    df: DataFrame,
    order,
    values: list[str],
    prefix: str = "cum_",
    num_partitions: int | None = None,
) -> DataFrame:
    """Add inclusive running sums of `values` in ascending `order` (total order).

    Each range partition is summed locally; the partition totals (one row per
    partition) are prefix-summed and broadcast back as offsets.
    """
    order_cols = _order_cols(order)
    ranged = _range_partition(df, order_cols, num_partitions).withColumn(_PID, F.spark_partition_id())
    ranged = written(ranged, "summed")
    w = (
        Window.partitionBy(_PID)
        .orderBy(*order_cols)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    local = ranged.select(
        "*", *[F.sum(v).over(w).alias(f"__local_{v}") for v in values]
    )
    totals = ranged.groupBy(_PID).agg(*[F.sum(v).alias(f"__tot_{v}") for v in values])
    wp = Window.orderBy(_PID).rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        _PID,
        *[
            F.coalesce(F.sum(f"__tot_{v}").over(wp), F.lit(0)).alias(f"__off_{v}")
            for v in values
        ],
    )
    out = local.join(F.broadcast(offsets), _PID, "inner")
    for v in values:
        out = out.withColumn(f"{prefix}{v}", F.col(f"__off_{v}") + F.col(f"__local_{v}"))
    return out.drop(_PID, *[f"__local_{v}" for v in values], *[f"__off_{v}" for v in values])

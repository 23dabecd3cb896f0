"""Exact and approximate quantiles of many columns at once.

Spark's exact ``percentile`` keeps every value of a group in one buffer,
which does not scale to a whole-table median.  The exact path here scans
twice.  Mergeable sketches first bracket each quantile; then only the values
inside the brackets are counted one by one, and all lower ones together.
The counts are prefix-summed in value order across range partitions, and the
values at the target ranks picked.  Only the
per-column row counts and the final quantiles (one row per column) are small
enough to reach the driver.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowcube.operators.ordinals import running_sums


def _long_values(df: DataFrame, cols) -> DataFrame:
    pairs = F.array(
        *[F.struct(F.lit(c).alias("feature"), F.col(c).cast("double").alias("value")) for c in cols]
    )
    return df.select(F.inline(pairs)).filter(F.col("value").isNotNull() & ~F.isnan("value"))


# Columns with fewer values are counted whole; the sketches are for larger ones.
SMALL_COLUMN = 100_000
BRACKET = 0.001
SKETCH_ACCURACY = 10_000


def _brackets(df: DataFrame, cols, q: float, finite_only: bool) -> dict:
    """{column: (present values, low, high)}: the quantile lies from low to high; null means unbounded."""
    inf = float("inf")
    around = [max(0.0, q - BRACKET), min(1.0, q + BRACKET)]
    wanted = []
    for i, c in enumerate(cols):
        value = F.col(c).cast("double")
        present = value.isNotNull() & ~F.isnan(value)
        if finite_only:
            present = present & (F.abs(value) != inf)
        value = F.when(present, value)
        wanted += [F.count(value).alias(f"n{i}"), F.percentile_approx(value, around, SKETCH_ACCURACY).alias(f"b{i}")]
    row = df.agg(*wanted).first()
    return {
        c: (row[f"n{i}"], *(row[f"b{i}"] if row[f"n{i}"] > SMALL_COLUMN else (None, None))) for i, c in enumerate(cols)
    }


def exact_quantiles(
    df: DataFrame, cols, q: float = 0.5, finite_only: bool = False, num_partitions=None
) -> DataFrame:
    """(feature, value): the exact, linearly interpolated q-quantile per column.

    The rank position is q * (n - 1) over the n present values (0-based);
    between two values the result is interpolated.  Infinities are ordinary
    extreme values unless `finite_only`.  A column with no values gives NULL.
    """
    cols = list(cols)
    brackets = _brackets(df, cols, q, finite_only)

    def bracketed(c: str):
        _, low, high = brackets[c]
        value = F.col(c).cast("double")
        if high is not None:
            value = F.when(value < low, float("-inf")).when(value <= high, value)
        return value.alias(c)

    sound = df
    if finite_only:
        sound = df.select(*[F.when(F.abs(F.col(c).cast("double")) != float("inf"), F.col(c)).alias(c) for c in cols])
    counts = (
        _long_values(sound.select(*[bracketed(c) for c in cols]), cols)
        .groupBy("feature", "value")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    sizes = {r.feature: int(r.total) for r in counts.groupBy("feature").agg(F.sum("n").alias("total")).collect()}
    # The running count below runs over (feature, value) order, so each
    # feature's ranks are shifted by the counts of the features before it.
    offsets, acc = {}, 0
    for c in sorted(sizes):
        offsets[c] = acc
        acc += sizes[c]
    targets = []
    for c in cols:
        n = brackets[c][0]
        if n == 0:
            targets.append((c, None, None, 0.0))
            continue
        pos = q * (n - 1)
        lo, hi = math.floor(pos), math.ceil(pos)
        targets.append((c, offsets[c] + lo, offsets[c] + hi, pos - lo))
    spark = df.sparkSession
    target_df = spark.createDataFrame(
        targets, "feature string, lo long, hi long, frac double"
    )
    cum = running_sums(counts, ["feature", "value"], ["n"], num_partitions=num_partitions)
    # One row per column in the target table: the broadcast is bounded by
    # the number of columns.
    hit = cum.join(F.broadcast(target_df), "feature").select(
        "feature",
        "frac",
        F.when(
            (F.col("cum_n") - F.col("n") <= F.col("lo")) & (F.col("lo") < F.col("cum_n")),
            F.col("value"),
        ).alias("v_lo"),
        F.when(
            (F.col("cum_n") - F.col("n") <= F.col("hi")) & (F.col("hi") < F.col("cum_n")),
            F.col("value"),
        ).alias("v_hi"),
    ).filter(F.col("v_lo").isNotNull() | F.col("v_hi").isNotNull())
    picked = hit.groupBy("feature").agg(
        F.max("v_lo").alias("v_lo"), F.max("v_hi").alias("v_hi"), F.first("frac").alias("frac")
    )
    value = F.when(
        (F.col("frac") == 0) | (F.col("v_lo") == F.col("v_hi")), F.col("v_lo")
    ).otherwise(F.col("v_lo") + (F.col("v_hi") - F.col("v_lo")) * F.col("frac"))
    return target_df.select("feature").join(picked, "feature", "left").select(
        "feature", value.alias("value")
    )


def quantile_map(df: DataFrame, cols, q: float = 0.5, finite_only: bool = False) -> dict:
    """Exact quantiles as {column: value} (one scalar per column reaches the driver)."""
    return {r.feature: r.value for r in exact_quantiles(df, cols, q, finite_only).collect()}


def approx_quantiles(df: DataFrame, cols, q: float = 0.5, rank_error: float = 0.001) -> DataFrame:
    """(feature, value): q-quantile per column within rank_error * n of the exact rank.

    One pass of mergeable quantile sketches (percentile_approx), whose
    accuracy parameter bounds the rank error by n / accuracy.
    """
    accuracy = int(math.ceil(1.0 / rank_error)) * 2
    row = df.agg(
        *[F.percentile_approx(F.col(c).cast("double"), q, accuracy).alias(c) for c in cols]
    )
    pairs = F.array(*[F.struct(F.lit(c).alias("feature"), F.col(c).alias("value")) for c in cols])
    return row.select(F.inline(pairs))

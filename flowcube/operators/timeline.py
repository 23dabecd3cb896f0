"""Synthetic event times for untimed flows, in record order over a fixed span."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowcube.operators.ordinals import dense_row_number


def slot_start(i: Column, n: int, span: int) -> Column:
    """floor(i * span / n), exact for any number of rows: the product needs more than 64 bits."""
    product = i.cast("decimal(19,0)") * F.lit(span).cast("decimal(18,0)")
    return F.call_function("div", product, F.lit(max(n, 1)).cast("decimal(19,0)"))


def synthetic_times(
    df: DataFrame,
    start: str,
    hours: int,
    seed: int,
    key: str = "record_id",
    name: str = "synthetic_ts",
    num_partitions: int | None = None,
) -> DataFrame:
    """(key, name): the i-th of n rows by key gets a time in [start + iS/n, start + (i+1)S/n).

    S is the span in microseconds; the position inside a row's slot comes
    from a seeded hash of its key, so reruns agree and times never decrease
    as the key rises.  One range shuffle numbers the rows; only n reaches
    the driver.
    """
    n = df.count()
    span = hours * 3600 * 1_000_000
    numbered = dense_row_number(df.select(key), [key], "__i", num_partitions)
    lo, hi = slot_start(F.col("__i") - 1, n, span), slot_start(F.col("__i"), n, span)
    # Uniform draw in [0, 1) from a 53-bit slice of a seeded 64-bit hash.
    u = F.xxhash64(F.lit(seed), F.col(key)).bitwiseAND(F.lit((1 << 53) - 1)) / F.lit(float(1 << 53))
    offset = (lo + F.floor(u * (hi - lo))).cast("long")
    return numbered.select(
        key, F.timestamp_add("MICROSECOND", offset, F.lit(start).cast("timestamp_ntz")).alias(name)
    )

"""Top-k per group without pulling a whole group into one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def top_k_per_group(
    df: DataFrame,
    group_cols,
    order_cols,
    k: int,
    rank_col: str = "__rank",
    salt_buckets: int = 64,
) -> DataFrame:
    """The first k rows of each group in `order_cols` order, with their rank.

    Two stages: each group is first split into `salt_buckets` sub-groups by
    a hash of the whole row and cut to k rows per sub-group, then the at
    most k * salt_buckets survivors of a group are ranked together.  A hot
    group is therefore sorted by many tasks, never by one.  `order_cols`
    should be a total order within a group for a deterministic result.
    """
    group_cols = list(group_cols)
    salt = F.pmod(F.xxhash64(*[F.col(c) for c in df.columns]), F.lit(salt_buckets))
    salted = df.withColumn("__salt", salt)
    w1 = Window.partitionBy(*group_cols, "__salt").orderBy(*order_cols)
    stage1 = salted.withColumn("__r1", F.row_number().over(w1)).filter(F.col("__r1") <= k)
    w2 = Window.partitionBy(*group_cols).orderBy(*order_cols)
    return (
        stage1.drop("__salt", "__r1")
        .withColumn(rank_col, F.row_number().over(w2))
        .filter(F.col(rank_col) <= k)
    )

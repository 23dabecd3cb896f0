"""How far distributions of features have moved between two sets of flows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowcube.operators.ordinals import running_sums


def feature_drift(flows: DataFrame, features: list[str], is_new: str, num_partitions: int | None = None) -> DataFrame:
    """Two-sample Kolmogorov-Smirnov distance of each feature between old flows and those where `is_new` holds.

    Values are counted first, so a common one is a single row, and the counts
    are summed up in order of value over range partitions.  No feature may be null.
    """
    spark = flows.sparkSession
    new = F.col(is_new).cast("int")
    sizes = flows.agg(F.coalesce(F.sum(1 - new), F.lit(0)).alias("trained"), F.coalesce(F.sum(new), F.lit(0)).alias("new")).first()
    values = F.inline(F.array(*(F.struct(F.lit(i).alias("number"), F.col(c).cast("double").alias("value")) for i, c in enumerate(features))))
    counts = flows.select(new.alias("new"), values).groupBy("number", "value")
    counts = counts.agg(F.sum(1 - F.col("new")).alias("trained"), F.sum("new").alias("new"))
    sums = running_sums(counts, ["number", "value"], ["trained", "new"], num_partitions=num_partitions)

    def share(side: str) -> Column:
        # Each feature before this one has added all flows of the side.
        return (F.col(f"cum_{side}") - F.col("number") * sizes[side]) / F.lit(sizes[side])

    gaps = sums.groupBy("number").agg(F.max(F.abs(share("trained") - share("new"))).alias("drift"))
    names = spark.createDataFrame(list(enumerate(features)), "number int, feature string")
    known = F.when(F.lit(min(sizes) > 0), F.col("drift")).alias("drift")
    return names.join(gaps, "number", "left").select(
        "feature", known, F.lit(sizes["trained"]).cast("long").alias("trained_flows"), F.lit(sizes["new"]).cast("long").alias("new_flows")
    )

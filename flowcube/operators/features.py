"""Feature preparation: median imputation, standardisation, discretisation."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowcube import config


def impute_non_finite(df: DataFrame, medians: dict, features=config.FEATURES) -> DataFrame:
    """Replace +/-Infinity (and NULL/NaN) in double features by the given medians."""
    out = {}
    types = dict(df.dtypes)
    for c in features:
        if types.get(c) not in ("double", "float"):
            continue
        m = medians.get(c)
        col = F.col(c)
        bad = col.isNull() | F.isnan(col) | (col == float("inf")) | (col == float("-inf"))
        out[c] = F.when(bad, F.lit(m).cast("double")).otherwise(col)
    return df.withColumns(out)


def scaler_params(df: DataFrame, features=config.FEATURES) -> dict:
    """Population mean and deviation per feature (deviation 0 becomes 1).

    One aggregation pass; 2 x 13 scalars reach the driver.
    """
    row = df.agg(
        *[F.avg(F.col(c).cast("double")).alias(f"mu_{c}") for c in features],
        *[F.stddev_pop(F.col(c).cast("double")).alias(f"sd_{c}") for c in features],
    ).first()
    params = {}
    for c in features:
        sd = row[f"sd_{c}"]
        params[c] = (row[f"mu_{c}"], sd if sd not in (None, 0.0) else 1.0)
    return params


def standardize(df: DataFrame, params: dict, keep=("record_id",)) -> DataFrame:
    """(x - mu) / s per feature, as doubles."""
    return df.select(
        *keep,
        *[
            ((F.col(c).cast("double") - F.lit(mu)) / F.lit(sd)).alias(c)
            for c, (mu, sd) in params.items()
        ],
    )


# Items of a flow transaction, in item order: (name, test against medians).
ITEM_NAMES = [
    "high_SYN",
    "low_ACK",
    "high_pkt_rate",
    "small_packets",
    "short_duration",
    "low_bytes",
    "high_fwd_pkts",
    "ATTACK",
]
MEDIAN_FEATURES = ["packets_per_sec", "pkt_len_mean", "flow_duration", "bytes_per_sec", "fwd_packets"]


def discretize(df: DataFrame, medians: dict, attack: str = "is_attack") -> DataFrame:
    """(record_id, items): the names of the eight tests a flow passes, in item order."""
    m = {k: F.lit(v).cast("double") for k, v in medians.items()}
    tests = [
        F.col("syn_count") > 0,
        F.col("ack_count") == 0,
        F.col("packets_per_sec") > m["packets_per_sec"],
        F.col("pkt_len_mean") < m["pkt_len_mean"],
        F.col("flow_duration") < m["flow_duration"],
        F.col("bytes_per_sec") < m["bytes_per_sec"],
        F.col("fwd_packets") > m["fwd_packets"],
        F.col(attack) == 1,
    ]
    items = F.array_compact(
        F.array(*[F.when(t, F.lit(name)) for name, t in zip(ITEM_NAMES, tests)])
    )
    return df.select("record_id", items.alias("items"))

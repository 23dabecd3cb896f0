"""Seeded sampling: exact-size uniform samples and stratified splits."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def uniform_hash(key: str, seed: int, salt: int = 0):
    """A reproducible draw in [0, 1) per key, from a seeded 64-bit hash."""
    h = F.xxhash64(F.lit(seed), F.lit(salt), F.col(key))
    return h.bitwiseAND(F.lit((1 << 53) - 1)) / F.lit(float(1 << 53))


def sample_exact(df: DataFrame, k: int, seed: int = 42, key: str = "record_id") -> DataFrame:
    """Exactly min(k, n) rows, uniformly without replacement, fixed by the seed.

    Rows are ordered by a seeded hash of their key; the first k are kept.
    A threshold on the hash first cuts the input to slightly more than k
    rows, so the final ordering and limit run over about k rows instead of
    sorting the whole table.
    """
    n = df.count()
    u = uniform_hash(key, seed)
    with_u = df.withColumn("__u", u)
    if n <= k:
        return with_u.drop("__u")
    # Expected k * (1 + slack) rows under the threshold; grow it if short.
    frac = min(1.0, (k + 10 * math.sqrt(k) + 100) / n)
    while True:
        cut = with_u.filter(F.col("__u") < F.lit(frac))
        if frac >= 1.0 or cut.count() >= k:
            break
        frac = min(1.0, frac * 1.5)
    return cut.orderBy("__u", key).limit(k).drop("__u")


# Bins of a hash histogram, and the rows of a bin that are few enough to look at one by one.
HASH_BITS = 53
BIN_BITS = 13
FEW_ROWS = 1_000


def _last_of_share(df: DataFrame, label: str, key: str, quotas: dict) -> dict:
    """The (hash, key) of each class's quota-th row in that order.

    Histograms of __hash close in on it, so no rows are sorted or moved: two
    passes settle a million million rows.  At most 2^BIN_BITS counts a class reach
    the driver.
    """
    low, before, bits = dict.fromkeys(quotas, 0), dict.fromkeys(quotas, 0), HASH_BITS
    while True:
        in_range = F.lit(False)
        for c in quotas:
            in_range |= F.col(label).eqNullSafe(F.lit(c)) & (F.shiftright("__hash", bits) == F.lit(low[c] >> bits))
        rest = df.filter(in_range)
        if bits == 0 or max(r["n"] for r in rest.groupBy(label).agg(F.count(F.lit(1)).alias("n")).collect()) <= FEW_ROWS:
            break
        bits = max(bits - BIN_BITS, 0)
        bins = rest.groupBy(label, F.shiftright("__hash", bits).alias("bin")).agg(F.count(F.lit(1)).alias("n"))
        settled = set()
        for r in sorted(bins.collect(), key=lambda r: r["bin"]):
            c = r[label]
            if c not in settled and before[c] + r["n"] < quotas[c]:
                before[c] += r["n"]
            elif c not in settled:
                low[c] = r["bin"] << bits
                settled.add(c)
    last = {}
    counts = rest.groupBy(label, "__hash", key).agg(F.count(F.lit(1)).alias("n")).collect()
    for r in sorted(counts, key=lambda r: (r["__hash"], r[key])):
        if before[r[label]] < quotas[r[label]]:
            before[r[label]] += r["n"]
            last[r[label]] = (r["__hash"], r[key])
    return last


def stratified_split(
    df: DataFrame, label: str, test_fraction: float = 0.2, seed: int = 42, key: str = "record_id"
) -> DataFrame:
    """Adds split = 'test' for round(test_fraction * n_c) rows of each class, else 'train'.

    A class's test rows are the first by a seeded hash of their key, up to an
    exact threshold, so the split is an expression on each row.  Rows that share a
    key stay on one side.
    """
    hashed = df.withColumn("__hash", (uniform_hash(key, seed, 1) * F.lit(float(1 << HASH_BITS))).cast("long"))
    sizes = {r[label]: r["n"] for r in df.groupBy(label).agg(F.count(F.lit(1)).alias("n")).collect()}
    quotas = {c: q for c, n in sizes.items() if (q := math.floor(test_fraction * n + 0.5))}
    in_test = F.lit(False)
    if quotas:
        for c, (last_hash, last_key) in _last_of_share(hashed, label, key, quotas).items():
            first = (F.col("__hash") < last_hash) | ((F.col("__hash") == last_hash) & (F.col(key) <= F.lit(last_key)))
            in_test |= F.col(label).eqNullSafe(F.lit(c)) & first
    return hashed.withColumn("split", F.when(in_test, "test").otherwise("train")).drop("__hash")

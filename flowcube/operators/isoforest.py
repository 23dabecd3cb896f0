"""Isolation forest (Liu, Ting and Zhou, ICDM 2008) on Spark.

Fitting: each tree draws its psi rows from all rows by its own seeded hash,
and the trees are grown in parallel, one pandas group per tree.  The fitted forest is a node table of at most
trees * (2 * psi - 1) rows: a model with a size bound that does not grow
with the data, which is what gets broadcast for scoring.  Scoring runs as
vectorised NumPy over Arrow batches on every row.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

EULER_GAMMA = 0.5772156649

NODE_SCHEMA = T.StructType(
    [
        T.StructField("tree", T.IntegerType()),
        T.StructField("node", T.IntegerType()),
        T.StructField("feature", T.IntegerType()),
        T.StructField("threshold", T.DoubleType()),
        T.StructField("left", T.IntegerType()),
        T.StructField("right", T.IntegerType()),
        T.StructField("size", T.LongType()),
        T.StructField("depth", T.IntegerType()),
    ]
)


def average_path(m):
    """c(m): mean path length of an unsuccessful search in a binary tree of m points."""
    m = np.asarray(m, dtype=float)
    out = np.zeros_like(m)
    big = m > 2
    out[big] = 2.0 * (np.log(m[big] - 1.0) + EULER_GAMMA) - 2.0 * (m[big] - 1.0) / m[big]
    out[m == 2] = 1.0
    return out


def grow_tree(X: np.ndarray, rng: np.random.Generator, max_depth: int):
    """One isolation tree as flat node arrays (feature -1 marks a leaf)."""
    feature, threshold, left, right, size, depth = [], [], [], [], [], []

    def new_node(n, d):
        feature.append(-1)
        threshold.append(0.0)
        left.append(-1)
        right.append(-1)
        size.append(n)
        depth.append(d)
        return len(feature) - 1

    stack = [(new_node(len(X), 0), np.arange(len(X)))]
    while stack:
        node, rows = stack.pop()
        d = depth[node]
        if d >= max_depth or len(rows) <= 1:
            continue
        sub = X[rows]
        lo, hi = sub.min(axis=0), sub.max(axis=0)
        usable = np.flatnonzero(hi > lo)
        if usable.size == 0:
            continue
        f = int(rng.choice(usable))
        t = float(rng.uniform(lo[f], hi[f]))
        go_left = sub[:, f] < t
        lrows, rrows = rows[go_left], rows[~go_left]
        feature[node], threshold[node] = f, t
        left[node] = new_node(len(lrows), d + 1)
        right[node] = new_node(len(rrows), d + 1)
        stack.append((left[node], lrows))
        stack.append((right[node], rrows))
    return feature, threshold, left, right, size, depth


def _fit_group(features, psi, seed):
    max_depth = int(math.ceil(math.log2(max(psi, 2))))

    def fit(pdf: pd.DataFrame) -> pd.DataFrame:
        tree = int(pdf["tree"].iloc[0])
        X = pdf.sort_values("record_id")[features].to_numpy(dtype=float)
        rng = np.random.default_rng([seed, tree])
        f, t, l, r, s, d = grow_tree(X, rng, max_depth)
        n = len(f)
        return pd.DataFrame(
            {
                "tree": np.full(n, tree, dtype=np.int32),
                "node": np.arange(n, dtype=np.int32),
                "feature": np.asarray(f, dtype=np.int32),
                "threshold": np.asarray(t, dtype=float),
                "left": np.asarray(l, dtype=np.int32),
                "right": np.asarray(r, dtype=np.int32),
                "size": np.asarray(s, dtype=np.int64),
                "depth": np.asarray(d, dtype=np.int32),
            }
        )

    return fit


def fit_forest(
    rows: DataFrame, features, trees: int = 100, psi: int = 256, seed: int = 42, key: str = "record_id"
):
    """Fit on `rows` (already filtered and scaled); returns (node table, psi used)."""
    n = rows.count()
    if n == 0:
        raise ValueError("cannot fit an isolation forest on no rows")
    psi = min(psi, n)
    # Every tree draws from all rows: a row is a candidate where its draw for the tree is
    # low enough, which leaves each tree a few more than psi rows to pick the lowest from.
    share = min(1.0, (psi + 8 * math.sqrt(psi) + 16) / n)

    def draw(tree: Column) -> Column:
        bits = F.xxhash64(F.lit(seed), tree, F.col(key)).bitwiseAND(F.lit((1 << 53) - 1))
        return F.struct(tree.alias("tree"), (bits / F.lit(float(1 << 53))).alias("draw"))

    draws = F.filter(F.transform(F.sequence(F.lit(0), F.lit(trees - 1)), draw), lambda d: d["draw"] < share)
    candidates = rows.select(key, *features, F.inline(draws))
    w = Window.partitionBy("tree").orderBy("draw", key)
    sample = candidates.withColumn("__r", F.row_number().over(w)).filter(F.col("__r") <= psi)
    nodes = sample.groupBy("tree").applyInPandas(_fit_group(list(features), psi, seed), NODE_SCHEMA)
    return nodes, psi


def forest_arrays(node_rows) -> list:
    """Per tree: (feature, threshold, left, right, leaf path length) arrays."""
    by_tree = {}
    for r in node_rows:
        by_tree.setdefault(r["tree"], []).append(r)
    forest = []
    for tree in sorted(by_tree):
        rows = sorted(by_tree[tree], key=lambda r: r["node"])
        feature = np.array([r["feature"] for r in rows], dtype=np.int64)
        threshold = np.array([r["threshold"] for r in rows], dtype=float)
        left = np.array([r["left"] for r in rows], dtype=np.int64)
        right = np.array([r["right"] for r in rows], dtype=np.int64)
        size = np.array([r["size"] for r in rows], dtype=float)
        depth = np.array([r["depth"] for r in rows], dtype=float)
        leaf_len = depth + average_path(size)
        forest.append((feature, threshold, left, right, leaf_len))
    return forest


def path_lengths(X: np.ndarray, forest) -> np.ndarray:
    """Mean path length of each row over the forest (vectorised per tree)."""
    total = np.zeros(len(X))
    rows = np.arange(len(X))
    for feature, threshold, left, right, leaf_len in forest:
        node = np.zeros(len(X), dtype=np.int64)
        active = feature[node] >= 0
        while active.any():
            idx = rows[active]
            f = feature[node[idx]]
            go_left = X[idx, f] < threshold[node[idx]]
            node[idx] = np.where(go_left, left[node[idx]], right[node[idx]])
            active = feature[node] >= 0
        total += leaf_len[node]
    return total / max(len(forest), 1)


def score(df: DataFrame, forest_rows, psi: int, features, keep=("record_id",)) -> DataFrame:
    """Adds anomaly_score = -2^(-E(h) / c(psi)) to each row."""
    spark = df.sparkSession
    forest = spark.sparkContext.broadcast(forest_arrays(forest_rows))
    norm = float(average_path(np.array([psi]))[0]) or 1.0
    features = list(features)
    keep = list(keep)
    schema = T.StructType(
        [f for f in df.select(*keep).schema.fields] + [T.StructField("anomaly_score", T.DoubleType())]
    )

    def run(batches):
        trees = forest.value
        for pdf in batches:
            X = pdf[features].to_numpy(dtype=float)
            h = path_lengths(X, trees)
            out = pdf[keep].copy()
            out["anomaly_score"] = -np.power(2.0, -h / norm)
            yield out

    return df.select(*keep, *features).mapInPandas(run, schema)

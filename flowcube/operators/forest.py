"""Random forest for two classes, grown on Spark level by level.

Features are cut into bins once, so a training row takes a byte per feature.
Each level is one pass over the rows: every partition adds up the class counts
of its rows by tree, node, candidate feature and bin; these are summed per group
of nodes, where the best splits are found.  Only the chosen splits, which are the
model, reach the driver.
"""

from __future__ import annotations

import math
import zlib

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

BINS = 64
# Nodes whose counts are summed in one group.
NODES_PER_GROUP = 64
# Rows whose counts are added up at once, and the weight that keeps their positive ones apart in one sum.
ROWS_AT_ONCE = 1 << 18
_POSITIVE = float(1 << 26)
NODE_SCHEMA = (
    "tree int, node int, feature int, bin int, left int, rows double, positives double, gain double"
)
_SPLIT_SCHEMA = (
    "tree int, slot int, feature int, bin int, gain double, left_rows double, left_positives double, "
    "rows double, positives double"
)
# Draws with replacement leave a row in a tree's sample 0, 1, 2... times: a Poisson number of mean 1.
_DRAWS = np.searchsorted(
    np.cumsum([math.exp(-1) / math.factorial(k) for k in range(9)]), (np.arange(1 << 16) + 0.5) / (1 << 16)
).astype(np.uint8)


def bin_edges(rows: DataFrame, features: list[str]) -> list[np.ndarray]:
    """Upper edges of each feature's bins: its distinct quantiles."""
    shares = [i / BINS for i in range(1, BINS)]
    found = rows.agg(*(F.percentile_approx(F.col(c).cast("double"), shares, 2000).alias(c) for c in features)).first()
    return [np.unique(np.asarray(found[c], dtype=float)) for c in features]


def binned(columns, edges: list[np.ndarray]) -> np.ndarray:
    """The bin of each value, a row for each feature; bin b holds values above edge b - 1 and up to edge b."""
    return np.stack([np.searchsorted(e, np.asarray(c, dtype=float)) for c, e in zip(columns, edges)]).astype(np.uint8)


def binned_blocks(rows: DataFrame, features: list[str], label: str, key: str, edges: list[np.ndarray]) -> DataFrame:
    """Training rows in blocks of an Arrow batch each: bins and labels as bytes, and a number made from the keys."""

    def pack(batches):
        for pdf in batches:
            if len(pdf):
                bins = binned([pdf[c] for c in features], edges)
                labels, number = pdf[label].to_numpy(np.uint8), zlib.crc32(pdf[key].to_numpy().tobytes())
                yield pd.DataFrame({"number": [number], "bins": [bins.tobytes()], "labels": [labels.tobytes()]})

    return rows.select(key, *features, label).mapInPandas(pack, "number long, bins binary, labels binary")


def _at(values: np.ndarray, places: np.ndarray) -> np.ndarray:
    """Values at places that are all within bounds; checking them would take most of the time."""
    return values.take(places, mode="clip")


class _Tree:
    """A tree in arrays; a leaf leads to itself."""

    def __init__(self, feature, bin_, left):
        self.feature = np.asarray(feature, dtype=np.int64)
        self.bin = np.asarray(bin_, dtype=np.uint8)
        self.left = np.asarray(left, dtype=np.int64)

    def leaves(self, bins: np.ndarray, n: int, rows: np.ndarray, depth: int) -> np.ndarray:
        """The node that each of the given rows, of n in all, reaches after so many steps."""
        if not depth:
            return np.zeros(len(rows), dtype=np.int64)
        start = self.feature * n
        node = self.left[0] + (_at(bins[start[0] : start[0] + n], rows) > self.bin[0])
        for _ in range(depth - 1):
            place = _at(start, node)
            place += rows
            right = _at(bins, place) > _at(self.bin, node)
            node = _at(self.left, node)
            node += right
        return node


def _count_classes(blocks: DataFrame, level, depth: int, seed: int) -> DataFrame:
    """Class counts of a level's nodes in every partition, by candidate feature and bin."""

    def count(batches):
        # The rows of a partition take a byte per feature here, and are read once for all trees.
        blocks = []
        for pdf in batches:
            for number, bins, labels in zip(pdf["number"], pdf["bins"], pdf["labels"]):
                blocks.append((number, np.frombuffer(bins, np.uint8), np.frombuffer(labels, np.uint8)))
        if not blocks:
            return
        few = next(iter(level.value.values()))[2].shape[1]
        room = max(ROWS_AT_ONCE, *(len(labels) for *_, labels in blocks))
        cells, weights = np.empty((few, room), dtype=np.int64), np.empty(room)
        weight_of_class = np.array([1.0, 1.0 + _POSITIVE])

        def add_up(counts, n):
            for j in range(few):
                sums = np.bincount(cells[j, :n], weights[:n], counts.shape[2])
                positives = np.floor(sums / _POSITIVE)
                counts[0, j] += sums - positives * _POSITIVE
                counts[1, j] += positives

        for t, (tree, slots, candidates) in level.value.items():
            counts = np.zeros((2, few, len(candidates) * BINS))
            by_place, waiting = np.ascontiguousarray(candidates.T), 0
            for number, bins, labels in blocks:
                n = len(labels)
                draws = np.random.SFC64([seed, t, number]).random_raw(n // 4 + 1).view(np.uint16)[:n]
                times = _at(_DRAWS, draws)
                rows = np.flatnonzero(times > 0)
                slot = _at(slots, tree.leaves(bins, n, rows, depth))
                if slot.min(initial=0) < 0:
                    rows, slot = rows[slot >= 0], slot[slot >= 0]
                if waiting + len(rows) > room:
                    add_up(counts, waiting)
                    waiting = 0
                new = slice(waiting, waiting + len(rows))
                np.multiply(_at(times, rows), _at(weight_of_class, _at(labels, rows)), out=weights[new])
                first, starts = slot * BINS, by_place * n
                for j in range(few):
                    place = _at(starts[j], slot)
                    place += rows
                    np.add(first, _at(bins, place), out=cells[j, new])
                waiting = new.stop
            add_up(counts, waiting)
            size = NODES_PER_GROUP * BINS
            for group, i in enumerate(range(0, counts.shape[2], size)):
                part = counts[:, :, i : i + size].astype(np.int32)
                if part.any():
                    yield pd.DataFrame({"tree": [t], "group": [group], "counts": [part.tobytes()]})

    return blocks.mapInPandas(count, "tree int, group int, counts binary")


def _gini(positives, rows):
    share = positives / np.maximum(rows, 1)
    return 2 * share * (1 - share)


def _best_splits(level):
    def best(pdf: pd.DataFrame) -> pd.DataFrame:
        number, group = int(pdf["tree"].iloc[0]), int(pdf["group"].iloc[0])
        candidates = level.value[number][2][group * NODES_PER_GROUP : (group + 1) * NODES_PER_GROUP]
        total = sum(np.frombuffer(c, dtype=np.int32).astype(np.int64) for c in pdf["counts"])
        counts = total.reshape(2, candidates.shape[1], len(candidates), BINS).swapaxes(1, 2)
        below = counts.cumsum(axis=3).astype(float)
        rows, positives = below[0, :, :1, -1:], below[1, :, :1, -1:]
        left, left_positives = below
        right, right_positives = rows - left, positives - left_positives
        inner = (left * _gini(left_positives, left) + right * _gini(right_positives, right)) / np.maximum(rows, 1)
        gain = np.where((left > 0) & (right > 0), _gini(positives, rows) - inner, -1.0).reshape(len(candidates), -1)
        at = gain.argmax(axis=1)
        nodes, j, b = np.arange(len(candidates)), at // BINS, at % BINS
        return pd.DataFrame(
            {
                "tree": number, "slot": group * NODES_PER_GROUP + nodes, "feature": candidates[nodes, j], "bin": b,
                "gain": gain[nodes, at], "left_rows": left[nodes, j, b], "left_positives": left_positives[nodes, j, b],
                "rows": rows[:, 0, 0], "positives": positives[:, 0, 0],
            }
        )

    return best


def grow_forest(
    blocks: DataFrame, n_features: int, trees: int = 100, depth: int = 12, seed: int = 42
) -> pd.DataFrame:
    """Grow the trees on binned blocks; returns their nodes (NODE_SCHEMA).

    Each tree sees a sample of all rows drawn with replacement, and each node
    chooses among the square root of the number of features, rounded up.
    """
    spark = blocks.sparkSession
    draw = np.random.default_rng(seed)
    few = math.ceil(math.sqrt(n_features))
    # Of each node: feature, bin, left child, rows, positives, gain.
    nodes = {t: [[0, BINS, 0, 0.0, 0.0, 0.0]] for t in range(trees)}
    growing = {t: [0] for t in range(trees)}
    for level_depth in range(depth):
        level = {}
        for t, open_nodes in growing.items():
            slots = np.full(len(nodes[t]), -1)
            slots[open_nodes] = np.arange(len(open_nodes))
            candidates = draw.permuted(np.tile(np.arange(n_features), (len(open_nodes), 1)), axis=1)[:, :few]
            level[t] = (_Tree(*zip(*(node[:3] for node in nodes[t]))), slots, candidates)
        shared = spark.sparkContext.broadcast(level)
        counted = _count_classes(blocks, shared, level_depth, seed)
        splits = counted.groupBy("tree", "group").applyInPandas(_best_splits(shared), _SPLIT_SCHEMA).toPandas()
        open_before, growing = growing, {}
        for s in splits.sort_values(["tree", "slot"]).itertuples():
            tree = nodes[s.tree]
            node = tree[open_before[s.tree][s.slot]]
            node[3:5] = s.rows, s.positives
            if s.gain <= 0:
                continue
            node[:3], node[5] = (s.feature, s.bin, len(tree)), s.gain
            sides = (s.left_rows, s.left_positives), (s.rows - s.left_rows, s.positives - s.left_positives)
            for rows, positives in sides:
                if 0 < positives < rows:
                    growing.setdefault(s.tree, []).append(len(tree))
                tree.append([0, BINS, len(tree), rows, positives, 0.0])
        shared.unpersist()
        if not growing:
            break
    listed = [(t, i, *node) for t, tree in nodes.items() for i, node in enumerate(tree)]
    return pd.DataFrame(listed, columns=["tree", "node", "feature", "bin", "left", "rows", "positives", "gain"])


class ForestModel:
    """A grown forest with the bin edges of its features."""

    def __init__(self, spark: SparkSession, features: list[str], edges: list[np.ndarray], nodes: pd.DataFrame):
        self.spark, self.features, self.edges = spark, features, edges
        self.nodes = nodes.sort_values(["tree", "node"])

    @classmethod
    def fit(cls, blocks: DataFrame, features, edges, trees: int, depth: int, seed: int) -> "ForestModel":
        return cls(blocks.sparkSession, features, edges, grow_forest(blocks, len(features), trees, depth, seed))

    def save(self, path: str) -> None:
        edges = [(i, name, [float(x) for x in e]) for i, (name, e) in enumerate(zip(self.features, self.edges))]
        self.spark.createDataFrame(edges, "place int, feature string, edges array<double>").write.parquet(f"{path}/edges")
        self.spark.createDataFrame(self.nodes, NODE_SCHEMA).write.parquet(f"{path}/nodes")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "ForestModel":
        edges = spark.read.parquet(f"{path}/edges").orderBy("place").collect()
        nodes = spark.read.parquet(f"{path}/nodes").toPandas()
        return cls(spark, [r.feature for r in edges], [np.array(r.edges) for r in edges], nodes)

    def importances(self) -> list[float]:
        """Each feature's share of the impurity that splits remove, as a mean over trees; they add up to 1."""
        removed = (self.nodes.gain * self.nodes.rows).groupby([self.nodes.tree, self.nodes.feature]).sum().unstack(fill_value=0.0)
        removed = removed.reindex(columns=range(len(self.features)), fill_value=0.0)
        shares = removed.div(removed.sum(axis=1).replace(0.0, 1.0), axis=0).sum()
        return (shares / (shares.sum() or 1.0)).tolist()

    def transform(self, df: DataFrame, column: str = "attack_proba") -> DataFrame:
        """Adds the mean over trees of the share of positive rows in the leaf that a row reaches."""
        trees = []
        for _, tree in self.nodes.groupby("tree"):
            share = (tree.positives / tree.rows.clip(lower=1)).to_numpy()
            depth = np.zeros(len(tree), dtype=int)
            for i, left in enumerate(tree.left):
                if left > i:
                    depth[left : left + 2] = depth[i] + 1
            trees.append((_Tree(tree.feature, tree.bin, tree.left), share, int(depth.max())))
        shared, edges = self.spark.sparkContext.broadcast(trees), self.edges

        @F.pandas_udf("double")
        def probability(*columns: pd.Series) -> pd.Series:
            n = len(columns[0])
            bins, rows = binned(columns, edges).ravel(), np.arange(n)
            total = sum(share.take(tree.leaves(bins, n, rows, depth)) for tree, share, depth in shared.value)
            return pd.Series(total / len(shared.value))

        return df.withColumn(column, probability(*self.features))

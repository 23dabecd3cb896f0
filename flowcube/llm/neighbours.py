"""Approximate nearest neighbours by multi-index hashing.

Learned rotations turn vectors into binary codes.  A code is cut into
substrings, and each substring has an index of its own.  If two codes differ in
at most r bits, they differ in at most r / m bits in one of m substrings.
Probing every index at that smaller distance therefore finds all codes within
the radius; the vectors of these are then compared exactly.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flowcube.llm.tables import read_table
from flowcube.llm.words import ragged

SUBSTRING_BITS = 16
CODE_BITS = 128
# Vectors that the rotations and the radius are learned from, whatever the table's size.
SAMPLE_ROWS = 10_000
# Vectors in a part of the index, and queries that one task searches it for.
PART_ROWS = 32_768
QUERY_ROWS = 4_096


def unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def learn_rotation(vectors: np.ndarray, seed: int, steps: int = 30) -> np.ndarray:
    """A rotation after which unit vectors lie close to the corners of a cube (iterative quantisation)."""
    size = vectors.shape[1]
    rotation = np.linalg.qr(np.random.default_rng(seed).normal(size=(size, size)))[0]
    for _ in range(steps):
        left, _, right = np.linalg.svd(np.sign(vectors @ rotation).T @ vectors)
        rotation = (left @ right).T
    return rotation


@dataclass
class BinaryCodes:
    """Learned codes and the Hamming radius that holds nearly all near neighbours."""

    rotations: np.ndarray
    radius: int

    @classmethod
    def learn(cls, sample: np.ndarray, k: int, bits: int = CODE_BITS, found: float = 0.99) -> BinaryCodes:
        """Learn from a sample; the radius holds a share `found` of the k nearest within the sample."""
        vectors = unit(sample)
        rounds = -(-bits // vectors.shape[1])
        rotations = np.concatenate([learn_rotation(vectors, seed) for seed in range(rounds)], axis=1)[:, :bits]
        codes = cls(rotations, bits)
        words = codes.encode(vectors)
        asked = np.arange(0, len(vectors), max(1, len(vectors) // 500))
        cosines = vectors[asked] @ vectors.T
        cosines[np.arange(len(asked)), asked] = -2
        nearest = np.argpartition(-cosines, min(k, len(vectors) - 1), axis=1)[:, :k]
        apart = np.bitwise_count(words[nearest] ^ words[asked][:, None]).sum(axis=2)
        codes.radius = int(np.quantile(apart, found))
        return codes

    def encode(self, vectors: np.ndarray) -> np.ndarray:
        """Codes as rows of 16-bit substrings."""
        return np.packbits(vectors @ self.rotations > 0, axis=1).view(np.uint16)


class SubstringIndex:
    """An index of codes for each substring: rows sorted by its value."""

    def __init__(self, codes: np.ndarray):
        self.codes = codes
        values = np.arange((1 << SUBSTRING_BITS) + 1)
        self.tables = []
        for part in codes.T:
            order = np.argsort(part, kind="stable")
            self.tables.append((order, np.searchsorted(part[order], values)))
        self.weights = np.bitwise_count(values[:-1].astype(np.uint16))

    def within(self, code: np.ndarray, radius: int) -> np.ndarray:
        """Rows whose code differs from the given one in at most `radius` bits."""
        flips = np.flatnonzero(self.weights <= radius // len(code))
        found = np.zeros(len(self.codes), bool)
        for value, (order, edges) in zip(code.tolist(), self.tables, strict=True):
            bucket = flips ^ value
            found[order[ragged(edges[bucket], edges[bucket + 1] - edges[bucket])]] = True
        rows = np.flatnonzero(found)
        return rows[np.bitwise_count(self.codes[rows] ^ code).sum(axis=1) <= radius]


def search_part(codes: BinaryCodes, k: int, queries: pd.DataFrame, part: pd.DataFrame) -> pd.DataFrame:
    """The k best of one part of the index for each query; a wider radius where it finds fewer."""
    if queries.empty or part.empty:
        return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
    vectors, asked = (np.stack(x["vector"].to_numpy()).astype(np.float64) for x in (part, queries))
    ids, norms = part["vec_id"].to_numpy(), np.sqrt((vectors * vectors).sum(axis=1))
    index = SubstringIndex(codes.encode(unit(vectors)))
    out = []
    for query_id, query, code in zip(queries["vec_id"], asked, codes.encode(unit(asked)), strict=True):
        radius, rows = codes.radius, np.zeros(0, np.int64)
        while True:
            rows = index.within(code, radius)
            rows = rows[ids[rows] != query_id]
            if len(rows) >= k or radius >= codes.rotations.shape[1]:
                break
            radius += max(1, codes.rotations.shape[1] // 8)
        size = np.sqrt((query * query).sum())
        rough = vectors[rows] @ query / norms[rows]
        if len(rows) > k:
            near = rough >= np.partition(rough, -k)[-k] - 1e-9 * size
            rows = rows[near]
        # Summed row by row, so equal vectors score exactly alike.
        score = (vectors[rows] * query).sum(axis=1) / (norms[rows] * size)
        best = np.lexsort((ids[rows], -score))[:k]
        out.append(pd.DataFrame({"query_id": query_id, "vec_id": ids[rows][best], "score": score[best]}))
    return pd.concat(out)


def nearest_neighbours(
    vectors: DataFrame,
    is_query: str,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    k: int = 5,
) -> DataFrame:
    """The k nearest other vectors of each query, by cosine: query_id, rank, vec_id, score.

    `is_query` is an SQL condition that picks the queries among the rows.  The
    index is split into parts and the queries into blocks of a fixed size; each
    task searches one part for one block.  Equal scores go to the smaller id.
    Rows without an id, and vectors that are null, zero, of another length
    than most, or hold null or non-finite components take no part.  Of rows
    that are equal in id only one does.
    """
    spark = vectors.sparkSession
    sound = (
        vectors.select(
            F.col(id_column).cast("long").alias("vec_id"),
            F.expr(is_query).alias("asked"),
            F.col(vector_column).cast("array<double>").alias("vector"),
        )
        .where("vec_id is not null and size(vector) > 0")
        .where("forall(vector, x -> x is not null and not isnan(x) and abs(x) < double('inf'))")
        .where("exists(vector, x -> x <> 0)")
    )
    lengths = sound.groupBy(F.size("vector").alias("length")).count().orderBy(F.desc("count"), "length").head()
    if lengths is None:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    sound = sound.where(F.size("vector") == lengths["length"]).dropDuplicates(["vec_id"])
    sample = sound.orderBy(F.xxhash64("vec_id")).select("vector").limit(SAMPLE_ROWS).toPandas()
    codes = spark.sparkContext.broadcast(BinaryCodes.learn(np.stack(sample["vector"].to_numpy()), k))

    # Of equal vectors only those with the k + 1 smallest ids can be an answer.
    equal = Window.partitionBy("vector").orderBy("vec_id")
    indexed = sound.withColumn("copy", F.row_number().over(equal)).where(F.col("copy") <= k + 1)
    asked = sound.where("asked")
    parts = -(-lengths["count"] // PART_ROWS)
    blocks = -(-asked.count() // QUERY_ROWS)
    part, block = (F.pmod(F.xxhash64("vec_id"), F.lit(max(n, 1))) for n in (parts, blocks))

    def every(count: int) -> Column:
        return F.explode(F.sequence(F.lit(0).cast("long"), F.lit(max(count, 1) - 1).cast("long")))

    indexed = indexed.select("vec_id", "vector", part.alias("part"), every(blocks).alias("block"))
    asked = asked.select("vec_id", "vector", every(parts).alias("part"), block.alias("block"))

    def search(queries: pd.DataFrame, part: pd.DataFrame) -> pd.DataFrame:
        return search_part(codes.value, k, queries, part)

    found = (
        asked.groupBy("part", "block")
        .cogroup(indexed.groupBy("part", "block"))
        .applyInPandas(search, "query_id long, vec_id long, score double")
    )
    nearest_first = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = found.withColumn("rank", F.row_number().over(nearest_first)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")


def similar_embeddings(spark: SparkSession, base: str) -> DataFrame:
    """The five nearest neighbours of every fiftieth embedding."""
    return nearest_neighbours(read_table(spark, base, "embeddings"), "vec_id % 50 = 0")

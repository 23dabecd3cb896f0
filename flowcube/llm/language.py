"""Language identification with hyperdimensional profiles.

Every letter has a random vector of +1 and -1.  An n-gram's vector binds the
vectors of its letters, each permuted by its place; a text's profile is the sum
(bundle) of its n-grams' vectors.  A language's prototype bundles its texts.
A text gets the language whose prototype has the largest cosine with its profile.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from flowcube.llm.tables import read_table
from flowcube.llm.words import mix, text_blocks

DIMENSIONS = 1024
NGRAM = 3
UNKNOWN = "und"
_BOUNDARY = 32


class Letters:
    """Maps code points to lower-case letters, and all others to a word boundary."""

    def __init__(self) -> None:
        self.table = np.full(0x110000, -1, np.int32)

    def __call__(self, points: np.ndarray) -> np.ndarray:
        out = self.table[points]
        if (out < 0).any():
            for point in np.unique(points[out < 0]).tolist():
                letter = chr(point)
                self.table[point] = ord(letter.lower()[0]) if letter.isalpha() else _BOUNDARY
            out = self.table[points]
        return out


def letter_vectors(letters: np.ndarray, dimensions: int) -> np.ndarray:
    """Random signs of each letter, the same in every task; a row for each letter."""
    seeds = mix(letters.astype(np.uint64) + np.uint64(1))[:, None]
    bits = mix(seeds + np.arange(dimensions, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    return np.where(bits >> np.uint64(63), 1, -1).astype(np.int8)


def ngram_vectors(ngrams: np.ndarray, dimensions: int) -> np.ndarray:
    """Bind each n-gram's letters (21 bits each): product of their vectors, rotated by place."""
    out = np.ones((len(ngrams), dimensions), np.int8)
    for place in range(NGRAM):
        letters, which = np.unique((ngrams >> (21 * place)) & 0x1FFFFF, return_inverse=True)
        out *= np.roll(letter_vectors(letters, dimensions), place, axis=1)[which]
    return out


class Profiler:
    """Counts the n-grams of texts and bundles their vectors."""

    def __init__(self, dimensions: int):
        self.dimensions = dimensions
        self.letters = Letters()
        self.known = np.zeros(0, np.int64)
        self.vectors = np.zeros((0, dimensions), np.float32)

    def ngrams(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(row, n-gram, count) of a block.

        A text begins and ends with a boundary; runs of other characters are one boundary.
        """
        points = np.frombuffer(data.tobytes().decode("utf-8").encode("utf-32-le"), np.uint32)
        is_first = (data & 0xC0) != 0x80
        starts = np.concatenate([[0], np.cumsum(is_first)])[offsets]
        row = np.repeat(np.arange(len(offsets) - 1), np.diff(starts) + 2)
        letter = np.insert(self.letters(points), np.repeat(starts, 2)[1:-1], _BOUNDARY)
        keep = letter != _BOUNDARY
        keep[0] = True
        keep[1:] |= (letter[:-1] != _BOUNDARY) | (row[1:] != row[:-1])
        letter, row = letter[keep].astype(np.int64), row[keep]
        alphabet, code = np.unique(letter, return_inverse=True)
        size = len(alphabet)
        if len(code) < NGRAM:
            return row[:0], letter[:0], letter[:0]
        gram = np.zeros(len(code) - NGRAM + 1, np.int64)
        for place in range(NGRAM):
            gram += code[place : len(code) - NGRAM + 1 + place] * size**place
        same = row[: len(gram)] == row[NGRAM - 1 :]
        both, count = np.unique((row[: len(gram)] * size**NGRAM + gram)[same], return_counts=True)
        row, gram = np.divmod(both, size**NGRAM)
        packed = np.zeros(len(gram), np.int64)
        for place in range(NGRAM):
            packed |= alphabet[gram // size**place % size] << (21 * place)
        return row, packed, count

    def profiles(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """The profile of each row of a block."""
        row, gram, count = self.ngrams(data, offsets)
        grams, which = np.unique(gram, return_inverse=True)
        new = np.setdiff1d(grams, self.known)
        if len(new):
            if len(self.known) + len(new) > 50_000:
                new, self.known, self.vectors = grams, self.known[:0], self.vectors[:0]
            known = np.concatenate([self.known, new])
            vectors = np.concatenate([self.vectors, ngram_vectors(new, self.dimensions).astype(np.float32)])
            order = np.argsort(known)
            self.known, self.vectors = known[order], vectors[order]
        vectors = self.vectors[np.searchsorted(self.known, grams)]
        out = np.zeros((len(offsets) - 1, self.dimensions), np.float32)
        edges = np.searchsorted(row, np.arange(0, len(out) + 64, 64))
        for i, (a, b) in enumerate(zip(edges[:-1], edges[1:], strict=True)):
            if b > a:
                rows = out[i * 64 : i * 64 + 64]
                counts = np.bincount((row[a:b] - i * 64) * len(grams) + which[a:b], count[a:b], len(rows) * len(grams))
                rows += counts.astype(np.float32).reshape(len(rows), -1) @ vectors
        return out


def unit(vectors: np.ndarray) -> np.ndarray:
    """Rows scaled to length 1; zero rows stay zero."""
    norms = np.linalg.norm(vectors, axis=-1, keepdims=True)
    return vectors / np.where(norms > 0, norms, 1)


def learn_prototypes(docs: DataFrame, text: str, lang: str, dimensions: int = DIMENSIONS) -> dict[str, np.ndarray]:
    """One prototype for each language of the labelled rows: the sum of its texts' unit profiles.

    Each task bundles its own rows, so a common language moves no more data than a rare one.
    """
    schema = "lang string, place int, total double"

    def bundle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        profiler, sums = Profiler(dimensions), {}
        for batch in batches:
            for row, data, offsets in text_blocks(batch.column(0), 1 << 20):
                profiles = unit(profiler.profiles(data, offsets))
                names = batch.column(1).slice(row, len(profiles))
                for name in pc.unique(names).to_pylist():
                    own = profiles[pc.equal(names, name).to_numpy(zero_copy_only=False)].sum(0, np.float64)
                    sums[name] = sums.get(name, 0) + own
        for name, total in sums.items():
            columns = [pa.array([name] * dimensions), pa.array(np.arange(dimensions, dtype=np.int32)), pa.array(total)]
            yield pa.RecordBatch.from_arrays(columns, names=["lang", "place", "total"])

    labelled = docs.where(F.col(text).isNotNull() & F.col(lang).isNotNull()).select(text, lang)
    sums = labelled.mapInArrow(bundle, schema).groupBy("lang", "place").agg(F.sum("total").alias("total"))
    out: dict[str, np.ndarray] = {}
    for r in sums.collect():
        out.setdefault(r["lang"], np.zeros(dimensions))[r["place"]] = r["total"]
    return {name: unit(total) for name, total in sorted(out.items()) if total.any()}


def predict_language(
    docs: DataFrame, prototypes: dict[str, np.ndarray], id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """The language of every whole text: the id, lang_pred and score, the cosine cut to 0..1.

    Text that is null or has no letter is `und` with score 0, and so is every
    text if no language was learned.  Equal cosines go to the name that sorts
    first.  Ids may be null or repeated; each row gets its own result.
    """
    names = np.array([*prototypes, UNKNOWN], object)
    matrix = np.array(list(prototypes.values())).astype(np.float32)
    schema = T.StructType(
        [docs.schema[id_column], T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType())]
    )
    dimensions = matrix.shape[1] if len(matrix) else DIMENSIONS

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        profiler = Profiler(dimensions)
        for batch in batches:
            for row, data, offsets in text_blocks(batch.column(1), 1 << 20):
                profiles = unit(profiler.profiles(data, offsets))
                cosines = np.zeros((len(profiles), len(names)), np.float32)
                cosines[:, :-1] = profiles @ matrix.T if len(matrix) else 0
                cosines[:, -1] = np.where(profiles.any(1) & (len(matrix) > 0), -2, 2)
                best = cosines.argmax(1)
                score = np.where(best == len(names) - 1, 0, np.clip(cosines.max(1), 0, 1)).astype(np.float64)
                columns = [batch.column(0).slice(row, len(best)), pa.array(names[best], pa.string()), pa.array(score)]
                yield pa.RecordBatch.from_arrays(columns, names=schema.names)

    return docs.select(id_column, text_column).mapInArrow(predict, schema)


def identify_languages(spark: SparkSession, base: str) -> DataFrame:
    """The language of every document, learned from the labels of three quarters of them.

    `held_out` marks the quarter, picked by a checksum of the id, that nothing was learned from.
    """
    docs = read_table(spark, base, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    prototypes = learn_prototypes(docs.where(~held_out), "text", "lang")
    return predict_language(docs, prototypes).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")

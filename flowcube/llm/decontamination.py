"""Benchmark decontamination: finding short test items inside long documents.

Items are partitioned by size.  For each size class documents are read in
overlapping windows a few times as long as an item, so that an item and the
window that holds it are similar whatever the length of the document.  MinHash
values shared by an item and a window propose a pair; the exact share of the
item's shingles that the whole document holds decides.  Items too short for a
shingle are looked up among all runs of as many words.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from flowcube.llm.tables import read_table
from flowcube.llm.words import RunHasher, Words, mix, ragged, shingle_sets, shingles, split_words, text_blocks

SHINGLE_WORDS = 5
CONTAINMENT = 0.8
MINHASHES = 32
# Items that are sent to the executors at once; more are searched for in further passes.
ITEMS_PER_PASS = 20_000
_SALTS = mix(np.arange(1, MINHASHES + 1, dtype=np.uint64)) | np.uint64(1)


def _marks(values: np.ndarray, size: int) -> np.ndarray:
    """A number below `size`, a power of two, for each MinHash value, for a quick first look-up."""
    return (values * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(65 - size.bit_length())


class ItemIndex:
    """MinHash values of items, by size class: class c holds items of 2**c to 2**(c+1) - 1 shingles.

    With `short_inside`, items of fewer words than a shingle are kept apart, by
    their number of words.
    """

    def __init__(self, texts: pa.Array, short_inside: bool = True):
        self.sets: list[np.ndarray] = []
        lengths: list[int] = []
        for _, data, offsets in text_blocks(pc.utf8_lower(texts)):
            words = split_words(data, offsets)
            values, edges = shingle_sets(words, SHINGLE_WORDS)
            self.sets += [values[a:b] for a, b in zip(edges[:-1], edges[1:], strict=True)]
            lengths += np.diff(words.first).tolist()
        members, short = defaultdict(list), defaultdict(list)
        for item, (values, n_words) in enumerate(zip(self.sets, lengths, strict=True)):
            if short_inside and 0 < n_words < SHINGLE_WORDS:
                short[n_words].append(item)
            elif len(values):
                members[len(values).bit_length() - 1].append(item)
        self.short = {}
        for n_words, items in short.items():
            # A short item has one shingle, all its words.
            runs = np.array([self.sets[i][0] for i in items])
            order = np.argsort(runs)
            self.short[n_words] = (runs[order], np.array(items)[order])
        self.classes = {}
        for size_class, items in sorted(members.items()):
            least = np.array([[(self.sets[i] * salt).min() for i in items] for salt in _SALTS])
            order = np.argsort(least, axis=1)
            # With 32 to 64 marks for each item, few others are looked up in vain.
            marked = np.zeros((MINHASHES, 32 << len(items).bit_length()), bool)
            for row, values in zip(marked, least, strict=True):
                row[_marks(values, len(row))] = True
            self.classes[size_class] = (np.take_along_axis(least, order, 1), np.array(items)[order], marked)

    def candidates(self, values: np.ndarray, first: np.ndarray) -> np.ndarray:
        """Pairs (row, item) that share a MinHash value in some window, for rows of shingles in text order."""
        found = [np.zeros((0, 2), np.int64)]
        counts = np.diff(first)
        for size_class, (least, items, marked) in self.classes.items():
            block = 1 << size_class
            blocks = -(-counts // block)
            row = np.repeat(np.arange(len(counts)), blocks)
            if len(row) == 0:
                continue
            starts = np.repeat(first[:-1], blocks) + (ragged(np.zeros(len(counts), np.int64), blocks) * block)
            for salt, known, owners, marks in zip(_SALTS, least, items, marked, strict=True):
                window = np.minimum.reduceat(values * salt, starts)
                # Three blocks hold any run of up to two blocks' length.
                for _ in range(2):
                    joined = np.minimum(window[:-1], window[1:])
                    window[:-1] = np.where(row[:-1] == row[1:], joined, window[:-1])
                hits = np.flatnonzero(marks[_marks(window, len(marks))])
                a, b = (np.searchsorted(known, window[hits], side) for side in ("left", "right"))
                found.append(np.stack([np.repeat(row[hits], b - a), owners[ragged(a, b - a)]], axis=1))
        return np.unique(np.concatenate(found), axis=0)

    def short_items(self, words: Words) -> np.ndarray:
        """Pairs (row, item) of short items whose words stand together somewhere in a row."""
        found = [np.zeros((0, 2), np.int64)]
        hashes = RunHasher(words.value)
        for n_words, (known, owners) in self.short.items():
            counts = np.maximum(np.diff(words.first) - n_words + 1, 0)
            start = ragged(words.first[:-1], counts)
            runs = hashes(start, start + n_words)
            first, last = (np.searchsorted(known, runs, side) for side in ("left", "right"))
            hits = np.flatnonzero(last > first)
            row = np.repeat(np.arange(len(counts)), counts)
            row, a, b = np.unique(np.stack([row[hits], first[hits], last[hits]]), axis=1)
            found.append(np.stack([np.repeat(row, b - a), owners[ragged(a, b - a)]], axis=1))
        return np.concatenate(found)


def find_items(
    docs: DataFrame,
    items: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    item_column: str = "item_id",
    item_text_column: str = "text",
    containment: float = CONTAINMENT,
    short_inside: bool = True,
) -> DataFrame:
    """Test items that documents contain: the document's id, the item's id and the containment.

    Containment is the share of an item's distinct five-word shingles that the
    whole document holds; pairs from 0.8 on are returned.  Words are compared
    in lower case.  An item of fewer than five words is
    found wherever its words stand together; without `short_inside`, only where it is
    the whole document, as so few words may well be chance.  Null or empty texts and items
    match nothing; ids may be null or repeated, each pair of rows counts.
    """
    spark = docs.sparkSession
    named = items.select(F.col(item_column).alias("item"), F.col(item_text_column).alias("item_text"))
    named = named.where("item_text is not null")
    passes = max(1, -(-named.count() // ITEMS_PER_PASS))
    schema = T.StructType(
        [
            docs.schema[id_column],
            T.StructField(item_column, items.schema[item_column].dataType),
            T.StructField("containment", T.DoubleType()),
        ]
    )

    def search(turn: int) -> DataFrame:
        own = named.where(F.pmod(F.xxhash64("item_text"), F.lit(passes)) == turn).toArrow()
        shared = spark.sparkContext.broadcast(own)

        def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            names = shared.value.column("item").combine_chunks()
            index = ItemIndex(shared.value.column("item_text").combine_chunks(), short_inside)
            for batch in batches:
                for row, data, offsets in text_blocks(pc.utf8_lower(batch.column(1))):
                    words = split_words(data, offsets)
                    values, first = shingles(words, SHINGLE_WORDS)
                    pairs = index.candidates(values, first)
                    share = np.array(
                        [np.isin(index.sets[i], values[first[r] : first[r + 1]]).mean() for r, i in pairs.tolist()]
                    )
                    short = index.short_items(words)
                    pairs = np.concatenate([pairs[share >= containment], short])
                    share = np.concatenate([share[share >= containment], np.ones(len(short))])
                    columns = [
                        batch.column(0).slice(row, len(offsets) - 1).take(pa.array(pairs[:, 0])),
                        names.take(pa.array(pairs[:, 1])),
                        pa.array(share, pa.float64()),
                    ]
                    yield pa.RecordBatch.from_arrays(columns, names=schema.names)

        return docs.select(id_column, text_column).mapInArrow(find, schema)

    return reduce(DataFrame.unionAll, [search(turn) for turn in range(passes)])


def leaked_benchmark_items(spark: SparkSession, base: str) -> DataFrame:
    """Every document that contains a benchmark item, with the item and how much of it."""
    return find_items(read_table(spark, base, "documents"), read_table(spark, base, "benchmark"))

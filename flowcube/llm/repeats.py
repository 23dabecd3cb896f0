"""Removal of passages that occur more than once in a corpus, in one document or several.

Seed and extend.  Every window of 35 words is represented by its anchor, the
eight-word run with the smallest hash (winnowing), so equal windows have equal
anchors.  Neighbouring windows with one anchor form a stretch, which extends
the anchor both ways as far as it represents windows.  Anchors that occur once
end there.  Where all stretches around an anchor are equal, all their windows
repeat.  Only where they differ are the windows compared one by one, to
find how far each match goes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from flowcube.llm.tables import read_table, stored
from flowcube.llm.words import RunHasher, Words, ragged, split_words, text_blocks

WINDOW_WORDS = 35
ANCHOR_WORDS = 8


def window_anchors(words: Words, window: int, anchor: int) -> tuple[np.ndarray, np.ndarray]:
    """Starts of all windows of a block, and the start of each one's anchor: the first with the least hash."""
    counts = np.maximum(np.diff(words.first) - window + 1, 0)
    starts = ragged(words.first[:-1], counts)
    n = len(words.value)
    if len(starts) == 0:
        return starts, starts
    begin = np.arange(n - anchor + 1)
    least, where = RunHasher(words.value)(begin, begin + anchor), begin
    width, goal = 1, window - anchor + 1
    while width < goal:
        step = min(width, goal - width)
        later = least[step:] < least[:-step]
        where = np.where(later, where[step:], where[:-step])
        least = np.where(later, least[step:], least[:-step])
        width += step
    return starts, where[starts]


def stretches(words: Words, window: int, anchor: int) -> tuple[np.ndarray, ...]:
    """Runs of windows with one anchor: (row, first window, windows, anchor hash, hash of all its words)."""
    starts, where = window_anchors(words, window, anchor)
    row = np.repeat(np.arange(len(words.first) - 1), np.maximum(np.diff(words.first) - window + 1, 0))
    new = np.ones(len(starts), bool)
    new[1:] = (where[1:] != where[:-1]) | (row[1:] != row[:-1])
    first = np.flatnonzero(new)
    size = np.diff(first, append=len(starts))
    hasher, begin, at = RunHasher(words.value), starts[first], where[first]
    # The place of the anchor counts too: equal words around it then hold equal windows.
    whole = hasher(begin, begin + size + window - 1) + (at - begin).astype(np.uint64)
    return row[first], begin - words.first[row[first]], size, hasher(at, at + anchor), whole


def list_stretches(docs: DataFrame, window: int, anchor: int) -> DataFrame:
    schema = T.StructType(
        [docs.schema["id"], docs.schema["text_key"]]
        + [T.StructField(c, T.IntegerType()) for c in ("start", "windows")]
        + [T.StructField(c, T.LongType()) for c in ("anchor", "whole")]
    )

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, data, offsets in text_blocks(batch.column(2)):
                row, start, size, at, whole = stretches(split_words(data, offsets), window, anchor)
                rows = pa.array(row + first)
                numbers = [start.astype(np.int32), size.astype(np.int32), at.view(np.int64), whole.view(np.int64)]
                columns = [batch.column(0).take(rows), batch.column(1).take(rows), *map(pa.array, numbers)]
                yield pa.RecordBatch.from_arrays(columns, names=schema.names)

    return docs.select("id", "text_key", "text").mapInArrow(find, schema)


def list_windows(docs: DataFrame, window: int) -> DataFrame:
    """The hash of each window in the given ranges of each text."""
    schema = T.StructType(
        [docs.schema["id"], docs.schema["text_key"], T.StructField("start", T.IntegerType())]
        + [T.StructField("whole", T.LongType())]
    )

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, data, offsets in text_blocks(batch.column(2)):
                words = split_words(data, offsets)
                ranges = batch.column(3).slice(first, len(offsets) - 1)
                row = np.repeat(np.arange(len(ranges)), ranges.value_lengths().to_numpy())
                start, size = _unpacked(ranges)
                at = ragged(start, size)
                row = np.repeat(row, size)
                begin = words.first[row] + at
                whole = RunHasher(words.value)(begin, begin + window)
                rows = pa.array(row + first)
                columns = [batch.column(0).take(rows), batch.column(1).take(rows)]
                columns += [pa.array(at.astype(np.int32)), pa.array(whole.view(np.int64))]
                yield pa.RecordBatch.from_arrays(columns, names=schema.names)

    return docs.select("id", "text_key", "text", "ranges").mapInArrow(find, schema)


def repeated(rows: DataFrame, key: str) -> DataFrame:
    """Values of a column that more than one row has, and whether their `whole` differ."""
    differ = F.min("whole") != F.max("whole")
    return rows.groupBy(key).agg(F.count("*").alias("n"), differ.alias("differ")).where("n > 1").drop("n")


def _ranges(rows: DataFrame) -> DataFrame:
    """The ranges of each document in one array, each packed in a number: start, then windows.

    Rows that share id and text have equal ranges, which count once, so an array is no
    longer than the document.
    """
    packed = F.shiftleft(F.col("start").cast("long"), 32) + F.col("windows")
    return rows.groupBy("id", "text_key").agg(F.collect_set(packed).alias("ranges"))


def _unpacked(ranges: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and numbers of windows of all ranges, row by row."""
    packed = ranges.flatten().to_numpy()
    return packed >> 32, packed & 0xFFFFFFFF


def _with_ranges(docs: DataFrame, ranges: DataFrame, how: str) -> DataFrame:
    same = docs["text_key"].eqNullSafe(ranges["text_key"]) & docs["id"].eqNullSafe(ranges["id"])
    return docs.join(ranges, same, how).select(docs["*"], "ranges")


def remove_repeats(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    window: int = WINDOW_WORDS,
    anchor: int = ANCHOR_WORDS,
    carried: tuple[str, ...] = (),
) -> DataFrame:
    """Remove every word covered by a window of `window` words that also occurs elsewhere.

    Every occurrence goes, those in the same document included.  Returns a row
    for each input row: the id, n_words, n_removed, and kept_text, the words
    that are left, joined by a space.  Null text has no words.  Repeated rows
    repeat each other's text.  Ids may be null.  With `carried`, names of other
    columns to return as well, a text that keeps all its words keeps its white
    space too, or stays null.
    """
    other = F.struct(F.col(text_column).isNull().alias("empty"), *carried).alias("other")
    text = F.coalesce(F.col(text_column), F.lit(""))
    docs = docs.select(F.col(id_column).alias("id"), F.xxhash64(text).alias("text_key"), text.alias("text"), other)
    found = list_stretches(docs, window, anchor)
    seeds = stored(found.join(repeated(found, "anchor"), "anchor").drop("anchor", "whole"), "repeated-stretches")

    unclear = _with_ranges(docs.drop("other"), _ranges(seeds.where("differ")), "inner")
    windows = stored(list_windows(unclear, window), "windows")
    matched = windows.join(repeated(windows, "whole"), "whole").select("id", "text_key", "start", F.lit(1).alias("windows"))
    extended = seeds.where("not differ").drop("differ").unionByName(matched)

    schema = T.StructType(
        [
            T.StructField(id_column, docs.schema["id"].dataType),
            T.StructField("n_words", T.LongType()),
            T.StructField("n_removed", T.LongType()),
            T.StructField("kept_text", T.StringType()),
            *docs.schema["other"].dataType.fields[1:],
        ]
    )

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, data, offsets in text_blocks(batch.column(1)):
                words = split_words(data, offsets)
                ranges = batch.column(2).slice(first, len(offsets) - 1)
                lengths = ranges.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
                start, size = _unpacked(ranges)
                begin = words.first[np.repeat(np.arange(len(ranges)), lengths)] + start
                edges = np.zeros(len(words.value) + 1, np.int64)
                np.add.at(edges, begin, 1)
                np.add.at(edges, begin + size + window - 1, -1)
                gone = np.cumsum(edges[:-1]) > 0
                removed = np.concatenate([[0], np.cumsum(gone)])[words.first]
                raw = data.tobytes()
                empty, *others = batch.column(3).slice(first, len(offsets) - 1).flatten()
                kept = []
                rows = zip(offsets[:-1], offsets[1:], words.first[:-1], words.first[1:], np.diff(removed), empty.to_pylist(), strict=True)
                for begin, end, a, b, less, null in rows:
                    if carried and not less:
                        kept.append(None if null else raw[begin:end].decode("utf-8"))
                    else:
                        left = (w for w, out in zip(raw[begin:end].split(), gone[a:b], strict=True) if not out)
                        kept.append(b" ".join(left).decode("utf-8"))
                numbers = [np.diff(words.first), np.diff(removed)]
                columns = [batch.column(0).slice(first, len(kept)), *map(pa.array, numbers), pa.array(kept, pa.string()), *others]
                yield pa.RecordBatch.from_arrays(columns, names=schema.names)

    marked = _with_ranges(docs, _ranges(extended), "left")
    return marked.select("id", "text", "ranges", "other").mapInArrow(cut, schema)


def documents_without_repeats(spark: SparkSession, base: str) -> DataFrame:
    """Per document: its words, those in repeated passages, and a digest of the text that is left."""
    kept = remove_repeats(read_table(spark, base, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2(F.col("kept_text").cast("binary"), 256).alias("kept_sha256"))

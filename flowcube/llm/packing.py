"""Packing of tokenized documents into as few training sequences as possible.

Documents that are equally long are interchangeable, so bins are completed
on the counts of lengths.  There are at most as many lengths as tokens in a
sequence, however large the corpus is.  Spark then deals the documents out to
the planned places.
"""

from __future__ import annotations

import zlib
from bisect import bisect_right
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from flowcube.llm.tables import read_table, stored
from flowcube.llm.tokens import piece_encoder, tokenizer_definition
from flowcube.llm.words import text_blocks

SEQUENCE_TOKENS = 2048
SEPARATOR = 0
# Nodes of the search tree, and fillings tried at each; the best packing found until then stands.
SEARCH_NODES = 2_000
FILLINGS = 4

# A filling is a tuple of (length, copies); a packing lists (filling, number of sequences).
Filling = tuple[tuple[int, int], ...]
Packing = list[tuple[Filling, int]]


def best_fit(counts: dict[int, int], capacity: int) -> Packing:
    """Best-fit decreasing on counts of lengths: each document goes where it leaves least room."""
    groups: dict[int, list[tuple[Filling, int]]] = {}
    for length in sorted(counts, reverse=True):
        left = counts[length]
        for gap in sorted(g for g in groups if g >= length):
            waiting, groups[gap] = groups[gap], []
            while waiting and left:
                filling, n = waiting.pop()
                each = min(gap // length, left)
                used = min(n, left // each)
                groups.setdefault(gap - each * length, []).append(((*filling, (length, each)), used))
                left -= used * each
                if n > used:
                    waiting.append((filling, n - used))
            groups[gap] += waiting
        each = capacity // length
        if left >= each:
            groups.setdefault(capacity - each * length, []).append((((length, each),), left // each))
        if left % each:
            groups.setdefault(capacity - left % each * length, []).append((((length, left % each),), 1))
    return [part for parts in groups.values() for part in parts]


def undominated_fillings(gap: int, lengths: list[int], left: dict[int, int], spare: int) -> list[Filling]:
    """Ways to fill a gap that waste at most `spare`, those with least waste first.

    Longer documents are tried first.  A filling is dominated, and left out,
    if one more document fits in, or if a longer one can take the place of one of its own.
    """
    found: list[tuple[int, Filling]] = []
    steps = 64 * FILLINGS

    def extend(gap: int, top: int, chosen: tuple[tuple[int, int], ...]) -> None:
        nonlocal steps
        steps -= 1
        at = min(top, bisect_right(lengths, gap))
        if at == 0 or gap == 0:
            used = dict(chosen)
            free = [x for x in lengths if x <= gap + (max(used) if used else 0) and left[x] > used.get(x, 0)]
            if gap <= spare and not any(x <= gap or any(y < x <= y + gap for y in used) for x in free):
                found.append((gap, chosen))
            return
        for i in range(at - 1, -1, -1):
            most = min(left[lengths[i]], gap // lengths[i])
            extend(gap - most * lengths[i], i, (*chosen, (lengths[i], most)))
            if steps <= 0 or len(found) >= FILLINGS or (found and found[-1][0] == 0):
                return

    extend(gap, len(lengths), ())
    return [filling for _, filling in sorted(found, key=lambda f: f[0])]


def complete_bins(counts: dict[int, int], capacity: int = SEQUENCE_TOKENS, nodes: int = SEARCH_NODES) -> Packing:
    """Pack documents, given as counts of lengths, by bin completion with branch and bound.

    Each step takes the longest document left and tries the undominated
    fillings of the room beside it, for as many sequences at once as the counts
    allow.  A branch ends when it has wasted so much that it can't beat the
    incumbent, which is best-fit decreasing at first.  The search stops at the
    lower bound (all tokens over capacity) or after `nodes` steps.
    """
    best = best_fit(counts, capacity)
    total = sum(length * n for length, n in counts.items())
    bound, bins = -(-total // capacity), sum(n for _, n in best)
    stack: list[tuple[dict[int, int], Packing, int]] = [(dict(counts), [], 0)]
    while stack and bins > bound and nodes > 0:
        nodes -= 1
        left, packing, wasted = stack.pop()
        spare = (bins - 1) * capacity - total - wasted
        if spare < 0:
            continue
        if not left:
            best, bins = packing, sum(n for _, n in packing)
            continue
        longest = max(left)
        rest = {k: n - (k == longest) for k, n in left.items() if n > (k == longest)}
        branches = []
        for filling in undominated_fillings(capacity - longest, sorted(rest), rest, spare):
            used = dict(filling)
            used[longest] = used.get(longest, 0) + 1
            waste = capacity - sum(k * n for k, n in used.items())
            times = min(left[k] // n for k, n in used.items())
            times = min(times, max(1, spare // waste)) if waste else times
            after = {k: n - times * used.get(k, 0) for k, n in left.items()}
            whole = tuple(sorted(used.items(), reverse=True))
            branches.append(({k: n for k, n in after.items() if n}, [*packing, (whole, times)], wasted + times * waste))
        stack.extend(reversed(branches))
    return best


def places(packing: Packing) -> list[tuple[int, int, int, int, int, int]]:
    """Where the documents of each length go, by rank among those of that length.

    (length, first rank, end rank, first sequence, copies in a sequence, offset)
    """
    rank: dict[int, int] = {}
    out, sequence = [], 0
    for filling, times in packing:
        offset = 0
        for length, copies in filling:
            first = rank.get(length, 0)
            rank[length] = first + times * copies
            out.append((length, first, rank[length], sequence, copies, offset))
            offset += length * copies
        sequence += times
    return out


def tokenized_pieces(
    docs: DataFrame, id_column: str, text_column: str, tokenizer_path: str | None, capacity: int
) -> DataFrame:
    """Token pieces of every text: doc id, piece, start, length and CRC-32 of the ids."""
    definition = docs.sparkSession.sparkContext.broadcast(tokenizer_definition(tokenizer_path))
    schema = T.StructType(
        [
            docs.schema[id_column],
            T.StructField("piece", T.IntegerType()),
            T.StructField("start", T.LongType()),
            T.StructField("length", T.LongType()),
            T.StructField("ids_crc32", T.LongType()),
        ]
    )

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = piece_encoder(definition.value)
        for batch in batches:
            for row, data, offsets in text_blocks(batch.column(1)):
                ids, edges = encoder.encode(data, offsets)
                ids = np.insert(ids.astype("<u4"), edges[1:], SEPARATOR)
                edges = edges + np.arange(len(edges))
                size = np.diff(edges)
                pieces = -(-size // capacity)
                doc = np.repeat(np.arange(len(size)), pieces)
                piece = np.arange(len(doc)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
                # Whole pieces are counted from the end, so only the first may be shorter.
                end = size[doc] - (pieces[doc] - 1 - piece) * capacity
                start = np.maximum(end - capacity, 0)
                raw = memoryview(ids).cast("B")
                at = (edges[doc] * 4).tolist()
                spans = zip(at, (start * 4).tolist(), (end * 4).tolist(), strict=True)
                crc = np.fromiter((zlib.crc32(raw[o + a : o + b]) for o, a, b in spans), np.int64, len(doc))
                keys = batch.column(0).slice(row, len(size)).take(pa.array(doc))
                columns = [keys, pa.array(piece.astype(np.int32)), pa.array(start), pa.array(end - start), pa.array(crc)]
                yield pa.RecordBatch.from_arrays(columns, names=schema.names)

    return docs.select(id_column, text_column).mapInArrow(cut, schema)


def pack_documents(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    tokenizer_path: str | None = None,
    capacity: int = SEQUENCE_TOKENS,
) -> DataFrame:
    """Pack all documents into sequences of at most `capacity` tokens.

    A document is the token ids of its text and a separator (id 0).  Longer
    ones are cut into pieces, all full but perhaps the first.  Returns a row
    for each piece: the id, piece, start, length, ids_crc32 (of the ids as
    little-endian 32-bit numbers), sequence_id and offset.  The places in a
    sequence follow each other without a gap from 0.  Null text is empty: a
    separator alone.  Ids may be null or repeated; every row is packed.  An
    empty table gives an empty result.
    """
    spark = docs.sparkSession
    pieces = stored(tokenized_pieces(docs, id_column, text_column, tokenizer_path, capacity), "pieces")
    # Rank within a length: counts of salted groups give each group its first rank,
    # so no task numbers all documents of a common length.
    salt = F.pmod(F.xxhash64(id_column, "piece", "ids_crc32"), F.lit(64)).cast("int")
    salted = pieces.withColumn("salt", salt)
    sizes = salted.groupBy("length", "salt").count()
    counts = {r["length"]: r["n"] for r in sizes.groupBy("length").agg(F.sum("count").alias("n")).collect()}
    plan = spark.createDataFrame(
        places(complete_bins(counts, capacity)),
        "length long, first_rank long, end_rank long, first_sequence long, copies long, first_offset long",
    )
    before = Window.partitionBy("length").orderBy("salt").rowsBetween(Window.unboundedPreceding, -1)
    sizes = sizes.select("length", "salt", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("before"))
    own = Window.partitionBy("length", "salt").orderBy(id_column, "piece", "ids_crc32")
    ranked = (
        salted.withColumn("own_rank", F.row_number().over(own) - 1)
        .join(sizes, ["length", "salt"])
        .withColumn("rank", F.col("before") + F.col("own_rank"))
    )
    # The plan has at most a few places for each of `capacity` lengths, whatever the corpus.
    here = (ranked["length"] == plan["length"]) & F.col("rank").between(F.col("first_rank"), F.col("end_rank") - 1)
    nth = F.col("rank") - F.col("first_rank")
    return ranked.join(F.broadcast(plan), here).select(
        id_column,
        "piece",
        "start",
        ranked["length"],
        "ids_crc32",
        (F.col("first_sequence") + F.floor(nth / F.col("copies"))).alias("sequence_id"),
        (F.col("first_offset") + nth % F.col("copies") * ranked["length"]).alias("offset"),
    )


def packed_sequences(spark: SparkSession, base: str) -> DataFrame:
    """All documents packed into sequences of 2048 tokens."""
    return pack_documents(read_table(spark, base, "documents"))

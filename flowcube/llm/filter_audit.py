"""How document filters interact: what each removes, alone and after others, in every order.

Each document has a mask of the filters it fails.  Only the count of each mask
matters, so Spark reduces the corpus to one cell per mask and part.  A Gray
code then visits every subset of filters by toggling one at a time: a counter
per mask cell holds how many active filters it fails, and the survivors change
by the cells whose counter leaves or reaches zero.  With the survivors of all
subsets stored, any step of any order is a difference of two of them.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import permutations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowcube.llm.tables import read_table, shared_if_small, stored
from flowcube.llm.words import shingle_sets, split_words, text_blocks

FILTERS = "ABCDE"
COPY = 1 << FILTERS.index("E")
LEAST_WORDS = 200
_CAPITAL, _SYMBOL = np.zeros(256, bool), np.zeros(256, bool)
_CAPITAL[ord("A") : ord("Z") + 1] = True
_SYMBOL[list(b"#$%&*|")] = True


def failed_filters(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Masks of the filters A to D that the texts of a block fail.

    A: under 200 words.  B: fewer than half of the words are distinct.  C: more
    than 2 % of the characters are capitals A to Z.  D: holds one of #$%&*|.
    """

    def count(flags: np.ndarray) -> np.ndarray:
        return np.diff(np.concatenate([[0], np.cumsum(flags)])[offsets])

    words = split_words(data, offsets)
    n_words = np.diff(words.first)
    n_distinct = np.diff(shingle_sets(words, 1)[1])
    n_characters = count((data & 0xC0) != 0x80)
    failures = [
        n_words < LEAST_WORDS,
        100 * n_distinct < 50 * n_words,
        100 * count(_CAPITAL[data]) > 2 * n_characters,
        count(_SYMBOL[data]) > 0,
    ]
    return sum(failed.astype(np.int32) << i for i, failed in enumerate(failures))


def judge_documents(docs: DataFrame) -> DataFrame:
    """Replace the last column, text, by `mask`: which of the filters A to D each row fails."""
    *names, _ = docs.columns

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            masks = [failed_filters(data, offsets) for _, data, offsets in text_blocks(batch.column(len(names)))]
            if masks:
                columns = [*batch.columns[:-1], pa.array(np.concatenate(masks).astype(np.int32))]
                yield pa.RecordBatch.from_arrays(columns, names=[*names, "mask"])

    schema = docs.select(*names, F.lit(0).alias("mask")).schema
    return docs.mapInArrow(judge, schema)


def mask_cells(judged: DataFrame) -> DataFrame:
    """Documents, good and toxic ones of each part and mask, filter E included.

    All but the first document of each text are copies.  Counts alone show
    them: every document enters as a copy, and each text's first moves back.
    """
    cell = ["part", "good", "toxic", "mask"]
    # Documents without an id come after others; of rows alike in all, one is the first.
    order = F.struct(F.col("id").isNull().alias("unnamed"), "id", *cell)
    firsts = judged.groupBy("key", "second_key").agg(F.min(order).alias("first")).select("first.*").groupBy(cell).count()
    copies = judged.groupBy(cell).count().withColumn("mask", F.col("mask").bitwiseOR(COPY))
    taken = firsts.withColumn("mask", F.col("mask").bitwiseOR(COPY)).withColumn("count", -F.col("count"))
    cells = copies.unionByName(taken).unionByName(firsts)
    sums = [F.sum("count"), F.sum(F.col("count") * F.col("good")), F.sum(F.col("count") * F.col("toxic"))]
    return cells.groupBy("part", "mask").agg(F.array(*sums).alias("counts"))


def survivors_by_subset(cells: np.ndarray) -> np.ndarray:
    """What is left after each subset of filters, given as a mask.

    `cells` has a row of measures for each mask of failed filters (axis 1) of
    each part (axis 0); so has the result for each mask of applied filters.
    """
    masks = np.arange(cells.shape[1])
    failing = np.zeros(len(masks), np.int64)
    left = cells.sum(axis=1)
    states = np.empty_like(cells)
    states[:, 0] = left
    active = 0
    for step in range(1, len(masks)):
        toggled = step & -step
        active ^= toggled
        fails = (masks & toggled) > 0
        if active & toggled:
            left = left - cells[:, fails & (failing == 0)].sum(axis=1)
            failing[fails] += 1
        else:
            failing[fails] -= 1
            left = left + cells[:, fails & (failing == 0)].sum(axis=1)
        states[:, active] = left
    return states


def audit_orders(cells: np.ndarray, filters: str) -> pd.DataFrame:
    """A row for each part (by its index), order of the filters and step."""
    states = survivors_by_subset(cells)
    everything = states.shape[1] - 1
    bits = [1 << i for i in range(len(filters))]
    fails = {bit: states[:, 0, 0] - states[:, bit, 0] for bit in bits}
    only = {bit: states[:, everything ^ bit, 0] - states[:, everything, 0] for bit in bits}
    shapley = dict.fromkeys(bits, 0)
    rows = []
    for order in permutations(range(len(filters))):
        name, before = "".join(filters[i] for i in order), 0
        for step, i in enumerate(order, 1):
            bit = bits[i]
            lost = states[:, before] - states[:, before | bit]
            before |= bit
            shapley[bit] = shapley[bit] + lost[:, 0]
            rows.append((name, step, bit, states[:, before, 0], lost))
    frames = [
        pd.DataFrame(
            {
                "index": np.arange(len(cells)),
                "filter_order": name,
                "step": step,
                "kept": kept,
                "removed": lost[:, 0],
                "redundant": fails[bit] - lost[:, 0],
                "unique_fails": only[bit],
                "good_lost": lost[:, 1],
                "toxic_lost": lost[:, 2],
                "shapley": shapley[bit],
            }
        )
        for name, step, bit, kept, lost in rows
    ]
    return pd.concat(frames, ignore_index=True)


def audit_filters(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Effect of each filter at each step of every order, for each source of documents.

    `docs` has doc_id, source and text, `labels` doc_id, quality and toxic;
    other columns aren't read.  Filters A to D are those of ``failed_filters``;
    E removes exact copies of another document's text, all but that with the
    smallest id (of rows with one id and text, one stays).  Null text is
    empty, and so is the name of a null source.  A document without an id has
    no labels; of several labels, any that is 1 counts.  Returns part,
    filter_order, step, and counts of documents: kept after the step, removed
    by it, redundant (fail its filter, but were removed earlier), unique_fails
    (fail no other filter), good_lost and toxic_lost (labelled ones removed),
    and shapley (removed by its filter, summed over all orders).  No documents,
    no rows.
    """
    text = F.coalesce("text", F.lit(""))
    keys = [F.xxhash64(text).alias("key"), F.xxhash64(F.lit("second"), text).alias("second_key")]
    part = F.coalesce("source", F.lit("")).alias("part")
    judged = judge_documents(docs.select(F.col("doc_id").alias("id"), part, *keys, text.alias("text")))
    flags = [F.max(F.coalesce(F.col(c) == 1, F.lit(False)).cast("int")).alias(n) for c, n in (("quality", "good"), ("toxic", "toxic"))]
    flags = labels.where("doc_id is not null").groupBy(F.col("doc_id").alias("id")).agg(*flags)
    judged = stored(judged.join(shared_if_small(flags), "id", "left").fillna(0, ["good", "toxic"]), "judged-documents")
    parts = mask_cells(judged).groupBy("part").agg(F.collect_list(F.struct("mask", "counts")).alias("cells"))

    def audit(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            cells = np.zeros((len(batch), 1 << len(FILTERS), 3), np.int64)
            for i, found in enumerate(batch["cells"]):
                for cell in found:
                    cells[i, cell["mask"]] = cell["counts"]
            out = audit_orders(cells, FILTERS)
            out.insert(0, "part", batch["part"].to_numpy()[out.pop("index")])
            yield out

    counts = ("kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley")
    return parts.mapInPandas(audit, "part string, filter_order string, step int, " + ", ".join(f"{c} long" for c in counts))


def interactions_by_source(spark: SparkSession, base: str) -> DataFrame:
    """How five filters of the documents interact, for each source and in all 120 orders."""
    return audit_filters(read_table(spark, base, "documents"), read_table(spark, base, "labels"))

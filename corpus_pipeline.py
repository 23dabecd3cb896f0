"""From raw documents to packed training sequences, in five stages.

Each stage takes (spark, docs, base), where `base` is the data folder with the
tables `labels` and `benchmark`.  All but the last return the columns of
`docs`.  Verdicts reach a row by its id and content together, so rows without a
doc_id, or with one that others have too, are treated like any other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowcube.llm import decontamination, packing, quality, repeats, similar
from flowcube.llm.tables import read_table, shared_if_small, stored


def _with_key(docs: DataFrame) -> tuple[DataFrame, str]:
    """Add a key that only rows equal in all that a verdict depends on share; rows without an id come last.

    Returns the name of its column too, which is none that `docs` has.
    """
    name = "row_key"
    while name in {c.lower() for c in docs.columns}:
        name += "_"
    # Names between the values keep a null apart from a missing neighbour.
    content = [x for c in ("text", *quality.METADATA) for x in (F.lit(c), F.col(c))]
    key = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", F.xxhash64(*content).alias("content"))
    return docs.withColumn(name, key), name


def _without(docs: DataFrame, rejected: DataFrame, key: str) -> DataFrame:
    """Documents whose key isn't among those of `rejected`."""
    keys = shared_if_small(rejected.select(F.col(key).alias("rejected key")).distinct())
    return docs.join(keys, docs[key] == keys["rejected key"], "left_anti")


def keep_good_documents(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Leave out documents that the quality classifier rejects."""
    keyed, key = _with_key(docs)
    judged = quality.score_quality(keyed, read_table(spark, base, "labels"), carried=(key,))
    return _without(keyed, stored(judged.where("not accepted").select(key), "rejected"), key).select(docs.columns)


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates, and one row of repeated ones."""
    keyed, key = _with_key(docs)
    groups = stored(similar.group_similar(keyed, id_column=key), "groups")
    kept = _without(keyed, groups.where(F.col(key) != F.col("component_id")), key)
    # Empty texts without an id aren't copies of each other.
    named = (F.col("n_shingles") > 0) | ~F.col(f"{key}.unnamed")
    repeated = groups.where(named).groupBy(key).agg(F.count("*").alias("copies")).where("copies > 1").select(key)
    if repeated.isEmpty():
        return kept.select(docs.columns)
    one = kept.join(repeated, key, "left_semi").dropDuplicates([key])
    return _without(kept, repeated, key).unionByName(one).select(docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Cut passages that occur more than once out of the texts; other texts stay as they are."""
    others = F.struct(*(c for c in docs.columns if c not in ("doc_id", "text"))).alias("others")
    cut = repeats.remove_repeats(docs.select("doc_id", "text", others), carried=("others",))
    n_chars = F.when(F.col("n_removed") > 0, F.length("kept_text")).otherwise(F.col("others.n_chars"))
    changed = {"doc_id": F.col("doc_id"), "text": F.col("kept_text"), "n_chars": n_chars}
    return cut.select(*(changed.get(c, F.col("others")[c]).alias(c) for c in docs.columns))


def drop_leaked_benchmarks(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Leave out documents that contain a benchmark item; one of under five words must be the whole document."""
    keyed, key = _with_key(docs)
    leaks = decontamination.find_items(keyed, read_table(spark, base, "benchmark"), id_column=key, short_inside=False)
    return _without(keyed, stored(leaks.select(key), "leaks"), key).select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Pack what is left into training sequences."""
    return packing.pack_documents(docs)


STAGES = [
    ("quality classifier", keep_good_documents),
    ("near duplicates", keep_one_of_similar),
    ("repeated passages", cut_repeated_passages),
    ("benchmark decontamination", drop_leaked_benchmarks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, base: str) -> DataFrame:
    """Apply all stages to the documents of a data folder; each stage's result is stored for the next."""
    docs = read_table(spark, base, "documents")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, base), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, base)

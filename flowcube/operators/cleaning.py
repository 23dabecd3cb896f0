"""Cleaning raw flow records: completeness, redelivered copies, quarantine, profile."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from flowcube import config
from flowcube.functions import is_missing
from flowcube.sources.flows import USED_FLOW_COLUMNS

# Columns checked by the completeness filter that ignores time.
UNTIMED_REQUIRED = [c for c in config.REQUIRED_COLUMNS if c != "event_ts"]


def complete_rows(df: DataFrame, required=None) -> DataFrame:
    """Rows with every required column present (not NULL, not NaN).

    +Infinity, -Infinity and negative values are kept.  The predicate is
    pushed into the Parquet scan where it can be (IS NOT NULL filters).
    """
    required = config.REQUIRED_COLUMNS if required is None else required
    floating = _floating(df)
    cond = reduce(lambda a, b: a & b, [~is_missing(c, c in floating) for c in required])
    return df.filter(cond)


def _floating(df: DataFrame) -> set:
    return {
        f.name for f in df.schema.fields if isinstance(f.dataType, (T.DoubleType, T.FloatType))
    }


def drop_redelivered(df: DataFrame) -> DataFrame:
    """Keep one row per record; redelivered copies of a record are identical.

    Because copies are whole-row identical, a row-level distinct removes
    them.  It plans as a hash aggregate on the row (no sort), where a
    first-value dedup on the key alone would need a sort aggregate for the
    string columns.  No record has more than a few copies, so no group is hot.
    """
    return df.distinct()


def clean_flows(raw: DataFrame) -> DataFrame:
    """The clean flow table: complete rows, one per record_id, used columns."""
    return drop_redelivered(complete_rows(raw.select(*USED_FLOW_COLUMNS)))


def incomplete_flows(raw: DataFrame, required=None) -> DataFrame:
    """Rows with all of `required` present, copies kept (untimed check by default)."""
    required = UNTIMED_REQUIRED if required is None else required
    return complete_rows(raw.select(*USED_FLOW_COLUMNS), required)


def first_missing_reason(df: DataFrame, required=None):
    """Name of the first required column that is NULL or NaN, else NULL."""
    required = config.REQUIRED_COLUMNS if required is None else required
    floating = _floating(df)
    expr = None
    for c in required:
        cond = is_missing(c, c in floating)
        expr = F.when(cond, F.lit(c)) if expr is None else expr.when(cond, F.lit(c))
    return expr


def quarantine(raw: DataFrame, required=None) -> DataFrame:
    """One row per rejected record_id with the first missing column as reason."""
    reason = first_missing_reason(raw, required)
    return (
        raw.select("record_id", reason.alias("reason"))
        .filter(F.col("reason").isNotNull())
        .distinct()
    )


def profile(df: DataFrame) -> DataFrame:
    """Per column: Spark type name and count of present values, plus table size.

    One aggregation pass computes every count; the result is unpivoted to
    one row per column.
    """
    fields = df.schema.fields
    present = []
    for f in fields:
        c = F.col(f.name)
        ok = c.isNotNull()
        if isinstance(f.dataType, (T.DoubleType, T.FloatType)):
            ok = ok & ~F.isnan(c)
        present.append(F.count(F.when(ok, F.lit(1))).alias(f"n{len(present)}"))
    counts = df.agg(F.count(F.lit(1)).alias("row_count"), *present)
    entries = F.array(
        *[
            F.struct(
                F.lit(f.name).alias("column_name"),
                F.lit(f.dataType.simpleString()).alias("data_type"),
                F.col(f"n{i}").alias("non_null"),
            )
            for i, f in enumerate(fields)
        ]
    )
    return counts.select(F.inline(entries), "row_count").select(
        "column_name",
        "data_type",
        F.col("non_null").cast("long"),
        F.col("row_count").cast("long"),
        F.lit(len(fields)).cast("long").alias("column_count"),
    )

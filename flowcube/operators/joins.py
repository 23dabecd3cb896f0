"""Choosing how to join by the size of a table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Rows of a few numbers that every executor may get (about 40 MB).
SHARED_ROWS = 1_000_000


def shared_if_small(df: DataFrame) -> DataFrame:
    """Mark a table of short rows for a broadcast join if it is small enough; else the join shuffles."""
    return F.broadcast(df) if df.count() <= SHARED_ROWS else df

"""Reading the corpus tables and storing intermediate results in the cluster's shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from flowcube.operators.joins import shared_if_small
from flowcube.sources.store import written as stored

__all__ = ["read_table", "shared_if_small", "stored"]


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """A Parquet table (file or folder of part files) of a data folder."""
    return spark.read.parquet(f"{base.rstrip('/')}/{name}.parquet")

"""Model store: fitted models and their parameter tables, versioned with markers.

Each artifact lives in its own folder of versions.  A version is visible
once its marker is written (last), so a crashed save never replaces a good
model, and nothing is deleted.
"""

from __future__ import annotations

import json
import time
import uuid

from pyspark.sql import DataFrame, SparkSession

from flowcube.sources.flows import table_path
from flowcube.sources.store import TableStore, exists, input_key, workspace


class ModelStore:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    @classmethod
    def for_data(cls, spark: SparkSession, base: str) -> "ModelStore":
        """The models of a data folder's flow records as they are now."""
        return cls(spark, workspace(spark, f"models-{input_key(spark, base, table_path(base, 'flow_records'))}"))

    def _tables(self, name: str) -> TableStore:
        return TableStore(self.spark, f"{self.root}/tables/{name}")

    def save_table(self, name: str, df: DataFrame) -> None:
        self._tables(name).write_load({"data": df}, kind="build")

    def has_table(self, name: str) -> bool:
        return self._tables(name).is_complete()

    def load_table(self, name: str) -> DataFrame:
        return self._tables(name).read("data")

    def save_params(self, name: str, params: dict) -> None:
        """A small dict of fitted constants, stored as one JSON row."""
        df = self.spark.createDataFrame([(json.dumps(params),)], "params string")
        self.save_table(name, df)

    def load_params(self, name: str) -> dict:
        return json.loads(self.load_table(name).first()["params"])

    def _ml_marker(self, name: str) -> str:
        return f"{self.root}/ml/{name}/_current"

    def save_ml(self, name: str, model) -> str:
        """Save a fitted model to a new version folder, then point the marker at it."""
        path = f"{self.root}/ml/{name}/v-{uuid.uuid4().hex[:12]}"
        model.save(path)
        saved_at = time.time()
        self.spark.createDataFrame([(path, saved_at)], "path string, saved_at double").coalesce(
            1
        ).write.mode("append").json(self._ml_marker(name))
        return path

    def has_ml(self, name: str) -> bool:
        return exists(self.spark, self._ml_marker(name))

    def ml_path(self, name: str) -> str:
        # One marker row per completed save; the newest wins.
        rows = self.spark.read.schema("path string, saved_at double").json(self._ml_marker(name)).collect()
        return max(rows, key=lambda r: r.saved_at).path

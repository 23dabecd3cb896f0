"""Stored tables: append-only loads with completion markers.

A warehouse is a folder of tables, each partitioned by ``load_id``.  A load
becomes visible only after its marker is written, which happens last, so a
failed build or append leaves nothing half-visible and nothing has to be
deleted.  A forced rebuild writes a new load of kind ``build``; readers take
the newest complete build and every complete append after it.
"""

from __future__ import annotations

import datetime as _dt
import hashlib
import os
import random
import re
import tempfile
import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

MARKERS = "_loads"
# Folder of this package's stored tables under the shared folder, with a
# layout version so a later layout never misreads an earlier one.
LAYOUT = "flowcube/v5"
_MARKER_SCHEMA = T.StructType(
    [
        T.StructField("load_id", T.LongType()),
        T.StructField("attempt", T.StringType()),
        T.StructField("kind", T.StringType()),
        T.StructField("tables", T.ArrayType(T.StringType())),
        T.StructField("written_at", T.TimestampNTZType()),
    ]
)


def workspace(spark: SparkSession, name: str) -> str:
    """A folder for this job's stored tables under the cluster's shared folder.

    The shared folder is the session's checkpoint directory
    (``spark.checkpoint.dir``).  A local session without one gets a fresh
    local folder; on a cluster, where executors don't share local folders,
    that is an error.
    """
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        base = spark.sparkContext.getCheckpointDir()
    if not base:
        if not re.match(r"local($|\[)", spark.sparkContext.master):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        base = tempfile.mkdtemp(prefix="flowcube-")
        spark.sparkContext.setCheckpointDir(base)
    return f"{base.rstrip('/')}/{LAYOUT}/{name}"


def path_key(path: str) -> str:
    """Short stable key of an input path, to keep derived tables apart."""
    return hashlib.sha1(os.path.abspath(path).encode()).hexdigest()[:12]


def input_key(spark: SparkSession, path: str, *tables: str) -> str:
    """Key of the present content of input tables: it changes with any file's name, size or time.

    Tables derived from them are stored under this key, so they never outlive their input.
    """
    files = spark.read.format("binaryFile").load(list(tables)).select("path", "length", "modificationTime")
    state = files.agg(F.count("*"), F.sum(F.xxhash64(*files.columns).cast("decimal(38,0)"))).first()
    return hashlib.sha1(f"{path_key(path)} {tuple(state)}".encode()).hexdigest()[:12]


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs(spark, path)
    return bool(fs.exists(hpath))


def stored_bytes(spark: SparkSession, path: str) -> int:
    """Total bytes of the data files under a folder (recursive)."""
    fs, hpath = _fs(spark, path)
    if not fs.exists(hpath):
        return 0
    return int(fs.getContentSummary(hpath).getLength())


def written(df: DataFrame, name: str) -> DataFrame:
    """Write a DataFrame to a new folder in the shared folder and read it back.

    Cuts the lineage: what follows reads the files, so neither a second use
    nor a lost executor computes the rows again, and nothing stays cached.
    """
    spark = df.sparkSession
    path = workspace(spark, f"steps/{name}-{uuid.uuid4().hex}")
    df.write.option("compression", "zstd").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


class TableStore:
    """A folder of tables written in loads, each load made visible by a marker.

    Data of a load goes to ``<table>/load_id=<n>/attempt=<a>``; the marker
    names the attempt that completed, so files of a crashed attempt are
    never read.  Writing a load id whose marker exists is a no-op, which
    makes a replayed stream micro-batch idempotent.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def table_path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def load_path(self, name: str, load_id: int, attempt: str) -> str:
        return f"{self.table_path(name)}/load_id={load_id}/attempt={attempt}"

    def loads(self) -> DataFrame:
        path = f"{self.root}/{MARKERS}"
        if not exists(self.spark, path):
            return self.spark.createDataFrame([], _MARKER_SCHEMA)
        return self.spark.read.schema(_MARKER_SCHEMA).option("recursiveFileLookup", True).json(path)

    def _markers(self) -> dict:
        """{load_id: (attempt, kind)}; the first marker of a load wins (one row per load)."""
        first = {}
        for r in sorted(self.loads().collect(), key=lambda r: (r.load_id, r.written_at)):
            first.setdefault(r.load_id, (r.attempt, r.kind))
        return first

    def visible(self) -> list[tuple[int, str]]:
        """(load_id, attempt) of complete loads from the newest complete build on."""
        marks = self._markers()
        builds = [i for i, (_, kind) in marks.items() if kind == "build"]
        start = max(builds) if builds else min(marks, default=0)
        return sorted((i, a) for i, (a, _) in marks.items() if i >= start)

    def visible_loads(self) -> list[int]:
        return [i for i, _ in self.visible()]

    def is_complete(self) -> bool:
        return bool(self.visible())

    @staticmethod
    def next_load_id() -> int:
        """A new load's id: later loads have larger ones, and loads written at once differ."""
        return time.time_ns() // 1_000_000 * 1_000_000 + random.randrange(1_000_000)

    def _marker_path(self, load_id: int) -> str:
        return f"{self.root}/{MARKERS}/{load_id}"

    def write_load(self, tables: dict, kind: str, load_id: int | None = None) -> int:
        """Write one load of every table, then its marker (last)."""
        if load_id is None:
            load_id = self.next_load_id()
        elif exists(self.spark, f"{self._marker_path(load_id)}/_SUCCESS"):
            return load_id
        attempt = "a" + uuid.uuid4().hex[:16]
        for name, df in tables.items():
            df.write.mode("append").parquet(self.load_path(name, load_id, attempt))
        marker = self.spark.createDataFrame(
            [(int(load_id), attempt, kind, sorted(tables), _dt.datetime.now())], _MARKER_SCHEMA
        )
        marker.coalesce(1).write.mode("append").json(self._marker_path(load_id))
        return load_id

    def read(self, name: str, schema: T.StructType | None = None, visible=None) -> DataFrame:
        """The visible rows of a table (partition-pruned to visible loads).

        `visible` may pass a result of ``visible()`` already in hand, to skip
        reading the markers again.
        """
        visible = [f"{i}:{a}" for i, a in (self.visible() if visible is None else visible)]
        path = self.table_path(name)
        if not visible or not exists(self.spark, path):
            if schema is None:
                raise FileNotFoundError(f"no complete load of {name} under {self.root}")
            return self.spark.createDataFrame([], schema)
        df = self.spark.read.option("basePath", path).parquet(path)
        key = F.concat_ws(":", F.col("load_id").cast("string"), F.col("attempt"))
        out = df.filter(key.isin(visible)).drop("load_id", "attempt")
        return out if schema is None else out.select(*[f.name for f in schema.fields])

    def files_bytes(self, name: str, visible=None) -> int:
        """Stored bytes of a table's visible loads."""
        return sum(
            stored_bytes(self.spark, self.load_path(name, i, a))
            for i, a in (self.visible() if visible is None else visible)
        )

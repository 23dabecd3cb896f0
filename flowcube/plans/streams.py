"""Streaming jobs over a data folder: replay, live cubes, event-time windows, scoring.

Each job keeps its checkpoint and tables in one folder per input under the
session's shared folder, so running it again resumes from the checkpoint
instead of recounting.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flowcube import config
from flowcube.operators import features as FT
from flowcube.operators import windows as W
from flowcube.plans import features as feat_plans
from flowcube.plans import models as model_plans
from flowcube.plans.flows import FLOW_ATTRIBUTES_SQL, data_partitions, flows_key
from flowcube.plans.monitor import WINDOW_STATS_SQL
from flowcube.sources.models import ModelStore
from flowcube.sources.flows import read_flow_records, table_path
from flowcube.sources.store import TableStore, path_key, stored_bytes, workspace
from flowcube.streaming import cubes, event_time, replay
from flowcube.streaming.sources import flow_stream, run_available, state_partitions


def _root(spark, base, name):
    return workspace(spark, f"{name}-{path_key(base)}")


def _live_cubes(spark: SparkSession, base: str) -> TableStore:
    root = _root(spark, base, "live")
    store = TableStore(spark, f"{root}/tables")
    raw = flow_stream(spark, table_path(base, "flow_records"))
    parts = state_partitions(stored_bytes(spark, table_path(base, "flow_records")))
    cubes.run_cubes(cubes.clean_stream(raw), store, f"{root}/_checkpoints/cubes", partitions=parts)
    return store


def stream_totals(spark, base):
    return cubes.totals(spark, _live_cubes(spark, base))


def stream_hour_cube(spark, base):
    store = _live_cubes(spark, base)
    return cubes.read_cube(store, "stream_olap_hour").select("hour", "attack", "benign", "bytes").orderBy("hour")


def stream_service_cube(spark, base):
    store = _live_cubes(spark, base)
    return cubes.read_cube(store, "stream_olap_port").select("service_type", "flow_count").orderBy(
        F.desc("flow_count"), "service_type"
    )


def top_services(spark, base, k=8):
    cube = stream_service_cube(spark, base)
    # At most one row per service type (15): the ranking window is bounded.
    w = Window.orderBy(F.desc("flow_count"), "service_type")
    return cube.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k).select(
        "rank", "service_type", "flow_count"
    )


def _replay_root(spark: SparkSession, base: str) -> str:
    return workspace(spark, f"replay-{flows_key(spark, base)}")


def _replayed(spark: SparkSession, base: str) -> TableStore:
    path = table_path(base, "flow_records")
    parts = data_partitions(spark, stored_bytes(spark, path))
    return replay.replay(spark, flow_stream(spark, path), _replay_root(spark, base), parts)


def replay_flow_stream(spark: SparkSession, base: str) -> DataFrame:
    """Per-window statistics of the replay, read from the stream's sink."""
    store = _replayed(spark, base)
    return W.batch_stats(replay.read_windows(store)).orderBy("batch_no")


def stream_alerts(spark: SparkSession, base: str) -> DataFrame:
    """The alert log of the replay: alerts are stored as windows close and numbered at its end."""
    _replayed(spark, base)
    return replay.alert_store(spark, _replay_root(spark, base)).read("stream_alerts").orderBy("seq")


def olap_snapshot(spark: SparkSession, base: str) -> DataFrame:
    """The replay's hour cube and service cube as of one moment, each numbered in display order.

    Both tables come from the same stored load, whose id is looked up once.
    """
    _replayed(spark, base)
    store = replay.cube_store(spark, _replay_root(spark, base))
    visible = store.visible()
    hour = cubes.read_cube(store, "stream_olap_hour", visible)
    service = cubes.read_cube(store, "stream_olap_port", visible)
    # At most 24 hours and 15 services: the numbering windows are bounded.
    hours = hour.select(
        F.lit("hour").alias("cube"),
        F.row_number().over(Window.orderBy("hour")).alias("pos"),
        "hour",
        F.lit(None).cast("string").alias("service_type"),
        (F.col("attack") + F.col("benign")).alias("flow_count"),
        "attack",
        "benign",
        "bytes",
    )
    services = service.select(
        F.lit("service").alias("cube"),
        F.row_number().over(Window.orderBy(F.desc("flow_count"), "service_type")).alias("pos"),
        "service_type",
        "flow_count",
    )
    return hours.unionByName(services, allowMissingColumns=True)


def event_time_window_stats(spark: SparkSession, base: str) -> DataFrame:
    """Counts of each closed event-time window, and how many flows came too late for it."""
    root = _root(spark, base, "event-time")
    store = TableStore(spark, f"{root}/tables")
    parts = state_partitions(stored_bytes(spark, table_path(base, "flow_records")))
    event_time.run_window_counts(
        flow_stream(spark, table_path(base, "flow_records")), store, f"{root}/_checkpoints/windows", partitions=parts
    )
    windows = store.read("window_stats", event_time.WINDOW_STATS_SCHEMA)
    return event_time.with_late_flows(windows, read_flow_records(spark, base)).orderBy("window_start")


def score_stream_with_model(spark: SparkSession, base: str) -> DataFrame:
    """Score arriving flows with the stored classifier; append predictions to a table."""
    models = ModelStore.for_data(spark, base)
    model = model_plans.load_or_fit_classifier(spark, base, models)
    if not models.has_table("feature_medians"):
        feat_plans.imputed_flows(spark, base)
    medians = models.load_params("feature_medians")
    root = _root(spark, base, "scored")
    raw = flow_stream(spark, table_path(base, "flow_records"))
    clean = cubes.clean_stream(raw)
    scored = model_plans.with_attack_proba(
        model, FT.impute_non_finite(clean, medians).select("record_id", *config.FEATURES)
    ).select("record_id", "rf_pred", "attack_proba", F.current_timestamp().alias("scored_at"))
    sink = f"{root}/predictions"
    run_available(
        scored.writeStream.outputMode("append").format("parquet").option("path", sink),
        f"{root}/_checkpoints/scoring",
        state_partitions(stored_bytes(spark, table_path(base, "flow_records"))),
    )
    return spark.read.parquet(sink)


# --- SQL self-checks (DuckDB dialect): streams must end equal to batch answers ---


REPLAYED_WINDOW_STATS_SQL = WINDOW_STATS_SQL

STREAM_TOTALS_SQL = f"""
SELECT count(*) AS total_flows, count(*) FILTER (WHERE is_attack = 1) AS total_attacks,
  count(*) FILTER (WHERE is_attack = 0) AS total_benign
FROM ({FLOW_ATTRIBUTES_SQL})
"""

SERVICE_CUBE_SQL = f"""
SELECT service_type, count(*) AS flow_count FROM ({FLOW_ATTRIBUTES_SQL}) GROUP BY service_type
"""

TOP_SERVICES_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY flow_count DESC, service_type) AS INTEGER) AS rank,
  service_type, flow_count
FROM ({SERVICE_CUBE_SQL}) QUALIFY rank <= 8
"""

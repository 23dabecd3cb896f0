"""Job-level laws for queries whose answer is open or not expressible in SQL."""

import datetime as dt
import math
import os
import tempfile

from pyspark.sql import functions as F

from flowcube.operators.timeline import synthetic_times
from flowcube.plans import warehouse as wh
from flowcube.sources.store import workspace


def test_synthetic_times_follow_record_order_and_slots(spark):
    ids = [5, 1, 9, 2, 7, 3, 100, 42]
    df = spark.createDataFrame([(i,) for i in ids], "record_id long")
    out = synthetic_times(df, "2017-07-07 13:00:00", 4, 42).orderBy("record_id").collect()
    again = synthetic_times(df.repartition(3), "2017-07-07 13:00:00", 4, 42).orderBy("record_id").collect()
    assert out == again
    start = dt.datetime(2017, 7, 7, 13)
    span = 4 * 3600 * 10**6
    n = len(ids)
    for i, r in enumerate(out):
        us = (r.synthetic_ts - start) // dt.timedelta(microseconds=1)
        assert math.floor(i * span / n) <= us < math.floor((i + 1) * span / n)
    times = [r.synthetic_ts for r in out]
    assert times == sorted(times)


def test_csv_export_round_trips_infinities_and_padding(spark):
    rows = [(1, float("inf"), " BENIGN"), (2, float("-inf"), "DDoS"), (3, 1.5, None)]
    df = spark.createDataFrame(rows, "flow_id long, bytes_per_sec double, label string")
    out = tempfile.mkdtemp(prefix="export-test-")
    counts = {r.table_name: r.rows_written for r in wh.export_csv(spark, {"t": df}, os.path.join(out, "x")).collect()}
    assert counts == {"t": 3}
    back = wh.read_exported_csv(spark, os.path.join(out, "x", "t"), df.schema)
    assert sorted(back.collect()) == sorted(df.collect())


def test_warehouse_inventory_and_sql_access(spark, data_root):
    sf = os.path.join(data_root, "sf0.001")
    inv = {r.table_name: r for r in wh.warehouse_inventory(spark, sf).collect()}
    fact = wh.build_flow_warehouse(spark, sf)
    assert inv["fact_flows"].row_count == fact.count()
    assert all(r.size_mib > 0 or r.row_count < 100 for r in inv.values())
    cells = wh.warehouse_sql(spark, sf)
    assert cells.agg(F.sum("flow_count")).first()[0] == fact.count()
    # A second build is skipped: the same load stays visible.
    assert wh.build_flow_warehouse(spark, sf).count() == fact.count()


def test_append_is_idempotent_and_keeps_old_ids(spark, data_root):
    sf = os.path.join(data_root, "sf0.001")
    first = {r.flow_id: tuple(r) for r in wh.append_flows_to_warehouse(spark, sf).collect()}
    again = {r.flow_id: tuple(r) for r in wh.append_flows_to_warehouse(spark, sf).collect()}
    assert first == again
    full = {r.flow_id: r for r in wh.build_flow_warehouse(spark, sf).collect()}
    assert set(first) == set(full)


def test_model_store_round_trip_and_training_reuse(spark, data_root):
    from flowcube.plans import models

    sf = os.path.join(data_root, "sf0.001")
    trip = models.model_store_round_trip(spark, sf).collect()
    assert all(r.identical for r in trip) and len(trip) == 6
    status = {r.model: r.status for r in models.train_all_models(spark, sf).collect()}
    assert set(status.values()) == {"kept"}
    summary = {r.model: r.metric_value for r in models.model_summary(spark, sf).collect()}
    assert set(summary) == {"Isolation Forest", "Random Forest", "ARIMA", "Apriori"}


def test_stream_scoring_matches_batch_scoring(spark, data_root):
    from flowcube.plans import models, streams

    sf = os.path.join(data_root, "sf0.001")
    streamed = streams.score_stream_with_model(spark, sf)
    batch = models.score_attacks(spark, sf)
    joined = streamed.join(batch.withColumnRenamed("attack_proba", "b"), "record_id")
    assert joined.count() >= batch.count()
    assert joined.filter(F.abs(F.col("attack_proba") - F.col("b")) > 1e-12).count() == 0


def test_event_time_windows_close_behind_the_watermark(spark):
    from flowcube.streaming import event_time
    from flowcube.sources.flows import USED_FLOW_SCHEMA
    from flowcube.sources.store import TableStore
    from flowcube.streaming.sources import flow_stream
    from tests.helpers import flow, frame

    rows = [flow(i, minute=i) for i in range(1, 60)]
    rows += [flow(100, minute=3, label="DDoS"), flow(100, minute=3, label="DDoS")]  # a redelivered copy
    rows += [flow(200, minute=500)]  # a late-day row that moves the watermark past every window
    folder = tempfile.mkdtemp(prefix="feed-")
    frame(spark, rows).coalesce(1).write.parquet(os.path.join(folder, "part"))
    store = TableStore(spark, workspace(spark, "test-event-time"))
    raw = flow_stream(spark, os.path.join(folder, "part"), file_glob="*.parquet", schema=USED_FLOW_SCHEMA)
    event_time.run_window_counts(raw, store, workspace(spark, "test-event-time-ck"))
    got = {r.window_start.minute: (r.flows, r.attacks) for r in store.read("window_stats").collect()
           if r.window_start.hour == 13}
    assert got[0] == (5, 1)
    assert sum(f for f, _ in got.values()) == 60

    # Too late for a closed window, and for one that no flow came to in time.
    late = [flow(300, minute=4), flow(300, minute=4), flow(301, minute=100), flow(302, minute=900)]
    frame(spark, late).coalesce(1).write.mode("append").parquet(os.path.join(folder, "part"))
    event_time.run_window_counts(raw, store, workspace(spark, "test-event-time-ck"))
    feed = spark.read.parquet(os.path.join(folder, "part"))
    windows = event_time.with_late_flows(store.read("window_stats"), feed).collect()
    assert sum(r.flows for r in windows) == 61
    assert sorted((r.window_start.hour, r.window_start.minute, r.flows, r.late_flows) for r in windows if r.late_flows) == [
        (13, 0, 5, 1), (14, 40, 0, 1)]
    assert event_time.with_late_flows(store.read("window_stats").limit(0), feed).count() == 0


def test_anomaly_and_forecast_laws_on_the_tables(spark, sf001):
    from flowcube.plans import features, models

    scored = models.score_anomalies(spark, sf001).join(
        features.flows_with_attributes(spark, sf001).select("record_id", "is_attack"), "record_id"
    )
    assert scored.filter("anomaly_score <= -1 OR anomaly_score >= 0").count() == 0
    by_class = {r.is_attack: (r.s, r.f) for r in scored.groupBy("is_attack").agg(
        F.avg("anomaly_score").alias("s"), F.avg("iso_pred").alias("f")).collect()}
    assert by_class[1][0] < by_class[0][0]
    assert abs(by_class[0][1] - 0.15) < 0.01

    fc = models.forecast_attacks(spark, sf001).toPandas()
    assert len(fc) == 18 and list(fc.step) == list(range(1, 19))
    assert ((fc.lower_ci <= fc.forecast) & (fc.forecast <= fc.upper_ci)).all()
    width = (fc.upper_ci - fc.lower_ci).values
    assert all(b >= a - 1e-9 for a, b in zip(width, width[1:]))
    assert fc.is_holdout.sum() == 12
    err = models.forecast_errors(spark, sf001).first()
    assert err.holdout_points == 12 and err.mae <= err.rmse
    fit = models.fit_forecasts(spark, sf001).first()
    assert fit.status in ("fitted", "fallback") and (fit.sigma2 is None or fit.sigma2 >= 0)

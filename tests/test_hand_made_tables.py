"""Jobs on a small made-up data folder, with expected values worked out by hand."""

import datetime as dt
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import functions as F

from flowcube.operators import quantiles, sessions
from flowcube.operators.timeline import slot_start
from flowcube.plans import evaluation, features, flows, inspection, models, monitor, olap, streams, warehouse
from flowcube.sources.csv import read_flows_csv
from flowcube.sources.store import TableStore, workspace
from tests.helpers import BASE, flow, frame



def at(hour, minute=0):
    return BASE.replace(hour=hour, minute=minute)

SCORES = "run_id long, record_id long, score double, predicted int, scored_at timestamp_ntz"


@pytest.fixture(scope="module")
def base(spark, tmp_path_factory):
    """Seven flows from 12:00 to 18:30; the last is incomplete, and the first was delivered twice."""
    folder = str(tmp_path_factory.mktemp("flows"))
    rows = [
        flow(1, 70, "DDoS", 80, syn_count=1, ack_count=0, bytes_per_sec=100.0, pkt_size_avg=10.0),
        flow(2, 72, "DDoS", 80, syn_count=2, ack_count=0, bytes_per_sec=200.0, pkt_size_avg=20.0),
        flow(3, 80, "BENIGN", 443, bytes_per_sec=50.0),
        flow(4, 239, "PortScan", 22, bytes_per_sec=10.0, event_ts=BASE + dt.timedelta(minutes=239, microseconds=123456)),
        flow(5, 330, "PortScan", 8080, bytes_per_sec=5.0),
        flow(6, -60, "BENIGN", 53, bytes_per_sec=float("inf")),
        flow(7, 0, None),
    ]
    frame(spark, [*rows, rows[0]]).withColumn("note", F.lit("x")).repartition(3).write.parquet(f"{folder}/flow_records.parquet")
    scores = [(1, i, s, p, BASE) for i, s, p in [(1, 0.9, 1), (2, 0.4, 0), (3, 0.1, 0), (4, 0.8, 1), (6, None, 1)]]
    scores += [(2, i, s, p, BASE) for i, s, p in [(1, 0.2, 0), (2, 0.7, 1), (3, 0.6, 1), (4, 0.9, 1), (5, 0.9, 1)]]
    scores += [(9002, i, -0.5, p, BASE) for i, p in [(1, 1), (2, 0), (3, 1), (4, 1)]]
    spark.createDataFrame(scores, SCORES).write.parquet(f"{folder}/flow_scores.parquet")
    runs = [(1, "random_forest", "classification", "{}", BASE, []), (2, "random_forest", "classification", "{}", at(15), [])]
    schema = "run_id long, model_type string, task string, params string, trained_at timestamp_ntz, features array<string>"
    spark.createDataFrame(runs, schema).write.parquet(f"{folder}/model_runs.parquet")
    alerts = [(1, 0, BASE, kind, "HIGH", 60, None) for kind in ("SYN Flood", "\tSYN Flood ", "SYN Flood")]
    schema = "replay_id long, batch_no long, alert_time timestamp_ntz, alert_type string, severity string, match_count long, details string"
    spark.createDataFrame(alerts, schema).write.parquet(f"{folder}/alert_log.parquet")
    return folder


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_slices_and_dice(spark, base):
    assert rows(olap.slice_attacks(spark, base).select("flow_id", "hour", "service_type")) == [
        (1, 14, "HTTP"), (2, 14, "HTTP"), (4, 16, "SSH"), (5, 18, "HTTP-Alt"),
    ]
    assert rows(olap.dice_detailed(spark, base)) == [
        (14, "mid_afternoon", "HTTP", 1, "attack", 2, 150.0, 1.5, 15.0),
        (16, "late_afternoon", "SSH", 1, "attack", 1, 10.0, 0.0, 50.0),
    ]


def test_rollups(spark, base):
    assert rows(olap.rollup_period(spark, base)) == rows(spark.createDataFrame([
        ("early_afternoon", 0, 1, float("inf"), 60.0), ("late_afternoon", 1, 1, 10.0, 60.0),
        ("mid_afternoon", 0, 1, 50.0, 60.0), ("mid_afternoon", 1, 2, 150.0, 60.0), (None, 1, 1, 5.0, 60.0),
    ], "a string, b int, c long, d double, e double"))
    five = {(r.time_bucket, r.is_attack): r.flow_count for r in olap.rollup_5min(spark, base).collect()}
    assert five[at(14, 10), 1] == 2 and five[at(16, 55), 1] == 1 and len(five) == 5


def test_pivots_ports_and_span(spark, base):
    assert [tuple(r) for r in olap.pivot_service_metrics(spark, base).collect()] == [
        ("HTTP", 2, 15.0, 150.0, 1.5, 0.0), ("HTTP-Alt", 1, 50.0, 5.0, 0.0, 0.0), ("SSH", 1, 50.0, 10.0, 0.0, 0.0),
    ]
    assert {tuple(r) for r in olap.ports_per_service(spark, base).collect()} == {
        (s, 1) for s in ("HTTP", "HTTPS", "SSH", "HTTP-Alt", "DNS")
    }
    assert tuple(olap.time_span(spark, base).first()) == (6, at(12), at(18, 30), 0, 5)


def test_last_twelve_buckets_are_held_out(spark, base):
    held = features.temporal_holdout(spark, base).collect()
    # From 14:10 to 18:30 there are 53 steps of five minutes.
    assert [r.split for r in held] == ["train"] * 41 + ["test"] * 12 and sum(r.attack_count for r in held) == 4


def test_warehouse_tables_are_stored_and_joined(spark, base):
    assert [(r.time_id, r.hour) for r in warehouse.build_dim_time(spark, base).orderBy("time_id").collect()] == [
        (1, 12), (2, 14), (3, 14), (4, 14), (5, 16), (6, 18),
    ]
    assert rows(warehouse.build_dim_port(spark, base).select("dst_port", "is_privileged")) == [
        (22, 1), (443, 1), (53, 1), (80, 1), (8080, 0),
    ]
    joined = warehouse.star_join_flows(spark, base)
    assert rows(joined.select("flow_id", "dst_port", "label")) == [
        (1, 80, "DDoS"), (2, 80, "DDoS"), (3, 443, "BENIGN"), (4, 22, "PortScan"), (5, 8080, "PortScan"), (6, 53, "BENIGN"),
    ]
    assert rows(warehouse.ml_training_view(spark, base).select("flow_id", "is_attack", "hour"))[3] == (4, 1, 16)
    assert rows(flows.quarantine_flow_records(spark, base)) == [(7, "label")]


def test_exported_times_keep_their_microseconds(spark, base, tmp_path):
    warehouse.export_warehouse_csv(spark, base, str(tmp_path))
    stored = warehouse.build_warehouse(spark, base).read("dim_time")
    back = warehouse.read_exported_csv(spark, f"{tmp_path}/dim_time", stored.schema)
    assert rows(back) == rows(stored) and any("123456" in repr(r) for r in rows(back))


def test_times_that_a_zone_skips_stay(spark, tmp_path):
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        from flowcube.sources.csv import CSV_HEADERS

        row = {ours: "1" for ours in CSV_HEADERS.values()} | {"event_ts": "2026-03-08 02:30:00.000001"}
        table = spark.createDataFrame([row]).select(*[F.col(ours).alias(header) for header, ours in CSV_HEADERS.items()])
        table.write.option("header", True).csv(f"{tmp_path}/csv")
        got = read_flows_csv(spark, f"{tmp_path}/csv").select(F.col("event_ts").cast("string")).first()[0]
        assert got == "2026-03-08 02:30:00.000001"
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_profile_covers_every_stored_column(spark, base):
    profile = {r.column_name: (r.data_type, r.non_null, r.row_count, r.column_count) for r in flows.profile_table(spark, base).collect()}
    assert profile["note"] == ("string", 8, 8, 18) and profile["label"] == ("string", 7, 8, 18) and len(profile) == 18


def test_predictions_without_a_score_flag_flows(spark, base):
    from flowcube.operators.evaluation import latest_predictions
    from flowcube.sources.flows import read_flow_scores

    assert rows(latest_predictions(read_flow_scores(spark, base), 1)) == [(1, 1), (2, 0), (3, 0), (4, 1), (6, 1)]
    assert monitor.model_driven_alerts(spark, base).count() == 0


def test_runs_side_by_side(spark, base):
    # Common flows: 1 to 4, of which 1, 2 and 4 are attacks.
    assert rows(evaluation.compare_model_runs(spark, base)) == [
        (1, "random_forest", BASE, 4, 0.75, 1.0, 3), (2, "random_forest", at(15), 4, 0.5, pytest.approx(2 / 3), 0),
    ]
    assert tuple(evaluation.anomaly_detection_accuracy(spark, base).first()) == (0.5, 100.0, 66.67, 4)


def test_alert_types_lose_all_white_space(spark, base):
    assert rows(monitor.alert_breakdown(spark, base)) == [("SYN Flood", "HIGH", 120, 2, 2)]


def test_streams_and_jobs_follow_new_files(spark, base, tmp_path):
    folder = f"{tmp_path}/flow_records.parquet"
    frame(spark, [flow(i, i) for i in range(1, 6)]).repartition(3).write.parquet(folder)
    assert streams.stream_totals(spark, str(tmp_path)).first().total_flows == 5
    assert warehouse.build_flow_warehouse(spark, str(tmp_path)).count() == 5
    frame(spark, [flow(9, 1, "DDoS"), flow(3, 3)]).write.mode("append").parquet(folder)
    assert tuple(streams.stream_totals(spark, str(tmp_path)).first()) == (6, 1, 5)
    assert [tuple(r) for r in streams.top_services(spark, str(tmp_path)).collect()] == [(1, "HTTP", 6)]
    assert warehouse.build_flow_warehouse(spark, str(tmp_path)).count() == 6


def test_loads_written_at_once_all_stay(spark):
    store = TableStore(spark, workspace(spark, "test-at-once"))
    with ThreadPoolExecutor(4) as pool:
        list(pool.map(lambda n: store.write_load({"t": spark.range(n)}, kind="append"), (1, 2, 3, 4)))
    assert store.read("t").count() == 10


def test_slots_of_a_billion_rows(spark):
    n, span = 4_000_000_000, 4 * 3600 * 1_000_000
    got = spark.range(1).select(*[slot_start(F.lit(i), n, span) for i in (0, 1_999_999_999, n)]).first()
    assert [int(v) for v in got] == [0, 1_999_999_999 * span // n, span]


def test_medians_of_a_column_too_large_to_count_whole(spark, monkeypatch):
    monkeypatch.setattr(quantiles, "SMALL_COLUMN", 100)
    table = spark.range(20_001).selectExpr("(id * 7919) % 20001 as a", "cast(id % 3 as double) as b", "if(id = 0, double('-inf'), id) as c")
    assert quantiles.quantile_map(table, ["a", "b", "c"], 0.5) == {"a": 10_000.0, "b": 1.0, "c": 10_000.0}
    assert quantiles.quantile_map(table, ["c"], 0.25, finite_only=True) == {"c": 5000.75}


def test_sessions_end_after_a_pause(spark):
    minutes = [("a", 0), ("a", 4), ("a", 9), ("a", 15), (None, 1), ("", 2), (None, 700), ("a", 1439)]
    table = spark.createDataFrame(
        [(s, BASE.replace(hour=0) + dt.timedelta(minutes=m), m % 2, None if m == 4 else "h") for s, m in minutes],
        "src_ip string, event_ts timestamp_ntz, dst_port int, dst_ip string",
    )
    got = rows(sessions.activity_sessions(table).select("src_ip", "attack_flows", "ports", "targets"))
    assert got == sorted([("a", 3, 2, 1), ("a", 1, 1, 1), ("a", 1, 1, 1), (None, 1, 1, 1), (None, 1, 1, 1), ("", 1, 1, 1)], key=repr)


def test_a_damaged_save_is_noticed(spark):
    fitted = spark.range(5).withColumn("score", F.rand(1))
    assert models.differences(fitted, fitted) == 0
    assert models.differences(fitted, fitted.withColumn("score", F.when(F.col("id") != 3, F.col("score")))) == 2


def test_signatures_mined_on_a_sample_imply_attacks(spark, sf001):
    rules = features.attack_signatures_on_sample(spark, sf001, k=500).collect()
    assert rules and all("ATTACK" in r.consequents and r.confidence >= 0.7 for r in rules)
    assert [r["rank"] for r in rules] == list(range(1, len(rules) + 1))


def test_stored_models_answer_without_training(spark, sf001):
    report = {r.class_name: r for r in inspection.stored_classifier_report(spark, sf001).collect()}
    assert report["accuracy"].f1 >= 0.9 and report["weighted avg"].recall == pytest.approx(report["accuracy"].f1)
    ahead = inspection.forecast_from_stored_fit(spark, sf001).toPandas()
    known = models.forecast_attacks(spark, sf001).toPandas()
    assert ahead[ahead.step.notna()].forecast.tolist() == pytest.approx(known.forecast.tolist())
    rules = features.saved_attack_rules(spark, sf001)
    best = inspection.match_attack_signatures(spark, sf001).agg(F.max("best_lift")).first()[0]
    assert best == rules.agg(F.max("lift")).first()[0]

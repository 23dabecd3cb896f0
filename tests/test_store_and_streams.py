
import pytest
from pyspark.sql import functions as F

from flowcube.operators import windows as W
from flowcube.operators.dimensions import with_flow_attributes
from flowcube.plans.flows import clean_flows
from flowcube.sources.store import TableStore, workspace
from flowcube.streaming import replay
from flowcube.streaming.sources import flow_stream
from tests.helpers import flow, frame


def test_loads_are_idempotent_and_marked_last(spark):
    store = TableStore(spark, workspace(spark, "test-store"))
    assert not store.is_complete()
    store.write_load({"t": spark.range(3)}, kind="stream", load_id=1)
    store.write_load({"t": spark.range(3)}, kind="stream", load_id=1)
    store.write_load({"t": spark.range(2)}, kind="stream", load_id=2)
    assert store.read("t").count() == 5
    # Data without a marker (a crashed attempt) is never read.
    spark.range(100).write.parquet(f"{store.table_path('t')}/load_id=3/attempt=aorphan")
    assert store.read("t").count() == 5
    store.write_load({"t": spark.range(1)}, kind="build")
    assert store.read("t").count() == 1


def test_replay_stream_equals_batch_after_restart(spark, sf001):
    flows = with_flow_attributes(clean_flows(spark, sf001)).filter(F.col("record_id") <= 3000)
    view = W.replay_order(flows).persist()
    expected = {r.batch_no: tuple(r) for r in W.batch_stats(
        W.window_aggregates(W.tumbling(view))).collect()}
    root = workspace(spark, "test-replay")
    landing, store = f"{root}/landing", TableStore(spark, f"{root}/tables")
    # Deliver in two parts, with a stop and restart from the checkpoint between them.
    n = view.count()
    first, second = (view.filter(F.col("record_id") % 2 == part) for part in (0, 1))
    replay.replay_input(first, total=n).repartition(4).write.parquet(landing)
    replay.run_replay(spark, landing, store, f"{root}/ck", max_files_per_trigger=1)
    partial = replay.read_windows(store).count()
    replay.replay_input(second, total=n).repartition(3).write.mode("append").parquet(landing)
    replay.run_replay(spark, landing, store, f"{root}/ck", max_files_per_trigger=2)
    got = {r.batch_no: tuple(r) for r in W.batch_stats(replay.read_windows(store)).collect()}
    assert partial < len(expected)
    assert got == expected


def test_replay_goes_through_each_window_once(spark, tmp_path, monkeypatch):
    flows = with_flow_attributes(frame(spark, [flow(i) for i in range(25)]))
    root, seen, update = workspace(spark, "test-once"), str(tmp_path / "seen"), replay._update
    replay.replay_input(W.replay_order(flows), size=10).write.parquet(f"{root}/landing")

    def noted(key, batches, state):
        with open(seen, "a") as file:
            file.write(f"{key[0]}\n")
        yield from update(key, batches, state)

    monkeypatch.setattr(replay, "_update", noted)
    store = TableStore(spark, f"{root}/tables")
    replay.run_replay(spark, f"{root}/landing", store, f"{root}/ck", size=10, partitions=2)
    with open(seen) as file:
        assert sorted(file.read().split()) == ["0", "1", "2"]
    assert {r.batch_no: r.batch_flows for r in replay.read_windows(store).collect()} == {0: 10, 1: 10, 2: 5}


def test_streamed_ingest_loses_and_repeats_nothing_after_a_stop(spark, monkeypatch):
    rows = [flow(i, minute=i % 50) for i in range(40)]
    rows += [flow(7, minute=7), flow(41, event_ts=None), flow(42, label=None), flow(43, pkt_len_mean=float("nan"))]
    root = workspace(spark, "test-arrivals")
    for part in range(4):
        frame(spark, rows[part::4]).coalesce(1).write.mode("append").parquet(f"{root}/feed")
    feed = flow_stream(spark, f"{root}/feed", file_glob="*.parquet", max_files_per_trigger=1)
    arrived = TableStore(spark, f"{root}/arrived")
    write_load, calls = arrived.write_load, []

    def stop_after_writing(*args, **kw):
        write_load(*args, **kw)
        calls.append(kw["load_id"])
        if len(calls) == 2:
            raise RuntimeError("stopped before the stream noted its progress")

    monkeypatch.setattr(arrived, "write_load", stop_after_writing)
    with pytest.raises(Exception, match="stopped before"):
        replay.land_flows(feed, arrived, f"{root}/ck")
    replay.land_flows(feed, arrived, f"{root}/ck")
    assert calls == [1, 2, 2, 3, 4]
    assert arrived.read("arrived_flows").count() == 41
    ordered = replay.arrived_in_order(arrived, 3).orderBy("stream_seq").collect()
    assert [r.stream_seq for r in ordered] == list(range(1, 41))
    assert [r.record_id for r in ordered] == sorted(range(40), key=lambda i: (i // 5, i))


def test_live_cubes_equal_batch_and_survive_a_rerun(spark, sf001):
    from flowcube.operators import olap
    from flowcube.plans import streams

    first = streams.stream_totals(spark, sf001).first()
    again = streams.stream_totals(spark, sf001).first()
    assert tuple(first) == tuple(again)
    flows = with_flow_attributes(clean_flows(spark, sf001))
    balance = {r.is_attack: r.flow_count for r in olap.class_balance(flows).collect()}
    assert (first.total_flows, first.total_attacks, first.total_benign) == (
        balance[0] + balance[1], balance[1], balance[0])
    snapshot = streams.olap_snapshot(spark, sf001).orderBy("cube", "pos").collect()
    hours, services = ([r for r in snapshot if r.cube == cube] for cube in ("hour", "service"))
    batch = {r.hour: (r.benign_flows, r.attack_flows) for r in olap.pivot_hour_label(flows).collect()}
    assert {r.hour: (r.benign, r.attack) for r in hours} == batch
    assert sum(r.flow_count for r in services) == sum(r.flow_count for r in hours) == first.total_flows
    assert [r.flow_count for r in services] == sorted((r.flow_count for r in services), reverse=True)

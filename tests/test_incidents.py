"""Incident jobs against plain Python on the flow tables, and on chains of hosts made up for the test."""

import datetime as dt
from collections import Counter, defaultdict

import numpy as np
import pytest

from flowcube import config
from flowcube.operators import hosts
from flowcube.plans import incidents, monitor
from flowcube.plans.flows import CLEAN_COLUMNS, clean_flows, flows_key, flows_with_attributes, replayed_flows
from flowcube.plans.inspection import inspect_flows
from flowcube.sources.store import TableStore, workspace

START = dt.datetime(2026, 3, 13, 23, 50)


@pytest.fixture(scope="module")
def folder(data_root):
    return f"{data_root}/sf0.001"


def reached_ports(flows):
    """Per source (ports, start, target, targets), trying every flow as the beginning of a span."""
    pairs, best = defaultdict(list), {}
    for source, target, port, at in flows:
        pairs[source, target].append((at, port))
    for (source, target), seen in pairs.items():
        for at, _ in seen:
            ports = {port for other, port in seen if at <= other < at + dt.timedelta(minutes=5)}
            best[source] = min(best.get(source, (1,)), (-len(ports), at, target))
    targets = Counter(source for source, _ in pairs)
    return {source: (-n, at, target, targets[source]) for source, (n, at, target) in best.items()}


def test_port_scans(spark, folder):
    draw = np.random.default_rng(4)
    minutes = draw.integers(0, 1500, 900) / 20
    rows = [(f"s{a}", f"t{b}", int(p), START + dt.timedelta(minutes=float(m))) for a, b, p, m in zip(*draw.integers(0, [[3], [2], [40]], (3, 900)), minutes)]
    rows += [("x", "y", port, START + dt.timedelta(minutes=minute)) for port, minute in ((1, 0), (2, 5), (1, 5), (3, 9))]
    flows = spark.createDataFrame(rows, "src_ip string, dst_ip string, dst_port int, event_ts timestamp_ntz")
    assert {r[0]: tuple(r[1:]) for r in hosts.port_scans(flows).collect()} == reached_ports(rows)

    flows = clean_flows(spark, folder).join(incidents._addresses(spark, folder), "record_id").where("src_ip is not null and dst_ip is not null")
    want = reached_ports(map(tuple, flows.select("src_ip", "dst_ip", "dst_port", "event_ts").collect()))
    assert {r[0]: tuple(r[1:]) for r in incidents.find_port_scanners(spark, folder).collect()} == want


def test_origins_of_a_long_chain(spark):
    at = [START + dt.timedelta(minutes=i) for i in range(40)]
    rows = [(f"h{i:02}", f"h{i + 1:02}", at[i]) for i in range(20)]
    # A later attack on h05, one back on the origin, one on itself, two at once on z, and one without an address.
    rows += [("q", "h05", at[30]), ("h09", "h00", at[35]), ("w", "w", at[1]), ("h01", "z", at[9]), ("a", "z", at[9]), (None, "n", at[1])]
    attacks = spark.createDataFrame(rows, "src_ip string, dst_ip string, event_ts timestamp_ntz")
    got = {r.host: (r.origin, r.hops, r.attacked_by, r.attacked_at) for r in hosts.attack_origins(attacks).collect()}
    want = {f"h{i:02}": ("h00", i, f"h{i - 1:02}", at[i - 1]) for i in range(1, 21)}
    want |= {x: (x, 0, None, None) for x in ("h00", "q", "a")} | {"z": ("a", 1, "a", at[9])}
    assert got == want
    assert hosts.attack_origins(attacks.limit(0)).count() == 0


def test_incidents(spark, folder):
    alerts = monitor.replay_alerts(spark, folder).collect()
    flows = inspect_flows(spark, folder).where("is_attack = 1").join(incidents._addresses(spark, folder), "record_id").collect()
    fired = sorted({a.batch_no for a in alerts})
    runs = [[b] for b in fired if b - 1 not in fired]
    for run in runs:
        while run[-1] + 1 in fired:
            run.append(run[-1] + 1)
    want = []
    for run in runs:
        mine, inside = [a for a in alerts if a.batch_no in run], [f for f in flows if f.batch_no in run]
        tops = []
        for name in ("src_ip", "dst_ip"):
            count = Counter(f[name] for f in inside if f[name] is not None)
            tops += min(((x, n) for x, n in count.items()), key=lambda t: (-t[1], t[0]), default=(None, 0))
        times = [f.event_ts for f in inside]
        want.append((run[0], run[-1], min(times), max(times), len(mine), sorted({a.alert_type for a in mine}), len(inside), *tops))
    assert want and sorted(map(tuple, incidents.incident_report(spark, folder).collect())) == want


def test_missed_attacks(spark, folder):
    want = defaultdict(lambda: [0] * 6)
    for f in inspect_flows(spark, folder).where("is_attack = 1").collect():
        caught = [f.rf_pred == 1, f.iso_pred == 1, bool(f.window_alerts)]
        for i, value in enumerate([True, f.rf_pred is not None, *caught, not any(caught)]):
            want[f.label][i] += value
    assert {r[0]: list(r[1:]) for r in incidents.missed_attacks(spark, folder).collect()} == want
    attacks = flows_with_attributes(spark, folder).where("is_attack = 1").count()
    assert attacks == sum(v[0] for v in want.values())


def test_feature_drift(spark, folder):
    flows = clean_flows(spark, folder).orderBy("record_id").toPandas()
    half = len(flows) // 2
    got = {r.feature: r for r in incidents.feature_drift(spark, folder).collect()}
    assert list(got) and {*got} == {*config.FEATURES}
    for name in config.FEATURES:
        old, new = np.sort(flows[name][:half]), np.sort(flows[name][half:])
        values = np.unique(flows[name])
        shares = [np.searchsorted(side, values, "right") / len(side) for side in (old, new)]
        assert got[name].drift == pytest.approx(np.abs(shares[0] - shares[1]).max(), abs=1e-12)
        assert (got[name].trained_flows, got[name].new_flows) == (half, len(flows) - half)


def test_replay_order_is_stored_without_what_it_can_derive(spark, folder):
    assert {"time_bucket", "is_attack", "service_type"} < set(replayed_flows(spark, folder).columns)
    stored = TableStore(spark, workspace(spark, f"replay-order-{flows_key(spark, folder)}")).read("replayed_flows")
    assert set(stored.columns) == {"flow_id", "stream_seq", *CLEAN_COLUMNS}

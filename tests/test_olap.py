from flowcube.operators import olap
from flowcube.operators.dimensions import with_flow_attributes
from tests.helpers import flow, frame


def _flows(spark, rows):
    return with_flow_attributes(frame(spark, rows))


def test_dice_hour_bounds_are_inclusive(spark):
    # Port-80 attacks at 13:59, 14:00, 16:59 and 17:00.
    rows = [flow(i, minute=m, label="DDoS") for i, m in enumerate([59, 60, 239, 240], 1)]
    out = olap.dice_attacks(_flows(spark, rows)).collect()
    assert sorted((r.hour, r.flow_count) for r in out) == [(14, 1), (16, 1)]


def test_greedy_drill_down_and_ties(spark):
    # 5, 4 and 3 attacks in hours 13, 14 and 15.
    rows, rid = [], 0
    for hour, n in [(13, 5), (14, 4), (15, 3)]:
        for j in range(n):
            rid += 1
            rows.append(flow(rid, minute=(hour - 13) * 60 + j, label="PortScan"))
    flows = _flows(spark, rows)
    periods = {r.period: (r.attack_flows, r.rank) for r in olap.drill_period(flows).collect()}
    assert periods == {"mid_afternoon": (7, 1), "early_afternoon": (5, 2)}
    hours = {r.hour: r.attack_flows for r in olap.drill_hour(flows).collect()}
    assert hours == {14: 4, 15: 3}
    members = olap.busiest_members(flows).collect()
    assert [(m.busiest_period, m.busiest_hour, m.attack_flows) for m in members] == [("mid_afternoon", 14, 4)]


def test_no_attacks_gives_empty_drill_down(spark):
    flows = _flows(spark, [flow(1), flow(2, minute=70)])
    assert olap.drill_period(flows).count() == 0
    assert olap.drill_hour(flows).count() == 0
    assert olap.drill_bucket(flows).count() == 0
    assert olap.busiest_members(flows).count() == 0
    assert olap.attack_series(flows).count() == 0


def test_pivot_counts_absent_class_as_zero(spark):
    rows = [flow(1), flow(2, label="DDoS"), flow(3, minute=61, label="DDoS")]
    got = {r.hour: (r.benign_flows, r.attack_flows, r.total_flows, r.attack_pct)
           for r in olap.pivot_hour_label(_flows(spark, rows)).collect()}
    assert got == {13: (1, 1, 2, 50.0), 14: (0, 1, 1, 100.0)}


def test_gap_fill_between_attack_buckets(spark):
    rows = [flow(1, minute=0), flow(2, minute=5, label="DDoS"), flow(3, minute=15, label="DDoS")]
    got = [(r.time_bucket.minute, r.attack_count)
           for r in olap.attack_series(_flows(spark, rows)).orderBy("time_bucket").collect()]
    assert got == [(5, 1), (10, 0), (15, 1)]


def test_rollup_totals_levels_sum_to_all_flows(spark):
    rows = [flow(i, minute=i * 7, label="DDoS" if i % 3 else "BENIGN") for i in range(1, 40)]
    out = olap.rollup_totals(_flows(spark, rows)).toPandas()
    for level in ("5min", "hour", "period"):
        assert out[out.level == level].flow_count.sum() == 39


def test_unknown_rollup_level_is_an_error(spark):
    import pytest

    with pytest.raises(ValueError):
        olap.rollup(_flows(spark, [flow(1)]), "day")


def test_finite_only_leaves_infinite_rates_out_of_means(spark):
    rows = [flow(1, bytes_per_sec=float("inf")), flow(2, bytes_per_sec=10.0), flow(3, bytes_per_sec=20.0)]
    flows = _flows(spark, rows)
    all_rows = olap.rollup(flows, "hour").first()
    finite = olap.rollup(flows, "hour", finite_only=True).first()
    assert all_rows.avg_bytes_sec == float("inf")
    assert finite.avg_bytes_sec == 15.0 and finite.flow_count == 3

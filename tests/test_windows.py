from pyspark.sql import functions as F

from flowcube.operators import windows as W
from flowcube.operators.dimensions import with_flow_attributes
from tests.helpers import flow, frame


def _agg(spark, rows):
    view = W.stream_view(with_flow_attributes(frame(spark, rows)))
    return W.window_aggregates(W.tumbling(view))


def test_short_last_window(spark):
    rows = [flow(i, minute=i % 200) for i in range(1, 1251)]
    sizes = [r.batch_flows for r in _agg(spark, rows).orderBy("batch_no").collect()]
    assert sizes == [500, 500, 250]


def _fired(spark, rows):
    return {(r.batch_no, r.rule_no): r.match_count for r in W.fired_alerts(_agg(spark, rows)).collect()}


def test_syn_flood_fires_above_fifty(spark):
    def window(n_syn):
        return [flow(i, label="DDoS" if i <= n_syn else "BENIGN", syn_count=1 if i <= n_syn else 0,
                     ack_count=0 if i <= n_syn else 1) for i in range(1, 201)]
    assert (0, 1) not in _fired(spark, window(50))
    assert _fired(spark, window(51))[(0, 1)] == 51


def test_scan_burst_counts_rates_above_window_quantile(spark):
    def window(fast):
        # 500 small-packet attacks at rate 1, except `fast` at rate 9.
        return [flow(i, label="PortScan", pkt_len_mean=10.0, packets_per_sec=9.0 if i <= fast else 1.0)
                for i in range(1, 501)]
    assert (0, 2) not in _fired(spark, window(30))
    fired = _fired(spark, window(31))
    # p75 of the rates is 1, so the 31 fast flows exceed it.
    assert fired[(0, 2)] == 31


def test_ratio_spike_needs_strictly_more_than_eighty_percent(spark):
    def window(n, attacks):
        return [flow(i, label="DDoS" if i <= attacks else "BENIGN") for i in range(1, n + 1)]
    assert (0, 3) not in _fired(spark, window(100, 100))
    assert (0, 3) not in _fired(spark, window(500, 400))
    assert _fired(spark, window(500, 401))[(0, 3)] == 401


def test_history_keeps_latest_thirty_windows_and_totals_keep_all(spark):
    rows = [flow(i, minute=i % 230, label="DDoS" if i % 4 == 0 else "BENIGN") for i in range(1, 31 * 500 + 1)]
    agg = _agg(spark, rows)
    hist = [r.batch_no for r in W.rolling_history(agg).collect()]
    assert hist == list(range(1, 31))
    last = W.cumulative_totals(agg).orderBy(F.desc("batch_no")).first()
    assert last.cum_flows == 31 * 500 and last.cum_attacks == 31 * 500 // 4


def test_recent_alerts_zero_gives_nothing(spark):
    alerts = spark.createDataFrame([(1, 0, 1)], "seq long, batch_no long, rule_no int")
    assert W.recent(alerts, 0).count() == 0
    assert W.recent(alerts, 5).count() == 1

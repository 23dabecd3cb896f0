import random

import pandas as pd
from pyspark.sql import functions as F

from flowcube.operators.ranking import top_k_per_group
from flowcube.operators.windows import alert_log_latest


def test_salted_top_k_matches_brute_force_on_a_hot_group(spark):
    rng = random.Random(7)
    # Group 0 holds most rows; values repeat, and the id breaks ties.
    rows = [(0 if i % 4 else rng.randint(1, 5), rng.randint(0, 30), i) for i in range(4000)]
    df = spark.createDataFrame(rows, "g long, v long, id long")
    got = top_k_per_group(df, ["g"], [F.desc("v"), F.desc("id")], 5, salt_buckets=16).toPandas()
    pdf = pd.DataFrame(rows, columns=["g", "v", "id"])
    want = pdf.sort_values(["g", "v", "id"], ascending=[True, False, False]).groupby("g").head(5)
    assert sorted(map(tuple, got[["g", "v", "id"]].values)) == sorted(map(tuple, want.values))
    assert set(got["__rank"]) == {1, 2, 3, 4, 5}


def test_latest_alerts_per_replay_oldest_first(spark):
    import datetime as dt

    t = dt.datetime(2026, 3, 13, 13)
    rows = [(1, b, t, kind, "HIGH", 60 + b, None) for b in range(8) for kind in ("SYN Flood", "Attack Ratio Spike ")]
    rows += [(1, 7, t, "SYN Flood", "HIGH", 67, None)]  # a row rewritten by a restart
    rows += [(2, 0, t, "Port Scan Burst", "MEDIUM", 40, None)]
    log = spark.createDataFrame(
        rows,
        "replay_id long, batch_no long, alert_time timestamp_ntz, alert_type string, severity string, "
        "match_count long, details string",
    )
    out = alert_log_latest(log, 5).orderBy("replay_id", "pos").collect()
    one = [(r.batch_no, r.alert_type, r.pos) for r in out if r.replay_id == 1]
    assert one == [(5, "Attack Ratio Spike", 1), (6, "SYN Flood", 2), (6, "Attack Ratio Spike", 3),
                   (7, "SYN Flood", 4), (7, "Attack Ratio Spike", 5)]
    assert [(r.batch_no, r.pos) for r in out if r.replay_id == 2] == [(0, 1)]

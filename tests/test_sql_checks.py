"""Named jobs against independent SQL over the same tables (DuckDB), at sf0.01."""

import os

import duckdb
import numpy as np
import pandas as pd
import pytest

from flowcube.plans import evaluation as ev
from flowcube.plans import features as ft
from flowcube.plans import flows as fl
from flowcube.plans import monitor as mon
from flowcube.plans import olap
from flowcube.plans import streams as st
from flowcube.plans import warehouse as wh

CASES = {
    "clean": (fl.ingest_flow_records, fl.INGESTED_FLOWS_SQL),
    "quarantine": (fl.quarantine_flow_records, fl.QUARANTINED_FLOWS_SQL),
    "profile": (fl.profile_table, fl.RAW_PROFILE_SQL),
    "pivot_hour_label": (olap.pivot_hour_label, olap.HOURLY_ATTACK_SHARE_SQL),
    "dice": (olap.dice_attacks, olap.PRIVILEGED_ATTACK_DICE_SQL),
    "rollup_totals": (olap.rollup_totals, olap.ALL_LEVEL_ROLLUP_SQL),
    "drill_bucket": (olap.drill_bucket, olap.BUCKET_DRILL_SQL),
    "top_cells": (olap.top_cube_cells, olap.TOP_CUBE_CELLS_SQL),
    "label_counts": (olap.label_counts, olap.LABEL_COUNTS_SQL),
    "attack_series": (olap.attack_series, olap.ATTACK_SERIES_SQL),
    "fact": (wh.build_flow_warehouse, wh.FACT_FLOWS_SQL),
    "dim_traffic": (wh.build_dim_traffic, wh.DIM_TRAFFIC_SQL),
    "append": (wh.append_flows_to_warehouse, wh.APPENDED_FACT_SQL),
    "batch_stats": (mon.batch_stats, mon.WINDOW_STATS_SQL),
    "replay_alerts": (mon.replay_alerts, mon.ALERT_LOG_SQL),
    "stream_alerts": (st.stream_alerts, mon.ALERT_LOG_SQL),
    "replayed_windows": (st.replay_flow_stream, st.REPLAYED_WINDOW_STATS_SQL),
    "model_alerts": (mon.model_driven_alerts, mon.MODEL_DRIVEN_ALERTS_SQL),
    "alert_latest": (mon.alert_log_latest, mon.LATEST_PERSISTED_ALERTS_SQL),
    "report": (ev.classification_report, ev.CLASSIFICATION_REPORT_SQL),
    "roc_curve": (ev.roc_curve, ev.ROC_CURVE_SQL),
    "imputed": (ft.impute_feature_medians, ft.IMPUTED_FEATURES_SQL),
    "rules": (ft.association_rules, ft.ASSOCIATION_RULES_SQL),
    "signatures": (ft.top_signatures, ft.TOP_SIGNATURES_SQL),
}


def _rows(pdf):
    def norm(v):
        if isinstance(v, (list, np.ndarray)):
            return tuple(v)
        if v is None or pd.isna(v):
            return None
        if isinstance(v, float) and v.is_integer():
            # Integer columns with NULLs arrive as floats from one side.
            return int(v)
        return v

    return sorted(tuple(str(norm(v)) for v in r) for r in pdf.itertuples(index=False))


@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_sql(spark, sf001, name):
    job, sql = CASES[name]
    got = job(spark, sf001).toPandas()
    con = duckdb.connect()
    for table in ("flow_records", "flow_scores", "alert_log", "model_runs"):
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM '{os.path.join(sf001, table)}.parquet'")
    want = con.execute(sql).df()
    assert list(got.columns) == list(want.columns)
    assert _rows(got) == _rows(want)

import datetime as dt
import os

import numpy as np
import pandas as pd
import pytest

from flowcube.operators import forecast as FC
from flowcube.operators import isoforest as ISO


def test_average_path_constants():
    c = ISO.average_path(np.array([1, 2, 256]))
    assert c[0] == 0.0 and c[1] == 1.0 and abs(c[2] - 10.2448) < 1e-3


def test_isolation_forest_scores_planted_outliers_lower(spark):
    rng = np.random.default_rng(0)
    benign = rng.normal(0, 1, size=(2000, 3))
    outliers = rng.normal(8, 1, size=(40, 3))
    rows = [(i, 0, *map(float, x)) for i, x in enumerate(benign)]
    rows += [(10_000 + i, 1, *map(float, x)) for i, x in enumerate(outliers)]
    df = spark.createDataFrame(rows, "record_id long, is_attack int, f0 double, f1 double, f2 double")
    feats = ["f0", "f1", "f2"]
    nodes, psi = ISO.fit_forest(df.filter("is_attack = 0"), feats, trees=50, psi=128, seed=42)
    scored = ISO.score(df, [r.asDict() for r in nodes.collect()], psi, feats, keep=("record_id", "is_attack"))
    pdf = scored.toPandas()
    assert pdf.anomaly_score.between(-1, 0).all()
    means = pdf.groupby("is_attack").anomaly_score.mean()
    assert means[1] < means[0]
    cut = np.quantile(pdf[pdf.is_attack == 0].anomaly_score, 0.15)
    flagged = (pdf[pdf.is_attack == 0].anomaly_score < cut).mean()
    assert 0.13 < flagged < 0.17


START = dt.datetime(2026, 3, 13, 13)


def _series(spark, values_by_key):
    rows = [
        (key, START + dt.timedelta(minutes=5 * i), float(value))
        for key, values in values_by_key.items() for i, value in enumerate(values)
    ]
    return spark.createDataFrame(rows, "k string, time_bucket timestamp_ntz, attack_count double")


def test_arima_fit_is_stationary_invertible_and_recovers_its_parameters(spark):
    rng = np.random.default_rng(5)
    e = rng.normal(size=3000)
    ar, mixed = np.zeros(3000), np.zeros(3000)
    for t in range(2, 3000):
        ar[t] = 0.5 * ar[t - 1] - 0.3 * ar[t - 2] + e[t]
        mixed[t] = 0.6 * mixed[t - 1] - 0.5 * mixed[t - 2] + e[t] + 0.4 * e[t - 1] + 0.3 * e[t - 2]
    noise = rng.normal(size=400)  # its changes have a root on the unit circle
    fits = FC.fit(
        _series(spark, {"ar": np.cumsum(ar[:400]), "mixed": np.cumsum(mixed), "noise": noise}), ["k"], holdout=0
    )
    found = fits.toPandas().set_index("k")
    assert (found.status == "fitted").all()
    for m in found.itertuples():
        assert np.all(np.abs(np.roots([1, -m.ar1, -m.ar2])) < 1)
        assert np.all(np.abs(np.roots([1, m.ma1, m.ma2])) < 1)
    assert found.loc["mixed", FC.PARAMETERS].tolist() == pytest.approx([0.6, -0.5, 0.4, 0.3, 1.0], abs=0.1)
    assert found.loc["ar", "sigma2"] == pytest.approx(1.0, abs=0.15)
    for _, fc in FC.forecast(fits, ["k"], 18).orderBy("k", "step").toPandas().groupby("k"):
        assert (np.diff(fc.upper_ci - fc.lower_ci) >= -1e-9).all()
        assert ((fc.lower_ci <= fc.forecast) & (fc.forecast <= fc.upper_ci)).all()


def test_regression_sums_equal_those_of_a_plain_loop(spark):
    y = np.random.default_rng(3).poisson(20, 90).astype(float)
    w = np.concatenate([[0.0], np.diff(y)])
    lagged = np.column_stack([np.concatenate([np.zeros(k), w[: len(w) - k]]) for k in range(FC.SHOCK_LAGS + 1)])
    sums = lagged.T @ w
    gaps = np.abs(np.subtract.outer(np.arange(FC.SHOCK_LAGS), np.arange(FC.SHOCK_LAGS)))
    shocks = w - lagged[:, 1:] @ np.linalg.solve(sums[gaps], sums[1:])
    x = np.column_stack([np.concatenate([np.zeros(k), v[: len(v) - k]]) for v in (w, shocks) for k in (1, 2)])
    beta = np.linalg.lstsq(x, w, rcond=None)[0]
    assert np.all(np.abs(np.roots([1, -beta[0], -beta[1]])) < FC.LARGEST_ROOT)
    assert np.all(np.abs(np.roots([1, beta[2], beta[3]])) < FC.LARGEST_ROOT)
    fit = FC.fit(_series(spark, {"a": y}), ["k"], holdout=0).first()
    assert [fit[p] for p in FC.PARAMETERS[:4]] == pytest.approx(beta.tolist())
    assert list(fit.recent) == pytest.approx([w[-1], w[-2], shocks[-1], shocks[-2]])


def test_arima_falls_back_on_short_or_flat_series(spark):
    series = _series(spark, {"short": [1, 2, 3], "flat": [4] * 30, "one": [7]})
    fits = FC.fit(series, ["k"], holdout=0)
    assert {r.status for r in fits.collect()} == {"fallback"}
    ahead = {(r.k, r.forecast) for r in FC.forecast(fits, ["k"], 5).collect()}
    assert ahead == {("short", 3.0), ("flat", 4.0), ("one", 7.0)}
    held_out = FC.fit(series.filter("k = 'short'"), ["k"], holdout=12).first()
    assert (held_out.train_points, held_out.last_value) == (-9, 1.0)
    assert held_out.last_bucket == START - dt.timedelta(minutes=5)
    assert FC.forecast(FC.fit(series.limit(0))).count() == 0


def test_forecast_horizon_on_48_buckets(spark):
    from flowcube.plans.models import forecasts_per_series

    base = pd.Timestamp("2026-03-13 13:00:00")
    rows = [(1, (base + pd.Timedelta(minutes=5 * i)).to_pydatetime(), int(10 + (i % 7))) for i in range(48)]
    series = spark.createDataFrame(rows, "k int, time_bucket timestamp_ntz, attack_count long")
    out = forecasts_per_series(series, ["k"], 18).orderBy("step").toPandas()
    assert len(out) == 18
    assert out.is_holdout.sum() == 12
    assert out.time_bucket.iloc[0] == base + pd.Timedelta(minutes=5 * 36)


def test_attack_classifier_quality_and_scores(spark, sf001):
    from flowcube.plans import models

    report = models.fit_attack_classifier(spark, sf001).first()
    assert report.auc >= 0.9 and report.accuracy >= 0.9
    assert abs(report.test_rows - 0.2 * (report.train_rows + report.test_rows)) <= 2
    scores = models.score_attacks(spark, sf001)
    assert scores.filter("attack_proba < 0 OR attack_proba > 1").count() == 0
    imp = models.feature_importance(spark, sf001).toPandas()
    assert len(imp) == 13 and abs(imp.importance.sum() - 1.0) < 1e-9
    assert list(imp["rank"]) == list(range(1, 14))


def test_all_models_are_trained_once_from_an_empty_store(spark, sf001, tmp_path, monkeypatch):
    from flowcube.plans import models

    store = models.ModelStore(spark, str(tmp_path / "models"))
    monkeypatch.setattr(models.ModelStore, "for_data", lambda *_: store)
    first = models.train_all_models(spark, sf001).collect()
    assert [r.model for r in first] == ["isolation_forest", "attack_classifier", "attack_forecast", "attack_rules"]
    assert {r.status for r in first} == {"trained"}
    assert store.has_ml("attack_classifier")
    assert all(store.load_table(t).count() for t in ("isolation_forest", "forecast_model", "attack_rules"))
    assert {r.status for r in models.train_all_models(spark, sf001).collect()} == {"kept"}


def test_setup_stores_the_warehouse_and_trains_on_its_facts(spark, data_root):
    from flowcube.plans import features, inspection, models, warehouse

    folder = os.path.join(data_root, "sf0.001")
    report = {(r.stage, r.artifact): r.item_count for r in inspection.build_and_train_all(spark, folder).collect()}
    facts = warehouse.star_join_flows(spark, folder)
    assert len(report) == 9
    assert report["warehouse", "fact_flows"] == report["models", "random_forest"] == facts.count()
    assert report["models", "isolation_forest"] == facts.where("is_attack = 0").count()
    assert report["models", "scaler"] == 13
    assert report["models", "association_rules"] == features.attack_signatures(spark, folder).count()
    first, last = facts.where("is_attack = 1").selectExpr("min(time_bucket)", "max(time_bucket)").first()
    assert report["models", "arima"] == (last - first) / dt.timedelta(minutes=5) + 1
    again = inspection.build_and_train_all(spark, folder).collect()
    assert {(r.stage, r.artifact): r.item_count for r in again} == report
    assert {r.status for r in models.train_all_models(spark, folder).collect()} == {"kept"}


def test_summary_shows_each_models_own_figure(spark, sf001):
    from flowcube.plans import evaluation, features, models

    expected = {
        "Isolation Forest": evaluation.anomaly_detection_accuracy(spark, sf001).first()["accuracy"],
        "Random Forest": evaluation.roc_auc(spark, sf001).first()["auc"],
        "ARIMA": models.forecast_errors(spark, sf001).first()["rmse"],
        "Apriori": features.attack_signatures(spark, sf001).count(),
    }
    shown = {r.model: r.metric_value for r in models.model_summary(spark, sf001).collect()}
    assert shown == pytest.approx(expected)

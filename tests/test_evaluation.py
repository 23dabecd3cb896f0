from flowcube.operators import evaluation as E


def test_auc_with_ties(spark):
    ev = spark.createDataFrame([(1, 0, 0.1, 0), (2, 0, 0.5, 1), (3, 1, 0.5, 1), (4, 1, 0.9, 1)],
                               "record_id long, y int, score double, predicted int")
    row = E.roc_auc(ev).first()
    assert row.auc == 0.875 and row.positives == 2 and row.negatives == 2
    curve = [(r.threshold, r.fpr, r.tpr) for r in E.roc_curve(ev).collect()]
    assert curve[0] == (float("inf"), 0.0, 0.0)
    assert curve[-1] == (0.1, 1.0, 1.0)
    assert len(curve) == 4


def test_auc_is_null_without_a_class(spark):
    ev = spark.createDataFrame([(1, 1, 0.3, 1)], "record_id long, y int, score double, predicted int")
    assert E.roc_auc(ev).first().auc is None


def test_latest_score_wins_and_bad_rows_are_left_out(spark):
    import datetime as dt

    t0, t1 = dt.datetime(2026, 3, 13, 18), dt.datetime(2026, 3, 13, 19)
    scores = spark.createDataFrame(
        [(9, 1, 0.2, 0, t0), (9, 1, 0.8, 1, t1), (9, 1, 0.8, 1, t1), (9, 2, None, None, t1),
         (9, 3, 0.4, 2, t1), (8, 4, 0.4, 1, t1)],
        "run_id long, record_id long, score double, predicted int, scored_at timestamp_ntz",
    )
    got = {r.record_id: (r.score, r.predicted) for r in E.latest_scores(scores, 9).collect()}
    assert got == {1: (0.8, 1)}


def test_confusion_and_report(spark):
    ev = spark.createDataFrame([(1, 0, 0.1, 0), (2, 0, 0.6, 1), (3, 1, 0.7, 1), (4, 1, 0.2, 0), (5, 1, 0.9, 1)],
                               "record_id long, y int, score double, predicted int")
    cm = {(r.actual, r.predicted): r.flow_count for r in E.confusion_matrix(ev).collect()}
    assert cm == {(0, 0): 1, (0, 1): 1, (1, 0): 1, (1, 1): 2}
    rep = {r.class_name: r for r in E.classification_report(ev).collect()}
    assert rep["1"].precision == 2 / 3 and rep["1"].recall == 2 / 3 and rep["1"].support == 3
    assert rep["accuracy"].f1 == 3 / 5 and rep["accuracy"].precision is None
    assert abs(rep["macro avg"].precision - (0.5 + 2 / 3) / 2) < 1e-12

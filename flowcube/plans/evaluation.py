"""Evaluation jobs over stored model scores."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowcube.operators import evaluation as E
from flowcube.plans.flows import FLOW_ATTRIBUTES_SQL, flows_with_attributes
from flowcube.sources import flows as src

CLASSIFIER_RUN = 9001
ANOMALY_RUN = 9002


def _ev(spark, base, run_id):
    return E.evaluation_set(flows_with_attributes(spark, base), src.read_flow_scores(spark, base), run_id)


def confusion_matrix(spark, base, run_id=CLASSIFIER_RUN):
    return E.confusion_matrix(_ev(spark, base, run_id))


def classification_report(spark, base, run_id=CLASSIFIER_RUN):
    return E.classification_report(_ev(spark, base, run_id))


def roc_auc(spark, base, run_id=CLASSIFIER_RUN):
    return E.roc_auc(_ev(spark, base, run_id))


def roc_curve(spark, base, run_id=CLASSIFIER_RUN):
    return E.roc_curve(_ev(spark, base, run_id))


def anomaly_detection_accuracy(spark, base, run_id=ANOMALY_RUN):
    return E.anomaly_accuracy(_ev(spark, base, run_id))


def compare_model_runs(spark: SparkSession, base: str, task: str = "classification") -> DataFrame:
    """Classifier runs side by side on the flows every one of them scored."""
    runs = (
        src.read_model_runs(spark, base)
        .filter(F.col("task") == task)
        .select("run_id", "model_type", "trained_at")
    )
    flows = flows_with_attributes(spark, base).select("record_id", F.col("is_attack").alias("y"))
    scored = E.latest_run_scores(src.read_flow_scores(spark, base), runs.select("run_id"))
    evaluated = flows.join(scored, "record_id").join(runs.select("run_id", "trained_at"), "run_id")
    common = (
        evaluated.groupBy("record_id")
        .agg(F.count("*").alias("runs"), F.max_by("predicted", F.struct("trained_at", "run_id")).alias("newest"))
        .where(F.col("runs") == runs.count())
        .drop("runs")
    )
    on_common = evaluated.join(common, "record_id")
    stats = on_common.groupBy("run_id").agg(
        F.count("*").alias("common_flows"),
        F.avg((F.col("predicted") == F.col("y")).cast("double")).alias("accuracy"),
        F.count(F.when(F.col("predicted") != F.col("newest"), 1)).alias("disagree"),
    )
    return (
        runs.join(stats, "run_id", "left")
        .join(E.roc_auc_by_run(on_common), "run_id", "left")
        .select(
            "run_id", "model_type", "trained_at", F.coalesce("common_flows", F.lit(0)).alias("common_flows"),
            "accuracy", "auc", F.coalesce("disagree", F.lit(0)).alias("disagree"),
        )
        .orderBy("run_id")
    )


# --- SQL self-checks (DuckDB dialect) ---


def _eval_set_sql(run_id: int) -> str:
    return f"""
SELECT f.record_id, f.is_attack AS y, s.score, s.predicted
FROM ({FLOW_ATTRIBUTES_SQL}) f
JOIN (SELECT record_id, arg_max(score, (scored_at, score)) AS score,
             arg_max(predicted, (scored_at, score)) AS predicted
      FROM (SELECT DISTINCT * FROM flow_scores
            WHERE run_id = {run_id} AND score IS NOT NULL AND predicted IN (0, 1))
      GROUP BY record_id) s USING (record_id)
"""


CLASSIFIER_EVAL_SQL = _eval_set_sql(CLASSIFIER_RUN)

CONFUSION_MATRIX_SQL = f"""
WITH e AS ({CLASSIFIER_EVAL_SQL}), g AS (SELECT * FROM (VALUES (0, 0), (0, 1), (1, 0), (1, 1)) t(a, p))
SELECT CAST(g.a AS INTEGER) AS actual, CAST(g.p AS INTEGER) AS predicted,
  (SELECT count(*) FROM e WHERE e.y = g.a AND e.predicted = g.p) AS flow_count
FROM g
"""

CLASSIFICATION_REPORT_SQL = f"""
WITH e AS ({CLASSIFIER_EVAL_SQL}),
c AS (SELECT count(*) FILTER (WHERE y = 0 AND predicted = 0) AS c00,
             count(*) FILTER (WHERE y = 0 AND predicted = 1) AS c01,
             count(*) FILTER (WHERE y = 1 AND predicted = 0) AS c10,
             count(*) FILTER (WHERE y = 1 AND predicted = 1) AS c11 FROM e),
k AS (SELECT '0' AS class_name, coalesce(c00 / nullif(c00 + c10, 0), 0.0) AS p,
             coalesce(c00 / nullif(c00 + c01, 0), 0.0) AS r, c00 + c01 AS s, c00+c01+c10+c11 AS n FROM c
      UNION ALL
      SELECT '1', coalesce(c11 / nullif(c11 + c01, 0), 0.0), coalesce(c11 / nullif(c11 + c10, 0), 0.0),
             c11 + c10, c00+c01+c10+c11 FROM c),
kf AS (SELECT *, coalesce(2 * p * r / nullif(p + r, 0), 0.0) AS f FROM k)
SELECT class_name, p AS precision, r AS recall, f AS f1, CAST(s AS BIGINT) AS support FROM kf
UNION ALL
SELECT 'accuracy', NULL, NULL, coalesce((c00 + c11) / nullif(c00+c01+c10+c11, 0), 0.0),
       CAST(c00+c01+c10+c11 AS BIGINT) FROM c
UNION ALL
SELECT 'macro avg', avg(p), avg(r), avg(f), CAST(max(n) AS BIGINT) FROM kf
UNION ALL
SELECT 'weighted avg', coalesce(sum(p * s) / nullif(max(n), 0), 0.0), coalesce(sum(r * s) / nullif(max(n), 0), 0.0),
       coalesce(sum(f * s) / nullif(max(n), 0), 0.0), CAST(max(n) AS BIGINT) FROM kf
"""

ROC_AUC_SQL = f"""
WITH e AS ({CLASSIFIER_EVAL_SQL}),
pn AS (SELECT count(*) FILTER (WHERE y = 1) AS P, count(*) FILTER (WHERE y = 0) AS N FROM e),
pairs AS (SELECT sum(CASE WHEN a.score > b.score THEN 1.0 WHEN a.score = b.score THEN 0.5 ELSE 0 END) AS u
          FROM e a JOIN e b ON a.y = 1 AND b.y = 0)
SELECT CASE WHEN P > 0 AND N > 0 THEN u / (P * N) END AS auc, P AS positives, N AS negatives
FROM pn, pairs
"""

ROC_CURVE_SQL = f"""
WITH e AS ({CLASSIFIER_EVAL_SQL}),
pn AS (SELECT count(*) FILTER (WHERE y = 1) AS P, count(*) FILTER (WHERE y = 0) AS N FROM e),
t AS (SELECT DISTINCT score AS threshold FROM e)
SELECT t.threshold,
  CASE WHEN N > 0 THEN (SELECT count(*) FROM e WHERE y = 0 AND score >= t.threshold) / N END AS fpr,
  CASE WHEN P > 0 THEN (SELECT count(*) FROM e WHERE y = 1 AND score >= t.threshold) / P END AS tpr
FROM t, pn
UNION ALL
SELECT 'Infinity'::DOUBLE, CASE WHEN N > 0 THEN 0.0 END, CASE WHEN P > 0 THEN 0.0 END FROM pn
"""

ANOMALY_ACCURACY_SQL = f"""
WITH e AS ({_eval_set_sql(ANOMALY_RUN)})
SELECT avg(CASE WHEN predicted = y THEN 1.0 ELSE 0.0 END) AS accuracy,
  CAST(round(100.0 * count(*) FILTER (WHERE y = 0 AND predicted = 1) / nullif(count(*) FILTER (WHERE y = 0), 0) * 100.0) / 100.0 AS DOUBLE) AS benign_flagged_pct,
  CAST(round(100.0 * count(*) FILTER (WHERE y = 1 AND predicted = 1) / nullif(count(*) FILTER (WHERE y = 1), 0) * 100.0) / 100.0 AS DOUBLE) AS attack_flagged_pct,
  count(*) AS evaluated
FROM e
"""


def _runs_sql() -> str:
    return "SELECT run_id, model_type, trained_at FROM model_runs WHERE task = 'classification'"


# Every classification run on the flows all of them scored.
RUN_COMPARISON_SQL = f"""
WITH runs AS ({_runs_sql()}),
s AS (SELECT run_id, record_id, arg_max(score, (scored_at, score)) AS score,
             arg_max(predicted, (scored_at, score)) AS predicted
      FROM (SELECT DISTINCT * FROM flow_scores
            WHERE run_id IN (SELECT run_id FROM runs) AND score IS NOT NULL AND predicted IN (0, 1))
      GROUP BY run_id, record_id),
e AS (SELECT s.*, f.is_attack AS y FROM s JOIN ({FLOW_ATTRIBUTES_SQL}) f USING (record_id)),
common AS (SELECT record_id FROM e GROUP BY record_id HAVING count(*) = (SELECT count(*) FROM runs)),
ec AS (SELECT * FROM e WHERE record_id IN (SELECT record_id FROM common)),
newest AS (SELECT run_id FROM runs ORDER BY trained_at DESC, run_id DESC LIMIT 1),
nv AS (SELECT record_id, predicted AS np FROM ec WHERE run_id = (SELECT run_id FROM newest)),
auc AS (SELECT a.run_id,
          sum(CASE WHEN a.score > b.score THEN 1.0 WHEN a.score = b.score THEN 0.5 ELSE 0 END)
          / (count(DISTINCT a.record_id) * count(DISTINCT b.record_id)) AS auc
        FROM ec a JOIN ec b ON a.run_id = b.run_id AND a.y = 1 AND b.y = 0 GROUP BY a.run_id)
SELECT r.run_id, r.model_type, r.trained_at, count(*) AS common_flows,
  avg(CASE WHEN ec.predicted = ec.y THEN 1.0 ELSE 0.0 END) AS accuracy,
  any_value(auc.auc) AS auc,
  count(*) FILTER (WHERE ec.predicted <> nv.np) AS disagree
FROM runs r JOIN ec USING (run_id) JOIN nv USING (record_id) LEFT JOIN auc USING (run_id)
GROUP BY r.run_id, r.model_type, r.trained_at
"""

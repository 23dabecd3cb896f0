"""Scoring evaluation: evaluation sets, confusion counts, reports, ROC and AUC.

Every metric is a small aggregate over the evaluation set.  ROC and AUC
work on the counts per distinct score (a hash aggregate), prefix-summed in
score order across range partitions, so no task ever holds all scores.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowcube.functions import round_half_up
from flowcube.operators.ordinals import running_sums


def latest_scores(scores: DataFrame, run_id: int) -> DataFrame:
    """One usable score row per flow of a run.

    Rows with a NULL score or a prediction other than 0/1 are left out;
    repeated identical rows collapse; otherwise the latest scored_at wins,
    then the higher score.  A hash aggregate keyed by record_id.
    """
    rows = scores.filter(
        (F.col("run_id") == run_id) & F.col("score").isNotNull() & F.col("predicted").isin(0, 1)
    )
    return _latest(rows, "record_id")


def latest_run_scores(scores: DataFrame, runs: DataFrame) -> DataFrame:
    """One usable score row per flow and run, for each of the given runs (run_id)."""
    rows = scores.join(runs, "run_id", "left_semi").filter("score is not null and predicted in (0, 1)")
    return _latest(rows, "run_id", "record_id")


def _latest(rows: DataFrame, *keys: str) -> DataFrame:
    best = rows.groupBy(*keys).agg(F.max(F.struct("scored_at", "score", "predicted")).alias("__best"))
    return best.select(
        *keys,
        F.col("__best.score").alias("score"),
        F.col("__best.predicted").alias("predicted"),
        F.col("__best.scored_at").alias("scored_at"),
    )


def latest_predictions(scores: DataFrame, run_id: int) -> DataFrame:
    """(record_id, predicted) of a run: the latest 0/1 prediction, whether or not it has a score."""
    rows = scores.filter((F.col("run_id") == run_id) & F.col("predicted").isin(0, 1))
    return rows.groupBy("record_id").agg(
        F.max_by("predicted", F.struct("scored_at", "score", "predicted")).alias("predicted")
    )


def evaluation_set(flows: DataFrame, scores: DataFrame, run_id: int) -> DataFrame:
    """(record_id, y, score, predicted): scored clean flows of a run."""
    return flows.select("record_id", F.col("is_attack").alias("y")).join(
        latest_scores(scores, run_id), "record_id", "inner"
    )


def confusion_matrix(ev: DataFrame, pred: str = "predicted") -> DataFrame:
    counts = ev.agg(
        *[
            F.count(F.when((F.col("y") == a) & (F.col(pred) == p), F.lit(1))).alias(f"c{a}{p}")
            for a in (0, 1)
            for p in (0, 1)
        ]
    )
    cells = F.array(
        *[
            F.struct(F.lit(a).alias("actual"), F.lit(p).alias("predicted"), F.col(f"c{a}{p}").alias("flow_count"))
            for a in (0, 1)
            for p in (0, 1)
        ]
    )
    return counts.select(F.inline(cells))


def classification_report(ev: DataFrame, pred: str = "predicted") -> DataFrame:
    """Per-class precision, recall, F1, support; accuracy; macro and weighted means."""
    c = confusion_matrix(ev, pred).agg(
        *[
            F.sum(F.when((F.col("actual") == a) & (F.col("predicted") == p), F.col("flow_count"))).alias(
                f"c{a}{p}"
            )
            for a in (0, 1)
            for p in (0, 1)
        ]
    )

    def div(n, d):
        return F.coalesce(F.try_divide(n.cast("double"), d.cast("double")), F.lit(0.0))

    rows = []
    for k in (0, 1):
        o = 1 - k
        tp, fp, fn = F.col(f"c{k}{k}"), F.col(f"c{o}{k}"), F.col(f"c{k}{o}")
        prec = div(tp, tp + fp)
        rec = div(tp, tp + fn)
        rows.append((str(k), prec, rec, div(2 * prec * rec, prec + rec), tp + fn))
    total = F.col("c00") + F.col("c01") + F.col("c10") + F.col("c11")
    acc = div(F.col("c00") + F.col("c11"), total)
    macro = [(rows[0][i] + rows[1][i]) / 2 for i in (1, 2, 3)]
    weighted = [div(rows[0][i] * rows[0][4] + rows[1][i] * rows[1][4], total) for i in (1, 2, 3)]

    def entry(name, p, r, f, s):
        return F.struct(
            F.lit(name).alias("class_name"),
            p.cast("double").alias("precision"),
            r.cast("double").alias("recall"),
            f.cast("double").alias("f1"),
            s.cast("long").alias("support"),
        )

    entries = F.array(
        *[entry(*row) for row in rows],
        entry("accuracy", F.lit(None), F.lit(None), acc, total),
        entry("macro avg", *macro, total),
        entry("weighted avg", *weighted, total),
    )
    return c.select(F.inline(entries))


def score_counts(ev: DataFrame, score: str = "score") -> DataFrame:
    """(score, pos, neg) per distinct score."""
    return ev.groupBy(F.col(score).alias("score")).agg(
        F.count(F.when(F.col("y") == 1, F.lit(1))).alias("pos"),
        F.count(F.when(F.col("y") == 0, F.lit(1))).alias("neg"),
    )


def roc_auc(ev: DataFrame, score: str = "score") -> DataFrame:
    """AUC = P(attack scores above benign) + P(tie) / 2, with class counts.

    Each distinct score contributes pos(s) * (negatives strictly below +
    neg(s) / 2); negatives below come from a running sum in score order.
    """
    counts = score_counts(ev, score)
    cum = running_sums(counts, ["score"], ["neg"])
    part = cum.agg(
        F.sum(F.col("pos") * (F.col("cum_neg") - F.col("neg") + F.col("neg") / 2.0)).alias("__u"),
        F.sum("pos").alias("positives"),
        F.sum("neg").alias("negatives"),
    )
    return part.select(
        F.when(
            (F.col("positives") > 0) & (F.col("negatives") > 0),
            F.col("__u") / (F.col("positives").cast("double") * F.col("negatives")),
        ).alias("auc"),
        F.coalesce(F.col("positives"), F.lit(0)).cast("long").alias("positives"),
        F.coalesce(F.col("negatives"), F.lit(0)).cast("long").alias("negatives"),
    )


def roc_auc_by_run(ev: DataFrame) -> DataFrame:
    """(run_id, auc) for scored rows of many runs, with one running sum for all of them."""
    counts = ev.groupBy("run_id", "score").agg(
        F.count(F.when(F.col("y") == 1, 1)).alias("pos"), F.count(F.when(F.col("y") == 0, 1)).alias("neg")
    )
    cum = running_sums(counts, ["run_id", "score"], ["neg"])
    below = F.col("cum_neg") - F.col("neg")
    per_run = cum.groupBy("run_id").agg(
        F.sum(F.col("pos") * (below + F.col("neg") / 2.0)).alias("u"),
        F.min(below).alias("earlier_runs"),
        F.sum("pos").alias("positives"),
        F.sum("neg").alias("negatives"),
    )
    own = F.col("u") - F.col("earlier_runs") * F.col("positives")
    pairs = F.col("positives").cast("double") * F.col("negatives")
    return per_run.select("run_id", F.when(pairs > 0, own / pairs).alias("auc"))


def roc_curve(ev: DataFrame, score: str = "score") -> DataFrame:
    """(threshold, fpr, tpr) at every distinct score plus +Infinity.

    Rates at threshold t count scores >= t: a running sum from the highest
    score down, done as an ascending running sum over the negated score.
    """
    counts = score_counts(ev, score).withColumn("__neg_score", -F.col("score"))
    cum = running_sums(counts, ["__neg_score"], ["pos", "neg"])
    totals = counts.agg(F.sum("pos").alias("P"), F.sum("neg").alias("N"))
    tot = totals.first()
    P, N = int(tot.P or 0), int(tot.N or 0)

    def rate(c, n):
        return (F.col(c) / F.lit(float(n))) if n > 0 else F.lit(None).cast("double")

    curve = cum.select(
        F.col("score").cast("double").alias("threshold"),
        rate("cum_neg", N).alias("fpr"),
        rate("cum_pos", P).alias("tpr"),
    )
    spark = ev.sparkSession
    top = spark.createDataFrame(
        [(float("inf"), 0.0 if N > 0 else None, 0.0 if P > 0 else None)],
        "threshold double, fpr double, tpr double",
    )
    return curve.unionByName(top).orderBy(F.desc("threshold"))


def accuracy(ev: DataFrame, pred: str = "predicted") -> DataFrame:
    return ev.agg(F.avg((F.col(pred) == F.col("y")).cast("double")).alias("accuracy"))


def anomaly_accuracy(ev: DataFrame, pred: str = "predicted") -> DataFrame:
    """Accuracy and the flagged share of each class, in percent."""
    return ev.agg(
        F.avg((F.col(pred) == F.col("y")).cast("double")).alias("accuracy"),
        round_half_up(
            F.try_divide(
                F.lit(100.0) * F.count(F.when((F.col("y") == 0) & (F.col(pred) == 1), F.lit(1))),
                F.count(F.when(F.col("y") == 0, F.lit(1))),
            ),
            2,
        ).alias("benign_flagged_pct"),
        round_half_up(
            F.try_divide(
                F.lit(100.0) * F.count(F.when((F.col("y") == 1) & (F.col(pred) == 1), F.lit(1))),
                F.count(F.when(F.col("y") == 1, F.lit(1))),
            ),
            2,
        ).alias("attack_flagged_pct"),
        F.count(F.lit(1)).alias("evaluated"),
    )

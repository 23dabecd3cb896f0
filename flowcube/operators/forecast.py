"""ARIMA(2, 1, 2) forecasts of count series, one model per series.

The model differences once and has no constant.  It is fitted as Hannan and
Rissanen do: a long autoregression of the changes estimates the shocks, then
the changes are regressed on their own and the shocks' last two values.  Both
regressions need only sums of products, which Spark adds up for all series at
once; a series is never brought into one task.  What is left per series are
equations of a few unknowns and a short recursion over the forecast steps.
Intervals are +/-1.96 sigma sqrt(sum psi_j^2) (Box and Jenkins).
"""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, StructField, StructType

from flowcube.sources.store import written

MIN_TRAIN_POINTS = 8
Z95 = 1.959963984540054
# Lags of the long autoregression; short series use a third of their length.
SHOCK_LAGS = 20
# Roots are kept this far inside the unit circle, so models are stationary and invertible.
LARGEST_ROOT = 0.99

PARAMETERS = ["ar1", "ar2", "ma1", "ma2", "sigma2"]


def _inside_unit_circle(coefs: np.ndarray) -> np.ndarray:
    """Coefficients a of 1 - a1 B - a2 B^2, with roots beyond the limit pulled back to it."""
    roots = np.roots(np.concatenate([[1.0], -coefs])).astype(complex)
    size = np.abs(roots)
    far = size > LARGEST_ROOT
    if not far.any():
        return coefs
    roots[far] *= LARGEST_ROOT / size[far]
    shrunk = -np.poly(roots).real[1:]
    return np.pad(shrunk, (0, len(coefs) - len(shrunk)))


@F.pandas_udf(ArrayType(DoubleType()))
def _shock_filter(products: pd.Series, points: pd.Series) -> pd.Series:
    """Weights that turn a change and those before it into its shock, from sums of lagged products."""
    filters = []
    for sums, n in zip(products, points, strict=True):
        weights = np.zeros(SHOCK_LAGS + 1)
        weights[0] = 1.0
        lags = min(SHOCK_LAGS, int(n) // 3)
        if lags and sums[0] > 0:
            distance = np.abs(np.subtract.outer(np.arange(lags), np.arange(lags)))
            weights[1 : lags + 1] = -np.linalg.solve(sums[distance], sums[1 : lags + 1])
        filters.append(weights)
    return pd.Series(filters)


@F.pandas_udf(StructType([StructField(p, DoubleType()) for p in PARAMETERS]))
def _solve(products: pd.Series, points: pd.Series) -> pd.DataFrame:
    """The second regression, from the sums of products of its five columns, row by row."""
    rows = []
    for sums, n in zip(products, points, strict=True):
        gram = np.asarray(sums).reshape(5, 5)
        beta = np.linalg.lstsq(gram[1:, 1:], gram[1:, 0], rcond=None)[0]
        beta = np.concatenate([_inside_unit_circle(beta[:2]), -_inside_unit_circle(-beta[2:])])
        residual = np.concatenate([[1.0], -beta])
        rows.append([*beta, max(float(residual @ gram @ residual), 0.0) / max(int(n) - 1, 1)])
    return pd.DataFrame(rows, columns=PARAMETERS)


def _recent_changes(train: DataFrame, lags: int) -> DataFrame:
    """Each point's value, its change and the `lags` before it, newest first; changes before the series are 0.

    Every value is sent to the points that look back on it, so a long series spreads over partitions.
    """
    seen = train.withColumn("lag", F.explode(F.sequence(F.lit(0), F.lit(lags + 1))))
    values = F.transform(F.array_sort(F.collect_list(F.struct("lag", "attack_count"))), lambda v: v["attack_count"])
    return (
        seen.groupBy("series", "start", "train_points", (F.col("position") + F.col("lag")).alias("position"))
        .agg(values.alias("values"), F.min("lag").alias("newest"))
        # Beyond the end of the series there are looks back, but no point.
        .filter(F.col("newest") == 0)
        .select("series", "start", "train_points", "position", F.col("values")[0].alias("value"), F.transform(
            F.sequence(F.lit(0), F.lit(lags)),
            lambda k: F.coalesce(F.get("values", k) - F.get("values", k + 1), F.lit(0)).cast("double"),
        ).alias("changes"))
    )


def _sums(terms: Iterable[str]) -> Column:
    return F.expr(f"array({', '.join(f'sum({term})' for term in terms)})")


def _shock(age: int) -> Column:
    window = F.slice("changes", age + 1, SHOCK_LAGS + 1)
    return F.aggregate(F.zip_with(window, "filter", lambda c, w: c * w), F.lit(0.0), lambda total, v: total + v)


def fit(series: DataFrame, keys=(), holdout: int = 12, minutes: int = 5) -> DataFrame:
    """One row per series: its parameters and the state from which forecasts start.

    `series` has a row for every step of `minutes` from a series' first to its
    last time_bucket, with attack_count.  The last `holdout` points are left out.
    Training parts under 8 points or without any change get the status
    'fallback' and null parameters.  A series with no training part starts its
    forecast at its first bucket, with its first value.
    """
    keyed = series.select(F.struct(F.lit(1).alias("all"), *keys).alias("series"), "time_bucket", "attack_count")
    spans = keyed.groupBy("series").agg(
        F.min("time_bucket").alias("start"), (F.count(F.lit(1)) - holdout).alias("train_points")
    )
    train = (
        keyed.join(spans, "series")
        .withColumn("position", F.timestamp_diff("MINUTE", "start", "time_bucket") / minutes)
        .withColumn("position", F.col("position").cast("long"))
        .filter(F.col("position") < F.greatest("train_points", F.lit(1)))
    )
    # The second regression looks two shocks further back than the filter is long.
    changes = written(_recent_changes(train, SHOCK_LAGS + 2), "changes")
    newest = F.col("changes")[0]
    filters = changes.groupBy("series").agg(
        _sums(f"changes[0] * changes[{k}]" for k in range(SHOCK_LAGS + 1)).alias("products"),
        F.count(F.lit(1)).alias("points"),
        F.coalesce(F.var_pop(F.when(F.col("position") > 0, newest)), F.lit(0.0)).alias("change_variance"),
    ).select("series", "points", "change_variance", (F.col("products")[0] > 0).alias("changing"),
             _shock_filter("products", "points").alias("filter"))
    terms = changes.join(filters, "series").select(
        "*", _shock(0).alias("shock"),
        F.array(newest, F.col("changes")[1], F.col("changes")[2], _shock(1), _shock(2)).alias("x"),
    )
    solved = terms.groupBy("series", "start", "train_points", "points", "change_variance", "changing").agg(
        _sums(f"x[{i}] * x[{j}]" for i in range(5) for j in range(5)).alias("products"),
        F.max_by(F.array(F.col("x")[0], F.col("x")[1], "shock", F.col("x")[3]), "position").alias("recent"),
        F.max_by("value", "position").alias("last_value"),
    ).withColumn("solution", _solve("products", "points"))
    fitted = F.col("changing") & (F.col("points") >= MIN_TRAIN_POINTS)
    return solved.select(
        *[F.col("series")[k].alias(k) for k in keys],
        "train_points",
        F.when(fitted, "fitted").otherwise("fallback").alias("status"),
        *[F.when(fitted, F.col("solution")[p]).alias(p) for p in PARAMETERS],
        F.expr(f"timestampadd(MINUTE, {minutes} * (greatest(train_points, 0) - 1), start)").alias("last_bucket"),
        "last_value", "recent", "change_variance",
    )


def psi_weights(phi: np.ndarray, theta: np.ndarray, h: int) -> np.ndarray:
    """MA(infinity) weights of the integrated model (1 - phi(B))(1 - B) y = theta(B) e."""
    # (1 - sum phi_i B^i)(1 - B) expanded: coefficients of the AR side on y.
    full = np.convolve(np.concatenate([[1.0], -phi]), [1.0, -1.0])
    a = -full[1:]
    psi = np.zeros(h)
    psi[0] = 1.0
    for j in range(1, h):
        v = theta[j - 1] if j - 1 < len(theta) else 0.0
        for i in range(1, len(a) + 1):
            if j - i >= 0:
                v += a[i - 1] * psi[j - i]
        psi[j] = v
    return psi


def _path(fit: pd.Series, steps: int) -> list[dict]:
    """Forecasts and intervals of one model; without parameters the last value repeats."""
    phi, theta, variance = np.zeros(2), np.zeros(2), fit.change_variance
    if fit.status == "fitted":
        phi, theta, variance = np.array([fit.ar1, fit.ar2]), np.array([fit.ma1, fit.ma2]), fit.sigma2
    changes, shocks = np.split(np.asarray(fit.recent, dtype=float), 2)
    width = Z95 * np.sqrt(variance * np.cumsum(psi_weights(phi, theta, steps) ** 2))
    value, path = float(fit.last_value), []
    for step in range(steps):
        change = float(phi @ changes + theta @ shocks)
        changes, shocks = np.array([change, changes[0]]), np.array([0.0, shocks[0]])
        value += change
        path.append({"step": step + 1, "forecast": value,
                     "lower_ci": value - width[step], "upper_ci": value + width[step]})
    return path


def forecast(fits: DataFrame, keys=(), steps: int = 18, minutes: int = 5) -> DataFrame:
    """Point forecasts and 95% intervals for the `steps` after each series' training end."""

    @F.pandas_udf("array<struct<step int, forecast double, lower_ci double, upper_ci double>>")
    def paths(state: pd.DataFrame) -> pd.Series:
        return pd.Series([_path(row, steps) for _, row in state.iterrows()], dtype=object)

    state = F.struct("status", *PARAMETERS, "last_value", "recent", "change_variance")
    return fits.select(*keys, "status", "last_bucket", F.explode(paths(state)).alias("ahead")).select(
        *keys, "status", "ahead.step",
        F.expr(f"timestampadd(MINUTE, {minutes} * ahead.step, last_bucket)").alias("time_bucket"),
        "ahead.forecast", "ahead.lower_ci", "ahead.upper_ci",
    )

"""Forecasting of hourly activity: many series at once, one model per series (and fold).

Spark builds the gap-free series, spreads (series x fold x damping) groups over executors with
``applyInPandas`` and scores the results with native aggregates. Only the recursion over one
short series runs in NumPy inside a group.

The model is a damped local trend with an additive season on top of a global trend:
``y_t = D(t) + l_t + s_t + e_t`` (on the log1p scale for counts, where the daily season of
activity is additive) with ``D`` linear (or log-linear) in t, fitted by least squares;
level, damped slope and season are updated by exponential smoothing, whose three smoothing rates
are chosen per series by the one-step-ahead squared error over a small grid (all grid points run
as one vectorised recursion). Intervals come from simulating the recursion with resampled one-step
residuals, seeded by the series key.
"""

from __future__ import annotations

import zlib

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedlens.functions.timecols import MICROS_PER_HOUR, hour_start
from feedlens.operators.common import distinct_rows
from feedlens.storage import checkpoint_dir

SEASON = 24
DAMPING = 0.8
HORIZON = 720
TRAIN, TEST, STEP = 480, 96, 96

_ALPHAS = np.array([0.02, 0.05, 0.1, 0.2, 0.35, 0.5])
_BETAS = np.array([0.0, 0.01, 0.05, 0.15])
_GAMMAS = np.array([0.02, 0.05, 0.1, 0.2, 0.35])
_GRID = np.array(np.meshgrid(_ALPHAS, _BETAS, _GAMMAS, indexing="ij")).reshape(3, -1)


def _global_trend(n: int, y: np.ndarray, kind: str):
    t = np.arange(n, dtype=float)
    basis = (lambda tt: np.log1p(tt)) if kind == "loglinear" else (lambda tt: tt)
    x = np.column_stack([np.ones(n), basis(t)])
    coef, *_ = np.linalg.lstsq(x, y, rcond=None)
    return lambda tt: coef[0] + coef[1] * basis(np.asarray(tt, dtype=float))


def _smooth(e: np.ndarray, alpha, beta, gamma, phi: float, m: int):
    """Run the smoothing recursion for arrays of parameters; return final states and residuals.

    The initial season is the mean daily pattern of the training residuals, the initial level its
    mean, the initial slope 0.
    """
    days = max(1, len(e) // m)
    pattern = e[: days * m].reshape(days, m).mean(axis=0) if len(e) >= m else np.resize(e, m)
    g = np.broadcast(alpha, beta, gamma).shape
    level = np.full(g, pattern.mean())
    slope = np.zeros(g)
    seas = np.broadcast_to(pattern - pattern.mean(), g + (m,)).copy()
    resid = np.zeros(g + (len(e),))
    for t in range(len(e)):
        k = t % m
        s_k = seas[..., k].copy()
        pred = level + phi * slope + s_k
        resid[..., t] = e[t] - pred
        new_level = alpha * (e[t] - s_k) + (1 - alpha) * (level + phi * slope)
        slope = beta * (new_level - level) + (1 - beta) * phi * slope
        seas[..., k] = gamma * (e[t] - new_level) + (1 - gamma) * s_k
        level = new_level
    return level, slope, seas, resid


def fit_forecast(
    y: np.ndarray,
    horizon: int,
    season: int = SEASON,
    damping: float = DAMPING,
    trend: str = "linear",
    draws: int = 1000,
    seed: int = 0,
    log_scale: bool | None = None,
) -> pd.DataFrame:
    """Point forecast, 5th/95th percentiles, trend and seasonality for ``horizon`` steps.

    Counts are smoothed on the log1p scale (``log_scale`` defaults to True when no value is
    negative), where the daily season of activity is additive. The forecast itself is additive in
    counts: ``trend`` continues the level reached at the end of the series along the global trend
    and the damped local slope, and ``seasonality`` is the daily season at that level, so it
    repeats every ``season`` steps. A trend that falls for long enough can go below 0.
    """
    y = np.asarray(y, dtype=float)
    if log_scale is None:
        log_scale = bool(len(y)) and bool(np.all(y >= 0))
    z = np.log1p(y) if log_scale else y
    back = np.expm1 if log_scale else (lambda v: v)
    n = len(z)
    m = min(season, max(1, n))
    d = _global_trend(n, z, trend)
    e = z - d(np.arange(n))
    a, b, c = _GRID
    _, _, _, resid = _smooth(e, a, b, c, damping, m)
    score = (resid[:, m:] ** 2).sum(axis=1) if n > m else (resid**2).sum(axis=1)
    best = int(np.argmin(score))
    alpha, beta, gamma = a[best], b[best], c[best]
    level, slope, seas, res = _smooth(e, alpha, beta, gamma, damping, m)
    res = res[m:] if n > m else res
    h = np.arange(1, horizon + 1)
    damp_sum = np.cumsum(damping**h)
    future_t = n - 1 + h
    season_z = seas[future_t % m]
    point_z = d(future_t) + level + damp_sum * slope + season_z
    if log_scale:
        line = _global_trend(n, y, trend)
        origin = np.exp(d(n - 1) + level)
        typical = np.exp(seas).mean()
        season_part = origin * (np.exp(season_z) - typical)
        trend_part = origin * typical * (1 + damp_sum * slope) - 1 + line(future_t) - line(n - 1)
    else:
        season_part = season_z
        trend_part = point_z - season_z
    pred = trend_part + season_part

    rng = np.random.default_rng(seed)
    lv = np.full(draws, level)
    sl = np.full(draws, slope)
    ss = np.tile(seas, (draws, 1))
    sims = np.empty((draws, horizon))
    pool = res if len(res) else np.zeros(1)
    for i in range(horizon):
        k = (n + i) % m
        s_k = ss[:, k].copy()
        mean = lv + damping * sl + s_k
        obs = mean + rng.choice(pool, size=draws)
        new_lv = alpha * (obs - s_k) + (1 - alpha) * (lv + damping * sl)
        sl = beta * (new_lv - lv) + (1 - beta) * damping * sl
        ss[:, k] = gamma * (obs - new_lv) + (1 - gamma) * s_k
        lv = new_lv
        sims[:, i] = obs
    base = d(future_t)
    shift = pred - back(point_z)
    lower = np.minimum(back(np.percentile(sims, 5, axis=0) + base) + shift, pred)
    upper = np.maximum(back(np.percentile(sims, 95, axis=0) + base) + shift, pred)
    return pd.DataFrame(
        {"step": h, "prediction": pred, "lower": lower, "upper": upper, "trend": trend_part, "seasonality": season_part}
    )


def fit_scaled(y: np.ndarray, horizon: int, trend: str, standardize: bool, **options) -> pd.DataFrame:
    """``fit_forecast`` on the values or, with ``standardize``, on their z-scores, mapped back."""
    mean, sd = (y.mean(), y.std(ddof=1)) if standardize and len(y) > 1 else (0.0, 1.0)
    sd = sd if sd and np.isfinite(sd) else 1.0
    fc = fit_forecast((y - mean) / sd, horizon, trend=trend, **options)
    for c in ["prediction", "lower", "upper", "trend"]:
        fc[c] = fc[c] * sd + mean
    fc["seasonality"] *= sd
    return fc


def _seed_of(*keys) -> int:
    return zlib.crc32(repr(keys).encode())


def hourly_counts(feed: DataFrame, by: list[str] | None = None) -> DataFrame:
    """Distinct feed rows per UTC hour (and segment), on a gap-free grid over the whole log.

    Every segment gets the same grid, from the earliest to the latest hour of the log; the grid is
    bounded by the time span, and each segment row is expanded by ``sequence`` (no join).
    """
    by = by or []
    rows = distinct_rows(feed).withColumn("ts", hour_start("time"))
    counts = rows.groupBy(*by, "ts").agg(F.count(F.lit(1)).cast("double").alias("value"))
    # A few thousand rows for any size of the log: kept, so that their span and grid do not read it again.
    checkpoint_dir(feed.sparkSession)
    counts = counts.checkpoint(eager=True)
    span = counts.agg(F.min(F.unix_micros("ts")).alias("lo"), F.max(F.unix_micros("ts")).alias("hi")).first()
    if span is None or span["lo"] is None:
        return counts.select(*by, "ts", "value")
    segments = counts.select(*by).distinct() if by else feed.sparkSession.range(1).select()
    grid = segments.select(
        *by, F.explode(F.sequence(F.lit(span["lo"]), F.lit(span["hi"]), F.lit(MICROS_PER_HOUR))).alias("m")
    ).select(*by, F.timestamp_micros("m").alias("ts"))
    keys = [*by, "ts"]
    if by:
        joined = grid.alias("g").join(counts.alias("c"), [F.col(f"g.{k}").eqNullSafe(F.col(f"c.{k}")) for k in keys], "left")
        return joined.select(*[F.col(f"g.{k}").alias(k) for k in keys], F.coalesce(F.col("c.value"), F.lit(0.0)).alias("value"))
    return grid.join(counts, "ts", "left").select("ts", F.coalesce("value", F.lit(0.0)).alias("value"))


_FORECAST_FIELDS = [
    T.StructField("ts", T.TimestampType()),
    T.StructField("prediction", T.DoubleType()),
    T.StructField("lower", T.DoubleType()),
    T.StructField("upper", T.DoubleType()),
    T.StructField("trend", T.DoubleType()),
    T.StructField("seasonality", T.DoubleType()),
]


def forecast_series(
    series: DataFrame,
    by: list[str],
    horizon: int = HORIZON,
    damping: float = DAMPING,
    trend: str = "linear",
    seed: int = 0,
    standardize: bool = False,
) -> DataFrame:
    """Forecast every series of (by..., ts, value) ``horizon`` steps past its last step.

    With ``standardize`` the model is fitted on z-scores and mapped back to the original scale.
    """
    key_fields = [f for f in series.schema.fields if f.name in by]
    schema = T.StructType([*key_fields, *_FORECAST_FIELDS])

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("ts")
        y = pdf["value"].astype(float).fillna(0.0).to_numpy()
        keys = tuple(pdf[k].iloc[0] for k in by)
        fc = fit_scaled(y, horizon, trend, standardize, damping=damping, seed=seed + _seed_of(*keys))
        last = pd.Timestamp(pdf["ts"].iloc[-1])
        out = pd.DataFrame({"ts": last + pd.to_timedelta(fc["step"], unit="h")})
        for c in ["prediction", "lower", "upper", "trend", "seasonality"]:
            out[c] = fc[c].to_numpy()
        for k in by:
            out[k] = pdf[k].iloc[0]
        return out[[f.name for f in schema.fields]]

    if not by:
        return series.withColumn("_all", F.lit(0)).groupBy("_all").applyInPandas(run, schema)
    return series.groupBy(*by).applyInPandas(run, schema)


def backtest_folds(series: DataFrame, train: int = TRAIN, test: int = TEST, step: int = STEP, expanding: bool = False) -> DataFrame:
    """Folds of a series: fold k trains on steps [k*step, k*step+train) and tests on the next ``test``.
    ``expanding`` folds have the same test steps but train on everything before them.

    The step index comes from the timestamp of the gap-free hourly grid, so no window is needed;
    each step is exploded to the folds it belongs to.
    """
    span = series.agg(F.min(F.unix_micros("ts")).alias("lo"), F.count(F.lit(1)).alias("n")).first()
    if span is None or span["lo"] is None or span["n"] < train + test:
        return series.sparkSession.createDataFrame([], "fold int, ts timestamp, role string, value double")
    last_fold = (span["n"] - train - test) // step
    s = series.withColumn("idx", ((F.unix_micros("ts") - F.lit(span["lo"])) / F.lit(MICROS_PER_HOUR)).cast("long"))
    k_lo = F.greatest(F.lit(0), F.ceil((F.col("idx") - train - test + 1) / step)).cast("int")
    k_hi = F.lit(last_fold).cast("int") if expanding else F.least(F.lit(last_fold), F.floor(F.col("idx") / step)).cast("int")
    s = s.withColumn("fold", F.explode(F.when(k_lo <= k_hi, F.sequence(k_lo, k_hi))))
    role = F.when(F.col("idx") < F.col("fold") * step + train, "train").otherwise("test")
    return s.select(F.col("fold").cast("int").alias("fold"), "ts", role.alias("role"), "value")


def backtest(folds: DataFrame, dampings: list[float] | None = None, seed: int = 0, trend: str = "linear") -> DataFrame:
    """Fit each (damping, fold) on its train rows only and predict its test rows.

    Returns damping, fold, ts, actual, prediction and the seasonal-naive prediction (the last
    ``SEASON`` training values repeated) as a reference.
    """
    dampings = dampings or [DAMPING]
    expanded = folds.withColumn("damping", F.explode(F.array(*[F.lit(float(x)) for x in dampings])))
    schema = T.StructType(
        [
            T.StructField("damping", T.DoubleType()),
            T.StructField("fold", T.IntegerType()),
            T.StructField("ts", T.TimestampType()),
            T.StructField("actual", T.DoubleType()),
            T.StructField("prediction", T.DoubleType()),
            T.StructField("naive", T.DoubleType()),
        ]
    )

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("ts")
        tr = pdf[pdf["role"] == "train"]["value"].astype(float).to_numpy()
        te = pdf[pdf["role"] == "test"]
        damping, fold = float(pdf["damping"].iloc[0]), int(pdf["fold"].iloc[0])
        fc = fit_forecast(tr, len(te), SEASON, damping, trend, draws=1, seed=seed + fold)
        naive = np.resize(tr[-SEASON:], len(te))
        return pd.DataFrame(
            {
                "damping": damping,
                "fold": fold,
                "ts": te["ts"].to_numpy(),
                "actual": te["value"].astype(float).to_numpy(),
                "prediction": fc["prediction"].to_numpy(),
                "naive": naive,
            }
        )

    return expanded.groupBy("damping", "fold").applyInPandas(run, schema)


def smape_term(y, f):
    denom = F.abs(y) + F.abs(f)
    return F.when(denom == 0, F.lit(0.0)).otherwise(2.0 * F.abs(y - f) / denom)


def backtest_scores(rows: DataFrame) -> DataFrame:
    """sMAPE, WMAPE, MAE and RMSE per fold and over all folds (fold = -1)."""
    y, f = F.col("actual"), F.col("prediction")
    aggs = [
        F.count(F.lit(1)).alias("n"),
        F.avg(smape_term(y, f)).alias("smape"),
        F.try_divide(F.sum(F.abs(y - f)), F.sum(F.abs(y))).alias("wmape"),
        F.avg(F.abs(y - f)).alias("mae"),
        F.sqrt(F.avg((y - f) * (y - f))).alias("rmse"),
    ]
    per_fold = rows.groupBy("fold").agg(*aggs)
    overall = rows.agg(*aggs).withColumn("fold", F.lit(-1))
    return per_fold.unionByName(overall.select(*per_fold.columns))


def damping_tuning(rows: DataFrame) -> DataFrame:
    """Mean per-fold sMAPE per damping; the lowest (ties to the smaller damping) is best."""
    per_fold = rows.groupBy("damping", "fold").agg(F.avg(smape_term(F.col("actual"), F.col("prediction"))).alias("s"))
    per_damping = per_fold.groupBy("damping").agg(F.avg("s").alias("smape"))
    rank = F.struct("smape", "damping")
    return per_damping.select("damping", "smape", (rank == F.min(rank).over(Window.partitionBy())).alias("is_best"))


#: The two forecast models: whether the series is standardized first, by global trend.
MODELS = {"linear": False, "loglinear": True}


def model_selection(series: DataFrame) -> DataFrame:
    """Both models on rolling and expanding folds, scored on counts; the lowest mean sMAPE is best.

    Every (model, window, fold) is fitted in its own task on its training steps only. A score is the mean over
    the folds in which it is defined. Ties go to the linear model, then to rolling windows.
    """
    windows = [backtest_folds(series, expanding=e).withColumn("window_type", F.lit("expanding" if e else "rolling")) for e in (False, True)]
    folds = windows[0].unionByName(windows[1]).withColumn("model", F.explode(F.array(*map(F.lit, MODELS))))
    keys = ["model", "window_type", "fold"]
    schema = "model string, window_type string, fold int, actual double, prediction double, train_change double"

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("ts")
        train = pdf["value"][pdf["role"] == "train"].to_numpy(dtype=float)
        test = pdf["value"][pdf["role"] == "test"].to_numpy(dtype=float)
        model = pdf["model"].iloc[0]
        fc = fit_scaled(train, len(test), model, MODELS[model], draws=1)
        out = pd.DataFrame({"actual": test, "prediction": fc["prediction"].to_numpy(), "train_change": np.mean(np.diff(train) ** 2)})
        return out.assign(**{k: pdf[k].iloc[0] for k in keys})[[c.split()[0] for c in schema.split(", ")]]

    y, f = F.col("actual"), F.col("prediction")
    error, mse = F.abs(y - f), F.avg((y - f) * (y - f))
    scores = {
        "smape": F.avg(smape_term(y, f)),
        "wmape": F.try_divide(F.sum(error), F.sum(F.abs(y))),
        "mape": F.avg(F.try_divide(error, F.abs(y))),
        "mae": F.avg(error),
        "mse": mse,
        "rmsse": F.sqrt(F.try_divide(mse, F.max("train_change"))),
    }
    per_fold = folds.groupBy(*keys).applyInPandas(run, schema).groupBy(*keys).agg(*[e.alias(c) for c, e in scores.items()])
    per_model = per_fold.groupBy("model", "window_type").agg(F.count(F.lit(1)).cast("int").alias("folds"), *[F.avg(c).alias(c) for c in scores])
    order = Window.orderBy(F.asc_nulls_last("smape"), F.col("model") != "linear", F.col("window_type") != "rolling")
    return per_model.withColumn("is_best", F.row_number().over(order) == 1)


def peak_summary(forecast: DataFrame) -> DataFrame:
    """Daily maximum of the prediction and its upper bound, and the mean trend, per UTC date."""
    from feedlens.functions.timecols import utc_date

    return forecast.groupBy(utc_date("ts").alias("forecast_date")).agg(
        F.max("prediction").alias("peak_prediction"), F.max("upper").alias("peak_upper"), F.avg("trend").alias("mean_trend")
    )


BACKTEST_FOLDS_SQL = """
WITH f AS (SELECT DISTINCT *, timezone('UTC', time) AS t FROM feed_actions),
g AS (SELECT unnest(generate_series(min(date_trunc('hour', t)), max(date_trunc('hour', t)), INTERVAL 1 HOUR)) AS ts FROM f),
c AS (SELECT date_trunc('hour', t) AS ts, count(*) AS n FROM f GROUP BY 1),
s AS (SELECT g.ts, CAST(coalesce(c.n, 0) AS DOUBLE) AS value, row_number() OVER (ORDER BY g.ts) - 1 AS idx
      FROM g LEFT JOIN c USING (ts)),
k AS (SELECT unnest(range(0, CAST((SELECT count(*) FROM s) - 576 AS BIGINT) // 96 + 1)) AS fold)
SELECT CAST(k.fold AS INTEGER) AS fold, timezone('UTC', s.ts) AS ts,
       CASE WHEN s.idx < k.fold * 96 + 480 THEN 'train' ELSE 'test' END AS role, s.value
FROM k JOIN s ON s.idx BETWEEN k.fold * 96 AND k.fold * 96 + 575
"""

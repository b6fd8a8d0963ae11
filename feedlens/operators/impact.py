"""Causal impact of an intervention on daily metrics, for many series at once.

Each series (window, or window and segment) is fitted by its own structural time-series model in
one ``applyInPandas`` group: a random-walk level plus a dummy seasonal state of ``season`` days,
no covariates, fitted on the pre period only by a Kalman filter. Its three variances are chosen by
maximum likelihood over a grid (the observation variance is concentrated out). Post-period
predictions use no post-period value: the filter only predicts there. Missing days (a gap between
periods, or a day without a defined metric) are skipped by the update while the seasonal position
still advances.

The fit of a pre-period day is what all other pre-period days, earlier and later, say about it: a backward
pass over the filter's results takes the day's own value out. So the first week, for which the filter alone
knows nothing, gets intervals as narrow as the others, and each interval is a fair test of its day.

Intervals of the cumulative effect come from simulating the state-space model forward from the
filtered state at the end of the pre period, seeded by the series key.
"""

from __future__ import annotations

import zlib

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedlens.functions.timecols import utc_date
from feedlens.operators.common import distinct_rows, is_like, is_view, ratio

_LEVEL_RATIOS = [0.0, 1e-3, 1e-2, 0.05, 0.2, 1.0]
_SEASON_RATIOS = [0.0, 1e-3, 1e-2, 0.1]
DRAWS = 1000
#: Variance of the state before the first day, in units of the standardized metric.
UNINFORMED = 1e6


def _system(season: int, q_level: float, q_season: float):
    k = max(1, season)
    tm = np.zeros((k, k))
    tm[0, 0] = 1.0
    if k > 1:
        tm[1, 1:] = -1.0
        for i in range(2, k):
            tm[i, i - 1] = 1.0
    z = np.zeros(k)
    z[0] = 1.0
    if k > 1:
        z[1] = 1.0
    q = np.zeros((k, k))
    q[0, 0] = q_level
    if k > 1:
        q[1, 1] = q_season
    return tm, z, q


def _filter(y: np.ndarray, observed: np.ndarray, season: int, q_level: float, q_season: float):
    """Kalman filter with unit observation variance and an uninformed start.

    Returns per step the predicted state and its covariance, and the terms of the likelihood.
    """
    tm, z, q = _system(season, q_level, q_season)
    k = len(z)
    a, p = np.zeros(k), np.eye(k) * UNINFORMED
    states, covs = np.zeros((len(y), k)), np.zeros((len(y), k, k))
    sum_v2f, sum_logf, seen = 0.0, 0.0, 0
    for t in range(len(y)):
        if t > 0:
            a, p = tm @ a, tm @ p @ tm.T + q
        states[t], covs[t] = a, p
        if observed[t]:
            f = z @ p @ z + 1.0
            v = y[t] - z @ a
            gain = p @ z / f
            a, p = a + gain * v, p - np.outer(gain, z @ p)
            seen += 1
            if seen > k + 1:
                sum_v2f += v * v / f
                sum_logf += np.log(f)
    return states, covs, sum_v2f, sum_logf, max(0, seen - k - 1), (tm, z, q)


def _from_other_days(y: np.ndarray, observed: np.ndarray, states: np.ndarray, covs: np.ndarray, tm: np.ndarray, z: np.ndarray):
    """Mean and variance of each day's value given the observed values of all other days.

    ``r`` and ``n`` carry backwards what later days add to the filter's knowledge.
    """
    mean, var = np.zeros(len(y)), np.zeros(len(y))
    r, n = np.zeros(len(z)), np.zeros((len(z), len(z)))
    for t in reversed(range(len(y))):
        a, p = states[t], covs[t]
        if observed[t]:
            f = z @ p @ z + 1.0
            gain = tm @ p @ z / f
            weight = 1.0 / f + gain @ n @ gain
            surprise = (y[t] - z @ a) / f - gain @ r
            mean[t], var[t] = y[t] - surprise / weight, 1.0 / weight
            keep = tm - np.outer(gain, z)
            r, n = z * surprise + tm.T @ r, np.outer(z, z) / f + keep.T @ n @ keep
        else:
            r, n = tm.T @ r, tm.T @ n @ tm
            mean[t], var[t] = z @ (a + p @ r), z @ (p - p @ n @ p) @ z + 1.0
    return mean, var


def fit_impact(y: np.ndarray, is_pre: np.ndarray, season: int, seed: int, draws: int = DRAWS):
    """Fit on pre days, predict all days; return per-day fit and simulated post-period paths."""
    y = np.asarray(y, dtype=float)
    observed = is_pre & np.isfinite(y)
    obs_vals = y[observed]
    mu = obs_vals.mean() if len(obs_vals) else 0.0
    sd = obs_vals.std(ddof=1) if len(obs_vals) > 1 else 1.0
    sd = sd if sd > 0 and np.isfinite(sd) else 1.0
    ys = np.where(np.isfinite(y), (y - mu) / sd, 0.0)
    best = None
    for ql in _LEVEL_RATIOS:
        for qs in _SEASON_RATIOS:
            fit = _filter(ys, observed, season, ql, qs)
            _, _, sum_v2f, sum_logf, used, _ = fit
            ll = -0.5 * (used * np.log(max(sum_v2f / used, 1e-300)) + sum_logf) if used else 0.0
            if best is None or ll > best[0] + 1e-12:
                best = (ll, fit)
    states, covs, sum_v2f, _, used, (tm, z, q) = best[1]
    sigma2 = max(sum_v2f / used, 1e-12) if used else 1.0
    n, k = len(y), len(z)
    mean, var = states @ z, np.einsum("i,tij,j->t", z, covs, z) + 1.0
    first_post = int(np.max(np.nonzero(is_pre)[0])) + 1 if is_pre.any() else 0
    pre = slice(0, first_post)
    mean[pre], var[pre] = _from_other_days(ys[pre], observed[pre], states[pre], covs[pre], tm, z)

    # Simulate the days after the pre period from what the filter knows then.
    paths = np.full((draws, n), np.nan)
    if first_post < n:
        rng = np.random.default_rng(seed)
        cov = (covs[first_post] + covs[first_post].T) / 2 * sigma2 + np.eye(k) * 1e-12
        drawn = rng.multivariate_normal(states[first_post], cov, size=draws, method="eigh")
        for t in range(first_post, n):
            if t > first_post:
                drawn = drawn @ tm.T + rng.standard_normal((draws, k)) * np.sqrt(np.diag(q) * sigma2)
            paths[:, t] = drawn @ z + rng.standard_normal(draws) * np.sqrt(sigma2)
    pred = mean * sd + mu
    half = 1.959963984540054 * np.sqrt(var * sigma2) * sd
    return pred, pred - half, pred + half, paths * sd + mu


def _seed_of(*keys) -> int:
    return zlib.crc32(repr(keys).encode())


def daily_feed_metrics(feed: DataFrame, by: list[str] | None = None) -> DataFrame:
    """Daily actions, active posts and CTR of the feed per UTC date (and segment)."""
    by = by or []
    events = distinct_rows(feed).withColumn("event_date", utc_date("time"))
    return events.groupBy(*by, "event_date").agg(
        (F.count_if(is_like()) + F.count_if(is_view())).cast("double").alias("actions"),
        F.count_distinct("post_id").cast("double").alias("active_posts"),
        ratio(F.count_if(is_like()), F.count_if(is_view())).alias("ctr"),
    )


def window_series(daily: DataFrame, windows: DataFrame, by: list[str] | None = None) -> DataFrame:
    """One row per (window, segment, date) from pre_start to post_end with the window's metric.

    A date without feed rows has 0 actions and active posts and a missing CTR. Gap days between the
    periods are marked so the model treats them as missing.
    """
    by = by or []
    days = F.explode(F.sequence("pre_start", "post_end", F.expr("INTERVAL 1 DAY"))).alias("event_date")
    if by:
        # Windows are configuration, segments come from clients: each segment is expanded by the windows.
        literal = [F.struct(*[F.lit(w[f.name]).cast(f.dataType).alias(f.name) for f in windows.schema]) for w in windows.collect()]
        empty = F.array().cast(T.ArrayType(windows.schema))
        windows = daily.select(*by).distinct().select(*by, F.inline(F.array(*literal) if literal else empty))
    days = windows.select(*by, "window_id", "metric", "pre_start", "pre_end", "post_start", "post_end", "season", days)
    keys = [*by, "event_date"]
    joined = days.alias("d").join(
        daily.alias("m"), [F.col(f"d.{k}").eqNullSafe(F.col(f"m.{k}")) for k in keys], "left"
    )
    value = (
        F.when(F.col("d.metric") == "actions", F.coalesce(F.col("m.actions"), F.lit(0.0)))
        .when(F.col("d.metric") == "active_posts", F.coalesce(F.col("m.active_posts"), F.lit(0.0)))
        .when(F.col("d.metric") == "ctr", F.col("m.ctr"))
    )
    period = (
        F.when(F.col("d.event_date") <= F.col("d.pre_end"), "pre")
        .when(F.col("d.event_date") >= F.col("d.post_start"), "post")
        .otherwise("gap")
    )
    return joined.select(
        F.col("d.window_id").alias("window_id"),
        *[F.col(f"d.{k}").alias(k) for k in by],
        F.col("d.metric").alias("metric"),
        F.col("d.season").alias("season"),
        F.col("d.event_date").alias("event_date"),
        period.alias("period"),
        value.alias("actual"),
    )


def impact_daily(series: DataFrame, by: list[str]) -> DataFrame:
    """Per (series, date): actual, predicted, 95% interval, point and cumulative effect."""
    key_fields = [f for f in series.schema.fields if f.name in by]
    schema = T.StructType(
        [
            *key_fields,
            T.StructField("event_date", T.DateType()),
            T.StructField("period", T.StringType()),
            T.StructField("actual", T.DoubleType()),
            T.StructField("predicted", T.DoubleType()),
            T.StructField("lower", T.DoubleType()),
            T.StructField("upper", T.DoubleType()),
            T.StructField("point_effect", T.DoubleType()),
            T.StructField("cumulative_effect", T.DoubleType()),
        ]
    )

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("event_date").reset_index(drop=True)
        y = pdf["actual"].astype(float).to_numpy()
        is_pre = (pdf["period"] == "pre").to_numpy()
        keys = tuple(pdf[k].iloc[0] for k in by)
        pred, lo, hi, _ = fit_impact(y, is_pre, int(pdf["season"].iloc[0]), _seed_of(*keys), draws=1)
        out = pdf[[*by, "event_date", "period", "actual"]].copy()
        out["predicted"], out["lower"], out["upper"] = pred, lo, hi
        out["point_effect"] = out["actual"] - out["predicted"]
        post = (out["period"] == "post").to_numpy()
        cum = np.where(post, np.nan_to_num(out["point_effect"].to_numpy()), 0.0).cumsum()
        out["cumulative_effect"] = np.where(post, cum, np.nan)
        return out[[f.name for f in schema.fields]]

    return series.groupBy(*by).applyInPandas(run, schema)


def impact_summary(series: DataFrame, by: list[str], draws: int = DRAWS) -> DataFrame:
    """Per series: average and relative effect over post days, its 95% interval and tail probability."""
    key_fields = [f for f in series.schema.fields if f.name in by]
    schema = T.StructType(
        [
            *key_fields,
            T.StructField("metric", T.StringType()),
            T.StructField("actual_avg", T.DoubleType()),
            T.StructField("predicted_avg", T.DoubleType()),
            T.StructField("abs_effect", T.DoubleType()),
            T.StructField("rel_effect", T.DoubleType()),
            T.StructField("rel_lower", T.DoubleType()),
            T.StructField("rel_upper", T.DoubleType()),
            T.StructField("p_tail", T.DoubleType()),
        ]
    )

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("event_date").reset_index(drop=True)
        y = pdf["actual"].astype(float).to_numpy()
        is_pre = (pdf["period"] == "pre").to_numpy()
        keys = tuple(pdf[k].iloc[0] for k in by)
        pred, _, _, paths = fit_impact(y, is_pre, int(pdf["season"].iloc[0]), _seed_of(*keys), draws=draws)
        mask = (pdf["period"] == "post").to_numpy() & np.isfinite(y)
        row = {k: pdf[k].iloc[0] for k in by}
        row["metric"] = pdf["metric"].iloc[0]
        if not mask.any():
            row.update(actual_avg=None, predicted_avg=None, abs_effect=None, rel_effect=None, rel_lower=None, rel_upper=None, p_tail=None)
            return pd.DataFrame([row])[[f.name for f in schema.fields]]
        sum_actual, sum_pred = y[mask].sum(), pred[mask].sum()
        sims = paths[:, mask].sum(axis=1)
        with np.errstate(divide="ignore", invalid="ignore"):
            rel_draws = (sum_actual - sims) / sims
        rel_draws = rel_draws[np.isfinite(rel_draws)]
        rel = (sum_actual - sum_pred) / sum_pred if sum_pred != 0 else np.nan
        lo, hi = (np.percentile(rel_draws, [2.5, 97.5]) if len(rel_draws) else (np.nan, np.nan))
        if sum_actual >= sum_pred:
            tail = (np.sum(sims >= sum_actual) + 1) / (len(sims) + 1)
        else:
            tail = (np.sum(sims <= sum_actual) + 1) / (len(sims) + 1)
        row.update(
            actual_avg=float(y[mask].mean()),
            predicted_avg=float(pred[mask].mean()),
            abs_effect=float(y[mask].mean() - pred[mask].mean()),
            rel_effect=float(rel) if np.isfinite(rel) else None,
            rel_lower=float(min(lo, hi)) if np.isfinite(lo) else None,
            rel_upper=float(max(lo, hi)) if np.isfinite(hi) else None,
            p_tail=float(min(tail, 0.5)),
        )
        return pd.DataFrame([row])[[f.name for f in schema.fields]]

    return series.groupBy(*by).applyInPandas(run, schema)

import datetime as dt

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from feedlens.operators import forecast as fc
from feedlens.operators import impact as im
from feedlens.plans import model_jobs
from feedlens.sources import read_feed


def _smape(y, f):
    y, f = np.asarray(y), np.asarray(f)
    d = np.abs(y) + np.abs(f)
    return np.where(d == 0, 0.0, 2 * np.abs(y - f) / np.where(d == 0, 1, d)).mean()


def test_fit_forecast_recovers_planted_season():
    rng = np.random.default_rng(0)
    t = np.arange(24 * 30)
    season = 10 * np.sin(2 * np.pi * t / 24)
    y = 100 + 0.05 * t + season + rng.normal(0, 1, len(t))
    out = fc.fit_forecast(y[:-96], 96, seed=1)
    assert _smape(y[-96:], out["prediction"]) < 0.03
    assert np.allclose(out["prediction"], out["trend"] + out["seasonality"])
    assert (out["lower"] <= out["prediction"]).all() and (out["prediction"] <= out["upper"]).all()
    s = out["seasonality"].to_numpy()
    assert np.allclose(s[:24], s[24:48])


def test_trend_of_counts_has_no_daily_cycle():
    rng = np.random.default_rng(1)
    t = np.arange(24 * 30)
    y = rng.poisson((200 + 0.2 * t) * np.exp(0.8 * np.sin(2 * np.pi * t / 24)))
    out = fc.fit_forecast(y[:-96], 240, seed=1)
    steps = np.diff(out["trend"])
    assert np.ptp(steps[96:]) < 1e-6 and steps[-1] == pytest.approx(0.25, abs=0.15)
    assert _smape(y[-96:], out["prediction"][:96]) < 0.1


def test_segments_are_forecast_independently(spark):
    rng = np.random.default_rng(2)
    hours = pd.date_range("2025-01-01", periods=24 * 14, freq="h")
    rows = [(s, h, float(rng.poisson(50 * k * (2 + np.sin(h.hour / 4))))) for k, s in enumerate(["x", "y"], 1) for h in hours]
    series = spark.createDataFrame(pd.DataFrame(rows, columns=["os", "ts", "value"]))
    order = ["os", "ts"]
    both = fc.forecast_series(series, ["os"], 48).toPandas().sort_values(order)
    alone = fc.forecast_series(series.where("os = 'y'"), ["os"], 48).toPandas().sort_values(order)
    assert both.groupby("os").size().tolist() == [48, 48]
    pd.testing.assert_frame_equal(both[both["os"] == "y"].reset_index(drop=True), alone.reset_index(drop=True))
    log_trend = fc.forecast_series(series, ["os"], 48, trend="loglinear", standardize=True).toPandas().sort_values(order)
    assert np.allclose(log_trend["prediction"], log_trend["trend"] + log_trend["seasonality"])
    last_day = series.toPandas().sort_values(order).groupby("os").tail(24)["value"].to_numpy().reshape(2, 24)
    assert _smape(np.tile(last_day, 2).ravel(), log_trend["prediction"]) < 0.25


def test_hourly_forecast_laws(spark, sf001):
    f = model_jobs.hourly_load_forecast(spark, sf001).toPandas().sort_values("ts")
    assert len(f) == 720
    assert (f["ts"].diff().dropna() == pd.Timedelta(hours=1)).all()
    assert (f["lower"] <= f["prediction"] + 1e-9).all() and (f["prediction"] <= f["upper"] + 1e-9).all()
    assert np.allclose(f["prediction"], f["trend"] + f["seasonality"])
    peaks = model_jobs.forecast_peak_summary(spark, sf001).toPandas()
    assert (peaks["peak_upper"] >= peaks["peak_prediction"]).all()


def test_holdout_beats_seasonal_naive(spark, sf001):
    series = fc.hourly_counts(read_feed(spark, sf001)).toPandas().sort_values("ts")
    y = series["value"].to_numpy()
    out = fc.fit_forecast(y[:-96], 96)
    naive = np.resize(y[-96 - 24 : -96], 96)
    assert _smape(y[-96:], out["prediction"]) <= 1.25 * _smape(y[-96:], naive)


def test_backtest_folds_and_scores(spark, sf001):
    folds = model_jobs.backtest_folds(spark, sf001).toPandas()
    per = folds.groupby(["fold", "role"]).size().unstack()
    assert (per["train"] == 480).all() and (per["test"] == 96).all()
    assert len(per) == (70 * 24 - 576) // 96 + 1
    rows = fc.backtest(fc.backtest_folds(fc.hourly_counts(read_feed(spark, sf001)))).toPandas()
    model = rows.groupby("fold").apply(lambda g: _smape(g["actual"], g["prediction"]), include_groups=False).mean()
    naive = rows.groupby("fold").apply(lambda g: _smape(g["actual"], g["naive"]), include_groups=False).mean()
    assert model <= 1.25 * naive
    scores = model_jobs.forecast_backtest_scores(spark, sf001).toPandas().set_index("fold")
    assert (scores.loc[scores.index >= 0, "n"] == 96).all()
    g = rows[rows["fold"] == 0]
    assert scores.loc[0, "smape"] == pytest.approx(_smape(g["actual"], g["prediction"]))
    assert scores.loc[-1, "n"] == len(rows)
    tuning = model_jobs.forecast_damping_tuning(spark, sf001).toPandas()
    assert len(tuning) == 9 and tuning["is_best"].sum() == 1
    assert tuning.loc[tuning["is_best"], "smape"].iloc[0] == tuning["smape"].min()


def _planted(spark, lift):
    rng = np.random.default_rng(4)
    days = pd.date_range("2025-01-01", periods=63, freq="D")
    weekly = np.array([0, 5, 8, 6, 3, -10, -12])
    y = 100 + weekly[np.arange(63) % 7] + rng.normal(0, 1.5, 63)
    y[56:] += lift
    rows = [
        (1, "actions", 7, d.date(), "pre" if i < 56 else "post", float(v)) for i, (d, v) in enumerate(zip(days, y))
    ]
    return spark.createDataFrame(rows, "window_id long, metric string, season int, event_date date, period string, actual double")


def test_impact_recovers_planted_lift_and_none(spark):
    lifted = im.impact_summary(_planted(spark, 20.0), ["window_id"]).collect()[0]
    assert lifted["rel_effect"] == pytest.approx(0.2, abs=0.05)
    assert lifted["rel_lower"] > 0 and lifted["p_tail"] < 0.05
    flat = im.impact_summary(_planted(spark, 0.0), ["window_id"]).collect()[0]
    assert flat["rel_lower"] < 0 < flat["rel_upper"]
    assert 0 <= flat["p_tail"] <= 0.5
    daily = im.impact_daily(_planted(spark, 20.0), ["window_id"]).toPandas()
    assert (daily["lower"] <= daily["predicted"]).all() and (daily["predicted"] <= daily["upper"]).all()
    post = daily[daily["period"] == "post"]
    assert post["cumulative_effect"].iloc[-1] == pytest.approx(post["point_effect"].sum())


def test_post_predictions_ignore_post_values(spark):
    a = im.impact_daily(_planted(spark, 20.0), ["window_id"]).toPandas().sort_values("event_date")
    b = im.impact_daily(_planted(spark, -50.0), ["window_id"]).toPandas().sort_values("event_date")
    assert np.allclose(a["predicted"], b["predicted"])


def test_campaign_jobs(spark, sf001):
    daily = model_jobs.campaign_impact(spark, sf001).toPandas()
    assert set(daily["window_id"]) == {1, 2, 3}
    s = model_jobs.campaign_impact_summary(spark, sf001).toPandas()
    assert (s["rel_lower"] <= s["rel_upper"]).all() and s["p_tail"].between(0, 0.5).all()
    lt = model_jobs.long_term_campaign_impact(spark, sf001).toPandas()
    assert set(lt["window_id"]) == {4, 5, 6}
    seg = model_jobs.segment_campaign_impact(spark, sf001).toPandas()
    assert len(seg) == 6 * 3


def test_backtest_folds_match_sql(spark, odd):
    from compare import assert_same, duck

    assert_same(model_jobs.backtest_folds(spark, odd), duck(odd), fc.BACKTEST_FOLDS_SQL)


def test_backtest_law_on_larger_data(spark):
    from compare import data_dir

    path = data_dir("sf0.1")
    y = fc.hourly_counts(read_feed(spark, path)).toPandas().sort_values("ts")["value"].to_numpy()
    model, naive = [], []
    for k in range((len(y) - 576) // 96 + 1):
        train, test = y[96 * k : 96 * k + 480], y[96 * k + 480 : 96 * k + 576]
        model.append(_smape(test, fc.fit_forecast(train, 96, draws=1)["prediction"]))
        naive.append(_smape(test, np.resize(train[-24:], 96)))
    assert np.mean(model) <= 1.25 * np.mean(naive)
    hold = fc.fit_forecast(y[:-96], 96, draws=1)["prediction"]
    assert _smape(y[-96:], hold) <= 1.25 * _smape(y[-96:], np.resize(y[-120:-96], 96))


def test_impact_intervals_hold_planted_days():
    """Random-walk levels with a weekly season and noise: about 95% of the days lie inside, in the first
    week as well, and no day's interval is much wider than the others."""
    from feedlens.operators.impact import fit_impact

    rng = np.random.default_rng(11)
    inside, width = [], []
    for i in range(80):
        n = 48
        y = 100 + np.cumsum(rng.normal(0, 1, n)) + np.resize(rng.normal(0, 5, 7), n) + rng.normal(0, 3, n)
        y[[3, 20]] = np.nan
        _, low, high, _ = fit_impact(y, np.arange(n) < 41, 7, i, draws=2)
        inside.append(np.where(np.isnan(y), np.nan, (low <= y) & (y <= high)))
        width.append(high - low)
    inside, width = np.array(inside), np.mean(width, axis=0)
    assert 0.92 <= np.nanmean(inside[:, :41]) <= 0.98
    assert 0.90 <= np.nanmean(inside[:, :7]) <= 0.99
    assert width[:41].max() < 1.5 * width[:41].min() < 1.5 * 6 * 3


def test_model_selection_laws_and_best_model(spark, sf001):
    rows = model_jobs.forecast_model_selection(spark, sf001).collect()
    assert {(r.model, r.window_type) for r in rows} == {(m, w) for m in ("linear", "loglinear") for w in ("rolling", "expanding")}
    best = [r for r in rows if r.is_best]
    assert len(best) == 1 and best[0].smape == min(r.smape for r in rows)
    for r in rows:
        assert 0 <= r.smape <= 2 and r.mse >= r.mae**2 and r.folds == rows[0].folds
    scores = {r.fold: r for r in model_jobs.forecast_backtest_scores(spark, sf001).collect() if r.fold >= 0}
    rolling = next(r for r in rows if (r.model, r.window_type) == ("linear", "rolling"))
    assert rolling.smape == pytest.approx(np.mean([s.smape for s in scores.values()]))
    assert rolling.wmape == pytest.approx(np.mean([s.wmape for s in scores.values()]))
    naive = model_jobs._backtest(spark, sf001).selectExpr("fold", "2 * abs(actual - naive) / nullif(abs(actual) + abs(naive), 0) AS s").fillna(0)
    assert best[0].smape <= 1.25 * np.mean([r[0] for r in naive.groupBy("fold").avg("s").select("avg(s)").collect()])


def test_expanding_folds_train_on_everything_before(spark):
    import datetime as dt

    from feedlens.operators import forecast as fc

    start = dt.datetime(2025, 3, 3, tzinfo=dt.timezone.utc)
    series = spark.createDataFrame([(start + dt.timedelta(hours=i), float(i)) for i in range(700)], "ts timestamp, value double")
    got = {}
    for r in fc.backtest_folds(series, expanding=True).collect():
        got.setdefault((r.fold, r.role), []).append(int(r.value))
    assert {k: sorted(v) for k, v in got.items()} == {
        (k, role): list(steps) for k in (0, 1) for role, steps in (("train", range(96 * k + 480)), ("test", range(96 * k + 480, 96 * k + 576)))
    }
    assert fc.model_selection(series.limit(100)).count() == 0


def test_forecast_intervals_hold_most_test_hours(spark, sf001):
    """The 90% interval of each fold over its test hours, without the folds that see the campaign begin."""
    from feedlens.operators import forecast as fc

    inside = []
    for _, fold in fc.backtest_folds(model_jobs._hourly(spark, sf001)).toPandas().groupby("fold"):
        fold = fold.sort_values("ts")
        test = fold[fold.role == "test"]
        if not (test.ts.min() <= pd.Timestamp("2025-04-13") <= test.ts.max()):
            forecast = fc.fit_forecast(fold[fold.role == "train"].value.to_numpy(), len(test), seed=1)
            inside.append(((forecast.lower.to_numpy() <= test.value) & (test.value <= forecast.upper.to_numpy())).mean())
    assert 0.8 <= np.mean(inside) <= 0.98

"""Forecasting and causal-impact jobs over the feed log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlens.operators import forecast as fc
from feedlens.operators import impact as im
from feedlens.plans.activity_log import shared_logs
from feedlens.sources import read_impact_windows

DAMPING_GRID = [round(0.1 * i, 1) for i in range(1, 10)]


def _hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    return fc.hourly_counts(shared_logs(spark, data_dir)[0])


def backtest_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    return fc.backtest_folds(_hourly(spark, data_dir))


def hourly_load_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    return fc.forecast_series(_hourly(spark, data_dir), [], fc.HORIZON, fc.DAMPING).drop("_all")


def loglinear_load_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Variant on standardized hourly activity with a log-linear global trend, mapped back to counts."""
    return fc.forecast_series(_hourly(spark, data_dir), [], fc.HORIZON, fc.DAMPING, trend="loglinear", standardize=True).drop("_all")


def segment_load_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    series = fc.hourly_counts(shared_logs(spark, data_dir)[0], ["os", "source"])
    return fc.forecast_series(series, ["os", "source"], fc.HORIZON, fc.DAMPING)


def forecast_peak_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return fc.peak_summary(hourly_load_forecast(spark, data_dir))


def _backtest(spark: SparkSession, data_dir: str, dampings=None) -> DataFrame:
    return fc.backtest(fc.backtest_folds(_hourly(spark, data_dir)), dampings)


def forecast_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    return _backtest(spark, data_dir).select("fold", "ts", "actual", "prediction")


def forecast_backtest_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return fc.backtest_scores(_backtest(spark, data_dir))


def forecast_damping_tuning(spark: SparkSession, data_dir: str) -> DataFrame:
    return fc.damping_tuning(_backtest(spark, data_dir, DAMPING_GRID))


def forecast_model_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which of the two forecasts to use, by backtests on the same rolling and expanding folds."""
    return fc.model_selection(_hourly(spark, data_dir))


def _window_series(spark: SparkSession, data_dir: str, study: str | None, by: list[str] | None = None) -> DataFrame:
    windows = read_impact_windows(spark, data_dir)
    if study:
        windows = windows.where(F.col("study") == study)
    daily = im.daily_feed_metrics(shared_logs(spark, data_dir)[0], by)
    return im.window_series(daily, windows, by)


def campaign_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    return im.impact_daily(_window_series(spark, data_dir, "campaign"), ["window_id"])


def campaign_impact_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return im.impact_summary(_window_series(spark, data_dir, "campaign"), ["window_id"])


def long_term_campaign_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    return im.impact_summary(_window_series(spark, data_dir, "after_campaign"), ["window_id"])


def segment_campaign_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    return im.impact_summary(_window_series(spark, data_dir, None, ["os"]), ["window_id", "os"])

"""Monitoring jobs: bucket metrics, bands, the polling alert check and the alert history."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlens import storage
from feedlens.operators import alert_causes
from feedlens.operators import anomaly as an
from feedlens.plans.activity_log import shared_logs
from feedlens.sources import read_alert_rules, read_feed, read_messages

DEFAULT_CHECK_TIME = dt.datetime(2025, 5, 11, 12, 0, tzinfo=dt.timezone.utc)


def _series(spark: SparkSession, data_dir: str) -> DataFrame:
    """The series of all metrics, one row per 15 minutes. Bands read it several times, so it is stored once
    instead of counting the logs again each time."""
    storage.checkpoint_dir(spark)
    return an.metric_series(monitor_metrics_15min(spark, data_dir).checkpoint(eager=True))


def monitor_metrics_15min(spark: SparkSession, data_dir: str) -> DataFrame:
    return an.monitor_metrics(read_feed(spark, data_dir), read_messages(spark, data_dir))


def monitor_metrics_zero_filled(spark: SparkSession, data_dir: str) -> DataFrame:
    return an.zero_filled(monitor_metrics_15min(spark, data_dir))


def iqr_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    b = an.bands(_series(spark, data_dir), read_alert_rules(spark, data_dir), "iqr")
    return b.select("metric", "ts", "value", "low", "up", "is_alert")


def sigma_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    b = an.bands(_series(spark, data_dir), read_alert_rules(spark, data_dir), "sigma")
    return b.select("metric", "ts", "value", "low", "up", "is_alert")


def smoothed_iqr_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    return an.smoothed_iqr_bands(an.bands(_series(spark, data_dir), read_alert_rules(spark, data_dir), "iqr"))


def alert_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return an.alert_history(_series(spark, data_dir), read_alert_rules(spark, data_dir))


def alert_check(
    spark: SparkSession, data_dir: str, as_of: str | dt.datetime = DEFAULT_CHECK_TIME, out_dir: str | None = None
) -> DataFrame:
    """Check the latest closed bucket; store the alerting rows as alert records for that check."""
    result = an.alert_check(read_feed(spark, data_dir), read_messages(spark, data_dir), read_alert_rules(spark, data_dir), as_of)
    checked = an.check_window(as_of)[1].strftime("%Y-%m-%dT%H-%M")
    records = result.where(F.col("is_alert")).withColumn("checked_at", F.lit(checked))
    path = f"{(out_dir or storage.output_dir(spark, data_dir)).rstrip('/')}/alert_records"
    storage.replace_partition(records, path, "checked_at", checked)
    return result


def alert_messages(spark: SparkSession, data_dir: str, as_of: str | dt.datetime = DEFAULT_CHECK_TIME) -> DataFrame:
    """Notification texts of the alert check at ``as_of``."""
    check = an.alert_check(read_feed(spark, data_dir), read_messages(spark, data_dir), read_alert_rules(spark, data_dir), as_of)
    return an.alert_messages(check)


def alert_segment_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each gender, operating system and source added to every alert, for whoever looks for the cause."""
    return alert_causes.alert_segment_breakdown(*shared_logs(spark, data_dir), read_alert_rules(spark, data_dir))

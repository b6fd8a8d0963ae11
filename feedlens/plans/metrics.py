"""Jobs behind the product dashboards: engagement, active users, volumes and new users."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feedlens import storage
from feedlens.operators import engagement as eng
from feedlens.operators import posts, retention, visits
from feedlens.plans.activity_log import shared_logs
from feedlens.sources import read_feed, read_messages


def feed_engagement_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    return eng.feed_engagement_daily(read_feed(spark, data_dir))


def feed_engagement_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    return eng.feed_engagement_hourly(read_feed(spark, data_dir))


def feed_engagement_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    return eng.feed_engagement_by_segment(read_feed(spark, data_dir))


def approx_dau_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    return eng.approx_dau_by_segment(read_feed(spark, data_dir))


def group_ctr_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    return eng.group_ctr_daily(read_feed(spark, data_dir))


def dau_by_product(spark: SparkSession, data_dir: str) -> DataFrame:
    return eng.dau_by_product(read_feed(spark, data_dir), read_messages(spark, data_dir))


def dau_combined(spark: SparkSession, data_dir: str) -> DataFrame:
    return eng.dau_combined(read_feed(spark, data_dir), read_messages(spark, data_dir))


def dau_by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    return eng.dau_by_source(read_feed(spark, data_dir), read_messages(spark, data_dir))


def action_volume_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    return eng.action_volume_daily(read_feed(spark, data_dir), read_messages(spark, data_dir))


def user_first_seen(spark: SparkSession, data_dir: str) -> DataFrame:
    return eng.user_first_seen(read_feed(spark, data_dir), read_messages(spark, data_dir))


def new_users_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    return eng.new_users_daily(read_feed(spark, data_dir), read_messages(spark, data_dir))


def metric_series_long(spark: SparkSession, data_dir: str) -> DataFrame:
    return eng.metric_series_long(shared_logs(spark, data_dir)[0])


def metric_standardize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Z-scores of the series. Moments and scores both read the series, which is small and stored once."""
    storage.checkpoint_dir(spark)
    return eng.metric_standardize(metric_series_long(spark, data_dir).checkpoint(eager=True))


def user_retention_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retention of new users by first active day and source, to see whom a campaign really won."""
    return retention.user_retention_cohorts(*shared_logs(spark, data_dir))


def weekly_audience_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Why the weekly audience grows or shrinks: new, retained, returned and lost users."""
    return retention.weekly_audience_change(*shared_logs(spark, data_dir))


def post_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """How every post did and how fast the interest in it faded, to see which content carries the feed."""
    return posts.post_performance(shared_logs(spark, data_dir)[0])


def user_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visits of every user across both products with their length and content: the time users spend."""
    return visits.user_sessions(*shared_logs(spark, data_dir))

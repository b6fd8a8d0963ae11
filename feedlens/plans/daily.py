"""The nightly and morning jobs: slice ETL, reports, ingestion and the user dimension.

Jobs that store output write Parquet tables under ``out_dir`` (by default a folder of the session's
storage root named after the input). Every store replaces whole date partitions, so a rerun or a
retried task never duplicates a day.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedlens import storage
from feedlens.functions.timecols import in_utc_days, to_date, utc_date
from feedlens.operators import dimension as dim
from feedlens.operators import etl, ingest, reports
from feedlens.operators.common import day_parts, distinct_by_day, hash_part
from feedlens.plans.activity_log import shared_logs, user_attribute_history
from feedlens.sources import FEED_SCHEMA, MESSAGE_SCHEMA, read_feed, read_messages

DEFAULT_AS_OF = dt.date(2025, 5, 12)


def _out(spark: SparkSession, data_dir: str, out_dir: str | None) -> str:
    return (out_dir or storage.output_dir(spark, data_dir)).rstrip("/")


def user_feed_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    return etl.user_feed_daily(shared_logs(spark, data_dir)[0])


def user_message_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    return etl.user_message_daily(shared_logs(spark, data_dir)[1])


def user_activity_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    return etl.user_activity_daily(*shared_logs(spark, data_dir), history=user_attribute_history(spark, data_dir))


def user_slices_daily_etl(
    spark: SparkSession,
    data_dir: str,
    as_of: str | dt.date = DEFAULT_AS_OF,
    out_dir: str | None = None,
    dimension_path: str | None = None,
) -> DataFrame:
    """Slices of the day before ``as_of``, stored as that date's partition of the slice table.

    With ``dimension_path`` (a user dimension kept by ``upsert_user_dimension_day`` up to and
    including that day, and no later) the as-of attributes are read from it instead of from the stored
    attribute history.
    """
    day = to_date(as_of) - dt.timedelta(days=1)
    feed, messages = [log.where(F.col("event_date") == F.lit(day)) for log in shared_logs(spark, data_dir, out_dir)]
    if dimension_path:
        activity = etl.user_activity_daily(feed, messages, [day], attributes=dim.finish(spark.read.parquet(dimension_path)))
    else:
        activity = etl.user_activity_daily(feed, messages, [day], history=user_attribute_history(spark, data_dir, out_dir))
    slices = etl.dimension_slices(activity)
    path = f"{_out(spark, data_dir, out_dir)}/user_slices"
    storage.replace_partition(slices, path, "event_date", day)
    stored = storage.read_table(spark, path, etl.SLICE_SCHEMA)
    return stored.where(F.col("event_date") == F.lit(day))


def user_slices_backfill(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Slices of every day of the logs at once, each replacing that day's stored partition.

    A day of the logs without any activity (only messages without a receiver) has no slices: what an
    earlier run stored for it is replaced by nothing. Partitions of other days stay.
    """
    feed, messages = shared_logs(spark, data_dir, out_dir)
    history = user_attribute_history(spark, data_dir, out_dir)
    path = f"{_out(spark, data_dir, out_dir)}/user_slices"
    storage.ensure_table(spark, path, etl.SLICE_SCHEMA, ["event_date"])
    storage.replace_partitions(etl.dimension_slices(etl.user_activity_daily(feed, messages, history=history)), path, ["event_date"])
    to_someone = F.col("receiver_id").isNotNull()
    rows = feed.select("event_date", F.lit(True).alias("active")).unionByName(messages.select("event_date", to_someone.alias("active")))
    days = {r["event_date"]: r["active"] for r in rows.groupBy("event_date").agg(F.max("active").alias("active")).collect()}
    for day in [d for d, active in days.items() if not active]:
        storage.replace_partition(spark.createDataFrame([], etl.SLICE_SCHEMA), path, "event_date", day)
    return storage.read_table(spark, path, etl.SLICE_SCHEMA).where(F.col("event_date").isin(list(days)))


FEED_REPORT_SCHEMA = T.StructType(
    [
        T.StructField("event_date", T.DateType()),
        T.StructField("dau", T.LongType()),
        T.StructField("likes", T.LongType()),
        T.StructField("views", T.LongType()),
        T.StructField("ctr", T.DoubleType()),
        T.StructField("is_report_day", T.BooleanType()),
        T.StructField("as_of", T.DateType()),
    ]
)

APP_REPORT_SCHEMA = T.StructType(
    [
        T.StructField("kpi", T.StringType()),
        T.StructField("value", T.DoubleType()),
        T.StructField("value_week_ago", T.DoubleType()),
        T.StructField("change_pct", T.DoubleType()),
        T.StructField("trend", T.StringType()),
        T.StructField("as_of", T.DateType()),
    ]
)


def _store_report(spark: SparkSession, report: DataFrame, path: str, schema: T.StructType, as_of: dt.date) -> DataFrame:
    report = report.withColumn("as_of", F.lit(as_of))
    report = report.select(*[F.col(f.name).cast(f.dataType) for f in schema.fields])
    storage.replace_partition(report, path, "as_of", as_of)
    stored = storage.read_table(spark, path, schema).where(F.col("as_of") == F.lit(as_of))
    return stored.drop("as_of")


def feed_daily_report(
    spark: SparkSession, data_dir: str, as_of: str | dt.date = DEFAULT_AS_OF, out_dir: str | None = None
) -> DataFrame:
    as_of = to_date(as_of)
    report = reports.feed_daily_report(shared_logs(spark, data_dir, out_dir)[0], as_of)
    return _store_report(spark, report, f"{_out(spark, data_dir, out_dir)}/feed_daily_report", FEED_REPORT_SCHEMA, as_of)


def app_daily_report(
    spark: SparkSession, data_dir: str, as_of: str | dt.date = DEFAULT_AS_OF, out_dir: str | None = None
) -> DataFrame:
    as_of = to_date(as_of)
    report = reports.app_daily_report(*shared_logs(spark, data_dir, out_dir), as_of)
    return _store_report(spark, report, f"{_out(spark, data_dir, out_dir)}/app_daily_report", APP_REPORT_SCHEMA, as_of)


def kpi_week_over_week(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.kpi_week_over_week(*shared_logs(spark, data_dir))


def daily_jobs_entry(
    spark: SparkSession, data_dir: str, as_of: str | dt.date = DEFAULT_AS_OF, out_dir: str | None = None
) -> DataFrame:
    """The nightly run for one ``as_of``: store the day's slices, then both reports.

    Returns one row per job with the number of rows it produced. Each store replaces its own
    partition, so running the same ``as_of`` twice leaves every table as it was.
    """
    as_of = to_date(as_of)
    day = as_of - dt.timedelta(days=1)
    counts = [
        ("user_slices", user_slices_daily_etl(spark, data_dir, as_of, out_dir).count()),
        ("feed_report", feed_daily_report(spark, data_dir, as_of, out_dir).count()),
        ("app_report", app_daily_report(spark, data_dir, as_of, out_dir).count()),
    ]
    return spark.createDataFrame(
        [(job, day, int(n)) for job, n in counts], "job string, report_date date, rows bigint"
    )


CLEAN_FEED_SCHEMA = T.StructType([*FEED_SCHEMA.fields, T.StructField("event_date", T.DateType())])
CLEAN_MESSAGE_SCHEMA = T.StructType([*MESSAGE_SCHEMA.fields, T.StructField("event_date", T.DateType())])


def _ingest(spark, raw: DataFrame, cleaner: Callable, path: str, schema: T.StructType) -> DataFrame:
    days, parts = day_parts(raw.select("time"))
    # The shuffle that finds repeated rows also gathers each day's rows for its files.
    clean, quarantine = cleaner(raw, lambda rows: distinct_by_day(rows, hash_part(raw.columns, parts), days, parts))
    storage.replace_partitions(quarantine, f"{path}_quarantine", ["event_date"])
    storage.replace_partitions(clean, path, ["event_date"], gathered=True)
    valid_days = cleaner(raw)[0].select("event_date").distinct()
    return storage.read_table(spark, path, schema).join(valid_days, "event_date", "left_semi").select(*schema.fieldNames())


def ingest_feed_actions(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Typed, validated, de-duplicated feed table partitioned by day, invalid rows quarantined."""
    path = f"{_out(spark, data_dir, out_dir)}/feed_actions_clean"
    return _ingest(spark, read_feed(spark, data_dir), ingest.clean_feed, path, CLEAN_FEED_SCHEMA)


def ingest_message_actions(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    path = f"{_out(spark, data_dir, out_dir)}/message_actions_clean"
    return _ingest(spark, read_messages(spark, data_dir), ingest.clean_messages, path, CLEAN_MESSAGE_SCHEMA)


def log_quality_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest.log_quality_summary(read_feed(spark, data_dir), read_messages(spark, data_dir))


def user_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    return dim.user_dimension(*shared_logs(spark, data_dir))


DIMENSION_PARTS = 16


def upsert_user_dimension_day(
    spark: SparkSession, feed: DataFrame, messages: DataFrame, day: dt.date, path: str, parts: int = DIMENSION_PARTS
) -> None:
    """Merge one UTC day of both logs into the stored user dimension at ``path``.

    The table stores mergeable summaries, hash-partitioned by user into ``parts`` folders. Only the
    folders of users seen that day are rewritten. The merged rows are checkpointed before the
    write, so the write never reads the files it replaces.
    """
    day_rows = dim.user_summaries(feed.where(in_utc_days("time", day, day)), messages.where(in_utc_days("time", day, day)))
    day_rows = day_rows.withColumn("part", F.pmod(F.xxhash64("user_id"), F.lit(parts)).cast("int"))
    if storage.path_exists(spark, path):
        stored = spark.read.parquet(path)
        touched = day_rows.select("part").distinct()
        current = stored.join(touched, "part", "left_semi")
        merged = dim.merge_summaries(current.unionByName(day_rows).drop("part"))
    else:
        merged = dim.merge_summaries(day_rows.drop("part"))
    merged = merged.withColumn("part", F.pmod(F.xxhash64("user_id"), F.lit(parts)).cast("int"))
    storage.checkpoint_dir(spark)
    merged = merged.checkpoint(eager=True)
    storage.replace_partitions(merged, path, ["part"])


def user_dimension_daily_upsert(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run the daily upsert for every date of the logs, in date order; return the stored table."""
    feed, messages = shared_logs(spark, data_dir, out_dir)
    path = f"{_out(spark, data_dir, out_dir)}/user_dimension"
    days = sorted(
        r[0]
        for r in feed.select(F.col("time"))
        .unionByName(messages.select("time"))
        .select(utc_date("time").alias("d"))
        .where(F.col("d").isNotNull())
        .distinct()
        .collect()
    )
    for day in days:
        upsert_user_dimension_day(spark, feed, messages, day, path)
    return dim.finish(spark.read.parquet(path))


def report_messages(spark: SparkSession, data_dir: str, as_of: str | dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Texts of both morning reports for ``as_of`` (feed summary, one line per app KPI)."""
    as_of = to_date(as_of)
    feed, messages = shared_logs(spark, data_dir)
    return reports.report_messages(reports.feed_daily_report(feed, as_of), reports.app_daily_report(feed, messages, as_of))

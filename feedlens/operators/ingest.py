"""Validation, quarantine and de-duplication of the raw logs, plus their daily quality counts."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedlens.functions.timecols import utc_date

FEED_COLUMNS = ["user_id", "post_id", "action", "time", "exp_group", "gender", "age", "os", "source"]
MESSAGE_COLUMNS = ["user_id", "receiver_id", "time", "gender", "age", "os", "source"]


def feed_invalid_reason() -> Column:
    """Why a feed row is rejected, or null for a valid row.

    Valid: user_id, post_id and time present and action exactly 'view' or 'like'.
    """
    return (
        F.when(F.col("user_id").isNull(), "missing user_id")
        .when(F.col("post_id").isNull(), "missing post_id")
        .when(F.col("time").isNull(), "missing time")
        .when(F.col("action").isNull(), "missing action")
        .when(~F.col("action").isin("view", "like"), "unknown action")
    )


def message_invalid_reason() -> Column:
    """Why a message row is rejected, or null: user_id, receiver_id and time must be present."""
    return (
        F.when(F.col("user_id").isNull(), "missing user_id")
        .when(F.col("receiver_id").isNull(), "missing receiver_id")
        .when(F.col("time").isNull(), "missing time")
    )


Distinct = Callable[[DataFrame], DataFrame]


def split_valid(df: DataFrame, reason: Column, columns: list[str], distinct: Distinct = DataFrame.dropDuplicates) -> tuple[DataFrame, DataFrame]:
    """(clean, quarantine): distinct valid rows with event_date, and invalid rows with a reason.

    ``distinct`` removes the repeats; a job that stores the clean rows gathers them by day in the same step."""
    tagged = df.select(*columns).withColumn("reject_reason", reason).withColumn("event_date", utc_date("time"))
    clean = distinct(tagged.where(F.col("reject_reason").isNull()).drop("reject_reason"))
    return clean, tagged.where(F.col("reject_reason").isNotNull())


def clean_feed(feed: DataFrame, distinct: Distinct = DataFrame.dropDuplicates) -> tuple[DataFrame, DataFrame]:
    return split_valid(feed, feed_invalid_reason(), FEED_COLUMNS, distinct)


def clean_messages(messages: DataFrame, distinct: Distinct = DataFrame.dropDuplicates) -> tuple[DataFrame, DataFrame]:
    return split_valid(messages, message_invalid_reason(), MESSAGE_COLUMNS, distinct)


def _quality(df: DataFrame, log: str, columns: list[str], reason: Column, attrs: list[str]) -> DataFrame:
    missing = F.lit(False)
    for a in attrs:
        missing = missing | F.col(a).isNull()
    # One group per distinct row: its copies, validity and completeness are counted together.
    per_row = df.repartition(*columns).groupBy(*columns).agg(F.count(F.lit(1)).alias("copies"))
    per_row = per_row.select(
        utc_date("time").alias("event_date"),
        "copies",
        reason.isNotNull().alias("invalid"),
        missing.alias("missing"),
    )
    return per_row.groupBy("event_date").agg(
        F.lit(log).alias("log"),
        F.sum("copies").cast("long").alias("row_count"),
        (F.sum("copies") - F.count(F.lit(1))).cast("long").alias("repeated_rows"),
        F.sum(F.when(F.col("invalid"), F.col("copies")).otherwise(0)).cast("long").alias("invalid_rows"),
        F.sum(F.when(F.col("missing"), F.col("copies")).otherwise(0)).cast("long").alias("missing_attribute_rows"),
    )


def log_quality_summary(feed: DataFrame, messages: DataFrame) -> DataFrame:
    """Daily rows, repeated deliveries, invalid rows and rows missing attributes, per log."""
    f = _quality(feed, "feed", FEED_COLUMNS, feed_invalid_reason(), ["gender", "age", "os", "source", "exp_group"])
    m = _quality(messages, "messages", MESSAGE_COLUMNS, message_invalid_reason(), ["gender", "age", "os", "source"])
    cols = ["log", "event_date", "row_count", "repeated_rows", "invalid_rows", "missing_attribute_rows"]
    return f.select(*cols).unionByName(m.select(*cols))


INGEST_FEED_SQL = """
SELECT DISTINCT *, CAST(timezone('UTC', time) AS DATE) AS event_date FROM feed_actions
WHERE user_id IS NOT NULL AND post_id IS NOT NULL AND time IS NOT NULL AND action IN ('view', 'like')
"""

INGEST_MESSAGES_SQL = """
SELECT DISTINCT *, CAST(timezone('UTC', time) AS DATE) AS event_date FROM message_actions
WHERE user_id IS NOT NULL AND receiver_id IS NOT NULL AND time IS NOT NULL
"""

LOG_QUALITY_SUMMARY_SQL = """
WITH f AS (SELECT *, count(*) AS copies FROM feed_actions GROUP BY ALL),
m AS (SELECT *, count(*) AS copies FROM message_actions GROUP BY ALL)
SELECT 'feed' AS log, CAST(timezone('UTC', time) AS DATE) AS event_date,
       CAST(sum(copies) AS BIGINT) AS row_count, CAST(sum(copies) - count(*) AS BIGINT) AS repeated_rows,
       CAST(coalesce(sum(copies) FILTER (WHERE user_id IS NULL OR post_id IS NULL OR time IS NULL
            OR action IS NULL OR action NOT IN ('view', 'like')), 0) AS BIGINT) AS invalid_rows,
       CAST(coalesce(sum(copies) FILTER (WHERE gender IS NULL OR age IS NULL OR os IS NULL OR source IS NULL
            OR exp_group IS NULL), 0) AS BIGINT) AS missing_attribute_rows
FROM f GROUP BY 2
UNION ALL
SELECT 'messages', CAST(timezone('UTC', time) AS DATE),
       CAST(sum(copies) AS BIGINT), CAST(sum(copies) - count(*) AS BIGINT),
       CAST(coalesce(sum(copies) FILTER (WHERE user_id IS NULL OR receiver_id IS NULL OR time IS NULL), 0) AS BIGINT),
       CAST(coalesce(sum(copies) FILTER (WHERE gender IS NULL OR age IS NULL OR os IS NULL OR source IS NULL), 0) AS BIGINT)
FROM m GROUP BY 2
"""

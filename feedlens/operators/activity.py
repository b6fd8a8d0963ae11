"""The shared activity log: the distinct rows of both raw logs in one schema, and views of it that
look like the raw logs again.

A row delivered twice is one event. Removing repeats needs every column of a log and a shuffle of all
of it, so it is done once, when the shared log is written; jobs that read the shared log skip it and
read only the columns they use.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedlens.functions.timecols import utc_date

ACTIVITY_SCHEMA = T.StructType(
    [
        T.StructField("event_date", T.DateType()),
        T.StructField("product", T.StringType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("time", T.TimestampType()),
        T.StructField("action", T.StringType()),
        T.StructField("post_id", T.LongType()),
        T.StructField("receiver_id", T.LongType()),
        T.StructField("exp_group", T.IntegerType()),
        T.StructField("gender", T.IntegerType()),
        T.StructField("age", T.IntegerType()),
        T.StructField("os", T.StringType()),
        T.StructField("source", T.StringType()),
    ]
)
ACTIVITY_COLUMNS = ACTIVITY_SCHEMA.fieldNames()


def _in_activity_schema(log: DataFrame, product: str) -> DataFrame:
    rows = log.withColumns({"event_date": utc_date("time"), "product": F.lit(product)})
    return rows.select(
        *[(F.col(f.name) if f.name in rows.columns else F.lit(None)).cast(f.dataType).alias(f.name) for f in ACTIVITY_SCHEMA]
    )


def unified_rows(feed: DataFrame, messages: DataFrame) -> DataFrame:
    """Rows of both logs, repeats included; columns that a log lacks are null."""
    return _in_activity_schema(feed, "feed").unionByName(_in_activity_schema(messages, "messenger"))


def row_part(parts: int) -> Column:
    """Which of ``parts`` buckets of its day a row belongs to, by its user: equal rows share a bucket, and a
    user's day lies in one file, so jobs sum it up before they shuffle anything, however many buckets a day has."""
    return F.pmod(F.xxhash64("user_id"), F.lit(parts)).cast("int")


def feed_rows(activity: DataFrame) -> DataFrame:
    """Distinct feed rows with the columns of the feed log and their ``event_date``."""
    return activity.where(F.col("product") == "feed").drop("product", "receiver_id")


def message_rows(activity: DataFrame) -> DataFrame:
    """Distinct messages with the columns of the messenger log and their ``event_date``."""
    return activity.where(F.col("product") == "messenger").drop("product", "action", "post_id", "exp_group")


SHARED_ACTIVITY_LOG_SQL = """
SELECT DISTINCT CAST(timezone('UTC', time) AS DATE) AS event_date, 'feed' AS product, user_id, time, action, post_id,
       CAST(NULL AS BIGINT) AS receiver_id, exp_group, gender, age, os, source FROM feed_actions
UNION ALL
SELECT DISTINCT CAST(timezone('UTC', time) AS DATE), 'messenger', user_id, time, NULL, NULL, receiver_id, NULL,
       gender, age, os, source FROM message_actions
"""

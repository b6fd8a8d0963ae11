"""The nightly user-activity ETL: per-user daily facts and their gender, OS and age slices.

Facts are aggregated before they are joined (feed facts, sent and received message facts), so the
joins see one row per user and day. A hot receiver (an official account) is one row after its
aggregate; its distinct-sender count uses Spark's two-phase distinct aggregation.
"""

from __future__ import annotations

import datetime as dt
import functools
import operator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedlens.functions.timecols import in_utc_days, utc_date, up_to_utc_day
from feedlens.operators.common import distinct_rows, is_like, is_view
from feedlens.operators.history import attribute_history, attributes_on

MESSAGE_MEASURES = ["messages_received", "messages_sent", "users_received", "users_sent"]
SLICE_MEASURES = ["views", "likes", "messages_received", "messages_sent", "users_received", "users_sent"]
SLICE_DIMENSIONS = ["gender", "os", "age"]

SLICE_SCHEMA = T.StructType(
    [
        T.StructField("event_date", T.DateType()),
        T.StructField("dimension", T.StringType()),
        T.StructField("dimensions_value", T.StringType()),
        *[T.StructField(m, T.LongType()) for m in SLICE_MEASURES],
    ]
)


def user_feed_daily(feed: DataFrame) -> DataFrame:
    """Likes and views per (event_date, user_id, os, gender, age) as the rows carried them."""
    return (
        distinct_rows(feed)
        .groupBy(utc_date("time").alias("event_date"), "user_id", "os", "gender", "age")
        .agg(F.count_if(is_like()).alias("likes"), F.count_if(is_view()).alias("views"))
    )


def user_message_daily(messages: DataFrame) -> DataFrame:
    """Messages sent and received and distinct counterparts per user and day.

    Only rows with a receiver count. A message to oneself counts on both sides.
    """
    rows = distinct_rows(messages.where(F.col("receiver_id").isNotNull())).withColumn("event_date", utc_date("time"))
    sent = rows.groupBy("event_date", "user_id").agg(
        F.count(F.lit(1)).alias("messages_sent"), F.count_distinct("receiver_id").alias("users_sent")
    )
    received = rows.groupBy("event_date", F.col("receiver_id").alias("user_id")).agg(
        F.count(F.lit(1)).alias("messages_received"), F.count_distinct(F.col("user_id")).alias("users_received")
    )
    return sent.join(received, ["event_date", "user_id"], "full").select(
        "event_date",
        "user_id",
        *[F.coalesce(F.col(c), F.lit(0)).alias(c) for c in ["messages_sent", "users_sent", "messages_received", "users_received"]],
    )


def on_days(dates: list[dt.date]) -> Column:
    """Rows of the given UTC days, as one range on the raw timestamp per unbroken run of days."""
    days = sorted(set(dates))
    starts = [d for d in days if d - dt.timedelta(days=1) not in days]
    ends = [d for d in days if d + dt.timedelta(days=1) not in days]
    return functools.reduce(operator.or_, [in_utc_days("time", a, b) for a, b in zip(starts, ends)])


def activity_facts(feed: DataFrame, messages: DataFrame) -> DataFrame:
    """Feed and message facts of every user active on a day; receiving a message counts."""
    feed_facts = (
        distinct_rows(feed)
        .groupBy(utc_date("time").alias("event_date"), "user_id")
        .agg(F.count_if(is_view()).alias("views"), F.count_if(is_like()).alias("likes"))
    )
    facts = feed_facts.join(user_message_daily(messages), ["event_date", "user_id"], "full")
    return facts.select(
        "event_date", "user_id", *[F.coalesce(F.col(c), F.lit(0)).alias(c) for c in ["views", "likes", *MESSAGE_MEASURES]]
    )


def user_activity_daily(
    feed: DataFrame,
    messages: DataFrame,
    dates: list[dt.date] | None = None,
    attributes: DataFrame | None = None,
    history: DataFrame | None = None,
) -> DataFrame:
    """One row per active user and day: feed and message facts plus as-of attributes.

    A user is active on a day with a feed row or a sent or received message. gender, age and os are
    the latest non-null values the user reported up to the end of that day (earlier days count), so
    a receive-only user inherits attributes from past activity. With ``dates`` only those days are
    produced.

    The attributes come from ``history`` (see ``history.attribute_history``), which is built from the given
    logs when absent. For a single date, ``attributes`` (user_id, gender, age, os as of its end, e.g. the
    stored user dimension maintained up to that date) serves as well.
    """
    attrs = ["gender", "age", "os"]
    facts = activity_facts(feed.where(on_days(dates)), messages.where(on_days(dates))) if dates else activity_facts(feed, messages)
    if attributes is not None and dates and len(set(dates)) == 1:
        out = facts.join(attributes.select("user_id", *attrs), "user_id", "left")
    else:
        if history is None:
            so_far = up_to_utc_day("time", max(dates)) if dates else F.lit(True)
            history = attribute_history([feed.where(so_far), messages.where(so_far)], attrs)
        out = attributes_on(facts, history, attrs)
    return out.select("event_date", "user_id", *attrs, "views", "likes", *MESSAGE_MEASURES)


def dimension_slices(activity: DataFrame) -> DataFrame:
    """Measures summed by gender, by OS and by age, stacked as (dimension, dimensions_value).

    Each user-day is expanded to its three (dimension, value) pairs inside one aggregation, so the
    three slices cost a single shuffle. A null attribute is the value 'unknown'.
    """
    pairs = F.array(
        *[
            F.struct(F.lit(d).alias("dimension"), F.coalesce(F.col(d).cast("string"), F.lit("unknown")).alias("dimensions_value"))
            for d in SLICE_DIMENSIONS
        ]
    )
    exploded = activity.select("event_date", F.inline(pairs), *SLICE_MEASURES)
    agg = exploded.groupBy("event_date", "dimension", "dimensions_value").agg(
        *[F.sum(m).cast("long").alias(m) for m in SLICE_MEASURES]
    )
    return agg.select(*[F.col(f.name).cast(f.dataType) for f in SLICE_SCHEMA.fields])


_UTC_DATE = "CAST(timezone('UTC', time) AS DATE)"

USER_FEED_DAILY_SQL = f"""
SELECT {_UTC_DATE} AS event_date, user_id, os, gender, age,
       count(*) FILTER (WHERE action = 'like') AS likes,
       count(*) FILTER (WHERE action = 'view') AS views
FROM (SELECT DISTINCT * FROM feed_actions) GROUP BY ALL
"""

USER_MESSAGE_DAILY_SQL = f"""
WITH m AS (SELECT DISTINCT * FROM message_actions WHERE receiver_id IS NOT NULL),
s AS (SELECT {_UTC_DATE} AS event_date, user_id, count(*) AS messages_sent, count(DISTINCT receiver_id) AS users_sent
      FROM m GROUP BY 1, 2),
r AS (SELECT {_UTC_DATE} AS event_date, receiver_id AS user_id, count(*) AS messages_received,
             count(DISTINCT user_id) AS users_received FROM m GROUP BY 1, 2)
SELECT event_date, user_id, coalesce(messages_sent, 0) AS messages_sent, coalesce(users_sent, 0) AS users_sent,
       coalesce(messages_received, 0) AS messages_received, coalesce(users_received, 0) AS users_received
FROM s FULL OUTER JOIN r USING (event_date, user_id)
"""

USER_ACTIVITY_DAILY_SQL = f"""
WITH f AS (SELECT {_UTC_DATE} AS event_date, user_id,
                  count(*) FILTER (WHERE action = 'view') AS views, count(*) FILTER (WHERE action = 'like') AS likes
           FROM (SELECT DISTINCT * FROM feed_actions) GROUP BY 1, 2),
md AS ({USER_MESSAGE_DAILY_SQL}),
facts AS (SELECT event_date, user_id, coalesce(views, 0) AS views, coalesce(likes, 0) AS likes,
                 coalesce(messages_received, 0) AS messages_received, coalesce(messages_sent, 0) AS messages_sent,
                 coalesce(users_received, 0) AS users_received, coalesce(users_sent, 0) AS users_sent
          FROM f FULL OUTER JOIN md USING (event_date, user_id)),
rows AS (SELECT user_id, time, gender, age, os FROM feed_actions
         UNION ALL SELECT user_id, time, gender, age, os FROM message_actions)
SELECT event_date, user_id,
  (SELECT r.gender FROM rows r WHERE r.user_id = facts.user_id AND r.gender IS NOT NULL
     AND CAST(timezone('UTC', r.time) AS DATE) <= facts.event_date ORDER BY r.time DESC, r.gender LIMIT 1) AS gender,
  (SELECT r.age FROM rows r WHERE r.user_id = facts.user_id AND r.age IS NOT NULL
     AND CAST(timezone('UTC', r.time) AS DATE) <= facts.event_date ORDER BY r.time DESC, r.age LIMIT 1) AS age,
  (SELECT r.os FROM rows r WHERE r.user_id = facts.user_id AND r.os IS NOT NULL
     AND CAST(timezone('UTC', r.time) AS DATE) <= facts.event_date ORDER BY r.time DESC, r.os LIMIT 1) AS os,
  views, likes, messages_received, messages_sent, users_received, users_sent
FROM facts
"""

USER_SLICES_SQL = f"""
WITH a AS ({USER_ACTIVITY_DAILY_SQL}),
p AS (SELECT event_date, 'gender' AS dimension, coalesce(CAST(gender AS VARCHAR), 'unknown') AS dimensions_value, * EXCLUDE (event_date) FROM a
      UNION ALL SELECT event_date, 'os', coalesce(os, 'unknown'), * EXCLUDE (event_date) FROM a
      UNION ALL SELECT event_date, 'age', coalesce(CAST(age AS VARCHAR), 'unknown'), * EXCLUDE (event_date) FROM a)
SELECT event_date, dimension, dimensions_value,
       CAST(sum(views) AS BIGINT) AS views, CAST(sum(likes) AS BIGINT) AS likes,
       CAST(sum(messages_received) AS BIGINT) AS messages_received, CAST(sum(messages_sent) AS BIGINT) AS messages_sent,
       CAST(sum(users_received) AS BIGINT) AS users_received, CAST(sum(users_sent) AS BIGINT) AS users_sent
FROM p GROUP BY 1, 2, 3
"""

USER_SLICES_DAILY_SQL_TEMPLATE = f"""
SELECT * FROM ({USER_SLICES_SQL}) WHERE event_date = DATE '{{as_of}}' - 1
"""

DAILY_JOBS_ENTRY_SQL_TEMPLATE = f"""
SELECT 'user_slices' AS job, DATE '{{as_of}}' - 1 AS report_date,
       (SELECT count(*) FROM ({USER_SLICES_SQL}) WHERE event_date = DATE '{{as_of}}' - 1) AS rows
UNION ALL SELECT 'feed_report', DATE '{{as_of}}' - 1, CAST(7 AS BIGINT)
UNION ALL SELECT 'app_report', DATE '{{as_of}}' - 1, CAST(10 AS BIGINT)
"""

"""Visits of users across both products: how long they stay and what they do.

All rows of a user within one slot of ``MAX_GAP`` lie less than ``MAX_GAP`` apart, so they belong to the same
visit. Rows are therefore added up per user and slot first, with a map-side combine, and only slots are put in
order: the most active user brings one row per half hour of history, however large their log is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedlens.functions.timecols import MICROS_PER_MINUTE, floor_to
from feedlens.operators.common import distinct_rows, is_like, is_view

#: The longest pause within a visit, in microseconds; a pause of exactly this length does not end it.
MAX_GAP = 30 * MICROS_PER_MINUTE


def user_sessions(feed: DataFrame, messages: DataFrame) -> DataFrame:
    """One row per visit: the longest runs of a user's feed rows and sent messages without a pause of more
    than 30 minutes. Receiving a message is no activity; repeated rows count once."""
    zero = F.lit(0)
    viewed = distinct_rows(feed).select("user_id", "time", is_like().cast("int").alias("like"), is_view().cast("int").alias("view"), zero.alias("sent"))
    sent = distinct_rows(messages).select("user_id", "time", zero.alias("like"), zero.alias("view"), F.col("receiver_id").isNotNull().cast("int").alias("sent"))
    slots = viewed.unionByName(sent).groupBy("user_id", floor_to("time", MAX_GAP).alias("slot")).agg(
        F.min("time").alias("start"),
        F.max("time").alias("end"),
        F.sum("like").alias("likes"),
        F.sum("view").alias("views"),
        F.sum("sent").alias("sent"),
    )
    in_order = Window.partitionBy("user_id").orderBy("slot")
    pause = F.unix_micros("start") - F.unix_micros(F.lag("end").over(in_order))
    slots = slots.withColumn("opens", F.coalesce((pause > MAX_GAP).cast("int"), F.lit(1)))
    visits = slots.withColumn("visit", F.sum("opens").over(in_order)).groupBy("user_id", "visit").agg(
        F.min("start").alias("session_start"),
        F.max("end").alias("session_end"),
        *[F.sum(c).alias(c) for c in ("likes", "views", "sent")],
    )
    seconds = (F.unix_micros("session_end") - F.unix_micros("session_start")) / 1e6
    return visits.select(
        "user_id", "session_start", "session_end", seconds.alias("duration_seconds"), "likes", "views", F.col("sent").alias("messages_sent")
    )


USER_SESSIONS_SQL = """
WITH r AS (SELECT user_id, time, action, FALSE AS sent FROM (SELECT DISTINCT * FROM feed_actions)
           UNION ALL SELECT user_id, time, NULL, receiver_id IS NOT NULL FROM (SELECT DISTINCT * FROM message_actions)),
o AS (SELECT *, coalesce(time - lag(time) OVER (PARTITION BY user_id ORDER BY time) > INTERVAL 30 MINUTE, TRUE) AS opens FROM r),
v AS (SELECT *, sum(CAST(opens AS INTEGER)) OVER (PARTITION BY user_id ORDER BY time) AS visit FROM o)
SELECT user_id, min(time) AS session_start, max(time) AS session_end,
       (epoch_us(max(time)) - epoch_us(min(time))) / 1e6 AS duration_seconds,
       count(*) FILTER (WHERE action = 'like') AS likes, count(*) FILTER (WHERE action = 'view') AS views,
       count(*) FILTER (WHERE sent) AS messages_sent
FROM v GROUP BY user_id, visit
"""

"""How posts perform: audience, reactions and how fast the interest fades.

A viral post can hold a tenth of the log, so no step orders the rows of a post. Rows are added up per post
and minute first; the running total over minutes tells in which minute a post got half of its views, and only
the rows of that minute are put in order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedlens.functions.timecols import MICROS_PER_DAY, MICROS_PER_HOUR, MICROS_PER_MINUTE, floor_to
from feedlens.operators.common import distinct_rows, is_like, is_view, ratio


def _totals(rows: DataFrame) -> DataFrame:
    """Per post: first time, likes, views, the end of its first day, the views in whole minutes before that,
    and the minute and place in it of the view that completes half of all views."""
    minutes = rows.groupBy("post_id", floor_to("time", MICROS_PER_MINUTE).alias("minute")).agg(
        F.min("time").alias("first"), F.count_if(is_like()).alias("likes"), F.count_if(is_view()).alias("views")
    )
    post = Window.partitionBy("post_id")
    earlier = post.orderBy("minute").rowsBetween(Window.unboundedPreceding, -1)
    minutes = minutes.select(
        "*",
        F.coalesce(F.sum("views").over(earlier), F.lit(0)).alias("before"),
        F.floor((F.sum("views").over(post) + 1) / 2).alias("half"),
        F.timestamp_micros(F.unix_micros(F.min("first").over(post)) + MICROS_PER_DAY).alias("day_end"),
    )
    holds_half = (F.col("before") < F.col("half")) & (F.col("before") + F.col("views") >= F.col("half"))
    whole = F.col("minute") < floor_to("day_end", MICROS_PER_MINUTE)
    return minutes.groupBy("post_id", "day_end").agg(
        F.min("first").alias("first_time"),
        F.sum("likes").alias("likes"),
        F.sum("views").alias("views"),
        F.sum(F.when(whole, F.col("views")).otherwise(0)).alias("whole_minutes"),
        F.max(F.when(holds_half, F.col("minute"))).alias("half_minute"),
        F.max(F.when(holds_half, F.col("half") - F.col("before"))).alias("half_place"),
    )


def post_performance(feed: DataFrame) -> DataFrame:
    """One row per post. ``half_views_hours`` runs from the post's first row to the view that completes half
    of its views; it is null without views. Repeated rows count once."""
    rows = distinct_rows(feed)
    totals = _totals(rows)
    edges = F.array_distinct(F.array("half_minute", floor_to("day_end", MICROS_PER_MINUTE)))
    views = rows.where(is_view()).select("post_id", floor_to("time", MICROS_PER_MINUTE).alias("minute"), "time")
    placed = totals.withColumn("minute", F.explode(edges)).join(views, ["post_id", "minute"], "left")
    place = F.row_number().over(Window.partitionBy("post_id", "minute").orderBy("time"))
    placed = placed.withColumn("place", place)
    is_half = (F.col("minute") == F.col("half_minute")) & (F.col("place") == F.col("half_place"))
    in_first_day = (F.col("minute") == floor_to("day_end", MICROS_PER_MINUTE)) & (F.col("time") < F.col("day_end"))
    posts = placed.groupBy("post_id", "first_time", "likes", "views", "whole_minutes").agg(
        F.max(F.when(is_half, F.col("time"))).alias("half_time"), F.count_if(in_first_day).alias("last_minute")
    )
    users = rows.groupBy("post_id").agg(F.count_distinct("user_id").alias("users"))
    return posts.join(users, "post_id").select(
        "post_id",
        "first_time",
        "users",
        "likes",
        "views",
        ratio(F.col("likes"), F.col("views")).alias("ctr"),
        (F.col("whole_minutes") + F.col("last_minute")).alias("first_day_views"),
        ((F.unix_micros("half_time") - F.unix_micros("first_time")) / MICROS_PER_HOUR).alias("half_views_hours"),
    )


POST_PERFORMANCE_SQL = """
WITH f AS (SELECT DISTINCT * FROM feed_actions),
p AS (SELECT post_id, min(time) AS first_time, count(DISTINCT user_id) AS users, count(*) FILTER (WHERE action = 'like') AS likes,
             count(*) FILTER (WHERE action = 'view') AS views FROM f GROUP BY 1),
v AS (SELECT post_id, time, row_number() OVER (PARTITION BY post_id ORDER BY time) AS k FROM f WHERE action = 'view'),
h AS (SELECT post_id, count(*) FILTER (WHERE epoch_us(time) - epoch_us(first_time) < 86400000000) AS first_day_views,
             max(time) FILTER (WHERE k = (views + 1) // 2) AS half_time
      FROM v JOIN p USING (post_id) GROUP BY 1)
SELECT post_id, first_time, users, likes, views, CASE WHEN views > 0 THEN likes / views END AS ctr,
       coalesce(first_day_views, 0) AS first_day_views, (epoch_us(half_time) - epoch_us(first_time)) / 3.6e9 AS half_views_hours
FROM p LEFT JOIN h USING (post_id)
"""

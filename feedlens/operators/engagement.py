"""Product metrics of the feed and messenger: engagement, active users, volumes, new users.

All metrics count a row delivered twice once. Distinct counts use Spark's two-phase distinct
aggregation (partial de-duplication on (key, value) before the key shuffle), so a hot post or a
heavy user never lands whole in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlens.functions.timecols import MICROS_PER_DAY, MICROS_PER_HOUR, hour_start, utc_date
from feedlens.operators.common import distinct_rows, is_like, is_view, ratio

ENGAGEMENT_COLUMNS = ["feed_users", "likes", "views", "actions", "ctr", "active_posts"]


def engagement(feed_events: DataFrame, by: list[str]) -> DataFrame:
    """Active users, likes, views, actions, CTR and distinct posts acted on per ``by`` key.

    ``feed_events`` must already hold one row per distinct feed event.
    """
    return (
        feed_events.groupBy(*by)
        .agg(
            F.count_distinct("user_id").alias("feed_users"),
            F.count_if(is_like()).alias("likes"),
            F.count_if(is_view()).alias("views"),
            F.count_distinct("post_id").alias("active_posts"),
        )
        .withColumn("actions", F.col("likes") + F.col("views"))
        .withColumn("ctr", ratio(F.col("likes"), F.col("views")))
        .select(*by, *ENGAGEMENT_COLUMNS)
    )


def feed_engagement_daily(feed: DataFrame) -> DataFrame:
    """Daily feed engagement per UTC date; late rows count on their own date."""
    events = distinct_rows(feed).withColumn("event_date", utc_date("time"))
    return engagement(events, ["event_date"])


def feed_engagement_hourly(feed: DataFrame) -> DataFrame:
    """Feed engagement per UTC clock hour."""
    events = distinct_rows(feed).withColumn("hour_start", hour_start("time"))
    return engagement(events, ["hour_start"])


def feed_engagement_by_segment(feed: DataFrame) -> DataFrame:
    """Daily engagement per (os, source); a null os or source is its own segment."""
    events = distinct_rows(feed).withColumn("event_date", utc_date("time"))
    return engagement(events, ["event_date", "os", "source"])


def approx_dau_by_segment(feed: DataFrame, relative_sd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of daily distinct feed users per (os, source).

    Sketches merge map-side, so only a few kilobytes per segment and task cross the network. The
    estimate does not depend on row order. Repeated rows need no de-duplication here.
    """
    return (
        feed.select(utc_date("time").alias("event_date"), "os", "source", "user_id")
        .groupBy("event_date", "os", "source")
        .agg(F.approx_count_distinct("user_id", rsd=relative_sd).alias("approx_users"))
    )


def group_ctr_daily(feed: DataFrame) -> DataFrame:
    """Daily users, likes, views and pooled CTR per experiment group (null group included)."""
    events = distinct_rows(feed).withColumn("event_date", utc_date("time"))
    return (
        events.groupBy("event_date", "exp_group")
        .agg(
            F.count_distinct("user_id").alias("users"),
            F.count_if(is_like()).alias("likes"),
            F.count_if(is_view()).alias("views"),
        )
        .withColumn("ctr", ratio(F.col("likes"), F.col("views")))
    )


def active_user_days(feed: DataFrame, messages: DataFrame) -> DataFrame:
    """(event_date, user_id, product, source) of every feed actor and message sender.

    Receivers are not active users. Repeated rows collapse in the distinct.
    """
    f = feed.select(utc_date("time").alias("event_date"), "user_id", F.lit("feed").alias("product"), "source")
    m = messages.select(
        utc_date("time").alias("event_date"), "user_id", F.lit("messenger").alias("product"), "source"
    )
    return f.unionByName(m).distinct()


def user_day_flags(feed: DataFrame, messages: DataFrame) -> DataFrame:
    """One row per (event_date, user_id) with product and source flags."""
    return active_user_days(feed, messages).groupBy("event_date", "user_id").agg(
        F.max((F.col("product") == "feed").cast("int")).alias("in_feed"),
        F.max((F.col("product") == "messenger").cast("int")).alias("in_messenger"),
        F.max(F.coalesce((F.col("source") == "ads").cast("int"), F.lit(0))).alias("from_ads"),
        F.max(F.coalesce((F.col("source") == "organic").cast("int"), F.lit(0))).alias("from_organic"),
    )


def dau_by_product(feed: DataFrame, messages: DataFrame) -> DataFrame:
    """Daily feed actors and message senders side by side; a product absent that day gives 0."""
    return (
        user_day_flags(feed, messages)
        .groupBy("event_date")
        .agg(
            F.sum("in_feed").cast("long").alias("feed_users"),
            F.sum("in_messenger").cast("long").alias("messenger_users"),
        )
    )


def dau_combined(feed: DataFrame, messages: DataFrame) -> DataFrame:
    """Daily active users across both products, each counted once, with the overlap."""
    flags = user_day_flags(feed, messages)
    return flags.groupBy("event_date").agg(
        F.count(F.lit(1)).alias("active_users"),
        F.count_if((F.col("in_feed") == 1) & (F.col("in_messenger") == 0)).alias("feed_only"),
        F.count_if((F.col("in_feed") == 0) & (F.col("in_messenger") == 1)).alias("messenger_only"),
        F.count_if((F.col("in_feed") == 1) & (F.col("in_messenger") == 1)).alias("both_products"),
    )


def dau_by_source(feed: DataFrame, messages: DataFrame) -> DataFrame:
    """Daily distinct users per acquisition source over both products; null sources ignored."""
    return (
        active_user_days(feed, messages)
        .where(F.col("source").isNotNull())
        .select("event_date", "source", "user_id")
        .distinct()
        .groupBy("event_date", "source")
        .agg(F.count(F.lit(1)).alias("active_users"))
    )


def action_volume_daily(feed: DataFrame, messages: DataFrame) -> DataFrame:
    """Daily feed actions and messages sent (non-null receiver), repeated rows once."""
    f = distinct_rows(feed).select(utc_date("time").alias("event_date"), F.lit("feed").alias("product"))
    m = (
        distinct_rows(messages)
        .where(F.col("receiver_id").isNotNull())
        .select(utc_date("time").alias("event_date"), F.lit("messenger").alias("product"))
    )
    return f.unionByName(m).groupBy("event_date", "product").agg(F.count(F.lit(1)).alias("actions"))


def user_first_seen(feed: DataFrame, messages: DataFrame) -> DataFrame:
    """First UTC date of each user in each product over all history; receiving is not activity."""
    f = feed.select("user_id", F.lit("feed").alias("product"), "time")
    m = messages.select("user_id", F.lit("messenger").alias("product"), "time")
    return (
        f.unionByName(m)
        .groupBy("user_id", "product")
        .agg(F.min("time").alias("first_time"))
        .select("user_id", "product", utc_date("first_time").alias("first_date"))
    )


def new_users_daily(feed: DataFrame, messages: DataFrame) -> DataFrame:
    """Users first seen in a product on each day; days without new users have no row."""
    return (
        user_first_seen(feed, messages)
        .groupBy("product", F.col("first_date").alias("event_date"))
        .agg(F.count(F.lit(1)).alias("new_users"))
    )


SERIES_METRICS = ["actions", "likes", "views", "feed_users", "active_posts", "ctr"]


def _grid(per_step: DataFrame, step_col: str, step_micros: int) -> DataFrame:
    """Every step from the first to the last step of ``per_step``, as one column.

    The grid is bounded by the time span of the data, not by its row count.
    """
    bounds = per_step.agg(
        F.min(F.unix_micros(step_col)).alias("lo"), F.max(F.unix_micros(step_col)).alias("hi")
    )
    return bounds.select(
        F.explode(F.sequence(F.col("lo"), F.col("hi"), F.lit(step_micros))).alias("m")
    ).select(F.timestamp_micros("m").alias(step_col))


def metric_series_long(feed: DataFrame) -> DataFrame:
    """Feed metrics as gap-free long series (grain, metric, ts, value) at day and hour grain.

    Empty steps have 0 counts and a null CTR. This is the input of forecasting and impact jobs.
    """
    events = distinct_rows(feed).withColumn("event_date", utc_date("time"))
    events = events.withColumn("day_ts", F.timestamp_micros(F.unix_date("event_date").cast("long") * MICROS_PER_DAY))
    events = events.withColumn("hour_ts", hour_start("time"))
    out = None
    for grain, col, step in (("day", "day_ts", MICROS_PER_DAY), ("hour", "hour_ts", MICROS_PER_HOUR)):
        per_step = engagement(events, [col])
        grid = _grid(per_step, col, step)
        full = grid.join(per_step, col, "left")
        counts = [c for c in SERIES_METRICS if c != "ctr"]
        full = full.select(
            F.col(col).alias("ts"),
            *[F.coalesce(F.col(c), F.lit(0)).cast("double").alias(c) for c in counts],
            F.col("ctr").cast("double").alias("ctr"),
        )
        long = full.unpivot("ts", SERIES_METRICS, "metric", "value").select(
            F.lit(grain).alias("grain"), "metric", "ts", "value"
        )
        out = long if out is None else out.unionByName(long)
    return out


def metric_standardize(series: DataFrame, by: list[str] | None = None) -> DataFrame:
    """Z-scores per series with the mean and sample deviation kept for mapping back.

    The per-series moments are one small aggregate joined back on the series key.
    """
    by = by or ["grain", "metric"]
    moments = series.groupBy(*by).agg(F.avg("value").alias("mean"), F.stddev_samp("value").alias("sd"))
    return series.join(moments, by, "left").withColumn(
        "z",
        F.when(
            F.col("value").isNotNull() & F.col("sd").isNotNull() & (F.col("sd") != 0),
            (F.col("value") - F.col("mean")) / F.col("sd"),
        ),
    )


# Reference SQL (DuckDB, over views named after the tables) stating what each metric returns.
_UTC_DATE = "CAST(timezone('UTC', time) AS DATE)"

FEED_ENGAGEMENT_DAILY_SQL = f"""
SELECT {_UTC_DATE} AS event_date,
       count(DISTINCT user_id) AS feed_users,
       count(*) FILTER (WHERE action = 'like') AS likes,
       count(*) FILTER (WHERE action = 'view') AS views,
       count(*) FILTER (WHERE action = 'like') + count(*) FILTER (WHERE action = 'view') AS actions,
       CASE WHEN count(*) FILTER (WHERE action = 'view') = 0 THEN NULL
            ELSE count(*) FILTER (WHERE action = 'like') / count(*) FILTER (WHERE action = 'view') END AS ctr,
       count(DISTINCT post_id) AS active_posts
FROM (SELECT DISTINCT * FROM feed_actions)
GROUP BY 1
"""

FEED_ENGAGEMENT_HOURLY_SQL = """
SELECT timezone('UTC', date_trunc('hour', timezone('UTC', time))) AS hour_start,
       count(DISTINCT user_id) AS feed_users,
       count(*) FILTER (WHERE action = 'like') AS likes,
       count(*) FILTER (WHERE action = 'view') AS views,
       count(*) FILTER (WHERE action = 'like') + count(*) FILTER (WHERE action = 'view') AS actions,
       CASE WHEN count(*) FILTER (WHERE action = 'view') = 0 THEN NULL
            ELSE count(*) FILTER (WHERE action = 'like') / count(*) FILTER (WHERE action = 'view') END AS ctr,
       count(DISTINCT post_id) AS active_posts
FROM (SELECT DISTINCT * FROM feed_actions)
GROUP BY 1
"""

FEED_ENGAGEMENT_BY_SEGMENT_SQL = f"""
SELECT {_UTC_DATE} AS event_date, os, source,
       count(DISTINCT user_id) AS feed_users,
       count(*) FILTER (WHERE action = 'like') AS likes,
       count(*) FILTER (WHERE action = 'view') AS views,
       count(*) FILTER (WHERE action = 'like') + count(*) FILTER (WHERE action = 'view') AS actions,
       CASE WHEN count(*) FILTER (WHERE action = 'view') = 0 THEN NULL
            ELSE count(*) FILTER (WHERE action = 'like') / count(*) FILTER (WHERE action = 'view') END AS ctr,
       count(DISTINCT post_id) AS active_posts
FROM (SELECT DISTINCT * FROM feed_actions)
GROUP BY 1, 2, 3
"""

GROUP_CTR_DAILY_SQL = f"""
SELECT {_UTC_DATE} AS event_date, exp_group,
       count(DISTINCT user_id) AS users,
       count(*) FILTER (WHERE action = 'like') AS likes,
       count(*) FILTER (WHERE action = 'view') AS views,
       CASE WHEN count(*) FILTER (WHERE action = 'view') = 0 THEN NULL
            ELSE count(*) FILTER (WHERE action = 'like') / count(*) FILTER (WHERE action = 'view') END AS ctr
FROM (SELECT DISTINCT * FROM feed_actions)
GROUP BY 1, 2
"""

_ACTIVE_SQL = f"""
SELECT DISTINCT {_UTC_DATE} AS event_date, user_id, 'feed' AS product, source FROM feed_actions
UNION
SELECT DISTINCT {_UTC_DATE} AS event_date, user_id, 'messenger' AS product, source FROM message_actions
"""

DAU_BY_PRODUCT_SQL = f"""
SELECT event_date,
       count(DISTINCT user_id) FILTER (WHERE product = 'feed') AS feed_users,
       count(DISTINCT user_id) FILTER (WHERE product = 'messenger') AS messenger_users
FROM ({_ACTIVE_SQL})
GROUP BY 1
"""

DAU_COMBINED_SQL = f"""
WITH u AS (
  SELECT event_date, user_id,
         bool_or(product = 'feed') AS f, bool_or(product = 'messenger') AS m
  FROM ({_ACTIVE_SQL}) GROUP BY 1, 2)
SELECT event_date, count(*) AS active_users,
       count(*) FILTER (WHERE f AND NOT m) AS feed_only,
       count(*) FILTER (WHERE m AND NOT f) AS messenger_only,
       count(*) FILTER (WHERE f AND m) AS both_products
FROM u GROUP BY 1
"""

DAU_BY_SOURCE_SQL = f"""
SELECT event_date, source, count(DISTINCT user_id) AS active_users
FROM ({_ACTIVE_SQL}) WHERE source IS NOT NULL
GROUP BY 1, 2
"""

ACTION_VOLUME_DAILY_SQL = f"""
SELECT {_UTC_DATE} AS event_date, 'feed' AS product, count(*) AS actions
FROM (SELECT DISTINCT * FROM feed_actions) GROUP BY 1
UNION ALL
SELECT {_UTC_DATE} AS event_date, 'messenger' AS product, count(*) AS actions
FROM (SELECT DISTINCT * FROM message_actions) WHERE receiver_id IS NOT NULL GROUP BY 1
"""

USER_FIRST_SEEN_SQL = """
SELECT user_id, 'feed' AS product, CAST(timezone('UTC', min(time)) AS DATE) AS first_date
FROM feed_actions GROUP BY 1
UNION ALL
SELECT user_id, 'messenger' AS product, CAST(timezone('UTC', min(time)) AS DATE) AS first_date
FROM message_actions GROUP BY 1
"""

NEW_USERS_DAILY_SQL = f"""
SELECT product, first_date AS event_date, count(*) AS new_users
FROM ({USER_FIRST_SEEN_SQL}) GROUP BY 1, 2
"""


def _grain_sql(grain: str, unit: str, step: str) -> str:
    return f"""
SELECT '{grain}' AS grain, g.ts,
       CAST(coalesce(e.actions, 0) AS DOUBLE) AS actions, CAST(coalesce(e.likes, 0) AS DOUBLE) AS likes,
       CAST(coalesce(e.views, 0) AS DOUBLE) AS views, CAST(coalesce(e.feed_users, 0) AS DOUBLE) AS feed_users,
       CAST(coalesce(e.active_posts, 0) AS DOUBLE) AS active_posts, e.ctr
FROM (SELECT unnest(generate_series(min(date_trunc('{unit}', t)), max(date_trunc('{unit}', t)), INTERVAL {step})) AS ts FROM f) g
LEFT JOIN (
  SELECT date_trunc('{unit}', t) AS ts, count(DISTINCT user_id) AS feed_users,
         count(*) FILTER (WHERE action = 'like') AS likes, count(*) FILTER (WHERE action = 'view') AS views,
         count(*) FILTER (WHERE action IN ('like', 'view')) AS actions,
         CASE WHEN count(*) FILTER (WHERE action = 'view') = 0 THEN NULL
              ELSE count(*) FILTER (WHERE action = 'like') / count(*) FILTER (WHERE action = 'view') END AS ctr,
         count(DISTINCT post_id) AS active_posts
  FROM f GROUP BY 1) e USING (ts)
"""


METRIC_SERIES_LONG_SQL = f"""
WITH f AS (SELECT DISTINCT *, timezone('UTC', time) AS t FROM feed_actions),
w AS ({_grain_sql("day", "day", "1 DAY")} UNION ALL {_grain_sql("hour", "hour", "1 HOUR")})
SELECT grain, metric, timezone('UTC', ts) AS ts, value
FROM w UNPIVOT INCLUDE NULLS (value FOR metric IN (actions, likes, views, feed_users, active_posts, ctr))
"""

METRIC_STANDARDIZE_SQL = f"""
WITH s AS ({METRIC_SERIES_LONG_SQL}),
m AS (SELECT grain, metric, avg(value) AS mean, stddev_samp(value) AS sd FROM s GROUP BY 1, 2)
SELECT s.grain, s.metric, s.ts, s.value, m.mean, m.sd,
       CASE WHEN s.value IS NULL OR m.sd IS NULL OR m.sd = 0 THEN NULL ELSE (s.value - m.mean) / m.sd END AS z
FROM s JOIN m USING (grain, metric)
"""

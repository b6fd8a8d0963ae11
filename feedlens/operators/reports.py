"""The morning reports: the feed report and the cross-product KPI report with weekly change."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedlens.functions.timecols import in_utc_days, to_date, utc_date, up_to_utc_day
from feedlens.operators.common import distinct_rows, is_like, is_view, ratio
from feedlens.operators.engagement import user_day_flags, new_users_daily

KPIS = [
    "dau_all",
    "dau_feed",
    "dau_messenger",
    "dau_ads",
    "dau_organic",
    "feed_actions",
    "messages_sent",
    "new_users_feed",
    "new_users_messenger",
    "ctr",
]


def _date_grid(spark_df: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    return spark_df.sparkSession.range(1).select(
        F.explode(F.sequence(F.lit(first), F.lit(last), F.expr("INTERVAL 1 DAY"))).alias("event_date")
    )


def feed_daily_report(feed: DataFrame, as_of: str | dt.date) -> DataFrame:
    """DAU, likes, views and CTR for each of the 7 days before ``as_of``; the last is the report day.

    Only those 7 days are read: the time filter reaches the Parquet scan.
    """
    as_of = to_date(as_of)
    first, last = as_of - dt.timedelta(days=7), as_of - dt.timedelta(days=1)
    rows = distinct_rows(feed.where(in_utc_days("time", first, last))).withColumn("event_date", utc_date("time"))
    daily = rows.groupBy("event_date").agg(
        F.count_distinct("user_id").alias("dau"),
        F.count_if(is_like()).alias("likes"),
        F.count_if(is_view()).alias("views"),
    )
    return (
        _date_grid(feed, first, last)
        .join(daily, "event_date", "left")
        .select(
            "event_date",
            F.coalesce("dau", F.lit(0)).alias("dau"),
            F.coalesce("likes", F.lit(0)).alias("likes"),
            F.coalesce("views", F.lit(0)).alias("views"),
            ratio(F.coalesce("likes", F.lit(0)), F.col("views")).alias("ctr"),
            (F.col("event_date") == F.lit(last)).alias("is_report_day"),
        )
    )


def _days_filter(ts: str, dates: list[dt.date] | None) -> Column:
    if not dates:
        return F.lit(True)
    cond = F.lit(False)
    for d in dates:
        cond = cond | in_utc_days(ts, d, d)
    return cond


def daily_kpis(
    feed: DataFrame,
    messages: DataFrame,
    dates: list[dt.date] | None = None,
) -> DataFrame:
    """The ten app KPIs per UTC date, one wide row per date.

    With ``dates`` only those days are counted (and read), except new users, whose first day needs
    the history up to the last requested day. Without, every date from the first to the last day of
    either log gets a row, zeros and a null CTR on days without activity.
    """
    in_days = _days_filter("time", dates)
    feed_d = feed.where(in_days)
    msgs_d = messages.where(in_days)
    users = (
        user_day_flags(feed_d, msgs_d)
        .groupBy("event_date")
        .agg(
            F.count(F.lit(1)).alias("dau_all"),
            F.sum("in_feed").cast("long").alias("dau_feed"),
            F.sum("in_messenger").cast("long").alias("dau_messenger"),
            F.sum("from_ads").cast("long").alias("dau_ads"),
            F.sum("from_organic").cast("long").alias("dau_organic"),
        )
    )
    feed_counts = (
        distinct_rows(feed_d)
        .groupBy(utc_date("time").alias("event_date"))
        .agg(
            F.count(F.lit(1)).alias("feed_actions"),
            F.count_if(is_like()).alias("likes"),
            F.count_if(is_view()).alias("views"),
        )
    )
    sent = (
        distinct_rows(msgs_d)
        .where(F.col("receiver_id").isNotNull())
        .groupBy(utc_date("time").alias("event_date"))
        .agg(F.count(F.lit(1)).alias("messages_sent"))
    )
    if dates:
        hist_feed = feed.where(up_to_utc_day("time", max(dates)))
        hist_msgs = messages.where(up_to_utc_day("time", max(dates)))
    else:
        hist_feed, hist_msgs = feed, messages
    new = (
        new_users_daily(hist_feed, hist_msgs)
        .groupBy("event_date")
        .agg(
            F.sum(F.when(F.col("product") == "feed", F.col("new_users"))).alias("new_users_feed"),
            F.sum(F.when(F.col("product") == "messenger", F.col("new_users"))).alias("new_users_messenger"),
        )
    )
    if dates:
        grid = feed.sparkSession.createDataFrame([(d,) for d in sorted(set(dates))], "event_date date")
    else:
        bounds = (
            feed.select(utc_date("time").alias("d"))
            .unionByName(messages.select(utc_date("time").alias("d")))
            .agg(F.min("d").alias("lo"), F.max("d").alias("hi"))
        )
        grid = bounds.select(F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 DAY"))).alias("event_date"))
    wide = (
        grid.join(users, "event_date", "left")
        .join(feed_counts, "event_date", "left")
        .join(sent, "event_date", "left")
        .join(new, "event_date", "left")
    )
    counts = [k for k in KPIS if k != "ctr"]
    return wide.select(
        "event_date",
        *[F.coalesce(F.col(k).cast("double"), F.lit(0.0)).alias(k) for k in counts],
        ratio(F.coalesce("likes", F.lit(0)), F.col("views")).alias("ctr"),
    )


def _long(kpis: DataFrame) -> DataFrame:
    return kpis.unpivot("event_date", KPIS, "kpi", "value")


def week_over_week(kpis: DataFrame) -> DataFrame:
    """Attach each KPI's value 7 days earlier, the change in percent and its direction."""
    now = _long(kpis)
    before = _long(kpis).select(
        F.date_add("event_date", 7).alias("event_date"), "kpi", F.col("value").alias("value_week_ago")
    )
    joined = now.join(before, ["event_date", "kpi"], "left")
    change = F.when(
        F.col("value").isNotNull() & F.col("value_week_ago").isNotNull() & (F.col("value_week_ago") != 0),
        (F.col("value") - F.col("value_week_ago")) / F.col("value_week_ago") * 100.0,
    )
    diff = F.col("value") - F.col("value_week_ago")
    trend = F.when(change.isNull(), F.lit(None).cast("string")).when(diff > 0, "growth").when(diff < 0, "decline").otherwise(
        "no change"
    )
    return joined.select("event_date", "kpi", "value", "value_week_ago", change.alias("change_pct"), trend.alias("trend"))


def app_daily_report(feed: DataFrame, messages: DataFrame, as_of: str | dt.date) -> DataFrame:
    """Ten KPIs for the day before ``as_of`` against the same weekday a week earlier."""
    as_of = to_date(as_of)
    d = as_of - dt.timedelta(days=1)
    w = d - dt.timedelta(days=7)
    wow = week_over_week(daily_kpis(feed, messages, [d, w]))
    return wow.where(F.col("event_date") == F.lit(d)).drop("event_date")


def kpi_week_over_week(feed: DataFrame, messages: DataFrame) -> DataFrame:
    """The app report for every day from the first day plus 7 through the last day of the logs."""
    first = (
        feed.select(utc_date("time").alias("d"))
        .unionByName(messages.select(utc_date("time").alias("d")))
        .agg(F.min("d"))
        .first()[0]
    )
    wow = week_over_week(daily_kpis(feed, messages))
    if first is None:
        return wow
    return wow.where(F.col("event_date") >= F.lit(first + dt.timedelta(days=7)))


_UTC_DATE = "CAST(timezone('UTC', time) AS DATE)"

FEED_DAILY_REPORT_SQL_TEMPLATE = f"""
WITH days AS (
  SELECT CAST(d AS DATE) AS event_date
  FROM generate_series(DATE '{{as_of}}' - 7, DATE '{{as_of}}' - 1, INTERVAL 1 DAY) t(d)),
r AS (
  SELECT {_UTC_DATE} AS event_date, count(DISTINCT user_id) AS dau,
         count(*) FILTER (WHERE action = 'like') AS likes,
         count(*) FILTER (WHERE action = 'view') AS views
  FROM (SELECT DISTINCT * FROM feed_actions) GROUP BY 1)
SELECT days.event_date, coalesce(dau, 0) AS dau, coalesce(likes, 0) AS likes, coalesce(views, 0) AS views,
       CASE WHEN coalesce(views, 0) = 0 THEN NULL ELSE likes / views END AS ctr,
       days.event_date = DATE '{{as_of}}' - 1 AS is_report_day
FROM days LEFT JOIN r USING (event_date)
"""

_KPI_NAMES = ", ".join(KPIS)

KPI_WEEK_OVER_WEEK_SQL = f"""
WITH act AS (
  SELECT {_UTC_DATE} AS d, user_id, 'feed' AS p, source FROM feed_actions
  UNION ALL SELECT {_UTC_DATE}, user_id, 'messenger', source FROM message_actions),
bounds AS (SELECT min(d) AS lo, max(d) AS hi FROM act),
grid AS (SELECT CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS d FROM bounds),
u AS (SELECT d, count(DISTINCT user_id) AS dau_all,
             count(DISTINCT user_id) FILTER (WHERE p = 'feed') AS dau_feed,
             count(DISTINCT user_id) FILTER (WHERE p = 'messenger') AS dau_messenger,
             count(DISTINCT user_id) FILTER (WHERE source = 'ads') AS dau_ads,
             count(DISTINCT user_id) FILTER (WHERE source = 'organic') AS dau_organic
      FROM act GROUP BY d),
fc AS (SELECT {_UTC_DATE} AS d, count(*) AS feed_actions, count(*) FILTER (WHERE action = 'like') AS likes,
              count(*) FILTER (WHERE action = 'view') AS views
       FROM (SELECT DISTINCT * FROM feed_actions) GROUP BY 1),
mc AS (SELECT {_UTC_DATE} AS d, count(*) AS messages_sent
       FROM (SELECT DISTINCT * FROM message_actions) WHERE receiver_id IS NOT NULL GROUP BY 1),
fs AS (SELECT user_id, 'feed' AS p, min({_UTC_DATE}) AS d FROM feed_actions GROUP BY 1
       UNION ALL SELECT user_id, 'messenger', min({_UTC_DATE}) FROM message_actions GROUP BY 1),
nu AS (SELECT d, count(*) FILTER (WHERE p = 'feed') AS new_users_feed,
              count(*) FILTER (WHERE p = 'messenger') AS new_users_messenger FROM fs GROUP BY d),
k AS (
  SELECT grid.d AS event_date,
         CAST(coalesce(dau_all, 0) AS DOUBLE) AS dau_all, CAST(coalesce(dau_feed, 0) AS DOUBLE) AS dau_feed,
         CAST(coalesce(dau_messenger, 0) AS DOUBLE) AS dau_messenger, CAST(coalesce(dau_ads, 0) AS DOUBLE) AS dau_ads,
         CAST(coalesce(dau_organic, 0) AS DOUBLE) AS dau_organic,
         CAST(coalesce(feed_actions, 0) AS DOUBLE) AS feed_actions,
         CAST(coalesce(messages_sent, 0) AS DOUBLE) AS messages_sent,
         CAST(coalesce(new_users_feed, 0) AS DOUBLE) AS new_users_feed,
         CAST(coalesce(new_users_messenger, 0) AS DOUBLE) AS new_users_messenger,
         CASE WHEN coalesce(views, 0) = 0 THEN NULL ELSE likes / views END AS ctr
  FROM grid LEFT JOIN u USING (d) LEFT JOIN fc USING (d) LEFT JOIN mc USING (d) LEFT JOIN nu USING (d)),
l AS (SELECT event_date, kpi, value FROM k UNPIVOT INCLUDE NULLS (value FOR kpi IN ({_KPI_NAMES})))
SELECT a.event_date, a.kpi, a.value, b.value AS value_week_ago,
       CASE WHEN a.value IS NULL OR b.value IS NULL OR b.value = 0 THEN NULL
            ELSE (a.value - b.value) / b.value * 100 END AS change_pct,
       CASE WHEN a.value IS NULL OR b.value IS NULL OR b.value = 0 THEN NULL
            WHEN a.value > b.value THEN 'growth' WHEN a.value < b.value THEN 'decline' ELSE 'no change' END AS trend
FROM l a LEFT JOIN l b ON b.kpi = a.kpi AND b.event_date = a.event_date - 7
WHERE a.event_date >= (SELECT lo FROM bounds) + 7
"""

APP_DAILY_REPORT_SQL_TEMPLATE = f"""
SELECT kpi, value, value_week_ago, change_pct, trend FROM ({KPI_WEEK_OVER_WEEK_SQL})
WHERE event_date = DATE '{{as_of}}' - 1
"""


def change_text(change_pct: Column, trend: Column) -> Column:
    """The weekly change as a signed percentage, for a table cell; a dash without a comparison."""
    return F.when(trend.isNull(), F.lit("-")).otherwise(F.format_string("%+.1f%% w/w", change_pct))


def report_messages(feed_report: DataFrame, app_report: DataFrame) -> DataFrame:
    """The text the morning reports send: one feed summary and one line per app KPI.

    Numbers are rounded for display only; the stored reports keep full precision.
    """
    day = feed_report.where(F.col("is_report_day"))
    feed_text = day.select(
        F.lit("feed_report").alias("report"),
        F.lit(1).alias("line"),
        F.format_string(
            "%s: %d people used the feed, viewed %d posts and liked %d (%s of views)",
            F.date_format("event_date", "EEEE d MMMM"),
            "dau",
            "views",
            "likes",
            F.coalesce(F.format_string("%.1f%%", F.col("ctr") * 100), F.lit("no share")),
        ).alias("text"),
    )
    order = F.array_position(F.array(*[F.lit(k) for k in KPIS]), F.col("kpi")).cast("int")
    value = F.when(F.col("kpi") == "ctr", F.format_string("%.4f", "value")).otherwise(
        F.format_string("%.0f", "value")
    )
    app_text = app_report.select(
        F.lit("app_report").alias("report"),
        order.alias("line"),
        F.format_string("%s %s (%s)", "kpi", F.coalesce(value, F.lit("n/a")), change_text(F.col("change_pct"), F.col("trend"))).alias(
            "text"
        ),
    )
    return feed_text.unionByName(app_text)

"""15-minute monitoring: bucket metrics, interquartile and sigma alert bands, and alerts.

Bands use window frames of the previous n rows of each metric's series (the current row
excluded). The series are bucket aggregates, so each has one row per 15 minutes with data: its
length grows with the time span, not with the log volume, and a window per metric is cheap.
Frame bounds must be literals, so rules are grouped by their n and each group gets one window.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedlens.functions.timecols import (
    MICROS_PER_QUARTER_HOUR,
    clock_label,
    quarter_hour_start,
    time_literal,
    to_timestamp,
    utc_date,
    utc_midnight,
)
from feedlens.operators.common import distinct_rows, is_like, is_view, ratio

MONITOR_METRICS = ["feed_users", "likes", "views", "ctr", "message_users", "messages_sent"]
COUNT_METRICS = [m for m in MONITOR_METRICS if m != "ctr"]


def monitor_metrics(feed: DataFrame, messages: DataFrame) -> DataFrame:
    """The six monitored metrics per 15-minute bucket in which either log has a row.

    Metrics of a log with no rows in a bucket are null. Repeated rows count once.
    """
    f = (
        distinct_rows(feed)
        .groupBy(quarter_hour_start("time").alias("ts"))
        .agg(
            F.count_distinct("user_id").alias("feed_users"),
            F.count_if(is_like()).alias("likes"),
            F.count_if(is_view()).alias("views"),
        )
    )
    m = (
        distinct_rows(messages)
        .groupBy(quarter_hour_start("time").alias("ts"))
        .agg(
            F.count_distinct("user_id").alias("message_users"),
            F.count_if(F.col("receiver_id").isNotNull()).alias("messages_sent"),
        )
    )
    out = f.join(m, "ts", "full")
    return out.select(
        "ts",
        utc_date("ts").alias("event_date"),
        clock_label("ts").alias("hm"),
        "feed_users",
        "likes",
        "views",
        ratio(F.col("likes"), F.col("views")).alias("ctr"),
        "message_users",
        "messages_sent",
    )


def zero_filled(metrics: DataFrame) -> DataFrame:
    """Bucket metrics on a gap-free 15-minute grid: missing buckets and absent logs count 0."""
    bounds = metrics.agg(F.min(F.unix_micros("ts")).alias("lo"), F.max(F.unix_micros("ts")).alias("hi"))
    grid = bounds.select(
        F.explode(F.sequence("lo", "hi", F.lit(MICROS_PER_QUARTER_HOUR))).alias("m")
    ).select(F.timestamp_micros("m").alias("ts"))
    full = grid.join(metrics.drop("event_date", "hm", "ctr"), "ts", "left")
    return full.select(
        "ts",
        utc_date("ts").alias("event_date"),
        clock_label("ts").alias("hm"),
        *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in ["feed_users", "likes", "views"]],
        ratio(F.coalesce(F.col("likes"), F.lit(0)), F.col("views")).alias("ctr"),
        *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in ["message_users", "messages_sent"]],
    )


def metric_series(metrics: DataFrame) -> DataFrame:
    """Long (metric, ts, value) rows of the bucket metrics, null values dropped."""
    wide = metrics.select("ts", *[F.col(c).cast("double").alias(c) for c in MONITOR_METRICS])
    return wide.unpivot("ts", MONITOR_METRICS, "metric", "value").where(F.col("value").isNotNull())


def _rules_by_n(rules: DataFrame, method: str) -> dict[int, list[tuple[str, float]]]:
    """The (small, fixed) rule table grouped by window size: {n: [(metric, width), ...]}."""
    out: dict[int, list[tuple[str, float]]] = {}
    for r in rules.where(F.col("method") == method).select("metric", "window_n", "width").collect():
        out.setdefault(int(r["window_n"]), []).append((r["metric"], float(r["width"])))
    return out


def _band_frame(series: DataFrame, rules: DataFrame, method: str) -> DataFrame | None:
    parts = []
    for n, metric_widths in _rules_by_n(rules, method).items():
        # Widths are literals: a table made from Python rows would start Python workers on all executors.
        widths = F.array(*[F.struct(F.lit(m).alias("_metric"), F.lit(w).alias("width")) for m, w in metric_widths])
        s = series.select("metric", "ts", "value", F.inline(widths)).where(F.col("_metric") == F.col("metric"))
        w = Window.partitionBy("metric").orderBy("ts").rowsBetween(-n, -1)
        s = s.withColumn("n_prev", F.count("value").over(w)).withColumn("mean_prev", F.avg("value").over(w))
        full = F.col("n_prev") == n
        if method == "iqr":
            q1 = F.percentile("value", 0.25).over(w)
            q3 = F.percentile("value", 0.75).over(w)
            s = s.withColumn("q1", q1).withColumn("q3", q3)
            low = F.col("q1") - F.col("width") * (F.col("q3") - F.col("q1"))
            up = F.col("q3") + F.col("width") * (F.col("q3") - F.col("q1"))
        else:
            s = s.withColumn("sd", F.stddev_samp("value").over(w))
            low = F.col("mean_prev") - F.col("width") * F.col("sd")
            up = F.col("mean_prev") + F.col("width") * F.col("sd")
        s = s.withColumn("low", F.when(full, low)).withColumn("up", F.when(full, up))
        s = s.withColumn("mean_prev", F.when(full, F.col("mean_prev"))).withColumn("window_n", F.lit(n))
        parts.append(s.select("metric", "ts", "value", "low", "up", "mean_prev", "window_n"))
    if not parts:
        return None
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    alert = (F.col("value") < F.col("low")) | (F.col("value") > F.col("up"))
    return out.withColumn("is_alert", F.coalesce(alert, F.lit(False)))


def _empty_bands(series: DataFrame) -> DataFrame:
    return series.sparkSession.createDataFrame(
        [], "metric string, ts timestamp, value double, low double, up double, mean_prev double, window_n int, is_alert boolean"
    )


def bands(series: DataFrame, rules: DataFrame, method: str) -> DataFrame:
    """Band rows of every metric whose rule uses ``method`` ('iqr' or 'sigma').

    iqr: [Q1 - a*IQR, Q3 + a*IQR] with linearly interpolated quartiles of the previous n values;
    sigma: mean -/+ a sample deviations of the previous n values. A value strictly outside alerts;
    with fewer than n previous rows the band is null and nothing alerts.
    """
    out = _band_frame(series, rules, method)
    return out if out is not None else _empty_bands(series)


def all_bands(series: DataFrame, rules: DataFrame) -> DataFrame:
    return bands(series, rules, "iqr").unionByName(bands(series, rules, "sigma"))


def deviation(value: Column, mean: Column) -> Column:
    """1 - min(value, mean) / max(value, mean): the relative gap to the recent mean."""
    hi = F.greatest(value, mean)
    return F.when(value.isNotNull() & mean.isNotNull() & (hi != 0), 1.0 - F.least(value, mean) / hi)


def smoothed_iqr_bands(iqr: DataFrame) -> DataFrame:
    """Display band per (metric, day): centred moving mean of up, trailing moving mean of low."""
    rows = iqr.where(F.col("low").isNotNull() & F.col("up").isNotNull()).withColumn("day", utc_date("ts"))
    parts = []
    for n in [r[0] for r in rows.select("window_n").distinct().collect()]:
        s = rows.where(F.col("window_n") == n)
        base = Window.partitionBy("metric", "day").orderBy("ts")
        s = s.withColumn("up_smooth", F.avg("up").over(base.rowsBetween(-(n // 2), (n - 1) // 2)))
        s = s.withColumn("low_smooth", F.avg("low").over(base.rowsBetween(-(n - 1), 0)))
        parts.append(s)
    if not parts:
        return iqr.sparkSession.createDataFrame(
            [], "metric string, ts timestamp, low double, up double, low_smooth double, up_smooth double"
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("metric", "ts", "low", "up", "low_smooth", "up_smooth")


def alert_history(series: DataFrame, rules: DataFrame) -> DataFrame:
    """Every bucket whose value the rules flag, over the whole series."""
    b = all_bands(series, rules).where(F.col("is_alert"))
    return b.select("metric", "ts", "value", "low", "up", deviation(F.col("value"), F.col("mean_prev")).alias("deviation"))


def check_window(as_of: str | dt.datetime) -> tuple[dt.datetime, dt.datetime]:
    """[00:00 UTC of the day before as_of, as_of floored to 15 minutes)."""
    t = to_timestamp(as_of)
    start = utc_midnight(t.date() - dt.timedelta(days=1))
    end = t.replace(minute=t.minute - t.minute % 15, second=0, microsecond=0)
    return start, end


def alert_check(feed: DataFrame, messages: DataFrame, rules: DataFrame, as_of: str | dt.datetime) -> DataFrame:
    """The polling alert job: each rule applied to the latest closed bucket of its metric."""
    start, end = check_window(as_of)
    in_window = (F.col("time") >= time_literal(start)) & (F.col("time") < time_literal(end))
    series = metric_series(monitor_metrics(feed.where(in_window), messages.where(in_window)))
    b = all_bands(series, rules)
    latest = Window.partitionBy("metric").orderBy(F.col("ts").desc())
    current = b.withColumn("rk", F.row_number().over(latest)).where(F.col("rk") == 1)
    current = current.select(
        "metric", "ts", "value", "low", "up", "is_alert", deviation(F.col("value"), F.col("mean_prev")).alias("deviation")
    )
    out = rules.select("metric").join(current, "metric", "left")
    return out.select(
        "metric", "ts", "value", "low", "up", F.coalesce(F.col("is_alert"), F.lit(False)).alias("is_alert"), "deviation"
    )


def alert_messages(check: DataFrame) -> DataFrame:
    """One line per alerting metric that says when, which way and how far it left its band."""
    return check.where(F.col("is_alert")).select(
        "metric",
        "ts",
        F.format_string(
            "[%s UTC] %s is %s its expected range %.4g to %.4g: %.4g, %.0f%% off the recent mean",
            F.date_format("ts", "yyyy-MM-dd HH:mm"),
            "metric",
            F.when(F.col("value") < F.col("low"), "below").otherwise("above"),
            "low",
            "up",
            "value",
            F.col("deviation") * 100.0,
        ).alias("text"),
    )


_BUCKET = "timezone('UTC', time_bucket(INTERVAL 15 MINUTE, timezone('UTC', time)))"

MONITOR_METRICS_SQL = f"""
WITH f AS (SELECT {_BUCKET} AS ts, count(DISTINCT user_id) AS feed_users,
                  count(*) FILTER (WHERE action = 'like') AS likes, count(*) FILTER (WHERE action = 'view') AS views
           FROM (SELECT DISTINCT * FROM feed_actions) GROUP BY 1),
m AS (SELECT {_BUCKET} AS ts, count(DISTINCT user_id) AS message_users,
             count(*) FILTER (WHERE receiver_id IS NOT NULL) AS messages_sent
      FROM (SELECT DISTINCT * FROM message_actions) GROUP BY 1)
SELECT ts, CAST(timezone('UTC', ts) AS DATE) AS event_date, strftime(timezone('UTC', ts), '%H:%M') AS hm,
       feed_users, likes, views, CASE WHEN views = 0 THEN NULL ELSE likes / views END AS ctr,
       message_users, messages_sent
FROM f FULL OUTER JOIN m USING (ts)
"""

MONITOR_METRICS_ZERO_FILLED_SQL = f"""
WITH mm AS ({MONITOR_METRICS_SQL}),
g AS (SELECT unnest(generate_series(min(ts), max(ts), INTERVAL 15 MINUTE)) AS ts FROM mm)
SELECT g.ts, CAST(timezone('UTC', g.ts) AS DATE) AS event_date, strftime(timezone('UTC', g.ts), '%H:%M') AS hm,
       coalesce(feed_users, 0) AS feed_users, coalesce(likes, 0) AS likes, coalesce(views, 0) AS views,
       CASE WHEN coalesce(views, 0) = 0 THEN NULL ELSE likes / views END AS ctr,
       coalesce(message_users, 0) AS message_users, coalesce(messages_sent, 0) AS messages_sent
FROM g LEFT JOIN mm USING (ts)
"""

SERIES_SQL = f"""
WITH mm AS ({MONITOR_METRICS_SQL})
SELECT * FROM (UNPIVOT (SELECT ts, CAST(feed_users AS DOUBLE) AS feed_users, CAST(likes AS DOUBLE) AS likes,
        CAST(views AS DOUBLE) AS views, ctr, CAST(message_users AS DOUBLE) AS message_users,
        CAST(messages_sent AS DOUBLE) AS messages_sent FROM mm)
ON feed_users, likes, views, ctr, message_users, messages_sent INTO NAME metric VALUE value)
"""

IQR_FULL_SQL = f"""
WITH s AS ({SERIES_SQL}),
r AS (SELECT s.metric, s.ts, s.value, a.width, a.window_n,
        count(s.value) OVER w AS n_prev, avg(s.value) OVER w AS m,
        quantile_cont(s.value, 0.25) OVER w AS q1, quantile_cont(s.value, 0.75) OVER w AS q3
      FROM s JOIN alert_rules a ON a.metric = s.metric AND a.method = 'iqr'
      WINDOW w AS (PARTITION BY s.metric ORDER BY s.ts ROWS BETWEEN a.window_n PRECEDING AND 1 PRECEDING))
SELECT metric, ts, value, window_n, CASE WHEN n_prev = window_n THEN m END AS mean_prev,
       CASE WHEN n_prev = window_n THEN q1 - width * (q3 - q1) END AS low,
       CASE WHEN n_prev = window_n THEN q3 + width * (q3 - q1) END AS up,
       coalesce(n_prev = window_n AND (value < q1 - width * (q3 - q1) OR value > q3 + width * (q3 - q1)), false) AS is_alert
FROM r
"""

SIGMA_FULL_SQL = f"""
WITH s AS ({SERIES_SQL}),
r AS (SELECT s.metric, s.ts, s.value, a.width, a.window_n,
        count(s.value) OVER w AS n_prev, avg(s.value) OVER w AS m, stddev_samp(s.value) OVER w AS sd
      FROM s JOIN alert_rules a ON a.metric = s.metric AND a.method = 'sigma'
      WINDOW w AS (PARTITION BY s.metric ORDER BY s.ts ROWS BETWEEN a.window_n PRECEDING AND 1 PRECEDING))
SELECT metric, ts, value, window_n, CASE WHEN n_prev = window_n THEN m END AS mean_prev,
       CASE WHEN n_prev = window_n THEN m - width * sd END AS low,
       CASE WHEN n_prev = window_n THEN m + width * sd END AS up,
       coalesce(n_prev = window_n AND (value < m - width * sd OR value > m + width * sd), false) AS is_alert
FROM r
"""

IQR_BANDS_SQL = f"SELECT metric, ts, value, low, up, is_alert FROM ({IQR_FULL_SQL})"

SIGMA_BANDS_SQL = f"SELECT metric, ts, value, low, up, is_alert FROM ({SIGMA_FULL_SQL})"

ALERT_HISTORY_SQL = f"""
SELECT metric, ts, value, low, up,
       CASE WHEN greatest(value, mean_prev) = 0 THEN NULL
            ELSE 1 - least(value, mean_prev) / greatest(value, mean_prev) END AS deviation
FROM (SELECT * FROM ({IQR_FULL_SQL}) UNION ALL SELECT * FROM ({SIGMA_FULL_SQL})) WHERE is_alert
"""

SMOOTHED_IQR_BANDS_SQL = f"""
WITH b AS (SELECT *, CAST(timezone('UTC', ts) AS DATE) AS day FROM ({IQR_FULL_SQL})
           WHERE low IS NOT NULL AND up IS NOT NULL)
SELECT metric, ts, low, up,
       avg(low) OVER (PARTITION BY metric, day ORDER BY ts
                      ROWS BETWEEN window_n - 1 PRECEDING AND CURRENT ROW) AS low_smooth,
       avg(up) OVER (PARTITION BY metric, day ORDER BY ts
                     ROWS BETWEEN window_n // 2 PRECEDING AND (window_n - 1) // 2 FOLLOWING) AS up_smooth
FROM b
"""

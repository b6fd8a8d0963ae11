"""Where an alert comes from: the part of every user segment in a metric's deviation.

Alerts and the buckets behind them are few, one per 15 minutes at most, and are written once. The logs are
then read only for those buckets, and each row adds to its gender, operating system and source in one pass.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedlens import storage
from feedlens.functions.timecols import quarter_hour_start
from feedlens.operators import anomaly as an
from feedlens.operators.common import broadcast_if_small, distinct_rows, is_like, is_view, ratio

DIMENSIONS = ["gender", "os", "source"]


def alert_buckets(series: DataFrame, rules: DataFrame) -> DataFrame:
    """(metric, ts, mean_prev, window_n, bucket): every alert with its own bucket and the n values before it."""
    placed = series.select("metric", "ts", F.row_number().over(Window.partitionBy("metric").orderBy("ts")).alias("place"))
    alerts = an.all_bands(series, rules).where("is_alert").join(placed, ["metric", "ts"])
    asked = alerts.select("metric", "ts", "mean_prev", "window_n", F.explode(F.sequence(F.col("place") - F.col("window_n"), "place")).alias("place"))
    return asked.join(placed.withColumnRenamed("ts", "bucket"), ["metric", "place"]).drop("place")


def _segment_values(log: DataFrame, buckets: DataFrame, **metrics: Column) -> DataFrame:
    """``metrics`` of the rows of each asked bucket and segment, beside the alerts that ask for the bucket."""
    asked = broadcast_if_small(buckets.select("bucket").distinct())
    rows = distinct_rows(log).withColumn("bucket", quarter_hour_start("time")).join(asked, "bucket", "left_semi")
    segments = F.array(*[F.struct(F.lit(d).alias("dimension"), F.col(d).cast("string").alias("segment")) for d in DIMENSIONS])
    values = rows.select("*", F.inline(segments)).groupBy("bucket", "dimension", "segment").agg(*[m.alias(name) for name, m in metrics.items()])
    return buckets.join(values, "bucket")


def alert_segment_breakdown(feed: DataFrame, messages: DataFrame, rules: DataFrame) -> DataFrame:
    """One row per alert, dimension and segment: the metric of the segment's rows alone, its mean over the
    buckets behind the alert's mean, and what the segment adds to the deviation from that mean.

    Counts of a segment without rows are 0. The CTR contribution weighs a segment by its views, so that
    contributions add up to the alert's deviation; only users, who can be in two segments, do not.
    """
    storage.checkpoint_dir(feed.sparkSession)
    series = an.metric_series(an.monitor_metrics(feed, messages)).checkpoint()
    buckets = alert_buckets(series, rules).checkpoint()
    feed_values = _segment_values(
        feed,
        buckets.where(F.col("metric").isin("feed_users", "likes", "views", "ctr")),
        feed_users=F.count_distinct("user_id"),
        likes=F.count_if(is_like()),
        views=F.count_if(is_view()),
    ).withColumn("ctr", ratio(F.col("likes"), F.col("views")))
    message_values = _segment_values(
        messages,
        buckets.where(F.col("metric").isin("message_users", "messages_sent")),
        message_users=F.count_distinct("user_id"),
        messages_sent=F.count_if(F.col("receiver_id").isNotNull()),
    )
    values = feed_values.unionByName(message_values, allowMissingColumns=True)
    own = F.coalesce(*[F.when(F.col("metric") == m, F.col(m).cast("double")) for m in an.MONITOR_METRICS])
    now = F.col("bucket") == F.col("ts")
    sums = values.withColumn("own", own).groupBy("metric", "ts", "dimension", "segment", "mean_prev", "window_n").agg(
        F.max(F.when(now, F.col("own"))).alias("value"),
        F.sum(F.when(~now, F.col("own"))).alias("sum_before"),
        F.avg(F.when(~now, F.col("own"))).alias("mean_before"),
        F.coalesce(F.sum(F.when(now, F.col("likes"))), F.lit(0)).alias("likes"),
        F.coalesce(F.sum(F.when(now, F.col("views"))), F.lit(0)).alias("views"),
    )
    is_ctr, zero = F.col("metric") == "ctr", F.lit(0.0)
    value = F.when(is_ctr, F.col("value")).otherwise(F.coalesce("value", zero))
    before = F.when(is_ctr, F.col("mean_before")).otherwise(F.coalesce("sum_before", zero) / F.col("window_n"))
    all_views = F.sum("views").over(Window.partitionBy("metric", "ts", "dimension"))
    ctr_part = ratio(F.col("likes") - F.col("mean_prev") * F.col("views"), all_views)
    return sums.select(
        "metric",
        "ts",
        "dimension",
        "segment",
        value.alias("value"),
        before.alias("segment_mean_prev"),
        F.when(is_ctr, ctr_part).otherwise(value - before).alias("contribution"),
    )


def _segment_rows(dimension: str) -> str:
    return f"""
    SELECT 'feed' AS log, '{dimension}' AS dimension, CAST({dimension} AS VARCHAR) AS segment, time, user_id, action, FALSE AS sent
    FROM (SELECT DISTINCT * FROM feed_actions)
    UNION ALL SELECT 'messages', '{dimension}', CAST({dimension} AS VARCHAR), time, user_id, NULL, receiver_id IS NOT NULL
    FROM (SELECT DISTINCT * FROM message_actions)"""


ALERT_SEGMENT_BREAKDOWN_SQL = f"""
WITH s AS (SELECT metric, ts, row_number() OVER (PARTITION BY metric ORDER BY ts) AS k FROM ({an.SERIES_SQL})),
a AS (SELECT metric, ts, mean_prev, window_n, k FROM (SELECT * FROM ({an.IQR_FULL_SQL}) UNION ALL SELECT * FROM ({an.SIGMA_FULL_SQL}))
      JOIN s USING (metric, ts) WHERE is_alert),
b AS (SELECT a.*, s.ts AS bucket FROM a JOIN s ON s.metric = a.metric AND s.k BETWEEN a.k - a.window_n AND a.k),
r AS ({" UNION ALL ".join(_segment_rows(d) for d in DIMENSIONS)}),
g AS (SELECT log, dimension, segment, timezone('UTC', time_bucket(INTERVAL 15 MINUTE, timezone('UTC', time))) AS bucket,
             count(DISTINCT user_id) AS users, count(*) FILTER (WHERE action = 'like') AS likes,
             count(*) FILTER (WHERE action = 'view') AS views, count(*) FILTER (WHERE sent) AS sent FROM r GROUP BY ALL),
x AS (SELECT b.*, dimension, segment, likes, views, bucket = ts AS now,
             CASE metric WHEN 'likes' THEN likes WHEN 'views' THEN views WHEN 'messages_sent' THEN sent
                         WHEN 'ctr' THEN likes / nullif(views, 0) ELSE users END AS own
      FROM b JOIN g USING (bucket) WHERE (log = 'messages') = (metric IN ('message_users', 'messages_sent'))),
y AS (SELECT metric, ts, dimension, segment, mean_prev, max(own) FILTER (WHERE now) AS v,
             CASE metric WHEN 'ctr' THEN avg(own) FILTER (WHERE NOT now)
                         ELSE coalesce(sum(own) FILTER (WHERE NOT now), 0) / window_n END AS segment_mean_prev,
             coalesce(sum(likes) FILTER (WHERE now), 0) AS likes, coalesce(sum(views) FILTER (WHERE now), 0) AS views
      FROM x GROUP BY metric, ts, dimension, segment, mean_prev, window_n),
z AS (SELECT *, CASE metric WHEN 'ctr' THEN v ELSE coalesce(v, 0) END AS value, sum(views) OVER (PARTITION BY metric, ts, dimension) AS all_views FROM y)
SELECT metric, ts, dimension, segment, value, segment_mean_prev,
       CASE metric WHEN 'ctr' THEN (likes - mean_prev * views) / all_views ELSE value - segment_mean_prev END AS contribution
FROM z
"""

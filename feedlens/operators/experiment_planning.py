"""How long should the next experiment run? Detectable CTR differences from the recent past."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlens.functions.timecols import in_utc_days, time_literal, utc_date, utc_midnight
from feedlens.operators.common import broadcast_if_small, distinct_rows, is_like, is_view, ratio

LENGTHS = (7, 14, 21, 28)

#: Normal quantiles of a two-sided test at 5% (1.959964) and of 80% power (0.841621), added.
DETECTABLE_ERRORS = 2.801585


def experiment_duration_plan(feed: DataFrame, lengths: tuple[int, ...] = LENGTHS) -> DataFrame:
    """Per number of days and experiment group: users, pooled CTR and the smallest difference in pooled CTR
    that a test between two such groups detects (``mde``, and ``mde_pct`` relative to the CTR).

    The history of a length are the last so many dates of the log; lengths that reach back before its first
    date have no rows. The error of the pooled CTR is that of a ratio of sums over users.
    """
    span = feed.agg(F.min(utc_date("time")).alias("first"), F.max(utc_date("time")).alias("last")).first()
    starts = {n: span["last"] - dt.timedelta(days=n - 1) for n in lengths} if span["last"] else {}
    starts = {n: start for n, start in starts.items() if start >= span["first"]}
    if not starts:
        return feed.sparkSession.createDataFrame([], "days int, exp_group int, users long, ctr double, mde double, mde_pct double")
    rows = distinct_rows(feed.where(in_utc_days("time", min(starts.values()), span["last"]) & F.col("exp_group").isNotNull()))
    # One pass counts every user for all lengths.
    counts = []
    for n, start in starts.items():
        recent = F.col("time") >= time_literal(utc_midnight(start))
        counts += [F.count_if(recent).alias(f"rows_{n}"), F.count_if(recent & is_like()).alias(f"likes_{n}"), F.count_if(recent & is_view()).alias(f"views_{n}")]
    users = rows.groupBy("exp_group", "user_id").agg(*counts)
    by_length = F.array(*[F.struct(F.lit(n).alias("days"), *[F.col(f"{c}_{n}").alias(c) for c in ("rows", "likes", "views")]) for n in starts])
    units = users.select("exp_group", F.inline(by_length)).where("rows > 0")
    groups = units.groupBy("days", "exp_group").agg(F.sum("likes").alias("all_likes"), F.sum("views").alias("all_views"))
    ctr = ratio(F.col("all_likes"), F.col("all_views"))
    residual = F.col("likes") - F.col("ctr") * F.col("views")
    errors = units.join(broadcast_if_small(groups.withColumn("ctr", ctr)), ["days", "exp_group"])
    errors = errors.groupBy("days", "exp_group", "ctr", "all_views").agg(F.count(F.lit(1)).alias("users"), F.sum(residual * residual).alias("squares"))
    mde = DETECTABLE_ERRORS * F.sqrt(F.lit(2.0)) * ratio(F.sqrt("squares"), F.col("all_views"))
    return errors.select("days", "exp_group", "users", "ctr", mde.alias("mde"), ratio(100 * mde, F.col("ctr")).alias("mde_pct"))


EXPERIMENT_DURATION_PLAN_SQL = """
WITH f AS (SELECT DISTINCT *, CAST(timezone('UTC', time) AS DATE) AS d FROM feed_actions),
n AS (SELECT unnest([7, 14, 21, 28]) AS days),
h AS (SELECT days, (SELECT max(d) FROM f) - days + 1 AS start FROM n WHERE (SELECT max(d) FROM f) - days + 1 >= (SELECT min(d) FROM f)),
u AS (SELECT days, exp_group, user_id, count(*) FILTER (WHERE action = 'like') AS l, count(*) FILTER (WHERE action = 'view') AS v
      FROM h JOIN f ON d >= start WHERE exp_group IS NOT NULL GROUP BY 1, 2, 3),
c AS (SELECT days, exp_group, count(*) AS users, sum(v) AS views, CASE WHEN sum(v) > 0 THEN sum(l) / sum(v) END AS ctr FROM u GROUP BY 1, 2),
e AS (SELECT days, exp_group, users, ctr, 2.801585 * sqrt(2) * sqrt(sum((l - ctr * v) ** 2)) / nullif(views, 0) AS mde
      FROM c JOIN u USING (days, exp_group) GROUP BY days, exp_group, users, ctr, views)
SELECT days, exp_group, users, ctr, mde, 100 * mde / nullif(ctr, 0) AS mde_pct FROM e
"""

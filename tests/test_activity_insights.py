"""Visits, post performance, experiment planning and the causes of alerts."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from compare import assert_close, duck
from feedlens.operators import alert_causes, experiment_planning, posts, visits
from feedlens.operators import anomaly as an
from feedlens.plans import alert_jobs, experiment_jobs, metrics

FEED = "user_id long, post_id long, action string, time timestamp, exp_group int, gender int, os string, source string"
MESSAGES = "user_id long, receiver_id long, time timestamp, gender int, os string, source string"
T0 = dt.datetime(2025, 1, 1, 10, 20, tzinfo=dt.timezone.utc)


def minutes(n):
    return T0 + dt.timedelta(minutes=n)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
@pytest.mark.parametrize(
    "job, sql, key",
    [
        (metrics.user_sessions, visits.USER_SESSIONS_SQL, ["user_id", "session_start"]),
        (metrics.post_performance, posts.POST_PERFORMANCE_SQL, ["post_id"]),
        (experiment_jobs.experiment_duration_plan, experiment_planning.EXPERIMENT_DURATION_PLAN_SQL, ["days", "exp_group"]),
        (alert_jobs.alert_segment_breakdown, alert_causes.ALERT_SEGMENT_BREAKDOWN_SQL, ["metric", "ts", "dimension", "segment"]),
    ],
)
def test_jobs_match_sql(spark, request, folder, job, sql, key):
    path = request.getfixturevalue(folder)
    assert_close(job(spark, path), duck(path), sql, key)


def test_a_pause_of_exactly_thirty_minutes_continues_a_visit(spark):
    """Made-up rows: one user on both products, the last pause a microsecond too long."""
    feed = spark.createDataFrame(
        [(1, 5, "view", minutes(0), 0, 0, "iOS", "ads"), (1, 5, "like", minutes(60), 0, 0, "iOS", "ads"), (1, 5, "like", minutes(60), 0, 0, "iOS", "ads")], FEED
    )
    late = minutes(90) + dt.timedelta(microseconds=1)
    messages = spark.createDataFrame([(1, 2, minutes(30), 0, "iOS", "ads"), (1, None, late, 0, "iOS", "ads")], MESSAGES)
    got = [tuple(r)[3:] for r in visits.user_sessions(feed, messages).orderBy("session_start").collect()]
    assert got == [(3600.0, 1, 1, 1), (0.0, 0, 0, 0)]


def test_half_of_the_views_and_the_first_day_end_between_rows(spark):
    """Made-up posts: one liked before it is viewed, one with views around the end of its first day, one never viewed."""
    day = 24 * 60
    rows = [(1, 1, "like", minutes(0)), *[(u, 1, "view", minutes(60 + u)) for u in range(3)], (9, 2, "view", minutes(0))]
    rows += [(3, 2, "view", minutes(day) - dt.timedelta(microseconds=1)), (4, 2, "view", minutes(day)), (4, 2, "view", minutes(day + 5)), (1, 3, "like", minutes(7))]
    feed = spark.createDataFrame([(*r, 0, 0, "iOS", "ads") for r in rows], FEED)
    got = {r.post_id: r for r in posts.post_performance(feed).collect()}
    assert (got[1].users, got[1].likes, got[1].views, got[1].first_day_views) == (3, 1, 3, 3)
    assert got[1].half_views_hours == pytest.approx(61 / 60)
    assert (got[2].first_day_views, got[2].views) == (2, 4) and got[2].half_views_hours == pytest.approx(24)
    assert (got[3].views, got[3].first_day_views, got[3].ctr, got[3].half_views_hours) == (0, 0, None, None)


def test_segment_contributions_add_up_to_the_deviation(spark, sf001):
    parts = alert_jobs.alert_segment_breakdown(spark, sf001).where("metric NOT IN ('feed_users', 'message_users')")
    total = parts.groupBy("metric", "ts", "dimension").agg(F.sum("contribution").alias("total"))
    series = an.metric_series(alert_jobs.monitor_metrics_15min(spark, sf001))
    alerts = an.all_bands(series, alert_jobs.read_alert_rules(spark, sf001)).where("is_alert")
    rows = total.join(alerts, ["metric", "ts"]).collect()
    assert rows
    for r in rows:
        assert r.total == pytest.approx(r.value - r.mean_prev, abs=1e-9)


def test_empty_logs(spark):
    feed, messages = spark.createDataFrame([], FEED), spark.createDataFrame([], MESSAGES)
    rules = spark.createDataFrame([("likes", "iqr", 3, 1.5)], "metric string, method string, window_n int, width double")
    assert visits.user_sessions(feed, messages).count() == 0
    assert posts.post_performance(feed).count() == 0
    assert experiment_planning.experiment_duration_plan(feed).count() == 0
    assert alert_causes.alert_segment_breakdown(feed, messages, rules).count() == 0

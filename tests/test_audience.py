import pytest

from compare import assert_same, duck
from feedlens.operators import retention
from feedlens.plans.activity_log import shared_logs


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_cohorts_and_weekly_change_match_sql(spark, request, folder):
    path = request.getfixturevalue(folder)
    con, logs = duck(path), shared_logs(spark, path)
    assert_same(retention.user_retention_cohorts(*logs), con, retention.USER_RETENTION_COHORTS_SQL)
    weekly = retention.weekly_audience_change(*logs)
    assert_same(weekly, con, retention.WEEKLY_AUDIENCE_CHANGE_SQL)
    rows = weekly.orderBy("week_start").collect()
    for before, now in zip(rows, rows[1:]):
        assert now.retained_users + now.lost_users == before.active_users


def test_users_who_pause_across_many_weeks(spark):
    """Made-up users active in weeks around the ends of the 63-week words, one with a year of silence."""
    import datetime as dt

    monday = dt.datetime(1969, 12, 29, 12, tzinfo=dt.timezone.utc)
    weeks = {1: [62, 63, 64], 2: [62], 3: [61, 63, 125, 126], 4: [126, 127, 190], 5: [63]}
    rows = [(u, monday + dt.timedelta(weeks=w), "ads") for u, ws in weeks.items() for w in ws]
    feed = spark.createDataFrame(rows, "user_id long, time timestamp, source string")
    got = {(r.week_start - monday.date()).days // 7: tuple(r)[1:] for r in retention.weekly_audience_change(feed, feed.limit(0)).collect()}
    assert sorted(got) == list(range(61, 191))
    for w, counts in got.items():
        now, before = {u for u in weeks if w in weeks[u]}, {u for u in weeks if w - 1 in weeks[u]}
        ever = {u for u in weeks if min(weeks[u]) < w}
        assert counts == (len(now), len(now - ever), len(now & before), len((now & ever) - before), len(before - now))


def test_no_activity(spark):
    empty = spark.createDataFrame([], "user_id long, time timestamp, source string")
    assert retention.weekly_audience_change(empty, empty).count() == 0
    assert retention.user_retention_cohorts(empty, empty).count() == 0

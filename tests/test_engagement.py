import pytest

from compare import assert_same, duck
from feedlens.operators import engagement as eng
from feedlens.plans import metrics

CASES = [
    ("feed_engagement_daily", metrics.feed_engagement_daily, eng.FEED_ENGAGEMENT_DAILY_SQL),
    ("feed_engagement_hourly", metrics.feed_engagement_hourly, eng.FEED_ENGAGEMENT_HOURLY_SQL),
    ("feed_engagement_by_segment", metrics.feed_engagement_by_segment, eng.FEED_ENGAGEMENT_BY_SEGMENT_SQL),
    ("group_ctr_daily", metrics.group_ctr_daily, eng.GROUP_CTR_DAILY_SQL),
    ("dau_by_product", metrics.dau_by_product, eng.DAU_BY_PRODUCT_SQL),
    ("dau_combined", metrics.dau_combined, eng.DAU_COMBINED_SQL),
    ("dau_by_source", metrics.dau_by_source, eng.DAU_BY_SOURCE_SQL),
    ("action_volume_daily", metrics.action_volume_daily, eng.ACTION_VOLUME_DAILY_SQL),
    ("user_first_seen", metrics.user_first_seen, eng.USER_FIRST_SEEN_SQL),
    ("new_users_daily", metrics.new_users_daily, eng.NEW_USERS_DAILY_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_reference_sql(spark, request, folder, name, job, sql):
    path = request.getfixturevalue(folder)
    assert_same(job(spark, path), duck(path), sql)


def test_approx_dau_within_bound(spark, odd):
    approx = {(r[0], r[1], r[2]): r[3] for r in metrics.approx_dau_by_segment(spark, odd).collect()}
    exact = {(r[0], r[1], r[2]): r[3] for r in metrics.feed_engagement_by_segment(spark, odd).collect()}
    assert approx.keys() == exact.keys()
    for k, v in exact.items():
        assert abs(approx[k] - v) <= 0.05 * v + 2


def test_series_grid_and_standardize(spark, sf001):
    series = metrics.metric_series_long(spark, sf001)
    counts = {(r[0], r[1]): r[2] for r in series.groupBy("grain", "metric").count().collect()}
    assert counts[("day", "actions")] == 70
    assert counts[("hour", "ctr")] == 70 * 24
    z = metrics.metric_standardize(spark, sf001)
    stats = z.groupBy("grain", "metric").agg({"z": "avg"}).collect()
    for r in stats:
        assert abs(r[2]) < 1e-9


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_series_match_sql(spark, request, folder):
    path = request.getfixturevalue(folder)
    con = duck(path)
    assert_same(metrics.metric_series_long(spark, path), con, eng.METRIC_SERIES_LONG_SQL)
    assert_same(metrics.metric_standardize(spark, path), con, eng.METRIC_STANDARDIZE_SQL)

import datetime as dt

import pytest

from compare import assert_same, rows_of_spark
from compare import duck
from feedlens.operators import etl, ingest
from feedlens.operators import reports as rep
from feedlens.plans import daily


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_user_feed_and_message_daily(spark, request, folder):
    path = request.getfixturevalue(folder)
    con = duck(path)
    assert_same(daily.user_feed_daily(spark, path), con, etl.USER_FEED_DAILY_SQL)
    assert_same(daily.user_message_daily(spark, path), con, etl.USER_MESSAGE_DAILY_SQL)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_user_activity_and_slices(spark, request, folder, tmp_path):
    path = request.getfixturevalue(folder)
    con = duck(path)
    assert_same(daily.user_activity_daily(spark, path), con, etl.USER_ACTIVITY_DAILY_SQL)
    out = str(tmp_path / "out")
    backfill = daily.user_slices_backfill(spark, path, out_dir=out)
    assert_same(backfill, con, etl.USER_SLICES_SQL)
    before = backfill.count()
    again = daily.user_slices_backfill(spark, path, out_dir=out)
    assert again.count() == before


def test_daily_slice_partition_is_replaced_not_appended(spark, sf001, tmp_path):
    out = str(tmp_path / "out")
    first = daily.user_slices_daily_etl(spark, sf001, "2025-04-02", out_dir=out).count()
    second = daily.user_slices_daily_etl(spark, sf001, "2025-04-02", out_dir=out)
    assert second.count() == first
    con = duck(sf001)
    want = f"SELECT * FROM ({etl.USER_SLICES_SQL}) WHERE event_date = DATE '2025-04-01'"
    assert_same(second, con, want)
    totals = {}
    for r in second.collect():
        totals.setdefault(r["dimension"], []).append(r["views"])
    assert len({sum(v) for v in totals.values()}) == 1


def test_feed_daily_report(spark, odd, tmp_path):
    got = daily.feed_daily_report(spark, odd, "2025-05-12", out_dir=str(tmp_path))
    con = duck(odd)
    assert_same(got, con, rep.FEED_DAILY_REPORT_SQL_TEMPLATE.format(as_of="2025-05-12"))
    assert got.count() == 7


def test_app_report_agrees_with_week_over_week(spark, odd, tmp_path):
    app = {r["kpi"]: r for r in daily.app_daily_report(spark, odd, "2025-05-12", out_dir=str(tmp_path)).collect()}
    assert len(app) == 10
    wow = daily.kpi_week_over_week(spark, odd)
    day = {r["kpi"]: r for r in wow.where("event_date = DATE'2025-05-11'").collect()}
    for k, r in app.items():
        assert r["value"] == pytest.approx(day[k]["value"], nan_ok=True)
        assert r["value_week_ago"] == pytest.approx(day[k]["value_week_ago"], nan_ok=True)
        assert r["trend"] == day[k]["trend"]
    con = duck(odd)
    feed_dau = con.sql(
        "SELECT count(DISTINCT user_id) FROM feed_actions WHERE CAST(timezone('UTC', time) AS DATE) = DATE '2025-05-11'"
    ).fetchall()[0][0]
    assert app["dau_feed"]["value"] == feed_dau
    dates = {r[0] for r in wow.select("event_date").distinct().collect()}
    assert min(dates) == dt.date(2025, 3, 10) and max(dates) == dt.date(2025, 5, 11)
    assert wow.count() == 10 * len(dates)


def test_daily_jobs_entry_rerun(spark, sf001, tmp_path):
    out = str(tmp_path / "o")
    first = sorted(tuple(r) for r in daily.daily_jobs_entry(spark, sf001, "2025-05-12", out_dir=out).collect())
    second = sorted(tuple(r) for r in daily.daily_jobs_entry(spark, sf001, "2025-05-12", out_dir=out).collect())
    assert first == second
    assert {r[0] for r in first} == {"user_slices", "feed_report", "app_report"}


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_ingest_and_quality(spark, request, folder, tmp_path):
    path = request.getfixturevalue(folder)
    con = duck(path)
    out = str(tmp_path / "o")
    assert_same(daily.ingest_feed_actions(spark, path, out_dir=out), con, ingest.INGEST_FEED_SQL)
    assert_same(daily.ingest_message_actions(spark, path, out_dir=out), con, ingest.INGEST_MESSAGES_SQL)
    assert_same(daily.ingest_message_actions(spark, path, out_dir=out), con, ingest.INGEST_MESSAGES_SQL)
    assert_same(daily.log_quality_summary(spark, path), con, ingest.LOG_QUALITY_SUMMARY_SQL)


def test_weekly_kpis_and_app_report_match_sql(spark, odd, tmp_path):
    con = duck(odd)
    assert_same(daily.kpi_week_over_week(spark, odd), con, rep.KPI_WEEK_OVER_WEEK_SQL)
    got = daily.app_daily_report(spark, odd, "2025-05-12", out_dir=str(tmp_path))
    assert_same(got, con, rep.APP_DAILY_REPORT_SQL_TEMPLATE.format(as_of="2025-05-12"))


def test_daily_etl_and_entry_match_sql(spark, sf001, tmp_path):
    con = duck(sf001)
    got = daily.user_slices_daily_etl(spark, sf001, "2025-05-12", out_dir=str(tmp_path))
    assert_same(got, con, etl.USER_SLICES_DAILY_SQL_TEMPLATE.format(as_of="2025-05-12"))
    runs = daily.daily_jobs_entry(spark, sf001, "2025-05-12", out_dir=str(tmp_path))
    assert_same(runs, con, etl.DAILY_JOBS_ENTRY_SQL_TEMPLATE.format(as_of="2025-05-12"))


def test_report_messages(spark, odd):
    rows = daily.report_messages(spark, odd, "2025-05-12").collect()
    feed = [r for r in rows if r["report"] == "feed_report"]
    app = sorted((r for r in rows if r["report"] == "app_report"), key=lambda r: r["line"])
    assert len(feed) == 1 and feed[0]["text"].startswith("Sunday 11 May: ")
    assert [r["line"] for r in app] == list(range(1, 11))
    assert app[0]["text"].startswith("dau_all ")


def test_nightly_slices_from_the_stored_dimension(spark, sf001, tmp_path):
    from feedlens.sources import read_feed, read_messages

    feed, msgs = read_feed(spark, sf001), read_messages(spark, sf001)
    dim_path = str(tmp_path / "dim")
    days = sorted({r[0] for r in feed.selectExpr("to_date(time) AS d").where("d <= DATE'2025-03-12'").distinct().collect()})
    for d in days:
        daily.upsert_user_dimension_day(spark, feed, msgs, d, dim_path)
    from_dim = daily.user_slices_daily_etl(spark, sf001, "2025-03-13", out_dir=str(tmp_path / "a"), dimension_path=dim_path)
    from_logs = daily.user_slices_daily_etl(spark, sf001, "2025-03-13", out_dir=str(tmp_path / "b"))
    cols = from_logs.columns
    assert rows_of_spark(from_dim, cols) == rows_of_spark(from_logs, cols)

"""What one task holds in memory must not grow with the log. All rows are made up for the tests."""

import datetime as dt
import os

from pyspark.sql import functions as F

import pyarrow.parquet as pq
import pytest

from compare import assert_same, duck
from feedlens.operators import activity as act
from feedlens.operators import common, ingest
from feedlens.operators import experiment_checks as checks
from feedlens.plans import activity_log, alert_jobs, daily, metrics
from feedlens.sources import FEED_SCHEMA, MESSAGE_SCHEMA, read_feed, read_messages
from feedlens.sources.logs import ALERT_RULES_SCHEMA, EXPERIMENTS_SCHEMA, IMPACT_WINDOWS_SCHEMA
from feedlens.streaming import jobs


@pytest.fixture(scope="module")
def logs(spark, tmp_path_factory):
    """A folder with four days of both logs, some rows delivered twice, and two alert rules."""
    folder = str(tmp_path_factory.mktemp("logs"))
    at = lambda i: dt.datetime(2025, 3, 1 + i % 4, i % 24, i % 60, tzinfo=dt.timezone.utc)
    feed = [(i % 37, i % 5, "like" if i % 3 else "view", at(i), i % 4, i % 2, 20 + i % 9, "iOS" if i % 2 else "Android", "ads") for i in range(600)]
    messages = [(i % 31, i % 7 or None, at(i), i % 2, 30, "iOS", "organic") for i in range(200)]
    for name, rows, schema in (
        ("feed_actions", feed + feed[:50], FEED_SCHEMA),
        ("message_actions", messages + messages[:9], MESSAGE_SCHEMA),
        ("alert_rules", [("likes", "iqr", 3, 1.0), ("ctr", "sigma", 4, 1.0)], ALERT_RULES_SCHEMA),
        ("experiments", [], EXPERIMENTS_SCHEMA),
        ("impact_windows", [], IMPACT_WINDOWS_SCHEMA),
    ):
        pq.write_table(spark.createDataFrame(rows, schema).toArrow(), f"{folder}/{name}.parquet")
    return folder


def plan_of(df):
    """Operators of the plan before it runs, the scan last."""
    return df._jdf.queryExecution().executedPlan().toString().splitlines()


def before_first_shuffle(df):
    lines = plan_of(df)
    return lines[max(i for i, line in enumerate(lines) if "Exchange" in line) + 1 :]


def test_repeats_are_removed_after_the_shuffle_only(spark, logs):
    assert not [line for line in before_first_shuffle(common.distinct_rows(read_feed(spark, logs))) if "Aggregate" in line]


def test_quality_counts_copies_after_the_shuffle_only(spark, logs):
    quality = ingest.log_quality_summary(read_feed(spark, logs), read_messages(spark, logs))
    assert not [line for line in before_first_shuffle(quality) if "Aggregate" in line]


def test_rows_are_gathered_by_day_in_bounded_parts(spark):
    """Three days of 100 rows, each delivered twice."""
    at = lambda d, i: dt.datetime(2025, 3, d, 9, 0, i % 60, i, tzinfo=dt.timezone.utc)
    rows = spark.createDataFrame([(i, 5, "view", at(d, i), 0, 1, 30, "iOS", "ads") for d in (1, 2, 3) for i in range(100)] * 2, FEED_SCHEMA)
    rows = rows.withColumn("event_date", common.utc_date("time"))
    got = common.distinct_by_day(rows, common.hash_part(FEED_SCHEMA.fieldNames(), 4), 3, 4)
    assert sum("Exchange" in line for line in plan_of(got)) == 1
    tasks = got.groupBy(F.spark_partition_id()).agg(F.count_distinct("event_date").alias("days"), F.count(F.lit(1)).alias("n")).collect()
    assert len(tasks) == 12 and {t.days for t in tasks} == {1} and sum(t.n for t in tasks) == 300


def test_many_days_are_gathered_without_sorting_before_the_shuffle(spark):
    """300 days of two rows, each delivered twice: more parts than a shuffle can write without sorting them first."""
    start = dt.datetime(2024, 1, 1, 9, tzinfo=dt.timezone.utc)
    rows = [(i, None, "view", start + dt.timedelta(days=d), 0, 1, 30, None, "ads") for d in range(300) for i in (1, 2)]
    rows = spark.createDataFrame(rows * 2, FEED_SCHEMA).withColumn("event_date", common.utc_date("time"))
    got = common.distinct_by_day(rows, common.hash_part(FEED_SCHEMA.fieldNames(), 2), 300, 2)
    assert got.rdd.getNumPartitions() <= 200
    assert not [line for line in plan_of(got) if "Aggregate" in line]
    assert got.count() == 600 and got.exceptAll(rows.distinct()).isEmpty()


def test_a_busy_day_is_stored_in_several_parts(spark, logs, tmp_path, monkeypatch):
    monkeypatch.setattr(common, "ROWS_PER_PART", 50)
    assert_same(activity_log.shared_activity_log(spark, logs, str(tmp_path)), duck(logs), act.SHARED_ACTIVITY_LOG_SQL)
    days = [d for d in os.listdir(tmp_path / "activity_log") if d.startswith("event_date=")]
    assert max(len(os.listdir(tmp_path / "activity_log" / d)) for d in days) > 1


def test_a_users_day_is_stored_in_one_part(spark, logs, tmp_path, monkeypatch):
    monkeypatch.setattr(common, "ROWS_PER_PART", 50)
    activity_log.shared_activity_log(spark, logs, str(tmp_path))
    stored = spark.read.parquet(f"{tmp_path}/activity_log")
    assert stored.select("part").distinct().count() > 1
    assert stored.select("event_date", "user_id", "part").distinct().count() == stored.select("event_date", "user_id").distinct().count()


def test_bands_read_a_stored_series(spark, logs):
    assert not [line for line in plan_of(alert_jobs.iqr_bands(spark, logs)) if "FileScan" in line]


def test_scores_read_a_stored_series(spark, logs):
    assert not [line for line in plan_of(metrics.metric_standardize(spark, logs)) if "FileScan" in line]


def test_ingestion_shuffles_rows_once(spark, logs, tmp_path, monkeypatch):
    plans, write = [], daily.storage.replace_partitions
    monkeypatch.setattr(daily.storage, "replace_partitions", lambda df, *a, **k: (plans.append((plan_of(df), k)), write(df, *a, **k)))
    daily.ingest_feed_actions(spark, logs, str(tmp_path))
    plan, how = plans[-1]
    assert sum("Exchange" in line for line in plan) == 1 and how == {"gathered": True}


def test_bucket_streams_keep_no_state_in_memory(spark, logs, tmp_path):
    for job in (jobs.stream_monitor_metrics, jobs.alert_stream):
        checkpoint = tmp_path / job.__name__
        job(spark, logs, out_dir=str(tmp_path / "out"), checkpoint=str(checkpoint))
        assert (checkpoint / "offsets").exists() and not (checkpoint / "state").exists()


def test_bands_need_no_python_workers(spark, logs):
    rules = alert_jobs.read_alert_rules(spark, logs)
    series = spark.range(9).selectExpr("'likes' AS metric", "timestamp_seconds(id * 900) AS ts", "double(id) AS value")
    assert not [line for line in plan_of(alert_jobs.an.alert_history(series, rules)) if "ExistingRDD" in line]


def test_units_of_a_segment_are_not_gathered_in_one_task(spark):
    units = spark.range(40).selectExpr("id % 4 AS experiment_id", "int(id % 2) AS exp_group", "id AS user_id", "1L AS likes", "2L AS views", "string(id % 3) AS dimension", "string(id % 5) AS segment")
    experiments = spark.range(4).selectExpr("id AS experiment_id", "0 AS group_a", "1 AS group_b", "int(id * 0) AS control_group")
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = plan_of(checks.experiment_segment_effects(units, experiments))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    # Only the results of the segments are joined by a shuffle, not their units.
    assert sum("SortMergeJoin" in line and "segment#" in line for line in plan) == 1


def test_daily_kpis_read_each_log_once(spark, logs, tmp_path, monkeypatch):
    plans, write = [], jobs.storage.replace_partitions
    monkeypatch.setattr(jobs.storage, "replace_partitions", lambda df, *a, **k: (plans.append(plan_of(df)), write(df, *a, **k)))
    jobs.stream_daily_kpis(spark, logs, out_dir=str(tmp_path))
    assert sum("FileScan" in line for line in plans[-1]) == 2


def test_slices_of_a_batch_with_all_days_need_no_search_for_later_days(spark, logs, tmp_path):
    jobs.stream_daily_kpis(spark, logs, out_dir=str(tmp_path))
    days = [dt.date(2025, 3, d) for d in (1, 2, 3, 4)]
    # No rows of the batch are given: the search would fail on them.
    jobs.update_slices(spark, str(tmp_path / "streams" / "daily_kpis"), days, None)

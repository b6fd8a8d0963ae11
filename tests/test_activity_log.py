import datetime as dt
import os

import pyarrow.parquet as pq
import pytest

from compare import  rows_of_spark
from feedlens.operators import etl
from feedlens.plans import activity_log, daily
from feedlens.sources import FEED_SCHEMA, MESSAGE_SCHEMA


def logs(spark, data, feed, messages):
    spark.createDataFrame(feed, FEED_SCHEMA).write.mode("overwrite").parquet(f"{data}/feed_actions.parquet")
    spark.createDataFrame(messages, MESSAGE_SCHEMA).write.mode("overwrite").parquet(f"{data}/message_actions.parquet")


def test_a_state_that_returns_gets_a_new_run(spark, tmp_path):
    """One made-up user changes the phone and changes back; another never reports anything."""
    at = lambda day, hour=9: dt.datetime(2025, 3, day, hour, tzinfo=dt.timezone.utc)
    feed = [(1, 5, "view", at(d), 0, 1, 30, os_, "ads") for d, os_ in [(1, "iOS"), (2, "iOS"), (4, "Android"), (7, "iOS"), (8, None)]]
    feed.append((2, 5, "view", at(3), None, None, None, None, None))
    logs(spark, tmp_path, feed, [(1, None, at(4, 8), 1, 30, "iOS", "ads")])
    rows = activity_log.user_attribute_history(spark, str(tmp_path), str(tmp_path / "out")).orderBy("user_id", "valid_from").collect()
    day = lambda n: dt.date(2025, 3, n)
    assert [(r.user_id, r.valid_from, r.valid_to, r.os) for r in rows] == [
        (1, day(1), day(3), "iOS"), (1, day(4), day(6), "Android"), (1, day(7), None, "iOS"), (2, day(3), None, None)
    ]


def test_backfill_clears_a_day_that_lost_its_activity(spark, tmp_path):
    """Made-up logs: the second delivery of the day keeps only a message without a receiver."""
    at = lambda day: dt.datetime(2025, 3, day, 9, tzinfo=dt.timezone.utc)
    view = lambda day: (1, 5, "view", at(day), 0, 1, 30, "iOS", "ads")
    out = str(tmp_path / "out")
    logs(spark, tmp_path, [view(1), view(2)], [(1, None, at(2), 1, 30, "iOS", "ads")])
    assert daily.user_slices_backfill(spark, str(tmp_path), out).select("event_date").distinct().count() == 2
    logs(spark, tmp_path, [view(1)], [(1, None, at(2), 1, 30, "iOS", "ads")])
    daily.user_slices_backfill(spark, str(tmp_path), out)
    stored = spark.read.schema(etl.SLICE_SCHEMA).parquet(os.path.join(out, "user_slices"))
    assert {r[0] for r in rows_of_spark(stored, ["event_date"])} == {dt.date(2025, 3, 1)}


def test_empty_logs(spark, tmp_path):
    logs(spark, tmp_path, [], [])
    out = str(tmp_path / "out")
    assert activity_log.shared_activity_log(spark, str(tmp_path), out).count() == 0
    assert activity_log.user_attribute_history(spark, str(tmp_path), out).count() == 0
    assert daily.user_slices_backfill(spark, str(tmp_path), out).count() == 0

import os

import pyarrow.parquet as pq
import pytest

from compare import rows_of_spark
from feedlens.operators import anomaly as an
from feedlens.operators import etl
from feedlens.plans import alert_jobs, daily
from feedlens.sources import read_feed, read_messages
from feedlens.streaming import jobs

CHUNKS = 4


def _write_chunks(src: str, dst: str, name: str, upto: int):
    """Split a table into CHUNKS files in stored (arrival) order; keep chunks [0, upto)."""
    table = pq.read_table(f"{src}/{name}.parquet")
    folder = os.path.join(dst, f"{name}.parquet")
    os.makedirs(folder, exist_ok=True)
    size = -(-table.num_rows // CHUNKS)
    for i in range(upto):
        path = os.path.join(folder, f"part-{i:03d}.parquet")
        if not os.path.exists(path):
            pq.write_table(table.slice(i * size, size), path)
            os.utime(path, (1_700_000_000 + i, 1_700_000_000 + i))


def _copy_config(src, dst):
    for name in ["alert_rules"]:
        pq.write_table(pq.read_table(f"{src}/{name}.parquet"), os.path.join(dst, f"{name}.parquet"))


@pytest.fixture()
def staged(tmp_path, odd):
    src = odd
    data = tmp_path / "in"
    data.mkdir()
    _copy_config(src, str(data))

    def stage(upto):
        for name in ["feed_actions", "message_actions"]:
            _write_chunks(src, str(data), name, upto)
        return str(data)

    return stage


def _run_twice(staged, tmp_path, job):
    """Process the first half, stop, add the rest and resume from the same checkpoint."""
    out, cp = str(tmp_path / "out"), str(tmp_path / "cp")
    first = job(staged(2), out_dir=out, checkpoint=cp, max_files=1)
    first.count()
    return job(staged(CHUNKS), out_dir=out, checkpoint=cp, max_files=1)


def test_stream_ingest_equals_batch(spark, staged, tmp_path, odd):
    got = _run_twice(staged, tmp_path, lambda d, **kw: jobs.stream_ingest_feed_actions(spark, d, **kw))
    want = daily.ingest_feed_actions(spark, odd, out_dir=str(tmp_path / "batch"))
    cols = want.columns
    assert rows_of_spark(got, cols) == rows_of_spark(want, cols)


def test_stream_ingest_messages_equals_batch(spark, staged, tmp_path, odd):
    got = _run_twice(staged, tmp_path, lambda d, **kw: jobs.stream_ingest_message_actions(spark, d, **kw))
    want = daily.ingest_message_actions(spark, odd, out_dir=str(tmp_path / "batch"))
    cols = want.columns
    assert rows_of_spark(got, cols) == rows_of_spark(want, cols)


def test_stream_monitor_and_alerts_equal_batch(spark, staged, tmp_path, odd):
    got = _run_twice(staged, tmp_path, lambda d, **kw: jobs.alert_stream(spark, d, **kw))
    want = alert_jobs.alert_history(spark, odd)
    assert rows_of_spark(got, want.columns) == rows_of_spark(want, want.columns)
    buckets = jobs.stream_monitor_metrics(spark, staged(CHUNKS), out_dir=str(tmp_path / "out2"), checkpoint=str(tmp_path / "cp2"), max_files=2)
    batch = alert_jobs.monitor_metrics_15min(spark, odd)
    assert rows_of_spark(buckets, batch.columns) == rows_of_spark(batch, batch.columns)


def test_stream_daily_kpis_equal_batch(spark, staged, tmp_path, odd):
    got = _run_twice(staged, tmp_path, lambda d, **kw: jobs.stream_daily_kpis(spark, d, **kw))
    from feedlens.operators import engagement as eng

    feed, msgs = read_feed(spark, odd), read_messages(spark, odd)
    users = {r["event_date"]: r for r in eng.dau_by_product(feed, msgs).collect()}
    vol = {(r[0], r[1]): r[2] for r in eng.action_volume_daily(feed, msgs).collect()}
    rows = got.collect()
    assert {r["event_date"] for r in rows} == set(users)
    for r in rows:
        assert r["feed_users"] == users[r["event_date"]]["feed_users"]
        assert r["messenger_users"] == users[r["event_date"]]["messenger_users"]
        assert r["likes"] + r["views"] == vol.get((r["event_date"], "feed"), 0)
        assert r["messages_sent"] == vol.get((r["event_date"], "messenger"), 0)


def test_incremental_slices_equal_backfill(spark, staged, tmp_path, odd):
    got = _run_twice(staged, tmp_path, lambda d, **kw: jobs.incremental_slices_update(spark, d, **kw))
    want = etl.dimension_slices(etl.user_activity_daily(read_feed(spark, odd), read_messages(spark, odd)))
    cols = want.columns
    assert rows_of_spark(got, cols) == rows_of_spark(want, cols)


def test_batch_replayed_after_a_failure_writes_nothing_twice(spark, staged, tmp_path, odd):
    out, cp = str(tmp_path / "out"), str(tmp_path / "cp")
    calls = {"n": 0}

    def failing_once(session, folder, dates):
        jobs.update_daily_kpis(session, folder, dates)
        calls["n"] += 1
        if calls["n"] == 2:
            # A failure made up for the test: the batch's rows are stored, its offsets not committed.
            raise RuntimeError("lost after the store was written")

    data = staged(CHUNKS)
    first = jobs.start_derived(spark, data, "kpis", failing_once, out, cp, max_files=1)
    with pytest.raises(Exception):
        first.awaitTermination()
    again = jobs.start_derived(spark, data, "kpis", jobs.update_daily_kpis, out, cp, max_files=1)
    again.awaitTermination()
    stored = spark.read.parquet(f"{out}/streams/kpis/feed_rows")
    assert stored.count() == stored.dropDuplicates().count() == read_feed(spark, odd).dropDuplicates().count()
    from feedlens.operators import engagement as eng

    kpis = {r["event_date"]: r for r in spark.read.parquet(f"{out}/streams/kpis/daily_kpis").collect()}
    users = {r["event_date"]: r for r in eng.dau_by_product(read_feed(spark, odd), read_messages(spark, odd)).collect()}
    assert set(kpis) == set(users)
    assert all(kpis[d]["feed_users"] == users[d]["feed_users"] for d in users)


def test_bucket_metrics_survive_a_batch_that_fails_after_storing_its_changes(spark, staged, tmp_path, odd, monkeypatch):
    out, cp = str(tmp_path / "out"), str(tmp_path / "cp")
    data = staged(CHUNKS)
    buckets, calls = jobs._buckets, {"n": 0}

    def failing_once(changes):
        calls["n"] += 1
        if calls["n"] == 2:
            # A failure made up for the test: the changes are stored, the batch is not committed.
            raise RuntimeError("lost after the changes were written")
        return buckets(changes)

    monkeypatch.setattr(jobs, "_buckets", failing_once)
    with pytest.raises(Exception):
        jobs.stream_monitor_metrics(spark, data, out_dir=out, checkpoint=cp, max_files=1)
    got = jobs.stream_monitor_metrics(spark, data, out_dir=out, checkpoint=cp, max_files=1)
    want = alert_jobs.monitor_metrics_15min(spark, odd)
    assert rows_of_spark(got, want.columns) == rows_of_spark(want, want.columns)


def test_a_running_alert_stream_waits_for_the_latest_bucket(spark, odd, tmp_path):
    from feedlens.sources import read_alert_rules

    metrics = alert_jobs.monitor_metrics_15min(spark, odd)
    last = metrics.agg({"ts": "max"}).first()[0]
    metrics.write.partitionBy("event_date").parquet(str(tmp_path / "monitor_metrics"))
    rules = read_alert_rules(spark, odd)
    found = {}
    for ends in (True, False):
        jobs._store_alerts(spark, str(tmp_path), rules, input_ends=ends)
        found[ends] = rows_of_spark(spark.read.schema(jobs.ALERT_SCHEMA).parquet(str(tmp_path / "alerts")), ["metric", "ts"])
    assert found[False] == [r for r in found[True] if r[1] < last]


def test_a_late_row_rewrites_only_days_of_its_own_user(spark, tmp_path):
    """Users and times are made up: user 1 reports late for day 2, user 2 only for day 5."""
    import datetime as dt

    from feedlens.sources import FEED_SCHEMA

    day = lambda n: dt.datetime(2025, 3, n, 12, tzinfo=dt.timezone.utc)
    row = lambda user, n: (user, 7, "view", day(n), 0, 1, 30, "iOS", "ads")
    data = tmp_path / "in"
    spark.createDataFrame([], read_messages(spark, os.path.join(os.environ["TEST_DATA_DIR"], "odd")).schema).write.parquet(str(data / "message_actions.parquet"))
    run = lambda: jobs.incremental_slices_update(spark, str(data), out_dir=str(tmp_path / "out")).count()
    put = lambda rows: spark.createDataFrame(rows, FEED_SCHEMA).coalesce(1).write.mode("append").parquet(str(data / "feed_actions.parquet"))
    put([row(1, 3), row(1, 6), row(2, 4)])
    run()
    slices = tmp_path / "out" / "streams" / "slices" / "slices"
    files = lambda: {p.name: sorted(f.name for f in p.glob("*.parquet")) for p in slices.glob("event_date=*")}
    before = files()
    put([row(1, 5), row(2, 8)])
    run()
    after = files()
    changed = {d for d in after if before.get(d) != after[d]}
    assert changed == {f"event_date=2025-03-0{n}" for n in (5, 6, 8)}

"""Continuous jobs: clean ingestion, 15-minute metrics, alerts, daily KPIs and slice upkeep.

``start_*`` functions start a streaming query and return it; the ``(spark, data_dir)`` functions
run the query until the available input is processed (``availableNow``) and return the stored
table. Checkpoints and tables live in the output folder, named after the input, so
a later session resumes instead of starting over.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlens import storage
from feedlens.operators import anomaly as an
from feedlens.operators import etl
from feedlens.operators.common import is_like, is_view
from feedlens.operators.ingest import clean_feed, clean_messages
from feedlens.functions.timecols import utc_date
from feedlens.sources import FEED_SCHEMA, MESSAGE_SCHEMA, read_alert_rules
from feedlens.streaming.store import (
    STORED_FEED_SCHEMA,
    STORED_MESSAGE_SCHEMA,
    append_distinct,
    both_logs_stream,
    log_stream,
    split_logs,
)


def _locations(spark: SparkSession, data_dir: str, job: str, out_dir: str | None, checkpoint: str | None):
    out = (out_dir or storage.output_dir(spark, data_dir)).rstrip("/") + f"/streams/{job}"
    # Progress is kept beside the tables it describes, on a path that a new session finds again.
    cp = checkpoint or f"{out}/_checkpoint"
    return out, cp


def _run(query) -> None:
    query.awaitTermination()


def _trigger(writer, available_now: bool):
    return writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")


# Clean ingestion ---------------------------------------------------------------------------------


def start_ingest(
    spark: SparkSession,
    data_dir: str,
    log: str,
    out_dir: str | None = None,
    checkpoint: str | None = None,
    max_files: int | None = None,
    available_now: bool = True,
):
    """Stream one log into its validated, de-duplicated, day-partitioned table."""
    name, schema, stored, clean = (
        ("feed_actions", FEED_SCHEMA, STORED_FEED_SCHEMA, clean_feed)
        if log == "feed"
        else ("message_actions", MESSAGE_SCHEMA, STORED_MESSAGE_SCHEMA, clean_messages)
    )
    out, cp = _locations(spark, data_dir, f"ingest_{name}", out_dir, checkpoint)

    def batch(df: DataFrame, batch_id: int) -> None:
        df.persist()
        good, bad = clean(df)
        storage.replace_partitions(bad.withColumn("batch_id", F.lit(batch_id)), f"{out}/quarantine", ["batch_id"])
        append_distinct(spark, good, f"{out}/table", stored)
        df.unpersist()

    stream = log_stream(spark, data_dir, name, schema, max_files)
    return _trigger(stream.writeStream.foreachBatch(batch).option("checkpointLocation", cp), available_now).start()


def _ingest_table(spark, data_dir, log, out_dir=None, checkpoint=None, max_files=None) -> DataFrame:
    _run(start_ingest(spark, data_dir, log, out_dir, checkpoint, max_files))
    out, _ = _locations(spark, data_dir, f"ingest_{'feed_actions' if log == 'feed' else 'message_actions'}", out_dir, checkpoint)
    schema = STORED_FEED_SCHEMA if log == "feed" else STORED_MESSAGE_SCHEMA
    return storage.read_table(spark, f"{out}/table", schema)


def stream_ingest_feed_actions(spark: SparkSession, data_dir: str, out_dir: str | None = None, checkpoint: str | None = None, max_files: int | None = None) -> DataFrame:
    return _ingest_table(spark, data_dir, "feed", out_dir, checkpoint, max_files)


def stream_ingest_message_actions(spark: SparkSession, data_dir: str, out_dir: str | None = None, checkpoint: str | None = None, max_files: int | None = None) -> DataFrame:
    return _ingest_table(spark, data_dir, "messages", out_dir, checkpoint, max_files)


# Bucket metrics and alerts ------------------------------------------------------------------------

MONITOR_SCHEMA = "ts timestamp, hm string, feed_users bigint, likes bigint, views bigint, ctr double, message_users bigint, messages_sent bigint, event_date date"
ALERT_SCHEMA = "metric string, ts timestamp, value double, low double, up double, deviation double"


def _buckets(logs: tuple[DataFrame, DataFrame]) -> DataFrame:
    """Bucket rows of whole days from the stored rows of both logs."""
    return an.monitor_metrics(*logs)


def start_monitor(
    spark: SparkSession,
    data_dir: str,
    job: str = "monitor_metrics",
    rules: DataFrame | None = None,
    out_dir: str | None = None,
    checkpoint: str | None = None,
    max_files: int | None = None,
    available_now: bool = True,
):
    """Keep the 15-minute metrics, and with ``rules`` the alerts, current from both logs.

    A batch adds the rows that are new to a table on shared storage and replaces the buckets of the days they
    belong to, so memory does not grow with the log, rows count however late they are, and a batch that runs again
    after a failure changes nothing.
    """
    out, cp = _locations(spark, data_dir, job, out_dir, checkpoint)

    def batch(new: DataFrame, batch_id: int) -> None:
        days = _store_rows(spark, new, out)
        if days:
            storage.replace_partitions(_buckets(_stored_rows(spark, out, days)), f"{out}/monitor_metrics", ["event_date"])
        if rules is not None:
            _store_alerts(spark, out, rules, input_ends=available_now)

    stream = both_logs_stream(spark, data_dir, max_files)
    return _trigger(stream.writeStream.foreachBatch(batch).option("checkpointLocation", cp), available_now).start()


def _store_alerts(spark: SparkSession, out: str, rules: DataFrame, input_ends: bool) -> None:
    """Alerts of all closed buckets. In a continuous run the latest bucket still fills, and a partial
    count would look like an outage, so it waits; at the end of the input every bucket is closed.

    The bucket series is small (one row per 15 minutes) and a late row can change the bands of later
    buckets, so the alert table is rebuilt from the whole series.
    """
    metrics = spark.read.schema(MONITOR_SCHEMA).parquet(f"{out}/monitor_metrics")
    if not input_ends:
        metrics = metrics.where(F.col("ts") < metrics.agg(F.max("ts")).first()[0])
    an.alert_history(an.metric_series(metrics), rules).write.mode("overwrite").parquet(f"{out}/alerts")


def stream_monitor_metrics(spark: SparkSession, data_dir: str, out_dir: str | None = None, checkpoint: str | None = None, max_files: int | None = None) -> DataFrame:
    _run(start_monitor(spark, data_dir, "monitor_metrics", None, out_dir, checkpoint, max_files))
    out, _ = _locations(spark, data_dir, "monitor_metrics", out_dir, checkpoint)
    t = spark.read.schema(MONITOR_SCHEMA).parquet(f"{out}/monitor_metrics")
    return t.select("ts", "event_date", "hm", "feed_users", "likes", "views", "ctr", "message_users", "messages_sent")


def alert_stream(spark: SparkSession, data_dir: str, out_dir: str | None = None, checkpoint: str | None = None, max_files: int | None = None) -> DataFrame:
    rules = read_alert_rules(spark, data_dir)
    _run(start_monitor(spark, data_dir, "alert_stream", rules, out_dir, checkpoint, max_files))
    out, _ = _locations(spark, data_dir, "alert_stream", out_dir, checkpoint)
    return spark.read.schema(ALERT_SCHEMA).parquet(f"{out}/alerts")


# Derived tables over both logs --------------------------------------------------------------------

Updater = Callable[[SparkSession, str, list], None]


def _store_rows(spark: SparkSession, batch: DataFrame, out: str) -> list:
    """Add the batch's rows that ``out`` does not hold yet; return the dates of all its rows in order."""
    feed, msgs = split_logs(batch)
    # A batch is read from its files again for every step, so one step counts the rows of both logs.
    counts: dict[str, dict] = {"feed": {}, "messages": {}}
    for r in batch.groupBy("log", utc_date("time").alias("day")).count().collect():
        counts[r["log"]][r["day"]] = r["count"]
    days = set(append_distinct(spark, feed, f"{out}/feed_rows", STORED_FEED_SCHEMA, counts["feed"]))
    days |= set(append_distinct(spark, msgs, f"{out}/message_rows", STORED_MESSAGE_SCHEMA, counts["messages"]))
    return sorted(d for d in days if d is not None)


def _stored_rows(spark: SparkSession, out: str, dates: list | None = None, upto=None, after=None):
    """Stored distinct rows of both logs, pruned to date partitions by ``dates``, ``upto``, ``after``. They keep
    their ``event_date``, which tells operators that nothing repeats."""
    feed_path, msg_path = f"{out}/feed_rows", f"{out}/message_rows"
    feed = storage.read_table(spark, feed_path, STORED_FEED_SCHEMA) if storage.path_exists(spark, feed_path) else spark.createDataFrame([], STORED_FEED_SCHEMA)
    msgs = storage.read_table(spark, msg_path, STORED_MESSAGE_SCHEMA) if storage.path_exists(spark, msg_path) else spark.createDataFrame([], STORED_MESSAGE_SCHEMA)
    if dates is not None:
        feed, msgs = feed.where(F.col("event_date").isin(dates)), msgs.where(F.col("event_date").isin(dates))
    if upto is not None:
        feed, msgs = feed.where(F.col("event_date") <= F.lit(upto)), msgs.where(F.col("event_date") <= F.lit(upto))
    if after is not None:
        feed, msgs = feed.where(F.col("event_date") > F.lit(after)), msgs.where(F.col("event_date") > F.lit(after))
    return feed, msgs


def update_daily_kpis(spark: SparkSession, out: str, dates: list) -> None:
    """Recompute users and action counts of the touched dates and replace those partitions."""
    feed, msgs = _stored_rows(spark, out, dates)
    zero, one = F.lit(0), F.lit(1)
    measures = ["feed_users", "messenger_users", "likes", "views", "messages_sent"]
    count = lambda condition: F.when(condition, one).otherwise(zero)
    in_feed = [one, zero, count(is_like()), count(is_view()), zero]
    in_messenger = [zero, one, zero, zero, count(F.col("receiver_id").isNotNull())]
    rows = [log.select("event_date", "user_id", *[v.alias(m) for m, v in zip(measures, values)]) for log, values in ((feed, in_feed), (msgs, in_messenger))]
    # Stored rows are distinct, so one row per user and day gives the users and the counts alike.
    users = rows[0].unionByName(rows[1]).groupBy("event_date", "user_id").agg(
        *[F.max(m).alias(m) for m in measures[:2]], *[F.sum(m).alias(m) for m in measures[2:]]
    )
    kpis = users.groupBy("event_date").agg(*[F.sum(m).cast("long").alias(m) for m in measures])
    storage.replace_partitions(kpis, f"{out}/daily_kpis", ["event_date"])


def update_slices(spark: SparkSession, out: str, dates: list, batch_days: DataFrame) -> None:
    """Recompute the slices of the touched dates, and of later dates on which a user is active whose
    attributes the batch can have changed: after that user's own earliest date in the batch."""
    # Only days outside the batch are in question; mostly there are none, and no row needs to be read.
    feed, msgs = [log.where(~F.col("event_date").isin(dates)) for log in _stored_rows(spark, out, after=min(dates))]
    days = sorted(dates)
    if not feed.select("event_date").unionByName(msgs.select("event_date")).isEmpty():
        earliest = batch_days.groupBy("user_id").agg(F.min("event_date").alias("earliest"))
        active = (
            feed.select("user_id", "event_date")
            .unionByName(msgs.select("user_id", "event_date"))
            .unionByName(msgs.select(F.col("receiver_id").alias("user_id"), "event_date"))
            .join(earliest, "user_id")
            .where(F.col("event_date") > F.col("earliest"))
            .select("event_date")
            .distinct()
        )
        days = sorted({*dates, *(r[0] for r in active.collect())})
    feed, msgs = _stored_rows(spark, out, upto=max(days))
    slices = etl.dimension_slices(etl.user_activity_daily(feed, msgs, days))
    storage.replace_partitions(slices, f"{out}/slices", ["event_date"])


def start_derived(
    spark: SparkSession,
    data_dir: str,
    job: str,
    updater: Updater,
    out_dir: str | None = None,
    checkpoint: str | None = None,
    max_files: int | None = None,
    available_now: bool = True,
    pass_user_days: bool = False,
):
    """Stream both logs into the distinct-row store and run ``updater`` on the touched dates."""
    out, cp = _locations(spark, data_dir, job, out_dir, checkpoint)

    def batch(df: DataFrame, batch_id: int) -> None:
        touched = _store_rows(spark, df, out)
        if touched:
            if pass_user_days:
                feed, msgs = split_logs(df)
                rows = feed.select("user_id", "time").unionByName(msgs.select("user_id", "time"))
                updater(spark, out, touched, rows.select("user_id", utc_date("time").alias("event_date")))
            else:
                updater(spark, out, touched)

    stream = both_logs_stream(spark, data_dir, max_files)
    return _trigger(stream.writeStream.foreachBatch(batch).option("checkpointLocation", cp), available_now).start()


def stream_daily_kpis(spark: SparkSession, data_dir: str, out_dir: str | None = None, checkpoint: str | None = None, max_files: int | None = None) -> DataFrame:
    _run(start_derived(spark, data_dir, "daily_kpis", update_daily_kpis, out_dir, checkpoint, max_files))
    out, _ = _locations(spark, data_dir, "daily_kpis", out_dir, checkpoint)
    return spark.read.schema(
        "feed_users bigint, messenger_users bigint, likes bigint, views bigint, messages_sent bigint, event_date date"
    ).parquet(f"{out}/daily_kpis").select("event_date", "feed_users", "messenger_users", "likes", "views", "messages_sent")


def incremental_slices_update(spark: SparkSession, data_dir: str, out_dir: str | None = None, checkpoint: str | None = None, max_files: int | None = None) -> DataFrame:
    _run(start_derived(spark, data_dir, "slices", update_slices, out_dir, checkpoint, max_files, pass_user_days=True))
    out, _ = _locations(spark, data_dir, "slices", out_dir, checkpoint)
    return storage.read_table(spark, f"{out}/slices", etl.SLICE_SCHEMA)

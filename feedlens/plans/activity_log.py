"""Tables that other jobs read instead of the raw logs: the shared activity log and, built from it, the
attribute history of every user.

Both are brought up to date before they are read. The files of the raw logs that the shared log holds are
listed beside it, so a nightly run reads only files that arrived since; when a file that was read has
changed or gone, the table is built anew.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedlens import storage
from feedlens.operators import activity as act
from feedlens.operators import history as hist
from feedlens.operators.common import day_parts, distinct_by_day
from feedlens.sources import FEED_SCHEMA, MESSAGE_SCHEMA, read_feed, read_messages, table_path

LOGS = {"feed_actions": FEED_SCHEMA, "message_actions": MESSAGE_SCHEMA}
INPUTS_SCHEMA = "log string, path string, length bigint, modificationTime timestamp, parts int"
FILE_KEY = ["log", "path", "length", "modificationTime"]
STORED_SCHEMA = T.StructType([*act.ACTIVITY_SCHEMA.fields, T.StructField("part", T.IntegerType())])


def _root(spark: SparkSession, data_dir: str, out_dir: str | None) -> str:
    return (out_dir or storage.output_dir(spark, data_dir)).rstrip("/")


def _input_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Names, lengths and times of the raw logs' files; their content is not read."""
    parts = [
        spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(table_path(data_dir, log)).select(F.lit(log).alias("log"), "path", "length", "modificationTime")
        for log in LOGS
    ]
    return parts[0].unionByName(parts[1])


def _build(spark: SparkSession, data_dir: str, files: DataFrame, path: str) -> None:
    feed, messages = read_feed(spark, data_dir), read_messages(spark, data_dir)
    days, parts = day_parts(feed.select("time").unionByName(messages.select("time")))
    rows = act.unified_rows(feed, messages).withColumn("part", act.row_part(parts))
    distinct = distinct_by_day(rows, F.col("part"), days, parts)
    distinct.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy("event_date", "part").parquet(path)
    files.withColumn("parts", F.lit(parts)).coalesce(1).write.mode("overwrite").parquet(f"{path}_files")


def _extend(spark: SparkSession, new_files: list, path: str) -> None:
    """Add the rows of new files that the table does not hold yet. Only the buckets of the days that
    they belong to are read; running it again after a failure adds nothing twice."""
    parts = new_files[0]["parts"]
    feed, messages = [
        spark.read.schema(schema).parquet(*paths) if (paths := [f["path"] for f in new_files if f["log"] == log]) else spark.createDataFrame([], schema)
        for log, schema in LOGS.items()
    ]
    rows = act.unified_rows(feed, messages).withColumn("part", act.row_part(parts)).dropDuplicates()
    storage.checkpoint_dir(spark)
    rows = rows.checkpoint(eager=True)
    touched = rows.select("event_date", "part").distinct()
    stored = spark.read.schema(STORED_SCHEMA).parquet(path).join(F.broadcast(touched), ["event_date", "part"], "left_semi")
    same = [F.col(f"n.{c}").eqNullSafe(F.col(f"s.{c}")) for c in STORED_SCHEMA.fieldNames()]
    fresh = rows.alias("n").join(stored.alias("s"), same, "left_anti")
    fresh.repartition("event_date", "part").write.mode("append").partitionBy("event_date", "part").parquet(path)
    spark.createDataFrame([tuple(f) for f in new_files], INPUTS_SCHEMA).coalesce(1).write.mode("append").parquet(f"{path}_files")


def refresh_activity_log(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> str:
    """Bring the shared log of ``data_dir`` up to date with the raw logs and return its path."""
    path = f"{_root(spark, data_dir, out_dir)}/activity_log"
    files = _input_files(spark, data_dir)
    if not storage.path_exists(spark, f"{path}_files/_SUCCESS"):
        _build(spark, data_dir, files, path)
        return path
    known = spark.read.schema(INPUTS_SCHEMA).parquet(f"{path}_files")
    both = files.withColumn("now", F.lit(True)).join(known.withColumn("before", F.lit(True)), FILE_KEY, "full")
    differing = both.where("now IS NULL OR before IS NULL")
    if differing.where("now IS NULL").limit(1).count():
        _build(spark, data_dir, files, path)
        return path
    new = differing.select(*FILE_KEY).collect()
    if new:
        parts = known.agg(F.max("parts")).first()[0]
        _extend(spark, [T.Row(*FILE_KEY, "parts")(*f, parts) for f in new], path)
    return path


def shared_activity_log(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The distinct rows of both logs, stored by day for all other jobs to read."""
    path = refresh_activity_log(spark, data_dir, out_dir)
    return spark.read.schema(STORED_SCHEMA).parquet(path).select(*act.ACTIVITY_COLUMNS)


def shared_logs(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> tuple[DataFrame, DataFrame]:
    """Feed and messenger rows from the shared log, each distinct and with its ``event_date``."""
    activity = shared_activity_log(spark, data_dir, out_dir)
    return act.feed_rows(activity), act.message_rows(activity)


def user_attribute_history(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every user's attributes with the dates they were valid, stored once per state of the logs."""
    path = f"{_root(spark, data_dir, out_dir)}/user_attribute_history"
    feed, messages = shared_logs(spark, data_dir, out_dir)
    state = _input_files(spark, data_dir).agg(F.sum(F.xxhash64(*FILE_KEY).cast("decimal(38,0)"))).first()[0]
    version = f"{path}/inputs={state}"
    if not storage.path_exists(spark, version) or not storage.path_exists(spark, f"{path}/_SUCCESS"):
        rows = hist.attribute_history([feed, messages]).withColumn("inputs", F.lit(str(state)))
        rows.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy("inputs").parquet(path)
    return spark.read.schema(hist.HISTORY_SCHEMA).parquet(path).select(*hist.HISTORY_SCHEMA.fieldNames())

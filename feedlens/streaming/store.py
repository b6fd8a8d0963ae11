"""Stream sources over the log tables and the idempotent per-batch writes."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedlens import storage
from feedlens.functions.timecols import utc_date
from feedlens.operators.common import ROWS_PER_PART, distinct_by_day, hash_part
from feedlens.sources import FEED_SCHEMA, MESSAGE_SCHEMA

FEED_COLUMNS = FEED_SCHEMA.fieldNames()
MESSAGE_COLUMNS = MESSAGE_SCHEMA.fieldNames()
STORED_FEED_SCHEMA = T.StructType([*FEED_SCHEMA.fields, T.StructField("event_date", T.DateType())])
STORED_MESSAGE_SCHEMA = T.StructType([*MESSAGE_SCHEMA.fields, T.StructField("event_date", T.DateType())])


def log_stream(spark: SparkSession, data_dir: str, name: str, schema: T.StructType, max_files: int | None = None) -> DataFrame:
    """A file stream over table ``name`` of ``data_dir``: a folder of Parquet files or one file."""
    path = f"{data_dir.rstrip('/')}/{name}.parquet"
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", int(max_files))
    if storage.is_directory(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(data_dir)


def both_logs_stream(spark: SparkSession, data_dir: str, max_files: int | None = None) -> DataFrame:
    """Feed and message rows in one stream, tagged by ``log`` ('feed' or 'messages')."""
    feed = log_stream(spark, data_dir, "feed_actions", FEED_SCHEMA, max_files).withColumn("log", F.lit("feed"))
    msgs = log_stream(spark, data_dir, "message_actions", MESSAGE_SCHEMA, max_files).withColumn("log", F.lit("messages"))
    return feed.unionByName(msgs, allowMissingColumns=True)


def split_logs(batch: DataFrame) -> tuple[DataFrame, DataFrame]:
    feed = batch.where(F.col("log") == "feed").select(*FEED_COLUMNS)
    msgs = batch.where(F.col("log") == "messages").select(*MESSAGE_COLUMNS)
    return feed, msgs


def append_distinct(spark: SparkSession, rows: DataFrame, path: str, schema: T.StructType, per_day: dict | None = None) -> list:
    """Append the rows of ``rows`` that ``path`` does not hold yet; return the dates they touch.

    ``per_day`` has the number of rows of each date, if the caller knows it; else they are counted here.

    Copies already stored (from an earlier batch, or from this batch's own earlier attempt) are removed by a
    null-safe anti-join against the stored partitions of the touched dates only, copies inside the batch while its
    rows are gathered by day for writing.
    """
    cols = [f.name for f in schema.fields if f.name != "event_date"]
    rows = rows.select(*cols).withColumn("event_date", utc_date("time"))
    if per_day is None:
        per_day = {r[0]: r[1] for r in rows.groupBy("event_date").count().collect()}
    if not per_day:
        return []
    if storage.path_exists(spark, path):
        stored = storage.read_table(spark, path, schema).where(F.col("event_date").isin(list(per_day)))
        cond = [F.col(f"n.{c}").eqNullSafe(F.col(f"s.{c}")) for c in [*cols, "event_date"]]
        rows = rows.alias("n").join(stored.alias("s"), cond, "left_anti")
    parts = math.ceil(max(per_day.values()) / ROWS_PER_PART)
    rows = distinct_by_day(rows, hash_part(cols, parts), len(per_day), parts)
    rows.select(*schema.fieldNames()).write.mode("append").partitionBy("event_date").parquet(path)
    return list(per_day)

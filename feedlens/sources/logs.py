"""Explicit schemas and readers for the app's logs and configuration tables.

Every table is read with a declared schema, never an inferred one, so a job fails loudly when an
upstream type changes. Readers return plain DataFrames: filters and projections applied later are
pushed into the Parquet scan by Catalyst.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

FEED_SCHEMA = T.StructType(
    [
        T.StructField("user_id", T.LongType()),
        T.StructField("post_id", T.LongType()),
        T.StructField("action", T.StringType()),
        T.StructField("time", T.TimestampType()),
        T.StructField("exp_group", T.IntegerType()),
        T.StructField("gender", T.IntegerType()),
        T.StructField("age", T.IntegerType()),
        T.StructField("os", T.StringType()),
        T.StructField("source", T.StringType()),
    ]
)

MESSAGE_SCHEMA = T.StructType(
    [
        T.StructField("user_id", T.LongType()),
        T.StructField("receiver_id", T.LongType()),
        T.StructField("time", T.TimestampType()),
        T.StructField("gender", T.IntegerType()),
        T.StructField("age", T.IntegerType()),
        T.StructField("os", T.StringType()),
        T.StructField("source", T.StringType()),
    ]
)

EXPERIMENTS_SCHEMA = T.StructType(
    [
        T.StructField("experiment_id", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("kind", T.StringType()),
        T.StructField("start_date", T.DateType()),
        T.StructField("end_date", T.DateType()),
        T.StructField("group_a", T.IntegerType()),
        T.StructField("group_b", T.IntegerType()),
        T.StructField("control_group", T.IntegerType()),
        T.StructField("description", T.StringType()),
    ]
)

ALERT_RULES_SCHEMA = T.StructType(
    [
        T.StructField("metric", T.StringType()),
        T.StructField("method", T.StringType()),
        T.StructField("window_n", T.IntegerType()),
        T.StructField("width", T.DoubleType()),
    ]
)

IMPACT_WINDOWS_SCHEMA = T.StructType(
    [
        T.StructField("window_id", T.LongType()),
        T.StructField("study", T.StringType()),
        T.StructField("metric", T.StringType()),
        T.StructField("pre_start", T.DateType()),
        T.StructField("pre_end", T.DateType()),
        T.StructField("post_start", T.DateType()),
        T.StructField("post_end", T.DateType()),
        T.StructField("season", T.IntegerType()),
    ]
)


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def _read(spark: SparkSession, data_dir: str, name: str, schema: T.StructType) -> DataFrame:
    return spark.read.schema(schema).parquet(table_path(data_dir, name))


def read_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """The feed log: one row per view or like, in arrival order, repeats and late rows included."""
    return _read(spark, data_dir, "feed_actions", FEED_SCHEMA)


def read_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The messenger log: one row per message sent."""
    return _read(spark, data_dir, "message_actions", MESSAGE_SCHEMA)


def read_experiments(spark: SparkSession, data_dir: str) -> DataFrame:
    return _read(spark, data_dir, "experiments", EXPERIMENTS_SCHEMA)


def read_alert_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    return _read(spark, data_dir, "alert_rules", ALERT_RULES_SCHEMA)


def read_impact_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    return _read(spark, data_dir, "impact_windows", IMPACT_WINDOWS_SCHEMA)

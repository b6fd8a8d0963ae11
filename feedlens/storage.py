"""Where jobs keep what they store: output tables and checkpoints.

Jobs never invent machine-local folders. Output tables go under ``feedlens.storage.dir`` when the
session sets it, else under the session's SQL warehouse, which on a cluster is shared storage.
Checkpoints go to the session's ``spark.checkpoint.dir``; only when that is unset (a local run
or a test) is a folder under the storage root chosen and registered.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import SparkSession


def storage_root(spark: SparkSession) -> str:
    root = spark.conf.get("feedlens.storage.dir", None) or spark.conf.get("spark.sql.warehouse.dir")
    return root.rstrip("/")


def dataset_tag(data_dir: str) -> str:
    """A short stable name for an input folder, so outputs of different inputs never mix."""
    clean = data_dir.rstrip("/")
    base = clean.rsplit("/", 1)[-1] or "data"
    return f"{base}-{hashlib.sha1(clean.encode()).hexdigest()[:10]}"


def output_dir(spark: SparkSession, data_dir: str) -> str:
    """Default folder for the tables a job stores when it reads ``data_dir``."""
    return f"{storage_root(spark)}/feedlens/{dataset_tag(data_dir)}"


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session, registering one only when none is set."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir")
    target = configured or f"{storage_root(spark)}/feedlens/_checkpoints"
    sc.setCheckpointDir(target)
    return (sc.getCheckpointDir() or target).rstrip("/")


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def ensure_table(spark: SparkSession, path: str, schema, partition_by: list[str]) -> None:
    """Create an empty partitioned Parquet table at ``path`` if nothing is there yet."""
    if not path_exists(spark, path):
        spark.createDataFrame([], schema).write.mode("append").partitionBy(*partition_by).parquet(path)


def replace_partitions(df, path: str, partition_by: list[str], gathered: bool = False) -> None:
    """Write ``df`` so that exactly the partitions it holds are replaced and all others are kept.

    A rerun with the same rows leaves the table unchanged; it never appends a second copy. Rows are
    grouped by partition first, so a partition's files follow its size, not the number of tasks; rows
    that are ``gathered`` by partition already are written as they lie.
    """
    rows = df if gathered else df.hint("rebalance", *partition_by)
    (
        rows.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_by)
        .parquet(path)
    )


def replace_partition(df, path: str, column: str, value) -> None:
    """Write ``df`` as the whole content of the partition ``column`` = ``value``, also when it is empty:
    a rerun that finds nothing leaves nothing of the earlier run."""
    df.drop(column).write.mode("overwrite").parquet(f"{path}/{column}={value}")


def read_table(spark: SparkSession, path: str, schema):
    return spark.read.schema(schema).parquet(path)


def is_directory(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory())

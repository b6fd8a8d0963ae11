"""Small pieces shared by the corpus operators."""

from __future__ import annotations

import sys
import types
import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedlens.storage import checkpoint_dir

#: The six characters that separate words.
SPACES = " \t\n\x0b\x0c\r"
SPACES_PATTERN = r"[\x20\x09-\x0D]+"


def materialized(df: DataFrame, *partition_by: str, compression: str = "snappy", rows_per_file: int = 0) -> DataFrame:
    """``df`` written once, as a table in the shared checkpoint folder, so later steps neither
    recompute it nor lose it with an executor, and Spark knows its size. ``rows_per_file`` limits the rows
    of a file (0: no limit)."""
    path = f"{checkpoint_dir(df.sparkSession)}/tables/{uuid.uuid4().hex}"
    df.write.partitionBy(*partition_by).option("maxRecordsPerFile", rows_per_file).parquet(path, compression=compression)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def words(text: Column) -> Column:
    """The words of a text in order; an empty array for a null, empty or blank one."""
    trimmed = F.btrim(F.coalesce(text, F.lit("")), F.lit(SPACES))
    return F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, SPACES_PATTERN))


def process_cache(name: str) -> dict:
    """A dictionary that lives as long as the Python worker process, across its tasks."""
    module = sys.modules.setdefault("feedlens_worker_cache", types.ModuleType("feedlens_worker_cache"))
    return module.__dict__.setdefault(name, {})


def release_caches() -> None:
    """Forget what earlier steps remembered in this worker process: Spark reuses workers, and tokenizer
    tables are of no use to other operators."""
    if "feedlens_worker_cache" in sys.modules:
        del sys.modules["feedlens_worker_cache"]

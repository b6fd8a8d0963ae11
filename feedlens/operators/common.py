"""Small building blocks shared by the operators."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedlens.functions.timecols import utc_date


def distinct_rows(df: DataFrame) -> DataFrame:
    """One copy of each row: a log row delivered twice is one event.

    The shuffle is keyed on every column, so a hot user or post cannot skew it. It comes first: hardly any row
    repeats, so removing repeats before it as well would only hold every row of a scan in memory. Rows of the shared
    activity log (which carry their ``event_date``; raw rows do not) are distinct already and pass unchanged.
    """
    return df if "event_date" in df.columns else df.repartition(*df.columns).dropDuplicates()


#: Rows of one day that one task removes repeats from and writes.
ROWS_PER_PART = 1_000_000


def day_parts(times: DataFrame) -> tuple[int, int]:
    """How many UTC days the ``time`` column covers, and into how many parts to cut a day so that even the
    busiest one has about ``ROWS_PER_PART`` rows in each."""
    days = times.groupBy(utc_date("time")).agg(F.count(F.lit(1)).alias("n")).agg(F.count(F.lit(1)), F.max("n")).first()
    return max(1, days[0]), max(1, math.ceil((days[1] or 0) / ROWS_PER_PART))


def hash_part(columns: list[str], parts: int) -> Column:
    """Which of ``parts`` parts of its day a row belongs to, by all its values: no user or post can make one large."""
    return F.pmod(F.xxhash64(*columns), F.lit(parts)).cast("int")


#: Up to this many receiving tasks, Spark writes the rows of a shuffle straight to its files. For more, every sending
#: task first holds and sorts the rows that it read (``spark.shuffle.sort.bypassMergeThreshold``).
UNSORTED_SHUFFLE_TASKS = 200


def distinct_by_day(rows: DataFrame, part: Column, days: int, parts: int) -> DataFrame:
    """Distinct rows with every (``event_date``, ``part``) in one task, ready to be written by day.

    Equal rows must have equal parts from 0 to ``parts`` - 1. One shuffle serves both the removal of repeats and
    the files. Neighbouring days share no task, so tasks stay even; there are never so many that the shuffle
    would hold rows in memory before it. Repeats are found by sorting, which can go to disk, in the order of the files:
    a user's rows stand together, which keeps the files and what is shuffled from them small.
    """
    tasks = min(days * parts, UNSORTED_SHUFFLE_TASKS)
    task = F.pmod(F.coalesce(F.unix_date("event_date"), F.lit(0)).cast("long") * parts + part, F.lit(tasks)).cast("int")
    first = [c for c in ("event_date", "part", "user_id", "time") if c in rows.columns]
    copies = Window.partitionBy(*first, *[c for c in rows.columns if c not in first], "_task").orderBy("_task")
    gathered = rows.withColumn("_task", task).repartitionById(tasks, "_task")
    return gathered.withColumn("_copy", F.row_number().over(copies)).where(F.col("_copy") == 1).drop("_task", "_copy")


def with_event_date(df: DataFrame, ts: str = "time", name: str = "event_date") -> DataFrame:
    return df.withColumn(name, utc_date(ts))


def ratio(num: Column, den: Column) -> Column:
    """num / den as a double, null when den is 0 or null (never inf, NaN or an error)."""
    return F.try_divide(num.cast("double"), den.cast("double"))


def is_like() -> Column:
    return F.col("action") == F.lit("like")


def is_view() -> Column:
    return F.col("action") == F.lit("view")


SMALL_TABLE_ROWS = 1_000_000


def broadcast_if_small(df: DataFrame, max_rows: int = SMALL_TABLE_ROWS) -> DataFrame:
    """Mark a per-key lookup table (configuration, per-group totals) for a broadcast join.

    Such tables have one row per experiment, group, rule or bin, but the rows they are joined to
    share few keys, so a shuffle join would put a whole experiment or group in one task. The row
    count is checked first; above ``max_rows`` the join is left to Spark (and its adaptive skew
    handling) instead.
    """
    return F.broadcast(df) if df.count() <= max_rows else df


def bounded_broadcast(df: DataFrame) -> DataFrame:
    """Broadcast a table whose size is bounded by construction: one row per experiment, group,
    rule or rank bin, all of which derive from size-checked configuration tables. Counting it
    first would compute its whole input twice."""
    return F.broadcast(df)

"""Who stays and who leaves: retention cohorts and weekly audience flows, from activity bitmaps.

A user's activity is kept as one long per 63 steps (days or weeks), a bit per active step. Any number
of log rows of a user collapses to a few words by a map-side ``bit_or``, and questions like "active the
week before?" are shifts of a word instead of joins between weeks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedlens.functions.timecols import utc_date
from feedlens.operators.common import ratio

#: Steps per word; the sign bit stays free, so that words are never negative.
WORD = 63
#: Days from the Monday before the epoch (1969-12-29) to the epoch.
MONDAY_OFFSET = 3


def activity_words(feed: DataFrame, messages: DataFrame, step: Column) -> DataFrame:
    """(user_id, word, bits): the steps on which a user has a feed row or sent a message. Step n is bit
    n % WORD of word n // WORD."""
    rows = feed.select("user_id", "time").unionByName(messages.select("user_id", "time")).select("user_id", step.cast("long").alias("step"))
    bit = F.expr(f"shiftleft(1L, cast(pmod(step, {WORD}) as int))")
    return rows.groupBy("user_id", F.floor(F.col("step") / WORD).alias("word")).agg(F.bit_or(bit).alias("bits"))


def _steps(word: Column, bits: Column) -> Column:
    """The steps whose bits are set, as an array."""
    places = F.filter(F.sequence(F.lit(0), F.lit(WORD - 1)), lambda i: F.getbit(bits, i) == 1)
    return F.transform(places, lambda i: word * WORD + i)


def _tagged(weeks: Column, move: str) -> Column:
    return F.transform(weeks, lambda w: F.struct(w.alias("week"), F.lit(move).alias("move")))


def weekly_audience_change(feed: DataFrame, messages: DataFrame) -> DataFrame:
    """New, retained, returned and lost users of every week (Monday, UTC) from the first to the last active one."""
    week = F.floor((F.unix_date(utc_date("time")) + MONDAY_OFFSET) / 7)
    words = activity_words(feed, messages, week)
    of_user = Window.partitionBy("user_id").orderBy("word")
    words = words.select(
        "*",
        F.lag("word").over(of_user).alias("word_before"),
        F.lag("bits").over(of_user).alias("bits_before"),
        F.lead("word").over(of_user).alias("word_after"),
    )
    bits = F.col("bits")
    joins_previous = F.coalesce(F.col("word_before") == F.col("word") - 1, F.lit(False))
    carried = F.when(joins_previous, F.expr(f"shiftrightunsigned(bits_before, {WORD - 1})")).otherwise(F.lit(0).cast("long"))
    words = words.withColumn("last_week", F.expr("shiftleft(bits, 1)").bitwiseOR(carried))
    words = words.withColumn("first", F.when(F.col("word_before").isNull(), F.expr("bits & -bits")).otherwise(F.lit(0).cast("long")))
    again = F.expr("bits & ~last_week & ~first")
    # A user active in the last week of a word and without the next word is lost in that word's first week.
    lost_later = F.getbit(bits, F.lit(WORD - 1)) == 1
    lost_later = lost_later & ~F.coalesce(F.col("word_after") == F.col("word") + 1, F.lit(False))
    groups = {
        "new_users": _steps(F.col("word"), F.col("first")),
        "retained_users": _steps(F.col("word"), F.expr("bits & last_week")),
        "returned_users": _steps(F.col("word"), again),
        "lost_users": F.concat(
            _steps(F.col("word"), F.expr("last_week & ~bits")),
            F.when(lost_later, F.array((F.col("word") + 1) * WORD)).otherwise(F.array().cast("array<bigint>")),
        ),
    }
    moves = F.flatten(F.array(*[_tagged(steps, group) for group, steps in groups.items()]))
    counts = words.select(F.inline(moves)).groupBy("week").pivot("move", list(groups)).count().fillna(0)
    # One row per week from here on; the gaps are filled from a lookup, not by joining the counts again.
    active = F.col("new_users") + F.col("retained_users") + F.col("returned_users")
    weeks = F.when(active > 0, F.col("week"))
    all_weeks = counts.agg(
        F.map_from_entries(F.collect_list(F.struct("week", F.struct(*groups)))).alias("counts"), F.min(weeks).alias("lo"), F.max(weeks).alias("hi")
    )
    full = all_weeks.select("counts", F.explode(F.sequence("lo", "hi")).alias("week"))
    full = full.select("week", *[F.coalesce(F.col("counts")[F.col("week")][g], F.lit(0)).alias(g) for g in groups])
    start = F.date_from_unix_date((F.col("week") * 7 - MONDAY_OFFSET).cast("int"))
    return full.select(start.alias("week_start"), active.alias("active_users"), *groups)


def first_source(feed: DataFrame, messages: DataFrame) -> DataFrame:
    """Each user's source on the earliest row that has one, ties to the smallest value."""
    rows = feed.select("user_id", "source", "time").unionByName(messages.select("user_id", "source", "time"))
    earliest = rows.where(F.col("source").isNotNull()).groupBy("user_id", "source").agg(F.min("time").alias("time"))
    return earliest.groupBy("user_id").agg(F.min(F.struct("time", "source"))["source"].alias("source"))


def user_retention_cohorts(feed: DataFrame, messages: DataFrame) -> DataFrame:
    """Per first active date and acquisition source: the share of its users active n days later, for every n
    up to the last active date of the data."""
    words = activity_words(feed, messages, F.unix_date(utc_date("time")))
    first_word = Window.partitionBy("user_id")
    lowest = F.element_at(_steps(F.col("word"), F.expr("bits & -bits")), 1)
    days = words.select("user_id", F.min(lowest).over(first_word).alias("cohort"), F.explode(_steps(F.col("word"), F.col("bits"))).alias("day"))
    days = days.join(first_source(feed, messages), "user_id", "left")
    active = days.groupBy("cohort", "source", (F.col("day") - F.col("cohort")).alias("day_n")).agg(F.count(F.lit(1)).alias("active_users"))
    # From here on there is one row per first date and source, with the counts of its days in a map.
    by_day = F.map_from_entries(F.collect_list(F.struct("day_n", "active_users")))
    cohorts = active.groupBy("cohort", "source").agg(by_day.alias("by_day"), F.max(F.col("cohort") + F.col("day_n")).alias("last_day"))
    last_day = F.max("last_day").over(Window.partitionBy())
    cohorts = cohorts.withColumn("day_n", F.sequence(F.lit(0).cast("long"), last_day - F.col("cohort")))
    full = cohorts.select("cohort", "source", "by_day", F.explode("day_n").alias("day_n"))
    users, still = F.col("by_day")[F.lit(0).cast("long")], F.coalesce(F.col("by_day")[F.col("day_n")], F.lit(0))
    return full.select(
        F.date_from_unix_date(F.col("cohort").cast("int")).alias("cohort_date"),
        "source",
        F.col("day_n").cast("int").alias("day_n"),
        users.alias("cohort_users"),
        still.alias("active_users"),
        ratio(still, users).alias("retention"),
    )


_ACTIVE_DAYS = """
d AS (SELECT DISTINCT user_id, CAST(timezone('UTC', time) AS DATE) AS d FROM feed_actions
      UNION SELECT DISTINCT user_id, CAST(timezone('UTC', time) AS DATE) FROM message_actions)
"""

WEEKLY_AUDIENCE_CHANGE_SQL = f"""
WITH {_ACTIVE_DAYS},
w AS (SELECT DISTINCT user_id, CAST(date_trunc('week', d) AS DATE) AS w FROM d),
f AS (SELECT user_id, min(w) AS first FROM w GROUP BY 1),
g AS (SELECT CAST(unnest(generate_series((SELECT min(w) FROM w), (SELECT max(w) FROM w), INTERVAL 7 DAY)) AS DATE) AS week_start),
a AS (SELECT w.w AS week_start, count(*) AS active_users, count(*) FILTER (WHERE w.w = f.first) AS new_users,
             count(*) FILTER (WHERE p.user_id IS NOT NULL) AS retained_users,
             count(*) FILTER (WHERE p.user_id IS NULL AND w.w > f.first) AS returned_users
      FROM w JOIN f USING (user_id) LEFT JOIN w p ON p.user_id = w.user_id AND p.w = w.w - 7 GROUP BY 1),
l AS (SELECT w.w + 7 AS week_start, count(*) AS lost_users FROM w LEFT JOIN w n ON n.user_id = w.user_id AND n.w = w.w + 7
      WHERE n.user_id IS NULL GROUP BY 1)
SELECT week_start, coalesce(active_users, 0) AS active_users, coalesce(new_users, 0) AS new_users,
       coalesce(retained_users, 0) AS retained_users, coalesce(returned_users, 0) AS returned_users,
       coalesce(lost_users, 0) AS lost_users
FROM g LEFT JOIN a USING (week_start) LEFT JOIN l USING (week_start)
"""

USER_RETENTION_COHORTS_SQL = f"""
WITH {_ACTIVE_DAYS},
c AS (SELECT user_id, min(d) AS cohort_date FROM d GROUP BY 1),
s AS (SELECT user_id, first(source ORDER BY time, source) AS source
      FROM (SELECT user_id, time, source FROM feed_actions UNION ALL SELECT user_id, time, source FROM message_actions)
      WHERE source IS NOT NULL GROUP BY 1),
u AS (SELECT c.user_id, cohort_date, source FROM c LEFT JOIN s USING (user_id)),
n AS (SELECT cohort_date, source, count(*) AS cohort_users FROM u GROUP BY 1, 2),
g AS (SELECT n.*, CAST(unnest(range(0, date_diff('day', cohort_date, (SELECT max(d) FROM d)) + 1)) AS INTEGER) AS day_n FROM n),
a AS (SELECT u.cohort_date, u.source, CAST(d.d - u.cohort_date AS INTEGER) AS day_n, count(*) AS active_users
      FROM u JOIN d USING (user_id) GROUP BY 1, 2, 3)
SELECT g.cohort_date, g.source, g.day_n, cohort_users, coalesce(active_users, 0) AS active_users,
       coalesce(active_users, 0) / cohort_users AS retention
FROM g LEFT JOIN a ON a.cohort_date = g.cohort_date AND a.day_n = g.day_n AND a.source IS NOT DISTINCT FROM g.source
"""

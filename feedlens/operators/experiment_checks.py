"""Is an experiment trustworthy, and where does it work? Checks of the split, and effects per user segment
with p-values corrected for their number."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedlens.functions.stats import normal_pvalue
from feedlens.functions.timecols import in_utc_days, utc_date
from feedlens.operators.common import bounded_broadcast, broadcast_if_small, distinct_rows, is_like, is_view, ratio
from feedlens.operators.experiments import experiment_days, welch_test, with_side
from feedlens.operators.history import attribute_history, attributes_on

SEGMENT_DIMENSIONS = ["gender", "os", "source"]


def _pre_period_days(experiments: DataFrame) -> DataFrame:
    """(experiment_id, event_date) of the days before each experiment, as many as it has itself."""
    length = F.date_diff("end_date", "start_date") + 1
    first, last = F.date_sub("start_date", length), F.date_sub("start_date", 1)
    return experiments.select("experiment_id", F.explode(F.sequence(first, last, F.expr("INTERVAL 1 DAY"))).alias("event_date"))


def experiment_validity_check(feed: DataFrame, experiments: DataFrame) -> DataFrame:
    """Group sizes, users seen in both groups, and the groups' CTR before the experiment began.

    ``split_p_value`` tests an equal split of the unmixed users (chi-square, one degree of freedom, which
    is a squared normal deviate); ``pre_p_value`` is a Welch test of their per-user CTR over as many days
    before the start as the experiment has.
    """
    span = experiments.agg(F.min(F.date_sub("start_date", F.date_diff("end_date", "start_date") + 1)).alias("lo"), F.max("end_date").alias("hi")).first()
    rows = feed.where(in_utc_days("time", span["lo"], span["hi"])) if span["lo"] else feed.limit(0)
    # One row per user, day and group serves the membership and the pre-period alike.
    days = distinct_rows(rows).groupBy("user_id", utc_date("time").alias("event_date"), "exp_group").agg(
        F.count_if(is_like()).alias("likes"), F.count_if(is_view()).alias("views")
    )
    groups = broadcast_if_small(experiments.select("experiment_id", "group_a", "group_b"))
    members = days.join(broadcast_if_small(experiment_days(experiments)), ["event_date", "exp_group"]).join(groups, "experiment_id")
    members = members.groupBy("experiment_id", "user_id").agg(
        F.bool_or(F.col("exp_group") == F.col("group_a")).alias("in_a"), F.bool_or(F.col("exp_group") == F.col("group_b")).alias("in_b")
    )
    before = days.join(broadcast_if_small(_pre_period_days(experiments)), "event_date").groupBy("experiment_id", "user_id")
    before = before.agg(ratio(F.sum("likes"), F.sum("views")).alias("ctr"))
    side = F.when(F.col("in_a") & F.col("in_b"), "mixed").when(F.col("in_a"), "a").otherwise("b")
    units = members.join(before, ["experiment_id", "user_id"], "left").select("experiment_id", side.alias("side"), "ctr")
    per_side = units.groupBy("experiment_id", "side").agg(
        F.count(F.lit(1)).alias("users"), F.count("ctr").alias("n"), F.avg("ctr").alias("mean"), F.var_samp("ctr").alias("var")
    )
    sizes = per_side.groupBy("experiment_id").agg(*[F.max(F.when(F.col("side") == s, F.col("users"))).alias(s) for s in ("a", "b", "mixed")])
    test = welch_test(units.where(F.col("side") != "mixed"), ["experiment_id"], "ctr", frame=experiments)
    a, b, mixed = [F.coalesce(F.col(s), F.lit(0)).cast("long") for s in ("a", "b", "mixed")]
    deviate = F.when(a + b > 0, F.abs(a - b) / F.sqrt(a + b))
    return test.join(sizes, "experiment_id", "left").select(
        "experiment_id",
        a.alias("users_a"),
        b.alias("users_b"),
        mixed.alias("mixed_users"),
        normal_pvalue(deviate).alias("split_p_value"),
        F.col("mean_a").alias("pre_mean_a"),
        F.col("mean_b").alias("pre_mean_b"),
        F.col("p_value").alias("pre_p_value"),
    )


def with_holm_adjusted(df: DataFrame, p: str, family: list[str]) -> DataFrame:
    """Add ``p_adjusted``: Holm's step-down correction of ``p`` among the non-null p-values of a family.

    The i-th smallest of m becomes the largest (m - j + 1) * p_j over j <= i, at most 1; null stays null.
    """
    same = Window.partitionBy(*family, F.col(p).isNull())
    ascending = same.orderBy(p)
    # Equal p-values all get the factor of the first of them, which is the largest.
    scaled = (F.count(p).over(same) - F.rank().over(ascending) + 1) * F.col(p)
    running = F.max("_scaled").over(ascending.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    adjusted = F.when(F.col(p).isNotNull(), F.least(F.lit(1.0), running))
    return df.withColumn("_scaled", scaled).withColumn("p_adjusted", adjusted).drop("_scaled")


def unit_segments(units: DataFrame, feed: DataFrame, experiments: DataFrame) -> DataFrame:
    """Units once per dimension with their segment: the value valid at the end of the experiment, by the
    user's feed rows, or 'unknown'."""
    ends = broadcast_if_small(experiments.select("experiment_id", F.col("end_date").alias("event_date")))
    tagged = attributes_on(units.join(ends, "experiment_id"), attribute_history([feed], SEGMENT_DIMENSIONS), SEGMENT_DIMENSIONS)
    segments = F.array(
        *[F.struct(F.lit(d).alias("dimension"), F.coalesce(F.col(d).cast("string"), F.lit("unknown")).alias("segment")) for d in SEGMENT_DIMENSIONS]
    )
    return tagged.select("experiment_id", "exp_group", "user_id", "likes", "views", F.inline(segments))


def experiment_segment_effects(segment_units: DataFrame, experiments: DataFrame) -> DataFrame:
    """Effect on CTR per experiment with a control group, dimension and segment.

    The test is Welch's on linearized likes: likes minus the segment's control CTR times views.
    """
    keys = ["experiment_id", "dimension", "segment"]
    with_control = experiments.where(F.col("control_group").isNotNull())
    per_group = segment_units.groupBy(*keys, "exp_group").agg(
        F.count(F.lit(1)).alias("users"), ratio(F.sum("likes"), F.sum("views")).alias("ctr")
    )
    control = per_group.join(with_control.select("experiment_id", F.col("control_group").alias("exp_group")), ["experiment_id", "exp_group"])
    # One row per segment: a shuffle on the segment would put all its units in one task.
    values = with_side(segment_units, with_control).join(bounded_broadcast(control.select(*keys, F.col("ctr").alias("g"))), keys, "left")
    values = values.select(*keys, "side", (F.col("likes") - F.col("g") * F.col("views")).alias("value"))
    sides = with_side(per_group, with_control).groupBy(*keys).agg(
        *[F.max(F.when(F.col("side") == s, F.col(c))).alias(f"{c}_{s}") for c in ("users", "ctr") for s in ("a", "b")]
    )
    tests = welch_test(values, keys).select(*keys, "p_value")
    effects = sides.join(tests, keys, "left").select(
        *keys,
        F.coalesce("users_a", F.lit(0)).cast("long").alias("users_a"),
        F.coalesce("users_b", F.lit(0)).cast("long").alias("users_b"),
        "ctr_a",
        "ctr_b",
        "p_value",
    )
    return with_holm_adjusted(effects, "p_value", ["experiment_id"])


_EXPERIMENT_ROWS = """
f AS (SELECT *, CAST(timezone('UTC', time) AS DATE) AS d FROM (SELECT DISTINCT * FROM feed_actions))
"""

EXPERIMENT_VALIDITY_SIZES_SQL = f"""
WITH {_EXPERIMENT_ROWS},
m AS (SELECT e.experiment_id, f.user_id, bool_or(f.exp_group = e.group_a) AS in_a, bool_or(f.exp_group = e.group_b) AS in_b
      FROM experiments e JOIN f ON f.d BETWEEN e.start_date AND e.end_date AND f.exp_group IN (e.group_a, e.group_b) GROUP BY 1, 2),
c AS (SELECT e.experiment_id, f.user_id,
             count(*) FILTER (WHERE action = 'like') / nullif(count(*) FILTER (WHERE action = 'view'), 0) AS ctr
      FROM experiments e JOIN f ON f.d < e.start_date AND f.d >= e.start_date - CAST(e.end_date - e.start_date + 1 AS INTEGER) GROUP BY 1, 2)
SELECT e.experiment_id, count(m.user_id) FILTER (WHERE in_a AND NOT in_b) AS users_a,
       count(m.user_id) FILTER (WHERE in_b AND NOT in_a) AS users_b, count(m.user_id) FILTER (WHERE in_a AND in_b) AS mixed_users,
       avg(ctr) FILTER (WHERE in_a AND NOT in_b) AS pre_mean_a, avg(ctr) FILTER (WHERE in_b AND NOT in_a) AS pre_mean_b
FROM experiments e LEFT JOIN m USING (experiment_id) LEFT JOIN c USING (experiment_id, user_id) GROUP BY 1
"""

EXPERIMENT_SEGMENT_UNITS_SQL = f"""
WITH {_EXPERIMENT_ROWS},
u AS (SELECT e.experiment_id, e.end_date, f.exp_group, f.user_id, count(*) FILTER (WHERE action = 'like') AS likes,
             count(*) FILTER (WHERE action = 'view') AS views
      FROM experiments e JOIN f ON f.d BETWEEN e.start_date AND e.end_date AND f.exp_group IN (e.group_a, e.group_b)
      WHERE e.control_group IS NOT NULL GROUP BY ALL),
a AS (SELECT u.experiment_id, u.exp_group, u.user_id, u.likes, u.views,
             CAST(first(f.gender ORDER BY time DESC, f.gender) FILTER (WHERE f.gender IS NOT NULL) AS VARCHAR) AS gender,
             first(f.os ORDER BY time DESC, f.os) FILTER (WHERE f.os IS NOT NULL) AS os,
             first(f.source ORDER BY time DESC, f.source) FILTER (WHERE f.source IS NOT NULL) AS source
      FROM u JOIN f ON f.user_id = u.user_id AND f.d <= u.end_date GROUP BY ALL)
SELECT experiment_id, exp_group, user_id, likes, views, 'gender' AS dimension, coalesce(gender, 'unknown') AS segment FROM a
UNION ALL SELECT experiment_id, exp_group, user_id, likes, views, 'os', coalesce(os, 'unknown') FROM a
UNION ALL SELECT experiment_id, exp_group, user_id, likes, views, 'source', coalesce(source, 'unknown') FROM a
"""

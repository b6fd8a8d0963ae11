"""Experiment jobs: units, pooled CTR, tests, bootstrap, A/A checks and the stored CTR report."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from feedlens import storage
from feedlens.operators import experiment_checks as checks
from feedlens.operators import experiment_planning as planning
from feedlens.operators import experiments as ex
from feedlens.operators import resampling as rs
from feedlens.plans.activity_log import shared_logs
from feedlens.sources import read_experiments, read_feed


AB_REPORT_SCHEMA = T.StructType(
    [
        T.StructField("experiment_id", T.LongType()),
        *[T.StructField(c, T.LongType()) for c in ["users_a", "users_b"]],
        *[
            T.StructField(c, T.DoubleType())
            for c in ["ctr_a", "ctr_b", "p_welch_ctr", "p_mann_whitney_ctr", "p_bucket_mann_whitney", "p_welch_smoothed_ctr"]
        ],
    ]
)


def _units(spark: SparkSession, data_dir: str, reuse: bool = False) -> tuple[DataFrame, DataFrame]:
    """Units of every experiment. With ``reuse`` they are checkpointed to the session's shared
    checkpoint folder first, so jobs running several tests scan and de-duplicate the log once."""
    experiments = read_experiments(spark, data_dir)
    units = ex.experiment_units(read_feed(spark, data_dir), experiments)
    if reuse:
        storage.checkpoint_dir(spark)
        units = units.checkpoint(eager=True)
    return units, experiments


def experiment_unit_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return _units(spark, data_dir)[0]


def experiment_group_ctr(spark: SparkSession, data_dir: str) -> DataFrame:
    return ex.group_ctr(_units(spark, data_dir)[0])


def welch_ctr_test(spark: SparkSession, data_dir: str) -> DataFrame:
    return ex.welch_ctr_test(*_units(spark, data_dir))


def mann_whitney_ctr_test(spark: SparkSession, data_dir: str) -> DataFrame:
    return ex.mann_whitney_ctr_test(*_units(spark, data_dir))


def user_bucket_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    return ex.user_bucket_assignment(read_feed(spark, data_dir))


def bucket_ctr(spark: SparkSession, data_dir: str) -> DataFrame:
    return ex.bucket_ctr(_units(spark, data_dir)[0])


def bucket_mann_whitney_test(spark: SparkSession, data_dir: str) -> DataFrame:
    return ex.bucket_mann_whitney_test(*_units(spark, data_dir))


def smoothed_ctr(spark: SparkSession, data_dir: str) -> DataFrame:
    return ex.smoothed_ctr(_units(spark, data_dir)[0])


def smoothed_ctr_test(spark: SparkSession, data_dir: str) -> DataFrame:
    return ex.smoothed_ctr_test(*_units(spark, data_dir))


def linearized_likes(spark: SparkSession, data_dir: str) -> DataFrame:
    return ex.linearized_likes(*_units(spark, data_dir))


def linearized_likes_test(spark: SparkSession, data_dir: str) -> DataFrame:
    return ex.linearized_likes_test(*_units(spark, data_dir))


def ctr_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return ex.ctr_histogram(*_units(spark, data_dir))


def user_ctr_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return ex.user_ctr_quantiles(_units(spark, data_dir)[0])


def experiment_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    return ex.experiment_scorecard(*_units(spark, data_dir, reuse=True))


def ab_ctr_test_report(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The CTR experiment report, stored as a table (replaced on every run) and returned."""
    units, experiments = _units(spark, data_dir, reuse=True)
    report = ex.ab_ctr_test_report(units, experiments)
    path = f"{(out_dir or storage.output_dir(spark, data_dir)).rstrip('/')}/ab_ctr_test_report"
    # One partition per experiment: a run replaces the rows of the experiments it reports.
    storage.replace_partitions(report, path, ["experiment_id"])
    stored = spark.read.schema(AB_REPORT_SCHEMA).parquet(path)
    return stored.join(experiments.select("experiment_id"), "experiment_id", "left_semi").select(*AB_REPORT_SCHEMA.fieldNames())


def poisson_bootstrap_ctr(spark: SparkSession, data_dir: str, replicates: int = 2000, seed: int = rs.DEFAULT_SEED) -> DataFrame:
    return rs.poisson_bootstrap(_units(spark, data_dir)[0], replicates, seed)


def bootstrap_ctr_interval(spark: SparkSession, data_dir: str, replicates: int = 2000, seed: int = rs.DEFAULT_SEED) -> DataFrame:
    return rs.bootstrap_ctr_interval(*_units(spark, data_dir, reuse=True), replicates, seed)


def bootstrap_ctr_ttest_legacy(spark: SparkSession, data_dir: str, replicates: int = 2000, seed: int = rs.DEFAULT_SEED) -> DataFrame:
    return rs.bootstrap_ctr_ttest(*_units(spark, data_dir), replicates, seed)


def fixed_size_user_sample(spark: SparkSession, data_dir: str, n: int = 500, seed: int = rs.DEFAULT_SEED) -> DataFrame:
    return rs.fixed_size_user_sample(_units(spark, data_dir, reuse=True)[0], n, seed)


def aa_trial_pvalues(
    spark: SparkSession, data_dir: str, trials: int = 10000, size: int = 500, seed: int = rs.DEFAULT_SEED
) -> DataFrame:
    return rs.aa_trial_pvalues(*_units(spark, data_dir, reuse=True), trials, size, seed)


def aa_split_check(spark: SparkSession, data_dir: str, trials: int = 10000, size: int = 500, seed: int = rs.DEFAULT_SEED) -> DataFrame:
    return rs.aa_split_check(aa_trial_pvalues(spark, data_dir, trials, size, seed))


def aa_pvalue_histogram(
    spark: SparkSession, data_dir: str, trials: int = 10000, size: int = 500, seed: int = rs.DEFAULT_SEED
) -> DataFrame:
    return rs.pvalue_histogram(aa_trial_pvalues(spark, data_dir, trials, size, seed))


def experiment_validity_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group sizes, users in both groups and earlier differences, to look at before any test."""
    return checks.experiment_validity_check(shared_logs(spark, data_dir)[0], read_experiments(spark, data_dir))


def experiment_segment_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Effect on CTR per gender, OS and source, with p-values corrected per experiment."""
    feed, experiments = shared_logs(spark, data_dir)[0], read_experiments(spark, data_dir).where("control_group IS NOT NULL")
    storage.checkpoint_dir(spark)
    units = checks.unit_segments(ex.experiment_units(feed, experiments), feed, experiments).checkpoint(eager=True)
    return checks.experiment_segment_effects(units, experiments)


def experiment_duration_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """The smallest CTR difference that one to four weeks of an experiment could detect, to plan the next one."""
    return planning.experiment_duration_plan(shared_logs(spark, data_dir)[0])

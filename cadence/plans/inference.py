"""Named queries running the hypothesis tests over the daily feature table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadence.operators import effects, hypothesis
from cadence.plans.activity import LISTENER, POOLED, feature_rows
from cadence.sources.sinks import job_output, write_and_reload
from cadence.workspace import checkpoint_root


def welch_t_test(spark: SparkSession, folder: str) -> DataFrame:
    """Weekday-minus-weekend Welch test per listener."""
    return hypothesis.welch_t_test(feature_rows(spark, folder), LISTENER)


def anova_day_of_week(spark: SparkSession, folder: str) -> DataFrame:
    """Day-of-week ANOVA per listener."""
    return hypothesis.anova_day_of_week(feature_rows(spark, folder), LISTENER)


def anova_month(spark: SparkSession, folder: str) -> DataFrame:
    """Month ANOVA per listener."""
    return hypothesis.anova_month(feature_rows(spark, folder), LISTENER)


def welch_t_test_single_series(spark: SparkSession, folder: str) -> DataFrame:
    """Welch test on the pooled single series: exactly one row."""
    out = hypothesis.welch_t_test(feature_rows(spark, folder, POOLED), POOLED)
    return out.select("n_weekday", "n_weekend", "t_stat", "df", "p_value")


def anova_day_of_week_single_series(spark: SparkSession, folder: str) -> DataFrame:
    """Day-of-week ANOVA on the pooled single series: exactly one row."""
    out = hypothesis.anova_day_of_week(feature_rows(spark, folder, POOLED), POOLED)
    return out.select("n_rows", "f_stat", "p_value")


def anova_month_single_series(spark: SparkSession, folder: str) -> DataFrame:
    """Month ANOVA on the pooled single series: exactly one row."""
    out = hypothesis.anova_month(feature_rows(spark, folder, POOLED), POOLED)
    return out.select("n_rows", "n_groups", "f_stat", "p_value")


def group_tests_report(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """All three tests per listener, written as one report table.

    The feature table is checkpointed once so the three tests read it instead
    of re-running sessionization three times.
    """
    checkpoint_root(spark)
    features = feature_rows(spark, folder).checkpoint(eager=True)
    t = hypothesis.welch_t_test(features, LISTENER).select(
        "listener_id", "t_stat", F.col("df").alias("t_df"), F.col("p_value").alias("t_p")
    )
    dow = hypothesis.anova_day_of_week(features, LISTENER).select(
        "listener_id", F.col("f_stat").alias("f_dow"), F.col("p_value").alias("p_dow")
    )
    month = hypothesis.anova_month(features, LISTENER).select(
        "listener_id", F.col("f_stat").alias("f_month"), F.col("p_value").alias("p_month")
    )
    report = t.join(dow, "listener_id", "left").join(month, "listener_id", "left")
    cols = ["listener_id", "t_stat", "t_df", "t_p", "f_dow", "p_dow", "f_month", "p_month"]
    with job_output(spark, "group_tests_report", output) as out:
        return write_and_reload(spark, report.select(*cols), out)


def significant_listener_share(spark: SparkSession, folder: str, alpha: float = 0.05) -> DataFrame:
    """How many testable listeners differ between weekdays and weekends at level ``alpha``."""
    tests = hypothesis.welch_t_test(feature_rows(spark, folder), LISTENER)
    out = tests.agg(
        F.count(F.lit(1)).alias("n_listeners"),
        F.count("p_value").alias("n_tested"),
        F.count(F.when(F.col("p_value") < alpha, F.lit(1))).alias("n_significant"),
    )
    return out.withColumn("share", F.try_divide(F.col("n_significant"), F.col("n_tested")))


def month_pairwise_tests(spark: SparkSession, folder: str) -> DataFrame:
    """Which months differ: Welch tests between all pairs of months per listener, corrected for their number."""
    return hypothesis.pairwise_tests(feature_rows(spark, folder), "month", LISTENER)


def month_and_weekday_effects(spark: SparkSession, folder: str) -> DataFrame:
    """Per listener, the effect of month and of day of week on daily sessions, each with the other accounted for."""
    return effects.factor_effects(feature_rows(spark, folder), ["month", "day_of_week"])

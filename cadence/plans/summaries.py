"""Named queries summarizing the daily feature table, per listener or pooled."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cadence.functions.calendar import WEEKEND_DAYS, label_name
from cadence.operators import summaries
from cadence.plans.activity import LISTENER, POOLED, feature_rows


def describe_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Count, mean, deviation, min, quartiles and max of each feature column per listener."""
    return summaries.describe_columns(feature_rows(spark, folder), LISTENER)


def describe_single_series(spark: SparkSession, folder: str) -> DataFrame:
    """The same summary over the pooled single-series feature table."""
    return summaries.describe_columns(feature_rows(spark, folder, POOLED), POOLED)


def mean_by_day_of_week(spark: SparkSession, folder: str) -> DataFrame:
    """Mean daily sessions per day name, Monday to Sunday, per listener."""
    return summaries.mean_by_day_of_week(feature_rows(spark, folder), LISTENER)


def complete_categories(spark: SparkSession, folder: str) -> DataFrame:
    """Feature-row counts per day name aligned to Monday..Sunday, per listener."""
    return summaries.complete_categories(feature_rows(spark, folder), LISTENER)


def mean_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Mean daily sessions per month number present, per listener."""
    return summaries.mean_by_month(feature_rows(spark, folder), LISTENER)


def median_by_day_type(spark: SparkSession, folder: str) -> DataFrame:
    """Exact median daily sessions for weekdays and weekends, per listener."""
    return summaries.median_by_day_type(feature_rows(spark, folder), LISTENER)


def median_by_day_type_single_series(spark: SparkSession, folder: str) -> DataFrame:
    """Weekday and weekend medians of the pooled series, with each day type's share."""
    medians = summaries.median_by_day_type(feature_rows(spark, folder, POOLED), POOLED)
    share = F.col("n_days") / F.sum("n_days").over(Window.partitionBy())
    return medians.withColumn("share", share).select("is_weekend", "n_days", "median_count", "share")


def box_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Box-plot quartiles and whiskers per listener and day type."""
    return summaries.box_summary(feature_rows(spark, folder), LISTENER)


def box_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Feature rows beyond their listener's and day type's whiskers."""
    return summaries.box_outliers(feature_rows(spark, folder), LISTENER)


def approx_box_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Sketch-based quartiles per listener and day type."""
    return summaries.approx_quartiles(feature_rows(spark, folder), LISTENER)


def cohort_filter(spark: SparkSession, folder: str) -> DataFrame:
    """Session counts of weekend-named feature rows."""
    return summaries.cohort_filter(feature_rows(spark, folder), WEEKEND_DAYS, LISTENER)


def class_balance(spark: SparkSession, folder: str) -> DataFrame:
    """Count and share of weekday and weekend rows per listener."""
    return summaries.class_balance(feature_rows(spark, folder), LISTENER)


def label_names(spark: SparkSession, folder: str) -> DataFrame:
    """Feature rows with the readable weekend label."""
    rows = feature_rows(spark, folder)
    return rows.select("listener_id", "date", "is_weekend", label_name("is_weekend").alias("label_name"))

"""Distribution summaries of the daily feature table, per series.

All of these are grouped aggregates keyed by the series keys (plus a small
category such as day type), so each shuffles once on those keys after a
partial aggregation.  Exact quantiles hold one group's values in memory; a
group is one series' active dates, bounded by the calendar span, not by the
event volume.  ``approx_quartiles`` serves tables with very many or very long
series.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cadence.functions.calendar import WEEK_DAYS

DESCRIBED_COLUMNS = ["session_count", "month", "rolling_avg", "is_weekend", "date"]
QUARTILES = [0.25, 0.5, 0.75]


def _numeric(df: DataFrame, name: str) -> Column:
    if name == "date":
        return F.unix_date(F.col("date")).cast("double")
    return F.col(name).cast("double")


def describe_columns(
    features: DataFrame, by: Sequence[str] = ("listener_id",), columns: Sequence[str] = DESCRIBED_COLUMNS
) -> DataFrame:
    """Count, mean, sample deviation, min, exact quartiles and max per series and column.

    Dates are expressed as days since 1970-01-01 and get no deviation.
    """
    wide = features.select(*by, *[_numeric(features, c).alias(c) for c in columns])
    long = wide.unpivot(list(by), list(columns), "column_name", "value")
    q = F.percentile(F.col("value"), QUARTILES)
    stats = long.groupBy(*by, "column_name").agg(
        F.count("value").alias("n"),
        F.avg("value").alias("mean"),
        F.stddev_samp("value").alias("sd"),
        F.min("value").alias("min"),
        q.alias("q"),
        F.max("value").alias("max"),
    )
    return stats.select(
        *by,
        "column_name",
        "n",
        "mean",
        F.when(F.col("column_name") != "date", F.col("sd")).alias("sd"),
        "min",
        F.col("q")[0].alias("q1"),
        F.col("q")[1].alias("median"),
        F.col("q")[2].alias("q3"),
        "max",
    )


def _complete_to_week(per_day: DataFrame, by: Sequence[str], value: str) -> DataFrame:
    """Seven rows per series, Monday to Sunday, with ``value`` looked up by exact day name.

    Per-day values are folded into one small map per series, then the fixed
    day list is exploded against it: no cross join with a category table.
    A series that has only other day names keeps its seven rows, with nulls.
    """
    entry = F.when(F.col("day_of_week").isin(*WEEK_DAYS), F.struct(F.col("day_of_week"), F.col(value)))
    folded = per_day.groupBy(*by).agg(F.map_from_entries(F.collect_list(entry)).alias("by_day"))
    days = F.array(*[F.lit(d) for d in WEEK_DAYS])
    exploded = folded.select(*by, "by_day", F.posexplode(days).alias("pos", "day_of_week"))
    return exploded.select(
        *by,
        "day_of_week",
        (F.col("pos") + 1).cast("int").alias("day_pos"),
        F.element_at(F.col("by_day"), F.col("day_of_week")).alias(value),
    )


def mean_by_day_of_week(features: DataFrame, by: Sequence[str] = ("listener_id",)) -> DataFrame:
    """Mean session count per exact day name, completed to Monday..Sunday (null when absent)."""
    per_day = features.groupBy(*by, "day_of_week").agg(F.avg("session_count").alias("mean_count"))
    return _complete_to_week(per_day, by, "mean_count")


def complete_categories(features: DataFrame, by: Sequence[str] = ("listener_id",)) -> DataFrame:
    """Row count per exact day name, aligned to Monday..Sunday; absent days are null, not 0."""
    per_day = features.groupBy(*by, "day_of_week").agg(F.count(F.lit(1)).alias("n_days"))
    return _complete_to_week(per_day, by, "n_days")


def mean_by_month(features: DataFrame, by: Sequence[str] = ("listener_id",)) -> DataFrame:
    """Mean session count per month number present, years merged."""
    return features.groupBy(*by, "month").agg(
        F.count(F.lit(1)).alias("n_days"), F.avg("session_count").alias("mean_count")
    )


def median_by_day_type(features: DataFrame, by: Sequence[str] = ("listener_id",)) -> DataFrame:
    """Exact median session count (mean of the middle two for even counts) per day type."""
    return features.groupBy(*by, "is_weekend").agg(
        F.count(F.lit(1)).alias("n_days"),
        F.percentile(F.col("session_count").cast("double"), 0.5).alias("median_count"),
    )


def class_balance(features: DataFrame, by: Sequence[str] = ("listener_id",), label: str = "is_weekend") -> DataFrame:
    """Count and share of each label value per series."""
    counts = features.groupBy(*by, label).agg(F.count(F.lit(1)).alias("n_days"))
    total = F.sum("n_days").over(Window.partitionBy(*by))
    return counts.withColumn("share", F.col("n_days") / total)


def _with_whiskers(features: DataFrame, by: Sequence[str], measure: str) -> DataFrame:
    """Rows with their group's quartiles and whiskers (group = series and day type).

    The group window and the grouped aggregate share one partitioning, so the
    rows shuffle once.
    """
    group = Window.partitionBy(*by, "is_weekend")
    value = F.col(measure).cast("double")
    q = F.percentile(value, QUARTILES).over(group)
    staged = features.withColumn("_q", q)
    q1, q3 = F.col("_q")[0], F.col("_q")[2]
    lo_fence = q1 - 1.5 * (q3 - q1)
    hi_fence = q3 + 1.5 * (q3 - q1)
    lo = F.min(F.when(value >= lo_fence, value)).over(group)
    hi = F.max(F.when(value <= hi_fence, value)).over(group)
    return staged.withColumn("lo_whisker", F.least(lo, q1)).withColumn("hi_whisker", F.greatest(hi, q3))


def box_summary(features: DataFrame, by: Sequence[str] = ("listener_id",), measure: str = "session_count") -> DataFrame:
    """Quartiles, whiskers (within 1.5 IQR, never inside the box) and outlier count per day type."""
    rows = _with_whiskers(features, by, measure)
    value = F.col(measure).cast("double")
    outside = (value < F.col("lo_whisker")) | (value > F.col("hi_whisker"))
    return rows.groupBy(*by, "is_weekend").agg(
        F.first(F.col("_q")[0]).alias("q1"),
        F.first(F.col("_q")[1]).alias("median"),
        F.first(F.col("_q")[2]).alias("q3"),
        F.first("lo_whisker").alias("lo_whisker"),
        F.first("hi_whisker").alias("hi_whisker"),
        F.count(F.when(outside, F.lit(1))).alias("n_outliers"),
    )


def box_outliers(features: DataFrame, by: Sequence[str] = ("listener_id",), measure: str = "session_count") -> DataFrame:
    """Rows whose measure lies strictly beyond their group's whiskers."""
    rows = _with_whiskers(features, by, measure)
    value = F.col(measure).cast("double")
    outside = (value < F.col("lo_whisker")) | (value > F.col("hi_whisker"))
    return rows.where(outside).select(*by, "date", "is_weekend", measure, "lo_whisker", "hi_whisker")


def approx_quartiles(
    features: DataFrame, by: Sequence[str] = ("listener_id",), measure: str = "session_count", accuracy: int = 10_000
) -> DataFrame:
    """Approximate quartiles per day type from mergeable sketches (rank error at most n / accuracy)."""
    q = F.percentile_approx(F.col(measure), QUARTILES, accuracy)
    agg = features.groupBy(*by, "is_weekend").agg(F.count(F.lit(1)).alias("n_days"), q.alias("_q"))
    return agg.select(
        *by, "is_weekend", "n_days", F.col("_q")[0].alias("q1"), F.col("_q")[1].alias("median"), F.col("_q")[2].alias("q3")
    )


def cohort_filter(features: DataFrame, days: Sequence[str], by: Sequence[str] = ("listener_id",)) -> DataFrame:
    """The session-count measure of rows whose day name is one of ``days`` (exact text)."""
    return features.where(F.col("day_of_week").isin(*days)).select(*by, "date", "session_count")

"""The daily feature table: calendar join, month, rolling mean, weekend flag.

Input is one row per series and active date, so per-series work is bounded by
the number of days in the log, not by the event volume; only the series-wide
rolling window shuffles (on the series keys).  The calendar is a small,
date-keyed dimension: the join is a plain equi-join so Spark's size check
(``autoBroadcastJoinThreshold`` and adaptive execution) decides whether to
broadcast it, falling back to a shuffle join when it is large.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cadence.functions.calendar import month_number, text_to_date, weekend_flag

FEATURE_COLUMNS = ["session_count", "day_of_week", "month", "rolling_avg", "is_weekend"]


def calendar_dates(calendar: DataFrame, date_text: str = "cal_date", fmt: str = "yyyy-MM-dd") -> DataFrame:
    """Calendar with its text dates as a date type; day names unchanged."""
    return calendar.select(text_to_date(date_text, fmt).alias("date"), F.col("day_of_week"))


def calendar_left_join(daily: DataFrame, calendar: DataFrame) -> DataFrame:
    """Attach day names by date, keeping every daily row (null name on a miss)."""
    return daily.join(calendar, on="date", how="left")


def add_month(daily: DataFrame) -> DataFrame:
    """Add ``month`` 1..12 of ``date``."""
    return daily.withColumn("month", month_number("date"))


def add_weekend_flag(daily: DataFrame, day_name: str = "day_of_week") -> DataFrame:
    """Add ``is_weekend``: 1 for Saturday/Sunday, else 0 (unknown days included)."""
    return daily.withColumn("is_weekend", weekend_flag(day_name))


def rolling_average(
    daily: DataFrame,
    by: Sequence[str] = ("listener_id",),
    measure: str = "session_count",
    window: int = 7,
    out: str = "rolling_avg",
) -> DataFrame:
    """Mean of the current and ``window - 1`` previous rows by date; null until the frame is full.

    Rows, not days: idle dates have no row and are not filled.
    """
    frame = Window.partitionBy(*by).orderBy("date").rowsBetween(1 - window, 0)
    full = F.count(F.col(measure)).over(frame) == window
    return daily.withColumn(out, F.when(full, F.avg(F.col(measure)).over(frame)))


def drop_incomplete_rows(features: DataFrame) -> DataFrame:
    """Remove rows with a null in any column."""
    return features.dropna(how="any")


def daily_features(
    daily: DataFrame,
    calendar: DataFrame,
    by: Sequence[str] = ("listener_id",),
    window: int = 7,
    complete_only: bool = True,
) -> DataFrame:
    """Daily counts plus day name, month, rolling mean and weekend flag.

    The rolling mean is taken before incomplete rows are dropped, so a date the
    calendar lacks still feeds the means of later rows.
    """
    enriched = (
        calendar_left_join(daily, calendar)
        .transform(add_month)
        .transform(lambda d: rolling_average(d, by, "session_count", window))
        .transform(add_weekend_flag)
        .select(*by, "date", *FEATURE_COLUMNS)
    )
    return drop_incomplete_rows(enriched) if complete_only else enriched

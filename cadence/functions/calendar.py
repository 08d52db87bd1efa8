"""Calendar-derived feature columns and label names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Day names of the week in calendar order, Monday first.
WEEK_DAYS = ["Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday"]
WORK_DAYS = WEEK_DAYS[:5]
WEEKEND_DAYS = WEEK_DAYS[5:]


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def text_to_date(text: Column | str, fmt: str = "yyyy-MM-dd") -> Column:
    """Date from text in ``fmt``; null when the text does not match."""
    return F.try_to_date(_col(text), fmt)


def month_number(date: Column | str) -> Column:
    """Month 1..12 of a date; the same month of different years is one value."""
    return F.month(_col(date))


def weekend_flag(day_name: Column | str) -> Column:
    """1 for 'Saturday' or 'Sunday' (exact text), 0 otherwise, null included."""
    return F.when(_col(day_name).isin(*WEEKEND_DAYS), F.lit(1)).otherwise(F.lit(0))


def label_name(label: Column | str) -> Column:
    """'Weekday' for label 0 and 'Weekend' for anything else, null included."""
    return F.when(_col(label) == 0, F.lit("Weekday")).otherwise(F.lit("Weekend"))

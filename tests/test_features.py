"""Calendar join, month, rolling mean, weekend flag and the incomplete-row drop."""

from __future__ import annotations

import datetime as dt

from cadence.functions.calendar import label_name
from cadence.operators import features

D = dt.date
# Daily counts and a calendar that lacks Sunday 2025-02-02.
DAILY = [(D(2025, 1, 29), 3), (D(2025, 1, 30), 6), (D(2025, 1, 31), 9), (D(2025, 2, 1), 12), (D(2025, 2, 2), 3), (D(2025, 2, 10), 6)]
CALENDAR = [
    ("2025-01-29", "Wednesday"),
    ("2025-01-30", "Thursday"),
    ("2025-01-31", "Friday"),
    ("2025-02-01", "Saturday"),
    ("2025-02-10", "Monday"),
    ("not a date", "Tuesday"),
]


def _tables(spark):
    daily = spark.createDataFrame([(1, d, n) for d, n in DAILY], "listener_id long, date date, session_count long")
    cal = features.calendar_dates(spark.createDataFrame(CALENDAR, "cal_date string, day_of_week string"))
    return daily, cal


def test_calendar_text_to_dates(spark):
    _, cal = _tables(spark)
    rows = {r["day_of_week"]: r["date"] for r in cal.collect()}
    assert rows["Friday"] == D(2025, 1, 31)
    assert rows["Tuesday"] is None


def test_feature_rows_with_window_three(spark):
    daily, cal = _tables(spark)
    full = features.daily_features(daily, cal, window=3, complete_only=False)
    got = {r["date"]: (r["day_of_week"], r["month"], r["rolling_avg"], r["is_weekend"]) for r in full.collect()}
    assert got == {
        D(2025, 1, 29): ("Wednesday", 1, None, 0),
        D(2025, 1, 30): ("Thursday", 1, None, 0),
        D(2025, 1, 31): ("Friday", 1, 6.0, 0),
        D(2025, 2, 1): ("Saturday", 2, 9.0, 1),
        D(2025, 2, 2): (None, 2, 8.0, 0),
        D(2025, 2, 10): ("Monday", 2, 7.0, 0),
    }
    kept = features.daily_features(daily, cal, window=3)
    assert sorted(r["date"] for r in kept.collect()) == [D(2025, 1, 31), D(2025, 2, 1), D(2025, 2, 10)]


def test_rolling_mean_is_per_series(spark):
    daily, _ = _tables(spark)
    two = daily.unionByName(daily.withColumn("listener_id", daily.listener_id + 1))
    out = features.rolling_average(two, window=3).where("date = date'2025-01-31'").collect()
    assert [r["rolling_avg"] for r in out] == [6.0, 6.0]


def test_label_names(spark):
    df = spark.createDataFrame([(0,), (1,), (2,), (None,)], "y int")
    assert [r[0] for r in df.select(label_name("y")).collect()] == ["Weekday", "Weekend", "Weekend", "Weekend"]

"""Describe, quartiles, box plots, day-of-week completion and medians."""

from __future__ import annotations

import datetime as dt

import pytest

from cadence.operators import summaries


def _rows(spark, values, day="Monday", is_weekend=0):
    data = [(1, dt.date(2025, 1, 1) + dt.timedelta(days=i), v, day, 1, float(v), is_weekend) for i, v in enumerate(values)]
    schema = "listener_id long, date date, session_count long, day_of_week string, month int, rolling_avg double, is_weekend int"
    return spark.createDataFrame(data, schema)


def test_describe_interpolated_quartiles(spark):
    out = {r["column_name"]: r for r in summaries.describe_columns(_rows(spark, [1, 2, 3, 4])).collect()}
    c = out["session_count"]
    assert (c["n"], c["mean"], c["q1"], c["median"], c["q3"]) == (4, 2.5, 1.75, 2.5, 3.25)
    assert c["sd"] == pytest.approx(1.290994, abs=1e-6)
    assert out["date"]["sd"] is None
    assert out["date"]["min"] == float((dt.date(2025, 1, 1) - dt.date(1970, 1, 1)).days)


def test_box_summary_and_outliers(spark):
    df = _rows(spark, [1, 2, 3, 4, 5, 6, 7, 100])
    box = summaries.box_summary(df).first()
    assert (box["q1"], box["median"], box["q3"]) == (2.75, 4.5, 6.25)
    assert (box["lo_whisker"], box["hi_whisker"], box["n_outliers"]) == (1.0, 7.0, 1)
    assert [r["session_count"] for r in summaries.box_outliers(df).collect()] == [100]


def test_whisker_never_inside_box(spark):
    box = summaries.box_summary(_rows(spark, [5, 5, 5, 5])).first()
    assert box["lo_whisker"] <= box["q1"] and box["hi_whisker"] >= box["q3"]


def test_week_completion_keeps_order_and_nulls(spark):
    df = _rows(spark, [6], "Monday").unionByName(_rows(spark, [9], "Friday")).unionByName(_rows(spark, [12], "Saturday"))
    means = summaries.mean_by_day_of_week(df).orderBy("day_pos").collect()
    assert [r["day_of_week"] for r in means][:2] == ["Monday", "Tuesday"]
    assert [r["mean_count"] for r in means] == [6.0, None, None, None, 9.0, 12.0, None]
    counts = summaries.complete_categories(df).orderBy("day_pos").collect()
    assert [r["n_days"] for r in counts] == [1, None, None, None, 1, 1, None]


def test_median_even_count_and_class_balance(spark):
    df = _rows(spark, [1, 2, 3, 10]).unionByName(_rows(spark, [4, 8], "Sunday", 1))
    med = {r["is_weekend"]: r["median_count"] for r in summaries.median_by_day_type(df).collect()}
    assert med == {0: 2.5, 1: 6.0}
    shares = {r["is_weekend"]: r["share"] for r in summaries.class_balance(df).collect()}
    assert shares[0] == pytest.approx(4 / 6) and sum(shares.values()) == pytest.approx(1.0)


def test_approx_quartiles_are_observed_values(spark):
    values = list(range(1, 201))
    out = summaries.approx_quartiles(_rows(spark, values)).first()
    for q, p in ((out["q1"], 0.25), (out["median"], 0.5), (out["q3"], 0.75)):
        assert q in values and abs(values.index(q) + 1 - p * 200) <= 2

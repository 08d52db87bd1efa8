"""Welch t-test and ANOVA statistics, p-values and undefined cases."""

from __future__ import annotations

import pytest

from cadence.operators import hypothesis


def _days(spark, groups):
    rows = [(1, day, m, v) for day, m, vals in groups for v in vals]
    return spark.createDataFrame(rows, "listener_id long, day_of_week string, month int, session_count long")


def test_welch_matches_hand_computation(spark):
    df = _days(spark, [("Monday", 1, [1, 2, 3, 4]), ("Saturday", 1, [2, 4, 6])])
    r = hypothesis.welch_t_test(df).first()
    assert r["t_stat"] == pytest.approx(-1.133893, abs=1e-6)
    assert r["df"] == pytest.approx(3.234719, abs=1e-6)
    assert r["p_value"] == pytest.approx(0.333824, abs=1e-6)


def test_anova_matches_hand_computation(spark):
    df = _days(spark, [("Monday", 1, [1, 2, 3]), ("Monday", 2, [2, 3, 4]), ("Monday", 3, [6, 7, 8])])
    r = hypothesis.anova_month(df).first()
    assert r["f_stat"] == pytest.approx(21.0)
    assert r["p_value"] == pytest.approx(1 / 512)
    assert (r["n_rows"], r["n_groups"]) == (9, 3)


def test_f_does_not_depend_on_the_order_of_sums(spark):
    months = {1: [1, 1], 2: [2], 3: [1, 2], 5: [1, 2], 8: [2], 9: [1], 10: [1, 1, 2], 11: [1, 1], 12: [1, 1]}
    for order in (sorted(months), sorted(months, reverse=True), [5, 9, 10, 11, 12, 1, 2, 3, 8]):
        df = _days(spark, [("Monday", m, months[m]) for m in order])
        for parts in (1, 2, 3, 4):
            assert hypothesis.anova_month(df.repartition(parts)).first()["f_stat"] == 119 / 128


def test_two_group_anova_is_pooled_t_squared(spark):
    a, b = [1, 2, 3, 4, 9], [2, 4, 6, 11]
    df = _days(spark, [("Monday", 1, a), ("Monday", 2, b)])
    f = hypothesis.anova_month(df).first()["f_stat"]
    import statistics as s

    sp2 = ((len(a) - 1) * s.variance(a) + (len(b) - 1) * s.variance(b)) / (len(a) + len(b) - 2)
    t = (s.mean(a) - s.mean(b)) / (sp2 * (1 / len(a) + 1 / len(b))) ** 0.5
    assert f == pytest.approx(t * t)


def test_undefined_statistics_are_null(spark):
    one_row = _days(spark, [("Monday", 1, [1, 2, 3]), ("Sunday", 1, [5])])
    r = hypothesis.welch_t_test(one_row).first()
    assert (r["t_stat"], r["df"], r["p_value"]) == (None, None, None)
    missing_day = _days(spark, [(d, 1, [1, 2]) for d in ["Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday"]])
    r = hypothesis.anova_day_of_week(missing_day).first()
    assert (r["f_stat"], r["p_value"], r["n_groups"]) == (None, None, 6)
    single_month = _days(spark, [("Monday", 4, [1, 2, 3])])
    assert hypothesis.anova_month(single_month).first()["f_stat"] is None
    constant = _days(spark, [("Monday", 1, [2, 2]), ("Saturday", 1, [2, 2])])
    assert hypothesis.welch_t_test(constant).first()["t_stat"] is None


def test_one_row_group_adds_zero_within(spark):
    df = _days(spark, [("Monday", 1, [1, 2, 3]), ("Monday", 2, [10])])
    r = hypothesis.anova_month(df).first()
    assert r["f_stat"] is not None and r["n_groups"] == 2

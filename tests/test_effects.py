"""Factor effects against least squares over the single rows, and by hand."""

from __future__ import annotations

import numpy as np
import pytest

from cadence.operators.effects import factor_effects
from cadence.plans.activity import feature_rows
from cadence.plans.inference import month_and_weekday_effects

FACTORS = ["month", "day_of_week"]


def residual(rows, factors):
    columns = [[1.0] * len(rows)] + [[float(r[f] == level) for r in rows] for f in factors for level in sorted({r[f] for r in rows})]
    x, y = np.array(columns).T, np.array([float(r["session_count"]) for r in rows])
    return float(((y - x @ (np.linalg.pinv(x) @ y)) ** 2).sum()), np.linalg.matrix_rank(x)


def test_equals_least_squares_over_all_rows(spark, data_root):
    folder = f"{data_root}/sf0.001"
    series, checked = {}, 0
    for r in feature_rows(spark, folder).collect():
        series.setdefault(r.listener_id, []).append(r.asDict())
    found = month_and_weekday_effects(spark, folder).collect()
    assert sorted((r.listener_id, r.factor) for r in found) == sorted((i, f) for i in series for f in FACTORS)
    for r in found:
        rows = series[r.listener_id]
        full, rank = residual(rows, FACTORS)
        without, fewer = residual(rows, [f for f in FACTORS if f != r.factor])
        assert (r.df, r.df_resid) == (rank - fewer, len(rows) - rank)
        if r.f_stat is not None:
            checked += 1
            assert r.f_stat == pytest.approx((without - full) / r.df / (full / r.df_resid), rel=1e-6, abs=1e-8)
            assert r.effect_share == pytest.approx((without - full) / without, rel=1e-6, abs=1e-8) and 0 <= r.p_value <= 1
    assert checked


def test_by_hand_and_undefined_cases(spark):
    rows = [(1, m, d, c) for m, d, c in [(1, "a", 1), (1, "b", 3), (2, "a", 5), (2, "b", 7), (1, "a", 3), (1, "b", 5), (2, "a", 7), (2, "b", 9)]]
    rows += [(2, 1, "a", 4), (2, 1, "b", 4)] + [(3, m, "a" if m == 1 else "b", c) for m in (1, 2) for c in (1, 2)]
    got = {(r[0], r[1]): tuple(r[2:]) for r in factor_effects(
        spark.createDataFrame(rows, "listener_id long, month int, day_of_week string, session_count long"), FACTORS).collect()}
    # Months differ by 4, days by 2, and each cell holds two values one off its mean: R = 8 with 5 rows left over.
    assert got[1, "month"][:3] == (1, 5, pytest.approx(32 / (8 / 5))) and got[1, "month"][4] == pytest.approx(32 / 40)
    assert got[1, "day_of_week"][:3] == (1, 5, pytest.approx(8 / (8 / 5)))
    assert got[2, "month"] == (0, 0, None, None, None) and got[3, "month"] == (0, 2, None, None, None)

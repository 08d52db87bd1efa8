"""Queries without reference SQL, checked by their laws, brute force or an independent formula."""

from __future__ import annotations

import math
from collections import Counter, defaultdict

import numpy as np
import pytest

from cadence.plans import activity, inference, profiles, summaries


@pytest.fixture(scope="module")
def folder(data_root):
    return f"{data_root}/sf0.001"


def _betai(a: float, b: float, x: float) -> float:
    """Regularized incomplete beta by a continued fraction (independent of the library)."""
    if x <= 0 or x >= 1:
        return 0.0 if x <= 0 else 1.0
    lbeta = math.lgamma(a + b) - math.lgamma(a) - math.lgamma(b) + a * math.log(x) + b * math.log(1 - x)
    if x > (a + 1) / (a + b + 2):
        return 1.0 - _betai(b, a, 1 - x)
    c, d = 1.0, 1.0 - (a + b) * x / (a + 1)
    d = 1.0 / d
    h = d
    for m in range(1, 500):
        for num in (m * (b - m) * x / ((a + 2 * m - 1) * (a + 2 * m)), -(a + m) * (a + b + m) * x / ((a + 2 * m) * (a + 2 * m + 1))):
            d = 1.0 + num * d
            c = 1.0 + num / c
            d = 1.0 / d
            h *= d * c
    return math.exp(lbeta) * h / a


def test_p_values_match_independent_formula(spark, folder):
    for r in inference.welch_t_test(spark, folder).where("p_value is not null").collect():
        df, t = r["df"], r["t_stat"]
        assert r["p_value"] == pytest.approx(_betai(df / 2, 0.5, df / (df + t * t)), abs=1e-9)
    for r in inference.anova_month(spark, folder).where("p_value is not null").collect():
        d1, d2 = r["n_groups"] - 1, r["n_rows"] - r["n_groups"]
        assert r["p_value"] == pytest.approx(_betai(d2 / 2, d1 / 2, d2 / (d2 + d1 * r["f_stat"])), abs=1e-9)


def test_group_report_and_share_agree_with_tests(spark, folder):
    report = {r["listener_id"]: r for r in inference.group_tests_report(spark, folder).collect()}
    welch = {r["listener_id"]: r for r in inference.welch_t_test(spark, folder).collect()}
    assert set(report) == set(welch)
    for k, r in welch.items():
        assert report[k]["t_p"] == r["p_value"]
    share = inference.significant_listener_share(spark, folder).first()
    tested = [r["p_value"] for r in welch.values() if r["p_value"] is not None]
    assert (share["n_listeners"], share["n_tested"]) == (len(welch), len(tested))
    assert share["n_significant"] == sum(p < 0.05 for p in tested)


def test_approximate_queries_within_bounds(spark, folder):
    exact = defaultdict(set)
    n_events = Counter()
    events = activity.drop_null_keys(spark, folder).collect()
    for r in events:
        exact[r["date"]].add(r["song_name"])
        n_events[r["date"]] += 1
    for r in profiles.approx_daily_distinct_songs(spark, folder).collect():
        assert r["n_events"] == n_events[r["date"]]
        assert abs(r["distinct_songs"] - len(exact[r["date"]])) <= 0.15 * len(exact[r["date"]])
    values = defaultdict(list)
    for r in activity.feature_rows(spark, folder).collect():
        values[(r["listener_id"], r["is_weekend"])].append(r["session_count"])
    for r in summaries.approx_box_summary(spark, folder).collect():
        v = sorted(values[(r["listener_id"], r["is_weekend"])])
        assert r["n_days"] == len(v)
        tol = max(1, math.ceil(0.01 * len(v)))
        for q, p in ((r["q1"], 0.25), (r["median"], 0.5), (r["q3"], 0.75)):
            target = max(1, math.ceil(p * len(v)))
            ranks = [i + 1 for i, x in enumerate(v) if x == q]
            assert ranks and min(abs(rank - target) for rank in ranks) <= tol


def test_heavy_songs_bounds(spark, folder):
    starts = activity.keep_session_starts(spark, folder).collect()
    counts = Counter(r["song_name"] for r in starts)
    total = sum(counts.values())
    got = {r["song_name"]: r["est_sessions"] for r in profiles.approx_song_session_counts(spark, folder).collect()}
    for song, c in counts.items():
        if c >= 0.001 * total:
            assert song in got
    for song, est in got.items():
        assert counts[song] >= 0.0005 * total and counts[song] <= est <= counts[song] + 0.0005 * total


def test_drop_list_queries_match_listed_columns(spark, folder):
    assert activity.drop_listed_columns(spark, folder).columns == [
        "event_id", "listener_id", "song_name", "artist_name", "event_type", "received_ts", "event_post_ts"
    ]
    assert activity.rename_event_time(spark, folder).columns[5] == "event_ts"
    checks = activity.drop_list_check(spark, folder).collect()
    assert all(r["present"] for r in checks) and sum(r["repeat"] for r in checks) == 1

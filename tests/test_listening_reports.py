"""Next songs, daily profiles, month tests, regression and saved models against hand-made rows and plain versions."""

from __future__ import annotations

import datetime as dt
from collections import Counter, defaultdict

import numpy as np
import pytest

from cadence.operators import hypothesis, logistic, profiles
from cadence.operators.cleaning import with_event_time
from cadence.operators.sessions import next_items
from cadence.plans import pipelines
from cadence.sources.tables import read_play_events

DAY = dt.date(2025, 1, 6)


def rows_of(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_next_songs_equal_a_plain_walk(spark, data_root):
    events = read_play_events(spark, f"{data_root}/sf0.001").select("event_id", "listener_id", "song_name", "received_ts")
    starts = pipelines.session_starts(events.union(events)).checkpoint()
    days, pairs = defaultdict(list), Counter()
    for r in starts.collect():
        days[r.listener_id, r.date].append((r.event_time, r.event_id, r.song_name.encode()))
    for day in days.values():
        day.sort()
        pairs.update((a[2].decode(), b[2].decode()) for a, b in zip(day, day[1:]) if a[2] != b[2])
    want, ranks = [], Counter()
    for (song, after), n in sorted(pairs.items(), key=lambda x: (-x[1], x[0][1].encode())):
        ranks[song] += 1
        if ranks[song] <= 10:
            want.append((song, ranks[song], after, n))
    assert rows_of(profiles.followers(next_items(starts))) == sorted(want, key=repr) and want


def test_next_song_over_hours(spark):
    times = [(1, "A", 9, 59), (2, "B", 12, 0), (3, "A", 12, 0), (4, "C", 23, 59)]
    starts = spark.createDataFrame(
        [(i, 7, song, dt.datetime(2025, 1, 6, h, m), DAY) for i, song, h, m in times],
        "event_id long, listener_id long, song_name string, event_time timestamp, date date")
    found = {r.event_id: r.next_item for r in next_items(starts).collect()}
    assert found == {1: "B", 2: "A", 3: "C", 4: None}


def test_resent_events_count_once_in_the_daily_profile(spark):
    rows = [  # made-up plays: event 1 is sent again with another duration, event 2 again without a song
        (1, 7, "A", "2025-01-06T05:59:00Z", 1, 60_000), (1, 7, "A", "2025-01-06T05:59:00Z", 2, 120_000), (1, 7, "A", "2025-01-06T05:59:00Z", 2, 120_000),
        (2, 7, "B", "2025-01-06T06:00:00Z", 1, 60_000), (2, 7, None, "2025-01-06T06:00:00Z", 2, 60_000),
        (3, 7, "B", "2025-01-06T18:00:00Z", 1, -5), (4, 7, "A", "2025-01-06T23:00:00Z", 1, None), (5, 7, "A", "2025-01-07T01:00:00Z", 1, 1),
    ]
    events = spark.createDataFrame(rows, "event_id long, listener_id long, song_name string, received_ts string, event_post_ts int, play_duration_ms long")
    calendar = spark.createDataFrame([(DAY, "Saturday")], "date date, day_of_week string")  # a made-up name, to see it used
    assert rows_of(profiles.daily_profile(with_event_time(events), calendar)) == [(7, DAY, 4, 2, 2.0, 0.25, 0.25, 0.0, 0.5, 1)]


def test_pairwise_tests_with_correction(spark):
    months = {1: [1, 2, 3], 2: [4, 5, 9], 3: [11, 12, 13], 4: [5]}
    rows = spark.createDataFrame([(7, m, x) for m, xs in months.items() for x in xs] + [(8, 1, 2), (8, 1, 2), (8, 2, 3), (8, 2, 3)], "listener_id long, month int, session_count long")
    found = {(r.listener_id, r.month_a, r.month_b): r for r in hypothesis.pairwise_tests(rows, "month").collect()}
    assert len(found) == 7
    assert all(found[k].t_stat is found[k].p_value is found[k].p_adjusted is None for k in ((7, 1, 4), (7, 2, 4), (7, 3, 4), (8, 1, 2)))
    assert found[8, 1, 2].mean_diff == -1
    # Months 1 and 2: variances 1 and 7, so t = -4 / sqrt(8 / 3) with 64 / (1 / 2 + 49 / 2) = 2.56 degrees of freedom.
    one = found[7, 1, 2]
    assert (one.t_stat, one.t_df) == pytest.approx((-4 / (8 / 3) ** 0.5, 2.56))
    tested = sorted((found[7, a, b].p_value, found[7, a, b].p_adjusted) for a, b in ((1, 2), (1, 3), (2, 3)))
    p = [x for x, _ in tested]
    assert [x for _, x in tested] == pytest.approx([3 * p[0], max(3 * p[0], 2 * p[1]), min(1, max(3 * p[0], 2 * p[1], p[2]))])


def test_regression_ends_where_the_gradient_is_zero(spark):
    rng = np.random.default_rng(1)
    data = [(float(a), float(b), 3, int(a + rng.normal() > 1)) for a, b in rng.normal(size=(400, 2))]
    rows = logistic.balanced_rows(spark.createDataFrame(data, "a double, b double, same int, y int"), ["a", "b", "same"], "y").checkpoint()
    beta = logistic.fit_logistic(rows)
    x, y, w = (np.array(v, float) for v in zip(*rows.collect()))
    p = 1 / (1 + np.exp(-x @ beta))
    gradient = x.T @ (w * (p - y)) / len(y) + 0.01 * np.append(0, beta[1:])
    assert np.abs(gradient).max() < 1e-9 and beta[1] > 0.5 and beta[3] == 0
    assert w @ y == pytest.approx(len(y) / 2)
    assert logistic.balanced_rows(spark.createDataFrame([(1, 0)], "a int, y int"), ["a"], "y") is None

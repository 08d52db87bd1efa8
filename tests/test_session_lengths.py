"""Session sizes and hourly start counts from the chunked plan against a plain Python walk."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from cadence.operators import cleaning, profiles, sessions

SCHEMA = "event_id long, listener_id long, song_name string, received_ts string"
BASE = dt.datetime(2025, 3, 3, 21, 0, tzinfo=dt.timezone.utc)
GAP_US = 300_000_000


def _events(seed: int, n: int = 600) -> list[tuple]:
    """Made-up plays packed around hour borders and midnight, with ties, copies and null ids."""
    rng = random.Random(seed)
    rows, t = [], BASE
    for i in range(n):
        t += dt.timedelta(seconds=rng.choice([0, 1, 59, 120, 299, 300, 301, 400, 1800, 5000]))
        eid = None if rng.random() < 0.05 else i
        row = (eid, rng.choice([1, 2]), rng.choice(["A", "B"]), t.strftime("%Y-%m-%dT%H:%M:%S.%fZ"))
        rows.append(row)
        if rng.random() < 0.1:
            rows.append(row)  # an exact copy
        if rng.random() < 0.1:
            rows.append((i + 100_000, row[1], row[2], row[3]))  # another event at the same instant
    return rows


def _walk(rows: list[tuple]) -> tuple[Counter, Counter]:
    """Sessions as (listener, song, date, start, events, span) and starts per (listener, date, hour)."""
    groups = defaultdict(set)
    for eid, who, song, text in rows:
        t = dt.datetime.strptime(text, "%Y-%m-%dT%H:%M:%S.%fZ").replace(tzinfo=dt.timezone.utc)
        us = int(t.timestamp()) * 1_000_000 + t.microsecond
        groups[(who, song, t.date())].add((us, -1 if eid is None else eid))
    found, hours = Counter(), Counter()
    for (who, song, day), pairs in groups.items():
        times = sorted(pairs)
        start = last = None
        size = 0
        for us, _ in times:
            if last is None or us - last > GAP_US:
                if start is not None:
                    found[(who, song, day, start, size, last - start)] += 1
                start, size = us, 0
                hours[(who, day, (us // 3_600_000_000) % 24)] += 1
            size += 1
            last = us
        found[(who, song, day, start, size, last - start)] += 1
    return found, hours


def test_session_lengths_match_walk_across_chunk_borders(spark):
    rows = _events(7)
    parsed = cleaning.with_event_time(spark.createDataFrame(rows, SCHEMA))
    want, _ = _walk(rows)
    for chunk in (60, 7):
        got = sessions.session_lengths(parsed, chunk_minutes=chunk).collect()
        assert Counter(
            (r["listener_id"], r["song_name"], r["date"], r["start_us"], r["n_events"], r["duration_us"]) for r in got
        ) == want
        numbers = sorted((r["listener_id"], r["song_name"], r["date"], r["session_no"]) for r in got)
        per_group = defaultdict(list)
        for who, song, day, no in numbers:
            per_group[(who, song, day)].append(no)
        assert all(nos == list(range(1, len(nos) + 1)) for nos in per_group.values())


def test_hourly_starts_match_walk(spark):
    rows = _events(11)
    parsed = cleaning.with_event_time(spark.createDataFrame(rows, SCHEMA))
    _, want = _walk(rows)
    chunks = sessions.session_start_chunks(parsed)
    got = chunks.where(F.col("session_count") > 0).groupBy("listener_id", "date", "chunk").agg(F.sum("session_count"))
    assert Counter({(r[0], r[1], r[2]): r[3] for r in got.collect()}) == want
    rhythm = profiles.weekly_rhythm(chunks).collect()
    assert sum(r["n_sessions"] for r in rhythm) == sum(want.values())
    days = ["Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday"]
    assert all(days[r["day_pos"] - 1] == r["day_of_week"] for r in rhythm)
    assert any(r["day_of_week"] == "Monday" and r["hour"] == 21 for r in rhythm)  # the first play, 2025-03-03 21:00 UTC


def test_length_profile_totals_equal_session_count(spark):
    rows = _events(3)
    parsed = cleaning.with_event_time(spark.createDataFrame(rows, SCHEMA))
    want, _ = _walk(rows)
    prof = profiles.session_length_profile(sessions.session_lengths(parsed)).collect()
    assert sum(r["n_sessions"] for r in prof) == sum(want.values())
    assert sum(r["n_events"] for r in prof) == sum(k[4] * v for k, v in want.items())
    zero = [r for r in prof if r["bucket"] == "0"]
    assert all(r["max_minutes"] == 0.0 for r in zero)

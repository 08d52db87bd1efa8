"""Yearly reviews and shareable counts against hand-made rows."""

from __future__ import annotations

import datetime as dt

from cadence.operators import reviews


def day(text):
    return dt.date.fromisoformat(text)


def test_year_in_review(spark):
    rows = [
        (1, "2024-12-31", "a", "X"), (1, "2025-01-01", "a", "X"), (1, "2025-01-02", "b", None), (1, "2025-01-02", "a", "Y"),
        (1, "2025-01-05", "c", "X"), (1, "2025-01-05", "c", "Y"), (2, "2025-03-01", "a", "X"), (2, "2025-03-01", "b", "X"),
        (2, "2025-03-01", "c", "X"), (3, "2025-03-01", "a", None)]
    starts = spark.createDataFrame([(i, day(d), s, a) for i, d, s, a in rows], "listener_id long, date date, song_name string, artist_name string")
    assert {tuple(r) for r in reviews.year_in_review(starts).collect()} == {
        (1, 2024, 1, 1, 1, "a", "X", 1, day("2024-12-31"), 1),
        (1, 2025, 5, 3, 2, "a", "X", 2, day("2025-01-02"), 2),
        (2, 2025, 3, 3, 3, "a", "X", 1, day("2025-03-01"), 1),
        (3, 2025, 1, 1, 1, "a", None, None, day("2025-03-01"), 1)}


def test_small_countries_are_merged(spark):
    def month(m, listeners):
        return [(i, dt.date(2025, m, 1 + i % 20), c) for c, ids in listeners.items() for i in ids]

    rows = month(1, {"AA": range(2), "BB": range(1, 4), "CC": range(6), "DD": range(9)})  # AA and BB hold four people, so CC joins them
    rows += month(2, {"AA": range(5), "BB": range(7)}) + month(3, {"AA": range(3), "BB": range(4)}) + month(4, {"AA": range(4), "BB": range(4, 8), "CC": range(5)})
    starts = spark.createDataFrame(rows, "listener_id long, date date, ip_country_code string")
    assert {(r.month.month, *r[1:]) for r in reviews.shareable_counts(starts.union(starts)).collect()} == {
        (1, "(other)", 6, 22), (1, "DD", 9, 18), (2, "AA", 5, 10), (2, "BB", 7, 14), (4, "(other)", 8, 16), (4, "CC", 5, 10)}


def test_last_version_of_a_start_counts(spark):
    t, posted = dt.datetime(2025, 1, 1, 10), dt.datetime(2025, 1, 2)
    rows = [(1, 5, "s", "old", t, posted), (1, 5, "s", "new", t, posted + dt.timedelta(1)), (2, 5, "s", "later", t + dt.timedelta(minutes=5), posted)]
    events = spark.createDataFrame([(*r, day("2025-01-01")) for r in rows],
                                   "event_id long, listener_id long, song_name string, artist_name string, event_time timestamp, event_post_ts timestamp, date date")
    assert [tuple(r) for r in reviews.latest_starts(events, "artist_name").collect()] == [(5, day("2025-01-01"), "s", "new")]

"""Timestamp parsing, the five-minute session rule and daily counts on hand-made events."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from cadence.functions.timestamps import format_family, parse_timestamp_text, timestamp_status
from cadence.operators import cleaning
from cadence.plans import pipelines

# Hand-made events: (event_id, listener_id, song_name, received_ts).
EVENTS = [
    (1, 7, "A", "2025-01-06T10:00:00Z"),  # first of its song and date
    (2, 7, "A", "2025-01-06T10:04:00.000Z"),  # 4 minutes later
    (3, 7, "A", "2025-01-06 10:09:00"),  # exactly 5 minutes later: continues
    (4, 7, "A", "2025-01-06T10:14:00.001Z"),  # 5 minutes and 1 ms: starts
    (5, 7, "B", "2025-01-06T10:02:00Z"),  # another song
    (6, 7, "B", "2025-01-06T10:02:00Z"),  # same time: tie broken by event id
    (7, 7, "C", "2025-01-06T23:59:00Z"),
    (8, 7, "C", "2025-01-07T00:01:00Z"),  # two minutes later, but a new UTC date
    (9, 7, "A", "2025-01-06T23:30:00-08:00"),  # falls on 2025-01-07 in UTC
    (10, 7, None, "2025-01-06T12:00:00Z"),  # null song
    (11, 7, "A", None),  # null time
    (12, 7, "A", "junk"),  # rejected text
]
SCHEMA = "event_id long, listener_id long, song_name string, received_ts string"


def test_accepted_formats_and_status(spark):
    texts = [
        ("2025-01-06T10:00:00Z", dt.datetime(2025, 1, 6, 10)),
        ("2025-01-06T10:00:00.123Z", dt.datetime(2025, 1, 6, 10, 0, 0, 123000)),
        ("2025-01-06T10:00:00.123456Z", dt.datetime(2025, 1, 6, 10, 0, 0, 123456)),
        ("2025-01-06 10:00:00", dt.datetime(2025, 1, 6, 10)),
        ("2025-01-06T02:00:00.000-08:00", dt.datetime(2025, 1, 6, 10)),
        ("2025-01-06T23:30:00+05:45", dt.datetime(2025, 1, 6, 17, 45)),
        ("2025-13-06T10:00:00Z", None),
        ("2025-02-30T10:00:00Z", None),
        ("2025-01-06T10:00:00.1234567Z", None),
        ("", None),
        ("   ", None),
        ("N/A", None),
        ("0", None),
        (None, None),
    ]
    df = spark.createDataFrame([(t,) for t, _ in texts], "s string")
    out = df.select("s", parse_timestamp_text("s").alias("t"))
    got = {r["s"]: r["t"] for r in out.collect()}
    for text, expected in texts:
        assert got[text] == expected, text
    status = df.select(timestamp_status("s", parse_timestamp_text("s")).alias("x")).collect()
    assert [r["x"] for r in status] == ["ok"] * 6 + ["invalid"] * 7 + ["null"]


def test_format_family(spark):
    df = spark.createDataFrame(
        [("2025-01-06T10:00:00Z",), ("2025-01-06T10:00:00+01:00",), ("2025-01-06 10:00:00",), ("x",), (None,)],
        "s string",
    )
    fam = [r[0] for r in df.select(format_family("s", parse_timestamp_text("s"))).collect()]
    assert fam == ["utc_z", "offset", "naive", "invalid", "null"]


def test_session_starts_and_daily_counts(spark):
    events = spark.createDataFrame(EVENTS, SCHEMA)
    starts = pipelines.session_starts(events).select("event_id").collect()
    assert sorted(r[0] for r in starts) == [1, 4, 5, 7, 8, 9]
    counts = {r["date"]: r["session_count"] for r in pipelines.daily_counts(events).collect()}
    assert counts == {dt.date(2025, 1, 6): 4, dt.date(2025, 1, 7): 2}


def test_gaps_are_microseconds_and_ties_are_zero(spark):
    events = spark.createDataFrame(EVENTS, SCHEMA)
    gaps = {r["event_id"]: r["gap_us"] for r in pipelines.session_events(events).collect()}
    assert gaps[1] is None
    assert gaps[3] == 300_000_000
    assert gaps[4] == 300_001_000
    assert gaps[6] == 0
    assert gaps[8] is None


def test_copies_change_nothing(spark):
    events = spark.createDataFrame(EVENTS + EVENTS[:9], SCHEMA)
    counts = {r["date"]: r["session_count"] for r in pipelines.daily_counts(events).collect()}
    assert counts == {dt.date(2025, 1, 6): 4, dt.date(2025, 1, 7): 2}


def test_rejected_text_is_quarantined_not_fatal(spark):
    events = spark.createDataFrame(EVENTS + [(13, 7, "A", "  ")], SCHEMA)
    bad = {r["event_id"]: r["reason"] for r in cleaning.bad_timestamps(events).collect()}
    assert bad == {12: "unparseable", 13: "blank"}


def test_result_ignores_partitioning(spark):
    events = spark.createDataFrame(EVENTS, SCHEMA)
    a = sorted(pipelines.daily_counts(events).collect())
    b = sorted(pipelines.daily_counts(events.repartition(7, F.rand(3))).collect())
    assert a == b


def test_pooled_series_chains_listeners(spark):
    rows = [(1, 1, "A", "2025-01-06T10:00:00Z"), (2, 2, "A", "2025-01-06T10:03:00Z")]
    events = spark.createDataFrame(rows, SCHEMA)
    per_listener = pipelines.daily_counts(events).agg(F.sum("session_count")).first()[0]
    pooled = pipelines.daily_counts(events, ()).agg(F.sum("session_count")).first()[0]
    assert (per_listener, pooled) == (2, 1)

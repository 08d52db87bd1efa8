"""Composed pipelines from raw events to sessions and daily features.

Each function is DataFrame in, DataFrame out, and builds one lazy plan: the
Parquet scan reads only the columns the result needs, timestamp parsing and
filters fuse into one code-generated stage, sessionizing shuffles on (series, song,
date, hour), so a hot song-day is spread, and the daily count shuffles only pre-aggregated rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadence.functions.timestamps import parse_timestamp_text, utc_date
from cadence.operators.cleaning import bad_timestamps, drop_listed_columns, rename_event_time, with_event_time
from cadence.operators.features import calendar_dates, daily_features
from cadence.operators.sessions import keep_session_starts, session_start_chunks, session_start_counts, sessionize

SESSION_TABLE_COLUMNS = [
    "event_id",
    "listener_id",
    "song_name",
    "artist_name",
    "event_type",
    "event_ts",
    "event_post_ts",
    "date",
    "gap_us",
]


def session_events(events: DataFrame, by: Sequence[str] = ("listener_id",)) -> DataFrame:
    """Kept events (song and parsed time present) with ``gap_us`` and ``new_session``."""
    return sessionize(with_event_time(events), by)


def session_starts(events: DataFrame, by: Sequence[str] = ("listener_id",)) -> DataFrame:
    """One row per session start of the raw log."""
    return keep_session_starts(session_events(events, by))


def item_day_counts(events: DataFrame, by: Sequence[str] = ("listener_id",)) -> DataFrame:
    """Session starts per (by, song, UTC date) from the raw log, robust to hot groups and copies."""
    parsed = with_event_time(events.select(*by, "song_name", "received_ts"))
    return session_start_counts(parsed, by, "song_name")


def daily_counts(events: DataFrame, by: Sequence[str] = ("listener_id",)) -> DataFrame:
    """Sessions per (by, UTC date) straight from the raw log."""
    parsed = with_event_time(events.select(*by, "song_name", "received_ts"))
    return session_start_chunks(parsed, by, "song_name").groupBy(*by, "date").agg(F.sum("session_count").alias("session_count"))


def feature_table(
    events: DataFrame,
    calendar: DataFrame,
    by: Sequence[str] = ("listener_id",),
    window: int = 7,
    complete_only: bool = True,
) -> DataFrame:
    """Raw log and text calendar to the daily feature table."""
    return daily_features(daily_counts(events, by), calendar_dates(calendar), by, window, complete_only)


def clean_activity(events: DataFrame, drop_list: DataFrame) -> DataFrame:
    """Drop list, rename, parse, sessionize: one row per session start with surviving columns."""
    renamed = rename_event_time(drop_listed_columns(events, drop_list))
    typed = renamed.withColumn("event_ts", parse_timestamp_text("event_ts")).withColumn("date", utc_date("event_ts"))
    starts = keep_session_starts(sessionize(typed, ("listener_id",), "song_name", "event_ts"))
    keep = [c for c in SESSION_TABLE_COLUMNS if c in starts.columns]
    return starts.select(*keep)


def quarantine(events: DataFrame) -> DataFrame:
    """Events whose received timestamp text is present but rejected, all columns kept."""
    return bad_timestamps(events)


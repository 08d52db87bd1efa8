"""Named queries from raw events to sessions and daily features.

Each function takes a Spark session and the folder holding the tables
(``play_events``, ``day_calendar``, ``drop_columns`` as Parquet) and returns a
lazy DataFrame.  Jobs that must leave a table behind write it below the
session's checkpoint root, or in the folder ``output``, where it replaces that of
an earlier run, and return what they wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cadence.operators import cleaning, features
from cadence.plans import pipelines
from cadence.sources.sinks import job_output, write_and_reload, write_parquet
from cadence.sources.tables import read_day_calendar, read_drop_columns, read_play_events

LISTENER = ("listener_id",)
POOLED: tuple[str, ...] = ()


def drop_listed_columns(spark: SparkSession, folder: str) -> DataFrame:
    """The event log without the columns named in the drop list."""
    return cleaning.drop_listed_columns(read_play_events(spark, folder), read_drop_columns(spark, folder))


def rename_event_time(spark: SparkSession, folder: str) -> DataFrame:
    """Drop list applied, then received_ts renamed to event_ts (text, unparsed)."""
    return cleaning.rename_event_time(drop_listed_columns(spark, folder))


def drop_list_check(spark: SparkSession, folder: str) -> DataFrame:
    """Each drop-list entry cleaned, with presence and repeat flags."""
    events = read_play_events(spark, folder)
    return cleaning.drop_list_check(read_drop_columns(spark, folder), events.columns)


def normalize_timestamps(spark: SparkSession, folder: str) -> DataFrame:
    """Every event's received_ts as a UTC instant with its parse status."""
    events = read_play_events(spark, folder).select("event_id", "received_ts")
    return cleaning.normalize_timestamps(events).select("event_id", "received_ts", "event_time", "status")


def event_date(spark: SparkSession, folder: str) -> DataFrame:
    """Every event's parsed instant and UTC date."""
    events = read_play_events(spark, folder).select("event_id", "received_ts")
    return cleaning.with_event_time(events).select("event_id", "event_time", "date")


def drop_null_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Events that have both a song name and a parsed date."""
    events = read_play_events(spark, folder).select("event_id", "listener_id", "song_name", "received_ts")
    kept = cleaning.drop_null_keys(cleaning.with_event_time(events), ["song_name", "date"])
    return kept.select("event_id", "listener_id", "song_name", "event_time", "date")


def _session_events(spark: SparkSession, folder: str) -> DataFrame:
    events = read_play_events(spark, folder).select("event_id", "listener_id", "song_name", "received_ts")
    return pipelines.session_events(events, LISTENER)


def event_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Microseconds since the previous event of the same listener, song and date."""
    return _session_events(spark, folder).select("event_id", "listener_id", "song_name", "event_time", "date", "gap_us")


def session_start_flags(spark: SparkSession, folder: str) -> DataFrame:
    """Every kept event with its session-start flag."""
    return _session_events(spark, folder).select(
        "event_id", "listener_id", "song_name", "event_time", "date", "new_session"
    )


def keep_session_starts(spark: SparkSession, folder: str) -> DataFrame:
    """The first event of every session with its listed columns."""
    events = read_play_events(spark, folder).select(
        "event_id", "listener_id", "song_name", "artist_name", "event_type", "received_ts", "event_post_ts"
    )
    return pipelines.session_starts(events, LISTENER).select(
        "event_id", "listener_id", "song_name", "artist_name", "event_type", "event_time", "event_post_ts", "date"
    )


def daily_session_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Sessions per listener and UTC date."""
    return pipelines.daily_counts(read_play_events(spark, folder), LISTENER)


def daily_counts_single_series(spark: SparkSession, folder: str) -> DataFrame:
    """Sessions per UTC date with all listeners pooled into one series."""
    return pipelines.daily_counts(read_play_events(spark, folder), POOLED)


def normalize_date_keys(spark: SparkSession, folder: str) -> DataFrame:
    """The calendar with its text dates as dates."""
    return features.calendar_dates(read_day_calendar(spark, folder))


def _calendar(spark: SparkSession, folder: str) -> DataFrame:
    return features.calendar_dates(read_day_calendar(spark, folder))


def calendar_left_join(spark: SparkSession, folder: str) -> DataFrame:
    """Daily counts with the calendar day name, misses kept as null."""
    joined = features.calendar_left_join(daily_session_counts(spark, folder), _calendar(spark, folder))
    return joined.select("listener_id", "date", "session_count", "day_of_week")


def month_feature(spark: SparkSession, folder: str) -> DataFrame:
    """Daily counts with the month number."""
    return features.add_month(daily_session_counts(spark, folder))


def weekend_flag(spark: SparkSession, folder: str) -> DataFrame:
    """Joined daily rows with the weekend flag from the day name."""
    flagged = features.add_weekend_flag(calendar_left_join(spark, folder))
    return flagged.select("listener_id", "date", "day_of_week", "is_weekend")


def rolling_average(spark: SparkSession, folder: str) -> DataFrame:
    """Daily counts with the 7-row trailing mean per listener."""
    return features.rolling_average(daily_session_counts(spark, folder), LISTENER)


def feature_rows(spark: SparkSession, folder: str, by=LISTENER) -> DataFrame:
    """The daily feature table, incomplete rows dropped, without writing it."""
    return pipelines.feature_table(read_play_events(spark, folder), read_day_calendar(spark, folder), by)


def all_feature_rows(spark: SparkSession, folder: str) -> DataFrame:
    """The daily feature table with its incomplete rows: each listener's first dates, and those that the calendar lacks."""
    return pipelines.feature_table(
        read_play_events(spark, folder), read_day_calendar(spark, folder), LISTENER, complete_only=False
    )


def drop_incomplete_rows(spark: SparkSession, folder: str) -> DataFrame:
    """All features, then rows with any null removed."""
    return features.drop_incomplete_rows(all_feature_rows(spark, folder))


def daily_features(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Flagship job: validate the drop list, quarantine bad times, write and return the feature table."""
    events = read_play_events(spark, folder)
    drop_list = read_drop_columns(spark, folder)
    cleaning.drop_listed_columns(events, drop_list)  # fails on an unknown listed name
    table = pipelines.feature_table(events, read_day_calendar(spark, folder), LISTENER)
    with job_output(spark, "daily_features", output) as out:
        write_parquet(pipelines.quarantine(events), f"{out}/quarantine")
        return write_and_reload(spark, table, f"{out}/features")


def daily_features_single_series(spark: SparkSession, folder: str) -> DataFrame:
    """The feature table of all listeners pooled into one series keyed by date."""
    return feature_rows(spark, folder, POOLED)


def daily_series(spark: SparkSession, folder: str) -> DataFrame:
    """Each listener's daily counts in date order."""
    return feature_rows(spark, folder).select("listener_id", "date", "session_count").orderBy("listener_id", "date")


def trend_series(spark: SparkSession, folder: str) -> DataFrame:
    """Raw and smoothed daily counts in date order."""
    cols = ["listener_id", "date", "session_count", "rolling_avg"]
    return feature_rows(spark, folder).select(*cols).orderBy("listener_id", "date")


def bad_timestamp_quarantine(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Write the rows with rejected timestamp text to a side table and list them."""
    with job_output(spark, "quarantine", output) as out:
        rows = write_and_reload(spark, pipelines.quarantine(read_play_events(spark, folder)), out)
    return rows.select("event_id", "listener_id", "received_ts", "reason")


def compact_event_log(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Write and return the log with one row per event, the version that arrived last."""
    latest = cleaning.latest_versions(read_play_events(spark, folder))
    with job_output(spark, "compact_event_log", output) as out:
        return write_and_reload(spark, latest, out)


def clean_activity(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Cleaning job: quarantine bad times, write and return the session-start table."""
    events = read_play_events(spark, folder)
    starts = pipelines.clean_activity(events, read_drop_columns(spark, folder))
    with job_output(spark, "clean_activity", output) as out:
        write_parquet(pipelines.quarantine(events), f"{out}/quarantine")
        return write_and_reload(spark, starts, f"{out}/sessions")


def daily_session_counts_job(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Job: validate the drop list, quarantine bad times, write and return the per-listener daily counts."""
    events = read_play_events(spark, folder)
    kept = cleaning.drop_listed_columns(events, read_drop_columns(spark, folder))
    counts = pipelines.daily_counts(kept, LISTENER)
    with job_output(spark, "daily_session_counts", output) as out:
        write_parquet(pipelines.quarantine(events), f"{out}/quarantine")
        return write_and_reload(spark, counts, f"{out}/counts")

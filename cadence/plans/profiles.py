"""Named queries profiling the raw log: activity, duplicates, lateness, formats, gaps."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadence.operators import cleaning, profiles, reviews, sessions
from cadence.operators.features import calendar_dates
from cadence.plans import pipelines
from cadence.plans.activity import LISTENER
from cadence.sources.tables import read_day_calendar, read_play_events
from cadence.workspace import checkpoint_root


def _item_days(spark: SparkSession, folder: str) -> DataFrame:
    return pipelines.item_day_counts(read_play_events(spark, folder), LISTENER)


def listener_activity_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Per-listener events, sessions, active dates and share of all sessions."""
    checkpoint_root(spark)
    events = read_play_events(spark, folder).select("listener_id")
    daily = _item_days(spark, folder).groupBy("listener_id", "date").agg(F.sum("session_count").alias("session_count"))
    return profiles.activity_totals(events, daily, LISTENER)


def top_songs_per_listener(spark: SparkSession, folder: str) -> DataFrame:
    """Each listener's ten songs with the most sessions."""
    return profiles.top_items(_item_days(spark, folder), LISTENER, "song_name", 10)


def duplicate_event_report(spark: SparkSession, folder: str) -> DataFrame:
    """Event ids on several rows, separating exact repeats from re-sent rows that differ."""
    return profiles.duplicate_ids(read_play_events(spark, folder))


def late_arrival_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Late-arrival counts per UTC event date."""
    return profiles.late_arrivals(read_play_events(spark, folder).select("received_ts", "event_post_ts"))


def timestamp_format_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Rows per received-timestamp format family."""
    return profiles.timestamp_formats(read_play_events(spark, folder).select("received_ts"))


def session_gap_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Gap counts per bucket around the five-minute threshold."""
    events = read_play_events(spark, folder).select("event_id", "listener_id", "song_name", "received_ts")
    return profiles.gap_histogram(pipelines.session_events(events, LISTENER))


def approx_song_session_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Songs holding at least 0.1% of all sessions, with their session counts."""
    checkpoint_root(spark)
    return profiles.heavy_items(_item_days(spark, folder), "song_name", 0.001)


def approx_daily_distinct_songs(spark: SparkSession, folder: str) -> DataFrame:
    """Events and approximate distinct songs per UTC date."""
    events = read_play_events(spark, folder).select("event_id", "song_name", "received_ts")
    kept = cleaning.drop_null_keys(cleaning.with_event_time(events), ["song_name", "event_time"])
    return profiles.daily_distinct_items(kept, "song_name").select("date", "n_events", F.col("distinct_songs"))


def session_length_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Per listener, sessions by span from first to last event, with events per session."""
    checkpoint_root(spark)
    events = read_play_events(spark, folder).select("event_id", "listener_id", "song_name", "received_ts")
    lengths = sessions.session_lengths(cleaning.with_event_time(events), LISTENER)
    return profiles.session_length_profile(lengths, LISTENER)


def listener_weekly_rhythm(spark: SparkSession, folder: str) -> DataFrame:
    """Per listener, session starts by UTC day of week and hour: the table behind a listening heat map."""
    events = read_play_events(spark, folder).select("listener_id", "song_name", "received_ts")
    hours = sessions.session_start_chunks(cleaning.with_event_time(events), LISTENER)
    return profiles.weekly_rhythm(hours, LISTENER)


def monthly_artist_chart(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly chart of artists by listening sessions; a song is told by its title and artist together."""
    checkpoint_root(spark)
    songs = ["song_name", "artist_name"]
    events = cleaning.with_event_time(read_play_events(spark, folder).select("listener_id", *songs, "received_ts"))
    return profiles.monthly_chart(sessions.session_start_counts(events, ("listener_id",), songs))


def songs_played_next(spark: SparkSession, folder: str) -> DataFrame:
    """For each song the ten others that listeners most often start right after it."""
    events = read_play_events(spark, folder).select("event_id", "listener_id", "song_name", "received_ts")
    return profiles.followers(sessions.next_items(pipelines.session_starts(events, LISTENER), LISTENER))


def daily_listening_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Per listener and date sessions, songs, minutes played and the part of the day, for days that the calendar has."""
    events = read_play_events(spark, folder).select(
        "event_id", "listener_id", "song_name", "received_ts", "event_post_ts", "play_duration_ms")
    return profiles.daily_profile(cleaning.with_event_time(events), calendar_dates(read_day_calendar(spark, folder)))


def year_in_review(spark: SparkSession, folder: str) -> DataFrame:
    """Each listener's year: totals, discoveries, favourite song and artist, busiest day and longest streak."""
    checkpoint_root(spark)
    events = read_play_events(spark, folder).select("event_id", "listener_id", "song_name", "artist_name", "received_ts", "event_post_ts")
    return reviews.year_in_review(reviews.latest_starts(cleaning.with_event_time(events), "artist_name"))


def shareable_country_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly listeners and sessions by country, small countries merged so that no figure is about fewer than five people."""
    checkpoint_root(spark)
    events = read_play_events(spark, folder).select("event_id", "listener_id", "song_name", "ip_country_code", "received_ts", "event_post_ts")
    return reviews.shareable_counts(reviews.latest_starts(cleaning.with_event_time(events), "ip_country_code"))

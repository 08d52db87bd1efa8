"""Named queries exporting stage tables as CSV text and reading them back, and the archive of sessions by month."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadence.operators.features import calendar_dates, daily_features
from cadence.operators.sessions import daily_session_counts
from cadence.plans import pipelines
from cadence.plans.activity import LISTENER
from cadence.sources.csv_io import read_csv, write_csv
from cadence.sources.sinks import job_output, read_parts, replace_parts
from cadence.sources.tables import read_day_calendar, read_drop_columns, read_play_events

ARCHIVE_SCHEMA = (
    "event_id long, listener_id long, song_name string, artist_name string, event_type string, event_ts timestamp,"
    " event_post_ts timestamp, date date, gap_us long, month string"
)


def csv_round_trip(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Write the cleaned session table as CSV, in place of an earlier one in ``output``, and return it read back."""
    sessions = pipelines.clean_activity(read_play_events(spark, folder), read_drop_columns(spark, folder))
    with job_output(spark, "csv_round_trip", output) as out:
        write_csv(sessions, f"{out}/sessions")
        return read_csv(spark, f"{out}/sessions", sessions.schema)


def csv_stage_sink(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Write the session, daily count and feature tables as CSV; return the features read back.

    The session table is written once and the later stages are computed from
    those files, so each stage's export is also its input to the next.  In the folder ``output`` they
    replace those of an earlier run, all together.
    """
    events = read_play_events(spark, folder)
    sessions = pipelines.clean_activity(events, read_drop_columns(spark, folder))
    with job_output(spark, "csv_stage_sink", output) as out:
        write_csv(sessions, f"{out}/sessions")
        starts = read_csv(spark, f"{out}/sessions", sessions.schema)
        counts = daily_session_counts(starts, LISTENER)
        write_csv(counts, f"{out}/daily_counts")
        counts = read_csv(spark, f"{out}/daily_counts", counts.schema)
        features = daily_features(counts, calendar_dates(read_day_calendar(spark, folder)), LISTENER)
        write_csv(features, f"{out}/features")
        return read_csv(spark, f"{out}/features", features.schema)


def archive_sessions(spark: SparkSession, events: DataFrame, drop_list: DataFrame, archive: str) -> None:
    """Add the sessions of ``events`` to the folder ``archive``, where they replace the UTC months that they fall in."""
    sessions = pipelines.clean_activity(events, drop_list)
    replace_parts(spark, sessions.withColumn("month", F.date_format("date", "yyyy-MM")), archive, "month")


def archived_sessions(spark: SparkSession, archive: str) -> DataFrame:
    """The session table in the folder ``archive``, with the ``month`` as text."""
    return read_parts(spark, archive, ARCHIVE_SCHEMA, "month")


def archive_summary(spark: SparkSession, archive: str) -> DataFrame:
    """Per archived month its sessions, listeners, and first and last session start."""
    by_month = archived_sessions(spark, archive).groupBy(F.to_date("month", "yyyy-MM").alias("month"))
    return by_month.agg(
        F.count("*").alias("n_sessions"), F.count_distinct("listener_id").alias("n_listeners"),
        F.min("event_ts").alias("first_start"), F.max("event_ts").alias("last_start"))

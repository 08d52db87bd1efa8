"""Declared schemas and Parquet readers for the input tables.

Reads always pass a declared schema, so a file with a drifted or missing column
fails at the scan instead of producing silently retyped data, and the scan
only materializes the columns a query actually uses (column pruning).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

PLAY_EVENTS_SCHEMA = T.StructType(
    [
        T.StructField("event_id", T.LongType()),
        T.StructField("listener_id", T.LongType()),
        T.StructField("song_name", T.StringType()),
        T.StructField("artist_name", T.StringType()),
        T.StructField("album_name", T.StringType()),
        T.StructField("event_type", T.StringType()),
        T.StructField("received_ts", T.StringType()),
        T.StructField("event_ts", T.TimestampType()),
        T.StructField("event_post_ts", T.TimestampType()),
        T.StructField("utc_offset_seconds", T.IntegerType()),
        T.StructField("play_duration_ms", T.LongType()),
        T.StructField("media_duration_ms", T.LongType()),
        T.StructField("end_reason_type", T.StringType()),
        T.StructField("container_type", T.StringType()),
        T.StructField("shuffle_play", T.BooleanType()),
        T.StructField("device_type", T.StringType()),
        T.StructField("client_ip_address", T.StringType()),
        T.StructField("ip_country_code", T.StringType()),
    ]
)

DAY_CALENDAR_SCHEMA = T.StructType(
    [T.StructField("cal_date", T.StringType()), T.StructField("day_of_week", T.StringType())]
)

DROP_COLUMNS_SCHEMA = T.StructType(
    [T.StructField("list_pos", T.IntegerType()), T.StructField("column_name", T.StringType())]
)


def table_path(folder: str, name: str) -> str:
    """Path of table ``name`` stored as ``<folder>/<name>.parquet``."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_play_events(spark: SparkSession, folder: str) -> DataFrame:
    """The raw play-event log, typed by :data:`PLAY_EVENTS_SCHEMA`."""
    return spark.read.schema(PLAY_EVENTS_SCHEMA).parquet(table_path(folder, "play_events"))


def read_day_calendar(spark: SparkSession, folder: str) -> DataFrame:
    """The date-to-day-name lookup with its dates still as text."""
    return spark.read.schema(DAY_CALENDAR_SCHEMA).parquet(table_path(folder, "day_calendar"))


def read_drop_columns(spark: SparkSession, folder: str) -> DataFrame:
    """The list of event columns to remove before sessionizing."""
    return spark.read.schema(DROP_COLUMNS_SCHEMA).parquet(table_path(folder, "drop_columns"))

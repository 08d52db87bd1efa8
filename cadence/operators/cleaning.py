"""Cleaning of the raw event log: drop list, rename, time parsing, null keys.

The drop list is a handful of column names, so it is the one thing collected
to the driver; every row-level step stays a lazy column expression.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cadence.functions.timestamps import (
    parse_timestamp_patterns,
    parse_timestamp_text,
    rejection_reason,
    timestamp_status,
    utc_date,
)


def clean_listed_name(name: Column | str) -> Column:
    """Trim white space, then remove one pair of outer single quotes."""
    c = F.col(name) if isinstance(name, str) else name
    trimmed = F.regexp_replace(c, r"^\s+|\s+$", "")
    return F.regexp_replace(trimmed, r"^'(.*)'$", "$1")


def drop_list_check(drop_list: DataFrame, columns: list[str]) -> DataFrame:
    """Each listed name after cleaning, whether it is a column, and whether it repeats."""
    first = Window.partitionBy("clean_name").orderBy("list_pos")
    return (
        drop_list.withColumn("clean_name", clean_listed_name("column_name"))
        .withColumn("present", F.col("clean_name").isin(*columns))
        .withColumn("repeat", F.row_number().over(first) > 1)
        .select("list_pos", "column_name", "clean_name", "present", "repeat")
    )


def listed_names(drop_list: DataFrame) -> list[str]:
    """Cleaned, de-duplicated names of the drop list in list order."""
    rows = (
        drop_list.select("list_pos", clean_listed_name("column_name").alias("name"))
        .orderBy("list_pos")
        .collect()
    )
    return list(dict.fromkeys(r["name"] for r in rows))


def drop_listed_columns(events: DataFrame, drop_list: DataFrame) -> DataFrame:
    """Remove every listed column; fail if a cleaned name is not an exact column name."""
    names = listed_names(drop_list)
    unknown = [n for n in names if n not in events.columns]
    if unknown:
        raise ValueError(f"drop list names columns the event log lacks: {unknown}")
    return events.select(*[c for c in events.columns if c not in set(names)])


def rename_event_time(events: DataFrame, source: str = "received_ts", target: str = "event_ts") -> DataFrame:
    """Make the received timestamp text the event-time column (after the drop list)."""
    if target in events.columns:
        raise ValueError(f"{target} still exists; apply the drop list before renaming")
    return events.withColumnRenamed(source, target)


def with_event_time(events: DataFrame, text: str = "received_ts", out: str = "event_time") -> DataFrame:
    """Add the parsed UTC instant ``out`` and its UTC ``date``."""
    return events.withColumn(out, parse_timestamp_text(text)).withColumn("date", utc_date(out))


def normalize_timestamps(events: DataFrame, text: str = "received_ts") -> DataFrame:
    """Parsed instant and parse status ('ok', 'null', 'invalid') of every row."""
    parsed = events.withColumn("event_time", parse_timestamp_text(text))
    return parsed.withColumn("status", timestamp_status(text, "event_time"))


def read_timestamps(events: DataFrame, patterns: Sequence[str], text: str = "received_ts") -> DataFrame:
    """Add ``event_time`` and ``pattern_no``: ``text`` read by the standard form, then by ``patterns`` in their order."""
    time, number = parse_timestamp_patterns(text, patterns)
    return events.withColumns({"event_time": time, "pattern_no": number})


def drop_null_keys(events: DataFrame, keys: list[str]) -> DataFrame:
    """Discard rows that cannot be grouped because a key is null."""
    return events.dropna(subset=keys)


def bad_timestamps(events: DataFrame, text: str = "received_ts") -> DataFrame:
    """Rows whose timestamp text is present but rejected, with a 'blank'/'unparseable' reason."""
    rejected = F.col(text).isNotNull() & parse_timestamp_text(text).isNull()
    return events.where(rejected).withColumn("reason", rejection_reason(text))


def latest_versions(events: DataFrame, key: str = "event_id", posted: str = "event_post_ts") -> DataFrame:
    """One whole row per ``key``, the one that arrived last; rows equal in both columns must be copies.

    Rows are dealt out by key before they are compared: few keys repeat, so sorting them before the shuffle as well saves nothing.
    """
    latest = events.repartition(key).groupBy(key).agg(F.max_by(F.struct(*events.columns), posted).alias("_row"))
    return latest.select("_row.*")

"""Upsert job folding newly arrived events into the daily session-count table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadence.operators.cleaning import drop_listed_columns
from cadence.sources.sinks import state_dir
from cadence.sources.tables import read_drop_columns, read_play_events
from cadence.streaming import state
from cadence.workspace import checkpoint_root


def incremental_counts_merge(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Bring the count table at ``target`` up to date with the events in ``folder``.

    The first run builds it from about the earlier half of the arrivals, then merges the rest, so
    a stopped run has less to repeat.  Later runs merge what has arrived since.  By default the
    table stands below the checkpoint folder, one for each input folder.
    """
    events = read_play_events(spark, folder)
    drop_listed_columns(events, read_drop_columns(spark, folder))  # fails on an unknown listed name
    return merge_arrivals(spark, events, target or state_dir(spark, "incremental_counts", folder))


def merge_arrivals(spark: SparkSession, events: DataFrame, target: str) -> DataFrame:
    """Fold the events that the table at ``target`` doesn't hold yet, and return the count table.

    An event is known by its listener, song, time and id, not by when it was posted, so rows that are
    delivered late are merged too.  A run that was stopped leaves out nothing: the next one merges
    what its batches didn't finish.  Batches are numbered.
    """
    checkpoint_root(spark)
    posted = F.unix_micros("event_post_ts")
    half = None if state.commits(spark, target) else events.agg(F.percentile_approx(posted, 0.5, 1000)).first()[0]
    for part in (events, ) if half is None else (events.where(posted <= half), events):
        known = state.committed(spark, target, "events", state.STORE_SCHEMA).drop("batch")
        new = state.session_keys(part).join(known, known.columns, "left_anti").checkpoint()
        if not new.isEmpty():
            number = max((r["batch"] for r in state.commits(spark, target)), default=-1) + 1
            state.fold_keys(spark, new, new.groupBy("listener_id").agg(F.count("*").alias("n_events")), target, number)
    return state.read_counts(spark, target)

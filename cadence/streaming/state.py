"""Incremental session counting that stays exact under late and repeated rows.

A late event can split or merge sessions of its (listener, song, date), so
counts are never incremented; the (listener, date) pairs a batch touches are recounted
from every event seen so far.  Nothing in a state folder is ever changed or removed:

* ``events/run=<r>``: the distinct session keys that one run added, each file sorted by date,
  so that a filter on dates skips most of its pages.
* ``counts/run=<r>``: daily session counts of the pairs it touched.
* ``changes/run=<r>``: what the run changed in each listener's totals.
* ``commits``: one row for each finished batch, with its run and the dates it touched.

Only runs with a commit count, so whatever a stopped run left behind is ignored
when the batch is folded again.  For each pair the count of the last batch holds.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from cadence.operators.cleaning import with_event_time
from cadence.operators.sessions import first_events, session_start_chunks

STORE_SCHEMA = "listener_id long, song_name string, t_us long, event_id long, run string, date date"
COUNTS_SCHEMA = "listener_id long, date date, session_count long, run string"
CHANGES_SCHEMA = "listener_id long, n_events long, n_sessions long, active_dates long, first_date date, last_date date, run string"
PAIR = ["listener_id", "date"]
COMMITS_SCHEMA = "batch long, run string, dates array<date>, emitted_through date, latest date"


def new_run() -> str:
    """Name of a run's own folders."""
    return f"r{uuid.uuid4().hex}"


def session_keys(events: DataFrame) -> DataFrame:
    """Distinct (listener, song, date, time, event id) of the kept events of a batch."""
    parsed = with_event_time(events.select("event_id", "listener_id", "song_name", "received_ts"))
    return timed_keys(parsed.where(F.col("event_time").isNotNull()))


def timed_keys(timed: DataFrame) -> DataFrame:
    """The session keys of events with ``event_time``, which must not be null, and ``date``."""
    kept = timed.where(F.col("song_name").isNotNull())
    return kept.select("listener_id", "song_name", F.unix_micros("event_time").alias("t_us"), "event_id", "date").distinct()


def store_keys(spark: SparkSession, keys: DataFrame, state: str, run: str) -> list[date]:
    """Write a run's session keys, each file sorted by date, and return the dates in them, at most one for each calendar day.

    ``keys`` is computed once; whatever else needs them reads the written files.
    """
    keys.sortWithinPartitions("date").write.parquet(f"{state}/events/run={run}")
    dates = read_runs(spark, f"{state}/events", STORE_SCHEMA, [run]).select("date").distinct()
    return sorted(r["date"] for r in dates.collect())


def read_runs(spark: SparkSession, path: str, schema: str, runs: Sequence[str]) -> DataFrame:
    """Rows that ``runs`` wrote below ``path``; folders of other runs aren't read."""
    return spark.read.schema(schema).parquet(path).where(F.col("run").isin(*runs))


def commits(spark: SparkSession, state: str) -> list[Row]:
    """Finished batches in order."""
    try:
        rows = spark.read.schema(COMMITS_SCHEMA).parquet(f"{state}/commits").collect()
    except AnalysisException:  # no batch yet
        return []
    return sorted(rows, key=lambda r: r["batch"])


def commit(
    spark: SparkSession, state: str, batch: int, run: str, dates: list[date], emitted_through: date | None = None, latest: date | None = None
) -> None:
    """Record that ``batch`` finished."""
    row = spark.createDataFrame([(batch, run, dates, emitted_through, latest)], COMMITS_SCHEMA)
    row.coalesce(1).write.mode("append").parquet(f"{state}/commits")


def session_starts_of(keys: DataFrame) -> DataFrame:
    """Session starts among stored keys, with the smallest event id at their time."""
    return first_events(keys.withColumn("event_time", F.timestamp_micros("t_us")))


def committed(spark: SparkSession, state: str, kind: str, schema: str) -> DataFrame:
    """Rows of ``kind`` that finished batches wrote, with the number of the ``batch``."""
    try:
        rows = spark.read.schema(schema).parquet(f"{state}/{kind}")
        done = spark.read.schema(COMMITS_SCHEMA).parquet(f"{state}/commits").select("batch", "run")
    except AnalysisException:  # nothing of this kind yet
        return spark.createDataFrame([], f"{schema}, batch long").drop("run")
    return rows.join(done, "run").drop("run")


def fold_batch(spark: SparkSession, events: DataFrame, state: str, batch: int) -> None:
    """Fold one batch of raw events into the count table; a batch that has finished isn't folded again."""
    fold_keys(spark, session_keys(events), events.groupBy("listener_id").agg(F.count("*").alias("n_events")), state, batch)


def fold_keys(spark: SparkSession, keys: DataFrame, arrived: DataFrame, state: str, batch: int) -> None:
    """Fold session keys into the count table, and what they change, with the events that ``arrived``, into the totals.

    Only events of the listeners and dates among the keys are counted again.
    """
    done = commits(spark, state)
    if any(r["batch"] == batch for r in done):
        return
    run = new_run()
    dates = store_keys(spark, keys, state, run)
    keys = read_runs(spark, f"{state}/events", STORE_SCHEMA, [run]).drop("run")
    now, seen = F.col("date").isin(*dates) if dates else F.lit(False), keys
    if done:
        stored = read_runs(spark, f"{state}/events", STORE_SCHEMA, [r["run"] for r in done])
        touched = keys.select(*PAIR).distinct()
        seen = keys.unionByName(stored.where(now).drop("run").join(touched, PAIR, "left_semi"))
    chunks = session_start_chunks(seen.withColumn("event_time", F.timestamp_micros("t_us")))
    counts = chunks.groupBy(*PAIR).agg(F.sum("session_count").alias("session_count"))
    counts.sortWithinPartitions("date").write.parquet(f"{state}/counts/run={run}")
    counts = read_runs(spark, f"{state}/counts", COUNTS_SCHEMA, [run]).drop("run")
    before = read_counts(spark, state).where(now).withColumnRenamed("session_count", "before")
    changed = counts.join(before, PAIR, "left").groupBy("listener_id").agg(
        F.sum(F.col("session_count") - F.coalesce("before", F.lit(0))).alias("n_sessions"),
        F.count_if(F.col("before").isNull()).alias("active_dates"),
        F.min("date").alias("first_date"), F.max("date").alias("last_date"))
    changes = arrived.join(changed, "listener_id", "full")
    changes.select(*[c.split()[0] for c in CHANGES_SCHEMA.split(", ")[:-1]]).write.parquet(f"{state}/changes/run={run}")
    commit(spark, state, batch, run, dates)


def read_counts(spark: SparkSession, state: str) -> DataFrame:
    """The maintained daily count table: listener_id, date, session_count."""
    counts = committed(spark, state, "counts", COUNTS_SCHEMA)
    return counts.groupBy(*PAIR).agg(F.max_by("session_count", "batch").alias("session_count"))


def read_totals(spark: SparkSession, state: str) -> DataFrame:
    """Per listener events, sessions, dates with a session, the first and last of them, and the share of all sessions.

    All batches' changes are added up, a row for each listener and batch.
    """
    numbers = ["n_events", "n_sessions", "active_dates"]
    totals = committed(spark, state, "changes", CHANGES_SCHEMA).groupBy("listener_id").agg(
        *[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in numbers], F.min("first_date").alias("first_date"), F.max("last_date").alias("last_date"))
    everyone = F.broadcast(totals.agg(F.sum("n_sessions").alias("everyone")))  # one row
    share = F.coalesce(F.try_divide(F.col("n_sessions"), F.col("everyone")), F.lit(0.0))
    return totals.join(everyone, how="cross").select("listener_id", *numbers, "first_date", "last_date", share.alias("session_share"))


def fold_batches(spark: SparkSession, batches: Sequence[tuple[int, DataFrame]], state: str) -> DataFrame:
    """Fold batches in order, skipping those already committed, and return the count table."""
    for batch, events in batches:
        fold_batch(spark, events, state, batch)
    return read_counts(spark, state)

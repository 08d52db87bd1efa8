"""Incremental folds and the streaming jobs equal the batch result, under reruns, stops and late rows."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from cadence.operators.features import calendar_dates
from cadence.operators import profiles
from cadence.operators.sessions import first_events
from cadence.plans import activity, incremental, pipelines
from cadence.sources.tables import PLAY_EVENTS_SCHEMA, read_day_calendar, read_play_events
from cadence.streaming import jobs, state
from cadence.workspace import checkpoint_root


def _batch_counts(events):
    return _rows(pipelines.daily_counts(events))


def _rows(df):
    return sorted(tuple(r) for r in df.select("listener_id", "date", "session_count").collect())


def _events(spark, rows):
    """Made-up events from (event_id, song_name, received_ts, event_post_ts) of one listener."""
    known = {"event_id": 0, "song_name": 1, "received_ts": 2, "event_post_ts": 3}
    data = [tuple(7 if f == "listener_id" else r[known[f]] if f in known else None for f in PLAY_EVENTS_SCHEMA.names) for r in rows]
    return spark.createDataFrame(data, PLAY_EVENTS_SCHEMA)


@pytest.fixture
def halves(spark, data_root):
    events = read_play_events(spark, f"{data_root}/sf0.001")
    middle = events.agg(F.percentile_approx("event_post_ts", 0.5)).first()[0]
    return events, events.where(F.col("event_post_ts") <= middle), events.where(F.col("event_post_ts") > middle)


def test_late_rows_are_recounted_not_added(spark, halves, scratch_dir):
    events, early, late = halves
    assert _rows(state.fold_batches(spark, [(0, early)], scratch_dir)) == _batch_counts(early)
    assert _rows(state.fold_batches(spark, [(0, early), (1, late)], scratch_dir)) == _batch_counts(events)
    assert _rows(state.fold_batches(spark, [(0, early), (1, late)], scratch_dir)) == _batch_counts(events)


def test_what_a_stopped_fold_left_is_ignored(spark, halves, scratch_dir):
    events, early, late = halves
    state.fold_batch(spark, early, scratch_dir, 0)
    state.store_keys(spark, state.session_keys(late), scratch_dir, state.new_run())  # a run that ended before its commit
    assert _rows(state.read_counts(spark, scratch_dir)) == _batch_counts(early)
    assert _rows(state.fold_batches(spark, [(1, late)], scratch_dir)) == _batch_counts(events)


def test_merge_resumes_and_takes_new_arrivals(spark, halves, data_root, scratch_dir):
    events, early, _ = halves
    assert _rows(incremental.merge_arrivals(spark, early, scratch_dir)) == _batch_counts(early)
    done = len(state.commits(spark, scratch_dir))
    assert _rows(incremental.merge_arrivals(spark, events, scratch_dir)) == _batch_counts(events)
    assert len(state.commits(spark, scratch_dir)) > done
    done = len(state.commits(spark, scratch_dir))
    assert _rows(incremental.merge_arrivals(spark, events, scratch_dir)) == _batch_counts(events)
    assert len(state.commits(spark, scratch_dir)) == done
    folder = f"{data_root}/sf0.001"
    assert _rows(incremental.incremental_counts_merge(spark, folder)) == _rows(incremental.incremental_counts_merge(spark, folder))


def test_recount_reads_only_touched_dates(spark, scratch_dir):
    rows = [(i, "A", f"2025-01-{i:02d}T10:00:00Z", dt.datetime(2025, 2, 1)) for i in range(1, 20)]
    state.fold_batch(spark, _events(spark, rows), scratch_dir, 0)
    runs = [r["run"] for r in state.commits(spark, scratch_dir)]
    keys = state.read_runs(spark, f"{scratch_dir}/events", state.STORE_SCHEMA, runs).where(F.col("date").isin(dt.date(2025, 1, 3)))
    plan = keys._jdf.queryExecution().executedPlan().toString()
    assert "EqualTo(date,2025-01-03)" in plan.split("PushedFilters: [")[1].split("]")[0]
    assert keys.count() == 1


def test_stream_equals_batch_and_resumes(spark, data_root, halves, scratch_dir):
    events, early, late = halves
    source, places = f"{scratch_dir}/arrivals", (f"{scratch_dir}/table", f"{scratch_dir}/cp")
    early.coalesce(1).write.parquet(source, mode="append")
    assert _rows(jobs.stream_daily_counts(spark, source, *places)) == _batch_counts(early)
    late.coalesce(1).write.parquet(source, mode="append")
    calendar = calendar_dates(read_day_calendar(spark, f"{data_root}/sf0.001"))
    features = jobs.stream_daily_features(spark, source, calendar, *places)
    assert _rows(jobs.stream_daily_counts(spark, source, *places)) == _batch_counts(events)
    expected = activity.feature_rows(spark, f"{data_root}/sf0.001")
    assert sorted(features.select(expected.columns).collect()) == sorted(expected.collect())


def test_starts_are_emitted_once_and_late_rows_change_none(spark, scratch_dir):
    source, table = f"{scratch_dir}/arrivals", f"{scratch_dir}/table"

    def arrive(*rows):
        _events(spark, rows).coalesce(1).write.parquet(source, mode="append")
        return sorted((r.event_id, r.event_ts) for r in jobs.stream_session_starts(spark, source, table, f"{scratch_dir}/cp").collect())

    january, day = dt.datetime(2025, 1, 1, 12), dt.timedelta(days=1)
    assert arrive((1, "A", "2025-01-01T10:04:00Z", january)) == []
    assert arrive((2, "A", "2025-01-01T10:00:00Z", january + 9 * day)) == []  # late, but in time: the session starts with it
    first = arrive((3, "B", "2025-01-12T01:00:00Z", january + 11 * day))
    assert [r[0] for r in first] == [2]
    # Both come after their date was closed, the second within ten days of its own time.
    assert arrive((4, "A", "2025-01-01T09:58:00Z", january + 12 * day), (5, "A", "2025-01-01T15:00:00Z", january + 10 * day)) == first
    assert sorted(r.event_id for r in jobs.late_events(spark, table).collect()) == [4, 5]
    for _ in range(2):
        assert [r.event_id for r in jobs.finish_session_starts(spark, table).orderBy("event_id").collect()] == [2, 3]
    assert [r[0] for r in arrive((6, "B", "2025-01-12T09:00:00Z", january + 12 * day))] == [2, 3]


def test_all_starts_after_the_end_of_the_input(spark, data_root, scratch_dir):
    events = read_play_events(spark, f"{data_root}/sf0.001")
    cuts = events.agg(F.percentile_approx("event_post_ts", [0.3, 0.6])).first()[0]
    for low, high in zip([None, *cuts], [*cuts, None]):
        part = events if low is None else events.where(F.col("event_post_ts") > low)
        part = part if high is None else part.where(F.col("event_post_ts") <= high)
        part.coalesce(1).write.parquet(f"{scratch_dir}/arrivals", mode="append")
    jobs.stream_session_starts(spark, f"{scratch_dir}/arrivals", f"{scratch_dir}/table", f"{scratch_dir}/cp")
    got = jobs.finish_session_starts(spark, f"{scratch_dir}/table")
    in_time = events.join(jobs.late_events(spark, f"{scratch_dir}/table"), ["event_id", "event_post_ts"], "left_anti")
    want = pipelines.session_starts(in_time.select("event_id", "listener_id", "song_name", "received_ts"))
    columns = ["listener_id", "song_name"]
    assert sorted(got.select(*columns, "event_ts").collect()) == sorted(want.select(*columns, "event_time").collect())


def test_totals_after_a_stop_and_very_late_rows(spark, data_root, halves, scratch_dir):
    events, early, late = halves
    source, table = f"{scratch_dir}/arrivals", f"{scratch_dir}/table"
    early.coalesce(1).write.parquet(source, mode="append")
    jobs.stream_activity_totals(spark, source, table, f"{scratch_dir}/cp")
    state.store_keys(spark, state.session_keys(late), table, state.new_run())  # a batch that was stopped before its commit
    late.coalesce(1).write.parquet(source, mode="append")
    # A made-up row, posted years after it happened, and a listener without sessions.
    odd = [(1, "Song", "2020-01-01T00:00:00Z", dt.datetime(2026, 1, 1)), (2, None, None, dt.datetime(2026, 1, 1))]
    last = _events(spark, odd).withColumn("listener_id", F.col("event_id"))
    last.coalesce(1).write.parquet(source, mode="append")
    got = jobs.stream_activity_totals(spark, source, table, f"{scratch_dir}/cp")
    everything = events.union(last)
    want = profiles.activity_totals(everything.select("listener_id"), pipelines.daily_counts(everything))
    assert sorted(got.select(want.columns).collect()) == sorted(want.collect())


def test_rows_posted_before_the_last_merged_one_count(spark, scratch_dir):
    first = (1, "A", "2025-01-05T10:00:00Z", dt.datetime(2025, 1, 5))
    behind = (2, "B", "2025-01-04T10:00:00Z", dt.datetime(2025, 1, 4))  # delivered later, posted earlier
    incremental.merge_arrivals(spark, _events(spark, [first]), scratch_dir)
    merged = incremental.merge_arrivals(spark, _events(spark, [first, behind]), scratch_dir)
    assert _rows(merged) == [(7, dt.date(2025, 1, 4), 1), (7, dt.date(2025, 1, 5), 1)]


def test_session_starts_are_found_without_a_join(spark, halves):
    keys = state.session_keys(halves[0])
    starts = state.session_starts_of(keys)
    assert "Join" not in starts._jdf.queryExecution().optimizedPlan().toString()
    want = pipelines.session_starts(halves[0].select("event_id", "listener_id", "song_name", "received_ts").distinct())
    columns = ["event_id", "listener_id", "song_name", "event_time", "date"]
    assert sorted(starts.select(columns).collect()) == sorted(want.select(columns).collect())


def test_first_events_across_hours_and_at_equal_times(spark):
    def at(*clock):
        return dt.datetime(2025, 1, 1, *clock, tzinfo=dt.timezone.utc)

    # Made-up plays: a session over the full hour, one at exactly five minutes, ties, and one just over five minutes.
    times = [(2, at(9, 58)), (1, at(9, 58)), (3, at(10, 1)), (4, at(10, 6)), (5, at(10, 11, 1)), (6, at(10, 59)), (7, at(12, 0)), (8, at(12, 0))]
    events = spark.createDataFrame([(1, i, "A", t, dt.date(2025, 1, 1)) for i, t in times], "listener_id long, event_id long, song_name string, event_time timestamp, date date")
    assert sorted(r.event_id for r in first_events(events).collect()) == [1, 5, 6, 7]


def test_a_fold_stores_its_keys_once(spark, halves, scratch_dir):
    def stored():
        folder = spark._jvm.org.apache.hadoop.fs.Path(spark.sparkContext.getCheckpointDir())
        files = folder.getFileSystem(spark._jsc.hadoopConfiguration())
        return files.getContentSummary(folder).getFileCount() if files.exists(folder) else 0

    checkpoint_root(spark)
    before = stored()
    state.fold_batch(spark, halves[0], scratch_dir, 0)
    assert stored() == before  # they are in the event store, and nowhere else

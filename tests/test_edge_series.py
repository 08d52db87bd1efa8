"""Series and jobs at the edges: outliers, single rows, unlisted days, hour borders, several inputs."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from cadence.operators import cleaning, hypothesis, profiles, sessions, summaries
from cadence.plans import activity, exports
from cadence.sources.sinks import current_output

D0 = dt.date(2024, 1, 1)
SCALED = "listener_id long, date date, z_count double, z_rolling double, z_month double, is_weekend int, split string"
FEATURES = "listener_id long, date date, session_count long, day_of_week string, month int, rolling_avg double, is_weekend int"


def test_listener_with_only_unlisted_day_names_stays(spark):
    rows = [(1, D0, 3, "monday", 1, 1.0, 0), (1, D0 + dt.timedelta(days=1), 4, None, 1, 1.0, 0), (2, D0, 5, "Monday", 1, 1.0, 0)]
    features = spark.createDataFrame(rows, FEATURES)
    for table, value in ((summaries.complete_categories(features), "n_days"), (summaries.mean_by_day_of_week(features), "mean_count")):
        assert table.groupBy("listener_id").agg(F.count("*"), F.count(value)).orderBy("listener_id").collect() == [(1, 7, 0), (2, 7, 1)]
    tests = hypothesis.anova_day_of_week(features).orderBy("listener_id").collect()
    assert [(r.listener_id, r.n_rows, r.n_groups, r.f_stat) for r in tests] == [(1, 0, 0, None), (2, 1, 1, None)]
    pooled = hypothesis.anova_day_of_week(features.where("false"), ())
    assert [(r.n_rows, r.p_value) for r in pooled.collect()] == [(0, None)]


def test_mean_by_month_and_cohort(spark):
    rows = [(1, D0, 3, "Monday", 1, 1.0, 0), (1, D0 + dt.timedelta(days=366), 6, "Sunday", 1, 1.0, 1), (1, D0, 8, "Monday", 2, 1.0, 0)]
    features = spark.createDataFrame(rows, FEATURES)
    assert sorted(summaries.mean_by_month(features).collect()) == [(1, 1, 2, 4.5), (1, 2, 1, 8.0)]
    chosen = summaries.cohort_filter(features, ["Sunday"])
    assert [r.session_count for r in chosen.collect()] == [6]


def test_gaps_across_hour_borders(spark):
    times = ["09:58:00", "10:02:00", "10:02:00", "10:59:59", "11:04:59", "11:10:00", "14:00:00", "23:59:59"]
    rows = [(i, 1, "A", f"2025-01-06 {t}") for i, t in enumerate(times)]
    events = spark.createDataFrame(rows, "event_id long, listener_id long, song_name string, t string")
    events = events.withColumn("event_time", F.to_timestamp("t")).withColumn("date", F.to_date("t"))
    found = sessions.sessionize(events).orderBy("event_id").collect()
    assert [r.gap_us and r.gap_us // 1_000_000 for r in found] == [None, 240, 0, 3479, 300, 301, 10200, 35999]
    assert [r.event_id for r in found if r.new_session] == [0, 3, 5, 6, 7]
    plan = sessions.event_gaps(events)._jdf.queryExecution().optimizedPlan().toString()
    windows = [line for line in plan.splitlines() if "Window [" in line and "event_id" in line]
    assert windows and all("_chunk" in line for line in windows)


def test_only_repeated_ids_are_compared_in_full(spark):
    rows = [(1, "a", None), (1, "a", None), (2, "a", 1), (2, "b", 1), (3, "c", 1)]
    report = profiles.duplicate_ids(spark.createDataFrame(rows, "event_id long, x string, y int"))
    assert sorted(report.collect()) == [(1, 2, 1, True, []), (2, 2, 2, False, ["x"])]


def test_results_of_two_inputs_stay_readable(spark, data_root, scratch_dir):
    small = activity.daily_session_counts_job(spark, f"{data_root}/sf0.001")
    odd = activity.daily_session_counts_job(spark, f"{data_root}/odd", f"{scratch_dir}/chosen")
    assert small.count() > 0 and odd.count() > 0
    assert spark.read.parquet(f"{current_output(spark, f'{scratch_dir}/chosen')}/counts").count() == odd.count()
    activity.daily_session_counts_job(spark, f"{data_root}/sf0.001", f"{scratch_dir}/chosen")  # replaces the run before
    now = spark.read.parquet(f"{current_output(spark, f'{scratch_dir}/chosen')}/counts")
    assert sorted(now.collect()) == sorted(small.collect()) and odd.count() > 0


def test_series_tables_and_csv_stages(spark, data_root):
    folder = f"{data_root}/sf0.001"
    features = activity.feature_rows(spark, folder).collect()
    daily = [tuple(r) for r in activity.daily_series(spark, folder).collect()]
    assert daily == sorted((r.listener_id, r.date, r.session_count) for r in features)
    trend = [tuple(r) for r in activity.trend_series(spark, folder).collect()]
    assert trend == sorted((r.listener_id, r.date, r.session_count, r.rolling_avg) for r in features)
    assert sorted(exports.csv_stage_sink(spark, folder).collect()) == sorted(features)


def test_monthly_chart_of_artists(spark):
    rows = [  # listener, song, artist, time; made up
        (1, "A", "x", "2025-01-06T10:00:00Z"), (1, "A", "x", "2025-01-06T10:04:00Z"), (1, "A", "y", "2025-01-06T10:02:00Z"),
        (2, "B", "x", "2025-01-31T23:59:00Z"), (2, "B", "x", "2025-02-01T00:01:00Z"), (2, "B", "x", "2025-04-01T00:01:00Z"),
        (2, "B", None, "2025-02-01T00:01:00Z"), (1, "C", "y", "2025-02-02T00:00:00Z"), (1, None, "y", "2025-02-03T00:00:00Z"),
    ]
    events = cleaning.with_event_time(spark.createDataFrame(rows, "listener_id long, song_name string, artist_name string, received_ts string"))
    chart = profiles.monthly_chart(sessions.session_start_counts(events, item=["song_name", "artist_name"]))
    assert sorted((r.month.month, *r[1:]) for r in chart.collect()) == [
        (1, "x", 1, 2, 2, 2, None), (1, "y", 2, 1, 1, 1, None), (2, "x", 1, 1, 1, 1, 1), (2, "y", 1, 1, 1, 1, 2), (4, "x", 1, 1, 1, 1, None)]


def test_session_counts_hold_no_hash_table_of_events(spark):
    times = ["10:00:00", "10:00:00", "10:04:00", "10:59:00", "11:03:00", "11:09:00", "13:00:00"]
    rows = spark.createDataFrame([(7, "A", f"2025-01-01 {t}") for t in times], "listener_id long, song_name string, t string")
    events = rows.select("listener_id", "song_name", F.to_timestamp("t").alias("event_time"), F.to_date("t").alias("date"))
    chunks = sessions.session_start_chunks(events)
    assert sorted((r["chunk"], r["session_count"]) for r in chunks.collect()) == [(10, 2), (11, 1), (13, 1)]
    assert "HashAggregate" not in chunks._jdf.queryExecution().executedPlan().toString()


def test_latest_versions_compare_rows_only_after_the_shuffle(spark):
    events = spark.createDataFrame([(1, 1, "a"), (1, 3, "b"), (1, 2, "c"), (2, 1, None)], "event_id long, event_post_ts long, song_name string")
    latest = cleaning.latest_versions(events)
    assert sorted(latest.collect()) == [(1, 3, "b"), (2, 1, None)]
    assert "Aggregate" not in latest._jdf.queryExecution().executedPlan().toString().split("Exchange")[-1]

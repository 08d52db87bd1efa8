"""Each query with reference SQL equals that SQL (run in DuckDB) on the given and the odd tables."""

from __future__ import annotations

import math
from collections import Counter

import duckdb
import pytest

from cadence.plans import activity, exports, profiles, sql_activity, sql_profiles, sql_summaries, summaries

CASES = {
    "normalize_timestamps": (activity.normalize_timestamps, sql_activity.NORMALIZE_TIMESTAMPS_SQL),
    "event_date": (activity.event_date, sql_activity.EVENT_DATE_SQL),
    "drop_null_keys": (activity.drop_null_keys, sql_activity.DROP_NULL_KEYS_SQL),
    "event_gaps": (activity.event_gaps, sql_activity.EVENT_GAPS_SQL),
    "session_start_flags": (activity.session_start_flags, sql_activity.SESSION_START_FLAGS_SQL),
    "keep_session_starts": (activity.keep_session_starts, sql_activity.KEEP_SESSION_STARTS_SQL),
    "bad_timestamp_quarantine": (activity.bad_timestamp_quarantine, sql_activity.BAD_TIMESTAMP_QUARANTINE_SQL),
    "daily_session_counts": (activity.daily_session_counts, sql_activity.DAILY_SESSION_COUNTS_SQL),
    "daily_counts_single_series": (activity.daily_counts_single_series, sql_activity.DAILY_COUNTS_SINGLE_SERIES_SQL),
    "normalize_date_keys": (activity.normalize_date_keys, sql_activity.NORMALIZE_DATE_KEYS_SQL),
    "calendar_left_join": (activity.calendar_left_join, sql_activity.CALENDAR_LEFT_JOIN_SQL),
    "rolling_average": (activity.rolling_average, sql_activity.ROLLING_AVERAGE_SQL),
    "weekend_flag": (activity.weekend_flag, sql_activity.WEEKEND_FLAG_SQL),
    "daily_features": (activity.daily_features, sql_activity.DAILY_FEATURES_SQL),
    "daily_features_single_series": (activity.daily_features_single_series, sql_activity.DAILY_FEATURES_SINGLE_SERIES_SQL),
    "clean_activity": (activity.clean_activity, sql_activity.CLEAN_ACTIVITY_SQL),
    "compact_event_log": (activity.compact_event_log, sql_profiles.COMPACT_EVENT_LOG_SQL),
    "csv_round_trip": (exports.csv_round_trip, sql_activity.CLEAN_ACTIVITY_SQL),
    "describe_columns": (summaries.describe_columns, sql_summaries.DESCRIBE_COLUMNS_SQL),
    "mean_by_day_of_week": (summaries.mean_by_day_of_week, sql_summaries.MEAN_BY_DAY_OF_WEEK_SQL),
    "complete_categories": (summaries.complete_categories, sql_summaries.COMPLETE_CATEGORIES_SQL),
    "median_by_day_type": (summaries.median_by_day_type, sql_summaries.MEDIAN_BY_DAY_TYPE_SQL),
    "box_summary": (summaries.box_summary, sql_summaries.BOX_SUMMARY_SQL),
    "box_outliers": (summaries.box_outliers, sql_summaries.BOX_OUTLIERS_SQL),
    "class_balance": (summaries.class_balance, sql_summaries.CLASS_BALANCE_SQL),
    "listener_activity_totals": (profiles.listener_activity_totals, sql_profiles.LISTENER_ACTIVITY_TOTALS_SQL),
    "songs_played_next": (profiles.songs_played_next, sql_profiles.SONGS_PLAYED_NEXT_SQL),
    "year_in_review": (profiles.year_in_review, sql_profiles.YEAR_IN_REVIEW_SQL),
    "shareable_country_counts": (profiles.shareable_country_counts, sql_profiles.SHAREABLE_COUNTRY_COUNTS_SQL),
    "top_songs_per_listener": (profiles.top_songs_per_listener, sql_profiles.TOP_SONGS_PER_LISTENER_SQL),
    "duplicate_event_report": (profiles.duplicate_event_report, sql_profiles.DUPLICATE_EVENT_REPORT_SQL),
    "late_arrival_profile": (profiles.late_arrival_profile, sql_profiles.LATE_ARRIVAL_PROFILE_SQL),
    "timestamp_format_profile": (profiles.timestamp_format_profile, sql_profiles.TIMESTAMP_FORMAT_PROFILE_SQL),
    "session_gap_histogram": (profiles.session_gap_histogram, sql_profiles.SESSION_GAP_HISTOGRAM_SQL),
    "session_length_profile": (profiles.session_length_profile, sql_profiles.SESSION_LENGTH_PROFILE_SQL),
    "listener_weekly_rhythm": (profiles.listener_weekly_rhythm, sql_profiles.LISTENER_WEEKLY_RHYTHM_SQL),
}


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if hasattr(v, "tzinfo") and v.tzinfo is not None:
        return v.replace(tzinfo=None)
    if isinstance(v, list):
        return tuple(v)
    return v


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def tables(request, data_root):
    folder = f"{data_root}/{request.param}"
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in ("play_events", "day_calendar", "drop_columns"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return folder, con


@pytest.mark.parametrize("name", sorted(CASES))
def test_query_equals_reference_sql(spark, tables, name):
    folder, con = tables
    query, sql = CASES[name]
    got = Counter(tuple(_norm(v) for v in r) for r in query(spark, folder).collect())
    want = Counter(tuple(_norm(v) for v in r) for r in con.execute(sql).fetchall())
    assert got == want


def test_welch_and_anova_statistics_equal_sql(spark, tables):
    from cadence.plans import inference

    folder, con = tables
    t = {r["listener_id"]: (r["t_stat"], r["df"]) for r in inference.welch_t_test(spark, folder).collect()}
    t_sql = {r[0]: (r[5], r[6]) for r in con.execute(sql_summaries.WELCH_STATISTICS_SQL).fetchall()}
    assert {k: tuple(_norm(x) for x in v) for k, v in t.items()} == {k: tuple(_norm(x) for x in v) for k, v in t_sql.items()}
    f = {r["listener_id"]: _norm(r["f_stat"]) for r in inference.anova_month(spark, folder).collect()}
    f_sql = {r[0]: _norm(r[3]) for r in con.execute(sql_summaries.ANOVA_MONTH_STATISTICS_SQL).fetchall()}
    assert f == f_sql
    f = {r["listener_id"]: _norm(r["f_stat"]) for r in inference.anova_day_of_week(spark, folder).collect()}
    f_sql = {r[0]: _norm(r[3]) for r in con.execute(sql_summaries.ANOVA_DAY_OF_WEEK_STATISTICS_SQL).fetchall()}
    assert f == f_sql

"""Physical plan checks: pruned scans, no Python evaluation, bounded exchanges."""

from __future__ import annotations

from cadence.plans import activity


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_daily_counts_read_only_needed_columns(spark, data_root):
    plan = _plan(activity.daily_session_counts(spark, f"{data_root}/sf0.001"))
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line][0]
    assert "ReadSchema: struct<listener_id:bigint,song_name:string,received_ts:string>" in scan


def test_daily_counts_move_events_once(spark, data_root):
    plan = _plan(activity.daily_session_counts(spark, f"{data_root}/sf0.001")).split("== Initial Plan ==")[0]
    exchanges = [line for line in plan.splitlines() if "Exchange hashpartitioning" in line]
    assert len(exchanges) <= 3
    assert "_chunk" in exchanges[-1]  # the deepest one deals events out by hour


def test_feature_plan_has_no_python_and_no_global_window(spark, data_root):
    plan = _plan(activity.feature_rows(spark, f"{data_root}/sf0.001"))
    assert "EvalPython" not in plan and "PythonUDF" not in plan
    assert "SinglePartition" not in plan


def test_rhythm_and_lengths_window_by_hour_and_read_once(spark, data_root):
    from cadence.plans import profiles

    folder = f"{data_root}/sf0.001"
    rhythm = _plan(profiles.listener_weekly_rhythm(spark, folder))
    scan = [line for line in rhythm.splitlines() if "FileScan parquet" in line][0]
    assert "ReadSchema: struct<listener_id:bigint,song_name:string,received_ts:string>" in scan
    lengths = _plan(profiles.session_length_profile(spark, folder))
    assert "FileScan parquet" not in lengths  # numbered rows come from one checkpoint
    for plan in (rhythm, lengths):
        assert "EvalPython" not in plan and "SinglePartition" not in plan
    assert "_chunk" in rhythm

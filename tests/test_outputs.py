"""Outputs that replace earlier ones, types found in CSV text, and times in regional forms."""

from __future__ import annotations

import datetime as dt

import pytest

from cadence.operators.cleaning import read_timestamps
from cadence.plans import activity
from cadence.sources import sinks


def test_a_second_run_replaces_the_first(spark, data_root, scratch_dir):
    out = f"{scratch_dir}/log"
    small = activity.compact_event_log(spark, f"{data_root}/sf0.001", out)
    first = sinks.current_output(spark, out)
    again = activity.compact_event_log(spark, f"{data_root}/sf0.001", out)
    assert first != sinks.current_output(spark, out)
    assert spark.read.parquet(sinks.current_output(spark, out)).count() == again.count() == small.count()  # the first can still be read
    with pytest.raises(ZeroDivisionError), sinks.job_output(spark, "stopped", out):
        raise ZeroDivisionError
    assert len(sinks.commits(spark, out)) == 2


def test_only_delivered_months_are_replaced(spark, scratch_dir):
    def months(*rows):
        return spark.createDataFrame(list(rows), "n int, month string")

    def read(folder):
        return sorted(tuple(r) for r in sinks.read_parts(spark, f"{scratch_dir}/{folder}", "n int, month string", "month").collect())

    assert read("a") == []
    sinks.replace_parts(spark, months((1, "2025-01"), (2, "2025-01"), (3, "2025-02")), f"{scratch_dir}/a", "month")
    sinks.replace_parts(spark, months((9, "2025-02"), (8, "2025-03")), f"{scratch_dir}/a", "month")
    sinks.replace_parts(spark, months((5, "2025-01")), f"{scratch_dir}/b", "month")
    sinks.replace_parts(spark, months().limit(0), f"{scratch_dir}/b", "month")
    assert read("a") == [(1, "2025-01"), (2, "2025-01"), (8, "2025-03"), (9, "2025-02")]
    assert read("b") == [(5, "2025-01")]


def test_first_pattern_that_fits_wins(spark):
    patterns = ["MM/dd/yyyy HH:mm:ss", "dd/MM/yyyy HH:mm:ss", "dd MMM yyyy HH:mm:ss"]
    want = {
        "2025-04-03T01:02:03+01:00": (dt.datetime(2025, 4, 3, 0, 2, 3), 0), "03/04/2025 01:02:03": (dt.datetime(2025, 3, 4, 1, 2, 3), 1),
        "13/04/2025 01:02:03": (dt.datetime(2025, 4, 13, 1, 2, 3), 2), "09 Sep 2025 23:59:59": (dt.datetime(2025, 9, 9, 23, 59, 59), 3),
        "31/02/2025 01:02:03": (None, None), "03/04/2025 01:02:03 ": (None, None), "3/4/2025 01:02:03": (None, None), "": (None, None), None: (None, None),
    }
    rows = spark.createDataFrame([(t,) for t in want], "received_ts string")
    assert {r.received_ts: (r.event_time, r.pattern_no) for r in read_timestamps(rows, patterns).collect()} == want

"""Drop list handling, CSV round trips and the calendar CSV reader."""

from __future__ import annotations

import datetime as dt

import pytest

from cadence.operators import cleaning


def test_drop_list_cleaning_and_order(spark):
    events = spark.createDataFrame([(1, "x", "t", "r", "o")], "event_id long, item string, ts string, received string, `Owner's Tag` string")
    listed = spark.createDataFrame([(1, "ts"), (2, " 'ts' "), (3, "Owner's Tag")], "list_pos int, column_name string")
    kept = cleaning.drop_listed_columns(events, listed)
    assert kept.columns == ["event_id", "item", "received"]
    renamed = cleaning.rename_event_time(kept, "received", "ts")
    assert renamed.columns == ["event_id", "item", "ts"]
    check = {r["list_pos"]: (r["clean_name"], r["present"], r["repeat"]) for r in cleaning.drop_list_check(listed, events.columns).collect()}
    assert check == {1: ("ts", True, False), 2: ("ts", True, True), 3: ("Owner's Tag", True, False)}


def test_unknown_or_case_changed_name_fails(spark):
    events = spark.createDataFrame([(1, "x")], "event_id long, item string")
    for name in ["missing", "ITEM"]:
        listed = spark.createDataFrame([(1, name)], "list_pos int, column_name string")
        with pytest.raises(ValueError):
            cleaning.drop_listed_columns(events, listed)


def test_rename_before_drop_is_refused(spark):
    events = spark.createDataFrame([(1, "a", "b")], "event_id long, received_ts string, event_ts string")
    with pytest.raises(ValueError):
        cleaning.rename_event_time(events)

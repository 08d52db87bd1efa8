"""Combining exports with differing columns, against hand-made rows."""

from __future__ import annotations

from pyspark.sql import types as T
from cadence.sources.exports import combine_exports

SCHEMA = T.StructType().add("id", "long").add("posted", "string").add("song", "string").add("loud", "boolean")


def test_no_exports(spark):
    assert combine_exports(spark, [], SCHEMA, ("id",)).count() == 0

"""Combine the CSV exports of several people into one event log."""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cadence.sources.csv_io import CSV_OPTIONS, read_csv
from cadence.sources.tables import PLAY_EVENTS_SCHEMA


def read_export(spark: SparkSession, path: str, schema: T.StructType = PLAY_EVENTS_SCHEMA) -> DataFrame:
    """One delivery, a folder of CSV files with one header, whatever the order of its columns.

    Columns that ``schema`` names get its types; all others are text.
    """
    types = {f.name: f.dataType for f in schema.fields}
    header = spark.read.options(**CSV_OPTIONS).csv(path).columns
    return read_csv(spark, path, T.StructType([T.StructField(c, types.get(c, T.StringType())) for c in header]))


def combine_exports(
    spark: SparkSession, deliveries: Iterable[tuple[int, str]], schema: T.StructType = PLAY_EVENTS_SCHEMA,
    key: tuple[str, ...] = ("event_id", "event_post_ts"),
) -> DataFrame:
    """All ``deliveries`` (export number, folder) as one log with one row per ``key``, and ``export_no`` in front.

    Columns are matched by header name.  Those of ``schema`` come first, in its order, then any others by name;
    a column that an export lacks is null in its rows.  An export may be delivered any number of times.
    """
    empty = spark.createDataFrame([], T.StructType([T.StructField("export_no", T.IntegerType()), *schema.fields]))
    logs = [read_export(spark, path, schema).withColumn("export_no", F.lit(no).cast("int")) for no, path in deliveries]
    log = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), logs, empty)
    known = ["export_no", *schema.fieldNames()]
    # Few keys repeat, so rows are compared only after the shuffle.
    return log.repartition(*key).dropDuplicates(list(key)).select(*known, *[f"`{c}`" for c in sorted(set(log.columns) - set(known))])

"""Helpers that the corpus operators share: table reading, words, running totals, components."""

from __future__ import annotations

import os
from collections.abc import Callable, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from cadence.workspace import checkpoint_root, job_dir

# White space that separates words: space, tab, line feed, vertical tab, form feed, carriage return.
SPACES = " \t\n\x0b\f\r"
SPACE_CLASS = r"\x20\x09-\x0D"

MEMO = 500_000  # results that a Python worker remembers, some 150 MB


class Memo(dict):
    """Remembers up to ``most`` results of ``solve`` by their argument."""

    def __init__(self, solve: Callable[[str], Any], most: int = MEMO):
        super().__init__()
        self.solve, self.most = solve, most

    def __missing__(self, text: str) -> Any:
        found = self.solve(text)
        if len(text) <= 64:
            if len(self) >= self.most:
                self.clear()
            self[text] = found
        return found


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The ``documents`` table of ``folder``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/documents.parquet")


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a vocabulary file; the folder defaults to the environment variable TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def text_or_empty(column: str = "text") -> Column:
    """The text, with null read as empty."""
    return F.coalesce(F.col(column), F.lit(""))


def split_words(text: Column) -> Column:
    """Words of ``text``: runs of characters other than the six ASCII white-space characters."""
    body = F.btrim(text, F.lit(SPACES))
    return F.when(body == "", F.array().cast("array<string>")).otherwise(F.split(body, f"[{SPACE_CLASS}]+"))


def once_per_row(*columns: str) -> Column:
    """The columns unchanged, computed exactly once for each row.

    Later filters on them stay above this step.  Otherwise the optimizer copies a column's whole
    expression into the filter, once for every time it is named there.
    """
    return F.inline(F.array(F.struct(*columns)))


def cut_lineage(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` once in the shared folder, so later steps restart from files there."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint()


def with_row_keys(docs: DataFrame) -> DataFrame:
    """``docs`` written once and read again: ``row``, a number of each row's own, and ``doc``, its columns.

    Joins on ``row`` keep rows apart that repeat a doc_id or have none.
    """
    path = job_dir(docs.sparkSession, "rows")
    docs.select(F.monotonically_increasing_id().alias("row"), F.struct("*").alias("doc")).write.parquet(path)
    return docs.sparkSession.read.parquet(path)


def running_total(df: DataFrame, keys: Sequence[str], order: Sequence[Column], bucket: Column, value: str, name: str) -> DataFrame:
    """Add ``name``: the sum of ``value`` over the rows before this one, within ``keys``.

    Rows are ordered by ``bucket`` first and then by ``order``; ``bucket`` must be a function of
    the row that splits every key into a bounded number of evenly filled parts.  One task then
    sorts one part, and only the parts' sums are added up along a key, so a key that holds a large
    share of all rows is still spread over the cluster.  ``df`` is read twice.
    """
    parts = df.withColumn("_part", bucket)
    sums = parts.groupBy(*keys, "_part").agg(F.sum(value).alias("_sum"))
    before = W.partitionBy(*keys).orderBy("_part").rowsBetween(W.unboundedPreceding, -1)
    starts = sums.select(
        *[F.col(k).alias(f"_key{i}") for i, k in enumerate(keys)],
        F.col("_part").alias("_start_part"),
        F.coalesce(F.sum("_sum").over(before), F.lit(0)).alias("_start"),
    )
    same = F.col("_part") == F.col("_start_part")
    for i, k in enumerate(keys):
        same = same & F.col(k).eqNullSafe(F.col(f"_key{i}"))
    inside = W.partitionBy(*keys, "_part").orderBy(*order).rowsBetween(W.unboundedPreceding, -1)
    return (
        parts.withColumn("_inside", F.coalesce(F.sum(value).over(inside), F.lit(0)))
        .join(starts, same)
        .withColumn(name, F.col("_start") + F.col("_inside"))
        .drop("_part", "_start_part", "_start", "_inside", *[f"_key{i}" for i in range(len(keys))])
    )


def components(links: DataFrame, a: str, b: str) -> DataFrame:
    """Connected components of the graph with an edge per row of ``links``: ``node`` and ``component``.

    ``component`` is the smallest node reachable.  Nodes without an edge to another are left out.
    Edges are turned, over and over, towards the smallest neighbour until nothing changes, which
    takes a number of steps that grows with the logarithm of the component size.
    """
    edges = links.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).where("u > v").distinct()
    edges, seen = cut_lineage(edges), None
    while (now := edges.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v"))).first()) != seen:
        seen = now
        both = edges.union(edges.select("v", "u"))
        least = both.groupBy("u").agg(F.least("u", F.min("v")).alias("m"))
        up = both.join(least, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        least = up.groupBy("u").agg(F.min("v").alias("m"))
        down = up.join(least, "u").where("v > m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        edges = cut_lineage(down.union(least).distinct())
    stars = edges.select(F.col("u").alias("node"), F.col("v").alias("component"))
    return stars.union(edges.select("v", "v").distinct())

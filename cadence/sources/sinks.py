"""Writing job outputs and reading them back.

A job writes all its tables to a new folder.  In a folder that the caller names, this is
one of its ``runs``, and a row in its ``commits`` makes it the current one when the job has
ended.  A later run so replaces an earlier one at once and as a whole, while nothing is removed: who
reads the earlier run goes on, and old runs can be deleted at any time.  Returning the
read-back table also cuts the plan's lineage: later steps restart from the written files.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from cadence.workspace import checkpoint_root, job_dir

COMMITS_SCHEMA = "number long, run string, parts array<string>"


def commits(spark: SparkSession, output: str) -> list[Row]:
    """The runs that ended in the folder ``output``, in order."""
    try:
        rows = spark.read.schema(COMMITS_SCHEMA).parquet(f"{output.rstrip('/')}/commits").collect()
    except AnalysisException:  # no run yet
        return []
    return sorted(rows)


def commit(spark: SparkSession, output: str, run: str, parts: list[str] | None = None) -> None:
    """Make ``run`` the current one, for all of the output or for some ``parts`` of it."""
    number = max((r["number"] for r in commits(spark, output)), default=0) + 1
    row = spark.createDataFrame([(number, run, parts)], COMMITS_SCHEMA)
    row.coalesce(1).write.mode("append").parquet(f"{output.rstrip('/')}/commits")


@contextmanager
def job_output(spark: SparkSession, job: str, output: str | None = None) -> Iterator[str]:
    """A new folder for the tables of one run of ``job``; at the end it replaces what ``output`` held before."""
    if output is None:
        yield job_dir(spark, job)
        return
    run = uuid.uuid4().hex
    yield f"{output.rstrip('/')}/runs/{run}"
    commit(spark, output, run)


def current_output(spark: SparkSession, output: str) -> str:
    """The folder with the tables of the last run that ended in ``output``."""
    return f"{output.rstrip('/')}/runs/{commits(spark, output)[-1]['run']}"


def replace_parts(spark: SparkSession, df: DataFrame, output: str, part: str) -> None:
    """Write ``df`` to the folder ``output``, where it replaces the parts that it has rows of; ``part`` names them as text.

    A part is one value of the column, which mustn't be null.  There should be few, such as months.
    """
    run = uuid.uuid4().hex
    path = f"{output.rstrip('/')}/runs/run={run}"
    df.hint("rebalance", part).write.partitionBy(part).parquet(path)
    # Files are listed anew, so the rows need not be computed again.
    parts = spark.read.schema(df.schema).parquet(path).select(part).distinct().collect()
    if parts:
        commit(spark, output, run, sorted(r[0] for r in parts))


def read_parts(spark: SparkSession, output: str, schema: str, part: str) -> DataFrame:
    """The table at ``output`` with each part as the last run that delivered it left it."""
    latest = {p: r["run"] for r in commits(spark, output) for p in r["parts"]}
    if not latest:
        return spark.createDataFrame([], schema)
    held = F.create_map(*[F.lit(x) for pair in latest.items() for x in pair])
    rows = spark.read.schema(f"{schema}, run string").parquet(f"{output.rstrip('/')}/runs")
    runs = sorted(set(latest.values()))
    return rows.where(F.col("run").isin(*runs) & (held[F.col(part)] == F.col("run"))).drop("run")


def state_dir(spark: SparkSession, job: str, source: str) -> str:
    """The folder where ``job`` keeps what it has done with the input folder ``source``, the same in every run."""
    name = hashlib.sha256(source.rstrip("/").encode()).hexdigest()[:16]
    return f"{checkpoint_root(spark)}/cadence/{job}/{name}"


def write_parquet(df: DataFrame, path: str) -> None:
    """Write ``df`` as Parquet to the new folder ``path``."""
    df.write.parquet(path)


def write_and_reload(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to the new folder ``path`` and return the table read back with its schema."""
    write_parquet(df, path)
    return spark.read.schema(df.schema).parquet(path)

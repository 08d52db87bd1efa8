"""Structured Streaming jobs over a folder of arriving play-event files.

Each job reads the folder with ``readStream`` (declared schema, a bounded
number of files per micro-batch) and folds every micro-batch with
``foreachBatch`` into tables kept by :mod:`cadence.streaming.state`, which
records the batches that finished, so a restart after a stop resumes without
double counting.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, LongType, StringType, StructField, StructType, TimestampType
from pyspark.sql.utils import AnalysisException

from cadence.functions.timestamps import utc_date
from cadence.operators.cleaning import with_event_time
from cadence.operators.features import daily_features
from cadence.operators.sessions import MICROS_PER_DAY
from cadence.sources.tables import PLAY_EVENTS_SCHEMA
from cadence.streaming import state as st

LATENESS_DAYS = 10

STARTS_SCHEMA = StructType(
    [
        StructField("event_id", LongType()),
        StructField("listener_id", LongType()),
        StructField("song_name", StringType()),
        StructField("event_ts", TimestampType()),
        StructField("date", DateType()),
    ]
)


def event_stream(spark: SparkSession, source: str, files_per_batch: int = 1) -> DataFrame:
    """Play events arriving as Parquet files in ``source``, oldest files first."""
    return (
        spark.readStream.schema(PLAY_EVENTS_SCHEMA)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(source)
    )


def _run(stream: DataFrame, on_batch, checkpoint: str) -> None:
    query = (
        stream.writeStream.foreachBatch(on_batch)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def stream_daily_counts(spark: SparkSession, source: str, state: str, checkpoint: str, files_per_batch: int = 1) -> DataFrame:
    """Keep per-listener daily session counts current as files arrive; return the table."""

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        st.fold_batch(batch.sparkSession, batch, state, batch_id)

    _run(event_stream(spark, source, files_per_batch), on_batch, checkpoint)
    return st.read_counts(spark, state)


def stream_activity_totals(spark: SparkSession, source: str, state: str, checkpoint: str, files_per_batch: int = 1) -> DataFrame:
    """Keep each listener's totals current as files arrive; return the table.

    Every batch adds the differences that it makes, so late rows count however late they come.  Shares
    follow from all listeners' totals when the table is read; :func:`cadence.streaming.state.read_totals`
    gives it at any time, also while the stream runs.
    """
    stream_daily_counts(spark, source, state, checkpoint, files_per_batch)
    return st.read_totals(spark, state)


def stream_daily_features(
    spark: SparkSession, source: str, calendar: DataFrame, state: str, checkpoint: str, files_per_batch: int = 1
) -> DataFrame:
    """Keep the daily counts current as files arrive, and return the feature table that follows from them.

    A late event moves the rolling means of later dates, so features are derived from the counts,
    a row for each listener and date, and never stored.
    """
    counts = stream_daily_counts(spark, source, state, checkpoint, files_per_batch)
    return daily_features(counts, calendar, ("listener_id",))


def _emit(spark: SparkSession, state: str, run: str, runs: list[str], after: date | None, through: date) -> None:
    """Write the session starts of the dates behind ``after`` up to ``through`` as those of ``run``."""
    keys = st.read_runs(spark, f"{state}/events", st.STORE_SCHEMA, runs).where(F.col("date") <= through)
    starts = st.session_starts_of(keys if after is None else keys.where(F.col("date") > after))
    starts.select("event_id", "listener_id", "song_name", F.col("event_time").alias("event_ts"), "date").write.parquet(
        f"{state}/starts/run={run}")


def _emitted_through(done: list[Row]) -> date | None:
    return max((r["emitted_through"] for r in done if r["emitted_through"]), default=None)


def stream_session_starts(
    spark: SparkSession,
    source: str,
    state: str,
    checkpoint: str,
    files_per_batch: int = 1,
    lateness_days: int = LATENESS_DAYS,
) -> DataFrame:
    """Emit each session start once its date can no longer change, and return those emitted so far.

    A date is final when ``lateness_days`` have passed since it ended, by the latest arrival.  Events that
    arrive later than that, or for a date that is final, go to :func:`late_events` and change no
    start.  Dates that aren't final yet wait for more events or for :func:`finish_session_starts`.
    """

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        done = st.commits(session, state)
        if any(r["batch"] == batch_id for r in done):
            return
        run, through = st.new_run(), _emitted_through(done)
        # Compared with one bound, so that a filter parses the time text once; greatest() skips nulls.
        closed = F.lit(None if through is None else ((through - date(1970, 1, 1)).days + 1) * MICROS_PER_DAY).cast("long")
        bound = F.greatest(F.unix_micros("event_post_ts") - lateness_days * MICROS_PER_DAY, closed)
        late = F.unix_micros("event_time") < F.coalesce(bound, F.lit(-(2**63)))
        told = with_event_time(batch)
        told.where(late).select(batch.columns).write.parquet(f"{state}/late/run={run}")
        dates = st.store_keys(session, st.timed_keys(told.where(~late)), state, run)
        arrived = batch.agg(utc_date(F.max("event_post_ts"))).first()[0]
        latest = max((d for d in (arrived, *(r["latest"] for r in done)) if d), default=None)
        final = latest and latest - timedelta(days=lateness_days + 1)
        if final and (through is None or final > through):
            _emit(session, state, run, [run, *(r["run"] for r in done)], through, final)
            through = final
        st.commit(session, state, batch_id, run, dates, through, latest)

    _run(event_stream(spark, source, files_per_batch), on_batch, checkpoint)
    return emitted_starts(spark, state)


def finish_session_starts(spark: SparkSession, state: str) -> DataFrame:
    """Declare the end of the input: emit the starts of all remaining dates, and return every start."""
    done = st.commits(spark, state)
    through, last = _emitted_through(done), max((d for r in done for d in r["dates"]), default=None)
    if last and (through is None or last > through):
        run = st.new_run()
        _emit(spark, state, run, [r["run"] for r in done], through, last)
        st.commit(spark, state, done[-1]["batch"], run, [], last, done[-1]["latest"])
    return emitted_starts(spark, state)


def emitted_starts(spark: SparkSession, state: str) -> DataFrame:
    """The session starts emitted so far."""
    return _written(spark, state, "starts", STARTS_SCHEMA)


def late_events(spark: SparkSession, state: str) -> DataFrame:
    """Events that came too late to count for a session start, as they arrived."""
    return _written(spark, state, "late", PLAY_EVENTS_SCHEMA)


def _written(spark: SparkSession, state: str, kind: str, schema: StructType) -> DataFrame:
    runs = [r["run"] for r in st.commits(spark, state)]
    try:
        rows = spark.read.schema(StructType([*schema, StructField("run", StringType())])).parquet(f"{state}/{kind}")
    except AnalysisException:  # nothing of this kind yet
        return spark.createDataFrame([], schema)
    return rows.where(F.col("run").isin(*runs)).drop("run")

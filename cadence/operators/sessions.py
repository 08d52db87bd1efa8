"""Listening sessions under the gap rule.

Within a group (series keys, item, UTC date) events are ordered by time and a
unique tie-break; an event starts a session when it is the group's first or
comes strictly more than ``gap_minutes`` after the previous event.  Comparison
is on epoch microseconds, so exactly 5 minutes continues a session while
5 minutes and 1 ms starts one, and the date in the key makes UTC midnight
always start a session.

Scale: windows are keyed by (series, item, date, hour), so a heavy listener or
a hit song is spread over many tasks.  The first event of an hour is compared
with the last one of the previous hour that has any, from a table with one row
per hour.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

MICROS_PER_MINUTE = 60_000_000
MICROS_PER_DAY = 86_400_000_000


def item_columns(item: str | Sequence[str]) -> list[str]:
    """The columns that together name an item."""
    return [item] if isinstance(item, str) else list(item)


def event_gaps(
    events: DataFrame,
    by: Sequence[str] = ("listener_id",),
    item: str | Sequence[str] = "song_name",
    ts: str = "event_time",
    tiebreak: Sequence[str] = ("event_id", "event_post_ts"),
    chunk_minutes: int = 60,
) -> DataFrame:
    """Add ``gap_us``: microseconds since the previous event of the same (by, item, date).

    Events are ordered by ``ts`` and then by the ``tiebreak`` columns present,
    so among re-sent copies the earliest arrival comes first.  ``by``, ``item``
    and ``ts`` must not be null.
    """
    group = [*by, *item_columns(item), "date"]
    ties = [c for c in tiebreak if c in events.columns]
    micros = F.unix_micros(F.col(ts))
    rows = events.withColumn("_chunk", _chunk_of(micros, chunk_minutes))
    lasts = rows.groupBy(*group, "_chunk").agg(F.max(micros).alias("_last"))
    before = F.lag("_last").over(Window.partitionBy(*group).orderBy("_chunk"))
    carried = lasts.select(*group, "_chunk", before.alias("_before"))
    previous = F.lag(micros).over(Window.partitionBy(*group, "_chunk").orderBy(ts, *ties))
    joined = rows.withColumn("_previous", previous).join(carried, [*group, "_chunk"], "left")
    return joined.select(*events.columns, (micros - F.coalesce("_previous", "_before")).alias("gap_us"))


def session_start_flags(gaps: DataFrame, gap_minutes: int = 5) -> DataFrame:
    """Add ``new_session``: the gap is null or strictly longer than ``gap_minutes``."""
    limit = F.lit(gap_minutes * MICROS_PER_MINUTE)
    return gaps.withColumn("new_session", F.col("gap_us").isNull() | (F.col("gap_us") > limit))


def keep_session_starts(flagged: DataFrame) -> DataFrame:
    """Only the first event of each session, with all its columns."""
    return flagged.where(F.col("new_session"))


def sessionize(
    events: DataFrame,
    by: Sequence[str] = ("listener_id",),
    item: str | Sequence[str] = "song_name",
    ts: str = "event_time",
    tiebreak: Sequence[str] = ("event_id", "event_post_ts"),
    gap_minutes: int = 5,
) -> DataFrame:
    """Gaps and start flags for events that already carry ``ts`` and ``date``."""
    kept = events.dropna(subset=[*item_columns(item), ts])  # the date is null exactly when the time is
    return session_start_flags(event_gaps(kept, by, item, ts, tiebreak), gap_minutes)


def first_events(
    events: DataFrame,
    by: Sequence[str] = ("listener_id",),
    item: str | Sequence[str] = "song_name",
    ts: str = "event_time",
    tiebreak: Sequence[str] = ("event_id",),
    gap_minutes: int = 5,
    chunk_minutes: int = 60,
) -> DataFrame:
    """Only the first event of each session, as :func:`keep_session_starts` keeps them, found without a join.

    Within a chunk of the day, the first event and those after a gap are kept, with the chunk's last time.
    A chunk's first event is then compared with the last time that the row before it carries.  That second
    window covers a whole (by, item, date), but has only a few rows for each chunk.  ``by``, ``item`` and
    ``ts`` must not be null.
    """
    group, limit = [*by, *item_columns(item), "date"], gap_minutes * MICROS_PER_MINUTE
    micros = F.unix_micros(F.col(ts))
    in_chunk = Window.partitionBy(*group, "_chunk").orderBy("_t", *tiebreak)
    whole = in_chunk.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    rows = events.withColumns({"_t": micros, "_chunk": _chunk_of(micros, chunk_minutes)})
    rows = rows.withColumns({"_gap": F.col("_t") - F.lag("_t").over(in_chunk), "_last": F.last("_t").over(whole)})
    kept = rows.where(F.col("_gap").isNull() | (F.col("_gap") > limit))
    before = F.lag("_last").over(Window.partitionBy(*group).orderBy("_t"))
    kept = kept.withColumn("_gap", F.coalesce("_gap", F.col("_t") - before))
    return kept.where(F.col("_gap").isNull() | (F.col("_gap") > limit)).select(*events.columns)


def daily_session_counts(starts: DataFrame, by: Sequence[str] = ("listener_id",)) -> DataFrame:
    """Number of session starts per (by, date); dates without a start have no row."""
    return starts.groupBy(*by, "date").agg(F.count(F.lit(1)).alias("session_count"))


def _chunk_of(micros: Column, chunk_minutes: int) -> Column:
    """Number of the chunk of the UTC day that a time falls in."""
    return F.floor(F.pmod(micros, F.lit(MICROS_PER_DAY)) / F.lit(chunk_minutes * MICROS_PER_MINUTE)).cast("int")


def _chunked_times(
    events: DataFrame, group: Sequence[str], item: str | Sequence[str], ts: str, chunk_minutes: int, extra: Sequence[str] = ()
) -> DataFrame:
    """Distinct (group, extra, epoch micros) rows with ``_chunk``: time of day // chunk length.

    They are dealt out by chunk, which serves the distinct step and the windows after it.
    """
    t = F.unix_micros(F.col(ts))
    return (
        events.dropna(subset=[*item_columns(item), ts])
        .select(*group, *extra, t.alias("_t"))
        .withColumn("_chunk", _chunk_of(F.col("_t"), chunk_minutes))
        .repartition(*group, "_chunk")
        .distinct()
    )


def _chunk_rows(times: DataFrame, group: Sequence[str], limit: int, ties: Sequence[str] = ()) -> DataFrame:
    """Rows with ``_open``: the gap to the previous row of the chunk is over ``limit``.

    Rows are ordered by time, then by ``ties``, which must make the order total
    so that every window over the chunk sees the same sequence.
    """
    in_chunk = Window.partitionBy(*group, "_chunk").orderBy("_t", *ties)
    return times.withColumn("_open", (F.col("_t") - F.lag("_t").over(in_chunk)) > limit)


def _chunk_table(rows: DataFrame, group: Sequence[str], limit: int) -> DataFrame:
    """Per-chunk start counts, at most one row per chunk.

    ``_inner`` counts starts after the chunk's first time, ``_opens`` is 1 when
    the chunk's first time starts a session (first chunk of the group, or more
    than ``limit`` after the previous non-empty chunk's last time) and ``_n`` is
    ``_inner + _opens``.
    """
    return _chunk_starts(
        rows.groupBy(*group, "_chunk").agg(
            F.min("_t").alias("_first"),
            F.max("_t").alias("_last"),
            F.count(F.when(F.col("_open"), F.lit(1))).alias("_inner"),
        ),
        group,
        limit,
    )


def _chunk_starts(chunks: DataFrame, group: Sequence[str], limit: int) -> DataFrame:
    """Add ``_opens`` and ``_n`` of :func:`_chunk_table` to chunks with ``_first``, ``_last`` and ``_inner``."""
    prev = F.lag("_last").over(Window.partitionBy(*group).orderBy("_chunk"))
    opens = F.when(prev.isNull() | (F.col("_first") - prev > limit), F.lit(1)).otherwise(F.lit(0))
    return chunks.withColumn("_opens", opens).withColumn("_n", F.col("_inner") + F.col("_opens"))


def session_start_chunks(
    events: DataFrame,
    by: Sequence[str] = ("listener_id",),
    item: str | Sequence[str] = "song_name",
    ts: str = "event_time",
    gap_minutes: int = 5,
    chunk_minutes: int = 60,
) -> DataFrame:
    """Session starts per (by, item, date, ``chunk``), the chunk being the UTC time of day // ``chunk_minutes``.

    A copy or a same-time event has gap 0 and so starts nothing.
    The gap window is keyed by (by, item, date, chunk), so one hot
    song-day spreads over up to ``24 * 60 / chunk_minutes`` tasks; the first
    time of each chunk is compared with the last time of the previous
    non-empty chunk, taken from a small per-chunk table.  A start is counted
    in the chunk holding its time, so with 60-minute chunks the chunk is the
    UTC hour of the start.  Non-empty chunks without a start have count 0.
    The last time of a chunk carries the chunk's totals, so a task sorts its events
    once and never holds them in a hash table as well.
    """
    group = [*by, *item_columns(item), "date"]
    limit = gap_minutes * MICROS_PER_MINUTE
    micros = F.unix_micros(F.col(ts))
    times = events.dropna(subset=[*item_columns(item), ts]).select(*group, _chunk_of(micros, chunk_minutes).alias("_chunk"), micros.alias("_t"))
    in_chunk = Window.partitionBy(*group, "_chunk").orderBy("_t")
    so_far = in_chunk.rowsBetween(Window.unboundedPreceding, 0)
    rows = _chunk_rows(times, group, limit).select(
        *group,
        "_chunk",
        F.first("_t").over(so_far).alias("_first"),
        F.col("_t").alias("_last"),
        F.count(F.when(F.col("_open"), F.lit(1))).over(so_far).alias("_inner"),
        F.lead("_t").over(in_chunk).isNull().alias("_ends"),
    )
    chunks = _chunk_starts(rows.where("_ends").drop("_ends"), group, limit)
    return chunks.select(*group, F.col("_chunk").alias("chunk"), F.col("_n").alias("session_count"))


def session_start_counts(
    events: DataFrame,
    by: Sequence[str] = ("listener_id",),
    item: str | Sequence[str] = "song_name",
    ts: str = "event_time",
    gap_minutes: int = 5,
    chunk_minutes: int = 60,
) -> DataFrame:
    """Number of session starts per (by, item, date), robust to hot groups and piles of copies.

    Sums :func:`session_start_chunks`; equals counting ``keep_session_starts``
    rows per group.
    """
    chunks = session_start_chunks(events, by, item, ts, gap_minutes, chunk_minutes)
    return chunks.groupBy(*by, *item_columns(item), "date").agg(F.sum("session_count").alias("session_count"))


def session_lengths(
    events: DataFrame,
    by: Sequence[str] = ("listener_id",),
    item: str | Sequence[str] = "song_name",
    ts: str = "event_time",
    key: str = "event_id",
    gap_minutes: int = 5,
    chunk_minutes: int = 60,
) -> DataFrame:
    """One row per session: (by, item, date, ``session_no``), ``n_events``, ``start_us``, ``duration_us``.

    Events are distinct (``key``, time) pairs, so copies of a row count once.
    Sessions are numbered 1, 2, ... per (by, item, date) in time order without
    one window over the whole group: within a chunk, a row's number is the
    starts of all earlier chunks, plus the chunk's own opening start, plus the
    starts inside the chunk up to the row.  A chunk that does not open
    continues the previous chunk's last session, so sessions crossing chunk
    borders come out whole.  The per-chunk offsets come from the small
    per-chunk table; the grouped sizes aggregate partially before their shuffle.
    The numbered rows are checkpointed once (to the session's checkpoint
    folder), so the scan and its two shuffles are not run again for the
    per-chunk table; the checkpoint keeps their partitioning.
    """
    limit = gap_minutes * MICROS_PER_MINUTE
    group = [*by, *item_columns(item), "date"]
    times = _chunked_times(events, group, item, ts, chunk_minutes, [key])
    in_chunk = Window.partitionBy(*group, "_chunk").orderBy("_t", key).rowsBetween(Window.unboundedPreceding, 0)
    rows = _chunk_rows(times, group, limit, [key])
    rows = rows.withColumn("_k", F.count(F.when(F.col("_open"), F.lit(1))).over(in_chunk)).checkpoint(eager=True)
    chunks = _chunk_table(rows, group, limit)
    before = F.sum("_n").over(
        Window.partitionBy(*group).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = chunks.select(*group, "_chunk", (F.coalesce(before, F.lit(0)) + F.col("_opens")).alias("_base"))
    numbered = rows.join(offsets, [*group, "_chunk"]).withColumn("session_no", F.col("_base") + F.col("_k"))
    return numbered.groupBy(*group, "session_no").agg(
        F.count(F.lit(1)).alias("n_events"),
        F.min("_t").alias("start_us"),
        (F.max("_t") - F.min("_t")).alias("duration_us"),
    )


def next_items(
    starts: DataFrame,
    by: Sequence[str] = ("listener_id",),
    item: str = "song_name",
    ts: str = "event_time",
    tiebreak: Sequence[str] = ("event_id",),
    chunk_minutes: int = 60,
) -> DataFrame:
    """Add ``next_item``: what the session start after this one of the same (by, date) plays, all items together.

    Starts are ordered by ``ts``, ``tiebreak`` and ``item``.  The windows cover one chunk of a day; the last
    start of a chunk looks up the first one of the next chunk that has any in a table with a row per chunk.
    """
    day, order = [*by, "date"], [ts, *tiebreak, item]
    rows = starts.withColumn("_chunk", _chunk_of(F.unix_micros(F.col(ts)), chunk_minutes))
    firsts = rows.groupBy(*day, "_chunk").agg(F.min_by(F.col(item), F.struct(*order)).alias("_first"))
    after = F.lead("_first").over(Window.partitionBy(*day).orderBy("_chunk"))
    inside = F.lead(item).over(Window.partitionBy(*day, "_chunk").orderBy(*order))
    joined = rows.withColumn("_inside", inside).join(firsts.select(*day, "_chunk", after.alias("_after")), [*day, "_chunk"])
    return joined.select(*starts.columns, F.coalesce("_inside", "_after").alias("next_item"))

"""Validation and activity profiles of the raw event log.

These are single-pass grouped aggregates: map-side partial aggregation keeps
each shuffle to about one row per group and task, so they hold at any volume.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cadence.functions.calendar import WEEK_DAYS, weekend_flag
from cadence.functions.timestamps import format_family, has_fraction, parse_timestamp_text, utc_date
from cadence.operators.sessions import session_start_chunks

MICROS_PER_SECOND = 1_000_000
PARTS_OF_DAY = ["night", "morning", "afternoon", "evening"]  # six UTC hours each, from midnight on

# Gap buckets around the five-minute rule, in order: label and test on the gap in seconds.
GAP_BUCKETS = [
    ("0", lambda g: g == 0),
    ("(0,60s]", lambda g: (g > 0) & (g <= 60)),
    ("(60s,240s]", lambda g: (g > 60) & (g <= 240)),
    ("(240s,300s)", lambda g: (g > 240) & (g < 300)),
    ("300s", lambda g: g == 300),
    ("(300s,301s]", lambda g: (g > 300) & (g <= 301)),
    ("(301s,30m]", lambda g: (g > 301) & (g <= 1800)),
    (">30m", lambda g: g > 1800),
]

# Session-length buckets, in order: label and test on the span from first to last event in seconds.
LENGTH_BUCKETS = [
    ("0", lambda d: d == 0),
    ("(0,1m]", lambda d: (d > 0) & (d <= 60)),
    ("(1m,5m]", lambda d: (d > 60) & (d <= 300)),
    ("(5m,15m]", lambda d: (d > 300) & (d <= 900)),
    ("(15m,30m]", lambda d: (d > 900) & (d <= 1800)),
    ("(30m,1h]", lambda d: (d > 1800) & (d <= 3600)),
    (">1h", lambda d: d > 3600),
]


def activity_totals(events: DataFrame, daily: DataFrame, by: Sequence[str] = ("listener_id",)) -> DataFrame:
    """Events, sessions, active dates, first/last date and session share per series.

    ``daily`` holds session counts per (by, date), one row per active date.
    Series without sessions get 0 sessions, null dates and share 0.  The total
    for the share is one scalar computed from the per-series table.
    """
    n_events = events.groupBy(*by).agg(F.count(F.lit(1)).alias("n_events"))
    per = daily.groupBy(*by).agg(
        F.sum("session_count").alias("n_sessions"),
        F.count(F.lit(1)).alias("active_dates"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
    )
    joined = n_events.join(per, list(by), "left").checkpoint(eager=True)
    total = joined.agg(F.sum("n_sessions")).first()[0] or 0
    sessions = F.coalesce(F.col("n_sessions"), F.lit(0)).cast("bigint")
    share = sessions / F.lit(total) if total else F.lit(0.0)
    return joined.select(
        *by,
        "n_events",
        sessions.alias("n_sessions"),
        F.coalesce(F.col("active_dates"), F.lit(0)).alias("active_dates"),
        "first_date",
        "last_date",
        share.cast("double").alias("session_share"),
    )


def top_items(item_days: DataFrame, by: Sequence[str] = ("listener_id",), item: str = "song_name", k: int = 10) -> DataFrame:
    """Each series' ``k`` items with the most sessions; ties by item in binary order.

    ``item_days`` holds session counts per (by, item, date).
    """
    counts = item_days.groupBy(*by, item).agg(F.sum("session_count").cast("bigint").alias("n_sessions"))
    rank = F.row_number().over(Window.partitionBy(*by).orderBy(F.col("n_sessions").desc(), F.col(item)))
    ranked = counts.withColumn("song_rank", rank).where(F.col("song_rank") <= k)
    return ranked.select(*by, F.col("song_rank").cast("int"), item, "n_sessions")


def duplicate_ids(events: DataFrame, key: str = "event_id") -> DataFrame:
    """Keys on more than one row: row count, distinct versions, and which columns differ.

    Rows are counted by key alone first, so only those of repeated keys are compared in full width.
    """
    cols = events.columns
    repeated = events.groupBy(key).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1).select(key)
    events = events.join(repeated, key, "left_semi")
    versions = events.groupBy(*cols).agg(F.count(F.lit(1)).alias("_copies"))
    aggs = [F.sum("_copies").alias("n_rows"), F.count(F.lit(1)).alias("n_versions")]
    differs: list[Column] = []
    for c in cols:
        if c == key:
            continue
        x = F.col(c)
        nulls = F.sum(F.when(x.isNull(), F.col("_copies")).otherwise(0))
        mixed = (F.min(x) != F.max(x)) | ((nulls > 0) & (nulls < F.sum("_copies")))
        differs.append(F.when(F.coalesce(mixed, F.lit(False)), F.lit(c)))
    aggs.append(F.filter(F.array(*differs), lambda v: v.isNotNull()).alias("differing"))
    report = versions.groupBy(key).agg(*aggs).where(F.col("n_rows") > 1)
    return report.select(key, "n_rows", "n_versions", (F.col("n_versions") == 1).alias("exact_only"), "differing")


def late_arrivals(events: DataFrame, text: str = "received_ts", posted: str = "event_post_ts") -> DataFrame:
    """Per UTC event date: rows, rows over 1 hour and 1 day late, and the largest delay in seconds."""
    t = parse_timestamp_text(text)
    rows = events.select(t.alias("_t"), F.col(posted).alias("_p")).where(F.col("_t").isNotNull() & F.col("_p").isNotNull())
    delay = F.unix_micros(F.col("_p")) - F.unix_micros(F.col("_t"))
    out = rows.withColumn("date", utc_date("_t")).withColumn("_d", delay).groupBy("date").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count(F.when(F.col("_d") > 3600 * MICROS_PER_SECOND, F.lit(1))).alias("n_late_hour"),
        F.count(F.when(F.col("_d") > 86400 * MICROS_PER_SECOND, F.lit(1))).alias("n_late_day"),
        F.max("_d").alias("_max"),
    )
    return out.select("date", "n_rows", "n_late_hour", "n_late_day", F.expr(f"_max div {MICROS_PER_SECOND}").alias("max_delay_s"))


def timestamp_formats(events: DataFrame, text: str = "received_ts") -> DataFrame:
    """Row and fraction counts per timestamp format family."""
    fam = format_family(text, parse_timestamp_text(text))
    return events.groupBy(fam.alias("family")).agg(
        F.count(F.lit(1)).alias("n_rows"), F.count(F.when(has_fraction(text), F.lit(1))).alias("n_fraction")
    )


def gap_bucket(gap_us: Column, buckets=GAP_BUCKETS) -> tuple[Column, Column]:
    """Label and 1-based position of a microsecond span in ``buckets`` (default :data:`GAP_BUCKETS`)."""
    seconds = gap_us.cast("decimal(20,6)") / MICROS_PER_SECOND
    label = pos = None
    for i, (name, test) in enumerate(buckets, start=1):
        cond = test(seconds)
        label = F.when(cond, F.lit(name)) if label is None else label.when(cond, F.lit(name))
        pos = F.when(cond, F.lit(i)) if pos is None else pos.when(cond, F.lit(i))
    return label, pos


def gap_histogram(gaps: DataFrame) -> DataFrame:
    """Counts of non-null gaps per bucket around the session threshold."""
    label, pos = gap_bucket(F.col("gap_us"))
    return (
        gaps.where(F.col("gap_us").isNotNull())
        .groupBy(label.alias("bucket"), pos.alias("bucket_pos"))
        .agg(F.count(F.lit(1)).alias("n_gaps"))
    )


def heavy_items(item_days: DataFrame, item: str = "song_name", min_share: float = 0.001) -> DataFrame:
    """Items holding at least ``min_share`` of all sessions, with their session counts.

    ``item_days`` holds session counts per (series, item, date).  Counts are
    exact: the grouped sum aggregates partially on every task, so even a huge
    catalogue shuffles one row per item and task, and an exact count meets any
    over-estimate bound.
    """
    counts = item_days.groupBy(item).agg(F.sum("session_count").cast("bigint").alias("est_sessions")).checkpoint(eager=True)
    total = counts.agg(F.sum("est_sessions")).first()[0] or 0
    return counts.where(F.col("est_sessions") >= F.lit(min_share * total))


def daily_distinct_items(events: DataFrame, item: str = "song_name", rsd: float = 0.01) -> DataFrame:
    """Exact events and HyperLogLog distinct items per UTC date."""
    return events.groupBy("date").agg(
        F.count(F.lit(1)).alias("n_events"), F.approx_count_distinct(item, rsd).alias("distinct_songs")
    )


def session_length_profile(sessions: DataFrame, by: Sequence[str] = ("listener_id",)) -> DataFrame:
    """Per series and length bucket: sessions, events and the mean and largest size and span.

    ``sessions`` holds one row per session with ``n_events`` and ``duration_us``
    (first to last event).  The result is a histogram of at most
    ``len(LENGTH_BUCKETS)`` rows per series, aggregated partially before its
    shuffle, so no task ever holds one series' sessions.  Empty buckets have no row.
    """
    label, pos = gap_bucket(F.col("duration_us"), LENGTH_BUCKETS)
    per_minute = F.lit(60.0 * MICROS_PER_SECOND)
    return sessions.groupBy(*by, label.alias("bucket"), pos.alias("bucket_pos")).agg(
        F.count(F.lit(1)).alias("n_sessions"),
        F.sum("n_events").alias("n_events"),
        F.avg("n_events").alias("mean_events"),
        F.max("n_events").alias("max_events"),
        (F.avg("duration_us") / per_minute).alias("mean_minutes"),
        (F.max("duration_us") / per_minute).alias("max_minutes"),
    )


def weekly_rhythm(hour_starts: DataFrame, by: Sequence[str] = ("listener_id",)) -> DataFrame:
    """Per series, UTC day of week and UTC hour: session starts and the dates with any.

    ``hour_starts`` holds session starts per (by, item, date, ``chunk``) with
    the chunk being the UTC hour.  Day names come from the date itself
    (Monday = 1).  Starts first sum per (series, date, hour), then per weekday
    cell, both partially aggregated; cells without a start have no row.
    """
    per_date = (
        hour_starts.where(F.col("session_count") > 0)
        .groupBy(*by, "date", F.col("chunk").alias("hour"))
        .agg(F.sum("session_count").alias("n"))
    )
    day_pos = (F.dayofweek("date") + F.lit(5)) % F.lit(7) + F.lit(1)
    names = F.array(*[F.lit(d) for d in WEEK_DAYS])
    return (
        per_date.withColumn("day_pos", day_pos)
        .groupBy(*by, F.element_at(names, F.col("day_pos")).alias("day_of_week"), "day_pos", "hour")
        .agg(F.sum("n").cast("bigint").alias("n_sessions"), F.count(F.lit(1)).alias("n_dates"))
    )


def monthly_chart(item_days: DataFrame, ranked: str = "artist_name", song: str = "song_name", listener: str = "listener_id") -> DataFrame:
    """Per UTC month, every ``ranked`` value by its sessions, with its rank in the month before.

    ``item_days`` holds session counts per (listener, song, ranked, date).  Equal counts share a rank.
    Ranks are found on the month's distinct counts, so a large catalogue is never sorted in one task.
    """
    started = item_days.where(F.col("session_count") > 0).withColumn("month", F.trunc("date", "month"))
    totals = started.groupBy("month", ranked).agg(
        F.sum("session_count").alias("n_sessions"),
        F.count_distinct(F.col(song)).alias("n_songs"),
        F.count_distinct(F.col(listener)).alias("n_listeners"),
    ).checkpoint()
    above = Window.partitionBy("month").orderBy(F.desc("n_sessions")).rowsBetween(Window.unboundedPreceding, -1)
    levels = totals.groupBy("month", "n_sessions").agg(F.count(F.lit(1)).alias("sharing")).select(
        "month", "n_sessions", (1 + F.coalesce(F.sum("sharing").over(above), F.lit(0))).cast("int").alias("chart_rank"))
    places = totals.join(levels, ["month", "n_sessions"])
    history = Window.partitionBy(ranked).orderBy("month")
    month_before = F.lag("month").over(history) == F.add_months("month", -1)
    return places.withColumn("previous_rank", F.when(month_before, F.lag("chart_rank").over(history))).select(
        "month", ranked, "chart_rank", "n_sessions", "n_songs", "n_listeners", "previous_rank"
    )


def followers(pairs: DataFrame, item: str = "song_name", k: int = 10) -> DataFrame:
    """Each item's ``k`` most frequent next items other than itself; ties by name in binary order.

    ``pairs`` has ``item`` and ``next_item``, null where nothing follows.
    """
    counts = pairs.where(F.col(item) != F.col("next_item")).groupBy(item, "next_item").agg(F.count("*").alias("n_times"))
    rank = F.row_number().over(Window.partitionBy(item).orderBy(F.desc("n_times"), "next_item"))
    return counts.withColumn("next_rank", rank).where(F.col("next_rank") <= k).select(
        item, "next_rank", F.col("next_item").alias(f"next_{item.removesuffix('_name')}"), "n_times")


def daily_profile(events: DataFrame, calendar: DataFrame) -> DataFrame:
    """Per listener and UTC date with a session: sessions, songs, minutes played, shares of the parts of day, weekend flag.

    Each event's time played counts once, as its last delivered version says; null and negative ones add
    nothing.  Versions are compared within one aggregate of four narrow columns.  Dates that ``calendar`` lacks are left out.
    """
    day = ["listener_id", "date"]
    chunks = session_start_chunks(events).where(F.col("session_count") > 0)
    n = F.sum("session_count")
    shares = [
        (F.coalesce(F.sum(F.when(F.floor(F.col("chunk") / 6) == i, F.col("session_count"))), F.lit(0)) / n).alias(f"{part}_share")
        for i, part in enumerate(PARTS_OF_DAY)]
    days = chunks.groupBy(*day).agg(n.alias("session_count"), F.count_distinct("song_name").alias("n_songs"), *shares)
    kept = F.col("song_name").isNotNull() & F.col("event_time").isNotNull()
    version = F.struct("listener_id", "date", kept.alias("kept"), "play_duration_ms")
    last = events.groupBy("event_id").agg(F.max_by(version, "event_post_ts").alias("e")).select("e.*").where("kept")
    played = last.groupBy(*day).agg((F.sum(F.greatest("play_duration_ms", F.lit(0))) / 60000).alias("minutes_played"))
    known = days.join(calendar, "date").join(played, day, "left")
    return known.select(
        *day, "session_count", "n_songs", F.coalesce("minutes_played", F.lit(0.0)).alias("minutes_played"),
        *[f"{part}_share" for part in PARTS_OF_DAY], weekend_flag("day_of_week").alias("is_weekend"))

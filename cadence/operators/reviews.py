"""Reports on session starts over a month or year: a listener's year in review, and countries fit to share.

Both first reduce the starts to one row per listener, date or month, and name.  What ranks or adds up
across listeners works on counts of those rows, so a star artist or a large country never fills one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cadence.operators.sessions import keep_session_starts, sessionize

MERGED = "(other)"


def latest_starts(events: DataFrame, detail: str) -> DataFrame:
    """Session starts with ``detail`` as the last delivered version of the starting event has it.

    ``events`` carry event_time and date.  Versions are rows of one listener and song that are equal in event_id and time.
    """
    kept = events.dropna(subset=["song_name", "event_time"])
    rows = kept.groupBy("listener_id", "song_name", "date", "event_time", "event_id").agg(
        F.max_by(detail, "event_post_ts").alias(detail))
    return keep_session_starts(sessionize(rows)).select("listener_id", "date", "song_name", detail)


def year_in_review(starts: DataFrame) -> DataFrame:
    """One row per listener and year of ``starts`` (listener_id, date, song_name, artist_name).

    Sessions, songs, songs never started in an earlier year, the song and the artist with the most starts (ties:
    first in byte order), the listener's rank among that artist's listeners, the busiest date (ties: earliest) and
    the most dates in a row with a start.  Rows without an artist don't count for artists.
    """
    key = ["listener_id", "year"]
    n = F.count(F.lit(1)).alias("n")
    counts = starts.withColumn("year", F.year("date")).groupBy(*key, "date", "song_name", "artist_name").agg(n).checkpoint()

    def per(name: str) -> DataFrame:
        return counts.where(F.col(name).isNotNull()).groupBy(*key, name).agg(F.sum("n").alias("n"))

    def most(name: str) -> Column:
        return F.min(F.struct((-F.col("n")).alias("less"), name))

    songs = per("song_name")
    totals = songs.groupBy(*key).agg(F.sum("n").alias("n_sessions"), F.count("*").alias("n_songs"), most("song_name")["song_name"].alias("top_song"))
    found = songs.groupBy("listener_id", "song_name").agg(F.min("year").alias("year")).groupBy(*key).agg(F.count("*").alias("new_songs"))

    artists = per("artist_name")
    best = artists.groupBy(*key).agg(most("artist_name").alias("top")).select(
        *key, F.col("top.artist_name").alias("top_artist"), (-F.col("top.less")).alias("n"))
    levels = artists.groupBy("year", F.col("artist_name").alias("top_artist"), "n").agg(F.count("*").alias("fans"))
    above = Window.partitionBy("year", "top_artist").orderBy(F.desc("n")).rowsBetween(Window.unboundedPreceding, -1)
    levels = levels.select("year", "top_artist", "n", (1 + F.coalesce(F.sum("fans").over(above), F.lit(0))).alias("fan_rank"))
    fans = best.join(levels, ["year", "top_artist", "n"]).drop("n")

    days = per("date")
    place = F.row_number().over(Window.partitionBy(*key).orderBy("date"))  # at most 366 rows
    streaks = days.withColumn("run", F.date_sub("date", place)).groupBy(*key, "run").agg(F.count("*").alias("length"), most("date").alias("day"))
    streaks = streaks.groupBy(*key).agg(F.min("day")["date"].alias("busiest_date"), F.max("length").cast("int").alias("longest_streak"))
    return totals.join(found, key, "left").join(fans, key, "left").join(streaks, key).select(
        *key, "n_sessions", "n_songs", F.coalesce("new_songs", F.lit(0)).alias("new_songs"), "top_song", "top_artist", "fan_rank",
        "busiest_date", "longest_streak")


def shareable_counts(starts: DataFrame, group: str = "ip_country_code", least: int = 5) -> DataFrame:
    """Per month and ``group``: listeners and session starts, with no figure on fewer than ``least`` listeners.

    Where a group has fewer, the smallest groups of the month are merged into the row MERGED: all that are too
    small, and as many more as it takes to reach ``least`` distinct listeners.  A month that can't is left out.
    """
    pairs = starts.groupBy(F.trunc("date", "month").alias("month"), F.col(group).alias("country"), "listener_id").agg(
        F.count(F.lit(1)).alias("n")).checkpoint()
    groups = pairs.groupBy("month", "country").agg(F.count("*").alias("n_listeners"), F.sum("n").alias("n_sessions"))
    month = Window.partitionBy("month")
    groups = groups.withColumn("place", F.row_number().over(month.orderBy("n_listeners", "country")))
    # A listener counts towards the merged row from the first of their groups on.
    places = groups.select(F.col("month").alias("in_month"), F.col("country").alias("named"), "place")
    joined = pairs.join(places, (F.col("month") == F.col("in_month")) & F.col("country").eqNullSafe(F.col("named")))
    firsts = joined.groupBy("month", "listener_id").agg(F.min("place").alias("place")).groupBy("month", "place").agg(F.count("*").alias("more"))
    reached = F.sum(F.coalesce("more", F.lit(0))).over(month.orderBy("place"))
    told = groups.join(firsts, ["month", "place"], "left").withColumn("reached", reached)
    small = F.sum((F.col("n_listeners") < least).cast("int")).over(month)
    told = told.withColumn("small", small)
    enough = F.min(F.when((F.col("reached") >= least) & (F.col("place") >= F.col("small")), F.col("place"))).over(month)
    told = told.withColumn("merged", F.when(F.col("small") == 0, 0).otherwise(enough)).where("merged IS NOT NULL")
    inside = F.col("place") <= F.col("merged")
    return told.groupBy("month", F.when(inside, MERGED).otherwise(F.col("country")).alias("country")).agg(
        F.max(F.when(inside, F.col("reached")).otherwise(F.col("n_listeners"))).alias("n_listeners"), F.sum("n_sessions").alias("n_sessions"))

"""Mixing sources to target weights, in blocks of words drawn by index.

The documents of a source, in a hashed order, form one long stream of words that is cut into
blocks of equal length.  The mix is a list of slots, each filled with one block.  Every output
shard draws how many slots each source gets; a source's slots run through its blocks in a
pseudorandom order, pass after pass, so no block is used again before all others were.  Slots and
blocks meet in a join on the block's index.  The seed and the documents decide everything, so a
rerun gives the same mix.
"""

from __future__ import annotations

import math
import random

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cadence.llm.common import SPACE_CLASS, SPACES, cut_lineage, read_documents, running_total, split_words, text_or_empty, with_row_keys

WEIGHTS = (5, 2, 1)  # of the sources in code-point order, null last; they repeat
MOST_PASSES = 3  # a source is never stretched to more than so many times its size
BLOCK_WORDS = 256
SHARDS = 64
ORDER_PARTS = 1024  # parts of a source's stream that are put in order separately


def targets(sizes: list[int], weights: tuple[int, ...] = WEIGHTS, most: int = MOST_PASSES) -> list[float]:
    """Share the sum of ``sizes`` by weight, no source above ``most`` times its own size.

    What the limit cuts off is shared among the others by weight, until none is above its limit.
    """
    shares, left = [0.0] * len(sizes), float(sum(sizes))
    free = {i: weights[i % len(weights)] for i in range(len(sizes))}
    while free:
        unit = left / sum(free.values())
        full = [i for i, w in free.items() if unit * w >= most * sizes[i]]
        for i in full or list(free):
            shares[i] = float(most * sizes[i]) if full else unit * free[i]
            left -= shares[i]
            del free[i]
    return shares


def last_slot(size: int, words: int, block_words: int, turns: list[tuple[int, int]]) -> tuple[int, int]:
    """How many slots a source of ``size`` words needs for ``words`` words, and how many of them the last one holds.

    ``turns`` has the step and shift of the order of blocks in each pass.  The source's last block
    may be short, so its place in the order counts.
    """
    if not words:
        return 0, 0
    blocks = math.ceil(size / block_words)
    passes, rest = divmod(words - 1, size)
    step, shift = turns[passes]
    short, at = blocks * block_words - size, (blocks - 1 - shift) * pow(step, -1, blocks) % blocks
    used = rest // block_words + 1
    if used > at and used * block_words - short <= rest:
        used += 1
    before = (used - 1) * block_words - (short if at < used - 1 else 0)
    return passes * blocks + used, rest + 1 - before


def plan_mix(docs: DataFrame, block_words: int = BLOCK_WORDS, shards: int = SHARDS, seed: int = 17,
             row: Column | None = None) -> tuple[DataFrame, DataFrame]:
    """The sized documents and the contents of the mix.

    First: row, doc_id, size (words), source_no, source_size, target and start (the document's place
    in its source's stream).  Second, one row per piece of a document in a slot: shard, slot,
    source_no, pass, row, doc_id, start, first_word and n_words.  A source's last slot is cut to the
    words still missing.  ``row`` tells rows apart and is numbered here unless given.  A null text has no words.
    The number of sources must be small enough for a list; documents, blocks and slots may be any number.
    """
    spark = docs.sparkSession
    sized = cut_lineage(docs.select(
        (F.monotonically_increasing_id() if row is None else row).alias("row"), "doc_id", "source", F.xxhash64("doc_id", "text").alias("mixed"), F.size(split_words(text_or_empty())).cast("long").alias("size")))
    totals = {r["source"]: r["total"] for r in sized.groupBy("source").agg(F.sum("size").alias("total")).collect()}
    names = sorted(totals, key=lambda s: (s is None, s or ""))
    sizes = [totals[s] for s in names]
    wanted = targets(sizes)
    rng, draws, turns = np.random.default_rng(seed), [], []
    for no, (size, target) in enumerate(zip(sizes, wanted, strict=True)):
        blocks, orders = math.ceil(size / block_words), []
        for turn in range(MOST_PASSES):
            own = random.Random(f"{seed} {no} {turn}")
            step = own.randrange(1, 1 << 20) if blocks else 1
            while math.gcd(step, max(blocks, 1)) > 1:
                step += 1
            orders.append((step, own.randrange(max(blocks, 1))))
        slots, cut = last_slot(size, round(target), block_words, orders)
        turns += [(no, turn, *order, slots - 1, cut) for turn, order in enumerate(orders)]
        counts = rng.multinomial(slots, [1 / shards] * shards)  # the shards' draws, given the source's total
        ends = np.cumsum(counts)
        draws += [(shard, no, int(end - n), int(end - 1), blocks) for shard, (end, n) in enumerate(zip(ends, counts, strict=True)) if n]

    schema = "source string, source_no int, source_size long, target double"
    sources = spark.createDataFrame([(s, i, sizes[i], wanted[i]) for i, s in enumerate(names)], schema)
    known = sized.join(F.broadcast(sources.withColumnRenamed("source", "name")), F.col("source").eqNullSafe(F.col("name"))).drop("name")
    mixed = F.col("mixed")
    placed = cut_lineage(running_total(known, ["source_no"], [mixed, F.col("doc_id"), F.col("size")],
                                       F.shiftrightunsigned(mixed, 64 - int(math.log2(ORDER_PARTS))), "size", "start").drop("mixed"))

    first, last = F.floor(F.col("start") / block_words), F.floor((F.col("start") + F.col("size") - 1) / block_words)
    pieces = placed.where("size > 0").withColumn("block", F.explode(F.sequence(first, last))).select(
        "source_no", "block", "row", "doc_id", "start",
        F.greatest(F.lit(0), F.col("block") * block_words - F.col("start")).alias("first_word"),
        (F.least(F.col("start") + F.col("size"), (F.col("block") + 1) * block_words)
         - F.greatest("start", F.col("block") * block_words)).alias("n_words"),
    )
    # Runs of slots are laid out in two steps, so no row ever holds a long list.
    drawn = spark.createDataFrame(draws, "shard int, source_no int, first long, last long, blocks long")
    runs = drawn.withColumn("from", F.explode(F.sequence("first", "last", F.lit(4096)))).repartition("shard", "source_no", "from")
    slots = runs.withColumn("slot", F.explode(F.sequence("from", F.least("last", F.col("from") + 4095))))
    slots = slots.withColumn("pass", F.floor(F.col("slot") / F.col("blocks")).cast("int"))
    order = spark.createDataFrame(turns, "source_no int, pass int, step long, shift long, last_slot long, last_words long")
    slots = slots.join(F.broadcast(order), ["source_no", "pass"]).withColumn(
        "block", F.pmod(F.col("slot") % F.col("blocks") * F.col("step") + F.col("shift"), F.col("blocks")))
    slots = slots.withColumn("most", F.when(F.col("slot") == F.col("last_slot"), F.col("last_words")).otherwise(block_words))
    filled = slots.select("shard", "slot", "source_no", "pass", "block", "most").join(pieces, ["source_no", "block"])
    room = F.col("most") - (F.col("start") + F.col("first_word") - F.col("block") * block_words)
    return placed, filled.withColumn("n_words", F.least("n_words", room)).where("n_words > 0").drop("block", "most")


def mix_documents(docs: DataFrame) -> DataFrame:
    """The mix as documents with the columns of ``docs``: one row per document and pass that uses it.

    Where a pass uses only some blocks of a document, its row holds the words of those.  n_chars
    follows the text.  Rows that repeat a doc_id, or have none, are each used on their own.
    """
    keyed = with_row_keys(docs)
    _, pieces = plan_mix(keyed.select("row", "doc.doc_id", "doc.source", "doc.text"), row=F.col("row"))
    ranges = pieces.groupBy("row", "pass").agg(
        F.sum("n_words").alias("n"), F.sort_array(F.collect_list(F.struct("first_word", "n_words"))).alias("ranges"))
    used = ranges.groupBy("row").agg(F.collect_list(F.struct("n", "ranges")).alias("passes"))
    rows = keyed.join(used, "row").select("doc", F.explode("passes").alias("part"))
    words = F.split(F.ltrim("doc.text", F.lit(SPACES)), f"(?<=[{SPACE_CLASS}])(?=[^{SPACE_CLASS}])")
    cut = rows.select("doc", "part", F.explode(F.array(F.struct(words.alias("words")))).alias("w")).select("doc", F.when(
        F.col("part.n") == F.size("w.words"), F.col("doc.text")).otherwise(F.array_join(F.flatten(F.transform(
            "part.ranges", lambda r: F.slice("w.words", (r.first_word + 1).cast("int"), r.n_words.cast("int")))), "")).alias("text"))
    changed = {"text": F.col("text"), "n_chars": F.length("text")}
    return cut.select(*[
        changed[c].cast(docs.schema[c].dataType).alias(c) if c in changed else F.col(f"doc.`{c}`") for c in docs.columns])


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document in ``folder`` the mix takes, beside its source's target."""
    placed, pieces = plan_mix(read_documents(spark, folder))
    taken = pieces.groupBy("row").agg(F.sum("n_words").alias("taken"))
    return placed.join(taken, "row", "left").select(
        "doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).cast("long").alias("taken"))

"""Sharding by balanced label propagation: linked documents move together, shards stay even.

Documents with the same link key are linked.  Every document starts in a shard given by a hash.
Linked documents then take over the shard where most of their neighbours are.  Shards exchange them
freely, so full ones take part as well.  Where more want to be than a shard's quota allows, some
groups go on, each as a whole, to shards with room, until the number of documents that have to be
parted from their group stops falling.  In the end documents without links even out the shards exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cadence.llm.common import cut_lineage, read_documents, running_total, text_or_empty

SHARDS = 40
PATIENCE = 4  # steps without a gain after which groups stay where they are
ORDER_PARTS = 1024  # parts in which the documents of a shard are put in order


def _pick(shard: Column, values: list) -> Column:
    """The entry of ``values`` for ``shard``."""
    return F.get(F.lit(values), shard)


def quotas(n: int, shards: int) -> list[int]:
    """Documents of each shard: at most one apart, ``n`` together."""
    return [n // shards + (s < n % shards) for s in range(shards)]


def gather(linked: DataFrame, quota: list[int]) -> DataFrame:
    """link, part, n and shard: where the rows of ``linked`` (link, shard) have most neighbours.

    A link with more documents than a shard's quota is called to as many shards as it needs, one for
    each ``part`` of ``n`` documents.  Neighbours are counted per link and shard first, so a link
    that holds a large share of all rows still has at most one count per shard.
    """
    counts = linked.groupBy("link", "shard").agg(F.count("*").alias("n"))
    # A hash of the link decides between equal counts.
    ranked = F.sort_array(F.collect_list(F.struct("n", F.xxhash64("link", "shard").alias("tie"), "shard")), asc=False)
    groups = counts.groupBy("link").agg(F.sum("n").alias("all"), ranked.alias("ranked")).where(F.col("all") > 1)
    parts = F.ceil(F.col("all") / max(1, max(quota))).cast("int")
    groups = groups.select("link", "all", parts.alias("parts"), F.posexplode(F.slice("ranked", F.lit(1), parts)).alias("part", "call"))
    size = F.floor((F.col("all") + F.col("parts") - 1 - F.col("part")) / F.col("parts"))
    return groups.select("link", "part", size.alias("n"), F.col("call.shard").alias("shard"))


def settle(groups: DataFrame, quota: list[int]) -> DataFrame:
    """Move rows of ``groups`` (link, part, n, shard) from shards beyond their ``quota`` to others with room.

    The driver sees one row per shard.
    """
    now = best = cut_lineage(groups)
    least, idle, step = None, 0, 0
    while True:
        load = {r["shard"]: r["n"] for r in now.groupBy("shard").agg(F.sum("n").alias("n")).collect()}
        beyond = [max(0, load.get(s, 0) - q) for s, q in enumerate(quota)]
        if least is None or sum(beyond) < least:
            best, least, idle = now, sum(beyond), 0
        else:
            idle += 1
        if not least or idle == PATIENCE:
            return best
        room = [max(0, q - load.get(s, 0)) for s, q in enumerate(quota)]
        before = [(sum(room[:s]), s) for s, r in enumerate(room) if r]
        table = F.array(*[F.struct(F.lit(b).cast("long").alias("from"), F.lit(s).alias("shard")) for b, s in before])
        leaving = [x / load[s] if x else 0.0 for s, x in enumerate(beyond)]
        leaves = F.pmod(F.xxhash64("link", "part", F.lit(step)), F.lit(1 << 30)) < (1 << 30) * _pick(F.col("shard"), leaving)
        draw = F.pmod(F.xxhash64("part", "link", F.lit(step)), F.lit(sum(room)))
        drawn = now.withColumn("to", F.when(leaves, F.element_at(F.filter(table, lambda x: x["from"] <= draw), -1)["shard"]))
        fits = F.col("to").isNotNull() & (F.col("n") <= _pick(F.col("to"), room))
        now = cut_lineage(drawn.select("link", "part", "n", F.when(fits, F.col("to")).otherwise(F.col("shard")).alias("shard")))
        step += 1


def even_out(placed: DataFrame, quota: list[int]) -> DataFrame:
    """Rows of ``placed`` (node, linked, shard, ...) with final ``shard`` and ``slot``, gapless from 0.

    Each shard keeps its first documents up to its quota, linked ones before others.  What is
    beyond fills the free slots of other shards in order.
    """
    half = F.shiftrightunsigned(F.xxhash64("node"), 64 - 9)
    part = F.when(F.col("linked"), half).otherwise(half + ORDER_PARTS // 2)
    ranked = cut_lineage(running_total(placed.withColumn("one", F.lit(1)), ["shard"], [F.xxhash64("node"), F.col("node")], part, "one", "rank"))
    load = {r["shard"]: r["count"] for r in ranked.groupBy("shard").count().collect()}
    over, free, holes, surplus = [], [], 0, 0
    for s, most in enumerate(quota):
        over.append(surplus)
        surplus += max(0, load.get(s, 0) - most)
        if load.get(s, 0) < most:
            free.append((holes, s, load.get(s, 0)))
            holes += most - load.get(s, 0)
    most = _pick(F.col("shard"), quota)
    spare = _pick(F.col("shard"), over) + F.col("rank") - most  # place among all that are beyond a quota
    table = F.array(*[F.struct(*[F.lit(x).cast("long").alias(n) for n, x in zip(("from", "shard", "used"), f)]) for f in free or [(0, 0, 0)]])
    hole = F.element_at(F.filter(table, lambda f: f["from"] <= spare), -1)
    beyond = F.col("rank") >= most
    return ranked.withColumn("hole", F.when(beyond, F.struct(hole["shard"].cast("int").alias("shard"), (hole["used"] + spare - hole["from"]).alias("slot")))).withColumns({
        "shard": F.coalesce("hole.shard", "shard"), "slot": F.coalesce("hole.slot", F.col("rank").cast("long"))}).drop("hole", "rank", "one")


def shard_documents(docs: DataFrame, shards: int = SHARDS) -> DataFrame:
    """doc_id, size, text_crc32, shard and slot of every document; documents with equal texts are linked.

    Shards differ by at most one document.  ``size`` is the text's UTF-8 bytes and 16 more; a null text
    counts as empty.  Rows that repeat a doc_id are placed each on its own.
    """
    text = text_or_empty()
    told = cut_lineage(docs.select(
        "doc_id", (F.octet_length(text) + 16).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"),
        F.xxhash64(text, F.length(text)).alias("link"), F.monotonically_increasing_id().alias("node")))
    quota = quotas(told.count(), shards)
    told = told.withColumn("shard", F.pmod(F.xxhash64("node"), F.lit(shards)).cast("int"))
    homes = settle(gather(told, quota), quota).groupBy("link").agg(F.sort_array(F.collect_list(F.struct("part", "shard"))).alias("homes"))
    home = F.get("homes", F.pmod(F.xxhash64("node", F.lit("part")), F.size("homes")).cast("int"))["shard"]
    placed = told.join(homes, "link", "left").withColumns({
        "linked": F.col("homes").isNotNull(), "shard": F.coalesce(home, "shard")}).drop("link", "homes")
    return even_out(placed, quota).select("doc_id", "size", "text_crc32", "shard", "slot")


def sharded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Shard and slot of every document in ``folder``; the law is that shards have equal numbers of rows."""
    return shard_documents(read_documents(spark, folder)).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))

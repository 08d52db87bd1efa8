"""SimHash near-duplicates: 64-bit fingerprints of word shingles, linked when few bits differ.

Fingerprints that differ in at most two bits differ in at most two of their eight bytes, so at
least six bytes stand equal at the same positions.  An inverted index over byte positions finds
such pairs without comparing all fingerprints.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from cadence.llm.common import components, cut_lineage, read_documents, with_row_keys

SHINGLE_WORDS = 3
HASH_SEED = 42
MAX_BITS = 2  # fingerprints that differ in more bits aren't linked
LONG_LIST = 64  # posting lists beyond this length are linked without comparing all their pairs
BLOCK = 1 << 18  # shingles whose bits are counted at once


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """SimHash of ``text``: a bit is 1 if over half of the shingles' hashes have it set.

    A-Z count as a-z, words are split at ASCII white space, and repeated shingles count each time.
    A text with fewer words than a shingle is one shingle; one without words has fingerprint 0.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    shingles = zip(*(words[i:] for i in range(shingle_words))) if len(words) >= shingle_words else [words]
    n = max(1, len(words) - shingle_words + 1)
    hashes = np.fromiter((xxhash.xxh64_intdigest(b" ".join(s), HASH_SEED) for s in shingles), np.uint64, n)
    ones = np.zeros(64, np.int64)
    for at in range(0, n, BLOCK):
        ones += np.unpackbits(hashes[at : at + BLOCK].view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > n).view(np.uint64)[0])


def with_fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """doc_id and the fingerprint of each whole text, as a signed 64-bit integer."""

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = np.array([fingerprint(t.as_py(), shingle_words) for t in batch.column(1)], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(prints.view(np.int64))], ["doc_id", "fingerprint"])

    return docs.select("doc_id", "text").mapInArrow(hashed, "doc_id long, fingerprint long")


# Two of the eight bytes may differ, so of four blocks of two bytes at least two are equal throughout.
_BLOCK_PAIRS = [(0xFFFF << 16 * a) | (0xFFFF << 16 * b) for a, b in combinations(range(4), 2)]


def _signed(bits: int) -> int:
    return bits - (1 << 64) if bits >> 63 else bits


def _equal_bytes(a: Column, b: Column) -> Column:
    """How many of the eight byte positions hold equal bytes in ``a`` and ``b``."""
    differing = a.bitwiseXOR(b)
    return sum((differing.bitwiseAND(F.lit(_signed(0xFF << 8 * i))) == 0).cast("int") for i in range(8))


def link_fingerprints(prints: DataFrame, long_list: int = LONG_LIST) -> DataFrame:
    """Links between the rows of ``prints`` (node, distinct fingerprint) that differ in up to MAX_BITS bits.

    Each fingerprint enters six posting lists, each keyed by the bytes at four of the eight
    positions; two linked fingerprints meet in at least one.  For every pair in a list the equal
    positional bytes are counted, pairs under the six that a link guarantees are dropped, and the
    rest is verified bit by bit.

    A list longer than ``long_list`` would give a number of pairs that grows with its square.  Its
    members instead meet at the values one flipped bit away: two fingerprints share such a value
    exactly if they differ in at most two bits, and each is linked to the first one there.  So the
    links returned join the same fingerprints into the same components, though not pair by pair.
    """
    lists = prints.select(
        "node", "fingerprint", F.explode(F.array(*[F.lit(_signed(m)) for m in _BLOCK_PAIRS])).alias("mask")
    ).withColumn("bytes", F.col("fingerprint").bitwiseAND(F.col("mask")))
    lists = lists.withColumn("length", F.count("*").over(W.partitionBy("mask", "bytes"))).where("length > 1")

    short = lists.where(F.col("length") <= long_list)
    a, b = short.alias("a"), short.alias("b")
    x, y = F.col("a.fingerprint"), F.col("b.fingerprint")
    pairs = (
        a.join(b, (F.col("a.mask") == F.col("b.mask")) & (F.col("a.bytes") == F.col("b.bytes")) & (x < y))
        .where(_equal_bytes(x, y) >= 8 - MAX_BITS)
        .where(F.bit_count(x.bitwiseXOR(y)) <= MAX_BITS)
        .select(F.col("a.node").alias("a"), F.col("b.node").alias("b"))
    )
    flips = F.array(F.lit(0).cast("long"), *[F.lit(_signed(1 << i)) for i in range(64)])
    near = lists.where(F.col("length") > long_list).withColumn("flip", F.explode(flips))
    near = near.where(F.col("flip").bitwiseAND(F.col("mask")) == 0)
    near = near.withColumn("meeting", F.col("fingerprint").bitwiseXOR(F.col("flip")))
    first = F.min("node").over(W.partitionBy("mask", "meeting"))
    return pairs.union(near.select("node", first.alias("first")).where("node > first"))


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """doc_id, fingerprint and component_id (smallest doc_id reachable over links) of every row.

    A null text counts as empty.  Equal fingerprints are linked too, 0 like any other.  Repeated
    doc_ids each keep their row.
    """
    prints = cut_lineage(with_fingerprints(docs, shingle_words))
    heads = cut_lineage(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("node")))
    found = components(link_fingerprints(heads), "a", "b")
    groups = heads.join(found, "node", "left").select(
        "fingerprint", F.coalesce("component", "node").alias("component_id")
    )
    return prints.join(groups, "fingerprint").select("doc_id", "fingerprint", "component_id")


def keep_one_of_each_group(docs: DataFrame) -> DataFrame:
    """One row of ``docs`` per group of near-duplicates, with its own columns: the one with the smallest doc_id.

    Rows without a doc_id come after all others.  Of rows that repeat the smallest one, one stays.
    """
    rows = with_row_keys(docs)
    groups = near_duplicates(rows.select(F.col("row").alias("doc_id"), "doc.text"))
    named = groups.select(F.col("doc_id").alias("row"), "component_id").join(rows.select("row", "doc.doc_id"), "row")
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "row"))["row"]
    kept = named.groupBy("component_id").agg(first.alias("row"))
    return rows.join(kept, "row", "left_semi").select("doc.*")


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document in ``folder``."""
    found = near_duplicates(read_documents(spark, folder))
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))

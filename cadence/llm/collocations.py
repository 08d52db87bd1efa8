"""Phrases whose words stand together far more often than apart, per language.

Phrases of one to four words are counted over whole texts, shorter ones first.  A phrase can't be
frequent unless its parts are, so longer ones are looked at only where a bit table of fixed size holds all their parts.
Most of these are still rare.  They are first counted by a hash of their words, in sorted pages of hashes
that take little room, and only what is frequent there is counted by its words.  Tables and hashes may
let a few phrases too many through, never one too few, so the counts are exact.

The counts of frequent phrases are then kept as two sorted streams.  In prefix order a phrase comes after
all phrases that it begins with, in suffix order after all that it ends with.  One walk over each
stream gives the counts of all first and all last parts, and tells which shorter phrases hardly occur
outside a longer one.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from cadence.llm.common import cut_lineage, read_documents

LEAST_COUNT = 30
LONGEST = 4  # words
COVERED = 80  # per cent of a phrase's places that lie in one longer phrase, from which the phrase is left out
FIRST = 2000  # phrases listed per language
NO_LANGUAGE = "und"

FILTER_BITS = 1 << 26  # 8 MB on every worker, whatever the input
SLICE = 1 << 23  # bytes of text that are counted at a time
RANGE_WORDS = 1 << 19  # words of the corpus for each range of hashes that one task adds up
BREAK, BLANK = b".", b" "
# A-Z as a-z, a tab as a blank, and every mark or line break that ends a piece of text as a full stop.
READ_AS = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ\t,;:!?\n\x0b\x0c\r", b"abcdefghijklmnopqrstuvwxyz .........")

COUNTS_SCHEMA = "lang string, phrase binary, f long"


def slices(texts: Iterable[bytes | None]) -> Iterator[bytes]:
    """The texts end to end, in slices of about SLICE bytes that begin and end with a piece."""
    held, size = [], 0
    for text in texts:
        text, at = (text or b"").translate(READ_AS), 0
        while len(text) - at > SLICE:
            end = text.rfind(BREAK, at, at + SLICE) + 1 or text.find(BREAK, at + SLICE) + 1 or len(text)
            yield text[at:end]
            at = end
        held.append(text[at:])
        size += len(text) - at
        if size >= SLICE:
            yield BREAK.join(held)
            held, size = [], 0
    if size:
        yield BREAK.join(held)


class Words:
    """The words of a slice: their numbers, the piece that each is in, and the different words."""

    def __init__(self, data: bytes):
        letters = np.frombuffer(data, np.uint8)
        inside = (letters != BLANK[0]) & (letters != BREAK[0])
        edges = np.flatnonzero(np.diff(inside, prepend=False, append=False))
        starts, ends = edges[::2], edges[1::2]
        self.pieces = np.cumsum(letters == BREAK[0], dtype=np.int32)[starts]
        offsets = np.concatenate([[0], np.cumsum(ends - starts)]).astype(np.int32)
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(letters[inside])]
        told = pa.Array.from_buffers(pa.binary(), len(starts), buffers).dictionary_encode()
        self.numbers, self.names = told.indices.to_numpy().astype(np.int64), told.dictionary

    def hashes(self) -> np.ndarray:
        return np.array([xxhash.xxh64_intdigest(w, 42) for w in self.names.to_pylist()], np.uint64)

    def phrases(self, at: np.ndarray, length: int) -> pa.Array:
        """The phrases of ``length`` words from the places ``at`` on."""
        return pc.binary_join_element_wise(*[self.names.take(pa.array(self.numbers[at + i])) for i in range(length)], BLANK)

    def joined(self) -> np.ndarray:
        """Whether a word and the next one are in the same piece, for all words but the last."""
        return self.pieces[1:] == self.pieces[:-1]


def _has(table: np.ndarray, place: np.ndarray) -> np.ndarray:
    place = place & np.uint64(FILTER_BITS - 1)
    return table[place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8) & 1 == 1


def _chained(phrase: np.ndarray, word: np.ndarray) -> np.ndarray:
    """Hash of a phrase with one more word."""
    return (phrase ^ (word >> np.uint64(7))) * np.uint64(0x9E3779B97F4A7C15)


def count_words(words: Words) -> Iterator[tuple[pa.Array, np.ndarray]]:
    """How often each word stands in the slice, and under the empty phrase how many words there are."""
    yield pa.array([b""], pa.binary()), np.array([len(words.numbers)])
    yield words.names, np.bincount(words.numbers, minlength=len(words.names))


def hash_pairs(words: Words, often: np.ndarray) -> np.ndarray:
    """Hashes of every two words side by side, of which the table ``often`` holds both."""
    hashes = words.hashes()
    known = _has(often, hashes)[words.numbers]
    at = np.flatnonzero(known[1:] & known[:-1] & words.joined())
    return _chained(hashes[words.numbers[at]], hashes[words.numbers[at + 1]])


def longer_phrases(words: Words, pairs: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Length, places and hashes of the phrases of two words and more, of which the table ``pairs`` holds all pairs."""
    hashes = words.hashes()[words.numbers]
    phrase = _chained(hashes[:-1], hashes[1:])
    pair = _has(pairs, phrase) & words.joined()
    at = np.flatnonzero(pair)
    phrase = phrase[at]
    yield 2, at, phrase
    for length in range(3, LONGEST + 1):
        more = np.append(pair, [False] * length)[at + length - 2]
        at = at[more]
        phrase = _chained(phrase[more], hashes[at + length - 1])
        yield length, at, phrase


def hash_longer(words: Words, pairs: np.ndarray) -> np.ndarray:
    """Hashes of the phrases of three words and more, of which the table ``pairs`` holds all pairs."""
    return np.concatenate([phrase for length, _, phrase in longer_phrases(words, pairs) if length > 2])


def count_phrases(words: Words, pairs: np.ndarray, longer: np.ndarray) -> Iterator[tuple[pa.Array, np.ndarray]]:
    """How often each phrase of two words and more occurs that the tables hold."""
    for length, at, phrase in longer_phrases(words, pairs):
        if length > 2:
            at = at[_has(longer, phrase)]
        group = words.numbers[at]
        for i in range(1, length):  # numbers of phrases, from those of their beginnings
            _, first, group, counts = np.unique(
                group * len(words.names) + words.numbers[at + i], return_index=True, return_inverse=True, return_counts=True)
        yield words.phrases(at[first], length), counts


def _read(docs: DataFrame) -> DataFrame:
    return docs.select(F.coalesce("lang", F.lit(NO_LANGUAGE)).alias("lang"), F.col("text").cast("binary").alias("text"))


def counted(docs: DataFrame, count, *args) -> DataFrame:
    """lang, phrase and f: what ``count`` finds in all texts, added up.  A null lang reads as NO_LANGUAGE."""
    schema = pa.schema([("lang", pa.string()), ("phrase", pa.binary()), ("f", pa.int64())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = defaultdict(list)
            for lang, text in zip(*[c.to_pylist() for c in batch.columns], strict=True):
                texts[lang].append(text)
            for lang, some in texts.items():
                for data in slices(some):
                    for phrases, counts in count(Words(data), *args):
                        langs = pa.repeat(pa.scalar(lang, pa.string()), len(phrases))
                        table = pa.Table.from_arrays([langs, phrases, pa.array(counts, pa.int64())], schema=schema)
                        yield from table.to_batches(max_chunksize=1 << 16)

    return _read(docs).mapInArrow(run, COUNTS_SCHEMA).groupBy("lang", "phrase").agg(F.sum("f").alias("f"))


def frequent_hashes(docs: DataFrame, hashes, table: np.ndarray, least: int, n_words: int) -> DataFrame:
    """The hashes that ``hashes`` gives ``least`` times or more in all texts, as the column ``hash``.

    A slice's hashes are sorted and cut into pages, one for each of as many ranges as keep a range small.
    """
    bits = max(0, (n_words // RANGE_WORDS).bit_length())
    page = pa.schema([("range", pa.int32()), ("hashes", pa.binary()), ("counts", pa.binary())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        starts = np.arange(1, 1 << bits, dtype=np.uint64) << np.uint64(64 - bits) if bits else []
        for batch in batches:
            for data in slices(batch["text"].to_pylist()):
                found, counts = np.unique(hashes(Words(data), table), return_counts=True)
                cuts = [0, *np.searchsorted(found, starts), len(found)]
                rows = [(i, found[a:b].tobytes(), counts[a:b].astype(np.uint32).tobytes()) for i, (a, b) in enumerate(zip(cuts, cuts[1:])) if a < b]
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), page.types)], schema=page)

    def add_up(pages: pa.Table) -> pa.Table:
        found, counts = (np.frombuffer(b"".join(pages[c].to_pylist()), t) for c, t in (("hashes", np.int64), ("counts", np.uint32)))
        order = np.argsort(found, kind="stable")
        found, counts = found[order], counts[order].astype(np.int64)
        starts = np.flatnonzero(np.append(True, found[1:] != found[:-1]))
        return pa.table({"hash": found[starts[np.add.reduceat(counts, starts) >= least]]})

    pages = _read(docs).select("text").mapInArrow(run, "range int, hashes binary, counts binary")
    return pages.groupBy("range").applyInArrow(add_up, "hash long")


def bit_table(hashes: DataFrame) -> np.ndarray:
    """FILTER_BITS bits, one set for the low bits of each ``hash``; made on the cluster, so its size doesn't depend on their number."""
    at = F.expr("p + 1")
    parts = hashes.select(F.col("hash").bitwiseAND(FILTER_BITS - 1).alias("p")).groupBy(F.bitmap_bucket_number(at).alias("part"))
    out = np.zeros(FILTER_BITS // 8, np.uint8)
    for r in parts.agg(F.bitmap_construct_agg(F.bitmap_bit_position(at)).alias("bits")).collect():
        start = (r["part"] - 1) * len(r["bits"])
        out[start : start + len(r["bits"])] = np.frombuffer(r["bits"], np.uint8)
    return out


def frequent_phrases(docs: DataFrame, least: int = LEAST_COUNT) -> DataFrame:
    """lang, words and f of every phrase of up to LONGEST words that occurs ``least`` times in a language.

    The phrase without words counts all words of its language, however few.
    """
    enough = F.col("f") >= least
    words = cut_lineage(counted(docs, count_words).where(enough | (F.length("phrase") == 0)))
    n_words = words.where(F.length("phrase") == 0).agg(F.sum("f")).first()[0] or 0
    table = bit_table(words.where(enough).select(F.xxhash64("phrase").alias("hash")))
    pairs = bit_table(frequent_hashes(docs, hash_pairs, table, least, n_words))
    longer = bit_table(frequent_hashes(docs, hash_longer, pairs, least, n_words))
    phrases = cut_lineage(counted(docs, count_phrases, pairs, longer).where(enough))
    phrase = F.col("phrase").cast("string")
    parts = F.when(phrase == "", F.array().cast("array<string>")).otherwise(F.split(phrase, " "))
    return words.union(phrases).select("lang", parts.alias("words"), "f")


def part_counts(phrases: DataFrame, name: str) -> DataFrame:
    """lang, words, f and the array ``name``: the counts of all shorter phrases that ``words`` begins with, shortest first.

    The stream is sorted over all partitions, so phrases with a very common first word are spread
    over many tasks.  Only what a partition's first phrase begins with can lie in an earlier one; these
    few counts are looked up before the walk.
    """
    spark = phrases.sparkSession
    stream = cut_lineage(phrases.repartitionByRange("lang", "words").sortWithinPartitions("lang", "words"))

    def heads(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                yield batch.slice(0, 1).select(["lang", "words"])
                return

    begun = {(r["lang"], *r["words"][:k]) for r in stream.mapInArrow(heads, "lang string, words array<string>").collect() for k in range(1, len(r["words"]))}
    sought = F.broadcast(spark.createDataFrame([(lang, words) for lang, *words in begun], "lang string, words array<string>"))  # LONGEST rows a partition
    before = {(r["lang"], *r["words"]): r["f"] for r in stream.join(sought, ["lang", "words"]).collect()}

    def walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, counts = None, []
        for batch in batches:
            out = []
            for lang, words, f in zip(*[c.to_pylist() for c in batch.columns], strict=True):
                phrase = (lang, *words)
                if last is None:
                    counts = [before.get(phrase[: k + 1], 0) for k in range(1, len(words))]
                else:
                    same = 0
                    while same < len(words) and same < len(last) and phrase[same] == last[same]:
                        same += 1
                    del counts[max(0, same - 1) :]
                out.append(counts[:])
                counts.append(f)
                last = phrase
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(out, pa.list_(pa.int64()))], ["lang", "words", "f", name])

    return stream.mapInArrow(walk, f"lang string, words array<string>, f long, {name} array<bigint>")


def collocations(docs: DataFrame, least: int = LEAST_COUNT, first: int = FIRST) -> DataFrame:
    """Per language the ``first`` phrases of two to LONGEST words by score: lang, rank, phrase, a, l, r, n, score.

    ``docs`` has lang and text; null texts are empty, a null lang reads as NO_LANGUAGE.  ``a`` counts the phrase; cut in two, ``l``
    counts its first and ``r`` its last part, and the score is 2,000,000 a / (l + r), rounded down.  The
    cut with the lowest score counts, the first of equal ones.  ``n`` is the number of words of the
    language.  Phrases that lie in one longer frequent phrase at COVERED per cent of their places are left out.
    """
    phrases = frequent_phrases(docs, least)
    wordy = phrases.where(F.size("words") > 0)
    left = part_counts(wordy, "lefts").where(F.size("words") > 1)
    right = part_counts(wordy.withColumn("words", F.reverse("words")), "rights").where(F.size("words") > 1)
    right = right.withColumn("words", F.reverse("words"))
    both = cut_lineage(left.join(right.drop("f"), ["lang", "words"]))
    covers = F.col("f") * 100 >= COVERED * F.element_at("part", -1)
    parts = [both.select("lang", "f", F.col(counts).alias("part"), F.slice("words", start, F.size("words") - 1).alias("words"))
             for counts, start in (("lefts", 1), ("rights", 2))]
    covered = parts[0].union(parts[1]).where(covers & (F.size("words") > 1)).select("lang", "words")
    cuts = F.transform(F.sequence(F.lit(1), F.size("words") - 1), lambda k: F.struct(
        k.alias("k"), F.element_at("lefts", k).alias("l"), F.element_at("rights", F.size("words") - k).alias("r")))
    # Decimals, because the products can pass 64 bits.
    scored = both.join(covered, ["lang", "words"], "left_anti").withColumn("cuts", cuts).withColumn("cut", F.expr(
        "array_min(transform(cuts, c -> struct(cast(2000000 as decimal(7, 0)) * cast(f as decimal(19, 0))"
        " div (cast(c.l as decimal(19, 0)) + cast(c.r as decimal(19, 0))) as score, c.k as k, c.l as l, c.r as r)))"))
    told = scored.select("lang", F.array_join("words", " ").alias("phrase"), F.col("f").alias("a"), "cut.l", "cut.r", "cut.score")
    rank = F.row_number().over(W.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase"))
    totals = phrases.where(F.size("words") == 0).select("lang", F.col("f").alias("n"))
    return told.withColumn("rank", rank).where(F.col("rank") <= first).join(totals, "lang").select(
        "lang", "rank", "phrase", "a", "l", "r", "n", "score")


def document_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The strongest phrases of every language in the documents of ``folder``."""
    return collocations(read_documents(spark, folder))

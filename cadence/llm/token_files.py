"""Files of token ids, compressed by Re-Pair grammars and readable from any place.

Documents are encoded and laid end to end in the order of their ids.  The stream is cut into shards
of whole documents.  In each, frequent pairs of neighbouring ids are replaced by new symbols, over
and over, so what occurs four times or more in a shard is stored once.  A shard keeps its rules, the number of ids
that each rule stands for, and the shortened sequence; with those numbers a reader finds any range
of ids without expanding what lies before it.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import accumulate
from struct import pack

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadence.llm.common import Memo, read_documents, tokenizer_file
from cadence.workspace import job_dir

VOCABULARY_FILE = "word_bpe_49k.json"
END_ID = 1  # stands after every document
SHARD_IDS = 1 << 19  # a shard is closed when it has so many ids
WORDS = 1 << 19  # short words that a worker remembers from one partition to the next, some 80 MB
LEAST_COUNT = 4  # a rule takes three numbers and each use of it saves one, so it pays from here on
SLOTS = 1 << 18

# A row is a shard. ``start`` counts the ids before it in its part; numbers in binary columns are little-endian.
FILE_SCHEMA = (
    "part int, shard int, start long, doc_ids array<long>, sizes array<long>,"
    " first_rule int, rules binary, lengths binary, symbols binary"
)


class IdEncoder:
    """Encodes texts with a tokenizers vocabulary file that drops white space; remembers short words.

    No token reaches over a blank or line break, so texts are encoded word by word.  Plain texts are split
    the way the vocabulary splits them, so a word is looked up once whatever its case and punctuation.
    """

    # Blanks, line breaks, printable ASCII characters and western European letters, and how the vocabulary splits them.
    PLAIN = re.compile(r"[ \n!-~À-ÖØ-öø-ÿ]*")
    PARTS = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[a-zß-öø-ÿ]+|[0-9]|[^ \na-z0-9ß-öø-ÿ]+")
    # The model reads bytes as characters: printable ones as themselves, the others from 256 on.
    BYTES = {b: 256 + i for i, b in enumerate(b for b in range(256) if not (33 <= b <= 126 or 161 <= b <= 172 or b >= 174))}

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenize = self.tokenizer.model.tokenize
        self.of_part = Memo(self._part, WORDS)
        self.of_word = Memo(self._word, WORDS // 8)  # only words of texts that aren't plain

    @staticmethod
    def _bytes(ids: list[int]) -> bytes:
        return pack(f"<{len(ids)}I", *ids)

    def _part(self, part: str) -> bytes:
        if not part.isascii():
            part = part.encode().decode("latin-1").translate(self.BYTES)
        return self._bytes([t.id for t in self.tokenize(part)])

    def _plain(self, text: str) -> bytes | None:
        """Ids of a plain text, None for any other; special tokens such as <|endoftext|> aren't plain."""
        if "<|" in text or not self.PLAIN.fullmatch(text):
            return None
        return b"".join(map(self.of_part.__getitem__, self.PARTS.findall(text.lower())))

    def _word(self, word: str) -> bytes:
        ids = self._plain(word)
        return self._bytes(self.tokenizer.encode(word, add_special_tokens=False).ids) if ids is None else ids

    def encode(self, text: str) -> bytes:
        """Ids of ``text`` as 32-bit integers."""
        ids = self._plain(text)
        return b"".join(map(self.of_word.__getitem__, text.replace("\n", " ").split(" "))) if ids is None else ids


@lru_cache(maxsize=2)
def encoder(path: str | None = None) -> IdEncoder:
    """The encoder for a vocabulary file, read once in each Python worker."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark runs a worker per core already
    return IdEncoder(path or tokenizer_file(VOCABULARY_FILE))


def _slot(pairs: np.ndarray) -> np.ndarray:
    return ((pairs >> 32) * 40503 + pairs * 2654435761 >> 7) & (SLOTS - 1)


def build_grammar(ids: np.ndarray, least: int = LEAST_COUNT) -> tuple[int, np.ndarray, np.ndarray, np.ndarray]:
    """First rule's symbol, rules (left and right symbol of each), their lengths, and the sequence that ``ids`` become.

    Rounds go on until no pair occurs ``least`` times.  Where frequent pairs overlap, a round takes the
    more frequent one, so the most frequent of all is always replaced everywhere.  Pairs are looked
    up in a hash table with one place per slot; where two frequent pairs fall into one slot, the
    rarer waits for a later round.  A pair that is rare once stays rare, so a round only looks at the
    places where a frequent pair was left or a new symbol stands.
    """
    first = symbol = int(ids.max(initial=0)) + 1
    sequence, rules, lengths = ids.astype(np.int64), [np.zeros(0, np.int64)], np.ones(first, np.int64)
    places = np.arange(len(sequence) - 1)
    while len(places):
        pairs = sequence[places] << 32 | sequence[places + 1]
        slots = _slot(pairs)
        some = np.flatnonzero((np.bincount(slots, minlength=SLOTS) >= least)[slots])  # the others are rare
        if not len(some):
            break
        places, pairs, slots = places[some], pairs[some], slots[some]
        # Of equal pairs that overlap, as in a run of one symbol, every second counts.
        same = np.flatnonzero((pairs[1:] == pairs[:-1]) & (places[1:] == places[:-1] + 1)) + 1
        if len(same):
            begins = np.maximum.accumulate(np.where(np.diff(same, prepend=-2) > 1, same, 0))
            pairs[same[(same - begins) % 2 == 0]] = -1
        ranked = np.sort(pairs)
        edges = np.flatnonzero(np.concatenate(([True], ranked[1:] != ranked[:-1], [True])))
        counts = np.diff(edges)
        found = ranked[edges[:-1]]
        frequent = (counts >= least) & (found >= 0)
        often = found[frequent][np.lexsort((_slot(found[frequent]), counts[frequent]))]
        if not len(often):
            break
        table, rank = np.full(SLOTS, -2, np.int64), np.zeros(SLOTS, np.int64)
        table[_slot(often)], rank[_slot(often)] = often, np.arange(1, len(often) + 1)
        ranks, around = np.where(table[slots] == pairs, rank[slots], 0), np.zeros(len(sequence) + 1, np.int64)
        around[places + 1] = ranks
        best = (ranks > around[places]) & (ranks > around[places + 2])
        at, ranks = places[best], ranks[best]
        used = np.flatnonzero(np.bincount(ranks) >= least)  # ranks of the pairs that pay
        used = used[np.argsort(often[used - 1])]
        number = np.full(len(often) + 1, -1)
        number[used] = np.arange(len(used))
        pays = number[ranks] >= 0
        at, which, used = at[pays], number[ranks[pays]], often[used - 1]
        look, stays = np.zeros(len(sequence), bool), np.ones(len(sequence), bool)
        look[places[rank[slots] > 0]] = look[at] = look[np.maximum(at - 1, 0)] = True
        stays[at + 1] = False
        sequence[at] = symbol + which
        sequence, places = sequence[stays], np.flatnonzero(look[stays][:-1])
        rules.append(used)
        lengths = np.concatenate([lengths, lengths[used >> 32] + lengths[used & 0xFFFFFFFF]])
        symbol += len(used)
    pairs = np.concatenate(rules)
    rules = np.stack([pairs >> 32, pairs & 0xFFFFFFFF], axis=1)
    return first, *(x.astype("<u4") for x in (rules, lengths[first:], sequence))


class ShardReader:
    """Gives back any range of a shard's ids."""

    def __init__(self, first: int, rules: np.ndarray, lengths: np.ndarray, symbols: np.ndarray):
        whole = np.arange(first, first + len(rules))
        while (deep := whole >= first).any():
            places = np.cumsum(1 + deep) - 1  # of the last symbol that each becomes
            out = np.repeat(whole, 1 + deep)
            out[places[deep] - 1], out[places[deep]] = rules[whole[deep] - first].T
            whole = out
        self.expanded = np.concatenate([np.arange(first), whole]).astype("<u4")
        lengths = lengths.astype(np.int64)
        self.sizes = np.concatenate([np.ones(first, np.int64), lengths])
        self.begins = np.concatenate([np.arange(first), first + np.cumsum(lengths) - lengths])
        self.symbols = symbols
        self.ends = np.cumsum(self.sizes[symbols])

    def read(self, start: int, stop: int) -> np.ndarray:
        """Ids from ``start`` up to ``stop``; only symbols that reach into the range are expanded."""
        if start >= stop:
            return self.expanded[:0]
        a, b = np.searchsorted(self.ends, start, "right"), np.searchsorted(self.ends, stop, "left") + 1
        some = self.symbols[a:b]
        sizes, ends = self.sizes[some], self.ends[a:b]
        begin = int(ends[0] - sizes[0])
        ids = self.expanded[np.repeat(self.begins[some] - (ends - sizes), sizes) + np.arange(begin, int(ends[-1]))]
        return ids[start - begin : stop - begin]


def write_token_files(docs: DataFrame, path: str, vocabulary: str | None = None, shard_ids: int = SHARD_IDS) -> None:
    """Encode every whole text and write the ids, in ascending order of doc_id, below ``path``.

    A null text has only its end id.  A null doc_id comes first; rows that repeat a doc_id stay side
    by side, in the order of their texts.  A document is never cut, so a shard holds ``shard_ids``
    ids and at most one document more.
    """

    def shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, end = encoder(vocabulary).encode, np.array([END_ID], "<u4").tobytes()
        part, number, start, held = 0, 0, 0, []

        def close() -> pa.RecordBatch:
            ids = np.frombuffer(b"".join(x for _, x in held), "<u4")
            first, rules, lengths, symbols = build_grammar(ids)
            row = {
                "part": part, "shard": number, "start": start, "doc_ids": [d for d, _ in held], "sizes": [len(x) // 4 for _, x in held],
                "first_rule": first, "rules": rules.tobytes(), "lengths": lengths.tobytes(), "symbols": symbols.tobytes(),
            }
            return pa.RecordBatch.from_pylist([row], out)

        size = 0
        for batch in batches:
            for doc_id, text, part in zip(*batch.columns, strict=True):
                part = part.as_py()
                held.append((doc_id.as_py(), encode(text.as_py() or "") + end))
                size += len(held[-1][1]) // 4
                if size >= shard_ids:
                    yield close()
                    number, start, size, held = number + 1, start + size, 0, []
        if held:
            yield close()

    out = pa.schema([
        ("part", pa.int32()), ("shard", pa.int32()), ("start", pa.int64()), ("doc_ids", pa.list_(pa.int64())), ("sizes", pa.list_(pa.int64())),
        ("first_rule", pa.int32()), ("rules", pa.binary()), ("lengths", pa.binary()), ("symbols", pa.binary()),
    ])
    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    ordered.withColumn("part", F.spark_partition_id()).mapInArrow(shards, FILE_SCHEMA).write.parquet(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Per document below ``path``: doc_id, start (ids of all documents before it), n_tokens and ids.

    ``ids`` are 32-bit little-endian integers, the end id included.
    """
    files = spark.read.schema(FILE_SCHEMA).parquet(path)
    total = F.max(F.col("start") + F.aggregate("sizes", F.lit(0).cast("long"), lambda a, n: a + n))
    totals = sorted(files.groupBy("part").agg(total).collect())  # one row for each partition that was written
    before = accumulate((n for _, n in totals), initial=0)
    parts = spark.createDataFrame([(p, b) for (p, _), b in zip(totals, before)], "part int, before long")

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(batch.num_rows):
                row = batch.slice(at, 1).to_pylist()[0]
                rules, lengths, symbols = (np.frombuffer(row[c], "<u4") for c in ("rules", "lengths", "symbols"))
                ends = list(accumulate(row["sizes"], initial=0))
                ids = ShardReader(row["first_rule"], rules.reshape(-1, 2), lengths, symbols).read(0, ends[-1]).tobytes()
                yield pa.RecordBatch.from_arrays([
                    pa.array(row["doc_ids"], pa.int64()), pa.array([row["before"] + row["start"] + e for e in ends[:-1]], pa.int64()),
                    pa.array(row["sizes"], pa.int64()), pa.array([ids[4 * a : 4 * b] for a, b in zip(ends, ends[1:])], pa.binary()),
                ], ["doc_id", "start", "n_tokens", "ids"])

    return files.join(F.broadcast(parts), "part").mapInArrow(documents, "doc_id long, start long, n_tokens long, ids binary")


def document_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Place, size and checksum of every document in ``folder``, as read back from its token files."""
    path = job_dir(spark, "token-files")
    write_token_files(read_documents(spark, folder), path)
    return read_token_files(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))

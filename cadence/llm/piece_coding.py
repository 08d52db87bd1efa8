"""SentencePiece encoding by the merges of the model, and exact decoding.

The ids are those that the sentencepiece library gives for the whole text.  Merges never join
characters that stand side by side in no piece.  So a text can be cut between such characters, and
each cut part encoded on its own: repeated segments are looked up, and texts beyond CHUNK
characters are encoded on many machines at once.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadence.llm.common import Memo, read_documents, text_or_empty, tokenizer_file

MODEL_FILE = "piece_bpe_32k.model"
CHUNK = 1 << 16  # characters
BLANK = "▁"  # how pieces write a blank


class PieceCoder:
    """Encodes with a model file and decodes its ids.

    A character that no piece holds becomes its UTF-8 bytes.  So does the character BLANK itself,
    which the library reads as a blank; only then do decoded texts equal the given ones.
    """

    def __init__(self, path: str):
        import sentencepiece

        self.model = model = sentencepiece.SentencePieceProcessor(model_file=path)
        self.bytes_of: list[bytes] = [b""] * model.vocab_size()
        self.byte_ids = [0] * 256
        names = []
        for i in range(len(self.bytes_of)):
            name = model.id_to_piece(i)
            if model.is_byte(i):
                self.byte_ids[int(name[3:5], 16)] = i
                self.bytes_of[i] = bytes([int(name[3:5], 16)])
            elif not (model.is_control(i) or model.is_unknown(i) or model.is_unused(i)):
                names.append(name.replace(BLANK, " "))
                self.bytes_of[i] = names[-1].encode()
        self.joined = {a + b for name in names for a, b in zip(name, name[1:])}
        self.segments = self.segment_pattern()
        self.guard = len(model.encode("\n"))
        self.memo = Memo(self.merge)

    def segment_pattern(self) -> re.Pattern:
        """Pattern of segments whose ends no piece reaches over.

        Pieces hold blanks only at their start, and no line breaks.  Letters and digits share pieces
        with few other characters; between them and all the rest a text can be cut as well.
        """
        pairs = {x for x in self.joined if " " not in x and x[0].isalnum() != x[1].isalnum()}
        odd = {"_"} | {c for x in pairs for c in x if c.isalnum() and not c.isascii()}
        after = odd | {b for a, b in pairs if a.isalnum() and a not in odd}
        before = odd | {a for a, b in pairs if b.isalnum() and b not in odd}
        odd, after, before = (re.escape("".join(sorted(x))) for x in (odd, after, before))
        word = rf" *[^\W{odd}]++(?![{after}])"
        marks = rf" *[^\w{odd} \n]++(?![{odd}])(?:(?!\w)|(?<![{before}]))"
        return re.compile(rf"\n+|{word}|{marks}| *[^ \n]+| +(?=\n|$)")

    def merge(self, segment: str) -> tuple[int, ...]:
        """Ids of ``segment``, which no piece reaches out of.

        The library puts a blank before what it encodes.  A line break keeps that apart from the segment.
        """
        ids: list[int] = []
        for at, part in enumerate(segment.split(BLANK)):
            ids += [self.byte_ids[b] for b in BLANK.encode()] if at else []
            ids += self.model.encode("\n" + part)[self.guard :]
        return tuple(ids)

    def cut(self, text: str, chunk: int) -> list[str]:
        """``text`` in parts of ``chunk`` characters, and as many more as a piece could reach over."""
        ends = [0]
        while ends[-1] < len(text):
            end = min(ends[-1] + chunk, len(text))
            while text[end - 1 : end + 1] in self.joined:
                end += 1
            ends.append(end)
        return [text[a:b] for a, b in zip(ends, ends[1:])]

    def encode(self, text: str) -> list[int]:
        """Ids of ``text``, without a blank before it."""
        return list(chain.from_iterable(map(self.memo.__getitem__, self.segments.findall(text))))

    def decode(self, ids: list[int]) -> str:
        """The text that ``ids`` stand for."""
        return b"".join(map(self.bytes_of.__getitem__, ids)).decode()


@lru_cache(maxsize=2)
def coder(path: str | None = None) -> PieceCoder:
    """The coder for a model file, read once in each Python worker."""
    return PieceCoder(path or tokenizer_file(MODEL_FILE))


def in_chunks(docs: DataFrame, model_file: str | None, chunk: int) -> tuple[DataFrame, DataFrame]:
    """Texts of up to ``chunk`` characters as they are, and the chunks of longer ones; ``row`` tells the longer texts apart."""

    def to_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, doc_id, text in zip(*batch.columns, strict=True):
                parts = coder(model_file).cut(text.as_py(), chunk)
                for part, piece in enumerate(parts):
                    found = {"row": row.as_py(), "doc_id": doc_id.as_py(), "part": part, "parts": len(parts), "text": piece}
                    yield pa.RecordBatch.from_pylist([found], out_chunk)

    out_chunk = pa.schema([("row", pa.int64()), ("doc_id", pa.int64()), ("part", pa.int32()), ("parts", pa.int32()), ("text", pa.string())])
    texts = docs.select("doc_id", text_or_empty().alias("text"))
    short = texts.where(F.length("text") <= chunk).select(
        F.lit(None).cast("long").alias("row"), "doc_id", F.lit(0).alias("part"), F.lit(1).alias("parts"), "text")
    long = texts.where(F.length("text") > chunk).select(F.monotonically_increasing_id().alias("row"), "doc_id", "text")
    long = long.mapInArrow(to_chunks, "row long, doc_id long, part int, parts int, text string")
    return short, long.repartition("row", "part")


def encode_chunks(chunks: DataFrame, model_file: str | None) -> DataFrame:
    """The rows of :func:`in_chunks` with their ids, the text decoded from these, and whether it is ``restored``."""

    def to_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = coder(model_file)
        for batch in batches:
            for at in range(0, batch.num_rows, 64):  # bounds what is held at once
                rows = batch.slice(at, 64)
                texts, firsts = rows.column("text").to_pylist(), [p == 0 for p in rows.column("part").to_pylist()]
                # As the model expects, a blank stands before every text that isn't empty.
                ids = [own.encode(" " + t if first and t else t) for t, first in zip(texts, firsts, strict=True)]
                ends = np.cumsum([0, *map(len, ids)]).astype(np.int32)
                flat = np.fromiter(chain.from_iterable(ids), np.int32, int(ends[-1]))
                decoded = [own.decode(x)[first:] for x, first in zip(ids, firsts, strict=True)]
                restored = pa.array([a == b for a, b in zip(decoded, texts, strict=True)], pa.bool_())
                kept = ["row", "doc_id", "part", "parts"]
                yield pa.RecordBatch.from_arrays(
                    [*(rows.column(c) for c in kept), pa.ListArray.from_arrays(ends, flat), pa.array(decoded, pa.string()), restored],
                    [*kept, "ids", "text", "restored"])

    return chunks.mapInArrow(to_ids, "row long, doc_id long, part int, parts int, ids array<int>, text string, restored boolean")


def encode_documents(docs: DataFrame, model_file: str | None = None, chunk: int = CHUNK) -> DataFrame:
    """One row per chunk of every text: doc_id, part, parts, ids, the text decoded from the
    ids, and ``restored``: whether that equals the chunk.

    A text of up to ``chunk`` characters has one row.  A null text counts as empty, and an empty one
    has no ids.  The ids and decoded parts joined in order are those of the text.  Rows that repeat
    a doc_id, or have none, are encoded each on its own.
    """
    short, long = in_chunks(docs, model_file, chunk)
    return encode_chunks(short.union(long), model_file).drop("row")


def encode_whole_documents(docs: DataFrame, model_file: str | None = None, chunk: int = CHUNK) -> DataFrame:
    """One row per text: doc_id, n_parts, n_tokens, restored, and all its ids with the text decoded from them.

    As in :func:`encode_documents`, but the chunks of a long text are joined again.  Only those are shuffled.
    """
    short, long = (encode_chunks(x, model_file) for x in in_chunks(docs, model_file, chunk))
    chunks = F.sort_array(F.collect_list(F.struct("part", "ids", "text"))).alias("chunks")
    joined = long.groupBy("row").agg(F.first("doc_id").alias("doc_id"), F.first("parts").alias("parts"), F.min("restored").alias("restored"), chunks)
    joined = joined.select("doc_id", "parts", "restored", F.flatten("chunks.ids").alias("ids"), F.array_join("chunks.text", "").alias("text"))
    whole = short.select(joined.columns).union(joined)
    return whole.select("doc_id", F.col("parts").alias("n_parts"), F.size("ids").cast("long").alias("n_tokens"), "restored", "ids", "text")


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document in ``folder`` with its ids, the text decoded from them, and whether that is the given one."""
    return encode_whole_documents(read_documents(spark, folder).select("doc_id", "text"))

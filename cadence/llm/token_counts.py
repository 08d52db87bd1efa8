"""Token counts by greedy longest match, in time linear in the text and without building tokens.

The vocabulary is a trie.  Where a word leaves the trie, the characters read so far begin with
tokens that are settled by then; each node knows beforehand how many those are and at which node
the rest of the characters stands.  So every character is read once and only numbers are added.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from cadence.llm.common import Memo, read_documents, tokenizer_file

MODEL_FILE = "piece_bpe_32k.model"
WORD_START = "▁"


class LongestMatchCounter:
    """Counts the tokens of words for a set of pieces.

    A character that begins no piece counts as its UTF-8 bytes, one token each.
    """

    def __init__(self, pieces: Iterable[str]):
        self.next: list[dict[str, int]] = [{}]
        depth_first: list[tuple[int, str]] = [(0, "")]  # parent and last character of each node
        pieces = set(pieces) - {""}
        ends = set()
        for piece in [*{c for p in pieces for c in p}, *pieces]:
            node = 0
            for c in piece:
                if c not in self.next[node]:
                    self.next[node][c] = len(self.next)
                    self.next.append({})
                    depth_first.append((node, c))
                node = self.next[node][c]
            if piece in pieces:
                ends.add(node)
        n = len(self.next)
        self.popped, self.fall, self.rest = [0] * n, [0] * n, [0] * n
        level = list(self.next[0].values())
        while level:
            for node in level:
                parent, c = depth_first[node]
                if node in ends or parent == 0:
                    self.popped[node] = 1 if node in ends else len(c.encode())
                else:
                    count, at = self.popped[parent], self.fall[parent]
                    while c not in self.next[at]:
                        count, at = count + self.popped[at], self.fall[at]
                    self.popped[node], self.fall[node] = count, self.next[at][c]
                self.rest[node] = self.popped[node] + self.rest[self.fall[node]]
            level = [child for node in level for child in self.next[node].values()]
        self.of_word = Memo(lambda word: self.count(WORD_START + word))

    def count(self, text: str) -> int:
        """Number of tokens of ``text``, read as one word."""
        node = total = 0
        for c in text:
            while (to := self.next[node].get(c)) is None and node:
                total += self.popped[node]
                node = self.fall[node]
            if to is None:
                total += len(c.encode())
            else:
                node = to
        return total + self.rest[node]


@lru_cache(maxsize=2)
def counter(path: str | None = None) -> LongestMatchCounter:
    """The counter for a SentencePiece model file, built once in each Python worker."""
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=path or tokenizer_file(MODEL_FILE))
    kinds = (model.is_byte, model.is_control, model.is_unknown, model.is_unused)
    return LongestMatchCounter(model.id_to_piece(i) for i in range(model.vocab_size()) if not any(k(i) for k in kinds))


def count_tokens(docs: DataFrame, model_file: str | None = None) -> DataFrame:
    """doc_id, n_words and n_tokens of each whole text; a null text counts as empty.

    Words are separated by white space, which itself makes no tokens.
    """

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lengths = counter(model_file).of_word
        for batch in batches:
            words, tokens = [], []
            for text in batch.column(1):
                found = (text.as_py() or "").split()
                words.append(len(found))
                tokens.append(sum(map(lengths.__getitem__, found)))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(words, pa.int64()), pa.array(tokens, pa.int64())], ["doc_id", "n_words", "n_tokens"])

    return docs.select("doc_id", "text").mapInArrow(counted, "doc_id long, n_words long, n_tokens long")


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Words and tokens of every document in ``folder``."""
    return count_tokens(read_documents(spark, folder))

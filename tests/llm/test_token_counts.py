"""Counts against cutting off the longest piece again and again."""

from __future__ import annotations

import random

from cadence.llm import token_counts as tc


def slow_count(pieces, text):
    total = 0
    while text:
        size = max((k for k in range(1, len(text) + 1) if text[:k] in pieces), default=0)
        total += 1 if size else len(text[0].encode())
        text = text[size or 1 :]
    return total


def test_small_vocabularies():
    rng = random.Random(2)
    for _ in range(300):
        pieces = {"".join(rng.choices("abcé", k=rng.randint(1, 5))) for _ in range(rng.randint(0, 12))}
        counter = tc.LongestMatchCounter(pieces)
        for _ in range(20):
            text = "".join(rng.choices("abcéx☃", k=rng.randint(0, 12)))
            assert counter.count(text) == slow_count(pieces, text), (pieces, text)


def test_documents(spark):
    texts = [None, "", " \n", "The tokenization of uncommonwords", "漢字 ☃☃ naïve", "x" * 30000, "same", "same"]
    docs = spark.createDataFrame([(i, t, "c") for i, t in enumerate(texts)], "doc_id long, text string, n_words string")
    pieces = {p for p in _pieces()}
    rows = {r.doc_id: (r.n_words, r.n_tokens) for r in tc.count_tokens(docs).collect()}
    for i, t in enumerate(texts):
        words = (t or "").split()
        if len(t or "") < 1000:
            assert rows[i] == (len(words), sum(slow_count(pieces, "▁" + w) for w in words))
    assert rows[5][0] == 1 and tc.count_tokens(docs.where("false")).count() == 0


def _pieces():
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=tc.tokenizer_file(tc.MODEL_FILE))
    return (model.id_to_piece(i) for i in range(model.vocab_size()) if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i)))

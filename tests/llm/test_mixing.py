"""Targets by hand, and the mix's laws: totals near the targets, no text used too often, same rerun."""

from __future__ import annotations

import math
from collections import Counter

from cadence.llm import mixing


def test_targets():
    assert mixing.targets([100, 100, 100]) == [187.5, 75.0, 37.5]
    assert mixing.targets([10, 100, 100, 0]) == [30.0, 120.0, 60.0, 0.0]
    assert mixing.targets([]) == [] and mixing.targets([0]) == [0.0]


def made_docs(spark):
    rows = [(i, " ".join(f"w{i}_{k}" for k in range(i * 7 % 300)), ["a", "b", None][i % 3]) for i in range(300)]
    rows += [(900, None, "a"), (901, "", "only empty"), (902, "lead\n  two ", "a"), (902, "lead\n  two ", "a")]
    return spark.createDataFrame([(i, t, s, len(t or ""), "x") for i, t, s in rows],
                                 "doc_id long, text string, source string, n_chars int, slot string")


def test_mix_of_made_documents(spark):
    docs = made_docs(spark)
    placed, pieces = mixing.plan_mix(docs, block_words=32, shards=5)
    plan = placed.collect()
    taken = Counter()
    uses = Counter()
    for p in pieces.collect():
        taken[p.source_no] += p.n_words
        for k in range(p.first_word, p.first_word + p.n_words):
            uses[p.start, p.source_no, k] += 1
    assert len(plan) == docs.count() and max(uses.values()) <= 3
    for no, target in {(r.source_no, r.target) for r in plan}:
        assert abs(taken[no] - target) <= 0.5


def test_last_slot_equals_laying_out_the_blocks():
    for size, block_words in ((1, 4), (7, 4), (8, 4), (21, 5), (40, 64)):
        blocks = -(-size // block_words)
        turns = [(s, t % blocks) for t, s in enumerate(k for k in range(1, 99) if math.gcd(k, blocks) == 1) if t < 3]
        lengths = [min(block_words, size - (i * step + shift) % blocks * block_words) for step, shift in turns for i in range(blocks)]
        for words in range(3 * size + 1):
            left, slots, last = words, 0, 0
            while left:
                last = min(left, lengths[slots])
                left, slots = left - last, slots + 1
            assert mixing.last_slot(size, words, block_words, turns) == (slots, last)


def test_rows_that_share_a_doc_id_or_have_none(spark):
    docs = spark.createDataFrame(
        [(d, " ".join(f"{name}{k}" for k in range(n)), "a", "x") for name, d, n in (("p", 5, 700), ("q", 5, 900), ("r", None, 300), ("s", None, 10))],
        "doc_id long, text string, source string, row string")
    words = Counter(w for r in mixing.mix_documents(docs).collect() for w in r.text.split())
    assert set(words) == {w for r in docs.collect() for w in r.text.split()} and set(words.values()) == {1}


def test_mixed_texts_hold_the_drawn_words(spark):
    docs = made_docs(spark)
    source = {r.doc_id: (r.text or "").split() for r in docs.collect()}
    out = mixing.mix_documents(docs)
    assert out.columns == docs.columns
    rows = out.collect()
    assert rows and all(set(r.text.split()) <= set(source[r.doc_id]) and r.n_chars == len(r.text) for r in rows)
    assert max(Counter(w for r in rows if r.doc_id < 900 for w in r.text.split()).values()) <= 3
    assert sorted(rows, key=str) == sorted(mixing.mix_documents(docs.repartition(7)).collect(), key=str)


def test_query(spark, data_root):
    rows = mixing.mixed_documents(spark, f"{data_root}/sf0.001").collect()
    assert len(rows) == spark.read.parquet(f"{data_root}/sf0.001/documents.parquet").count()
    assert all(0 <= r.taken <= 3 * r.size for r in rows)
    assert abs(sum(r.taken for r in rows) / sum(r.size for r in rows) - 1) < 0.02


def test_empty_table(spark):
    assert mixing.mix_documents(made_docs(spark).where("false")).count() == 0

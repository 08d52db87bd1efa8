"""Fingerprints against a bit-by-bit count, groups against comparing all pairs."""

from __future__ import annotations

import random
import re

import xxhash
from pyspark.sql import functions as F

from cadence.llm import simhash
from cadence.llm.common import components


def slow_fingerprint(text):
    text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def slow_groups(prints):
    root = {d: d for d in prints}

    def find(d):
        while root[d] != d:
            d = root[d]
        return d

    for a in prints:
        for b in prints:
            if a < b and (prints[a] ^ prints[b]).bit_count() <= 2:
                x, y = sorted((find(a), find(b)))
                root[y] = x
    return {d: find(d) for d in prints}


def test_fingerprints():
    for text in (None, "", " \n", "One", "One TWO", "É a\x0bB c\u00a0d e", "the same words " * 50, "x y z w v u t s"):
        assert simhash.fingerprint(text) == slow_fingerprint(text)


def test_groups_of_texts(spark):
    rng = random.Random(5)
    texts = [None, "", " ", "short", "SHORT"] + [" ".join(rng.choices("abcdefghij", k=400)) for _ in range(6)]
    texts += [t + " end" for t in texts[5:]] + texts[5:7]
    docs = spark.createDataFrame([(100 - i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, node string")
    prints = {100 - i: slow_fingerprint(t) for i, t in enumerate(texts)}
    found = {r.doc_id: (r.fingerprint % 2**64, r.component_id) for r in simhash.near_duplicates(docs).collect()}
    assert found == {d: (prints[d], g) for d, g in slow_groups(prints).items()}
    kept = simhash.keep_one_of_each_group(docs)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == set(slow_groups(prints).values())


def test_one_row_of_each_group_stays(spark):
    """Rows without a doc_id and rows that repeat one are judged by their texts."""
    rows = [(None, "alone"), (None, "twice"), (7, "twice"), (3, "same"), (3, "same"), (3, "other"), (None, None), (None, "")]
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, row string")
    kept = [(r.doc_id, r.text or "") for r in simhash.keep_one_of_each_group(docs).collect()]
    assert sorted(kept, key=str) == sorted([(None, "alone"), (7, "twice"), (3, "same"), (3, "other"), (None, "")], key=str)


def test_links_of_close_fingerprints(spark):
    rng = random.Random(7)
    base = [rng.getrandbits(64) for _ in range(6)]
    near = {b ^ sum(1 << k for k in rng.sample(range(64), rng.randint(0, 5))) for b in base for _ in range(40)}
    prints = dict(enumerate(sorted(near)))
    rows = [(d, p - 2**64 if p >> 63 else p) for d, p in prints.items()]
    heads = spark.createDataFrame(rows, "node long, fingerprint long")
    expected = slow_groups(prints)
    for long_list in (2, 10**6):
        groups = components(simhash.link_fingerprints(heads, long_list), "a", "b")
        assert {**{d: d for d in prints}, **{r.node: r.component for r in groups.collect()}} == expected


def test_long_chain_is_one_component(spark):
    chain = spark.range(40).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b"))
    assert {r.component for r in components(chain, "a", "b").collect()} == {0}


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert simhash.near_duplicates(docs).count() == 0

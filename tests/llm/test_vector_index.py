"""Answers against comparing every pair: recall, exact scores, ties, and vectors that take no part."""

from __future__ import annotations

import numpy as np

from cadence.llm import vector_index as vi


def table(spark, rows):
    return spark.createDataFrame(rows, "vec_id long, embedding array<float>, list string")


def answers(df):
    found = {}
    for r in df.orderBy("query_id", "rank").collect():
        found.setdefault(r["query_id"], []).append((r["vec_id"], r["score"]))
        assert r["rank"] == len(found[r["query_id"]])
    return found


def every_product(vectors, asked, k):
    out = {}
    for q in asked:
        scores = [(i, sum(float(np.float32(x)) * float(np.float32(y)) for x, y in zip(vectors[q], v))) for i, v in vectors.items() if i != q]
        out[q] = sorted(scores, key=lambda s: (-s[1], s[0]))[:k]
    return out


def test_recall_over_many_lists(spark):
    rng = np.random.default_rng(7)
    centres = rng.normal(size=(20, 8))
    vectors = {i: [float(x) for x in rng.normal(centres[i % 20], 0.4) * rng.uniform(0.5, 2)] for i in range(1500)}
    rows = table(spark, [(i, v, "x") for i, v in vectors.items()])
    got = answers(vi.nearest(rows, rows.where("vec_id % 10 = 0"), k=10, list_rows=40))
    want = every_product(vectors, range(0, 1500, 10), 10)
    assert got.keys() == want.keys() and all(len(a) == 10 for a in got.values())
    hits = sum(len({i for i, _ in got[q]} & {i for i, _ in want[q]}) for q in want)
    assert hits >= 0.9 * 10 * len(want)
    exact = {(q, i): s for q, found in every_product(vectors, range(0, 1500, 10), 1500).items() for i, s in found}
    assert all(abs(exact[q, i] - s) < 1e-12 * max(1, abs(s)) for q, found in got.items() for i, s in found)


def test_odd_vectors_copies_and_ties(spark):
    usable = {i: [1.0, 0.5] for i in range(0, 60)} | {100: [2.0, 0.0], 101: [-1.0, 0.25]}
    odd = [(200, None), (201, []), (202, [0.0, 0.0]), (203, [float("nan"), 1.0]), (204, [None, 1.0]), (205, [float("inf"), 1.0])]
    rows = table(spark, [(i, v, None) for i, v in [*usable.items(), *list(usable.items())[:5], *odd]])
    got = answers(vi.nearest(rows, rows.where("vec_id in (3, 100, 203)"), k=5, list_rows=8))
    assert got == every_product(usable, [3, 100], 5)
    assert [i for i, _ in got[3]] == [100, 0, 1, 2, 4]
    few = rows.where("vec_id in (1, 100, 101)")
    assert answers(vi.nearest(few, few, k=5)) == every_product({i: usable[i] for i in (1, 100, 101)}, (1, 100, 101), 5)
    assert vi.nearest(rows.limit(0), rows).collect() == []
    assert vi.nearest(rows, rows.limit(0)).collect() == []
    shorter = table(spark, [(1, [2.0], "x"), (2, [1.0, 3.0], "x")])
    assert answers(vi.nearest(shorter, shorter)) == {1: [(2, 2.0)], 2: [(1, 2.0)]}


def test_a_query_is_sent_once_to_neighbouring_lists(spark, monkeypatch):
    """Evenly spread vectors: queries read most lists, but what is sent grows with the shelves."""
    rng = np.random.default_rng(3)
    rows = table(spark, [(i, [float(x) for x in rng.normal(size=16)], "x") for i in range(2000)])
    written, cut = [], vi.cut_lineage
    monkeypatch.setattr(vi, "TASKS", 4)
    monkeypatch.setattr(vi, "cut_lineage", lambda df: written.append(cut(df)) or written[-1])
    asked = rows.where("vec_id % 20 = 0")
    got = answers(vi.nearest(rows, asked, k=10, list_rows=20))
    assert len(got) == 100 and all(len(a) == 10 for a in got.values())
    assert written[-1].count() <= 5 * 100

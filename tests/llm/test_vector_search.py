"""Answers against all products, on made and on given vectors."""

from __future__ import annotations

import math
import random

from cadence.llm import vector_search as vs


def slow(vectors, queries, k=10):
    usable = {i: [math.floor(1024 * x) for x in v] for i, v in vectors
              if v and all(x is not None and math.isfinite(x) for x in v)}
    out = set()
    for q in queries:
        if q in usable:
            scores = sorted((-sum(a * b for a, b in zip(usable[q], v)), i) for i, v in usable.items() if i != q and len(v) == len(usable[q]))
            out |= {(q, r, i, -s) for r, (s, i) in enumerate(scores[:k], 1)}
    return out


def test_made_vectors(spark):
    rng = random.Random(4)
    rows = [(i, [rng.gauss(0, 1) for _ in range(7)], "x") for i in range(300)]
    rows += [(300 + i, rows[i][1], "x") for i in range(30)]  # ties
    rows += [(400, None, "x"), (401, [None] * 7, "x"), (402, [float("nan")] * 7, "x"), (403, [float("inf")] * 7, "x"),
             (404, [1.0, 2.0], "x"), (405, [], "x"), (406, [0.5, -2.0], "x"), (407, [0.0] * 7, "x")]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>, score string")
    for k in (1, 10, 500):
        found = vs.nearest(df, df.where("vec_id % 5 = 0 or vec_id > 399"), k).collect()
        assert {tuple(r) for r in found} == slow([r[:2] for r in rows], [i for i, *_ in rows if i % 5 == 0 or i > 399], k)
    assert vs.nearest(df.where("false"), df.where("false")).count() == 0


def test_given_vectors(spark, data_root):
    rows = [(r.vec_id, r.embedding) for r in spark.read.parquet(f"{data_root}/sf0.01/embeddings.parquet").collect()]
    found = {tuple(r) for r in vs.nearest_embeddings(spark, f"{data_root}/sf0.01").collect()}
    assert found == slow(rows, [i for i, _ in rows if i % 100 == 0])

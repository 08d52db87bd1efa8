"""Exact search for the vectors with the highest inner product, pruned by segment statistics.

A vector is cut into segments, and each keeps only its mean and standard deviation.  These bound
the distance of two vectors from below, and with it their inner product from above.  A few long
segments rule out most vectors, more and shorter ones most of the rest, and exact products are
computed for the survivors alone.  Queries and vectors meet in blocks, so no task and no broadcast
holds either side whole.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

K = 10
SCALE = 1024  # components are compared as whole numbers of 1/1024
SEGMENTS = (4, 16)  # coarse to fine
BLOCK_VECTORS, BLOCK_QUERIES = 4096, 2048  # rows that meet in one task
LEAST_BLOCKS = 64


def segment_features(vectors: np.ndarray, segments: int) -> np.ndarray:
    """Per segment the mean and the deviation, each times the root of the segment's length.

    The inner product of two rows of features is an upper bound of that of their vectors.
    """
    parts = np.array_split(vectors.astype(np.float64), min(segments, vectors.shape[1]), axis=1)
    return np.stack([f(p, axis=1) * math.sqrt(p.shape[1]) for p in parts for f in (np.mean, np.std)], axis=1)


def best_products(ids: np.ndarray, vectors: np.ndarray, query_ids: np.ndarray, queries: np.ndarray, k: int) -> pd.DataFrame:
    """query_id, vec_id and score of each query's ``k`` highest products, ties to the smaller vec_id."""
    levels = [segment_features(vectors, s) for s in SEGMENTS]
    found = []
    for at in range(0, len(queries), 128):
        some, own = queries[at : at + 128], query_ids[at : at + 128]
        bounds = [segment_features(some, s) @ level.T for s, level in zip(SEGMENTS, levels, strict=True)]
        bounds[-1][own[:, None] == ids[None, :]] = -np.inf
        first = np.argsort(-bounds[-1], axis=1, kind="stable")[:, :k]
        known = np.where(np.take_along_axis(bounds[-1], first, 1) > -np.inf, np.einsum("qd,qkd->qk", some, vectors[first]), np.iinfo(np.int64).min)
        # What the k most promising vectors reach, every answer reaches; the slack covers rounding.
        reach = known.min(axis=1).astype(np.float64) if first.shape[1] == k else np.full(len(some), -np.inf)
        reach -= 1 + 1e-9 * np.abs(reach)
        q, v = np.nonzero(bounds[0] >= reach[:, None])
        for bound in bounds[1:]:
            keep = (bound[q, v] >= reach[q]) & (bound[q, v] > -np.inf)
            q, v = q[keep], v[keep]
        scores = np.concatenate([np.einsum("nd,nd->n", some[q[i : i + 65536]], vectors[v[i : i + 65536]]) for i in range(0, len(q), 65536)] or [np.zeros(0, np.int64)])
        order = np.lexsort((ids[v], -scores, q))
        q, v, scores = q[order], v[order], scores[order]
        top = np.arange(len(q)) - np.searchsorted(q, q) < k
        found.append(pd.DataFrame({"query_id": own[q[top]], "vec_id": ids[v[top]], "score": scores[top]}))
    return pd.concat(found) if found else pd.DataFrame({c: np.zeros(0, np.int64) for c in ("query_id", "vec_id", "score")})


def nearest(vectors: DataFrame, queries: DataFrame, k: int = K) -> DataFrame:
    """query_id, rank, vec_id and score of the ``k`` vectors with the highest inner product per query.

    Both tables have vec_id and embedding; a query's own vec_id isn't among its answers.  Null
    vectors and those with a null or non-finite component take no part, and vectors are compared
    with queries of the same length only.  Scaled components must stay below 2^28.
    """
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * SCALE))
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))

    def usable(df: DataFrame) -> DataFrame:
        return df.where(F.col("embedding").isNotNull() & (F.size("embedding") > 0) & finite).select(
            "vec_id", F.size("embedding").alias("dims"), whole.alias("v"))

    vectors, queries = usable(vectors), usable(queries)
    rows, columns = max(LEAST_BLOCKS, math.ceil(vectors.count() / BLOCK_VECTORS)), max(1, math.ceil(queries.count() / BLOCK_QUERIES))

    def blocks(df: DataFrame, own: str, n: int, other: str, m: int) -> DataFrame:
        placed = df.withColumn(own, F.pmod(F.xxhash64("vec_id"), F.lit(n)))
        return placed.withColumn(other, F.explode(F.sequence(F.lit(0).cast("long"), F.lit(m - 1).cast("long"))))

    def search(some: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        if some.empty or asked.empty:
            return best_products(*[np.zeros((0, 1), np.int64)] * 4, k)
        return best_products(some["vec_id"].to_numpy(), np.stack(some["v"].to_numpy()),
                             asked["vec_id"].to_numpy(), np.stack(asked["v"].to_numpy()), k)

    keys = ["dims", "row", "column"]
    met = blocks(vectors, "row", rows, "column", columns).groupBy(keys).cogroup(blocks(queries, "column", columns, "row", rows).groupBy(keys))
    best = W.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = met.applyInPandas(search, "query_id long, vec_id long, score long").withColumn("rank", F.row_number().over(best))
    return ranked.where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The ten best answers among all embeddings in ``folder`` for every vec_id divisible by 100."""
    vectors = spark.read.parquet(f"{folder.rstrip('/')}/embeddings.parquet")
    return nearest(vectors, vectors.where("vec_id % 100 = 0"))

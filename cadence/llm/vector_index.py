"""Approximate search for the vectors with the largest inner product, over balanced posting lists.

A bounded sample is halved again and again into equally large clusters, whose centres name the lists.
Every vector goes to the list of its nearest centre, and one near a border to several lists.  A query
reads the lists whose centres are hardly farther than its nearest one.  How much farther is measured on
the sample, so that TARGET of the true neighbours lie in the lists read; clustered vectors need few
lists, evenly spread ones many.  Centres are found through a graph of their neighbours, which fits in
memory because their number is bounded.

One more component makes all vectors equally long; the nearest one is then that with the largest inner product.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from cadence.llm.common import cut_lineage

K = 20
TARGET = 0.97  # share of the sample's true neighbours that the lists read must hold
SAMPLE = 16_384  # vectors that centres and reach are fitted on, about
TRIALS = 128  # sampled vectors that are used as queries to measure the reach
LIST_ROWS, MOST_LISTS = 1024, 1024  # rows of a list while there are fewer than MOST_LISTS
REPLICAS, BORDER = 3, 1.1  # a vector is in up to REPLICAS lists, with centres up to BORDER times as far as the nearest
LINKS, ENTRIES = 16, 16  # neighbours of a centre in the graph, and centres that a search starts from
AT_ONCE = 64  # vectors whose lists are looked up together; with distances to all centres they fill some MB
BLOCK_VALUES = 1 << 21  # components of the vectors, and of the queries, that meet in one task
TASKS = 24  # shares that a small table is searched in at least, if it has as many lists


def distances(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Euclidean distance of every point to every centre."""
    squares = (points**2).sum(1)[:, None] + (centres**2).sum(1)[None] - 2 * points @ centres.T
    return np.sqrt(np.maximum(squares, 0))


def balanced_centres(points: np.ndarray, halvings: int) -> np.ndarray:
    """Centres of the 2^halvings equally large clusters that halving ``points`` gives; neighbours stay near each other."""
    if not halvings or len(points) < 2:
        return points.mean(0)[None]
    a, b = points[0], points[distances(points[:1], points)[0].argmax()]
    for _ in range(8):
        order = ((points - a) ** 2).sum(1) - ((points - b) ** 2).sum(1)
        order = np.argsort(order, kind="stable")
        left, right = points[order[: len(order) // 2]], points[order[len(order) // 2 :]]
        a, b = left.mean(0), right.mean(0)
    return np.concatenate([balanced_centres(left, halvings - 1), balanced_centres(right, halvings - 1)])


class CentreGraph:
    """Finds the centres near a point by walking from neighbour to neighbour."""

    def __init__(self, centres: np.ndarray):
        self.centres, n = centres, len(centres)
        near = np.argsort(distances(centres, centres), axis=1, kind="stable")[:, 1 : LINKS + 1]
        ring = np.arange(n)  # keeps every centre within reach
        self.links = np.concatenate([near, (ring[:, None] + 1) % n, (ring[:, None] - 1) % n], axis=1)
        self.entries = np.unique(np.linspace(0, n - 1, ENTRIES).astype(int))

    def search(self, points: np.ndarray, reach: float, least: int) -> np.ndarray:
        """Distances of the centres met on the way, infinite for others.

        The walk goes on from centres up to ``reach`` times as far as the nearest one, and from the ``least`` nearest.
        """
        found = np.full((len(points), len(self.centres)), np.inf)
        found[:, self.entries] = distances(points, self.centres[self.entries])
        walked = np.zeros(found.shape, bool)
        while True:
            limit = found.min(1) * reach
            if least < found.shape[1]:
                limit = np.maximum(limit, np.partition(found, least - 1, axis=1)[:, least - 1])
            p, c = np.nonzero(~walked & (found <= limit[:, None]) & (found < np.inf))
            if not len(p):
                return found
            walked[p, c] = True
            new = np.unique((p[:, None] * found.shape[1] + self.links[c]).ravel())
            new = new[found.ravel()[new] == np.inf]
            p, c = np.divmod(new, found.shape[1])
            found[p, c] = np.sqrt(((points[p] - self.centres[c]) ** 2).sum(1))


@dataclass
class ListIndex:
    """Which lists hold a vector, and which lists a query reads."""

    graph: CentreGraph
    length: float  # of the longest vector
    reach: float = 1.0
    sizes: np.ndarray | None = None  # vectors whose nearest centre is that of the list
    sample_ids: np.ndarray | None = None
    sample: np.ndarray | None = None
    sample_lists: np.ndarray | None = None  # REPLICAS lists of every sampled vector, some named twice

    def lengthened(self, vectors: np.ndarray, query: bool = False) -> np.ndarray:
        """``vectors`` with the component that makes them ``length`` long; a query is scaled to that length, which changes no order."""
        if query:
            vectors = vectors * (self.length / np.sqrt((vectors**2).sum(1)))[:, None]
        return np.concatenate([vectors, np.sqrt(np.maximum(self.length**2 - (vectors**2).sum(1), 0))[:, None]], axis=1)

    def lists_of(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Row, list and place (0 for the nearest) of every copy that lengthened vectors have in the lists.

        A centre is left out if it is nearer to one already taken than to the vector: it lies behind that one.
        """
        found, centres = self.graph.search(points, BORDER, 4 * REPLICAS), self.graph.centres
        order = np.argsort(found, axis=1, kind="stable")[:, : 4 * REPLICAS]
        far, rows = np.take_along_axis(found, order, 1), np.arange(len(points))
        taken = np.zeros(order.shape, bool)
        taken[:, 0] = True
        for j in range(1, order.shape[1]):
            ok = (far[:, j] <= BORDER * far[:, 0]) & (taken.sum(1) < REPLICAS)
            for i in range(j):
                between = np.sqrt(((centres[order[:, j]] - centres[order[:, i]]) ** 2).sum(1))
                ok &= ~taken[:, i] | (between > far[:, j])
            taken[:, j] = ok
        row, place = np.nonzero(taken)
        return rows[row], order[row, place], place

    def lists_for(self, points: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Row and list of everything that lengthened queries read: all lists within reach, and more until they hold over ``k`` vectors."""
        found = self.graph.search(points, self.reach, 1)
        short = np.where(found < np.inf, self.sizes, 0).sum(1) <= k
        found[short] = distances(points[short], self.graph.centres)
        order = np.argsort(found, axis=1, kind="stable")
        far, held = np.take_along_axis(found, order, 1), self.sizes[order]
        read = (far <= self.reach * far[:, :1]) | (np.cumsum(held, 1) - held <= k)
        row, place = np.nonzero(read & (far < np.inf))
        return row, order[row, place]


    def least_products(self, ids: np.ndarray, queries: np.ndarray, row: np.ndarray, lst: np.ndarray, k: int) -> np.ndarray:
        """What the ``k`` best answers in the lists read are sure to reach, because ``k`` sampled vectors there do."""
        out = np.full(len(ids), -np.inf)
        if len(self.sample) < k:
            return out
        read = np.zeros((len(ids), len(self.graph.centres)), bool)
        read[row, lst] = True
        for at in range(0, len(ids), 128):
            some = slice(at, at + 128)
            products = queries[some] @ self.sample.T
            products[~read[some][:, self.sample_lists].any(2) | (ids[some, None] == self.sample_ids[None])] = -np.inf
            out[some] = np.partition(products, -k, axis=1)[:, -k]
        return out - 1e-9 * self.length * np.sqrt((queries**2).sum(1))  # rounding


def fit_index(ids: np.ndarray, sample: np.ndarray, length: float, lists: int, k: int = K) -> ListIndex:
    """An index with about ``lists`` lists, whose reach is measured on ``sample``; ``ids`` has no number twice."""
    points = ListIndex(None, length).lengthened(sample)
    index = ListIndex(CentreGraph(balanced_centres(points, max(0, round(math.log2(lists))))), length)
    asked = np.linspace(0, len(sample) - 1, min(TRIALS, len(sample))).astype(int)
    products = sample[asked] @ sample.T
    products[np.arange(len(asked)), asked] = -np.inf
    few = max(1, min(k, len(sample) - 1))
    nearest = np.argpartition(products, -few, axis=1)[:, -few:]
    far = distances(index.lengthened(sample[asked], True), index.graph.centres)
    parts = [(at, *index.lists_of(points[at : at + AT_ONCE])) for at in range(0, len(points), AT_ONCE)]
    row, lst = np.concatenate([at + row for at, row, _, _ in parts]), np.concatenate([lst for _, _, lst, _ in parts])
    copy = np.arange(len(row)) - np.searchsorted(row, row)
    index.sample_ids, index.sample, index.sample_lists = ids, sample, np.repeat(lst[copy == 0][:, None], REPLICAS, axis=1)
    index.sample_lists[row, copy] = lst
    least = far[np.arange(len(asked))[:, None, None], index.sample_lists[nearest]].min(2)
    ratios = least / np.maximum(far.min(1), 1e-12)[:, None]
    index.reach = float(np.quantile(ratios, TARGET, method="higher")) * (1 + 1e-9)
    return index


def best_products(
    ids: np.ndarray, vectors: np.ndarray, query_ids: np.ndarray, queries: np.ndarray, least: np.ndarray, k: int
) -> pd.DataFrame:
    """query_id, vec_id and score of each query's ``k`` largest products from ``least`` on, ties to the smaller vec_id."""
    found = []
    for at in range(0, len(queries), 128):
        some, own = queries[at : at + 128], query_ids[at : at + 128]
        rough = some @ vectors.T
        rough[own[:, None] == ids[None]] = -np.inf
        limit = np.partition(rough, -k, axis=1)[:, -k] if k < len(ids) else np.full(len(some), -np.inf)
        slack = 1e-12 * np.abs(some).max(1) * np.abs(vectors).max() * vectors.shape[1]
        limit = np.maximum(limit, least[at : at + 128])
        q, v = np.nonzero((rough >= (limit - slack)[:, None]) & (rough > -np.inf))
        # Added up in one order everywhere, equal vectors get equal scores.
        scores = np.zeros(len(q))
        for d in range(vectors.shape[1]):
            scores += some[q, d] * vectors[v, d]
        order = np.lexsort((ids[v], -scores, q))
        q, v, scores = q[order], v[order], scores[order]
        top = np.arange(len(q)) - np.searchsorted(q, q) < k
        found.append(pd.DataFrame({"query_id": own[q[top]], "vec_id": ids[v[top]], "score": scores[top]}))
    return pd.concat(found)


def best_in_lists(held: pd.DataFrame, vectors: np.ndarray, some: pd.DataFrame, queries: np.ndarray, k: int) -> pd.DataFrame:
    """The ``k`` best answers that each query finds in those of the ``held`` lists that it reads."""
    readers = np.repeat(np.arange(len(some)), some["lists"].map(len))
    read, lists, found = np.concatenate(some["lists"].to_numpy()), held["list"].to_numpy(), []
    ids, query_ids, least = held["vec_id"].to_numpy(), some["vec_id"].to_numpy(), some["least"].to_numpy()
    for number in np.intersect1d(read, lists):
        v, q = np.flatnonzero(lists == number), readers[read == number]
        found.append(best_products(ids[v], vectors[v], query_ids[q], queries[q], least[q], k))
    if not found:
        return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
    best = pd.concat(found).sort_values(["query_id", "score", "vec_id"], ascending=[True, False, True])
    return best.drop_duplicates(["query_id", "vec_id"]).groupby("query_id").head(k)


def nearest(vectors: DataFrame, queries: DataFrame, k: int = K, list_rows: int = LIST_ROWS) -> DataFrame:
    """query_id, rank, vec_id and score of ``k`` vectors with very large inner products per query.

    Both tables have vec_id and embedding; a query's own vec_id isn't among its answers.  Every query
    gets ``k`` answers, or all there are.  Scores are exact, ties go to the smaller vec_id.  Vectors that are null, empty,
    all zeros or hold a null or non-finite component take no part; shorter ones count as padded with zeros.  A vec_id
    on several rows counts with its best vector.
    """
    spark = vectors.sparkSession
    real = F.transform("embedding", lambda x: x.cast("double"))
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))

    def usable(df: DataFrame) -> DataFrame:
        return df.where(finite & F.exists("embedding", lambda x: x != 0)).select(F.col("vec_id").cast("long").alias("vec_id"), real.alias("v"))

    # Of equal vectors only the k + 1 smallest ids can be answers, whatever the query.
    alike = W.partitionBy("v").orderBy("vec_id")
    rows = usable(vectors).withColumn("copy", F.dense_rank().over(alike)).where(F.col("copy") <= k + 1)
    rows = cut_lineage(rows.drop("copy").dropDuplicates(["v", "vec_id"]))
    asked = usable(queries)
    square = F.aggregate("v", F.lit(0.0), lambda a, x: a + x * x)
    n, dims, longest = rows.agg(F.count("*"), F.max(F.size("v")), F.max(square)).first()
    if not n:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    widest = max(dims, asked.agg(F.max(F.size("v"))).first()[0] or 0)

    def matrix(column: pd.Series) -> np.ndarray:
        out = np.zeros((len(column), widest))
        for i, v in enumerate(column):
            out[i, : len(v)] = v
        return out

    picked = rows.where(F.pmod(F.xxhash64("vec_id"), F.lit(-(-n // SAMPLE))) == 0).limit(2 * SAMPLE).toPandas()
    picked = picked if len(picked) else rows.limit(1).toPandas()
    picked = picked.sort_values("vec_id").drop_duplicates("vec_id")
    index = fit_index(picked["vec_id"].to_numpy(), matrix(picked["v"]), math.sqrt(longest), min(MOST_LISTS, max(1, n // list_rows)), k)

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for at in range(0, len(batch), AT_ONCE):
                some = batch.iloc[at : at + AT_ONCE]
                row, lst, copy = index.lists_of(index.lengthened(matrix(some["v"])))
                yield pd.DataFrame({"list": lst, "first": copy == 0, "vec_id": some["vec_id"].to_numpy()[row], "v": some["v"].to_numpy()[row]})

    posted = cut_lineage(rows.mapInPandas(place, "list int, first boolean, vec_id long, v array<double>"))
    sizes = posted.groupBy("list").agg(F.count_if("first").alias("own"), F.count("*").alias("all")).toPandas()  # MOST_LISTS rows
    index.sizes, held = np.zeros(len(index.graph.centres), int), np.zeros(len(index.graph.centres), int)
    index.sizes[sizes["list"]], held[sizes["list"]] = sizes["own"], sizes["all"]
    # Neighbouring lists share a shelf, so that a query is sent once to all that it reads there.
    block = max(1, BLOCK_VALUES // widest)
    shelves = (np.cumsum(held) - held) // min(block, -(-int(held.sum()) // TASKS))

    def ask(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for at in range(0, len(batch), AT_ONCE):
                some = batch.iloc[at : at + AT_ONCE]
                ids, queries = some["vec_id"].to_numpy(), matrix(some["v"])
                row, lst = index.lists_for(index.lengthened(queries, True), k)
                least = index.least_products(ids, queries, row, lst, k)
                order = np.lexsort((lst, row))
                row, lst = row[order], lst[order]
                starts = np.flatnonzero(np.diff(row, prepend=-1) | np.diff(shelves[lst], prepend=-1))
                row, lists = row[starts], np.split(lst, starts[1:])
                yield pd.DataFrame({
                    "shelf": shelves[[x[0] for x in lists]], "lists": lists, "vec_id": ids[row], "v": some["v"].to_numpy()[row], "least": least[row]})

    reads = cut_lineage(asked.mapInPandas(ask, "shelf int, lists array<int>, vec_id long, v array<double>, least double"))
    readers = reads.groupBy("shelf").agg(F.count("*").alias("readers")).toPandas()
    parts = pd.DataFrame({"shelf": shelves, "all": held}).groupby("shelf", as_index=False).sum().merge(readers, on="shelf")
    # A shelf ends with the list that fills it, so up to two blocks stay together.
    parts = pd.DataFrame({"shelf": parts["shelf"], "rows": -(-parts["all"] // (2 * block)), "columns": -(-parts["readers"] // block)})
    if parts.empty:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    parts = F.broadcast(spark.createDataFrame(parts, "shelf int, rows int, columns int"))
    places = F.broadcast(spark.createDataFrame(list(enumerate(shelves.tolist())), "list int, shelf int"))

    def blocks(df: DataFrame, own: str, other: str) -> DataFrame:
        """Rows of a long shelf are dealt to blocks, and each meets all blocks of the other side."""
        placed = df.join(parts, "shelf").withColumn("own", F.pmod(F.xxhash64("vec_id"), F.col(own)).cast("int"))
        met = placed.withColumn("other", F.explode(F.sequence(F.lit(0), F.col(other) - 1)))
        return met.select("shelf", F.col("own").alias(own), F.col("other").alias(other), *[c for c in df.columns if c != "shelf"])

    def search(held: pd.DataFrame, some: pd.DataFrame) -> pd.DataFrame:
        if held.empty or some.empty:
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        return best_in_lists(held, matrix(held["v"]), some, matrix(some["v"]), k)

    keys = ["shelf", "rows", "columns"]
    shelved = blocks(posted.drop("first").join(places, "list"), "rows", "columns")
    met = shelved.groupBy(keys).cogroup(blocks(reads, "columns", "rows").groupBy(keys))
    found = met.applyInPandas(search, "query_id long, vec_id long, score double").groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
    rank = F.row_number().over(W.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def neighbour_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Twenty near answers among all embeddings in ``folder`` for every vec_id divisible by 20."""
    vectors = spark.read.parquet(f"{folder.rstrip('/')}/embeddings.parquet")
    return nearest(vectors, vectors.where("vec_id % 20 = 0"))

"""Approximate nearest neighbours by cosine, from a forest of random-projection trees.

Trees of random hyperplanes deal every vector to one leaf each. A query walks all trees
through one priority queue, the most promising branch first, and its candidates are all
vectors in the leaves it reaches. Candidates are ranked exactly on the original vectors.

Larger tables get deeper trees, so a leaf keeps its size. How many leaves a query has to
search depends on how the vectors lie, so it is measured: some vectors are compared with
all others, and the search goes as far as it takes to find their true neighbours.
"""

import heapq
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from .storage import stored


class Forest:
    """Complete binary trees; node i has children 2i+1 and 2i+2.

    All nodes of one level of a tree share a direction and differ in their offsets, so even
    deep trees are small enough to send to every task.
    """

    def __init__(self, directions: np.ndarray, offsets: np.ndarray):
        self.directions, self.offsets = directions, offsets  # trees x depth x dimensions, trees x nodes
        self.trees, self.depth = directions.shape[:2]
        self.nodes = (1 << self.depth) - 1

    def leaves(self, vectors: np.ndarray) -> np.ndarray:
        """The leaf of every vector in each tree, numbered through all trees."""
        out = np.empty((len(vectors), self.trees), dtype=np.int32)
        for t in range(self.trees):
            node = np.zeros(len(vectors), dtype=np.int64)
            for values in self.directions[t] @ vectors.T:
                node = 2 * node + 1 + (values > self.offsets[t, node])
            out[:, t] = t * (self.nodes + 1) + node - self.nodes
        return out

    def search(self, query: np.ndarray, leaves: int, sizes: np.ndarray, enough: int) -> list[int]:
        """The most promising leaves over all trees, by the largest margin on the wrong side on the way to each.

        Empty leaves don't count. The search goes on until one tree's leaves, which share no
        vector, hold ``enough`` vectors, or no leaf is left.
        """
        values = self.directions @ query
        queue, found = [(-np.inf, t, 0, 0) for t in range(self.trees)], []
        reached = [0] * self.trees
        while queue and (len(found) < leaves or max(reached) < enough):
            worst, t, level, node = heapq.heappop(queue)
            if level == self.depth:
                leaf = t * (self.nodes + 1) + node - self.nodes
                if sizes[leaf]:
                    found.append(leaf)
                    reached[t] += sizes[leaf]
                continue
            margin = float(values[t, level] - self.offsets[t, node])
            heapq.heappush(queue, (max(worst, margin), t, level + 1, 2 * node + 1))
            heapq.heappush(queue, (max(worst, -margin), t, level + 1, 2 * node + 2))
        return found

    def leaves_until(self, query: np.ndarray, neighbours: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """How many leaves a search from the query takes to reach each of the neighbours."""
        values, worst = self.directions @ query, np.full((self.trees, 1), -np.inf)
        for level in range(self.depth):
            first = (1 << level) - 1
            margin = values[:, level, None] - self.offsets[:, first : 2 * first + 1]
            worst = np.stack([np.maximum(worst, margin), np.maximum(worst, -margin)], axis=2).reshape(self.trees, -1)
        worst = worst.ravel()
        return np.searchsorted(np.sort(worst[sizes > 0]), worst[self.leaves(neighbours)].min(axis=1), side="right")


def fit_forest(sample: np.ndarray, trees: int, depth: int, seed: int = 5) -> Forest:
    """Random directions, with offsets that halve the sample vectors at every node."""
    rng = np.random.default_rng(seed)
    directions = rng.standard_normal((trees, depth, sample.shape[1]))
    directions /= np.linalg.norm(directions, axis=2, keepdims=True)
    offsets = np.zeros((trees, (1 << depth) - 1))
    for t in range(trees):
        node = np.zeros(len(sample), dtype=np.int64)
        for values in directions[t] @ sample.T:
            order = np.lexsort((values, node))
            here, starts, counts = np.unique(node[order], return_index=True, return_counts=True)
            offsets[t, here] = values[order][starts + (counts - 1) // 2]
            node = 2 * node + 1 + (values > offsets[t, node])
    return Forest(directions, offsets)


def _unit(vectors: pd.Series) -> np.ndarray:
    matrix = np.stack([np.asarray(v, dtype=np.float64) for v in vectors])
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _nearest(query: np.ndarray, ids: np.ndarray, vectors: np.ndarray, norms: np.ndarray, own: int, k: int) -> list[tuple]:
    """The k best (vec_id, score) of a leaf. The fast product picks, row sums decide: they
    give equal vectors equal scores, so ties fall to the smaller id."""
    rough = vectors @ query / norms
    rough[ids == own] = -np.inf
    if len(rough) > k:
        near = np.flatnonzero(rough >= np.partition(rough, -k)[-k] - 1e-9 * np.linalg.norm(query))
    else:
        near = np.arange(len(rough))
    near = near[ids[near] != own]
    score = (vectors[near] * query).sum(axis=1) / (norms[near] * np.sqrt((query * query).sum()))
    best = np.lexsort((ids[near], -score))[:k]
    return list(zip(ids[near][best], score[best]))


def true_neighbours(vectors: DataFrame, queries: pd.DataFrame, k: int) -> DataFrame:
    """The ``k`` vectors nearest to each of a few queries, among all others: (query, embedding),
    where ``query`` is the row number. Every task keeps the best of its own rows only."""
    own, wanted = queries["vec_id"].to_numpy(), _unit(queries["embedding"])

    def best_of_task(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        scores, rows = np.empty((len(own), 0)), np.empty((len(own), 0, wanted.shape[1]))
        for batch in batches:
            if len(batch):
                unit = _unit(batch["embedding"])
                near = np.where(batch["vec_id"].to_numpy() == own[:, None], -np.inf, wanted @ unit.T)
                top = np.argsort(-near, axis=1, kind="stable")[:, :k]
                scores = np.hstack([scores, np.take_along_axis(near, top, axis=1)])
                rows = np.hstack([rows, unit[top]])
                top = np.argsort(-scores, axis=1, kind="stable")[:, :k]
                scores, rows = np.take_along_axis(scores, top, axis=1), np.take_along_axis(rows, top[:, :, None], axis=1)
        query, place = np.nonzero(scores > -np.inf)
        yield pd.DataFrame({"query": query, "score": scores[query, place], "embedding": pd.Series(list(rows[query, place]), dtype="object")})

    best = Window.partitionBy("query").orderBy(F.desc("score"))
    found = vectors.mapInPandas(best_of_task, "query long, score double, embedding array<double>")
    return found.withColumn("place", F.row_number().over(best)).where(F.col("place") <= k).select("query", "embedding")


def nearest_neighbours(
    vectors: DataFrame, queries: DataFrame, k: int = 5, trees: int = 8, recall: float = 0.95, rows_per_leaf: int = 1000,
    measured: int = 100, largest_sample: int = 200_000, rows_per_task: int = 20_000, queries_per_task: int = 5_000,
) -> DataFrame:
    """The ``k`` nearest vectors of each query other than itself: (query_id, rank, vec_id, score).

    Both frames hold (vec_id, embedding). ``score`` is the cosine in double precision; ties
    go to the smaller id. Vectors that are null, zero, of another length than most, or that
    hold null or non-finite components take no part. Every vector is indexed.

    The trees are fitted on a sample of 16 vectors a leaf, at least 10,000 and at most about
    ``largest_sample``; only tables too large for that get leaves of more than
    ``rows_per_leaf`` vectors. Queries search as many leaves as it takes to find the share
    ``recall`` of the true neighbours of about ``measured`` vectors, which are compared with
    all others. Leaves with many vectors or queries are cut into parts of both.
    """

    def usable(df: DataFrame) -> DataFrame:
        df = df.select("vec_id", F.col("embedding").cast("array<double>").alias("embedding"))
        sound = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
        return df.where(sound & F.exists("embedding", lambda x: x != 0))

    vectors, queries = usable(vectors), usable(queries)
    sizes = vectors.groupBy(F.size("embedding").alias("length")).count().orderBy(F.desc("count"), "length").limit(1).collect()
    if not sizes:
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    length, count = sizes[0]
    vectors, queries = (df.where(F.size("embedding") == length) for df in (vectors, queries))
    depth = max(0, min(int(np.ceil(np.log2(count / rows_per_leaf))), int(np.log2(largest_sample / 16))))
    draw = F.pmod(F.xxhash64("vec_id"), F.lit(1 << 30)) / F.lit(float(1 << 30))
    sample = vectors.where(draw < max(10_000, 16 << depth) / count).toPandas().sort_values("vec_id", kind="stable")
    forest = fit_forest(_unit(sample["embedding"]) if len(sample) else np.zeros((0, length)), trees, depth)

    @F.pandas_udf("array<int>")
    def leaves_of(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series(list(forest.leaves(_unit(batch)))) if len(batch) else pd.Series([], dtype="object")

    index = stored(vectors.withColumn("leaf", F.explode(leaves_of("embedding"))), "vector-leaves")
    counts = stored(index.groupBy("leaf").count(), "leaf-sizes")
    sizes = np.zeros(trees * (forest.nodes + 1), dtype=np.int64)
    for leaf, size in counts.collect():
        sizes[leaf] = size
    leaves_searched = 1
    if depth and len(sample):
        some = sample.iloc[:: max(1, len(sample) // measured)].reset_index(drop=True)
        near = true_neighbours(vectors, some, k).toPandas().groupby("query")["embedding"]
        taken = [forest.leaves_until(_unit(some["embedding"][[q]])[0], _unit(rows), sizes) for q, rows in near]
        if taken:
            leaves_searched = int(np.quantile(np.concatenate(taken), recall, method="higher"))

    @F.pandas_udf("array<int>")
    def leaves_near(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series([forest.search(v, leaves_searched, sizes, k + 1) for v in _unit(batch)] if len(batch) else [], dtype="object")

    # One row per leaf, of which there are at most trees * largest_sample / 16.
    asked = stored(queries.withColumn("leaves", leaves_near("embedding")), "query-leaves").withColumn("leaf", F.explode("leaves"))
    cuts = stored(
        asked.groupBy("leaf").agg(F.ceil(F.count(F.lit(1)) / queries_per_task).cast("int").alias("turns")).join(counts, "leaf")
        .select("leaf", "turns", F.ceil(F.col("count") / rows_per_task).cast("int").alias("parts")),
        "leaf-cuts",
    )

    def each(n: str) -> Column:
        return F.explode(F.sequence(F.lit(0), F.col(n) - 1))

    def one_of(n: str) -> Column:
        return F.pmod(F.xxhash64("vec_id"), F.col(n)).cast("int")

    cut = ["leaf", "part", "turn"]
    rows = index.join(F.broadcast(cuts), "leaf").select("leaf", one_of("parts").alias("part"), each("turns").alias("turn"), "vec_id", "embedding")
    asked = asked.join(F.broadcast(cuts), "leaf").select("leaf", each("parts").alias("part"), one_of("turns").alias("turn"), "vec_id", "embedding")

    def rank_leaf(members: pd.DataFrame, searching: pd.DataFrame) -> pd.DataFrame:
        out = []
        if len(members) and len(searching):
            ids, matrix = members["vec_id"].to_numpy(), np.stack(members["embedding"].to_list())
            norms = np.sqrt((matrix * matrix).sum(axis=1))
            for own, query in zip(searching["vec_id"], searching["embedding"]):
                out += [(own, *x) for x in _nearest(np.asarray(query), ids, matrix, norms, own, k)]
        return pd.DataFrame(out, columns=["query_id", "vec_id", "score"])

    found = (
        rows.groupBy(*cut).cogroup(asked.groupBy(*cut))
        .applyInPandas(rank_leaf, "query_id long, vec_id long, score double")
        .groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
    )
    nearest = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(nearest)).where(F.col("rank") <= k).select(
        "query_id", F.col("rank").cast("int").alias("rank"), "vec_id", "score")

"""Approximate nearest neighbours by inner product: a forest of random-projection trees.

The trees are fitted on a bounded sample; every vector is filed under one leaf of each
tree. A query walks all trees through one shared priority queue, nearest planes first,
until the leaves it has reached hold enough vectors, and the vectors of those leaves are
ranked by their exact inner product.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from barforge.llm.common import stored, table

TREES = 12
SAMPLE = 20_000  # vectors that the trees are fitted on, at most
LEAVES = 64  # leaves in a tree, about
REACH = 1.2  # sampled vectors that a query's leaves must hold, over all trees, as a share of the sample
SEED = 23
SLICE = 512  # vectors compared at once
GROUP = 50_000  # vectors or queries that one task holds of a leaf, about


class Forest:
    """Random-projection trees over vectors, extended by one component that makes all of
    them equally long, so that the largest inner product is the nearest vector."""

    def __init__(self, sample: np.ndarray, longest: float, trees: int = TREES, leaf: int = 24, seed: int = SEED):
        self.longest, rng = longest, np.random.default_rng(seed)
        self.normals: list[np.ndarray] = []
        self.offsets: list[float] = []
        self.children: list[tuple[int, int]] = []  # an inner node's number, or ~leaf
        self.leaf_sizes: list[int] = []
        points = self.extend(sample)
        self.roots = [self._grow(points, np.arange(len(points)), leaf, rng) for _ in range(trees)]

    def extend(self, vectors: np.ndarray) -> np.ndarray:
        rest = np.sqrt(np.maximum(self.longest**2 - (vectors**2).sum(axis=1), 0))
        return np.column_stack([vectors, rest])

    def _grow(self, points: np.ndarray, rows: np.ndarray, leaf: int, rng: np.random.Generator) -> int:
        """Split between two random points at the median, until few rows are left."""
        if len(rows) > leaf:
            a, b = points[rng.choice(rows, 2, replace=False)]
            if norm := np.linalg.norm(a - b):
                normal = (a - b) / norm
                along = points[rows] @ normal
                offset = float(np.median(along))
                right = along > offset
                if 0 < right.sum() < len(rows):
                    node = len(self.normals)
                    self.normals.append(normal)
                    self.offsets.append(offset)
                    self.children.append((0, 0))
                    self.children[node] = self._grow(points, rows[~right], leaf, rng), self._grow(points, rows[right], leaf, rng)
                    return node
        self.leaf_sizes.append(len(rows))
        return ~(len(self.leaf_sizes) - 1)

    def _sides(self, points: np.ndarray) -> np.ndarray:
        """Signed distance of every point from every plane."""
        if not self.normals:
            return np.zeros((len(points), 0))
        return points @ np.array(self.normals).T - np.array(self.offsets)

    def file(self, vectors: np.ndarray) -> np.ndarray:
        """The leaf of each vector in each tree."""
        return np.concatenate([self._file(vectors[i : i + SLICE]) for i in range(0, max(1, len(vectors)), SLICE)])

    def _file(self, vectors: np.ndarray) -> np.ndarray:
        sides = self._sides(self.extend(vectors)) > 0
        children = np.array(self.children).reshape(-1, 2)
        out = np.empty((len(vectors), len(self.roots)), np.int64)
        for t, root in enumerate(self.roots):
            at = np.full(len(vectors), root)
            while (inner := np.flatnonzero(at >= 0)).size:
                at[inner] = children[at[inner], sides[inner, at[inner]].astype(int)]
            out[:, t] = ~at
        return out

    def search(self, vectors: np.ndarray, reach: float) -> Iterator[list[int]]:
        """For each query, leaves of all trees in the order of one queue, until they
        hold ``reach`` sampled vectors."""
        for i in range(0, len(vectors), SLICE):
            yield from self._search(vectors[i : i + SLICE], reach)

    def _search(self, vectors: np.ndarray, reach: float) -> Iterator[list[int]]:
        length = np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-300)
        sides = self._sides(np.column_stack([vectors / length * self.longest, np.zeros(len(vectors))]))
        for side in sides:
            queue, found, held = [(0.0, root) for root in self.roots], [], 0
            while queue and held < reach:
                far, node = heapq.heappop(queue)
                while node >= 0:
                    near = int(side[node] > 0)
                    heapq.heappush(queue, (max(far, abs(side[node])), self.children[node][1 - near]))
                    node = self.children[node][near]
                found.append(~node)
                held += self.leaf_sizes[~node]
            yield found


def usable(vector: Column) -> Column:
    """True for a vector with only finite components, not all of them zero."""
    finite = F.forall(vector, lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) < float("inf")), F.lit(False)))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def nearest(vectors: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """The ``k`` rows of ``vectors`` with the largest inner product for each query.

    Both need vec_id and embedding; a query's own vec_id is no candidate. Returns query_id,
    rank (from 1), vec_id and score, ties to the smaller vec_id. Vectors that are null,
    zero or hold null or non-finite components take no part; nor do those of another
    length than most have. Equal vectors are searched once, whatever their number: only
    their k + 1 smallest ids can be among the nearest.
    """
    def clean(df: DataFrame) -> DataFrame:
        return df.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>")).where(usable(F.col("embedding")) & F.col("vec_id").isNotNull())

    rows = clean(vectors)
    sizes = rows.groupBy(F.size("embedding").alias("size")).agg(
        F.count("*").alias("n"), F.max(F.aggregate("embedding", F.lit(0.0), lambda s, x: s + x * x)).alias("longest")
    ).orderBy(F.desc("n"), "size").first()
    result = "query_id long, rank int, vec_id long, score double"
    if sizes is None:
        return vectors.sparkSession.createDataFrame([], result)
    same = F.size("embedding") == sizes["size"]
    order = Window.partitionBy("embedding").orderBy("vec_id")
    distinct = rows.where(same).groupBy("embedding", "vec_id").count().withColumn("place", F.row_number().over(order)).where(F.col("place") <= k + 1)
    distinct = stored(distinct.groupBy("embedding").agg(F.sort_array(F.collect_list("vec_id")).alias("ids")), "distinct_vectors")
    sample = distinct.select("embedding").orderBy(F.xxhash64("embedding"), "embedding").limit(SAMPLE).toPandas()
    leaf = max(8, len(sample) // LEAVES)
    forest = Forest(np.array(sample.embedding.tolist()), float(np.sqrt(sizes["longest"])), leaf=leaf)
    reach = max(REACH * len(sample), TREES * 4 * k)

    def members(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            leaves = forest.file(np.array(b.embedding.tolist()).reshape(-1, sizes["size"]))
            yield b.assign(leaf=list(leaves)).explode("leaf").astype({"leaf": "int64"})[["leaf", "embedding", "ids"]]

    def probes(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            for i in range(0, len(b), SLICE):
                part = b.iloc[i : i + SLICE]
                found = list(forest.search(np.array(part.embedding.tolist()).reshape(-1, sizes["size"]), reach))
                yield part.assign(leaf=found).explode("leaf").astype({"leaf": "int64"})[["leaf", "query", "embedding"]]

    def rank(wanted: pd.DataFrame, held: pd.DataFrame) -> pd.DataFrame:
        """The best k + 1 vectors of one leaf for each query that reached it."""
        if not len(wanted) or not len(held):
            return pd.DataFrame({"query": pd.Series(dtype="int64"), "ids": pd.Series(dtype=object), "score": pd.Series(dtype=float)})
        x = np.array(held.embedding.tolist())
        first = np.array([ids[0] for ids in held["ids"]])
        best, scores = [], []
        for query in wanted.embedding:
            score = (x * query).sum(axis=1)  # the same whatever else is in the leaf
            # Ties at the last place stay in, so that the smallest ids win.
            near = np.flatnonzero(score >= np.partition(score, -k - 1)[-k - 1]) if len(score) > k + 1 else np.arange(len(score))
            best.append(near[np.lexsort((first[near], -score[near]))][: k + 1])
            scores.append(score[best[-1]])
        return pd.DataFrame({
            "query": np.repeat(wanted["query"].to_numpy(), [len(b) for b in best]),
            "ids": held["ids"].to_numpy()[np.concatenate(best)], "score": np.concatenate(scores),
        })

    asked = clean(queries).where(same).distinct()
    once = asked.groupBy("embedding").agg(F.min("vec_id").alias("query"))
    index = distinct.mapInPandas(members, "leaf long, embedding array<double>, ids array<long>")
    reached = once.mapInPandas(probes, "leaf long, query long, embedding array<double>")
    # A leaf grows with the table, and so do the queries that reach it. Both are dealt out to
    # parts, and each part of the one meets each part of the other.
    leaves = len(forest.leaf_sizes)
    held, asking = (int(n // (leaves * GROUP)) + 1 for n in (TREES * distinct.count(), reach / leaf * once.count()))

    def deal(rows: DataFrame, key: Column, own: str, parts: int, other: str, others: int) -> DataFrame:
        return rows.withColumn(own, F.pmod(F.xxhash64(key), F.lit(parts)).cast("int")).withColumn(other, F.explode(F.sequence(F.lit(0), F.lit(others - 1))))

    index = deal(index, F.col("ids")[0], "held", held, "asking", asking).groupBy("leaf", "held", "asking")
    reached = deal(reached, F.col("query"), "asking", asking, "held", held).groupBy("leaf", "held", "asking")
    hits = reached.cogroup(index).applyInPandas(rank, "query long, ids array<long>, score double")
    # Leaves of different trees hold the same vectors, so a vector can be found repeatedly.
    hits = hits.groupBy("query", F.col("ids")[0].alias("first")).agg(F.max("score").alias("score"), F.first("ids").alias("ids"))
    hits = hits.select("query", "score", F.explode("ids").alias("vec_id"))
    hits = hits.withColumn("place", F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "vec_id"))).where(F.col("place") <= k + 1)
    top = hits.groupBy("query").agg(F.sort_array(F.collect_list(F.struct("place", "vec_id", "score"))).alias("top"))
    answers = asked.join(once, "embedding").select("vec_id", "query").join(top, "query")
    others = F.slice(F.filter("top", lambda t: t["vec_id"] != F.col("vec_id")), 1, k)
    return answers.select(F.col("vec_id").alias("query_id"), F.posexplode(others).alias("rank", "hit")).select(
        "query_id", (F.col("rank") + 1).alias("rank"), "hit.vec_id", "hit.score"
    )


def neighbour_table(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest other vectors of every twentieth vector."""
    vectors = table(spark, folder, "embeddings")
    return nearest(vectors, vectors.where(F.col("vec_id") % 20 == 0), 20)

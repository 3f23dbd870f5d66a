"""Nearest neighbours by inner product, searched in one vantage-point tree per shard.

Vectors are dealt to shards by chance, so a shard is small however many rows there are.
One more coordinate gives all vectors of a shard the same length; the largest inner
product then is the smallest distance, and the triangle inequality holds.  Each inner node
of a tree halves its vectors by their distance from one of them, its vantage point.
A search leaves out leaves that lie farther away than the neighbours found so far.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskline.llm.staging import prepared, staged
from riskline.llm.vectors import arrays, matrix, usable_vectors

NEIGHBOURS = 20
SHARD_ROWS = 16_384
LEAF_ROWS = 256
# Leaves are left out if this many times their distance is more than that of the neighbours
# found so far.  One gives exact results; more is faster and may miss neighbours.
FACTOR = 1.0
BLOCK = 256

INDEX = "shard int, place int, vec_id long, vector array<double>, node int, radius double"


def _halves(count: int) -> list[tuple[int, int, int]]:
    """The inner nodes of a tree over so many places, top down: first place, middle, end."""
    nodes, spans = [], [(0, count)]
    while spans:
        start, end = spans.pop()
        if end - start > LEAF_ROWS:
            middle = (start + end) // 2
            nodes.append((start, middle, end))
            spans += [(middle, end), (start, middle)]
    return nodes


def _lifted(vectors: np.ndarray, length: float) -> np.ndarray:
    """The vectors with one more coordinate that brings them to the given length."""
    rest = length**2 - np.einsum("ij,ij->i", vectors, vectors)
    return np.hstack((vectors, np.sqrt(np.maximum(rest, 0))[:, None]))


def _plant(shard: pa.Table) -> pa.Table:
    """One shard's rows in the order of its tree; equal vectors share a place."""
    ids = shard["vec_id"].to_numpy()
    vectors, owner = np.unique(matrix(shard["vector"].combine_chunks()), axis=0, return_inverse=True)
    points = _lifted(vectors, np.sqrt(np.einsum("ij,ij->i", vectors, vectors).max()))
    order = np.random.default_rng(0).permutation(len(points))
    node, radius = np.full(len(points), -1, np.int32), np.zeros(len(points))
    for number, (start, middle, end) in enumerate(_halves(len(points))):
        own = order[start:end]
        vantage = own[np.argmax(node[own] < 0)]
        far = np.linalg.norm(points[own] - points[vantage], axis=1)
        own = own[np.argsort(far, kind="stable")]
        order[start:end] = own
        node[vantage], radius[vantage] = number, np.linalg.norm(points[own[middle - start]] - points[vantage])
    place = np.empty(len(points), np.int32)
    place[order] = np.arange(len(points))
    return pa.table({"shard": shard["shard"], "place": place[owner], "vec_id": ids, "vector": arrays(vectors[owner]),
                     "node": node[owner], "radius": radius[owner]})


def build_index(vectors: DataFrame, shard_rows: int = SHARD_ROWS) -> DataFrame:
    """The trees over all ``vectors``, as one table with a row for each vector.

    ``vectors`` has ``vec_id`` and ``embedding``; ``usable_vectors`` says which rows take part,
    and vectors without an entry other than 0 do not.  A repeated row counts once.
    """
    prepared(vectors.sparkSession)
    found = staged(usable_vectors(vectors).where(F.exists("vector", lambda x: x != 0)).distinct(), "vectors")
    shards = max(1, -(-found.count() // shard_rows))
    dealt = found.select(F.pmod(F.xxhash64("vec_id", "vector"), F.lit(shards)).cast("int").alias("shard"), "vec_id", "vector")
    return staged(dealt.groupBy("shard").applyInArrow(_plant, INDEX), "trees")


class Tree:
    """One shard's vectors in the order of its tree."""

    def __init__(self, rows: pa.Table):
        place = rows["place"].to_numpy()
        self.ids = rows["vec_id"].to_numpy()
        # Copies of a vector are neighbouring rows by rising id.
        self.starts = np.flatnonzero(np.diff(place, prepend=-1))
        self.ends = np.append(self.starts[1:], len(place))
        self.vectors = matrix(rows["vector"].combine_chunks())[self.starts]
        self.length = np.sqrt(np.einsum("ij,ij->i", self.vectors, self.vectors).max())
        node, radius = rows["node"].to_numpy()[self.starts], rows["radius"].to_numpy()[self.starts]
        vantage = np.flatnonzero(node >= 0)
        self.vantage = vantage[np.argsort(node[vantage])]
        self.radius = radius[self.vantage]
        self.nodes = _halves(len(self.vectors))
        cuts = sorted({0, len(self.vectors), *(middle for _, middle, _ in self.nodes)})
        self.leaves = list(zip(cuts[:-1], cuts[1:], strict=True))

    def _bounds(self, queries: np.ndarray) -> np.ndarray:
        """How far each query at least is from each leaf's vectors."""
        out = np.zeros((len(queries), len(self.leaves)))
        distance = np.sqrt(np.maximum(2 * self.length**2 - 2 * queries @ self.vectors[self.vantage].T, 0))
        firsts = np.array([start for start, _ in self.leaves])
        for number, (start, middle, end) in enumerate(self.nodes):
            a, b, c = np.searchsorted(firsts, (start, middle, end))
            beyond = (distance[:, number] - self.radius[number])[:, None]
            np.maximum(out[:, a:b], beyond, out=out[:, a:b])
            np.maximum(out[:, b:c], -beyond, out=out[:, b:c])
        return out

    def search(self, ids: np.ndarray, vectors: np.ndarray, neighbours: int, factor: float) -> tuple[np.ndarray, ...]:
        """Query row, ``vec_id`` and inner product of each query's nearest vectors in this shard."""
        lengths = np.linalg.norm(vectors, axis=1)
        queries = vectors * (self.length / lengths)[:, None]
        bounds, slack = self._bounds(queries), 1e-9 * self.length**2
        # A query may find itself, so one more is kept.
        wanted = min(neighbours + 1, len(self.vectors))
        scores = np.full((len(queries), len(self.vectors)), -np.inf)
        top = np.full((len(queries), wanted), -np.inf)

        def visit(rows: np.ndarray, leaf: int) -> None:
            start, end = self.leaves[leaf]
            new = queries[rows] @ self.vectors[start:end].T
            scores[rows, start:end] = new
            top[rows] = np.partition(np.hstack((top[rows], new)), -wanted, axis=1)[:, -wanted:]

        home = bounds.argmin(axis=1)
        for leaf in np.unique(home):
            visit(np.flatnonzero(home == leaf), leaf)
        for leaf in range(len(self.leaves)):
            reach = np.sqrt(np.maximum(2 * self.length**2 - 2 * top.min(axis=1) + slack, 0))
            visit_too = (home != leaf) & (factor * bounds[:, leaf] <= reach + slack)
            if visit_too.any():
                visit(np.flatnonzero(visit_too), leaf)

        query, place = np.nonzero(scores >= np.maximum(top.min(axis=1, keepdims=True) - slack, np.finfo(float).min))
        exact = np.einsum("ij,ij->i", vectors[query], self.vectors[place])
        copies = np.minimum(self.ends[place] - self.starts[place], neighbours + 1)
        nth = np.arange(copies.sum()) - np.repeat(np.cumsum(copies) - copies, copies)
        found = self.ids[np.repeat(self.starts[place], copies) + nth]
        query, exact = np.repeat(query, copies), np.repeat(exact, copies)
        others = found != ids[query]
        query, found, exact = query[others], found[others], exact[others]
        order = np.lexsort((found, -exact, query))
        query, found, exact = query[order], found[order], exact[order]
        best = np.arange(len(query)) - np.searchsorted(query, query) < neighbours
        return query[best], found[best], exact[best]


def _searched(neighbours: int, factor: float):
    """Over rows in order of shard and part: a tree's rows, then the queries that search it."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at, rows, tree = None, [], None
        for batch in batches:
            group = np.stack([batch.column(i).to_numpy() for i in range(3)])
            cuts = [0, *(np.flatnonzero((np.diff(group) != 0).any(axis=0)) + 1).tolist(), batch.num_rows]
            for start, end in zip(cuts[:-1], cuts[1:], strict=True):
                part = batch.slice(start, end - start)
                if start == end:
                    continue
                shard, share, asks = group[:, start].tolist()
                if (shard, share) != at:
                    at, rows, tree = (shard, share), [], None
                if not asks:
                    rows.append(part)
                    continue
                if tree is None:
                    tree, rows = Tree(pa.Table.from_batches(rows)), []
                ids, vectors = part.column("vec_id").to_numpy(), matrix(part.column("vector"))
                for first in range(0, len(ids), BLOCK):
                    own = ids[first : first + BLOCK]
                    query, found, score = tree.search(own, vectors[first : first + BLOCK], neighbours, factor)
                    yield pa.RecordBatch.from_arrays([pa.array(own[query]), pa.array(found), pa.array(score)], ["query_id", "vec_id", "score"])

    return run


def nearest(index: DataFrame, queries: DataFrame, neighbours: int = NEIGHBOURS, factor: float = FACTOR) -> DataFrame:
    """The vectors of the index with the largest inner products with each query.

    ``queries`` has ``vec_id``, unique, and ``embedding``; rows that an index would leave out
    find nothing.  A vector with the query's own id is not its neighbour.  Returns
    ``query_id, rank, vec_id, score``, equal scores by rising ``vec_id``.
    """
    spark = index.sparkSession
    asked = usable_vectors(queries).where(F.exists("vector", lambda x: x != 0))
    shards = (index.agg(F.max("shard")).first()[0] or 0) + 1
    # With few shards, several tasks search the same one for different queries.
    shares = max(1, -(-2 * spark.sparkContext.defaultParallelism // shards))
    trees = index.select("shard", F.explode(F.sequence(F.lit(0), F.lit(shares - 1))).alias("share"), F.lit(0).alias("asks"),
                         "place", "vec_id", "vector", "node", "radius")
    asked = asked.select(F.explode(F.sequence(F.lit(0), F.lit(shards - 1))).alias("shard"),
                         F.pmod(F.xxhash64("vec_id"), F.lit(shares)).cast("int").alias("share"), F.lit(1).alias("asks"),
                         F.lit(0).alias("place"), "vec_id", "vector", F.lit(-1).alias("node"), F.lit(0.0).alias("radius"))
    rows = trees.union(asked).repartition("shard", "share").sortWithinPartitions("shard", "share", "asks", "place", "vec_id")
    found = rows.mapInArrow(_searched(neighbours, factor), "query_id long, vec_id long, score double")
    nearest_first = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = found.withColumn("rank", F.row_number().over(nearest_first)).where(F.col("rank") <= neighbours)
    return ranked.select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The nearest neighbours of one in twenty embeddings among all others."""
    vectors = spark.read.parquet(f"{tables_dir}/embeddings.parquet")
    return nearest(build_index(vectors), vectors.where("vec_id % 20 = 0"))

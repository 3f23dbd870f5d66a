"""Connected components of a large set of links, found by distributed rounds."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskline.llm.staging import staged


def _forest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Union-find over one partition's links; each node is linked to its smallest partner."""
    parent: dict[int, int] = {}

    def root(x: int) -> int:
        top = x
        while (up := parent.setdefault(top, top)) != top:
            top = up
        while parent[x] != top:
            parent[x], x = top, parent[x]
        return top

    for batch in batches:
        for a, b in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
            a, b = root(a), root(b)
            if a != b:
                parent[max(a, b)] = min(a, b)
    links = [(x, root(x)) for x in list(parent) if root(x) != x]
    yield pa.RecordBatch.from_pydict({
        "a": pa.array([x for x, _ in links], pa.int64()),
        "b": pa.array([y for _, y in links], pa.int64()),
    })


def components(links: DataFrame) -> DataFrame:
    """The component of every node that has a link.

    ``links`` has two integer columns, in either order, repeats allowed.
    Returns ``node, component`` with the component's smallest node.  Partitions
    first reduce their links to a forest by union-find; then rounds of
    star contraction join the forests until nothing changes.  A node with very
    many links is only met in joins and minimum aggregations, which spread.
    """
    a, b = links.columns
    links = links.select(F.col(a).cast("long").alias("a"), F.col(b).cast("long").alias("b"))
    links = staged(links.where("a != b").mapInArrow(_forest, "a long, b long").distinct(), "links")
    state = None
    while True:
        # Large star: partners above a node move to the smallest node near it.
        both = links.union(links.select("b", "a"))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
        stars = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        # Small star: a node and its smaller partners all move to the smallest of these.
        least = stars.groupBy("a").agg(F.min("b").alias("low"))
        stars = stars.join(least, "a").select(F.explode(F.array("a", "b")).alias("a"), F.col("low").alias("b"))
        links = staged(stars.where("a != b").distinct(), "links")
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
        state = now

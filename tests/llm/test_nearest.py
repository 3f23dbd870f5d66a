"""Neighbours from vantage-point trees against all inner products."""

from __future__ import annotations

import numpy as np
import pytest

from riskline.llm import nearest
from riskline.llm.nearest import build_index

SCHEMA = "vec_id long, embedding array<float>, label int, vector string"


def table(spark, vectors):
    rows = [(i, None if v is None else [None if x is None else float(x) for x in v], 0, "x") for i, v in enumerate(vectors)]
    return spark.createDataFrame(rows, SCHEMA).repartition(5)


def plain(vectors, queries, neighbours):
    found = {}
    for q in queries:
        scores = [(-float(np.dot(np.float64(vectors[q]), np.float64(v))), i) for i, v in enumerate(vectors) if i != q]
        found[q] = [(i, -s) for s, i in sorted(scores)[:neighbours]]
    return found


def by_query(rows):
    out = {}
    for r in sorted(rows, key=lambda r: (r.query_id, r.rank)):
        out.setdefault(r.query_id, []).append((r.vec_id, r.score))
        assert r.rank == len(out[r.query_id])
    return out


def test_exact_search_equals_all_products(spark):
    rng = np.random.default_rng(3)
    # Whole numbers make products exact, so ties are true ties; a third of the rows are one vector.
    vectors = rng.integers(-3, 4, (2500, 6)).astype(float)
    vectors[~vectors.any(axis=1)] = 1
    vectors[rng.random(2500) < 0.33] = vectors[7]
    vectors = vectors.tolist()
    frame = table(spark, vectors)
    found = by_query(nearest.nearest(build_index(frame, 600), frame.where("vec_id % 20 = 0")).collect())
    assert found == plain(vectors, range(0, 2500, 20), 20)


def test_relaxed_search_finds_most(spark):
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(40, 16))
    vectors = (centres[rng.integers(0, 40, 4000)] + 0.3 * rng.normal(size=(4000, 16))).astype(np.float32).tolist()
    frame = table(spark, vectors)
    index = build_index(frame, 2000)
    truth = plain(vectors, range(0, 4000, 100), 20)
    found = by_query(nearest.nearest(index, frame.where("vec_id % 100 = 0"), factor=2.0).collect())
    shared = sum(len({i for i, _ in found[q]} & {i for i, _ in own}) for q, own in truth.items())
    assert shared >= 0.9 * 20 * len(truth)


def test_odd_vectors(spark):
    nan, inf = float("nan"), float("inf")
    vectors = [[1, 2], None, [0, 0], [nan, 1], [1, inf], [1, None], [], [1, 2, 3], [-1, 5], [3, 1]]
    frame = table(spark, vectors)
    frame = frame.union(frame)
    found = by_query(nearest.nearest(build_index(frame), table(spark, vectors)).collect())
    assert found == {0: [(8, 9.0), (9, 5.0)], 8: [(0, 9.0), (9, 2.0)], 9: [(0, 5.0), (8, 2.0)]}


@pytest.mark.parametrize("vectors", [[], [None], [[1.0, 0.0]]])
def test_nothing_to_find(spark, vectors):
    frame = table(spark, vectors)
    assert nearest.nearest(build_index(frame), frame).collect() == []

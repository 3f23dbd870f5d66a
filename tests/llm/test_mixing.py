"""Source targets against water filling by hand, and the laws of the mix."""

from __future__ import annotations

import random

import pytest

from riskline.llm.mixing import mixture
from tests.llm.corpus import ODD_TEXTS, documents, prose


def filled(sizes, weights=(5, 2, 1), repeats=3):
    """Targets by sharing the excess again until no source is above its limit."""
    names = sorted(sizes, key=lambda s: (s is None, s))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    capped, total = {}, sum(sizes.values())
    while True:
        free = [s for s in names if s not in capped]
        share = (total - sum(capped.values())) / sum(weight[s] for s in free) if free else 0
        over = [s for s in free if share * weight[s] > repeats * sizes[s]]
        if not over:
            return {**capped, **{s: share * weight[s] for s in free}}
        capped.update({s: repeats * sizes[s] for s in over})


def test_targets_and_taken_words(spark):
    rng = random.Random(5)
    sources = [rng.choice(["a", "a", "a", "b", "c", "d", None, "é"]) for _ in range(3000)]
    texts = [prose(rng, rng.randint(0, 60)) for _ in sources]
    docs = documents(spark, texts, sources).withColumnRenamed("n_chars", "size")
    rows = {r.doc_id: r for r in mixture(docs).collect()}
    sizes = {}
    for i, (text, source) in enumerate(zip(texts, sources, strict=True)):
        assert rows[i]["size"] == len(text.split())
        sizes[source] = sizes.get(source, 0) + len(text.split())
    taken = dict.fromkeys(sizes, 0)
    for i, source in enumerate(sources):
        assert rows[i].source_size == sizes[source]
        assert rows[i].target == pytest.approx(filled(sizes)[source])
        assert rows[i].taken in {k * rows[i]["size"] for k in range(4)}
        taken[source] += rows[i].taken
    for source, target in filled(sizes).items():
        assert taken[source] == pytest.approx(target, rel=0.03)
    again = {r.doc_id: r for r in mixture(docs.repartition(3)).collect()}
    assert again == rows


def test_odd_texts_and_empty_table(spark):
    rows = mixture(documents(spark, ODD_TEXTS, [None, "b"] + ["a"] * (len(ODD_TEXTS) - 2))).collect()
    assert len(rows) == len(ODD_TEXTS) and all(0 <= r.taken <= 3 * r["size"] for r in rows)
    assert all(r.target == 0 and r.taken == 0 for r in rows if r.source_size == 0)
    assert mixture(documents(spark, ["a"]).limit(0)).collect() == []

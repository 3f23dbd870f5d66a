"""Held-out accuracy of the quality classifier on made-up good and bad texts."""

from __future__ import annotations

import random

import pytest

from riskline.llm.quality import quality_scores
from tests.llm.corpus import ODD_TEXTS, documents, prose


def bad(rng, text):
    words = text.split(" ")
    return rng.choice([text.upper() + "!!", " ".join(w + "###" for w in words), " ".join(w for w in words for _ in range(6))])


def test_held_out_accuracy_and_odd_texts(spark):
    rng = random.Random(1)
    good = [i % 3 > 0 for i in range(600)]
    texts = [t if g else bad(rng, t) for g in good for t in [prose(rng, rng.randint(10, 60))]]
    labels = spark.createDataFrame([(i, int(g)) for i, g in enumerate(good) if i < 400] + [(450, None)], "doc_id long, quality int")
    docs = documents(spark, texts + ODD_TEXTS).withColumnRenamed("n_chars", "label")
    scores = {r.doc_id: r.score for r in quality_scores(docs, docs, labels).collect()}
    assert len(scores) == len(texts) + len(ODD_TEXTS) and all(0 <= s <= 1 for s in scores.values())
    assert sum((scores[i] >= 0.5) == good[i] for i in range(400, 600)) >= 195
    assert scores[600] == scores[601] == scores[602]


def test_no_documents_or_labels(spark):
    docs, labels = documents(spark, ["a", "b"]), spark.createDataFrame([], "doc_id long, quality int")
    assert quality_scores(docs.limit(0), docs, labels).collect() == []
    assert [r.score for r in quality_scores(docs, docs, labels).collect()] == pytest.approx([0.5, 0.5])

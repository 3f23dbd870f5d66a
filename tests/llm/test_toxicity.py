"""Held-out accuracy of the toxicity classifier on made-up texts, with disguised insults."""

from __future__ import annotations

import random

from riskline.llm.labelled import fitted
from riskline.llm.staging import prepared
from riskline.llm.toxicity import SAMPLE, toxicity_scores
from tests.llm.corpus import ODD_TEXTS, documents, prose

INSULTS = ["idiot", "moron", "worthless", "pathetic"]


def disguised(rng, word):
    at = rng.randint(2, len(word) - 2)
    return rng.choice([word.upper(), ".".join(word), word[:at] + rng.choice("xz*-") + word[at:], " ".join(word), word + "s!"])


def test_held_out_accuracy_and_odd_texts(spark):
    rng = random.Random(3)
    toxic = [i % 4 == 0 for i in range(800)]
    texts = []
    for i, bad in enumerate(toxic):
        words = prose(rng, rng.randint(5, 60)).split(" ")
        if bad:
            word = rng.choice(INSULTS)
            words.insert(rng.randrange(len(words)), word if i < 600 else disguised(rng, word))
        texts.append(" ".join(words))
    labels = spark.createDataFrame([(i, int(t)) for i, t in enumerate(toxic) if i < 600] + [(700, None)], "doc_id long, toxic int")
    docs = documents(spark, texts + ODD_TEXTS).withColumnRenamed("n_chars", "label")
    scores = {r.doc_id: r.score for r in toxicity_scores(docs, docs, labels).collect()}
    assert len(scores) == len(texts) + len(ODD_TEXTS) and all(0 <= s <= 1 for s in scores.values())
    found = [scores[i] >= 0.5 for i in range(600, 800)]
    assert sum(f for f, t in zip(found, toxic[600:], strict=True) if t) >= 45
    assert sum(f for f, t in zip(found, toxic[600:], strict=True) if not t) <= 3
    assert scores[800] == scores[801] == scores[802] < 0.5


def test_no_documents_or_one_kind_of_label(spark):
    docs, none = documents(spark, ["a", "b"]), spark.createDataFrame([], "doc_id long, toxic int")
    assert toxicity_scores(docs.limit(0), docs, none).collect() == []
    assert [r.score for r in toxicity_scores(docs, docs, none).collect()] == [0.5, 0.5]
    clean = spark.createDataFrame([(0, 0), (1, 0)], "doc_id long, toxic int")
    assert all(r.score < 0.1 for r in toxicity_scores(docs, docs, clean).collect())


def test_training_reads_many_labelled_texts(spark):
    docs = documents(prepared(spark), ["a"] * 20_001)
    labels = docs.selectExpr("doc_id", "doc_id % 2 AS toxic")
    assert fitted(docs, labels, "toxic", SAMPLE, lambda table: table.num_rows) == 20_000

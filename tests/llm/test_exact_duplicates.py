"""Exact duplicate groups against a dictionary of texts, and forced collisions."""

from __future__ import annotations

import hashlib

import numpy as np

from riskline.llm import exact_duplicates
from riskline.llm.exact_duplicates import exact_duplicate_groups, fingerprints, joined
from tests.llm.corpus import ODD_TEXTS, documents


def expected(texts):
    lowered = [(t or "").translate({c: c + 32 for c in range(65, 91)}) for t in texts]
    groups = {}
    for i, t in enumerate(lowered):
        groups.setdefault(t, []).append(i)
    return {i: (max(groups[t]), len(groups[t]), i == max(groups[t]), hashlib.sha256(t.encode()).hexdigest()) for i, t in enumerate(lowered)}


def test_groups_equal_a_dictionary_of_texts(spark):
    long = "long text " * 20_000
    texts = ODD_TEXTS + [long, long.upper(), long[:-1] + "!", "É", "é"] + ["hot copy"] * 700
    docs = documents(spark, texts).withColumnsRenamed({"source": "mark", "lang": "keep_id"})
    found = {r[0]: tuple(r)[1:] for r in exact_duplicate_groups(docs).collect()}
    assert found == expected(texts)


def test_pieces_combine_to_the_whole():
    text = np.random.default_rng(1).integers(0, 256, 300_000).astype(np.uint8)
    whole = fingerprints(text, np.array([0, len(text)]))[0]
    for cut in (1, 65_536, 200_001):
        left, right = fingerprints(text, np.array([0, cut, len(text)]))
        assert joined(left, right, len(text) - cut) == whole


def test_texts_with_colliding_fingerprints_stay_apart(spark):
    texts = ["aa", "bb", "aa", "cc", "bb", "dd"]
    docs = documents(spark, texts)
    marks = docs.selectExpr("doc_id", "5L keep_id", "6L group_size")
    assert sorted(r[0] for r in exact_duplicates._unequal(docs.select("doc_id", "text"), marks).collect()) == [0, 1, 2, 3, 4]


def test_empty_table(spark):
    assert exact_duplicate_groups(documents(spark, ["a"]).limit(0)).collect() == []

"""Near-duplicate groups against comparing every pair of texts."""

from __future__ import annotations

import random

import numpy as np
import pytest

from riskline.llm.near_duplicates import SLOTS, near_duplicate_groups, superminhash
from tests.llm.corpus import ODD_TEXTS, documents, edited, prose


def shingles(text, width):
    words = (text or "").translate({c: c + 32 for c in range(65, 91)}).encode().split()
    return {tuple(words[i : i + width]) for i in range(max(1, len(words) - width + 1))} if words else set()


def brute_force(texts, width, percent):
    sets = [shingles(t, width) for t in texts]
    group = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j in range(i):
            if a and sets[j] and 100 * len(a & sets[j]) >= percent * len(a | sets[j]) and group[i] != group[j]:
                old, new = max(group[i], group[j]), min(group[i], group[j])
                group = [new if g == old else g for g in group]
    return {i: (len(sets[i]), g, g == i) for i, g in enumerate(group)}


@pytest.mark.parametrize("width", [4, 5])
def test_groups_equal_brute_force(spark, width):
    rng = random.Random(width)
    texts = list(ODD_TEXTS)
    for _ in range(12):
        base = prose(rng, rng.choice([8, 40, 150]))
        texts += [base, base.upper(), edited(rng, base, 1), edited(rng, base, 2), edited(rng, base, 3), edited(rng, base, 6)]
    star = prose(rng, 300)  # copies near the original, but less so to each other
    texts += [star] + [edited(rng, star, 6 + k % 3) for k in range(60)]
    docs = documents(spark, texts).withColumnRenamed("n_chars", "component")
    found = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_duplicate_groups(docs, width).collect()}
    assert found == brute_force(texts, width, 80)


def test_empty_table(spark):
    assert near_duplicate_groups(documents(spark, ["a"]).limit(0)).collect() == []


def test_signatures_estimate_similarity_with_less_variance_than_independent_ranks():
    rng = np.random.default_rng(3)
    errors = []
    for _ in range(300):
        values = rng.integers(0, 2**63, 120, dtype=np.uint64)
        a, b = superminhash([values[:90], values[30:]])
        errors.append((a == b).mean() - 0.5)
    assert abs(np.mean(errors)) < 0.01
    assert np.var(errors) < 0.9 * 0.25 / SLOTS

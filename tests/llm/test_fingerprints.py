"""Fingerprints of edited texts, and the order in which documents follow each other."""

from __future__ import annotations

import hashlib
import random
from statistics import mean

import numpy as np
import pyarrow as pa
import pytest

from riskline.llm import fingerprints
from riskline.llm.fingerprints import edit_resistance, likeness
from riskline.llm.text import shingle_sets
from tests.llm.corpus import ODD_TEXTS, documents, prose


def _terms(text):
    return next(shingle_sets(pa.array([text], pa.string()), 1))


def fingerprint(terms, lexicon):
    return next(fingerprints.fingerprints([terms], lexicon))


def _plain_agreement(one, other):
    """Which terms each random subset keeps of two sets, compared as sets."""
    share = 1
    while share < max(len(one), len(other)):
        share *= 2
    equal = telling = 0
    for factor in fingerprints._FACTORS.tolist():
        kept = []
        for terms in (one, other):
            draws = {t: t * factor % 2**64 for t in terms}
            kept.append({t for t, d in draws.items() if (d ^ d >> 32) * share < 2**64})
        telling += bool(kept[0] | kept[1])
        equal += bool(kept[0]) and kept[0] == kept[1]
    return equal / telling if telling else 0.0


def _plain_likeness(one, other, lexicon):
    if not one or not other:
        return float(one == other)
    weight = min(len(one & lexicon), len(other & lexicon))
    told = weight * _plain_agreement(one & lexicon, other & lexicon) + 8 * _plain_agreement(one, other)
    return told / (weight + 8)


def test_likeness_equals_comparing_the_kept_terms():
    rng = random.Random(5)
    texts = ["", "a", "a b", *(prose(rng, n) for n in (1, 3, 7, 9, 30, 200, 900))]
    texts += [t + " " + prose(rng, n) for t in texts for n in (1, 5, 60)]
    sets = [_terms(t) for t in texts]
    every = np.unique(np.concatenate(sets))
    for lexicon in (every[::2], every[:0]):
        marks = list(fingerprints.fingerprints(sets, lexicon))
        assert marks == [fingerprint(s, lexicon) for s in sets]
        held = set(lexicon.tolist())
        for i in range(len(texts)):
            for j in range(i):
                plain = _plain_likeness(set(sets[i].tolist()), set(sets[j].tolist()), held)
                # Hashes of 12 bits: now and then, one of the 64 is equal by chance.
                assert likeness(marks[i], marks[j]) == pytest.approx(plain, abs=0.04), (texts[i], texts[j])


def test_texts_of_different_lengths_are_compared():
    terms = _terms("one two three four five six seven eight nine")
    few, all_terms = fingerprint(terms[:4], terms), fingerprint(terms, terms)
    assert 0.2 < likeness(few, all_terms) < 0.7
    # Seven lexicon terms against eight, beside twenty other words that both texts have.
    rest = _terms(" ".join(f"word{i}" for i in range(20)))
    one, other = (fingerprint(np.sort(np.append(terms[:n], rest)), terms) for n in (7, 8))
    assert likeness(one, other) > 0.6


def test_very_many_terms_are_drawn_in_portions(monkeypatch):
    terms = _terms(" ".join(f"w{i}" for i in range(500)))
    whole = fingerprint(terms, terms[::3])
    monkeypatch.setattr(fingerprints, "_TERMS_AT_ONCE", 7)
    assert fingerprint(terms, terms[::3]) == whole


def test_edited_texts_and_likeness(spark):
    rng = random.Random(8)
    texts = [*ODD_TEXTS, *(prose(rng, rng.choice([20, 100, 400])) for _ in range(300))]
    texts += texts[-20:]
    docs = documents(spark, texts).withColumnRenamed("lang", "part")
    rows = {r.doc_id: r for r in edit_resistance(docs).collect()}
    assert len(rows) == len(texts)
    for i, text in enumerate(texts):
        text, following = text or "", texts[i - 1] or ""
        cut = len(text) // 3
        assert rows[i].n_chars == len(text)
        assert rows[i].edited_sha256 == hashlib.sha256((text[: len(text) - cut] + following[:cut]).encode()).hexdigest()
        assert 0 <= rows[i].near_next <= 1 and 0 <= rows[i].near_edited <= 1
    for i in range(20):
        assert rows[len(texts) - 1 - i].fingerprint == rows[len(texts) - 21 - i].fingerprint
    made = [rows[i] for i in range(len(ODD_TEXTS), len(texts))]
    assert mean(r.near_edited for r in made) > 0.3
    assert mean(r.near_next for r in made) < 0.1
    assert mean(r.near_edited > r.near_next for r in made) > 0.97


def test_one_document_follows_itself(spark):
    (row,) = edit_resistance(documents(spark, ["one two three"])).collect()
    assert row.near_next == 1 and row.edited_sha256 == hashlib.sha256(b"one two tone ").hexdigest()


def test_empty_table(spark):
    assert edit_resistance(documents(spark, ["a"]).limit(0)).collect() == []

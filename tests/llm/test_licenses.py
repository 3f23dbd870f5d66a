"""Licence mentions against a plain scan of every word position and block."""

from __future__ import annotations

import random
import re

import pytest

from riskline.llm.licenses import PHRASES, TEMPLATES, THRESHOLD, license_mentions
from tests.llm.corpus import ODD_TEXTS, documents, prose


def expected(text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate({c: c + 32 for c in range(65, 91)}))
    places, base, best, more, matches = [], set(), 0.0, set(), []
    for label, phrase in PHRASES.items():
        parts = phrase.split()
        at = [i for i in range(len(words)) if words[i : i + len(parts)] == parts]
        places += at
        base |= {label} if at else set()
    for label, template in TEMPLATES:
        own, width = set(template.split()), len(template.split())
        for k in range(0, len(words), width):
            share = len(own & set(words[k : k + 2 * width])) / len(own)
            if share >= THRESHOLD:
                more.add(label)
                best = max(best, share)
                matches.append((label, k, min(k + 2 * width, len(words)) - 1, share))
    score = 1.0 if places else best
    return len(words), len(places), min(places, default=None), max(places, default=None), ",".join(sorted(base)), ",".join(sorted(base | more)), pytest.approx(score), sorted(matches)


def test_mentions_equal_a_plain_scan(spark):
    rng = random.Random(2)
    lines = [t for _, t in TEMPLATES] + list(PHRASES.values()) + ["Released under the MIT License.", "CC-BY-NC 4.0", "under the mit license under the mit license"]
    texts = list(ODD_TEXTS) + lines
    for _ in range(80):
        words = (prose(rng, rng.randint(0, 30)) + " " + rng.choice(lines) + " " + prose(rng, rng.randint(0, 30))).split(" ")
        for _ in range(rng.randint(0, 3)):
            words[rng.randrange(len(words))] = rng.choice(["mit", "the", "MIT,", "É", "license"])
        texts.append(" ".join(words))
    docs = documents(spark, texts).withColumnRenamed("lang", "words")
    rows = {r[0]: tuple(r)[1:] for r in license_mentions(docs).collect()}
    for i, text in enumerate(texts):
        assert rows[i] == expected(text), text


def test_every_notice_of_a_text_is_found(spark):
    notice = dict(TEMPLATES[4:5])["gpl-3"]
    size = len(notice.split())
    text = " ".join([notice, *["filler"] * 5 * size, notice, *["filler"] * 5 * size, notice])
    (row,) = license_mentions(documents(spark, [text])).collect()
    for start in (0, 6 * size, 12 * size):
        assert any(m.label == "gpl-3" and m.first_word <= start and m.last_word >= start + size - 1 for m in row.matches)
    assert not any(2 * size <= m.first_word and m.last_word < 6 * size for m in row.matches)


def test_edited_notice_is_found_at_every_start(spark):
    # The longest template repeats words; four of its words are replaced here.
    notice = max((t for _, t in TEMPLATES), key=lambda t: len(t.split()) - len(set(t.split()))).split()
    distinct = [w for w in dict.fromkeys(notice) if notice.count(w) == 1]
    edited = ["changed" if w in distinct[1:5] else w for w in notice]
    assert len(set(edited) & set(notice)) / len(set(notice)) >= THRESHOLD
    starts = range(2 * len(notice) + 1)
    texts = [" ".join(["filler"] * start + edited + ["filler"] * 50) for start in starts]
    rows = {r.doc_id: r.matches for r in license_mentions(documents(spark, texts)).collect()}
    for start in starts:
        assert any(m.first_word <= start and m.last_word >= start + len(notice) - 1 for m in rows[start]), start


def test_empty_table(spark):
    assert license_mentions(documents(spark, ["a"]).limit(0)).collect() == []

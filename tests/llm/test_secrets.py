"""Secrets against plain regular expressions, and held-out random strings.

All credentials in this file are made up for the tests.
"""

from __future__ import annotations

import hashlib
import random
import re
import string

import pytest

from riskline.llm.secrets import ALPHABET, EVIDENCE, evidence, find_secrets
from tests.llm.corpus import ODD_TEXTS, documents, prose

FORMS = [
    ("assign", r"""(?i:(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+))""", 2, 12),
    ("access", r"AKIA[A-Z0-9]+", 0, 18),
    ("hex", r"[0-9a-f]+", 0, 16),
]


def expected(text):
    spans, counts = [], []
    for order, (kind, form, group, least) in enumerate(FORMS):
        found = [m for m in re.finditer(form, text or "") if len(m[group]) >= least]
        counts.append(len(found))
        spans += [(m.start(), order, f"{kind}:{m.start()}:{m.end()}") for m in found]
    listed = [s for _, _, s in sorted(spans)]
    return *counts, hashlib.sha256(",".join(listed).encode()).hexdigest(), listed


def key(rng, alphabet, length):
    return "".join(rng.choice(alphabet) for _ in range(length))


def test_known_forms_and_random_strings(spark):
    rng = random.Random(4)
    made, plain = [], []
    for i in range(300):
        before, after = "é" * (i % 3) + prose(rng, 40), prose(rng, 40)
        hexes, mixed = key(rng, "0123456789abcdef", rng.choice([15, 16, 40])), key(rng, string.ascii_letters + string.digits, 32)
        form = [f'TOKEN = "{hexes}"', f"api_key:{mixed}", f"AKIA{hexes.upper()}", hexes, f"passwd=short {mixed}", "secret = tooshort", f"({mixed})"][i % 7]
        after += " the configuration file_name of international suffix_form localization"
        made.append(f"{before} {form} {after}")
        plain.append(before + " " + after + " configuration_file_name_suffix internationalization")
    texts = [*ODD_TEXTS, *made, *plain]
    docs = documents(spark, texts).withColumnRenamed("source", "spans")
    rows = {r.doc_id: r for r in find_secrets(docs).collect()}
    hits = 0
    for i, text in enumerate(texts):
        *counts, digest, listed = expected(text)
        row = rows[i]
        assert [row.n_assign, row.n_access, row.n_hex] == counts
        assert row.base_sha256 == digest
        spans = [s for s in row.spans.split(",") if s]
        assert [s for s in spans if not s.startswith("random")] == listed
        extra = [s.split(":") for s in spans if s.startswith("random")]
        if i >= len(ODD_TEXTS) + len(made):
            assert not extra, text
        hits += any(len(text[int(a) : int(b)]) == 32 for _, a, b in extra)
    assert hits >= 0.95 * 2 * (300 // 7)


def test_random_strings_equal_a_plain_search(spark):
    rng = random.Random(9)
    alphabets = [string.ascii_letters + string.digits, string.ascii_lowercase, "0123456789abcdef"]
    parts = [lambda: prose(rng, 5), lambda: key(rng, rng.choice(alphabets), rng.randint(12, 40)), lambda: "token: " + key(rng, alphabets[0], 14) + ".x",
             lambda: "internationalization_of_names", lambda: "é日", lambda: "AKIA" + key(rng, string.ascii_uppercase, 16)]
    texts = [*ODD_TEXTS, *(" ".join(rng.choice(parts)() for _ in range(rng.randint(1, 60))) for _ in range(150))]
    docs = documents(spark, texts)
    ratio = evidence(docs)

    def plain(value):
        codes = [ALPHABET.find(c.encode()) for c in value]
        return sum(ratio[a, b] for a, b in zip(codes, codes[1:]) if a >= 0 and b >= 0)

    listed = 0
    for row in find_secrets(docs).collect():
        text = texts[row.doc_id] or ""
        base = [s.split(":") for s in expected(text)[-1]]
        want = {}
        for m in re.finditer("[A-Za-z0-9+/_=-]{16,}", text):
            if plain(m[0]) >= EVIDENCE and not any(int(a) < m.end() and m.start() < int(b) for _, a, b in base):
                want[f"random:{m.start()}:{m.end()}"] = plain(m[0])
        found = dict(zip([s for s in row.spans.split(",") if s], row.evidence, strict=True))
        assert {s: e for s, e in found.items() if s.startswith("random")} == pytest.approx(want)
        for span, e in found.items():
            kind, a, b = span.split(":")
            value = text[int(a) : int(b)]
            assert e == pytest.approx(plain(re.search(FORMS[0][1], value)[2] if kind == "assign" else value))
        listed += len(want)
    assert listed > 100


def test_empty_table(spark):
    assert find_secrets(documents(spark, ["a"]).limit(0)).collect() == []

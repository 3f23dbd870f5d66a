"""Small made-up corpora for the tests of text operators."""

from __future__ import annotations

import random

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def documents(spark, texts, sources=None):
    """A documents table with one row per text, ids counting from 0."""
    sources = sources or ["web"] * len(texts)
    rows = [(i, t, "en", s, None if t is None else len(t)) for i, (t, s) in enumerate(zip(texts, sources, strict=True))]
    return spark.createDataFrame(rows, SCHEMA).repartition(5)


def prose(rng: random.Random, words: int) -> str:
    return " ".join("".join(rng.choice(["ba", "ko", "ri", "tu", "len", "sha"]) for _ in range(rng.randint(1, 4))) for _ in range(words))


def edited(rng: random.Random, text: str, changes: int) -> str:
    words = text.split(" ")
    for _ in range(changes):
        words[rng.randrange(len(words))] = prose(rng, 1) + "x"
    return " ".join(words)


# Texts that are missing, empty, blank, tiny, repeated, not ASCII or very long.
ODD_TEXTS = [None, "", " \t\n", "a", "A", "a", "É é ß", "word " * 5000, "x" * 100_000, "tie tie", "TIE tie", "\x00\x01", "漢字 かな 🙂"]

"""Licence statements in texts, by an exact set-similarity join with templates.

A text block matches a template when it holds enough of the template's distinct
words.  Template words are ordered by how many documents hold them, rarest
first: a matching block must hold one of the first few (the prefix) and must have
enough words (the length).  As a block counts with all its words, wherever they stand, the
position of its first shared word in the template bounds the overlap, which is what
the prefix tests.  Only blocks that pass are compared.  Every block that
matches is returned, so several statements in one text are all found.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Phrases whose words in a row name a licence.
PHRASES = {
    "mit": "under the mit license",
    "apache-2": "apache license version 2",
    "cc-by-nc": "cc by nc",
}

# Statements and grants by which works usually name their licence.
TEMPLATES = [
    ("mit", "released under the mit license"),
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files"),
    ("apache-2", "licensed under the apache license version 2 0"),
    ("cc-by-nc", "licensed under cc by nc 4 0"),
    ("gpl-3", "licensed under the gnu general public license version 3"),
    ("gpl-3", "this program is free software you can redistribute it and or modify it under the terms of the gnu general public license version 3"),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted"),
]

THRESHOLD = 0.8

MATCHES = "array<struct<label: string, first_word: bigint, last_word: bigint, containment: double>>"

SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def _with_words(docs: DataFrame) -> DataFrame:
    """``doc_id`` and the lower-cased words of each text; a one-row generator keeps them computed once."""
    text = F.translate(F.coalesce("text", F.lit("")), UPPER, LOWER)
    words = F.array_remove(F.split(text, SEPARATORS), "")
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.explode(F.array(words)).alias("words"))


def _literals(values: list[str]) -> Column:
    return F.array(*(F.lit(v) for v in values))


def _starts(phrase: str) -> Column:
    """Word positions (from 0) at which the phrase stands."""
    parts = phrase.split()

    def here(i: Column) -> Column:
        found = F.lit(True)
        for k, part in enumerate(parts):
            found = found & (F.get("words", i + k) == part)
        return found

    places = F.filter(F.sequence(F.lit(0), F.size("words") - len(parts)), here)
    whole = (F.size("words") >= len(parts)) & F.array_contains("words", parts[-1]) & F.array_contains("words", parts[0])
    return F.when(whole, places).otherwise(F.array().cast("array<int>"))


def _matches(label: str, template: list[str], width: int, threshold: float) -> Column:
    """All blocks that hold enough of the template's distinct words, which are given rarest first.

    Blocks are twice as long as the template's ``width`` words and half overlap, so any
    stretch of the template's length lies in one.
    """
    least = math.ceil(threshold * len(template))
    prefix = template[: len(template) - least + 1]

    def compared(k: Column) -> Column:
        block = F.slice("words", k * width + 1, F.lit(2 * width))
        # Without any word of the prefix, fewer than the least number can be shared.
        possible = F.arrays_overlap(block, _literals(prefix)) & (F.size(F.array_distinct(block)) >= least)
        return F.struct(
            F.lit(label).alias("label"),
            (k * width).cast("long").alias("first_word"),
            (F.least(k * width + 2 * width, F.size("words")) - 1).cast("long").alias("last_word"),
            F.when(possible, F.size(F.array_intersect(_literals(template), block)) / float(len(template))).alias("containment"),
        )

    blocks = F.sequence(F.lit(0), F.floor((F.size("words") - 1) / width).cast("int"))
    found = F.filter(F.transform(blocks, compared), lambda b: b["containment"] >= threshold)
    return F.when(F.arrays_overlap("words", _literals(prefix)), found).otherwise(F.array().cast(MATCHES))


def license_mentions(
    docs: DataFrame,
    phrases: dict[str, str] = PHRASES,
    templates: list[tuple[str, str]] = TEMPLATES,
    threshold: float = THRESHOLD,
) -> DataFrame:
    """Where and which licences each document names.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.  Words are runs
    of digits, letters and non-ASCII characters, ASCII letters lower-cased.  Returns
    ``doc_id, n_words, n_base`` (places where a phrase stands), ``first_word`` and
    ``last_word`` (the first and last such place, else null), ``base_labels``,
    ``labels`` (those of matching templates too; both sorted, comma-joined),
    ``score`` (1 with a phrase, else the best block's containment, 0 without a match)
    and ``matches``: every block that matches a template, with its ``label``,
    ``first_word``, ``last_word`` and ``containment``, in this order.  Neighbouring
    blocks overlap, so both may hold one statement.  Word positions count from 0.
    Null and empty texts have no words and no labels; rows with equal ids stay apart.
    """
    docs = _with_words(docs)
    known = sorted({w for _, t in templates for w in t.split()})
    counts = docs.select(F.explode(F.array_intersect("words", _literals(known))).alias("word")).groupBy("word").count()
    held = {r["word"]: r["count"] for r in counts.collect()}  # one row per template word at most
    ordered = [(label, sorted(set(text.split()), key=lambda w: (held.get(w, 0), w)), len(text.split())) for label, text in templates]

    places = {label: _starts(phrase) for label, phrase in phrases.items()}
    found = docs.select(
        "doc_id",
        F.size("words").cast("long").alias("n_words"),
        F.explode(F.array(F.struct(
            *(p.alias(label) for label, p in places.items()),
            F.array_sort(F.concat(*(_matches(*template, threshold) for template in ordered))).alias("matches"),
        ))).alias("found"),
    )
    starts = F.concat(*(F.col(f"found.`{label}`") for label in phrases))
    base = [F.when(F.size(f"found.`{label}`") > 0, label) for label in phrases]
    base = F.array_compact(F.array(*base))

    def text_of(labels: Column) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(labels)), ",")

    return found.select(
        "doc_id",
        "n_words",
        F.size(starts).cast("long").alias("n_base"),
        F.array_min(starts).cast("long").alias("first_word"),
        F.array_max(starts).cast("long").alias("last_word"),
        text_of(base).alias("base_labels"),
        text_of(F.concat(base, "found.matches.label")).alias("labels"),
        F.when(F.size(starts) > 0, 1.0).otherwise(F.coalesce(F.array_max("found.matches.containment"), F.lit(0.0))).alias("score"),
        "found.matches",
    )


def license_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence mentions in all documents."""
    return license_mentions(spark.read.parquet(f"{tables_dir}/documents.parquet"))

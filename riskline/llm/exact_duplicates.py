"""Exact duplicates by composable polynomial fingerprints and chunkwise comparison.

A text is read in pieces.  Each piece gets the value of a polynomial with its
bytes as coefficients, modulo two primes; pieces are joined by multiplying the
value so far with the base raised to the next piece's length.  Texts with equal
fingerprints are then compared piece by piece, so a collision cannot merge them.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskline.llm.staging import prepared, staged
from riskline.llm.text import LOWER, chunks

PRIMES = (2_147_483_647, 2_147_483_629)
BASES = (1_000_003, 998_244_353)
PIECE = 1 << 16
# Copies compared with one shared text in one group of rows.
COPIES = 256


def _powers(base: int, prime: int) -> np.ndarray:
    """The base's powers from PIECE - 1 down to 0."""
    out, have = np.ones(1, np.uint64), 1
    while have < PIECE:
        out, have = np.concatenate((out, out * np.uint64(pow(base, have, prime)) % np.uint64(prime))), have * 2
    return out[::-1].copy()


POWERS = [_powers(b, p) for b, p in zip(BASES, PRIMES, strict=True)]


def joined(left: tuple[int, ...], right: tuple[int, ...], right_length: int) -> tuple[int, ...]:
    """The fingerprint of two texts in a row, from theirs and the second one's length."""
    return tuple((x * pow(b, right_length, p) + y) % p for x, y, b, p in zip(left, right, BASES, PRIMES, strict=True))


def fingerprints(data: np.ndarray, offsets: np.ndarray) -> list[tuple[int, ...]]:
    """The fingerprint of every text; an empty one has zeros."""
    lengths = np.diff(offsets)
    counts = -(-lengths // PIECE)
    owner = np.repeat(np.arange(len(lengths)), counts)
    number = np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts)
    starts = offsets[:-1][owner] + number * PIECE
    sizes = np.minimum(PIECE, offsets[1:][owner] - starts)
    found = [(0,) * len(PRIMES)] * len(lengths)
    if not len(owner):
        return found
    exponent = PIECE - np.repeat(starts + sizes, sizes) + np.arange(len(data))
    # 2**16 products of a byte and a 31-bit power stay below 2**56.
    values = [np.add.reduceat((data + np.uint64(1)) * w[exponent], starts) % np.uint64(p) for w, p in zip(POWERS, PRIMES, strict=True)]
    for text, size, *value in zip(owner.tolist(), sizes.tolist(), *(v.tolist() for v in values), strict=True):
        found[text] = joined(found[text], tuple(value), size)
    return found


def _marks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        marks, lengths, digests = [], [], []
        for _, _, data, offsets in chunks(batch.column(1)):
            data = LOWER[data]
            marks += [a << 31 | b for a, b in fingerprints(data, offsets)]
            lengths += np.diff(offsets).tolist()
            raw = memoryview(data)
            digests += [hashlib.sha256(raw[a:b]).hexdigest() for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist(), strict=True)]
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(marks, pa.int64()), pa.array(lengths, pa.int64()), pa.array(digests, pa.string())], ["doc_id", "mark", "n_bytes", "text_sha256"])


def _pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, last, data, offsets in chunks(batch.column("text")):
            raw, rows = LOWER[data].tobytes(), []
            for row, a, b in zip(range(first, last), offsets[:-1].tolist(), offsets[1:].tolist(), strict=True):
                rows += [(row, k, raw[x : min(b, x + PIECE)]) for k, x in enumerate(range(a, b, PIECE))]
            kept = batch.select(["doc_id", "keep_id", "parts"]).take(pa.array([r[0] for r in rows], pa.int64()))
            yield pa.RecordBatch.from_arrays([*kept.columns, pa.array([r[1] for r in rows], pa.int64()), pa.array([r[2] for r in rows], pa.binary())], ["doc_id", "keep_id", "parts", "number", "piece"])


def _different(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Ids of texts with a piece unlike that of the text they should equal, whose row comes first."""
    lead = None
    for batch in batches:
        found = []
        for doc_id, keep_id, piece in zip(*(batch.column(n) for n in ("doc_id", "keep_id", "piece")), strict=True):
            if doc_id == keep_id:
                lead = piece
            elif piece != lead:
                found.append(doc_id.as_py())
        yield pa.RecordBatch.from_arrays([pa.array(found, pa.int64())], ["doc_id"])


def _unequal(docs: DataFrame, members: DataFrame) -> DataFrame:
    """Ids of members whose text differs from that of their ``keep_id``."""
    parts = F.ceil(F.col("group_size") / COPIES).cast("int")
    own = F.array(F.pmod(F.xxhash64("doc_id"), parts).cast("int"))
    every = F.sequence(F.lit(0), parts - 1)
    roles = members.select("doc_id", "keep_id", F.when(F.col("doc_id") == F.col("keep_id"), every).otherwise(own).alias("parts"))
    texts = docs.join(roles.hint("shuffle_hash"), "doc_id")
    pieces = texts.mapInArrow(_pieces, "doc_id long, keep_id long, parts array<int>, number long, piece binary")
    pieces = pieces.withColumn("part", F.explode("parts")).drop("parts").repartition("keep_id", "part", "number")
    ordered = pieces.sortWithinPartitions("keep_id", "part", "number", F.col("doc_id") != F.col("keep_id"))
    return ordered.mapInArrow(_different, "doc_id long").distinct()


def exact_duplicate_groups(docs: DataFrame) -> DataFrame:
    """Groups of documents with the same text after lower-casing ASCII letters.

    ``docs`` needs ``doc_id`` (unique) and ``text``; other columns are ignored, and
    a null text counts as empty.  Returns one row per document: ``doc_id``,
    ``keep_id`` (the group's largest id), ``group_size``, ``kept`` and
    ``text_sha256`` of the lower-cased text.
    """
    prepared(docs.sparkSession)
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    marks = staged(docs.mapInArrow(_marks, "doc_id long, mark long, n_bytes long, text_sha256 string"), "fingerprints")
    open_rows, settled = marks.select("doc_id", "mark", "n_bytes"), None
    while True:
        groups = open_rows.groupBy("mark", "n_bytes").agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
        members = open_rows.join(groups, ["mark", "n_bytes"])
        # An empty text has no piece, and equals every other one.
        unequal = staged(_unequal(docs, members.where("group_size > 1 and n_bytes > 0").drop("mark", "n_bytes")), "unequal")
        same = members.join(unequal, "doc_id", "left_anti").select("doc_id", "keep_id")
        settled = same if settled is None else settled.union(same)
        if unequal.isEmpty():
            break
        open_rows = open_rows.join(unequal, "doc_id", "left_semi")
    sizes = settled.groupBy("keep_id").agg(F.count("*").alias("group_size"))
    out = settled.join(sizes, "keep_id").join(marks.select("doc_id", "text_sha256"), "doc_id")
    return out.select("doc_id", "keep_id", "group_size", (F.col("doc_id") == F.col("keep_id")).alias("kept"), "text_sha256")


def exact_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of equal texts over all documents."""
    return exact_duplicate_groups(spark.read.parquet(f"{tables_dir}/documents.parquet"))

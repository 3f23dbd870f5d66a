"""Secrets in texts: known forms, and strings that look random.

Known forms are assignments to secret-like names, access key ids and long
hexadecimal strings.  Their values also train a first-order Markov model of random
strings; all other short words train one of ordinary identifiers.  Any further long
string is a secret when the first model explains it far better than the second.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskline.llm.staging import prepared
from riskline.llm.text import chunks, runs

KINDS = ("assign", "access", "hex", "random")
NAMES = (b"password", b"passwd", b"secret", b"token", b"apikey", b"api_key")
ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII
)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
LEAST = {"assign": 12, "access": 18, "hex": 16, "random": 16}

# Characters that keys and tokens are written with.
ALPHABET = b"ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_=-"
CODE = np.full(256, -1, np.int64)
CODE[list(ALPHABET)] = np.arange(len(ALPHABET))
HEX = np.zeros(256, bool)
HEX[list(b"0123456789abcdef")] = True

COLUMNS = {"n_assign": pa.int64(), "n_access": pa.int64(), "n_hex": pa.int64(), "base_sha256": pa.string(), "spans": pa.string(),
           "evidence": pa.list_(pa.float64())}

# Natural logarithm of the odds at which a string counts as random.
EVIDENCE = 20.0


def known_secrets(raw: bytes, hex_runs: list[tuple[int, int]]) -> list[tuple[int, int, int, int]]:
    """Spans of known forms as (start, kind, end, value start), in bytes of the text."""
    found = [(a, 2, b, a) for a, b in hex_runs]
    low = raw.lower()
    if any(name in low for name in NAMES):
        # One character for each byte, so that places are bytes.
        text = raw.decode("latin-1")
        found += [(m.start(), 0, m.end(), m.start(2)) for m in ASSIGN.finditer(text) if m.end(2) - m.start(2) >= LEAST["assign"]]
    if b"AKIA" in raw:
        text = raw.decode("latin-1")
        found += [(m.start(), 1, m.end(), m.start()) for m in ACCESS.finditer(text) if m.end() - m.start() >= LEAST["access"]]
    return sorted(found)


def _long_runs(member: np.ndarray, offsets: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs of at least ``least`` bytes, and how many of them stand before each text."""
    starts, ends = runs(member, offsets)
    long = ends - starts >= least
    starts, ends = starts[long], ends[long]
    return starts, ends, np.searchsorted(starts, offsets, "left")


def _each_text(column: pa.Array) -> Iterator[tuple]:
    """Per chunk of texts: bytes, offsets, and the known secrets of each text, in bytes of the chunk."""
    for _, _, data, offsets in chunks(column):
        starts, ends, before = _long_runs(HEX[data], offsets, LEAST["hex"])
        raw, known = data.tobytes(), []
        for i, (a, b) in enumerate(zip(offsets[:-1].tolist(), offsets[1:].tolist(), strict=True)):
            own = slice(before[i], before[i + 1])
            hexes = list(zip((starts[own] - a).tolist(), (ends[own] - a).tolist(), strict=True))
            known.append([(s + a, kind, e + a, v + a) for s, kind, e, v in known_secrets(raw[a:b], hexes)])
        yield data, offsets, raw, known


def _transitions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How often a character follows another, in secrets (1) and elsewhere (0)."""
    size = len(ALPHABET) ** 2
    counts = np.zeros(2 * size, np.int64)
    for batch in batches:
        for data, offsets, _, known in _each_text(batch.column(0)):
            code = CODE[data]
            secret = np.zeros(len(data), bool)
            for spans in known:
                for _, _, end, value in spans:
                    secret[value:end] = True
            pair = code[:-1] * len(ALPHABET) + code[1:]
            pair[(code[:-1] < 0) | (code[1:] < 0) | (secret[:-1] != secret[1:])] = -1
            cuts = offsets[(offsets > 0) & (offsets < len(data))] - 1
            pair[cuts] = -1
            # Other long strings may be secrets of unknown form: neither label fits.
            doubtful = np.zeros(len(data) + 1, np.int8)
            starts, ends, _ = _long_runs(code >= 0, offsets, LEAST["random"])
            doubtful[starts] += 1
            doubtful[ends] -= 1
            pair[(np.cumsum(doubtful[1:-1], dtype=np.int8) > 0) & ~secret[1:]] = -1
            good = pair >= 0
            counts += np.bincount(pair[good] + size * secret[1:][good], minlength=2 * size)
    seen = np.flatnonzero(counts)
    yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(counts[seen])], ["pair", "count"])


def evidence(docs: DataFrame) -> np.ndarray:
    """Log-likelihood ratio of every pair of characters: random string against ordinary identifier.

    Counts come from all documents.  Random strings also get one imagined count for
    each pair, as any character may follow any other in them.
    """
    rows = docs.select("text").mapInArrow(_transitions, "pair long, count long").groupBy("pair").agg(F.sum("count").alias("count"))
    size = len(ALPHABET)
    counts = np.zeros(2 * size * size)
    for row in rows.collect():  # at most two rows per pair of characters
        counts[row["pair"]] = row["count"]
    ordinary, secret = counts.reshape(2, size, size)
    # Known secrets are mostly hexadecimal; other alphabets keep half of the weight.
    secret = 0.5 * (secret + 0.01) / (secret + 0.01).sum(axis=1, keepdims=True) + 0.5 / size
    # After a character that ordinary words hardly use, their overall frequencies decide.
    overall = (ordinary.sum(axis=0) + 0.5) / (ordinary.sum() + 0.5 * size)
    ordinary = (ordinary + 2 * overall) / (ordinary.sum(axis=1, keepdims=True) + 2)
    return np.log(secret) - np.log(ordinary)


def _spans(ratio: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for data, offsets, _, known in _each_text(batch.column("text")):
                code = CODE[data]
                starts, ends, before = _long_runs(code >= 0, offsets, LEAST["random"])
                # Places count code points: the bytes before, less those that continue one.
                points = np.append(0, np.cumsum((data & 0xC0) != 0x80))
                taken = np.zeros(len(data), bool)
                for i, base in enumerate(known):
                    for start, _, end, _ in base:
                        taken[start:end] = True
                    spans = [(*span, _evidence(ratio, code[span[3] : span[2]])) for span in base]
                    for s, e in zip(starts[before[i] : before[i + 1]].tolist(), ends[before[i] : before[i + 1]].tolist(), strict=True):
                        found = _evidence(ratio, code[s:e])
                        if found >= EVIDENCE and not taken[s:e].any():
                            spans.append((s, 3, e, s, found))
                    rows.append(_row(points, int(points[offsets[i]]), base, sorted(spans)))
            columns = [pa.array(c, t) for c, t in zip(zip(*rows, strict=True), COLUMNS.values(), strict=True)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *columns], ["doc_id", *COLUMNS])

    return run


def _evidence(ratio: np.ndarray, code: np.ndarray) -> float:
    """Log-likelihood ratio of a string; pairs with a character outside the alphabet say nothing."""
    first, second = code[:-1], code[1:]
    known = (first >= 0) & (second >= 0)
    return float(ratio[first[known], second[known]].sum())


def _row(points: np.ndarray, start: int, base: list[tuple], spans: list[tuple]) -> tuple:
    def written(found: list[tuple]) -> str:
        return ",".join(f"{KINDS[span[1]]}:{points[span[0]] - start}:{points[span[2]] - start}" for span in found)

    counts = [sum(kind == k for _, kind, _, _ in base) for k in range(3)]
    return *counts, hashlib.sha256(written(base).encode()).hexdigest(), written(spans), [span[4] for span in spans]


def find_secrets(docs: DataFrame) -> DataFrame:
    """Secrets in every document.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.  Returns
    ``doc_id``, the number of spans of each known form (``n_assign, n_access, n_hex``),
    ``base_sha256`` of their list, ``spans``, the list with random strings added:
    ``kind:start:end`` in code points, by start, comma-joined, and ``evidence``: for each
    of these spans, the log-likelihood ratio of its value as a random string against an
    ordinary identifier.  Null and empty texts have none; rows with equal ids stay apart.
    """
    prepared(docs.sparkSession)
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    schema = "doc_id long, n_assign long, n_access long, n_hex long, base_sha256 string, spans string, evidence array<double>"
    return docs.mapInArrow(_spans(evidence(docs)), schema)


def secret_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets in all documents."""
    return find_secrets(spark.read.parquet(f"{tables_dir}/documents.parquet"))

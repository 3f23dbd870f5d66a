"""I-Match fingerprints: hashes of a document's mid-frequency terms under random lexicons.

Terms outside a band of document frequency are left out: rare ones are noise, common
ones say nothing.  Each of many random lexicon subsets keeps a few of a document's
sorted distinct terms and hashes them, so an edit changes only the hashes of subsets
that hold an edited term, and the share of equal hashes tells how alike two texts are.

Short texts may hold few lexicon terms or none.  So a fingerprint also has the hashes
under subsets of all words, and these count the more, the fewer lexicon terms there are.
"""

from __future__ import annotations

import hashlib
from base64 import b64decode, b64encode
from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskline.llm.staging import prepared
from riskline.llm.text import mix, shingle_sets

# Shares of all documents that a lexicon term is in.  With t distinct terms in the
# mean document, at most t / BAND[0] terms can reach the lower end.
BAND = (0.001, 0.2)
SUBSETS = 64
# The hashes of all words weigh as much as those of so many lexicon terms.
ALL_WORDS_WEIGHT = 8

_FACTORS = mix(np.arange(1, SUBSETS + 1, dtype=np.uint64)) | np.uint64(1)
_TERMS_AT_ONCE = 8_000
_MOST = np.uint64(2**64 - 1)


def _levels(terms: np.ndarray) -> np.ndarray:
    """Subsets of one term in 2**level keep about one of so many terms."""
    return np.frexp(np.maximum(terms - 1, 0).astype(np.float64))[1]


def _depths(drawn: np.ndarray) -> np.ndarray:
    """The highest level at which a subset still keeps a term: leading zeros of its draw."""
    return 53 - np.frexp((drawn >> np.uint64(11)).astype(np.float64))[1]


def _hashes(drawn: np.ndarray, subsets: np.ndarray, sides: np.ndarray, count: int) -> list[str]:
    """Per side, for each subset and each level where it loses a term: the hash of the terms it keeps there.

    Three bytes each: subset (6 bits), level (6), hash (12); by subset, highest level first.
    """
    keys = (sides * 64 + subsets) * 64 + 63 - _depths(drawn)
    order = np.argsort(keys)
    keys, sums = keys[order], np.cumsum(mix(drawn[order]), dtype=np.uint64)
    last = np.flatnonzero(np.diff(keys, append=-1))
    before = np.append(np.uint64(0), sums)[np.searchsorted(keys, keys[last] >> 6 << 6)]
    keys, marks = keys[last], (mix(sums[last] - before) >> np.uint64(52)).astype(np.int64)
    packed = ((keys >> 6 & 63) << 18 | (63 - (keys & 63)) << 12 | marks).astype(">u4")
    data = packed.view(np.uint8).reshape(-1, 4)[:, 1:].tobytes()
    ends = (3 * np.searchsorted(keys >> 12, np.arange(count + 1))).tolist()
    return [b64encode(data[a:b]).decode() for a, b in pairwise(ends)]


def _together(sets: list[np.ndarray], lexicon: np.ndarray) -> list[str]:
    terms, sizes = np.concatenate(sets), np.array([len(s) for s in sets])
    text = np.repeat(np.arange(len(sets)), sizes)
    held = np.zeros(len(terms), bool)
    if len(lexicon):
        held = lexicon[np.minimum(np.searchsorted(lexicon, terms), len(lexicon) - 1)] == terms
    known = np.bincount(text[held], minlength=len(sets))
    limits = _MOST >> _levels(sizes).astype(np.uint64)
    widest = np.where(held, (_MOST >> _levels(known).astype(np.uint64))[text], limits[text])
    kept = []
    for k in range(0, len(terms), _TERMS_AT_ONCE):
        drawn = terms[k : k + _TERMS_AT_ONCE, None] * _FACTORS
        drawn ^= drawn >> np.uint64(32)
        rows, subsets = np.nonzero(drawn <= widest[k : k + _TERMS_AT_ONCE, None])
        kept.append((drawn[rows, subsets], subsets, rows + k))
    if not kept:
        return [""] * len(sets)
    drawn, subsets, rows = (np.concatenate(part) for part in zip(*kept, strict=True))
    inside, every = np.flatnonzero(held[rows]), np.flatnonzero(drawn <= limits[text[rows]])
    both = np.concatenate((inside, every))
    sides = 2 * text[rows[both]] + np.repeat([0, 1], [len(inside), len(every)])
    hashes = _hashes(drawn[both], subsets[both], sides, 2 * len(sets))
    told = zip(known.tolist(), hashes[::2], sizes.tolist(), hashes[1::2], strict=True)
    return [f"{k}.{few}.{n}.{all_words}" if n else "" for k, few, n, all_words in told]


def fingerprints(sets: Iterable[np.ndarray], lexicon: np.ndarray) -> Iterator[str]:
    """Fingerprints of texts from the sorted distinct hashes of their terms; without terms, empty.

    Number of lexicon terms, their hashes under the random subsets, number of all
    terms, their hashes; separated by dots.
    """
    held, size = [], 0
    for terms in sets:
        held.append(terms)
        size += len(terms)
        if size >= _TERMS_AT_ONCE:
            yield from _together(held, lexicon)
            held, size = [], 0
    if held:
        yield from _together(held, lexicon)


def _at_level(hashes: str, level: int) -> np.ndarray:
    """The hash of each subset at a level, plus one; 0 where it keeps no term."""
    entries = np.frombuffer(b64decode(hashes), np.uint8).reshape(-1, 3).astype(np.int64)
    packed = entries[:, 0] << 16 | entries[:, 1] << 8 | entries[:, 2]
    packed = packed[(packed >> 12 & 63) >= level]
    out = np.zeros(SUBSETS, np.int64)
    out[packed >> 18] = (packed & 4095) + 1  # of several levels the last one stays, the lowest
    return out


def _agreement(terms: int, hashes: str, other_terms: int, other_hashes: str) -> float:
    """The share of equal hashes among the subsets that keep a term of either text."""
    level = max(max(terms, other_terms) - 1, 0).bit_length()
    one, other = _at_level(hashes, level), _at_level(other_hashes, level)
    telling = int(np.count_nonzero(one | other))
    return int(np.count_nonzero((one == other) & (one > 0))) / telling if telling else 0.0


def likeness(a: str, b: str) -> float:
    """How alike two texts are by their fingerprints, 0 to 1, whatever their lengths.

    The mean of two agreements: under subsets of the lexicon, weighted by the lexicon
    terms of the text with fewer of them, and under subsets of all words, with a
    fixed weight.
    """
    if a == b:
        return 1.0
    if not a or not b:
        return 0.0
    (known, hashes, terms, every), (known_b, hashes_b, terms_b, every_b) = a.split("."), b.split(".")
    weight = min(int(known), int(known_b))
    told = weight * _agreement(int(known), hashes, int(known_b), hashes_b) if weight else 0.0
    told += ALL_WORDS_WEIGHT * _agreement(int(terms), every, int(terms_b), every_b)
    return told / (weight + ALL_WORDS_WEIGHT)


def _term_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Documents of this partition for each term hash, and under 0 all of them."""
    terms, counts, held = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)], 0

    def merged() -> None:
        values, place = np.unique(np.concatenate(terms), return_inverse=True)
        total = np.bincount(place, np.concatenate(counts), len(values)).astype(np.int64)
        terms[:], counts[:] = [values], [total]

    for batch in batches:
        for own in shingle_sets(batch.column(0), 1):
            own = np.append(own, np.uint64(0))
            terms.append(own)
            counts.append(np.ones(len(own), np.int64))
            held += len(own)
            if held > 2_000_000:
                merged()
                held = 0
    merged()
    yield pa.RecordBatch.from_arrays([pa.array(terms[0].view(np.int64)), pa.array(counts[0])], ["term", "docs"])


def lexicon(docs: DataFrame, band: tuple[float, float] = BAND) -> np.ndarray:
    """Sorted hashes of the terms whose share of all documents lies in the band."""
    counts = docs.select("text").mapInArrow(_term_counts, "term long, docs long").groupBy("term").agg(F.sum("docs").alias("docs"))
    total = docs.count()
    held = counts.where(F.col("docs").between(band[0] * total, band[1] * total) & (F.col("term") != 0))
    return np.sort(held.select("term").toPandas()["term"].to_numpy(np.int64).view(np.uint64))


def _described(terms: np.ndarray):
    """Fingerprints of texts and of their edited versions; rows of a part come in order."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last = None
        for batch in batches:
            parts, ids, borrowed, texts = (batch.column(n).to_pylist() for n in ("part", "doc_id", "borrowed", "text"))
            marks = fingerprints(shingle_sets(batch.column("text"), 1), terms)
            rows, changed = [], []
            for now in zip(parts, ids, borrowed, texts, marks, strict=True):
                if last is not None and last[0] == now[0] and not last[2]:
                    text, following = last[3] or "", now[3] or ""
                    cut = len(text) // 3
                    changed.append(text[: len(text) - cut] + following[:cut])
                    rows.append((last[1], len(text), last[4], now[4]))
                last = now
            edits = list(fingerprints(shingle_sets(pa.array(changed, pa.large_string()), 1), terms))
            yield pa.RecordBatch.from_pydict({
                "doc_id": pa.array([r[0] for r in rows], pa.int64()),
                "n_chars": pa.array([r[1] for r in rows], pa.int64()),
                "edited_sha256": pa.array([hashlib.sha256(t.encode()).hexdigest() for t in changed], pa.string()),
                "fingerprint": pa.array([r[2] for r in rows], pa.string()),
                "edited_fingerprint": pa.array(edits, pa.string()),
                "near_edited": pa.array([likeness(r[2], e) for r, e in zip(rows, edits, strict=True)], pa.float64()),
                "near_next": pa.array([likeness(r[2], r[3]) for r in rows], pa.float64()),
            })

    return run


def _parts(bounds: np.ndarray, also: dict[int, int]):
    """The part of each id (highest ids first), and the part before it for ids that open one."""

    @F.pandas_udf("array<int>")
    def parts(ids: pd.Series) -> pd.Series:
        own = len(bounds) - np.searchsorted(bounds, ids.to_numpy(), "left")
        return pd.Series([[p, also[i]] if i in also else [p] for p, i in zip(own.tolist(), ids.tolist(), strict=True)])

    return parts


def edit_resistance(docs: DataFrame, band: tuple[float, float] = BAND) -> DataFrame:
    """Fingerprints of all texts, and how they stand an edit.

    ``docs`` needs ``doc_id`` (unique) and ``text``; other columns are ignored.  The
    edited text has its last third replaced by the beginning of the next document's,
    by descending id; the first follows the last.  Returns ``doc_id``, ``n_chars``,
    ``edited_sha256``, ``fingerprint``, ``edited_fingerprint``, ``near_edited`` and
    ``near_next`` (likeness to the edited text and to the next document, 0 to 1).
    Null texts count as empty; texts without words have the empty fingerprint.

    Ids are cut into ranges at approximate quantiles, each range is read in order,
    and the first text of the following range is lent to it: every text moves once.
    """
    spark = prepared(docs.sparkSession)
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    count = 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    shares = F.array(*(F.lit(k / count) for k in range(1, count)))
    bounds = docs.agg(F.percentile_approx("doc_id", shares, F.lit(100 * count)).alias("ids")).first()["ids"] or []
    bounds = np.unique(np.array(bounds, np.int64))
    part = _parts(bounds, {})("doc_id")[0]
    opening = {r["part"]: r["first"] for r in docs.groupBy(part.alias("part")).agg(F.max("doc_id").alias("first")).collect()}
    order = sorted(opening)  # one row per range
    also = {opening[p]: order[k - 1] for k, p in enumerate(order)}

    rows = docs.select("doc_id", "text", F.posexplode(_parts(bounds, also)("doc_id")).alias("borrowed", "part"))
    rows = rows.withColumn("borrowed", F.col("borrowed") > 0).repartition("part")
    rows = rows.sortWithinPartitions("part", "borrowed", F.col("doc_id").desc())
    terms = lexicon(docs, band)
    schema = "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double"
    return rows.mapInArrow(_described(terms), schema)


def document_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprints of all documents and of their edited texts."""
    return edit_resistance(spark.read.parquet(f"{tables_dir}/documents.parquet"))

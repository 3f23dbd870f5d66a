"""A quality classifier: logistic regression on hashed word n-grams.

Words count as they are and by their shape (``Aa``, ``a###``, ``0``), so that the model
also judges words it never met.  Weights are learned by following the regularised
leader, one document at a time; a score is a sparse dot product.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskline.llm.labelled import fitted, sigmoid
from riskline.llm.staging import prepared
from riskline.llm.text import LOWER, chunks, mix, word_hashes, words

BUCKETS = 2**18
SAMPLE = 20_000
PASSES = 3
RATE, SMOOTH, SPARSE, SHRINK = 0.5, 1.0, 0.02, 0.1

# Letters and digits by kind; punctuation stands for itself.
SHAPE = np.arange(256, dtype=np.uint8)
SHAPE[65:91], SHAPE[97:123], SHAPE[48:58], SHAPE[128:] = 65, 97, 48, 97


def grams(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of the n-grams that start at each word (a row each), and the words before each text."""
    starts, ends, before = words(data, offsets)
    plain = word_hashes(LOWER[data], starts, ends)
    shape = SHAPE[data]
    # One character for each stretch of the same kind.
    new = np.ones(len(data), bool)
    new[1:] = shape[1:] != shape[:-1]
    new[starts] = True
    place = np.concatenate(([0], np.cumsum(new)))
    shapes = word_hashes(shape[new], place[starts], place[ends])
    first = np.zeros(len(starts) + 1, bool)
    first[before] = True
    first = first[:-1]
    previous = np.where(first, np.uint64(1), np.roll(plain, 1))
    # A word said again is the same event whichever word it is.
    pair = np.where(plain == previous, np.uint64(2), plain * np.uint64(3) + previous)
    shape_before = np.where(first, np.uint64(1), np.roll(shapes, 1))
    found = np.stack([plain, pair, shapes, shapes * np.uint64(5) + shape_before], axis=1)
    found = mix(found + np.arange(found.shape[1], dtype=np.uint64) * np.uint64(0xA0761D6478BD642F))
    return (found % np.uint64(BUCKETS)).astype(np.int64), before


def learn(table: pa.Table) -> tuple[np.ndarray, float]:
    """Weights of the buckets, and the bias."""
    texts = []
    for column in table["text"].chunks:
        for _, _, data, offsets in chunks(column):
            buckets, before = grams(data, offsets)
            for a, b in zip(before[:-1], before[1:], strict=True):
                index, count = np.unique(buckets[a:b], return_counts=True)
                texts.append((np.append(index, BUCKETS).astype(np.int32), np.append(count / max(1, b - a), 1).astype(np.float32)))
    labels = table["label"].to_numpy()
    pull, speed = np.zeros(BUCKETS + 1), np.zeros(BUCKETS + 1)

    def weights(index: np.ndarray | slice) -> np.ndarray:
        z = pull[index]
        return -np.sign(z) * np.maximum(np.abs(z) - SPARSE, 0) / ((SMOOTH + np.sqrt(speed[index])) / RATE + SHRINK)

    for _ in range(PASSES):
        for (index, value), label in zip(texts, labels, strict=True):
            own = weights(index)
            slope = (sigmoid(own @ value) - label) * value
            pull[index] += slope - (np.sqrt(speed[index] + slope**2) - np.sqrt(speed[index])) / RATE * own
            speed[index] += slope**2
    learned = weights(slice(None))
    return learned[:-1].astype(np.float32), float(learned[-1])


def _scores(model: tuple[np.ndarray, float]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights, bias = model
        for batch in batches:
            scores = []
            for _, _, data, offsets in chunks(batch.column("text")):
                buckets, before = grams(data, offsets)
                sums = np.concatenate(([0.0], np.cumsum(weights[buckets].sum(axis=1, dtype=np.float64))))
                scores.append(sigmoid(bias + np.diff(sums[before]) / np.maximum(1, np.diff(before))))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(np.concatenate(scores or [np.zeros(0)]))], ["doc_id", "score"])

    return run


def quality_scores(docs: DataFrame, training: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> DataFrame:
    """The probability that each document is of good quality.

    Learns from at most ``sample`` documents of ``training`` that ``labels`` (``doc_id``,
    ``quality``) marks.  ``docs`` and ``training`` need ``doc_id`` and ``text``; other columns
    are ignored.  Returns ``doc_id, score``.  Null and empty texts get the bias alone.
    """
    prepared(docs.sparkSession)
    model = fitted(training, labels, "quality", sample, learn)
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return docs.mapInArrow(_scores(model), "doc_id long, score double")


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of all documents; one in five is held out from training."""
    docs, labels = (spark.read.parquet(f"{tables_dir}/{name}.parquet") for name in ("documents", "labels"))
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    scores = quality_scores(docs, docs, labels.where(~held_out))
    return scores.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))

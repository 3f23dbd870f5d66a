"""A toxicity classifier: a support vector machine with a string-subsequence kernel.

The kernel compares words by the letter triples they contain in order, gaps allowed
at a price, so an insult with inserted characters or spelt with dots stays close to
itself.  Landmark words (Nystroem's method) make the machine a small linear one.
Labels are known for documents only: each toxic document is represented by the word
that the machine so far finds most toxic, and training is repeated with these.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskline.llm.labelled import fitted, sigmoid
from riskline.llm.staging import prepared
from riskline.llm.text import LOWER, chunks, mix, words

SAMPLE = 20_000
LANDMARKS = 256
ROUNDS = 4
# A triple may skip this many characters before each of its later letters; each costs a factor.
GAP, DECAY = 2, 0.5
# Texts are read in portions of about so many bytes; each byte gives up to nine triples.
PORTION = 1_000_000
PORTION_WORDS = 50_000

# Letters as five bits: a to z, then the last bytes of other letters; 0 bounds a word.
LETTER = np.zeros(256, np.uint8)
LETTER[97:123] = np.arange(1, 27)
LETTER[128:192] = 27 + np.arange(64) % 5


@dataclass
class Triples:
    """The letter triples of some words: word after word, with values that give each word length 1."""

    triples: np.ndarray
    values: np.ndarray
    owner: np.ndarray
    cuts: np.ndarray

    def scores(self, weights: np.ndarray) -> np.ndarray:
        """The weighted sum of each word's triples."""
        return np.bincount(self.owner, weights[self.triples] * self.values, len(self.cuts) - 1)

    def kernel(self, landmarks: np.ndarray) -> np.ndarray:
        """The similarity of each word to each landmark (a column of triples)."""
        out = np.zeros((len(self.cuts) - 1, landmarks.shape[1]), np.float32)
        for row, own in enumerate(map(slice, self.cuts[:-1], self.cuts[1:])):
            out[row] = self.values[own] @ landmarks[self.triples[own]]
        return out

    def dense(self) -> np.ndarray:
        """All triples of each word, a column each."""
        out = np.zeros((2**15, len(self.cuts) - 1), np.float32)
        np.add.at(out, (self.triples, self.owner), self.values)
        return out


@dataclass
class Words:
    """Distinct words by a hash of their letters, in its order; the letters of all lie in one row."""

    keys: np.ndarray
    letters: np.ndarray
    sizes: np.ndarray

    def take(self, chosen: np.ndarray) -> np.ndarray:
        """The letters of the chosen words, one word after another."""
        sizes = self.sizes[chosen]
        starts = (np.cumsum(self.sizes) - self.sizes)[chosen]
        return self.letters[np.arange(sizes.sum()) + np.repeat(starts - np.cumsum(sizes) + sizes, sizes)]

    def triples(self, chosen: np.ndarray) -> Triples:
        """The triples of the chosen words."""
        own = self.sizes[chosen]
        # Each word with a 0 before and after it.
        ends = np.cumsum(own + 2)
        line, owner = np.zeros(int(ends[-1]) if len(own) else 0, np.int64), np.repeat(np.arange(len(own)), own + 2)
        line[np.arange(own.sum()) + 2 * np.repeat(np.arange(len(own)), own) + 1] = self.take(chosen)
        triples, values, owners = [], [], []
        for one in range(1, GAP + 2):
            for two in range(1, GAP + 2):
                reach = one + two
                if reach < len(line):
                    same = np.flatnonzero(owner[reach:] == owner[:-reach])
                    triples.append(line[same] << 10 | line[same + one] << 5 | line[same + reach])
                    values.append(np.full(len(same), DECAY ** (reach - 2)))
                    owners.append(owner[same])
        triples, values, owners = (np.concatenate(x or [np.zeros(0, np.int64)]) for x in (triples, values, owners))
        order = np.argsort(owners, kind="stable")
        triples, values, owners = triples[order].astype(np.uint16), values[order].astype(np.float32), owners[order].astype(np.int32)
        norm = np.sqrt(np.bincount(owners, values**2, len(own))).astype(np.float32)
        return Triples(triples, values / np.maximum(norm, np.float32(1e-9))[owners], owners, np.searchsorted(owners, np.arange(len(own) + 1)))

    def scores(self, weights: np.ndarray) -> np.ndarray:
        """The score of every word; only a portion of them has its triples in memory."""
        parts = np.split(np.arange(len(self.keys)), range(PORTION_WORDS, len(self.keys), PORTION_WORDS))
        return np.concatenate([self.triples(part).scores(weights) for part in parts])


def words_of(data: np.ndarray, offsets: np.ndarray) -> tuple[Words, list[np.ndarray]]:
    """The distinct words of a chunk of texts, by their letters only, and each text's words in order.

    Letters standing alone in a row make one word.
    """
    letters = LETTER[LOWER[data]]
    starts, ends, before = words(data, offsets)
    inside = np.concatenate(([0], np.cumsum(letters > 0)))
    sizes = inside[ends] - inside[starts]
    joined = (sizes == 1) & (np.roll(sizes, 1) == 1)
    joined[before[before < len(sizes)]] = False
    group = np.cumsum(~joined) - 1
    text = np.searchsorted(before, np.arange(len(starts)), "right") - 1
    lengths = np.bincount(group, sizes, group[-1] + 1 if len(group) else 0).astype(np.int64)
    text = text[~joined][lengths > 0]
    lengths = lengths[lengths > 0]
    codes = letters[letters > 0]
    firsts = np.cumsum(lengths) - lengths

    place = np.arange(len(codes)) - np.repeat(firsts, lengths)
    salt = mix(np.arange(int(lengths.max(initial=0)), dtype=np.uint64)) | np.uint64(1)
    hashes = mix(np.add.reduceat(codes.astype(np.uint64) * salt[place], firsts) + lengths.astype(np.uint64)) if len(codes) else np.zeros(0, np.uint64)
    keys, first, which = np.unique(hashes, return_index=True, return_inverse=True)
    bounds = np.searchsorted(text, np.arange(len(offsets)))
    texts = [which[a:b].astype(np.int32) for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
    return Words(keys, Words(hashes, codes, lengths).take(first), lengths[first]), texts


def merged(parts: list[tuple[Words, list[np.ndarray]]]) -> tuple[Words, list[np.ndarray]]:
    """The words and texts of several chunks, each word once."""
    every = Words(*(np.concatenate([getattr(found, name) for found, _ in parts]) for name in ("keys", "letters", "sizes")))
    keys, first, which = np.unique(every.keys, return_index=True, return_inverse=True)
    which, texts, start = which.astype(np.int32), [], 0
    for found, own in parts:
        texts += [which[start + words] for words in own]
        start += len(found.keys)
    return Words(keys, every.take(first), every.sizes[first]), texts


def features(scores: np.ndarray, texts: list[np.ndarray]) -> np.ndarray:
    """Per text: the scores of its two most toxic words, and how many words it has."""
    out = np.zeros((len(texts), 3))
    for row, own in zip(out, texts, strict=True):
        best = np.sort(np.partition(scores[own], -2)[-2:]) if len(own) > 1 else np.append(-1.0, scores[own])
        row[:] = best[-1] if len(own) else -1, best[-2] if len(own) > 1 else -1, np.log1p(len(own))
    return out


def _machine(x: np.ndarray, y: np.ndarray, cost: np.ndarray) -> np.ndarray:
    """A linear support vector machine with squared hinge loss, by Newton's method."""
    weights = np.zeros(x.shape[1])
    for _ in range(15):
        close = y * (x @ weights) < 1
        near = x[close] * cost[close, None]
        step = np.linalg.solve(near.T @ x[close] + np.eye(x.shape[1]), near.T @ y[close])
        if np.allclose(step, weights, atol=1e-5):
            break
        weights = step
    return weights


def learn(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Weights of the letter triples, and of the document features with their bias."""
    labels = table["label"].to_numpy() > 0
    idle = np.zeros(2**15), np.array([0.0, 0.0, 0.0, 0.0])
    if labels.all() or not labels.any():
        return idle[0], np.array([0.0, 0.0, 0.0, 3.0 if len(labels) and labels.all() else -3.0 if len(labels) else 0.0])
    # A first guess: how much more often toxic documents hold a triple than others do.
    parts, seen, row = [], np.zeros((2, 2**15)), 0
    for column in table["text"].chunks:
        for _, _, data, offsets in chunks(column, PORTION):
            found, texts = words_of(data, offsets)
            held = found.triples(np.arange(len(found.keys)))
            for own in texts:
                there = np.zeros(2**15, bool)
                for word in np.unique(own):
                    there[held.triples[held.cuts[word] : held.cuts[word + 1]]] = True
                seen[int(labels[row])] += there
                row += 1
            parts.append((found, texts))
    toxic, others = labels.sum(), (~labels).sum()
    weights = np.log((seen[1] + 0.5) / (toxic + 1)) - np.log((seen[0] + 0.5) / (others + 1))
    weights[seen.sum(axis=0) < 3] = 0

    every, texts = merged(parts)
    del parts
    rng = np.random.default_rng(0)
    for _ in range(ROUNDS):
        scores, good, bad = every.scores(weights), [], []
        for own, is_toxic in zip(texts, labels, strict=True):
            if len(own) and is_toxic:
                bad.append(own[scores[own].argmax()])
            elif len(own):
                good += [own[scores[own].argmax()], rng.choice(own)]
        bad, good = np.unique(np.array(bad, np.int64)), np.unique(np.array(good, np.int64))
        # Half of the landmarks are toxic words, as far as there are so many.
        marks = every.triples(np.concatenate([rng.permutation(own)[: LANDMARKS // 2] for own in (bad, good)])).dense()
        values, vectors = np.linalg.eigh((marks.T @ marks).astype(np.float64))
        root = vectors[:, values > 1e-6] / np.sqrt(values[values > 1e-6])
        mapped = every.triples(np.concatenate((bad, good))).kernel(marks) @ root
        mapped = np.hstack((mapped, np.ones((len(mapped), 1))))
        y = np.repeat([1.0, -1.0], [len(bad), len(good)])
        cost = np.where(y > 0, 1.0, min(1.0, max(0.2, (y > 0).sum() / max(1, (y < 0).sum())))) * 2
        machine = _machine(mapped, y, cost)
        # The landmarks' weights fold into one weight for each triple.
        weights = marks @ (root @ machine[:-1])

    x = features(every.scores(weights), texts)
    x = np.hstack((x, np.ones((len(x), 1))))
    final = np.zeros(4)
    for _ in range(30):
        p = sigmoid(x @ final)
        final += np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 1e-2 * np.eye(4), x.T @ (labels - p) - 1e-2 * final)
    return weights, final


def _scores(model: tuple[np.ndarray, np.ndarray]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights, final = model
        for batch in batches:
            scores = [np.zeros(0)]
            for _, _, data, offsets in chunks(batch.column("text"), PORTION):
                found, texts = words_of(data, offsets)
                scores.append(sigmoid(features(found.scores(weights), texts) @ final[:-1] + final[-1]))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(np.concatenate(scores))], ["doc_id", "score"])

    return run


def toxicity_scores(docs: DataFrame, training: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> DataFrame:
    """The probability that each document is toxic.

    Learns from at most ``sample`` documents of ``training`` that ``labels`` (``doc_id``,
    ``toxic``) marks.  ``docs`` and ``training`` need ``doc_id`` and ``text``; other columns
    are ignored.  Returns ``doc_id, score``.  Null texts count as empty; a text without
    letters scores by its lack of words.
    """
    prepared(docs.sparkSession)
    model = fitted(training, labels, "toxic", sample, learn)
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return docs.mapInArrow(_scores(model), "doc_id long, score double")


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of all documents; one in five is held out from training."""
    docs, labels = (spark.read.parquet(f"{tables_dir}/{name}.parquet") for name in ("documents", "labels"))
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    scores = toxicity_scores(docs, docs, labels.where(~held_out))
    return scores.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))

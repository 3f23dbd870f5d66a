"""Byte-pair encoding and decoding of whole texts with a public tokenizer's vocabulary.

Frequent words of the corpus are encoded once and compiled into a minimal acyclic
transducer, which executors map into memory; words outside it are merged exactly.
Works for vocabularies that mark word ends, such as ``word_bpe_49k.json``.
"""

from __future__ import annotations

import heapq
import io
import json
import os
import unicodedata
from array import array
from collections import Counter
from collections.abc import Iterator
from functools import cache
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskline.llm.staging import prepared
from riskline.llm.word_automaton import compiled, ranks
from riskline.session import work_folder, write_shared_file

# Words at least this frequent enter the transducer, so there are at most as many.
WORD_SHARE = 2**18
# Encoded words that a Python worker remembers.
REMEMBERED = 300_000
# Longer words are merged one by one.
SHORT = 40


def byte_letters() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = iter(range(256, 512))
    return [chr(b) if b in printable else chr(next(others)) for b in range(256)]


class Vocabulary:
    """Token ids and merges of a tokenizer file, and the exact way to merge a word."""

    def __init__(self, description: dict):
        model = description["model"]
        ids = dict(model["vocab"])
        suffix = model["end_of_word_suffix"]
        self.special = {t["content"]: t["id"] for t in description["added_tokens"]}
        letters = byte_letters()
        self.inner = np.array([ids[c] for c in letters], np.int64)
        self.final = np.array([ids[c + suffix] for c in letters], np.int64)
        pairs = [m if isinstance(m, list) else m.split(" ") for m in model["merges"]]
        keys = np.array([ids[a] << 20 | ids[b] for a, b in pairs], np.int64)
        order = np.argsort(keys)
        self.pairs, self.rank = keys[order], order.astype(np.int64)
        self.merged = np.array([ids[a + b] for a, b in pairs], np.int64)
        self.text = [""] * (max([*ids.values(), *self.special.values()]) + 1)
        for token, number in chain(ids.items(), self.special.items()):
            self.text[number] = token

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The merge rank of each pair of tokens; pairs that never merge rank last."""
        wanted = left << 20 | right
        at = np.minimum(np.searchsorted(self.pairs, wanted), len(self.pairs) - 1)
        return np.where((self.pairs[at] == wanted) & (right >= 0), self.rank[at], len(self.merged))

    def merge_short(self, letters: np.ndarray, lengths: np.ndarray) -> list[tuple[int, ...]]:
        """Merges many words at once, in each always its best pair, leftmost first."""
        tokens = np.where(np.arange(letters.shape[1]) < lengths[:, None], self.inner[letters], -1)
        rows = np.arange(len(letters))
        tokens[rows, lengths - 1] = self.final[letters[rows, lengths - 1]]
        tokens = np.hstack((tokens, np.full((len(tokens), 2), -1)))
        rank = self.ranks(tokens[:, :-1], tokens[:, 1:])
        places = np.arange(tokens.shape[1])
        out, going = tokens.copy(), rows
        while len(going):
            best = rank.argmin(axis=1)
            now = np.arange(len(going))
            lowest = rank[now, best]
            open_rows = lowest < len(self.merged)
            out[going[~open_rows]] = tokens[~open_rows]
            going, tokens, rank, best, lowest = (x[open_rows] for x in (going, tokens, rank, best, lowest))
            now = np.arange(len(going))
            tokens[now, best] = self.merged[lowest]
            after = np.minimum(places + (places > best[:, None]), places[-1])
            tokens = np.take_along_axis(tokens, after, 1)
            rank = np.take_along_axis(rank, np.minimum(after[:, :-1], rank.shape[1] - 1), 1)
            rank[now, best] = self.ranks(tokens[now, best], tokens[now, best + 1])
            left = np.maximum(best - 1, 0)
            rank[now, left] = self.ranks(tokens[now, left], tokens[now, left + 1])
        return [tuple(row[:size]) for row, size in zip(out.tolist(), (out >= 0).sum(axis=1).tolist(), strict=True)]

    def merge_long(self, word: bytes) -> tuple[int, ...]:
        """Merges one word of any length, with a heap of its pairs."""
        letters = np.frombuffer(word, np.uint8)
        start = self.inner[letters]
        start[-1] = self.final[letters[-1]]
        tokens, none = [*start.tolist(), -1], len(self.merged)
        after, before = list(range(1, len(tokens) + 1)), list(range(-1, len(tokens) - 1))
        heap = [(r, i, tokens[i], tokens[i + 1]) for i, r in enumerate(self.ranks(start[:-1], start[1:]).tolist()) if r < none]
        heapq.heapify(heap)
        while heap:
            rank, i, a, b = heapq.heappop(heap)
            j = after[i] if tokens[i] == a else len(tokens)
            if j >= len(tokens) or tokens[j] != b:
                continue
            tokens[i], tokens[j] = int(self.merged[rank]), -2
            after[i] = after[j]
            if after[i] < len(tokens):
                before[after[i]] = i
            for x, y in ((before[i], i), (i, after[i])):
                if x >= 0 and y < len(tokens) and tokens[y] >= 0:
                    pair = np.array([tokens[x]]), np.array([tokens[y]])
                    if (r := int(self.ranks(*pair)[0])) < none:
                        heapq.heappush(heap, (r, x, tokens[x], tokens[y]))
        return tuple(t for t in tokens if t >= 0)

    def merge(self, words: list[bytes]) -> list[tuple[int, ...]]:
        """The tokens of each word."""
        out: list[tuple[int, ...]] = [()] * len(words)
        short = [i for i, w in enumerate(words) if len(w) <= SHORT]
        if short:
            for i, tokens in zip(short, self.merge_short(*_matrix([words[i] for i in short])), strict=True):
                out[i] = tokens
        for i, word in enumerate(words):
            if len(word) > SHORT:
                out[i] = self.merge_long(word)
        return out


def _matrix(words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The words' bytes, a row each, followed by zeros."""
    lengths = np.array([len(w) for w in words])
    return np.array(words, f"S{lengths.max() + 1}").view(np.uint8).reshape(len(words), -1), lengths


WORD = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\p{White_Space}\p{L}\p{N}]+")


def split_words(text: str | None, special: dict[str, int]) -> list[str]:
    """The words of a text as the tokenizer sees them; special tokens stay whole."""
    if not text:
        return []
    if "<|" in text and (found := regex.split("(" + "|".join(map(regex.escape, special)) + ")", text))[1:]:
        return [w for piece in found for w in ([piece] if piece in special else split_words(piece, {"<|": 0}))]
    if not text.isascii():
        # Lower-casing goes letter by letter: a final sigma is like any other.
        text = unicodedata.normalize("NFC", text).replace("Σ", "σ")
    return WORD.findall(text.lower())


def _word_counts(special: dict[str, int]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[str] = Counter()
        for batch in batches:
            for text in batch.column(0):
                counts.update(split_words(text.as_py(), special))
                if len(counts) > 500_000:
                    yield pa.RecordBatch.from_pydict({"word": list(counts), "count": list(counts.values())})
                    counts.clear()
        yield pa.RecordBatch.from_arrays([pa.array(list(counts), pa.string()), pa.array(list(counts.values()), pa.int64())], ["word", "count"])

    return run


def frequent_words(docs: DataFrame, special: dict[str, int], share: int = WORD_SHARE) -> list[bytes]:
    """Sorted words that are at least one in ``share`` of all words."""
    counts = docs.select("text").mapInArrow(_word_counts(special), "word string, count long")
    # A word this frequent over all is so in at least one partition's counts too.
    counts = counts.groupBy("word").agg(F.sum("count").alias("count")).persist()
    total = counts.agg(F.sum("count")).first()[0] or 0
    words = [r["word"].encode() for r in counts.where(F.col("count") >= total / share).select("word").toLocalIterator()]
    counts.unpersist()
    return sorted(w for w in words if w.decode() not in special and b"\0" not in w)


class Encoder:
    """Encodes words by what was met before, then the transducer, then exact merges."""

    def __init__(self, vocabulary: Vocabulary, outputs: np.ndarray, ends: np.ndarray, *table: np.ndarray):
        self.vocabulary, self.table, self.outputs, self.ends = vocabulary, table, outputs, ends
        # Of each word met: its ids as 32-bit numbers, and its tokens joined by spaces.
        self.ids: dict[str, bytes] = {}
        self.spelled: dict[str, str] = {}

    def learn(self, words: set[str]) -> None:
        """Makes ``ids`` and ``spelled`` cover the given words."""
        new = list(words - self.ids.keys())
        if len(self.ids) + len(new) > REMEMBERED:
            self.ids, self.spelled, new = {}, {}, list(words)
        tokens = {w: (self.vocabulary.special[w],) for w in new if w in self.vocabulary.special}
        new = [w for w in new if w not in tokens]
        raw = [w.encode() for w in new]
        short = [i for i, w in enumerate(raw) if len(w) <= SHORT and b"\0" not in w]
        unseen = set(range(len(raw)))
        if short and len(self.ends) > 1:
            for i, rank in zip(short, ranks(self.table, *_matrix([raw[i] for i in short])).tolist(), strict=True):
                if rank >= 0:
                    tokens[new[i]] = tuple(self.outputs[self.ends[rank] : self.ends[rank + 1]].tolist())
                    unseen.discard(i)
        rest = sorted(unseen)
        tokens |= zip([new[i] for i in rest], self.vocabulary.merge([raw[i] for i in rest]), strict=True)
        text = self.vocabulary.text
        self.ids |= {w: array("i", own).tobytes() for w, own in tokens.items()}
        self.spelled |= {w: " ".join([text[t] for t in own]) for w, own in tokens.items()}


@cache
def _encoder(names: tuple[str, ...]) -> Encoder:
    """One encoder for each Python worker; the arrays are shared by those of a machine."""
    description, *arrays = (SparkFiles.get(name) for name in names)
    with open(description, encoding="utf-8") as file:
        vocabulary = Vocabulary(json.load(file))
    return Encoder(vocabulary, *(np.load(path, mmap_mode="r") for path in arrays))


def _encoded(names: tuple[str, ...]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(names)
        for batch in batches:
            row = 0
            while row < len(batch):
                first, held, texts = row, 0, []
                while row < len(batch) and held < 300_000:
                    texts.append(split_words(batch.column("text")[row].as_py(), encoder.vocabulary.special))
                    held += len(texts[-1])
                    row += 1
                encoder.learn(set(chain.from_iterable(texts)))
                ids = [b"".join(map(encoder.ids.__getitem__, words)) for words in texts]
                ends = np.cumsum([0, *(len(own) // 4 for own in ids)], dtype=np.int32)
                yield pa.RecordBatch.from_arrays([
                    batch.column("doc_id").slice(first, row - first),
                    pa.ListArray.from_arrays(ends, np.frombuffer(b"".join(ids), np.int32)),
                    pa.array([" ".join(map(encoder.spelled.__getitem__, words)) for words in texts], pa.string()),
                ], ["doc_id", "ids", "decoded"])

    return run


def encode_texts(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """The token ids of every text, and the text they decode to.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.  Returns ``doc_id``,
    ``ids`` and ``decoded`` (tokens joined by spaces, as the vocabulary has no decoder).
    Null and empty texts have no tokens.  No special tokens are added; those written in
    a text are recognised.  ``tokenizer_file`` is read on the driver.
    """
    spark = prepared(docs.sparkSession)
    with open(tokenizer_file, encoding="utf-8") as file:
        description = file.read()
    vocabulary = Vocabulary(json.loads(description))
    words = frequent_words(docs, vocabulary.special)
    tokens = vocabulary.merge(words)
    ends = np.concatenate(([0], np.cumsum([len(t) for t in tokens]))).astype(np.int64)
    folder = work_folder(spark, "transducer")
    files = {"vocabulary.json": description.encode()}
    arrays = [np.fromiter(chain.from_iterable(tokens), np.int32), ends, *compiled(words)]
    for name, values in zip(("tokens.npy", "ends.npy", "keys.npy", "targets.npy", "skipped.npy"), arrays, strict=True):
        buffer = io.BytesIO()
        np.save(buffer, values)
        files[name] = buffer.getvalue()
    run = folder.rsplit("-", 1)[-1]
    for name, data in files.items():
        write_shared_file(spark, f"{folder}/{run}-{name}", data)
        spark.sparkContext.addFile(f"{folder}/{run}-{name}")
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return docs.mapInArrow(_encoded(tuple(f"{run}-{name}" for name in files)), "doc_id long, ids array<int>, decoded string")


def token_digests(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token counts of all documents, and digests of their ids and decoded texts.

    ``tokenizer_dir`` defaults to the environment variable ``TOKENIZER_DIR``.
    """
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    encoded = encode_texts(spark.read.parquet(f"{tables_dir}/documents.parquet"), path)
    return encoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )

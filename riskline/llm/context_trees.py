"""Language-model scores by context-tree weighting over bytes.

A byte is eight binary decisions.  For each decision and each context (the last 0 to
``DEPTH`` bytes) training counts give a Krichevsky-Trofimov estimate.  Context-tree
weighting mixes the estimates of all depths: a context's own estimate weighs as much
as it explained the training data better than its longer contexts did.  The result is
the probability of each text, and so its code length.

Every context counts, however rare.  A byte and the ``DEPTH`` bytes before it form a run;
each distinct run of the texts to score gets its probability once, in a table spread over
the cluster.  Scoring finds the most frequent runs in memory and the others by a join.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskline.llm.staging import prepared, staged
from riskline.llm.text import LOWER, chunks, word_hashes, words

DEPTH = 5
# Marks the end of a text and stands before its start; no UTF-8 text holds this byte.
END = 255
# Contexts that share this many of their nearest bytes are mixed together in one task.
ROOT = 3
# So many of the most frequent runs are looked up in memory, the others by a join.
HELD_RUNS = 2**20
# Words at least this frequent are looked up in memory, so there are at most as many.
WORD_SHARE = 2**19
END_WORD = np.uint64(0)


def _padded(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Texts set apart by ``DEPTH`` end marks, and the places to predict, ends included."""
    texts = len(offsets) - 1
    owner = np.repeat(np.arange(1, texts + 1), np.diff(offsets))
    line = np.full(len(data) + DEPTH * texts + 1, END, np.uint8)
    line[np.arange(len(data)) + DEPTH * owner] = data
    predicted = np.ones(len(line), bool)
    for k in range(DEPTH):
        predicted[offsets[:-1] + DEPTH * np.arange(texts) + k] = k == 0
    predicted[0] = False
    return line, np.flatnonzero(predicted)


def _runs(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Each byte to predict, as the lowest byte of a number, below the ``DEPTH`` bytes before it."""
    line, places = _padded(data, offsets)
    runs = np.zeros(len(line) - DEPTH, np.uint64)
    for k in range(DEPTH + 1):
        runs = runs << np.uint64(8) | line[k : k + len(runs)]
    return runs[places - DEPTH]


def _counts(learn: bool):
    """Counts in a partition: of words (kind 0) and runs (kind 1) to learn from, or of runs asked for."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = {kind: [(np.zeros(0, np.uint64), np.zeros(0, np.int64))] for kind in ((0, 1) if learn else (1,))}

        def merge(kind: int) -> None:
            keys, place = np.unique(np.concatenate([k for k, _ in held[kind]]), return_inverse=True)
            held[kind] = [(keys, np.bincount(place, np.concatenate([c for _, c in held[kind]]), len(keys)).astype(np.int64))]

        for batch in batches:
            for _, _, data, offsets in chunks(batch.column(0)):
                data = LOWER[data]
                if learn:
                    starts, ends, _ = words(data, offsets)
                    found = np.append(word_hashes(data, starts, ends), np.repeat(END_WORD, len(offsets) - 1))
                    held[0].append(np.unique(found, return_counts=True))
                held[1].append(np.unique(_runs(data, offsets), return_counts=True))
                for kind, parts in held.items():
                    if sum(len(k) for k, _ in parts[1:]) > 2_000_000:
                        merge(kind)
        for kind in held:
            merge(kind)
            keys, counts = held[kind][0]
            seen, asked = (counts, np.zeros_like(counts)) if learn else (np.zeros_like(counts), counts)
            columns = [np.full(len(keys), kind, np.int32), keys.view(np.int64), seen, asked]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["kind", "key", "count", "asked"])

    return count


def _log_gamma(x: np.ndarray) -> np.ndarray:
    """Logarithm of the gamma function for positive numbers, by Stirling's series."""
    low = np.log(x * (x + 1) * (x + 2) * (x + 3)) + np.log((x + 4) * (x + 5) * (x + 6) * (x + 7))
    y = x + 8
    return (y - 0.5) * np.log(y) - y + 0.5 * np.log(2 * np.pi) + 1 / (12 * y) - 1 / (360 * y**3) + 1 / (1260 * y**5) - low


def _block(split: np.ndarray) -> np.ndarray:
    """Log probability that the estimator gives a sequence with these zeros and ones."""
    return _log_gamma(split[0] + 0.5) + _log_gamma(split[1] + 0.5) - _log_gamma(split.sum(axis=0) + 1) - np.log(np.pi)


def _decisions(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The binary decisions of these runs: nodes, their zeros and ones, and per run the places of its 8 nodes and its bits.

    A node is a context above one byte that stands for the bits decided before, after a leading one.
    """
    byte, bit = (keys & np.uint64(255))[:, None], np.arange(8, dtype=np.uint64)
    before = np.uint64(1) << bit | byte >> (np.uint64(8) - bit)
    ones = (byte >> (np.uint64(7) - bit) & np.uint64(1)).astype(bool)
    nodes, places = np.unique(((keys & ~np.uint64(255))[:, None] | before).ravel(), return_inverse=True)
    places = places.reshape(ones.shape)
    split = np.stack([np.bincount(places.ravel(), (counts[:, None] * side).ravel(), len(nodes)) for side in (~ones, ones)])
    return nodes, split, places, ones


def _upward(nodes: np.ndarray, split: np.ndarray, longer: np.ndarray | None, depths: range):
    """How much each context's own estimate weighs against its longer contexts, from ``depths[0]`` up.

    ``longer`` is the log probability that the longer contexts give the data of each node.
    Returns per depth the zeros and ones, the weights and the places of the parents; and
    the parents' own nodes, zeros and ones, and ``longer``.
    """
    levels = []
    for depth in depths:
        explained, weight = _block(split), np.ones(len(nodes))
        if longer is not None:
            half = explained - np.log(2)
            explained = np.logaddexp(half, longer - np.log(2))
            weight = np.exp(half - explained)
        nodes, parents = np.unique(nodes & np.uint64(2 ** (8 * depth) - 1), return_inverse=True)
        levels.append((split, weight, parents))
        split = np.stack([np.bincount(parents, side, len(nodes)) for side in split])
        longer = np.bincount(parents, explained, len(nodes))
    return levels, nodes, split, longer


def _downward(levels: list, above: tuple[np.ndarray, ...]) -> tuple[np.ndarray, ...]:
    """Per node: the mixed chance of a one so far, the weight left, and the last estimate seen."""
    for split, weight, parents in reversed(levels):
        mixed, left, seen = (x[parents] for x in above)
        total = split.sum(axis=0)
        seen = np.where(total > 0, (split[1] + 0.5) / (total + 1), seen)
        # A decision that a context never met is left to the shorter context.
        weight = np.where(total > 0, weight, 1.0)
        above = mixed + left * weight * seen, left * (1 - weight), seen
    return above


def _groups(batches: Iterator[pa.RecordBatch], size: int = 200_000) -> Iterator[np.ndarray]:
    """Columns of rows sorted by the first, in portions that part no group of equal values."""
    held, rows = [], 0
    for batch in batches:
        held.append(np.stack([c.to_numpy() for c in batch.columns]))
        rows += len(batch)
        if rows > size:
            together = np.concatenate(held, axis=1)
            last = int(np.searchsorted(together[0], together[0, -1]))
            if last:
                yield together[:, :last]
            held, rows = [together[:, last:]], rows - last
    if rows:
        yield np.concatenate(held, axis=1)


def _explained(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """What the contexts of ``ROOT`` bytes and more pass on to the nodes of the shorter ones."""
    for _, keys, counts, _ in _groups(batches):
        nodes, split, _, _ = _decisions(keys.view(np.uint64), counts)
        _, nodes, split, longer = _upward(nodes, split, None, range(DEPTH, ROOT - 1, -1))
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in (nodes.view(np.int64), *split, longer)], ["node", "zeros", "ones", "longer"])


def _chances(short):
    """The log10 probability of each run asked for, given the mix at the shorter contexts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, *mix = short.value
        for _, keys, counts, asked in _groups(batches):
            nodes, split, places, ones = _decisions(keys.view(np.uint64), counts)
            levels, nodes, _, _ = _upward(nodes, split, None, range(DEPTH, ROOT - 1, -1))
            above = np.searchsorted(known, nodes)
            one = _downward(levels, tuple(x[above] for x in mix))[0][places]
            logs = np.log10(np.where(ones, one, 1 - one)).sum(axis=1)
            wanted = asked > 0
            yield pa.RecordBatch.from_arrays([pa.array(c[wanted]) for c in (keys, asked, logs)], ["key", "asked", "log"])

    return run


def run_chances(runs: DataFrame) -> DataFrame:
    """The log10 probability (``log``) of the last byte of each run after the others.

    ``runs`` has distinct runs (``key``), how often each was seen in training (``count``)
    and in the texts to score (``asked``); only runs asked for are returned.
    """
    spark = runs.sparkSession
    root = F.shiftright("key", 8).bitwiseAND(2 ** (8 * ROOT) - 1).alias("root")
    runs = runs.select(root, "key", "count", "asked").repartition("root").sortWithinPartitions("root")
    passed = runs.mapInArrow(_explained, "node long, zeros double, ones double, longer double")
    # Shorter contexts have at most two bytes, so their number does not grow with the corpus.
    short = passed.groupBy("node").agg(*(F.sum(c).alias(c) for c in ("zeros", "ones", "longer"))).orderBy("node").toArrow()
    nodes, zeros, ones, longer = (c.to_numpy() for c in short.columns)
    levels, *_ = _upward(nodes.astype(np.uint64), np.stack([zeros, ones]), longer, range(ROOT - 1, -1, -1))
    mix = _downward(levels, (np.zeros(1), np.ones(1), np.full(1, 0.5)))
    return runs.mapInArrow(_chances(spark.sparkContext.broadcast((nodes.astype(np.uint64), *mix))), "key long, asked long, log double")


class RunTable:
    """Values of runs in an open-addressed hash table, for array lookups."""

    FREE = np.uint64(2**64 - 1)

    def __init__(self, keys: np.ndarray, values: np.ndarray):
        bits = len(keys).bit_length() + 1
        self.shift, self.last = np.uint64(64 - bits), 2**bits - 1
        self.keys, self.values = np.full(2**bits, self.FREE), np.zeros(2**bits)
        at = self._first(keys)
        while len(keys):
            free = self.keys[at] == self.FREE
            self.keys[at[free]] = keys[free]
            placed = self.keys[at] == keys
            self.values[at[placed]] = values[placed]
            keys, values, at = keys[~placed], values[~placed], at[~placed] + 1 & self.last

    def _first(self, keys: np.ndarray) -> np.ndarray:
        return (keys * np.uint64(0x9E3779B97F4A7C15) >> self.shift).astype(np.int64)

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The value of each run, else 0, and whether the table holds it."""
        at = self._first(keys)
        met = self.keys[at]
        held = met == keys
        values = np.where(held, self.values[at], 0.0)
        rest = np.flatnonzero(~held & (met != self.FREE))
        at = at[rest]
        while len(rest):
            at = at + 1 & self.last
            met = self.keys[at]
            same = met == keys[rest]
            held[rest[same]], values[rest[same]] = True, self.values[at[same]]
            more = ~same & (met != self.FREE)
            rest, at = rest[more], at[more]
        return values, held


def _frequent(chances: DataFrame, most: int) -> RunTable:
    """The runs asked for most often, ``most`` of them or somewhat fewer."""
    size = F.floor(4 * F.log2("asked")).alias("size")
    least = 0
    for row in chances.groupBy(size).count().orderBy(F.desc("size")).collect():  # some 200 rows at most
        most -= row["count"]
        if most < 0:
            least = row["size"] + 1
            break
    found = chances.where(size >= least).select("key", "log").toArrow()
    return RunTable(found["key"].to_numpy().astype(np.uint64), found["log"].to_numpy())


def _scores(model):
    """Per text: sums over its frequent words and runs, and the keys of all others."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, frequent, logs = model.value
        for batch in batches:
            for first, last, data, offsets in chunks(batch.column("text")):
                data = LOWER[data]
                starts, ends, before = words(data, offsets)
                hashes = word_hashes(data, starts, ends)
                at = np.minimum(np.searchsorted(frequent, hashes), len(frequent) - 1)
                common = frequent[at] == hashes
                sums = np.concatenate(([0.0], np.cumsum(np.where(common, logs[at], 0.0))))
                known = np.concatenate(([0], np.cumsum(common)))
                rare = np.concatenate(([0], np.cumsum(~common)))
                runs = _runs(data, offsets)
                chances, held = table.find(runs)
                firsts = offsets + np.arange(len(offsets))
                others = np.concatenate(([0], np.cumsum(~held)))
                yield pa.RecordBatch.from_arrays([
                    batch.column("doc_id").slice(first, last - first),
                    pa.array(np.diff(offsets) + 1),
                    pa.array(np.diff(before) + 1),
                    pa.array(np.diff(known[before])),
                    pa.array(np.diff(sums[before])),
                    pa.array(np.add.reduceat(chances, firsts[:-1])),
                    pa.ListArray.from_arrays(pa.array(rare[before], pa.int32()), pa.array(hashes[~common].view(np.int64))),
                    pa.ListArray.from_arrays(pa.array(others[firsts], pa.int32()), pa.array(runs[~held].view(np.int64))),
                ], ["doc_id", "n_bytes", "n_tokens", "known", "logs", "score", "rare", "rare_runs"])

    return run


def score_texts(docs: DataFrame, training: DataFrame, held_runs: int = HELD_RUNS) -> DataFrame:
    """Log10 probabilities of ``docs`` under models learned from ``training``.

    Both need ``text``, the first also ``doc_id`` (unique); other columns are ignored.
    Returns ``doc_id``; ``n_tokens`` (white-space separated words, and one end);
    ``n_known`` (those seen in training); ``train_tokens``; ``base_score``, by word
    frequencies with one count added to each; ``score``, by context-tree weighting;
    and ``bits_per_byte``, its code length over the bytes and the end.  ASCII letters
    are lower-cased; null and empty texts consist of their end.  Without any training
    text, every byte is equally likely.  ``held_runs`` bounds the memory for runs of
    bytes; it changes no result.
    """
    spark = prepared(docs.sparkSession)
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    schema = "kind int, key long, count long, asked long"
    counts = training.select("text").mapInArrow(_counts(True), schema).union(docs.select("text").mapInArrow(_counts(False), schema))
    counts = staged(counts.groupBy("kind", "key").agg(F.sum("count").alias("count"), F.sum("asked").alias("asked")), "counts")
    chances = staged(run_chances(counts.where("kind = 1")), "chances")
    vocabulary = counts.where("kind = 0").select("key", "count")
    total, distinct = vocabulary.agg(F.coalesce(F.sum("count"), F.lit(0)), F.count("*")).first()
    common = vocabulary.where(F.col("count") >= total / WORD_SHARE).toPandas().sort_values("key")
    keys = common["key"].to_numpy(np.int64).view(np.uint64)
    order = np.argsort(keys)
    end = int(common["count"][common["key"] == 0].sum())
    frequent = (keys[order], np.log10(common["count"].to_numpy(float)[order] + 1)) if len(keys) else (np.zeros(1, np.uint64), np.zeros(1))
    model = spark.sparkContext.broadcast((_frequent(chances, held_runs), *frequent))

    schema = "doc_id long, n_bytes long, n_tokens long, known long, logs double, score double, rare array<long>, rare_runs array<long>"
    scored = staged(docs.mapInArrow(_scores(model), schema), "scores")
    # The other words meet their counts in a join; none of them is frequent.
    rare = scored.select("doc_id", F.explode("rare").alias("key")).join(vocabulary, "key")
    rare = rare.groupBy("doc_id").agg(F.count("*").alias("more"), F.sum(F.log10(F.col("count") + 1.0)).alias("more_logs"))
    runs = scored.select("doc_id", F.explode("rare_runs").alias("key")).join(chances, "key")
    runs = runs.groupBy("doc_id").agg(F.sum("log").alias("more_score"))
    rows = scored.drop("rare", "rare_runs").join(rare, "doc_id", "left").join(runs, "doc_id", "left")
    rows = rows.fillna(0, ["more", "more_logs", "more_score"]).withColumn("score", F.col("score") + F.col("more_score"))
    logs = F.col("logs") + F.col("more_logs") + float(np.log10(end + 1)) - F.col("n_tokens") * float(np.log10(total + distinct + 1))
    return rows.select(
        "doc_id",
        "n_tokens",
        (F.col("known") + F.col("more") + int(end > 0)).alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"),
        logs.alias("base_score"),
        "score",
        (-F.col("score") / float(np.log10(2)) / F.col("n_bytes")).alias("bits_per_byte"),
    )


def corpus_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scores of all documents; one in seven is held out from training."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 7 == 2
    scores = score_texts(docs, docs.where(~held_out))
    return scores.withColumn("held_out", held_out).select("doc_id", "held_out", *scores.columns[1:])

"""Context-tree scores against the recursion written out plainly, and the word scores by hand."""

from __future__ import annotations

import math
import random
from collections import Counter

import numpy as np
import pytest

from riskline.llm.context_trees import DEPTH, END, run_chances, score_texts
from tests.llm.corpus import ODD_TEXTS, documents, prose


def lowered(text):
    return (text or "").encode().lower()


class PlainTree:
    """The same mixture, one binary decision at a time."""

    def __init__(self, texts):
        self.seen, self.children, self.known = {}, {}, {}
        for text, times in Counter(texts).items():
            line = bytes([END]) * DEPTH + text + bytes([END])
            for i in range(DEPTH, len(line)):
                for d in range(DEPTH + 1):
                    context = line[i - d : i]
                    if d:
                        self.children.setdefault(context[1:], set()).add(context)
                    for bit in range(8):
                        node = context, format(line[i], "08b")[:bit]
                        self.seen.setdefault(node, [0, 0])[line[i] >> (7 - bit) & 1] += times

    def block(self, context, prefix):
        zeros, ones = self.seen.get((context, prefix), (0, 0))
        return math.lgamma(zeros + 0.5) + math.lgamma(ones + 0.5) - math.lgamma(zeros + ones + 1) - math.log(math.pi)

    def explained(self, context, prefix):
        if (context, prefix) not in self.known:
            own = self.block(context, prefix)
            if len(context) < DEPTH:
                longer = sum(self.explained(c, prefix) for c in self.children.get(context, ()))
                own = np.logaddexp(own, longer) - math.log(2)
            self.known[context, prefix] = own
        return self.known[context, prefix]

    def one(self, line, place, prefix):
        mixed, left, estimate = 0.0, 1.0, 0.5
        for d in range(DEPTH + 1):
            context = line[place - d : place]
            if (context, prefix) not in self.seen:
                break
            zeros, ones = self.seen[context, prefix]
            estimate = (ones + 0.5) / (zeros + ones + 1)
            weight = math.exp(self.block(context, prefix) - math.log(2) - self.explained(context, prefix)) if d < DEPTH else 1
            mixed, left = mixed + left * weight * estimate, left * (1 - weight)
        return mixed + left * estimate

    def score(self, text):
        line, total = bytes([END]) * DEPTH + text + bytes([END]), 0.0
        for i in range(DEPTH, len(line)):
            bits = format(line[i], "08b")
            for k, bit in enumerate(bits):
                one = self.one(line, i, bits[:k])
                total += math.log10(one if bit == "1" else 1 - one)
        return total


def test_scores_equal_the_plain_definitions(spark):
    rng = random.Random(6)
    train = [prose(rng, rng.randint(1, 12)) for _ in range(40)] + [None, "", "Ünï cödé", "A b"]
    texts = train[:10] + [prose(rng, 8) for _ in range(5)] + [t for t in ODD_TEXTS if len(t or "") < 100]
    scored = score_texts(documents(spark, texts).withColumnRenamed("lang", "score"), documents(spark, train))
    rows = {r.doc_id: r for r in scored.collect()}
    plain = PlainTree([lowered(t) for t in train])
    counts = Counter(w for t in train for w in [*lowered(t).split(), None])
    total = sum(counts.values())
    for i, text in enumerate(texts):
        own = [*lowered(text).split(), None]
        assert (rows[i].n_tokens, rows[i].n_known, rows[i].train_tokens) == (len(own), sum(w in counts for w in own), total)
        assert rows[i].base_score == pytest.approx(sum(math.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in own))
        counts = Counter({w: c for w, c in counts.items() if c})
        assert rows[i].score == pytest.approx(plain.score(lowered(text)), rel=1e-4)


def test_next_bytes_are_a_distribution(spark):
    rng = np.random.default_rng(0)
    contexts = [int.from_bytes(c) for c in (b"abcde", b"xbcde", b"ababa", b"zzzzz")]
    rows = [(c << 8 | b, int(n) * 9, 1) for c in contexts for b, n in enumerate(rng.poisson(0.2 * (c != contexts[3]), 256))]
    found = run_chances(spark.createDataFrame(rows, "key long, count long, asked long")).collect()
    for c in contexts:
        chances = [10**r["log"] for r in found if r["key"] >> 8 == c]
        assert len(chances) == 256 and sum(chances) == pytest.approx(1)


@pytest.mark.parametrize("held", [0, 100, 2**20])
def test_rare_contexts_count_in_a_large_corpus(spark, held):
    rng = random.Random(3)
    rare = [prose(rng, 12) for _ in range(6)]
    train = [prose(rng, 20)] * 9000 + rare
    texts = [*rare, train[0], prose(rng, 9), rare[0][:20] + "?"]
    plain = PlainTree([lowered(t) for t in train])
    for row in score_texts(documents(spark, texts), documents(spark, train), held_runs=held).collect():
        assert row.score == pytest.approx(plain.score(lowered(texts[row.doc_id])), rel=1e-6)


def test_long_texts_and_empty_tables(spark):
    odd, none = documents(spark, ODD_TEXTS), documents(spark, ["a"]).limit(0)
    assert all(r.score < 0 for r in score_texts(odd, odd).collect())
    assert score_texts(none, odd).collect() == []
    (row,) = score_texts(documents(spark, ["abc"]), none).collect()
    assert row.score == pytest.approx(-4 * math.log10(256), rel=1e-4) and row.n_known == 0

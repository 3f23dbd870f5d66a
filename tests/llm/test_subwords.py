"""Encoding and decoding against the tokenizers library, and the transducer by itself."""

from __future__ import annotations

import os
import random

import numpy as np
from tokenizers import Tokenizer

from riskline.llm.subwords import encode_texts
from riskline.llm.word_automaton import compiled, ranks
from tests.llm.corpus import ODD_TEXTS, documents, prose

FILE = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_equal_to_the_library(spark):
    rng = random.Random(9)
    odd = ["Hello, World's 123 don't WE'LL", "a<|endoftext|>b <|startoftext|> <| x", "ΑΣ ΟΔΟΣ é é İ ſt K", "a b c\x00\x1c\x85d", "🙂🙂 漢字!?!?", "ab" * 60, "internationalisation" * 9]
    texts = [*ODD_TEXTS, *odd]
    for _ in range(200):
        letters = rng.choice(["abcdefghijklmnopqrstuvwxyz", "etaoin shrdlu", "éüßñ çabcde", "a", "'stmrevd "])
        texts.append(prose(rng, 5) + " " + "".join(rng.choice(letters) for _ in range(rng.randint(1, 70))))
    texts += texts[-5:]
    library = Tokenizer.from_file(FILE)
    docs = documents(spark, texts).withColumnRenamed("lang", "ids")
    rows = {r.doc_id: r for r in encode_texts(docs, FILE).collect()}
    for i, text in enumerate(texts):
        ids = library.encode(text or "", add_special_tokens=False).ids
        assert rows[i].ids == ids, text
        assert rows[i].decoded == library.decode(ids, skip_special_tokens=False)


def test_transducer_ranks_words_and_shares_suffixes():
    words = sorted({a + b for a in (b"", b"un", b"re") for b in (b"do", b"doing", b"load", b"loading")})
    table = compiled(words)
    asked = [*words, b"und", b"doings", b"x", b"un"]
    letters = np.array(asked, "S12").view(np.uint8).reshape(len(asked), -1)
    found = ranks(table, letters, np.array([len(w) for w in asked]))
    assert found.tolist() == [*range(len(words)), -1, -1, -1, -1]
    assert len(table[0]) < sum(len(w) for w in words) / 2


def test_empty_table(spark):
    assert encode_texts(documents(spark, ["a"]).limit(0), FILE).collect() == []

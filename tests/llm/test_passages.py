"""Repeated passages against brute force. All texts are made up."""

from __future__ import annotations

import random

import pytest

from talentlens.llm import passages
from talentlens.llm.scratch import Scratch


def brute_force(docs, window):
    """What is left of each document without windows that start in a document with a smaller id."""
    least, words = {}, [(doc, (text or "").split()) for doc, text in docs]
    for doc, own in words:
        for i in range(len(own) - window + 1):
            least.setdefault(tuple(own[i : i + window]), set()).add(doc)
    left = []
    for doc, own in words:
        gone = set()
        for i in range(len(own) - window + 1):
            if min(least[tuple(own[i : i + window])]) < doc:
                gone.update(range(i, i + window))
        left.append((doc, len(own), len(gone), " ".join(w for i, w in enumerate(own) if i not in gone)))
    return sorted(left)


def shared_texts(rng, documents, licence):
    """Texts with copied passages just below, at and above the limit, repeated lines and a line that most of them hold."""
    pool = [[f"w{rng.randrange(300)}" for _ in range(200)] for _ in range(6)]
    for _ in range(documents):
        words = []
        for _ in range(rng.randrange(5)):
            source, start, size = rng.choice(pool), rng.randrange(140), rng.choice([10, 19, 20, 21, 60])
            words += source[start : start + size] + [f"x{rng.randrange(10**6)}" for _ in range(rng.randrange(30))]
            words += rng.choice([[], licence, licence * 6])
        yield " ".join(words)


@pytest.mark.parametrize("common", [8, 10**9])
def test_repeats_match_brute_force(spark, monkeypatch, common):
    monkeypatch.setattr(passages, "COMMON", common)
    monkeypatch.setattr(passages, "SHARD", 2000)
    rng = random.Random(common)
    texts = [*shared_texts(rng, 120, [f"l{i}" for i in range(15)]), None, "", "one", "a " * 400, "a " * 300]
    docs = list(enumerate(texts + texts[:20]))
    rng.shuffle(docs)
    rows = spark.createDataFrame([(*d, "x", 1) for d in docs], "doc_id long, text string, kept string, start int")
    found = passages.drop_repeats(rows, Scratch(spark, "test"), window=20).collect()
    assert sorted((r.id, r.n_words, sum(x["length"] for x in r.removed), r.kept) for r in found) == brute_force(docs, 20)


def test_odd_rows(spark):
    text = " ".join(f"w{i}" for i in range(60))
    docs = spark.createDataFrame([(None, text), (None, text), (5, text), (5, text), (7, "so " + text)], "doc_id long, text string")
    found = passages.drop_repeats(docs, Scratch(spark, "test")).collect()
    got = sorted(((r.id or 0, [tuple(x) for x in r.removed], len(r.kept.split())) for r in found))
    assert got == [(0, [], 60), (0, [], 60), (5, [], 60), (5, [], 60), (7, [(1, 60)], 1)]
    assert passages.drop_repeats(docs.limit(0), Scratch(spark, "test")).count() == 0

"""Runs of repeated words against brute force. All texts are made up."""

from __future__ import annotations

import random

import pytest

from talentlens.llm import jobs, runs


def brute_force(words, min_words):
    """Start, length and smallest period of every stretch that no neighbour extends."""
    found = {}
    for period in range(len(words) - 1, 0, -1):
        start = 0
        for end in range(period, len(words) + 1):
            if end == len(words) or words[end] != words[end - period]:
                if end - start >= max(min_words, 2 * period):
                    found[start, end - start] = period
                start = end - period + 1
    return sorted((start, length, period) for (start, length), period in found.items())


def periodic(rng, size, kinds):
    words = [rng.choice("abcdefgh"[:kinds]) for _ in range(size)]
    start, period = rng.randrange(size), rng.randrange(1, 9)
    return [w if i < start + period else words[start + (i - start) % period] for i, w in enumerate(words)]


@pytest.mark.parametrize("min_words", [2, 5, 12])
def test_runs_match_brute_force(min_words):
    rng = random.Random(min_words)
    for _ in range(400):
        words = periodic(rng, rng.randrange(1, 60), rng.choice([1, 2, 3, 8]))
        start, length, period = runs.find_runs([w.encode() for w in words], min_words)
        assert list(zip(start, length, period, strict=True)) == brute_force(words, min_words)


def test_words_without_overlaps_and_very_long_runs():
    # Neither sequence is periodic anywhere for long, though both repeat themselves at every scale.
    thue, fibonacci = [0], ["a", "ab"]
    while len(thue) < 5000:
        thue += [1 - x for x in thue]
    while len(fibonacci[-1]) < 600:
        fibonacci.append(fibonacci[-1] + fibonacci[-2])
    start, length, period = runs.find_runs([b"%d" % x for x in thue], 12)
    assert len(start) and (length < 2 * period + period).all() and (length >= 2 * period).all()
    word = list(fibonacci[-1])
    assert list(zip(*runs.find_runs([w.encode() for w in word], 12), strict=True)) == brute_force(word, 12)
    assert [x.tolist() for x in runs.find_runs([b"a", b"b"] * 50_000, 12)] == [[0], [100_000], [2]]


def test_each_row_gives_its_runs_and_its_text_without_them(spark):
    ha = "oh " + "ha  hi\n" * 7 + "end"
    data = [(1, ha, 0), (1, ha, 0), (2, None, 0), (3, " \t", 0), (None, "é ß", 0), (4, "a " * 11, 0)]
    found = runs.text_runs(spark.createDataFrame(data, "doc_id long, text string, runs int"))
    got = [(r.id, r.n_words, [tuple(x) for x in r.runs], r.collapsed) for r in found.collect()]
    one = (1, 16, [(1, 14, 2)], "oh ha hi end")
    assert got == [one, one, (2, 0, [], ""), (3, 0, [], ""), (None, 2, [], "é ß"), (4, 11, [], "a " * 10 + "a")]


def test_report_names_the_longest_run(spark):
    text = "x y " * 6 + "z " + "p q r " * 6
    docs = spark.createDataFrame([(1, text), (2, "plain")], "doc_id long, text string")
    first, second = jobs.run_report(docs).collect()
    assert (first.n_runs, first.start, first.length, first.period, first.exponent_milli) == (2, 13, 18, 3, 6000)
    assert (second.n_runs, second.start, second.length, second.period, second.exponent_milli) == (0, None, None, None, None)
    assert jobs.run_report(docs.limit(0)).count() == 0

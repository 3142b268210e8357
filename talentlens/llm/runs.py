"""Runs: stretches of a text that repeat one sequence of words over and over."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from functools import partial
from itertools import count

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from talentlens.llm.words import FACTOR, mixed

MIN_WORDS = 12


def text_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_words: int = MIN_WORDS) -> DataFrame:
    """The runs of every text, and the text with each run cut down to its first period.

    Words are split at blanks, tabs and line ends and compared as they are. A
    run is a stretch of at least ``min_words`` words and two periods in which
    words one period apart are equal, and which no neighbouring word extends.

    Returns one row per row of ``docs``: ``id``, ``n_words``, ``runs`` (array of
    ``start``, ``length`` and the smallest ``period``, in words, by start and
    period) and ``collapsed``. In ``collapsed``, a word is left out if a run
    holds it after the run's first period, and the others are joined by one
    blank. A null text counts as empty. Null and repeated ids stay as they are:
    each row is looked at alone.
    """
    if min_words < 2:
        raise ValueError("a run has at least two words")
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    columns = f"id {rows.schema['id'].dataType.simpleString()}, n_words long, starts array<long>, lengths array<long>, periods array<long>, collapsed string"
    found = rows.mapInPandas(partial(_searched, min_words=min_words), columns)
    return found.select("id", "n_words", F.arrays_zip(F.col("starts").alias("start"), F.col("lengths").alias("length"), F.col("periods").alias("period")).alias("runs"), "collapsed")


def _searched(frames: Iterator[pd.DataFrame], min_words: int) -> Iterator[pd.DataFrame]:
    for frame in frames:
        out = []
        for text in frame["text"]:
            words = (text or "").encode("utf-8", "surrogatepass").split()
            start, length, period = find_runs(words, min_words)
            if len(start):
                change = np.zeros(len(words) + 1, dtype=np.int64)
                np.add.at(change, start + period, 1)
                np.add.at(change, start + length, -1)
                kept = np.flatnonzero(np.cumsum(change[:-1]) == 0)
                left = [words[i] for i in kept]
            else:
                left = words
            out.append((len(words), start, length, period, b" ".join(left).decode("utf-8", "replace")))
        found = pd.DataFrame(out, columns=["n_words", "starts", "lengths", "periods", "collapsed"])
        found.insert(0, "id", frame["id"].to_numpy())
        yield found


def find_runs(words: list[bytes], min_words: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, length and period of each run in ``words``, by start and period.

    Every run holds a word that is the longest Lyndon word at its place, under
    the order of the words or the opposite one, and that is as long as the
    period. So each place offers at most two periods, and comparing the text
    with itself at that distance, both ways, gives the run.
    """
    number = defaultdict(count().__next__)
    signs, place = _repeating(np.fromiter(map(number.__getitem__, words), np.int64, len(words)), (min_words + 1) // 2)
    if not len(signs):
        return (np.empty(0, dtype=np.int64),) * 3
    at = np.tile(np.arange(len(signs)), 2)
    period = np.concatenate([lyndon_lengths(signs), lyndon_lengths(signs.max() - signs)])
    inside = at + period < len(signs)
    at, period = at[inside], period[inside]
    before, after = _equal_words(signs, at, at + period)
    start, length = at - before, before + after + period
    whole = length >= np.maximum(min_words, 2 * period)
    found = np.unique(np.stack([start, period, length])[:, whole], axis=1)
    return place[found[0]], found[2], found[1]


def _repeating(signs: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """What is left of ``signs`` without the parts that no run can touch, and where it was.

    In a run of at least ``2 * size`` words and two periods, each word belongs
    to ``size`` words in a row that come again one period away. Words without
    such a repeat are left out; one sign that occurs nowhere else stands for
    each gap, so that nothing runs across it.
    """
    if len(signs) <= size:
        return signs[:0], signs[:0]
    value, power, ends = mixed(signs.astype(np.uint64) + np.uint64(1)), 1, len(signs) - size + 1
    hashes = np.zeros(ends, dtype=np.uint64)
    for i in range(size):
        hashes += value[i : i + ends] * np.uint64(power)
        power = power * FACTOR % 2**64
    ordered = np.sort(hashes)
    again = ordered[1:][ordered[1:] == ordered[:-1]]
    if not len(again):
        return signs[:0], signs[:0]
    change = np.zeros(len(signs) + 1, dtype=np.int64)
    starts = np.flatnonzero(np.isin(hashes, again))
    np.add.at(change, starts, 1)
    np.add.at(change, starts + size, -1)
    inside = np.cumsum(change[:-1]) > 0
    # The first word of each gap stands for the gap.
    stays = inside | np.concatenate([[True], inside[:-1]])
    place = np.flatnonzero(stays)
    left = np.where(inside, signs, signs.max() + 1 + np.arange(len(signs)))[place]
    return np.unique(left, return_inverse=True)[1], place


def lyndon_lengths(signs: np.ndarray) -> np.ndarray:
    """The length of the longest Lyndon word at each position, by the grouping phase of Baier's suffix sorter.

    At first, the positions of one sign form a group. Groups are taken from the
    greatest down. The word of the group that is taken is added to the word of
    the last position before it that is not taken yet, once for each copy in a
    row; positions that grow alike form a new group just above their old one.
    When a group is taken, its word is the longest Lyndon word at its positions.
    """
    group = signs.tolist()
    top = max(group)
    members = [[] for _ in range(top + 1)]
    for i, g in enumerate(group):
        members[g].append(i)
    width, below, above = [1] * (top + 1), list(range(-1, top)), list(range(1, top + 2))
    earlier, lengths = list(range(-1, len(group))), [0] * len(group)
    while top >= 0:
        size, copies = width[top], {}
        for i in members[top]:
            if group[i] == top:
                lengths[i] = size
                earlier[i + size] = p = earlier[i]
                if p >= 0:
                    copies[p] = copies.get(p, 0) + 1
        grown = defaultdict(list)
        for p, n in copies.items():
            grown[n, group[p]].append(p)
        # More copies make a greater word. What comes last lies lowest.
        for n, old in sorted(grown, reverse=True):
            new, upper = len(width), above[old]
            width.append(width[old] + n * size)
            members.append(grown[n, old])
            below.append(old)
            above.append(upper)
            above[old] = below[upper] = new
            for p in members[new]:
                group[p] = new
        top = below[top]
    return np.array(lengths, dtype=np.int64)


def _equal_words(signs: np.ndarray, a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """How many signs before, and how many from, the positions ``a`` and ``b`` are equal.

    Equal stretches of 1, 2, 4, ... signs get equal names, so stretches of any length are compared in a few steps.
    """
    names = [signs]
    while 2 ** len(names) <= len(signs):
        half = 2 ** (len(names) - 1)
        last = names[-1]
        names.append(np.unique(last[:-half] * (len(signs) + 1) + last[half:], return_inverse=True)[1])
    before, after = np.zeros(len(a), dtype=np.int64), np.zeros(len(a), dtype=np.int64)
    for k in range(len(names) - 1, -1, -1):
        size, last = 2**k, len(names[k]) - 1
        x, y = a - before - size, b - before - size
        before += size * ((x >= 0) & (names[k][np.maximum(x, 0)] == names[k][np.maximum(y, 0)]))
        x, y = a + after, b + after
        after += size * ((y <= last) & (names[k][np.minimum(x, last)] == names[k][np.minimum(y, last)]))
    return before, after

"""Passages that a document shares with an earlier one, found with compressed indexes of the text."""

from __future__ import annotations

import hashlib
import zlib
from collections import defaultdict
from collections.abc import Iterator
from functools import partial
from itertools import count

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from talentlens.llm.scratch import ROW, Scratch, row_key
from talentlens.llm.words import FACTOR, mixed

WINDOW, SHINGLE = 50, 8
#: Windows in a piece at most, and words in an index about.
PIECE, SHARD = 64, 1 << 20
#: Shingles found in ``COMMON`` of about ``SAMPLE`` documents do not decide where windows go.
SAMPLE, COMMON = 8192, 8


def drop_repeats(docs: DataFrame, scratch: Scratch, id_col: str = "doc_id", text_col: str = "text", window: int = WINDOW) -> DataFrame:
    """Remove every passage of ``window`` words or more that a document with a smaller id holds, too.

    Words are split at blanks, tabs and line ends and compared as they are. Each
    window goes to the shard of the smallest hash among its shingles, so equal
    windows meet. Neighbouring windows with the same smallest hash travel as one
    piece of text. Pieces whose hash occurs in one document only are left out, and
    equal pieces are one. Each shard builds an FM-index of its pieces; every
    piece is then read backwards through the index, which tells at each word how
    far the text ahead occurs elsewhere, and in which smallest id.

    A shingle that many documents hold, as in a licence line, would draw all of
    their windows into one shard. Such shingles are looked for in a sample of
    ``SAMPLE`` documents and used only by windows that have no other, and those are equal
    pieces. The sample decides about the way, never about the result.

    Returns one row per row of ``docs``: ``id``, ``n_words``, ``removed`` (array of
    ``start`` and ``length`` in words) and ``kept`` (the other words, joined by one
    blank). A null text has no words. Rows without an id stay whole and make no other row
    lose words; so do rows that share an id, between each other.
    """
    if window < SHINGLE:
        raise ValueError(f"a window has at least {SHINGLE} words")
    rows = docs.select(row_key(id_col, text_col).alias(ROW), F.col(text_col).alias("text"))
    key, kind = rows.schema[ROW].dataType.simpleString(), docs.schema[id_col].dataType.simpleString()
    known = rows.filter(f"{ROW}.id IS NOT NULL")
    cut = partial(_pieces, window=window, common=_common_shingles(known))
    pieces = scratch.table("pieces", known.mapInPandas(cut, f"{ROW} {key}, anchor long, digest binary, start int, windows int"))

    first, last = F.min(F.struct(F.col(f"{ROW}.id"), F.col(f"{ROW}.mark"), "start")), F.max(f"{ROW}.id")
    classes = pieces.groupBy("anchor", "digest", "windows").agg(first.alias("first"), last.alias("last"))
    classes = scratch.table("classes", classes)
    shared = classes.groupBy("anchor").agg(F.min("first.id").alias("a"), F.max("last").alias("b")).filter("a < b").select("anchor")
    wanted = scratch.table("wanted", classes.join(scratch.table("shared", shared), "anchor"))
    scratch.drop("classes")
    shards = 1 + (wanted.agg(F.sum(F.col("windows") + window)).first()[0] or 0) // SHARD
    places = wanted.select(F.struct("first.id", "first.mark").alias(ROW), F.struct("anchor", "digest", "first.start", "windows").alias("piece"))
    texts = known.join(places.groupBy(ROW).agg(F.collect_list("piece").alias("pieces")), ROW)
    texts = texts.mapInPandas(partial(_texts, window=window), f"anchor long, digest binary, id {kind}, text binary")
    columns = f"digest binary, spans array<struct<start: int, windows: int, least: {kind}>>"
    index = partial(_searched, window=window)
    found = scratch.table("found", texts.groupBy(F.pmod("anchor", F.lit(shards)).alias("shard")).applyInPandas(index, columns))

    spans = pieces.join(found, "digest").select(ROW, "start", F.explode("spans").alias("span")).filter(f"span.least < {ROW}.id")
    begin = (F.col("start") + F.col("span.start")).alias("start")
    spans = spans.select(ROW, F.struct(begin, F.col("span.windows") + (window - 1)).alias("span"))
    spans = scratch.table("spans", spans.groupBy(ROW).agg(F.collect_set("span").alias("spans")))
    left = rows.join(spans, ROW, "left").select(F.col(f"{ROW}.id"), "text", "spans")
    found = left.mapInPandas(_cut, f"id {kind}, n_words long, starts array<long>, lengths array<long>, kept string")
    return found.select("id", "n_words", F.arrays_zip(F.col("starts").alias("start"), F.col("lengths").alias("length")).alias("removed"), "kept")


def _words(text: str | None) -> list[bytes]:
    return (text or "").encode("utf-8", "surrogatepass").split()


def _shingles(words: list[bytes]) -> np.ndarray:
    """A hash of each run of ``SHINGLE`` words."""
    value = mixed(np.fromiter(map(zlib.crc32, words), np.uint64, len(words)))
    ends, power = len(words) - SHINGLE + 1, 1
    hashes = np.zeros(max(ends, 0), dtype=np.uint64)
    for i in range(SHINGLE if ends > 0 else 0):
        hashes += value[i : i + ends] * np.uint64(power)
        power = power * FACTOR % 2**64
    return mixed(hashes)


def _common_shingles(rows: DataFrame) -> np.ndarray:
    """The shingles that many documents of a sample hold, in order."""
    every = 1 + rows.count() // SAMPLE
    sample = rows.filter(F.pmod(F.xxhash64(ROW), F.lit(every)) == 0).select("text")

    def distinct(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for text in frame["text"]:
                yield pd.DataFrame({"shingle": np.unique(_shingles(_words(text))).view(np.int64)})

    often = sample.mapInPandas(distinct, "shingle long").groupBy("shingle").agg(F.count("*").alias("n")).filter(F.col("n") >= COMMON)
    most = often.orderBy(F.desc("n"), "shingle").limit(1 << 17).toPandas()
    return np.sort(most["shingle"].to_numpy(dtype=np.int64).view(np.uint64))


def _pieces(frames: Iterator[pd.DataFrame], window: int, common: np.ndarray) -> Iterator[pd.DataFrame]:
    """Each text as pieces: neighbouring windows whose smallest shingle hash is the same."""
    width = window - SHINGLE + 1
    for frame in frames:
        rows = []
        for row, text in zip(frame[ROW], frame["text"], strict=True):
            words = _words(text)
            if len(words) < window:
                continue
            least = _shingles(words)
            # Common shingles come after all others.
            least >>= np.uint64(1)
            if len(common):
                place = np.minimum(np.searchsorted(common >> np.uint64(1), least), len(common) - 1)
                least |= (common[place] >> np.uint64(1) == least).astype(np.uint64) << np.uint64(63)
            size = 1
            while size < width:
                step = min(size, width - size)
                least, size = np.minimum(least[:-step], least[step:]), size + step
            edges = np.flatnonzero(np.concatenate([[True], least[1:] != least[:-1], [True]]))
            for a, b in zip(edges[:-1].tolist(), edges[1:].tolist(), strict=True):
                anchor = least[a].astype(np.int64)
                for start in range(a, b, PIECE):
                    end = min(b, start + PIECE)
                    digest = hashlib.blake2b(b" ".join(words[start : end + window - 1]), digest_size=16).digest()
                    rows.append((row, anchor, digest, start, end - start))
        yield pd.DataFrame(rows, columns=[ROW, "anchor", "digest", "start", "windows"])


def _texts(frames: Iterator[pd.DataFrame], window: int) -> Iterator[pd.DataFrame]:
    for frame in frames:
        for row, text, pieces in zip(frame[ROW], frame["text"], frame["pieces"], strict=True):
            words = _words(text)
            cut = [(p["anchor"], p["digest"], row["id"], b" ".join(words[p["start"] : p["start"] + p["windows"] + window - 1])) for p in pieces]
            yield pd.DataFrame(cut, columns=["anchor", "digest", "id", "text"])


def _cut(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for frame in frames:
        rows = []
        for text, spans in zip(frame["text"], frame["spans"], strict=True):
            words, starts, lengths = _words(text), [], []
            change = np.zeros(len(words) + 2, dtype=np.int64)
            for start, length in [] if spans is None else (s.values() for s in spans):
                change[start + 1] += 1
                change[start + length + 1] -= 1
            gone = np.cumsum(change) > 0
            if gone.any():
                edges = np.flatnonzero(gone[1:] != gone[:-1])
                starts, lengths = edges[::2], edges[1::2] - edges[::2]
                left = [words[i] for i in np.flatnonzero(~gone[1:-1])]
            else:
                left = words
            rows.append((len(words), starts, lengths, b" ".join(left).decode("utf-8", "replace")))
        found = pd.DataFrame(rows, columns=["n_words", "starts", "lengths", "kept"])
        found.insert(0, "id", frame["id"].to_numpy())
        yield found


def _searched(frame: pd.DataFrame, window: int) -> pd.DataFrame:
    """For each piece of a shard, stretches of windows and the smallest id that holds them."""
    ids, owners = np.unique(frame["id"], return_inverse=True)
    texts = [t.split(b" ") for t in frame["text"]]
    number = defaultdict(count(1).__next__)
    signs = [np.fromiter(map(number.__getitem__, t), np.int64, len(t)) for t in texts]
    lengths = np.array([len(s) for s in signs])
    least = WordIndex(signs, owners, window).least_owners(signs)
    rows = []
    for own, digest in zip(np.split(least, np.cumsum(lengths - window + 1)[:-1]), frame["digest"], strict=True):
        edges = np.flatnonzero(np.concatenate([[True], own[1:] != own[:-1]]))
        ends = [*edges[1:].tolist(), len(own)]
        rows.append((digest, [{"start": a, "windows": b - a, "least": ids[own[a]]} for a, b in zip(edges.tolist(), ends, strict=True)]))
    return pd.DataFrame(rows, columns=["digest", "spans"])


class WordIndex:
    """An FM-index of texts, searched for matches of up to ``window`` words.

    The places of all texts are sorted by the ``window`` words that follow. Only the
    word before each place is kept, in a wavelet tree: one row of bits for
    each binary digit of the words' numbers, with running counts. A search extends a
    match by the word before it, and finds the sorted places that begin with the new match.
    """

    def __init__(self, texts: list[np.ndarray], owners: np.ndarray, window: int):
        self.window = window
        # Sign 0 ends each text.
        text = np.concatenate([np.append(t, 0) for t in texts])
        names = {1: text}
        size = 1
        while 2 * size <= window - 1:
            names[2 * size] = _paired(names[size], size)
            size *= 2
        whole, shorter = (_paired(names[size], w - size) for w in (window, window - 1))
        order = np.argsort(whole, kind="stable")
        self.counts = np.concatenate([[0], np.cumsum(np.bincount(text))])
        self.bits, self.ones, self.zeros = [], [], []
        before = text[order - 1]
        for shift in range(int(text.max()).bit_length() - 1, -1, -1):
            bit = before >> shift & 1
            packed = np.packbits(np.concatenate([bit, np.zeros(64 - len(bit) % 64, dtype=np.int64)]).astype(bool), bitorder="little").view(np.uint64)
            self.bits.append(packed)
            self.ones.append(np.concatenate([[0], np.cumsum(np.bitwise_count(packed), dtype=np.int64)]))
            self.zeros.append(len(bit) - int(bit.sum()))
            before = np.concatenate([before[bit == 0], before[bit == 1]])
        # Where the matches of one word less begin and end, and the smallest owner of each match.
        self.begin, self.end = _stretches(shorter[order])
        starts, _ = _stretches(whole[order])
        owner = np.repeat(owners, [len(t) + 1 for t in texts])[order]
        heads = np.unique(starts)
        self.least = np.zeros(len(text), dtype=np.int64)
        self.least[heads] = np.minimum.reduceat(owner, heads)

    def extend(self, sign: np.ndarray, place: np.ndarray) -> np.ndarray:
        """Where the sorted places from ``place`` on lead when ``sign`` comes before them."""
        start = np.zeros(len(sign), dtype=np.int64)
        for level, (bits, ones, zeros) in enumerate(zip(self.bits, self.ones, self.zeros, strict=True)):
            one = (sign >> (len(self.bits) - 1 - level) & 1).astype(bool)
            both = np.concatenate([start, place])
            word, rest = both >> 6, (both & 63).astype(np.uint64)
            rank = ones[word] + np.bitwise_count(bits[word] & ((np.uint64(1) << rest) - np.uint64(1)))
            both = np.where(np.tile(one, 2), zeros + rank, both - rank)
            start, place = both[: len(sign)], both[len(sign) :]
        return self.counts[sign] + place - start

    def least_owners(self, texts: list[np.ndarray]) -> np.ndarray:
        """The smallest owner of each window of ``texts``, which the index must hold; text by text."""
        lengths = np.array([len(t) for t in texts])
        order = np.argsort(-lengths, kind="stable")
        text, ends = np.concatenate(texts), np.cumsum(lengths)[order]
        windows = np.cumsum(lengths - self.window + 1)[order]
        found = np.zeros(int((lengths - self.window + 1).sum()), dtype=np.int64)
        low, high = np.zeros(len(texts), dtype=np.int64), np.full(len(texts), self.counts[-1])
        for step in range(1, int(lengths.max()) + 1):
            going = int(np.searchsorted(-lengths[order], -step, side="right"))
            sign = text[ends[:going] - step]
            low, high = np.split(self.extend(np.tile(sign, 2), np.concatenate([low[:going], high[:going]])), 2)
            if step >= self.window:
                found[windows[:going] - (step - self.window) - 1] = self.least[low]
                low, high = self.begin[low], self.end[low]
        return found


def _paired(names: np.ndarray, distance: int) -> np.ndarray:
    """Names of longer stretches, in their order, from those of their first and last parts."""
    ahead = np.concatenate([names[distance:], np.zeros(min(distance, len(names)), dtype=np.int64)])
    return np.unique(names * (int(names.max()) + 1) + ahead, return_inverse=True)[1]


def _stretches(ordered: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each place in an ordered array, where the stretch of equal values around it begins and ends."""
    heads = np.flatnonzero(np.concatenate([[True], ordered[1:] != ordered[:-1]]))
    sizes = np.diff(np.append(heads, len(ordered)))
    return np.repeat(heads, sizes), np.repeat(heads + sizes, sizes)

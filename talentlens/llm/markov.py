"""A hidden Markov language model, trained on a whole corpus."""

from __future__ import annotations

import zlib
from collections import defaultdict
from collections.abc import Iterator
from functools import partial
from itertools import count

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from talentlens.llm.scratch import ROW, Scratch, row_key
from talentlens.llm.words import words

STATES, ROUNDS = 8, 6
#: Texts are read side by side, about so many tokens at once.
BATCH = 1 << 19
#: A task's documents are cut into blocks of about so many tokens, each with a vocabulary of its own.
BLOCK = 1 << 23
END = b" "
#: The share of each state's signs that follows the frequencies of the whole corpus.
COMMON = 0.01


def score_texts(
    docs: DataFrame, scratch: Scratch, learn_from: Column, id_col: str = "doc_id", text_col: str = "text", states: int = STATES, rounds: int = ROUNDS
) -> DataFrame:
    """The log10 probability of every text under a hidden Markov model.

    A text is its words, A-Z in lower case, and one closing token. Rows where
    the column ``learn_from`` is true are learnt from. Every token seen there is
    a sign of its own, however rare. The expected counts of the signs in each
    state are spread over the cluster by token: in each Baum-Welch round a block
    of documents gets those of its own tokens, and sends back what it adds to
    them. The coded documents are written once, bucketed by block, and never move again.
    No task and no driver holds the whole vocabulary. Training and scoring follow each
    text from its first token to its last.

    Returns one row per row of ``docs``: ``__row`` (id and text hash),
    ``n_tokens``, ``n_known`` (tokens seen in training), ``train_tokens``,
    ``base_score`` (each token by its frequency alone) and ``score``. A null
    text counts as empty. Rows equal in id and text are scored once. Tokens are
    never dropped: half a count is kept for unseen ones.
    """
    learn = F.coalesce(learn_from, F.lit(False)).alias("learn")
    rows = docs.select(row_key(id_col, text_col).alias(ROW), F.col(text_col).alias("text"), learn)
    key = rows.schema[ROW].dataType.simpleString()
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    columns = f"block long, part int, {ROW} {key}, learn boolean, signs binary, tokens binary, counts binary"
    coded = scratch.bucketed("coded", rows.mapInPandas(partial(_coded, parts=parts), columns), "block", parts)
    texts = coded.filter("part < 0")

    columns = "block long, part int, place binary, sums binary, totals array<double>"
    numbered = coded.filter("part >= 0").select("block", "part", "tokens", "counts").groupBy("part")
    signs = scratch.table("signs-0", numbered.applyInPandas(partial(_numbered, states=states), columns))
    kinds, total, *held = _totals(signs, 2 + states)
    model = Model(np.full(states, 1 / states), np.full((states, states), 0.2 / states) + np.eye(states) * 0.8, held, kinds)
    lent = signs.drop("totals")
    learnt = texts.filter("learn").select("block", "signs").groupBy("block")
    for i in range(rounds):
        found = learnt.cogroup(lent.groupBy("block")).applyInPandas(partial(_expected, model=model), columns)
        signs = scratch.table(f"signs-{i + 1}", found)
        scratch.drop(f"signs-{i}")
        del found, lent
        # Spark deletes the shuffle files of a plan when the driver collects it as garbage.
        docs.sparkSession._jvm.System.gc()
        start, move, held = np.split(_totals(signs, states * (states + 2)), [states, states * (states + 1)])
        move = move.reshape(states, states) + 0.1
        model = Model((start + 1) / (start + 1).sum(), move / move.sum(axis=1, keepdims=True), held, kinds)
        lent = signs.drop("totals").groupBy("part").applyInPandas(partial(_added, states=states), "block long, part int, place binary, sums binary")

    values = {"n_tokens": "long", "n_known": "long", "base_score": "double", "score": "double"}
    scores = texts.select("block", ROW, "signs").groupBy("block").cogroup(lent.groupBy("block"))
    scores = scores.applyInPandas(partial(_scored, model=model), ", ".join([f"{ROW} {key}", *map(" ".join, values.items())]))
    scores = scratch.table("scores", scores)
    scratch.forget("coded")
    scores = scores.groupBy(ROW).agg(*[F.max(c).alias(c) for c in values])
    return scores.select(ROW, "n_tokens", "n_known", F.lit(int(total)).cast("long").alias("train_tokens"), "base_score", "score")


class Chain:
    """Start, transition and sign probabilities of the hidden states."""

    def __init__(self, start: np.ndarray, move: np.ndarray, emit: np.ndarray):
        self.start, self.move, self.emit = start, move, emit


class Model:
    """What all blocks share: start and transition probabilities, and how many signs each state has made."""

    def __init__(self, start: np.ndarray, move: np.ndarray, held: np.ndarray, kinds: float):
        self.start, self.move, self.held = start, move, np.asarray(held)
        # Half a count for each known token and for all unseen ones together.
        self.spare = 0.5 * (kinds + 1)

    def frequency(self, sums: np.ndarray) -> np.ndarray:
        """How frequent tokens are in the whole corpus; a token's expected counts add up to its count."""
        return (sums.sum(axis=1) + 0.5) / (self.held.sum() + self.spare)

    def chain(self, sums: np.ndarray) -> Chain:
        """The chain for the tokens with these expected counts; an unseen token tells nothing about the state."""
        share = (self.held + 1) / (self.held + 1).sum()
        own = (sums + 0.5 * share) / (self.held + self.spare * share)
        return Chain(self.start, self.move, (1 - COMMON) * own + COMMON * self.frequency(sums)[:, None])


def _totals(signs: DataFrame, size: int) -> np.ndarray:
    found = signs.agg(*[F.sum(F.col("totals")[i]) for i in range(size)]).first()
    return np.array([x or 0.0 for x in found])


def _coded(frames: Iterator[pd.DataFrame], parts: int) -> Iterator[pd.DataFrame]:
    """Each text as numbers of its block's tokens, and those tokens with their counts in training, by parts of the vocabulary."""
    block = TaskContext.get().partitionId() << 33
    number, docs, held = defaultdict(count().__next__), [], 0
    for frame in frames:
        for doc, learn, text in zip(frame[ROW], frame["learn"], frame["text"], strict=True):
            tokens = [*words(text), END]
            docs.append((doc, learn, np.fromiter(map(number.__getitem__, tokens), np.uint32, len(tokens))))
            held += len(tokens)
            if held >= BLOCK:
                yield from _block(block, number, docs, parts)
                block, number, docs, held = block + 1, defaultdict(count().__next__), [], 0
    if docs:
        yield from _block(block, number, docs, parts)


def _block(block: int, number: dict[bytes, int], docs: list[tuple], parts: int) -> Iterator[pd.DataFrame]:
    tokens = list(number)
    part = np.fromiter((zlib.crc32(t) % parts for t in tokens), np.int64, len(tokens))
    order = np.argsort(part, kind="stable")
    renumbered = np.empty(len(order), dtype=np.uint32)
    renumbered[order] = np.arange(len(order))
    counts = np.zeros(len(order), dtype=np.int64)
    for i in range(0, len(docs), 1000):
        some = [(doc, learn, renumbered[signs]) for doc, learn, signs in docs[i : i + 1000]]
        if learnt := [signs for _, learn, signs in some if learn]:
            counts += np.bincount(np.concatenate(learnt), minlength=len(counts))
        rows = [(block, -1, doc, learn, signs.tobytes(), None, None) for doc, learn, signs in some]
        yield pd.DataFrame(rows, columns=["block", "part", ROW, "learn", "signs", "tokens", "counts"])
    used, starts = np.unique(part[order], return_index=True)
    # No word holds a line end.
    rows = [
        (block, p, None, None, None, b"\n".join([tokens[i] for i in own]), n.tobytes())
        for p, own, n in zip(used, np.split(order, starts[1:]), np.split(counts, starts[1:]), strict=True)
    ]
    yield pd.DataFrame(rows, columns=["block", "part", ROW, "learn", "signs", "tokens", "counts"])


def _numbered(frame: pd.DataFrame, states: int) -> pd.DataFrame:
    """Numbers the tokens of one part of the vocabulary and deals their counts to the states, not quite evenly."""
    lists = [x.split(b"\n") for x in frame["tokens"]]
    number = {t: i for i, t in enumerate(sorted(set().union(*lists)))}
    places = [np.fromiter(map(number.__getitem__, x), np.uint32, len(x)) for x in lists]
    counts = np.zeros(len(number))
    for place, n in zip(places, frame["counts"], strict=True):
        counts[place] += np.frombuffer(n, dtype=np.int64)
    noise = np.random.default_rng(int(frame["part"].iloc[0])).uniform(0.5, 1.5, (len(number), states))
    sums = counts[:, None] * noise / noise.sum(axis=1, keepdims=True)
    totals = [np.array([(counts > 0).sum(), counts.sum(), *sums.sum(axis=0)]), *[None] * (len(frame) - 1)]
    return _lent(frame, places, sums, counts).assign(totals=totals)


def _packed(sums: np.ndarray, counts: np.ndarray) -> bytes:
    """Tokens' expected counts by state: the exact count of each token, and the states' shares of it in steps of 1/255."""
    shares = np.rint(255 * sums / np.maximum(sums.sum(axis=1, keepdims=True), 1e-30))
    return counts.astype(np.int64).tobytes() + shares.astype(np.uint8).tobytes()


def _unpacked(packed: bytes, states: int) -> tuple[np.ndarray, np.ndarray]:
    size = len(packed) // (8 + states)
    counts = np.frombuffer(packed, dtype=np.int64, count=size)
    shares = np.frombuffer(packed, dtype=np.uint8, offset=8 * size).reshape(size, states).astype(float)
    return shares * (counts / np.maximum(shares.sum(axis=1), 1))[:, None], counts


def _added(frame: pd.DataFrame, states: int) -> pd.DataFrame:
    """Adds up what all blocks have found for one part of the vocabulary, and gives each block the sums of its tokens."""
    places = [np.frombuffer(x, dtype=np.uint32) for x in frame["place"]]
    size = max(p.max() for p in places) + 1
    sums, counts = np.zeros((size, states)), np.zeros(size, dtype=np.int64)
    for place, packed in zip(places, frame["sums"], strict=True):
        found, times = _unpacked(packed, states)
        sums[place] += found
        counts[place] += times
    return _lent(frame, places, sums, counts)


def _lent(frame: pd.DataFrame, places: list[np.ndarray], sums: np.ndarray, counts: np.ndarray) -> pd.DataFrame:
    own = {"place": [p.tobytes() for p in places], "sums": [_packed(sums[p], counts[p]) for p in places]}
    return pd.DataFrame({"block": frame["block"].to_numpy(), "part": frame["part"].to_numpy(), **own})


def _matrix(lent: pd.DataFrame, states: int) -> np.ndarray:
    """The expected counts of a block's tokens, in the order of their numbers; ``lent`` is sorted by part."""
    return np.concatenate([_unpacked(packed, states)[0] for packed in lent["sums"]])


def _side_by_side(sequences: list[np.ndarray]) -> tuple[np.ndarray, list[tuple[int, int]]]:
    """Sequences, longest first, in one array, step by step; for each step, where it begins and how many sequences it has."""
    lengths = np.array([len(s) for s in sequences])
    going = len(lengths) - np.searchsorted(lengths[::-1], np.arange(lengths[0]), side="right")
    begin = np.cumsum(going) - going
    signs = np.concatenate(sequences)
    step = np.arange(len(signs)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    ordered = np.empty_like(signs)
    ordered[begin[step] + np.repeat(np.arange(len(lengths)), lengths)] = signs
    return ordered, list(zip(begin.tolist(), going.tolist(), strict=True))


def _batches(codes: list[np.ndarray]) -> Iterator[list[int]]:
    """The places of all sequences, longest first, in batches of about ``BATCH`` signs."""
    batch, held = [], 0
    for i in sorted(range(len(codes)), key=lambda i: -len(codes[i])):
        batch.append(i)
        held += len(codes[i])
        if held >= BATCH:
            yield batch
            batch, held = [], 0
    if batch:
        yield batch


def _expected(texts: pd.DataFrame, lent: pd.DataFrame, model: Model) -> pd.DataFrame:
    """Expected starts, moves and signs of one block under the current model."""
    lent = lent.sort_values("part", ignore_index=True)
    chain = model.chain(_matrix(lent, len(model.start)))
    codes = [np.frombuffer(x, dtype=np.uint32) for x in texts["signs"]]
    start, move, emit = _posterior_counts(codes, chain)
    counts = np.zeros(len(emit), dtype=np.int64)
    for i in range(0, len(codes), 1000):
        counts += np.bincount(np.concatenate(codes[i : i + 1000]), minlength=len(emit))
    ends = np.cumsum([len(x) // 4 for x in lent["place"]])[:-1]
    sums = [_packed(*x) for x in zip(np.split(emit, ends), np.split(counts, ends), strict=True)]
    totals = [np.concatenate([start, move.ravel(), emit.sum(axis=0)]), *[None] * (len(lent) - 1)]
    return lent[["block", "part", "place"]].assign(sums=sums, totals=totals)


def _posterior_counts(codes: list[np.ndarray], chain: Chain) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """How often the states are expected to start a sequence, to follow each other and to make each sign."""
    states = len(chain.start)
    start, pairs, emit = np.zeros(states), np.zeros((states, states)), np.zeros((len(chain.emit), states))
    first, move, made = (x.astype(np.float32) for x in (chain.start, chain.move, chain.emit))
    for batch in _batches(codes):
        signs, steps = _side_by_side([codes[i] for i in batch])
        # ``share`` holds each state's share given the signs so far, ``ahead`` what a sign says about its state.
        ahead = made[signs]
        share = np.empty_like(ahead)
        last = None
        for begin, n in steps:
            own = ahead[begin : begin + n]
            now = (share[last : last + n] @ move if last is not None else first) * own
            scale = now.sum(axis=1, keepdims=True)
            np.divide(now, scale, out=share[begin : begin + n])
            own /= scale
            last = begin
        back = np.ones((len(batch), states), dtype=np.float32)
        for t in range(len(steps) - 1, 0, -1):
            (begin, n), before = steps[t], steps[t - 1][0]
            own = ahead[begin : begin + n]
            own *= back[:n]
            share[begin : begin + n] *= back[:n]
            pairs += share[before : before + n].T @ own
            np.matmul(own, move.T, out=back[:n])
        share[: len(batch)] *= back
        start += share[: len(batch)].sum(axis=0)
        for k in range(states):
            emit[:, k] += np.bincount(signs, weights=share[:, k], minlength=len(emit))
    return start, chain.move * pairs, emit


def _scored(texts: pd.DataFrame, lent: pd.DataFrame, model: Model) -> pd.DataFrame:
    sums = _matrix(lent.sort_values("part"), len(model.start))
    known, base = sums.sum(axis=1) > 0.5, np.log10(model.frequency(sums))
    codes = [np.frombuffer(x, dtype=np.uint32) for x in texts["signs"]]
    return pd.DataFrame(
        {
            ROW: texts[ROW],
            "n_tokens": [len(c) for c in codes],
            "n_known": [known[c].sum() for c in codes],
            "base_score": [base[c].sum() for c in codes],
            "score": _likelihood(codes, model.chain(sums)),
        }
    )


def _likelihood(codes: list[np.ndarray], chain: Chain) -> np.ndarray:
    """The forward recursion over whole texts, many side by side."""
    found = np.empty(len(codes))
    for batch in _batches(codes):
        signs, steps = _side_by_side([codes[i] for i in batch])
        path, belief = np.zeros(len(batch)), np.tile(chain.start, (len(batch), 1))
        for t, (begin, n) in enumerate(steps):
            now = (belief[:n] @ chain.move if t else belief) * chain.emit[signs[begin : begin + n]]
            scale = now.sum(axis=1)
            path[:n] += np.log10(scale)
            belief[:n] = now / scale[:, None]
        found[batch] = path
    return found

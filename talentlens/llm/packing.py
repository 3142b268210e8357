"""Packing tokenised documents into training sequences of one length."""

from __future__ import annotations

import base64
import os
import re
from collections import defaultdict
from collections.abc import Callable, Iterator
from functools import lru_cache, partial

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

END = 0
# How byte-level BPE splits a text before merging: English contractions, then
# runs of letters, digits and other signs, each with one blank before it.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Longer runs of blanks exceed what the regular expression can look back on, so they are cut out first.
BLANKS = re.compile(r"[^\S\x1c-\x1f]{100000,}")
# Rests of up to this share of a sequence are not cut any further.
FINE = 32


def pack_documents(
    docs: DataFrame, ranks_file: str | None = None, id_col: str = "doc_id", text_col: str = "text", capacity: int = 1024
) -> DataFrame:
    """Cut documents into pieces that fill sequences of ``capacity`` tokens.

    Every document is tokenised with the byte-level BPE ranks of
    ``ranks_file`` (by default the 50k vocabulary in ``$TOKENIZER_DIR``) and
    closed with the token 0. Whole sequences are cut off first. The rest is cut
    into lengths of ``capacity / k``, and ``k`` pieces of that class make a
    sequence, so a sequence is full as soon as the count is reached: tasks need
    not know of each other, and nothing is shuffled. What remains open at a
    task's end is strung together, and its last stretch cut into powers of two,
    which need no padding.

    Returns one row per piece: ``id``, ``start`` (the document's tokens before
    it), ``ids`` (little-endian unsigned 32-bit token ids), ``doc_tokens``,
    ``sequence_id`` and ``offset`` (the piece's place in its sequence). A null
    text counts as empty and gives the closing token alone. Rows are packed one
    by one: a repeated row is packed again, a null id is carried along.
    """
    ranks_file = ranks_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    # In a struct, ids that include nulls stay whole numbers in pandas.
    rows = docs.select(F.struct(F.col(id_col).alias("id")).alias("doc"), F.col(text_col).alias("text"))
    kind = rows.schema["doc"].dataType.simpleString()
    columns = f"doc {kind}, start long, ids binary, doc_tokens long, sequence_id long, offset long"
    pieces = rows.mapInPandas(partial(_pack, ranks_file=ranks_file, capacity=capacity), columns)
    return pieces.select("doc.id", *pieces.columns[1:])


@lru_cache(maxsize=2)
def encoder(ranks_file: str) -> Callable[[str], list[int]]:
    """The encoding function of a rank file; the string ``<|endoftext|>`` in a text is its own token, the one after all ranks."""
    import tiktoken

    with open(ranks_file, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    special = {"<|endoftext|>": len(ranks)}
    split, whole = (tiktoken.Encoding("ranks", pat_str=p, mergeable_ranks=ranks, special_tokens=special) for p in (SPLIT, r"(?s).+"))

    def encode(text: str) -> list[int]:
        ids, start = [], 0
        for run in BLANKS.finditer(text):
            # The last blank belongs to what follows.
            end = run.end() - (run.end() < len(text))
            ids += split.encode(text[start : run.start()], allowed_special="all") + whole.encode(text[run.start() : end])
            start = end
        return ids + split.encode(text[start:], allowed_special="all")

    return encode


@lru_cache(maxsize=None)
def cuts(rest: int, capacity: int) -> tuple[tuple[int, int], ...]:
    """``(length, pieces in a sequence)`` for the pieces of a rest shorter than a sequence."""
    pieces = []
    while rest > capacity // FINE:
        count = -(-capacity // rest)
        pieces.append((capacity // count, count))
        rest -= capacity // count
    return (*pieces, (rest, capacity // rest)) if rest else tuple(pieces)


class Sequences:
    """Collects pieces and closes each sequence when its class's count is reached."""

    def __init__(self, first_id: int, capacity: int):
        self.next_id, self.capacity = first_id, capacity
        self.open: dict[int, list[tuple]] = defaultdict(list)
        self.rows: list[tuple] = []

    def add(self, doc, tokens: np.ndarray) -> None:
        full = len(tokens) - len(tokens) % self.capacity
        for start in range(0, full, self.capacity):
            self.close([(doc, start, tokens[start : start + self.capacity], len(tokens))])
        start = full
        for length, count in cuts(len(tokens) - full, self.capacity):
            self.open[count].append((doc, start, tokens[start : start + length], len(tokens)))
            start += length
            if len(self.open[count]) == count:
                self.close(self.open.pop(count))

    def close(self, pieces: list[tuple]) -> None:
        offset = 0
        for doc, start, ids, total in pieces:
            self.rows.append((doc, start, ids.tobytes(), total, self.next_id, offset))
            offset += len(ids)
        self.next_id += 1

    def finish(self) -> None:
        """Close what is open: sequences filled to the brim, then lengths that are powers of two."""
        pieces = [p for count in sorted(self.open) for p in self.open[count]]
        left = sum(len(p[2]) for p in pieces)
        self.open.clear()
        current: list[tuple] = []
        room = size = self._next_size(left)
        for doc, start, ids, total in pieces:
            while len(ids):
                part, ids = ids[:room], ids[room:]
                current.append((doc, start, part, total))
                start, room = start + len(part), room - len(part)
                if not room:
                    self.close(current)
                    left -= size
                    current, room = [], self._next_size(left)
                    size = room

    def _next_size(self, left: int) -> int:
        return self.capacity if left >= self.capacity else 1 << max(left.bit_length() - 1, 0)

    def taken(self) -> pd.DataFrame:
        rows, self.rows = self.rows, []
        return pd.DataFrame(rows, columns=["doc", "start", "ids", "doc_tokens", "sequence_id", "offset"])


def _pack(frames: Iterator[pd.DataFrame], ranks_file: str, capacity: int) -> Iterator[pd.DataFrame]:
    encode = encoder(ranks_file)
    sequences = Sequences(TaskContext.get().partitionId() << 33, capacity)
    for frame in frames:
        for doc, text in zip(frame["doc"], frame["text"], strict=True):
            sequences.add(doc, np.array([*encode(text or ""), END], dtype="<u4"))
        yield sequences.taken()
    sequences.finish()
    yield sequences.taken()

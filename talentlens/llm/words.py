"""Words and word shingles of texts, inside Spark tasks."""

from __future__ import annotations

import numpy as np

SPACE = ord(" ")
# An odd factor has an inverse modulo 2^64, which lets a hash of any stretch of
# bytes be read off two running sums.
FACTOR = 0x9E3779B97F4A7C15
INVERSE = pow(FACTOR, -1, 2**64)


def words(text: str | None) -> list[bytes]:
    """The words of ``text``: A-Z in lower case, split at blanks, tabs and line ends only."""
    return (text or "").encode("utf-8", "surrogatepass").lower().split()


def mixed(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values one to one, so that every bit depends on all others."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class Shingler:
    """Hashes all runs of ``size`` words of a text at once."""

    def __init__(self, size: int):
        self.size = size
        self.byte_value = mixed(np.arange(1, 257, dtype=np.uint64))
        self.powers = self.inverses = np.ones(1, dtype=np.uint64)

    def distinct(self, text: str | None) -> np.ndarray:
        """The sorted 64-bit hashes of the text's distinct shingles.

        A text with fewer words is one shingle; one without words has none.
        """
        tokens = words(text)
        if not tokens:
            return np.empty(0, dtype=np.uint64)
        raw = np.frombuffer(b" ".join(tokens), dtype=np.uint8)
        if len(raw) > len(self.powers):
            self._grow(2 * len(raw))
        sums = np.zeros(len(raw) + 1, dtype=np.uint64)
        np.cumsum(self.byte_value[raw] * self.powers[: len(raw)], out=sums[1:])
        gaps = np.flatnonzero(raw == SPACE)
        size = min(self.size, len(tokens))
        starts = np.concatenate(([0], gaps + 1))[: len(tokens) - size + 1]
        ends = np.concatenate((gaps, [len(raw)]))[size - 1 :]
        hashes = (sums[ends] - sums[starts]) * self.inverses[starts]
        return np.unique(mixed(hashes + (ends - starts).astype(np.uint64)))

    def _grow(self, length: int) -> None:
        for name, factor in (("powers", FACTOR), ("inverses", INVERSE)):
            steps = np.full(length, factor, dtype=np.uint64)
            steps[0] = 1
            setattr(self, name, np.cumprod(steps))

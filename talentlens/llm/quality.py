"""Scoring text quality by the votes of similar labelled documents."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from talentlens.llm.words import mixed, words

TERMS, TOPICS, NEIGHBOURS = 1024, 64, 15
#: At most so many labelled documents are learnt from.
SAMPLE = 4096
#: The last terms count how many of a document's words repeat, in eight steps.
REPEATS, STRETCH = 8, 128
#: Documents compared at once.
BLOCK = 1024


class QualityVote:
    """Labelled documents as latent-semantic vectors, with their labels."""

    def __init__(self, rarity: np.ndarray, topics: np.ndarray, vectors: np.ndarray, labels: np.ndarray):
        self.rarity, self.topics, self.vectors, self.labels = rarity, topics, vectors, labels

    @classmethod
    def fit(cls, examples: DataFrame, text_col: str = "text", label_col: str = "label", sample: int = SAMPLE) -> QualityVote:
        """Learn from at most ``sample`` rows of ``examples``, picked by a hash of their text.

        The rows' terms are counted by the executors. Their singular vectors
        are computed from one matrix of fixed size. Rows without a label teach
        nothing. With no examples at all, every score is 0.5.
        """
        picked = examples.filter(F.col(label_col).isNotNull()).select(F.col(text_col).alias("text"), F.col(label_col).cast("double").alias("label"))
        picked = picked.orderBy(F.xxhash64("text"), "label").limit(sample)
        rows = picked.mapInPandas(_counted, "terms binary, label double").toPandas()
        counts = np.array([np.frombuffer(x, dtype=np.float32) for x in rows["terms"]]).reshape(len(rows), TERMS)
        rarity = np.log((1 + len(rows)) / (1 + (counts > 0).sum(axis=0))).astype(np.float32) + 1
        weighted = unit(counts * rarity)
        _, found = np.linalg.eigh(weighted.T @ weighted)
        topics = np.ascontiguousarray(found[:, ::-1][:, :TOPICS], dtype=np.float32)
        return cls(rarity, topics, unit(weighted @ topics), rows["label"].to_numpy(dtype=np.float32))

    def score(self, texts: pd.Series) -> np.ndarray:
        """Between 0 and 1 for each text: its nearest neighbours' labels, weighted by similarity.

        A text without terms, such as an empty one, is like no other. It gets the mean of all labels.
        """
        if not len(self.labels):
            return np.full(len(texts), 0.5)
        vectors = unit(unit(term_counts(texts) * self.rarity) @ self.topics)
        near = vectors @ self.vectors.T
        best = np.argpartition(-near, min(NEIGHBOURS, near.shape[1]) - 1, axis=1)[:, :NEIGHBOURS]
        weight = np.maximum(np.take_along_axis(near, best, axis=1), 0.0).astype(np.float64) ** 4 + 1e-9
        votes = (weight * self.labels[best]).sum(axis=1) / weight.sum(axis=1)
        return np.clip(np.where(vectors.any(axis=1), votes, self.labels.mean()), 0.0, 1.0)


def quality_score(model: QualityVote, text_col: str = "text") -> Column:
    """The score of each text, as a column.

    The model, whose size is fixed, goes to every executor; whole texts are
    compared with all its vectors in blocks. A null text counts as empty.
    """
    shared = SparkSession.getActiveSession().sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        parts = [shared.value.score(texts[i : i + BLOCK]) for i in range(0, len(texts), BLOCK)]
        return pd.Series(np.concatenate([*parts, np.empty(0)]))

    return score(F.col(text_col))


def unit(rows: np.ndarray) -> np.ndarray:
    """Rows scaled to length 1; rows of zeros stay."""
    return rows / np.maximum(np.sqrt((rows * rows).sum(axis=1, keepdims=True)), 1e-12)


def term_counts(texts: pd.Series) -> np.ndarray:
    """Damped counts of each text's hashed letter triples, and how often its words repeat."""
    out = np.zeros((len(texts), TERMS), dtype=np.float32)
    for row, text in enumerate(texts):
        raw = np.frombuffer((text or "").encode("utf-8", "surrogatepass"), dtype=np.uint8).astype(np.uint32)
        if len(raw) > 2:
            triples = raw[:-2] << 16 | raw[1:-1] << 8 | raw[2:]
            bins = (triples * np.uint32(2654435761)) >> np.uint32(8)
            out[row, : TERMS - REPEATS] = np.bincount(bins % np.uint32(TERMS - REPEATS), minlength=TERMS - REPEATS)
        tokens = words(text)
        if tokens:
            out[row] = np.sqrt(out[row])
            # By stretches, as words recur in any long text.
            distinct = sum(len(set(tokens[i : i + STRETCH])) for i in range(0, len(tokens), STRETCH))
            share = 1 - distinct / len(tokens)
            out[row, TERMS - REPEATS + min(int(share * REPEATS), REPEATS - 1)] = np.sqrt((out[row] ** 2).sum()) / 2
    return out


def _counted(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for frame in frames:
        yield pd.DataFrame({"terms": [x.tobytes() for x in term_counts(frame["text"])], "label": frame["label"]})


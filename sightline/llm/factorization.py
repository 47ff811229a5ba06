"""Text quality classifier: a factorisation machine over words, structure and metadata.

Features are a text's distinct words, hashed to a fixed number of places; its
structure, such as the share of capitals, symbols or repeated words, cut into
levels; and, if asked for, metadata columns. Each feature has a weight and a
short vector, and each pair of features interacts by the product of their
vectors. The sum over all pairs is half of the squared sum minus the sum of
squares, so a text is scored in time proportional to its features.

The model is fitted on the driver to a bounded sample of labelled rows and is
applied to every row in Spark. Null and empty texts have structure features
only and get a score like any other.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sightline.llm.text import free_name, split_words

#: Places for hashed words and metadata.
WORD_PLACES = 1 << 16
#: Levels of each structure statistic.
LEVELS = 16

#: Kind of each byte: 0 other, 1 small letter, 2 capital, 3 digit, 4 white space, 5 stop or comma,
#: 6 exclamation mark, 7 bar, 8 other symbol, 9 line feed.
_KINDS = np.zeros(256, dtype=np.int64)
for _kind, _characters in enumerate((b"abcdefghijklmnopqrstuvwxyz", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789",
                                     b" \t\r\x0b\x0c", b".,;:?", b"!", b"|", b"#*$%&<>{}[]=_~^\\/@+", b"\n"), 1):
    _KINDS[list(_characters)] = _kind
N_KINDS = 10
#: Structure statistics: shares of the byte kinds, length, word length, distinct words.
N_STATS = N_KINDS + 3
PLACES = WORD_PLACES + N_STATS * LEVELS


def _structure(text: bytes, words: int, distinct: int) -> np.ndarray:
    """The place of each structure statistic's level."""
    counts = np.zeros(N_KINDS, dtype=np.int64)
    for start in range(0, len(text), 1 << 20):
        counts += np.bincount(_KINDS[np.frombuffer(text, np.uint8, min(1 << 20, len(text) - start), start)],
                              minlength=N_KINDS)
    shares = counts / max(len(text), 1)
    levels = np.concatenate([
        # Shares on a logarithmic scale: one level for each halving.
        np.clip(LEVELS - 1 + np.floor(np.log2(np.maximum(shares, 2.0**-LEVELS))), 0, LEVELS - 1),
        [min(np.log2(words + 1), LEVELS - 1), min(len(text) / max(words, 1), LEVELS - 1),
         (LEVELS - 1) * min(distinct / max(words, 1), 1.0)]]).astype(np.int64)
    return WORD_PLACES + np.arange(N_STATS) * LEVELS + levels


def _places(texts: pd.Series, hashes: pd.Series, words: pd.Series) -> list[np.ndarray]:
    """The features of each text."""
    found = []
    for text, own, count in zip(texts, hashes, words):
        own = np.asarray(own, dtype=np.int64)
        found.append(np.concatenate([_structure(text, count, len(own)), np.unique(own % WORD_PLACES)]))
    return found


@dataclass(frozen=True)
class FactorizationMachine:
    """Weights and vectors of all places."""

    bias: float
    weights: np.ndarray
    vectors: np.ndarray

    def scores(self, places: list[np.ndarray]) -> np.ndarray:
        """The probability of label 1 for each list of features."""
        if not places:
            return np.zeros(0)
        at, values, starts = _flat(places)
        return _sigmoid(self.bias + _sums(self.weights, self.vectors, at, values, starts)[0])


def _flat(places: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All features in a row, their values, and where each text starts.

    Words share a weight of one between them, so long texts do not drown the structure.
    """
    at = np.concatenate(places)
    sizes = np.array([len(p) for p in places])
    values = np.where(at < WORD_PLACES, np.repeat(1 / np.sqrt(np.maximum(sizes - N_STATS, 1)), sizes), 1.0)
    return at, values, np.concatenate([[0], np.cumsum(sizes)[:-1]])


def _sums(weights, vectors, at, values, starts) -> tuple[np.ndarray, np.ndarray]:
    """The linear part plus all pair interactions of each text, and the sums of its vectors."""
    scaled = vectors[at] * values[:, None]
    sums = np.add.reduceat(scaled, starts)
    squares = np.add.reduceat((scaled**2).sum(axis=1), starts)
    return np.add.reduceat(weights[at] * values, starts) + 0.5 * ((sums**2).sum(axis=1) - squares), sums


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def fit(places: list[np.ndarray], labels: np.ndarray, rank: int = 4, epochs: int = 12, batch: int = 128,
        rate: float = 0.1, decay: float = 1e-4, seed: int = 0) -> FactorizationMachine:
    """Fit by stochastic gradient steps, scaled for each place by its past gradients."""
    draw = np.random.default_rng(seed)
    bias, weights = 0.0, np.zeros(PLACES)
    vectors = draw.normal(0, 0.05, (PLACES, rank))
    past_weights, past_vectors = np.full(PLACES, 1e-6), np.full((PLACES, rank), 1e-6)
    for _ in range(epochs):
        order = draw.permutation(len(places))
        for start in range(0, len(order), batch):
            own = order[start:start + batch]
            at, values, starts = _flat([places[i] for i in own])
            raw, sums = _sums(weights, vectors, at, values, starts)
            error = (_sigmoid(bias + raw) - labels[own]) / len(own)
            text = np.repeat(np.arange(len(own)), np.diff(np.append(starts, len(at))))
            slope = error[text] * values
            bias -= rate * error.sum()
            used, place = np.unique(at, return_inverse=True)
            grad = np.bincount(place, slope) + decay * weights[used]
            past_weights[used] += grad**2
            weights[used] -= rate * grad / np.sqrt(past_weights[used])
            for k in range(rank):
                pull = slope * (sums[text, k] - vectors[at, k] * values)
                grad = np.bincount(place, pull) + decay * vectors[used, k]
                past_vectors[used, k] += grad**2
                vectors[used, k] -= rate * grad / np.sqrt(past_vectors[used, k])
    return FactorizationMachine(bias, weights.astype(np.float32), vectors.astype(np.float32))


def _inputs(text: Column, metadata: Sequence[str]) -> tuple[Column, Column, Column]:
    """Text bytes, hashes of distinct words and metadata, number of words."""
    words = split_words(text)
    named = [F.array(F.xxhash64(F.lit(c), F.col(c))) for c in metadata]
    hashes = F.array_distinct(F.concat(F.transform(words, lambda w: F.xxhash64(w)), *named))
    return F.coalesce(text, F.lit("")).cast("binary"), hashes, F.size(words)


def learn(docs: DataFrame, labels: DataFrame, label: str, text: str = "text", key: str = "doc_id",
          metadata: Sequence[str] = (), max_rows: int = 8000) -> FactorizationMachine:
    """Fit to at most ``max_rows`` labelled documents: those whose keys have the smallest hashes.

    The sample is drawn from the labels alone and broadcast, so that only the
    sampled documents' features leave the tasks that read them.
    """
    @F.pandas_udf("array<int>")
    def features(texts: pd.Series, hashes: pd.Series, words: pd.Series) -> pd.Series:
        return pd.Series(_places(texts, hashes, words))

    target = free_name(docs, "label")
    known = labels.where(F.col(label).isNotNull()).select(key, F.col(label).cast("double").alias(target))
    sample = known.orderBy(F.xxhash64(key), key, target).limit(max_rows)
    rows = docs.join(F.broadcast(sample), key).select(
        features(*_inputs(F.col(text), metadata)).alias("places"), F.col(target).alias("label")).toPandas()
    return fit([np.asarray(p, dtype=np.int64) for p in rows["places"]], rows["label"].to_numpy())


def score_quality(df: DataFrame, model: FactorizationMachine, name: str = "score", text: str = "text",
                  metadata: Sequence[str] = ()) -> DataFrame:
    """The table with each text's probability of label 1."""
    shared = df.sparkSession.sparkContext.broadcast(model)  # of fixed size

    @F.pandas_udf("double")
    def score(texts: pd.Series, hashes: pd.Series, words: pd.Series) -> pd.Series:
        found = [shared.value.scores(_places(texts[i:i + 256], hashes[i:i + 256], words[i:i + 256]))
                 for i in range(0, len(texts), 256)]
        return pd.Series(np.concatenate(found) if found else np.zeros(0))

    return df.withColumn(name, score(*_inputs(F.col(text), metadata)))

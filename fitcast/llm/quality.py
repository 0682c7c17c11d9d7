"""Text quality: logistic regression on hashed word n-grams, fitted by follow-the-regularised-leader.

Each word gives two kinds of feature: the word itself, and its shape (runs of
letters, digits and the marks around them; a word equal to the one before it
has a shape of its own). Features are hashed single words and pairs of both
kinds, weighted by their frequency in the document, so that a score is one
sparse dot product per document.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame

from fitcast.llm.labelled import fitted, labelled_sample, logistic, score_frame
from fitcast.llm.words import LOWER, hash_pieces, mix, text_runs, word_limits

BITS = 20
#: Features per word: word, pair of words, shape, pair of shapes.
KINDS = 4

_CODES = np.arange(256)
#: Character classes of shapes: letters, capitals and digits; marks stand for themselves.
SHAPES = np.select([(_CODES > 127) | ((_CODES >= 97) & (_CODES <= 122)), (_CODES >= 65) & (_CODES <= 90),
                    (_CODES >= 48) & (_CODES <= 57)], [97, 65, 48], _CODES).astype(np.uint8)
REPEATED = np.uint64(0x5DEECE66D)


def features(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashed features of a run of texts, ``KINDS`` rows by words, and where each text's words begin."""
    starts, ends, bounds = word_limits(data, offsets)
    if not len(starts):
        return np.zeros((KINDS, 0), np.int64), bounds
    word = hash_pieces(LOWER[data], starts, ends)
    classes = SHAPES[data]
    kept = np.ones(len(data), bool)
    kept[1:] = classes[1:] != classes[:-1]
    kept[starts] = True
    place = np.cumsum(kept)
    shape = hash_pieces(classes[kept], place[starts] - 1, place[ends - 1])
    first = np.zeros(len(word), bool)
    first[bounds[:-1][bounds[:-1] < len(word)]] = True
    again = np.zeros(len(word), bool)
    again[1:] = word[1:] == word[:-1]
    shape = np.where(again & ~first, REPEATED, shape)

    def pairs(x: np.ndarray) -> np.ndarray:
        before = np.roll(x, 1)
        before[first] = 0
        return mix(before * np.uint64(3) + x)

    mask = np.uint64((1 << BITS) - 1)
    kinds = (word, pairs(word), shape, pairs(shape))
    return np.stack([(mix(x + np.uint64(i)) & mask).astype(np.int64) for i, x in enumerate(kinds)]), bounds


def fit(batches, alpha: float = 0.5, beta: float = 1.0, l1: float = 0.2, l2: float = 0.1) -> bytes:
    """One pass of per-coordinate FTRL-proximal updates; returns the bias and the weights."""
    z, n = np.zeros((1 << BITS) + 1), np.zeros((1 << BITS) + 1)

    def weights(z: np.ndarray, n: np.ndarray) -> np.ndarray:
        return np.where(np.abs(z) <= l1, 0, -(z - np.sign(z) * l1) / ((beta + np.sqrt(n)) / alpha + l2))

    for batch in batches:
        labels = batch.column(1).to_pylist()
        for first, _, data, offsets in text_runs(batch.column(0)):
            found, bounds = features(data, offsets)
            for row in range(len(bounds) - 1):
                index, counts = np.unique(found[:, bounds[row]:bounds[row + 1]], return_counts=True)
                index = np.append(index, 1 << BITS)  # the bias
                x = np.append(counts * (10.0 / max(1, bounds[row + 1] - bounds[row])), 1.0)
                w = weights(z[index], n[index])
                gradient = (logistic(w @ x) - labels[first + row]) * x
                step = (np.sqrt(n[index] + gradient ** 2) - np.sqrt(n[index])) / alpha
                z[index] += gradient - step * w
                n[index] += gradient ** 2
    return weights(z, n).astype(np.float32).tobytes()


def score_texts(column: pa.Array, weights: np.ndarray) -> np.ndarray:
    """Probability of good quality of each text; a text without words gets the bias alone."""
    out = np.zeros(len(column))
    for first, after, data, offsets in text_runs(column):
        found, bounds = features(data, offsets)
        sums = np.zeros(found.shape[1] + 1)
        np.cumsum(weights[found].sum(axis=0, dtype=np.float64), out=sums[1:])
        out[first:after] = (sums[bounds[1:]] - sums[bounds[:-1]]) * 10 / np.maximum(1, np.diff(bounds))
    return logistic(out + weights[-1])


def score_quality(docs: DataFrame, labels: DataFrame, training: Column | None = None,
                  scored: DataFrame | None = None, max_rows: int = 20_000) -> DataFrame:
    """Fit on labelled ``docs`` and score ``scored`` (or ``docs``): ``(doc_id, score, predicted)``.

    ``labels`` has ``doc_id`` and ``quality`` (1 good, 0 poor). At most about
    ``max_rows`` labelled documents are learned from. Null texts score like
    empty ones. Without any label every text scores 0.5.
    """
    model = fitted(labelled_sample(docs, labels, "quality", training, max_rows), fit)
    weights = np.frombuffer(model, np.float32) if model else np.zeros((1 << BITS) + 1, np.float32)
    shared = docs.sparkSession.sparkContext.broadcast(weights)
    return score_frame(docs if scored is None else scored, lambda texts: score_texts(texts, shared.value))

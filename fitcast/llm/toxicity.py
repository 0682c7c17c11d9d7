"""Toxicity: a linear classifier on character n-grams scaled by naive Bayes log-count ratios.

A naive Bayes pass measures, for every hashed n-gram, how much likelier it is
in toxic text. N-grams that say little are dropped; the others, scaled by
their log-count ratio and taken as present or absent, feed a logistic
regression.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame

from fitcast.llm.labelled import fitted, labelled_sample, logistic, score_frame
from fitcast.llm.words import text_runs

BITS = 22
SIZES = (4, 5)
#: An n-gram counts as evidence if it is this many times likelier in one class, and in this many labelled documents.
LEAST_RATIO, LEAST_DOCUMENTS = 4.0, 3

_SPACE_OR_CAPITAL = np.arange(128, dtype=np.uint32)
_SPACE_OR_CAPITAL[[9, 10, 11, 12, 13]] = 32
_SPACE_OR_CAPITAL[65:91] += 32


def grams(column: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Hashed character n-grams for runs of texts: first row, row after the last, hashes, their rows."""
    for first, after, data, offsets in text_runs(column, 1 << 19):
        points = np.frombuffer(data.tobytes().decode("utf-8", "surrogatepass").encode("utf-32-le", "surrogatepass"),
                               np.uint32)
        ascii_ = points < 128
        points = np.where(ascii_, _SPACE_OR_CAPITAL[np.where(ascii_, points, 0)], points)
        begins = np.zeros(len(data) + 1, np.int64)
        np.cumsum((data & 0xC0) != 0x80, out=begins[1:])
        row = np.repeat(np.arange(len(offsets) - 1, dtype=np.int32), np.diff(begins[offsets]))
        rolled, out, rows = points.copy(), [], []
        for size in range(2, max(SIZES) + 1):
            rolled = rolled[:-1] * np.uint32(0x01000193) + points[size - 1:]
            if size in SIZES:
                inside = row[:len(rolled)] == row[size - 1:]
                mixed = (rolled ^ (rolled >> np.uint32(15))) * np.uint32(0x2C1B3C6D)
                out.append((mixed >> np.uint32(32 - BITS))[inside])
                rows.append(row[:len(rolled)][inside])
        yield first, after, np.concatenate(out), np.concatenate(rows)


def distinct_active(hashes: np.ndarray, rows: np.ndarray, active: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Rows and hashes of the active n-grams, each once per row."""
    chosen = np.flatnonzero(active[hashes])
    keys = np.unique(rows[chosen].astype(np.int64) << BITS | hashes[chosen])
    return keys >> BITS, keys & ((1 << BITS) - 1)


def log_ratios(batches, least_ratio: float = LEAST_RATIO, least_documents: int = LEAST_DOCUMENTS) -> bytes:
    """Naive Bayes log-count ratio of every hashed n-gram; 0 where it is weak evidence."""
    counts, docs = np.ones((2, 1 << BITS), np.float32), np.full(2, 2.0)
    for batch in batches:
        labels = np.asarray(batch.column(1).to_pylist(), np.int64)
        np.add.at(docs, labels, 1)
        for first, after, hashes, rows in grams(batch.column(0)):
            keys = np.unique(rows.astype(np.int64) << BITS | hashes)
            of = labels[first:after][keys >> BITS]
            for label in (0, 1):
                counts[label] += np.bincount(keys[of == label] & ((1 << BITS) - 1), minlength=1 << BITS)
    ratio = np.log(counts[1] / docs[1]) - np.log(counts[0] / docs[0])
    seen = counts.sum(axis=0) - 2 >= least_documents  # each class starts at one
    return np.where(seen & (np.abs(ratio) >= np.log(least_ratio)), ratio, 0).astype(np.float32).tobytes()


def fit(batches, ratios: np.ndarray, epochs: int = 20, rate: float = 0.1, l2: float = 1e-4) -> bytes:
    """Logistic regression on scaled n-grams by adaptive gradient steps; returns scaled weights and bias."""
    found, labels = [], []
    for batch in batches:
        labels += batch.column(1).to_pylist()
        for first, after, hashes, rows in grams(batch.column(0)):
            row, index = distinct_active(hashes, rows, ratios)
            found += np.split(index.astype(np.int32), np.searchsorted(row, np.arange(1, after - first)))
    weights, squares = np.full((1 << BITS) + 1, 0.1, np.float32), np.full((1 << BITS) + 1, 1e-3, np.float32)
    weights[-1] = 0
    scales = np.append(ratios, np.float32(1))
    for epoch in range(epochs):
        for i in np.random.default_rng(epoch).permutation(len(found)):
            index = np.append(found[i], 1 << BITS)
            x = scales[index]
            gradient = (logistic(weights[index] @ x) - labels[i]) * x + l2 * weights[index]
            squares[index] += gradient ** 2
            weights[index] -= rate * gradient / np.sqrt(squares[index])
    return (weights * scales).astype(np.float32).tobytes()


def score_texts(column: pa.Array, weights: np.ndarray) -> np.ndarray:
    """Probability that each text is toxic; a text without evidence gets the bias alone."""
    out = np.zeros(len(column))
    for first, after, hashes, rows in grams(column):
        row, index = distinct_active(hashes, rows, weights)
        out[first:after] = np.bincount(row, weights[index], after - first)
    return logistic(out + weights[-1])


def score_toxicity(docs: DataFrame, labels: DataFrame, training: Column | None = None,
                   max_rows: int = 20_000, least_ratio: float = LEAST_RATIO,
                   least_documents: int = LEAST_DOCUMENTS) -> DataFrame:
    """Fit on labelled documents and score all: ``(doc_id, score, predicted)``.

    ``labels`` has ``doc_id`` and ``toxic`` (1 toxic, 0 not). At most about
    ``max_rows`` labelled documents are learned from. N-grams in fewer than
    ``least_documents`` of them, or less than ``least_ratio`` times likelier in
    one class, have no weight: rare or even ones would fit chance. With 1 for
    both, all n-grams of the sample count. Null texts score like empty ones.
    Without any label every text scores 0.5.
    """
    context = docs.sparkSession.sparkContext
    sample = labelled_sample(docs, labels, "toxic", training, max_rows)
    weights = np.zeros((1 << BITS) + 1, np.float32)
    if model := fitted(sample, lambda batches: log_ratios(batches, least_ratio, least_documents)):
        ratios = context.broadcast(np.frombuffer(model, np.float32))
        if model := fitted(sample, lambda batches: fit(batches, ratios.value)):
            weights = np.frombuffer(model, np.float32)
    shared = context.broadcast(weights)
    return score_frame(docs, lambda texts: score_texts(texts, shared.value))

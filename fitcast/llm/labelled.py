"""Labelled text for fitting classifiers, and the frames that score with them."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fitcast.session import ship_package

#: A prediction of 1 needs at least this score.
DECISION = 0.7

SCORES = "doc_id long, score double, predicted int"


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, training: Column | None = None,
                    max_rows: int = 20_000) -> DataFrame:
    """``(text, label)`` of at most about ``max_rows`` labelled documents, chosen by a hash of their id.

    ``training`` is a condition on ``doc_id`` that rows must meet. Rows without
    a label, or with one other than 0 and 1, are left out. As the number of
    chosen rows is bounded, their labels are broadcast and texts stay in place.
    """
    usable = labels.select(F.col("doc_id").cast("long"), F.col(label).cast("int").alias("label")).where("label in (0, 1)")
    if training is not None:
        usable = usable.where(training)
    share = min(1.0, max_rows / max(1, usable.count()))
    chosen = usable.where(F.pmod(F.xxhash64("doc_id", F.lit(17)), F.lit(1 << 20)) < int(share * (1 << 20)))
    return (docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
            .join(F.broadcast(chosen.distinct()), "doc_id").select("text", "label"))


def fitted(sample: DataFrame, fit: Callable) -> bytes | None:
    """Run ``fit(batches) -> bytes`` over the whole sample in one task and return what it learned.

    Rows come in the order of a hash of their text, so a rerun learns the same
    however the sample was dealt.
    """
    ship_package(sample.sparkSession)

    def run(batches):
        yield pa.RecordBatch.from_arrays([pa.array([fit(batches)], pa.binary())], ["model"])

    row = sample.repartition(1).sortWithinPartitions(F.xxhash64("text"), "text", "label").mapInArrow(run, "model binary").first()
    return bytes(row["model"]) if row else None


def score_frame(docs: DataFrame, score: Callable[[pa.Array], np.ndarray]) -> DataFrame:
    """``(doc_id, score, predicted)`` for every row, from a function of the column of texts."""
    ship_package(docs.sparkSession)

    def run(batches):
        for batch in batches:
            scores = score(batch.column(1))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(scores), pa.array((scores >= DECISION).astype(np.int32))],
                ["doc_id", "score", "predicted"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(run, SCORES)


def logistic(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -35, 35)))

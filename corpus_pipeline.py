"""Prepare a corpus for training: poor text, copies, repeats and test items go, then sources are mixed.

``STAGES`` lists the steps in order. Each takes (spark, docs, folder) and
returns the documents it keeps; ``run`` applies them to the table of documents
in a folder and stores the result of each step in the shared scratch folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fitcast.llm import decontaminate, mixture, quality, queries, repeats, simhash
from fitcast.session import scratch_path
from fitcast.sources.tables import write_parquet

#: Documents with a lower probability of good quality go.
LEAST_QUALITY = 0.5


def drop_poor_text(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents whose text the quality classifier accepts."""
    scores = quality.score_quality(docs, queries.table(spark, folder, "labels"))
    return docs.join(scores.where(F.col("score") < LEAST_QUALITY).select("doc_id"), "doc_id", "left_anti")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document, that with the smallest id, of each group of near-duplicates."""
    return simhash.keep_one_per_group(docs, shingle=3)


def cut_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, without the lines and passages that an earlier one holds; ``n_chars`` follows the text."""
    return repeats.remove_repeats(docs, report=None)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that contain no benchmark item."""
    leaks = decontaminate.find_leaks(docs, queries.benchmark_items(spark, folder))
    return docs.join(leaks.select("doc_id"), "doc_id", "left_anti")


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The training mixture: each document as often as its source's target weight asks."""
    return mixture.mix_sources(docs)


STAGES = [
    ("quality", drop_poor_text),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_lines", cut_repeated_lines),
    ("benchmark_leaks", drop_benchmark_leaks),
    ("source_mixture", mix_sources),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of a folder."""
    docs = queries.table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = write_parquet(stage(spark, docs, folder), scratch_path(spark, f"corpus-{name}"))
    return docs

"""Text-preparation queries over the tables of one folder, with production parameters."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fitcast.llm import (archive, decontaminate, language_model, mixture, multiset_hash, packing, quality, repeats,
                         simhash, toxicity)
from fitcast.llm import token_counts as tokenizer
from fitcast.session import scratch_path
from fitcast.sources.tables import write_parquet


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def fold(parts: int) -> Column:
    """The part, of so many, that a document belongs to by the CRC-32 of its id."""
    return F.crc32(F.col("doc_id").cast("string")) % parts


def benchmark_items(spark: SparkSession, folder: str) -> DataFrame:
    question, answer = decontaminate.split_item(F.col("text"))
    return table(spark, folder, "benchmark").select(
        "item_id", question.alias("question"), answer.alias("answer"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that contain a benchmark item, with the item and how much of it was found."""
    return decontaminate.find_leaks(table(spark, folder, "documents"), benchmark_items(spark, folder))


def _with_fold(scores: DataFrame, held_out: Column) -> DataFrame:
    return scores.select("doc_id", held_out.alias("held_out"), "score", "predicted")


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learned from two thirds of the labels."""
    docs = table(spark, folder, "documents")
    return _with_fold(toxicity.score_toxicity(docs, table(spark, folder, "labels"), fold(3) != 1), fold(3) == 1)


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document, learned from three quarters of the labels."""
    docs = table(spark, folder, "documents")
    return _with_fold(quality.score_quality(docs, table(spark, folder, "labels"), fold(4) != 2), fold(4) == 2)


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    return simhash.near_duplicate_groups(table(spark, folder, "documents"), shingle=3).select(
        "doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id")


def repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the lines that an earlier one holds, and the spans removed."""
    return repeats.remove_repeats(table(spark, folder, "documents"))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write every page to WARC bundles in the shared scratch folder and read the archive back."""
    base = scratch_path(spark, "warc")
    index = write_parquet(archive.write_archive(table(spark, folder, "pages"), f"{base}/bundles"), f"{base}/index")
    return archive.read_archive(index).drop("url")


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mixture of all sources takes."""
    sized = mixture.sized_documents(table(spark, folder, "documents"))
    return mixture.with_repeats(sized, mixture.mixture_plan(sized)).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("repeats")).alias("taken"))


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log-probability of every document under a model of four fifths of them."""
    scores = language_model.score_documents(table(spark, folder, "documents"), fold(5) != 1)
    return scores.select("doc_id", (fold(5) == 1).alias("held_out"), "n_tokens", "n_known", "train_tokens",
                         "base_score", "score")


def token_counts(spark: SparkSession, folder: str, model_file: str | None = None) -> DataFrame:
    """Unigram token count of every document; the vocabulary is found in TOKENIZER_DIR by default."""
    model_file = model_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return tokenizer.count_tokens(table(spark, folder, "documents"), model_file)


def packed_documents(spark: SparkSession, folder: str, model_file: str | None = None) -> DataFrame:
    """Every document in training windows of 2,048 tokens; the vocabulary is found in TOKENIZER_DIR by default."""
    model_file = model_file or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return packing.pack_documents(table(spark, folder, "documents"), model_file).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def edited_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of every document and of the same text with its last third replaced.

    The replacement is the beginning of the next document by descending id, so
    the likenesses show how fingerprints follow a large edit, and what they say
    of unrelated text.
    """
    text = F.coalesce("text", F.lit(""))
    docs = table(spark, folder, "documents").select("doc_id", text.alias("text")).withColumn(
        "vector", multiset_hash.fingerprint(F.col("text")))
    pairs = (multiset_hash.with_next(docs, ["text", "vector"])
             .withColumn("n_chars", F.char_length("text").cast("long"))
             .withColumn("changed", F.floor(F.col("n_chars") / 3).cast("int"))
             .withColumn("edited", F.concat(F.left("text", F.col("n_chars").cast("int") - F.col("changed")),
                                            F.left("next_text", F.col("changed"))))
             .withColumn("edited_vector", multiset_hash.fingerprint(F.col("edited"))))
    return pairs.select(
        "doc_id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"),
        multiset_hash.hex_digits(F.col("vector")).alias("fingerprint"),
        multiset_hash.hex_digits(F.col("edited_vector")).alias("edited_fingerprint"),
        multiset_hash.likeness(F.col("vector"), F.col("edited_vector")).alias("near_edited"),
        multiset_hash.likeness(F.col("vector"), F.col("next_vector")).alias("near_next"))

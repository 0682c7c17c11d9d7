"""Every operator takes nulls, empty and very long texts, repeated rows, clashing columns and empty tables."""

import os

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from fitcast.llm import (archive, decontaminate, language_model, mixture, multiset_hash, quality, repeats, simhash,
                         token_counts, toxicity)
from rows import DOCUMENTS, documents, odd_documents


@pytest.fixture(scope="module")
def labels(spark):
    return spark.createDataFrame([(3, 1, 0), (4, 0, 1), (5, None, None), (99, 1, 1), (None, 1, 1), (6, 1, 0)],
                                 "doc_id long, quality int, toxic int")


def items(spark):
    return spark.createDataFrame([("a", "which word is it", "word"), ("b", None, ""), (None, "end", None), ("a", "x", "x")],
                                 "item_id string, question string, answer string")


def model_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


KEEP_ALL_ROWS = {
    "quality": lambda docs, labels: quality.score_quality(docs, labels),
    "toxicity": lambda docs, labels: toxicity.score_toxicity(docs, labels),
    "near_duplicates": lambda docs, labels: simhash.near_duplicate_groups(docs),
    "repeats": lambda docs, labels: repeats.remove_repeats(docs),
    "language_model": lambda docs, labels: language_model.score_documents(docs, F.col("doc_id") != 4),
    "token_counts": lambda docs, labels: token_counts.count_tokens(docs, model_file()),
    "fingerprints": lambda docs, labels: multiset_hash.with_next(docs.select(
        "doc_id", multiset_hash.fingerprint(F.col("text")).alias("v")), ["v"]),
}


@pytest.mark.parametrize("name", KEEP_ALL_ROWS)
def test_all_rows_come_back(spark, labels, name):
    docs = odd_documents(spark)
    assert KEEP_ALL_ROWS[name](docs, labels).count() == docs.count()
    assert KEEP_ALL_ROWS[name](spark.createDataFrame([], DOCUMENTS), labels).count() == 0


def test_classifiers_without_labels_are_undecided(spark, labels):
    docs = documents(spark, ["one text", None])
    none = labels.where("doc_id < 0")
    for scores in (quality.score_quality(docs, none), toxicity.score_toxicity(docs, none)):
        assert {r["score"] for r in scores.collect()} == {0.5}


def test_leaks_of_odd_tables(spark):
    found = decontaminate.find_leaks(odd_documents(spark), items(spark))
    assert {(r["doc_id"], r["item_id"]) for r in found.collect()} == {(10, None), (7, "a")} - {(7, "a")}
    assert decontaminate.find_leaks(odd_documents(spark), items(spark).limit(0)).count() == 0
    assert decontaminate.find_leaks(odd_documents(spark).limit(0), items(spark)).count() == 0


def test_mixture_of_odd_tables(spark):
    docs = odd_documents(spark)
    mixed = mixture.mix_sources(docs)
    assert mixed.columns == [c for c in docs.columns if c != "repetition"] + ["repetition"]
    assert mixed.where("size is not null and size <> 7").count() == 0
    assert mixture.mix_sources(docs.limit(0)).count() == 0
    assert mixture.mix_sources(docs.where("text is null")).count() == 0


def test_archive_of_odd_tables(spark, tmp_path):
    pages = spark.createDataFrame([(1, None, None), (2, "http://a/ü x\r\n", ""), (2, "http://a/ü x\r\n", ""),
                                   (None, "u", "<p>"), (3, "", "y" * 3_000_000)], "page_id long, url string, html string")
    for name, rows in (("full", pages), ("none", pages.limit(0))):
        index = archive.write_archive(rows, str(tmp_path / name))
        index.write.parquet(str(tmp_path / f"{name}-index"))
        back = archive.read_archive(spark.read.parquet(str(tmp_path / f"{name}-index")))
        assert back.count() == rows.count()


@pytest.mark.parametrize("stage", range(len(corpus_pipeline.STAGES)))
def test_pipeline_stages_take_odd_tables(spark, labels, tmp_path, stage):
    labels.write.parquet(str(tmp_path / "labels.parquet"))
    spark.createDataFrame([("a", "some test item of a few words"), ("b", None), (None, "")],
                          "item_id string, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    for docs in (odd_documents(spark), odd_documents(spark).limit(0)):
        kept = corpus_pipeline.STAGES[stage][1](spark, docs, str(tmp_path))
        kept.write.parquet(str(tmp_path / f"out-{docs.count()}"))
        if stage < len(corpus_pipeline.STAGES) - 1:
            assert kept.dtypes == docs.dtypes

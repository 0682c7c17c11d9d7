"""Proofs of a Merkle manifest against a tree built row by row."""

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from fitcast.llm import merkle
from rows import DOCUMENTS, odd_documents


def sha(text: str) -> str:
    return hashlib.sha256(text.encode("utf-8")).hexdigest()


def row_digest(values) -> str:
    return sha("".join("-" if v is None else f"{len(str(v).encode('utf-8'))}:{v}" for v in values))


def tree(digests):
    """Top digest and, for each leaf, the siblings before and after it at every level."""
    steps, at = [[] for _ in digests], list(range(len(digests)))
    while len(digests) > 1:
        for leaf, k in enumerate(at):
            first = k // 8 * 8
            steps[leaf].append(("".join(digests[first:k]), "".join(digests[k + 1:first + 8])))
            at[leaf] = k // 8
        digests = [sha("".join(digests[i:i + 8])) for i in range(0, len(digests), 8)]
    return digests[0], steps


def expected(rows):
    """``(doc_id, digest, subroot, root, steps)`` of rows ``(doc_id, text, lang)``."""
    groups = {}
    for doc_id, text, lang in rows:
        groups.setdefault(lang, []).append((doc_id is not None, doc_id or 0, row_digest((doc_id, text)), doc_id))
    names = sorted(groups, key=lambda g: (g is not None, (g or "").encode("utf-8")))
    tops = [tree([r[2] for r in sorted(groups[g], key=lambda r: r[:3])]) for g in names]
    root, upper = tree([top for top, _ in tops])
    return [(r[3], r[2], top, root, own + up) for g, (top, steps), up in zip(names, tops, upper)
            for r, own in zip(sorted(groups[g], key=lambda r: r[:3]), steps)]


def proofs(docs):
    found = merkle.prove_rows(docs, merkle.row_digest("doc_id", "text"), "lang", ["doc_id"])
    return [(r.doc_id, r.digest, r.subroot, r.root, [tuple(s) for s in r.steps])
            for r in found.select("doc_id", "digest", "subroot", "root", "steps").collect()]


def ordered(rows):
    return sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1], r[4]))


@pytest.mark.parametrize("sizes", [[1], [8], [9, 1], [65, 8, 1, 600], [3] * 10])
def test_equals_plain_tree(spark, sizes):
    draw = random.Random(5)
    rows = [(draw.randrange(10_000), f"text {draw.random()}", None if g == 1 else f"l{g}")
            for g, size in enumerate(sizes) for _ in range(size)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string").repartition(5)
    assert ordered(proofs(docs)) == ordered(expected(rows))


def test_odd_tables(spark):
    docs = odd_documents(spark)
    rows = [tuple(r) for r in docs.select("doc_id", "text", "lang").collect()]
    assert ordered(proofs(docs)) == ordered(expected(rows))
    assert proofs(spark.createDataFrame([], DOCUMENTS)) == []


def test_altered_row_misses_the_root(spark):
    docs = spark.createDataFrame([(i, f"text {i}", "en") for i in range(20)], "doc_id long, text string, lang string")
    found = merkle.prove_rows(docs, merkle.row_digest("doc_id", "text"), "lang", ["doc_id"])
    other = F.when(F.col("doc_id") == 7, merkle.row_digest("doc_id", F.lit("other"))).otherwise(F.col("digest"))
    misses = found.where(merkle.fold(other) != F.col("root")).select("doc_id").collect()
    assert [r.doc_id for r in misses] == [7]

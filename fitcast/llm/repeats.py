"""Removal of repeated lines, paragraphs and passages across a collection of documents.

Units are hashed in normal form, their digests are grouped over all documents,
and the earliest occurrence of each stays. Lines (or paragraphs) are found where
they are repeated as a whole. Passages find what is repeated inside longer or
differently broken lines: they begin and end after words that are picked by
their own hash, so a copied stretch of text has the same passages wherever it
stands, but for a few words at either end.
"""

from __future__ import annotations

import re
import unicodedata

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructField, StructType

from fitcast.llm.words import LOWER, hash_pieces, hash_ranges, text_runs, word_limits
from fitcast.session import scratch_path, ship_package
from fitcast.sources.tables import write_parquet

#: What ends a unit; the break belongs to the unit before it.
BREAKS = {"line": r"\n", "paragraph": r"\n[^\S\n]*\n\s*"}

OCCURRENCES = "doc_id long, version long, start int, end int, digest binary"
#: Least words of a passage, one in how many words ends one, and after how many words one ends in any case.
PASSAGE_WORDS, PICKED, LONGEST = 20, 5, 32


def normalise(unit: str) -> str:
    """Case, Unicode form and white space do not make two units different."""
    return " ".join(unicodedata.normalize("NFKC", unit).lower().split())


def units(text: str | None, unit: str = "line", min_words: int = 5):
    """Start, end (with its break) and normal form of each unit of at least ``min_words`` words.

    Consecutive shorter ones, such as the lines of a list or verse, are one unit together.
    """
    def together():
        plain = " ".join(p for _, _, p in short)
        if short and plain.count(" ") + 1 >= min_words:
            yield short[0][0], short[-1][1], plain

    text, start, short = text or "", 0, []
    while start < len(text):
        found = re.compile(BREAKS[unit]).search(text, start)
        end = found.end() if found else len(text)
        plain = normalise(text[start:end])
        if plain and plain.count(" ") + 1 >= min_words:
            yield from together()
            short = []
            yield start, end, plain
        elif plain:
            short.append((start, end, plain))
        start = end
    yield from together()


def unit_occurrences(docs: DataFrame, unit: str = "line", min_words: int = 5) -> DataFrame:
    """``(doc_id, version, start, end, digest)`` of every unit, with a 128-bit digest of its normal form.

    ``version`` is a hash of the text, which tells rows apart that share an id.
    """
    ship_package(docs.sparkSession)

    def run(batches):
        for batch in batches:
            rows = [(i.as_py(), version.as_py(), start, end,
                     xxhash.xxh3_128_digest(plain.encode("utf-8", "surrogatepass")))
                    for i, version, text in zip(*batch.columns)
                    for start, end, plain in units(text.as_py(), unit, min_words)]
            columns = list(zip(*rows)) or [()] * 5
            kinds = (pa.int64(), pa.int64(), pa.int32(), pa.int32(), pa.binary())
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, kinds)],
                                             ["doc_id", "version", "start", "end", "digest"])

    return (docs.where("doc_id is not null and text is not null")
            .select(F.col("doc_id").cast("long"), F.xxhash64("text"), F.col("text").cast("string"))
            .mapInArrow(run, OCCURRENCES))


def repeated_spans(docs: DataFrame, unit: str = "line", min_words: int = 5) -> DataFrame:
    """``(doc_id, version, removed)``: what each document repeats from an earlier ranked occurrence.

    Occurrences rank by document id, then by position. ``removed`` lists start
    and end in characters of the original text and the occurrence that stays.
    Digests are counted before they are joined, so a line that a third of all
    documents share is one row on one side of the join. That side is stored:
    only between plain exchanges can Spark split a hot key of the other side.
    """
    spark = docs.sparkSession
    found = write_parquet(unit_occurrences(docs, unit, min_words), scratch_path(spark, "units"))
    first = (found.groupBy("digest")
             .agg(F.min(F.struct("doc_id", "start")).alias("kept"), F.count("*").alias("n"))
             .where("n > 1").select("digest", "kept"))
    first = write_parquet(first, scratch_path(spark, "repeated-units"))
    return (found.join(first, "digest")
            .where("doc_id <> kept.doc_id or start <> kept.start")
            .groupBy("doc_id", "version")
            .agg(F.sort_array(F.collect_list(F.struct(
                "start", "end", F.col("kept.doc_id").alias("kept_doc_id"),
                F.col("kept.start").alias("kept_start")))).alias("removed")))


def passages(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
    """Passages of a run of texts: start and end in bytes, digest, and where each row's begin.

    From each place where a passage may begin, one reaches to the first such
    place at least ``PASSAGE_WORDS`` words on, so passages overlap. A-Z and white
    space don't make two differ.
    """
    starts, ends, bounds = word_limits(data, offsets)
    hashes, count = hash_pieces(LOWER[data], starts, ends), len(starts)
    place, edge = np.arange(count + 1), np.zeros(count + 1, bool)
    edge[1:] = hashes % np.uint64(PICKED) == 0
    edge[bounds] = True
    edges = np.flatnonzero((place - np.maximum.accumulate(np.where(edge, place, 0))) % LONGEST == 0)
    row_ends = np.repeat(bounds[1:], np.diff(bounds))
    first = edges[edges < count]
    first = first[first + PASSAGE_WORDS <= row_ends[first]]
    after = edges[np.searchsorted(edges, first + PASSAGE_WORDS)]
    row = np.searchsorted(bounds, first, "right") - 1
    upto = np.where(after == row_ends[first], offsets[row + 1], np.append(starts, 0)[after])
    return starts[first], upto, hash_ranges(hashes, first, after), np.searchsorted(first, bounds)


def repeated_passages(docs: DataFrame) -> DataFrame:
    """``(doc_id, passages)``: digests of each document's passages that one with a smaller id has, and the smallest such id."""
    spark = docs.sparkSession
    ship_package(spark)

    def run(batches):
        for batch in batches:
            for first, _, data, offsets in text_runs(batch.column(1)):
                _, _, digests, bounds = passages(data, offsets)
                rows = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
                yield pa.RecordBatch.from_arrays([pa.array(digests.view(np.int64)), batch.column(0).take(pa.array(rows + first))],
                                                 ["digest", "doc_id"])

    found = (docs.where("doc_id is not null").select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
             .mapInArrow(run, "digest long, doc_id long"))
    kept = (found.groupBy("digest").agg(F.min("doc_id").alias("kept_doc_id"), F.max("doc_id").alias("last"))
            .where("last > kept_doc_id").drop("last"))
    kept = write_parquet(kept, scratch_path(spark, "repeated-passages"))
    return (found.join(kept, "digest").where("doc_id > kept_doc_id")
            .groupBy("doc_id").agg(F.collect_list(F.struct("digest", "kept_doc_id")).alias("passages")))


def passage_spans(starts: list[int], ends: list[int], digests: list[int], kept: dict[int, int], doc_id: int) -> list[dict]:
    """Spans of one text's passages that an earlier document has, or the text itself further up."""
    spans, seen = [], {}
    for start, end, digest in zip(starts, ends, digests):
        if digest in kept:
            spans.append({"start": start, "end": end, "kept_doc_id": kept[digest], "kept_start": None})
        elif digest in seen:  # the first one stays whole where both overlap
            spans.append({"start": max(start, seen[digest][1]), "end": end, "kept_doc_id": doc_id,
                          "kept_start": seen[digest][0]})
        else:
            seen[digest] = start, end
    return spans


def joined_spans(spans: list[dict]) -> list[dict]:
    """The spans in order, with those that overlap or touch and have the same source made one."""
    out = []
    for span in sorted(spans, key=lambda s: (s["start"], -s["end"])):
        last = out[-1] if out else None
        if last and span["start"] < last["end"]:
            if span["end"] <= last["end"]:
                continue
            if span["kept_doc_id"] == last["kept_doc_id"]:
                last["end"] = span["end"]
                continue
            span["start"] = last["end"]
        if span["start"] < span["end"]:
            out.append(span)
    return out


def cut(text: str | None, spans: list[dict] | None) -> str | None:
    """The text without the given spans."""
    if not spans:
        return text
    out, at = [], 0
    for span in spans:
        out.append(text[at:span["start"]])
        at = span["end"]
    return "".join([*out, text[at:]])


def remove_repeats(docs: DataFrame, unit: str = "line", min_words: int = 5,
                   report: str | None = "removed") -> DataFrame:
    """All rows of ``docs`` with repeated units and passages cut from ``text``, and what was cut in the column ``report``.

    Of each unit the occurrence in the document with the smallest id stays,
    the first one where it repeats inside a document. Consecutive units of fewer
    than ``min_words`` words count as one; what repeats in fewer words than that
    altogether is ordinary language and stays. Inside longer units, passages of
    ``PASSAGE_WORDS`` words or more go. A null text stays null and an empty one
    empty; a document made of repeats only becomes empty but keeps its row.
    Rows that share an id are one document: what they have in common stays in
    all of them. A row without an id stays whole. ``n_chars``, if there is such
    a column, follows a text that is cut. Other columns pass through; one that
    has the name of ``report`` is replaced. Without ``report`` the columns are
    those of ``docs``.

    The report lists start and end in characters of the original text, the
    document that keeps the unit, and where; the last is null for passages that
    another document keeps.
    """
    docs = docs.drop(report) if report else docs
    lines = repeated_spans(docs, unit, min_words).groupBy("doc_id").agg(
        F.collect_list(F.struct("version", "removed")).alias("lines"))
    found = lines.join(repeated_passages(docs), "doc_id", "full").withColumnRenamed("doc_id", "_doc_id")
    own = F.filter("lines", lambda line: line["version"] == F.xxhash64(docs["text"]))
    joined = docs.join(found, docs["doc_id"] == found["_doc_id"], "left").select(
        *(docs[c] for c in docs.columns), F.get(own, F.lit(0))["removed"].alias("_lines"), found["passages"].alias("_passages"))
    removed = lines.select(F.explode("lines").alias("l")).select("l.removed").schema["removed"].dataType
    schema = StructType([*docs.schema.fields, *([StructField(report, removed)] if report else [])])
    at, doc_id = docs.columns.index("text"), docs.columns.index("doc_id")
    length = docs.columns.index("n_chars") if "n_chars" in docs.columns else None

    def spans_of(batch: pa.RecordBatch):
        """What to cut from each row."""
        texts, ids = batch.column(at).cast(pa.string()), batch.column(doc_id)
        lines, repeated = (batch.column(i) for i in (batch.num_columns - 2, batch.num_columns - 1))
        for first, after, data, offsets in text_runs(texts):
            starts, ends, digests, bounds = passages(data, offsets)
            chars = np.append(0, np.cumsum((data & 0xC0) != 0x80))
            for i in range(after - first):
                part = slice(bounds[i], bounds[i + 1])
                own = digests[part].view(np.int64).tolist()
                kept = repeated[first + i].as_py() or ()
                spans = lines[first + i].as_py() or []
                if ids[first + i].is_valid and (kept or len(set(own)) < len(own)):
                    base = chars[offsets[i]]
                    spans = spans + passage_spans(
                        (chars[starts[part]] - base).tolist(), (chars[ends[part]] - base).tolist(), own,
                        {p["digest"]: p["kept_doc_id"] for p in kept}, ids[first + i].as_py())
                yield joined_spans(spans) or None

    def run(batches):
        for batch in batches:
            removed = list(spans_of(batch))
            columns = list(batch.columns[:-2])
            texts = columns[at].to_pylist()
            new = [cut(text, spans) for text, spans in zip(texts, removed)]
            columns[at] = pa.array(new, columns[at].type)
            if length is not None:
                sizes = [len(text) if spans else n for text, spans, n in zip(new, removed, columns[length].to_pylist())]
                columns[length] = pa.array(sizes, columns[length].type)
            if report:
                columns.append(pa.array(removed, to_arrow_type(schema[report].dataType)))
            yield pa.RecordBatch.from_arrays(columns, schema.names)

    return joined.mapInArrow(run, schema)

"""Near-duplicate documents by SimHash fingerprints, linked through Golay-code keys.

A document's 64-bit fingerprint takes each bit's majority over the hashes of
its word shingles. Documents whose fingerprints differ in at most two bits are
linked, and the connected components of those links are the duplicate groups.

Links are found without comparing all pairs. A fingerprint is cut into three
segments. Two differing bits leave one segment untouched and, taken
cyclically, its neighbour with at most one difference. The untouched segment
is matched exactly and the neighbour through the perfect binary Golay code:
each segment lies within four bits of one or six codewords, and two segments
one bit apart always share one of them. So fingerprints that must be linked
share a (segment, codeword) key; the join on these keys is then verified bit
by bit.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from itertools import combinations, islice

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fitcast.llm.components import connected_components
from fitcast.session import scratch_path, ship_package
from fitcast.sources.tables import write_parquet

#: First bit and width of the segments of a fingerprint.
SEGMENTS = ((0, 22), (22, 21), (43, 21))
MAX_BITS = 2
#: Generator polynomial x^11 + x^9 + x^7 + x^6 + x^5 + x + 1 of the (23, 12) Golay code.
GENERATOR = 0b101011100011


def fingerprint(text: str | None, shingle: int = 3) -> int:
    """SimHash of one text: lower-cased A-Z, words between ASCII white space, XXH64 with seed 42."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    if len(words) <= shingle:
        pieces: Iterator[bytes] = iter([b" ".join(words)])
    else:
        pieces = map(b" ".join, zip(*(words[i:] for i in range(shingle))))
    counts, total = np.zeros(64, np.int64), 0
    digest = xxhash.xxh64_intdigest
    while len(hashes := np.fromiter((digest(p, 42) for p in islice(pieces, 65536)), "<u8")):
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        counts += bits.sum(axis=0, dtype=np.int64)
        total += len(hashes)
    return int(np.packbits(2 * counts > total, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle: int = 3, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """``(doc_id, bits)``: the fingerprint of every document as a signed long."""
    ship_package(docs.sparkSession)

    def run(batches):
        for batch in batches:
            bits = np.fromiter((fingerprint(t.as_py(), shingle) for t in batch.column(1)),
                               np.uint64, len(batch))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(bits.view(np.int64))],
                                             ["doc_id", "bits"])

    return (docs.select(F.col(id_col).cast("long").alias("doc_id"),
                        F.col(text_col).cast("string").alias("text"))
            .mapInArrow(run, "doc_id long, bits long"))


@lru_cache(maxsize=1)
def _coset_errors() -> tuple[np.ndarray, np.ndarray]:
    """For each 11-bit syndrome, the error patterns of up to four bits, and their number."""
    syndromes = [1]
    for _ in range(22):
        s = syndromes[-1] << 1
        syndromes.append(s ^ GENERATOR if s >> 11 else s)
    table, sizes = np.zeros((2048, 6), np.int64), np.zeros(2048, np.int64)
    for weight in range(5):
        for places in combinations(range(23), weight):
            syndrome = 0
            for p in places:
                syndrome ^= syndromes[p]
            table[syndrome, sizes[syndrome]] = sum(1 << p for p in places)
            sizes[syndrome] += 1
    return table, sizes


def codeword_indices(segments: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Indices (12 bits) of all Golay codewords within four bits of 23-bit segments.

    Returns the position of the segment and the index, one entry per codeword.
    """
    table, sizes = _coset_errors()
    rest = segments.copy()
    for bit in range(22, 10, -1):
        rest = np.where((rest >> bit) & 1, rest ^ (GENERATOR << (bit - 11)), rest)
    where = np.repeat(np.arange(len(segments)), sizes[rest])
    column = np.arange(len(where)) - np.repeat(np.cumsum(sizes[rest]) - sizes[rest], sizes[rest])
    return where, (segments[where] ^ table[rest[where], column]) >> 11


def golay_keys(bits: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Join keys of fingerprints: position of the fingerprint and key, 3 to 18 per fingerprint."""
    cut = [((bits >> np.uint64(at)) & np.uint64((1 << width) - 1)).astype(np.int64)
           for at, width in SEGMENTS]
    where, keys = [], []
    for i in range(3):
        at, index = codeword_indices(cut[(i + 1) % 3])
        where.append(at)
        keys.append((np.int64(i) << 40) | (cut[i][at] << 12) | index)
    return np.concatenate(where), np.concatenate(keys)


def near_links(distinct: DataFrame, bucket: int = 64) -> DataFrame:
    """Links ``(a, b)`` that connect distinct fingerprints at most two bits apart.

    Within keys of at most ``bucket`` fingerprints every such pair is a link.
    Larger keys would make pairs in the square of their size, so their
    fingerprints go another exact way: each is listed under itself and its 64
    one-bit neighbours, all that meet under one value lie within two bits of
    each other, and a star links them. A value is met by at most 65
    fingerprints. Both ways yield the same connected components.
    """
    def keyed(batches):
        for batch in batches:
            values = np.asarray(batch.column(0)).view(np.uint64)
            for i in range(0, len(values), 65536):
                part = values[i:i + 65536]
                where, keys = golay_keys(part)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(keys), pa.array(part[where].view(np.int64))], ["key", "bits"])

    spark = distinct.sparkSession
    keys = distinct.select("bits").mapInArrow(keyed, "key long, bits long")
    sizes = keys.groupBy("key").count().where("count > 1")
    shared = write_parquet(keys.join(sizes, "key"), scratch_path(spark, "simhash-keys"))
    small = shared.where(F.col("count") <= bucket)
    left, right = (small.select("key", F.col("bits").alias(x)) for x in "ab")
    pairs = (left.join(right, "key")
             .where((F.col("a") < F.col("b"))
                    & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= MAX_BITS))
             .select("a", "b"))
    flips = F.array(F.lit(0).cast("long"), *(F.lit((1 << i) - (1 << 64) * (i == 63)) for i in range(64)))
    stars = (shared.where(F.col("count") > bucket).select("bits").distinct()
             .select("bits", F.explode(flips).alias("flip"))
             .groupBy(F.col("bits").bitwiseXOR(F.col("flip")).alias("value"))
             .agg(F.sort_array(F.collect_list("bits")).alias("members"))
             .where("size(members) > 1")
             .select(F.col("members")[0].alias("a"), F.explode("members").alias("b"))
             .where("a <> b"))
    return pairs.union(stars).distinct()


def near_duplicate_groups(docs: DataFrame, shingle: int = 3, id_col: str = "doc_id",
                          text_col: str = "text") -> DataFrame:
    """Every document with its fingerprint and group: ``(doc_id, bits, component_id)``.

    ``component_id`` is the smallest id that a chain of links reaches. Equal
    fingerprints are one node of the link graph, so a large group of copies
    costs one node. Null and empty texts have fingerprint 0 and are linked
    like any other.
    """
    spark = docs.sparkSession
    marked = write_parquet(fingerprints(docs, shingle, id_col, text_col),
                           scratch_path(spark, "simhash-fingerprints"))
    nodes = marked.groupBy("bits").agg(F.min("doc_id").alias("smallest"))
    members = connected_components(near_links(nodes))
    grouped = nodes.join(members, nodes.bits == members.node, "left").select(
        "bits", "smallest", F.coalesce("component", "bits").alias("component"))
    roots = grouped.groupBy("component").agg(F.min("smallest").alias("component_id"))
    labels = grouped.join(roots, "component").select("bits", "component_id")
    return marked.join(labels, "bits").select("doc_id", "bits", "component_id")


def keep_one_per_group(docs: DataFrame, shingle: int = 3) -> DataFrame:
    """The documents that have the smallest id of their near-duplicate group.

    Rows that share an id are one document. A row without an id is never
    dropped. All columns pass through.
    """
    others = near_duplicate_groups(docs, shingle).where("doc_id <> component_id").select("doc_id")
    return docs.join(others, "doc_id", "left_anti").select(*docs.columns)

"""Benchmark items that leaked into training text.

The test items form a BM25 inverted index, and every passage of every document
is a query against it. Scores are fractions of the score that an item gets
from its own text, so one threshold suits long and short items alike.

Most passages share only common words with the items. Impacts are therefore
kept per block of items: the words of a passage add up to an upper bound for
each block, for a whole batch of passages at once, and only blocks whose bound
reaches the threshold are searched, item by item, in the manner of block-max
WAND. No item above the threshold is missed. What the search returns is then
verified: the document must hold both the question and the answer.
"""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fitcast.llm.words import PUNCTUATION, mix, text_runs, word_hashes
from fitcast.session import ship_package

K1, B = 1.2, 0.75
#: Words of an indexed segment of an item, and of a passage; passages overlap
#: by half, so that every segment lies whole in one of them.
SEGMENT, PASSAGE = 64, 128
BLOCK = 8
SHINGLE = 5
#: Items of one index; more make more indexes, each searched in its own pass.
ITEMS_PER_INDEX = 50_000

LEAKS = "doc_id long, item_id string, score double, question_overlap double, answer_overlap double"


def text_words(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """Word hashes of texts and where each text's words begin; case and punctuation don't count."""
    data = pa.array(texts, pa.large_string())
    parts, bounds, done = [np.zeros(0, np.uint64)], [np.zeros(1, np.int64)], 0
    for _, _, raw, offsets in text_runs(data):
        hashes, limits = word_hashes(raw, offsets, PUNCTUATION)
        parts.append(hashes)
        bounds.append(limits[1:] + done)
        done += len(hashes)
    return np.concatenate(parts), np.concatenate(bounds)


def shingles(words: np.ndarray, size: int = SHINGLE) -> np.ndarray:
    """Distinct hashes of runs of ``size`` words; none if there are fewer words."""
    if not size or len(words) < size:
        return np.zeros(0, np.uint64)
    out = np.zeros(len(words) - size + 1, np.uint64)
    for i in range(size):
        out = mix(out * np.uint64(31) + words[i:len(words) - size + 1 + i])
    return np.unique(out)


def shared_part(part: np.ndarray, words: np.ndarray) -> float:
    """Share of a part's shingles that a text holds; a part of under five words is one shingle."""
    size = min(SHINGLE, len(part))
    return float(np.isin(shingles(part, size), shingles(words, size)).mean()) if size else 1.0


@dataclass
class ItemIndex:
    """Inverted index of item segments, in blocks of ``BLOCK`` consecutive segments."""

    items: list[tuple[str, np.ndarray, np.ndarray]]  # id, words of the question, words of the answer
    segment_item: np.ndarray
    terms: np.ndarray  # sorted word hashes
    starts: np.ndarray  # postings of term i: starts[i]:starts[i + 1]
    segments: np.ndarray
    impacts: np.ndarray
    common: np.ndarray  # terms that the block bounds take as always present
    block_starts: np.ndarray  # block maxima of term i: block_starts[i]:block_starts[i + 1]
    blocks: np.ndarray
    block_max: np.ndarray
    floor: np.ndarray  # per block: most that common terms give one segment of it

    def search(self, terms: np.ndarray, open_blocks: np.ndarray, threshold: float) -> dict[int, float]:
        """Segments of the open blocks that score at least ``threshold`` for a set of terms.

        Cursors over the terms' postings stand in order of their segment. The
        pivot is the first cursor at which the terms' largest impacts add up to
        the threshold; segments before it can't reach it. The pivot is scored
        only if its block's maxima reach the threshold as well.
        """
        found: dict[int, float] = {}
        for block in open_blocks:
            first = int(block) * BLOCK
            lists = []
            for t in terms:
                a, b = self.starts[t], self.starts[t + 1]
                i, j = a + np.searchsorted(self.segments[a:b], (first, first + BLOCK))
                if i < j:
                    lists.append([self.segments[i:j].tolist(), self.impacts[i:j].tolist(), 0,
                                  float(self.impacts[i:j].max())])
            if sum(x[3] for x in lists) < threshold:
                continue
            while lists:
                lists.sort(key=lambda x: x[0][x[2]])
                bound, pivot = 0.0, None
                for x in lists:
                    bound += x[3]
                    if bound >= threshold:
                        pivot = x[0][x[2]]
                        break
                if pivot is None:
                    break
                score = 0.0
                for x in lists:
                    while x[2] < len(x[0]) and x[0][x[2]] < pivot:
                        x[2] += 1
                    if x[2] < len(x[0]) and x[0][x[2]] == pivot:
                        score += x[1][x[2]]
                        x[2] += 1
                if score >= threshold:
                    found[pivot] = score
                lists = [x for x in lists if x[2] < len(x[0])]
        return found


def build_index(items: list[tuple[str, str | None, str | None]], threshold: float) -> ItemIndex:
    """Index (id, question, answer) items. Items without any word can't leak and are left out."""
    kept, segments, owners = [], [], []
    for name, question, answer in items:
        words, bounds = text_words([question, answer])
        if not len(words):
            continue
        for at in range(0, max(1, len(words) - SEGMENT // 2), SEGMENT // 2):
            segments.append(Counter(words[at:at + SEGMENT].tolist()))
            owners.append(len(kept))
        kept.append((name, words[:bounds[1]], words[bounds[1]:]))
    frequency = Counter(t for s in segments for t in s)
    terms = np.array(sorted(frequency), np.uint64)
    place = {t: i for i, t in enumerate(terms.tolist())}
    mean = sum(map(lambda s: sum(s.values()), segments)) / max(1, len(segments))
    rows = []
    for at, segment in enumerate(segments):
        norm = K1 * (1 - B + B * sum(segment.values()) / mean)
        weights = {place[t]: np.log(1 + (len(segments) - frequency[t] + 0.5) / (frequency[t] + 0.5))
                   * n * (K1 + 1) / (n + norm) for t, n in segment.items()}
        total = sum(weights.values())
        rows += [(t, at, w / total) for t, w in weights.items()]
    rows.sort()
    term, segment, impact = (np.array([r[i] for r in rows], kind)
                             for i, kind in enumerate((np.int64, np.int64, np.float64)))
    n_blocks = len(segments) // BLOCK + 1
    # The most frequent terms are common as long as they alone can't give any segment half the threshold.
    given, common = np.zeros(len(segments)), np.zeros(len(terms), bool)
    starts = np.searchsorted(term, np.arange(len(terms) + 1))
    for t in sorted(range(len(terms)), key=lambda i: starts[i] - starts[i + 1]):
        mine = slice(starts[t], starts[t + 1])
        if (given[segment[mine]] + impact[mine]).max() > threshold / 2:
            continue
        given[segment[mine]] += impact[mine]
        common[t] = True
    floor = np.zeros(n_blocks)
    np.maximum.at(floor, np.arange(len(segments)) // BLOCK, given)
    rare = ~common[term]
    pairs, inverse = np.unique(term[rare] * n_blocks + segment[rare] // BLOCK, return_inverse=True)
    block_max = np.zeros(len(pairs))
    np.maximum.at(block_max, inverse, impact[rare])
    return ItemIndex(kept, np.array(owners, np.int64), terms, starts, segment, impact, common,
                     np.searchsorted(pairs // n_blocks, np.arange(len(terms) + 1)), pairs % n_blocks,
                     block_max, floor)


def open_blocks(index: ItemIndex, terms: np.ndarray, passages: np.ndarray,
                threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """(passage, block) pairs whose upper bound reaches the threshold.

    ``terms`` and ``passages`` list the known words of passages. A word that a
    passage repeats is counted again, which only raises the bound.
    """
    sizes = index.block_starts[terms + 1] - index.block_starts[terms]
    entry = np.repeat(index.block_starts[terms] - (np.cumsum(sizes) - sizes), sizes) + np.arange(sizes.sum())
    n_blocks = len(index.floor)
    keys, inverse = np.unique(np.repeat(passages, sizes) * n_blocks + index.blocks[entry], return_inverse=True)
    bounds = np.bincount(inverse, index.block_max[entry], len(keys)) + index.floor[keys % n_blocks]
    keys = keys[bounds >= threshold - 1e-9]
    return keys // n_blocks, keys % n_blocks


def leaks_in_run(index: ItemIndex, words: np.ndarray, bounds: np.ndarray, threshold: float,
                 overlap: float) -> list[tuple[int, str, float, float, float]]:
    """Verified (row, item, score, question overlap, answer overlap) of a run of texts."""
    place = np.minimum(np.searchsorted(index.terms, words), len(index.terms) - 1)
    known = np.flatnonzero(index.terms[place] == words)
    if not len(known):
        return []
    rows = np.searchsorted(bounds, known, "right") - 1
    half = PASSAGE // 2
    halves = bounds[:-1] // half + np.arange(len(bounds) - 1) * 2  # numbers halves apart for each row
    own = halves[rows] + (known - bounds[rows]) // half
    terms = place[known]
    rare = ~index.common[terms]
    passage, block = open_blocks(index, np.concatenate([terms[rare]] * 2),
                                 np.concatenate([own[rare], own[rare] + 1]), threshold)
    best: dict[tuple[int, int], float] = {}
    for p in np.unique(passage):
        inside = slice(np.searchsorted(own, p - 1), np.searchsorted(own, p, "right"))
        for row in np.unique(rows[inside]):
            mine = terms[inside][rows[inside] == row]
            for segment, score in index.search(np.unique(mine), block[passage == p], threshold).items():
                key = (int(row), int(index.segment_item[segment]))
                best[key] = max(score, best.get(key, 0.0))
    out = []
    for (row, item), score in best.items():
        name, question, answer = index.items[item]
        text = words[bounds[row]:bounds[row + 1]]
        shares = shared_part(question, text), shared_part(answer, text)
        if min(shares) >= overlap:
            out.append((row, name, min(1.0, score), *shares))
    return out


def find_leaks(docs: DataFrame, items: DataFrame, threshold: float = 0.6, overlap: float = 0.8) -> DataFrame:
    """Documents that hold a test item: ``(doc_id, item_id, score, question_overlap, answer_overlap)``.

    ``docs`` has ``doc_id`` and ``text``; ``items`` has ``item_id``,
    ``question`` and ``answer``. ``score`` is the best passage's BM25 score as
    a share of the item's own; the overlaps are shares of the question's and
    the answer's five-word shingles found in the document, and both must reach
    ``overlap``. An empty answer (or question) counts as found. Documents and
    items without words match nothing. The items are held in indexes of a
    bounded number of items; each makes one pass over the documents.
    """
    spark = docs.sparkSession
    ship_package(spark)
    items = items.select(*(F.col(c).cast("string") for c in ("item_id", "question", "answer"))).distinct()
    shards = 1 + items.count() // ITEMS_PER_INDEX
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    found = None
    for shard in range(shards):
        rows = items.where(F.pmod(F.xxhash64("item_id"), F.lit(shards)) == shard).collect()
        shared = spark.sparkContext.broadcast(build_index(sorted(map(tuple, rows), key=str), threshold))

        def run(batches, shared=shared):
            index = shared.value
            for batch in batches:
                out = []
                for first, _, data, offsets in text_runs(batch.column(1)):
                    if len(index.terms):
                        words, bounds = word_hashes(data, offsets, PUNCTUATION)
                        out += [(batch.column(0)[first + row].as_py(), *rest) for row, *rest
                                in leaks_in_run(index, words, bounds, threshold, overlap)]
                yield pa.RecordBatch.from_pylist(
                    [dict(zip(("doc_id", "item_id", "score", "question_overlap", "answer_overlap"), r)) for r in out],
                    pa.schema([("doc_id", pa.int64()), ("item_id", pa.string()), ("score", pa.float64()),
                               ("question_overlap", pa.float64()), ("answer_overlap", pa.float64())]))

        part = texts.mapInArrow(run, LEAKS)
        found = part if found is None else found.union(part)
    return found


def split_item(text) -> tuple:
    """Question and answer of an item that has one text: its last third of words is the answer."""
    words = F.split(F.trim(F.regexp_replace(F.coalesce(text, F.lit("")), r"\s+", " ")), " ")
    answer = F.ceil(F.size(words) / 3).cast("int")
    return (F.array_join(F.slice(words, 1, F.size(words) - answer), " "),
            F.array_join(F.slice(words, F.size(words) - answer + 1, answer), " "))

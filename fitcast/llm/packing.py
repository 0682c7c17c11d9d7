"""Packing of tokenized documents into training windows by multiway differencing.

The Karmarkar-Karp method deals documents to windows of near-equal length: it
starts from one partial partition per document and keeps merging the two with
the largest imbalance, the fullest windows of one with the emptiest of the
other. If a window exceeds the capacity, one more is opened. The small gaps that
are left are then filled from a few windows that are taken apart, so that
windows are full while most documents stay whole.

Windows are made within each task, from what it reads: nothing is shuffled, and
memory is bounded by the documents of a block of windows.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fitcast.llm.word_tokens import word_tokenizer
from fitcast.session import ship_package

#: Windows that are packed together; more leave smaller gaps and cost more time.
BLOCK = 64

PIECES = ("doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary")


class Piece(NamedTuple):
    """Consecutive ids of one document: its row, how many ids stand before, the ids and the document's number of them."""

    doc_id: int | None
    start: int
    ids: np.ndarray
    doc_tokens: int

    def cut(self, at: int) -> tuple[Piece, Piece]:
        return self._replace(ids=self.ids[:at]), self._replace(start=self.start + at, ids=self.ids[at:])


def differencing(sizes: list[int], windows: int) -> list[list[int]]:
    """Deal sizes to so many windows with near-equal sums; returns the positions in each."""
    heap = []
    for i, size in enumerate(sizes):
        # A partial partition: sums ascending, less the smallest, and who is in each window.
        heap.append((-size, i, [0] * (windows - 1) + [size], [()] * (windows - 1) + [(i,)]))
    heapq.heapify(heap)
    while len(heap) > 1:
        _, key, sums, members = heapq.heappop(heap)
        _, _, other_sums, other_members = heapq.heappop(heap)
        sums = [a + b for a, b in zip(sums, reversed(other_sums))]
        members = [(a, b) if a and b else a or b for a, b in zip(members, reversed(other_members))]
        order = sorted(range(windows), key=sums.__getitem__)
        least = sums[order[0]]
        sums = [sums[i] - least for i in order]
        heapq.heappush(heap, (-sums[-1], key, sums, [members[i] for i in order]))

    def flat(tree) -> list[int]:
        out, left = [], [tree]
        while left:
            for x in left.pop():
                (left if isinstance(x, tuple) else out).append(x)
        return out

    return [flat(tree) for tree in heap[0][3]] if heap else [[] for _ in range(windows)]


def balanced_windows(pieces: list[Piece], capacity: int) -> list[list[Piece]]:
    """Near-equal windows of whole pieces, as few as the method finds within the capacity."""
    sizes = [len(p.ids) for p in pieces]
    windows = max(1, -(-sum(sizes) // capacity))
    while True:
        dealt = differencing(sizes, windows)
        if max(sum(sizes[i] for i in window) for window in dealt) <= capacity:
            return [[pieces[i] for i in window] for window in dealt]
        windows += 1


def fill(windows: list[list[Piece]], capacity: int) -> tuple[list[list[Piece]], list[Piece]]:
    """Take the emptiest windows apart to fill the others; returns full windows and what is left over."""
    size = {id(w): sum(len(p.ids) for p in w) for w in windows}
    windows = sorted(windows, key=lambda w: -size[id(w)])
    full = sum(size.values()) // capacity
    spare = [p for w in windows[full:] for p in w]
    for window in windows[:full]:
        gap = capacity - size[id(window)]
        while gap:
            piece = spare.pop()
            if len(piece.ids) > gap:
                piece, rest = piece.cut(gap)
                spare.append(rest)
            window.append(piece)
            gap -= len(piece.ids)
    return windows[:full], spare


def full_windows(pieces: list[Piece], capacity: int) -> tuple[list[list[Piece]], list[Piece]]:
    """Full windows from pieces of any length, and what is left over."""
    short = []
    for piece in pieces:
        while len(piece.ids) > capacity:
            first, piece = piece.cut(capacity)
            short.append(first)
        short.append(piece)
    return fill(balanced_windows(short, capacity), capacity)


def pack(documents: Iterator[tuple[int | None, np.ndarray]], capacity: int) -> Iterator[list[Piece]]:
    """Windows of ``capacity`` ids each; the last ids of all fill windows whose lengths are powers of two."""
    waiting, held = [], 0
    for doc_id, ids in documents:
        rest = Piece(doc_id, 0, ids, len(ids))
        while len(rest.ids) >= capacity:
            whole, rest = rest.cut(capacity)
            yield [whole]
        if len(rest.ids):
            waiting.append(rest)
            held += len(rest.ids)
        if held >= BLOCK * capacity:
            full, waiting = full_windows(waiting, capacity)
            yield from full
            held = sum(len(p.ids) for p in waiting)
    while held:
        full, waiting = full_windows(waiting, min(capacity, 1 << (held.bit_length() - 1)))
        yield from full
        held = sum(len(p.ids) for p in waiting)


def pack_documents(docs: DataFrame, model_file: str, capacity: int = 2048, end_id: int = 1) -> DataFrame:
    """Pieces of all documents, each with its place in a training window of at most ``capacity`` ids.

    ``(doc_id, start, length, doc_tokens, sequence_id, offset, ids)``: ``ids``
    are the piece's token ids as little-endian unsigned 32-bit integers,
    ``start`` counts the document's ids before it. ``end_id`` ends every
    document, so a null or empty text has one id. Rows that share an id, or have
    none, are packed as documents of their own. ``model_file`` is a tokenizer
    that drops white space; it is read where the job is started.
    """
    ship_package(docs.sparkSession)
    with open(model_file, encoding="utf-8") as file:
        model = docs.sparkSession.sparkContext.broadcast(file.read())

    def run(batches):
        ids_of = word_tokenizer(model.value).encode
        end = np.array([end_id], np.uint32)
        task = TaskContext.get().partitionId() << 33

        def documents():
            for batch in batches:
                for doc_id, ids in zip(batch.column(0).to_pylist(), ids_of(batch.column(1))):
                    yield doc_id, np.concatenate([ids, end])

        def table(rows: list[tuple]) -> pa.RecordBatch:
            kinds = [pa.int64()] * 6 + [pa.binary()]
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), kinds)],
                                              [c.split()[0] for c in PIECES.split(", ")])

        rows = []
        for number, window in enumerate(pack(documents(), capacity)):
            offset = 0
            for p in window:
                rows.append((p.doc_id, p.start, len(p.ids), p.doc_tokens, task + number, offset,
                             p.ids.astype("<u4").tobytes()))
                offset += len(p.ids)
            if len(rows) >= 4096:
                yield table(rows)
                rows = []
        if rows:
            yield table(rows)

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(run, PIECES)

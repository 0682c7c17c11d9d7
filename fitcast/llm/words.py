"""Word hashes of Arrow string columns, computed for many texts at once.

Counting or looking up words one Python object at a time dominates the cost of
text jobs. Here a run of texts is one byte array: word limits come from a
character class, and a word's 64-bit hash from prefix sums of a polynomial in
its bytes, so equal words have equal hashes wherever they stand.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

STEP_BYTES = 1 << 20

_BYTES = np.arange(256)
#: ASCII white space: blank, tab, line feed, vertical tab, form feed, carriage return.
SPACES = np.isin(_BYTES, [32, 9, 10, 11, 12, 13])
#: Everything in ASCII but letters and digits.
PUNCTUATION = ~(np.isin(_BYTES, np.frombuffer(
    b"abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789", np.uint8)) | (_BYTES > 127))
#: Lower-cases A-Z and leaves every other byte.
LOWER = np.where((_BYTES >= 65) & (_BYTES <= 90), _BYTES + 32, _BYTES).astype(np.uint8)

_BASE = 0x9E3779B97F4A7C15
_MIX = np.uint64(0xD6E8FEB86659FD93)


def mix(values: np.ndarray) -> np.ndarray:
    """Scatter 64-bit values so that every range of their bits is usable as a hash."""
    values = (values ^ (values >> np.uint64(32))) * _MIX
    values = (values ^ (values >> np.uint64(32))) * _MIX
    return values ^ (values >> np.uint64(32))


@lru_cache(maxsize=2)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd base modulo 2**64, and their inverses."""
    inverse = pow(_BASE, -1, 1 << 64)
    up, down = (np.full(size, x, np.uint64) for x in (_BASE, inverse))
    up[0] = down[0] = 1
    return np.cumprod(up), np.cumprod(down)


def text_runs(column: pa.Array, step: int = STEP_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Split a string column into runs of rows with about ``step`` bytes each.

    Yields (first row, row after the last, UTF-8 bytes, offsets of the run's
    rows in them). A null text reads as empty; one longer than ``step`` is a
    run of its own.
    """
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if column.null_count:
        column = column.fill_null("")
    kind = np.int64 if pa.types.is_large_string(column.type) else np.int32
    _, limits, data = column.buffers()
    if not len(column):
        return
    offsets = np.frombuffer(limits, kind)[column.offset:column.offset + len(column) + 1].astype(np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    first = 0
    while first < len(column):
        after = int(np.searchsorted(offsets, offsets[first] + step, "right")) - 1
        after = min(max(after, first + 1), len(column))
        yield first, after, data[offsets[first]:offsets[after]], offsets[first:after + 1] - offsets[first]
        first = after


def word_limits(data: np.ndarray, offsets: np.ndarray,
                separators: np.ndarray = SPACES) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of every word, and where each row's words begin in them.

    Words are maximal runs of bytes outside ``separators`` and never cross the
    end of a row.
    """
    if not len(data):
        none = np.zeros(0, np.int64)
        return none, none, np.zeros(len(offsets), np.int64)
    inside = ~separators[data]
    opens, closes = inside.copy(), inside.copy()
    opens[1:] &= ~inside[:-1]
    closes[:-1] &= ~inside[1:]
    edges = offsets[1:-1]
    begins = edges[edges < len(data)]
    opens[begins] = inside[begins]
    ends = edges[edges > 0] - 1
    closes[ends] = inside[ends]
    starts = np.flatnonzero(opens)
    return starts, np.flatnonzero(closes) + 1, np.searchsorted(starts, offsets)


def hash_pieces(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hashes of ``data[start:end]`` for sorted, disjoint pieces."""
    out = np.empty(len(starts), np.uint64)
    done = 0
    while done < len(starts):  # bounds the arrays below when one text is very long
        origin = starts[done]
        upto = max(done + 1, int(np.searchsorted(ends, origin + 4 * STEP_BYTES, "right")))
        part = data[origin:ends[upto - 1]]
        up, down = _powers(1 << max(21, int(len(part)).bit_length()))
        sums = np.zeros(len(part) + 1, np.uint64)
        np.cumsum((part.astype(np.uint64) + np.uint64(1)) * up[:len(part)], out=sums[1:])
        a, b = starts[done:upto] - origin, ends[done:upto] - origin
        out[done:upto] = (sums[b] - sums[a]) * down[a]
        done = upto
    return mix(out)


def hash_ranges(hashes: np.ndarray, firsts: np.ndarray, afters: np.ndarray) -> np.ndarray:
    """64-bit hashes of the word sequences ``hashes[first:after]``, which may overlap."""
    up, down = _powers(1 << max(21, len(hashes).bit_length()))
    sums = np.zeros(len(hashes) + 1, np.uint64)
    np.cumsum(hashes * up[:len(hashes)], out=sums[1:])
    return mix((sums[afters] - sums[firsts]) * down[firsts])


def word_hashes(data: np.ndarray, offsets: np.ndarray,
                separators: np.ndarray = SPACES) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the lower-cased words of a run, and where each row's words begin."""
    starts, ends, bounds = word_limits(data, offsets, separators)
    return hash_pieces(LOWER[data], starts, ends), bounds


def row_sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum of ``values`` between consecutive bounds; rows without values get 0."""
    sums = np.zeros(len(values) + 1, np.float64)
    np.cumsum(values, out=sums[1:])
    return sums[bounds[1:]] - sums[bounds[:-1]]

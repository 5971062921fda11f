"""NumPy views of a column of texts: bytes, words and rolling hashes.

Words are runs of bytes other than space and 0x09-0x0D.  All functions work on
one block of texts at a time, concatenated in ``data`` and cut by ``offsets``,
so memory follows the block and not the batch.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# The arrays made from a block take some eighty times its bytes, and a worker
# process keeps most of that memory for its next tasks.
BLOCK_BYTES = 1 << 17
_ODD = 0x9E3779B97F4A7C15


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all 64 bits (one-to-one)."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


@lru_cache(maxsize=None)
def _byte_values(lower: bool) -> np.ndarray:
    values = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_ODD))
    if lower:
        values[65:91] = values[97:123]
    return values


def _new_powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    up, down = np.full(n, _ODD, np.uint64), np.full(n, pow(_ODD, -1, 1 << 64), np.uint64)
    up[:1] = down[:1] = 1
    return np.multiply.accumulate(up, out=up), np.multiply.accumulate(down, out=down)


@lru_cache(maxsize=1)
def _block_powers() -> tuple[np.ndarray, np.ndarray]:
    return _new_powers(2 * BLOCK_BYTES)


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``n`` powers of an odd multiplier and of its inverse, modulo 2**64.

    Only those for an ordinary block are kept; every worker process has its own.
    """
    if n > 2 * BLOCK_BYTES:
        return _new_powers(n)
    up, down = _block_powers()
    return up[:n], down[:n]


def range_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each run ``values[start:end]``, from one prefix sum."""
    up, down = _powers(len(values) + 1)
    total = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * up[:-1], out=total[1:])
    return mix((total[ends] - total[starts]) * down[starts])


def text_blocks(column: pa.Array, limit: int = BLOCK_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Cut a column of texts into blocks of about ``limit`` bytes.

    Yields the first row, the block's bytes and the offsets of its texts.  A
    null counts as an empty text; a text is never cut, so one longer than
    ``limit`` makes a block of its own.
    """
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = pc.fill_null(column.cast(pa.large_binary()), b"")
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    held = column.buffers()[2]
    data = np.frombuffer(held, np.uint8) if held is not None and held.size else np.zeros(0, np.uint8)
    row = 0
    while row < len(column):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + limit, "right")) - 1)
        end = min(end, len(column))
        yield row, data[offsets[row] : offsets[end]], offsets[row : end + 1] - offsets[row]
        row = end


def words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of all words, and for each text the number of its first word.

    The last has one more entry than there are texts, as offsets do.
    """
    inside = np.ones(len(data) + 1, bool)
    inside[:-1] = (data != 32) & ((data < 9) | (data > 13))
    inside[-1] = False
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    edges = offsets[:-1]
    first[edges] = inside[edges]
    last = inside[:-1] & (first[1:] | ~inside[1:])
    edges = offsets[1:-1]
    edges = edges[edges > 0] - 1
    last[edges] = inside[edges]
    starts = np.flatnonzero(first)
    return starts, np.flatnonzero(last) + 1, np.searchsorted(starts, offsets)


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, lower: bool = False) -> np.ndarray:
    """A 64-bit hash of each word; ``lower`` folds A-Z to a-z."""
    return range_hashes(_byte_values(lower)[data], starts, ends)


def byte_hashes(data: np.ndarray, length: int) -> np.ndarray:
    """A 64-bit hash of each run of ``length`` bytes of ``data``."""
    n = max(0, len(data) - length + 1)
    up, down = _powers(len(data) + 1)
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_byte_values(False)[data] * up[:-1], out=total[1:])
    return mix((total[length:] - total[:n]) * down[:n])


def window_starts(first_word: np.ndarray, size: int) -> np.ndarray:
    """Numbers of the words that begin a window of ``size`` words within their text.

    A text of fewer words has one window, which starts at its first word.
    """
    n = int(first_word[-1])
    begins = np.zeros(n + 1, np.int32)
    whole = np.maximum(first_word[1:] - size + 1, np.minimum(first_word[:-1] + 1, first_word[1:]))
    np.add.at(begins, first_word[:-1], 1)
    np.add.at(begins, whole, -1)
    return np.flatnonzero(np.cumsum(begins[:n]) > 0)


def owners(first: np.ndarray, items: np.ndarray) -> np.ndarray:
    """The text that each item (a word or byte number) belongs to."""
    return np.searchsorted(first, items, "right") - 1


def smallest_in(values: np.ndarray, span: int) -> np.ndarray:
    """For each ``i`` the position of the smallest of ``values[i:i + span]``, the first of equals.

    Equal stretches of values give equal places within the stretch, so two
    copies of a passage choose the same representative.
    """
    if len(values) < span:
        return np.zeros(0, np.int32)
    at, width = np.arange(len(values), dtype=np.int32), 1
    while width < span:
        step = min(width, span - width)
        left, right = values[: len(values) - step], values[step:]
        at = np.where(right < left, at[step:], at[: len(at) - step])
        values = np.minimum(left, right)
        width += step
    return at


def joined_runs(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, text: np.ndarray, n: int, gap: int = 0) -> pa.Array:
    """``n`` byte strings, each made of its runs ``data[start:end]`` in order.

    ``text`` tells, in ascending order, which string a run belongs to; with
    ``gap`` 1 a space stands between two runs.
    """
    length = (ends - starts).astype(np.int64)
    if gap and len(text):
        length[:-1] += text[1:] == text[:-1]
    out_end = np.cumsum(length)
    total = int(out_end[-1]) if len(out_end) else 0
    take = np.arange(total) + np.repeat(starts - (out_end - length), length)
    padded = np.append(data, np.uint8(32))
    out = padded[take]
    if gap and len(text):
        out[out_end[:-1][text[1:] == text[:-1]] - 1] = 32
    last = np.searchsorted(text, np.arange(n), "right")
    offsets = np.concatenate([[0], np.concatenate([[0], out_end])[last]]).astype(np.int64)
    return pa.Array.from_buffers(pa.large_binary(), n, [None, pa.py_buffer(offsets), pa.py_buffer(out)])

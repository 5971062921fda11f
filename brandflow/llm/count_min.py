"""A count-min sketch over 64-bit values, built by all tasks and merged by Spark.

Only one question is asked of it: may a value occur more than once?  Cells
therefore count to two, and the merged sketch is one bit per cell.  Its size is
bounded by ``MAX_LOG2_CELLS``; a fuller sketch says "maybe" more often but
never misses a repeated value.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

SLICE = 1 << 16
MAX_LOG2_CELLS = 28
ROWS = 2
SKETCH_SCHEMA = "slice int, cells binary"
_CHUNK = 1 << 21


def log2_cells(expected: int) -> int:
    """Cells for about ``expected`` values, as a power of two; at most 32 MB of bits a row."""
    return min(MAX_LOG2_CELLS, max(16, math.ceil(math.log2(max(1, expected) * 4))))


def _cells(values: np.ndarray, row: int, log2: int) -> np.ndarray:
    return ((values >> np.uint64(32 * row)) & np.uint64((1 << log2) - 1)).astype(np.uint32)


def partial_sketches(arrays: Iterable[np.ndarray], log2: int) -> Iterator[pa.RecordBatch]:
    """Sketches of a task's values: per slice of cells, the low 16 bits of those hit."""
    held, n = [], 0
    for values in arrays:
        held.append(values)
        n += len(values)
        if n >= _CHUNK:
            yield from _partial(np.concatenate(held), log2)
            held, n = [], 0
    if n:
        yield from _partial(np.concatenate(held), log2)


def _partial(values: np.ndarray, log2: int) -> Iterator[pa.RecordBatch]:
    for row in range(ROWS):
        cells = np.sort(_cells(values, row, log2))
        third = np.zeros(len(cells), bool)
        third[2:] = cells[2:] == cells[:-2]
        cells = cells[~third]
        piece = cells >> np.uint32(16)
        cuts = np.concatenate([[0], np.flatnonzero(piece[1:] != piece[:-1]) + 1])
        offsets = np.append(cuts, len(cells)).astype(np.int32) * 2
        low = cells.astype(np.uint16)
        yield pa.RecordBatch.from_arrays(
            [
                pa.array(piece[cuts].astype(np.int32) + row * (1 << (log2 - 16))),
                pa.Array.from_buffers(pa.binary(), len(cuts), [None, pa.py_buffer(offsets), pa.py_buffer(low)]),
            ],
            ["slice", "cells"],
        )


def _merge(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add up rows that come sorted by slice; one slice of counters is held at a time."""

    def merged(piece: int, counts: np.ndarray) -> pa.RecordBatch:
        bits = np.packbits(counts >= 2, bitorder="little").tobytes()
        return pa.RecordBatch.from_arrays([pa.array([piece], pa.int32()), pa.array([bits], pa.binary())], ["slice", "cells"])

    current, counts = None, np.zeros(SLICE, np.int64)
    for batch in batches:
        for piece, cells in zip(batch.column(0).to_pylist(), batch.column(1)):
            if piece != current:
                if current is not None:
                    yield merged(current, counts)
                current, counts = piece, np.zeros(SLICE, np.int64)
            counts += np.bincount(np.frombuffer(cells.as_buffer(), np.uint16), minlength=SLICE)
    if current is not None:
        yield merged(current, counts)


def merged_sketch(partial: DataFrame, log2: int) -> np.ndarray:
    """The bits of all cells hit twice or more, a row of bytes for each hash."""
    bits = np.zeros((ROWS << (log2 - 16), SLICE // 8), np.uint8)
    merged = partial.repartition("slice").sortWithinPartitions("slice").mapInArrow(_merge, SKETCH_SCHEMA)
    for batch in merged.toArrow().to_batches():
        for piece, cells in zip(batch.column(0).to_pylist(), batch.column(1)):
            bits[piece] = np.frombuffer(cells.as_buffer(), np.uint8)
    return bits.reshape(ROWS, -1)


def maybe_repeated(bits: np.ndarray, values: np.ndarray) -> np.ndarray:
    """False only for values that occur once in all that was sketched."""
    log2 = int(bits.shape[1]).bit_length() + 2
    found = np.ones(len(values), bool)
    for row in range(ROWS):
        cells = _cells(values, row, log2)
        found &= (bits[row][cells >> np.uint32(3)] >> (cells & np.uint32(7)).astype(np.uint8)) & 1 == 1
    return found

"""Counts that describe a document's text, one row per document."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from brandflow.llm import text_arrays as T

COUNTS = [
    "n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words", "n_distinct_words",
    "n_echoes", "n_upper", "n_letters", "n_digits", "n_bars", "n_exclaims",
]

# Ratios between those counts that do not grow with the text's length.
RATIOS = {
    "chars_per_word": ("word_chars", "n_words"),
    "symbols_per_word": ("n_symbols", "n_words"),
    "dup_line_share": ("n_dup_lines", "n_lines"),
    "repeat_share": ("n_repeat_words", "n_words"),
    "distinct_share": ("n_distinct_words", "n_words"),
    "echo_share": ("n_echoes", "n_words"),
    "upper_share": ("n_upper", "n_letters"),
    "digits_per_word": ("n_digits", "n_words"),
    "bars_per_word": ("n_bars", "n_words"),
    "exclaims_per_word": ("n_exclaims", "n_words"),
}


def ratio(name: str) -> Column:
    """The ratio ``name`` of ``RATIOS``; 0 where its base is 0."""
    part, whole = RATIOS[name]
    return F.coalesce(F.try_divide(F.col(part).cast("double"), F.col(whole)), F.lit(0.0))


def _class_table(chars: bytes) -> np.ndarray:
    table = np.zeros(256, bool)
    table[list(chars)] = True
    return table


_SYMBOLS = _class_table(b"#*$%&|<>")
_UPPER = _class_table(bytes(range(65, 91)))
_LETTERS = _UPPER | _class_table(bytes(range(97, 123)))
_DIGITS = _class_table(b"0123456789")
_IN_WORD = ~_class_table(b" \t\n\x0b\x0c\r")
_CODE_POINT_START = np.array([byte & 0xC0 != 0x80 for byte in range(256)])


def _distinct(owner: np.ndarray, hashes: np.ndarray, n: int) -> np.ndarray:
    """Distinct hashes of each text."""
    order = np.lexsort((hashes, owner))
    hashes, owner = hashes[order], owner[order]
    new = np.ones(len(hashes), bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (owner[1:] != owner[:-1])
    return np.bincount(owner[new], minlength=n)


def _repeated_words(hashes: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Words of each text inside three-word windows that it has twice or more."""
    begins = T.window_starts(first, 3)
    owner = T.owners(first, begins)
    whole = begins + 3 <= first[owner + 1]
    begins, owner = begins[whole], owner[whole]
    windows = T.range_hashes(hashes, begins, begins + 3)
    order = np.lexsort((windows, owner))
    same = (windows[order][1:] == windows[order][:-1]) & (owner[order][1:] == owner[order][:-1])
    twice = np.zeros(len(begins), bool)
    twice[order[1:][same]] = twice[order[:-1][same]] = True
    covered = np.zeros(len(hashes) + 3, bool)
    for step in range(3):
        covered[begins[twice] + step] = True
    total = np.concatenate([[0], np.cumsum(covered[: len(hashes)])])
    return total[first[1:]] - total[first[:-1]]


def _block_counts(data: np.ndarray, offsets: np.ndarray) -> list[np.ndarray]:
    n = len(offsets) - 1
    starts, ends, first = T.words(data, offsets)
    hashes = T.word_hashes(data, starts, ends)
    owner = T.owners(first, np.arange(len(starts)))

    def bytes_in(table: np.ndarray) -> np.ndarray:
        total = np.concatenate([[0], np.cumsum(table[data])])
        return total[offsets[1:]] - total[offsets[:-1]]

    breaks = np.flatnonzero(data == 10)
    line_starts = np.unique(np.concatenate([offsets[:-1], breaks + 1]))
    line_starts = line_starts[line_starts < len(data)]
    is_break = np.zeros(len(data) + 1, bool)
    is_break[breaks] = True
    line_ends = np.append(line_starts[1:], len(data))[: len(line_starts)]
    line_ends = line_ends - is_break[line_ends - 1]
    has_word = np.searchsorted(starts, line_ends) > np.searchsorted(starts, line_starts)
    line_starts, line_ends = line_starts[has_word], line_ends[has_word]
    line_owner = T.owners(offsets, line_starts)
    lines = np.bincount(line_owner, minlength=n)
    echo = (hashes[1:] == hashes[:-1]) & (owner[1:] == owner[:-1])
    return [
        np.diff(first),
        bytes_in(_IN_WORD & _CODE_POINT_START),
        bytes_in(_SYMBOLS),
        lines,
        lines - _distinct(line_owner, T.word_hashes(data, line_starts, line_ends), n),
        _repeated_words(hashes, first),
        _distinct(owner, hashes, n),
        np.bincount(owner[1:][echo], minlength=n),
        bytes_in(_UPPER),
        bytes_in(_LETTERS),
        bytes_in(_DIGITS),
        bytes_in(_class_table(b"|")),
        bytes_in(_class_table(b"!")),
    ]


def _statistics(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row, data, offsets in T.text_blocks(batch.column(0)):
            counts = [pa.array(x.astype(np.int64)) for x in _block_counts(data, offsets)]
            yield pa.RecordBatch.from_arrays([batch.column(1).slice(row, len(offsets) - 1), *counts], ["row", *COUNTS])


def text_statistics(docs: DataFrame, text: str = "text", carry: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """The counts named in ``COUNTS`` for every row, with the columns in ``carry``.

    Words are runs without space or 0x09-0x0D.  ``n_lines`` counts lines that
    have a word, ``n_dup_lines`` those equal to an earlier one,
    ``n_repeat_words`` words in three-word windows that the text has twice or
    more, ``n_echoes`` words equal to the one before.  A null text counts as
    empty and gives zeros.
    """
    rows = docs.select(
        F.col(text).alias("text"), F.struct(*[F.col(c).alias(f"c{i}") for i, c in enumerate(carry)]).alias("row")
    )
    schema = rows.select("row").schema
    for name in COUNTS:
        schema = schema.add(name, "long")
    counted = rows.mapInArrow(_statistics, schema)
    return counted.select(*[F.col(f"row.c{i}").alias(c) for i, c in enumerate(carry)], *COUNTS)

"""Removal of word passages that an earlier document, or an earlier place, already has.

1. Every task sketches its windows in a count-min sketch; the merged sketch
   overestimates how often a window occurs.  A window enters it by its
   representative, the word sequence of half its length with the smallest hash:
   equal windows have equal representatives at different places, so counts are
   never too low and the sketch is several times smaller.
2. Windows estimated repeated are grouped exactly, which finds the first
   document of each.  Spark combines them before the shuffle, so a passage in a
   third of all documents costs one row a task.
3. Each document learns which windows it was first to use and drops the words
   of all other repeated ones.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from brandflow.llm import count_min
from brandflow.llm import text_arrays as T
from brandflow.llm.stored import stored

LAST = (1 << 63) - 1


def _windows(data: np.ndarray, offsets: np.ndarray, size: int):
    """Words of a block, its windows' first words, representatives and their number for each window."""
    starts, ends, first = T.words(data, offsets)
    hashes = T.word_hashes(data, starts, ends)
    begins = T.window_starts(first, size)
    begins = begins[begins + size <= first[T.owners(first, begins) + 1]]
    half = (size + 1) // 2
    at = np.arange(max(0, len(hashes) - half + 1))
    parts = T.range_hashes(hashes, at, at + half)
    chosen = T.smallest_in(parts, size - half + 1)[begins]
    new = np.ones(len(chosen), bool)
    new[1:] = chosen[1:] != chosen[:-1]
    return starts, ends, first, hashes, begins, parts[chosen[new]], np.cumsum(new) - 1


def _repeated(bits: np.ndarray, hashes, begins, values, number, size: int) -> tuple[np.ndarray, np.ndarray]:
    """First words and hashes of the windows that the sketch calls repeated."""
    begins = begins[count_min.maybe_repeated(bits, values)[number]] if len(values) else begins
    return begins, T.range_hashes(hashes, begins, begins + size)


def text_part(text: str) -> Column:
    """0 for rows with an id; those without one (``key`` is LAST) are told apart by their texts."""
    return F.when(F.col("key") == LAST, F.xxhash64(text)).otherwise(F.lit(0).cast("long"))


def dealt_to_parts(found: DataFrame, value: str, holders: DataFrame | None) -> DataFrame:
    """Add ``part`` to what each ``key`` was first to use.

    Rows without an id are one document, but each gets only what stands in its
    own text: ``holders`` has every ``value`` of a ``part`` of them, or is None
    if there are no such rows.
    """
    if holders is None:
        return found.withColumn("part", F.lit(0).cast("long"))
    found = stored(found)
    shared = found.where(F.col("key") == LAST).join(holders.select(value, "part").distinct(), value)
    return found.where(F.col("key") != LAST).withColumn("part", F.lit(0).cast("long")).unionByName(shared)


def _without(data: np.ndarray, offsets: np.ndarray, starts, ends, first, gone: np.ndarray) -> pa.Array:
    """The texts of a block without the stretches of words that are ``gone``."""
    opens, closes = gone.copy(), gone.copy()
    opens[1:] &= ~gone[:-1]
    closes[:-1] &= ~gone[1:]
    edges = first[:-1][np.diff(first) > 0]
    opens[edges] = gone[edges]
    closes[edges[1:] - 1] = gone[edges[1:] - 1]
    change = np.zeros(len(data) + 1, np.int8)
    change[starts[opens]] += 1
    change[ends[closes]] -= 1
    stays = np.cumsum(change[:-1], dtype=np.int8) == 0
    cuts = np.concatenate([[0], np.cumsum(stays)])[offsets].astype(np.int32)
    return pa.Array.from_buffers(pa.string(), len(offsets) - 1, [None, pa.py_buffer(cuts), pa.py_buffer(data[stays])])


def remove_repeated_passages(
    docs: DataFrame, size: int = 20, doc_id: str = "doc_id", text: str = "text", carry: Sequence[str] = ()
) -> DataFrame:
    """Drop each word covered by a window of ``size`` words that also starts earlier.

    Earlier means in a document with a smaller id, or further up in the same
    one; windows are judged on the input.  Returns a row for each input row:
    the id as ``doc_id``, ``text`` (the words kept, joined by one space),
    ``cut_text`` (the text as it came in without the stretches of dropped
    words; all white space around them stays), ``n_words``, ``n_removed`` and
    the columns named in ``carry``.

    A null or empty text, or one without words, gives an empty ``text`` and
    zeros, and its ``cut_text`` is unchanged; texts of fewer than ``size`` words
    stay whole.  Rows that share an id count
    as one document: each keeps what that id was first to use.  Rows without an
    id count as one document after all others.  Other columns are ignored,
    whatever their names, and an empty table gives an empty result.
    """
    spark = docs.sparkSession
    rows = docs.select(
        F.coalesce(F.col(doc_id).cast("long"), F.lit(LAST)).alias("key"),
        F.col(text).alias("text"),
        F.struct(F.col(doc_id).alias("c0"), *[F.col(c).alias(f"c{i}") for i, c in enumerate(carry, 1)]).alias("row"),
    ).withColumn("part", text_part("text"))
    texts = rows.select("key", "text")
    n_bytes, last = texts.agg(F.sum(F.octet_length("text")), F.max("key")).first()
    n_bytes = n_bytes or 0
    log2 = count_min.log2_cells(n_bytes // 32)

    def sketch(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        blocks = (x for batch in batches for x in T.text_blocks(batch.column(1)))
        yield from count_min.partial_sketches((_windows(data, offsets, size)[5] for _, data, offsets in blocks), log2)

    bits = spark.sparkContext.broadcast(
        count_min.merged_sketch(texts.mapInArrow(sketch, count_min.SKETCH_SCHEMA), log2)
    )

    def candidates(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, parts = (column.to_numpy() for column in batch.columns[:2])
            for row, data, offsets in T.text_blocks(batch.column(2)):
                _, _, first, *rest = _windows(data, offsets, size)
                begins, found = _repeated(bits.value, *rest, size)
                owner = row + T.owners(first, begins)
                owner, part = keys[owner], parts[owner]
                order = np.lexsort((part, owner, found))
                found, owner, part = found[order], owner[order], part[order]
                new = np.ones(len(found), bool)
                new[1:] = (found[1:] != found[:-1]) | (part[1:] != part[:-1])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(found[new].view(np.int64)), pa.array(owner[new]), pa.array(part[new])], ["window", "key", "part"]
                )

    used = "window long, key long, part long"
    keyed = rows.select("key", "part", "text")
    holders = keyed.where(F.col("key") == LAST).mapInArrow(candidates, used) if last == LAST else None
    found = keyed.mapInArrow(candidates, used).groupBy("window").agg(F.min("key").alias("key"))
    firsts = dealt_to_parts(found, "window", holders).groupBy("key", "part").agg(F.collect_list("window").alias("own"))

    def keep(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = batch.column(2).fill_null([])
            for row, data, offsets in T.text_blocks(batch.column(0)):
                n = len(offsets) - 1
                starts, ends, first, *rest = _windows(data, offsets, size)
                begins, found = _repeated(bits.value, *rest, size)
                salt = T.mix(np.arange(1, n + 1, dtype=np.uint64))
                mine = own.slice(row, n)
                theirs = np.repeat(salt, mine.value_lengths().to_numpy())
                mine = mine.flatten().to_numpy().view(np.uint64) ^ theirs
                found = found ^ salt[T.owners(first, begins)]
                earliest = np.zeros(len(found), bool)
                earliest[np.unique(found, return_index=True)[1]] = True
                begins = begins[~(earliest & np.isin(found, mine))]
                covered = np.zeros(len(starts) + 1, np.int32)
                np.add.at(covered, begins, 1)
                np.add.at(covered, begins + size, -1)
                gone = np.cumsum(covered[:-1]) > 0
                kept = np.flatnonzero(~gone)
                owner = T.owners(first, kept)
                words = np.diff(first)
                cut = _without(data, offsets, starts, ends, first, gone)
                given = batch.column(0).slice(row, n).is_valid()
                yield pa.RecordBatch.from_arrays(
                    [
                        T.joined_runs(data, starts[kept], ends[kept], owner, n, gap=1).cast(pa.binary()).cast(pa.string()),
                        pc.if_else(given, cut, pa.scalar(None, pa.string())),
                        pa.array(words.astype(np.int64)),
                        pa.array(words - np.bincount(owner, minlength=n)),
                        batch.column(1).slice(row, n),
                    ],
                    ["text", "cut_text", "n_words", "n_removed", "row"],
                )

    joined = rows.join(firsts, ["key", "part"], "left").select("text", "row", "own")
    schema = StructType().add("text", "string").add("cut_text", "string")
    schema = schema.add("n_words", "long").add("n_removed", "long").add(rows.schema["row"])
    return joined.mapInArrow(keep, schema).select(
        F.col("row.c0").alias("doc_id"),
        "text",
        "cut_text",
        "n_words",
        "n_removed",
        *[F.col(f"row.c{i}").alias(c) for i, c in enumerate(carry, 1)],
    )

"""Removal of byte strings that an earlier document has, with suffix order.

A string of 50 bytes is filed under the 25 bytes in it with the smallest hash,
so equal strings are filed alike.  Neighbouring strings under the same 25 bytes
form a run.

1. A count-min sketch finds the runs whose 25 bytes may occur again.
2. Where all such runs are the same text, the smallest id keeps it.
3. The others differ somewhere.  Their suffixes are ranked by their first 50
   bytes; of those with equal ranks the one with the smallest id stays, and
   later copies go.
4. A passage that very many documents embed in different surroundings has too
   many texts for one task.  Their 50-byte strings become rows, and Spark finds
   the smallest id of each.
5. Each document learns which runs it was first to have, and what of them
   others had before it.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brandflow.llm import count_min
from brandflow.llm import text_arrays as T
from brandflow.llm.substring_dedup import LAST, dealt_to_parts, text_part
from brandflow.llm.stored import stored

LENGTH = 50
PART = 25
SPAN = LENGTH - PART + 1
SUFFIX_BYTES = 1 << 20
GROUP_RUNS = 1 << 16


def _runs(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First string, end (of the last string) and filing hash of each run of a block."""
    if len(data) < LENGTH:
        none = np.zeros(0, np.int64)
        return none, none, none.view(np.uint64)
    parts = T.byte_hashes(data, PART)
    chosen = T.smallest_in(parts, SPAN)
    inside = np.ones(len(chosen), bool)
    for back in range(1, LENGTH):
        at = offsets[1:-1] - back
        inside[at[(at >= 0) & (at < len(inside))]] = False
    short = np.flatnonzero(np.diff(offsets) < LENGTH)
    for text in short:
        inside[offsets[text] : offsets[text + 1]] = False
    begins = np.flatnonzero(inside)
    chosen = chosen[begins]
    new = np.ones(len(begins), bool)
    new[1:] = (chosen[1:] != chosen[:-1]) | (begins[1:] != begins[:-1] + 1)
    first = np.flatnonzero(new)
    last = np.append(first[1:], len(begins))[: len(first)] - 1
    return begins[first], begins[last] + LENGTH, T.mix(parts[chosen[first]])


def _repeated_runs(bits: np.ndarray, data: np.ndarray, offsets: np.ndarray):
    """The runs that the sketch calls repeated, with a hash of each one's text and its owner."""
    begins, ends, filed = _runs(data, offsets)
    again = count_min.maybe_repeated(bits, filed)
    begins, ends, filed = begins[again], ends[again], filed[again]
    return begins, ends, filed, T.word_hashes(data, begins, ends), T.owners(offsets, begins)


def _earlier_matches(texts: list[bytes], place_of: np.ndarray) -> list[int]:
    """For each text a mask of its 50-byte strings that a text with a smaller ``place_of`` has."""
    data = np.frombuffer(b"".join(texts) + bytes(LENGTH), np.uint8)
    length = np.array([len(x) for x in texts])
    ends = np.cumsum(length)
    owner = np.repeat(np.arange(len(texts)), length)
    begins = np.flatnonzero(np.arange(len(owner)) + LENGTH <= ends[owner])
    # Ranks of suffixes by their first 8 bytes, then by as many ranks as fit into 63 bits, up to 50 bytes.
    rank, depth = np.zeros(len(data) - 7, np.uint64), 8
    for place in range(8):
        rank = (rank << np.uint64(8)) | data[place : len(data) - 7 + place]
    while True:
        rank = np.unique(rank, return_inverse=True)[1]
        if depth == LENGTH:
            break
        width = max(1, len(rank).bit_length())
        reach = min(LENGTH, depth * (63 // width))
        starts = begins if reach == LENGTH else np.arange(len(rank) - reach + depth)
        joined = np.zeros(len(starts), np.int64)
        for place in [*range(0, reach - depth, depth), reach - depth]:
            joined = (joined << width) | rank[starts + place]
        rank, depth = joined, reach
    at = place_of[owner[begins]]
    order = np.lexsort((at, rank))
    rank, at = rank[order], at[order]
    head = np.concatenate([[0], np.flatnonzero(rank[1:] != rank[:-1]) + 1]).astype(int)
    first = np.repeat(at[head], np.diff(np.append(head, len(rank))))
    matched = begins[order[first < at]]
    text = owner[matched]
    masks = np.zeros(len(texts), np.int64)
    np.bitwise_or.at(masks, text, np.int64(1) << (matched - (ends - length)[text]))
    return masks


def _match(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compare run texts that come sorted by filing hash; a group is never split."""

    def compared(texts: list[bytes], keys: list[int]) -> pa.RecordBatch:
        places = np.array(keys, np.int64)
        length = np.cumsum([0, *map(len, texts)])
        runs = T.word_hashes(np.frombuffer(b"".join(texts), np.uint8), length[:-1], length[1:])
        masks = _earlier_matches(texts, places)
        return pa.RecordBatch.from_arrays([pa.array(places), pa.array(runs.view(np.int64)), pa.array(masks)], ["key", "run", "had"])

    texts, keys, size, last = [], [], 0, None
    for batch in batches:
        for filed, text, key in zip(*(column.to_pylist() for column in batch.columns)):
            if size > SUFFIX_BYTES and filed != last:
                yield compared(texts, keys)
                texts, keys, size = [], [], 0
            texts.append(text)
            keys.append(key)
            size, last = size + len(text), filed
    if texts:
        yield compared(texts, keys)


def _strings(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A hash of each 50-byte string of the run texts, with its place in the text."""
    for batch in batches:
        keys = batch.column(1).to_numpy()
        for row, data, offsets in T.text_blocks(batch.column(0)):
            runs = T.word_hashes(data, offsets[:-1], offsets[1:])
            count = np.diff(offsets) - LENGTH + 1
            owner = np.repeat(np.arange(len(count)), count)
            place = np.arange(len(owner)) - np.repeat(np.cumsum(count) - count, count)
            found = T.byte_hashes(data, LENGTH)[offsets[owner] + place]
            columns = [found.view(np.int64), place, runs[owner].view(np.int64), keys[row + owner]]
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in columns], ["string", "place", "run", "key"])


def _matches_by_string(texts: DataFrame) -> DataFrame:
    """What ``_match`` returns, for groups of any size (``text``, ``key``)."""
    strings = stored(texts.select("text", "key").mapInArrow(_strings, "string long, place long, run long, key long"))
    firsts = stored(strings.groupBy("string").agg(F.min("key").alias("first")))
    had = F.when(F.col("first") < F.col("key"), F.expr("shiftleft(1L, cast(place as int))")).otherwise(F.lit(0).cast("long"))
    return strings.join(firsts, "string").groupBy("key", "run").agg(F.bit_or(had).alias("had"))


def remove_earlier_strings(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Drop each byte covered by a 50-byte string that a document with a smaller id has too.

    Texts are taken as UTF-8 and judged as they came in.  Returns a row for
    each input row: ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans``
    (stretches removed) and ``kept`` (binary: a cut can fall inside a character).

    Null and empty texts give empty ones; a text under 50 bytes stays whole.
    Rows that share an id count as one document and keep what they have in
    common; rows without an id count as one document after all others.  Other
    columns are ignored, whatever their names.
    """
    rows = docs.select(
        F.coalesce(F.col(doc_id).cast("long"), F.lit(LAST)).alias("key"), F.col(text).alias("text"), F.col(doc_id).alias("doc_id")
    ).withColumn("part", text_part("text"))
    texts = rows.select("key", "text")
    n_bytes, last = texts.agg(F.sum(F.octet_length("text")), F.max("key")).first()
    n_bytes = n_bytes or 0
    log2 = count_min.log2_cells(n_bytes // 13)
    context = docs.sparkSession.sparkContext

    def sketch(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        blocks = (x for batch in batches for x in T.text_blocks(batch.column(1)))
        yield from count_min.partial_sketches((_runs(data, offsets)[2] for _, data, offsets in blocks), log2)

    bits = context.broadcast(count_min.merged_sketch(texts.mapInArrow(sketch, count_min.SKETCH_SCHEMA), log2))

    def runs(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = batch.column(0).to_numpy()
            for row, data, offsets in T.text_blocks(batch.column(1)):
                _, _, filed, run, owner = _repeated_runs(bits.value, data, offsets)
                columns = [filed.view(np.int64), run.view(np.int64), keys[row + owner]]
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in columns], ["filed", "run", "key"])

    groups = stored(
        texts.mapInArrow(runs, "filed long, run long, key long")
        .groupBy("filed")
        .agg(F.min("run").alias("run"), F.max("run").alias("other"), F.min("key").alias("key"), F.count("*").alias("n"))
        .select("key", "run", F.when(F.col("run") != F.col("other"), F.col("filed")).alias("differing"), (F.col("n") > GROUP_RUNS).alias("large"))
    )

    def twice(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        values = (np.repeat(batch.column(0).to_numpy().view(np.uint64), 2) for batch in batches)
        yield from count_min.partial_sketches(values, log2)

    differing = groups.where("differing is not null").select("differing").mapInArrow(twice, count_min.SKETCH_SCHEMA)
    differing = context.broadcast(count_min.merged_sketch(differing, log2))

    # At most one key for every GROUP_RUNS runs of the input.
    large = groups.where("large and differing is not null").select("differing").toArrow().column(0).to_numpy()

    def run_texts(in_large: bool) -> DataFrame:
        def found(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                keys = batch.column(0).to_numpy()
                for row, data, offsets in T.text_blocks(batch.column(1)):
                    begins, ends, filed, _, owner = _repeated_runs(bits.value, data, offsets)
                    chosen = np.flatnonzero(count_min.maybe_repeated(differing.value, filed))
                    chosen = chosen[np.isin(filed[chosen].view(np.int64), large) == in_large]
                    texts = T.joined_runs(data, begins[chosen], ends[chosen], np.arange(len(chosen)), len(chosen))
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(filed[chosen].view(np.int64)), texts.cast(pa.binary()), pa.array(keys[row + owner[chosen]])],
                        ["filed", "text", "key"],
                    )

        rows = texts.mapInArrow(found, "filed long, text binary, key long")
        return rows.groupBy("filed", "text").agg(F.min("key").alias("key"))

    compared = (
        run_texts(False).repartition("filed").sortWithinPartitions("filed").mapInArrow(_match, "key long, run long, had long")
    )
    if len(large):
        compared = compared.union(_matches_by_string(run_texts(True)))
    found = groups.where("differing is null").select("key", "run", F.lit(0).cast("long").alias("had")).union(compared)
    holders = None
    if last == LAST:
        without_id = rows.where(F.col("key") == LAST).select("part", "text")
        holders = without_id.mapInArrow(runs, "filed long, run long, key long").withColumnRenamed("key", "part")
    firsts = (
        dealt_to_parts(found, "run", holders)
        .groupBy("key", "part")
        .agg(F.collect_list("run").alias("runs"), F.collect_list("had").alias("had"))
    )

    def keep(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own, had = batch.column(2).fill_null([]), batch.column(3).fill_null([])
            for row, data, offsets in T.text_blocks(batch.column(1)):
                n = len(offsets) - 1
                begins, ends, _, run, owner = _repeated_runs(bits.value, data, offsets)
                salt = T.mix(np.arange(1, n + 1, dtype=np.uint64))
                mine = own.slice(row, n)
                known = mine.flatten().to_numpy().view(np.uint64) ^ np.repeat(salt, mine.value_lengths().to_numpy())
                order = np.argsort(known)
                masks = np.append(had.slice(row, n).flatten().to_numpy()[order], -1)
                known = known[order]
                wanted = run ^ salt[owner]
                at = np.searchsorted(known, wanted)
                missing = np.append(known, np.uint64(0))[at] != wanted
                missing |= at == len(known)
                # What this document was not first to have goes whole.
                masks = np.where(missing, -1, masks[at])
                covered = np.zeros(len(data) + 1, np.int32)
                for place in range(SPAN):
                    hit = begins[(masks >> place & 1 == 1) & (begins + place + LENGTH <= ends)] + place
                    covered[hit] += 1
                    covered[hit + LENGTH] -= 1
                gone = np.cumsum(covered[:-1]) > 0
                starts = gone.copy()
                starts[1:] &= ~gone[:-1]
                edges = offsets[:-1][offsets[:-1] < len(data)]
                starts[edges] = gone[edges]
                removed, spans = (np.diff(np.concatenate([[0], np.cumsum(x)])[offsets]) for x in (gone, starts))
                size = np.diff(offsets)
                cuts = np.concatenate([[0], np.cumsum(size - removed)]).astype(np.int32)
                kept = pa.Array.from_buffers(pa.binary(), n, [None, pa.py_buffer(cuts), pa.py_buffer(data[~gone])])
                columns = [pa.array(x.astype(np.int64)) for x in (size, removed, spans)]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(row, n), *columns, kept], ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"]
                )

    schema = rows.select("doc_id").schema
    for name, kind in (("n_bytes", "long"), ("n_removed", "long"), ("n_spans", "long"), ("kept", "binary")):
        schema = schema.add(name, kind)
    return rows.join(firsts, ["key", "part"], "left").select("doc_id", "text", "runs", "had").mapInArrow(keep, schema)

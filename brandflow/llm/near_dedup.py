"""Groups of near-duplicate documents by MinHash.

1. A document is its set of distinct five-word shingles, lower-cased.
   Documents with equal sets form one class at once, so thousands of copies
   cost one row from here on.
2. Each class gets a one-permutation MinHash signature: its shingles fall into
   bins, the smallest hash of a bin is kept, and empty bins borrow from a fixed
   random order of the others (optimal densification).  Bands of the signature
   are bucket keys.
3. In each bucket the most widely shared member is the centre of a star; only
   centre-to-member pairs become candidates, and only full shingle sets confirm
   them.  Centres then leave their buckets, and buckets that are not in one
   component yet form new stars, with three centres each, until a round finds
   no further link.
4. In buckets that still hold several components all members are compared, by
   their full shingle sets.  Large buckets are cut into parts, and each pair of
   parts is a group of its own, so no task holds a whole bucket.

With 48 bands of 8 bins a pair at similarity 0.85 shares no bucket with a
probability of 2e-7, and 13 buckets on average, each with a star of its own.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.storagelevel import StorageLevel

from brandflow.llm import count_min
from brandflow.llm import text_arrays as T
from brandflow.llm.components import connected_components
from brandflow.llm.stored import stored

SHINGLE = 5
BANDS, BAND_BINS = 48, 8
BINS = BANDS * BAND_BINS
FILTER_BITS = 1 << 27
PART_MEMBERS, PART_SHINGLES, PART_COLUMNS = 512, 1 << 18, 1 << 12
SAME_SET = ["n_shingles", "sum_1", "sum_2"]
_EMPTY = np.uint64((1 << 64) - 1)


@lru_cache(maxsize=None)
def _borrow_order() -> np.ndarray:
    """Row ``t``: the bin that each bin looks at in its attempt ``t``."""
    return np.random.default_rng(7).permuted(np.tile(np.arange(BINS), (BINS, 1)), axis=1).T


def _shingles(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingles of a block's texts, ascending, and where each text's begin."""
    starts, ends, first = T.words(data, offsets)
    begins = T.window_starts(first, SHINGLE)
    owner = T.owners(first, begins)
    hashes = T.range_hashes(
        T.word_hashes(data, starts, ends, lower=True), begins, np.minimum(begins + SHINGLE, first[owner + 1])
    )
    order = np.lexsort((hashes, owner))
    hashes, owner = hashes[order], owner[order]
    new = np.ones(len(hashes), bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (owner[1:] != owner[:-1])
    return hashes[new], np.searchsorted(owner[new], np.arange(len(offsets)))


def _bands(hashes: np.ndarray, cuts: np.ndarray) -> np.ndarray:
    """Bucket keys of texts with at least one shingle each."""
    n = len(cuts) - 1
    owner = np.repeat(np.arange(n), np.diff(cuts))
    bins = np.full(n * BINS, _EMPTY)
    bins[(owner * BINS + (hashes % np.uint64(BINS)).astype(np.int64))[::-1]] = hashes[::-1]
    filled, empty = bins.copy(), np.flatnonzero(bins == _EMPTY)
    for looked_at in _borrow_order():
        if not len(empty):
            break
        bins[empty] = filled[empty // BINS * BINS + looked_at[empty % BINS]]
        empty = empty[bins[empty] == _EMPTY]
    ends = np.arange(0, n * BINS, BAND_BINS)
    keys = T.range_hashes(bins, ends, ends + BAND_BINS).reshape(n, BANDS)
    return T.mix(keys + np.arange(1, BANDS + 1, dtype=np.uint64))


def _signatures(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row, data, offsets in T.text_blocks(batch.column(1)):
            hashes, cuts = _shingles(data, offsets)
            size = np.diff(cuts)
            sums = []
            for salt in (1, 2):
                total = np.concatenate([[np.uint64(0)], np.cumsum(T.mix(hashes + np.uint64(salt)))])
                sums.append(pa.array((total[cuts[1:]] - total[cuts[:-1]]).view(np.int64)))
            # Sets that differ but reach 0.85 have six members or more.
            large = size > SHINGLE
            in_large = np.repeat(large, size)
            keys = _bands(hashes[in_large], np.concatenate([[0], np.cumsum(size[large])])) if large.any() else np.zeros((0, BANDS))
            lists = np.concatenate([[0], np.cumsum(large * BANDS)]).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0).slice(row, len(size)),
                    pa.array(size.astype(np.int64)),
                    *sums,
                    pa.ListArray.from_arrays(pa.array(lists), pa.array(keys.reshape(-1).astype(np.uint64).view(np.int64))),
                ],
                ["doc_id", "n_shingles", "sum_1", "sum_2", "bands"],
            )


def _sets(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row, data, offsets in T.text_blocks(batch.column(1)):
            hashes, cuts = _shingles(data, offsets)
            sets = pa.Array.from_buffers(
                pa.binary(), len(cuts) - 1, [None, pa.py_buffer((cuts * 8).astype(np.int32)), pa.py_buffer(hashes)]
            )
            yield pa.RecordBatch.from_arrays([batch.column(0).slice(row, len(cuts) - 1), sets], ["node", "shingles"])


def _confirmed(percent: int):
    """Links of star centres; each centre's set comes first, then those of its members."""

    def confirm(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        centre = centre_set = None
        for batch in batches:
            found = []
            for a, b, shingles in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), batch.column(2)):
                shingles = np.frombuffer(shingles.as_buffer(), np.uint64)
                if a == b:
                    centre, centre_set = a, shingles
                    continue
                assert a == centre
                both = len(np.intersect1d(centre_set, shingles, assume_unique=True))
                if 100 * both >= percent * (len(centre_set) + len(shingles) - both):
                    found.append((a, b))
            yield pa.RecordBatch.from_arrays([pa.array([x[i] for x in found], pa.int64()) for i in (0, 1)], ["a", "b"])

    return confirm


def _compared(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The ``pairs`` (``centre``, ``member``) whose sets are alike, as links.

    The members of a centre are dealt to parts, and each part gets the centre's set once.
    """
    parts = pairs.groupBy("centre").agg(F.ceil(F.count("*") / PART_MEMBERS).cast("int").alias("parts"))
    dealt = pairs.join(parts, "centre").withColumn("part", F.pmod(F.xxhash64("member"), F.col("parts")).cast("int"))
    centres = parts.select("centre", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"), F.col("centre").alias("node"))
    rows = dealt.select("centre", "part", F.col("member").alias("node")).union(centres.select("centre", "part", "node")).join(sets, "node")
    rows = rows.repartition("centre", "part").sortWithinPartitions("centre", "part", F.col("node") != F.col("centre"))
    return rows.select("centre", "node", "shingles").mapInArrow(_confirmed(percent), "a long, b long")


def _repeated_bands(classes: DataFrame) -> DataFrame:
    """A row (``node``, ``n_shingles``, ``bucket``) for each band that several classes may have.

    A count-min sketch finds the bands of one class only, which are nearly all, where
    they are, so they needn't be shuffled.
    """
    log2 = count_min.log2_cells(classes.count() * BANDS)

    def sketch(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bands = (batch.column(0).flatten().to_numpy().view(np.uint64) for batch in batches)
        yield from count_min.partial_sketches(bands, log2)

    merged = count_min.merged_sketch(classes.select("bands").mapInArrow(sketch, count_min.SKETCH_SCHEMA), log2)
    bits = classes.sparkSession.sparkContext.broadcast(merged)

    def keep(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bands = batch.column(2).flatten()
            kept = np.flatnonzero(count_min.maybe_repeated(bits.value, bands.to_numpy().view(np.uint64)))
            owner = pa.array(kept // BANDS)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(owner), batch.column(1).take(owner), bands.take(pa.array(kept))], ["node", "n_shingles", "bucket"]
            )

    return classes.select("node", "n_shingles", "bands").mapInArrow(keep, "node long, n_shingles long, bucket long")


def _linked_in_group(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """For each set of a group the first one that links of ``percent`` % lead to."""
    n, size = len(sets), np.array([len(x) for x in sets])
    shingle, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)[1:]
    shared = times > 1
    column, row = (np.cumsum(shared) - 1)[shingle], np.repeat(np.arange(n), size)
    column, row = column[shared[shingle]], row[shared[shingle]]
    order = np.argsort(column, kind="stable")
    column, row = column[order], row[order]
    both = np.zeros((n, n), np.float32)
    for begin in range(0, int(shared.sum()), PART_COLUMNS):
        low, high = np.searchsorted(column, [begin, begin + PART_COLUMNS])
        has = np.zeros((n, min(PART_COLUMNS, int(shared.sum()) - begin)), np.float32)
        has[row[low:high], column[low:high] - begin] = 1
        both += has @ has.T
    both = both.astype(np.int64)
    alike = 100 * both >= percent * (size[:, None] + size - both)
    np.fill_diagonal(alike, True)
    first = np.arange(n)
    while True:
        reached = np.where(alike, first, n).min(axis=1)
        if (reached == first).all():
            return first
        first = reached


def _linked(percent: int):
    """Links within groups of sets; the rows of a group come one after another."""

    def links(nodes: list[int], sets: list[np.ndarray]) -> pa.RecordBatch:
        nodes, first = np.array(nodes, np.int64), _linked_in_group(sets, percent)
        other = np.flatnonzero(first != np.arange(len(nodes)))
        return pa.RecordBatch.from_arrays([pa.array(nodes[first[other]]), pa.array(nodes[other])], ["a", "b"])

    def compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        nodes, sets, last = [], [], None
        for batch in batches:
            for *group, node, shingles in zip(*(c.to_pylist() for c in batch.columns)):
                if group != last and nodes:
                    yield links(nodes, sets)
                    nodes, sets = [], []
                nodes.append(node)
                sets.append(np.frombuffer(shingles, np.uint64))
                last = group
        if nodes:
            yield links(nodes, sets)

    return compare


def _remaining_links(members: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links between all members (``bucket``, ``node``, ``n_shingles``) that share a bucket."""
    parts = F.greatest(F.ceil(F.count("*") / PART_MEMBERS), F.ceil(F.sum("n_shingles") / PART_SHINGLES)).cast("int")
    members = members.select("bucket", "node", "n_shingles")
    members = members.join(members.groupBy("bucket").agg(parts.alias("parts")), "bucket")
    members = members.withColumn("part", F.pmod(F.xxhash64("node"), F.col("parts")).cast("int"))
    groups = members.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))).select(
        "bucket", F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high"), "node"
    )
    group = ["bucket", "low", "high"]
    rows = groups.join(sets, "node").select(*group, "node", "shingles").repartition(*group).sortWithinPartitions(*group)
    return stored(rows.mapInArrow(_linked(percent), "a long, b long").distinct())


def _likely_members(docs: DataFrame, nodes: DataFrame) -> DataFrame:
    """The documents in ``nodes`` and few others, without a shuffle of their texts.

    A bit for each hash value tells whether a node has it; all bits take 16 MB at most.
    """
    cell = lambda c: F.pmod(F.xxhash64(c), F.lit(FILTER_BITS)) + 1
    filled = nodes.groupBy(F.bitmap_bucket_number(cell("node")).alias("piece")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(cell("node"))).alias("bits")
    )
    at = F.bitmap_bit_position(cell("doc_id")).cast("int")
    byte = F.conv(F.hex(F.substring("bits", F.floor(at / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    held = docs.join(F.broadcast(filled), F.bitmap_bucket_number(cell("doc_id")) == F.col("piece"))
    return held.where(F.getbit(byte, at % 8) == 1)


def _links(classes: DataFrame, docs: DataFrame, percent: int) -> DataFrame:
    """Confirmed links between classes (``node``, ``n_shingles``, ``bands``), enough to connect all that are alike."""
    keys = stored(_repeated_bands(stored(classes)))
    shared = keys.groupBy("bucket").agg(F.count("*").alias("members")).where("members > 1")
    members = stored(keys.join(shared, "bucket"))
    spread = members.groupBy("node").agg(F.sum("members").alias("spread"))
    members = stored(members.drop("members").join(spread, "node").withColumn("component", F.col("node")))
    texts = _likely_members(docs, members.select("node").distinct())
    # Dealt by node once, so that no comparison has to shuffle all sets to find its members.
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sets = texts.select("doc_id", "text").mapInArrow(_sets, "node long, shingles binary")
    sets = sets.repartition(parts, "node").persist(StorageLevel.DISK_ONLY)
    sets.count()
    links = compared = members.select(F.col("node").alias("a"), F.col("node").alias("b")).limit(0)
    member = F.struct("node", "n_shingles", "component")
    by_spread = F.struct("spread", -F.col("node"))
    centres = [F.max_by(member, by_spread)]
    while True:
        stars = members.groupBy("bucket").agg(
            F.array(*centres).alias("centres"), F.min("component").alias("least"), F.max("component").alias("most")
        )
        members = stored(members.join(stars.where("least <> most").drop("least", "most"), "bucket"))
        pairs = (
            members.withColumn("centre", F.explode("centres"))
            .where("component <> centre.component")
            .where(F.least("n_shingles", "centre.n_shingles") * 100 >= F.greatest("n_shingles", "centre.n_shingles") * percent)
            .groupBy(F.least("node", "centre.node").alias("a"), F.greatest("node", "centre.node").alias("b"))
            .agg(F.min("centre.node").alias("centre"))
        )
        pairs = stored(pairs.join(compared, ["a", "b"], "left_anti"))
        compared = compared.union(pairs.select("a", "b"))
        other = F.when(F.col("a") == F.col("centre"), F.col("b")).otherwise(F.col("a"))
        found = stored(_compared(pairs.select("centre", other.alias("member")), sets, percent))
        if found.isEmpty():
            links = links.union(_remaining_links(members, sets, percent))
            sets.unpersist()
            return links
        links = links.union(found)
        members = (
            members.where("node <> centres[0].node")
            .drop("centres", "component")
            .join(connected_components(links), "node", "left")
            .withColumn("component", F.coalesce("component", "node"))
        )
        centres = [F.max_by(member, by_spread), F.min_by(member, by_spread), F.min(member)]


def near_duplicate_groups(docs: DataFrame, percent: int = 85, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Link documents whose shingle sets share ``percent`` % of their union, and follow the links.

    Returns a row for each input row: ``doc_id``, ``n_shingles``,
    ``component_id`` (the smallest id reachable, its own included) and ``kept``
    (whether that is its own).

    A text of fewer than five words is one shingle.  A null or empty text has
    none and links with nothing; a row without an id links with nothing either:
    its ``component_id`` is null and it is kept.  Rows that share an id count
    as one document with the links of all.  Other columns are ignored, whatever
    their names.
    """
    docs = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    signed = stored(
        docs.mapInArrow(_signatures, "doc_id long, n_shingles long, sum_1 long, sum_2 long, bands array<long>")
    )
    same_set = ["n_shingles", "sum_1", "sum_2"]
    known = signed.where("doc_id is not null and n_shingles > 0")
    classes = known.groupBy(SAME_SET).agg(F.min("doc_id").alias("node"))
    heads = (
        signed.where(F.size("bands") > 0)
        .join(classes.withColumn("doc_id", F.col("node")), [*SAME_SET, "doc_id"], "left_semi")
        .select(F.col("doc_id").alias("node"), "n_shingles", "bands")
    )
    members = signed.select("doc_id", *SAME_SET).join(classes, SAME_SET, "left")
    repeated_ids = (
        members.groupBy("doc_id")
        .agg(F.min("node").alias("a"), F.collect_set("node").alias("nodes"))
        .where("doc_id is not null")
        .select("a", F.explode("nodes").alias("b"))
        .where("a <> b")
        .select("a", "b")
    )
    links = stored(_links(heads, docs, percent).union(repeated_ids))
    if not links.isEmpty():
        members = members.join(connected_components(links), "node", "left")
    else:
        members = members.withColumn("component", F.col("node"))
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "node", "doc_id"))
    return members.select(
        "doc_id", "n_shingles", component.alias("component_id"), F.coalesce(F.col("doc_id") == component, F.lit(True)).alias("kept")
    )

"""Near-duplicate documents by SimHash fingerprints, compared exactly.

A fingerprint has 64 bits; each is the majority of that bit over the hashes of
all four-word shingles of a text.  Documents link when their fingerprints differ
in few bits.

All distinct fingerprints are compared, by exclusive-or and bit counts, in tiles
of equal population counts: the bits set in the upper and in the lower half.  Two fingerprints differ in at least as many bits as their counts
do, so tile pairs whose counts differ by more than the radius are skipped: two
thirds of them, for hashes of unlike texts.  Copies share a fingerprint and cost
one comparison, and a tile pair returns a link for each fingerprint at most,
however many are alike.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brandflow.llm import text_arrays as T
from brandflow.llm.components import connected_components
from brandflow.llm.stored import stored

SHINGLE, SEED = 4, 42
TILE = 16_384
AT_ONCE = 1 << 17


def _simhashes(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The fingerprint of each text of a block; 0 for a text without words."""
    starts, ends, first = T.words(data, offsets)
    upper = (data >= 65) & (data <= 90)
    joined = T.joined_runs(data + upper * np.uint8(32), starts, ends, np.zeros(len(starts), np.int64), 1, gap=1)[0].as_py()
    ends = np.cumsum(ends - starts + 1) - 1
    starts = np.append(0, ends + 1)[:-1]
    begins = T.window_starts(first, SHINGLE)
    owner = T.owners(first, begins)
    last = np.minimum(begins + SHINGLE, first[owner + 1]) - 1
    digest = xxhash.xxh64_intdigest
    hashes = [digest(joined[a:b], SEED) for a, b in zip(starts[begins].tolist(), ends[last].tolist())]
    found = np.zeros(len(offsets) - 1, np.uint64)
    if hashes:
        bits = np.unpackbits(np.array(hashes, ">u8").view(np.uint8).reshape(-1, 8), axis=1)
        cuts = np.flatnonzero(np.append(True, owner[1:] != owner[:-1]))
        ones = np.add.reduceat(bits, cuts, axis=0, dtype=np.int32)
        majority = 2 * ones > np.diff(np.append(cuts, len(owner)))[:, None]
        found[owner[cuts]] = np.packbits(majority, axis=1).view(">u8")[:, 0]
    return found


def _signed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row, data, offsets in T.text_blocks(batch.column(1)):
            found = _simhashes(data, offsets)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).slice(row, len(found)), pa.array(found.view(np.int64))], ["doc_id", "simhash"]
            )


def links_between(left: np.ndarray, right: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect all fingerprints of two tiles, or of one given twice, which differ in up to ``radius`` bits.

    Each fingerprint that is linked at all, but for the first of its component,
    comes with that first one.
    """
    same = len(left) == len(right) and bool((left == right).all())
    both = left if same else np.concatenate([left, right])
    label = np.arange(len(both))
    of_right = label if same else label[len(left) :]
    step = max(1, AT_ONCE // max(1, len(right)))
    for begin in range(0, len(left), step):
        near = np.bitwise_count(left[begin : begin + step, None] ^ right) <= radius
        if same:
            near &= np.arange(len(right)) > np.arange(begin, begin + len(near))[:, None]
        for row in np.flatnonzero(near.any(axis=1)):
            met = np.unique(np.append(of_right[near[row]], label[begin + row]))
            if len(met) > 1:
                label[np.isin(label, met)] = met[0]
    other = np.flatnonzero(label != np.arange(len(both)))
    return both[label[other]], both[other]


def _compared(radius: int):
    def compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for left, right in zip(batch.column(0), batch.column(1)):
                found = links_between(*(x.values.to_numpy().view(np.uint64) for x in (left, right)), radius)
                yield pa.RecordBatch.from_arrays([pa.array(x.view(np.int64)) for x in found], ["a", "b"])

    return compare


def near_fingerprints(simhashes: DataFrame, radius: int) -> DataFrame:
    """Links (``a``, ``b``) that connect all distinct values ``simhash`` with up to ``radius`` differing bits."""
    upper = F.bit_count(F.shiftrightunsigned("simhash", 32))
    counted = simhashes.select("simhash", upper.alias("upper"), (F.bit_count("simhash") - upper).alias("lower"))
    # One row for each pair of counts: 33 x 33 at most.
    sizes = stored(counted.groupBy("upper", "lower").agg(F.ceil(F.count("*") / TILE).cast("int").alias("tiles")))
    tile = F.pmod(F.xxhash64("simhash"), F.col("tiles")).cast("int")
    counted = counted.join(F.broadcast(sizes), ["upper", "lower"]).withColumn("tile", tile)
    tiles = stored(counted.groupBy("upper", "lower", "tile").agg(F.collect_list("simhash").alias("members")))

    span = range(-radius, radius + 1)
    steps = [F.struct(F.lit(i).alias("i"), F.lit(j).alias("j")) for i in span for j in span if abs(i) + abs(j) <= radius and (i, j) >= (0, 0)]
    near = sizes.withColumn("step", F.explode(F.array(*steps))).select(
        "upper", "lower", "tiles", (F.col("upper") + F.col("step.i")).alias("upper_b"), (F.col("lower") + F.col("step.j")).alias("lower_b")
    )
    pairs = near.join(sizes.toDF("upper_b", "lower_b", "tiles_b"), ["upper_b", "lower_b"])
    numbers = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
    pairs = pairs.withColumn("tile", numbers("tiles")).withColumn("tile_b", numbers("tiles_b"))
    pairs = pairs.where("upper <> upper_b or lower <> lower_b or tile <= tile_b").drop("tiles", "tiles_b")
    compared = pairs.join(tiles, ["upper", "lower", "tile"]).join(
        tiles.toDF("upper_b", "lower_b", "tile_b", "members_b"), ["upper_b", "lower_b", "tile_b"]
    )
    return stored(compared.select("members", "members_b").mapInArrow(_compared(radius), "a long, b long"))


def simhash_groups(docs: DataFrame, radius: int = 4, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Link documents whose fingerprints differ in up to ``radius`` bits, and follow the links.

    Returns a row for each input row: ``doc_id``, ``simhash`` (the fingerprint as
    a signed number) and ``component_id`` (the smallest id reachable, its own
    included).

    Words are lower-cased (A-Z); repeated shingles count each time; a text of
    fewer than four words is one shingle.  A null text, or one without words,
    has the fingerprint 0 and links like any other.  A row without an id links
    with nothing and has no ``component_id``.  Rows that share an id count as one
    document with the links of all.  Other columns are ignored.
    """
    docs = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    signed = stored(docs.mapInArrow(_signed, "doc_id long, simhash long"))
    known = signed.where("doc_id is not null")
    classes = stored(known.groupBy("simhash").agg(F.min("doc_id").alias("first")))
    repeated = known.groupBy("doc_id").agg(F.min("simhash").alias("a"), F.max("simhash").alias("most")).where("a <> most")
    repeated = known.join(repeated, "doc_id").where("simhash <> a").select("a", F.col("simhash").alias("b")).distinct()
    links = stored(near_fingerprints(classes, radius).union(repeated))
    if links.isEmpty():
        found = classes.withColumnRenamed("first", "component_id")
    else:
        group = F.coalesce("component", "simhash").alias("group")
        grouped = classes.join(connected_components(links).withColumnRenamed("node", "simhash"), "simhash", "left")
        grouped = grouped.select("simhash", "first", group)
        found = grouped.join(grouped.groupBy("group").agg(F.min("first").alias("component_id")), "group")
    component = F.when(F.col("doc_id").isNotNull(), F.col("component_id")).alias("component_id")
    return signed.join(found.select("simhash", "component_id"), "simhash", "left").select("doc_id", "simhash", component)

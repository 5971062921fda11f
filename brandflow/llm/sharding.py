"""Shards of nearly equal bytes, cut by sampled splitters.

Documents are ordered by a hash of their text, so equal texts stand side by
side.  A sample weighted by size gives quantiles of that order as splitters;
exact sizes of the ranges between them then show which are overfull.  There, texts
whose copies fill a range by themselves are taken out and cut by document; all
other texts stay whole.  Ranges and pieces, in order, fill the shards.
"""

from __future__ import annotations

from bisect import bisect_right
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from brandflow.llm.running import running_total
from brandflow.llm.stored import stored

RANGES_PER_SHARD = 64
SAMPLES_PER_RANGE = 16
OVERHEAD_BYTES = 8


def _splitters(rows: DataFrame, key: str, total: int, n_ranges: int) -> list[int]:
    """About ``n_ranges`` quantiles of ``key`` by size, from a sample of bounded expected size."""
    chance = F.col("size") * F.lit(n_ranges * SAMPLES_PER_RANGE / max(1, total))
    # A row large enough for several samples counts as often.
    draw = F.pmod(F.xxhash64("row_key", F.lit(17)), F.lit(1 << 20)) / (1 << 20)
    sample = rows.withColumn("hits", F.floor(chance + draw).cast("int")).where("hits > 0")
    found = [row for row in sample.select(key, "hits").toLocalIterator()]
    keys = sorted(row[0] for row in found for _ in range(row[1]))
    return sorted(set(keys[SAMPLES_PER_RANGE::SAMPLES_PER_RANGE]))


def _range_number(key: str, splitters: list[int]) -> Column:
    """How many splitters are at or below ``key``: first among every 32nd, then within that stretch."""
    if not splitters:
        return F.lit(0)
    stretches = [splitters[i : i + 32] for i in range(0, len(splitters), 32)]
    heads = F.array(*[F.lit(x[0]) for x in stretches])
    stretch = F.size(F.filter(heads, lambda x: x <= F.col(key)))
    lists = F.array(*[F.array(*[F.lit(x) for x in part]) for part in stretches])
    within = F.size(F.filter(F.get(lists, stretch - 1), lambda x: x <= F.col(key)))
    return F.when(stretch == 0, F.lit(0)).otherwise((stretch - 1) * 32 + within)


def _cut_large_groups(rows: DataFrame, overfull: list[int], range_bytes: float) -> DataFrame:
    """Number the pieces of each text in ``overfull`` ranges whose copies exceed
    ``range_bytes``; as these can't be more than there are ranges, they fit on the driver."""
    groups = rows.where(F.col("range").isin(overfull)).groupBy("range", "text_key").agg(F.sum("size").alias("size"))
    pieces, next_part = [], {}
    for number, text_key, size in sorted(tuple(row) for row in groups.where(F.col("size") > range_bytes).collect()):
        first = next_part.get(number, 1)
        n_pieces = int(size // range_bytes) + 1
        next_part[number] = first + n_pieces
        pieces.append((text_key, first, n_pieces))
    cuts = rows.sparkSession.createDataFrame(pieces, "text_key long, first int, n_pieces int")
    # The row key is uniform, so its remainders cut a group into equal pieces.
    part = F.coalesce(F.col("first") + F.pmod("row_key", "n_pieces"), F.lit(0)).cast("int")
    return rows.join(F.broadcast(cuts), "text_key", "left").withColumn("part", part).drop("first", "n_pieces")


def _sizes(rows: DataFrame) -> list[tuple[int, int, int]]:
    """Each range's number pair and bytes, in order; as many rows as there are ranges."""
    return sorted(tuple(row) for row in rows.groupBy("range", "part").agg(F.sum("size")).collect())


def shard_by_size(docs: DataFrame, n_shards: int = 24, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Put every row into one of ``n_shards`` shards of nearly equal bytes.

    A row weighs the UTF-8 bytes of its text plus 8.  Returns ``doc_id``,
    ``size``, ``text_crc32``, ``shard`` and ``slot`` (0, 1, ... within a shard).
    Equal texts share a shard unless their copies fill a 64th of one and its edge
    falls among them.  A null text counts as empty in ``size`` and ``text_crc32``.  Rows without an
    id or with a repeated one are placed like any other; slots are unique
    either way.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    rows = stored(
        docs.select(
            F.col(doc_id).alias("doc_id"),
            (F.octet_length(body) + OVERHEAD_BYTES).cast("long").alias("size"),
            F.crc32(body.cast("binary")).alias("text_crc32"),
            F.xxhash64(body).alias("text_key"),
            F.xxhash64(F.col(doc_id), F.lit(1)).alias("row_key"),
        )
    )
    total = rows.agg(F.sum("size")).first()[0] or 0
    n_ranges = n_shards * RANGES_PER_SHARD
    rows = rows.withColumn("range", _range_number("text_key", _splitters(rows, "text_key", total, n_ranges)))
    rows = rows.withColumn("part", F.lit(0))
    overfull = [number for number, _, size in _sizes(rows) if size * n_ranges > 2 * total]
    if overfull:
        rows = _cut_large_groups(rows, overfull, total / n_ranges)
    sizes = _sizes(rows)
    ends = list(accumulate(size for _, _, size in sizes))
    edges = [total * shard / n_shards for shard in range(1, n_shards)]
    shards = [bisect_right(edges, end - size / 2) for end, (_, _, size) in zip(ends, sizes)]
    spark = docs.sparkSession
    placed = spark.createDataFrame(
        [(number, part, i, shard) for i, ((number, part, _), shard) in enumerate(zip(sizes, shards))],
        "range int, part int, stretch int, shard int",
    )
    rows = rows.join(F.broadcast(placed), ["range", "part"])
    rows = running_total(rows, ["shard"], "stretch", ["text_key", "row_key", "doc_id"], F.lit(1), "slot")
    return rows.select("doc_id", "size", "text_crc32", "shard", "slot")

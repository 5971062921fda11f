"""Mixing sources to target weights with an even, repeatable schedule.

Each source's documents are shuffled into one long run of words and cut into
blocks of equal length.  Slot ``i`` of the training order takes the fractional
part of ``i`` times the golden ratio; that point falls into one source's share of
[0, 1), so any stretch of slots holds the sources in nearly the right
proportion.  A slot's rank within its source names the block it takes.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brandflow.llm.running import running_total
from brandflow.llm.stored import stored

BLOCK_WORDS = 512
LEAST_BLOCKS = 256
GOLDEN = (math.sqrt(5) - 1) / 2
WORD = r"[^\x20\x09-\x0D]+"


@dataclass
class Source:
    """A source's share of the mix; ``target`` is in words."""

    name: str | None
    weight: float
    size: int
    target: float = 0.0

    @property
    def block(self) -> int:
        return max(1, min(BLOCK_WORDS, self.size // LEAST_BLOCKS))

    @property
    def n_blocks(self) -> int:
        return -(-self.size // self.block)

    @property
    def n_slots(self) -> int:
        return round(self.target / self.size * self.n_blocks) if self.size else 0


def set_targets(sources: list[Source], total: float, most: float = 2.0) -> None:
    """Share ``total`` words by weight; what exceeds ``most`` times a source's size is shared again."""
    open_, left = [s for s in sources if s.size], total
    while open_:
        weight = sum(s.weight for s in open_)
        full = [s for s in open_ if left * s.weight / weight > most * s.size]
        if not full:
            for source in open_:
                source.target = left * source.weight / weight
            return
        for source in full:
            source.target = most * source.size
            left -= source.target
        open_ = [s for s in open_ if s not in full]


def _slots(docs: DataFrame, sources: list[Source]) -> DataFrame:
    """``slot``, ``number`` (of the source) and ``block``: which block each slot takes."""
    n_slots = sum(s.n_slots for s in sources)
    edge, found = 0, F.lit(None).cast("int")
    cases = []
    for number, source in enumerate(sources):
        edge += source.n_slots
        cases.append((edge / max(1, n_slots), number))
    point = F.col("slot") * GOLDEN % 1
    for end, number in reversed(cases):
        found = F.when(point < end, F.lit(number)).otherwise(found)
    # A few slots more than needed, so that rounding leaves no source short.
    slots = docs.sparkSession.range(int(n_slots * 1.05) + 64 * len(sources)).withColumnRenamed("id", "slot")
    slots = slots.withColumns({"number": found, "part": F.shiftright("slot", 16)}).where("number is not null")
    ranked = running_total(slots, ["number"], "part", ["slot"], F.lit(1), "rank")
    table = docs.sparkSession.createDataFrame(
        [(number, s.n_slots, s.n_blocks) for number, s in enumerate(sources)], "number int, n_slots long, n_blocks long"
    )
    ranked = ranked.join(F.broadcast(table), "number").where("rank < n_slots")
    return ranked.select("slot", "number", (F.col("rank") % F.col("n_blocks")).alias("block"))


def mix_sources(
    docs: DataFrame,
    share: float = 1.5,
    weights: tuple[float, ...] = (5, 2, 1),
    doc_id: str = "doc_id",
    text: str = "text",
    source: str = "source",
) -> DataFrame:
    """How many words of each document the mix takes.

    Sources in code-point order, null last, have the ``weights`` in turn and
    share ``share`` times all words; none is taken more than twice.  Returns
    ``doc_id``, ``size`` (words), ``source_size``, ``target`` (both of the
    document's source), ``taken`` and ``first_slot`` (its first place in the
    training order; null if it is not taken).

    Passes over a source are whole but for the last, which ends in the middle
    of at most one document; that one gives its first words.  Null and empty
    texts have size 0 and take part with nothing.  Rows that share an id are
    separate documents.
    """
    rows = docs.select(
        F.col(doc_id).alias("doc_id"),
        F.col(source).alias("source"),
        F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
        F.xxhash64(F.col(doc_id), F.lit(3)).alias("shuffled"),
        F.xxhash64(F.col(text)).alias("text_key"),
    )
    rows = stored(rows)
    sizes = rows.groupBy("source").agg(F.sum("size").alias("size")).collect()
    sizes = sorted(sizes, key=lambda row: (row["source"] is None, row["source"] or ""))
    sources = [Source(row["source"], weights[i % len(weights)], row["size"]) for i, row in enumerate(sizes)]
    set_targets(sources, share * sum(s.size for s in sources))
    table = docs.sparkSession.createDataFrame(
        [(s.name, number, s.size, s.target, s.block) for number, s in enumerate(sources)],
        "name string, number int, source_size long, target double, block_words long",
    )
    rows = rows.join(F.broadcast(table), F.col("source").eqNullSafe(F.col("name"))).drop("name", "source")
    rows = rows.withColumn("part", F.shiftright("shuffled", 52))
    rows = running_total(rows, ["number"], "part", ["shuffled", "doc_id", "text_key", "size"], F.col("size"), "start")
    rows = stored(rows.drop("part", "shuffled", "text_key"))
    end = F.col("start") + F.col("size")
    pieces = rows.where("size > 0").select(
        "number",
        "start",
        end.alias("end"),
        "block_words",
        F.explode(F.sequence(F.floor(F.col("start") / F.col("block_words")), F.floor((end - 1) / F.col("block_words")))).alias("block"),
    )
    words = F.least("end", (F.col("block") + 1) * F.col("block_words")) - F.greatest("start", F.col("block") * F.col("block_words"))
    taken = (
        pieces.join(_slots(docs, sources), ["number", "block"])
        .groupBy("number", "start")
        .agg(F.sum(words).alias("taken"), F.min("slot").alias("first_slot"))
    )
    place = [F.col("rows.number") == F.col("taken.number"), F.col("rows.start") == F.col("taken.start"), F.col("size") > 0]
    return rows.alias("rows").join(taken.alias("taken"), place, "left").select(
        "doc_id", "size", "source_size", "target", F.coalesce("taken.taken", F.lit(0)).alias("taken"), "first_slot"
    )

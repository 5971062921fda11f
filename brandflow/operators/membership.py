"""Finding the few rows of a large table whose key is in a small one."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FILTER_BITS = 1 << 27


def possible_matches(table: DataFrame, wanted: DataFrame, *key: str) -> DataFrame:
    """The rows of ``table`` whose ``key`` columns are those of a row in ``wanted``, and few others.

    A bit for each hash value tells whether ``wanted`` has it.  The bits, 16 MB at
    most, are sent to where ``table`` is read, so a following join shuffles only what
    may match, however large the table has grown.
    """
    cell = F.pmod(F.xxhash64(*key), F.lit(FILTER_BITS)) + 1
    filled = wanted.groupBy(F.bitmap_bucket_number(cell).alias("__piece")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(cell)).alias("__bits")
    )
    at = F.bitmap_bit_position(cell).cast("int")
    byte = F.conv(F.hex(F.substring("__bits", F.floor(at / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    held = table.join(F.broadcast(filled), F.bitmap_bucket_number(cell) == F.col("__piece"))
    return held.where(F.getbit(byte, at % 8) == 1).select(table.columns)

"""Running totals and row numbers over large groups, without putting a group into one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def running_total(df: DataFrame, group: list[str], part: str, order: list[str], value: Column, name: str) -> DataFrame:
    """Add ``name``: the sum of ``value`` over the rows before each one in its group.

    Rows are ordered by ``part``, a number that cuts a group into stretches
    small enough for one task, and then by ``order``.  Only one total for each
    stretch is summed up across the group.
    """
    keys = [*group, part]
    totals = df.groupBy(*keys).agg(F.sum(value).alias("_total"))
    before = Window.partitionBy(*group).orderBy(part).rowsBetween(Window.unboundedPreceding, -1)
    totals = totals.select(*keys, F.coalesce(F.sum("_total").over(before), F.lit(0)).alias("_before"))
    within = Window.partitionBy(*keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    summed = df.withColumn("_within", F.coalesce(F.sum(value).over(within), F.lit(0)))
    return summed.join(totals, keys).withColumn(name, F.col("_before") + F.col("_within")).drop("_before", "_within")

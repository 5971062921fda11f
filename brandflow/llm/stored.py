"""Intermediate tables in the shared checkpoint folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from brandflow.session import run_dir


def stored(df: DataFrame) -> DataFrame:
    """``df`` computed once, written as Parquet and read back, with its lineage cut.

    The files outlive any executor and take a fraction of an RDD checkpoint's
    space.
    """
    path = run_dir(df.sparkSession, "stored")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)

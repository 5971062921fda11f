"""Reading and appending the system's tables: topics, requests, collections,
change topics and side tables (rejects, retries, dead letters).

Topics and collections are Parquet folders here; ``fmt`` and ``options``
let a deployment point the same jobs at another file format.  Writers only
ever append or write a new folder: a job never deletes what it did not make.
"""

from __future__ import annotations

from typing import Optional

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from brandflow import schemas


def table_path(folder: str, name: str) -> str:
    """Path of table ``name`` stored as ``<folder>/<name>.parquet``."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(
    spark: SparkSession, path: str, schema: Optional[StructType] = None, fmt: str = "parquet", **options
) -> DataFrame:
    reader = spark.read.format(fmt).options(**options)
    if schema is not None and fmt != "parquet":
        reader = reader.schema(schema)
    return reader.load(path)


def read_topic(spark: SparkSession, path: str, since=None, fmt: str = "parquet", **options) -> DataFrame:
    """All deliveries of a topic, optionally only those published at or after ``since``."""
    df = read_table(spark, path, schemas.MESSAGE, fmt, **options)
    if since is not None:
        df = df.where(F.col("publish_time") >= F.lit(since).cast("timestamp"))
    return df


def read_requests(spark: SparkSession, path: str, fmt: str = "parquet", **options) -> DataFrame:
    return read_table(spark, path, schemas.REQUEST, fmt, **options)


def read_collection(spark: SparkSession, path: str, fmt: str = "parquet", **options) -> DataFrame:
    """Snapshots of the document collection (one row per document per snapshot)."""
    return read_table(spark, path, schemas.SNAPSHOT_DOCUMENT, fmt, **options)


def read_change_topic(spark: SparkSession, path: str, fmt: str = "parquet", **options) -> DataFrame:
    return read_table(spark, path, schemas.CHANGE_MESSAGE, fmt, **options)


def read_stream(
    spark: SparkSession,
    path: str,
    schema: StructType,
    files_per_trigger: Optional[int] = None,
    fmt: str = "parquet",
    bytes_per_trigger: Optional[int] = None,
    **options,
) -> DataFrame:
    """A table read as a stream of newly arriving files.

    ``path`` may be a pattern, and what it matches files or folders of files.
    A micro-batch takes at most ``files_per_trigger`` files, or files of
    ``bytes_per_trigger`` bytes in all; the rest waits for the next.
    """
    reader = spark.readStream.format(fmt).schema(schema).options(**options)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    if bytes_per_trigger:
        reader = reader.option("maxBytesPerTrigger", bytes_per_trigger)
    return reader.load(path)


def append(df: DataFrame, path: str, fmt: str = "parquet", partition_by=None, **options) -> None:
    """Append a batch DataFrame to a table folder."""
    writer = df.write.mode("append").format(fmt).options(**options)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)


def write_new(df: DataFrame, path: str, fmt: str = "parquet", partition_by=None, **options) -> None:
    """Write a DataFrame as a new table folder; fails if the folder exists."""
    writer = df.write.mode("errorifexists").format(fmt).options(**options)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)

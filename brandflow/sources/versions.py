"""Versioned tables: each write adds a whole new version, readers see the newest.

Every attempt writes to a new folder of its own under ``_attempts``.  Only when all
its files and a mark are there is that folder renamed to ``version=<n>``, in one
step that fails if the name is taken: readers never see half a version, a writer that died
leaves nothing that blocks the next, and of two writers that took the same number
the second fails.  Older versions stay for audit and rollback.

The table must be on a file system that renames folders in one step.
"""

from __future__ import annotations

import uuid
from typing import Sequence

from pyspark.sql import DataFrame, SparkSession

_PREFIX, _MARK = "version=", "_published"


def _version_path(path: str, version: int) -> str:
    return f"{path.rstrip('/')}/{_PREFIX}{version}"


def _located(spark: SparkSession, path: str):
    """The file system of ``path``, and the path with its scheme."""
    found = spark._jvm.org.apache.hadoop.fs.Path(path)
    files = found.getFileSystem(spark._jsc.hadoopConfiguration())
    return files, files.makeQualified(found)


def _versions(spark: SparkSession, path: str) -> list[int]:
    """All version numbers in use under ``path``, highest first."""
    files, table = _located(spark, path)
    names = [status.getPath().getName() for status in files.listStatus(table)] if files.exists(table) else []
    return sorted((int(name[len(_PREFIX) :]) for name in names if name.startswith(_PREFIX)), reverse=True)


def latest_version(spark: SparkSession, path: str) -> int:
    """Highest published version number under ``path``; 0 when there is none."""
    for version in _versions(spark, path):
        files, mark = _located(spark, f"{_version_path(path, version)}/{_MARK}")
        if files.exists(mark):
            return version
    return 0


def write_version(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> int:
    """Write ``df`` as the next version of the table at ``path``; returns its number."""
    spark = df.sparkSession
    version = max(_versions(spark, path), default=0) + 1
    attempt = f"{path.rstrip('/')}/_attempts/{uuid.uuid4().hex}"
    df.write.partitionBy(*partition_by).parquet(attempt)
    files, mark = _located(spark, f"{attempt}/{_MARK}")
    files.createNewFile(mark)
    _, target = _located(spark, _version_path(path, version))
    hadoop = spark._jvm.org.apache.hadoop.fs
    never_replace = spark.sparkContext._gateway.new_array(getattr(hadoop, "Options$Rename"), 0)
    context = hadoop.FileContext.getFileContext(target.toUri(), spark._jsc.hadoopConfiguration())
    context.rename(mark.getParent(), target, never_replace)
    return version


def read_current(spark: SparkSession, path: str) -> DataFrame:
    """The newest version of the table at ``path``."""
    current = _version_path(path, latest_version(spark, path))
    return spark.read.option("basePath", current).parquet(current)

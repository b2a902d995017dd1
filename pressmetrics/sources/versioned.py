"""A table folder that is replaced atomically by writing numbered versions.

Each write goes to ``<path>/version=<n>``; Spark's commit protocol makes a
version visible only once complete, and readers select the highest complete
version through a partition filter, so a reader never sees a half-written
table and a failed job leaves the previous version in place.  Old versions are
kept as history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def complete_versions(spark: SparkSession, path: str) -> list[int]:
    """The numbers of all versions that were written to their end.

    Spark leaves a ``_SUCCESS`` file when a write is complete.  Only a missing
    folder counts as an empty table; any other fault is raised.
    """
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    files = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not files.exists(folder):
        return []
    entries = [entry.getPath() for entry in files.listStatus(folder)]
    return [int(entry.getName().removeprefix("version=")) for entry in entries
            if entry.getName().startswith("version=") and files.exists(entry.suffix("/_SUCCESS"))]


def latest_version_number(spark: SparkSession, path: str) -> int | None:
    return max(complete_versions(spark, path), default=None)


def read_latest(spark: SparkSession, path: str, columns: list[str]) -> DataFrame | None:
    """The newest complete version of the table, or None when nothing was written yet."""
    number = latest_version_number(spark, path)
    if number is None:
        return None
    return spark.read.parquet(f"{path}/version={number}").select(*columns)


def write_version(df: DataFrame, path: str, number: int,
                  partition_by: list[str] | None = None) -> str:
    """Write ``df`` as version ``number`` (rewriting it if a retry had started it)."""
    target = f"{path}/version={number}"
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(target)
    return target

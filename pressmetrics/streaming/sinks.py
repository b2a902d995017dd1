"""Idempotent micro-batch sinks for streaming aggregates."""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pressmetrics.sources.versioned import complete_versions, latest_version_number, write_version

_DAY = 86_400_000_000  # microseconds


def add_sums(batch: DataFrame, epoch_id: int, target: str, keys: list[str]) -> DataFrame:
    """Add the sums of ``batch`` to those stored per ``keys``, write version ``epoch_id + 1`` and return it.

    All other columns are sums or counts of new rows.  A replayed epoch reads the version written
    before it and rewrites its own version, which makes the sink exactly-once across restarts.
    """
    spark = batch.sparkSession
    base = max((n for n in complete_versions(spark, target) if n <= epoch_id), default=None)
    if base is not None:
        batch = spark.read.schema(batch.schema).parquet(f"{target}/version={base}").select(*batch.columns).unionByName(batch)
    sums = [F.sum(c).cast(batch.schema[c].dataType).alias(c) for c in batch.columns if c not in keys]
    path = write_version(batch.groupBy(*keys).agg(*sums), target, epoch_id + 1)
    return spark.read.schema(batch.schema).parquet(path)


def load_days(days: set[int]) -> Column:
    """A condition for rows loaded on one of ``days``, which count from 1970 in UTC.

    It is made of ranges of ``reported_at``, one for each run of days, so the scan skips files
    and row groups of all other days.  The days are bounded by the calendar, not by the rows.
    """
    ranges: list[list[int]] = []
    for d in sorted(days):
        if ranges and ranges[-1][1] == d:
            ranges[-1][1] = d + 1
        else:
            ranges.append([d, d + 1])
    loaded = F.col("reported_at")
    bounds = [(loaded >= F.timestamp_micros(F.lit(start * _DAY))) & (loaded < F.timestamp_micros(F.lit(end * _DAY))) for start, end in ranges]
    return reduce(lambda x, y: x | y, bounds, F.lit(False))


def append_new_rows(batch: DataFrame, target: str, partition_by: list[str],
                    finished: Callable[[DataFrame], DataFrame] = lambda rows: rows) -> None:
    """Append the distinct rows of ``batch`` that ``target`` doesn't hold yet.

    ``finished`` adds the columns that follow from those of the batch, such as the year of a label.
    They tell no rows apart, so only rows that are stored get them.

    Each row is compared with the stored rows of its own load day and partitions only.  So a row
    counts as known however late it arrives, a replayed batch adds nothing, and one very late
    row doesn't cause a read of the days between.
    """
    if batch.isEmpty():
        return
    spark = batch.sparkSession
    rows = batch.withColumn("_known", F.lit(False))
    files = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(target)
    if files.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(files):
        stored = stored_alike(finished(batch), target, partition_by).select(*batch.columns)
        rows = rows.unionByName(stored.withColumn("_known", F.lit(True)))
    # One grouping finds both repeated and known rows, without sorting them.
    new = rows.groupBy(*batch.columns).agg(F.max("_known").alias("_known")).filter("not _known").drop("_known")
    # Few files for each batch, since every later batch lists them all.
    finished(new).hint("rebalance", *partition_by).write.mode("append").partitionBy(*partition_by).parquet(target)


def stored_alike(batch: DataFrame, target: str, partition_by: list[str]) -> DataFrame:
    """The stored rows that may equal one of ``batch``: those of its load days and partitions."""
    stored = batch.sparkSession.read.schema(batch.schema).parquet(target).select(*batch.columns)
    day = F.floor(F.unix_micros("reported_at") / F.lit(_DAY)).cast("long")
    found = batch.select(day, *partition_by).distinct().collect()
    for i, column in enumerate(partition_by, 1):
        values = {r[i] for r in found}
        alike = F.col(column).isin(sorted(v for v in values if v is not None))
        stored = stored.filter(alike | F.col(column).isNull() if None in values else alike)
    return stored.filter(load_days({r[0] for r in found if r[0] is not None}) | F.col("reported_at").isNull())


def read_result(spark: SparkSession, target: str) -> DataFrame:
    """The newest version of a result table written by ``add_sums``."""
    return spark.read.parquet(f"{target}/version={latest_version_number(spark, target)}")

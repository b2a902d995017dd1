"""Stored tables of which a batch replaces only the parts that it touches.

A part is the rows with one value of a partition column, such as a year.  Each write of a part
goes to a folder of its own, ``<path>/data/<column>=<value>/write=<id>``.  A small manifest names
the current folder of every part; it is written last, as a numbered version.  So readers see
either all of a batch or nothing of it, and the files of other parts stay as they are.

One job at a time may write to a table.  Folders of earlier writes stay for readers that still
use them; :func:`unused_folders` names those that may be deleted.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pressmetrics.sources.versioned import latest_version_number, write_version

_MANIFEST = "part string, folder string"


def _current(spark: SparkSession, path: str) -> tuple[int, dict[str, str]]:
    """The newest manifest's number and the current folder of each part; there is one row per part."""
    number = latest_version_number(spark, f"{path}/manifest") or 0
    if not number:
        return 0, {}
    return number, dict(spark.read.schema(_MANIFEST).parquet(f"{path}/manifest/version={number}").collect())


def read_parts(spark: SparkSession, path: str, schema: T.StructType, parts: list | None = None) -> DataFrame:
    """The table's current rows, or those of some ``parts`` only; empty if nothing is stored yet."""
    _, folders = _current(spark, path)
    wanted = folders.values() if parts is None else [folders[str(p)] for p in parts if str(p) in folders]
    if not wanted:
        return spark.createDataFrame([], schema)
    return (spark.read.schema(schema).option("basePath", f"{path}/data")
            .parquet(*[f"{path}/data/{folder}" for folder in sorted(wanted)]).select(*schema.names))


def replace_parts(rows: DataFrame, path: str, column: str, parts: list, dealt: bool = False) -> None:
    """Store ``rows`` as the new content of ``parts``, the values of ``column`` that they have.

    With ``dealt``, few tasks hold rows of a part already, and no shuffle is needed for that.
    """
    if not parts:
        return
    spark = rows.sparkSession
    number, folders = _current(spark, path)
    write = f"w{uuid.uuid4().hex[:12]}"
    # Rebalancing gives each part few files, and splits a large part over several tasks.
    rows = rows if dealt else rows.hint("rebalance", column)
    (rows.withColumn("write", F.lit(write))
         .write.mode("append").partitionBy(column, "write").parquet(f"{path}/data"))
    folders |= {str(p): f"{column}={p}/write={write}" for p in parts}
    write_version(spark.createDataFrame(sorted(folders.items()), _MANIFEST).coalesce(1), f"{path}/manifest", number + 1)


def part_values(rows: DataFrame, column: str) -> list:
    """The parts that ``rows`` touch."""
    return [r[0] for r in rows.select(column).distinct().collect()]


def unused_folders(spark: SparkSession, path: str) -> list[str]:
    """Folders of earlier writes that the current table doesn't need."""
    _, folders = _current(spark, path)
    root = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{path}/data")
    files = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not files.exists(root):
        return []
    stored = [f"{part.getPath().getName()}/{write.getPath().getName()}"
              for part in files.listStatus(root) if part.isDirectory() for write in files.listStatus(part.getPath())]
    return sorted(f"{path}/data/{folder}" for folder in set(stored) - set(folders.values()))

"""Top-k and ranking without funnelling a large set through one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k(df: DataFrame, order: list[Column], k: int) -> DataFrame:
    """First k rows of a total order.

    ``orderBy().limit()`` plans as a per-partition top-k followed by one small
    merge (``TakeOrderedAndProject``), so no task sees more than k rows per
    input partition.
    """
    return df.orderBy(*order).limit(k)


def top_k_per_group(df: DataFrame, group: list[str], order: list[Column], k: int,
                    rank_col: str = "rank", salt_col: str | None = None,
                    buckets: int = 16) -> DataFrame:
    """Rows ranked 1..k within each group by a total order.

    A group may hold a large share of all rows (one city carries a tenth of
    sales).  The rows are first ranked within (group, salt) buckets, where the
    salt is a hash of ``salt_col``; only each bucket's k best survive, and the
    final ranking sees at most ``k * buckets`` rows per group.  The top k of
    the union of per-bucket top k is exactly the group's top k.
    """
    if salt_col is not None and buckets > 1:
        salt = F.pmod(F.xxhash64(F.col(salt_col)), F.lit(buckets))
        w1 = Window.partitionBy(*group, salt).orderBy(*order)
        df = df.withColumn("_salt_rank", F.row_number().over(w1)) \
               .filter(F.col("_salt_rank") <= k).drop("_salt_rank")
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).filter(F.col(rank_col) <= k)


def attach_position(chosen: DataFrame, rows: DataFrame, place: Column, name: str) -> DataFrame:
    """The place from 1 of a few chosen rows in a total order of all rows.

    ``place`` is a value that orders the rows and is unique among them, such as
    a struct that ends with a key; structs compare NULL as smallest.  The
    chosen rows, a top-k result, are sent to all tasks, which count the rows up
    to each, so the full set is neither sorted nor gathered.
    """
    others = rows.select(place.alias("_other"))
    own = F.broadcast(chosen.withColumn("_own", place))
    counted = own.join(others, F.col("_other") <= F.col("_own"))
    return counted.groupBy(*chosen.columns).agg(F.count(F.lit(1)).cast("int").alias(name))

"""The city rule: resolve raw city ids to the report city name.

A fact's id is trimmed and upper-cased; its city name is the matching
``dim_city`` row's name, trimmed and upper-cased, so ids whose names differ
only in case merge into one report city.  Ids with no ``dim_city`` row share
one NULL-named city.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def city_names(dim_city: DataFrame) -> DataFrame:
    """One row per dim_city id: ``_dim_city_id``, ``city_name``."""
    return dim_city.select(
        F.col("city_id").alias("_dim_city_id"),
        F.upper(F.trim(F.col("city"))).alias("city_name"),
    )


def attach_city_name(df: DataFrame, dim_city: DataFrame, id_col: str = "city_key",
                     name_col: str = "city_name", known_col: str | None = None) -> DataFrame:
    """Left-join the report city name onto rows carrying a normalized city id.

    The join strategy is left to the planner: the dimension is broadcast while
    its measured size is under ``spark.sql.autoBroadcastJoinThreshold`` and
    joined by sort-merge (with adaptive skew splitting) beyond it.  Callers
    aggregate the fact to one row per id and period first, so the hot city
    never reaches this join as millions of rows.
    """
    names = city_names(dim_city).withColumnRenamed("city_name", name_col)
    out = df.join(names, df[id_col] == names["_dim_city_id"], "left")
    if known_col:
        out = out.withColumn(known_col, F.col("_dim_city_id").isNotNull())
    return out.drop("_dim_city_id")

"""Recovering sales rows that reports lose because their month label or city can't be used."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pressmetrics.functions.labels import MONTH_ABBREVIATIONS
from pressmetrics.plans.common import SALES_COLUMNS, cleaned_sales
from pressmetrics.plans.editions import edition_register
from pressmetrics.plans.merges import merge_print_sales, set_aside
from pressmetrics.sources.tables import Tables


def stated_month(label: Column) -> Column:
    """The month that a label states as ``2021-03``, or as ``Mar-21`` before a remark; else NULL.

    A digit right after the two of the year makes it another label.
    """
    label = F.trim(label)
    dashed, named = r"^([0-9]{4})-([0-9]{2})$", f"(?i)^({'|'.join(MONTH_ABBREVIATIONS)})-([0-9]{{2}})(?![0-9])"
    month = F.regexp_extract(label, dashed, 2).try_cast("int")
    by_dash = F.when(month.between(1, 12), F.make_date(F.regexp_extract(label, dashed, 1).try_cast("int"), month, F.lit(1)))
    place = F.array_position(F.array(*map(F.lit, MONTH_ABBREVIATIONS)), F.lower(F.regexp_extract(label, named, 1)))
    year = F.lit(2000) + F.regexp_extract(label, named, 2).try_cast("int")
    return F.coalesce(by_dash, F.when(place > 0, F.make_date(year, place.cast("int"), F.lit(1))))


def repair_print_sales(spark: SparkSession, source, target: str | None = None) -> DataFrame:
    """Every sales row without a usable month or city, repaired where the feed shows what was meant.

    A missing month becomes the one that the label states, else the month before the load, if the
    edition has no other report for it.  A missing or unknown city becomes the edition's home city.
    With ``target``, repaired rows are merged into the cleaned sales table there, and the others are
    kept in ``<target>_unrepaired``.
    """
    t = Tables.of(spark, source)
    sales = cleaned_sales(t.sales).drop("year").withColumn("_month", F.coalesce("month_start", stated_month(F.col("month"))))
    known = t.dim_city.select(F.col("city_id").alias("_known")).distinct()
    broken = (sales.join(known, sales["city_id"] == known["_known"], "left")
              .filter(F.col("month_start").isNull() | F.col("_known").isNull()))

    taken = sales.filter("edition_id is not null and _month is not null").select(
        F.col("edition_id").alias("_edition"), F.col("_month").alias("_taken")).distinct()
    before = F.add_months(F.trunc("reported_at", "month"), -1)
    broken = broken.withColumn("_before", F.when(F.col("_month").isNull() & F.col("edition_id").isNotNull(), before))
    broken = broken.join(taken, (broken["edition_id"] == taken["_edition"]) & (broken["_before"] == taken["_taken"]), "left")
    month = F.coalesce("_month", F.when(F.col("_taken").isNull(), F.col("_before")))

    homes = edition_register(spark, t).select(F.col("edition_id").alias("_home_of"), F.col("city_id").alias("_home"))
    homes = homes.join(known.toDF("_home"), "_home", "left_semi")
    found = broken.join(homes, broken["edition_id"] == homes["_home_of"], "left")
    in_dim = F.col("_known").isNotNull() | F.col("_home").isNotNull()
    city = F.when(F.col("_known").isNull(), F.coalesce("_home", "city_id")).otherwise(F.col("city_id"))
    out = found.select(*[city.alias(c) if c == "city_id" else F.col(c) for c in SALES_COLUMNS], month.alias("month_start"),
                       (F.col("edition_id").isNotNull() & month.isNotNull() & in_dim).alias("repaired"))
    if target:
        out = out.persist()  # written twice and returned
        merge_print_sales(spark, out.filter("repaired").withColumn("year", F.year("month_start")), target)
        set_aside(spark, out.filter("not repaired"), f"{target}_unrepaired")
    return out

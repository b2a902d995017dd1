"""Cleaned views of the raw tables and city-level aggregation shared by the reports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pressmetrics.functions.labels import (clean_id, clean_text, inr_amount, month_start,
                                           quarter_number, quarter_year)
from pressmetrics.operators.cities import attach_city_name
from pressmetrics.sources.schemas import CLEANED_SCHEMAS
from pressmetrics.sources.tables import Tables

SALES_COLUMNS = ["edition_id", "city_id", "month", "copies_sold", "copies_returned",
                 "net_circulation", "reported_at"]
ADS_COLUMNS = ["edition_id", "ad_category", "quarter", "ad_revenue", "currency", "reported_at"]
READINESS_COLUMNS = ["city_id", "quarter", "literacy_rate", "smartphone_penetration",
                     "internet_penetration"]
PILOT_COLUMNS = ["pilot_id", "city_id", "platform", "launch_month", "users_reached",
                 "downloads_or_accesses", "feedback"]


CLEAN_SALES_COLUMNS = SALES_COLUMNS + ["month_start", "year"]
CLEAN_ADS_COLUMNS = ADS_COLUMNS + ["year", "quarter_number", "ad_revenue_in_inr"]
CLEAN_READINESS_COLUMNS = READINESS_COLUMNS + ["year", "quarter_number"]


def _already_clean(df: DataFrame, columns: list[str]) -> bool:
    return all(c in df.columns for c in columns)


def cleaned_sales(sales: DataFrame) -> DataFrame:
    """Raw sales with trimmed ids, the parsed month and its year; one row per input row.

    A table cleaned before (it carries ``month_start`` and ``year``) passes
    through unchanged, so reports over the stored cleaned table keep its year
    partition pruning instead of re-parsing every label.
    """
    if _already_clean(sales, CLEAN_SALES_COLUMNS):
        return sales.select(*CLEAN_SALES_COLUMNS)
    return sales.select(
        clean_text("edition_id").alias("edition_id"),
        clean_id("city_id").alias("city_id"),
        "month", "copies_sold", "copies_returned", "net_circulation", "reported_at",
        month_start("month").alias("month_start"),
    ).withColumn("year", F.year("month_start"))


def cleaned_ads(ads: DataFrame) -> DataFrame:
    """Raw ad rows with trimmed ids, year, quarter number and the INR amount."""
    if _already_clean(ads, CLEAN_ADS_COLUMNS):
        return ads.select(*CLEAN_ADS_COLUMNS)
    return ads.select(
        clean_text("edition_id").alias("edition_id"),
        clean_id("ad_category").alias("ad_category"),
        "quarter", "ad_revenue", "currency", "reported_at",
        quarter_year("quarter").alias("year"),
        quarter_number("quarter").alias("quarter_number"),
        inr_amount("ad_revenue", "currency").alias("ad_revenue_in_inr"),
    )


def cleaned_readiness(readiness: DataFrame) -> DataFrame:
    """Readiness rows with trimmed upper-case id and label, year and quarter number."""
    if _already_clean(readiness, CLEAN_READINESS_COLUMNS):
        return readiness.select(*CLEAN_READINESS_COLUMNS)
    label = clean_id("quarter")
    return readiness.select(
        clean_id("city_id").alias("city_id"),
        label.alias("quarter"),
        "literacy_rate", "smartphone_penetration", "internet_penetration",
        quarter_year(label).alias("year"),
        quarter_number(label).alias("quarter_number"),
    )


def cleaned_pilot(pilot: DataFrame) -> DataFrame:
    """Pilot rows with the normalized city id."""
    return pilot.withColumn("city_id", clean_id("city_id"))


def summed_sales(sales: DataFrame, keys: list[str]) -> DataFrame:
    """Cleaned sales summed per ``keys`` and month, in the columns of the cleaned table.

    Rows with different missing counts stay apart.  So every sum that a report takes over these
    rows, also of an expression that is NULL when one count is, equals the sum over all rows.
    Columns that aren't summed or kept are NULL.
    """
    kept = [*keys, "month_start", "year"]
    counts = ["copies_sold", "copies_returned", "net_circulation"]
    missing = [F.col(c).isNull().alias(f"_no_{c}") for c in counts]
    summed = sales.groupBy(*kept, *missing).agg(*[F.sum(c).alias(c) for c in counts])
    return summed.select(*[F.col(f.name) if f.name in kept + counts else F.lit(None).cast(f.dataType).alias(f.name)
                           for f in CLEANED_SCHEMAS["fact_print_sales"]])


def category_names(t: Tables) -> DataFrame:
    """``_category_id`` -> ``category_name``; twelve rows that never grow, safe to broadcast."""
    return F.broadcast(t.dim_ad_category.select(
        F.col("ad_category_id").alias("_category_id"),
        F.col("standard_ad_category").alias("category_name")))


def ads_with_category(t: Tables) -> DataFrame:
    """Cleaned ad rows with ``category_name`` (NULL for unknown categories)."""
    names = category_names(t)
    ads = cleaned_ads(t.ads)
    return (ads.join(names, ads["ad_category"] == names["_category_id"], "left")
               .drop("_category_id"))


def city_sums(df: DataFrame, t: Tables, keys: list[str], sums: dict[str, Column],
              id_col: str = "city_id", name_col: str = "city_name") -> DataFrame:
    """Sums per report city and ``keys``.

    The fact is first summed per normalized city id and keys (map-side
    partial aggregation absorbs the hot city), then the much smaller result is
    joined to the city names and summed again per name.  Each output column is
    the sum of its expression, NULL when every input value is NULL; row
    counts are expressed as ``F.lit(1)``.
    """
    first = df.groupBy(id_col, *keys).agg(*[F.sum(expr).alias(name) for name, expr in sums.items()])
    named = attach_city_name(first, t.dim_city, id_col=id_col, name_col=name_col)
    return named.groupBy(name_col, *keys).agg(*[F.sum(name).alias(name) for name in sums])


def with_city_name(df: DataFrame, t: Tables, id_col: str = "city_id",
                   name_col: str = "city_name") -> DataFrame:
    """Attach the report city name to rows that keep their identity (no aggregation)."""
    return attach_city_name(df, t.dim_city, id_col=id_col, name_col=name_col)


def printed(sold: Column, returned: Column) -> Column:
    """Copies printed by one row: sold + returned, NULL when either is NULL."""
    return sold + returned

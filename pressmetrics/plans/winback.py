"""Ad business that stopped in editions still printing, and how often such business returns."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pressmetrics.plans.common import cleaned_ads, cleaned_sales
from pressmetrics.plans.editions import edition_register
from pressmetrics.plans.merges import latest_per_key
from pressmetrics.sources.tables import Tables


def ad_winback_list(spark: SparkSession, source, last_quarter: tuple[int, int] = (2024, 4)) -> DataFrame:
    """One row per edition and ad category without a booking since some quarter before ``last_quarter``.

    Only editions with sales in ``last_quarter`` count.  ``return_rate`` is the share of all
    breaks in bookings, at least as long as this one, that a new booking ended.
    """
    t = Tables.of(spark, source)
    last = last_quarter[0] * 4 + last_quarter[1]
    sales = cleaned_sales(t.sales).filter(F.col("year") * 4 + F.quarter("month_start") == last)
    printing = sales.filter(F.col("edition_id").isNotNull()).select("edition_id").distinct()
    keys, line = ["edition_id", "ad_category", "year", "quarter_number"], ["edition_id", "ad_category"]
    amounts = latest_per_key(cleaned_ads(t.ads).dropna(subset=keys), keys, ["reported_at", "ad_revenue_in_inr"])
    number = F.col("year") * 4 + F.col("quarter_number")
    booked = (amounts.filter((F.col("ad_revenue_in_inr") > 0) & (number <= last)).join(printing, "edition_id", "left_semi")
              .select(*line, number.alias("_quarter"), "ad_revenue_in_inr"))

    following = F.lead("_quarter").over(Window.partitionBy(*line).orderBy("_quarter"))
    gaps = (booked.withColumn("_next", following)
            .select(*line, "ad_revenue_in_inr", F.col("_next").isNotNull().alias("_ended"),
                    (F.coalesce("_next", F.lit(last + 1)) - F.col("_quarter") - 1).cast("int").alias("gap_quarters")))
    # One row per length of a gap: as many as there are quarters, however large the feed is.
    lengths = gaps.filter("gap_quarters > 0").groupBy("gap_quarters").agg(
        F.count(F.lit(1)).alias("_gaps"), F.count_if("_ended").alias("_returned"))
    as_long = Window.orderBy(F.desc("gap_quarters"))
    rates = lengths.select("gap_quarters", (F.sum("_returned").over(as_long) / F.sum("_gaps").over(as_long)).alias("return_rate"))

    lines = gaps.groupBy(*line).agg(
        F.max(F.when(~F.col("_ended"), F.col("gap_quarters"))).alias("gap_quarters"),
        (F.sum("ad_revenue_in_inr").cast("double") / F.count(F.lit(1))).alias("usual_revenue"))
    names = edition_register(spark, t).select("edition_id", "city_name")
    return (lines.filter("gap_quarters > 0").join(F.broadcast(rates), "gap_quarters").join(names, "edition_id", "left")
            .select(*line, "city_name", "gap_quarters", "usual_revenue", "return_rate"))

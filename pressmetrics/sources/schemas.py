"""Declared schemas of the raw and the cleaned tables.

Raw feeds are read with these schemas rather than inferred ones, so a file with
a drifting type fails at read time instead of silently changing a report.
"""

from pyspark.sql import types as T

DIM_CITY = T.StructType([
    T.StructField("city_id", T.StringType()),
    T.StructField("city", T.StringType()),
    T.StructField("state", T.StringType()),
    T.StructField("tier", T.StringType()),
])

DIM_AD_CATEGORY = T.StructType([
    T.StructField("ad_category_id", T.StringType()),
    T.StructField("standard_ad_category", T.StringType()),
    T.StructField("category_group", T.StringType()),
])

FACT_PRINT_SALES = T.StructType([
    T.StructField("edition_id", T.StringType()),
    T.StructField("city_id", T.StringType()),
    T.StructField("month", T.StringType()),
    T.StructField("copies_sold", T.LongType()),
    T.StructField("copies_returned", T.LongType()),
    T.StructField("net_circulation", T.LongType()),
    T.StructField("reported_at", T.TimestampType()),
])

FACT_AD_REVENUE = T.StructType([
    T.StructField("edition_id", T.StringType()),
    T.StructField("ad_category", T.StringType()),
    T.StructField("quarter", T.StringType()),
    T.StructField("ad_revenue", T.DecimalType(18, 2)),
    T.StructField("currency", T.StringType()),
    T.StructField("reported_at", T.TimestampType()),
])

FACT_CITY_READINESS = T.StructType([
    T.StructField("city_id", T.StringType()),
    T.StructField("quarter", T.StringType()),
    T.StructField("literacy_rate", T.DecimalType(5, 2)),
    T.StructField("smartphone_penetration", T.DecimalType(5, 2)),
    T.StructField("internet_penetration", T.DecimalType(5, 2)),
])

FACT_DIGITAL_PILOT = T.StructType([
    T.StructField("pilot_id", T.LongType()),
    T.StructField("city_id", T.StringType()),
    T.StructField("platform", T.StringType()),
    T.StructField("launch_month", T.StringType()),
    T.StructField("users_reached", T.LongType()),
    T.StructField("downloads_or_accesses", T.LongType()),
    T.StructField("feedback", T.StringType()),
])

DIM_FEEDBACK_TERM = T.StructType([
    T.StructField("term", T.StringType()),
    T.StructField("topic", T.StringType()),
])

SCHEMAS = {
    "dim_city": DIM_CITY,
    "dim_ad_category": DIM_AD_CATEGORY,
    "dim_feedback_term": DIM_FEEDBACK_TERM,
    "fact_print_sales": FACT_PRINT_SALES,
    "fact_ad_revenue": FACT_AD_REVENUE,
    "fact_city_readiness": FACT_CITY_READINESS,
    "fact_digital_pilot": FACT_DIGITAL_PILOT,
}

# Cleaned tables as stored; their partition columns are declared like the others, since an empty
# table, or one whose labels all failed to parse, has nothing to infer them from.
CLEANED_SCHEMAS = {
    "fact_print_sales": T.StructType([
        *FACT_PRINT_SALES, T.StructField("month_start", T.DateType()), T.StructField("year", T.IntegerType())]),
    "fact_ad_revenue": T.StructType([
        *FACT_AD_REVENUE, T.StructField("year", T.IntegerType()), T.StructField("quarter_number", T.IntegerType()),
        T.StructField("ad_revenue_in_inr", T.DecimalType(20, 2))]),
    "fact_city_readiness": T.StructType([
        *FACT_CITY_READINESS, T.StructField("year", T.IntegerType()), T.StructField("quarter_number", T.IntegerType())]),
    "fact_digital_pilot": FACT_DIGITAL_PILOT,
}

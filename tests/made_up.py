"""Small made-up raw tables for report-level tests; every value is invented for the tests."""

import datetime as dt
from decimal import Decimal

from pressmetrics.sources.schemas import SCHEMAS
from pressmetrics.sources.tables import Tables

T0 = dt.datetime(2025, 1, 1, 8, 0, 0)


def tables(spark, sales=(), ads=(), readiness=(), pilot=(), cities=None, categories=None):
    """A Tables holder over the given raw rows (tuples in the raw column order)."""
    cities = cities if cities is not None else [("C000001", "Alpha", "S", "Tier 1"),
                                                ("C000002", "beta", "S", "Tier 2"),
                                                ("C000003", "BETA", "S", "Tier 2")]
    categories = categories if categories is not None else [("A001", "Jobs", "Commercial"),
                                                            ("A002", "Notices", "Public")]
    frames = {
        "dim_city": spark.createDataFrame(cities, SCHEMAS["dim_city"]),
        "dim_ad_category": spark.createDataFrame(categories, SCHEMAS["dim_ad_category"]),
        "fact_print_sales": spark.createDataFrame(list(sales), SCHEMAS["fact_print_sales"]),
        "fact_ad_revenue": spark.createDataFrame(list(ads), SCHEMAS["fact_ad_revenue"]),
        "fact_city_readiness": spark.createDataFrame(list(readiness), SCHEMAS["fact_city_readiness"]),
        "fact_digital_pilot": spark.createDataFrame(list(pilot), SCHEMAS["fact_digital_pilot"]),
    }
    return Tables(spark, None, frames)


def sale(edition, city, month, sold, returned, net, at=T0):
    return (edition, city, month, sold, returned, net, at)


def ad(edition, category, quarter, amount, currency="INR", at=T0):
    return (edition, category, quarter, None if amount is None else Decimal(str(amount)),
            currency, at)

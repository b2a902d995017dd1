"""The month, quarter, currency and id rules on hand-checkable labels, odd ones included."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from pressmetrics.functions.labels import (clean_id, inr_amount, is_blank, launch_month_start,
                                           month_start, quarter_number, quarter_year)


def _one_column(spark, values, type_="string"):
    return spark.createDataFrame([(v,) for v in values], f"v {type_}")


def test_month_rule(spark):
    march = dt.date(2021, 3, 1)
    cases = {"Mar-21": march, "mar-21": march, "March-2021": march, "2021/03": march,
             "2021/3": march, " Mar-21 ": march, "MAR-21": march, "Dec-99": dt.date(2099, 12, 1),
             "2021-03": None, "2021/13": None, "2021/0": None, "Foo-21": None, "n/a": None,
             "": None, None: None, "Mar-21 (revised later)": None, "M": None}
    df = _one_column(spark, list(cases)).select("v", month_start("v").alias("m"))
    got = {r["v"]: r["m"] for r in df.collect()}
    assert got == cases


def test_launch_month_rule(spark):
    june = dt.date(2021, 6, 1)
    cases = {"2021-06": june, "2021-6": june, " 2021-06 ": june, "Jun-21": june,
             "2021/06": june, "2021-13": None, "2021-00": None, "Q3 2021": None,
             "2021-06-15": None, "": None, None: None}
    df = _one_column(spark, list(cases)).select("v", launch_month_start("v").alias("m"))
    got = {r["v"]: r["m"] for r in df.collect()}
    assert got == cases


def test_quarter_rule(spark):
    cases = {"2020-Q1": (2020, 1), "Q2-2020": (2020, 2), "Qtr 4 2020": (2020, 4),
             "q1-2021": (2021, 1), "  2021-Q3": (2021, 3), "FY21 Q1": (None, 1),
             "1999-Q1": (None, 1), "2021-Q5": (2021, None), "": (None, None), None: (None, None)}
    df = _one_column(spark, list(cases)).select("v", quarter_year("v").alias("y"),
                                                quarter_number("v").alias("q"))
    got = {r["v"]: (r["y"], r["q"]) for r in df.collect()}
    assert got == cases


def test_currency_rule(spark):
    rows = [(Decimal("100.00"), "EUR", Decimal("10329.00")),
            (Decimal("100.00"), "usd", Decimal("8817.00")),
            (Decimal("50.00"), "USD", Decimal("4409.00")),   # 4408.5, a tie, rounds away from zero
            (Decimal("-50.00"), " USD", Decimal("-4409.00")),
            (Decimal("10.55"), "INR", Decimal("10.55")),
            (Decimal("10.55"), "GBP", Decimal("10.55")),
            (Decimal("10.55"), "RUPEES", Decimal("10.55")),
            (Decimal("10.55"), None, Decimal("10.55")),
            (None, "EUR", None)]
    df = spark.createDataFrame(rows, "amount decimal(18,2), currency string, expected decimal(20,2)")
    out = df.select(inr_amount("amount", "currency").alias("inr"), "expected")
    assert dict(out.dtypes)["inr"] == "decimal(20,2)"
    for r in out.collect():
        assert r["inr"] == r["expected"]


def test_ids_and_blanks(spark):
    df = _one_column(spark, [" c000001 ", "C000002", "", "   ", None, "\t"])
    out = df.select("v", clean_id("v").alias("id"), is_blank("v").alias("blank")).collect()
    got = {r["v"]: (r["id"], r["blank"]) for r in out}
    assert got[" c000001 "] == ("C000001", False)
    assert got["C000002"] == ("C000002", False)
    assert got[""] == (None, True)
    assert got["   "] == (None, True)
    assert got[None] == (None, True)
    assert got["\t"][1] is True


def test_cleaning_is_idempotent(spark, tables_dir):
    from pressmetrics.plans.common import cleaned_ads, cleaned_sales
    from pressmetrics.sources.tables import Tables

    t = Tables.of(spark, tables_dir)
    once = cleaned_sales(t.sales)
    twice = cleaned_sales(once.drop("month_start", "year"))
    assert once.exceptAll(twice).count() == 0 and twice.exceptAll(once).count() == 0
    ads_once = cleaned_ads(t.ads)
    ads_twice = cleaned_ads(ads_once.drop("year", "quarter_number", "ad_revenue_in_inr"))
    assert ads_once.select("year", "quarter_number").exceptAll(
        ads_twice.select("year", "quarter_number")).count() == 0
    assert once.filter(F.col("month_start").isNull()).count() > 0

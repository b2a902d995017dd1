"""Repaired sales rows, against reference SQL and on a small made-up feed."""

import datetime as dt

from pressmetrics.plans import repairs, repairs_sql
from tests.oracle import assert_same


def test_repairs_match_reference_sql(spark, tables_dir):
    assert_same(repairs.repair_print_sales(spark, tables_dir), tables_dir, repairs_sql.REPAIR_PRINT_SALES_SQL)

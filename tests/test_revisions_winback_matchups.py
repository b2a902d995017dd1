"""Revised circulation, lost ad business and platform comparisons: reference SQL and small made-up tables."""

import datetime as dt

import pytest

from pressmetrics.plans import digital_reports, winback
from tests.made_up import ad, sale, tables


def test_winback_rates_count_all_gaps_of_that_length_or_more(spark):
    ads = [ad("ED1", "A001", "2023-Q1", 100), ad("ED1", "A001", "2023-Q4", 200),  # gaps of 2 (ended) and 4 (open)
           ad("ED1", "A002", "2024-Q3", 50), ad("ED1", "A002", "2024-Q4", 0),     # nothing booked in the last quarter
           ad("ED1", "A002", "2025-Q1", 70),                                      # after the period
           ad("ED2", "A001", "2020-Q1", 10)]                                      # no longer printing
    sales = [sale("ED1", "C000001", "Dec-24", 1, 0, 1), sale("ED2", "C000001", "Sep-24", 1, 0, 1)]
    found = {tuple(r) for r in winback.ad_winback_list(spark, tables(spark, sales, ads)).collect()}
    assert found == {("ED1", "A001", "ALPHA", 4, 150.0, 0.0), ("ED1", "A002", "ALPHA", 1, 50.0, 1 / 3)}
    assert winback.ad_winback_list(spark, tables(spark)).count() == 0


def test_matchups_count_each_city_once(spark):
    runs = [("C000001", "web", 30), ("C000001", " Podcast", 20), ("C000002", "web", 25), ("C000003", "podcast", 26),
            ("C000009", "web", 90), ("C000009", "podcast", 10), ("C000001", "", 50), ("C000002", None, 50)]
    pilot = [(i, city, platform, "2021-01", 100, part, None) for i, (city, platform, part) in enumerate(runs)]
    found = {tuple(r) for r in digital_reports.platform_matchups(spark, tables(spark, pilot=pilot)).collect()}
    assert found == {("web", "podcast", 2, 1, 1, 4.5), ("podcast", "web", 2, 1, 1, -4.5)}

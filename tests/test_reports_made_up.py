"""Reports on small made-up tables whose answers can be worked out by hand."""

from decimal import Decimal

from pressmetrics.plans import digital_reports
from tests.made_up import ad, sale, tables


def _one_edition(spark):
    # One city with one edition: nets 100 and 90 in 2019, 80 and 70 in 2020; INR
    # revenue 60 in 2019, then 20 and 10 in 2020.
    sales = [sale("ED1", "C000001", "Jan-19", 110, 10, 100), sale("ED1", "C000001", "Feb-19", 100, 10, 90),
             sale("ED1", "C000001", "Jan-20", 90, 10, 80), sale("ED1", "C000001", "Feb-20", 80, 10, 70)]
    ads = [ad("ED1", "A001", "2019-Q1", 60), ad("ED1", "A001", "2020-Q1", 20),
           ad(" ED1 ", "A002", "Q2-2020", 10)]
    return tables(spark, sales, ads)


def test_relaunch_priority_flags_only_when_both_years_present(spark):
    sales = [sale("E1", "C000001", "Jan-19", 100, 10, 90), sale("E2", "C000002", "Jan-19", 100, 10, 90),
             sale("E2", "C000002", "Jan-24", 50, 5, 45)]
    pilot = [(1, "C000001", "web portal", "2021-06", 100, 40, None),
             (2, "C000002", "podcast", "2021-06", 100, 20, None)]
    readiness = [("C000001", "2021-Q1", Decimal("50.00"), Decimal("40.00"), Decimal("30.00"))]
    t = tables(spark, sales, readiness=readiness, pilot=pilot)
    rows = digital_reports.relaunch_priority(spark, t).collect()
    assert [(r["city"], r["pilot_engagement"], r["digital_readiness"], r["print_decline"])
            for r in rows] == [("ALPHA", 40.0, 40.0, "No"), ("BETA", 20.0, None, "Yes")]

"""Reference SQL (DuckDB) for validation: rows failing checks, with their reasons."""

from pressmetrics.plans.sql_fragments import ADS_CTE, SALES_CTE

QUARANTINE_PRINT_SALES_SQL = f"""WITH {SALES_CTE},
v AS (SELECT s.*, list_filter([
    CASE WHEN edition_id IS NULL THEN 'missing_edition' END,
    CASE WHEN city_id IS NULL THEN 'missing_city' END,
    CASE WHEN city_id IS NOT NULL AND city_id NOT IN (SELECT city_id FROM dim_city)
         THEN 'unknown_city' END,
    CASE WHEN month_start IS NULL THEN 'bad_month' END,
    CASE WHEN copies_sold IS NULL OR copies_returned IS NULL OR net_circulation IS NULL
         THEN 'missing_count' END,
    CASE WHEN coalesce(copies_sold < 0, false) OR coalesce(copies_returned < 0, false)
              OR coalesce(net_circulation < 0, false) THEN 'negative_count' END
  ], lambda x: x IS NOT NULL) AS reasons FROM sales s)
SELECT edition_id, city_id, month, copies_sold, copies_returned, net_circulation, reported_at,
       reasons FROM v WHERE len(reasons) > 0"""

QUARANTINE_AD_REVENUE_SQL = f"""WITH {ADS_CTE},
v AS (SELECT a.*, list_filter([
    CASE WHEN edition_id IS NULL THEN 'missing_edition' END,
    CASE WHEN ad_category IS NULL OR ad_category NOT IN (SELECT ad_category_id FROM dim_ad_category)
         THEN 'unknown_category' END,
    CASE WHEN year IS NULL OR quarter_number IS NULL THEN 'bad_quarter' END,
    CASE WHEN ad_revenue IS NULL THEN 'missing_revenue' END,
    CASE WHEN coalesce(upper(trim(currency)) NOT IN ('INR', 'RUPEES', 'USD', 'EUR'), true)
         THEN 'unknown_currency' END
  ], lambda x: x IS NOT NULL) AS reasons FROM ads a)
SELECT edition_id, ad_category, quarter, ad_revenue, currency, reported_at, reasons
FROM v WHERE len(reasons) > 0"""

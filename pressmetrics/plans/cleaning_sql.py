"""Reference SQL (DuckDB) for the cleaning jobs."""

from pressmetrics.plans.sql_fragments import (ADS_CTE, CITIES_CTE, PILOT_CTE, READINESS_CTE,
                                              SALES_CTE)

CLEAN_PRINT_SALES_SQL = f"""WITH {SALES_CTE}
SELECT edition_id, city_id, month, copies_sold, copies_returned, net_circulation, reported_at,
       month_start, year FROM sales"""

CLEAN_AD_REVENUE_SQL = f"""WITH {ADS_CTE}
SELECT edition_id, ad_category, quarter, ad_revenue, currency, reported_at, year, quarter_number,
       ad_revenue_in_inr FROM ads"""

CLEAN_CITY_READINESS_SQL = f"""WITH {READINESS_CTE}
SELECT city_id, quarter, literacy_rate, smartphone_penetration, internet_penetration, year,
       quarter_number FROM readiness"""

CITY_LOOKUP_SQL = f"""WITH {SALES_CTE}, {READINESS_CTE}, {PILOT_CTE},
ids AS (SELECT city_id FROM sales UNION SELECT city_id FROM readiness UNION SELECT city_id FROM pilot)
SELECT ids.city_id, cities.city_name, cities.dim_id IS NOT NULL AS known
FROM ids LEFT JOIN cities ON ids.city_id = cities.dim_id"""

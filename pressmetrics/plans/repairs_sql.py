"""Reference SQL (DuckDB) for repaired sales rows."""

from pressmetrics.plans.editions_sql import EDITION_REGISTER_SQL
from pressmetrics.plans.sql_fragments import MONTHS, SALES_CTE

REPAIR_PRINT_SALES_SQL = f"""WITH {SALES_CTE}, register AS ({EDITION_REGISTER_SQL}),
m AS (SELECT *, coalesce(month_start,
        TRY_CAST(CASE WHEN regexp_full_match(trim(month), '[0-9]{{4}}-[0-9]{{2}}') THEN trim(month) || '-01' END AS DATE),
        CASE WHEN regexp_matches(trim(month), '^[A-Za-z]{{3}}-[0-9]{{2}}([^0-9]|$)')
                  AND list_contains({MONTHS}, lower(left(trim(month), 3)))
             THEN make_date(2000 + CAST(substr(trim(month), 5, 2) AS INTEGER),
                            list_position({MONTHS}, lower(left(trim(month), 3))), 1) END) AS stated,
        CAST(date_trunc('month', reported_at) - INTERVAL 1 MONTH AS DATE) AS before FROM sales),
b AS (SELECT m.*, coalesce(stated, CASE WHEN edition_id IS NOT NULL AND NOT EXISTS (
               SELECT 1 FROM m o WHERE o.edition_id = m.edition_id AND o.stated = m.before) THEN before END) AS fixed_month
      FROM m WHERE month_start IS NULL OR city_id IS NULL OR city_id NOT IN (SELECT city_id FROM dim_city)),
c AS (SELECT b.*, CASE WHEN b.city_id IN (SELECT city_id FROM dim_city) THEN b.city_id
                       WHEN r.city_id IN (SELECT city_id FROM dim_city) THEN r.city_id ELSE b.city_id END AS fixed_city
      FROM b LEFT JOIN register r ON r.edition_id = b.edition_id)
SELECT edition_id, fixed_city AS city_id, month, copies_sold, copies_returned, net_circulation, reported_at,
       fixed_month AS month_start, edition_id IS NOT NULL AND fixed_month IS NOT NULL
         AND coalesce(fixed_city IN (SELECT city_id FROM dim_city), false) AS repaired
FROM c"""

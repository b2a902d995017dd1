"""Reference SQL (DuckDB) for the list of lost ad business: every quarter of every line, written out."""

from pressmetrics.plans.editions_sql import EDITION_REGISTER_SQL
from pressmetrics.plans.sql_fragments import ADS_CTE, SALES_CTE

AD_WINBACK_LIST_SQL = f"""WITH {SALES_CTE}, {ADS_CTE}, register AS ({EDITION_REGISTER_SQL}),
final AS (SELECT * FROM ads WHERE edition_id IS NOT NULL AND ad_category IS NOT NULL AND year IS NOT NULL
          AND quarter_number IS NOT NULL
          AND edition_id IN (SELECT edition_id FROM sales WHERE month_start BETWEEN DATE '2024-10-01' AND DATE '2024-12-01'
                             AND edition_id IS NOT NULL)
          QUALIFY row_number() OVER (PARTITION BY edition_id, ad_category, year, quarter_number
                                     ORDER BY reported_at DESC, ad_revenue_in_inr DESC NULLS LAST) = 1),
booked AS (SELECT edition_id, ad_category, year * 4 + quarter_number AS q, ad_revenue_in_inr AS amount
           FROM final WHERE ad_revenue_in_inr > 0 AND year * 4 + quarter_number <= 8100),
lines AS (SELECT edition_id, ad_category, min(q) AS first_q, avg(CAST(amount AS DOUBLE)) AS usual_revenue FROM booked GROUP BY 1, 2),
quarters AS (SELECT l.edition_id, l.ad_category, g.q, b.q IS NOT NULL AS is_booked
             FROM lines l JOIN range(8000, 8101) g(q) ON g.q >= l.first_q
             LEFT JOIN booked b ON b.edition_id = l.edition_id AND b.ad_category = l.ad_category AND b.q = g.q),
runs AS (SELECT *, count(*) FILTER (is_booked) OVER (PARTITION BY edition_id, ad_category ORDER BY q) AS run FROM quarters),
gaps AS (SELECT edition_id, ad_category, CAST(count(*) AS INTEGER) AS gap_quarters, max(q) < 8100 AS ended
         FROM runs WHERE NOT is_booked GROUP BY edition_id, ad_category, run),
rates AS (SELECT a.gap_quarters, avg(CASE WHEN b.ended THEN 1.0 ELSE 0.0 END) AS return_rate
          FROM (SELECT DISTINCT gap_quarters FROM gaps) a JOIN gaps b ON b.gap_quarters >= a.gap_quarters GROUP BY 1)
SELECT g.edition_id, g.ad_category, r.city_name, g.gap_quarters, l.usual_revenue, rates.return_rate
FROM gaps g JOIN lines l USING (edition_id, ad_category) JOIN rates ON rates.gap_quarters = g.gap_quarters
LEFT JOIN register r ON r.edition_id = g.edition_id WHERE NOT g.ended"""

"""Reference SQL (DuckDB) for the paired and year-aligned revenue reports.

The edition pairing is written as the plain many-to-many join, so these
statements check the aggregate-based Spark jobs independently.
"""

from pressmetrics.plans.digital_reports_sql import _SCORED, _scores
from pressmetrics.plans.sql_fragments import (ADS_CTE, PILOT_CTE, READINESS_CTE, SALES_CTE,
                                              pct_change, ratio)

_PAIRS = f"""{SALES_CTE}, {ADS_CTE},
pairs AS (SELECT sales_c.city_name, sales_c.year, sales_c.net_circulation AS y,
                 ads.ad_revenue AS x, ads.ad_revenue_in_inr AS v
          FROM sales_c LEFT JOIN ads ON sales_c.edition_id = ads.edition_id)"""

_ALIGNED = f"""{SALES_CTE}, {ADS_CTE},
sp AS (SELECT city_name, edition_id, year, sum(net_circulation) AS net FROM sales_c
       WHERE year IS NOT NULL GROUP BY 1, 2, 3),
ap AS (SELECT edition_id, year, sum(ad_revenue_in_inr) AS rev FROM ads
       WHERE edition_id IS NOT NULL AND year IS NOT NULL GROUP BY 1, 2),
pts AS (SELECT sp.*, ap.rev FROM sp LEFT JOIN ap ON sp.edition_id = ap.edition_id AND sp.year = ap.year)"""

_ROI = ratio("ad", "net", 2, 1, 2)

CITY_REVENUE_CORRELATION_SQL = f"""WITH {_PAIRS},
m AS (SELECT city_name, CAST(count(*) AS DOUBLE) AS n, CAST(sum(x) AS DOUBLE) AS sx,
             CAST(sum(y) AS DOUBLE) AS sy, sum(CAST(x AS DOUBLE) * CAST(x AS DOUBLE)) AS sxx,
             sum(CAST(y AS DOUBLE) * CAST(y AS DOUBLE)) AS syy,
             sum(CAST(x AS DOUBLE) * CAST(y AS DOUBLE)) AS sxy,
             sum(v) AS ad, sum(y) AS net FROM pairs GROUP BY 1),
r AS (SELECT *, n * sxx - sx * sx AS vx, n * syy - sy * sy AS vy FROM m)
SELECT city_name AS city, CAST(ad AS DECIMAL(38,2)) AS ad_revenue, CAST(net AS BIGINT) AS net_circulation,
       round(CASE WHEN vx > 0 AND vy > 0 THEN (n * sxy - sx * sy) / (sqrt(vx) * sqrt(vy)) END, 2)
         AS correlation_coefficient
FROM r ORDER BY ad DESC NULLS LAST, city_name ASC NULLS FIRST LIMIT 5"""

CIRCULATION_ROI_TOP_SQL = f"""WITH {_PAIRS},
m AS (SELECT city_name, sum(v) AS ad, sum(y) AS net FROM pairs GROUP BY 1)
SELECT city_name AS city, CAST(ad AS DECIMAL(38,2)) AS ad_revenue, CAST(net AS BIGINT) AS net_circulation,
       {_ROI} AS circulation_roi FROM m
ORDER BY circulation_roi DESC NULLS LAST, city_name ASC NULLS FIRST LIMIT 3"""

CIRCULATION_ROI_TREND_SQL = f"""WITH {_PAIRS},
m AS (SELECT city_name, year, sum(v) AS ad, sum(y) AS net FROM pairs GROUP BY 1, 2)
SELECT city_name AS city, year AS years, CAST(ad AS DECIMAL(38,2)) AS ad_revenue,
       CAST(net AS BIGINT) AS net_circulation, {_ROI} AS circulation_roi FROM m"""


def _decline(yearly: str) -> str:
    return f"""{yearly},
f AS (SELECT *, CAST(coalesce(net < lag(net) OVER w, false) AS INTEGER) AS fn,
             CAST(coalesce(ad < lag(ad) OVER w, false) AS INTEGER) AS fa
      FROM yr WINDOW w AS (PARTITION BY city_name ORDER BY year)),
g AS (SELECT *, CASE WHEN sum(fn) OVER (PARTITION BY city_name) = 5 THEN 'Yes' ELSE 'No' END AS dp,
             CASE WHEN sum(fa) OVER (PARTITION BY city_name) = 5 THEN 'Yes' ELSE 'No' END AS da FROM f)
SELECT city_name, year, CAST(net AS BIGINT) AS yearly_net_circulation,
       CAST(ad AS DECIMAL(38,2)) AS yearly_ad_revenue, dp AS is_declining_print,
       da AS is_declining_ad_revenue,
       CASE WHEN dp = 'Yes' AND da = 'Yes' THEN 'Yes' ELSE 'No' END AS is_declining_both
FROM g WHERE dp = 'Yes' AND da = 'Yes'"""


MULTI_YEAR_DECLINE_SQL = "WITH " + _decline(
    f"{_PAIRS}, yr AS (SELECT city_name, year, sum(y) AS net, sum(v) AS ad FROM pairs "
    f"WHERE year IS NOT NULL GROUP BY 1, 2)")

MULTI_YEAR_DECLINE_ALIGNED_SQL = "WITH " + _decline(
    f"{_ALIGNED}, yr AS (SELECT city_name, year, sum(net) AS net, sum(rev) AS ad FROM pts "
    f"GROUP BY 1, 2)")

CITY_REVENUE_CORRELATION_ALIGNED_SQL = f"""WITH {_ALIGNED},
c AS (SELECT *, CASE WHEN rev IS NOT NULL AND net IS NOT NULL THEN CAST(rev AS DOUBLE) END AS xd,
             CASE WHEN rev IS NOT NULL AND net IS NOT NULL THEN CAST(net AS DOUBLE) END AS yd FROM pts),
m AS (SELECT city_name, sum(rev) AS ad, sum(net) AS net,
             CASE WHEN count(xd) >= 2 AND var_pop(xd) > 0 AND var_pop(yd) > 0
                  THEN covar_pop(xd, yd) / (sqrt(var_pop(xd)) * sqrt(var_pop(yd))) END AS r
      FROM c GROUP BY 1)
SELECT city_name AS city, CAST(ad AS DECIMAL(38,2)) AS ad_revenue, CAST(net AS BIGINT) AS net_circulation,
       round(r, 2) AS correlation_coefficient FROM m
ORDER BY ad DESC NULLS LAST, city_name ASC NULLS FIRST LIMIT 5"""

CIRCULATION_ROI_TOP_ALIGNED_SQL = f"""WITH {_ALIGNED},
m AS (SELECT city_name, sum(rev) AS ad, sum(net) AS net FROM pts GROUP BY 1)
SELECT city_name AS city, CAST(ad AS DECIMAL(38,2)) AS ad_revenue, CAST(net AS BIGINT) AS net_circulation,
       {_ROI} AS circulation_roi FROM m
ORDER BY circulation_roi DESC NULLS LAST, city_name ASC NULLS FIRST LIMIT 3"""

CIRCULATION_ROI_TREND_ALIGNED_SQL = f"""WITH {_ALIGNED},
m AS (SELECT city_name, year, sum(rev) AS ad, sum(net) AS net FROM pts GROUP BY 1, 2)
SELECT city_name AS city, year AS years, CAST(ad AS DECIMAL(38,2)) AS ad_revenue,
       CAST(net AS BIGINT) AS net_circulation, {_ROI} AS circulation_roi FROM m"""

_CREDITED = f"""{SALES_CTE}, {ADS_CTE},
ec AS (SELECT DISTINCT edition_id, year, city_name FROM sales_c
       WHERE year IS NOT NULL AND edition_id IS NOT NULL)"""

CITY_YEAR_AD_REVENUE_SQL = f"""WITH {_CREDITED},
ae AS (SELECT edition_id, year, sum(ad_revenue_in_inr) AS rev FROM ads WHERE year IS NOT NULL GROUP BY 1, 2),
cr AS (SELECT ae.*, ec.city_name, ec.edition_id IS NOT NULL AS matched
       FROM ae LEFT JOIN ec ON ae.edition_id = ec.edition_id AND ae.year = ec.year)
SELECT city_name, year, matched, CAST(sum(rev) AS DECIMAL(38,2)) AS ad_revenue,
       count(DISTINCT edition_id) AS editions FROM cr GROUP BY 1, 2, 3"""

REVENUE_CUBE_SQL = f"""WITH {_CREDITED},
ae AS (SELECT category_name, edition_id, year, sum(ad_revenue_in_inr) AS rev FROM ads_c
       WHERE year IS NOT NULL GROUP BY 1, 2, 3),
cr AS (SELECT ae.*, ec.city_name FROM ae LEFT JOIN ec ON ae.edition_id = ec.edition_id AND ae.year = ec.year)
SELECT category_name, city_name, year, grouping(category_name) = 1 AS g_category,
       grouping(city_name) = 1 AS g_city, grouping(year) = 1 AS g_year,
       CAST(sum(rev) AS DECIMAL(38,2)) AS ad_revenue
FROM cr GROUP BY CUBE (category_name, city_name, year)"""

QUARTERLY_REVENUE_VS_CIRCULATION_SQL = f"""WITH {SALES_CTE}, {ADS_CTE},
sq AS (SELECT city_name, edition_id, year, CAST(quarter(month_start) AS INTEGER) AS qn,
              sum(net_circulation) AS net FROM sales_c WHERE month_start IS NOT NULL GROUP BY 1, 2, 3, 4),
aq AS (SELECT edition_id, year, quarter_number AS qn, sum(ad_revenue_in_inr) AS rev FROM ads
       WHERE year IS NOT NULL AND quarter_number IS NOT NULL AND edition_id IS NOT NULL GROUP BY 1, 2, 3),
j AS (SELECT sq.*, aq.rev FROM sq LEFT JOIN aq
      ON sq.edition_id = aq.edition_id AND sq.year = aq.year AND sq.qn = aq.qn),
m AS (SELECT city_name, year, qn, sum(net) AS net, sum(rev) AS ad FROM j GROUP BY 1, 2, 3)
SELECT city_name, year, qn AS quarter_number, CAST(net AS BIGINT) AS net_circulation,
       CAST(ad AS DECIMAL(38,2)) AS ad_revenue, {ratio('ad', 'net', 4, 1, 2)} AS revenue_per_copy FROM m"""

CITY_SCORECARD_SQL = f"""WITH {_ALIGNED}, {READINESS_CTE}, {PILOT_CTE},
names AS (SELECT DISTINCT upper(trim(city)) AS city_name FROM dim_city),
pc AS (SELECT city_name, sum(net_circulation) AS net,
              sum(copies_sold + copies_returned) - sum(net_circulation) AS waste,
              sum(net_circulation) FILTER (WHERE year = 2019) AS n19, count(*) FILTER (WHERE year = 2019) AS c19,
              sum(net_circulation) FILTER (WHERE year = 2024) AS n24, count(*) FILTER (WHERE year = 2024) AS c24
       FROM sales_c GROUP BY 1),
al AS (SELECT city_name, sum(rev) AS ad FROM pts GROUP BY 1),
pairs AS (SELECT r.*, p.users_reached, p.downloads_or_accesses, c.city_name
          FROM readiness r LEFT JOIN pilot p ON r.city_id = p.city_id
          LEFT JOIN cities c ON r.city_id = c.dim_id),
m AS ({_scores('pairs', 'city_name')}),
sc AS ({_SCORED})
SELECT names.city_name, CAST(pc.net AS BIGINT) AS net_circulation, CAST(pc.waste AS BIGINT) AS waste,
       CAST(al.ad AS DECIMAL(38,2)) AS ad_revenue,
       {ratio('al.ad', 'pc.net', 2, 1, 2)} AS circulation_roi,
       sc.readiness_r2 AS digital_readiness, sc.engagement_r2 AS pilot_engagement,
       CASE WHEN c19 > 0 AND c24 > 0 THEN {pct_change('n24', 'n19')} END AS net_change_pct
FROM names LEFT JOIN pc ON names.city_name = pc.city_name
LEFT JOIN al ON names.city_name = al.city_name LEFT JOIN sc ON names.city_name = sc.city_name"""

AD_COVERAGE_GAPS_SQL = f"""WITH {SALES_CTE}, {ADS_CTE},
sk AS (SELECT edition_id, year, count(*) AS n FROM sales
       WHERE edition_id IS NOT NULL AND year IS NOT NULL GROUP BY 1, 2),
ak AS (SELECT edition_id, year, count(*) AS n FROM ads
       WHERE edition_id IS NOT NULL AND year IS NOT NULL GROUP BY 1, 2)
SELECT 'sales_without_ads' AS gap, edition_id, year, n AS row_count FROM sk
WHERE NOT EXISTS (SELECT 1 FROM ak WHERE ak.edition_id = sk.edition_id AND ak.year = sk.year)
UNION ALL
SELECT 'ads_without_sales' AS gap, edition_id, year, n AS row_count FROM ak
WHERE NOT EXISTS (SELECT 1 FROM sk WHERE sk.edition_id = ak.edition_id)"""

"""Reference SQL (DuckDB) for the ad revenue reports."""

from pressmetrics.plans.sql_fragments import ADS_CTE, pct_change, ratio

_SHARES = f"""{ADS_CTE},
c AS (SELECT year, category_name, sum(ad_revenue_in_inr) AS category_revenue FROM ads_c GROUP BY 1, 2),
t AS (SELECT *, sum(category_revenue) OVER (PARTITION BY year) AS total_revenue_year FROM c)"""

CATEGORY_SHARE_BY_YEAR_SQL = f"""WITH {_SHARES}
SELECT year, category_name, CAST(category_revenue AS DECIMAL(38,2)) AS category_revenue,
       CAST(total_revenue_year AS DECIMAL(38,2)) AS total_revenue_year,
       {ratio('category_revenue', 'total_revenue_year', 2, 100, 2)} AS pct_of_year_total FROM t"""

CATEGORY_CONCENTRATION_SQL = f"""WITH {_SHARES}
SELECT year, category_name, CAST(category_revenue AS DECIMAL(38,2)) AS category_revenue,
       CAST(total_revenue_year AS DECIMAL(38,2)) AS total_revenue_year,
       {ratio('category_revenue', 'total_revenue_year', 2, 100, 2)} AS pct_of_year_total FROM t
WHERE total_revenue_year <> 0 AND category_revenue * 100 > total_revenue_year * 50"""

CATEGORY_GROWTH_SQL = f"""WITH {ADS_CTE},
g AS (SELECT category_name, sum(ad_revenue_in_inr) FILTER (WHERE year = 2019) AS s,
             sum(ad_revenue_in_inr) FILTER (WHERE year = 2024) AS e FROM ads_c GROUP BY 1)
SELECT category_name AS ad_category, {pct_change('e', 's', 2)} AS growth FROM g"""

CATEGORY_YOY_REVENUE_SQL = f"""WITH {ADS_CTE},
y AS (SELECT category_name, year, CAST(sum(ad_revenue_in_inr) AS DECIMAL(38,2)) AS revenue
      FROM ads_c WHERE year IS NOT NULL GROUP BY 1, 2),
l AS (SELECT *, lag(revenue) OVER (PARTITION BY category_name ORDER BY year) AS prev_revenue FROM y)
SELECT category_name, year, revenue, prev_revenue,
       {pct_change('revenue', 'prev_revenue', 2)} AS yoy_change_pct,
       coalesce(revenue < prev_revenue, false) AS declining FROM l"""

CURRENCY_MIX_BY_YEAR_SQL = f"""WITH {ADS_CTE},
c AS (SELECT year, coalesce(nullif(upper(trim(currency)), ''), 'UNKNOWN') AS currency,
             count(*) AS rows, CAST(sum(ad_revenue) AS DECIMAL(38,2)) AS amount,
             CAST(sum(ad_revenue_in_inr) AS DECIMAL(38,2)) AS amount_inr FROM ads GROUP BY 1, 2),
t AS (SELECT *, sum(amount_inr) OVER (PARTITION BY year) AS total FROM c)
SELECT year, currency, rows, amount, amount_inr,
       {ratio('amount_inr', 'total', 2, 100, 2)} AS pct_of_year_inr FROM t"""

CATEGORY_GROUP_SHARE_BY_YEAR_SQL = f"""WITH {ADS_CTE},
g AS (SELECT ads.year, trim(d.category_group) AS category_group,
             sum(ad_revenue_in_inr) AS group_revenue
      FROM ads LEFT JOIN dim_ad_category d ON ads.ad_category = d.ad_category_id GROUP BY 1, 2),
t AS (SELECT *, sum(group_revenue) OVER (PARTITION BY year) AS total_revenue_year FROM g)
SELECT year, category_group, CAST(group_revenue AS DECIMAL(38,2)) AS group_revenue,
       CAST(total_revenue_year AS DECIMAL(38,2)) AS total_revenue_year,
       {ratio('group_revenue', 'total_revenue_year', 2, 100, 2)} AS pct_of_year_total FROM t"""

AD_AMOUNT_OUTLIERS_SQL = f"""WITH {ADS_CTE},
usual AS (SELECT edition_id, ad_category, avg(CAST(ad_revenue_in_inr AS DOUBLE)) AS usual_amount,
                 stddev_pop(CAST(ad_revenue_in_inr AS DOUBLE)) AS deviation FROM ads GROUP BY 1, 2)
SELECT ads.edition_id, ads.ad_category, quarter, ad_revenue, currency, reported_at, ad_revenue_in_inr, usual_amount,
       (CAST(ad_revenue_in_inr AS DOUBLE) - usual_amount) / deviation AS z_score
FROM ads JOIN usual USING (edition_id, ad_category)
WHERE deviation > 0 AND abs((CAST(ad_revenue_in_inr AS DOUBLE) - usual_amount) / deviation) > 2.5"""

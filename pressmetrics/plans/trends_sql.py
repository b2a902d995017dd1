"""Reference SQL (DuckDB) for the trend jobs."""

from pressmetrics.plans.sql_fragments import SALES_CTE

CITY_TREND_SLOPE_SQL = f"""WITH {SALES_CTE},
p AS (SELECT city_name, year, sum(net_circulation) AS net FROM sales_c WHERE year IS NOT NULL
      GROUP BY 1, 2 HAVING sum(net_circulation) IS NOT NULL),
f AS (SELECT city_name, CAST(count(*) AS INTEGER) AS years,
             regr_slope(CAST(net AS DOUBLE), CAST(year AS DOUBLE)) AS b,
             avg(CAST(net AS DOUBLE)) AS my, avg(CAST(year AS DOUBLE)) AS mx FROM p GROUP BY 1)
SELECT city_name, years, CASE WHEN years >= 2 THEN b END AS slope,
       CASE WHEN years >= 2 THEN my + b * (2024 - mx) END AS intercept_2024,
       CASE WHEN years >= 2 AND my <> 0 THEN b / my * 100 END AS slope_pct,
       coalesce(years >= 2 AND b < 0, false) AS declining FROM f"""

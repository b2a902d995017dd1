"""Reference SQL (DuckDB) for the print circulation reports."""

from pressmetrics.plans.sql_fragments import SALES_CTE, pct_change, ratio

# Names of the cities with these ids are the listed cities of the city-listing reports' checks.
FIRST_CITY_IDS_SQL = "('C000001', 'C000002', 'C000003')"

MONTHLY_CIRCULATION_DROPS_SQL = f"""WITH {SALES_CTE},
m AS (SELECT city_name, month_start, CAST(sum(net_circulation) AS BIGINT) AS net
      FROM sales_c WHERE month_start IS NOT NULL GROUP BY 1, 2),
ch AS (SELECT *, net - lag(net) OVER (PARTITION BY city_name ORDER BY month_start) AS mom FROM m)
SELECT city_name, strftime(month_start, '%Y-%m') AS month, net AS net_circulation, mom AS mom_change
FROM ch WHERE mom IS NOT NULL
ORDER BY mom ASC, city_name ASC NULLS FIRST, month_start ASC LIMIT 3"""

PRINT_EFFICIENCY_LEADERBOARD_SQL = f"""WITH {SALES_CTE},
c AS (SELECT city_name, CAST(sum(copies_sold + copies_returned) AS BIGINT) AS printed,
             CAST(sum(net_circulation) AS BIGINT) AS net
      FROM sales_c WHERE year = 2024 GROUP BY 1),
e AS (SELECT *, {ratio('net', 'printed', 4)} AS eff FROM c),
r AS (SELECT *, CAST(row_number() OVER (ORDER BY eff DESC NULLS LAST, city_name ASC NULLS FIRST)
                     AS INTEGER) AS rk FROM e)
SELECT city_name, printed AS copies_printed_2024, net AS net_circulation_2024,
       eff AS efficiency_ratio, rk AS efficiency_rank_2024 FROM r WHERE rk <= 5"""

CIRCULATION_YOY_SQL = f"""WITH {SALES_CTE},
y AS (SELECT city_name, year, sum(copies_sold) AS sold,
             sum(copies_sold + copies_returned) AS printed, sum(net_circulation) AS net
      FROM sales_c WHERE year IS NOT NULL GROUP BY 1, 2),
l AS (SELECT *, lag(sold) OVER w AS ps, lag(printed) OVER w AS pp, lag(net) OVER w AS pn
      FROM y WINDOW w AS (PARTITION BY city_name ORDER BY year))
SELECT city_name, year, {pct_change('sold', 'ps')} AS yoy_copies_sold_change,
       {pct_change('printed', 'pp')} AS yoy_copies_printed_change,
       {pct_change('net', 'pn')} AS yoy_net_circulation_change
FROM l WHERE year <> 2019"""

CITY_MONTHLY_DETAIL_SQL = f"""WITH {SALES_CTE}
SELECT city_name AS city, net_circulation, copies_sold, CAST(month(month_start) AS INTEGER) AS months
FROM sales_c WHERE year = 2024 AND city_name IN
  (SELECT upper(trim(city)) FROM dim_city WHERE city_id IN {FIRST_CITY_IDS_SQL})"""

TOP_CITIES_SQL = f"""WITH {SALES_CTE}
SELECT city_name AS city, CAST(sum(net_circulation) AS BIGINT) AS net_circulation,
       CAST(sum(copies_sold) AS BIGINT) AS copies_sold
FROM sales_c WHERE year = 2024 GROUP BY 1
ORDER BY 2 DESC NULLS LAST, 3 DESC NULLS LAST, 1 ASC NULLS FIRST LIMIT 3"""

_WASTE = "CAST(sum(copies_sold + copies_returned) - sum(net_circulation) AS BIGINT)"

PRINT_WASTE_TOP_SQL = f"""WITH {SALES_CTE}
SELECT city_name AS city, {_WASTE} AS waste FROM sales_c GROUP BY 1
ORDER BY 2 DESC NULLS LAST, 1 ASC NULLS FIRST LIMIT 3"""

PRINT_WASTE_YOY_SQL = f"""WITH {SALES_CTE},
y AS (SELECT city_name, year, {_WASTE} AS waste FROM sales_c
      WHERE year IS NOT NULL AND city_name IN
        (SELECT upper(trim(city)) FROM dim_city WHERE city_id IN {FIRST_CITY_IDS_SQL})
      GROUP BY 1, 2),
l AS (SELECT *, lag(waste) OVER (PARTITION BY city_name ORDER BY year) AS pw FROM y)
SELECT city_name AS city, year AS years, {pct_change('waste', 'pw')} AS yoy_change_in_gap
FROM l WHERE pw IS NOT NULL"""

TOP_CITIES_SHARE_SQL = f"""WITH {SALES_CTE},
top_sold AS (SELECT sum(s) AS v FROM (SELECT city_name, sum(net_circulation) AS n,
             sum(copies_sold) AS s FROM sales_c WHERE year = 2024 GROUP BY 1
             ORDER BY n DESC NULLS LAST, s DESC NULLS LAST, city_name ASC NULLS FIRST LIMIT 3)),
total_sold AS (SELECT sum(copies_sold) AS v FROM sales_c WHERE year = 2024),
top_waste AS (SELECT sum(w) AS v FROM (SELECT city_name, {_WASTE} AS w FROM sales_c GROUP BY 1
              ORDER BY w DESC NULLS LAST, city_name ASC NULLS FIRST LIMIT 3)),
total_waste AS (SELECT {_WASTE} AS v FROM sales_c)
SELECT CAST(top_sold.v AS BIGINT) AS top_sold, CAST(total_sold.v AS BIGINT) AS total_sold,
       {ratio('top_sold.v', 'total_sold.v', 2, 100)} AS sold_share_pct,
       CAST(top_waste.v AS BIGINT) AS top_waste, CAST(total_waste.v AS BIGINT) AS total_waste,
       {ratio('top_waste.v', 'total_waste.v', 2, 100)} AS waste_share_pct
FROM top_sold, total_sold, top_waste, total_waste"""

CITY_YEAR_CIRCULATION_SQL = f"""WITH {SALES_CTE},
y AS (SELECT city_name, year, count(DISTINCT edition_id) AS edition_count,
             CAST(sum(copies_sold) AS BIGINT) AS copies_sold,
             CAST(sum(copies_returned) AS BIGINT) AS copies_returned,
             CAST(sum(copies_sold + copies_returned) AS BIGINT) AS copies_printed,
             CAST(sum(net_circulation) AS BIGINT) AS net_circulation
      FROM sales_c WHERE year IS NOT NULL GROUP BY 1, 2)
SELECT city_name, year, edition_count, copies_sold, copies_returned, copies_printed,
       net_circulation, copies_printed - net_circulation AS waste,
       {ratio('net_circulation', 'copies_printed', 4)} AS efficiency FROM y"""

EDITION_MONTHLY_CHANGE_SQL = f"""WITH {SALES_CTE},
m AS (SELECT edition_id, month_start, CAST(sum(net_circulation) AS BIGINT) AS net_circulation
      FROM sales WHERE edition_id IS NOT NULL AND month_start IS NOT NULL GROUP BY 1, 2),
l AS (SELECT *, lag(month_start) OVER w AS prev_month_start,
             lag(net_circulation) OVER w AS prev_net_circulation
      FROM m WINDOW w AS (PARTITION BY edition_id ORDER BY month_start))
SELECT *, net_circulation - prev_net_circulation AS mom_change,
       {ratio('net_circulation - prev_net_circulation', 'prev_net_circulation', 2, 100)} AS pct_change
FROM l"""

TOP_EDITIONS_PER_CITY_SQL = f"""WITH {SALES_CTE},
e AS (SELECT city_name, year, edition_id, CAST(sum(net_circulation) AS BIGINT) AS net_circulation
      FROM sales_c WHERE year IS NOT NULL AND edition_id IS NOT NULL GROUP BY 1, 2, 3),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY city_name, year
             ORDER BY net_circulation DESC NULLS LAST, edition_id ASC) AS INTEGER) AS rank,
             sum(net_circulation) OVER (PARTITION BY city_name, year) AS total FROM e)
SELECT city_name, year, rank, edition_id, net_circulation,
       {ratio('net_circulation', 'total', 2, 100)} AS share_pct FROM r WHERE rank <= 3"""

CIRCULATION_ROLLUP_SQL = f"""WITH {SALES_CTE},
c AS (SELECT grouping(city_name, year) AS g, city_name, year,
             CAST(sum(net_circulation) AS BIGINT) AS net_circulation,
             CAST(sum(copies_sold) AS BIGINT) AS copies_sold
      FROM sales_c WHERE year IS NOT NULL GROUP BY CUBE (city_name, year))
SELECT CASE g WHEN 0 THEN 'city_year' WHEN 1 THEN 'city' WHEN 2 THEN 'year' ELSE 'total' END
       AS level, city_name, year, net_circulation, copies_sold FROM c"""

STATE_YEAR_CIRCULATION_SQL = f"""WITH {SALES_CTE},
states AS (SELECT city_id AS state_dim_id, upper(trim(state)) AS state,
                  upper(trim(city)) AS state_city FROM dim_city),
y AS (SELECT states.state, year, count(DISTINCT state_city) AS city_count,
             CAST(sum(copies_sold) AS BIGINT) AS copies_sold,
             CAST(sum(copies_sold + copies_returned) AS BIGINT) AS copies_printed,
             CAST(sum(net_circulation) AS BIGINT) AS net_circulation
      FROM sales LEFT JOIN states ON sales.city_id = states.state_dim_id
      WHERE year IS NOT NULL GROUP BY 1, 2)
SELECT state, year, city_count, copies_sold, copies_printed, net_circulation,
       copies_printed - net_circulation AS waste,
       {ratio('net_circulation', 'copies_printed', 4)} AS efficiency FROM y"""

EDITION_RETURN_RATE_SQL = f"""WITH {SALES_CTE},
e AS (SELECT city_name, year, edition_id, CAST(sum(copies_sold) AS BIGINT) AS copies_sold,
             CAST(sum(copies_returned) AS BIGINT) AS copies_returned
      FROM sales_c WHERE year IS NOT NULL AND edition_id IS NOT NULL GROUP BY 1, 2, 3),
c AS (SELECT *, sum(copies_sold) OVER (PARTITION BY city_name, year) AS city_sold,
             sum(copies_returned) OVER (PARTITION BY city_name, year) AS city_returned FROM e)
SELECT city_name, year, edition_id, copies_sold, copies_returned,
       {ratio('copies_returned', 'copies_sold', 2, 100)} AS return_rate,
       {ratio('city_returned', 'city_sold', 2, 100)} AS city_return_rate,
       coalesce(copies_sold > 0 AND city_sold > 0
                AND CAST(copies_returned AS HUGEINT) * city_sold
                    > 1.5 * city_returned * copies_sold, false) AS high_return
FROM c"""

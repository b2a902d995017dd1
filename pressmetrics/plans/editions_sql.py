"""Reference SQL (DuckDB) for the edition reports."""

from pressmetrics.plans.sql_fragments import ADS_CTE, SALES_CTE

EDITION_REGISTER_SQL = f"""WITH {SALES_CTE}, {ADS_CTE},
e AS (SELECT edition_id FROM sales UNION SELECT edition_id FROM ads),
m AS (SELECT edition_id, min(month_start) AS first_month, max(month_start) AS last_month,
             count(DISTINCT month_start) AS months_reported FROM sales GROUP BY 1),
h AS (SELECT edition_id, city_id, row_number() OVER (PARTITION BY edition_id
             ORDER BY count(DISTINCT month_start) DESC, max(month_start) DESC, city_id) AS place
      FROM sales WHERE city_id IS NOT NULL AND month_start IS NOT NULL GROUP BY 1, 2),
q AS (SELECT edition_id, count(DISTINCT year * 10 + quarter_number) AS ad_quarters FROM ads GROUP BY 1)
SELECT e.edition_id, h.city_id, c.city_name, first_month, last_month,
       coalesce(months_reported, 0) AS months_reported,
       coalesce(date_diff('month', first_month, last_month) + 1 - months_reported, 0) AS missing_months,
       coalesce(ad_quarters, 0) AS ad_quarters
FROM e LEFT JOIN m USING (edition_id) LEFT JOIN h ON h.edition_id = e.edition_id AND place = 1
LEFT JOIN cities c ON c.dim_id = h.city_id LEFT JOIN q ON q.edition_id = e.edition_id
WHERE e.edition_id IS NOT NULL"""

PRINT_RUN_PLAN_SQL = f"""WITH {SALES_CTE},
latest AS (SELECT * FROM sales WHERE edition_id IS NOT NULL
           AND month_start BETWEEN DATE '2024-01-01' AND DATE '2024-12-01'
           QUALIFY row_number() OVER (PARTITION BY edition_id, month_start ORDER BY reported_at DESC,
             net_circulation DESC NULLS LAST, copies_sold DESC NULLS LAST, city_id DESC NULLS LAST,
             month DESC NULLS LAST, copies_returned DESC NULLS LAST) = 1),
r AS (SELECT edition_id, net_circulation, copies_sold + copies_returned AS printed,
             row_number() OVER (PARTITION BY edition_id ORDER BY net_circulation) AS place,
             count(*) OVER (PARTITION BY edition_id) AS n
      FROM latest WHERE net_circulation IS NOT NULL AND copies_sold IS NOT NULL AND copies_returned IS NOT NULL)
SELECT edition_id, n AS months_used, min(net_circulation) FILTER (10 * place >= 9 * n) AS planned_copies,
       avg(printed) AS printed_copies,
       avg(printed) - min(net_circulation) FILTER (10 * place >= 9 * n) AS saved_copies
FROM r GROUP BY 1, 2"""

CIRCULATION_CHANGE_DRIVERS_SQL = f"""WITH {SALES_CTE},
years AS (SELECT city_name, edition_id, year, coalesce(sum(net_circulation), 0) AS net
          FROM sales_c WHERE year IN (2019, 2024) GROUP BY 1, 2, 3),
e AS (SELECT city_name, edition_id, sum(net) FILTER (year = 2019) AS a, sum(net) FILTER (year = 2024) AS b
      FROM years GROUP BY 1, 2)
SELECT city_name, CAST(sum(coalesce(a, 0)) AS BIGINT) AS start_net, CAST(sum(coalesce(b, 0)) AS BIGINT) AS end_net,
       CAST(sum(CASE WHEN b IS NULL THEN -a ELSE 0 END) AS BIGINT) AS closed_change,
       CAST(sum(CASE WHEN a IS NULL THEN b ELSE 0 END) AS BIGINT) AS launched_change,
       CAST(sum(CASE WHEN b < a THEN b - a ELSE 0 END) AS BIGINT) AS shrunk_change,
       CAST(sum(CASE WHEN b > a THEN b - a ELSE 0 END) AS BIGINT) AS grown_change,
       count(*) FILTER (b IS NULL) AS closed_editions, count(*) FILTER (a IS NULL) AS launched_editions
FROM e GROUP BY 1"""

PRINT_SALES_HISTORY_SQL = f"""WITH {SALES_CTE},
reports AS (SELECT * FROM sales WHERE edition_id IS NOT NULL AND month_start IS NOT NULL
            QUALIFY row_number() OVER (PARTITION BY edition_id, month_start, reported_at
              ORDER BY net_circulation DESC NULLS LAST, copies_sold DESC NULLS LAST,
                       copies_returned DESC NULLS LAST, city_id DESC NULLS LAST) = 1),
content AS (SELECT *, concat_ws('|', coalesce(city_id, '-'), coalesce(copies_sold::VARCHAR, '-'),
              coalesce(copies_returned::VARCHAR, '-'), coalesce(net_circulation::VARCHAR, '-')) AS c FROM reports),
marked AS (SELECT *, lag(c) OVER (PARTITION BY edition_id, month_start ORDER BY reported_at) AS before FROM content)
SELECT edition_id, month_start,
       CAST(row_number() OVER (PARTITION BY edition_id, month_start ORDER BY reported_at) AS INTEGER) AS version,
       city_id, copies_sold, copies_returned, net_circulation, reported_at AS valid_from,
       lead(reported_at) OVER (PARTITION BY edition_id, month_start ORDER BY reported_at) AS valid_to
FROM marked WHERE before IS NULL OR before <> c"""

CIRCULATION_REVISIONS_SQL = f"""WITH h AS ({PRINT_SALES_HISTORY_SQL}),
v AS (SELECT edition_id, month_start, city_id, coalesce(net_circulation, 0) AS net, valid_to IS NULL AS present,
             valid_from <= TIMESTAMP '2024-02-01' AND (valid_to IS NULL OR valid_to > TIMESTAMP '2024-02-01') AS published
      FROM h WHERE month_start <= DATE '2023-12-01'),
k AS (SELECT *, bool_or(published) OVER (PARTITION BY edition_id, month_start) AS on_time FROM v),
sums AS (SELECT upper(trim(d.city)) AS city_name, CAST(year(month_start) AS INTEGER) AS year,
                coalesce(sum(net) FILTER (published), 0) AS published_net,
                coalesce(sum(net) FILTER (present AND NOT on_time), 0) AS late_change,
                coalesce(sum(net) FILTER (present), 0) AS present_net
         FROM k LEFT JOIN dim_city d USING (city_id) WHERE published OR present GROUP BY 1, 2)
SELECT city_name, year, published_net, late_change, present_net - published_net - late_change AS restated_change, present_net
FROM sums"""

"""Reference SQL (DuckDB) for the digital readiness and engagement reports.

Rounded means are carried as integer hundredths so every rounding is exact.
"""

from pressmetrics.plans.sql_fragments import (CITIES_CTE, PILOT_CTE, READINESS_CTE, SALES_CTE,
                                              launch_month_rule, pct_change, ratio, round_int)


def _hundredths(col: str) -> str:
    """Mean of the non-NULL values in hundredths, rounded half away from zero."""
    return round_int(f"sum({col}) * 100", f"count({col})")


def _scores(source: str, group: str) -> str:
    return f"""SELECT {group},
  {_hundredths('internet_penetration')} AS i_h, {_hundredths('literacy_rate')} AS l_h,
  {_hundredths('smartphone_penetration')} AS s_h, {_hundredths('users_reached')} AS u_h,
  {_hundredths('downloads_or_accesses')} AS d_h FROM {source} GROUP BY {group}"""


_SCORED = """SELECT *, CAST(d_h AS DOUBLE) * 100 / nullif(u_h, 0) AS engagement,
  CAST(i_h + l_h + s_h AS DOUBLE) / 300 AS readiness,
  CAST(round_e AS DOUBLE) / 100 AS engagement_r2, CAST(round_r AS DOUBLE) / 100 AS readiness_r2
FROM (SELECT *, {e} AS round_e, {r} AS round_r FROM m)""".format(
    e=round_int("d_h * 10000", "u_h"), r=round_int("i_h + l_h + s_h", "3"))

_RANKED = """SELECT *,
  CAST(row_number() OVER (ORDER BY engagement ASC NULLS FIRST, city_name ASC NULLS FIRST) AS INTEGER)
    AS engagement_rank_asc,
  CAST(row_number() OVER (ORDER BY readiness DESC NULLS LAST, city_name ASC NULLS FIRST) AS INTEGER)
    AS readiness_rank_desc FROM sc"""


def _pairs(where: str) -> str:
    return f"""{READINESS_CTE}, {PILOT_CTE}, {CITIES_CTE},
pairs AS (SELECT r.*, p.users_reached, p.downloads_or_accesses, c.city_name
          FROM readiness r LEFT JOIN pilot p ON r.city_id = p.city_id
          LEFT JOIN cities c ON r.city_id = c.dim_id WHERE {where}),
m AS ({_scores('pairs', 'city_name')}),
sc AS ({_SCORED}),
rk AS ({_RANKED})"""


READINESS_ENGAGEMENT_OUTLIER_SQL = f"""WITH {_pairs("starts_with(r.quarter, '2021')")},
st AS (SELECT avg(engagement_r2) AS mu, stddev_pop(engagement_r2) AS sd FROM rk)
SELECT city_name, readiness_r2 AS readiness_score_2021, engagement_r2 AS engagement_metric_2021,
       engagement_rank_asc, readiness_rank_desc,
       CASE WHEN abs(engagement_r2 - mu) / nullif(sd, 0) > 2.5 THEN 'Yes' ELSE 'No' END AS is_outlier
FROM rk, st WHERE engagement_rank_asc <= 3 ORDER BY readiness_rank_desc LIMIT 1"""

READINESS_VS_ENGAGEMENT_SQL = f"""WITH {_pairs("true")}
SELECT city_name, readiness_r2 AS digital_readiness, engagement_r2 AS pilot_engagement,
       engagement_rank_asc, readiness_rank_desc FROM rk
ORDER BY readiness_r2 DESC NULLS LAST, engagement_r2 ASC NULLS FIRST, city_name ASC NULLS FIRST
LIMIT 5"""

RELAUNCH_PRIORITY_SQL = f"""WITH {SALES_CTE}, {READINESS_CTE}, {PILOT_CTE},
k AS (SELECT s.city_id, c.city_name,
        sum(copies_sold) FILTER (WHERE year = 2019) + sum(copies_returned) FILTER (WHERE year = 2019) AS p0,
        sum(copies_sold) FILTER (WHERE year = 2024) + sum(copies_returned) FILTER (WHERE year = 2024) AS p1
      FROM sales s JOIN cities c ON s.city_id = c.dim_id WHERE s.year IN (2019, 2024) GROUP BY 1, 2),
ri AS (SELECT city_id, {round_int(
    f"{round_int('sum(internet_penetration) * 100', 'count(internet_penetration)')} + "
    f"{round_int('sum(literacy_rate) * 100', 'count(literacy_rate)')} + "
    f"{round_int('sum(smartphone_penetration) * 100', 'count(smartphone_penetration)')}", '3')} AS r
       FROM readiness GROUP BY 1),
pi AS (SELECT city_id, {round_int(
    f"{round_int('sum(downloads_or_accesses) * 100', 'count(downloads_or_accesses)')} * 10000",
    round_int('sum(users_reached) * 100', 'count(users_reached)'))} AS e FROM pilot GROUP BY 1)
SELECT k.city_name AS city, CAST(ri.r AS DOUBLE) / 100 AS digital_readiness,
       CAST(pi.e AS DOUBLE) / 100 AS pilot_engagement,
       CASE WHEN p0 > p1 THEN 'Yes' ELSE 'No' END AS print_decline
FROM k LEFT JOIN ri ON k.city_id = ri.city_id LEFT JOIN pi ON k.city_id = pi.city_id
ORDER BY pilot_engagement DESC NULLS LAST, digital_readiness DESC NULLS LAST, city ASC, k.city_id
LIMIT 3"""

INTERNET_GROWTH_SQL = f"""WITH {READINESS_CTE}, {CITIES_CTE},
g AS (SELECT c.city_name, max(internet_penetration) FILTER (WHERE quarter = '2021-Q1') AS a,
             max(internet_penetration) FILTER (WHERE quarter = '2021-Q4') AS b
      FROM readiness r LEFT JOIN cities c ON r.city_id = c.dim_id GROUP BY 1)
SELECT city_name, CAST(a AS DOUBLE) AS internet_rate_q1_2021, CAST(b AS DOUBLE) AS internet_rate_q4_2021,
       CAST(round(b - a, 2) AS DOUBLE) AS delta_internet_rate
FROM g ORDER BY b - a DESC NULLS LAST, city_name ASC NULLS FIRST LIMIT 1"""

CITY_READINESS_SCORES_SQL = f"""WITH {READINESS_CTE}, {CITIES_CTE},
m AS (SELECT c.city_name, r.year,
        {_hundredths('literacy_rate')} AS l_h, {_hundredths('smartphone_penetration')} AS s_h,
        {_hundredths('internet_penetration')} AS i_h, count(DISTINCT quarter_number) AS q
      FROM readiness r LEFT JOIN cities c ON r.city_id = c.dim_id WHERE r.year IS NOT NULL GROUP BY 1, 2)
SELECT city_name, year, CAST(l_h AS DOUBLE) / 100 AS literacy_rate,
       CAST(s_h AS DOUBLE) / 100 AS smartphone_penetration,
       CAST(i_h AS DOUBLE) / 100 AS internet_penetration,
       CAST({round_int('i_h + l_h + s_h', '3')} AS DOUBLE) / 100 AS readiness_score,
       q AS quarters_reported FROM m"""

_ENGAGEMENT = round_int(f"{_hundredths('downloads_or_accesses')} * 10000",
                        _hundredths('users_reached'))

PILOT_ENGAGEMENT_BY_PLATFORM_SQL = f"""WITH {PILOT_CTE}, {CITIES_CTE}
SELECT c.city_name, lower(trim(platform)) AS platform, count(*) AS pilots,
       CAST(sum(users_reached) AS BIGINT) AS users_reached,
       CAST(sum(downloads_or_accesses) AS BIGINT) AS downloads_or_accesses,
       CAST({_ENGAGEMENT} AS DOUBLE) / 100 AS engagement
FROM pilot p LEFT JOIN cities c ON p.city_id = c.dim_id GROUP BY 1, 2"""

ENGAGEMENT_OUTLIERS_SQL = f"""WITH {PILOT_CTE}, {CITIES_CTE},
e AS (SELECT c.city_name, CAST({_ENGAGEMENT} AS DOUBLE) / 100 AS engagement
      FROM pilot p LEFT JOIN cities c ON p.city_id = c.dim_id GROUP BY 1),
z AS (SELECT *, (engagement - avg(engagement) OVER ())
                / nullif(stddev_pop(engagement) OVER (), 0) AS z_score FROM e)
SELECT city_name, engagement, z_score,
       CASE WHEN abs(z_score) > 2.5 THEN 'Yes' ELSE 'No' END AS is_outlier FROM z"""

READINESS_QUARTERLY_CHANGE_SQL = f"""WITH {READINESS_CTE}, {CITIES_CTE},
m AS (SELECT c.city_name, r.year, r.quarter_number, {_hundredths('internet_penetration')} AS i_h,
             {_hundredths('smartphone_penetration')} AS s_h
      FROM readiness r LEFT JOIN cities c ON r.city_id = c.dim_id
      WHERE r.year IS NOT NULL AND r.quarter_number IS NOT NULL GROUP BY 1, 2, 3)
SELECT city_name, year, quarter_number, CAST(i_h AS DOUBLE) / 100 AS internet_penetration,
       CAST(s_h AS DOUBLE) / 100 AS smartphone_penetration,
       CAST(i_h - lag(i_h) OVER w AS DOUBLE) / 100 AS internet_change,
       CAST(s_h - lag(s_h) OVER w AS DOUBLE) / 100 AS smartphone_change
FROM m WINDOW w AS (PARTITION BY city_name ORDER BY year, quarter_number)"""

PILOT_LAUNCH_COHORTS_SQL = f"""WITH {PILOT_CTE}
SELECT strftime({launch_month_rule('launch_month')}, '%Y-%m') AS launch_month,
       lower(trim(platform)) AS platform, count(*) AS pilots,
       CAST(sum(users_reached) AS BIGINT) AS users_reached,
       CAST(sum(downloads_or_accesses) AS BIGINT) AS downloads_or_accesses,
       CAST({_ENGAGEMENT} AS DOUBLE) / 100 AS engagement
FROM pilot GROUP BY 1, 2"""

TIER_DIGITAL_READINESS_SQL = f"""WITH {READINESS_CTE}, {PILOT_CTE}, {SALES_CTE},
d AS (SELECT city_id AS did, trim(tier) AS tier FROM dim_city),
u AS (SELECT did AS city_id, 1 AS cities, NULL AS rsum, NULL AS rcnt, NULL AS pilots,
             NULL AS users_reached, NULL AS downloads_or_accesses, NULL AS net_start,
             NULL AS net_end, NULL AS rows_start, NULL AS rows_end FROM d
      UNION ALL
      SELECT city_id, NULL, literacy_rate + smartphone_penetration + internet_penetration, 1,
             NULL, NULL, NULL, NULL, NULL, NULL, NULL FROM readiness
      WHERE literacy_rate IS NOT NULL AND smartphone_penetration IS NOT NULL
        AND internet_penetration IS NOT NULL
      UNION ALL
      SELECT city_id, NULL, NULL, NULL, 1, users_reached, downloads_or_accesses,
             NULL, NULL, NULL, NULL FROM pilot
      UNION ALL
      SELECT city_id, NULL, NULL, NULL, NULL, NULL, NULL,
             CASE WHEN year = 2019 THEN net_circulation END,
             CASE WHEN year = 2024 THEN net_circulation END,
             CASE WHEN year = 2019 THEN 1 END, CASE WHEN year = 2024 THEN 1 END FROM sales),
g AS (SELECT d.tier, count(cities) AS cities, sum(rsum) AS rsum, count(rsum) AS rcnt,
             count(pilots) AS pilots, {_ENGAGEMENT} AS e_h,
             CAST(sum(net_start) AS BIGINT) AS net_start, CAST(sum(net_end) AS BIGINT) AS net_end,
             count(rows_start) AS rows_start, count(rows_end) AS rows_end
      FROM u LEFT JOIN d ON u.city_id = d.did GROUP BY 1)
SELECT tier, cities, {ratio('rsum', '3 * rcnt', 2, 1, 2)} AS readiness, pilots,
       CAST(e_h AS DOUBLE) / 100 AS engagement, net_start, net_end,
       CASE WHEN rows_start > 0 AND rows_end > 0 THEN {pct_change('net_end', 'net_start')} END
       AS net_change_pct
FROM g"""

PLATFORM_MATCHUPS_SQL = f"""WITH e AS ({PILOT_ENGAGEMENT_BY_PLATFORM_SQL}),
k AS (SELECT city_name, platform, CAST(round(engagement * 100) AS HUGEINT) AS points FROM e
      WHERE engagement IS NOT NULL AND city_name IS NOT NULL AND platform <> ''),
p AS (SELECT a.platform, b.platform AS other_platform, count(*) AS cities, count(*) FILTER (a.points > b.points) AS wins,
             count(*) FILTER (a.points < b.points) AS losses, sum(a.points - b.points) AS total
      FROM k a JOIN k b ON a.city_name = b.city_name AND a.platform <> b.platform GROUP BY 1, 2)
SELECT platform, other_platform, cities, wins, losses, {ratio('total', '100 * cities', 2)} AS mean_difference FROM p"""

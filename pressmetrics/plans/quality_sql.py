"""Reference SQL (DuckDB) for the data-quality audits."""

from pressmetrics.plans.sql_fragments import blank, clean_id, clean_text, month_rule, ratio

_SALES_RAW = f"""sr AS (SELECT edition_id, city_id, month, copies_sold, copies_returned,
       net_circulation, reported_at, {month_rule('month')} AS month_start FROM fact_print_sales)"""

_SALES_MISSING = [("month_start", "month_start IS NULL"),
                  ("net_circulation", "net_circulation IS NULL"),
                  ("city_id", blank("city_id"))]
_ADS_MISSING = [("ad_category", blank("ad_category")), ("edition_id", blank("edition_id")),
                ("quarter", blank("quarter")), ("ad_revenue", "ad_revenue IS NULL")]
_READINESS_MISSING = [("city_id", blank("city_id")), ("quarter", blank("quarter")),
                      ("internet_penetration", "internet_penetration IS NULL"),
                      ("literacy_rate", "literacy_rate IS NULL"),
                      ("smartphone_penetration", "smartphone_penetration IS NULL")]


def _missing(checks):
    names = ", ".join(f"CASE WHEN {cond} THEN '{name}' END" for name, cond in checks)
    where = " OR ".join(f"({cond})" for _, cond in checks)
    return f"concat_ws(',', {names}) AS missing_columns", where


_m, _w = _missing(_SALES_MISSING)
MISSING_PRINT_SALES_SQL = f"WITH {_SALES_RAW} SELECT *, {_m} FROM sr WHERE {_w}"
_m, _w = _missing(_ADS_MISSING)
MISSING_AD_REVENUE_SQL = f"SELECT *, {_m} FROM fact_ad_revenue WHERE {_w}"
_m, _w = _missing(_READINESS_MISSING)
MISSING_READINESS_SQL = f"SELECT *, {_m} FROM fact_city_readiness WHERE {_w}"
MISSING_PILOT_SQL = ("SELECT *, 'users_reached' AS missing_columns FROM fact_digital_pilot "
                     "WHERE users_reached IS NULL")


def _dups(source, keys, order):
    order_sql = ", ".join(f"{c} ASC NULLS FIRST" for c in order)
    return (f"SELECT * FROM (SELECT *, CAST(row_number() OVER (PARTITION BY {', '.join(keys)} "
            f"ORDER BY {order_sql}) AS INTEGER) AS rn FROM {source}) WHERE rn > 1")


DUPLICATES_PRINT_SALES_SQL = f"WITH {_SALES_RAW} " + _dups(
    "sr", ["city_id", "month_start", "net_circulation"],
    ["edition_id", "month", "copies_sold", "copies_returned", "reported_at"])
DUPLICATES_AD_REVENUE_SQL = _dups("fact_ad_revenue", ["ad_category", "quarter", "ad_revenue"],
                                  ["edition_id", "currency", "reported_at"])
DUPLICATES_READINESS_INTERNET_SQL = _dups(
    "fact_city_readiness", ["quarter", "internet_penetration", "city_id"],
    ["literacy_rate", "smartphone_penetration"])
_ALL_READINESS = ["city_id", "quarter", "literacy_rate", "smartphone_penetration",
                  "internet_penetration"]
DUPLICATES_READINESS_FULL_SQL = _dups("fact_city_readiness", _ALL_READINESS, _ALL_READINESS)


def _count_missing(name, table, source, checks):
    where = " OR ".join(f"({cond})" for _, cond in checks)
    return (f"SELECT '{name}' AS check_name, '{table}' AS table_name, "
            f"count(*) FILTER (WHERE {where}) AS flagged_rows, count(*) AS total_rows FROM {source}")


def _count_dups(name, table, source, keys):
    return (f"SELECT '{name}' AS check_name, '{table}' AS table_name, "
            f"count(*) - (SELECT count(*) FROM (SELECT DISTINCT {', '.join(keys)} FROM {source})) "
            f"AS flagged_rows, count(*) AS total_rows FROM {source}")


AUDIT_SUMMARY_SQL = f"""WITH {_SALES_RAW}, counts AS (
{_count_missing('missing_print_sales', 'fact_print_sales', 'sr', _SALES_MISSING)}
UNION ALL {_count_missing('missing_ad_revenue', 'fact_ad_revenue', 'fact_ad_revenue', _ADS_MISSING)}
UNION ALL {_count_missing('missing_readiness', 'fact_city_readiness', 'fact_city_readiness', _READINESS_MISSING)}
UNION ALL {_count_missing('missing_pilot', 'fact_digital_pilot', 'fact_digital_pilot', [('u', 'users_reached IS NULL')])}
UNION ALL {_count_dups('duplicates_print_sales', 'fact_print_sales', 'sr', ['city_id', 'month_start', 'net_circulation'])}
UNION ALL {_count_dups('duplicates_ad_revenue', 'fact_ad_revenue', 'fact_ad_revenue', ['ad_category', 'quarter', 'ad_revenue'])}
UNION ALL {_count_dups('duplicates_readiness_internet', 'fact_city_readiness', 'fact_city_readiness', ['quarter', 'internet_penetration', 'city_id'])}
UNION ALL {_count_dups('duplicates_readiness_full', 'fact_city_readiness', 'fact_city_readiness', _ALL_READINESS)})
SELECT check_name, table_name, CAST(flagged_rows AS BIGINT) AS flagged_rows,
       CAST(total_rows AS BIGINT) AS total_rows,
       {ratio('flagged_rows', 'total_rows', 2, 100)} AS flagged_pct FROM counts"""

EDITION_CITY_CONFLICTS_SQL = f"""WITH e AS (SELECT {clean_text('edition_id')} AS edition_id,
       {clean_id('city_id')} AS city_id FROM fact_print_sales)
SELECT edition_id, CAST(count(DISTINCT city_id) AS INTEGER) AS n_cities,
       list_sort(list(DISTINCT city_id) FILTER (WHERE city_id IS NOT NULL)) AS city_ids,
       count(*) AS n_rows
FROM e WHERE edition_id IS NOT NULL GROUP BY edition_id HAVING count(DISTINCT city_id) >= 2"""

NET_CONSISTENCY_CHECK_SQL = """SELECT *, net_circulation - (copies_sold - copies_returned) AS difference
FROM fact_print_sales
WHERE copies_sold IS NOT NULL AND copies_returned IS NOT NULL AND net_circulation IS NOT NULL
  AND net_circulation <> copies_sold - copies_returned"""

LATE_SALES_ROWS_SQL = f"""WITH {_SALES_RAW}, d AS (SELECT *, CAST(floor(
    (epoch_us(reported_at) - epoch_us(CAST(month_start + INTERVAL 1 MONTH AS TIMESTAMP)))
    / 86400000000.0) AS INTEGER) AS delay_days FROM sr WHERE month_start IS NOT NULL)
SELECT * FROM d WHERE delay_days > 30"""

RESTATED_SALES_SQL = f"""WITH r AS (SELECT {clean_text('edition_id')} AS edition_id,
       {month_rule('month')} AS month_start, copies_sold, copies_returned, net_circulation,
       reported_at FROM fact_print_sales),
k AS (SELECT * FROM r WHERE edition_id IS NOT NULL AND month_start IS NOT NULL),
o AS (SELECT *,
  row_number() OVER (PARTITION BY edition_id, month_start ORDER BY reported_at ASC,
       net_circulation DESC NULLS LAST, copies_sold DESC NULLS LAST, copies_returned DESC NULLS LAST) AS f,
  row_number() OVER (PARTITION BY edition_id, month_start ORDER BY reported_at DESC,
       net_circulation DESC NULLS LAST, copies_sold DESC NULLS LAST, copies_returned DESC NULLS LAST) AS l
  FROM k),
v AS (SELECT edition_id, month_start, count(*) AS versions FROM
      (SELECT DISTINCT edition_id, month_start, copies_sold, copies_returned, net_circulation FROM k)
      GROUP BY 1, 2 HAVING count(*) >= 2)
SELECT v.edition_id, v.month_start, CAST(v.versions AS INTEGER) AS versions,
       a.reported_at AS first_reported_at, b.reported_at AS latest_reported_at,
       a.net_circulation AS first_net, b.net_circulation AS latest_net,
       a.copies_sold AS first_sold, b.copies_sold AS latest_sold,
       b.net_circulation - a.net_circulation AS net_change
FROM v JOIN o a ON a.edition_id = v.edition_id AND a.month_start = v.month_start AND a.f = 1
       JOIN o b ON b.edition_id = v.edition_id AND b.month_start = v.month_start AND b.l = 1"""

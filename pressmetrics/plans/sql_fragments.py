"""DuckDB expressions restating the cleaning rules, for the reference SQL of each job.

The reference SQL is an independent statement of what each job returns: it
uses plain joins (including the materialized sales-ad pairs) instead of the
aggregates the Spark jobs use, and rounds half away from zero with exact
integer arithmetic.  Tables are expected as views named like the raw tables.
"""

# Month abbreviations recognised at the start of a month label, January first.
MONTHS = "['jan','feb','mar','apr','may','jun','jul','aug','sep','oct','nov','dec']"
SLASH = "'^([0-9]{4})/([0-9]{1,2})$'"


def month_rule(label: str) -> str:
    t = f"trim({label})"
    pos = f"coalesce(list_position({MONTHS}, lower(substr({t}, 1, 3))), 0)"
    yy = f"right({t}, 2)"
    year = f"TRY_CAST(regexp_extract({t}, {SLASH}, 1) AS INTEGER)"
    month = f"TRY_CAST(regexp_extract({t}, {SLASH}, 2) AS INTEGER)"
    return (f"(CASE WHEN {pos} > 0 AND length({t}) >= 2 AND regexp_matches({yy}, '^[0-9]{{2}}$') "
            f"THEN make_date(2000 + TRY_CAST({yy} AS INTEGER), {pos}, 1) "
            f"WHEN regexp_matches({t}, {SLASH}) AND {month} BETWEEN 1 AND 12 "
            f"THEN make_date({year}, {month}, 1) END)")



def launch_month_rule(label: str) -> str:
    t = f"trim({label})"
    dash = "'^([0-9]{4})-([0-9]{1,2})$'"
    year = f"TRY_CAST(regexp_extract({t}, {dash}, 1) AS INTEGER)"
    month = f"TRY_CAST(regexp_extract({t}, {dash}, 2) AS INTEGER)"
    return (f"coalesce(CASE WHEN regexp_matches({t}, {dash}) AND {month} BETWEEN 1 AND 12 "
            f"THEN make_date({year}, {month}, 1) END, {month_rule(label)})")

def quarter_year(label: str) -> str:
    pos = f"instr({label}, '20')"
    four = f"substr({label}, {pos}, 4)"
    return (f"(CASE WHEN {pos} > 0 AND regexp_matches({four}, '^[0-9]{{4}}$') "
            f"THEN TRY_CAST({four} AS INTEGER) END)")


def quarter_number(label: str) -> str:
    return f"TRY_CAST(nullif(regexp_extract({label}, '(?i)q(?:tr )?([1-4])', 1), '') AS INTEGER)"


def inr(amount: str, currency: str) -> str:
    code = f"upper(trim({currency}))"
    return (f"CAST(CASE WHEN {code} = 'EUR' THEN round({amount} * 103.29, 0) "
            f"WHEN {code} = 'USD' THEN round({amount} * 88.17, 0) ELSE {amount} END "
            f"AS DECIMAL(20,2))")


def clean_id(col: str) -> str:
    return f"nullif(upper(trim({col})), '')"


def clean_text(col: str) -> str:
    return f"nullif(trim({col}), '')"


def blank(col: str) -> str:
    return f"({col} IS NULL OR regexp_matches({col}, '^\\s*$'))"


def round_int(num: str, den: str) -> str:
    """num / den rounded half away from zero to an integer (HUGEINT); NULL when den is 0."""
    n, d = f"CAST({num} AS HUGEINT)", f"CAST({den} AS HUGEINT)"
    return (f"(CASE WHEN {d} = 0 THEN NULL ELSE "
            f"sign({n}) * sign({d}) * ((2 * abs({n}) + abs({d})) // (2 * abs({d}))) END)")


def ratio(num: str, den: str, digits: int, multiplier: int = 1, scale: int = 0) -> str:
    """round(num * multiplier / den, digits) as DOUBLE; num and den exact with ``scale`` decimals."""
    k = 10 ** scale
    n = f"(({num}) * {k} * {multiplier} * {10 ** digits})"
    d = f"(({den}) * {k})"
    return f"CAST({round_int(n, d)} AS DOUBLE) / {10 ** digits}"


def pct_change(cur: str, prev: str, scale: int = 0) -> str:
    return ratio(f"({cur}) - ({prev})", prev, 2, 100, scale)


SALES_CTE = f"""s AS (
  SELECT {clean_text('edition_id')} AS edition_id, {clean_id('city_id')} AS city_id, month,
         copies_sold, copies_returned, net_circulation, reported_at,
         {month_rule('month')} AS month_start
  FROM fact_print_sales),
sales AS (SELECT *, CAST(year(month_start) AS INTEGER) AS year FROM s),
cities AS (SELECT city_id AS dim_id, upper(trim(city)) AS city_name FROM dim_city),
sales_c AS (SELECT sales.*, cities.city_name FROM sales LEFT JOIN cities ON sales.city_id = cities.dim_id)"""

ADS_CTE = f"""ads AS (
  SELECT {clean_text('edition_id')} AS edition_id, {clean_id('ad_category')} AS ad_category,
         quarter, ad_revenue, currency, reported_at,
         {quarter_year('quarter')} AS year, {quarter_number('quarter')} AS quarter_number,
         {inr('ad_revenue', 'currency')} AS ad_revenue_in_inr
  FROM fact_ad_revenue),
ads_c AS (SELECT ads.*, d.standard_ad_category AS category_name
          FROM ads LEFT JOIN dim_ad_category d ON ads.ad_category = d.ad_category_id)"""

READINESS_CTE = f"""r0 AS (SELECT {clean_id('city_id')} AS city_id, {clean_id('quarter')} AS quarter,
         literacy_rate, smartphone_penetration, internet_penetration FROM fact_city_readiness),
readiness AS (SELECT *, {quarter_year('quarter')} AS year, {quarter_number('quarter')} AS quarter_number
              FROM r0)"""

PILOT_CTE = f"""pilot AS (SELECT pilot_id, {clean_id('city_id')} AS city_id, platform, launch_month,
         users_reached, downloads_or_accesses, feedback FROM fact_digital_pilot)"""

CITIES_CTE = "cities AS (SELECT city_id AS dim_id, upper(trim(city)) AS city_name FROM dim_city)"

"""One entry point that rebuilds every cleaned table and report."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pressmetrics.plans import (ad_reports, approximate, cleaning, digital_reports, editions,
                                paired_reports, pilots, print_reports, quality, trends)
from pressmetrics.plans.common import summed_sales
from pressmetrics.sources.sinks import read_back, write_table
from pressmetrics.sources.tables import Tables, table_path

CLEANED = {
    "fact_print_sales": (cleaning.clean_print_sales, ["year"]),
    "fact_ad_revenue": (cleaning.clean_ad_revenue, ["year"]),
    "fact_city_readiness": (cleaning.clean_city_readiness, None),
    "fact_digital_pilot": (cleaning.clean_digital_pilot, None),
}

# Every audit and report that runs with its default parameters.
DEFAULT_JOBS = [
    cleaning.city_lookup,
    quality.missing_print_sales, quality.missing_ad_revenue, quality.missing_readiness,
    quality.missing_pilot, quality.duplicates_print_sales, quality.duplicates_ad_revenue,
    quality.duplicates_readiness_internet, quality.duplicates_readiness_full,
    quality.audit_summary, quality.edition_city_conflicts, quality.net_consistency_check,
    quality.late_sales_rows, quality.restated_sales,
    print_reports.monthly_circulation_drops, print_reports.print_efficiency_leaderboard,
    print_reports.circulation_yoy, print_reports.top_cities, print_reports.print_waste_top,
    print_reports.top_cities_share, print_reports.city_year_circulation,
    print_reports.edition_monthly_change, print_reports.top_editions_per_city,
    print_reports.circulation_rollup, print_reports.state_year_circulation,
    print_reports.edition_return_rate,
    ad_reports.category_concentration, ad_reports.category_growth,
    ad_reports.category_share_by_year, ad_reports.category_yoy_revenue,
    ad_reports.currency_mix_by_year, ad_reports.category_group_share_by_year,
    digital_reports.internet_growth, digital_reports.readiness_engagement_outlier,
    digital_reports.readiness_vs_engagement, digital_reports.relaunch_priority,
    digital_reports.city_readiness_scores, digital_reports.pilot_engagement_by_platform,
    digital_reports.engagement_outliers, digital_reports.readiness_quarterly_change,
    digital_reports.pilot_launch_cohorts, digital_reports.tier_digital_readiness,
    paired_reports.city_revenue_correlation, paired_reports.circulation_roi_top,
    paired_reports.circulation_roi_trend, paired_reports.multi_year_decline,
    paired_reports.multi_year_decline_aligned, paired_reports.city_revenue_correlation_aligned,
    paired_reports.circulation_roi_top_aligned, paired_reports.circulation_roi_trend_aligned,
    paired_reports.city_year_ad_revenue, paired_reports.revenue_cube,
    paired_reports.quarterly_revenue_vs_circulation, paired_reports.city_scorecard,
    paired_reports.ad_coverage_gaps, paired_reports.city_category_revenue_change,
    approximate.approx_distinct_editions, approximate.approx_net_quantiles,
    approximate.approx_revenue_quantiles, approximate.review_sample,
    ad_reports.ad_amount_outliers, editions.edition_register, editions.print_run_plan,
    editions.circulation_change_drivers, editions.circulation_revisions, digital_reports.platform_matchups,
    pilots.pilot_feedback_topics, pilots.expected_engagement,
    trends.city_trend_slope, trends.net_circulation_forecast, trends.city_segments,
]

REPORTS_AT_ONCE = 6

# Reports that only sum sales read them summed once: per edition, city and month, or per city and month.
PER_EDITION = [
    print_reports.city_year_circulation, print_reports.edition_monthly_change,
    print_reports.top_editions_per_city, print_reports.edition_return_rate,
]
PER_CITY = [
    print_reports.monthly_circulation_drops, print_reports.print_efficiency_leaderboard,
    print_reports.circulation_yoy, print_reports.top_cities, print_reports.print_waste_top,
    print_reports.print_waste_yoy, print_reports.top_cities_share, print_reports.circulation_rollup,
    print_reports.state_year_circulation, trends.city_trend_slope, trends.net_circulation_forecast,
]


def refresh_reports(spark: SparkSession, source, target: str, cities: list[str] | None = None,
                    only: list[str] | None = None) -> DataFrame:
    """Clean all raw tables, run every audit and report and write each to its own folder.

    Cleaned tables go to ``<target>/cleaned/<table>.parquet`` (facts partitioned by year), results to
    ``<target>/reports/<job>``.  Print reports read sales summed once per edition and month or per
    city and month, ``<target>/cleaned/sales_per_edition.parquet`` and ``sales_per_city.parquet``;
    other reports read the cleaned tables.  With ``cities`` the city-listing reports run for
    those cities too; with ``only`` just the reports of these names run.  Returns one row per
    written output: ``output``, ``path`` and ``rows``, counted from what was written.
    """
    raw = Tables.of(spark, source)
    written: list[tuple[str, str]] = []

    def store(name: str, df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
        write_table(df, path, partition_by)
        written.append((name, path))

    for table, (job, partition_by) in CLEANED.items():
        store(f"cleaned_{table}", job(spark, raw), table_path(f"{target}/cleaned", table), partition_by)
    # Reports read the stored cleaned facts (year filters prune partitions) and
    # the raw dimensions; the audits and the review sample show the raw facts.
    cleaned = Tables(spark, f"{target}/cleaned", cleaned=True, overrides={
        name: raw.get(name) for name in ("dim_city", "dim_ad_category", "dim_feedback_term")})
    sums, summed = {}, cleaned.sales
    for level, keys in (("edition", ["edition_id", "city_id"]), ("city", ["city_id"])):
        path = table_path(f"{target}/cleaned", f"sales_per_{level}")
        store(f"sales_per_{level}", summed_sales(summed, keys), path, ["year"])
        summed = read_back(summed, path)
        sums[level] = cleaned.with_table("fact_print_sales", summed)

    def tables_for(job) -> Tables:
        if job in PER_EDITION:
            return sums["edition"]
        if job in PER_CITY:
            return sums["city"]
        shows_raw = job.__module__ == quality.__name__ or job in (cleaning.city_lookup, approximate.review_sample)
        return raw if shows_raw else cleaned

    jobs = [(job, []) for job in DEFAULT_JOBS]
    if cities:
        jobs += [(job, [cities]) for job in (print_reports.city_monthly_detail, print_reports.print_waste_yoy)]
    jobs = [(job, parameters) for job, parameters in jobs if only is None or job.__name__ in only]

    def report(job, parameters) -> tuple[str, str]:
        path = f"{target}/reports/{job.__name__}"
        return job.__name__, write_table(job(spark, tables_for(job), *parameters), path)

    # Reports don't need each other: while one is planned or ends with few tasks, others use the free cores.
    with ThreadPoolExecutor(REPORTS_AT_ONCE) as pool:
        written += [done.result() for done in [pool.submit(inheritable_thread_target(spark)(report), *job) for job in jobs]]
    counts = [spark.read.parquet(path).agg(F.count(F.lit(1)).alias("rows"))
                   .select(F.lit(name).alias("output"), F.lit(path).alias("path"), "rows")
              for name, path in written]
    return reduce(DataFrame.unionByName, counts)

"""Digital readiness and pilot engagement reports.

Readiness is the equal-weight mean of a city's literacy, smartphone and
internet rates; engagement is downloads per user reached, in percent, as a
ratio of the rounded means.  Several reports pair each readiness row with
every pilot row of the same city id; the pair means are computed from per-id
sums and counts weighted by the other table's row count, which equals the
mean over the materialized pairs without building them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pressmetrics.functions.labels import launch_month_start
from pressmetrics.functions.numeric import (composite_score, pct_change, ratio,
                                            ratio_of_means, rounded, rounded_mean)
from pressmetrics.operators.cities import attach_city_name
from pressmetrics.operators.ranking import attach_position, top_k
from pressmetrics.operators.series import previous
from pressmetrics.operators.stats import flag_outliers
from pressmetrics.plans.common import cleaned_pilot, cleaned_readiness, cleaned_sales
from pressmetrics.sources.tables import Tables

RATES = [("internet", "internet_penetration"), ("literacy", "literacy_rate"),
         ("smartphone", "smartphone_penetration")]


def _r2_mean(total: Column, count: Column, scale: int) -> Column:
    """Mean rounded to 2 places half away from zero, as an exact decimal."""
    return rounded_mean(total, count, scale)


def _engagement(downloads_mean: Column, users_mean: Column) -> Column:
    """Unrounded downloads per user in percent from rounded means (NULL when users is 0)."""
    return ratio_of_means(downloads_mean, users_mean)


def _readiness(i: Column, l: Column, s: Column) -> Column:
    """Unrounded equal-weight mean of three rounded rates (NULL if any is NULL)."""
    return composite_score([i, l, s])


def _readiness_per_id(readiness: DataFrame) -> DataFrame:
    aggs = [F.count(F.lit(1)).alias("_r")]
    for short, col in RATES:
        aggs += [F.sum(col).alias(f"_s_{short}"), F.count(col).alias(f"_c_{short}")]
    return readiness.groupBy("city_id").agg(*aggs)


def _pilot_per_id(pilot: DataFrame) -> DataFrame:
    return pilot.groupBy("city_id").agg(
        F.count(F.lit(1)).alias("_p"),
        F.sum("users_reached").alias("_s_users"), F.count("users_reached").alias("_c_users"),
        F.sum("downloads_or_accesses").alias("_s_downloads"),
        F.count("downloads_or_accesses").alias("_c_downloads"))


def paired_scores(t: Tables, readiness: DataFrame) -> DataFrame:
    """Per report city over readiness-pilot pairs: rounded means and both scores.

    Each readiness row pairs with every pilot row of its id, or with one NULL
    pilot row.  Output: ``city_name``, ``engagement`` and ``readiness``
    (unrounded, from rounded means) and their rounded forms
    ``engagement_r2`` and ``readiness_r2``.
    """
    pilot = cleaned_pilot(t.pilot)
    joined = _readiness_per_id(readiness).join(_pilot_per_id(pilot), "city_id", "left")
    weight_pilot = F.coalesce(F.col("_p"), F.lit(1))  # pilot rows each readiness row meets
    weight_readiness = F.col("_r")                   # readiness rows each pilot row meets
    weighted = [F.col("city_id")]
    for short, _ in RATES:
        weighted += [(weight_pilot * F.col(f"_s_{short}")).alias(f"_s_{short}"),
                     (weight_pilot * F.col(f"_c_{short}")).alias(f"_c_{short}")]
    for short in ("users", "downloads"):
        weighted += [(weight_readiness * F.col(f"_s_{short}")).alias(f"_s_{short}"),
                     (weight_readiness * F.col(f"_c_{short}")).alias(f"_c_{short}")]
    named = attach_city_name(joined.select(*weighted), t.dim_city, id_col="city_id")
    sums = [c for c in named.columns if c.startswith("_")]
    per_city = named.groupBy("city_name").agg(*[F.sum(c).alias(c) for c in sums])
    means = {short: _r2_mean(F.col(f"_s_{short}"), F.col(f"_c_{short}"), 2) for short, _ in RATES}
    users = _r2_mean(F.col("_s_users"), F.col("_c_users"), 0)
    downloads = _r2_mean(F.col("_s_downloads"), F.col("_c_downloads"), 0)
    scored = per_city.select(
        "city_name",
        _engagement(downloads, users).alias("engagement"),
        _readiness(means["internet"], means["literacy"], means["smartphone"]).alias("readiness"))
    return scored.withColumn("engagement_r2", rounded(F.col("engagement"), 2)) \
                 .withColumn("readiness_r2", rounded(F.col("readiness"), 2))


def _with_ranks(chosen: DataFrame, scores: DataFrame) -> DataFrame:
    """Adds where the chosen cities stand among all, by least engagement and by most readiness."""
    least_engaged = F.struct("engagement", "city_name")
    readiest = F.struct(F.col("readiness").isNull(), -F.col("readiness"), "city_name")
    chosen = attach_position(chosen, scores, least_engaged, "engagement_rank_asc")
    return attach_position(chosen, scores, readiest, "readiness_rank_desc")


def readiness_engagement_outlier(spark: SparkSession, source, year: int = 2021, bottom: int = 3,
                                 z: float = 2.5) -> DataFrame:
    """Among the ``bottom`` least engaged cities of one year, the readiest one, with an
    engagement outlier flag computed against all cities."""
    t = Tables.of(spark, source)
    readiness = cleaned_readiness(t.readiness).filter(F.col("quarter").startswith(str(year)))
    flagged = flag_outliers(paired_scores(t, readiness), "engagement_r2", z, z_out=None)
    least = top_k(flagged, [F.col("engagement").asc_nulls_first(), F.col("city_name").asc_nulls_first()],
                  bottom)
    chosen = top_k(least, [F.col("readiness").desc_nulls_last(), F.col("city_name").asc_nulls_first()], 1)
    return _with_ranks(chosen, flagged).select(
        "city_name",
        F.col("readiness_r2").alias(f"readiness_score_{year}"),
        F.col("engagement_r2").alias(f"engagement_metric_{year}"),
        "engagement_rank_asc", "readiness_rank_desc", "is_outlier")


def readiness_vs_engagement(spark: SparkSession, source, k: int = 5) -> DataFrame:
    """Cities with high readiness but low engagement over all quarters; first k."""
    t = Tables.of(spark, source)
    scores = paired_scores(t, cleaned_readiness(t.readiness))
    best = top_k(scores, [F.col("readiness_r2").desc_nulls_last(),
                          F.col("engagement_r2").asc_nulls_first(),
                          F.col("city_name").asc_nulls_first()], k)
    return _with_ranks(best, scores).orderBy(
        F.col("readiness_r2").desc_nulls_last(), F.col("engagement_r2").asc_nulls_first(),
        F.col("city_name").asc_nulls_first()).select(
        "city_name", F.col("readiness_r2").alias("digital_readiness"),
        F.col("engagement_r2").alias("pilot_engagement"), "engagement_rank_asc", "readiness_rank_desc")


def _id_scores(t: Tables) -> DataFrame:
    """Per normalized city id: rounded readiness and engagement over its own rows."""
    readiness = _readiness_per_id(cleaned_readiness(t.readiness))
    pilot = _pilot_per_id(cleaned_pilot(t.pilot))
    means = {short: _r2_mean(F.col(f"_s_{short}"), F.col(f"_c_{short}"), 2) for short, _ in RATES}
    r = readiness.select("city_id", rounded(_readiness(means["internet"], means["literacy"],
                                                        means["smartphone"]), 2)
                         .alias("digital_readiness"))
    users = _r2_mean(F.col("_s_users"), F.col("_c_users"), 0)
    downloads = _r2_mean(F.col("_s_downloads"), F.col("_c_downloads"), 0)
    p = pilot.select("city_id", rounded(_engagement(downloads, users), 2).alias("pilot_engagement"))
    return r.join(p, "city_id", "full")


def relaunch_priority(spark: SparkSession, source, start: int = 2019, end: int = 2024,
                      k: int = 3) -> DataFrame:
    """The k known cities to relaunch first, by pilot engagement then readiness, with a
    flag for printing fewer copies in ``end`` than in ``start``."""
    from pressmetrics.plans.common import cleaned_sales

    t = Tables.of(spark, source)
    sales = cleaned_sales(t.sales).filter(F.col("year").isin(start, end))
    printed = sales.groupBy("city_id").agg(
        *[(F.sum(F.when(F.col("year") == y, F.col("copies_sold")))
           + F.sum(F.when(F.col("year") == y, F.col("copies_returned")))).alias(f"_printed_{y}")
          for y in (start, end)],
        F.count(F.lit(1)).alias("_rows"))
    cities = attach_city_name(printed, t.dim_city, id_col="city_id", known_col="_known") \
        .filter(F.col("_known"))
    scored = cities.join(_id_scores(t), "city_id", "left")
    decline = F.when(F.col(f"_printed_{start}") > F.col(f"_printed_{end}"), "Yes").otherwise("No")
    best = top_k(scored, [F.col("pilot_engagement").desc_nulls_last(),
                          F.col("digital_readiness").desc_nulls_last(),
                          F.col("city_name").asc(), F.col("city_id").asc()], k)
    return best.select(F.col("city_name").alias("city"), "digital_readiness",
                       "pilot_engagement", decline.alias("print_decline"))


def internet_growth(spark: SparkSession, source, start: str = "2021-Q1", end: str = "2021-Q4",
                    k: int = 1) -> DataFrame:
    """Cities ranked by the change of their largest internet penetration between two
    quarters; first k."""
    t = Tables.of(spark, source)
    readiness = cleaned_readiness(t.readiness)
    s_label, e_label = start.strip().upper(), end.strip().upper()
    rate = F.col("internet_penetration")
    per_id = readiness.groupBy("city_id").agg(
        F.max(F.when(F.col("quarter") == s_label, rate)).alias("_start"),
        F.max(F.when(F.col("quarter") == e_label, rate)).alias("_end"))
    named = attach_city_name(per_id, t.dim_city, id_col="city_id")
    per_city = named.groupBy("city_name").agg(F.max("_start").alias("_start"),
                                              F.max("_end").alias("_end"))
    scored = per_city.withColumn("_delta", F.round(F.col("_end") - F.col("_start"), 2))
    best = top_k(scored, [F.col("_delta").desc_nulls_last(), F.col("city_name").asc_nulls_first()], k)

    def suffix(label: str) -> str:
        year, quarter = label.split("-")
        return f"{quarter.lower()}_{year}"

    return best.select("city_name",
                       F.col("_start").cast("double").alias(f"internet_rate_{suffix(s_label)}"),
                       F.col("_end").cast("double").alias(f"internet_rate_{suffix(e_label)}"),
                       F.col("_delta").cast("double").alias("delta_internet_rate"))


def city_readiness_scores(spark: SparkSession, source) -> DataFrame:
    """Yearly rounded mean rates per city and their equal-weight composite."""
    t = Tables.of(spark, source)
    readiness = cleaned_readiness(t.readiness).filter(F.col("year").isNotNull())
    aggs = []
    for short, col in RATES:
        aggs += [F.sum(col).alias(f"_s_{short}"), F.count(col).alias(f"_c_{short}")]
    per_id = readiness.groupBy("city_id", "year", "quarter_number").agg(*aggs)
    named = attach_city_name(per_id, t.dim_city, id_col="city_id")
    sums = [c for c in named.columns if c.startswith("_")]
    per_city = named.groupBy("city_name", "year").agg(
        *[F.sum(c).alias(c) for c in sums],
        F.countDistinct("quarter_number").alias("quarters_reported"))
    means = {short: _r2_mean(F.col(f"_s_{short}"), F.col(f"_c_{short}"), 2) for short, _ in RATES}
    return per_city.select(
        "city_name", "year",
        rounded(means["literacy"], 2).alias("literacy_rate"),
        rounded(means["smartphone"], 2).alias("smartphone_penetration"),
        rounded(means["internet"], 2).alias("internet_penetration"),
        rounded(_readiness(means["internet"], means["literacy"], means["smartphone"]), 2)
        .alias("readiness_score"),
        F.col("quarters_reported").cast("long"))


def engagement_of_sums(df: DataFrame) -> Column:
    users = _r2_mean(F.col("_s_users"), F.col("_c_users"), 0)
    downloads = _r2_mean(F.col("_s_downloads"), F.col("_c_downloads"), 0)
    return rounded(_engagement(downloads, users), 2)


def pilot_engagement_by_platform(spark: SparkSession, source) -> DataFrame:
    """Pilot runs, reach, downloads and engagement per city and delivery platform."""
    t = Tables.of(spark, source)
    pilot = cleaned_pilot(t.pilot).withColumn("platform", F.lower(F.trim("platform")))
    per_id = pilot.groupBy("city_id", "platform").agg(
        F.count(F.lit(1)).alias("_n"),
        F.sum("users_reached").alias("_s_users"), F.count("users_reached").alias("_c_users"),
        F.sum("downloads_or_accesses").alias("_s_downloads"),
        F.count("downloads_or_accesses").alias("_c_downloads"))
    named = attach_city_name(per_id, t.dim_city, id_col="city_id")
    sums = [c for c in named.columns if c.startswith("_")]
    per_city = named.groupBy("city_name", "platform").agg(*[F.sum(c).alias(c) for c in sums])
    return per_city.select("city_name", "platform", F.col("_n").alias("pilots"),
                           F.col("_s_users").alias("users_reached"),
                           F.col("_s_downloads").alias("downloads_or_accesses"),
                           engagement_of_sums(per_city).alias("engagement"))


def platform_matchups(spark: SparkSession, source) -> DataFrame:
    """Each two delivery platforms compared within the cities that tried both.

    A city counts once, whatever its size.  Per city there is one row for each platform, so the
    join on the city stays small.
    """
    known = pilot_engagement_by_platform(spark, source).filter(
        "engagement is not null and city_name is not null and platform <> ''").select(
        "city_name", "platform", F.col("engagement").cast("decimal(24,2)").alias("engagement"))
    other = known.toDF("city_name", "other_platform", "_other")
    pairs = known.join(other, "city_name").filter("platform <> other_platform")
    ahead = F.col("engagement") - F.col("_other")
    return pairs.groupBy("platform", "other_platform").agg(
        F.count(F.lit(1)).alias("cities"), F.count_if(ahead > 0).alias("wins"), F.count_if(ahead < 0).alias("losses"),
        ratio(F.sum(ahead), F.count(F.lit(1)), 2, num_scale=2).alias("mean_difference"))


def engagement_outliers(spark: SparkSession, source, z: float = 2.5) -> DataFrame:
    """Every city's all-time pilot engagement with its z-score and outlier flag."""
    t = Tables.of(spark, source)
    per_id = _pilot_per_id(cleaned_pilot(t.pilot))
    named = attach_city_name(per_id, t.dim_city, id_col="city_id")
    sums = [c for c in named.columns if c.startswith("_")]
    per_city = named.groupBy("city_name").agg(*[F.sum(c).alias(c) for c in sums])
    scored = per_city.select("city_name", engagement_of_sums(per_city).alias("engagement"))
    return flag_outliers(scored, "engagement", z).select("city_name", "engagement", "z_score",
                                                         "is_outlier")


def readiness_quarterly_change(spark: SparkSession, source) -> DataFrame:
    """Quarter-over-quarter change of rounded internet and smartphone penetration per city."""
    t = Tables.of(spark, source)
    readiness = cleaned_readiness(t.readiness).filter(
        F.col("year").isNotNull() & F.col("quarter_number").isNotNull())
    keys = ["year", "quarter_number"]
    per_id = readiness.groupBy("city_id", *keys).agg(
        F.sum("internet_penetration").alias("_s_i"), F.count("internet_penetration").alias("_c_i"),
        F.sum("smartphone_penetration").alias("_s_s"),
        F.count("smartphone_penetration").alias("_c_s"))
    named = attach_city_name(per_id, t.dim_city, id_col="city_id")
    per_city = named.groupBy("city_name", *keys).agg(
        *[F.sum(c).alias(c) for c in ("_s_i", "_c_i", "_s_s", "_c_s")])
    means = per_city.select("city_name", *keys,
                            _r2_mean(F.col("_s_i"), F.col("_c_i"), 2).alias("_i"),
                            _r2_mean(F.col("_s_s"), F.col("_c_s"), 2).alias("_s"))
    order = ["year", "quarter_number"]
    return means.select(
        "city_name", *keys,
        F.col("_i").cast("double").alias("internet_penetration"),
        F.col("_s").cast("double").alias("smartphone_penetration"),
        (F.col("_i") - previous("_i", ["city_name"], order)).cast("double").alias("internet_change"),
        (F.col("_s") - previous("_s", ["city_name"], order)).cast("double")
        .alias("smartphone_change"))


def pilot_launch_cohorts(spark: SparkSession, source) -> DataFrame:
    """Pilot runs, reach and engagement per launch-month cohort and platform.

    Pilots are grouped by the month they launched (``launch_month`` as
    ``yyyy-MM``, NULL when the label names no single month) and by trimmed,
    lower-case platform, to see whether later launches engaged better.
    Engagement is the pilot rule: downloads per user reached in percent, as
    a ratio of the rounded means.  The grouping aggregates map-side, so a
    crowded cohort reaches the shuffle as one partial row per task.
    """
    t = Tables.of(spark, source)
    pilot = t.pilot.select(
        F.date_format(launch_month_start("launch_month"), "yyyy-MM").alias("launch_month"),
        F.lower(F.trim("platform")).alias("platform"), "users_reached", "downloads_or_accesses")
    per_cohort = pilot.groupBy("launch_month", "platform").agg(
        F.count(F.lit(1)).alias("_n"),
        F.sum("users_reached").alias("_s_users"), F.count("users_reached").alias("_c_users"),
        F.sum("downloads_or_accesses").alias("_s_downloads"),
        F.count("downloads_or_accesses").alias("_c_downloads"))
    return per_cohort.select("launch_month", "platform", F.col("_n").alias("pilots"),
                             F.col("_s_users").alias("users_reached"),
                             F.col("_s_downloads").alias("downloads_or_accesses"),
                             engagement_of_sums(per_cohort).alias("engagement"))


def tier_digital_readiness(spark: SparkSession, source, start: int = 2019,
                           end: int = 2024) -> DataFrame:
    """Readiness, pilot engagement and print decline per city tier.

    A city id's tier is its ``dim_city`` tier, trimmed; cities without a tier
    and ids with no ``dim_city`` row share the NULL tier.  ``cities`` counts
    the tier's ``dim_city`` ids.  ``readiness`` is the mean over readiness
    rows with all three rates of their equal-weight mean, rounded to 2
    places.  ``engagement`` follows the pilot rule over the tier's pilot
    rows.  ``net_change_pct`` compares the tier's net circulation in ``end``
    with ``start``; it is NULL unless both years have sales rows.

    Each table is reduced to sums and counts per city id, the pieces are
    stacked, and only then joined to the tiers and grouped, so the join sees
    one row per id and table.
    """
    t = Tables.of(spark, source)
    dim = t.dim_city.select(F.col("city_id").alias("_dim_city_id"),
                            F.trim(F.col("tier")).alias("tier"))
    ids = t.dim_city.select("city_id", F.lit(1).alias("_cities"))
    rates = ["literacy_rate", "smartphone_penetration", "internet_penetration"]
    readiness = (cleaned_readiness(t.readiness)
                 .filter(F.col(rates[0]).isNotNull() & F.col(rates[1]).isNotNull()
                         & F.col(rates[2]).isNotNull())
                 .groupBy("city_id").agg(F.sum(F.col(rates[0]) + F.col(rates[1]) + F.col(rates[2]))
                                         .alias("_s_ready"), F.count(F.lit(1)).alias("_c_ready")))
    pilot = cleaned_pilot(t.pilot).groupBy("city_id").agg(
        F.count(F.lit(1)).alias("_n"),
        F.sum("users_reached").alias("_s_users"), F.count("users_reached").alias("_c_users"),
        F.sum("downloads_or_accesses").alias("_s_downloads"),
        F.count("downloads_or_accesses").alias("_c_downloads"))
    net = F.col("net_circulation")
    sales = cleaned_sales(t.sales).groupBy("city_id").agg(
        F.sum(F.when(F.col("year") == start, net)).alias("_net_start"),
        F.sum(F.when(F.col("year") == end, net)).alias("_net_end"),
        F.count(F.when(F.col("year") == start, F.lit(1))).alias("_rows_start"),
        F.count(F.when(F.col("year") == end, F.lit(1))).alias("_rows_end"))
    stacked = (ids.unionByName(readiness, allowMissingColumns=True)
                  .unionByName(pilot, allowMissingColumns=True)
                  .unionByName(sales, allowMissingColumns=True))
    tiered = stacked.join(dim, stacked["city_id"] == dim["_dim_city_id"], "left")
    sums = [c for c in stacked.columns if c.startswith("_")]
    per_tier = tiered.groupBy("tier").agg(*[F.sum(c).alias(c) for c in sums])
    both = (F.col("_rows_start") > 0) & (F.col("_rows_end") > 0)
    return per_tier.select(
        "tier", F.coalesce(F.col("_cities"), F.lit(0)).cast("bigint").alias("cities"),
        ratio(F.col("_s_ready"), F.col("_c_ready") * 3, 2, 1, 2, 0).alias("readiness"),
        F.coalesce(F.col("_n"), F.lit(0)).cast("bigint").alias("pilots"),
        engagement_of_sums(per_tier).alias("engagement"),
        F.col("_net_start").alias("net_start"), F.col("_net_end").alias("net_end"),
        F.when(both, pct_change(F.col("_net_end"), F.col("_net_start"))).alias("net_change_pct"))

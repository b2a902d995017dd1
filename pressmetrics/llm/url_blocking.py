"""URL filtering in which a block decision also reaches the aliases of a page.

Redirects and canonical links say that two URLs are the same page.  Their connected
components are the classes of aliases, and a decision made for one URL holds for its class,
unless a rule allows a URL by name.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pressmetrics.llm.components import connected_components

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

# (verdict, host, path prefix)
RULES = (
    ("allow", "org", "/"),
    ("block", "example.org", "/es/"),
    ("block", "example.org", "/en/1"),
    ("allow", "com", "/fr/"),
    ("block", "com", "/de/"),
)


def url_host(url: Column) -> Column:
    """What stands after the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z lower-cased."""
    return F.translate(F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1), UPPER, LOWER)


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def matching_rule(host: Column, path: Column, rules: tuple[tuple[str, str, str], ...]) -> Column:
    """The longest fitting rule as a struct of ``rule`` and ``verdict``, or null.

    A rule fits its host and all subdomains where the path starts with the rule's path.
    """
    listed = F.array(*[F.struct(F.lit(at).alias("host"), F.lit(prefix).alias("path"), F.lit(at + prefix).alias("rule"),
                                F.lit(verdict).alias("verdict")) for verdict, at, prefix in sorted(rules, key=lambda r: len(r[1] + r[2]))])
    fitting = F.filter(listed, lambda r: F.endswith(F.concat(F.lit("."), host), F.concat(F.lit("."), r["host"])) & F.startswith(path, r["path"]))
    return F.try_element_at(fitting, F.lit(-1))


def normal_url(url: Column) -> Column:
    """The URL without what never changes the page: scheme, ``www.``, fragment, tracking parameters, last slash."""
    tracking = r"(^|&)(utm_[^&=]*|ref|gclid|fbclid)(=[^&]*)?(?=&|$)"
    query = F.regexp_replace(F.regexp_extract(url, r"(?s)^[^?#]*\?([^#]*)", 1), tracking, "")
    site = F.regexp_replace(url_host(url), r"^www\.", "")
    return F.rtrim(F.concat(site, F.regexp_replace(url_path(url), "/$", ""), F.lit("?"), F.ltrim(query, F.lit("&"))), F.lit("?"))


def declared_aliases(pages: DataFrame) -> DataFrame:
    """(url, alias) for every canonical link and every redirect that a page declares in its HTML."""
    tag = F.explode(F.regexp_extract_all("html", F.lit(r"(?is)<(?:link|meta)\b[^>]*>"), F.lit(0)))
    canonical = F.regexp_extract("tag", r"""(?is)\bhref\s*=\s*["']?\s*([^"'\s>]+)""", 1)
    refresh = F.regexp_extract("tag", r"""(?is)\bcontent\s*=\s*["']?\s*[\d.]+\s*[;,]\s*url\s*=\s*["']?([^"'\s>]+)""", 1)
    found = (pages.where("url is not null").select("url", tag.alias("tag")).select("url", F.when(
        F.col("tag").rlike(r"""(?i)\brel\s*=\s*["']?canonical\b"""), canonical).when(
        F.col("tag").rlike(r"""(?i)\bhttp-equiv\s*=\s*["']?refresh\b"""), refresh).alias("to")).where("to <> ''"))
    scheme, site = F.regexp_extract("url", r"^([^:/?#]*:)", 1), F.regexp_extract("url", r"(?s)^(.*?://[^/?#]*)", 1)
    absolute = (F.when(F.col("to").contains("://"), F.col("to")).when(F.col("to").startswith("//"), F.concat(scheme, "to"))
                .when(F.col("to").startswith("/"), F.concat(site, "to"))
                .otherwise(F.concat(site, F.regexp_replace(url_path(F.col("url")), "[^/]*$", ""), "to")))
    return found.select("url", absolute.alias("alias"))


def url_verdicts(pages: DataFrame, rules: tuple[tuple[str, str, str], ...] = RULES, aliases: DataFrame | None = None) -> DataFrame:
    """Allow or block every page.

    ``pages`` has ``page_id`` (long), ``url`` and ``html``.  ``aliases`` may add known
    redirects as ``url`` and ``alias``.  Returns ``page_id``, ``host``, ``path``, ``rule``
    (host and path of the rule that fits, or null) and ``verdict``.

    A page that a rule fits has the rule's verdict.  Any other page takes that of its
    aliases: allowed if a rule allows one of them, else blocked if a rule blocks one, else
    allowed.  URLs are aliases when a redirect, a canonical link or the same normal form
    connects them, over any number of steps; a URL that only occurs as a target counts too.
    A null URL, or one without ``://``, has an empty host and path, no rule and no aliases.
    """
    declared = declared_aliases(pages)
    if aliases is not None:
        declared = declared.union(aliases.select("url", "alias")).where("url is not null and alias is not null")
    node = lambda name: F.xxhash64(normal_url(F.col(name)))
    groups = connected_components(declared.select(node("url").alias("a"), node("alias").alias("b")))

    def judged(df: DataFrame) -> DataFrame:
        return df.withColumn("found", matching_rule(F.col("host"), F.col("path"), rules))

    parts = pages.select("page_id", "url", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"))
    own = judged(parts).withColumn("id", F.when(F.col("url").contains("://"), node("url")))
    ruled = own.select("id", "found.verdict").union(judged(declared.select(
        node("alias").alias("id"), url_host(F.col("alias")).alias("host"), url_path(F.col("alias")).alias("path"))).select("id", "found.verdict"))
    # Pages of one normal form are one node, also without any declared link.
    by_class = (ruled.where("id is not null and verdict is not null").distinct().join(groups, "id", "left")
                .groupBy(F.coalesce("component_id", "id").alias("component")).agg(F.min("verdict").alias("passed_on")))
    placed = own.join(groups, "id", "left").withColumn("component", F.coalesce("component_id", "id"))
    return placed.join(by_class, "component", "left").select(
        "page_id", "host", "path", F.col("found.rule").alias("rule"),
        F.coalesce("found.verdict", "passed_on", F.lit("allow")).alias("verdict"))

"""URL filtering that follows redirects and canonical links.

Explicit allow and block rules name a host and a path prefix. A page that no
rule fits takes the decision of its aliases: the addresses joined to it by
redirects, canonical links or trivial rewrites of the address. Aliases are the
connected components of that graph; a component with a blocked member and no
explicitly allowed one is blocked. Everything runs as DataFrame operations.
"""

from __future__ import annotations

from collections.abc import Sequence
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from boxstar.session import materialize
from boxstar.sources.tables import read_table

#: (verdict, rule): the rule is a host, which includes its subdomains, and a path prefix.
RULES = [
    ("allow", "org/"),
    ("block", "example.org/es/"),
    ("block", "example.org/en/1"),
    ("allow", "com/fr/"),
    ("block", "com/de/"),
]


def host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/ ? #``, A-Z lower-cased; else empty."""
    found = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(found, ascii_uppercase, ascii_lowercase), F.lit(""))


def path(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(url_host: Column, url_path: Column, rules: Sequence[tuple[str, str]]) -> Column:
    """Struct ``(verdict, rule)`` of the longest rule that fits, allow before block; else null."""
    first_fit = F.lit(None).cast("struct<verdict:string,rule:string>")
    for verdict, rule in sorted(rules, key=lambda r: (len(r[1]), r[0] == "allow")):
        rule_host, slash, rest = rule.partition("/")
        fits = (((url_host == rule_host) | url_host.endswith(f".{rule_host}"))
                & url_path.startswith(slash + rest))
        first_fit = F.when(fits, F.struct(F.lit(verdict).alias("verdict"), F.lit(rule).alias("rule"))).otherwise(first_fit)
    return first_fit


def address(url: Column) -> Column:
    """One spelling for addresses that servers redirect to each other.

    Drops the scheme, ``www.``, the fragment, ``utm_`` parameters and a final
    slash. Null if the url has no host: such urls have nothing in common.
    """
    query = F.regexp_extract(url, r"(?s)^[^?#]*\?([^#]*)", 1)
    kept = F.array_join(F.filter(F.split(query, "&"), lambda p: (p != "") & ~p.startswith("utm_")), "&")
    return F.when(host(url) != "", F.concat(
        F.regexp_replace(host(url), r"^www\.", ""), F.regexp_replace(path(url), "/$", ""),
        F.when(kept != "", F.concat(F.lit("?"), kept)).otherwise("")))


def declared(tag: str, attribute: str, value: str) -> str:
    """A pattern for the first ``tag`` whose ``attribute`` has ``value`` among its words."""
    words = rf"""(?:"(?:[^"<>]*\s)?{value}(?:\s[^"<>]*)?"|'(?:[^'<>]*\s)?{value}(?:\s[^'<>]*)?'|{value}(?=[\s/>]))"""
    return rf"(?i)<{tag}\b[^<>]*\s{attribute}\s*=\s*{words}[^<>]*>"


def page_links(pages: DataFrame) -> DataFrame:
    """``(from_url, to_url)``: the first canonical link and the first immediate
    redirect that each page's HTML declares outside comments, resolved against the page's url."""
    html = F.regexp_replace("html", r"(?s)<!--.*?(?:-->|\z)", "")
    canonical = F.regexp_extract(F.regexp_extract(html, declared("link", "rel", "canonical"), 0),
                                 r"""(?i)\shref\s*=\s*["']?([^"'\s>]+)""", 1)
    refresh = F.regexp_extract(F.regexp_extract(html, declared("meta", "http-equiv", "refresh"), 0),
                               r"""(?i)\burl\s*=\s*["']?([^"'\s>]+)""", 1)
    to = F.replace(F.col("to"), F.lit("&amp;"), F.lit("&"))
    site = F.regexp_extract("url", r"(?s)^.*?://[^/?#]*", 0)
    folder = F.concat(site, F.regexp_replace(path(F.col("url")), "[^/]*$", ""))
    return (pages.select("url", F.explode(F.array(canonical, refresh)).alias("to"))
            .where("url IS NOT NULL AND to <> ''")
            .select(F.col("url").alias("from_url"),
                    F.when(to.contains("://"), to)
                    .when(to.startswith("//"), F.concat(F.regexp_extract("url", r"(?s)^.*?:", 0), to))
                    .when(to.startswith("/"), F.concat(site, to))
                    .otherwise(F.concat(folder, to)).alias("to_url")))


def alias_groups(links: DataFrame) -> DataFrame:
    """``(address, alias)``: every linked address and the smallest one that it is joined to.

    ``links`` has the columns ``a`` and ``b``. Two steps take turns until nothing
    changes. In the first, each address hands its larger neighbours to its
    smallest one; in the second, its smaller neighbours and itself. Every group
    becomes a star around its smallest address, in few rounds however long its
    chains of redirects are. An address with many links is a few rows in each
    task before the shuffle that finds its smallest neighbour.
    """
    def smallest(edges: DataFrame) -> DataFrame:
        return edges.groupBy("a").agg(F.min("b").alias("low"))

    def state(edges: DataFrame) -> tuple:
        return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())

    edges = materialize(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                        .distinct(), "aliases")
    before, now = None, state(edges)
    while now[0] and now != before:
        both = edges.union(edges.select("b", "a"))
        low = both.groupBy("a").agg(F.min(F.least("a", "b")).alias("low"))
        handed = materialize(both.where("b > a").join(low, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
                             .where("a <> b").distinct(), "aliases")
        low = smallest(handed)
        edges = materialize(handed.join(low, "a").select(F.explode(F.array("a", "b")).alias("a"), F.col("low").alias("b"))
                            .where("a <> b").distinct(), "aliases")
        before, now = now, state(edges)
    return edges.union(edges.select("b", "b").distinct()).toDF("address", "alias")


def filter_urls(pages: DataFrame, links: DataFrame, rules: Sequence[tuple[str, str]]) -> DataFrame:
    """``(page_id, host, path, rule, verdict)`` for every row of ``pages``.

    ``links`` has columns ``from_url`` and ``to_url``, in any direction. A rule
    that fits the page decides; otherwise the page is blocked if one of its
    aliases is blocked by a rule and none is allowed by one. A url without a host
    has no aliases and is allowed. Repeated rows are judged alike, other columns of
    ``pages`` are ignored.
    """
    rule = matching_rule(F.col("host"), F.col("path"), rules)
    judged = lambda df: (df.withColumns({"host": host(F.col("url")), "path": path(F.col("url")),
                                         "address": address(F.col("url"))}).withColumn("found", rule))
    own = judged(pages.select("page_id", "url"))
    ends = links.select(F.explode(F.array("from_url", "to_url")).alias("url"))
    groups = alias_groups(links.select(address(F.col("from_url")).alias("a"),
                                               address(F.col("to_url")).alias("b")))
    known = (own.select("address", "found").union(judged(ends).select("address", "found"))
             .where("found IS NOT NULL AND address IS NOT NULL")
             .groupBy("address").agg(F.bool_or(F.col("found.verdict") == "allow").alias("allowed")))
    blocked = (known.join(groups, "address", "left")
               .groupBy(F.coalesce("alias", "address").alias("alias"))
               .agg(F.bool_or("allowed").alias("allowed")).where("NOT allowed").select("alias", F.lit(True).alias("blocked")))
    return (own.join(groups, "address", "left").withColumn("alias", F.coalesce("alias", "address"))
            .join(blocked, "alias", "left")
            .select("page_id", "host", "path", F.col("found.rule").alias("rule"),
                    F.coalesce("found.verdict", F.when(F.col("blocked"), "block").otherwise("allow")).alias("verdict")))


def url_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verdicts for the whole ``pages`` table from :data:`RULES` and the pages' own links."""
    pages = read_table(spark, data_dir, "pages")
    return filter_urls(pages, page_links(pages), RULES)

"""URL filtering with decisions that follow redirects and canonical links.

Rules allow or block a host with its subdomains, from a path on; the longest rule that fits
decides. Pages that redirect to each other or name the same canonical page are the same
page under several addresses, so a block also holds for all of them that no rule names. An
explicit allow goes first: an address that a rule allows stays allowed, and a group with such
an address blocks none of its members. Groups are the connected components of the links,
found by distributed joins. Only built-in functions run.

Edge cases: a null url, or one without ``://``, has an empty host and path, fits no rule and is
allowed. Repeated pages are judged alike. Links of a null page, and links that lead to no page
(``mailto:``, ``#part``), are ignored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm.components import connected_components
from ledgerlens.llm.storage import written

#: (verdict, host, path from which it holds)
RULES = [("block", "net", "/"), ("allow", "example.net", "/en/"), ("block", "example.com", "/de/"), ("allow", "org", "/fr/")]

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_CANONICAL = r"""(?is)<link\b(?=[^>]*\brel\s*=\s*["']?canonical\b)[^>]*?\bhref\s*=\s*["']?([^"'\s>]+)"""
_REFRESH = r"""(?is)<meta\b(?=[^>]*\bhttp-equiv\s*=\s*["']?refresh\b)[^>]*?\burl\s*=\s*["']?([^"'\s>;]+)"""


def host(url: Column) -> Column:
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")), _UPPER, _LOWER)


def path(url: Column) -> Column:
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def rule_for(url: Column, rules: list[tuple[str, str, str]]) -> Column:
    """The longest rule that fits, as a struct of ``rule`` and ``verdict``, or null."""
    chosen = None
    for verdict, name, start in sorted(rules, key=lambda r: -len(r[1] + r[2])):
        fits = ((host(url) == name) | host(url).endswith(f".{name}")) & path(url).startswith(start)
        value = F.struct(F.lit(name + start).alias("rule"), F.lit(verdict).alias("verdict"))
        chosen = F.when(fits, value) if chosen is None else chosen.when(fits, value)
    return chosen if chosen is not None else F.lit(None).cast("struct<rule:string,verdict:string>")


def address(url: Column) -> Column:
    """One spelling for a page: no scheme, fragment, tracking parameters or closing slash."""
    query = F.regexp_extract(url, r"(?s)^[^?#]*\?([^#]*)", 1)
    kept = F.regexp_replace(F.regexp_replace(query, r"(^|&)utm_[^&]*", ""), "^&", "")
    return F.when(url.contains("://"), F.concat(host(url), F.regexp_replace(path(url), "/+$", ""), F.when(kept != "", F.concat(F.lit("?"), kept)).otherwise("")))


def without_dots(path: Column) -> Column:
    """A rooted path with its ``.`` and ``..`` steps taken."""
    steps = F.split(F.regexp_replace(path, r"(/\.\.?)$", "$1/"), "/")
    # The first step is the empty one before the root, which stays.
    back = lambda done: F.slice(done, F.lit(1), F.greatest(F.size(done) - 1, F.lit(1)))
    taken = F.aggregate(steps, F.array().cast("array<string>"), lambda done, s: F.when(s == "..", back(done)).when(s == ".", done).otherwise(F.concat(done, F.array(s))))
    return F.array_join(taken, "/")


def page_links(pages: DataFrame) -> DataFrame:
    """``url`` and ``target`` of every redirect and canonical link in the pages' html."""
    targets = F.concat(*(F.regexp_extract_all("html", F.lit(tag), F.lit(1)) for tag in (_CANONICAL, _REFRESH)))
    found = pages.filter("url IS NOT NULL AND html IS NOT NULL").select("url", F.explode(targets).alias("target")).filter("target != ''")
    target, scheme = F.replace("target", F.lit("&amp;"), F.lit("&")), F.regexp_extract("url", "^([^:]*):", 1)
    url = F.col("url")
    own = F.when(path(url) == "", "/").otherwise(path(url))
    rooted = (
        F.when(target.startswith("/"), target)
        .when(target.startswith("?"), F.concat(own, target))
        .when(~target.rlike("^(#|[A-Za-z][A-Za-z0-9+.-]*:)"), F.concat(F.regexp_replace(own, "[^/]*$", ""), target))
    )
    resolved = F.concat(without_dots(F.regexp_extract(rooted, "(?s)^[^?#]*", 0)), F.regexp_extract(rooted, "(?s)^[^?#]*(.*)$", 1))
    absolute = (
        F.when(target.rlike("^[A-Za-z][A-Za-z0-9+.-]*://"), target)
        .when(target.startswith("//"), F.concat(scheme, F.lit(":"), target))
        .when(url.contains("://"), F.concat(scheme, F.lit("://"), host(url), resolved))
    )
    return found.select("url", absolute.alias("target")).filter("target IS NOT NULL")


def judge_urls(pages: DataFrame, links: DataFrame, rules: list[tuple[str, str, str]]) -> DataFrame:
    """``page_id, host, path, rule, verdict`` for every page; ``links`` has ``url`` and ``target``."""
    links = written(links.select("url", "target", address(F.col("url")).alias("a"), address(F.col("target")).alias("b")), "url-links")
    groups = connected_components(links)
    named = links.select("url", F.col("a").alias("node")).union(links.select("target", "b")).distinct()
    decided = named.withColumn("own", rule_for(F.col("url"), rules)["verdict"]).join(groups, "node")
    blocked = decided.groupBy("component").agg(F.max(F.col("own") == "block").alias("block"), F.max(F.col("own") == "allow").alias("allow")).filter("block AND NOT coalesce(allow, false)")
    aliases = groups.join(blocked, "component").select("node", F.lit("block").alias("inherited"))
    url = F.col("url")
    judged = pages.select("page_id", host(url).alias("host"), path(url).alias("path"), rule_for(url, rules).alias("own"), address(url).alias("node"))
    verdict = F.coalesce("own.verdict", "inherited", F.lit("allow"))
    return judged.join(aliases, "node", "left").select("page_id", "host", "path", F.col("own.rule").alias("rule"), verdict.alias("verdict"))


def page_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether to keep each stored page, by the library's rules and the pages' own links."""
    pages = spark.read.parquet(f"{tables_dir}/pages.parquet")
    return judge_urls(pages, page_links(pages), RULES)

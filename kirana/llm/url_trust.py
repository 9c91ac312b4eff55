"""URL filter: explicit rules first, then trust and distrust spread over the hosts' link graph.

Trust is a PageRank personalised on hosts with most of their pages allowed by a rule. Distrust starts
at hosts with most of their pages blocked and follows links backwards, because a host is answerable for
what it links to: it is the chance that a walk along a host's own links ends at a blocked one. So a
few bad links among many don't count for much, and neither value changes with the size of the table.
A host is blocked if its distrust is above a limit that its trust raises.

All work is done by Spark's own SQL functions.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kirana.llm.common import lower_ascii, read
from kirana.session import cut_lineage

URL = r"^(?s)(?:(?!://).)*+://([^/?#]*+)([^?#]*+)"
LINK = r"""(?i)\bhref\s*+=\s*+["']?\s*+(?:https?:)?//([^/?#"'\s<>]++)"""


@dataclass(frozen=True)
class UrlRule:
    """A host with all its subdomains, and the start of the path."""
    host: str
    path: str
    verdict: str


RULES = (UrlRule("net", "/", "block"), UrlRule("example.net", "/en/", "allow"),
         UrlRule("example.com", "/de/", "block"), UrlRule("org", "/fr/", "allow"))


def host_of(url: Column) -> Column:
    """After the first '://' up to '/', '?', '#' or the end, A-Z in lower case; empty without '://'."""
    return lower_ascii(F.coalesce(F.regexp_extract(url, URL, 1), F.lit("")))


def path_of(url: Column) -> Column:
    """What follows the host up to '?', '#' or the end; empty without '://'."""
    return F.coalesce(F.regexp_extract(url, URL, 2), F.lit(""))


def matching_rule(host: Column, path: Column, rules: tuple[UrlRule, ...]) -> Column:
    """(name, verdict) of the longest rule that fits, null if none does. The rules are part of
    the expression, so their number should stay in the hundreds. Of equally long ones, blocking wins."""
    out = F.lit(None).cast("struct<name:string,verdict:string>")
    for r in sorted(rules, key=lambda r: (len(r.host + r.path), r.verdict == "block")):
        fits = F.endswith(F.concat(F.lit("."), host), F.lit("." + r.host)) & F.startswith(path, F.lit(r.path))
        out = F.when(fits, F.struct(F.lit(r.host + r.path).alias("name"), F.lit(r.verdict).alias("verdict"))).otherwise(out)
    return out


def host_links(pages: DataFrame) -> DataFrame:
    """(src, dst, weight) from ``pages`` (host, html): links between different hosts, counted once
    for each page, and a weak link both ways between a host and the site it is a subdomain of."""
    out = (pages.where(F.contains("html", F.lit("//"))).select(F.col("host").alias("src"), F.explode(F.array_distinct(
        F.transform(F.regexp_extract_all("html", F.lit(LINK), F.lit(1)), lower_ascii))).alias("dst")))
    linked = out.where("src <> dst and src <> ''").groupBy("src", "dst").agg(F.count("*").cast("double").alias("weight"))
    hosts = pages.select("host").distinct()
    sites = hosts.select(F.col("host").alias("src"), F.expr("substr(host, instr(host, '.') + 1)").alias("dst")).where(
        "instr(dst, '.') > 0 and src <> dst")
    up = sites.join(hosts.select(F.col("host").alias("dst")), "dst", "left_semi").select("src", "dst", F.lit(0.5).alias("weight"))
    return linked.union(up).union(up.select(F.col("dst").alias("src"), F.col("src").alias("dst"), "weight")).groupBy(
        "src", "dst").agg(F.sum("weight").alias("weight"))


def spread_trust(links: DataFrame, seeds: DataFrame, rounds: int = 12, damping: float = 0.85) -> DataFrame:
    """(host, trust, distrust) from ``links`` and ``seeds`` (host, trusted, blocked).

    Every trusted host gives the same amount of trust, which follows the links. A blocked host has a distrust
    of 1, any other ``damping`` times the mean of those it links to, weighted by its links; less than one whole
    link counts as one. After ``rounds`` steps the part still missing is at most damping**rounds.
    """
    totals = cut_lineage(links.groupBy("src").agg(F.sum("weight").alias("total")))
    out = links.join(totals, "src")
    blocked = seeds.where("blocked").select(F.col("host").alias("src"))
    edges = cut_lineage(out.select(F.lit("trust").alias("kind"), "src", "dst", (F.col("weight") / F.col("total")).alias("share")).union(
        out.join(blocked, "src", "left_anti").select(F.lit("distrust"), "dst", "src", F.col("weight") / F.greatest("total", F.lit(1.0)))))
    base = cut_lineage(seeds.where("trusted").select(F.lit("trust").alias("kind"), "host", F.lit(1 - damping).alias("rank")).union(
        seeds.where("blocked").select(F.lit("distrust"), "host", F.lit(1.0))))
    ranks = base
    if not edges.isEmpty():
        for _ in range(rounds):
            moved = edges.join(ranks.withColumnRenamed("host", "src"), ["kind", "src"]).select(
                "kind", F.col("dst").alias("host"), (F.col("rank") * F.col("share") * damping).alias("rank"))
            ranks = cut_lineage(moved.union(base).groupBy("kind", "host").agg(F.sum("rank").alias("rank")))
    return ranks.groupBy("host").agg(*(F.coalesce(F.sum(F.when(F.col("kind") == k, F.col("rank"))), F.lit(0.0)).alias(k)
                                       for k in ("trust", "distrust")))


def judge(pages: DataFrame, rules: tuple[UrlRule, ...] = RULES, id_col: str = "page_id", url_col: str = "url",
          html_col: str = "html", limit: float = 0.425) -> DataFrame:
    """One row per row of ``pages``: id, host, path, rule (null if none fits), verdict, trust and distrust.

    The verdict is the rule's; else ``block`` if the host's distrust is above ``limit``, else ``allow``. A host
    that links to blocked ones only has a distrust of 0.85, one with half of its links there 0.425. Trust raises
    the limit towards 1. A url that is null or has no '://' has an empty host and path, fits no rule and is allowed. Null html has no links. Other columns are not read.
    """
    rows = pages.select(F.col(id_col).alias("id"), host_of(F.col(url_col)).alias("host"), path_of(F.col(url_col)).alias("path"))
    rows = rows.withColumn("found", matching_rule(F.col("host"), F.col("path"), rules))
    seeds = cut_lineage(rows.where("host <> ''").groupBy("host").agg(*(
        (2 * F.count(F.when(F.col("found.verdict") == v, 1)) > F.count("*")).alias(k) for k, v in (("trusted", "allow"), ("blocked", "block")))))
    links = cut_lineage(host_links(pages.select(host_of(F.col(url_col)).alias("host"), F.col(html_col).alias("html"))))
    bad = F.col("distrust") > limit + (1 - limit) * F.col("trust") / (1 + F.col("trust"))
    hosts = cut_lineage(spread_trust(links, seeds).withColumn("bad", bad))
    return rows.join(hosts, "host", "left").select(
        F.col("id").alias(id_col), "host", "path", F.col("found.name").alias("rule"),
        F.coalesce("found.verdict", F.when(F.col("bad"), "block").otherwise("allow")).alias("verdict"),
        F.coalesce("trust", F.lit(0.0)).alias("trust"), F.coalesce("distrust", F.lit(0.0)).alias("distrust"))


def run_url_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """A verdict for the url of every page."""
    return judge(read(spark, root, "pages"))

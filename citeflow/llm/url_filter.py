"""Filters pages by rules and by the reputation of their hosts.

Rules allow or block hosts with all their subdomains, below a path.  Pages
that a rule decides are labelled outcomes, and the other pages are judged by
what these say about their host.  The share of allowed pages is estimated from
the top down: all pages, suffix, registered domain, host.  At each level the
estimate above is the mean of a beta prior whose strength is fitted to how much
the units of that level differ, and a unit's own outcomes update it.  A host
with many labelled pages speaks for itself; one without takes its domain's
estimate.  A page is blocked if the posterior's upper bound is under
``LEAST_SHARE``, so only hosts that are bad beyond doubt go.

Null urls and those without ``://`` have an empty host and path and are judged
by the estimate over all pages.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from citeflow.session import stage

LEAST_SHARE = 0.5
#: Standard deviations from the posterior's mean to its bound.
BOUND = 1.64
#: Bounds of the prior's strength, in pages.
STRENGTH = (1.0, 1000.0)

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (A to Z in lower case) and path."""
    host, path = (F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)([^?#]*)", i), F.lit("")) for i in (1, 2))
    return F.translate(host, UPPER, LOWER), path


def matching_rule(host: Column, path: Column, rules: list[tuple[str, str, str]]) -> tuple[Column, Column]:
    """Text and verdict of the longest of the (verdict, host, path) rules that fits; null if none does."""
    text = verdict = F.lit(None).cast("string")
    for says, on, below in sorted(rules, key=lambda r: len(r[1] + r[2])):
        fits = ((host == on) | host.endswith("." + on)) & path.startswith(below)
        text, verdict = F.when(fits, on + below).otherwise(text), F.when(fits, says).otherwise(verdict)
    return text, verdict


def _last_labels(host: Column, n: int) -> Column:
    return F.substring_index(host, ".", -n)


def host_shares(hosts: DataFrame) -> DataFrame:
    """(host, share, doubt) from (host, good, n): the posterior's mean and standard deviation."""
    total = hosts.agg(F.sum("good").alias("g"), F.sum("n").alias("m")).select(
        ((F.col("g") + 1) / (F.col("m") + 2)).alias("share"))
    levels = hosts.withColumn("suffix", _last_labels(F.col("host"), 1)).withColumn("domain", _last_labels(F.col("host"), 2))
    parents, above = total.withColumn("_all", F.lit(1)), "_all"
    levels = levels.withColumn("_all", F.lit(1))
    for level in ("suffix", "domain", "host"):
        units = levels.groupBy(level, above).agg(F.sum("good").alias("good"), F.sum("n").alias("n")).join(parents, on=above)
        # Method of moments: how far the units' shares lie apart, beyond what their sizes explain.
        p, n = F.col("share"), F.col("n")
        spread = units.where(n > 0).agg(
            F.sum(n * (F.col("good") / n - p) ** 2).alias("between"), F.sum(p * (1 - p)).alias("within"),
            F.sum(n * p * (1 - p)).alias("most"))
        between = F.greatest((F.col("between") - F.col("within")) / (F.col("most") - F.col("within")), F.lit(1e-6))
        strength = spread.select(F.coalesce(F.least(F.greatest(1 / between - 1, F.lit(STRENGTH[0])), F.lit(STRENGTH[1])),
                                            F.lit(STRENGTH[0])).alias("strength"))
        parents = units.join(F.broadcast(strength)).select(
            level, ((F.col("good") + F.col("strength") * p) / (n + F.col("strength"))).alias("share"),
            (n + F.col("strength")).alias("weight"))
        above = level
    return parents.select("host", "share", F.sqrt(F.col("share") * (1 - F.col("share")) / (F.col("weight") + 1)).alias("doubt"))


def judge_pages(spark: SparkSession, pages: DataFrame, rules: list[tuple[str, str, str]], id: str = "page_id",
                url: str = "url") -> DataFrame:
    """(id, host, path, rule, verdict, share) of every page."""
    host, path = url_parts(F.col(url))
    parts = pages.select(F.col(id).alias("id"), host.alias("host"), path.alias("path"))
    rule, verdict = matching_rule(F.col("host"), F.col("path"), rules)
    parts = stage(spark, parts.withColumn("rule", rule).withColumn("ruled", verdict), "url-parts")
    hosts = stage(spark, parts.groupBy("host").agg(F.count_if(F.col("ruled") == "allow").alias("good"),
                                                   F.count("ruled").alias("n")), "url-hosts")
    shares = stage(spark, host_shares(hosts), "url-shares")
    learned = F.when(F.col("share") + BOUND * F.col("doubt") < LEAST_SHARE, "block").otherwise("allow")
    return parts.join(shares, on="host").select("id", "host", "path", "rule",
                                                F.coalesce("ruled", learned).alias("verdict"), "share")

"""URL verdicts from host rules and from trust that spreads over links.

Rules name a host and a path; one fits a URL on that host or a subdomain whose
path begins with the rule's, and the longest fitting rule decides.  For the
other URLs their host decides.  Hosts whose pages the rules allow are seeds of
trust, which personalised PageRank passes along links to other hosts.  Hosts
whose pages the rules block are seeds of distrust, which passes against the
links, to those who point at them.  A host is blocked when its distrust
reaches a threshold and exceeds its trust.

A null URL, or one without '://', has an empty host and path and is allowed.
Null html has no links.  Repeated page_ids are judged row by row.  Other
columns are not read.  Everything runs as DataFrame operations.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loanscope.llm.storage import stored

#: (verdict, host and path)
RULES = (
    ("allow", "com/"),
    ("block", "example.com/en/"),
    ("allow", "www.example.com/en/"),
    ("block", "net/es/"),
    ("block", "net/fr/"),
)
DAMPING = 0.85
TOLERANCE = 1e-4  # links are followed until no host's score changes by more
DISTRUST = 0.5
LINK = r"""(?i)\b(?:href|src)\s*=\s*["']?\s*(?:https?:)?//([^/?#"'\s>]+)"""
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def url_parts(url: Column) -> tuple[Column, Column]:
    """The host, with A-Z lower-cased, and the path of a URL; both may be empty."""
    rest = F.when(F.instr(url, "://") > 0, F.expr("substring(url, instr(url, '://') + 3)")).otherwise("")
    rest = F.coalesce(rest, F.lit(""))
    place = F.regexp_extract(rest, r"(?s)^([^?#]*)", 1)
    host = F.regexp_extract(place, r"(?s)^([^/]*)", 1)
    return F.translate(host, UPPER, LOWER), F.substr(place, F.length(host) + 1)


def matching_rule(host: Column, path: Column, rules: tuple[tuple[str, str], ...] = RULES) -> Column:
    """The longest rule that fits, as a struct of rule and verdict, or null."""
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for verdict, rule in sorted(rules, key=lambda r: len(r[1])):
        rule_host, slash, rule_path = rule.partition("/")
        fits = (host == rule_host) | host.endswith("." + rule_host)
        this = F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))
        found = F.when(fits & path.startswith(slash + rule_path), this).otherwise(found)
    return found


def host_links(pages: DataFrame) -> DataFrame:
    """Links between different hosts with each one's share of those leaving its source."""
    target = F.explode(F.array_distinct(F.regexp_extract_all("html", F.lit(LINK), 1)))
    links = (
        pages.where("host != ''")
        .select(F.col("host").alias("source"), target.alias("target"))
        .select("source", F.translate("target", UPPER, LOWER).alias("target"))
        .where("source != target")
        .groupBy("source", "target")
        .agg(F.count("*").alias("pages"))
    )
    leaving = links.groupBy("source").agg(F.sum("pages").alias("leaving"))
    return links.join(leaving, "source").select("source", "target", (F.col("pages") / F.col("leaving")).alias("share"))


def propagate(
    seeds: DataFrame, links: DataFrame, damping: float = DAMPING, tolerance: float = TOLERANCE
) -> DataFrame:
    """Personalised PageRank: host and score, summed over walks along links until it settles.

    `seeds` holds host and weight; `links` source, target and share.  Each
    step passes on what reached a host in the step before, and its table is
    written before the next reads it.
    """
    scores = seeds.select("host", F.col("weight").alias("score"), F.col("weight").alias("change"))
    while True:
        passed = scores.join(links, scores["host"] == links["source"]).select(
            F.col("target").alias("host"), (damping * F.col("change") * F.col("share")).alias("change")
        )
        both = scores.select("host", "score", F.lit(0.0).alias("change")).unionByName(
            passed.select("host", F.col("change").alias("score"), "change")
        )
        sums = both.groupBy("host").agg(F.sum("score").alias("score"), F.sum("change").alias("change"))
        scores = stored(sums, "host-scores")
        if scores.where(F.col("change") > tolerance).isEmpty():
            return scores.select("host", "score")


def judge_urls(
    pages: DataFrame, rules: tuple[tuple[str, str], ...] = RULES, threshold: float = DISTRUST
) -> DataFrame:
    """Per page: page_id, host, path, rule, verdict and the host's trust and distrust."""
    host, path = url_parts(F.col("url"))
    parts = pages.select("page_id", "url", "html").select("page_id", host.alias("host"), path.alias("path"), "html")
    judged = parts.withColumn("found", matching_rule(F.col("host"), F.col("path"), rules))
    share = {v: F.avg(F.coalesce(F.col("found.verdict") == v, F.lit(False)).cast("double")) for v in ("allow", "block")}
    seeds = stored(
        judged.where("host != ''").groupBy("host").agg(share["allow"].alias("allow"), share["block"].alias("block")),
        "host-seeds",
    )
    links = stored(host_links(parts), "host-links")
    backwards = links.select(F.col("target").alias("source"), F.col("source").alias("target"), "share")
    trust = propagate(seeds.where("allow > 0").select("host", F.col("allow").alias("weight")), links)
    distrust = propagate(seeds.where("block > 0").select("host", F.col("block").alias("weight")), backwards)
    hosts = (
        trust.withColumnRenamed("score", "trust")
        .join(distrust.withColumnRenamed("score", "distrust"), "host", "full")
        .na.fill(0.0, ["trust", "distrust"])
    )
    bad = (F.col("distrust") >= threshold) & (F.col("distrust") > F.col("trust"))
    return (
        judged.drop("html")
        .join(hosts, "host", "left")
        .select(
            "page_id",
            "host",
            "path",
            F.col("found.rule").alias("rule"),
            F.coalesce("found.verdict", F.when(bad, "block").otherwise("allow")).alias("verdict"),
            "trust",
            "distrust",
        )
    )


def run_url_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """The verdict on every page's URL."""
    return judge_urls(spark.read.parquet(f"{data_dir}/pages.parquet"))

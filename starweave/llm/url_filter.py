"""URL filtering by rules and, where no rule applies, by the link graph of hosts.

Rules name a host and the beginning of a path; they hold for all subdomains and the longest one wins. Hosts
with pages that a rule allows are trusted seeds, hosts with blocked pages are distrusted ones, each by the
share of its pages. Trust flows along links (a personalised PageRank from the trusted seeds); distrust flows
against them, from a blocked host to those that link to it, by the share of their links. A page without a rule
is blocked when the distrust of its host exceeds the trust by more than ``THRESHOLD``.

Pages are reduced to hosts and host pairs before anything is joined, so a host with very many pages is one
row of the graph. Every few rounds the scores are checkpointed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starweave.llm.batches import free_name
from starweave.session import checkpoint_root

#: Verdict, host and beginning of the path.
RULES = (("block", "net", "/"), ("allow", "example.net", "/en/"), ("block", "example.com", "/de/"), ("allow", "org", "/fr/"))
ROUNDS = 12
ROUNDS_PER_CHECKPOINT = 4
DAMPING = 0.85
#: Distrust of 1 is that of a host whose pages are all blocked, trust of 1 that of one whose pages are all allowed.
THRESHOLD = 0.5
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
LINK = r"""(?i)<a\s[^>]*?href\s*=\s*["']?([^"'\s>]+)"""


def url_host(url: Column) -> Column:
    """What stands between the first ``://`` and the next ``/``, ``?`` or ``#``, A-Z in lower case."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)\A.*?://([^/?#]*)", 1), F.lit("")), UPPER, LOWER)


def url_path(url: Column) -> Column:
    """What follows the host, up to the next ``?`` or ``#``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)\A.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _longest_rule(hosts: DataFrame, rules: DataFrame) -> DataFrame:
    """``hosts`` with ``rules``: those that fit the host, longest first."""
    labels = F.split("host", r"\.")
    above = hosts.select("host", F.explode(F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(
        F.slice(labels, i, F.size(labels)), "."))).alias("rule_host"))
    fit = above.join(rules, "rule_host").withColumn("rule", F.concat("rule_host", "rule_path"))
    ordered = F.sort_array(F.collect_set(F.struct(F.length("rule").alias("size"), F.col("verdict") == "block", "rule", "rule_path", "verdict")), asc=False)
    return hosts.join(fit.groupBy("host").agg(ordered.alias("rules")), "host", "left")


def host_links(pages: DataFrame) -> DataFrame:
    """``(source, target, links)`` between different hosts, from pages with ``host`` and ``html``.

    A host and the domain right above it also link each other once, as one owner stands behind both.
    """
    targets = F.filter(F.transform(F.regexp_extract_all("html", F.lit(LINK), 1), lambda x: url_host(
        F.when(x.startswith("//"), F.concat(F.lit("x:"), x)).otherwise(x))), lambda x: x != "")
    linked = pages.select(F.col("host").alias("source"), F.explode(targets).alias("target")).groupBy("source", "target").agg(F.count(F.lit(1)).alias("links"))
    known = linked.select("source").union(linked.select("target")).union(pages.select("host")).distinct().toDF("source")
    above = known.withColumn("target", F.regexp_extract("source", r"\A[^.]+\.(.+\..+)", 1)).where(F.col("target") != "")
    both = above.unionByName(above.select(F.col("target").alias("source"), F.col("source").alias("target"))).withColumn("links", F.lit(1).cast("long"))
    return (linked.unionByName(both).where((F.col("source") != F.col("target")) & (F.col("source") != ""))
            .groupBy("source", "target").agg(F.sum("links").alias("links")))


def propagate(links: DataFrame, seeds: DataFrame, rounds: int = ROUNDS, damping: float = DAMPING) -> DataFrame:
    """``(kind, host, score)`` after so many rounds from ``seeds`` of ``(kind, host, weight)``.

    Kind ``trust`` follows links; a host divides its trust among those it links to, and the weights are scaled to a
    sum of 1. Kind ``distrust`` runs against links: a host takes on the average of those it links to, so many hosts that
    link to one blocked host are distrusted as much as a single one. A host without links keeps its own weight.
    """
    out = links.groupBy("source").agg(F.sum("links").alias("all"))
    shares = links.join(out, "source").select("source", "target", (F.col("links") / F.col("all")).alias("share"))
    arcs = shares.select(F.lit("trust").alias("kind"), F.col("source").alias("host"), "target", "share").unionByName(
        shares.select(F.lit("distrust").alias("kind"), F.col("target").alias("host"), F.col("source").alias("target"), "share")).checkpoint()
    total = seeds.groupBy("kind").agg(F.sum("weight").alias("total"))
    trust = F.col("kind") == "trust"
    start = (seeds.join(total, "kind").join(out.withColumnRenamed("source", "host"), "host", "left")
             .select("kind", "host", F.when(trust, F.col("weight") / F.col("total")).otherwise(F.col("weight")).alias("score"),
                     F.when(trust | F.col("all").isNotNull(), 1 - damping).otherwise(1.0).alias("kept")).checkpoint())
    again = start.select("kind", "host", (F.col("kept") * F.col("score")).alias("score"))
    scores = start.drop("kept")
    for done in range(1, rounds + 1):
        moved = scores.join(arcs, ["kind", "host"]).select("kind", F.col("target").alias("host"), (damping * F.col("score") * F.col("share")).alias("score"))
        scores = (moved.unionByName(again)
                  .groupBy("kind", "host").agg(F.sum("score").alias("score")))
        if done % ROUNDS_PER_CHECKPOINT == 0 or done == rounds:
            scores = scores.checkpoint()
    return scores


def filter_urls(pages: DataFrame, rules: DataFrame | Sequence[tuple[str, str, str]] = RULES, url: str = "url", html: str = "html") -> DataFrame:
    """``pages`` with ``host``, ``path``, ``rule`` and ``verdict`` (``allow`` or ``block``).

    ``rules`` holds verdict, host and path beginning. Of rules of one length, a blocking one wins. A URL that
    is NULL or has no ``://`` has an empty host and path, no rule, and is allowed; so is a page of a host
    that neither trust nor distrust reaches. Repeated rows count as pages of their host each. A clashing
    column name gets a trailing underscore.
    """
    spark = pages.sparkSession
    checkpoint_root(spark)
    if not isinstance(rules, DataFrame):
        rules = spark.createDataFrame(list(rules), "verdict string, rule_host string, rule_path string")
    rules = rules.toDF("verdict", "rule_host", "rule_path")
    seen = pages.select(url_host(pages[url]).alias("host"), url_path(pages[url]).alias("path"), pages[html].alias("html"))
    fitting = lambda path: F.filter("rules", lambda r: path.startswith(r["rule_path"]))
    hosts = _longest_rule(seen.select("host").distinct(), rules).checkpoint()

    paths = seen.groupBy("host", "path").agg(F.count(F.lit(1)).alias("n"))
    judged = paths.join(hosts, "host").withColumn("verdict", F.try_element_at(fitting(F.col("path")), F.lit(1))["verdict"])
    part = lambda verdict: F.sum(F.when(F.col("verdict") == verdict, F.col("n")).otherwise(0)) / F.sum("n")
    kinds = F.array(F.struct(F.lit("trust").alias("kind"), part("allow").alias("weight")), F.struct(F.lit("distrust").alias("kind"), part("block").alias("weight")))
    seeds = (judged.where("host != ''").groupBy("host").agg(kinds.alias("kinds")).select("host", F.inline("kinds"))
             .where("weight > 0").select("kind", "host", "weight").checkpoint())
    # back from shares of all trust to allowed hosts
    unit = seeds.where("kind = 'trust'").agg((F.coalesce(F.sum("weight"), F.lit(0.0)) / (1 - DAMPING)).alias("unit"))
    spread = propagate(host_links(seen), seeds).join(F.broadcast(unit)).select(
        "kind", "host", F.when(F.col("kind") == "trust", F.col("score") * F.col("unit")).otherwise(F.col("score")).alias("score"))
    # what rules say about a host's own pages holds in full, wherever it links to
    most = lambda kind: F.coalesce(F.max(F.when(F.col("kind") == kind, F.col("score"))), F.lit(0.0))
    scores = spread.unionByName(seeds.withColumnRenamed("weight", "score")).groupBy("host").agg((most("trust") - most("distrust")).alias("trust"))
    known = hosts.join(scores, "host", "left").select("host", "rules", F.coalesce("trust", F.lit(0.0)).alias("trust"))

    names = [free_name(pages, n) for n in ("host", "path", "rule", "verdict")]
    inner = [free_name(pages, n) for n in ("fitting_rules", "host_trust")]
    known = known.toDF(names[0], *inner)
    judged = pages.withColumn(names[0], url_host(pages[url])).withColumn(names[1], url_path(pages[url])).join(known, names[0], "left")
    best = F.try_element_at(F.filter(inner[0], lambda r: F.col(names[1]).startswith(r["rule_path"])), F.lit(1))
    return judged.select(*[pages[c] for c in pages.columns], names[0], names[1], best["rule"].alias(names[2]),
                         F.coalesce(best["verdict"], F.when(F.col(inner[1]) < -THRESHOLD, "block").otherwise("allow")).alias(names[3]))


def url_report(spark: SparkSession, root: str) -> DataFrame:
    """Host, path, fitting rule and verdict of every page."""
    return filter_urls(spark.read.parquet(f"{root}/pages.parquet").select("page_id", "url", "html")).drop("url", "html")

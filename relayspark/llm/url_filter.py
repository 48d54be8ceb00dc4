"""Allow or block pages by rules and, where no rule fits, by the company a host keeps.

Trust spreads from allowed hosts along the links they set. Distrust spreads from
blocked hosts against the direction of links: who links to a bad host is worse
for it, but no host can help being linked to. Both are personalised PageRank
over links between hosts, and a host is blocked if its distrust is higher.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from relayspark.llm.text import spare_name
from relayspark.session import Scratch

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
LINK = r"""(?i)\shref\s*=\s*["']?([a-z]+://[^"'\s>]+)"""
#: Hosts up to which the table of verdicts is broadcast, at under 300 bytes each; beyond it is shuffled.
BROADCAST_HOSTS = 100_000


@dataclass(frozen=True)
class Rule:
    """Fits a host and its subdomains where the path starts with ``path``."""

    host: str
    path: str
    verdict: str  #: ``allow`` or ``block``

    def fits(self, host: Column, path: Column) -> Column:
        return ((host == self.host) | host.endswith(f".{self.host}")) & path.startswith(self.path)


def host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z in lower case; empty without one."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")), UPPER, LOWER)


def path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; empty without a host."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def spread(edges: DataFrame, seeds: DataFrame, rounds: int = 20, follow: float = 0.85,
           tolerance: float = 1e-6) -> DataFrame:
    """``kind, host, rank``: personalised PageRank for each ``kind`` of ``edges(kind, src, dst)`` and ``seeds(kind, host)``.

    Goes on for as long as new hosts are reached, however far from a seed. Then
    it stops after ``rounds`` in all, or once no rank moves by more than
    ``tolerance`` of itself: ranks sum to one, so among many hosts each is tiny.
    A host without links passes nothing on.
    """
    scratch = Scratch(edges.sparkSession, "pagerank")
    out = edges.groupBy("kind", "src").agg(F.count(F.lit(1)).alias("n"))
    weighted = scratch.store(edges.join(out, ["kind", "src"]).select("kind", "src", "dst", (follow / F.col("n")).alias("w")))
    total = seeds.groupBy("kind").agg(F.count(F.lit(1)).alias("n"))
    start = scratch.store(seeds.join(total, "kind").select("kind", "host", (1 / F.col("n")).alias("seed")))
    ranks = start.select("kind", "host", F.col("seed").alias("rank"))
    going, done = weighted.limit(1).count() > 0, 0
    while going:
        passed = (weighted.join(ranks.withColumnRenamed("host", "src"), ["kind", "src"])
                  .select("kind", F.col("dst").alias("host"), (F.col("rank") * F.col("w")).alias("part")))
        given = start.select("kind", "host", ((1 - follow) * F.col("seed")).alias("part"))
        summed = passed.unionByName(given).groupBy("kind", "host").agg(F.sum("part").alias("rank"))
        before = ranks.select("kind", "host", F.col("rank").alias("before"))
        ranks = scratch.store(summed.join(before, ["kind", "host"], "left").select(
            "kind", "host", "rank", F.col("before").isNull().alias("new"),
            (F.abs(F.col("rank") - F.col("before")) > tolerance * F.col("rank")).alias("moved")))
        new, moved = ranks.agg(F.bool_or("new"), F.bool_or("moved")).first()
        done += 1
        going = new or moved and done < rounds
    return ranks.select("kind", "host", "rank")


def judge(pages: DataFrame, rules: list[Rule], url: str = "url", html: str = "html") -> DataFrame:
    """``pages`` with ``host, path, rule, verdict``.

    The longest rule that fits decides, the earlier one if two are as long. Other
    pages get the verdict of their host: block if its distrust exceeds its trust.
    A host is a seed if rules of one verdict decide more than half of its pages.
    Hosts are linked by absolute links in their pages, and in both directions
    with the host one label up, if that has pages too. A page without a host, or
    one whose host nothing is known about, is allowed.
    """
    scratch = Scratch(pages.sparkSession, "hosts")
    ruled, of_host = spare_name(pages, "ruled"), spare_name(pages, "of_host")
    ranked = sorted(rules, key=lambda r: -len(r.host + r.path))

    def first_of(value: str) -> Column:
        return F.coalesce(F.lit(None).cast("string"), *(
            F.when(r.fits(F.col("host"), F.col("path")), F.lit(r.host + r.path if value == "rule" else r.verdict))
            for r in ranked))

    judged = (pages.withColumns({"host": host(F.col(url)), "path": path(F.col(url))})
              .withColumns({"rule": first_of("rule"), ruled: first_of("verdict")}))
    hosts = scratch.store(judged.where("host <> ''").groupBy("host").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col(ruled) == "allow").alias("allow"),
        F.count_if(F.col(ruled) == "block").alias("block")))
    links = (judged.select(F.col("host").alias("src"), F.explode(F.regexp_extract_all(html, F.lit(LINK), 1)).alias("to"))
             .select("src", host(F.col("to")).alias("dst")))
    up = hosts.select(F.col("host").alias("src"), F.regexp_extract("host", r"^[^.]+\.(.+)$", 1).alias("dst")).join(
        hosts.select(F.col("host").alias("dst")), "dst", "left_semi").select("src", "dst")
    linked = scratch.store(links.unionByName(up).unionByName(up.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
                           .where("src <> '' and dst <> '' and src <> dst").distinct())
    edges = linked.withColumn("kind", F.lit("allow")).unionByName(
        linked.select(F.col("dst").alias("src"), F.col("src").alias("dst"), F.lit("block").alias("kind")))
    seeds = hosts.where("2 * allow > n").select(F.lit("allow").alias("kind"), "host").unionByName(
        hosts.where("2 * block > n").select(F.lit("block").alias("kind"), "host"))
    verdicts = scratch.store(
        spread(edges, seeds).groupBy("host").agg(
            F.sum(F.when(F.col("kind") == "block", F.col("rank")).otherwise(-F.col("rank"))).alias("distrust"))
        .select("host", F.when(F.col("distrust") > 0, "block").otherwise("allow").alias(of_host)))
    side = F.broadcast(verdicts) if verdicts.count() <= BROADCAST_HOSTS else verdicts
    return (judged.join(side, "host", "left")
            .withColumn("verdict", F.coalesce(ruled, of_host, F.lit("allow")))
            .select(*[c for c in pages.columns if c not in ("host", "path", "rule", "verdict")],
                    "host", "path", "rule", "verdict"))

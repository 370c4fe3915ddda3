"""URL filters: given rules first, then trust and distrust that spread over links between hosts.

A rule names a host and the start of a path, and holds for the host's
subdomains too.  Pages that a rule allows make their host a trusted seed,
pages that a rule blocks make it a blocked one.  Trust flows from trusted
seeds along links (a good host links to good hosts).  Distrust flows from
blocked seeds against them (a host that links to bad hosts is bad).  Both are
personalised PageRanks over one table of host edges; a host that receives
more distrust than trust is blocked.

Everything is built from DataFrame operations.  Links are counted per pair of
hosts before they are followed, so a host with many pages weighs no more in
a round than one with few.
"""

from __future__ import annotations

import math

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidepool.session import shared_dir, shuffle_width

ALLOW, BLOCK = "allow", "block"
DAMPING = 0.85  # share of a host's trust that it passes on
LOST = 0.02  # rounds end when at most this share of the trust is still on its way
_ROUNDS_BETWEEN_CHECKPOINTS = 5
_EDGES_IN_TASK = 100_000
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_URL = r"(?s)^.*?://([^/?#]*)([^?#]*)"
_LINK = r"""(?i)\bhref\s*=\s*["']?(?:[a-z][a-z0-9+.-]*:)?//([^/?#"'\s<>]+)"""


def host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?`` or ``#``, A-Z in lower case; empty without one."""
    return F.coalesce(F.translate(F.regexp_extract(url, _URL, 1), _UPPER, _LOWER), F.lit(""))


def path(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``; empty without a host part."""
    return F.coalesce(F.regexp_extract(url, _URL, 2), F.lit(""))


def rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest of ``rules`` that fits, as ``host/start of path``, else null.

    Rules of one length that both fit are taken in the order given.
    """
    def fits(name: str) -> Column:
        domain, slash, start = name.partition("/")
        return (((host == domain) | host.endswith("." + domain)) & path.startswith(slash + start))
    ordered = sorted(rules, key=len, reverse=True)
    return F.coalesce(*[F.when(fits(name), name) for name in ordered], F.lit(None).cast("string"))


def host_links(pages: DataFrame, url_column: str = "url", html_column: str = "html") -> DataFrame:
    """``source, target, links`` for every host that links to another one."""
    found = pages.select(host(F.col(url_column)).alias("source"),
                         F.explode(F.regexp_extract_all(F.col(html_column), F.lit(_LINK), 1)).alias("target"))
    return (found.select("source", F.translate("target", _UPPER, _LOWER).alias("target"))
            .where("source != '' and source != target")
            .groupBy("source", "target").agg(F.count("*").alias("links")))


def spread(edges: DataFrame, seeds: DataFrame, damping: float = DAMPING, lost: float = LOST) -> DataFrame:
    """Personalised PageRank of several kinds at once: ``kind, host, score``.

    ``edges`` has ``kind, source, target, links``; ``seeds`` has ``kind,
    host, weight``.  Scores of a kind add up to 1, but for the share
    ``lost`` that is still on its way when the rounds end.

    Every round adds what reaches a host over one link more.  Trust that
    reaches a host without links ends there, which scales all scores of a kind
    alike and is made up for at the end.
    """
    shared_dir(edges.sparkSession)
    out = edges.groupBy("kind", "source").agg(F.sum("links").alias("out"))
    shares = (edges.join(out, ["kind", "source"])
              .select("kind", F.col("source").alias("host"), "target",
                      (F.lit(damping) * F.col("links") / F.col("out")).alias("share")).checkpoint())
    tasks = shares.count() // _EDGES_IN_TASK + edges.sparkSession.sparkContext.defaultParallelism

    def dealt(rows: DataFrame) -> DataFrame:
        """A round is short, so a small graph is not spread over many tasks."""
        return rows.coalesce(tasks) if tasks < shuffle_width(edges.sparkSession) else rows

    # partitioned once; every round joins against the same partitions
    shares = dealt(shares.repartition("kind", "host")).persist(StorageLevel.MEMORY_AND_DISK)
    total = seeds.groupBy("kind").agg(F.sum("weight").alias("total"))
    start = (seeds.join(F.broadcast(total), "kind")  # a row per kind
             .groupBy("kind", "host").agg(F.sum(F.col("weight") / F.col("total")).alias("score")))
    start = dealt(start).checkpoint()
    scores = start
    for left in range(math.ceil(math.log(lost) / math.log(damping)) - 1, -1, -1):
        passed = scores.join(shares, ["kind", "host"]).select(
            "kind", F.col("target").alias("host"), (F.col("score") * F.col("share")).alias("score"))
        scores = dealt(start.unionAll(passed).groupBy("kind", "host").agg(F.sum("score").alias("score")))
        if left % _ROUNDS_BETWEEN_CHECKPOINTS == 0:
            scores = scores.checkpoint()
    shares.unpersist()
    reached = scores.groupBy("kind").agg(F.sum("score").alias("reached"))
    return (scores.join(F.broadcast(reached), "kind")
            .select("kind", "host", (F.col("score") / F.col("reached")).alias("score")))


def url_verdicts(pages: DataFrame, rules: dict[str, str], tolerance: float = 1.0, id_column: str = "page_id",
                 url_column: str = "url", html_column: str = "html") -> DataFrame:
    """``page_id, host, path, rule, verdict`` for every page.

    ``rules`` maps ``host/start of path`` to ``allow`` or ``block``.  Pages
    that no rule fits get the verdict of their host, which is blocked when
    its distrust is above ``tolerance`` times its trust.  Hosts that neither
    reaches are allowed, and so are pages whose url is null or has no host.
    Repeated pages count as often as they occur.
    """
    judged = pages.select(F.col(id_column).alias("page_id"), host(F.col(url_column)).alias("host"),
                          path(F.col(url_column)).alias("path"))
    judged = judged.withColumn("rule", rule(F.col("host"), F.col("path"), rules))
    by_rule = F.coalesce(*[F.when(F.col("rule") == name, verdict) for name, verdict in rules.items()],
                         F.lit(None).cast("string"))
    seeds = (judged.select("host", by_rule.alias("kind")).where("kind is not null")
             .groupBy("kind", "host").agg(F.count("*").alias("weight")))
    links = host_links(pages, url_column, html_column).checkpoint()
    edges = (links.select(F.lit(ALLOW).alias("kind"), "source", "target", "links")
             .unionAll(links.select(F.lit(BLOCK), F.col("target"), F.col("source"), "links")))
    scores = spread(edges, seeds)
    of = {kind: F.sum(F.when(F.col("kind") == kind, F.col("score")).otherwise(0.0)) for kind in (ALLOW, BLOCK)}
    blocked = scores.groupBy("host").agg((of[BLOCK] > F.lit(tolerance) * of[ALLOW]).alias("blocked")).where("blocked")
    return (judged.join(blocked, "host", "left")
            .select("page_id", "host", "path", "rule",
                    F.coalesce(by_rule, F.when(F.col("blocked"), BLOCK).otherwise(ALLOW)).alias("verdict")))

"""URL verdicts and the spread of trust, against plain Python."""

from __future__ import annotations

import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from tidepool.llm import links

RULES = {"net/": "block", "example.net/en/": "allow", "bad.example/": "block", "good.example/a": "allow"}


def test_host_and_path(spark):
    urls = {"https://A.b.NET/en/1?x#y": ("a.b.net", "/en/1"), "http://a.b?x=://c/d": ("a.b", ""), "x": ("", ""),
            "http://É.x#/p": ("É.x", ""), None: ("", ""), "": ("", ""), "a://b://c/d": ("b:", "//c/d"),
            "q\n://h/p\nq": ("h", "/p\nq")}
    rows = spark.createDataFrame([(url,) for url in urls], "url string")
    found = rows.select("url", links.host(F.col("url")), links.path(F.col("url"))).collect()
    assert {row[0]: (row[1], row[2]) for row in found} == urls


@pytest.mark.parametrize("address, want", [
    (("net", "/"), "net/"), (("x.example.net", "/en/1"), "example.net/en/"), (("x.example.net", "/en"), "net/"),
    (("example.net", ""), None), (("anet", "/"), None), (("good.example", "/abc"), "good.example/a")])
def test_longest_rule_wins(spark, address, want):
    row = spark.createDataFrame([address], "host string, path string")
    assert row.select(links.rule(F.col("host"), F.col("path"), RULES)).first()[0] == want


def plain_spread(edges, seeds, damping, rounds):
    """Personalised PageRank of one kind by walking all edges in every round."""
    out = defaultdict(int)
    for source, _, count in edges:
        out[source] += count
    total = sum(seeds.values())
    scores = dict(start := {host: weight / total for host, weight in seeds.items()})
    for _ in range(rounds):
        new = defaultdict(float, start)
        for source, target, count in edges:
            new[target] += damping * scores.get(source, 0) * count / out[source]
        scores = new
    reached = sum(scores.values())
    return {host: score / reached for host, score in scores.items() if score}


def test_spread(spark):
    draw = random.Random(2)
    pairs = {(f"h{draw.randrange(30)}", f"h{draw.randrange(30)}") for _ in range(90)} | {(f"h{n}", "hub") for n in range(30)}
    edges = [(one, other, draw.randint(1, 9)) for one, other in sorted(pairs)]
    seeds = {"allow": {"h1": 3, "h2": 1}, "block": {"h3": 1, "nowhere": 2}}
    found = links.spread(
        spark.createDataFrame([(kind, *edge) for kind in seeds for edge in edges],
                              "kind string, source string, target string, links long"),
        spark.createDataFrame([(kind, *seed) for kind, own in seeds.items() for seed in own.items()],
                              "kind string, host string, weight long"), damping=0.5, lost=0.001).collect()
    for kind, own in seeds.items():
        want = plain_spread(edges, own, 0.5, 10)
        assert {row.host: row.score for row in found if row.kind == kind} == pytest.approx(want)


def test_verdicts(spark):
    def page(*hosts):
        return "".join(f'<A class=x HREF = "HTTPS://{name}/p?q">there</a>' for name in hosts)

    # made-up pages: "near" is linked from a trusted host, "farm" links to a blocked one
    pages = [(1, "http://good.example/a", page("near.example", "good.example")), (2, "http://Near.example/", None),
             (3, "http://farm.example/", page("bad.example")), (4, "http://bad.example/", ""),
             (5, "http://alone.example/x", "<a href=/own>"), (6, None, page("bad.example")), (None, "", None),
             (2, "http://Near.example/", None), (7, "http://good.example/b", "")]
    frame = spark.createDataFrame([(*row, "kept out") for row in pages], "page_id long, url string, html string, host string")
    found = sorted(links.url_verdicts(frame, RULES).collect(), key=str)
    assert [(row.page_id, row.verdict) for row in found] == [
        (1, "allow"), (2, "allow"), (2, "allow"), (3, "block"), (4, "block"), (5, "allow"), (6, "allow"), (7, "allow"),
        (None, "allow")]
    assert links.url_verdicts(frame.limit(0), RULES).count() == 0

"""Gaps between readings equal a direct sort, and busy feeds are reduced first."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from builders import FEED_SCHEMA, at_ms
from tidepool.functions.lines import timestamp_to_millis
from tidepool.plans import readings


def _direct(rows, threshold):
    out = []
    for feed in {feed for feed, _ in rows}:
        times = sorted({ms for name, ms in rows if name == feed})
        out += [(feed, a, b, b - a) for a, b in zip(times, times[1:]) if b - a > threshold]
    return sorted(out, key=str)


def _feed(spark, rows):
    return spark.createDataFrame([(n, at_ms(n), feed, f"{ms},1") for n, (feed, ms) in enumerate(rows)],
                                 FEED_SCHEMA).repartition(5)


@pytest.mark.parametrize("threshold", [0, 10, 1000])
def test_gaps_match_direct(spark, threshold):
    rng = random.Random(threshold)
    # repeated times, times before 1970, distances of exactly the threshold, and readings without a feed
    rows = [(rng.choice(["a", "a", "b", None]), rng.choice([rng.randint(-9000, 9000), rng.randint(-90, 90) * threshold]))
            for _ in range(700)]
    got = readings.feed_silence_gaps_from(_feed(spark, rows), threshold).select(
        "feed", timestamp_to_millis(F.col("gap_start")), timestamp_to_millis(F.col("gap_end")), "gap_ms")
    assert sorted(map(tuple, got.collect()), key=str) == _direct(rows, threshold)


def test_gaps_at_the_ends_of_64_bits(spark):
    least, most = -2**63, 2**63 - 1
    rows = [("a", ms) for ms in (least, least + 5, least + 70_000, 0, most - 70_000, most)]
    got = readings.feed_silence_gaps_from(_feed(spark, rows))
    assert sorted(row.gap_ms for row in got.collect()) == [69_995, 70_000, most - 70_000, 2**63 - 70_000]


def test_busy_feeds_are_reduced_before_they_are_sorted(spark, monkeypatch):
    kept = []
    materialize = readings.materialize
    monkeypatch.setattr(readings, "materialize", lambda rows: kept.append(materialize(rows)) or kept[-1])
    found = readings.feed_silence_gaps_from(_feed(spark, [("a", ms) for ms in [*range(0, 100_000, 100), 200_000]]))
    assert [row.gap_ms for row in found.collect()] == [100_100]
    assert [rows.count() for rows in kept] == [3]

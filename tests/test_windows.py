"""Pane-based sliding aggregation equals assigning each row to its windows."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from builders import feed
from tidepool.operators.windows import duration_ms, on_time, sliding, sliding_aggregate
from tidepool.plans.readings import feed_sliding_avg_from


@pytest.mark.parametrize("size,slide", [(4000, 2000), (5000, 2000), (3000, 3000), (7000, 3000),
                                        (1000, 4000)])
def test_panes_equal_row_expansion(spark, size, slide):
    rng = random.Random(size * 31 + slide)
    rows = []
    for seq in range(400):
        ms = rng.randint(-30_000, 30_000)
        wm = None if rng.random() < 0.2 else ms + rng.randint(-8_000, 8_000)
        rows.append((seq, rng.choice(["a", "b"]), ms, rng.randint(-5, 99), wm))
    df = spark.createDataFrame(rows, "seq long, k string, ms long, v int, wm long")
    got = sliding_aggregate(df, ["k"], "ms", size, slide,
                            {"s": ("sum", "v"), "n": ("count", None), "lo": ("min", "v"),
                             "hi": ("max", "v")}, watermark="wm")
    want = (sliding(df, "ms", size, slide)
            .filter(on_time(F.col("window_end_ms"), F.col("wm")))
            .groupBy("k", "window_start_ms", "window_end_ms")
            .agg(F.sum("v").alias("s"), F.count(F.lit(1)).alias("n"), F.min("v").alias("lo"),
                 F.max("v").alias("hi")))
    cols = ["k", "window_start_ms", "window_end_ms", "s", "n", "lo", "hi"]
    assert sorted(map(tuple, got.select(cols).collect())) == \
        sorted(map(tuple, want.select(cols).collect()))


@pytest.mark.parametrize("size,slide", [(5000, 2000), (1000, 4000)])
def test_panes_without_watermark_and_odd_rows(spark, size, slide):
    rng = random.Random(size)
    # rows without a key, a time or a value, and rows that come twice
    rows = [(rng.choice(["a", "b", None]), rng.choice([None, *[rng.randint(-300_000, 300_000) for _ in range(9)]]),
             rng.choice([None, 1, 2, 3])) for _ in range(400)] * 2
    df = spark.createDataFrame(rows, "k string, ms long, v int")
    got = sliding_aggregate(df, ["k"], "ms", size, slide, {"s": ("sum", "v"), "n": ("count", None)})
    want = (sliding(df, "ms", size, slide).groupBy("k", "window_start_ms", "window_end_ms")
            .agg(F.sum("v").alias("s"), F.count(F.lit(1)).alias("n")))
    assert Counter(map(tuple, got.select(want.columns).collect())) == Counter(map(tuple, want.collect()))


def test_panes_travel_with_their_start_and_totals_only(spark):
    df = spark.createDataFrame([("a", 1, 1)], "k string, ms long, v int")
    plan = sliding_aggregate(df, ["k"], "ms", 6000, 1000, {"s": ("sum", "v")})._jdf.queryExecution().executedPlan().toString()
    shuffled = [re.findall(r"(\w+)#", below[below.rindex("["):]) if "Project" in below else re.findall(
        r"(\w+)#", re.search(r"keys=\[(.*?)\]", below).group(1))
        for line, below in zip(plan.splitlines(), plan.splitlines()[1:]) if "Exchange" in line]
    assert shuffled == [["k", "_block", "_pane", "s"], ["k", "_pane"]]


def test_duration_parsing():
    assert duration_ms("5 seconds") == 5000
    assert duration_ms("1 minute") == 60_000
    assert duration_ms("100 ms") == 100
    assert duration_ms("2 hours") == 7_200_000
    assert duration_ms(250) == 250


def test_sliding_windows_stay_spread_over_tasks(spark):
    minutes = range(-1500, 1500)
    lines = feed(spark, [f"{60_000 * minute},1" for minute in minutes])
    found = feed_sliding_avg_from(lines, "10 minutes", "1 minute").withColumn("task", F.spark_partition_id()).collect()
    starts = {row.window_start: row.rows for row in found}
    assert len(starts) == len(found) == len(minutes) + 9
    assert sorted(starts.values())[:18] == sorted([*range(1, 10)] * 2) and sum(starts.values()) == 10 * len(minutes)
    assert max(Counter(row.task for row in found).values()) < len(found) / 2

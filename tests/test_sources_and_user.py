"""Text and JSON sources, the typed JSON table, and user-function hooks."""

from __future__ import annotations

import os
import tempfile

import pandas as pd
from pyspark.sql import functions as F

from tidepool.operators.user import filter_batches, flat_map_batches, map_batches
from tidepool.sources.text import json_table, read_json_lines, read_lines
from tests.builders import kafka


def test_read_lines_and_json(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    with open(os.path.join(folder, "a.txt"), "w") as fh:
        fh.write("01-06-2018,June,Category5,Bat,12\n\nx\n")
    assert sorted(r.value for r in read_lines(spark, folder).collect()) == [
        "", "01-06-2018,June,Category5,Bat,12", "x"]
    # made-up status documents for the test
    with open(os.path.join(folder, "b.json"), "w") as fh:
        fh.write('{"user":{"lang":"en"},"text":"hi"}\n{"text":"yo"}\n')
    df = read_json_lines(spark, os.path.join(folder, "b.json"))
    assert sorted(df.columns) == ["text", "user"]
    assert sorted(r.text for r in df.collect()) == ["hi", "yo"]


def test_json_table_view(spark):
    # made-up operation records for the test
    recs = kafka(spark, ['{"event_time":100,"operation":"insert"}', '{"operation":"x"}'])
    json_table(recs, "event_time BIGINT, table_name STRING, operation STRING", view="ops")
    got = spark.sql("SELECT event_time, table_name, operation FROM ops ORDER BY offset").collect()
    assert [tuple(r) for r in got] == [(100, None, "insert"), (None, None, "x")]


def test_user_hooks(spark):
    df = spark.range(10).select(F.col("id").alias("n"))
    doubled = map_batches(df, lambda b: b.assign(n=b.n * 2), "n long")
    assert sorted(r.n for r in doubled.collect()) == [2 * i for i in range(10)]
    odd = filter_batches(df, lambda b: b.n % 2 == 1)
    assert sorted(r.n for r in odd.collect()) == [1, 3, 5, 7, 9]
    pairs = flat_map_batches(df, lambda b: pd.DataFrame({"n": b.n.repeat(2).to_numpy()}), "n long")
    assert pairs.count() == 20

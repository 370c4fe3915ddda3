"""Tables kept by key: only touched parts are written, failures and old versions are dealt with."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from tests.builders import tweets
from tidepool.plans import statuses
from tidepool.sinks.keyed import KeyedTable


def added(new, stored):
    return (new if stored is None else new.unionByName(stored)).groupBy("k").agg(F.sum("n").alias("n"))


def rows(spark, *pairs):
    return spark.createDataFrame(pairs, "k string, n long")


def content(table):
    return {row.k: row.n for row in table.read().collect()}


def test_batches(spark):
    table = KeyedTable(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp"), "k", parts=8)
    assert table.read() is None and table.last_batch() == -1
    table.merge(0, rows(spark, *[(f"k{n}", 1) for n in range(40)]), added)
    before = table.read()
    assert len(table.merge(1, rows(spark, ("k3", 5), ("k3", 1)), added)) == 1
    assert table.merge(1, rows(spark, ("k3", 5)), added) == []  # complete already
    assert content(table) == {f"k{n}": 7 if n == 3 else 1 for n in range(40)}
    assert before.agg(F.sum("n")).first()[0] == 40  # readers keep the version they began with
    assert len(table.outdated()) == 1
    table.merge(2, rows(spark), added)
    table.merge(3, rows(spark, (None, 2)), added)
    assert content(table)[None] == 2 and len(table.outdated()) == 1
    with pytest.raises(ValueError):
        KeyedTable(spark, table.storage.root, "k", parts=4).read()


def test_a_batch_that_failed_runs_again(spark):
    table = KeyedTable(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp"), "k", parts=2)
    table.merge(0, rows(spark, ("a", 1), ("b", 1)), added)

    def failing(new, stored):
        return added(new, stored).withColumn("n", F.when(F.col("k") == "b", F.raise_error(F.lit("stop"))).otherwise(F.col("n")))

    with pytest.raises(Exception, match="stop"):
        table.merge(1, rows(spark, ("a", 1), ("b", 1)), failing)
    assert content(table) == {"a": 1, "b": 1}
    table.merge(1, rows(spark, ("a", 1), ("b", 1)), added)
    assert content(table) == {"a": 2, "b": 2}


# made-up statuses and notices
FEED = ['{"id":1,"text":"a","user":{"id":7,"screen_name":"x","name":"X"}}', '{"delete":{"status":{"id":2}}}',
        '{"id":2,"user":{"id":7,"screen_name":"gone","lang":"en"}}', '{"id":1,"text":"again","user":{"id":7,"screen_name":"y"}}',
        '{"id":3,"user":{"id":7,"screen_name":null,"name":5}}', '{"id":4,"user":{"id":7,"screen_name":"x"}}', '{"id":"5"}', "x",
        '{"delete":{"status":{"id":4}}}', '{"id":4,"text":"back","user":{"id":8}}', '{"id":6,"limit":{}}']


@pytest.mark.parametrize("size", [1, 4, len(FEED)])
def test_statuses_and_profiles_in_any_split(spark, size):
    feed, root = tweets(spark, FEED), tempfile.mkdtemp(prefix="run-", dir="/tmp")
    table = KeyedTable(spark, os.path.join(root, "statuses"), "status_id", parts=2)
    profiles = KeyedTable(spark, os.path.join(root, "profiles"), "user_id", parts=2)
    seen = KeyedTable(spark, os.path.join(root, "seen"), "status_id", parts=2)
    for number, start in enumerate(range(0, len(FEED), size)):
        batch = feed.where(F.col("seq").between(start + 1, start + size))
        table.merge(number, statuses.typed_statuses(batch), statuses.merged_statuses)
        statuses.take_in_profiles(batch, number, profiles, seen)
    assert sorted((row.status_id, row.seq, row.text) for row in statuses.live(table.read()).collect()) == [(1, 1, "a"), (3, 5, None)]
    found = profiles.read().select("user_id", "version", "screen_name", "name", "user_lang", F.unix_seconds("valid_from"),
                                   F.unix_seconds("valid_to"))
    assert sorted(map(tuple, found.collect())) == [
        (7, 1, "x", "X", None, 0, 2), (7, 2, "gone", "X", "en", 2, 5), (7, 3, "x", "X", "en", 5, None)]

"""Hourly folders: streamed in, merged, read while they change, and resumed."""

from __future__ import annotations

import os
import re
import tempfile
import time

import pytest
from pyspark.sql import functions as F

from tests.builders import FEED_SCHEMA, at_ms
from tests.reference import normalized
from tests.test_streamed_windows import streamed
from tidepool.sinks.hourly import HourlyFolders
from tidepool.streaming import jobs


@pytest.fixture()
def table(spark):
    """Lines over four hours; the last ones arrive in the first hour again."""
    hours = [0, 0, 1, 1, 1, 3, 3, 0]
    return spark.createDataFrame([(n, at_ms(3_600_000 * hours[n // 10] + n), "f", f"{n},1" if n % 7 else "") for n in range(80)],
                                 FEED_SCHEMA)


def archived(folders):
    return normalized(folders.read().drop("bucket", "file").collect())


def test_archive(spark, table):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    folders = HourlyFolders(spark, f"{root}/out")
    seen = []

    def merged_at_the_stop():
        before = folders.read()
        rows, files = archived(folders), before.select("file").distinct().count()
        folders.merge()
        assert archived(folders) == rows and normalized(before.drop("bucket", "file").collect()) == rows
        seen.append((files, folders.read().groupBy("bucket").agg(F.count_distinct("file").alias("files")).collect()))
        folders.remove_replaced()
        assert folders.merge() == [] and archived(folders) == rows

    streamed(table, 8, lambda stream: jobs.reading_archive_stream(stream, folders, f"{root}/checkpoint"), merged_at_the_stop)
    assert archived(folders) == normalized(table.collect())
    assert all(files > len(merged) and {row.files for row in merged} == {1} for files, merged in seen)
    names = [name for name in os.listdir(f"{root}/out") if not name.startswith("_")]
    assert sorted(names) == [f"1970-01-01--0{hour}" for hour in (0, 1, 3)]
    # what is left in a folder is what counts, also for other readers
    assert spark.read.option("recursiveFileLookup", True).parquet(*[f"{root}/out/{name}" for name in names]).count() == 80


def test_files_up_to_the_largest_size(spark, table):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    rows = table.withColumn("bucket", F.lit("1970-01-01--00"))
    folders = HourlyFolders(spark, root)
    for batch in range(4):
        folders.append(batch, rows.where(F.col("seq") % 4 == batch).coalesce(1))
    size = max(os.path.getsize(f"{root}/1970-01-01--00/{row.file}") for row in folders.read().select("file").distinct().collect())
    HourlyFolders(spark, root, largest_file=2 * size + 100).merge()
    assert folders.read().select("file").distinct().count() == 2 and archived(folders) == normalized(table.collect())


def test_a_batch_that_runs_again_adds_nothing(spark, table):
    folders = HourlyFolders(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp"), "text")
    lines = table.select(F.col("line").alias("value"), F.when(F.col("seq") < 40, "1970-01-01--00").otherwise("x").alias("bucket"))
    folders.append(0, lines.where("bucket = 'x'"))  # stopped half way
    folders.append(0, lines)
    assert folders.read().count() == 80
    assert all(re.fullmatch(r"batch-0-part-.*\.txt", row.file) for row in folders.read().collect())


def test_long_folder_names_cost_nothing_per_row(spark):
    root = "/".join([tempfile.mkdtemp(prefix="run-", dir="/tmp"), *["x" * 240] * 6])
    folders = HourlyFolders(spark, root)
    for batch in range(2):
        folders.append(batch, spark.range(500_000).withColumn("bucket", F.lit("1970-01-01--00")))
    start = time.perf_counter()
    assert folders.merge() == ["1970-01-01--00"]
    assert [tuple(row) for row in folders.read().groupBy("bucket").count().collect()] == [("1970-01-01--00", 1_000_000)]
    assert time.perf_counter() - start < 20

"""Inputs at the edge of what the jobs accept, made up for these tests."""

from __future__ import annotations

import time

import pytest
from pyspark.sql import functions as F

from builders import feed, kafka, tweets
from tidepool.functions.json import accept_repeated_keys, parse
from tidepool.functions.tokens import SPACE, WHITESPACE, split_words
from tidepool.operators.sketches import distinct_count
from tidepool.plans import operations, readings
from tidepool.plans.tweets import inferred_payloads_from
from tidepool.sources.tables import read_folder_stream
from tidepool.streaming import jobs

LEAST, MOST = -2**63, 2**63 - 1


@pytest.mark.parametrize("text, valid", [
    ('{"a":1}', True), (' {"a":{}} \n', True), ('{"a":1} x', False), ('{"a":1}{"a":2}', False),
    ('{"a":1},"x":2}', False), ('{"a":1},{"a":2}', False), ('{"a":1}]', False), ('{"a":1},"x"', False),
    ('{"a":1},"x"],["y"', False), ('{"a":1}],[{"a":2}', False), ('{"a":1},"length":15}', False), ('{"a":1},', False),
    ('{"a":1,"a":2}', True), ('{"a":1}}', False), ('{"a":1},"length":7}', False), ('{"a":', False), ("", False), ("é", False), (None, False)])
def test_only_complete_json_documents_parse(spark, text, valid):
    accept_repeated_keys(spark)
    row = spark.createDataFrame([(text,)], "text string").select(parse(F.col("text")).isNotNull()).first()
    assert row[0] is valid


@pytest.mark.parametrize("delimiter", [SPACE, WHITESPACE])
def test_long_inner_runs_split_in_linear_time(spark, delimiter):
    text = "a" + " " * 1_000_000 + "b  "
    start = time.perf_counter()
    words = spark.createDataFrame([(text,)], "text string").select(
        split_words(F.col("text"), delimiter).alias("w")).select(F.size("w"), F.element_at("w", -1)).first()
    assert tuple(words) == (1_000_001, "b") and time.perf_counter() - start < 20


def test_distinct_counts_are_exact_for_every_group(spark):
    rows = spark.range(6000).select(F.when(F.col("id") % 2 == 0, "a").alias("g"), (F.col("id") % 1800).alias("v"))
    assert {r.g: r.n for r in distinct_count(rows, ["g"], "v", "n").collect()} == {"a": 900, None: 900}


@pytest.mark.parametrize("job", [
    readings.reading_tumbling_sum, readings.reading_sliding_sum, readings.reading_session_sum,
    readings.late_reading_report, readings.feed_tumbling_stats, readings.feed_sessions, readings.feed_sliding_avg,
    readings.feed_arrival_lag, readings.feed_silence_gaps])
def test_reading_jobs_survive_64_bit_times(spark, tmp_path, job):
    lines = ["1000,5", f"{LEAST},1", "2000,6", "900000,7", f"{MOST},2"]
    feed(spark, lines).write.parquet(str(tmp_path / "reading_feed.parquet"))
    job(spark, str(tmp_path)).collect()


def test_inferred_schema_keeps_key_names(spark):
    found = inferred_payloads_from(tweets(spark, ['{"VOID":"v","a: VOID":1,"n":null,"o":{"OBJECT":2}}'])).first().status
    assert found.asDict(recursive=True) == {"VOID": "v", "a: VOID": 1, "n": None, "o": {"OBJECT": 2}}


@pytest.mark.parametrize("files", [1, 3])
def test_distinct_operations_stream_keeps_late_records(spark, tmp_path, files):
    values = [f'{{"event_time":{n % 4},"table_name":"t","operation":"insert"}}' for n in range(12)]
    table = kafka(spark, values, seconds=[50, 3, 40, 1, 30, 2, 90, 5, 8, 60, 7, 0])
    for part in range(files):
        table.where(F.col("offset") % files == part).coalesce(1).write.parquet(str(tmp_path / "in" / str(part)))
    stream = read_folder_stream(spark, str(tmp_path / "in" / "*"), table.schema, max_files_per_trigger=1)
    jobs.distinct_operations_stream(stream, str(tmp_path / "out"), str(tmp_path / "ck")).awaitTermination()
    got = spark.read.parquet(str(tmp_path / "out"))
    want = operations.distinct_operations_from(table).select(got.columns)
    assert sorted(map(str, got.collect())) == sorted(map(str, want.collect()))

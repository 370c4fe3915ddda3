"""More streams: upserts, running counts, watermark windows, writers."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from tidepool.plans import chat, operations, orders, sales
from tidepool.sinks.hourly import HourlyFolders
from tidepool.sinks.keyed import KeyedTable
from tidepool.sources.tables import read_folder_stream, read_table
from tidepool.streaming import jobs
from tests.reference import normalized
from tests.test_streaming import _run_twice


@pytest.fixture()
def run_dir():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def test_order_upsert_in_batches_equals_one_run(spark, small_dir, run_dir):
    table = read_table(spark, small_dir, "pizza_orders")
    stored = KeyedTable(spark, os.path.join(run_dir, "table"), "order_id", parts=4)
    _run_twice(spark, table, table.schema,
               lambda s: [jobs.order_status_upsert_stream(s, stored, os.path.join(run_dir, "ck"))], run_dir)
    want = orders.order_status_from(table)
    assert normalized(map(tuple, stored.read().select(*want.columns).collect())) == normalized(map(tuple, want.collect()))


def test_latest_operation_upsert(spark, small_dir, run_dir):
    table = read_table(spark, small_dir, "op_records")
    stored = KeyedTable(spark, os.path.join(run_dir, "table"), "table_name", parts=4)
    _run_twice(spark, table, table.schema,
               lambda s: [jobs.latest_operation_per_table_stream(s, stored, os.path.join(run_dir, "ck"))], run_dir)
    want = operations.latest_per_table_from(table)
    assert normalized(map(tuple, stored.read().select(*want.columns).collect())) == normalized(map(tuple, want.collect()))


def test_name_line_count_stream(spark, small_dir, run_dir):
    table = read_table(spark, small_dir, "chat_records")
    out, state, ck = (os.path.join(run_dir, d) for d in ("out", "state", "ck"))
    _run_twice(spark, table, table.schema,
               lambda s: [jobs.name_line_count_stream(s, out, state, ck)], run_dir)
    assert normalized(map(tuple, spark.read.parquet(out).drop("batch").collect())) == normalized(
        map(tuple, chat.name_line_count_from(table).collect()))


def test_writers_split_every_line(spark, small_dir, run_dir):
    good, bad = os.path.join(run_dir, "good"), os.path.join(run_dir, "bad")
    sales.write_sales_lines(spark, small_dir, good, bad)
    total = read_table(spark, small_dir, "sales_feed").count()
    assert spark.read.parquet(good).count() + spark.read.parquet(bad).count() == total
    lines, q2 = os.path.join(run_dir, "lines"), os.path.join(run_dir, "q2")
    sales.write_avg_profit_lines(spark, small_dir, lines, q2)
    first = spark.read.text(lines).first()[0]
    assert first.startswith("(") and first.endswith(")")
    with pytest.raises(Exception):
        sales.write_avg_profit_lines(spark, small_dir, lines, os.path.join(run_dir, "q3"))
    ops_good, ops_bad = os.path.join(run_dir, "ops"), os.path.join(run_dir, "ops_bad")
    operations.write_operations(spark, small_dir, ops_good, ops_bad)
    assert spark.read.parquet(ops_good).columns == ["event_time", "table_name", "operation"]


def test_stateless_streams_equal_batch(spark, small_dir, run_dir):
    from tidepool.plans import readings as rd
    orders_table = read_table(spark, small_dir, "pizza_orders")
    readings_table = read_table(spark, small_dir, "reading_feed")
    out1, out2 = os.path.join(run_dir, "shipped"), os.path.join(run_dir, "sample")
    jobs.shipped_orders_stream(
        read_folder_stream(spark, small_dir, orders_table.schema, file_glob="pizza_orders.parquet"),
        out1, os.path.join(run_dir, "ck1")).awaitTermination()
    jobs.sampled_readings_stream(
        read_folder_stream(spark, small_dir, readings_table.schema, file_glob="reading_feed.parquet"),
        out2, os.path.join(run_dir, "ck2")).awaitTermination()
    assert normalized(map(tuple, spark.read.parquet(out1).collect())) == normalized(
        map(tuple, orders.shipped_from(orders_table).collect()))
    assert normalized(map(tuple, spark.read.parquet(out2).collect())) == normalized(
        map(tuple, rd.sample_from(readings_table).collect()))


def test_status_dedup_stream_keeps_first_receipt(spark, small_dir, run_dir):
    from tidepool.plans import tweets as tw
    table = read_table(spark, small_dir, "tweet_stream")
    # every status received a second time, later
    table = table.unionByName(table.withColumn("seq", F.col("seq") + F.lit(10 ** 17)))
    out, state, ck = (os.path.join(run_dir, d) for d in ("out", "state", "ck"))
    _run_twice(spark, table, table.schema,
               lambda s: [jobs.tweet_status_dedup_stream(s, out, state, ck, horizon="30 days")],
               run_dir)
    got = spark.read.parquet(out).drop("batch")
    want = tw.tweet_status_dedup_from(table).drop("receipts")
    assert normalized(map(tuple, got.select(*want.columns).collect())) == normalized(
        map(tuple, want.collect()))


def test_remaining_writers(spark, small_dir, run_dir):
    from tidepool.plans import kafka, posts, readings as rd
    p = lambda name: os.path.join(run_dir, name)
    posts.write_typed_posts(spark, small_dir, p("posts"), p("posts_bad"))
    total = read_table(spark, small_dir, "post_json").count()
    good, bad = spark.read.parquet(p("posts")), spark.read.parquet(p("posts_bad"))
    assert good.count() + bad.count() == total
    assert good.columns == ["doc_id", "username", "tweet", "timestamp"]
    assert bad.columns == ["doc_id", "reason"] and bad.filter(F.col("reason").isNull()).count() == 0
    rd.write_readings(spark, small_dir, p("readings"), p("readings_bad"))
    assert (spark.read.parquet(p("readings")).count() + spark.read.parquet(p("readings_bad")).count()
            == read_table(spark, small_dir, "reading_feed").count())
    rd.write_late_readings(spark, small_dir, p("late"))
    assert spark.read.parquet(p("late")).count() == rd.late_reading_report(spark, small_dir).count()
    operations.write_every_fifth_operation(spark, small_dir, p("fifth"))
    assert spark.read.parquet(p("fifth")).columns == ["event_time", "table_name", "operation"]
    kafka.write_record_dedup(spark, small_dir, "op_records", p("dedup"))
    assert spark.read.parquet(p("dedup")).count() == \
        read_table(spark, small_dir, "op_records").dropDuplicates(["topic", "partition", "offset"]).count()


def test_word_count_stream_carries_counts(spark, small_dir, run_dir):
    table = read_table(spark, small_dir, "chat_records")
    out, state, ck = (os.path.join(run_dir, d) for d in ("out", "state", "ck"))
    _run_twice(spark, table, table.schema,
               lambda s: [jobs.word_count_running_stream(s, out, state, ck)], run_dir)
    assert normalized(map(tuple, spark.read.parquet(out).drop("batch").collect())) == normalized(
        map(tuple, chat.word_count_running_from(table).collect()))


def test_distinct_operations_sql_stream(spark, small_dir, run_dir):
    table = read_table(spark, small_dir, "op_records")
    landing = os.path.join(run_dir, "landing")
    table.coalesce(1).write.parquet(os.path.join(landing, "a"))
    # a record far later than the others changes nothing for them
    later = spark.createDataFrame([(None, b"{}", "table-ops", 0, 10 ** 9, dt.datetime(2030, 1, 1), 0)],
                                  table.schema)
    later.coalesce(1).write.parquet(os.path.join(landing, "b"))
    stream = read_folder_stream(spark, landing + "/*", table.schema, max_files_per_trigger=1)
    out = os.path.join(run_dir, "out")
    jobs.distinct_operations_stream(stream, out, os.path.join(run_dir, "ck")).awaitTermination()
    got = spark.read.parquet(out)
    assert got.columns == ["event_time", "window_start", "window_end", "operation"]
    assert normalized(map(tuple, got.collect())) == normalized(
        map(tuple, operations.distinct_operations_from(table.unionByName(later)).collect()))


def test_topic_echo_console(spark, small_dir, run_dir):
    table = read_table(spark, small_dir, "chat_records")
    stream = read_folder_stream(spark, small_dir, table.schema, file_glob="chat_records.parquet")
    query = jobs.topic_echo_stream(stream, os.path.join(run_dir, "ck"), num_rows=2)
    query.awaitTermination()
    assert query.lastProgress is not None and query.lastProgress["numInputRows"] == table.count()


def test_english_tweets_from_text_lines(spark, run_dir):
    from tidepool.plans import tweets as tw
    from tidepool.sources.text import read_lines_stream
    landing = os.path.join(run_dir, "landing")
    os.makedirs(landing)
    # made-up status lines for the test
    with open(os.path.join(landing, "a.txt"), "w") as fh:
        fh.write('{"user":{"lang":"en"},"text":"hi\\nthere"}\n{"user":{"lang":"fr"},"text":"x"}\nbroken\n')
    folders = HourlyFolders(spark, os.path.join(run_dir, "out"), "text")
    feed_ = tw.as_status_feed(read_lines_stream(spark, landing))
    jobs.english_tweets_hourly_stream(feed_, folders, os.path.join(run_dir, "ck")).awaitTermination()
    assert [r.value for r in folders.read().collect()] == ["(hi\\nthere,1)"]

"""Streams equal batch runs, across a stop and a restart from the checkpoint."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from tidepool.plans import operations, sales
from tidepool.sources.tables import read_folder_stream, read_table
from tidepool.streaming import jobs
from tests.reference import normalized


def _split_into_files(df, order_col, parts, folder):
    """Write ``df`` as ``parts`` files of consecutive ``order_col`` ranges."""
    if order_col == "timestamp":
        df = df.withColumn("_o", F.unix_micros("timestamp"))
        order_col = "_o"
    bounds = df.approxQuantile(order_col, [i / parts for i in range(1, parts)], 0.0)
    edges = [None, *bounds, None]
    for i in range(parts):
        part = df
        if edges[i] is not None:
            part = part.filter(F.col(order_col) > edges[i])
        if edges[i + 1] is not None:
            part = part.filter(F.col(order_col) <= edges[i + 1])
        part.drop("_o").coalesce(1).write.mode("overwrite").parquet(os.path.join(folder, f"p{i:03d}"))


def _stage(src_folder, dst_folder, upto):
    """Expose files p000..p<upto-1> to the stream by linking them into place."""
    for i in range(upto):
        name = f"p{i:03d}"
        for f in os.listdir(os.path.join(src_folder, name)):
            if f.endswith(".parquet"):
                target = os.path.join(dst_folder, f"{name}-{f}")
                if not os.path.exists(target):
                    os.symlink(os.path.join(src_folder, name, f), target)


@pytest.fixture()
def run_dir():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def _run_twice(spark, table, schema, start, run_dir, parts=4):
    src, landing = os.path.join(run_dir, "src"), os.path.join(run_dir, "landing")
    os.makedirs(landing)
    _split_into_files(table, "timestamp" if "timestamp" in table.columns else "seq", parts, src)
    for upto in (parts // 2, parts):  # first run, then more files and a restart
        _stage(src, landing, upto)
        stream = read_folder_stream(spark, landing, schema, max_files_per_trigger=1)
        for query in start(stream):
            query.awaitTermination()


def test_running_average_stream_equals_batch(spark, small_dir, run_dir):
    table = read_table(spark, small_dir, "sales_feed")
    out, state, ck = (os.path.join(run_dir, d) for d in ("out", "state", "ck"))
    _run_twice(spark, table, table.schema,
               lambda s: [jobs.avg_profit_per_month_stream(s, out, state, ck)], run_dir)
    streamed = spark.read.parquet(out).drop("batch")
    assert spark.read.parquet(out).select("batch").distinct().count() == 4
    assert normalized(map(tuple, streamed.collect())) == normalized(
        map(tuple, sales.avg_profit_per_month_from(table).collect()))


def test_every_fifth_line_stream_carries_counts(spark, small_dir, run_dir):
    table = read_table(spark, small_dir, "sales_feed")
    out, state, ck = (os.path.join(run_dir, d) for d in ("out", "state", "ck"))
    _run_twice(spark, table, table.schema,
               lambda s: [jobs.profit_every_n_stream(s, out, state, ck)], run_dir)
    streamed = spark.read.parquet(out).drop("batch")
    assert normalized(map(tuple, streamed.collect())) == normalized(
        map(tuple, sales.profit_every_n_from(table).collect()))


def test_operations_stream_survives_restart(spark, small_dir, run_dir):
    table = read_table(spark, small_dir, "op_records")
    # a record redelivered in a later file must still appear once
    table = table.unionByName(table.orderBy("timestamp").limit(3))
    out, bad, ck = (os.path.join(run_dir, d) for d in ("valid", "bad", "ck"))
    _run_twice(spark, table, table.schema,
               lambda s: list(jobs.operations_to_parquet_stream(s, out, bad, ck)), run_dir)
    got = spark.read.parquet(out).drop("batch")
    want = operations.valid_operations(table).select("partition", "offset", "event_time",
                                                     "table_name", "operation")
    assert normalized(map(tuple, got.collect())) == normalized(map(tuple, want.collect()))
    rejected = operations.decode_operations(table).filter(F.col("reason").isNotNull()).count()
    assert spark.read.parquet(bad).count() == rejected


def test_every_fifth_operation_stream(spark, small_dir, run_dir):
    table = read_table(spark, small_dir, "op_records")
    out, state, ck = (os.path.join(run_dir, d) for d in ("out", "state", "ck"))
    _run_twice(spark, table, table.schema,
               lambda s: [jobs.every_nth_operation_stream(s, out, state, ck)], run_dir)
    streamed = spark.read.parquet(out).drop("batch")
    assert normalized(map(tuple, streamed.collect())) == normalized(
        map(tuple, operations.every_nth_operation_from(table).collect()))


def test_running_average_stream_as_text(spark, small_dir, run_dir):
    table = read_table(spark, small_dir, "sales_feed")
    out, state, ck = (os.path.join(run_dir, d) for d in ("out", "state", "ck"))
    _run_twice(spark, table, table.schema,
               lambda s: [jobs.avg_profit_per_month_stream(s, out, state, ck, as_text=True)],
               run_dir)
    lines = sorted(r.value for r in spark.read.text(out).collect())
    want = sorted(r.value for r in sales.avg_profit_lines(
        sales.avg_profit_per_month_from(table)).collect())
    assert lines == want


def test_fold_stream_equals_batch(spark, small_dir, run_dir):
    table = read_table(spark, small_dir, "sales_feed")
    out, state, ck = (os.path.join(run_dir, d) for d in ("out", "state", "ck"))
    _run_twice(spark, table, table.schema,
               lambda s: [jobs.arrival_order_fold_stream(s, out, state, ck)], run_dir)
    cols = ["seq", "month", "total_profit", "line_count", "category", "product"]
    streamed = spark.read.parquet(out).select(*cols)
    assert normalized(map(tuple, streamed.collect())) == normalized(
        map(tuple, sales.arrival_order_fold_from(table).select(*cols).collect()))


def test_batch_rerun_after_a_crash_is_exactly_once(spark, small_dir, run_dir):
    from pyspark.sql import functions as F
    from tidepool.streaming.state import run_with_state
    table = read_table(spark, small_dir, "sales_feed")
    src, landing = os.path.join(run_dir, "src"), os.path.join(run_dir, "landing")
    os.makedirs(landing)
    _split_into_files(table, "seq", 3, src)
    _stage(src, landing, 3)
    out, state, ck = (os.path.join(run_dir, d) for d in ("out", "state", "ck"))
    marker = os.path.join(run_dir, "crashed")

    def step(batch, carry):
        result = sales.avg_profit_per_month_from(batch, carry)
        totals = (sales.valid_from(batch).groupBy("month")
                  .agg(F.sum("profit").alias("total"), F.count(F.lit(1)).alias("n")))
        if carry is not None:
            totals = totals.unionByName(carry.select("month", "total", "n"))
        totals = totals.groupBy("month").agg(F.sum("total").alias("total"), F.sum("n").alias("n"))

        def state(written):
            # the second micro-batch fails once, after its result was written
            if batch.count() and not os.path.exists(marker) and \
                    os.path.exists(os.path.join(out, "batch=1")):
                open(marker, "w").close()
                raise RuntimeError("made-up failure for the test")
            return totals
        return result, state

    schema = table.schema
    for _ in range(2):
        query = run_with_state(read_folder_stream(spark, landing, schema, max_files_per_trigger=1),
                               step, out, state, ck)
        try:
            query.awaitTermination()
        except Exception:
            pass
    assert os.path.exists(marker)
    streamed = spark.read.parquet(out).drop("batch")
    assert normalized(map(tuple, streamed.collect())) == normalized(
        map(tuple, sales.avg_profit_per_month_from(table).collect()))

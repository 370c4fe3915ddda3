"""Records count once on a stream, and remembering them takes little."""

from __future__ import annotations

import re
import tempfile

from pyspark.sql import functions as F

from tests.builders import kafka
from tidepool.sources.tables import read_folder_stream
from tidepool.streaming import jobs, offsets
from tidepool.streaming.offsets import take_once
from tidepool.streaming.state import state_before


def test_copies_at_any_time_are_dropped(spark):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    rows = kafka(spark, ["a", "b", None, "d", "e", "f"])
    other = rows.withColumn("partition", F.lit(1))
    batches = [rows.where("offset in (0, 1, 3)").union(rows.where("offset = 1")), rows.where("offset in (1, 2, 5)").union(other),
               rows.union(other), rows.limit(0), rows.union(other)]
    taken = [sorted((row.partition, row.offset) for row in take_once(batch, number, root).collect())
             for number, batch in enumerate(batches)]
    assert taken == [[(0, 0), (0, 1), (0, 3)], [(0, 2), (0, 5), *[(1, n) for n in range(6)]], [(0, 4)], [], []]
    # a batch that runs again gets the same records
    assert take_once(batches[4], 4, root).count() == 0


def test_a_million_records_are_two_ranges(spark):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    schema = kafka(spark, ["a"]).schema
    many = spark.range(1_000_000).where("id != 5").select(
        *[(F.col("id") if field.name == "offset" else F.lit("t") if field.name == "topic" else F.lit(None if field.name in ("key", "value") else 0))
          .cast("timestamp" if field.name == "timestamp" else field.dataType).alias(field.name) for field in schema])
    assert take_once(many, 0, root).count() == 999_999
    assert sorted(tuple(row) for row in state_before(spark, root, 1).collect()) == [("t", 0, 0, 4), ("t", 0, 6, 999_999)]


def test_operations_are_compared_and_decoded_once_for_both_outputs(spark, monkeypatch):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    # made-up records, some of them deliberately broken
    good = '{"event_time":1,"table_name":"t","operation":"insert"}'
    rows = kafka(spark, [good, None, "broken", good, good, None], keys=["k", None, "k", None, "k", None])
    first = rows.where("offset < 3")
    first.union(first).coalesce(1).write.parquet(f"{root}/in/1")
    rows.where("offset != 1").union(rows.where("offset = 4")).coalesce(1).write.parquet(f"{root}/in/2")
    plans = []

    def kept(records):
        plans.append(records._jdf.queryExecution().executedPlan().toString())
        return materialize(records)

    materialize = offsets.materialize
    monkeypatch.setattr(offsets, "materialize", kept)
    for part in ("1", "[12]"):  # the second run starts from the checkpoint and finds a new file
        stream = read_folder_stream(spark, f"{root}/in/{part}", rows.schema, max_files_per_trigger=1)
        for query in jobs.operations_to_parquet_stream(stream, f"{root}/valid", f"{root}/rejected", f"{root}/progress"):
            query.awaitTermination()
    assert sorted((r.offset, r.operation) for r in spark.read.parquet(f"{root}/valid").collect()) == [
        (0, "insert"), (3, "insert"), (4, "insert")]
    assert sorted((r.offset, r.reason) for r in spark.read.parquet(f"{root}/rejected").collect()) == [
        (1, "null_value"), (2, "not_json"), (5, "null_value")]
    # the records of a micro-batch cross one shuffle, and only once for both outputs
    assert [len(re.findall(r"Exchange hashpartitioning\(.*value#", plan)) for plan in plans] == [1, 1]

"""A topic as an SQL table, in batch and as a stream."""

from __future__ import annotations

import tempfile

import pytest

from tests.builders import at_ms, kafka
from tests.test_streamed_windows import streamed
from tidepool.plans.operations import declare_operations
from tidepool.sources.topics import rejected_records

# made-up messages
GOOD = ['{"event_time":5000,"table_name":" A","operation":"insert"}', "{}", ' {"operation":null,"event_time":"5","x":{}}\n',
        '{"event_time":1.0,"table_name":7,"operation":""}', '{"event_time":9223372036854775808}']
BAD = ['{"event_time":5000', '{"event_time":1},"x":2}', "{}{}", "[]", "null", "1", "", "x", '{"event_time":1}]']


def test_fields_and_rejects(spark):
    records = kafka(spark, [*GOOD, *BAD, None])
    declare_operations(records.union(records), "declared")
    rows = spark.sql("SELECT offset, event_time, table_name, operation, proctime FROM declared ORDER BY offset").collect()
    assert [tuple(row) for row in rows] == [
        (0, 5000, " A", "insert", at_ms(0)), (1, None, None, None, at_ms(1000)), (2, None, None, None, at_ms(2000)),
        (3, None, None, "", at_ms(3000)), (4, None, None, None, at_ms(4000))]
    assert sorted(row.offset for row in rejected_records(records).collect()) == list(range(len(GOOD), len(GOOD) + len(BAD)))


def test_bad_json_can_fail_the_job(spark):
    assert declare_operations(kafka(spark, [*GOOD, None]), "declared", on_bad="fail").count() == len(GOOD)
    with pytest.raises(Exception, match="not a JSON object"):
        declare_operations(kafka(spark, [*GOOD, "{"]), "declared", on_bad="fail").collect()
    with pytest.raises(ValueError):
        declare_operations(kafka(spark, GOOD), on_bad="ignore")


def test_windows_over_a_stream_wait_for_the_delay(spark):
    times = [1000, 9000, 2000, 30_000, 40_000]
    records = kafka(spark, [f'{{"event_time":{ms},"operation":"insert"}}' for ms in times])
    records = records.select("offset", *[name for name in records.columns if name != "offset"])
    for delay, counted in (("0 seconds", 1), ("10 seconds", 2)):
        root = tempfile.mkdtemp(prefix="run-", dir="/tmp")

        def start(stream):
            declare_operations(stream, "streamed_operations", delay=delay)
            counts = spark.sql("""SELECT window.start, n FROM (
                SELECT window(rowtime, '5 seconds') AS window, count(*) AS n FROM streamed_operations
                GROUP BY window(rowtime, '5 seconds'))""")
            return (counts.writeStream.format("parquet").option("path", f"{root}/out")
                    .option("checkpointLocation", f"{root}/checkpoint").trigger(availableNow=True).start())

        streamed(records, 5, start)
        found = {row.start: row.n for row in spark.read.parquet(f"{root}/out").collect()}
        assert found[at_ms(0)] == counted

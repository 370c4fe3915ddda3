"""Days, hours and parsed times are in UTC in any session; text lines and JSON tables keep their places."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tests.builders import kafka
from tidepool.functions.lines import format_pair
from tidepool.functions.times import hour_bucket, utc_day, utc_hour
from tidepool.plans.tweets import parse_created_at
from tidepool.sources.text import json_table


@pytest.mark.parametrize("zone", ["UTC", "Asia/Kolkata", "America/New_York"])
def test_utc_in_any_session_zone(spark, zone):
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        ts = F.timestamp_seconds("s")
        # 1969-12-31 23:30:00, 2024-02-29 20:15:07 and a null
        rows = spark.createDataFrame([(-1800,), (1709237707,), (None,)], "s long").select(
            F.unix_seconds(utc_hour(ts)), utc_day(ts).cast("string"), hour_bucket(ts)).collect()
        assert [tuple(row) for row in rows] == [
            (-3600, "1969-12-31", "1969-12-31--23"), (1709236800, "2024-02-29", "2024-02-29--20"), (None, None, None)]
        texts = spark.createDataFrame([("Thu Feb 29 20:15:07 +0000 2024",), ("Fri Feb 29 20:15:07 +0000 2024",)], "t string")
        assert [row[0] for row in texts.select(F.unix_seconds(parse_created_at(F.col("t")))).collect()] == [1709237707, None]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_null_keeps_its_place_in_a_line(spark):
    line = spark.range(1).select(format_pair(F.lit("a"), F.lit(None), F.lit(3))).first()[0]
    assert line == "(a,null,3)"


def test_json_table_rejects_bad_json(spark):
    # made-up records, two of them deliberately damaged
    records = kafka(spark, ['{"n":1}', '{"n":2} x', '{"n":', None, '{"n":3}'])
    assert [row.n for row in json_table(records, "n int", skip_bad=True).orderBy("offset").collect()] == [1, 3]
    with pytest.raises(Exception, match="not a JSON object"):
        json_table(records, "n int").collect()

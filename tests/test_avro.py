"""Binary Avro messages: known bytes and the way back."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tidepool.functions import avro
from tidepool.plans.posts import post_messages_from
from tidepool.functions.schemas import stored_schema
from tidepool.sources.tables import read_table

# Zigzag and seven bits a byte, worked out by hand.
NUMBERS = {0: "00", -1: "01", 1: "02", 63: "7E", 64: "8001", -64: "7F", -65: "8101", 1_700_000_000: "80C49FD50C",
           2**63 - 1: "FE" + "FF" * 8 + "01", -2**63: "FF" * 9 + "01"}


def test_numbers(spark):
    rows = spark.createDataFrame([(number,) for number in NUMBERS], "n long")
    assert {row.n: row.spelled for row in rows.select("n", F.hex(avro.number_bytes(F.col("n"))).alias("spelled")).collect()} == NUMBERS


def test_posts(spark, small_dir):
    schemas = read_table(spark, small_dir, "record_schemas")
    # made-up posts
    bodies = ['{"username":"zoë","tweet":"hi","timestamp":1700000000}', ' {"timestamp":1700000000, "x":1, "tweet":"\\u0068i","username":"zo\\u00eb"}',
              '{"username":"","tweet":"","timestamp":-1}', '{"username":"a","tweet":"b","timestamp":1.0}', "{", "null"]
    posts = spark.createDataFrame(list(enumerate(bodies)), "doc_id long, body string")
    found = {row.doc_id: row for row in post_messages_from(posts, schemas).collect()}
    assert bytes(found[0].message).hex().upper() == "087A6FC3AB04686980C49FD50C" and found[1].message == found[0].message
    assert bytes(found[2].message).hex() == "000001"
    assert [(row.message, row.reason) for _, row in sorted(found.items())][3:] == [
        (None, "bad_timestamp"), (None, "not_object"), (None, "not_object")]


@pytest.mark.parametrize("version", [1, 2])
def test_messages_decode_to_their_fields(spark, small_dir, version):
    schema = stored_schema(read_table(spark, small_dir, "record_schemas"), "post_record", version)
    rows = [("zoë", "", 0, None), ("", "x" * 300, -2**63, "de"), ("a\n", "日本 🙂", 2**63 - 1, ""), ("b", "c", 64, "en")]
    posts = spark.createDataFrame([row[:len(schema)] for row in rows], schema)
    messages = posts.select(avro.message(schema).alias("message"))
    assert sorted(map(str, avro.decoded(messages, "message", schema).collect())) == sorted(map(str, posts.collect()))

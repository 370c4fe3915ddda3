"""Stored record schemas, JSON conformance and typed Parquet writes."""

from __future__ import annotations

import json
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from tidepool.functions.schemas import conform_json, record_fields, stored_schema
from tidepool.plans import orders

SCHEMAS = [
    ("post_record", 1, json.dumps({"type": "record", "name": "post_record", "fields": [
        {"name": "username", "type": "string"}, {"name": "tweet", "type": "string"},
        {"name": "timestamp", "type": "long"}]})),
    ("mixed", 1, json.dumps({"type": "record", "name": "mixed", "fields": [
        {"name": "n", "type": "int"}, {"name": "t", "type": {"type": "long",
                                                            "logicalType": "timestamp-micros"}},
        {"name": "f", "type": ["null", "float"]}, {"name": "b", "type": "boolean"},
        {"name": "d", "type": "double"}, {"name": "s", "type": ["string", "null"]}]})),
]


def _schemas(spark):
    return spark.createDataFrame(SCHEMAS, "schema_name string, version int, definition string")


def test_record_fields(spark):
    rows = record_fields(_schemas(spark)).filter(F.col("schema_name") == "mixed").orderBy("position")
    got = [(r.position, r.field_name, r.spark_type, r.nullable) for r in rows.collect()]
    assert got == [(1, "n", "int", False), (2, "t", "timestamp", False), (3, "f", "float", True),
                   (4, "b", "boolean", False), (5, "d", "double", False), (6, "s", "string", True)]


def test_conform_json(spark):
    schema = stored_schema(_schemas(spark), "post_record", 1)
    # made-up posts for the test, one per rule
    bodies = ['{"username":"ana","tweet":"hello","timestamp":1700000000}',
              '  {"tweet":"x","timestamp":1,"username":"b","extra":[1]}  ',
              '{"username":"ana","timestamp":1700000000}', '{"username":5,"tweet":"x","timestamp":1}',
              '{"username":"a","tweet":"x","timestamp":"1"}', '{"username":"a","tweet":"x","timestamp":1.0}',
              '{"username":"a","tweet":null,"timestamp":1}', '{}', 'null', '{"username":"a"',
              '{"username":"a","tweet":"x","timestamp":1700000000000}']
    df = spark.createDataFrame(list(enumerate(bodies)), "doc_id long, body string")
    out = conform_json(df, "body", schema).orderBy("doc_id").collect()
    assert [r.reason for r in out] == [None, None, "bad_tweet", "bad_username", "bad_timestamp",
                                       "bad_timestamp", "bad_tweet", "bad_username", "not_object",
                                       "not_object", None]
    assert (out[0].username, out[0].tweet, out[0].timestamp) == ("ana", "hello", 1700000000)
    assert out[10].timestamp == 1700000000000


def test_typed_roundtrip_and_rejects(spark):
    pizza = json.dumps({"type": "record", "name": "pizza_order", "fields": [
        {"name": "order_id", "type": "long"},
        {"name": "place_time", "type": {"type": "long", "logicalType": "timestamp-micros"}},
        {"name": "addr_lon", "type": ["null", "float"]}, {"name": "addr_lat", "type": ["null", "float"]},
        {"name": "pizza_type", "type": "int"}, {"name": "status", "type": ["null", "string"]}]})
    schemas = spark.createDataFrame([("pizza_order", 1, pizza)],
                                    "schema_name string, version int, definition string")
    cols = "seq long, order_id long, place_time timestamp, addr_lon float, addr_lat float, " \
           "pizza_type smallint, status string"
    import datetime as dt
    rows = [(1, 10, dt.datetime(2026, 3, 2), None, None, 2, None),
            (2, 10, dt.datetime(2026, 3, 2), 1.0, 1.0, 3, "Shipped"),
            (2, 10, dt.datetime(2026, 3, 2), 1.0, 1.0, 3, "Shipped")]
    df = spark.createDataFrame(rows, cols)
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    back = orders.typed_roundtrip_from(spark, df, schemas, os.path.join(folder, "ok"))
    assert back.schema.simpleString() == ("struct<order_id:bigint,place_time:timestamp,"
                                          "addr_lon:float,addr_lat:float,pizza_type:int,"
                                          "status:string>")
    assert sorted(map(tuple, back.collect()), key=str) == sorted(
        [r[1:] for r in rows], key=str)
    bad = spark.createDataFrame([(3, None, dt.datetime(2026, 3, 2), None, None, 2, "x")], cols)
    with pytest.raises(Exception):
        orders.typed_roundtrip_from(spark, bad, schemas, os.path.join(folder, "bad"))

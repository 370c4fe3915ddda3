"""Operation-record decoding equals its rules, checked with Python's json."""

from __future__ import annotations

import json
import random
import re

from tidepool.plans import operations
from tests.builders import kafka

INT = re.compile(r"[+-]?[0-9]+")


def _rule(value):
    if value is None:
        return "null_value", None, None, None
    try:
        doc = json.loads(value)
    except ValueError:
        return "not_json", None, None, None
    if not isinstance(doc, dict):
        return "not_json", None, None, None
    et = doc.get("event_time")
    if isinstance(et, bool) or et is None:
        et = None
    elif isinstance(et, int):
        et = et if -(1 << 63) <= et < (1 << 63) else None
    elif isinstance(et, str) and INT.fullmatch(et):
        et = int(et) if -(1 << 63) <= int(et) < (1 << 63) else None
    else:
        et = None
    if et is None:
        return "bad_event_time", None, None, None
    tn, op = doc.get("table_name"), doc.get("operation")
    if not isinstance(tn, str):
        return "bad_table_name", None, None, None
    if not isinstance(op, str):
        return "bad_operation", None, None, None
    return None, et, tn, op


def test_decoding_matches_rules(spark):
    rng = random.Random(21)
    times = [12, -3, "12", "+4", " 5", "1.0", 12.0, 1e3, None, True, 9223372036854775807,
             9223372036854775808, "x", [1], {"a": 1}]
    texts = ["orders", "Orders ", "café", 5, None, "", True, ["x"]]
    values = [None, "", "not json", "[1, 2]", "null", '{"event_time":1,"table_name":"t"',
              '  {"event_time": 7, "table_name": "t", "operation": "insert"}  ']
    for _ in range(300):
        doc = {}
        for key, pool in (("event_time", times), ("table_name", texts), ("operation", texts)):
            if rng.random() < 0.85:
                doc[key] = rng.choice(pool)
        if rng.random() < 0.2:
            doc["extra"] = rng.choice(times)
        keys = list(doc)
        rng.shuffle(keys)
        values.append(json.dumps({k: doc[k] for k in keys}, ensure_ascii=rng.random() < 0.5))
    got = {r.offset: (r.reason, r.event_time, r.table_name, r.operation)
           for r in operations.decode_operations(kafka(spark, values)).collect()}
    for offset, value in enumerate(values):
        assert got[offset] == _rule(value), value

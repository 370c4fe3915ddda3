"""Line parsers equal their validity rules on random lines, odd ones included."""

from __future__ import annotations

import random
import re

from tidepool.functions.lines import parse_reading, parse_sales
from tests.builders import feed

INT = re.compile(r"[+-]?[0-9]+")


def _int(text, bits):
    if text is None or not INT.fullmatch(text):
        return None
    value = int(text)
    return value if -(1 << (bits - 1)) <= value < (1 << (bits - 1)) else None


def _sales(line):
    parts = line.split(",")
    if line == "":
        return "empty", None
    if len(parts) < 5:
        return "too_few_fields", None
    profit = _int(parts[4].strip(" "), 32)
    return ("bad_profit", None) if profit is None else (None, profit)


def _reading(line):
    parts = line.split(",")
    if line == "":
        return "empty", None, None
    if len(parts) < 2:
        return "too_few_fields", None, None
    ms, value = _int(parts[0].strip(" "), 64), _int(parts[1].strip(" "), 32)
    if ms is None:
        return "bad_time", None, None
    if value is None:
        return "bad_value", None, None
    return None, ms, value


def _random_field(rng):
    return rng.choice(["12", "-7", "+3", " 42 ", "007", "1.5", "2147483647", "2147483648",
                       "-2147483648", "9223372036854775807", "9223372036854775808", "", " ",
                       "\t5", "٣", "x", "1e3", "June", "Cup"])


def test_parsers_match_rules(spark):
    rng = random.Random(8)
    lines = ["", ",", ",,,,", "a,b,c,d,5", "01-06-2018,June,Category5,Bat,12"]
    for _ in range(400):
        lines.append(",".join(_random_field(rng) for _ in range(rng.randint(1, 7))))
    df = feed(spark, lines)
    sales = {r.seq: (r.reason, r.profit) for r in parse_sales(df).collect()}
    readings = {r.seq: (r.reason, r.ms, r.value) for r in parse_reading(df).collect()}
    for i, line in enumerate(lines, start=1):
        assert sales[i] == _sales(line), repr(line)
        assert readings[i] == _reading(line), repr(line)

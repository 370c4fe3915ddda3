"""Small input tables built in tests, in the landed tables' shapes."""

from __future__ import annotations

import datetime as dt

EPOCH = dt.datetime(1970, 1, 1)
FEED_SCHEMA = "seq long, arrived_at timestamp, feed string, line string"
KAFKA_SCHEMA = ("key binary, value binary, topic string, partition int, offset long, "
                "timestamp timestamp, timestampType int")
TWEET_SCHEMA = "seq long, received_at timestamp, payload string"


def at_ms(ms: int) -> dt.datetime:
    return EPOCH + dt.timedelta(milliseconds=ms)


def feed(spark, lines, step_ms=500, feed_name="feeder-a:9000"):
    """Lines in arrival order; seq starts at 1, arrival every ``step_ms``."""
    rows = [(i + 1, at_ms(i * step_ms), feed_name, line) for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, FEED_SCHEMA)


def kafka(spark, values, topic="t", seconds=None, keys=None, partition=0):
    """Records with offsets 0, 1, ... and record times in seconds."""
    rows = []
    for i, value in enumerate(values):
        ts = at_ms(1000 * (seconds[i] if seconds else i))
        key = keys[i] if keys else None
        rows.append((None if key is None else key.encode(),
                     None if value is None else value.encode("utf-8"),
                     topic, partition, i, ts, 0))
    return spark.createDataFrame(rows, KAFKA_SCHEMA)


def tweets(spark, payloads):
    rows = [(i + 1, at_ms(i * 1000), p) for i, p in enumerate(payloads)]
    return spark.createDataFrame(rows, TWEET_SCHEMA)

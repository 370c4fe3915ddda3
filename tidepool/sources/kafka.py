"""Kafka records, read live from a broker or from a landed dump.

A landed dump has exactly the columns Spark's Kafka source produces
(``key, value, topic, partition, offset, timestamp, timestampType``), so
every decode step below works unchanged on a live stream.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

RECORD_ID = ["topic", "partition", "offset"]
# Arrival order across partitions: record time first, then the partition and
# its offset, which makes the order total and repeatable.
ARRIVAL_ORDER = ["timestamp", "partition", "offset"]


def kafka_stream(spark: SparkSession, bootstrap_servers: str, topic: str,
                 starting_offsets: str = "earliest",
                 max_offsets_per_trigger: int | None = None,
                 options: dict[str, str] | None = None) -> DataFrame:
    """Subscribe to a topic.  Offsets are tracked in the query's checkpoint,
    so a restarted query resumes after the last committed micro-batch."""
    reader = (spark.readStream.format("kafka")
              .option("kafka.bootstrap.servers", bootstrap_servers)
              .option("subscribe", topic)
              .option("startingOffsets", starting_offsets))
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", str(max_offsets_per_trigger))
    for key, value in (options or {}).items():
        reader = reader.option(key, value)
    return reader.load()


def distinct_records(records: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One row per record: redelivered copies share ``(topic, partition, offset)``.

    Copies are exact, so removing duplicate rows keeps each record once.
    ``distinct`` plans a hash aggregate with partial aggregation before the
    shuffle, so a record delivered many times collapses map-side instead of
    piling onto one task (keeping the first of each id instead would need a
    sort of every task's rows).  On a stream, use ``dropDuplicates`` on the
    record id, whose state Spark keeps across micro-batches.

    ``columns`` keeps only those columns besides the record id; since copies
    are exact, this gives the same records and lets the scan skip the rest.
    """
    if columns is not None:
        records = records.select(*RECORD_ID, *[c for c in columns if c not in RECORD_ID])
    if records.isStreaming:
        return records.dropDuplicates(RECORD_ID)
    return records.distinct()


def message_text(value: Column) -> Column:
    """Record bytes as text, unchanged; null stays null."""
    return value.cast("string")


def decoded_records(records: DataFrame) -> DataFrame:
    """Distinct records with key and value decoded as UTF-8 text."""
    return (distinct_records(records)
            .select("topic", "partition", "offset",
                    message_text(F.col("key")).alias("key"),
                    message_text(F.col("value")).alias("value"),
                    "timestamp"))

"""Completeness and de-duplication of landed Kafka dumps."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.sources.kafka import RECORD_ID
from tidepool.sources.tables import read_table

KAFKA_COLUMNS = ["key", "value", "topic", "partition", "offset", "timestamp", "timestampType"]


def partition_progress_from(*dumps: DataFrame) -> DataFrame:
    """Per (topic, partition): offset range, distinct records, missing
    offsets, redelivered copies and the span of record times.  Copies are
    first counted per offset, so the second aggregate sees one row per
    record."""
    rows = dumps[0].select(*RECORD_ID, "timestamp")
    for more in dumps[1:]:
        rows = rows.unionByName(more.select(*RECORD_ID, "timestamp"))
    per_offset = (rows.groupBy(*RECORD_ID)
                  .agg(F.count(F.lit(1)).alias("_rows"), F.min("timestamp").alias("_first"),
                       F.max("timestamp").alias("_last")))
    return (per_offset.groupBy("topic", "partition")
            .agg(F.min("offset").alias("min_offset"), F.max("offset").alias("max_offset"),
                 F.count(F.lit(1)).alias("records"),
                 (F.sum("_rows") - F.count(F.lit(1))).alias("copies"),
                 F.min("_first").alias("first_time"), F.max("_last").alias("last_time"))
            .withColumn("missing", F.col("max_offset") - F.col("min_offset") + 1 - F.col("records"))
            .select("topic", "partition", "min_offset", "max_offset", "records", "missing",
                    "copies", "first_time", "last_time"))


def kafka_partition_progress(spark: SparkSession, base_dir: str) -> DataFrame:
    return partition_progress_from(read_table(spark, base_dir, "op_records"),
                                   read_table(spark, base_dir, "chat_records"))


def record_dedup_from(dump: DataFrame) -> DataFrame:
    """Each record once, all columns unchanged, with its number of copies.

    Copies are exact, so grouping on every column is grouping on the record
    id; it keeps the aggregate hash-based with partial counts."""
    return dump.groupBy(*KAFKA_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))


def kafka_record_dedup(spark: SparkSession, base_dir: str) -> DataFrame:
    return record_dedup_from(read_table(spark, base_dir, "op_records"))


# Reference SQL (DuckDB, tables as views under their names).
KAFKA_PARTITION_PROGRESS_SQL = """
WITH r AS (SELECT topic, partition, "offset", timestamp FROM op_records
           UNION ALL SELECT topic, partition, "offset", timestamp FROM chat_records)
SELECT topic, partition, min("offset") AS min_offset, max("offset") AS max_offset,
       count(DISTINCT "offset") AS records,
       max("offset") - min("offset") + 1 - count(DISTINCT "offset") AS missing,
       count(*) - count(DISTINCT "offset") AS copies,
       min(timestamp) AS first_time, max(timestamp) AS last_time
FROM r GROUP BY topic, partition"""

KAFKA_RECORD_DEDUP_SQL = """
SELECT any_value(key) AS key, any_value(value) AS value, topic, partition, "offset",
       any_value(timestamp) AS timestamp, any_value(timestampType) AS timestampType,
       count(*) AS copies
FROM op_records GROUP BY topic, partition, "offset\""""


def write_record_dedup(spark: SparkSession, base_dir: str, table: str, path: str) -> None:
    """The de-duplicated records of a landed dump as a Parquet table."""
    from tidepool.sinks.files import write_parquet
    write_parquet(record_dedup_from(read_table(spark, base_dir, table)), path)

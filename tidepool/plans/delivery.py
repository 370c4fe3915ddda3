"""Jobs whose result is what a restartable streaming write left behind.

Each runs the streaming job over the landed table into a fresh folder
under the shared folder, restarts it from its checkpoint (which must find
nothing new to do), and returns what the output folder holds.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.session import new_run_dir
from tidepool.sinks.hourly import HourlyFolders
from tidepool.sources.tables import read_table_stream
from tidepool.streaming.jobs import (english_tweets_hourly_stream, operations_to_parquet_stream,
                                     reading_archive_stream)


def _finish(*queries) -> None:
    for query in queries:
        query.awaitTermination()


def operations_to_parquet_resumable(spark: SparkSession, base_dir: str) -> DataFrame:
    """Valid operation records written by a stream that was stopped and
    restarted: one row per distinct valid record, none lost or repeated."""
    run = new_run_dir(spark, "operations")
    out, quarantine, checkpoint = (os.path.join(run, p) for p in ("valid", "quarantine", "checkpoint"))
    for _ in range(2):  # first run, then a restart from the checkpoint
        _finish(*operations_to_parquet_stream(read_table_stream(spark, base_dir, "op_records"),
                                              out, quarantine, checkpoint))
    return spark.read.parquet(out).select("partition", "offset", "event_time",
                                          "table_name", "operation")


def tweets_to_hourly_text(spark: SparkSession, base_dir: str) -> DataFrame:
    """English tweet lines written into hourly folders by a restartable
    stream, read back as ``(bucket, line)``."""
    run = new_run_dir(spark, "tweets-hourly")
    folders = HourlyFolders(spark, f"{run}/lines", "text")
    for _ in range(2):
        _finish(english_tweets_hourly_stream(read_table_stream(spark, base_dir, "tweet_stream"),
                                             folders, f"{run}/checkpoint"))
    return folders.read().select("bucket", F.col("value").alias("line"))


def reading_archive(spark: SparkSession, base_dir: str) -> DataFrame:
    """What every hourly folder of the reading archive holds after a stream
    has filled it and its small files have been merged."""
    run = new_run_dir(spark, "readings-hourly")
    folders = HourlyFolders(spark, f"{run}/readings")
    _finish(reading_archive_stream(read_table_stream(spark, base_dir, "reading_feed"), folders, f"{run}/checkpoint"))
    folders.merge()
    folders.remove_replaced()
    return folders.read().groupBy("bucket").agg(
        F.count(F.lit(1)).alias("rows"), F.min("seq").alias("first_seq"), F.max("seq").alias("last_seq"),
        F.count_distinct("file").alias("files"))


# DuckDB SQL over the feed as a view; all its hours fit into one file each.
READING_ARCHIVE_SQL = """
SELECT strftime(arrived_at, '%Y-%m-%d--%H') AS bucket, count(*) AS rows, min(seq) AS first_seq,
       max(seq) AS last_seq, CAST(1 AS BIGINT) AS files
FROM reading_feed GROUP BY 1"""

"""Published window sums, and what late readings change in them.

A window's sum is published without the readings that arrive after it has
closed.  The stored table keeps both figures side by side: what was published
and what all readings so far add up to.  A late reading changes the second
one, in the parts of the table that hold its hour, and nothing else.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.operators.windows import on_time, tumbling, window_bounds, with_watermark
from tidepool.plans.readings import valid_from
from tidepool.session import new_run_dir
from tidepool.sinks.keyed import KeyedTable, merge_stream
from tidepool.sources.tables import read_table_stream

HOUR = "window_start_ms div 3600000"
FIGURES = ["published_total", "published_rows", "total", "rows"]


def window_figures(feed: DataFrame, size="5 seconds", delay=0, high: int | None = None) -> DataFrame:
    """Published and complete sums of every window that ``feed`` has readings of.

    ``high`` is the largest event time of readings that came before.
    ``last_ms`` is the largest event time in the window.
    """
    marked = with_watermark(valid_from(feed).select("seq", "ms", "value"), ["seq"], "ms", delay, high=high)
    counts = on_time(F.col("window_end_ms"), F.col("watermark_ms"))
    return (tumbling(marked, "ms", size).groupBy("window_start_ms", "window_end_ms").agg(
        F.coalesce(F.sum(F.when(counts, F.col("value"))), F.lit(0)).alias("published_total"),
        F.count(F.when(counts, 1)).alias("published_rows"), F.sum("value").alias("total"),
        F.count(F.lit(1)).alias("rows"), F.max("ms").alias("last_ms")))


def _added(new: DataFrame, stored: DataFrame | None) -> DataFrame:
    figures = new if stored is None else new.unionByName(stored)
    return figures.groupBy("window_start_ms", "window_end_ms").agg(
        *[F.sum(name).alias(name) for name in FIGURES], F.max("last_ms").alias("last_ms"))


def window_table(spark: SparkSession, root: str, parts: int = 32) -> KeyedTable:
    """The stored table of window sums; windows of one hour share a part."""
    return KeyedTable(spark, root, HOUR, parts)


def window_figures_stream(feed: DataFrame, table: KeyedTable, checkpoint: str, size="5 seconds", delay=0,
                          trigger: dict | None = None):
    """Keep ``table`` up to date with the feed, whose micro-batches follow ``seq``.

    The largest event time so far decides which readings are late; the
    table itself knows it.
    """
    def take_in(batch: DataFrame, number: int) -> None:
        stored = table.read()
        high = None if stored is None else stored.agg(F.max("last_ms")).first()[0]
        table.merge(number, window_figures(batch, size, delay, high), _added)

    return merge_stream(feed, take_in, checkpoint, trigger)


def published(table: DataFrame) -> DataFrame:
    """The sums as first published."""
    return window_bounds(table.where("published_rows > 0")).select(
        "window_start", "window_end", F.col("published_total").alias("total"), F.col("published_rows").alias("rows"))


def corrected(table: DataFrame) -> DataFrame:
    """The sums with all late readings in them."""
    return window_bounds(table).select("window_start", "window_end", "total", "rows")


def corrections(table: DataFrame) -> DataFrame:
    """The windows whose published sums miss late readings, with both figures."""
    return window_bounds(table.where("rows > published_rows")).select("window_start", "window_end", *FIGURES)


def reading_window_corrections(spark: SparkSession, base_dir: str) -> DataFrame:
    """Windows that late readings changed after the whole feed has streamed into a table of sums."""
    run = new_run_dir(spark, "window-sums")
    table = window_table(spark, f"{run}/table")
    window_figures_stream(read_table_stream(spark, base_dir, "reading_feed"), table, f"{run}/checkpoint").awaitTermination()
    return corrections(table.read())


# DuckDB SQL for the default parameters, over the feed as a view under its name.
READING_WINDOW_CORRECTIONS_SQL = """
WITH fields AS (SELECT seq, string_split(line, ',') AS f FROM reading_feed),
valid AS (
  SELECT seq, TRY_CAST(trim(f[1], ' ') AS BIGINT) AS ms, TRY_CAST(trim(f[2], ' ') AS INTEGER) AS value
  FROM fields WHERE len(f) >= 2 AND regexp_full_match(trim(f[1], ' '), '[+-]?[0-9]+')
                AND regexp_full_match(trim(f[2], ' '), '[+-]?[0-9]+')),
marked AS (
  SELECT *, ms - (((ms % 5000) + 5000) % 5000) AS start,
         max(ms) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS high
  FROM valid WHERE ms IS NOT NULL AND value IS NOT NULL),
judged AS (SELECT *, high IS NULL OR start + 5000 > high AS counts FROM marked)
SELECT make_timestamp(start * 1000) AS window_start, make_timestamp((start + 5000) * 1000) AS window_end,
       CAST(coalesce(sum(value) FILTER (counts), 0) AS BIGINT) AS published_total,
       count(*) FILTER (counts) AS published_rows, CAST(sum(value) AS BIGINT) AS total, count(*) AS rows
FROM judged GROUP BY start HAVING count(*) > count(*) FILTER (counts)"""

"""Jobs over the reading feed: ``ms,value`` lines from many feeders.

Event time comes from the line; arrival order is ``seq`` over all feeds.
Windowed sums over all feeds are unkeyed, which a naive plan runs in one
task; here fixed windows shuffle by window and everything that depends on
arrival order (watermarks, positions) uses the parallel prefix scan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.functions.lines import millis_to_timestamp, parse_reading, timestamp_to_millis
from tidepool.functions.times import utc_hour
from tidepool.operators.ordered import (Running, arrival_index, materialize, order_splits,
                                        previous_max, running)
from tidepool.operators.sessions import session_totals, spans
from tidepool.operators.windows import (duration_ms, floor_to, on_time, sliding_aggregate, tumbling,
                                        window_bounds, with_watermark)
from tidepool.sources.tables import read_table


def reading_feed(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "reading_feed")


def validated_from(feed: DataFrame) -> DataFrame:
    return parse_reading(feed)


def valid_from(feed: DataFrame) -> DataFrame:
    return validated_from(feed).filter(F.col("reason").isNull())


def readings_validated(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per line: event time and value, or why the line was rejected."""
    return (validated_from(reading_feed(spark, base_dir))
            .select("seq", "feed", "arrived_at", "event_time", "value", "reason"))


def _window_sums(rows: DataFrame) -> DataFrame:
    agg = (rows.groupBy("window_start_ms", "window_end_ms")
           .agg(F.sum("value").alias("total"), F.count(F.lit(1)).alias("rows")))
    return window_bounds(agg).select("window_start", "window_end", "total", "rows")


def reading_tumbling_sum_from(feed: DataFrame, size="5 seconds", delay=0) -> DataFrame:
    """Sum per tumbling event-time window over all feeds; a row is left out of
    its window when the window has ended by the watermark at its arrival."""
    valid = valid_from(feed)
    marked = with_watermark(valid, ["seq"], "ms", delay, splits=order_splits(feed, "seq"))
    win = tumbling(marked, "ms", size)
    return _window_sums(win.filter(on_time(F.col("window_end_ms"), F.col("watermark_ms"))))


def reading_tumbling_sum(spark: SparkSession, base_dir: str) -> DataFrame:
    return reading_tumbling_sum_from(reading_feed(spark, base_dir))


def reading_sliding_sum_from(feed: DataFrame, size="4 seconds", slide="2 seconds",
                             delay=0) -> DataFrame:
    """Sum per sliding window over all feeds; lateness is judged per window,
    so a row can count in a later window and not an earlier one."""
    valid = valid_from(feed)
    marked = with_watermark(valid, ["seq"], "ms", delay, splits=order_splits(feed, "seq"))
    sums = sliding_aggregate(marked, [], "ms", size, slide,
                             {"total": ("sum", "value"), "rows": ("count", None)},
                             watermark="watermark_ms")
    return window_bounds(sums).select("window_start", "window_end", "total", "rows")


def reading_sliding_sum(spark: SparkSession, base_dir: str) -> DataFrame:
    return reading_sliding_sum_from(reading_feed(spark, base_dir))


def in_open_session(gap_ms: int) -> Column:
    """Whether a burst that a row opens would still be open when the row arrives."""
    return (F.col("watermark_ms").isNull()
            | F.coalesce(F.try_add("ms", F.lit(gap_ms)) > F.col("watermark_ms"), F.lit(True)))


def reading_session_sum_from(feed: DataFrame, gap="1 second", delay=0) -> DataFrame:
    """Sum per burst over all feeds.  A row is late when its own session would
    already have closed: event time plus gap at or before the watermark."""
    gap_ms = duration_ms(gap)
    valid = valid_from(feed)
    marked = with_watermark(valid, ["seq"], "ms", delay, splits=order_splits(feed, "seq"))
    counted = marked.filter(in_open_session(gap_ms))
    sessions = session_totals(counted, [], "ms", gap_ms,
                              {"total": ("sum", "value"), "rows": ("count", None)})
    return sessions.select(millis_to_timestamp(F.col("session_start_ms")).alias("session_start"),
                           millis_to_timestamp(F.col("session_end_ms")).alias("session_end"),
                           "total", "rows")


def reading_session_sum(spark: SparkSession, base_dir: str) -> DataFrame:
    return reading_session_sum_from(reading_feed(spark, base_dir))


def late_reading_report_from(feed: DataFrame, size="5 seconds", delay=0) -> DataFrame:
    """The rows a tumbling window with the given delay drops as late."""
    valid = valid_from(feed)
    marked = with_watermark(valid, ["seq"], "ms", delay, splits=order_splits(feed, "seq"))
    win = tumbling(marked, "ms", size)
    late = win.filter(~on_time(F.col("window_end_ms"), F.col("watermark_ms")))
    return late.select("seq", "feed", "event_time",
                       millis_to_timestamp(F.col("window_end_ms")).alias("window_end"),
                       millis_to_timestamp(F.col("watermark_ms")).alias("watermark"),
                       F.try_subtract("watermark_ms", "ms").alias("lateness_ms"))


def late_reading_report(spark: SparkSession, base_dir: str) -> DataFrame:
    return late_reading_report_from(reading_feed(spark, base_dir))


def feed_tumbling_stats_from(feed: DataFrame, size="1 minute") -> DataFrame:
    """Count, sum, min and max per feed and tumbling window; every valid row
    counts however late it arrives."""
    win = tumbling(valid_from(feed), "ms", size)
    agg = (win.groupBy("feed", "window_start_ms", "window_end_ms")
           .agg(F.count(F.lit(1)).alias("rows"), F.sum("value").alias("total"),
                F.min("value").alias("min_value"), F.max("value").alias("max_value")))
    return window_bounds(agg).select("feed", "window_start", "window_end", "rows", "total",
                                     "min_value", "max_value")


def feed_tumbling_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    return feed_tumbling_stats_from(reading_feed(spark, base_dir))


def feed_sessions_from(feed: DataFrame, gap="30 seconds") -> DataFrame:
    """Per feed, bursts separated by more than ``gap`` of event time."""
    sessions = session_totals(valid_from(feed), ["feed"], "ms", gap,
                              {"rows": ("count", None), "total": ("sum", "value")})
    return sessions.select("feed",
                           millis_to_timestamp(F.col("session_start_ms")).alias("session_start"),
                           millis_to_timestamp(F.col("session_end_ms")).alias("session_end"),
                           "rows", "total")


def feed_sessions(spark: SparkSession, base_dir: str) -> DataFrame:
    return feed_sessions_from(reading_feed(spark, base_dir))


def reading_arrival_index_from(feed: DataFrame) -> DataFrame:
    """Every line's 1-based position in arrival order, valid or not."""
    return arrival_index(feed.select("seq"), ["seq"]).select("seq", "position")


def reading_arrival_index(spark: SparkSession, base_dir: str) -> DataFrame:
    return reading_arrival_index_from(reading_feed(spark, base_dir))


def feed_quality_summary_from(feed: DataFrame, late_after="60 seconds") -> DataFrame:
    """Per feed: lines, malformed lines, replays, late rows and arrival span.

    A replay repeats an earlier line of the same feed, so replays are lines
    minus distinct lines.  A valid row is late when its event time is more
    than ``late_after`` behind the feed's high-water mark at its arrival.
    """
    late_ms = duration_ms(late_after)
    checked = validated_from(feed)
    per_line = (checked.groupBy("feed", "line")
                .agg(F.count(F.lit(1)).alias("_copies"),
                     F.sum(F.col("reason").isNotNull().cast("long")).alias("_invalid"),
                     F.min("arrived_at").alias("_first"), F.max("arrived_at").alias("_last")))
    per_feed = (per_line.groupBy("feed")
                .agg(F.sum("_copies").alias("lines"), F.sum("_invalid").alias("invalid"),
                     (F.sum("_copies") - F.count(F.lit(1))).alias("replays"),
                     F.min("_first").alias("first_arrival"),
                     F.max("_last").alias("last_arrival")))
    valid = checked.filter(F.col("reason").isNull())
    marked = previous_max(valid, ["seq"], "ms", "_high", keys=["feed"],
                          splits=order_splits(feed, "seq"))
    late = (marked.filter(F.col("ms") < F.try_subtract("_high", F.lit(late_ms)))
            .groupBy("feed").agg(F.count(F.lit(1)).alias("late")))
    return (per_feed.join(late, "feed", "left")
            .select("feed", "lines", "invalid", "replays",
                    F.coalesce(F.col("late"), F.lit(0)).alias("late"),
                    "first_arrival", "last_arrival"))


def feed_quality_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    return feed_quality_summary_from(reading_feed(spark, base_dir))


def repeated_reading_lines_from(feed: DataFrame) -> DataFrame:
    """(feed, line) pairs sent more than once, with copies and first/last seq."""
    return (feed.groupBy("feed", "line")
            .agg(F.count(F.lit(1)).alias("copies"), F.min("seq").alias("first_seq"),
                 F.max("seq").alias("last_seq"))
            .filter(F.col("copies") >= 2))


def repeated_reading_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    return repeated_reading_lines_from(reading_feed(spark, base_dir))


def feed_sliding_avg_from(feed: DataFrame, size="1 minute", slide="10 seconds") -> DataFrame:
    """Moving average per feed over sliding event-time windows."""
    agg = sliding_aggregate(valid_from(feed), ["feed"], "ms", size, slide,
                            {"rows": ("count", None), "_sum": ("sum", "value")})
    return (window_bounds(agg)
            .select("feed", "window_start", "window_end", "rows",
                    (F.col("_sum").cast("double") / F.col("rows")).alias("avg_value")))


def feed_sliding_avg(spark: SparkSession, base_dir: str) -> DataFrame:
    return feed_sliding_avg_from(reading_feed(spark, base_dir))


def feed_silence_gaps_from(feed: DataFrame, threshold="60 seconds") -> DataFrame:
    """Per feed, stretches of event time longer than ``threshold`` with no
    valid reading, between consecutive distinct event times.

    Readings too close for a gap between them are first reduced to their
    first and last time, so a busy feed is as little to sort as a quiet one."""
    threshold_ms = duration_ms(threshold)
    busy = materialize(spans(valid_from(feed), ["feed"], "ms", threshold_ms, {}))
    prev = previous_max(busy, ["first_ms"], "last_ms", "_prev", keys=["feed"])
    gap_ms = F.try_subtract("first_ms", "_prev")
    gaps = prev.filter(F.col("_prev").isNotNull() & F.coalesce(gap_ms > threshold_ms, F.lit(True)))
    return gaps.select("feed", millis_to_timestamp(F.col("_prev")).alias("gap_start"),
                       millis_to_timestamp(F.col("first_ms")).alias("gap_end"), gap_ms.alias("gap_ms"))


def feed_silence_gaps(spark: SparkSession, base_dir: str) -> DataFrame:
    return feed_silence_gaps_from(reading_feed(spark, base_dir))


def feed_arrival_lag_from(feed: DataFrame) -> DataFrame:
    """Per feed and arrival hour: how far arrival lags behind event time."""
    lagged = (valid_from(feed)
              .withColumn("_lag", F.try_subtract(timestamp_to_millis(F.col("arrived_at")), F.col("ms")))
              .withColumn("hour", utc_hour(F.col("arrived_at"))))
    return (lagged.groupBy("feed", "hour")
            .agg(F.count(F.lit(1)).alias("rows"), F.min("_lag").alias("min_lag_ms"),
                 F.max("_lag").alias("max_lag_ms"),
                 F.sum((F.col("_lag") > 60_000).cast("long")).alias("over_minute")))


def feed_arrival_lag(spark: SparkSession, base_dir: str) -> DataFrame:
    return feed_arrival_lag_from(reading_feed(spark, base_dir))


def approx_value_quantiles_from(feed: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Exact row count and approximate p50/p90/p99 of values per feed.

    ``percentile_approx`` keeps a bounded quantile sketch per task and merges
    them; with ``accuracy`` 10,000 the rank error is at most 1/10,000 of the
    feed's rows.  Returned values occur in the data."""
    agg = (valid_from(feed).groupBy("feed")
           .agg(F.count(F.lit(1)).alias("rows"),
                F.percentile_approx("value", [0.5, 0.9, 0.99], accuracy).alias("_q")))
    return agg.select("feed", "rows", F.col("_q")[0].alias("p50"),
                      F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99"))


def approx_value_quantiles_per_feed(spark: SparkSession, base_dir: str) -> DataFrame:
    return approx_value_quantiles_from(reading_feed(spark, base_dir))


def sample_from(feed: DataFrame, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """Keep each row with probability ``fraction``, decided by a hash of the
    seed and the row's ``seq`` alone: the same rows at any parallelism and
    in any micro-batch split."""
    mantissa = 1 << 53
    u = (F.xxhash64(F.lit(seed).cast("long"), F.col("seq")).bitwiseAND(F.lit(mantissa - 1))
         .cast("double") / float(mantissa))
    return feed.filter(u < F.lit(fraction)).select("seq", "feed", "line")


def sampled_readings(spark: SparkSession, base_dir: str) -> DataFrame:
    return sample_from(reading_feed(spark, base_dir))


DAY_MS = 86_400_000


def usual_values_from(feed: DataFrame) -> DataFrame:
    """The median value of every feed and UTC day of event time: ``feed, day_ms, usual_value``.

    Of an even number of values it is the lower middle one.  Equal values are
    counted first, and the counts are added up along the values by many
    tasks, so no task holds a feed's readings or even all its values.
    """
    day = floor_to(F.col("ms"), DAY_MS).alias("day_ms")
    counts = materialize(valid_from(feed).groupBy("feed", day, "value").agg(F.count(F.lit(1)).alias("n")))
    upto = running(counts, ["feed", "day_ms"], ["value"], Running(sums={"upto": "n"}))
    halves = counts.groupBy("feed", "day_ms").agg(F.ceil(F.sum("n") / 2).alias("half"))
    return (upto.join(halves, ["feed", "day_ms"]).filter(F.col("upto") >= F.col("half"))
            .groupBy("feed", "day_ms").agg(F.min("value").alias("usual_value")))


def reading_spike_alerts_from(feed: DataFrame, factor: int = 10) -> DataFrame:
    """Readings above ``factor`` times what their feed usually sent the day before.

    The usual value counts as 1 at least, so readings up to ``factor`` are
    left out before they are matched with it.  Without readings on the day
    before there is no alert.
    """
    usual = usual_values_from(feed).select(
        "feed", F.try_add("day_ms", F.lit(DAY_MS)).alias("day_ms"), F.greatest("usual_value", F.lit(1)).alias("usual_value"))
    high = valid_from(feed).filter(F.col("value") > factor).withColumn("day_ms", floor_to(F.col("ms"), DAY_MS))
    return (high.join(usual, ["feed", "day_ms"]).filter(F.col("value") > F.col("usual_value").cast("long") * factor)
            .select("seq", "feed", "event_time", "value", "usual_value"))


def reading_spike_alerts(spark: SparkSession, base_dir: str) -> DataFrame:
    return reading_spike_alerts_from(reading_feed(spark, base_dir))


# Reference SQL (DuckDB, tables as views under their names) stating what the
# jobs above compute with their default parameters.
_VALID_READINGS_CTE = """
rd_split AS (
  SELECT seq, feed, arrived_at, line, string_split(line, ',') AS f FROM reading_feed),
rd_checked AS (
  SELECT *, CASE WHEN regexp_full_match(trim(f[1], ' '), '[+-]?[0-9]+')
                 THEN TRY_CAST(trim(f[1], ' ') AS BIGINT) END AS t,
            CASE WHEN regexp_full_match(trim(f[2], ' '), '[+-]?[0-9]+')
                 THEN TRY_CAST(trim(f[2], ' ') AS INTEGER) END AS v
  FROM rd_split),
rd_reason AS (
  SELECT *, CASE WHEN line = '' THEN 'empty' WHEN len(f) < 2 THEN 'too_few_fields'
                 WHEN t IS NULL THEN 'bad_time' WHEN v IS NULL THEN 'bad_value' END AS reason
  FROM rd_checked),
rd_valid AS (
  SELECT seq, feed, arrived_at, line, t AS ms, v AS value FROM rd_reason WHERE reason IS NULL),
rd_marked AS (
  SELECT *, max(ms) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS wm
  FROM rd_valid)"""

READINGS_VALIDATED_SQL = f"""
WITH {_VALID_READINGS_CTE}
SELECT seq, feed, arrived_at,
       CASE WHEN reason IS NULL THEN make_timestamp(t * 1000) END AS event_time,
       CASE WHEN reason IS NULL THEN v END AS value, reason
FROM rd_reason"""

READING_TUMBLING_SUM_SQL = f"""
WITH {_VALID_READINGS_CTE},
w AS (SELECT *, ms - (((ms % 5000) + 5000) % 5000) AS ws FROM rd_marked)
SELECT make_timestamp(ws * 1000) AS window_start, make_timestamp((ws + 5000) * 1000) AS window_end,
       CAST(sum(value) AS BIGINT) AS total, count(*) AS rows
FROM w WHERE wm IS NULL OR ws + 5000 > wm GROUP BY ws"""

READING_SLIDING_SUM_SQL = f"""
WITH {_VALID_READINGS_CTE},
w AS (SELECT m.*, (ms - (((ms % 2000) + 2000) % 2000)) - k * 2000 AS ws
      FROM rd_marked m CROSS JOIN range(0, 2) r(k))
SELECT make_timestamp(ws * 1000) AS window_start, make_timestamp((ws + 4000) * 1000) AS window_end,
       CAST(sum(value) AS BIGINT) AS total, count(*) AS rows
FROM w WHERE ws + 4000 > ms AND (wm IS NULL OR ws + 4000 > wm) GROUP BY ws"""

READING_SESSION_SUM_SQL = f"""
WITH {_VALID_READINGS_CTE},
c AS (SELECT * FROM rd_marked WHERE wm IS NULL OR ms + 1000 > wm),
s AS (SELECT *, CASE WHEN lag(ms) OVER (ORDER BY ms, seq) IS NULL
                       OR ms - lag(ms) OVER (ORDER BY ms, seq) > 1000 THEN 1 ELSE 0 END AS new_s
      FROM c),
g AS (SELECT *, sum(new_s) OVER (ORDER BY ms, seq ROWS UNBOUNDED PRECEDING) AS sid FROM s)
SELECT make_timestamp(min(ms) * 1000) AS session_start,
       make_timestamp((max(ms) + 1000) * 1000) AS session_end,
       CAST(sum(value) AS BIGINT) AS total, count(*) AS rows
FROM g GROUP BY sid"""

LATE_READING_REPORT_SQL = f"""
WITH {_VALID_READINGS_CTE},
w AS (SELECT *, ms - (((ms % 5000) + 5000) % 5000) + 5000 AS we FROM rd_marked)
SELECT seq, feed, make_timestamp(ms * 1000) AS event_time, make_timestamp(we * 1000) AS window_end,
       make_timestamp(wm * 1000) AS watermark, wm - ms AS lateness_ms
FROM w WHERE wm IS NOT NULL AND we <= wm"""

FEED_TUMBLING_STATS_SQL = f"""
WITH {_VALID_READINGS_CTE},
w AS (SELECT *, ms - (((ms % 60000) + 60000) % 60000) AS ws FROM rd_valid)
SELECT feed, make_timestamp(ws * 1000) AS window_start, make_timestamp((ws + 60000) * 1000) AS window_end,
       count(*) AS rows, CAST(sum(value) AS BIGINT) AS total, min(value) AS min_value,
       max(value) AS max_value
FROM w GROUP BY feed, ws"""

FEED_SESSIONS_SQL = f"""
WITH {_VALID_READINGS_CTE},
s AS (SELECT *, CASE WHEN lag(ms) OVER p IS NULL OR ms - lag(ms) OVER p > 30000
                     THEN 1 ELSE 0 END AS new_s
      FROM rd_valid WINDOW p AS (PARTITION BY feed ORDER BY ms, seq)),
g AS (SELECT *, sum(new_s) OVER (PARTITION BY feed ORDER BY ms, seq ROWS UNBOUNDED PRECEDING) AS sid
      FROM s)
SELECT feed, make_timestamp(min(ms) * 1000) AS session_start,
       make_timestamp((max(ms) + 30000) * 1000) AS session_end, count(*) AS rows,
       CAST(sum(value) AS BIGINT) AS total
FROM g GROUP BY feed, sid"""

READING_ARRIVAL_INDEX_SQL = """
SELECT seq, row_number() OVER (ORDER BY seq) AS position FROM reading_feed"""

FEED_QUALITY_SUMMARY_SQL = f"""
WITH {_VALID_READINGS_CTE},
lines AS (SELECT feed, count(*) AS lines, count(*) FILTER (WHERE reason IS NOT NULL) AS invalid,
                 count(*) - count(DISTINCT line) AS replays, min(arrived_at) AS first_arrival,
                 max(arrived_at) AS last_arrival
          FROM rd_reason GROUP BY feed),
hw AS (SELECT feed, ms, max(ms) OVER (PARTITION BY feed ORDER BY seq
                                      ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS h
       FROM rd_valid),
late AS (SELECT feed, count(*) FILTER (WHERE ms < h - 60000) AS late FROM hw GROUP BY feed)
SELECT l.feed, lines, invalid, replays, coalesce(late, 0) AS late, first_arrival, last_arrival
FROM lines l LEFT JOIN late USING (feed)"""

REPEATED_READING_LINES_SQL = """
SELECT feed, line, count(*) AS copies, min(seq) AS first_seq, max(seq) AS last_seq
FROM reading_feed GROUP BY feed, line HAVING count(*) >= 2"""

FEED_SLIDING_AVG_SQL = f"""
WITH {_VALID_READINGS_CTE},
w AS (SELECT v.*, (ms - (((ms % 10000) + 10000) % 10000)) - k * 10000 AS ws
      FROM rd_valid v CROSS JOIN range(0, 6) r(k))
SELECT feed, make_timestamp(ws * 1000) AS window_start,
       make_timestamp((ws + 60000) * 1000) AS window_end, count(*) AS rows,
       CAST(sum(value) AS DOUBLE) / count(*) AS avg_value
FROM w WHERE ws + 60000 > ms GROUP BY feed, ws"""

FEED_SILENCE_GAPS_SQL = f"""
WITH {_VALID_READINGS_CTE},
t AS (SELECT DISTINCT feed, ms FROM rd_valid),
p AS (SELECT feed, ms, lag(ms) OVER (PARTITION BY feed ORDER BY ms) AS prev FROM t)
SELECT feed, make_timestamp(prev * 1000) AS gap_start, make_timestamp(ms * 1000) AS gap_end,
       ms - prev AS gap_ms
FROM p WHERE ms - prev > 60000"""

FEED_ARRIVAL_LAG_SQL = f"""
WITH {_VALID_READINGS_CTE},
l AS (SELECT feed, date_trunc('hour', arrived_at) AS hour,
             (epoch_us(arrived_at) // 1000) - ms AS lag_ms FROM rd_valid)
SELECT feed, hour, count(*) AS rows, min(lag_ms) AS min_lag_ms, max(lag_ms) AS max_lag_ms,
       count(*) FILTER (WHERE lag_ms > 60000) AS over_minute
FROM l GROUP BY feed, hour"""


def write_readings(spark: SparkSession, base_dir: str, table_path: str,
                   quarantine_path: str) -> None:
    """Valid readings to a typed table, rejected lines with their reason to a
    quarantine folder."""
    from tidepool.sinks.files import write_validated
    write_validated(validated_from(reading_feed(spark, base_dir)),
                    ["seq", "feed", "arrived_at", "event_time", "value"], table_path,
                    quarantine_path, ["seq", "feed", "arrived_at", "line", "reason"])


def write_late_readings(spark: SparkSession, base_dir: str, side_path: str,
                        size="5 seconds", delay=0) -> None:
    """The rows a tumbling window would drop, into a side folder."""
    from tidepool.sinks.files import write_parquet
    write_parquet(late_reading_report_from(reading_feed(spark, base_dir), size, delay), side_path)


def value_histogram_from(feed: DataFrame, width: int = 10) -> DataFrame:
    """Per feed, valid reading values counted in bins ``[start, start + width)``;
    rare values far above the usual range land in their own bins."""
    binned = valid_from(feed).withColumn(
        "bin_start", (F.col("value") - F.pmod(F.col("value"), F.lit(width))).cast("long"))
    return binned.groupBy("feed", "bin_start").agg(F.count(F.lit(1)).alias("rows"))


def reading_value_histogram(spark: SparkSession, base_dir: str) -> DataFrame:
    return value_histogram_from(reading_feed(spark, base_dir))


READING_VALUE_HISTOGRAM_SQL = f"""
WITH {_VALID_READINGS_CTE}
SELECT feed, CAST(value - (((value % 10) + 10) % 10) AS BIGINT) AS bin_start, count(*) AS rows
FROM rd_valid GROUP BY ALL"""


def replay_runs_from(feed: DataFrame) -> DataFrame:
    """Per feed, runs of consecutive replayed lines in arrival order.

    A row is a replay when its feed sent the same line at a smaller ``seq``;
    consecutive replays of a feed form a run.  Both steps are prefix scans:
    an occurrence count per ``(feed, line)`` (a line replayed many times is
    spread over order ranges, not one task) and a running count of
    non-replays per feed, which is constant along a run and so names it."""
    rows = feed.select("seq", "feed", "line", "arrived_at")
    splits = order_splits(feed, "seq")
    seen = running(rows, ["feed", "line"], ["seq"], Running(count="_copy"), splits=splits)
    flagged = materialize(seen.withColumn("_fresh", (F.col("_copy") == 1).cast("long")))
    runs = running(flagged, ["feed"], ["seq"], Running(sums={"_run": "_fresh"}), splits=splits)
    return (runs.filter(F.col("_fresh") == 0)
            .groupBy("feed", "_run")
            .agg(F.min("seq").alias("first_seq"), F.max("seq").alias("last_seq"),
                 F.count(F.lit(1)).alias("lines"), F.min("arrived_at").alias("first_arrival"),
                 F.max("arrived_at").alias("last_arrival"))
            .drop("_run"))


def feed_replay_runs(spark: SparkSession, base_dir: str) -> DataFrame:
    return replay_runs_from(reading_feed(spark, base_dir))


FEED_REPLAY_RUNS_SQL = """
WITH r AS (
  SELECT seq, feed, arrived_at,
         CASE WHEN row_number() OVER (PARTITION BY feed, line ORDER BY seq) = 1 THEN 1 ELSE 0 END
           AS fresh
  FROM reading_feed),
g AS (SELECT *, sum(fresh) OVER (PARTITION BY feed ORDER BY seq ROWS UNBOUNDED PRECEDING) AS run
      FROM r)
SELECT feed, min(seq) AS first_seq, max(seq) AS last_seq, count(*) AS lines,
       min(arrived_at) AS first_arrival, max(arrived_at) AS last_arrival
FROM g WHERE fresh = 0 GROUP BY feed, run"""

READING_SPIKE_ALERTS_SQL = f"""
WITH {_VALID_READINGS_CTE},
days AS (SELECT *, ms - (((ms % 86400000) + 86400000) % 86400000) AS day FROM rd_valid),
ranked AS (SELECT feed, day, value, row_number() OVER (PARTITION BY feed, day ORDER BY value) AS place,
                  count(*) OVER (PARTITION BY feed, day) AS n FROM days),
usual AS (SELECT feed, day, greatest(value, 1) AS usual_value FROM ranked WHERE place = (n + 1) // 2)
SELECT seq, d.feed, make_timestamp(ms * 1000) AS event_time, value, usual_value
FROM days d JOIN usual u ON u.feed = d.feed AND u.day = d.day - 86400000
WHERE value > 10 * CAST(usual_value AS BIGINT)"""

"""Streaming versions of the jobs.

Each function takes a streaming DataFrame (from Kafka, a socket, or a
folder of landed files), output folders and a checkpoint folder, and
returns the started ``StreamingQuery``.  Stateless jobs use
Spark's own streaming operators; per-row running results
use :func:`tidepool.streaming.state.run_with_state`.

Windowed aggregates are described by the functions that return a
:class:`~tidepool.streaming.windows.Windowed`; start one with
:func:`~tidepool.streaming.windows.windowed_stream`.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidepool.functions.lines import millis_to_timestamp, timestamp_to_millis
from tidepool.functions.times import hour_bucket
from tidepool.operators.sessions import merge_spans, spans
from tidepool.operators.windows import duration_ms, on_time, sliding_aggregate, tumbling, window_bounds
from tidepool.plans import chat, operations, orders, readings, sales, tweets
from tidepool.sinks.files import console
from tidepool.sinks.hourly import HourlyFolders
from tidepool.sinks.keyed import KeyedTable, merge_stream
from tidepool.sources.kafka import RECORD_ID
from tidepool.streaming.offsets import take_once
from tidepool.streaming.state import run_with_state, write_batch
from tidepool.streaming.windows import Windowed

# Part of a table of windows that windows of one hour share.
WINDOW_HOUR = "unix_micros(window_start) div 3600000000"


def _trigger(trigger: dict | None) -> dict:
    return trigger or {"availableNow": True}


def _once(state_root: str) -> Callable[[DataFrame, int], DataFrame]:
    """Leave redelivered records out of a micro-batch."""
    return lambda batch, number: take_once(batch, number, os.path.join(state_root, "offsets"))


def avg_profit_per_month_stream(feed: DataFrame, output_root: str, state_root: str,
                                checkpoint: str, trigger: dict | None = None,
                                as_text: bool = False):
    """Running average profit per month, one row per valid line, across
    micro-batches; state is ``(month, total, n)``.  With ``as_text`` each
    batch is written as ``(month,avg_profit)`` text lines."""
    def step(batch: DataFrame, carry: DataFrame | None):
        result = sales.avg_profit_per_month_from(batch, carry)
        if as_text:
            result = sales.avg_profit_lines(result)
        totals = (sales.valid_from(batch).groupBy("month")
                  .agg(F.sum("profit").alias("total"), F.count(F.lit(1)).alias("n")))
        if carry is not None:
            totals = totals.unionByName(carry.select("month", "total", "n"))
        state = totals.groupBy("month").agg(F.sum("total").alias("total"), F.sum("n").alias("n"))
        return result, state
    return run_with_state(feed, step, output_root, state_root, checkpoint, trigger,
                          output_format="text" if as_text else "parquet")


def profit_every_n_stream(feed: DataFrame, output_root: str, state_root: str,
                          checkpoint: str, every: int = 5, trigger: dict | None = None):
    """Cumulative profit at every ``every``-th line of a month; counts carry on
    across micro-batches and restarts."""
    def step(batch: DataFrame, carry: DataFrame | None):
        result = sales.profit_every_n_from(batch, every, carry)
        valid = sales.valid_from(batch)
        totals = (valid.groupBy("month")
                  .agg(F.sum("profit").alias("total_profit"),
                       F.count(F.lit(1)).alias("line_count"),
                       F.min_by(F.struct("category", "product"), F.col("seq")).alias("_f"))
                  .select("month", "total_profit", "line_count",
                          F.col("_f.category").alias("first_category"),
                          F.col("_f.product").alias("first_product"),
                          F.lit(1).alias("_rank")))
        if carry is not None:
            totals = totals.unionByName(carry.withColumn("_rank", F.lit(0)))
        state = (totals.groupBy("month")
                 .agg(F.sum("total_profit").alias("total_profit"),
                      F.sum("line_count").alias("line_count"),
                      F.min_by(F.struct("first_category", "first_product"), F.col("_rank"))
                      .alias("_f"))
                 .select("month", "total_profit", "line_count", "_f.first_category",
                         "_f.first_product"))
        return result, state
    return run_with_state(feed, step, output_root, state_root, checkpoint, trigger)


def word_count_running_stream(records: DataFrame, output_root: str, state_root: str,
                              checkpoint: str, trigger: dict | None = None):
    """Running word counts per occurrence; redelivered records count once."""
    def step(batch: DataFrame, carry: DataFrame | None):
        result = chat.word_count_running_from(batch, carry)

        def state(written: DataFrame) -> DataFrame:
            totals = written.groupBy("word").agg(F.max("n").alias("n"))
            if carry is not None:
                totals = totals.unionByName(carry.select("word", "n"))
            return totals.groupBy("word").agg(F.max("n").alias("n"))
        return result, state
    return run_with_state(records, step, output_root, state_root, checkpoint, trigger, prepare=_once(state_root))


def every_nth_operation_stream(records: DataFrame, output_root: str, state_root: str,
                               checkpoint: str, every: int = 5, trigger: dict | None = None):
    """Every ``every``-th valid operation over the whole topic, the count
    carried across micro-batches (state is one number)."""
    def step(batch: DataFrame, carry: DataFrame | None):
        from tidepool.operators.ordered import arrival_index, order_splits
        from tidepool.sources.kafka import ARRIVAL_ORDER
        valid = operations.valid_operations(batch)
        before = 0 if carry is None else (carry.first() or [0])[0]
        indexed = arrival_index(valid, ARRIVAL_ORDER, splits=order_splits(batch, "timestamp"))
        shifted = indexed.withColumn("position", F.col("position") + F.lit(before))
        result = (shifted.filter(F.col("position") % every == 0)
                  .select("position", *operations.OPERATION_FIELDS))
        state = valid.agg((F.count(F.lit(1)) + F.lit(before)).alias("seen"))
        return result, state
    return run_with_state(records, step, output_root, state_root, checkpoint, trigger, prepare=_once(state_root))


def operations_to_parquet_stream(records: DataFrame, output_path: str, quarantine_path: str,
                                 checkpoint_root: str, trigger: dict | None = None):
    """Valid operation records into a Parquet folder, rejects (with reason)
    into a quarantine folder, each record once however late a copy comes.
    One query fills both, so records are compared and decoded once.

    A micro-batch's files appear when all of them are written; one that runs
    again replaces its own files, so nothing is lost or repeated."""
    root = f"{checkpoint_root}/valid"

    def prepare(batch: DataFrame, number: int) -> DataFrame:
        decoded = take_once(batch.select(*RECORD_ID, "value", "timestamp"), number, f"{root}/state/offsets",
                            lambda new: operations.decode_operations(new, dedupe=False))
        write_batch(decoded.filter(F.col("reason").isNotNull()).select(
            "topic", "partition", "offset", "timestamp", "value", "reason"), quarantine_path, number)
        return decoded

    def step(decoded: DataFrame, carry: DataFrame | None):
        valid = decoded.filter(F.col("reason").isNull())
        return valid.select("partition", "offset", *operations.OPERATION_FIELDS), decoded.sparkSession.range(0)

    return (run_with_state(records, step, output_path, f"{root}/state", f"{root}/progress", trigger, prepare=prepare),)


def english_tweets_hourly_stream(stream: DataFrame, folders: HourlyFolders, checkpoint: str,
                                 trigger: dict | None = None):
    """``(text,1)`` lines of English tweets into hourly text folders of
    arrival time."""
    return merge_stream(stream, lambda batch, number: folders.append(number, tweets.english_tweet_lines(
        tweets.english_tweets_from(batch)).withColumnRenamed("line", "value")), checkpoint, trigger)


def reading_archive_stream(feed: DataFrame, folders: HourlyFolders, checkpoint: str, trigger: dict | None = None):
    """Every reading line, unchanged, into hourly folders of arrival time."""
    return merge_stream(feed, lambda batch, number: folders.append(
        number, batch.withColumn("bucket", hour_bucket(F.col("arrived_at")))), checkpoint, trigger)


def shipped_orders_stream(feed: DataFrame, output_path: str, checkpoint: str,
                          trigger: dict | None = None):
    """Shipped orders as they arrive, with a 100-second event-time allowance."""
    return (orders.shipped_from(feed).writeStream.format("parquet")
            .option("path", output_path).option("checkpointLocation", checkpoint)
            .trigger(**_trigger(trigger)).start())


def topic_echo_stream(records: DataFrame, checkpoint: str, num_rows: int = 20,
                      trigger: dict | None = None):
    """Print records with key and value decoded, untruncated."""
    return console(chat.topic_echo_from(records), checkpoint, num_rows, _trigger(trigger))


def windowed_word_count_stream(records: DataFrame, table: KeyedTable, checkpoint: str, size: str = "5 seconds",
                               trigger: dict | None = None):
    """Keep ``table`` up to date with the words per tumbling window of record time.

    Records of a topic's partitions are not in time order, so a window never
    closes: what arrives late is added to its stored counts.  Make the table
    with ``by=WINDOW_HOUR``, so that a batch leaves older hours alone."""
    def added(new: DataFrame, stored: DataFrame | None) -> DataFrame:
        counts = new if stored is None else new.unionByName(stored)
        return counts.groupBy("window_start", "window_end", "word").agg(F.sum("n").alias("n"))

    once = _once(f"{table.storage.root}/offsets")
    return merge_stream(records, lambda batch, number: table.merge(
        number, chat.windowed_word_count_from(once(batch, number), size), added), checkpoint, trigger)


def name_line_count_stream(records: DataFrame, output_root: str, state_root: str,
                           checkpoint: str, prefix: str = "N", trigger: dict | None = None):
    """Running count of each whole message starting with ``prefix``; counts
    carry on across micro-batches (state is one count per distinct line)."""
    def step(batch: DataFrame, carry: DataFrame | None):
        result = chat.name_line_count_from(batch, prefix, carry)

        def state(written: DataFrame) -> DataFrame:
            totals = written.groupBy("line").agg(F.max("n").alias("n"))
            if carry is not None:
                totals = totals.unionByName(carry.select("line", "n"))
            return totals.groupBy("line").agg(F.max("n").alias("n"))
        return result, state
    return run_with_state(records, step, output_root, state_root, checkpoint, trigger, prepare=_once(state_root))


def latest_operation_per_table_stream(records: DataFrame, table: KeyedTable, checkpoint: str,
                                      trigger: dict | None = None):
    """Keep ``table`` (by ``table_name``) up to date with the latest valid
    operation per table name.  A stored row gives way only to one that is
    later by arrival order, so a copy that comes again changes nothing."""
    def merged(new: DataFrame, stored: DataFrame | None) -> DataFrame:
        rows = new if stored is None else new.unionByName(stored)
        last = F.max_by(F.struct(*[name for name in rows.columns if name != "table_name"]),
                        F.struct("last_time", "partition", "offset"))
        return rows.groupBy("table_name").agg(last.alias("_last")).select("table_name", "_last.*")

    return merge_stream(records, lambda batch, number: table.merge(
        number, operations.latest_per_table_from(batch), merged), checkpoint, trigger)


def order_status_upsert_stream(feed: DataFrame, table: KeyedTable, checkpoint: str, trigger: dict | None = None):
    """Keep ``table`` (by ``order_id``) up to date with the current status per
    order; update counts add up, and an older row never wins."""
    def merged(new: DataFrame, stored: DataFrame | None) -> DataFrame:
        rows = new if stored is None else new.unionByName(stored)
        last = F.max_by(F.struct(*[name for name in rows.columns if name not in ("order_id", "updates")]), "last_seq")
        return (rows.groupBy("order_id").agg(last.alias("_last"), F.sum("updates").alias("updates"))
                .select("order_id", "_last.*", "updates").select(*rows.columns))

    return merge_stream(feed, lambda batch, number: table.merge(number, orders.order_status_from(batch), merged),
                        checkpoint, trigger)


def reading_windows(size: str = "5 seconds", slide: str | None = None, delay: str = "0 seconds") -> Windowed:
    """Sum per event-time window over all feeds, tumbling or sliding."""
    def partial(marked: DataFrame) -> DataFrame:
        return sliding_aggregate(marked, [], "ms", size, slide or size,
                                 {"total": ("sum", "value"), "rows": ("count", None)}, watermark="watermark_ms")

    return Windowed(
        rows=lambda feed: readings.valid_from(feed).select("seq", "ms", "value"), partial=partial,
        merge=lambda parts: parts.groupBy("window_start_ms", "window_end_ms").agg(
            F.sum("total").alias("total"), F.sum("rows").alias("rows")),
        closed=lambda watermark: F.col("window_end_ms") <= watermark,
        result=lambda sums: window_bounds(sums).select("window_start", "window_end", "total", "rows"),
        delay_ms=duration_ms(delay))


def reading_sessions(gap: str = "1 second", delay: str = "0 seconds") -> Windowed:
    """Sum per burst over all feeds.

    A row counts when it arrives less than a gap after the watermark, and can
    join a burst that ended up to a gap before it, so bursts stay open for two
    gaps."""
    gap_ms, sums = duration_ms(gap), {"total": ("sum", "value"), "rows": ("count", None)}
    return Windowed(
        rows=lambda feed: readings.valid_from(feed).select("seq", "ms", "value"),
        partial=lambda marked: spans(marked.filter(readings.in_open_session(gap_ms)), [], "ms", gap_ms, sums),
        merge=lambda parts: merge_spans(parts, [], gap_ms, sums),
        closed=lambda watermark: F.try_add("last_ms", F.lit(2 * gap_ms)) <= watermark,
        result=lambda merged: merged.select(
            millis_to_timestamp(F.col("first_ms")).alias("session_start"),
            millis_to_timestamp(F.try_add("last_ms", F.lit(gap_ms))).alias("session_end"), "total", "rows"),
        delay_ms=duration_ms(delay))


def profit_windows(size: str = "2 seconds") -> Windowed:
    """Profit and line count per month and window of arrival time, with the
    category and product of the window's earliest line.  Lines arrive in the
    order of their arrival times, so none is late."""
    def partial(marked: DataFrame) -> DataFrame:
        return (tumbling(marked, "ms", size).groupBy("window_start_ms", "window_end_ms", "month")
                .agg(F.min_by(F.struct("seq", "category", "product"), "seq").alias("first"),
                     F.sum("profit").alias("total_profit"), F.count(F.lit(1)).alias("line_count")))

    return Windowed(
        rows=lambda feed: sales.valid_from(feed).withColumn("ms", timestamp_to_millis(F.col("arrived_at"))), partial=partial,
        merge=lambda parts: parts.groupBy("window_start_ms", "window_end_ms", "month").agg(
            F.min_by("first", "first.seq").alias("first"), F.sum("total_profit").alias("total_profit"),
            F.sum("line_count").alias("line_count")),
        closed=lambda watermark: F.col("window_end_ms") <= watermark,
        result=lambda sums: window_bounds(sums).select("window_start", "window_end", "month", "first.category",
                                                       "first.product", "total_profit", "line_count"))


def order_windows(size: str = "1 minute", delay: str = "100 seconds") -> Windowed:
    """Distinct orders per window of place time and pizza type; the orders of
    open windows are remembered one by one."""
    key = ["window_start_ms", "window_end_ms", "pizza_type"]
    return Windowed(
        rows=lambda feed: feed.withColumn("ms", timestamp_to_millis(F.col("place_time"))),
        partial=lambda marked: tumbling(marked, "ms", size).filter(
            on_time(F.col("window_end_ms"), F.col("watermark_ms"))).select(*key, "order_id"),
        merge=lambda parts: parts.distinct(),
        closed=lambda watermark: F.col("window_end_ms") <= watermark,
        result=lambda placed: window_bounds(placed.groupBy(*key).agg(F.count(F.lit(1)).alias("orders"))).select(
            "window_start", "window_end", "pizza_type", "orders"),
        delay_ms=duration_ms(delay))


def distinct_operations_stream(records: DataFrame, table_path: str, checkpoint: str,
                               size: str = "10 seconds", trigger: dict | None = None):
    """Insert distinct ``(event_time, window, operation)`` rows per
    processing-time window into a Parquet table, through SQL over a view.

    Rows are compared after decoding, so records delivered twice and records
    out of time order need no watermark: each distinct row is written once,
    as soon as it appears, however the input is split."""
    spark = records.sparkSession
    operations.lenient_operations(records, dedupe=False).createOrReplaceTempView("table_operations")
    rows = spark.sql(f"""
        SELECT event_time, span.start AS window_start, span.end AS window_end, operation
        FROM (SELECT event_time, window(timestamp, '{size}') AS span, operation
              FROM table_operations)""").dropDuplicates()
    return (rows.writeStream.format("parquet").outputMode("append")
            .option("path", table_path).option("checkpointLocation", checkpoint)
            .trigger(**_trigger(trigger)).start())


def tweet_status_dedup_stream(stream: DataFrame, output_root: str, state_root: str,
                              checkpoint: str, horizon: str = "1 hour",
                              trigger: dict | None = None):
    """First receipt of each status id, as statuses arrive.

    Within a micro-batch the receipt with the smallest ``seq`` wins; ids
    already emitted are remembered for ``horizon`` of arrival time, so a
    repeat within the horizon is dropped and the remembered set stays
    bounded (a repeat arriving later than the horizon is emitted again)."""
    horizon_us = duration_ms(horizon) * 1000

    def step(batch: DataFrame, carry: DataFrame | None):
        firsts = tweets.tweet_status_dedup_from(batch).drop("receipts")
        if carry is not None:
            firsts = firsts.join(carry.select("status_id"), "status_id", "left_anti")

        def state(written: DataFrame) -> DataFrame:
            seen = written.select("status_id", "received_at")
            if carry is not None:
                seen = seen.unionByName(carry)
            # one row: the newest arrival remembered
            newest = seen.agg(F.max(F.unix_micros("received_at")).alias("_newest"))
            return (seen.crossJoin(F.broadcast(newest))
                    .filter(F.unix_micros("received_at") > F.col("_newest") - F.lit(horizon_us))
                    .drop("_newest"))
        return firsts, state
    return run_with_state(stream, step, output_root, state_root, checkpoint, trigger)


def sampled_readings_stream(feed: DataFrame, output_path: str, checkpoint: str,
                            fraction: float = 0.01, seed: int = 42, trigger: dict | None = None):
    """The same per-row sample as the batch job: the decision depends only on
    the seed and ``seq``, never on how rows are split into micro-batches."""
    return (readings.sample_from(feed, fraction, seed).writeStream.format("parquet")
            .option("path", output_path).option("checkpointLocation", checkpoint)
            .trigger(**_trigger(trigger)).start())


def arrival_order_fold_stream(feed: DataFrame, output_root: str, state_root: str,
                              checkpoint: str, trigger: dict | None = None, **fold):
    """The per-month arrival-order fold over a stream: each micro-batch is
    folded from the accumulators the earlier batches ended with.  ``fold``
    passes ``lift``, ``combine`` and ``acc_schema`` through."""
    def step(batch: DataFrame, carry: DataFrame | None):
        result = sales.arrival_order_fold_from(batch, carry=carry, **fold)

        def state(written: DataFrame) -> DataFrame:
            acc = [c for c in written.columns if c not in ("month", "seq")]
            last = (written.groupBy("month")
                    .agg(F.max_by(F.struct(*acc), F.col("seq")).alias("_a"))
                    .select("month", "_a.*"))
            if carry is not None:
                # months without new lines keep their accumulator
                last = last.unionByName(carry.join(last.select("month"), "month", "left_anti"))
            return last
        return result, state
    return run_with_state(feed, step, output_root, state_root, checkpoint, trigger)

"""Event-time windows on a stream, with the rows that the batch job gives.

Spark's own watermark moves once per micro-batch, so which rows are late
depends on how the input was cut up, and windows that no later row closes are
never written.  Here every row is judged by the rows before it, as in the batch
jobs, and what is open when the input ends is written by
:func:`write_open_windows`.

The state carried from one micro-batch to the next is the largest event time
so far and the partial results of windows that can still grow.  A window is
written once, in the micro-batch that closes it.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.operators.ordered import materialize
from tidepool.operators.windows import with_watermark
from tidepool.streaming.state import newest_state, run_with_state, write_batch

HIGH = "_high_ms"


@dataclass
class Windowed:
    """A windowed aggregate, told in terms of partial results that can be merged.

    ``rows`` picks the valid rows of a micro-batch with their event time in
    ``ms``; their arrival order is ``order``.  ``partial`` turns rows with
    ``watermark_ms`` into partial results and leaves out late ones.
    ``merge`` joins partial results of the same window.  ``closed`` says for
    merged results, given the watermark, whether no row to come can change
    them.  ``result`` gives the rows to write.
    """
    rows: Callable[[DataFrame], DataFrame]
    partial: Callable[[DataFrame], DataFrame]
    merge: Callable[[DataFrame], DataFrame]
    closed: Callable[[Column], Column]
    result: Callable[[DataFrame], DataFrame]
    order: tuple[str, ...] = ("seq",)
    delay_ms: int = 0


def windowed_stream(stream: DataFrame, job: Windowed, output_root: str, state_root: str, checkpoint: str,
                    trigger: dict | None = None):
    """Start writing the windows of ``job`` to ``output_root`` as they close.

    Micro-batches must follow the arrival order.  Once the input has ended,
    write the last windows with :func:`write_open_windows`.
    """
    def step(batch: DataFrame, carry: DataFrame | None) -> tuple[DataFrame, DataFrame]:
        rows = materialize(job.rows(batch))
        high = None if carry is None else carry.agg(F.max(HIGH)).first()[0]
        marked = with_watermark(rows, list(job.order), "ms", job.delay_ms, high=high)
        partial = job.partial(marked)
        if carry is not None:
            partial = partial.unionByName(carry.where(f"{HIGH} is null").drop(HIGH))
        merged = materialize(job.merge(partial))
        newest = rows.agg(F.max("ms")).first()[0]
        high = max((ms for ms in (high, newest) if ms is not None), default=None)
        closed = F.coalesce(job.closed(F.lit(None if high is None else high - job.delay_ms).cast("long")), F.lit(False))
        state = merged.where(~closed).withColumn(HIGH, F.lit(None).cast("long"))
        if high is not None:
            state = state.unionByName(batch.sparkSession.createDataFrame([(high,)], f"{HIGH} long"), allowMissingColumns=True)
        return job.result(merged.where(closed)), state

    return run_with_state(stream, step, output_root, state_root, checkpoint, trigger)


def write_open_windows(spark: SparkSession, job: Windowed, output_root: str, state_root: str) -> None:
    """Write the windows that were open when the input ended.

    They take the place of the next micro-batch.  Should the stream go on
    after all, that micro-batch replaces them, as the windows are still part
    of the state.
    """
    found = newest_state(spark, state_root)
    if found is not None:
        batch, state = found
        write_batch(job.result(state.where(f"{HIGH} is null").drop(HIGH)), output_root, batch + 1)

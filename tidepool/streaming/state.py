"""Per-row running results on a stream, with state carried across batches.

Spark's streaming aggregations emit one row per key per trigger, and
streams reject ``OVER`` windows.  Per-row running results (a running
average after every line, a count at every fifth line) therefore run in
``foreachBatch``: each micro-batch is an ordinary DataFrame processed by the
same parallel prefix scan as a batch job, starting from the totals carried
by earlier batches.

Exactly-once without a transactional sink: batch ``b`` reads the state
written by batch ``b - 1``, writes its result under a folder named by ``b``
and its new state into the other of two state slots, overwriting both.
When Spark re-runs a batch after a failure it hands over the same rows with
the same id, so the rerun rewrites identical output and state.  The query's
checkpoint records which batches finished; a restarted query continues
with the next one.  State storage stays at two copies however long the
stream runs.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Result of one micro-batch and the state to carry into the next.  The state
# may also be a function of the result as written, which avoids computing
# the result a second time.
Step = Callable[[DataFrame, DataFrame | None],
                tuple[DataFrame, DataFrame | Callable[[DataFrame], DataFrame]]]


_BATCH = "_state_batch"


def _slot(state_root: str, batch_id: int) -> str:
    return os.path.join(state_root, f"slot={batch_id % 2}")


def state_before(spark: SparkSession, state_root: str, batch_id: int) -> DataFrame | None:
    """The state committed by batch ``batch_id - 1``, or None for the first
    batch.

    States alternate between two slots: batch ``b`` reads slot ``(b-1) % 2``
    and writes slot ``b % 2``.  A batch that Spark runs again after a failure
    finds its input slot untouched, since it only ever writes the other one.
    Each state records the batch that wrote it, so a stale slot is never
    mistaken for the previous batch's state."""
    if batch_id == 0:
        return None
    try:
        state = spark.read.parquet(_slot(state_root, batch_id - 1))
    except AnalysisException:
        state = None
    if state is None or state.filter(F.col(_BATCH) != batch_id - 1).limit(1).count():
        raise RuntimeError(f"state of batch {batch_id - 1} is missing under {state_root}")
    return state.drop(_BATCH)


def newest_state(spark: SparkSession, state_root: str) -> tuple[int, DataFrame] | None:
    """The last batch that left a state, with that state; None before the first."""
    found = []
    for slot in (0, 1):
        try:
            state = spark.read.parquet(_slot(state_root, slot))
        except AnalysisException:
            continue
        batch = state.agg(F.max(_BATCH)).first()[0]
        if batch is not None:
            found.append((batch, slot, state.drop(_BATCH)))
    if not found:
        return None
    batch, _, state = max(found, key=lambda entry: entry[:2])
    return batch, state


def write_state(state: DataFrame, state_root: str, batch_id: int) -> None:
    """Keep the state that a micro-batch leaves, beside the one it began with.
    It is small, and writing it cuts its lineage."""
    (state.withColumn(_BATCH, F.lit(batch_id).cast("long"))
     .write.mode("overwrite").parquet(_slot(state_root, batch_id)))


def write_batch(result: DataFrame, output_root: str, batch_id: int, output_format: str = "parquet") -> str:
    """Write the result of one micro-batch to its folder, in place of an earlier try."""
    folder = os.path.join(output_root, f"batch={batch_id}")
    result.write.mode("overwrite").format(output_format).save(folder)
    return folder


def run_with_state(stream: DataFrame, step: Step, output_root: str, state_root: str,
                   checkpoint: str, trigger: dict | None = None, query_name: str | None = None,
                   output_format: str = "parquet",
                   prepare: Callable[[DataFrame, int], DataFrame] = lambda batch, batch_id: batch):
    """Start a streaming query applying ``step`` to every micro-batch, after ``prepare``.

    Results land in ``output_root/batch=<id>`` (Parquet, or text when the
    result is one string column and ``output_format="text"``); read the
    root to see every committed batch.  Returns the ``StreamingQuery``.
    """
    spark = stream.sparkSession

    def handle(batch: DataFrame, batch_id: int) -> None:
        carry = state_before(spark, state_root, batch_id)
        result, new_state = step(prepare(batch, batch_id), carry)
        written = write_batch(result, output_root, batch_id, output_format)
        if callable(new_state):
            new_state = new_state(spark.read.format(output_format).schema(result.schema)
                                  .load(written))
        write_state(new_state, state_root, batch_id)

    writer = stream.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
    if query_name:
        writer = writer.queryName(query_name)
    writer = writer.trigger(**(trigger or {"availableNow": True}))
    return writer.start()

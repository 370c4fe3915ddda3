"""Event- and processing-time windows on epoch-millisecond columns.

Windows are half-open ``[start, end)`` and aligned to the epoch, computed
with integer arithmetic so they are exact for any timestamp (including
before 1970).  A sliding window assigns a row to every window that holds
it by generating the window starts on the JVM (``sequence`` + ``explode``).

The late-row rule replays what a streaming watermark does, per row and in
arrival order: a row is late for a window when that window's end is at or
before the watermark, the largest event time seen on earlier rows minus the
allowed delay.  The high-water mark comes from the parallel prefix scan in
:mod:`tidepool.operators.ordered`.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidepool.functions.lines import millis_to_timestamp
from tidepool.operators.ordered import previous_max
from tidepool.session import fine_width

_UNITS_MS = {"ms": 1, "millisecond": 1, "second": 1000, "minute": 60_000,
             "hour": 3_600_000, "day": 86_400_000}


def duration_ms(value: str | int) -> int:
    """``"5 seconds"``, ``"1 minute"``, ``"100 ms"`` or an int (ms) to milliseconds."""
    if isinstance(value, int):
        return value
    amount, unit = value.strip().split()
    unit = unit.lower().rstrip("s") if unit.lower() != "ms" else "ms"
    return int(float(amount) * _UNITS_MS[unit])


def floor_to(ms: Column, step_ms: int) -> Column:
    """Largest multiple of ``step_ms`` at or below ``ms``; null if 64 bits can't hold it."""
    return F.try_subtract(ms, F.pmod(ms, F.lit(step_ms)))


def tumbling(df: DataFrame, ms: str, size, prefix: str = "window") -> DataFrame:
    """Add ``<prefix>_start_ms`` and ``<prefix>_end_ms`` of the tumbling window."""
    size_ms = duration_ms(size)
    start = floor_to(F.col(ms), size_ms)
    return (df.withColumn(f"{prefix}_start_ms", start)
              .withColumn(f"{prefix}_end_ms", F.try_add(f"{prefix}_start_ms", F.lit(size_ms))))


def sliding(df: DataFrame, ms: str, size, slide, prefix: str = "window") -> DataFrame:
    """One row per (row, sliding window holding it): starts are multiples of
    ``slide``; each row lands in ``ceil(size / slide)`` windows."""
    size_ms, slide_ms = duration_ms(size), duration_ms(slide)
    last = floor_to(F.col(ms), slide_ms)
    first = F.try_add(floor_to(F.try_subtract(F.col(ms), F.lit(size_ms)), slide_ms), F.lit(slide_ms))
    # With a size below the slide some rows fall in no window at all.
    starts = F.when(first <= last, F.sequence(first, last, F.lit(slide_ms).cast("long")))
    return (df.withColumn(f"{prefix}_start_ms", F.explode(starts))
              .withColumn(f"{prefix}_end_ms", F.try_add(f"{prefix}_start_ms", F.lit(size_ms))))


def with_watermark(df: DataFrame, order: list[str], ms: str, delay=0,
                   name: str = "watermark_ms", keys: list[str] | None = None,
                   splits=None, high: int | None = None) -> DataFrame:
    """Add the watermark each row meets on arrival: the largest ``ms`` of
    strictly earlier rows (in ``order``) minus ``delay``; null for the first.
    ``high`` is the largest ``ms`` of rows that came before all of ``df``."""
    delay_ms = duration_ms(delay)
    out = previous_max(df, order, ms, "_high_water", keys=keys, splits=splits)
    if high is not None:
        out = out.withColumn("_high_water", F.greatest("_high_water", F.lit(high)))
    return out.withColumn(name, F.try_subtract("_high_water", F.lit(delay_ms))).drop("_high_water")


def on_time(window_end_ms: Column, watermark_ms: Column) -> Column:
    """True when a window is still open for a row: no watermark yet, or the
    window ends after it."""
    return watermark_ms.isNull() | (window_end_ms > watermark_ms)


def window_bounds(df: DataFrame, prefix: str = "window") -> DataFrame:
    """Replace ``<prefix>_start_ms/_end_ms`` with timestamp columns."""
    return (df.withColumn(f"{prefix}_start", millis_to_timestamp(F.col(f"{prefix}_start_ms")))
              .withColumn(f"{prefix}_end", millis_to_timestamp(F.col(f"{prefix}_end_ms")))
              .drop(f"{prefix}_start_ms", f"{prefix}_end_ms"))


def _ceil_to(ms: Column, step_ms: int) -> Column:
    return F.try_add(floor_to(F.try_subtract(ms, F.lit(1)), step_ms), F.lit(step_ms))


# How many times the windows of one pane a block of neighbouring windows holds.
_BLOCK = 64
_MERGE = {"sum": F.sum, "count": F.sum, "min": F.min, "max": F.max}


def sliding_aggregate(df: DataFrame, keys: list[str], ms: str, size, slide,
                      aggs: dict[str, tuple[str, str | None]],
                      watermark: str | None = None) -> DataFrame:
    """Sliding-window aggregates computed from panes.

    Copying each row into every window that holds it multiplies the data by
    ``size / slide`` before anything is aggregated.  Instead rows are first
    aggregated per pane of width ``gcd(size, slide)`` (every row of a pane
    lies in the same windows), and only the pane totals are spread over
    their windows and merged.  The totals are shuffled by blocks of
    neighbouring windows and spread afterwards, so a task holds the windows
    of its own blocks only.  ``aggs`` maps an output name to ``(kind,
    column)`` with kind ``sum``, ``count``, ``min`` or ``max``.

    With ``watermark`` (a column of epoch ms, null for none), a row is left
    out of every window ending at or before its watermark.  Window ends grow
    with window starts, so the windows a row misses are always the earliest
    ones; rows are grouped by pane and by how many leading windows they
    miss, which keeps the rule exact.

    Returns ``keys, window_start_ms, window_end_ms`` and the aggregates.
    """
    size_ms, slide_ms = duration_ms(size), duration_ms(slide)
    pane_ms = math.gcd(size_ms, slide_ms)
    first = _ceil_to(F.try_add("_pane", F.lit(pane_ms - size_ms)), slide_ms)
    last = floor_to(F.col("_pane"), slide_ms)
    windows = ((last - F.col("_first")) / F.lit(slide_ms) + F.lit(1)).cast("long")
    rows = (df.withColumn("_pane", floor_to(F.col(ms), pane_ms)).withColumn("_first", first)
            .withColumn("_n", windows))
    if watermark:
        late = ((F.try_subtract(floor_to(F.try_subtract(F.col(watermark), F.lit(size_ms)), slide_ms), F.col("_first")))
                / F.lit(slide_ms) + F.lit(1)).cast("long")
        skip = F.when(F.col(watermark).isNull(), F.lit(0)).otherwise(
            F.least(F.greatest(late, F.lit(0)), F.col("_n")))
        rows = rows.withColumn("_skip", skip.cast("long")).filter(F.col("_skip") < F.col("_n"))
        low, pane = first + F.col("_skip") * F.lit(slide_ms), ["_pane", "_skip"]
    else:
        rows = rows.filter(F.col("_n") > 0)
        low, pane = first, ["_pane"]
    partial = []
    for name, (kind, col) in aggs.items():
        if kind == "count":
            partial.append(F.count(F.lit(1)).alias(name))
        else:
            partial.append({"sum": F.sum, "min": F.min, "max": F.max}[kind](col).alias(name))
    # The windows of a pane follow from its start.  They are worked out again
    # after each shuffle, so that the totals travel with few columns.
    panes = rows.groupBy(*keys, *pane).agg(*partial)
    block_ms = _BLOCK * max(size_ms, slide_ms)
    placed = (panes.withColumn("_low", low).withColumn("_high", last)
              .withColumn("_block", F.explode(F.expr(f"sequence(_low div {block_ms}, _high div {block_ms})")))
              .select(*keys, "_block", *pane, *aggs)
              .repartition(fine_width(df.sparkSession), *keys, "_block"))
    spread = (placed.withColumn("window_start_ms", F.explode(F.sequence(low, last, F.lit(slide_ms).cast("long"))))
              .where(F.expr(f"window_start_ms div {block_ms} = _block")))
    merged = spread.groupBy(*keys, "_block", "window_start_ms").agg(
        *[_MERGE[kind](name).alias(name) for name, (kind, _) in aggs.items()]).drop("_block")
    return merged.withColumn("window_end_ms", F.try_add("window_start_ms", F.lit(size_ms)))

"""Session windows: bursts of rows separated by more than a gap.

Rows sorted by time form a session until the distance to the previous row
exceeds the gap (rows exactly one gap apart stay together).  Sorting a key's
rows in one task is what a plain ``lag`` window does; with a hot key, or no
key at all, that task holds everything.

:func:`session_totals` first adds up, before anything is shuffled, the rows of
a key that lie in one stretch of time as long as the gap: they are in the same
session whatever else there is.  What is left are spans, a first and a last
time with their totals, and spans can be merged further in the same way, which
is how a stream carries its open sessions along (:func:`merge_spans`).

The time axis is cut into ranges of equal span counts (see
:mod:`tidepool.operators.ordered`) and one window per ``(key, range)`` finds,
for every span, the distance to the latest time before it in its range and the
latest session start inside the range so far.  What a range cannot see locally
is decided from a small table with one row per ``(key, range)``:

* the range's first span starts a session when it is more than the gap after
  the largest time of the key's earlier ranges (or when there are none);
* session starts only grow with time, so the start in effect when a range
  begins is the largest start found in the key's earlier ranges.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidepool.operators.ordered import BUCKET, KEY, materialize, order_splits, with_bucket
from tidepool.operators.windows import duration_ms, floor_to


def _ranged(df: DataFrame, keys: list[str], ms: str) -> tuple[DataFrame, list[str]]:
    """Add the time range and (for keyed input) the key struct; return the
    partitioning columns.  Keys travel as one struct so that a null key
    still joins (see :func:`tidepool.operators.ordered.running`)."""
    ranged = with_bucket(df, ms, order_splits(df, ms))
    if keys:
        ranged = ranged.withColumn(KEY, F.struct(*[F.col(k) for k in keys]))
    return ranged, ([KEY] if keys else []) + [BUCKET]


def _apart(later: Column, earlier: Column, gap_ms: int) -> Column:
    """Whether two times are more than a gap apart, as times too far apart for 64 bits are."""
    return F.coalesce(F.try_subtract(later, earlier) > gap_ms, F.lit(True))


def _tag(ranged: DataFrame, part: list[str], ms: str, last: str, gap_ms: int, name: str) -> DataFrame:
    key_cols = part[:-1]
    in_range = Window.partitionBy(*part).orderBy(ms)
    upto = in_range.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    prev = F.max(last).over(in_range.rowsBetween(Window.unboundedPreceding, -1))
    local = (ranged
             .withColumn("_inner_start", F.when(prev.isNotNull() & _apart(F.col(ms), prev, gap_ms),
                                                F.col(ms)))
             .withColumn("_local_start", F.max("_inner_start").over(upto)))
    local = materialize(local)

    summary = local.groupBy(*part).agg(F.min(ms).alias("_first"), F.max(last).alias("_last"),
                                       F.max("_inner_start").alias("_inner"))
    earlier = (Window.partitionBy(*key_cols).orderBy(BUCKET)
               .rowsBetween(Window.unboundedPreceding, -1))
    summary = summary.withColumn("_last_before", F.max("_last").over(earlier))
    summary = summary.withColumn(
        "_opens", F.col("_last_before").isNull() | _apart(F.col("_first"), F.col("_last_before"), gap_ms))
    summary = summary.withColumn(
        "_range_start", F.greatest(F.col("_inner"), F.when(F.col("_opens"), F.col("_first"))))
    summary = summary.withColumn("_start_before", F.max("_range_start").over(earlier))
    carry = summary.select(*part, "_first", "_opens", "_start_before")
    if not key_cols:
        # one row per range: bounded by the number of ranges
        carry = F.broadcast(carry)

    joined = local.join(carry, on=part, how="inner")
    start = F.coalesce(F.col("_local_start"),
                       F.when(F.col("_opens"), F.col("_first")).otherwise(F.col("_start_before")))
    return (joined.withColumn(name, start)
            .drop("_inner_start", "_local_start", "_first", "_opens", "_start_before", *part))


_PARTIAL = {"sum": F.sum, "min": F.min, "max": F.max}
_MERGE = {"sum": F.sum, "count": F.sum, "min": F.min, "max": F.max}


def spans(df: DataFrame, keys: list[str], ms: str, gap, aggs: dict[str, tuple[str, str | None]]) -> DataFrame:
    """Rows of a key that are surely in one session, added up: keys,
    ``first_ms``, ``last_ms`` and the aggregates in ``aggs`` (output name ->
    ``(kind, column)``, kind ``sum``, ``count``, ``min`` or ``max``)."""
    partial = [F.count(F.lit(1)).alias(name) if kind == "count"
               else _PARTIAL[kind](col).alias(name) for name, (kind, col) in aggs.items()]
    stretch = floor_to(F.col(ms), duration_ms(gap) + 1).alias("_stretch")
    return (df.groupBy(*keys, stretch).agg(F.min(ms).alias("first_ms"), F.max(ms).alias("last_ms"), *partial)
            .drop("_stretch"))


def merge_spans(parts: DataFrame, keys: list[str], gap, aggs: dict[str, tuple[str, str | None]]) -> DataFrame:
    """Join spans that are at most a gap apart; returns the same columns, a row per session."""
    ranged, part = _ranged(materialize(parts), keys, "first_ms")
    tagged = _tag(ranged, part, "first_ms", "last_ms", duration_ms(gap), "_session")
    return (tagged.groupBy(*keys, "_session")
            .agg(F.max("last_ms").alias("last_ms"), *[_MERGE[kind](name).alias(name) for name, (kind, _) in aggs.items()])
            .select(*keys, F.col("_session").alias("first_ms"), "last_ms", *aggs))


def session_totals(df: DataFrame, keys: list[str], ms: str, gap,
                   aggs: dict[str, tuple[str, str | None]]) -> DataFrame:
    """One row per session: keys, ``session_start_ms``, ``session_end_ms``
    (last time plus the gap) and the aggregates in ``aggs`` (see :func:`spans`)."""
    merged = merge_spans(spans(df, keys, ms, gap, aggs), keys, gap, aggs)
    return merged.select(*keys, F.col("first_ms").alias("session_start_ms"),
                         F.try_add("last_ms", F.lit(duration_ms(gap))).alias("session_end_ms"), *aggs)

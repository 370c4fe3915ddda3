"""Order-dependent scans that stay parallel: running totals, arrival index,
high-water marks.

A running result over arrival order is a prefix scan.  The direct form,
``Window.partitionBy(key).orderBy(seq)``, sends every row of a key to one
task, and with no key sends the whole table to one task.  Here the scan
is split in two passes that each stay bounded:

1. The order column is cut into contiguous ranges ("buckets") of roughly
   equal row counts, with boundaries from ``approxQuantile``.  Buckets are
   assigned by binary search (``Bucketizer``), which is monotone in the
   order column, so a bucket always holds a contiguous slice of the order.
2. Within each ``(key, bucket)`` a window computes the local running
   value.  A hot key is spread over all buckets, so no task holds more than
   about one bucket of rows.
3. The last running value of each ``(key, bucket)`` is its total.  That
   table has at most ``keys x buckets`` rows and is prefix-summed per key
   over bucket order.
4. The prefix (the carry from earlier buckets) is joined back on
   ``(key, bucket)`` and combined with the local value.

The rows cross exactly one shuffle (step 2); steps 3 and 4 move only
partial aggregates and the small table of bucket totals.  With no key, that table has at most
``buckets`` rows.
"""

from __future__ import annotations

import math
from collections import Counter
from dataclasses import dataclass, field

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidepool.session import shared_dir, shuffle_width

BUCKET = "_bucket"
KEY = "_key"
_KEY = "_order_key"


def _numeric(df: DataFrame, column: str) -> Column:
    dtype = df.schema[column].dataType
    if isinstance(dtype, (T.TimestampType, T.TimestampNTZType)):
        return F.unix_micros(F.col(column).cast("timestamp")).cast("double")
    if isinstance(dtype, T.DateType):
        return F.unix_date(F.col(column)).cast("double")
    return F.col(column).cast("double")


def default_buckets(df: DataFrame) -> int:
    """Two order ranges per shuffle task of the cluster."""
    return max(1, 2 * shuffle_width(df.sparkSession))


def order_splits(df: DataFrame, column: str, buckets: int | None = None) -> list[float]:
    """Boundaries cutting ``column`` into about ``buckets`` equal-count ranges.

    One distributed pass builds a quantile sketch per task and merges them;
    the driver receives ``buckets - 1`` numbers.  A value that comes back
    more than once holds more than a range's worth of rows by itself; it is
    given a range of its own, ``[v, nextafter(v))``, which :func:`running`
    then splits further along the remaining order columns.
    """
    buckets = buckets or default_buckets(df)
    if buckets <= 1:
        return []
    probs = [i / buckets for i in range(1, buckets)]
    keyed = df.select(_numeric(df, column).alias(_KEY))
    # A rank error of half a range keeps every range under twice its share.
    found = [q for q in keyed.approxQuantile(_KEY, probs, 1.0 / (2 * buckets))
             if q is not None and not math.isnan(q)]
    splits = set(found)
    for value in (q for q, times in Counter(found).items() if times > 1):
        splits.update((value, math.nextafter(value, math.inf)))
    return sorted(splits)


def hot_buckets(splits: list[float]) -> list[int]:
    """Indexes of the ranges that hold a single order value (see
    :func:`order_splits`)."""
    return [i + 1 for i in range(len(splits) - 1)
            if splits[i + 1] == math.nextafter(splits[i], math.inf)]


def with_bucket(df: DataFrame, column: str, splits: list[float]) -> DataFrame:
    """Add ``_bucket``: the index of the order range holding ``column``."""
    if not splits:
        return df.withColumn(BUCKET, F.lit(0))
    keyed = df.withColumn(_KEY, _numeric(df, column))
    # a null order value goes to one extra range after the others
    bucketizer = Bucketizer(splits=[-math.inf, *splits, math.inf],
                            inputCol=_KEY, outputCol=BUCKET, handleInvalid="keep")
    return (bucketizer.transform(keyed)
            .withColumn(BUCKET, F.col(BUCKET).cast("int")).drop(_KEY))


@dataclass
class Running:
    """What to accumulate along the order.

    ``sums`` and ``maxes`` map an output name to an input column; ``count``
    names the running row count; ``firsts`` lists columns whose value at the
    key's first row (in order) is attached to every row.  ``inclusive``
    decides whether the current row is part of its own result; with
    ``inclusive=False`` a row sees only strictly earlier rows.
    """
    sums: dict[str, str] = field(default_factory=dict)
    maxes: dict[str, str] = field(default_factory=dict)
    count: str | None = None
    firsts: list[str] = field(default_factory=list)
    inclusive: bool = True
    # maxima over strictly earlier rows, whatever ``inclusive`` says
    maxes_before: dict[str, str] = field(default_factory=dict)


def running(df: DataFrame, keys: list[str], order: list[str], spec: Running, *,
            splits: list[float] | None = None, carry: DataFrame | None = None) -> DataFrame:
    """Add running aggregates per key along ``order`` (see module doc).

    ``order`` must be unique within a key; its first column is cut into
    ranges.  ``splits`` may be computed once from a cheaper ancestor of
    ``df`` with :func:`order_splits`.  ``carry`` (optional) holds totals from
    earlier input, one row per key, with columns ``<name>`` for every sum,
    max and count and ``first_<col>`` for every first column; a streaming
    job passes the state of previous micro-batches here.  A null key is a
    key like any other.
    """
    if splits is None:
        splits = order_splits(df, order[0])
    # Keys travel as one struct: a struct is never null and compares its
    # null fields as equal, so rows with a null key keep their group
    # through the join below instead of dropping out.
    key_cols = [KEY] if keys else []
    part = [*key_cols, BUCKET]
    b = with_bucket(df, order[0], splits)
    if keys:
        b = b.withColumn(KEY, F.struct(*[F.col(k) for k in keys]))

    w_incl = (Window.partitionBy(*part).orderBy(*order)
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    w_excl = (Window.partitionBy(*part).orderBy(*order)
              .rowsBetween(Window.unboundedPreceding, -1))
    # A range holding one hot order value is ordered by the remaining order
    # columns; its rows get their local running values from a scan of their
    # own, keyed by (key, range), instead of one window sorting them all.
    hot = hot_buckets(splits) if len(order) > 1 else []
    rows = b.filter(~F.col(BUCKET).isin(hot)) if hot else b
    local = rows.withColumn("_n", F.row_number().over(Window.partitionBy(*part).orderBy(*order)))
    for name, col in spec.sums.items():
        local = local.withColumn(f"_ls_{name}", F.sum(col).over(w_incl))
    for name, col in spec.maxes.items():
        local = local.withColumn(f"_lm_{name}", F.max(col).over(w_incl))
        if not spec.inclusive:
            local = local.withColumn(f"_lx_{name}", F.max(col).over(w_excl))
    for name, col in spec.maxes_before.items():
        local = local.withColumn(f"_lb_{name}", F.max(col).over(w_excl))
    if hot:
        local = local.unionByName(_hot_local(b.filter(F.col(BUCKET).isin(hot)), keys, order, spec))

    # Bucket totals are a grouped aggregate of the input itself: partial
    # aggregation runs before the shuffle, so only one row per (key, bucket)
    # and task crosses the network, not the rows.
    aggs = [F.count(F.lit(1)).alias("_t_count")]
    aggs += [F.sum(col).alias(f"_t_{n}") for n, col in spec.sums.items()]
    aggs += [F.max(col).alias(f"_tm_{n}") for n, col in spec.maxes.items()]
    aggs += [F.max(col).alias(f"_tb_{n}") for n, col in spec.maxes_before.items()]
    if spec.firsts:
        aggs.append(F.min_by(F.struct(*[F.col(c).alias(c) for c in spec.firsts]),
                             F.struct(*[F.col(c) for c in order])).alias("_tf"))
    totals = b.groupBy(*part).agg(*aggs)
    if carry is not None:
        totals = totals.unionByName(_carry_totals(carry, keys, spec), allowMissingColumns=True)

    w_before = (Window.partitionBy(*key_cols).orderBy(BUCKET)
                .rowsBetween(Window.unboundedPreceding, -1))
    w_upto = (Window.partitionBy(*key_cols).orderBy(BUCKET)
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    offsets = totals.select(
        *part,
        F.coalesce(F.sum("_t_count").over(w_before), F.lit(0)).alias("_o_count"),
        *[F.coalesce(F.sum(f"_t_{n}").over(w_before), F.lit(0)).alias(f"_o_{n}")
          for n in spec.sums],
        *[F.max(f"_tm_{n}").over(w_before).alias(f"_om_{n}") for n in spec.maxes],
        *[F.max(f"_tb_{n}").over(w_before).alias(f"_ob_{n}") for n in spec.maxes_before],
        *([F.first("_tf").over(w_upto).alias("_of")] if spec.firsts else []))
    joined = local.join(offsets, on=part, how="inner")
    out = joined
    current = F.lit(1) if spec.inclusive else F.lit(0)
    if spec.count:
        out = out.withColumn(spec.count, F.col("_o_count") + F.col("_n") - 1 + current)
    for name, col in spec.sums.items():
        local_sum = F.coalesce(F.col(f"_ls_{name}"), F.lit(0))
        if not spec.inclusive:
            local_sum = local_sum - F.coalesce(F.col(col), F.lit(0))
        out = out.withColumn(name, F.col(f"_o_{name}") + local_sum)
    for name in spec.maxes:
        local_max = F.col(f"_lm_{name}") if spec.inclusive else F.col(f"_lx_{name}")
        out = out.withColumn(name, F.greatest(F.col(f"_om_{name}"), local_max))
    for name in spec.maxes_before:
        out = out.withColumn(name, F.greatest(F.col(f"_ob_{name}"), F.col(f"_lb_{name}")))
    for c in spec.firsts:
        out = out.withColumn(f"first_{c}", F.col(f"_of.{c}"))
    outputs = {spec.count, *spec.sums, *spec.maxes, *spec.maxes_before,
               *[f"first_{c}" for c in spec.firsts]}
    helper = [c for c in out.columns if c.startswith(("_l", "_o", "_n")) or c in (BUCKET, KEY)]
    helper = [c for c in helper if c not in df.columns and c not in outputs]
    return out.drop(*helper)


def _hot_local(hot: DataFrame, keys: list[str], order: list[str], spec: Running) -> DataFrame:
    """Local running values for rows of single-value ranges, computed by a
    prefix scan keyed by (key, range) along the remaining order columns."""
    inner = Running(
        sums={f"_ls_{n}": col for n, col in spec.sums.items()},
        maxes={f"_lm_{n}": col for n, col in spec.maxes.items()},
        maxes_before={**{f"_lx_{n}": col for n, col in spec.maxes.items()
                         if not spec.inclusive},
                      **{f"_lb_{n}": col for n, col in spec.maxes_before.items()}},
        count="_n")
    # the outer range becomes a key of the inner scan, under a name of its own
    outer = f"_range{len(order)}"
    scanned = running(hot.drop(KEY).withColumnRenamed(BUCKET, outer), [*keys, outer],
                      order[1:], inner)
    scanned = scanned.withColumnRenamed(outer, BUCKET)
    if keys:
        scanned = scanned.withColumn(KEY, F.struct(*[F.col(k) for k in keys]))
    return scanned.withColumn("_n", F.col("_n").cast("int"))


def _carry_totals(carry: DataFrame, keys: list[str], spec: Running) -> DataFrame:
    """State from earlier input as a bucket that precedes every real bucket."""
    count = F.col(spec.count) if spec.count else F.lit(0)
    key = [F.struct(*[F.col(k) for k in keys]).alias(KEY)] if keys else []
    cols = [*key, F.lit(-1).alias(BUCKET),
            count.cast("long").alias("_t_count")]
    cols += [F.col(n).cast("long").alias(f"_t_{n}") for n in spec.sums]
    cols += [F.col(n).alias(f"_tm_{n}") for n in spec.maxes]
    cols += [F.col(n).alias(f"_tb_{n}") for n in spec.maxes_before]
    if spec.firsts:
        cols.append(F.struct(*[F.col(f"first_{c}").alias(c) for c in spec.firsts]).alias("_tf"))
    return carry.select(*cols)


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder and continue from there.

    A scan reads its input more than once (quantiles, rows, totals).  When
    that input is itself the output of a scan, each read would recompute
    the earlier scan, and chained scans would grow the plan exponentially;
    a reliable checkpoint cuts the lineage so each scan runs once.
    """
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def arrival_index(df: DataFrame, order: list[str], name: str = "position", *,
                  keys: list[str] | None = None,
                  splits: list[float] | None = None) -> DataFrame:
    """Number rows 1, 2, 3, ... along ``order`` (per key if given), with no
    gaps or repeats, without moving all rows to one task."""
    return running(df, keys or [], order, Running(count=name), splits=splits)


def previous_max(df: DataFrame, order: list[str], column: str, name: str, *,
                 keys: list[str] | None = None,
                 splits: list[float] | None = None) -> DataFrame:
    """Add ``name``: the largest ``column`` among strictly earlier rows in
    ``order`` (per key if given); null for the first row.  This is the
    high-water mark a watermark is derived from."""
    return running(df, keys or [], order,
                   Running(maxes={name: column}, inclusive=False), splits=splits)

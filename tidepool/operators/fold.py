"""Fold each key's rows in arrival order with a user-supplied function.

The caller gives ``lift(row) -> acc`` and an associative
``combine(acc, acc) -> acc``; every row receives the fold of its key's rows
up to and including itself.  Associativity lets the fold run in bounded
pieces, like the prefix scan in :mod:`tidepool.operators.ordered`:

1. rows are cut into order ranges (buckets) and each ``(key, bucket)`` is
   folded to one accumulator (``applyInPandas``, one bounded group each);
2. per key, the bucket accumulators are folded in bucket order to the carry
   each bucket starts from (at most one row per bucket per key);
3. each ``(key, bucket)`` group is folded again from its carry, emitting the
   running accumulator per row.

No group ever holds more than one bucket of a key's rows, so a hot key is
spread over many tasks.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import Any

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidepool.operators.ordered import BUCKET, KEY, order_splits, with_bucket

Acc = tuple


def fold_in_order(df: DataFrame, keys: list[str], order: list[str], columns: list[str],
                  lift: Callable[[dict[str, Any]], Acc], combine: Callable[[Acc, Acc], Acc],
                  acc_schema: T.StructType, *, splits: list[float] | None = None,
                  carry: DataFrame | None = None) -> DataFrame:
    """Running fold per key along ``order``.

    ``columns`` are the input columns ``lift`` reads.  The result has
    ``keys``, ``order`` and the ``acc_schema`` fields, one row per input
    row.  ``order`` must be unique within a key.  ``carry`` (optional) holds
    each key's accumulator from earlier input (``keys`` plus the
    ``acc_schema`` fields); a key's fold continues from it.
    """
    if splits is None:
        splits = order_splits(df, order[0])
    part = [*keys, BUCKET]
    needed = list(dict.fromkeys([*part, *order, *columns]))
    rows = with_bucket(df, order[0], splits).select(*needed)
    acc_names = acc_schema.fieldNames()
    in_types = {f.name: f.dataType for f in rows.schema.fields}
    part_fields = [T.StructField(c, in_types[c]) for c in part]
    order_fields = [T.StructField(c, in_types[c]) for c in order if c not in part]

    def fold_rows(pdf: pd.DataFrame, start: Acc | None) -> list[Acc]:
        out, acc = [], start
        for record in pdf.sort_values(order).to_dict("records"):
            item = lift(record)
            acc = item if acc is None else combine(acc, item)
            out.append(acc)
        return out

    def bucket_total(pdf: pd.DataFrame) -> pd.DataFrame:
        accs = fold_rows(pdf, None)
        head = {c: [pdf[c].iloc[0]] for c in part}
        return pd.DataFrame({**head, **{n: [v] for n, v in zip(acc_names, accs[-1])}})

    totals_schema = T.StructType([*part_fields, *acc_schema.fields])
    totals = rows.groupBy(*part).applyInPandas(bucket_total, totals_schema)
    if carry is not None:
        # earlier input acts as a bucket before every real one
        totals = totals.unionByName(carry.select(
            *keys, F.lit(-1).alias(BUCKET), *acc_names))

    carry_fields = [T.StructField(f"_c_{f.name}", f.dataType) for f in acc_schema.fields]
    carry_schema = T.StructType([*part_fields, T.StructField("_has_carry", T.BooleanType()),
                                 *carry_fields])

    def carries(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(BUCKET)
        out, acc = [], None
        for record in pdf.to_dict("records"):
            out.append({**{c: record[c] for c in part}, "_has_carry": acc is not None,
                        **{f"_c_{n}": (acc[i] if acc is not None else None)
                           for i, n in enumerate(acc_names)}})
            here = tuple(record[n] for n in acc_names)
            acc = here if acc is None else combine(acc, here)
        return pd.DataFrame(out, columns=carry_schema.fieldNames())

    carry = totals.groupBy(*keys).applyInPandas(carries, carry_schema) if keys else \
        totals.groupBy(F.lit(0).alias("_all")).applyInPandas(carries, carry_schema)

    out_schema = T.StructType([*part_fields, *order_fields, *acc_schema.fields])

    def emit(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(order)
        first = pdf.iloc[0]
        start = tuple(first[f"_c_{n}"] for n in acc_names) if first["_has_carry"] else None
        accs = fold_rows(pdf, start)
        res = pdf[[*part, *[c for c in order if c not in part]]].reset_index(drop=True)
        for i, n in enumerate(acc_names):
            res[n] = [a[i] for a in accs]
        return res

    # keys join as one struct so a null key still finds its carry
    def with_key(d: DataFrame) -> DataFrame:
        return d.withColumn(KEY, F.struct(*[F.col(k) for k in part]))
    joined = with_key(rows).join(with_key(carry).drop(*part), on=KEY, how="inner").drop(KEY)
    return joined.groupBy(*part).applyInPandas(emit, out_schema).drop(BUCKET)

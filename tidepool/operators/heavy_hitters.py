"""Frequent items in one bounded-memory pass (mergeable Misra-Gries summaries).

Each task keeps at most ``k = ceil(1 / error)`` counters.  For every Arrow
batch it adds the batch's exact counts to its counters; when more than
``k`` remain it subtracts the (k+1)-th largest count from all of them and
drops those at or below zero.  A summary built this way undercounts any item
by at most ``rows / (k + 1)`` of the rows it saw, and summaries merge by
adding counters, so the per-task summaries are summed per item by a Spark
aggregate: every estimate lies in ``[exact - error x N, exact]``.

Reporting items whose estimate reaches ``(threshold - error) x N`` then
finds every item with at least ``threshold x N`` occurrences and none below
``(threshold - error) x N``.
"""

from __future__ import annotations

import math

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidepool.operators.ordered import materialize


def _summaries(df: DataFrame, column: str, k: int) -> DataFrame:
    item_type = df.schema[column].dataType
    schema = T.StructType([T.StructField(column, item_type), T.StructField("_c", T.LongType())])

    def summarize(batches):
        counts, rows = pd.Series(dtype="int64"), 0
        for batch in batches:
            rows += len(batch)
            seen = batch[column].value_counts()
            counts = counts.add(seen, fill_value=0).astype("int64")
            if len(counts) > k:
                cut = counts.nlargest(k + 1).iloc[-1]
                counts = counts - cut
                counts = counts[counts > 0]
        # under a null item: how many rows the task has seen
        yield pd.DataFrame({column: [*counts.index, None], "_c": [*counts.astype("int64"), rows]})

    return df.select(column).mapInPandas(summarize, schema)


def frequent_items(df: DataFrame, column: str, threshold: float, error: float,
                   name: str = "est_occurrences") -> DataFrame:
    """Items of ``column`` with at least ``threshold`` of all rows, with
    estimated counts (see module doc).  Null items are not counted."""
    if not 0 < error <= threshold:
        raise ValueError("need 0 < error <= threshold")
    k = math.ceil(1 / error)
    items = df.filter(F.col(column).isNotNull())
    estimates = materialize(_summaries(items, column, k).groupBy(column).agg(F.sum("_c").alias(name)))
    # one row: the total number of occurrences
    total = estimates.filter(F.col(column).isNull()).select(F.col(name).alias("_total"))
    return (estimates.filter(F.col(column).isNotNull()).crossJoin(F.broadcast(total))
            .filter(F.col(name) >= F.lit(threshold - error) * F.col("_total"))
            .select(column, name))

"""Plugging user functions into a job.

Built-in column expressions are the fast path and cover every job in this
package.  When a step needs user code, these run it over Arrow batches
(pandas DataFrames), one batch of a partition at a time, never row by row
across the JVM boundary:

* ``map_batches`` -- one output row per input row (a map);
* ``filter_batches`` -- keep rows where a vectorized predicate holds;
* ``flat_map_batches`` -- any number of output rows per input row.

A keyed fold in arrival order is :func:`tidepool.operators.fold.fold_in_order`.
"""

from __future__ import annotations

from collections.abc import Callable

import pandas as pd
from pyspark.sql import DataFrame


def map_batches(df: DataFrame, fn: Callable[[pd.DataFrame], pd.DataFrame],
                schema: str) -> DataFrame:
    """Apply ``fn`` to every batch; it returns one row per input row."""
    def run(batches):
        for batch in batches:
            out = fn(batch)
            if len(out) != len(batch):
                raise ValueError("a map must return one row per input row")
            yield out
    return df.mapInPandas(run, schema)


def filter_batches(df: DataFrame, predicate: Callable[[pd.DataFrame], pd.Series]) -> DataFrame:
    """Keep the rows for which the vectorized ``predicate`` is true."""
    def run(batches):
        for batch in batches:
            yield batch[predicate(batch).fillna(False).astype(bool).to_numpy()]
    return df.mapInPandas(run, df.schema)


def flat_map_batches(df: DataFrame, fn: Callable[[pd.DataFrame], pd.DataFrame],
                     schema: str) -> DataFrame:
    """Apply ``fn`` to every batch; it returns any number of rows."""
    def run(batches):
        for batch in batches:
            yield fn(batch)
    return df.mapInPandas(run, schema)

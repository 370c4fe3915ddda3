"""Top-k per group."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k_per_group(df: DataFrame, groups: list[str], order: list[Column], k: int,
                    name: str = "rank") -> DataFrame:
    """Keep the first ``k`` rows of each group by ``order``, numbered 1..k.

    Meant for already-aggregated input (one row per group member).  Spark
    plans the filter on ``row_number`` as a per-partition group limit before
    the exchange, so each task forwards at most ``k`` rows per group."""
    w = Window.partitionBy(*groups).orderBy(*order)
    return df.withColumn(name, F.row_number().over(w)).filter(F.col(name) <= k)

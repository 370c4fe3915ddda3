"""Distinct counts per group."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def distinct_count(df: DataFrame, groups: list[str], value: str, name: str) -> DataFrame:
    """Per group, the exact number of distinct non-null ``value``.

    Every task first drops its own repeats, so a frequent value moves once
    per task.  The values of a large group are spread over all tasks and only
    counts meet.  Null groups are groups like others.
    """
    return (df.select(*groups, value).distinct()
            .groupBy(*groups).agg(F.count(value).alias(name)))

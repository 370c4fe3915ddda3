"""Folders for intermediate tables that every executor can reach."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from tidepool.session import shared_dir
from tidepool.sinks.storage import Storage


_made: list[str] = []


def new_folder(spark: SparkSession, label: str) -> str:
    """A fresh folder name under the session's shared folder."""
    _made.append(f"{shared_dir(spark).rstrip('/')}/{label}-{uuid.uuid4().hex}")
    return _made[-1]


def remove_intermediate(spark: SparkSession) -> None:
    """Delete the intermediate tables that this process has written.

    Results are computed from them, so save what is still needed first.
    """
    while _made:
        Storage(spark, _made.pop()).delete("")


def written(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` as Parquet to the shared folder and read it back.

    Cuts the lineage: a later loss of an executor re-reads these files
    instead of running the steps before them again.
    """
    spark = df.sparkSession
    path = new_folder(spark, label)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)

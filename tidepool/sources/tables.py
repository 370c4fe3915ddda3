"""Landed tables: one Parquet file or folder per table under a base folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def table_path(base_dir: str, name: str) -> str:
    """Location of table ``name`` under ``base_dir``."""
    return os.path.join(base_dir, f"{name}.parquet")


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read a landed table.  Column pruning and filters reach the Parquet scan."""
    return spark.read.parquet(table_path(base_dir, name))


def read_folder_stream(spark: SparkSession, folder: str, schema: StructType,
                       max_files_per_trigger: int | None = None,
                       file_glob: str | None = None) -> DataFrame:
    """Read a folder of Parquet files as a stream, file by file as they land.

    The source records which files each micro-batch consumed in the query's
    checkpoint, so a restarted query resumes with the next unread file."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    return reader.parquet(folder)


def read_table_stream(spark: SparkSession, base_dir: str, name: str,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream a landed table: a folder of files, or a single file in ``base_dir``."""
    path = table_path(base_dir, name)
    schema = spark.read.parquet(path).schema
    if os.path.isfile(path):
        return read_folder_stream(spark, base_dir, schema, max_files_per_trigger,
                                  file_glob=os.path.basename(path))
    return read_folder_stream(spark, path, schema, max_files_per_trigger)

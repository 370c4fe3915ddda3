"""File sinks.

Batch writes go through Spark's commit protocol: files appear in the target
folder only when the job commits, so a failed or retried job leaves no
partial output.  Streaming writes use the file sink's own log of committed
micro-batches (see :mod:`tidepool.streaming`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

def enforce_schema(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select and cast ``df`` to ``schema`` by field name.

    Casts run with ANSI rules, so a value that does not fit raises; a null
    in a required field raises too.  Nothing is silently dropped or
    truncated."""
    cols = []
    for field in schema.fields:
        value = F.col(field.name).cast(field.dataType)
        if not field.nullable:
            value = F.when(value.isNull(), F.raise_error(
                F.lit(f"required field {field.name} is null"))).otherwise(value)
        cols.append(value.alias(field.name))
    return df.select(*cols)


def write_parquet(df: DataFrame, path: str, mode: str = "errorifexists",
                  partition_by: list[str] | None = None) -> None:
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def write_lines(df: DataFrame, path: str, line: str = "value") -> None:
    """Write one text line per row; fails when ``path`` already exists."""
    df.select(F.col(line).alias("value")).write.mode("errorifexists").text(path)


def write_quarantine(rejected: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Keep rejected rows with their reason, as Parquet, for later inspection."""
    write_parquet(rejected, path, mode)


def write_validated(validated: DataFrame, columns: list[str], path: str,
                    quarantine_path: str, quarantine_columns: list[str],
                    schema: T.StructType | None = None) -> None:
    """Write good rows (``reason`` null) to a Parquet table and rejected rows
    with their reason to a quarantine folder.

    The validated input is computed once per output; each write only scans
    the columns it needs."""
    good = validated.filter(F.col("reason").isNull()).select(*columns)
    if schema is not None:
        good = enforce_schema(good, schema)
    write_parquet(good, path)
    write_quarantine(validated.filter(F.col("reason").isNotNull()).select(*quarantine_columns),
                     quarantine_path)


def console(df: DataFrame, checkpoint: str, num_rows: int = 20, trigger: dict | None = None):
    """Print a stream's rows per micro-batch, untruncated."""
    return (df.writeStream.format("console").option("truncate", "false")
            .option("numRows", str(num_rows)).option("checkpointLocation", checkpoint)
            .trigger(**(trigger or {"availableNow": True})).start())

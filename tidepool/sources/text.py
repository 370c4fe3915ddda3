"""Text and JSON-lines sources, in batch and as streams."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.functions.json import is_object_text, parse


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """A text file or folder, one row per line in column ``value``.

    Text files carry no line order Spark can rely on across splits; jobs that
    depend on arrival order take it from a column of the data instead."""
    return spark.read.text(path)


def read_lines_stream(spark: SparkSession, folder: str,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """New text files in a folder as a stream of lines."""
    reader = spark.readStream
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.text(folder)


def socket_lines(spark: SparkSession, host: str, port: int,
                 stamp_arrival: bool = True) -> DataFrame:
    """Lines from a TCP socket (``value``), stamped with their arrival time.

    A socket cannot replay, so a restarted query loses what was in flight;
    for replayable input land the lines in files or a Kafka topic first."""
    lines = (spark.readStream.format("socket").option("host", host)
             .option("port", str(port)).load())
    if stamp_arrival:
        lines = lines.withColumn("arrived_at", F.current_timestamp())
    return lines


def read_json_lines(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame:
    """JSON Lines files, with the given DDL schema or one inferred from them."""
    reader = spark.read
    if schema:
        reader = reader.schema(schema)
    return reader.json(path)


def json_table(records: DataFrame, ddl: str, view: str | None = None,
               value: str = "value", skip_bad: bool = False) -> DataFrame:
    """A typed table over JSON text (for example a topic's values): fields
    by the DDL schema, missing fields null.  Registered as a temporary view
    when ``view`` is given, so SQL can query it like a table.

    A value that is not one complete JSON object fails the query, or is left
    out with ``skip_bad``.  Records without a value are left out."""
    text = F.col(value).cast("string")
    good = F.coalesce(is_object_text(text, parse(text)), F.lit(False))
    if skip_bad:
        records = records.filter(good)
    else:
        records = records.filter(text.isNotNull() & F.when(good, True).otherwise(
            F.raise_error(F.concat(F.lit("not a JSON object: "), text)).cast("boolean")))
    typed = records.select(F.from_json(text, ddl).alias("_r"), "*") \
        .select("_r.*", *[c for c in records.columns if c != value])
    if view:
        typed.createOrReplaceTempView(view)
    return typed

"""Schema inspection of the input tables and of stored record schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidepool.functions.schemas import record_fields
from tidepool.sources.tables import read_table

# The event-stream tables the jobs read.
INPUT_TABLES = ["reading_feed", "sales_feed", "op_records", "chat_records",
                "tweet_stream", "post_json", "pizza_orders", "record_schemas"]


def describe_tables_from(spark: SparkSession, tables: dict[str, DataFrame]) -> DataFrame:
    """One row per column: table, 1-based position, name and Spark SQL type.

    Only table footers are read; the listing has one row per column."""
    rows = [(name, pos, f.name, f.dataType.simpleString())
            for name, df in tables.items()
            for pos, f in enumerate(df.schema.fields, start=1)]
    return spark.createDataFrame(
        rows, "table_name string, position int, column_name string, data_type string")


def describe_tables(spark: SparkSession, base_dir: str) -> DataFrame:
    return describe_tables_from(spark, {t: read_table(spark, base_dir, t) for t in INPUT_TABLES})


def record_schema_fields(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per field of every stored record schema."""
    return (record_fields(read_table(spark, base_dir, "record_schemas"))
            .select("schema_name", "version", "position", "field_name", "spark_type", "nullable"))


# Reference SQL (DuckDB, tables as views under their names): the column
# listing with DuckDB's type names mapped to Spark's.
DESCRIBE_TABLES_SQL = """
SELECT table_name, CAST(ordinal_position AS INTEGER) AS position, column_name,
       CASE data_type WHEN 'BIGINT' THEN 'bigint' WHEN 'VARCHAR' THEN 'string'
                      WHEN 'BLOB' THEN 'binary' WHEN 'INTEGER' THEN 'int'
                      WHEN 'FLOAT' THEN 'float' WHEN 'SMALLINT' THEN 'smallint'
                      WHEN 'TIMESTAMP WITH TIME ZONE' THEN 'timestamp'
                      WHEN 'DOUBLE' THEN 'double' END AS data_type
FROM information_schema.columns
WHERE table_name IN ('reading_feed', 'sales_feed', 'op_records', 'chat_records', 'tweet_stream',
                     'post_json', 'pizza_orders', 'record_schemas')"""

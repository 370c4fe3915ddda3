"""Conforming flat JSON posts to a stored record schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.functions import avro
from tidepool.functions.schemas import conform_json, stored_schema
from tidepool.sinks.files import write_parquet, write_quarantine
from tidepool.sources.tables import read_table


def conformed_posts_from(posts: DataFrame, schemas: DataFrame, name: str = "post_record",
                         version: int = 1) -> DataFrame:
    """Every post with its typed fields, or the reason it does not conform."""
    schema = stored_schema(schemas, name, version)
    return conform_json(posts, "body", schema).select(
        "doc_id", *schema.fieldNames(), "reason")


def json_to_typed_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """Conforming posts as typed rows (post_record v1)."""
    conformed = conformed_posts_from(read_table(spark, base_dir, "post_json"),
                                     read_table(spark, base_dir, "record_schemas"))
    return (conformed.filter(F.col("reason").isNull())
            .select("doc_id", "username", "tweet", "timestamp"))


def write_typed_posts(spark: SparkSession, base_dir: str, table_path: str,
                      quarantine_path: str) -> None:
    """Write conforming posts to a Parquet table and rejects, with doc_id and
    reason, to a quarantine folder."""
    conformed = conformed_posts_from(read_table(spark, base_dir, "post_json"),
                                     read_table(spark, base_dir, "record_schemas")).cache()
    write_parquet(conformed.filter(F.col("reason").isNull()).drop("reason"), table_path)
    write_quarantine(conformed.filter(F.col("reason").isNotNull()).select("doc_id", "reason"),
                     quarantine_path)
    conformed.unpersist()


def post_messages_from(posts: DataFrame, schemas: DataFrame, name: str = "post_record",
                       version: int = 1) -> DataFrame:
    """Every post as ``(doc_id, message, reason)``: a binary Avro message under
    the stored schema, or the reason why the post does not conform to it."""
    schema = stored_schema(schemas, name, version)
    return conform_json(posts, "body", schema).select(
        "doc_id", F.when(F.col("reason").isNull(), avro.message(schema)).alias("message"), "reason")


def posts_to_avro_messages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Conforming posts as binary messages, ready to publish to a topic."""
    messages = post_messages_from(read_table(spark, base_dir, "post_json"), read_table(spark, base_dir, "record_schemas"))
    return messages.filter(F.col("reason").isNull()).select("doc_id", "message")


# Reference SQL (DuckDB, tables as views under their names): posts that
# conform to post_record v1 (username and tweet JSON strings, timestamp a
# JSON integer within 64 bits).
JSON_TO_TYPED_RECORDS_SQL = """
WITH p AS (
  SELECT doc_id, CASE WHEN regexp_matches(body, '^[ \\t\\n\\r]*[{]') AND json_valid(body)
                      THEN body::JSON END AS j
  FROM post_json)
SELECT doc_id, json_extract_string(j, '$.username') AS username,
       json_extract_string(j, '$.tweet') AS tweet,
       TRY_CAST(json_extract_string(j, '$.timestamp') AS BIGINT) AS timestamp
FROM p
WHERE json_type(j, '$.username') = 'VARCHAR' AND json_type(j, '$.tweet') = 'VARCHAR'
  AND json_type(j, '$.timestamp') IN ('UBIGINT', 'BIGINT')
  AND TRY_CAST(json_extract_string(j, '$.timestamp') AS BIGINT) IS NOT NULL"""

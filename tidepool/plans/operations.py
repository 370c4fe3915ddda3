"""Jobs over table-operation records (Kafka topic ``table-ops``).

Each record's value is JSON ``{"event_time": long, "table_name": string,
"operation": string}``.  Records are identified by ``(topic, partition,
offset)`` and redelivered copies count once.  Arrival order across
partitions is ``(timestamp, partition, offset)``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.functions import json as J
from tidepool.functions.lines import timestamp_to_millis
from tidepool.functions.times import utc_day, utc_hour
from tidepool.operators.ordered import arrival_index, order_splits
from tidepool.operators.ranking import top_k_per_group
from tidepool.operators.windows import sliding_aggregate, tumbling, window_bounds
from tidepool.sources.kafka import ARRIVAL_ORDER, distinct_records
from tidepool.sources.tables import read_table
from tidepool.sources.topics import topic_table

OPERATION_FIELDS = ["event_time", "table_name", "operation"]


def op_records(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "op_records")


def decode_operations(records: DataFrame, dedupe: bool = True) -> DataFrame:
    """Distinct records with ``event_time, table_name, operation, reason``.

    Strict rules: the value must be UTF-8 text of a JSON object;
    ``event_time`` a JSON integer or a string holding a signed 64-bit
    integer (``12.0`` is rejected); ``table_name`` and ``operation`` JSON
    strings.  Reasons, first that applies: ``null_value``, ``not_json``,
    ``bad_event_time``, ``bad_table_name``, ``bad_operation``.  Fields are
    null on rejected records.  ``dedupe=False`` is for input already
    de-duplicated upstream.
    """
    text = F.col("_text")
    doc = F.col("_doc")
    event_time = J.integer_or_numeric_string(doc, "$.event_time")
    table_name = J.string_field(doc, "$.table_name")
    operation = J.string_field(doc, "$.operation")
    reason = (F.when(F.col("value").isNull(), F.lit("null_value"))
              .when(~F.coalesce(J.is_object_text(text, doc), F.lit(False)), F.lit("not_json"))
              .when(F.col("event_time").isNull(), F.lit("bad_event_time"))
              .when(F.col("table_name").isNull(), F.lit("bad_table_name"))
              .when(F.col("operation").isNull(), F.lit("bad_operation")))
    ok = F.col("reason").isNull()
    decoded = (J.with_parsed((distinct_records(records, ["value", "timestamp"]) if dedupe
                              else records)
                             .withColumn("_text", F.try_validate_utf8(F.col("value"))), "_text")
               .withColumn("event_time", event_time)
               .withColumn("table_name", table_name)
               .withColumn("operation", operation)
               .withColumn("reason", reason))
    return (decoded
            .withColumn("event_time", F.when(ok, F.col("event_time")))
            .withColumn("table_name", F.when(ok, F.col("table_name")))
            .withColumn("operation", F.when(ok, F.col("operation")))
            .drop("_text", "_doc"))


def valid_operations(records: DataFrame) -> DataFrame:
    return decode_operations(records).filter(F.col("reason").isNull())


def operation_records_validated(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per distinct record: decoded fields, or why it was rejected."""
    return (decode_operations(op_records(spark, base_dir))
            .select("partition", "offset", "timestamp", *OPERATION_FIELDS, "reason"))


def every_nth_operation_from(records: DataFrame, every: int = 5) -> DataFrame:
    """Number valid records 1, 2, 3 ... in arrival order over the whole topic
    and keep every ``every``-th one; trailing records emit nothing."""
    valid = valid_operations(records)
    indexed = arrival_index(valid, ARRIVAL_ORDER, splits=order_splits(records, "timestamp"))
    return (indexed.filter(F.col("position") % every == 0)
            .select("position", *OPERATION_FIELDS))


def latest_operation_every_fifth(spark: SparkSession, base_dir: str) -> DataFrame:
    return every_nth_operation_from(op_records(spark, base_dir), 5)


def declare_operations(records: DataFrame, name: str = "operations_topic", on_bad: str = "reject",
                       delay: str = "0 seconds") -> DataFrame:
    """The topic as SQL table ``name``, in batch or as a stream; see
    :func:`tidepool.sources.topics.topic_table`."""
    return topic_table(records, name, {"event_time": "bigint", "table_name": "string", "operation": "string"},
                       on_bad, "event_time", delay)


def operation_topic_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every row of the SQL table over the topic."""
    declare_operations(op_records(spark, base_dir))
    return spark.sql("SELECT partition, offset, event_time, table_name, operation, proctime FROM operations_topic")


def lenient_operations(records: DataFrame, dedupe: bool = True) -> DataFrame:
    """Distinct records whose value is a UTF-8 JSON object, with
    ``event_time`` (the JSON integer, else null) and ``operation`` (the JSON
    string, else null).  ``dedupe=False`` is for input already
    de-duplicated upstream."""
    parsed = J.with_parsed((distinct_records(records, ["value", "timestamp"]) if dedupe
                            else records)
                           .withColumn("_text", F.try_validate_utf8(F.col("value"))), "_text")
    doc = F.col("_doc")
    return (parsed.filter(F.coalesce(J.is_object_text(F.col("_text"), doc), F.lit(False)))
            .select("partition", "offset", "timestamp",
                    J.integer_field(doc, "$.event_time").alias("event_time"),
                    J.string_field(doc, "$.operation").alias("operation")))


def distinct_operations_from(records: DataFrame, size="10 seconds") -> DataFrame:
    """Distinct ``(event_time, window, operation)`` per processing-time window
    of the record timestamp (the ``GROUP BY`` without aggregates)."""
    rows = lenient_operations(records).withColumn("_ms", timestamp_to_millis(F.col("timestamp")))
    win = tumbling(rows, "_ms", size)
    distinct = win.select("event_time", "window_start_ms", "window_end_ms", "operation").distinct()
    return window_bounds(distinct).select("event_time", "window_start", "window_end", "operation")


def distinct_operations_per_window(spark: SparkSession, base_dir: str) -> DataFrame:
    return distinct_operations_from(op_records(spark, base_dir))


def latest_per_table_from(records: DataFrame) -> DataFrame:
    """The last valid operation per table name by arrival order.

    ``max_by`` over the arrival-order struct is a partial aggregate: each
    task keeps one candidate per table before the shuffle, so a hot table
    costs nothing extra."""
    valid = valid_operations(records)
    order = F.struct(*[F.col(c) for c in ARRIVAL_ORDER])
    latest = (valid.groupBy("table_name")
              .agg(F.max_by(F.struct("event_time", "operation", "partition", "offset",
                                     "timestamp"), order).alias("_last")))
    return latest.select("table_name", "_last.event_time", "_last.operation",
                         "_last.partition", "_last.offset",
                         F.col("_last.timestamp").alias("last_time"))


def latest_operation_per_table(spark: SparkSession, base_dir: str) -> DataFrame:
    return latest_per_table_from(op_records(spark, base_dir))


def operations_per_table_hour_from(records: DataFrame) -> DataFrame:
    valid = valid_operations(records).withColumn("hour", utc_hour(F.col("timestamp")))
    return (valid.groupBy("hour", "table_name", "operation")
            .agg(F.count(F.lit(1)).alias("records"),
                 F.min("event_time").alias("min_event_time"),
                 F.max("event_time").alias("max_event_time")))


def operations_per_table_hour(spark: SparkSession, base_dir: str) -> DataFrame:
    return operations_per_table_hour_from(op_records(spark, base_dir))


def operation_counts_sliding_from(records: DataFrame, size="1 hour",
                                  slide="10 minutes") -> DataFrame:
    valid = valid_operations(records).withColumn("_ms", timestamp_to_millis(F.col("timestamp")))
    agg = sliding_aggregate(valid, ["operation"], "_ms", size, slide,
                            {"records": ("count", None)})
    return window_bounds(agg).select("window_start", "window_end", "operation", "records")


def operation_counts_sliding(spark: SparkSession, base_dir: str) -> DataFrame:
    return operation_counts_sliding_from(op_records(spark, base_dir))


def top_tables_per_day_from(records: DataFrame, k: int = 10) -> DataFrame:
    counts = (valid_operations(records)
              .withColumn("day", utc_day(F.col("timestamp")))
              .groupBy("day", "table_name").agg(F.count(F.lit(1)).alias("records")))
    ranked = top_k_per_group(counts, ["day"], [F.col("records").desc(), F.col("table_name").asc()], k)
    return ranked.select("day", "rank", "table_name", "records")


def top_tables_per_day(spark: SparkSession, base_dir: str) -> DataFrame:
    return top_tables_per_day_from(op_records(spark, base_dir))


# Reference SQL (DuckDB, tables as views under their names) stating what the
# jobs above compute with their default parameters.
_DECODED_OPS_CTE = """
op_distinct AS (
  SELECT topic, partition, "offset", any_value(value) AS value, any_value(timestamp) AS timestamp
  FROM op_records GROUP BY topic, partition, "offset"),
op_text AS (
  SELECT *, CASE WHEN value IS NOT NULL THEN try(decode(value)) END AS txt FROM op_distinct),
op_json AS (
  SELECT *, coalesce(regexp_matches(txt, '^[ \\t\\n\\r]*[{]') AND json_valid(txt), false) AS is_obj
  FROM op_text),
op_fields AS (
  SELECT *,
    CASE WHEN NOT is_obj THEN NULL
         WHEN json_type(txt::JSON, '$.event_time') IN ('UBIGINT', 'BIGINT')
           THEN TRY_CAST(json_extract_string(txt, '$.event_time') AS BIGINT)
         WHEN json_type(txt::JSON, '$.event_time') = 'VARCHAR'
              AND regexp_full_match(json_extract_string(txt, '$.event_time'), '[+-]?[0-9]+')
           THEN TRY_CAST(json_extract_string(txt, '$.event_time') AS BIGINT) END AS et,
    CASE WHEN is_obj AND json_type(txt::JSON, '$.table_name') = 'VARCHAR'
         THEN json_extract_string(txt, '$.table_name') END AS tn,
    CASE WHEN is_obj AND json_type(txt::JSON, '$.operation') = 'VARCHAR'
         THEN json_extract_string(txt, '$.operation') END AS op
  FROM op_json),
op_reason AS (
  SELECT *, CASE WHEN value IS NULL THEN 'null_value' WHEN NOT is_obj THEN 'not_json'
                 WHEN et IS NULL THEN 'bad_event_time' WHEN tn IS NULL THEN 'bad_table_name'
                 WHEN op IS NULL THEN 'bad_operation' END AS reason
  FROM op_fields),
op_valid AS (
  SELECT topic, partition, "offset", timestamp, et AS event_time, tn AS table_name,
         op AS operation FROM op_reason WHERE reason IS NULL)"""

OPERATION_RECORDS_VALIDATED_SQL = f"""
WITH {_DECODED_OPS_CTE}
SELECT partition, "offset", timestamp,
       CASE WHEN reason IS NULL THEN et END AS event_time,
       CASE WHEN reason IS NULL THEN tn END AS table_name,
       CASE WHEN reason IS NULL THEN op END AS operation, reason
FROM op_reason"""

LATEST_OPERATION_EVERY_FIFTH_SQL = f"""
WITH {_DECODED_OPS_CTE},
n AS (SELECT *, row_number() OVER (ORDER BY timestamp, partition, "offset") AS position
      FROM op_valid)
SELECT position, event_time, table_name, operation FROM n WHERE position % 5 = 0"""

DISTINCT_OPERATIONS_PER_WINDOW_SQL = f"""
WITH {_DECODED_OPS_CTE},
l AS (SELECT CASE WHEN json_type(txt::JSON, '$.event_time') IN ('UBIGINT', 'BIGINT')
                  THEN TRY_CAST(json_extract_string(txt, '$.event_time') AS BIGINT) END AS event_time,
             CASE WHEN json_type(txt::JSON, '$.operation') = 'VARCHAR'
                  THEN json_extract_string(txt, '$.operation') END AS operation,
             (epoch_us(timestamp) // 1000) - ((epoch_us(timestamp) // 1000) % 10000) AS ws
      FROM op_json WHERE is_obj)
SELECT DISTINCT event_time, make_timestamp(ws * 1000) AS window_start,
       make_timestamp((ws + 10000) * 1000) AS window_end, operation
FROM l"""

LATEST_OPERATION_PER_TABLE_SQL = f"""
WITH {_DECODED_OPS_CTE}
SELECT table_name,
       arg_max(event_time, (timestamp, partition, "offset")) AS event_time,
       arg_max(operation, (timestamp, partition, "offset")) AS operation,
       arg_max(partition, (timestamp, partition, "offset")) AS partition,
       arg_max("offset", (timestamp, partition, "offset")) AS "offset",
       max(timestamp) AS last_time
FROM op_valid GROUP BY table_name"""

OPERATIONS_PER_TABLE_HOUR_SQL = f"""
WITH {_DECODED_OPS_CTE}
SELECT date_trunc('hour', timestamp) AS hour, table_name, operation, count(*) AS records,
       min(event_time) AS min_event_time, max(event_time) AS max_event_time
FROM op_valid GROUP BY ALL"""

OPERATION_COUNTS_SLIDING_SQL = f"""
WITH {_DECODED_OPS_CTE},
m AS (SELECT *, epoch_us(timestamp) // 1000 AS ms FROM op_valid),
w AS (SELECT m.*, (ms - (ms % 600000)) - k * 600000 AS ws
      FROM m CROSS JOIN range(0, 6) r(k))
SELECT make_timestamp(ws * 1000) AS window_start, make_timestamp((ws + 3600000) * 1000) AS window_end,
       operation, count(*) AS records
FROM w WHERE ws + 3600000 > ms GROUP BY ws, operation"""

TOP_TABLES_PER_DAY_SQL = f"""
WITH {_DECODED_OPS_CTE},
c AS (SELECT CAST(timestamp AS DATE) AS day, table_name, count(*) AS records
      FROM op_valid GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY day ORDER BY records DESC,
                                   table_name ASC) AS rank FROM c)
SELECT day, rank, table_name, records FROM r WHERE rank <= 10"""


def write_operations(spark: SparkSession, base_dir: str, table_path: str,
                     quarantine_path: str) -> None:
    """Valid operations typed by the stored ``table_operation`` schema, and
    rejected records with their reason in a quarantine folder."""
    from tidepool.functions.schemas import stored_schema
    from tidepool.sinks.files import write_validated
    schema = stored_schema(read_table(spark, base_dir, "record_schemas"), "table_operation", 1)
    write_validated(decode_operations(op_records(spark, base_dir)), OPERATION_FIELDS, table_path,
                    quarantine_path, ["topic", "partition", "offset", "timestamp", "value",
                                      "reason"], schema=schema)


def write_every_fifth_operation(spark: SparkSession, base_dir: str, path: str,
                                every: int = 5) -> None:
    """Every ``every``-th valid operation as Parquet under the stored
    ``table_operation`` schema."""
    from tidepool.functions.schemas import stored_schema
    from tidepool.sinks.files import enforce_schema, write_parquet
    schema = stored_schema(read_table(spark, base_dir, "record_schemas"), "table_operation", 1)
    write_parquet(enforce_schema(every_nth_operation_from(op_records(spark, base_dir), every),
                                 schema), path)


# The operations a table-operation record normally carries.
KNOWN_OPERATIONS = ["insert", "update", "delete"]


def operation_mix_from(records: DataFrame) -> DataFrame:
    """Per table name, how many valid operations were inserts, updates,
    deletes and anything else (exact text, so 'Insert' counts as other).

    Conditional counts in one grouped aggregate: one pass, partial
    aggregation, no pivot pass to discover the values."""
    valid = valid_operations(records)
    counts = [F.sum((F.col("operation") == op).cast("long")).alias(f"{op}s")
              for op in KNOWN_OPERATIONS]
    other = F.sum((~F.col("operation").isin(KNOWN_OPERATIONS)).cast("long")).alias("others")
    return (valid.groupBy("table_name")
            .agg(*counts, other, F.count(F.lit(1)).alias("records")))


def operation_mix_per_table(spark: SparkSession, base_dir: str) -> DataFrame:
    return operation_mix_from(op_records(spark, base_dir))


OPERATION_MIX_PER_TABLE_SQL = f"""
WITH {_DECODED_OPS_CTE}
SELECT table_name, count(*) FILTER (WHERE operation = 'insert') AS inserts,
       count(*) FILTER (WHERE operation = 'update') AS updates,
       count(*) FILTER (WHERE operation = 'delete') AS deletes,
       count(*) FILTER (WHERE operation NOT IN ('insert', 'update', 'delete')) AS others,
       count(*) AS records
FROM op_valid GROUP BY table_name"""


def operation_lag_from(records: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per table name, how far record time lags behind the operation's
    ``event_time`` (milliseconds): count, minimum, approximate p50/p90/p99
    and maximum.  Quantile sketches are kept per task and merged, with rank
    error at most 1/``accuracy`` of the table's records."""
    lagged = valid_operations(records).withColumn(
        "_lag", timestamp_to_millis(F.col("timestamp")) - F.col("event_time"))
    agg = (lagged.groupBy("table_name")
           .agg(F.count(F.lit(1)).alias("records"), F.min("_lag").alias("min_lag_ms"),
                F.percentile_approx("_lag", [0.5, 0.9, 0.99], accuracy).alias("_q"),
                F.max("_lag").alias("max_lag_ms")))
    return agg.select("table_name", "records", "min_lag_ms",
                      F.col("_q")[0].alias("p50_lag_ms"), F.col("_q")[1].alias("p90_lag_ms"),
                      F.col("_q")[2].alias("p99_lag_ms"), "max_lag_ms")


def operation_lag_per_table(spark: SparkSession, base_dir: str) -> DataFrame:
    return operation_lag_from(op_records(spark, base_dir))

OPERATION_TOPIC_TABLE_SQL = """
WITH records AS (SELECT DISTINCT topic, partition, "offset", value, timestamp FROM op_records WHERE value IS NOT NULL),
texts AS (SELECT *, TRY(decode(value)) AS text FROM records),
parsed AS (SELECT *, CASE WHEN regexp_matches(text, '^[ \\t\\n\\r]*[{]') AND json_valid(text) THEN text::JSON END AS j FROM texts)
SELECT partition, "offset",
       CASE WHEN json_type(j, '$.event_time') IN ('BIGINT', 'UBIGINT')
            THEN TRY_CAST(json_extract_string(j, '$.event_time') AS BIGINT) END AS event_time,
       CASE WHEN json_type(j, '$.table_name') = 'VARCHAR' THEN json_extract_string(j, '$.table_name') END AS table_name,
       CASE WHEN json_type(j, '$.operation') = 'VARCHAR' THEN json_extract_string(j, '$.operation') END AS operation,
       timestamp AS proctime
FROM parsed WHERE j IS NOT NULL"""

"""Typed SQL tables over the JSON messages of a topic.

The table is a view, so SQL uses it by name; declared over a stream it is
a streaming table with the same columns.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidepool.functions import json as J
from tidepool.functions.lines import millis_to_timestamp
from tidepool.sources.kafka import RECORD_ID, distinct_records

_READERS = {"bigint": J.integer_field, "string": J.string_field}


def _parsed(records: DataFrame) -> DataFrame:
    """Distinct records with a value, their text and its document; ``_good`` if that is a JSON object."""
    rows = distinct_records(records, ["value", "timestamp"]).where("value is not null")
    rows = J.with_parsed(rows.withColumn("_text", F.try_validate_utf8("value")), "_text")
    return rows.withColumn("_good", F.coalesce(J.is_object_text(F.col("_text"), F.col("_doc")), F.lit(False)))


def rejected_records(records: DataFrame) -> DataFrame:
    """The records that :func:`topic_table` leaves out, as they came."""
    return _parsed(records).where("not _good").select(*RECORD_ID, "timestamp", "value")


def topic_table(records: DataFrame, name: str, fields: dict[str, str], on_bad: str = "reject",
                event_time: str | None = None, delay: str = "0 seconds") -> DataFrame:
    """Declare the table ``name`` over a topic and return it.

    ``fields`` maps keys of the JSON object to ``bigint`` or ``string``.  A
    key that is missing, null or of another JSON type gives null.  Further
    columns are ``partition``, ``offset`` and ``proctime``, the record's own
    time.  Records without a value give no row.

    A value that is not exactly one JSON object is left out (``on_bad`` is
    ``reject``, see :func:`rejected_records`) or ends the job (``fail``).

    With ``event_time``, a field in epoch milliseconds, the table also has
    ``rowtime``, and on a stream windows over it wait ``delay`` for late rows.
    """
    if on_bad not in ("reject", "fail"):
        raise ValueError(f"on_bad must be reject or fail, not {on_bad}")
    rows = _parsed(records)
    if on_bad == "fail":
        error = F.raise_error(F.concat(F.lit("not a JSON object: "), F.hex("value"))).cast("boolean")
        rows = rows.where(F.when(F.col("_good"), True).otherwise(error))
    else:
        rows = rows.where("_good")
    columns: list[Column] = [_READERS[kind](F.col("_doc"), f"$.{field}").alias(field) for field, kind in fields.items()]
    table = rows.select("partition", "offset", *columns, F.col("timestamp").alias("proctime"))
    if event_time:
        table = table.withColumn("rowtime", millis_to_timestamp(F.col(event_time))).withWatermark("rowtime", delay)
    table.createOrReplaceTempView(name)
    return table

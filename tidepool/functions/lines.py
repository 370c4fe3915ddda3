"""Parsers for the comma-separated feed lines.

Every parser keeps the row and adds a ``reason`` column, null for a good
line and a short code otherwise, so a bad line is quarantined instead of
failing the job.  Lines are split at every comma with nothing dropped, and
numeric fields are trimmed of spaces only (tabs and other characters make
the field invalid).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A signed decimal integer in ASCII digits, optional sign.  \z is the
# absolute end of the text ($ would also accept a trailing line break).
SIGNED_INT = r"^[+-]?[0-9]+\z"


def _fields(line: Column) -> Column:
    return F.split(line, ",", -1)


def computed_once(df: DataFrame, columns: dict[str, Column]) -> DataFrame:
    """Add ``columns``, evaluated exactly once per row.

    The optimizer inlines a derived column into every filter and projection
    that uses it, so a parse referenced by a validity filter, a window key
    and a watermark would run once per use.  Columns produced by a generator
    (``inline`` of a one-element array) are computed once and are not
    copied into operators above it."""
    packed = F.struct(*[expr.alias(name) for name, expr in columns.items()])
    return df.select("*", F.inline(F.array(packed)))


def signed_int(text: Column, type_name: str) -> Column:
    """``text`` as an integer of ``type_name`` (``int`` or ``bigint``), or null.

    Accepts an optional sign and decimal digits only; values outside the
    type's range give null rather than wrapping.
    """
    return F.when(text.rlike(SIGNED_INT), text.try_cast(type_name))


def parse_sales(df: DataFrame, line: str = "line") -> DataFrame:
    """Add ``month, category, product, profit, reason`` from a sales line.

    A line is ``date,month,category,product,profit[,extra...]``; the profit,
    trimmed of spaces, must be a 32-bit signed integer.  Text fields are
    kept exactly as written.  Reasons: ``empty``, ``too_few_fields``,
    ``bad_profit``.
    """
    parts = _fields(F.col(line))
    profit = signed_int(F.trim(F.get(parts, 4)), "int")
    reason = (F.when(F.col(line) == "", F.lit("empty"))
              .when(F.size(parts) < 5, F.lit("too_few_fields"))
              .when(profit.isNull(), F.lit("bad_profit")))
    ok = reason.isNull()
    return computed_once(df, {
        "reason": reason,
        "sale_date_text": F.when(ok, F.get(parts, 0)),
        "month": F.when(ok, F.get(parts, 1)),
        "category": F.when(ok, F.get(parts, 2)),
        "product": F.when(ok, F.get(parts, 3)),
        "profit": F.when(ok, profit)})


def parse_reading(df: DataFrame, line: str = "line") -> DataFrame:
    """Add ``ms, value, event_time, reason`` from an ``ms,value`` reading line.

    ``ms`` is a 64-bit epoch-millisecond integer and ``value`` a 32-bit
    integer, each trimmed of spaces.  Reasons, first that applies:
    ``empty``, ``too_few_fields``, ``bad_time``, ``bad_value``.
    """
    parts = _fields(F.col(line))
    first = F.trim(F.get(parts, 0))
    second = F.trim(F.get(parts, 1))
    ms = signed_int(first, "bigint")
    value = signed_int(second, "int")
    reason = (F.when(F.col(line) == "", F.lit("empty"))
              .when(F.size(parts) < 2, F.lit("too_few_fields"))
              .when(ms.isNull(), F.lit("bad_time"))
              .when(value.isNull(), F.lit("bad_value")))
    ok = reason.isNull()
    parsed = computed_once(df, {"reason": reason, "ms": F.when(ok, ms),
                                "value": F.when(ok, value)})
    return parsed.withColumn("event_time", millis_to_timestamp(F.col("ms")))


def millis_to_timestamp(ms: Column) -> Column:
    """Epoch milliseconds to a UTC timestamp; null when out of range."""
    return F.timestamp_micros(F.try_multiply(ms, F.lit(1000)))


def timestamp_to_millis(ts: Column) -> Column:
    """A timestamp as whole epoch milliseconds (microseconds truncated)."""
    return F.unix_millis(ts)


def format_pair(*cols: Column) -> Column:
    """Render values as ``(a,b,...)``, the tuple form written to text sinks.
    A null is written as ``null``, so the values after it keep their places."""
    texts = [F.coalesce(c.cast("string"), F.lit("null")) for c in cols]
    return F.concat(F.lit("("), F.concat_ws(",", *texts), F.lit(")"))

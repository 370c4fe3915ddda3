"""Records in Avro's binary encoding, from column functions alone.

A message is the record's fields one after another, in the order of its
schema, without names, schema or fingerprint.  Whole numbers are written seven
bits to a byte, low bits first, with the sign in the lowest bit; strings are
their UTF-8 bytes after the number of these bytes.  An optional field, a union
of null and a type, begins with 0 for null or 1 for a value.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidepool.functions.lines import computed_once

_LONGEST_NUMBER = 10  # bytes
_WHOLE = (T.LongType, T.IntegerType)


def number_bytes(value: Column) -> Column:
    """A 64-bit integer in Avro's variable length."""
    def spelled(number: Column) -> Column:
        bytes_ = []
        for place in range(_LONGEST_NUMBER):
            rest = F.shiftrightunsigned(number, 7 * place)
            follows = rest > 127 if place else (rest > 127) | (rest < 0)
            byte = F.lpad(F.hex(rest.bitwiseAND(127) + F.when(follows, 128).otherwise(0)), 2, "0")
            bytes_.append(F.when(rest != 0, byte) if place else byte)
        return F.unhex(F.concat_ws("", *bytes_))
    value = value.cast("long")
    signed = F.shiftleft(value, 1).bitwiseXOR(F.shiftright(value, 63))
    return F.element_at(F.transform(F.array(signed), spelled), 1)


def _field_bytes(field: T.StructField) -> Column:
    value = F.col(field.name)
    if isinstance(field.dataType, T.StringType):
        spelled = F.concat(number_bytes(F.octet_length(value)), value.cast("binary"))
    elif isinstance(field.dataType, _WHOLE):
        spelled = number_bytes(value)
    elif isinstance(field.dataType, T.BooleanType):
        spelled = F.unhex(F.when(value, "01").otherwise("00"))
    else:
        raise ValueError(f"no binary form for field {field.name} of type {field.dataType.simpleString()}")
    if field.nullable:
        return F.when(value.isNull(), F.unhex(F.lit("00"))).otherwise(F.concat(F.unhex(F.lit("02")), spelled))
    return spelled


def message(schema: T.StructType) -> Column:
    """The binary message of a row that has the schema's columns.

    A null in a required field makes the message null.
    """
    return F.concat(*[_field_bytes(field) for field in schema.fields])


def _read_number(rows: DataFrame, name: str) -> DataFrame:
    """Take a number off the front of ``_rest`` into column ``name``."""
    rest = F.col("_rest")
    bytes_ = F.transform(F.sequence(F.lit(1), F.lit(_LONGEST_NUMBER)), lambda place: F.conv(
        F.hex(F.substring(rest, place, F.lit(1))), 16, 10).cast("long"))
    rows = computed_once(rows, {"_bytes": bytes_})
    last = F.array_position(F.transform("_bytes", lambda byte: F.coalesce(byte < 128, F.lit(False))), True)
    rows = computed_once(rows, {"_own": F.slice("_bytes", F.lit(1), last.cast("int"))})
    number = F.aggregate(F.reverse("_own"), F.lit(0).cast("long"),
                         lambda high, byte: F.shiftleft(high, 7).bitwiseOR(byte.bitwiseAND(127)))
    rows = computed_once(rows, {"_number": number, "_after": F.substring(rest, F.size("_own") + 1, F.octet_length(rest))})
    value = F.shiftrightunsigned("_number", 1).bitwiseXOR(-F.col("_number").bitwiseAND(1))
    return rows.withColumn(name, value).withColumn("_rest", F.col("_after")).drop("_bytes", "_own", "_number", "_after")


def decoded(df: DataFrame, column: str, schema: T.StructType) -> DataFrame:
    """Replace the binary messages in ``column`` by the fields of ``schema``."""
    rows = df.withColumn("_rest", F.col(column)).drop(column)
    for field in schema.fields:
        given = F.lit(True)
        if field.nullable:
            rows = _read_number(rows, "_branch")
            given = F.col("_branch") == 1
        before = rows.withColumn("_before", F.col("_rest"))
        if isinstance(field.dataType, T.BooleanType):
            rows = before.withColumn("_value", F.hex(F.substring("_before", 1, 1)) == "01").withColumn(
                "_rest", F.substring(F.col("_before"), F.lit(2), F.octet_length("_before")))
        else:
            rows = _read_number(before, "_value")
        if isinstance(field.dataType, T.StringType):
            size = F.col("_value").cast("int")
            rows = computed_once(rows.withColumnRenamed("_rest", "_from"), {
                "_text": F.substring(F.col("_from"), F.lit(1), size).cast("string"),
                "_rest": F.substring(F.col("_from"), size + 1, F.octet_length("_from"))})
            rows = rows.drop("_value", "_from").withColumnRenamed("_text", "_value")
        rows = (rows.withColumn(field.name, F.when(given, F.col("_value").cast(field.dataType)))
                .withColumn("_rest", F.when(given, F.col("_rest")).otherwise(F.col("_before")))
                .drop("_value", "_before", "_branch"))
    return rows.drop("_rest")

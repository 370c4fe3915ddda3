"""Stored Avro record schemas as Spark column lists, and JSON conformance.

A record schema is JSON: ``{"type": "record", "fields": [{"name": ..,
"type": ..}, ...]}``.  A field type is a primitive name, an object with a
``logicalType``, or a union such as ``["null", "string"]``.  The mapping is
done with Spark expressions over the definition column, so a table of
schemas is expanded in one distributed step.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidepool.functions import json as J

# Avro primitive type name -> Spark SQL type name.
PRIMITIVES = {
    "string": "string",
    "long": "bigint",
    "int": "int",
    "float": "float",
    "double": "double",
    "boolean": "boolean",
}
# Avro logical types over a base type -> Spark SQL type name.
LOGICAL = {("long", "timestamp-micros"): "timestamp"}


def _primitive_sql(name_sql: str) -> str:
    cases = " ".join(f"WHEN {name_sql} = '{k}' THEN '{v}'" for k, v in PRIMITIVES.items())
    return f"CASE {cases} END"


def _single_type_sql(t: str) -> str:
    """SQL mapping one non-union Avro type (a VARIANT expression) to a name."""
    name = f"variant_get({t}, '$', 'string')"
    base = f"try_variant_get({t}, '$.type', 'string')"
    logical = f"try_variant_get({t}, '$.logicalType', 'string')"
    logical_cases = " ".join(
        f"WHEN {base} = '{b}' AND {logical} = '{lt}' THEN '{v}'"
        for (b, lt), v in LOGICAL.items())
    return (f"CASE WHEN schema_of_variant({t}) = 'STRING' THEN {_primitive_sql(name)} "
            f"WHEN schema_of_variant({t}) LIKE 'OBJECT%' THEN "
            f"CASE {logical_cases} ELSE {_primitive_sql(base)} END END")


def record_fields(schemas: DataFrame, definition: str = "definition") -> DataFrame:
    """One row per field: ``position, field_name, spark_type, nullable``.

    Keeps the other columns of ``schemas``.  A union of ``null`` and one type
    maps to that type with ``nullable`` true; other fields are required.
    """
    parsed = schemas.withColumn("_fields", F.expr(
        f"try_variant_get(try_parse_json({definition}), '$.fields', 'array<variant>')"))
    exploded = parsed.select("*", F.posexplode("_fields").alias("_pos", "_f")).drop("_fields")
    with_type = exploded.withColumn("_t", F.expr("variant_get(_f, '$.type', 'variant')"))
    is_union = "schema_of_variant(_t) LIKE 'ARRAY%'"
    members = "try_variant_get(_t, '$', 'array<variant>')"
    non_null = (f"filter({members}, m -> NOT (schema_of_variant(m) = 'STRING' "
                f"AND variant_get(m, '$', 'string') = 'null'))")
    return (with_type
            .withColumn("_members", F.expr(f"CASE WHEN {is_union} THEN {non_null} END"))
            .withColumn("_nullable", F.expr(
                f"CASE WHEN {is_union} THEN size({members}) > size(_members) ELSE false END"))
            .withColumn("_single", F.expr(
                "CASE WHEN _members IS NULL THEN _t "
                "WHEN size(_members) = 1 THEN element_at(_members, 1) END"))
            .withColumn("spark_type", F.expr(_single_type_sql("_single")))
            .withColumn("position", (F.col("_pos") + 1).cast("int"))
            .withColumn("field_name", F.expr("variant_get(_f, '$.name', 'string')"))
            .withColumn("nullable", F.col("_nullable"))
            .drop("_pos", "_f", "_t", "_members", "_nullable", "_single"))


def struct_from_fields(rows) -> T.StructType:
    """Build a StructType from collected ``(field_name, spark_type, nullable)`` rows.

    A record schema has a handful of fields, so its field list is small and
    fixed; collecting it to plan the job is bounded.
    """
    fields = []
    for row in sorted(rows, key=lambda r: r["position"]):
        if row["spark_type"] is None:
            raise ValueError(f"unsupported Avro type for field {row['field_name']!r}")
        fields.append(T.StructField(row["field_name"],
                                    T._parse_datatype_string(row["spark_type"]),
                                    bool(row["nullable"])))
    return T.StructType(fields)


def stored_schema(schemas: DataFrame, name: str, version: int) -> T.StructType:
    """The Spark schema of stored record schema ``(name, version)``."""
    rows = (record_fields(schemas.filter((F.col("schema_name") == name)
                                         & (F.col("version") == version)))
            .select("position", "field_name", "spark_type", "nullable").collect())
    if not rows:
        raise KeyError(f"no stored schema {name} v{version}")
    return struct_from_fields(rows)


def _json_value(parsed, field: T.StructField):
    """(typed value, type ok) of one field of a parsed JSON object."""
    path = f"$.{field.name}"
    value = J.field(parsed, path)
    kind = J.json_type(value)
    dt = field.dataType
    if isinstance(dt, T.StringType):
        ok = kind == "STRING"
        typed = F.variant_get(value, "$", "string")
    elif isinstance(dt, (T.LongType, T.TimestampType)):
        ok = kind.isin(J.INTEGER_TYPES)
        typed = F.try_variant_get(value, "$", "bigint")
        if isinstance(dt, T.TimestampType):
            typed = F.timestamp_micros(typed)
    elif isinstance(dt, T.IntegerType):
        typed = F.try_variant_get(value, "$", "int")
        ok = kind.isin(J.INTEGER_TYPES) & typed.isNotNull()
    elif isinstance(dt, (T.FloatType, T.DoubleType)):
        ok = kind.isin(J.INTEGER_TYPES) | kind.startswith("DECIMAL") | (kind == "DOUBLE")
        typed = F.try_variant_get(value, "$", dt.simpleString())
    elif isinstance(dt, T.BooleanType):
        ok = kind == "BOOLEAN"
        typed = F.variant_get(value, "$", "boolean")
    else:
        raise ValueError(f"unsupported field type {dt}")
    missing = value.isNull() | (kind == "VOID")
    return F.when(ok, typed), ok, missing


def conform_json(df: DataFrame, text: str, schema: T.StructType) -> DataFrame:
    """Check JSON documents in column ``text`` against ``schema``.

    Adds one typed column per schema field (null when the document does not
    conform) and ``reason``: null when the document conforms, else
    ``not_object`` or ``bad_<field>`` for the first field that is missing,
    null when required, or of the wrong JSON type.  Extra keys are ignored.
    """
    parsed = F.col("_doc")
    out = J.with_parsed(df, text)
    reason = F.when(~J.is_object_text(F.col(text), parsed), F.lit("not_object"))
    typed_cols = {}
    for field in schema.fields:
        typed, ok, missing = _json_value(parsed, field)
        bad = missing if not field.nullable else F.lit(False)
        bad = bad | (~missing & ~ok)
        reason = reason.when(bad, F.lit(f"bad_{field.name}"))
        typed_cols[field.name] = typed
    out = out.withColumn("reason", reason)
    for name, typed in typed_cols.items():
        out = out.withColumn(name, F.when(F.col("reason").isNull(), typed))
    return out.drop("_doc")

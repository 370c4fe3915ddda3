"""Typed access to JSON text through Spark's VARIANT type.

``try_parse_json`` parses once per row on the JVM; the helpers below then
read fields by path and check their JSON type, so the strict rules of a
record schema (a JSON integer is not ``12.0`` and not ``"12"``) can be
stated exactly without a Python parser.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.functions.lines import SIGNED_INT

# schema_of_variant names for JSON integer literals (any width Spark chose
# to store them in).  Fractions and exponents are DECIMAL or DOUBLE.
INTEGER_TYPES = ["TINYINT", "SMALLINT", "INT", "BIGINT"]


def parse(text: Column) -> Column:
    """JSON text to VARIANT, or null when the text is not one complete JSON document.

    The parser stops at the end of the first value.  The text is therefore
    parsed as the first of two array elements, the second being the text's
    digest.  Text after the document moves the digest to another place, and
    text that closes the array itself can't contain its own digest.
    """
    def document(digest: Column) -> Column:
        pair = F.try_parse_json(F.concat(F.lit("["), text, F.lit(',"'), digest, F.lit('"]')))
        return F.element_at(F.transform(F.array(pair), lambda value: F.when(
            F.try_variant_get(value, "$[1]", "string") == digest, F.variant_get(value, "$[0]", "variant"))), 1)
    return F.element_at(F.transform(F.array(F.sha2(text.cast("binary"), 256)), document), 1)


def accept_repeated_keys(spark: SparkSession) -> None:
    """Let JSON objects repeat a key, the last one counting.  Spark reads this when it plans a query."""
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def with_parsed(df: DataFrame, text: str, name: str = "_doc") -> DataFrame:
    """Add ``name``: the VARIANT of JSON column ``text``, parsed once per row.

    A parsed column referenced by several filters and fields would otherwise
    be inlined by the optimizer into each use and the text re-parsed every
    time.  Producing it from a one-element ``explode`` makes it the output of
    a generator, which Catalyst computes once and does not copy into
    predicates or projections above it.
    """
    accept_repeated_keys(df.sparkSession)
    return df.withColumn(name, F.explode(F.array(parse(F.col(text)))))


def is_object_text(text: Column, parsed: Column) -> Column:
    """True when ``text`` is a well-formed JSON object (surrounding space allowed)."""
    return (text.rlike(r"^[ \t\n\r]*\{") & parsed.isNotNull()).astype("boolean")


def field(parsed: Column, path: str) -> Column:
    """The VARIANT at ``path`` (``$.a.b``); SQL null when the key is missing."""
    return F.variant_get(parsed, path, "variant")


def json_type(value: Column) -> Column:
    """The JSON type of a VARIANT value: ``STRING``, ``BIGINT``, ``VOID`` (JSON
    null), ``OBJECT<...>``, ``ARRAY<...>``, ``DECIMAL(p,s)``, ``DOUBLE`` or
    ``BOOLEAN``; null when the value is missing."""
    return F.schema_of_variant(value)


def has_key(parsed: Column, path: str) -> Column:
    """True when the key at ``path`` exists, even if its value is JSON null."""
    return field(parsed, path).isNotNull()


def string_field(parsed: Column, path: str) -> Column:
    """The field when it is a JSON string, else null."""
    value = field(parsed, path)
    return F.when(json_type(value) == "STRING", F.variant_get(value, "$", "string"))


def integer_field(parsed: Column, path: str) -> Column:
    """The field when it is a JSON integer literal within 64 bits, else null."""
    value = field(parsed, path)
    return F.when(json_type(value).isin(INTEGER_TYPES),
                  F.try_variant_get(value, "$", "bigint"))


def integer_or_numeric_string(parsed: Column, path: str) -> Column:
    """A JSON integer, or a JSON string holding a signed 64-bit integer."""
    value = field(parsed, path)
    kind = json_type(value)
    as_text = F.variant_get(value, "$", "string")
    return (F.when(kind.isin(INTEGER_TYPES), F.try_variant_get(value, "$", "bigint"))
             .when((kind == "STRING") & as_text.rlike(SIGNED_INT),
                   as_text.try_cast("bigint")))


def json_text(value: Column) -> Column:
    """A VARIANT rendered back to JSON text (``null`` for JSON null)."""
    return F.to_json(value)

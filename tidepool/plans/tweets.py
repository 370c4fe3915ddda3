"""Jobs over raw status messages from a social feed (one JSON document per row).

Payloads are parsed once per row into VARIANT; fields are then read by
path with their JSON type checked, so a missing key, a JSON null and a
value of the wrong type are told apart.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.functions import json as J
from tidepool.functions.lines import format_pair
from tidepool.functions.times import hour_bucket, utc_day
from tidepool.operators.ordered import materialize
from tidepool.operators.sketches import distinct_count
from tidepool.operators.windows import tumbling, window_bounds
from tidepool.functions.lines import timestamp_to_millis
from tidepool.sources.tables import read_table

# created_at looks like "Mon Mar 02 00:01:17 +0000 2026".  Spark parses no
# day-of-week names, so the weekday is checked by shape and cut off.
CREATED_AT_SHAPE = r"^[A-Z][a-z]{2} [A-Z][a-z]{2} [0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2} \+0000 [0-9]{4}$"
CREATED_AT_FORMAT = "MMM dd HH:mm:ss Z yyyy"


def tweet_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "tweet_stream")


def with_doc(stream: DataFrame) -> DataFrame:
    """Add ``_doc`` (parsed payload) and ``_is_object``."""
    return (J.with_parsed(stream, "payload")
            .withColumn("_is_object", F.coalesce(J.is_object_text(F.col("payload"), F.col("_doc")),
                                                 F.lit(False))))


def _is_status(doc) -> object:
    return ~J.has_key(doc, "$.delete") & ~J.has_key(doc, "$.limit")


def parse_created_at(text) -> object:
    """The UTC instant of a created_at text, or null when it is not in the
    form or its weekday name does not match its date."""
    ts = F.when(text.rlike(CREATED_AT_SHAPE),
                F.try_to_timestamp(F.substring(text, 5, 100), F.lit(CREATED_AT_FORMAT)))
    return F.when(F.date_format(utc_day(ts), "EEE") == F.substring(text, 1, 3), ts)


def as_status_feed(lines: DataFrame, payload: str = "value") -> DataFrame:
    """A stream of raw text lines as a status feed: the line is the payload,
    arrival is stamped with the processing time, and ``seq`` is null when
    the source has no arrival order of its own."""
    out = lines.withColumnRenamed(payload, "payload") if payload != "payload" else lines
    if "received_at" not in out.columns:
        out = out.withColumn("received_at", F.current_timestamp())
    if "seq" not in out.columns:
        out = out.withColumn("seq", F.lit(None).cast("long"))
    return out


def english_tweets_from(stream: DataFrame) -> DataFrame:
    """``(seq, text, 1)`` for every payload whose ``user.lang`` is the JSON
    string ``en`` exactly and that has a ``text`` key.  A JSON-null text is
    the text ``null``; any other non-string value is its JSON text.  Raw
    text lines go through :func:`as_status_feed` first."""
    doc = F.col("_doc")
    parsed = with_doc(stream)
    user_is_object = J.json_type(J.field(doc, "$.user")).startswith("OBJECT")
    kept = parsed.filter(F.col("_is_object") & user_is_object
                         & (F.coalesce(J.string_field(doc, "$.user.lang"), F.lit("")) == "en")
                         & J.has_key(doc, "$.text"))
    text_value = J.field(doc, "$.text")
    text = F.coalesce(J.string_field(doc, "$.text"), J.json_text(text_value))
    return kept.select("seq", text.alias("text"), F.lit(1).alias("n"), "received_at")


def english_tweets(spark: SparkSession, base_dir: str) -> DataFrame:
    return english_tweets_from(tweet_stream(spark, base_dir)).drop("received_at")


def english_tweet_lines(tweets: DataFrame) -> DataFrame:
    """Rows as ``(text,1)`` text lines in their arrival-hour bucket; line
    breaks inside a text are written as the two characters ``\\n`` so every
    tweet stays one line."""
    flat = F.regexp_replace(F.col("text"), "\r\n|\r|\n", "\\\\n")
    return tweets.select(hour_bucket(F.col("received_at")).alias("bucket"),
                         format_pair(flat, F.col("n")).alias("line"))


def tweet_fields_flattened_from(stream: DataFrame) -> DataFrame:
    """Typed columns for each payload, classified as status, notice or invalid."""
    doc = F.col("_doc")
    parsed = with_doc(stream)
    kind = (F.when(~F.col("_is_object"), F.lit("invalid"))
            .when(J.has_key(doc, "$.delete"), F.lit("delete"))
            .when(J.has_key(doc, "$.limit"), F.lit("limit"))
            .otherwise(F.lit("status")))
    status = F.col("kind") == "status"
    tags = F.try_variant_get(doc, "$.entities.hashtags", "array<variant>")
    tag_texts = F.filter(F.transform(tags, lambda t: F.when(
        J.json_type(J.field(t, "$.text")) == "STRING", F.variant_get(t, "$.text", "string"))),
        lambda s: s.isNotNull())
    cols = {
        "status_id": J.integer_field(doc, "$.id"),
        "created_at": parse_created_at(J.string_field(doc, "$.created_at")),
        "text": J.string_field(doc, "$.text"),
        "lang": J.string_field(doc, "$.lang"),
        "user_id": J.integer_field(doc, "$.user.id"),
        "screen_name": J.string_field(doc, "$.user.screen_name"),
        "user_lang": J.string_field(doc, "$.user.lang"),
    }
    out = parsed.withColumn("kind", kind)
    for name, expr in cols.items():
        out = out.withColumn(name, F.when(status, expr))
    out = out.withColumn("hashtags", F.when(status, F.coalesce(tag_texts, F.array().cast("array<string>"))))
    return out.select("seq", "kind", *cols.keys(), "hashtags")


def tweet_fields_flattened(spark: SparkSession, base_dir: str) -> DataFrame:
    return tweet_fields_flattened_from(tweet_stream(spark, base_dir))


def statuses(stream: DataFrame) -> DataFrame:
    """Object payloads without delete/limit keys, with ``_doc``."""
    parsed = with_doc(stream)
    return parsed.filter(F.col("_is_object") & _is_status(F.col("_doc")))


def tweets_per_user_lang_window_from(stream: DataFrame, size="1 minute") -> DataFrame:
    rows = (statuses(stream)
            .withColumn("user_lang", J.string_field(F.col("_doc"), "$.user.lang"))
            .withColumn("_ms", timestamp_to_millis(F.col("received_at"))))
    win = tumbling(rows, "_ms", size)
    agg = (win.groupBy("window_start_ms", "window_end_ms", "user_lang")
           .agg(F.count(F.lit(1)).alias("statuses")))
    return window_bounds(agg).select("window_start", "window_end", "user_lang", "statuses")


def tweets_per_user_lang_window(spark: SparkSession, base_dir: str) -> DataFrame:
    return tweets_per_user_lang_window_from(tweet_stream(spark, base_dir))


def hashtag_counts_per_day_from(stream: DataFrame) -> DataFrame:
    """Distinct statuses per hashtag per UTC day of creation; a status
    received twice, or tagging the same hashtag twice, counts once."""
    flat = tweet_fields_flattened_from(stream)
    tagged = (flat.filter((F.col("kind") == "status") & F.col("status_id").isNotNull()
                          & F.col("created_at").isNotNull())
              .select(utc_day(F.col("created_at")).alias("day"), "status_id",
                      F.explode(F.array_distinct("hashtags")).alias("hashtag"))
              .distinct())
    return tagged.groupBy("day", "hashtag").agg(F.count(F.lit(1)).alias("statuses"))


def hashtag_counts_per_day(spark: SparkSession, base_dir: str) -> DataFrame:
    return hashtag_counts_per_day_from(tweet_stream(spark, base_dir))


def tweet_status_dedup_from(stream: DataFrame) -> DataFrame:
    """First receipt (smallest seq) of each status id, with its receipt count."""
    rows = statuses(stream).withColumn("status_id", J.integer_field(F.col("_doc"), "$.id"))
    return (rows.filter(F.col("status_id").isNotNull())
            .groupBy("status_id")
            .agg(F.min_by(F.struct("seq", "received_at", "payload"), F.col("seq")).alias("_first"),
                 F.count(F.lit(1)).alias("receipts"))
            .select("status_id", "_first.seq", "_first.received_at", "receipts", "_first.payload"))


def tweet_status_dedup(spark: SparkSession, base_dir: str) -> DataFrame:
    return tweet_status_dedup_from(tweet_stream(spark, base_dir))


def approx_distinct_users_from(stream: DataFrame) -> DataFrame:
    """Estimated distinct author ids per author language (exact when small)."""
    doc = F.col("_doc")
    rows = (statuses(stream)
            .filter(J.json_type(J.field(doc, "$.user")).startswith("OBJECT"))
            .withColumn("user_id", J.integer_field(doc, "$.user.id"))
            .filter(F.col("user_id").isNotNull())
            .withColumn("user_lang", J.string_field(doc, "$.user.lang")))
    # the estimate and the exact recount both read these two columns; keep
    # them instead of parsing every payload twice
    pairs = materialize(rows.select("user_lang", "user_id"))
    return distinct_count(pairs, ["user_lang"], "user_id", "distinct_users")


def approx_distinct_users_per_lang(spark: SparkSession, base_dir: str) -> DataFrame:
    return approx_distinct_users_from(tweet_stream(spark, base_dir))


_SQL_TYPES = {"OBJECT": "STRUCT", "VOID": "STRING"}


def inferred_payloads_from(stream: DataFrame) -> DataFrame:
    """Payloads parsed into a struct whose schema is inferred from all of them.

    ``schema_of_variant_agg`` merges per-row JSON shapes across tasks into
    one schema (a single small string reaches the driver), which is then
    applied to every payload.  Payloads that are not JSON objects give null.
    """
    parsed = with_doc(stream).filter(F.col("_is_object"))
    shape = parsed.agg(F.schema_of_variant_agg("_doc").alias("s")).first()["s"]
    # type names only: quoted keys, and keys that read like a type, stay as they are
    ddl = re.sub(r"`(?:[^`]|``)*`|(?<![^\s<])(?:OBJECT(?=<)|VOID(?![\w:]))",
                 lambda found: _SQL_TYPES.get(found[0], found[0]), shape)
    return stream.select(
        "seq", F.try_variant_get(J.parse(F.col("payload")), "$", ddl).alias("status"))


def inspect_json_schema(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every payload in the inferred schema, one top-level column per key."""
    return inferred_payloads_from(tweet_stream(spark, base_dir)).select("seq", "status.*")


def show_inferred(spark: SparkSession, base_dir: str, rows: int = 20) -> None:
    """Print the inferred schema and the first rows, untruncated."""
    df = inspect_json_schema(spark, base_dir)
    df.printSchema()
    df.show(rows, truncate=False)


# Reference SQL (DuckDB, tables as views under their names) stating what the
# jobs above compute with their default parameters.
_TWEETS_CTE = """
tw AS (
  SELECT seq, received_at, payload,
         CASE WHEN regexp_matches(payload, '^[ \\t\\n\\r]*[{]') AND json_valid(payload)
              THEN payload::JSON END AS j
  FROM tweet_stream),
tw_status AS (
  SELECT * FROM tw
  WHERE j IS NOT NULL AND NOT json_exists(j, '$.delete') AND NOT json_exists(j, '$.limit'))"""

ENGLISH_TWEETS_SQL = f"""
WITH {_TWEETS_CTE}
SELECT seq,
       CASE WHEN json_type(j, '$.text') = 'VARCHAR' THEN json_extract_string(j, '$.text')
            ELSE CAST(json_extract(j, '$.text') AS VARCHAR) END AS text,
       1 AS n
FROM tw
WHERE j IS NOT NULL AND json_type(j, '$.user') = 'OBJECT'
  AND json_type(j, '$.user.lang') = 'VARCHAR' AND json_extract_string(j, '$.user.lang') = 'en'
  AND json_exists(j, '$.text')"""

TWEETS_PER_USER_LANG_WINDOW_SQL = f"""
WITH {_TWEETS_CTE},
w AS (SELECT CASE WHEN json_type(j, '$.user.lang') = 'VARCHAR'
                  THEN json_extract_string(j, '$.user.lang') END AS user_lang,
             (epoch_us(received_at) // 1000) - ((epoch_us(received_at) // 1000) % 60000) AS ws
      FROM tw_status)
SELECT make_timestamp(ws * 1000) AS window_start, make_timestamp((ws + 60000) * 1000) AS window_end,
       user_lang, count(*) AS statuses
FROM w GROUP BY ws, user_lang"""

_STATUS_ID = """CASE WHEN json_type(j, '$.id') IN ('UBIGINT', 'BIGINT')
              THEN TRY_CAST(json_extract_string(j, '$.id') AS BIGINT) END"""

TWEET_STATUS_DEDUP_SQL = f"""
WITH {_TWEETS_CTE},
s AS (SELECT *, {_STATUS_ID} AS status_id FROM tw_status)
SELECT status_id, min(seq) AS seq, arg_min(received_at, seq) AS received_at, count(*) AS receipts,
       arg_min(payload, seq) AS payload
FROM s WHERE status_id IS NOT NULL GROUP BY status_id"""

_CREATED_AT = """CASE WHEN json_type(j, '$.created_at') = 'VARCHAR'
     AND regexp_full_match(json_extract_string(j, '$.created_at'),
         '[A-Z][a-z]{2} [A-Z][a-z]{2} [0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2} [+]0000 [0-9]{4}')
     AND strftime(try_strptime(substr(json_extract_string(j, '$.created_at'), 5),
                               '%b %d %H:%M:%S +0000 %Y'), '%a')
         = substr(json_extract_string(j, '$.created_at'), 1, 3)
   THEN try_strptime(substr(json_extract_string(j, '$.created_at'), 5),
                     '%b %d %H:%M:%S +0000 %Y') END"""

_HASHTAGS = """coalesce(list_filter(list_transform(json_extract(j, '$.entities.hashtags[*]'),
       lambda h: CASE WHEN json_type(h, '$.text') = 'VARCHAR' THEN json_extract_string(h, '$.text') END),
       lambda x: x IS NOT NULL), []::VARCHAR[])"""

HASHTAG_COUNTS_PER_DAY_SQL = f"""
WITH {_TWEETS_CTE},
s AS (SELECT {_STATUS_ID} AS status_id, {_CREATED_AT} AS created_at, {_HASHTAGS} AS tags
      FROM tw_status),
t AS (SELECT DISTINCT CAST(created_at AS DATE) AS day, status_id, unnest(tags) AS hashtag
      FROM s WHERE status_id IS NOT NULL AND created_at IS NOT NULL)
SELECT day, hashtag, count(*) AS statuses FROM t GROUP BY day, hashtag"""

_STR = "CASE WHEN json_type(j, '{p}') = 'VARCHAR' THEN json_extract_string(j, '{p}') END"

TWEET_FIELDS_FLATTENED_SQL = f"""
WITH {_TWEETS_CTE},
k AS (SELECT *, CASE WHEN j IS NULL THEN 'invalid' WHEN json_exists(j, '$.delete') THEN 'delete'
                     WHEN json_exists(j, '$.limit') THEN 'limit' ELSE 'status' END AS kind FROM tw),
s AS (SELECT seq, kind, CASE WHEN kind = 'status' THEN j END AS j FROM k)
SELECT seq, kind, {_STATUS_ID} AS status_id, {_CREATED_AT} AS created_at,
       {_STR.format(p='$.text')} AS text, {_STR.format(p='$.lang')} AS lang,
       CASE WHEN json_type(j, '$.user.id') IN ('UBIGINT', 'BIGINT')
            THEN TRY_CAST(json_extract_string(j, '$.user.id') AS BIGINT) END AS user_id,
       {_STR.format(p='$.user.screen_name')} AS screen_name,
       {_STR.format(p='$.user.lang')} AS user_lang,
       CASE WHEN kind = 'status' THEN {_HASHTAGS} END AS hashtags
FROM s"""

# Exact distinct counts: the job's answer for groups of at most 1,000
# distinct users, which covers every group of the small test tables.
APPROX_DISTINCT_USERS_PER_LANG_SQL = f"""
WITH {_TWEETS_CTE},
u AS (SELECT CASE WHEN json_type(j, '$.user.lang') = 'VARCHAR'
                  THEN json_extract_string(j, '$.user.lang') END AS user_lang,
             CASE WHEN json_type(j, '$.user.id') IN ('UBIGINT', 'BIGINT')
                  THEN TRY_CAST(json_extract_string(j, '$.user.id') AS BIGINT) END AS user_id
      FROM tw_status WHERE json_type(j, '$.user') = 'OBJECT')
SELECT user_lang, count(DISTINCT user_id) AS distinct_users FROM u
WHERE user_id IS NOT NULL GROUP BY user_lang"""

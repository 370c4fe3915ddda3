"""Tables kept up to date from the social feed: current statuses and author profiles.

Both take in the feed batch by batch, in arrival order, and hold the same rows
however the feed is cut into batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.functions import json as J
from tidepool.operators.ordered import Running, materialize, order_splits, running
from tidepool.plans.tweets import parse_created_at, with_doc
from tidepool.session import new_run_dir
from tidepool.sinks.keyed import KeyedTable, merge_stream
from tidepool.sources.tables import read_table_stream

STATUS_FIELDS = ["seq", "created_at", "text", "lang", "user_id", "screen_name", "user_lang"]
PROFILE = ["screen_name", "name", "user_lang"]


def typed_statuses(stream: DataFrame) -> DataFrame:
    """Statuses and delete notices with typed fields; ``deleted`` tells them apart.

    Other payloads are left out.  A field that is missing, null or of
    another JSON type is null.
    """
    doc = F.col("_doc")
    deletion = J.integer_field(doc, "$.delete.status.id")
    status = F.when(~J.has_key(doc, "$.delete") & ~J.has_key(doc, "$.limit"), J.integer_field(doc, "$.id"))
    return (with_doc(stream).where("_is_object")
            .select(F.coalesce(deletion, status).alias("status_id"), deletion.isNotNull().alias("deleted"), "seq",
                    "received_at", parse_created_at(J.string_field(doc, "$.created_at")).alias("created_at"),
                    J.string_field(doc, "$.text").alias("text"), J.string_field(doc, "$.lang").alias("lang"),
                    J.integer_field(doc, "$.user.id").alias("user_id"),
                    J.string_field(doc, "$.user.screen_name").alias("screen_name"),
                    J.string_field(doc, "$.user.name").alias("name"),
                    J.string_field(doc, "$.user.lang").alias("user_lang"))
            .where("status_id is not null"))


def merged_statuses(changes: DataFrame, stored: DataFrame | None = None) -> DataFrame:
    """One row per status id that was received or deleted, with its first receipt.

    A deletion stays as a marker without the status's fields, so the status
    stays out when it is received again.
    """
    columns = ["status_id", "deleted", *STATUS_FIELDS]
    rows = changes.select(*columns)
    if stored is not None:
        rows = rows.unionByName(stored.select(*columns))
    first = F.min_by(F.struct(*STATUS_FIELDS), F.when(~F.col("deleted"), F.col("seq")))
    merged = rows.groupBy("status_id").agg(F.max("deleted").alias("deleted"), first.alias("first"))
    return merged.select("status_id", "deleted", *[
        F.when(~F.col("deleted"), F.col(f"first.{name}")).alias(name) for name in STATUS_FIELDS])


def live(statuses: DataFrame) -> DataFrame:
    """The statuses of the stored table, without the markers of deleted ones."""
    return statuses.where("not deleted").select("status_id", *STATUS_FIELDS)


def current_statuses_stream(stream: DataFrame, table: KeyedTable, checkpoint: str, trigger: dict | None = None):
    """Keep ``table`` (by ``status_id``) up to date with the feed."""
    return merge_stream(stream, lambda batch, number: table.merge(number, typed_statuses(batch), merged_statuses),
                        checkpoint, trigger)


def _profile_changes(statuses: DataFrame, current: DataFrame | None) -> DataFrame:
    """The statuses at which a version of their author's profile begins, numbered.

    The last known value of a field is the one with the largest ``seq`` among
    the values seen so far.  That is a running maximum, which many tasks
    compute together, however many statuses one author has.
    """
    known = {name: F.when(F.col(name).isNotNull(), F.struct("seq", name)) for name in PROFILE}
    rows = statuses.withColumns({f"known_{name}": value for name, value in known.items()})
    carry = None
    if current is not None:
        # older than any status to come
        before = current.select("user_id", "version", F.lit(-2**63).cast("long").alias("seq"), *PROFILE)
        carry = before.select("user_id", F.col("version").alias("place"), *[
            known[name].alias(f"{when}_{name}") for name in PROFILE for when in ("now", "before")])
    scanned = running(rows, ["user_id"], ["seq"], Running(
        count="place", maxes={f"now_{name}": f"known_{name}" for name in PROFILE},
        maxes_before={f"before_{name}": f"known_{name}" for name in PROFILE}),
        splits=order_splits(statuses, "seq"), carry=carry)
    changed = F.col("place") == 1
    for name in PROFILE:
        changed = changed | ~F.col(f"now_{name}.{name}").eqNullSafe(F.col(f"before_{name}.{name}"))
    begins = materialize(scanned.where(changed).select(
        "user_id", "seq", F.col("received_at").alias("valid_from"), *[F.col(f"now_{name}.{name}").alias(name) for name in PROFILE]))
    return running(begins, ["user_id"], ["seq"], Running(count="version"),
                   carry=None if current is None else current.select("user_id", "version"))


def merged_profiles(statuses: DataFrame, stored: DataFrame | None = None) -> DataFrame:
    """The versions of every author's profile after ``statuses``, each with the period it held.

    ``statuses`` are later than all those that ``stored`` was made from.
    """
    columns = ["user_id", "version", *PROFILE, "valid_from"]
    current = None if stored is None else stored.where("valid_to is null")
    begun = _profile_changes(statuses, current).select(*columns)
    open_versions = begun if current is None else begun.unionByName(current.select(*columns))
    following = begun.select("user_id", (F.col("version") - 1).alias("version"), F.col("valid_from").alias("valid_to"))
    versions = open_versions.join(following, ["user_id", "version"], "left").select(*columns, "valid_to")
    return versions if stored is None else versions.unionByName(stored.where("valid_to is not null"))


def take_in_profiles(batch: DataFrame, number: int, profiles: KeyedTable, seen: KeyedTable) -> None:
    """Take in micro-batch ``number`` of the feed.

    ``seen`` (by ``status_id``) remembers the statuses that have counted,
    and in which batch, so that a status received again changes nothing.
    """
    first = (typed_statuses(batch).where("not deleted").groupBy("status_id")
             .agg(F.min_by(F.struct("seq", "received_at", "user_id", *PROFILE), "seq").alias("first"))
             .select("status_id", "first.*").withColumn("batch", F.lit(number)))

    def remembered(new: DataFrame, stored: DataFrame | None) -> DataFrame:
        return new if stored is None else stored.unionByName(new.join(stored, "status_id", "left_anti"))

    seen.merge(number, first, remembered)
    statuses = seen.rewritten(number)
    new = first.limit(0) if statuses is None else statuses.where((F.col("batch") == number) & F.col("user_id").isNotNull())
    profiles.merge(number, materialize(new), merged_profiles)


def author_profiles_stream(stream: DataFrame, profiles: KeyedTable, seen: KeyedTable, checkpoint: str,
                           trigger: dict | None = None):
    """Keep ``profiles`` (by ``user_id``) up to date with the feed; see :func:`take_in_profiles`."""
    return merge_stream(stream, lambda batch, number: take_in_profiles(batch, number, profiles, seen), checkpoint, trigger)


def current_status_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """The stored table of statuses after the whole feed has streamed into it."""
    run = new_run_dir(spark, "statuses")
    table = KeyedTable(spark, f"{run}/table", "status_id")
    current_statuses_stream(read_table_stream(spark, base_dir, "tweet_stream"), table, f"{run}/checkpoint").awaitTermination()
    return live(table.read())


def author_profile_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """The stored history of author profiles after the whole feed has streamed into it."""
    run = new_run_dir(spark, "profiles")
    table = KeyedTable(spark, f"{run}/table", "user_id")
    author_profiles_stream(read_table_stream(spark, base_dir, "tweet_stream"), table,
                           KeyedTable(spark, f"{run}/seen", "status_id"), f"{run}/checkpoint").awaitTermination()
    return table.read().select("user_id", "version", *PROFILE, "valid_from", "valid_to")


# What the two tables hold, for DuckDB over the feed as a view under its name.
_STATUS_CTE = r"""
parsed AS (SELECT seq, received_at, CASE WHEN json_valid(payload) AND json_type(payload::JSON) = 'OBJECT'
                                         THEN payload::JSON END AS doc FROM tweet_stream),
notices AS (SELECT TRY_CAST(doc->>'$.delete.status.id' AS BIGINT) AS status_id FROM parsed
            WHERE json_type(doc->'$.delete.status.id') IN ('BIGINT', 'UBIGINT')),
receipts AS (
  SELECT TRY_CAST(doc->>'$.id' AS BIGINT) AS status_id, seq, received_at, doc,
         row_number() OVER (PARTITION BY TRY_CAST(doc->>'$.id' AS BIGINT) ORDER BY seq) AS receipt
  FROM parsed WHERE json_type(doc->'$.id') IN ('BIGINT', 'UBIGINT') AND TRY_CAST(doc->>'$.id' AS BIGINT) IS NOT NULL
    AND NOT json_exists(doc, '$.delete') AND NOT json_exists(doc, '$.limit')),
statuses AS (
  SELECT status_id, seq, received_at, doc,
         CASE WHEN json_type(doc->'$.user.id') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(doc->>'$.user.id' AS BIGINT) END AS user_id,
         CASE WHEN json_type(doc->'$.user.screen_name') = 'VARCHAR' THEN doc->>'$.user.screen_name' END AS screen_name,
         CASE WHEN json_type(doc->'$.user.name') = 'VARCHAR' THEN doc->>'$.user.name' END AS name,
         CASE WHEN json_type(doc->'$.user.lang') = 'VARCHAR' THEN doc->>'$.user.lang' END AS user_lang
  FROM receipts WHERE receipt = 1)"""

CURRENT_STATUS_TABLE_SQL = f"""
WITH {_STATUS_CTE}
SELECT status_id, seq,
       TRY_CAST(try_strptime(CASE WHEN json_type(doc->'$.created_at') = 'VARCHAR' THEN doc->>'$.created_at' END,
                             '%a %b %d %H:%M:%S +0000 %Y') AS TIMESTAMP) AS created_at,
       CASE WHEN json_type(doc->'$.text') = 'VARCHAR' THEN doc->>'$.text' END AS text,
       CASE WHEN json_type(doc->'$.lang') = 'VARCHAR' THEN doc->>'$.lang' END AS lang,
       user_id, screen_name, user_lang
FROM statuses WHERE status_id NOT IN (SELECT status_id FROM notices WHERE status_id IS NOT NULL)"""

AUTHOR_PROFILE_HISTORY_SQL = f"""
WITH {_STATUS_CTE},
known AS (
  SELECT user_id, seq, received_at,
         last_value(screen_name IGNORE NULLS) OVER sofar AS screen_name,
         last_value(name IGNORE NULLS) OVER sofar AS name,
         last_value(user_lang IGNORE NULLS) OVER sofar AS user_lang
  FROM statuses WHERE user_id IS NOT NULL
  WINDOW sofar AS (PARTITION BY user_id ORDER BY seq ROWS UNBOUNDED PRECEDING)),
changes AS (
  SELECT *, row_number() OVER w = 1 OR lag(screen_name) OVER w IS DISTINCT FROM screen_name
            OR lag(name) OVER w IS DISTINCT FROM name OR lag(user_lang) OVER w IS DISTINCT FROM user_lang AS begins
  FROM known WINDOW w AS (PARTITION BY user_id ORDER BY seq))
SELECT user_id, row_number() OVER w AS version, screen_name, name, user_lang, received_at AS valid_from,
       lead(received_at) OVER w AS valid_to
FROM changes WHERE begins WINDOW w AS (PARTITION BY user_id ORDER BY seq)"""

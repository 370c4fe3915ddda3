"""Jobs over chat messages (Kafka topic ``chat-lines``).

The message is the record value as UTF-8 text.  Records are identified by
``(topic, partition, offset)``; redelivered copies count once.  Words
compare exactly: case, accents and composed versus decomposed forms differ.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.functions.lines import timestamp_to_millis
from tidepool.functions.tokens import SPACE, WHITESPACE, explode_words, split_words
from tidepool.functions.times import utc_hour
from tidepool.operators.heavy_hitters import frequent_items
from tidepool.operators.ordered import Running, order_splits, running
from tidepool.operators.ranking import top_k_per_group
from tidepool.operators.sessions import session_totals
from tidepool.operators.sketches import distinct_count
from tidepool.operators.windows import duration_ms, tumbling, window_bounds
from tidepool.sources.kafka import ARRIVAL_ORDER, RECORD_ID, decoded_records, distinct_records
from tidepool.sources.tables import read_table


def chat_records(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "chat_records")


def messages(records: DataFrame, dedupe: bool = True) -> DataFrame:
    """Records (distinct unless ``dedupe`` is off, for input already
    de-duplicated upstream) with a non-null message: record id, ``value`` as
    text and ``timestamp``."""
    if dedupe:
        records = distinct_records(records, ["value", "timestamp"])
    return (records.select(*RECORD_ID, F.col("value").cast("string").alias("value"), "timestamp")
            .filter(F.col("value").isNotNull()))


def topic_echo_from(records: DataFrame) -> DataFrame:
    """Every distinct record with key and value decoded, unchanged."""
    return decoded_records(records).select("partition", "offset", "key", "value", "timestamp")


def topic_echo(spark: SparkSession, base_dir: str) -> DataFrame:
    return topic_echo_from(chat_records(spark, base_dir))


def tokens_from(records: DataFrame, delimiter: str) -> DataFrame:
    words = explode_words(messages(records), "value", delimiter)
    return words.select("partition", "offset", F.col("position").cast("int"), "word")


def message_tokens_space(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per piece of each message split at single spaces."""
    return tokens_from(chat_records(spark, base_dir), SPACE)


def message_tokens_whitespace(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per piece of each message split at single whitespace characters."""
    return tokens_from(chat_records(spark, base_dir), WHITESPACE)


def word_count_running_from(records: DataFrame, carry: DataFrame | None = None) -> DataFrame:
    """Running count of each word, one row per occurrence, in arrival order
    then position.  A hot word is spread over all order ranges."""
    words = explode_words(messages(records), "value", SPACE)
    counted = running(words, ["word"], [*ARRIVAL_ORDER, "position"], Running(count="n"),
                      splits=order_splits(records, "timestamp"), carry=carry)
    return counted.select("partition", "offset", F.col("position").cast("int"), "word", "n")


def word_count_running(spark: SparkSession, base_dir: str) -> DataFrame:
    return word_count_running_from(chat_records(spark, base_dir))


def name_line_count_from(records: DataFrame, prefix: str = "N",
                         carry: DataFrame | None = None) -> DataFrame:
    """Running count of each whole message starting with ``prefix`` (case
    sensitive, no trimming), one row per matching record."""
    kept = (messages(records)
            .filter(F.col("value").startswith(prefix))
            .withColumnRenamed("value", "line"))
    counted = running(kept, ["line"], ARRIVAL_ORDER, Running(count="n"),
                      splits=order_splits(records, "timestamp"), carry=carry)
    return counted.select("partition", "offset", "line", "n")


def name_line_count(spark: SparkSession, base_dir: str) -> DataFrame:
    return name_line_count_from(chat_records(spark, base_dir))


def windowed_word_count_from(records: DataFrame, size="5 seconds") -> DataFrame:
    """Occurrences per word per tumbling window of record time (empty words
    included, as the splitter produces them)."""
    words = explode_words(messages(records), "value", WHITESPACE)
    win = tumbling(words.withColumn("_ms", timestamp_to_millis(F.col("timestamp"))), "_ms", size)
    agg = win.groupBy("window_start_ms", "window_end_ms", "word").agg(F.count(F.lit(1)).alias("n"))
    return window_bounds(agg).select("window_start", "window_end", "word", "n")


def windowed_word_count(spark: SparkSession, base_dir: str) -> DataFrame:
    return windowed_word_count_from(chat_records(spark, base_dir))


def words(records: DataFrame) -> DataFrame:
    """Non-empty whitespace-separated words with their record id and time."""
    return explode_words(messages(records), "value", WHITESPACE, keep_empty=False)


def word_totals_from(records: DataFrame) -> DataFrame:
    """Occurrences and distinct messages per word.

    Both counts are plain per-word counts with map-side partial aggregation:
    occurrences over every word, messages over each message's distinct
    words (``array_distinct`` inside the row), so only per-word partial
    counts cross the network."""
    msgs = messages(records)
    split = F.filter(split_words(F.col("value"), WHITESPACE), lambda w: w != "")
    per_word = msgs.select(F.explode(split).alias("word")).groupBy("word") \
        .agg(F.count(F.lit(1)).alias("occurrences"))
    per_message = msgs.select(F.explode(F.array_distinct(split)).alias("word")).groupBy("word") \
        .agg(F.count(F.lit(1)).alias("messages"))
    return per_word.join(per_message, "word")


def word_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    return word_totals_from(chat_records(spark, base_dir))


def top_words_per_hour_from(records: DataFrame, k: int = 10) -> DataFrame:
    counts = (words(records).withColumn("hour", utc_hour(F.col("timestamp")))
              .groupBy("hour", "word").agg(F.count(F.lit(1)).alias("occurrences")))
    ranked = top_k_per_group(counts, ["hour"], [F.col("occurrences").desc(), F.col("word").asc()], k)
    return ranked.select("hour", "rank", "word", "occurrences")


def top_words_per_hour(spark: SparkSession, base_dir: str) -> DataFrame:
    return top_words_per_hour_from(chat_records(spark, base_dir))


def chat_user_sessions_from(records: DataFrame, gap="5 minutes") -> DataFrame:
    """Per user key, sessions of records more than ``gap`` of record time
    apart, at microsecond precision; null-valued records count too."""
    gap_us = duration_ms(gap) * 1000
    keyed = (decoded_records(records).filter(F.col("key").isNotNull())
             .withColumnRenamed("key", "user_key")
             .withColumn("_us", F.unix_micros("timestamp")))
    sessions = session_totals(keyed, ["user_key"], "_us", gap_us,
                              {"messages": ("count", None)})
    return sessions.select("user_key",
                           F.timestamp_micros("session_start_ms").alias("session_start"),
                           F.timestamp_micros("session_end_ms").alias("session_end"),
                           "messages")


def chat_user_sessions(spark: SparkSession, base_dir: str) -> DataFrame:
    return chat_user_sessions_from(chat_records(spark, base_dir))


def approx_distinct_words_from(records: DataFrame) -> DataFrame:
    """Distinct words per hour,
    exact for hours with few distinct words."""
    hourly = words(records).withColumn("hour", utc_hour(F.col("timestamp")))
    return distinct_count(hourly, ["hour"], "word", "distinct_words")


def approx_distinct_words_per_hour(spark: SparkSession, base_dir: str) -> DataFrame:
    return approx_distinct_words_from(chat_records(spark, base_dir))


def frequent_words_from(records: DataFrame, threshold: float = 0.001,
                        error: float = 0.0001) -> DataFrame:
    """Words holding at least ``threshold`` of all word occurrences, with
    estimates at most ``error x N`` below the exact counts, from per-task
    summaries of bounded size (see :mod:`tidepool.operators.heavy_hitters`)."""
    return frequent_items(words(records), "word", threshold, error)


def frequent_words_approx(spark: SparkSession, base_dir: str) -> DataFrame:
    return frequent_words_from(chat_records(spark, base_dir))


# Reference SQL (DuckDB, tables as views under their names) stating what the
# jobs above compute with their default parameters.
_CHAT_CTE = """
ch AS (
  SELECT topic, partition, "offset", any_value(key) AS key, any_value(value) AS value,
         any_value(timestamp) AS timestamp
  FROM chat_records GROUP BY topic, partition, "offset"),
msg AS (SELECT *, decode(value) AS txt FROM ch WHERE value IS NOT NULL),
sp AS (
  SELECT *, regexp_replace(txt, ' +$', '') AS s1,
            regexp_replace(txt, '[ \\t\\n\\r\\f\\v]+$', '') AS s2 FROM msg),
sp_words AS (
  SELECT *, CASE WHEN txt <> '' AND s1 = '' THEN []::VARCHAR[] ELSE string_split(s1, ' ') END AS w1,
            CASE WHEN txt <> '' AND s2 = '' THEN []::VARCHAR[]
                 ELSE regexp_split_to_array(s2, '[ \\t\\n\\r\\f\\v]') END AS w2
  FROM sp),
tok_space AS (
  SELECT topic, partition, "offset", timestamp, unnest(w1) AS word,
         CAST(unnest(range(0, len(w1))) AS INTEGER) AS position FROM sp_words),
tok_ws AS (
  SELECT topic, partition, "offset", timestamp, unnest(w2) AS word,
         CAST(unnest(range(0, len(w2))) AS INTEGER) AS position FROM sp_words),
words_ne AS (SELECT * FROM tok_ws WHERE word <> '')"""

TOPIC_ECHO_SQL = f"""
WITH {_CHAT_CTE}
SELECT partition, "offset", decode(key) AS key, decode(value) AS value, timestamp FROM ch"""

MESSAGE_TOKENS_SPACE_SQL = f"""
WITH {_CHAT_CTE}
SELECT partition, "offset", position, word FROM tok_space"""

MESSAGE_TOKENS_WHITESPACE_SQL = f"""
WITH {_CHAT_CTE}
SELECT partition, "offset", position, word FROM tok_ws"""

WORD_COUNT_RUNNING_SQL = f"""
WITH {_CHAT_CTE}
SELECT partition, "offset", position, word,
       count(*) OVER (PARTITION BY word ORDER BY timestamp, partition, "offset", position
                      ROWS UNBOUNDED PRECEDING) AS n
FROM tok_space"""

NAME_LINE_COUNT_SQL = f"""
WITH {_CHAT_CTE}
SELECT partition, "offset", txt AS line,
       count(*) OVER (PARTITION BY txt ORDER BY timestamp, partition, "offset"
                      ROWS UNBOUNDED PRECEDING) AS n
FROM msg WHERE starts_with(txt, 'N')"""

WINDOWED_WORD_COUNT_SQL = f"""
WITH {_CHAT_CTE},
w AS (SELECT *, (epoch_us(timestamp) // 1000) - ((epoch_us(timestamp) // 1000) % 5000) AS ws
      FROM tok_ws)
SELECT make_timestamp(ws * 1000) AS window_start, make_timestamp((ws + 5000) * 1000) AS window_end,
       word, count(*) AS n
FROM w GROUP BY ws, word"""

WORD_TOTALS_SQL = f"""
WITH {_CHAT_CTE}
SELECT word, count(*) AS occurrences, count(DISTINCT (topic, partition, "offset")) AS messages
FROM words_ne GROUP BY word"""

TOP_WORDS_PER_HOUR_SQL = f"""
WITH {_CHAT_CTE},
c AS (SELECT date_trunc('hour', timestamp) AS hour, word, count(*) AS occurrences
      FROM words_ne GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY hour ORDER BY occurrences DESC, word ASC) AS rank
      FROM c)
SELECT hour, CAST(rank AS INTEGER) AS rank, word, occurrences FROM r WHERE rank <= 10"""

CHAT_USER_SESSIONS_SQL = f"""
WITH {_CHAT_CTE},
k AS (SELECT decode(key) AS user_key, epoch_us(timestamp) AS us, partition, "offset"
      FROM ch WHERE key IS NOT NULL),
s AS (SELECT *, CASE WHEN lag(us) OVER p IS NULL OR us - lag(us) OVER p > 300000000
                     THEN 1 ELSE 0 END AS new_s
      FROM k WINDOW p AS (PARTITION BY user_key ORDER BY us, partition, "offset")),
g AS (SELECT *, sum(new_s) OVER (PARTITION BY user_key ORDER BY us, partition, "offset"
                                 ROWS UNBOUNDED PRECEDING) AS sid FROM s)
SELECT user_key, make_timestamp(min(us)) AS session_start,
       make_timestamp(max(us) + 300000000) AS session_end, count(*) AS messages
FROM g GROUP BY user_key, sid"""

# Exact distinct counts: the job's answer for hours with at most 1,000
# distinct words, which covers every hour of the small test tables.
APPROX_DISTINCT_WORDS_PER_HOUR_SQL = f"""
WITH {_CHAT_CTE}
SELECT date_trunc('hour', timestamp) AS hour, count(DISTINCT word) AS distinct_words
FROM words_ne GROUP BY ALL"""

"""Queries without reference SQL, checked against brute force or round trips."""

from __future__ import annotations

import math
from collections import Counter

from pyspark.sql import functions as F

from tidepool.plans import delivery, readings, tweets
from tidepool.sources.tables import read_table


def test_quantiles_within_rank_error(spark, mid_dir):
    got = {r.feed: r for r in readings.approx_value_quantiles_per_feed(spark, mid_dir).collect()}
    values = {}
    for r in readings.valid_from(readings.reading_feed(spark, mid_dir)).select("feed", "value").collect():
        values.setdefault(r.feed, []).append(r.value)
    assert set(got) == set(values)
    for feed, vals in values.items():
        vals.sort()
        n = len(vals)
        assert got[feed].rows == n
        for q, name in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            v = getattr(got[feed], name)
            # some position holding v must lie within the allowed rank band
            positions = [i + 1 for i, x in enumerate(vals) if x == v]
            assert positions, (feed, name, v)
            lo, hi = (q - 0.01) * n, (q + 0.01) * n
            assert any(lo - 1 <= p <= hi + 1 for p in positions), (feed, name, v, lo, hi)


def test_sample_is_bounded_and_repeatable(spark, mid_dir):
    feed = readings.reading_feed(spark, mid_dir)
    sample = readings.sample_from(feed, 0.01, 42)
    kept = Counter(r.feed for r in sample.collect())
    totals = Counter(r.feed for r in feed.select("feed").collect())
    for name, n in totals.items():
        bound = 4 * math.sqrt(0.01 * 0.99 * n) + 1
        assert abs(kept.get(name, 0) - 0.01 * n) <= bound
    again = readings.sample_from(feed.repartition(7), 0.01, 42)
    assert sorted(r.seq for r in sample.collect()) == sorted(r.seq for r in again.collect())
    other = readings.sample_from(feed, 0.01, 7)
    assert sorted(r.seq for r in other.collect()) != sorted(r.seq for r in sample.collect())


def test_hourly_text_round_trip(spark, small_dir):
    back = delivery.tweets_to_hourly_text(spark, small_dir)
    want = tweets.english_tweet_lines(tweets.english_tweets_from(tweets.tweet_stream(spark, small_dir)))
    assert Counter(map(tuple, back.collect())) == Counter(map(tuple, want.collect()))


def test_resumable_parquet_holds_each_valid_record_once(spark, small_dir):
    from tidepool.plans import operations
    got = delivery.operations_to_parquet_resumable(spark, small_dir)
    want = operations.valid_operations(read_table(spark, small_dir, "op_records")).select(
        "partition", "offset", "event_time", "table_name", "operation")
    assert Counter(map(tuple, got.collect())) == Counter(map(tuple, want.collect()))


def test_inferred_schema_covers_payload_keys(spark, small_dir):
    df = tweets.inspect_json_schema(spark, small_dir)
    assert {"created_at", "id", "text", "user", "delete"} <= set(df.columns)
    assert df.count() == read_table(spark, small_dir, "tweet_stream").count()
    user = df.schema["user"].dataType
    assert "lang" in user.fieldNames()


def test_stored_record_schemas(spark, small_dir):
    from tidepool.plans import catalog
    rows = {(r.schema_name, r.version, r.position): (r.field_name, r.spark_type, r.nullable)
            for r in catalog.record_schema_fields(spark, small_dir).collect()}
    assert rows[("pizza_order", 1, 2)] == ("place_time", "timestamp", False)
    assert rows[("pizza_order", 1, 3)] == ("addr_lon", "float", True)
    assert rows[("post_record", 2, 4)] == ("lang", "string", True)
    assert rows[("table_operation", 1, 1)] == ("event_time", "bigint", False)


def test_exact_when_small_distinct_counts(spark, mid_dir):
    from tidepool.plans import chat
    got = {r.hour: r.distinct_words for r in chat.approx_distinct_words_per_hour(spark, mid_dir).collect()}
    words = chat.words(chat.chat_records(spark, mid_dir)).withColumn(
        "hour", F.date_trunc("hour", "timestamp"))
    exact = {r.hour: r.n for r in words.groupBy("hour").agg(F.countDistinct("word").alias("n")).collect()}
    assert got == exact


def _check_frequent(got, exact, s, e):
    n = sum(exact.values())
    for word, count in exact.items():
        if count >= s * n:
            assert word in got, (word, count)
    for word, est in got.items():
        assert exact[word] >= (s - e) * n, (word, exact[word])
        assert exact[word] - e * n <= est <= exact[word], (word, est, exact[word])


def test_frequent_words_bounds_on_chat(spark, mid_dir):
    from tidepool.plans import chat
    records = chat.chat_records(spark, mid_dir)
    got = {r.word: r.est_occurrences for r in chat.frequent_words_from(records).collect()}
    exact = Counter(r.word for r in chat.words(records).select("word").collect())
    _check_frequent(got, exact, 0.001, 0.0001)


def test_frequent_items_prune_with_few_counters(spark):
    import random
    from tidepool.operators.heavy_hitters import frequent_items
    rng = random.Random(5)
    # a hot item with a third of the rows, a few warm ones and a long tail
    items = ["hot"] * 3000 + [f"warm{i}" for i in range(5) for _ in range(400)] + \
        [f"tail{rng.randint(0, 4000)}" for _ in range(4000)]
    rng.shuffle(items)
    df = spark.createDataFrame([(x,) for x in items], "word string").repartition(6)
    s, e = 0.05, 0.02
    got = {r.word: r.est_occurrences for r in frequent_items(df, "word", s, e).collect()}
    _check_frequent(got, Counter(items), s, e)
    assert "hot" in got


def test_operation_lag_quantiles(spark, mid_dir):
    from tidepool.plans import operations
    records = operations.op_records(spark, mid_dir)
    got = {r.table_name: r for r in operations.operation_lag_from(records).collect()}
    lags = {}
    for r in operations.valid_operations(records).select(
            "table_name", (F.unix_millis("timestamp") - F.col("event_time")).alias("lag")).collect():
        lags.setdefault(r.table_name, []).append(r.lag)
    assert set(got) == set(lags)
    for name, vals in lags.items():
        vals.sort()
        n, row = len(vals), got[name]
        assert (row.records, row.min_lag_ms, row.max_lag_ms) == (n, vals[0], vals[-1])
        for q, v in ((0.5, row.p50_lag_ms), (0.9, row.p90_lag_ms), (0.99, row.p99_lag_ms)):
            positions = [i + 1 for i, x in enumerate(vals) if x == v]
            assert any((q - 0.01) * n - 1 <= p <= (q + 0.01) * n + 1 for p in positions), (name, q)

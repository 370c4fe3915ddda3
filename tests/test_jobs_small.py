"""Jobs on small hand-built inputs with known answers, including odd rows."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from tidepool.operators.sessions import session_totals
from tidepool.plans import chat, operations, readings, sales, tweets
from tests.builders import feed, kafka, tweets as tweet_rows

SALES = ["01-06-2018,June,Category5,Bat,12", "02-06-2018,June,Category4,Perfume,10",
         "01-07-2018,July,Category1,Pen,7"] + [
    f"{d:02d}-06-2018,June,Category2,Cup,{d}" for d in range(3, 12)]
READINGS = ["101000,1", "104999,2", "105000,4", "102000,8", "103000,16", "111000,32"]


def _pairs(df, *cols):
    return [tuple(r[c] for c in cols) for r in df.orderBy("seq").collect()]


def test_running_average_per_month(spark):
    out = sales.avg_profit_per_month_from(feed(spark, SALES))
    rows = _pairs(out, "month", "avg_profit")
    assert rows[:3] == [("June", 12.0), ("June", 11.0), ("July", 7.0)]
    assert rows[-1] == ("June", 85 / 11)
    assert len(rows) == 12


def test_every_fifth_line_keeps_first_fields(spark):
    out = sales.profit_every_n_from(feed(spark, SALES), 5)
    assert [tuple(r) for r in out.orderBy("seq").collect()] == [
        (6, "June", "Category5", "Bat", 34, 5), (11, "June", "Category5", "Bat", 74, 10)]


def test_profit_by_arrival_window(spark):
    out = sales.profit_by_arrival_window_from(feed(spark, SALES), "2 seconds")
    got = sorted((int(r.window_start.timestamp() * 1000) if r.window_start.tzinfo else
                  int((r.window_start - dt.datetime(1970, 1, 1)).total_seconds() * 1000),
                  r.month, r.category, r.product, r.total_profit, r.line_count)
                 for r in out.collect())
    assert got[:4] == [(0, "July", "Category1", "Pen", 7, 1), (0, "June", "Category5", "Bat", 25, 3),
                       (2000, "June", "Category2", "Cup", 22, 4),
                       (4000, "June", "Category2", "Cup", 38, 4)]


def test_sales_rejections(spark):
    # made-up sales lines for the test, most of them deliberately malformed
    lines = ["", "a,b", "x,June,C,P,1.5", "x,June,C,P,2147483648", "x,June,C,P, 12",
             "x,June,C,P,-2147483648,extra", "x,June,C,P,12\t", "x,June,C,P,"]
    out = sales.validated_from(feed(spark, lines))
    got = [(r.reason, r.profit) for r in out.orderBy("seq").collect()]
    assert got == [("empty", None), ("too_few_fields", None), ("bad_profit", None),
                   ("bad_profit", None), (None, 12), (None, -2147483648),
                   ("bad_profit", None), ("bad_profit", None)]


def test_month_mismatch(spark):
    lines = ["01-06-2018,June,C,P,1", "01-06-2018,june,C,P,1", "31-02-2018,February,C,P,1",
             "1-6-2018,June,C,P,1", "01-06-2018,June ,C,P,1"]
    out = sales.sales_month_mismatch_from(feed(spark, lines))
    assert [r.seq for r in out.orderBy("seq").collect()] == [2, 3, 4, 5]


def _ms(ts):
    return int((ts - dt.datetime(1970, 1, 1)).total_seconds() * 1000)


def test_tumbling_with_strict_late_rule(spark):
    out = readings.reading_tumbling_sum_from(feed(spark, READINGS), "5 seconds")
    assert sorted((_ms(r.window_start), r.total) for r in out.collect()) == [
        (100000, 3), (105000, 4), (110000, 32)]


def test_tumbling_every_row_counts(spark):
    out = readings.feed_tumbling_stats_from(feed(spark, READINGS), "5 seconds")
    assert sorted((_ms(r.window_start), r.total) for r in out.collect()) == [
        (100000, 27), (105000, 4), (110000, 32)]


def test_sliding_with_strict_late_rule(spark):
    out = readings.reading_sliding_sum_from(feed(spark, READINGS), "4 seconds", "2 seconds")
    assert sorted((_ms(r.window_start), r.total) for r in out.collect()) == [
        (98000, 1), (100000, 1), (102000, 30), (104000, 6), (108000, 32), (110000, 32)]


def test_sliding_every_row_counts(spark):
    out = readings.feed_sliding_avg_from(feed(spark, READINGS), "4 seconds", "2 seconds")
    got = sorted((_ms(r.window_start), round(r.avg_value * r.rows)) for r in out.collect())
    assert got == [(98000, 1), (100000, 25), (102000, 30), (104000, 6), (108000, 32),
                   (110000, 32)]


def test_sessions_join_rows_exactly_one_gap_apart(spark):
    valid = readings.valid_from(feed(spark, READINGS))
    out = session_totals(valid, [], "ms", "1 second", {"total": ("sum", "value")})
    assert sorted((r.session_start_ms, r.session_end_ms, r.total) for r in out.collect()) == [
        (101000, 104000, 25), (104999, 106000, 6), (111000, 112000, 32)]


def test_session_job_drops_late_rows(spark):
    out = readings.reading_session_sum_from(feed(spark, READINGS), "1 second")
    assert sorted((_ms(r.session_start), _ms(r.session_end), r.total) for r in out.collect()) == [
        (101000, 102000, 1), (104999, 106000, 6), (111000, 112000, 32)]


def test_late_report(spark):
    out = readings.late_reading_report_from(feed(spark, READINGS), "5 seconds")
    got = sorted((r.seq, r.lateness_ms) for r in out.collect())
    assert got == [(4, 3000), (5, 2000)]


def test_reading_rejections(spark):
    # made-up reading lines for the test, most of them deliberately malformed
    lines = ["", "5", "1.5,2", "12ms,3", " 7 , 8 ", "7,2147483648", "9223372036854775808,1",
             "7\t8", "7,8,extra"]
    out = readings.validated_from(feed(spark, lines))
    assert [(r.reason, r.value) for r in out.orderBy("seq").collect()] == [
        ("empty", None), ("too_few_fields", None), ("bad_time", None), ("bad_time", None),
        (None, 8), ("bad_value", None), ("bad_time", None), ("too_few_fields", None), (None, 8)]


def test_word_count_running(spark):
    # made-up chat messages for the test
    out = chat.word_count_running_from(kafka(spark, ["a b a", None, " a  b  "]))
    got = [(r.offset, r.position, r.word, r.n) for r in out.orderBy("offset", "position").collect()]
    assert got == [(0, 0, "a", 1), (0, 1, "b", 1), (0, 2, "a", 2),
                   (2, 0, "", 1), (2, 1, "a", 3), (2, 2, "", 2), (2, 3, "b", 2)]


def test_tokens_keep_inner_and_leading_empties(spark):
    recs = kafka(spark, [" a  b  ", "", "  ", "a\t b", "a\n"])
    space = chat.tokens_from(recs, " ")
    ws = chat.tokens_from(recs, "[ \\t\\n\\r\\f\\x0B]")
    by = lambda df: {o: [r.word for r in df.filter(F.col("offset") == o).orderBy("position").collect()]
                     for o in range(5)}
    assert by(space) == {0: ["", "a", "", "b"], 1: [""], 2: [], 3: ["a\t", "b"], 4: ["a\n"]}
    assert by(ws) == {0: ["", "a", "", "b"], 1: [""], 2: [], 3: ["a", "", "b"], 4: ["a"]}


def test_name_line_count(spark):
    # made-up chat messages for the test
    out = chat.name_line_count_from(kafka(spark, ["Nam", "nam", "Nam An", "Nam", " Nam", None]))
    assert [(r.line, r.n) for r in out.orderBy("offset").collect()] == [
        ("Nam", 1), ("Nam An", 1), ("Nam", 2)]


def test_redelivered_copies_count_once(spark):
    recs = kafka(spark, ["a", "a b"])
    doubled = recs.unionByName(recs.filter(F.col("offset") == 1))
    out = chat.word_totals_from(doubled)
    assert sorted((r.word, r.occurrences, r.messages) for r in out.collect()) == [
        ("a", 2, 2), ("b", 1, 1)]


OPS = [(1, 100, "a", "insert"), (2, 100, "b", "insert"), (3, 100, "a", "update"),
       (10, 100, "a", "insert"), (11, 90, "c", "delete"), (12, 90, "a", "delete")]


def _op_records(spark, extra=()):
    values = [f'{{"event_time":{e},"table_name":"{t}","operation":"{o}"}}' for _, e, t, o in OPS]
    return kafka(spark, values + list(extra), seconds=[s for s, *_ in OPS] + list(range(13, 13 + len(extra))))


def test_every_fifth_operation(spark):
    out = operations.every_nth_operation_from(_op_records(spark), 5)
    assert [tuple(r) for r in out.collect()] == [(5, 90, "c", "delete")]


def test_distinct_operations_per_window(spark):
    out = operations.distinct_operations_from(_op_records(spark), "10 seconds")
    got = sorted((_ms(r.window_start), r.event_time, r.operation) for r in out.collect())
    assert got == [(0, 100, "insert"), (0, 100, "update"), (10000, 90, "delete"),
                   (10000, 100, "insert")]


def test_operation_rejections(spark):
    # made-up operation records for the test, one per decoding rule
    odd = ['{"table_name":"a","operation":"x"}', '{"event_time":"12","table_name":"a","operation":"x"}',
           '{"event_time":12.0,"table_name":"a","operation":"x"}',
           '{"event_time":1,"table_name":5,"operation":"x"}', 'not json', '[1,2]',
           '{"event_time":1,"table_name":"a","operation":null}', None,
           '{"event_time":1,"table_name":"a","operation":"x","extra":true}']
    out = operations.decode_operations(kafka(spark, odd))
    got = [(r.reason, r.event_time) for r in out.orderBy("offset").collect()]
    assert got == [("bad_event_time", None), (None, 12), ("bad_event_time", None),
                   ("bad_table_name", None), ("not_json", None), ("not_json", None),
                   ("bad_operation", None), ("null_value", None), (None, 1)]


def test_latest_operation_per_table(spark):
    out = operations.latest_per_table_from(_op_records(spark))
    got = sorted((r.table_name, r.event_time, r.operation, r.offset) for r in out.collect())
    assert got == [("a", 90, "delete", 5), ("b", 100, "insert", 1), ("c", 90, "delete", 4)]


def test_english_tweets(spark):
    # made-up status payloads for the test
    payloads = ['{"user":{"lang":"en"},"text":"hi"}', '{"user":{"lang":"EN"},"text":"hi"}',
                '{"lang":"en","text":"hi"}', '{"user":{"lang":"en"}}',
                '{"user":{"lang":"en"},"text":null}', '{"user":{"lang":"en"},"text":5}',
                '{"user":{"lang":"en"},"text":"x"', '{"user":"en","text":"hi"}']
    out = tweets.english_tweets_from(tweet_rows(spark, payloads))
    assert [(r.seq, r.text, r.n) for r in out.orderBy("seq").collect()] == [
        (1, "hi", 1), (5, "null", 1), (6, "5", 1)]


def test_tweet_lines_escape_breaks(spark):
    out = tweets.english_tweet_lines(tweets.english_tweets_from(
        tweet_rows(spark, ['{"user":{"lang":"en"},"text":"a\\nb\\r\\nc"}'])))
    assert [r.line for r in out.collect()] == ["(a\\nb\\nc,1)"]


def test_flattened_kinds(spark):
    # made-up status payloads and notices for the test, one of them broken
    payloads = ['{"delete":{"status":{"id":1}}}', '{"limit":{"track":3}}', 'oops',
                '{"id":7,"created_at":"Mon Mar 02 00:01:17 +0000 2026","text":"t",'
                '"user":{"id":9,"screen_name":"s","lang":" en"},'
                '"entities":{"hashtags":[{"text":"x"},{"text":"y"}]}}', '{"id":"8"}']
    out = tweets.tweet_fields_flattened_from(tweet_rows(spark, payloads)).orderBy("seq").collect()
    assert [r.kind for r in out] == ["delete", "limit", "invalid", "status", "status"]
    s = out[3]
    assert (s.status_id, s.created_at, s.user_id, s.user_lang, s.hashtags) == (
        7, dt.datetime(2026, 3, 2, 0, 1, 17), 9, " en", ["x", "y"])
    assert out[4].status_id is None and out[4].hashtags == []


def test_order_lifecycle(spark):
    import datetime as dt
    from tidepool.plans import orders
    cols = ("seq long, order_id long, place_time timestamp, addr_lon float, addr_lat float, "
            "pizza_type smallint, status string")
    t = dt.datetime(2026, 3, 2)
    rows = [(1, 7, t, 1.0, 1.0, 2, "Inprocess"), (2, 8, t, None, None, 3, "Shipped"),
            (3, 7, t, 1.0, 1.0, 2, "Shipped"), (4, 8, t, None, None, 3, "Inprocess"),
            (5, 7, t, 1.0, 1.0, 2, "SHIPPED"), (6, 7, t, 1.0, 1.0, 2, None),
            (7, 7, t, 1.0, 1.0, 2, "Delivered")]
    out = orders.order_lifecycle_from(spark.createDataFrame(rows, cols))
    got = sorted(tuple(r) for r in out.collect())
    assert got == [(7, 1, 3, 7, 5, True), (8, 4, 2, None, 2, False)]


def test_created_at_weekday_must_match(spark):
    from tidepool.plans import tweets as tw
    df = spark.createDataFrame([("Mon Mar 02 00:01:17 +0000 2026",), ("Tue Mar 02 00:01:17 +0000 2026",),
                                ("Mon Mar 2 00:01:17 +0000 2026",), ("Mon Mar 02 00:01:17 +0100 2026",)],
                               "s string")
    got = [r.t for r in df.select(tw.parse_created_at(F.col("s")).alias("t")).collect()]
    assert got == [dt.datetime(2026, 3, 2, 0, 1, 17), None, None, None]


def test_inferred_schema_with_unusual_keys(spark):
    # made-up payloads for the test: keys with spaces and colons, a broken document
    rows = [(1, None, '{"a b": 1, "c:d": {"x": "y"}, "ok": [1,2], "n": null}'),
            (2, None, '{"ok": [3], "z": true}'), (3, None, 'bad')]
    df = spark.createDataFrame(rows, "seq long, received_at timestamp, payload string")
    out = tweets.inferred_payloads_from(df).orderBy("seq").collect()
    assert out[0].status["a b"] == 1 and out[0].status["c:d"]["x"] == "y"
    assert out[1].status["ok"] == [3] and out[1].status["z"] is True
    assert out[2].status is None


def test_replay_runs(spark):
    # made-up reading lines for the test: "1,1" is replayed many times
    lines = ["1,1", "2,2", "1,1", "1,1", "3,3", "2,2", "1,1", "4,4"]
    out = readings.replay_runs_from(feed(spark, lines))
    got = sorted((r.first_seq, r.last_seq, r.lines) for r in out.collect())
    assert got == [(3, 4, 2), (6, 7, 2)]

"""Status-payload rules equal their statement, checked with Python's json."""

from __future__ import annotations

import json
import random

from tidepool.plans import tweets
from tests.builders import tweets as tweet_rows


def _english(payload):
    try:
        doc = json.loads(payload)
    except ValueError:
        return None
    if not isinstance(doc, dict) or not isinstance(doc.get("user"), dict):
        return None
    if doc["user"].get("lang") != "en" or "text" not in doc:
        return None
    text = doc["text"]
    if isinstance(text, str):
        return text
    return "null" if text is None else json.dumps(text, separators=(",", ":"))


def _user_lang(payload):
    doc = json.loads(payload)
    user = doc.get("user")
    lang = user.get("lang") if isinstance(user, dict) else None
    return lang if isinstance(lang, str) else None


def test_english_and_user_lang_rules(spark):
    rng = random.Random(4)
    langs = ["en", "EN", " en", "en-gb", None, 5, ["en"]]
    users = [lambda: {"lang": rng.choice(langs), "id": rng.randint(1, 9)}, lambda: None,
             lambda: "en", lambda: {"id": 3}]
    # made-up status payloads for the test, some broken or shaped oddly
    payloads = ['{"user":{"lang":"en"},"text":"x"', "null", "[1]", '{"delete":{}}']
    for _ in range(250):
        doc = {}
        if rng.random() < 0.9:
            doc["user"] = rng.choice(users)()
        if rng.random() < 0.8:
            doc["text"] = rng.choice(["hi", "", None, 5, "a\nb", {"k": 1}, [1, 2], True, "café"])
        if rng.random() < 0.1:
            doc["limit"] = {"track": 1}
        payloads.append(json.dumps(doc, ensure_ascii=rng.random() < 0.5))
    df = tweet_rows(spark, payloads)
    got = {r.seq: r.text for r in tweets.english_tweets_from(df).collect()}
    want = {i + 1: _english(p) for i, p in enumerate(payloads) if _english(p) is not None}
    assert got == want
    flat = {r.seq: (r.kind, r.user_lang) for r in tweets.tweet_fields_flattened_from(df).collect()}
    for i, p in enumerate(payloads, start=1):
        try:
            doc = json.loads(p)
        except ValueError:
            doc = None
        if not isinstance(doc, dict):
            assert flat[i] == ("invalid", None)
        elif "delete" in doc or "limit" in doc:
            assert flat[i][0] in ("delete", "limit") and flat[i][1] is None
        else:
            assert flat[i] == ("status", _user_lang(p)), p


def test_post_conformance_rule(spark):
    from pyspark.sql import types as T
    from tidepool.functions.schemas import conform_json
    schema = T.StructType([T.StructField("username", T.StringType(), False),
                           T.StructField("tweet", T.StringType(), False),
                           T.StructField("timestamp", T.LongType(), False)])
    rng = random.Random(9)
    values = ["ana", "", 5, None, 1.5, ["x"], "café"]
    stamps = [1700000000, 1700000000000, "1700000000", 1.7e9, 12.0, None, -1,
              9223372036854775807, 9223372036854775808, True]
    # made-up posts for the test, many of them not conforming
    bodies = ["{}", "null", "  ", '{"username":"a"', "[]"]
    for _ in range(250):
        doc = {}
        for key, pool in (("username", values), ("tweet", values), ("timestamp", stamps)):
            if rng.random() < 0.85:
                doc[key] = rng.choice(pool)
        if rng.random() < 0.2:
            doc["lang"] = "en"
        text = json.dumps(doc)
        bodies.append(rng.choice(["", " ", "\n"]) + text + rng.choice(["", "  "]))

    def rule(body):
        try:
            doc = json.loads(body)
        except ValueError:
            return None
        if not isinstance(doc, dict):
            return None
        u, t, s = doc.get("username"), doc.get("tweet"), doc.get("timestamp")
        if not isinstance(u, str) or not isinstance(t, str):
            return None
        if isinstance(s, bool) or not isinstance(s, int) or not -(1 << 63) <= s < (1 << 63):
            return None
        return (u, t, s)

    df = spark.createDataFrame(list(enumerate(bodies)), "doc_id long, body string")
    out = conform_json(df, "body", schema).collect()
    got = {r.doc_id: (r.username, r.tweet, r.timestamp) for r in out if r.reason is None}
    want = {i: rule(b) for i, b in enumerate(bodies) if rule(b) is not None}
    assert got == want

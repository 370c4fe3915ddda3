"""The bucketed prefix scan equals a direct single-partition computation."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from tidepool.operators.ordered import Running, arrival_index, order_splits, previous_max, running


def _rows(n, keys, seed=7):
    rng = random.Random(seed)
    # one hot key holding about a third of the rows, plus rare keys
    out = []
    for seq in rng.sample(range(10 * n), n):
        key = "hot" if rng.random() < 0.34 else rng.choice(keys)
        out.append((seq, key, rng.randint(-50, 99), rng.choice(["a", "b", None])))
    return out


def _expected(rows, inclusive=True):
    by_key = {}
    result = {}
    for seq, key, v, tag in sorted(rows):
        st = by_key.setdefault(key, {"sum": 0, "n": 0, "max": None, "first": tag})
        before = dict(st)
        st["sum"] += v
        st["n"] += 1
        st["max"] = v if st["max"] is None else max(st["max"], v)
        seen = st if inclusive else before
        result[seq] = (seen["sum"], seen["n"], seen["max"], st["first"])
    return result


def test_running_matches_direct(spark):
    rows = _rows(3000, ["k1", "k2", "k3", "k4"])
    df = spark.createDataFrame(rows, "seq long, key string, v int, tag string")
    out = running(df, ["key"], ["seq"],
                  Running(sums={"s": "v"}, maxes={"m": "v"}, count="n", firsts=["tag"]),
                  splits=order_splits(df, "seq", 16))
    got = {r.seq: (r.s, r.n, r.m, r.first_tag) for r in out.collect()}
    assert got == _expected(rows)


def test_exclusive_running(spark):
    rows = _rows(800, ["x", "y"], seed=3)
    df = spark.createDataFrame(rows, "seq long, key string, v int, tag string")
    out = running(df, ["key"], ["seq"], Running(sums={"s": "v"}, maxes={"m": "v"},
                                                 count="n", inclusive=False),
                  splits=order_splits(df, "seq", 9))
    exp = _expected(rows, inclusive=False)
    got = {r.seq: (r.s, r.n, r.m) for r in out.collect()}
    assert got == {k: v[:3] for k, v in exp.items()}


def test_arrival_index_and_high_water(spark):
    rows = [(s, "k", v, None) for s, v in zip(range(100, 0, -1), range(100))]
    df = spark.createDataFrame(rows, "seq long, key string, v int, tag string")
    idx = arrival_index(df, ["seq"], splits=order_splits(df, "seq", 7))
    assert sorted((r.seq, r.position) for r in idx.collect()) == [(s, s) for s in range(1, 101)]
    hw = previous_max(df, ["seq"], "v", "hw", splits=order_splits(df, "seq", 5))
    got = {r.seq: r.hw for r in hw.collect()}
    # seq 1 arrives first with v=99, so every later row sees 99
    assert got[1] is None and all(got[s] == 99 for s in range(2, 101))


def test_carry_continues_counts(spark):
    df = spark.createDataFrame([(1, "a", 5, "t"), (2, "a", 7, "u"), (3, "b", 1, "v")],
                               "seq long, key string, v int, tag string")
    carry = spark.createDataFrame([("a", 10, 100, 9, "first")],
                                  "key string, n long, s long, m int, first_tag string")
    out = running(df, ["key"], ["seq"],
                  Running(sums={"s": "v"}, maxes={"m": "v"}, count="n", firsts=["tag"]),
                  splits=[], carry=carry)
    got = {r.seq: (r.n, r.s, r.m, r.first_tag) for r in out.collect()}
    assert got == {1: (11, 105, 9, "first"), 2: (12, 112, 9, "first"), 3: (1, 1, 1, "v")}


def test_single_bucket_when_empty_splits(spark):
    df = spark.range(5).select(F.col("id").alias("seq"))
    assert order_splits(df.limit(0), "seq", 4) == []


def test_null_keys_keep_their_rows(spark):
    from tidepool.operators.sessions import session_totals
    from tidepool.operators.fold import fold_in_order
    from pyspark.sql import types as T
    rows = [(1, None, 5, "a"), (2, "k", 1, "b"), (3, None, 7, "c"), (4, None, 1, "d")]
    df = spark.createDataFrame(rows, "seq long, key string, v int, tag string")
    out = running(df, ["key"], ["seq"], Running(sums={"s": "v"}, count="n", firsts=["tag"]),
                  splits=order_splits(df, "seq", 3))
    assert sorted((r.seq, r.s, r.n, r.first_tag) for r in out.collect()) == [
        (1, 5, 1, "a"), (2, 1, 1, "b"), (3, 12, 2, "a"), (4, 13, 3, "a")]
    sessions = session_totals(df.withColumn("ms", F.col("seq") * 10), ["key"], "ms", 15,
                              {"n": ("count", None)})
    assert sorted((r.key or "", r.session_start_ms, r.n) for r in sessions.collect()) == [
        ("", 10, 1), ("", 30, 2), ("k", 20, 1)]
    folded = fold_in_order(df, ["key"], ["seq"], ["v"], lambda r: (int(r["v"]),),
                           lambda a, b: (a[0] + b[0],), T.StructType([T.StructField("s", T.LongType())]),
                           splits=order_splits(df, "seq", 3))
    assert sorted((r.seq, r.s) for r in folded.collect()) == [(1, 5), (2, 1), (3, 12), (4, 13)]


def test_hot_order_value_is_split_further(spark):
    import random
    rng = random.Random(11)
    rows = []
    # 40% of the rows share one timestamp-like first order value; ties are
    # broken by (part, off), as records are by partition and offset
    for i in range(2500):
        t = 5000 if rng.random() < 0.4 else rng.randint(0, 10_000)
        rows.append((t, rng.randint(0, 3), i, rng.choice(["x", "y", None]), rng.randint(-9, 50)))
    df = spark.createDataFrame(rows, "t long, part int, off long, key string, v int")
    splits = order_splits(df, "t", 12)
    from tidepool.operators.ordered import hot_buckets
    assert hot_buckets(splits), splits
    spec = Running(sums={"s": "v"}, maxes={"m": "v"}, count="n", maxes_before={"mb": "v"})
    out = running(df, ["key"], ["t", "part", "off"], spec, splits=splits)
    got = {(r.t, r.part, r.off): (r.s, r.n, r.m, r.mb) for r in out.collect()}
    state, want = {}, {}
    for t, part, off, key, v in sorted(rows, key=lambda r: (r[0], r[1], r[2])):
        s, n, m = state.get(key, (0, 0, None))
        before = m
        s, n, m = s + v, n + 1, v if m is None else max(m, v)
        state[key] = (s, n, m)
        want[(t, part, off)] = (s, n, m, before)
    assert got == want
    excl = running(df, [], ["t", "part", "off"], Running(count="n", maxes={"m": "v"}, inclusive=False),
                   splits=splits)
    order = sorted(rows, key=lambda r: (r[0], r[1], r[2]))
    expect, hi = {}, None
    for i, (t, part, off, _, v) in enumerate(order):
        expect[(t, part, off)] = (i, hi)
        hi = v if hi is None else max(hi, v)
    assert {(r.t, r.part, r.off): (r.n, r.m) for r in excl.collect()} == expect

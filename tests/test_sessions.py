"""Sessions over time ranges equal a direct sort, with a hot key and ties."""

from __future__ import annotations

import random

import pytest

from tidepool.operators.sessions import session_totals


def _direct(rows, gap):
    out = {}
    by_key = {}
    for key, ms, v, seq in rows:
        by_key.setdefault(key, []).append((ms, seq, v))
    for key, items in by_key.items():
        items.sort()
        start, last, total, n = None, None, 0, 0
        for ms, _, v in items:
            if last is None or ms - last > gap:
                if start is not None:
                    out[(key, start)] = (last + gap, total, n)
                start, total, n = ms, 0, 0
            last = max(last, ms) if last is not None else ms
            total += v
            n += 1
        out[(key, start)] = (last + gap, total, n)
    return out


@pytest.mark.parametrize("gap,keyed", [(10, True), (1, True), (25, False), (0, False)])
def test_sessions_match_direct(spark, gap, keyed):
    rng = random.Random(gap * 7 + keyed)
    rows = []
    for seq in range(1500):
        key = ("hot" if rng.random() < 0.4 else rng.choice(["a", "b", "c"])) if keyed else "all"
        # clustered times with exact ties and gaps of exactly the gap size
        ms = rng.choice([rng.randint(0, 3000), rng.randint(0, 60) * 50, 10_000 + seq * gap])
        rows.append((key, ms, rng.randint(-3, 9), seq))
    df = spark.createDataFrame(rows, "k string, ms long, v int, seq long")
    keys = ["k"] if keyed else []
    got = session_totals(df, keys, "ms", gap, {"t": ("sum", "v"), "n": ("count", None)})
    result = {((r.k if keyed else "all"), r.session_start_ms): (r.session_end_ms, r.t, r.n)
              for r in got.collect()}
    assert result == _direct(rows, gap)

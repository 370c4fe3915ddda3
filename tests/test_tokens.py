"""Word splitting equals the line-splitter rule on random messages."""

from __future__ import annotations

import random
import re

from pyspark.sql import functions as F

from tidepool.functions.tokens import SPACE, WHITESPACE, split_words


def _expected(text: str, pattern: str) -> list[str]:
    if text == "":
        return [""]
    pieces = re.split(pattern, text)
    while pieces and pieces[-1] == "":
        pieces.pop()
    return pieces


def test_split_matches_rule(spark):
    rng = random.Random(3)
    alphabet = ["a", "b", "N", " ", " ", "\t", "\n", "\r", "\x0b", "\f", "é", " ", "日"]
    texts = ["", " ", "  ", "\t", " a  b  ", "a\t b", "a\n"] + [
        "".join(rng.choice(alphabet) for _ in range(rng.randint(0, 12))) for _ in range(300)]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    got = {r.i: (r.s, r.w) for r in df.select(
        "i", split_words(F.col("t"), SPACE).alias("s"),
        split_words(F.col("t"), WHITESPACE).alias("w")).collect()}
    for i, text in enumerate(texts):
        assert got[i][0] == _expected(text, " "), repr(text)
        assert got[i][1] == _expected(text, "[ \t\n\r\f\x0b]"), repr(text)

"""Splitting messages into words the way a line splitter does.

Splitting at every delimiter keeps leading and inner empty pieces but drops
trailing ones; so ``" a  b  "`` gives ``["", "a", "", "b"]``, ``""`` gives one
empty word and a message of delimiters only gives none.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACE = " "
# The six ASCII whitespace characters: space, tab, newline, carriage return,
# form feed and vertical tab.  Other Unicode spaces stay inside words.
WHITESPACE = "[ \\t\\n\\r\\f\\x0B]"


# What a trailing delimiter may consist of, for trimming.
_TRAILING = {SPACE: " ", WHITESPACE: " \t\n\r\f\x0B"}


def split_words(text: Column, delimiter: str = SPACE) -> Column:
    """Array of pieces with trailing empty pieces removed (see module doc).

    ``delimiter`` is ``SPACE`` or ``WHITESPACE``.
    """
    # trimming takes linear time; a pattern for trailing delimiters would
    # start anew at every delimiter of a long inner run
    stripped = F.rtrim(text, F.lit(_TRAILING[delimiter]))
    # A message made only of delimiters strips to '' but yields no word,
    # while a message that was '' to begin with yields one empty word.
    only_delims = (text != "") & (stripped == "")
    return F.when(only_delims, F.array().cast("array<string>")) \
            .otherwise(F.split(stripped, delimiter, -1))


def explode_words(df: DataFrame, text: str, delimiter: str = SPACE,
                  keep_empty: bool = True) -> DataFrame:
    """One row per word with its zero-based ``position`` in the message."""
    out = df.select("*", F.posexplode(split_words(F.col(text), delimiter))
                    .alias("position", "word"))
    if not keep_empty:
        out = out.filter(F.col("word") != "")
    return out

"""Document fingerprints from closed syncmers.

A text is a chain of symbols: pieces of at most four characters, counted
from the start of each word; longer runs, as in scripts written without
spaces, are cut into single characters.  Of every ``WIDTH`` symbols in a row the two-
symbol substring with the smallest hash is found; when it lies at either
edge, the run is a closed syncmer and serves as an anchor.  Whether a run is
chosen depends on the run alone, so an edit changes only the anchors that
touch it, and equal passages have the same anchors at the same distances.

The fingerprint keeps every anchor with its position, so it grows with the
text.  Texts are compared by links: an anchor, the next one and the distance
between them.  A passage that two texts share gives both the same links,
wherever it stands.  Everything is built from Spark's own functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidepool.llm.expressions import bound
from tidepool.operators.ordered import BUCKET, order_splits, with_bucket

# A character with twelve more of its run before or after it stands alone.
SYMBOL = r"(?:(?=\S{13})|(?<=\S{12}))\S|\S{1,4}"
WIDTH = 5
_MASK = 0xFFFFFFFF


def anchors(text: Column) -> Column:
    """The closed syncmers of a text at their symbol positions, null elsewhere.

    Each is a number with the position in its upper and the hash in its lower
    32 bits.

    The text is taken to begin with ``WIDTH - 1`` blanks, so that short texts
    have anchors too; the run that ends in the first symbol always is one.
    A position is that of the run's last symbol, from 0.
    """
    blanks = F.array_repeat(F.lit(0).cast("long"), WIDTH - 1)
    symbols = F.concat(blanks, F.transform(F.regexp_extract_all(text, F.lit(SYMBOL), F.lit(0)),
                                           lambda s: F.xxhash64(s)))
    # a two-symbol substring; xor with a shift tells its order
    pairs = bound(symbols, lambda h: F.transform(
        h, lambda x, i: x.bitwiseXOR(F.shiftleft(F.get(h, i + 1), 1))))

    def chosen(inner: Column) -> Column:
        def anchor(first: Column, i: Column) -> Column:
            last = F.get(inner, i + WIDTH - 2)
            least = F.least(first, *(F.get(inner, i + n) for n in range(1, WIDTH - 1)))
            code = first.bitwiseXOR(F.shiftleft(F.get(inner, i + 2), 7)).bitwiseXOR(F.shiftright(last, 9))
            return F.when((i == 0) | (least == first) | (least == last),
                          code.bitwiseAND(F.lit(_MASK)).bitwiseOR(F.shiftleft(i.cast("long"), 32)))
        return F.transform(inner, anchor)

    return bound(pairs, chosen)


def fingerprint(text: Column) -> Column:
    """All anchors of a text in order of position; null texts are empty."""
    return F.array_compact(anchors(F.coalesce(text, F.lit(""))))


def links(found: Column) -> Column:
    """The distinct links of a fingerprint; the last anchor is one by itself."""
    return F.array_distinct(bound(found, lambda all_: F.transform(
        all_, lambda anchor, i: F.xxhash64(anchor.bitwiseAND(F.lit(_MASK)), F.get(all_, i + 1) - anchor))))


def likeness(one: Column, other: Column) -> Column:
    """Share of common links among all links of two fingerprints, from 0 to 1; two empty ones are alike."""
    def share(sets: Column) -> Column:
        common = F.size(F.array_intersect(sets["one"], sets["other"]))
        total = F.size(sets["one"]) + F.size(sets["other"]) - common
        return F.when(total == 0, F.lit(1.0)).otherwise(common / F.greatest(total, F.lit(1)))
    return bound(F.struct(links(one).alias("one"), links(other).alias("other")), share)


def spelled(found: Column) -> Column:
    """A fingerprint as a string: eight hexadecimal digits for each anchor's position, eight for its hash."""
    return F.array_join(F.transform(found, lambda value: F.lpad(F.hex(value), 16, "0")), "")


def with_next(docs: DataFrame, columns: list[str], id_column: str = "doc_id",
              derived: dict[str, Column] | None = None) -> DataFrame:
    """Add ``next``: a struct of the document with the next larger id.

    It holds ``columns`` and the ``derived`` ones, which are added to every
    row once it is in its place, so they are not shuffled.

    The last document is followed by the first.  Documents are ordered in
    ranges of ids, each by itself; the first document of every range also
    stands at the end of the range before.  Rows that share an id follow each
    other in the order of their ``columns``; null ids come last.
    """
    key = F.xxhash64(*columns)
    ranged = with_bucket(docs, id_column, order_splits(docs, id_column)).withColumn("_tie", key)
    heads = sorted(ranged.groupBy(BUCKET).agg(F.min(F.struct(F.col(id_column).isNull(), id_column, "_tie"))
                                              .alias("head")).collect())  # a row per range
    derived = derived or {}
    if not heads:
        return docs.withColumns(derived).withColumn("next", F.struct(*columns, *derived))
    follow = [(row["head"][1], row["head"][2], heads[place - 1][BUCKET]) for place, row in enumerate(heads)]
    kind = docs.schema[id_column].dataType.simpleString()
    moved = docs.sparkSession.createDataFrame(follow, f"_id {kind}, _hash long, _before int")
    copies = (ranged.join(F.broadcast(moved), F.col(id_column).eqNullSafe(F.col("_id")) & (F.col("_tie") == F.col("_hash")))
              .dropDuplicates(["_before"]).withColumn(BUCKET, F.col("_before")).drop("_id", "_hash", "_before"))
    rows = (ranged.withColumn("_copy", F.lit(False))
            .unionByName(copies.withColumn("_copy", F.lit(True))))
    places = ["_copy", F.col(id_column).asc_nulls_last(), "_tie"]
    rows = rows.repartition(BUCKET).sortWithinPartitions(BUCKET, *places).withColumns(derived)
    order = Window.partitionBy(BUCKET).orderBy(*places)
    return (rows.withColumn("next", F.lead(F.struct(*columns, *derived)).over(order))
            .where("not _copy").drop(BUCKET, "_tie", "_copy"))


def edited_likeness(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Fingerprint every text, its edited form, and compare them.

    In the edited text the last quarter (rounded down) is replaced by the
    first characters of the next document, as many or all it has.  Returns
    ``doc_id, n_chars, edited, fingerprint, edited_fingerprint, near_edited,
    near_next``; fingerprints are arrays.  Null texts are empty.
    """
    texts = docs.select(F.col(id_column).cast("long").alias("doc_id"),
                        F.coalesce(text_column, F.lit("")).alias("text"))
    texts = with_next(texts, ["text"], derived={"fingerprint": fingerprint(F.col("text"))})
    size = F.length("text")
    cut = F.floor(size / 4).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), size - cut), F.substring("next.text", F.lit(1), cut))
    return (texts.select("doc_id", size.cast("long").alias("n_chars"), edited.alias("edited"), "fingerprint",
                         F.col("next.fingerprint").alias("_next"))
            .withColumn("edited_fingerprint", fingerprint(F.col("edited")))
            .select("doc_id", "n_chars", "edited", "fingerprint", "edited_fingerprint",
                    likeness(F.col("fingerprint"), F.col("edited_fingerprint")).alias("near_edited"),
                    likeness(F.col("fingerprint"), F.col("_next")).alias("near_next")))

"""Remove passages that an earlier document already holds.

A window is a run of ``size`` consecutive words of one document.  Every word
covered by a window whose word sequence also starts in a document with a
smaller id goes; windows are judged on the texts as given.

Two passes find the windows.  A count-min sketch, merged over all
partitions, first tells which windows can occur in a second document at all;
it overestimates, so it loses none.  Only those windows are then grouped
exactly, by a 128-bit hash of their words, to find the smallest document
that holds each.  What the sketch counts for a window is the smallest-hashed
inner run of eight words: a repeated window repeats its inner runs, and
neighbouring windows share theirs, so there are far fewer keys than windows.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidepool.llm.folders import written
from tidepool.llm.membership import key_bitmap, may_hold
from tidepool.llm.repeats import is_repeated, repeated_keys
from tidepool.llm.wordhash import WordHasher, byte_classes, portions, text_bytes, whole_windows, windows

WINDOW = 13
INNER = 8
_LAST = 2**63 - 1
# Windows that a task compares among themselves before the rest moves on.
_HELD = 400_000


def _keyed(docs: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """Document id for comparisons (null: after all others) and a key of the row's content."""
    return docs.select(
        F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text"),
        F.coalesce(F.col(id_column).cast("long"), F.lit(_LAST)).alias("owner"),
        F.xxhash64(F.col(id_column).cast("long"), F.col(text_column)).alias("document"))


def _anchors(hashes: np.ndarray, size: int, inner: int) -> np.ndarray:
    """For each window the smallest hash of its inner runs."""
    runs = windows(hashes, inner, seed=7)
    count = len(hashes) - size + 1
    least = runs[:count].copy()
    for shift in range(1, size - inner + 1):
        np.minimum(least, runs[shift:shift + count], out=least)
    return least


def _sketch_keys(size: int, inner: int):
    hasher = None

    def keys(batch):
        nonlocal hasher
        hasher = hasher or WordHasher(byte_classes())
        for words in hasher.words(batch["text"]):
            places, counts = whole_windows(words.edges, size)
            if not len(places):
                continue
            least = _anchors(words.hashes, size, inner)[places]
            rows = np.repeat(np.arange(len(counts)), counts)
            fresh = np.ones(len(least), bool)
            fresh[1:] = (least[1:] != least[:-1]) | (rows[1:] != rows[:-1])
            yield rows[fresh], least[fresh]
    return keys


def _may_repeat(words, size: int, sketch) -> tuple[np.ndarray, np.ndarray]:
    """Places (in ``words``) and rows of the windows that may occur in a second document."""
    places, counts = whole_windows(words.edges, size)
    if not len(places):
        return places, places
    maybe = is_repeated(sketch.value, _anchors(words.hashes, size, min(INNER, size))[places])
    return places[maybe], np.repeat(np.arange(len(counts)), counts)[maybe]


def _repeated(texts: DataFrame, chosen, size: int) -> DataFrame:
    """Windows that an earlier document also holds: ``document, place``.

    ``chosen`` picks the rows of each batch that take part.

    A task first compares its own documents: a window that a smaller one of
    them holds is settled there.  Only the smallest holder in each task goes
    on to be compared across tasks, so a passage that very many documents
    share brings one row per task, not one per document.  Both kinds come from
    one scan: another scan may deal the documents to other tasks.
    """
    keys = _sketch_keys(size, min(INNER, size))
    sketch = repeated_keys(texts.select("document", "text", "checked"),
                           lambda batch: (part for own in chosen([batch]) for part in keys(own)))

    def candidates(batches):
        hasher = WordHasher(byte_classes())
        parts, held = [], 0
        for batch in chosen(batches):
            owners, documents = batch["owner"].to_numpy(), batch["document"].to_numpy()
            for words in hasher.words(batch["text"]):
                places, rows = _may_repeat(words, size, sketch)
                parts.append((windows(words.hashes, size, seed=11)[places],
                              windows(words.hashes, size, seed=13)[places], owners[rows + words.first],
                              documents[rows + words.first], places - words.edges[rows]))
                held += len(places)
            if held > _HELD:
                yield from _compared(parts)
                parts, held = [], 0
        if held:
            yield from _compared(parts)

    first = F.min("owner").over(Window.partitionBy("settled", "high", "low"))
    return (texts.select("owner", "document", "text", "checked")
            .mapInArrow(candidates, "document long, place int, high long, low long, owner long, settled boolean")
            .withColumn("first", first).where("settled or owner > first").select("document", "place"))


def _copies(keyed: DataFrame) -> DataFrame:
    """Documents whose whole text an earlier one has: ``document``."""
    hashed = keyed.select("owner", "document", F.md5(F.coalesce("text", F.lit(""))).alias("content"))
    firsts = (hashed.groupBy("content").agg(F.min("owner").alias("first"), F.max("owner").alias("last"))
              .where("first < last").drop("last"))
    return written(hashed.join(firsts, "content").where("owner > first").select("document").distinct(), "copies")


def _split(bitmap, found: bool):
    """Keeps rows whose document the bitmap may hold, or the others; ``checked`` rows stay anyway."""
    def run(batches):
        for batch in portions(batches):
            keep = may_hold(bitmap.value, batch["document"].to_numpy()) == found
            if "checked" in batch.schema.names:
                keep |= batch["checked"].to_numpy(zero_copy_only=False)
            yield batch.filter(pa.array(keep))
    return run


def _compared(parts: list[tuple]):
    """All these windows; ``settled`` are those that a smaller document among these also holds.

    Settled windows need no group, so their own place stands for the hash and
    spreads them evenly.
    """
    high, low, owners, documents, places = (np.concatenate(column) for column in zip(*parts))
    order = np.lexsort((owners, low, high))
    high, low, owners, documents, places = (column[order] for column in (high, low, owners, documents, places))
    heads = np.append(True, (high[1:] != high[:-1]) | (low[1:] != low[:-1]))
    settled = owners > owners[heads][np.cumsum(heads) - 1]
    columns = [documents, places.astype(np.int32), np.where(settled, documents, high.view(np.int64)),
               np.where(settled, places, low.view(np.int64)), owners, settled]
    yield from pa.Table.from_arrays([pa.array(column) for column in columns],
                                    names=["document", "place", "high", "low", "owner", "settled"]).to_batches(100_000)


def without_repeated_passages(docs: DataFrame, size: int = WINDOW, id_column: str = "doc_id",
                              text_column: str = "text") -> DataFrame:
    """The texts with repeated passages removed.

    Returns one row per input row: ``doc_id``, ``n_words``, ``n_removed`` and
    ``kept``, the remaining words joined by single spaces.  Words are runs of
    anything but ASCII white space.  A null or blank text has no words and
    keeps nothing; a text shorter than a window keeps all its words.  Rows
    with the same id never remove words from each other; a null id counts as
    larger than every other.
    """
    keyed = _keyed(docs, id_column, text_column)
    # Exact copies of an earlier text lose all their windows; only first copies are searched.
    copies = _copies(keyed)
    copied = key_bitmap(copies)
    doubtful = (keyed.mapInArrow(_split(copied, True), keyed.schema)
                .join(copies.withColumn("copy", F.lit(True)), "document", "left"))
    again = written(doubtful.where("copy is null").select(*keyed.columns), "uncopied")
    texts = (keyed.withColumn("checked", F.lit(False))
             .unionByName(again.withColumn("checked", F.lit(True))))
    first_copies = _split(copied, False)

    places = written(_repeated(texts, first_copies, size).groupBy("document")
                     .agg(F.sort_array(F.collect_set("place")).alias("places")), "repeated-windows")
    touched = key_bitmap(places.select("document"))

    def cut(batches):
        hasher = WordHasher(byte_classes())
        for batch in portions(batches):
            data, _ = text_bytes(batch["text"])
            listed = batch["places"] if "places" in batch.schema.names else None
            copy = "copy" in batch.schema.names
            counts, removed, kept = [], [], []
            for words in hasher.words(batch["text"]):
                for row in range(len(words.edges) - 1):
                    low, high = words.edges[row], words.edges[row + 1]
                    begins, ends = words.starts[low:high], words.ends[low:high]
                    if copy and high - low >= size:
                        begins, ends = begins[:0], ends[:0]
                    elif listed is not None and listed[words.first + row].is_valid:
                        covered = np.zeros(high - low + 1, np.int64)
                        starts = listed[words.first + row].values.to_numpy()
                        covered[starts] += 1
                        covered[starts + size] -= 1
                        stay = np.cumsum(covered[:-1]) == 0
                        begins, ends = begins[stay], ends[stay]
                    counts.append(int(high - low))
                    removed.append(int(high - low - len(begins)))
                    kept.append(_joined(data, begins, ends))
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(counts, pa.int64()), pa.array(removed, pa.int64()),
                 pa.array(kept, pa.binary()).cast(pa.string())],
                names=["doc_id", "n_words", "n_removed", "kept"])

    result = "doc_id long, n_words long, n_removed long, kept string"
    rest = texts.select("doc_id", "document", "text", "checked")
    untouched, affected = _split(touched, False), _split(touched, True)

    def uncut(batches):
        # a checked row passes the first split whatever the bitmap says, but not the second
        return cut(untouched(batch.drop_columns(["checked"]) for batch in first_copies(batches)))

    def uncertain(batches):
        for batch in affected(batch.drop_columns(["checked"]) for batch in first_copies(batches)):
            yield batch

    return (rest.mapInArrow(uncut, result)
            .unionByName(rest.mapInArrow(uncertain, "doc_id long, document long, text string")
                         .join(places, "document", "left").select("doc_id", "text", "places")
                         .mapInArrow(cut, result))
            .unionByName(doubtful.where("copy").select("doc_id", "text", "copy").mapInArrow(cut, result)))


def _joined(data: np.ndarray, begins: np.ndarray, ends: np.ndarray) -> bytes:
    """The given byte ranges joined by single spaces."""
    if not len(begins):
        return b""
    # between neighbours that one byte separates, the text needs no cut
    apart = np.flatnonzero(begins[1:] != ends[:-1] + 1) + 1
    firsts, lasts = begins[np.append(0, apart)], ends[np.append(apart - 1, len(ends) - 1)]
    raw = b" ".join([data[a:b].tobytes() for a, b in zip(firsts, lasts)])
    return raw.translate(_BLANKS)


_BLANKS = bytes(32 if value in b"\t\n\x0b\x0c\r" else value for value in range(256))

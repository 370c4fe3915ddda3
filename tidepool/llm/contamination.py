"""Find passages of a benchmark in a corpus.

All windows of the benchmark's questions and answers go into one
Aho-Corasick automaton over normalised text; every document is scanned once,
and hits are mapped back to character offsets of the original text.

Normalised text is the sequence of words joined by single spaces.  Words are
runs of ASCII letters and digits and of all non-ASCII characters, with A-Z
lower-cased.  A window is ``size`` consecutive words of an item; an item of
fewer words, but not none, is one window.
"""

from __future__ import annotations

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tidepool.llm.folders import written
from tidepool.llm.wordhash import byte_classes, map_texts, portions

SIZE = 13
# Bytes of benchmark text in one automaton.  A longer benchmark is scanned for
# in several passes, each with its own automaton of at most this size.
BLOCK_BYTES = 4_000_000
# A document is contaminated when this share of its words (percent) is hit.
PERCENT = 5
_SPANS = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))
_CLASSES = byte_classes(lower=True, alphanumeric=True)
_NORMAL = bytes(int(value) or 32 for value in _CLASSES)


def normalised(text: str | None) -> str:
    """The words joined by single spaces, a UTF-8 byte per character."""
    return b" ".join((text or "").encode().translate(_NORMAL).split()).decode("latin-1")


def _windows(text: str, size: int) -> set[str]:
    words = text.split(" ") if text else []
    return {" ".join(words[i:i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()


def automaton(items: list[tuple[int, str]], size: int) -> ahocorasick.Automaton:
    """One automaton over the windows of all items; a match gives its length, words and items."""
    found: dict[str, set[int]] = {}
    for item, text in items:
        for window in _windows(normalised(text), size):
            found.setdefault(window, set()).add(item)
    machine = ahocorasick.Automaton()
    for window, ids in found.items():
        machine.add_word(f" {window} ", (len(window), window.count(" ") + 1, tuple(ids)))
    if found:
        machine.make_automaton()
    return machine


def _block_filters(benchmark: DataFrame, id_column: str, text_column: str, limit: int):
    """The items in blocks of about half of ``limit`` bytes."""
    items = benchmark.select(F.col(id_column).cast("long").alias("item"), F.col(text_column).alias("text")) \
        .where("item is not null and text is not null")
    parts = max(1, -(-(items.agg(F.sum(F.octet_length("text"))).first()[0] or 0) * 2 // limit))
    for part in range(parts):
        yield items.where(F.pmod(F.xxhash64("item", "text"), F.lit(parts)) == part)


def _find(line: str, machine: ahocorasick.Automaton) -> tuple[list[list[int]], set[int]]:
    """Word ranges of all windows that occur in a normalised text, and their items."""
    if not line or not len(machine):
        return [], set()
    found = list(machine.iter(f" {line} "))
    if not found:
        return [], set()
    blanks = np.flatnonzero(np.frombuffer(line.encode("latin-1"), np.uint8) == 32)
    # a match ends on the blank after its last word
    starts = np.searchsorted(blanks, [end - 1 - length for end, (length, _, _) in found])
    ranges = [[int(start), int(start) + words] for start, (_, (_, words, _)) in zip(starts, found)]
    return ranges, {item for _, (_, _, ids) in found for item in ids}


def _merged(ranges: list[list[int]]) -> list[list[int]]:
    """Overlapping and touching ranges as one."""
    out: list[list[int]] = []
    for first, last in sorted(ranges):
        if out and first <= out[-1][1]:
            out[-1][1] = max(out[-1][1], last)
        else:
            out.append([first, last])
    return out


def _offsets(text: str, ranges: list[list[int]]) -> list[dict[str, int]]:
    """Character offsets of word ranges in the original text."""
    data = np.frombuffer(text.encode(), np.uint8)
    inside = np.concatenate([[False], _CLASSES[data] != 0, [False]])
    starts = np.flatnonzero(inside[1:] & ~inside[:-1])
    ends = np.flatnonzero(inside[:-1] & ~inside[1:])
    characters = np.append(0, np.cumsum((data & 0xC0) != 0x80))
    return [{"start": int(characters[starts[first]]), "end": int(characters[ends[last - 1]])}
            for first, last in ranges]


def benchmark_hits(docs: DataFrame, benchmark: DataFrame, size: int = SIZE,
                   id_column: str = "doc_id", text_column: str = "text",
                   item_column: str = "item_id", item_text_column: str = "text",
                   block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Benchmark passages in every document.

    Returns one row per input row: ``doc_id``, ``n_words``, ``n_hit`` (words
    inside any occurrence of a window), ``spans`` (start and end character
    offsets in the original text, end exclusive, neighbours merged) and
    ``item_ids`` of the items found, sorted as strings.  A null text has no
    words.  Items without an id or words are never found; an id that several
    items carry counts once.
    """
    hits = _hits(docs, F.col(id_column).cast("long"), benchmark, size, text_column, item_column,
                 item_text_column, block_bytes)
    return hits.withColumnRenamed("carried", "doc_id")


def without_contaminated(docs: DataFrame, benchmark: DataFrame, size: int = SIZE, percent: int = PERCENT,
                         text_column: str = "text", item_column: str = "item_id",
                         item_text_column: str = "text", block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """The rows of ``docs`` that are not contaminated, with their columns as they are."""
    hits = _hits(docs, F.struct(*(F.col(f"`{name}`") for name in docs.columns)), benchmark, size, text_column,
                 item_column, item_text_column, block_bytes)
    return contaminated(hits, percent).where("not contaminated").select("carried.*")


def _hits(docs: DataFrame, carried: F.Column, benchmark: DataFrame, size: int, text_column: str,
          item_column: str, item_text_column: str, block_bytes: int) -> DataFrame:
    """What is found in every text, beside a column that is passed on."""
    spark = docs.sparkSession
    found = docs.select(carried.alias("carried"), F.col(text_column).alias("text"),
                        F.lit(None).cast("array<array<int>>").alias("ranges"),
                        F.lit(None).cast("array<long>").alias("item_ids"))
    blocks = list(_block_filters(benchmark, item_column, item_text_column, block_bytes))
    for items in blocks[:-1]:
        found = written(map_texts(found, _scanner(_sent(spark, items), size, last=False), found.schema),
                        "benchmark-scan")
    schema = StructType([found.schema["carried"], *StructType.fromDDL(
        "n_words long, n_hit long, spans array<struct<start:int,end:int>>, item_ids array<long>")])
    return map_texts(found, _scanner(_sent(spark, blocks[-1]), size, last=True), schema)


def _sent(spark, items: DataFrame):
    """One block of the benchmark, sent to every executor."""
    return spark.sparkContext.broadcast([(row.item, row.text) for row in items.collect()])


def _scanner(block, size: int, last: bool):
    """Scans batches for one block of items and adds what earlier blocks found."""
    def scan(batches):
        machine = automaton(block.value, size)
        for batch in portions(batches):
            counts, all_ranges, all_items = [], [], []
            for text, ranges, items in zip(batch["text"], batch["ranges"], batch["item_ids"]):
                line = normalised(text.as_py())
                more, ids = _find(line, machine)
                counts.append(line.count(" ") + 1 if line else 0)
                all_ranges.append(_merged(more + (ranges.as_py() or [])))
                all_items.append(sorted(ids | set(items.as_py() or []), key=str))
            if last:
                yield pa.RecordBatch.from_arrays(
                    [batch["carried"], pa.array(counts, pa.int64()),
                     pa.array([sum(b - a for a, b in ranges) for ranges in all_ranges], pa.int64()),
                     pa.array([_offsets(text.as_py(), ranges) if ranges else []
                               for text, ranges in zip(batch["text"], all_ranges)], _SPANS),
                     pa.array(all_items, pa.list_(pa.int64()))],
                    names=["carried", "n_words", "n_hit", "spans", "item_ids"])
            else:
                yield pa.RecordBatch.from_arrays(
                    [batch["carried"], batch["text"], pa.array(all_ranges, pa.list_(pa.list_(pa.int32()))),
                     pa.array(all_items, pa.list_(pa.int64()))],
                    names=["carried", "text", "ranges", "item_ids"])
    return scan


def contaminated(hits: DataFrame, percent: int = PERCENT) -> DataFrame:
    """Add ``contaminated``: whether at least ``percent`` of a document's words are hit."""
    return hits.withColumn("contaminated", (F.col("n_hit") > 0)
                           & (100 * F.col("n_hit") >= percent * F.col("n_words")))

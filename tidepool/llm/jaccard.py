"""Near-duplicate texts: groups linked by the Jaccard similarity of word n-grams.

Two documents link when their sets of distinct ``size``-word shingles have a
Jaccard similarity of ``percent`` / 100 or more.  Think of a sparse 0/1
matrix with a row per document and a column per shingle: the product with
its transpose holds every pair's overlap.  The join computes just those
blocks of the product that can hold a link, and bounds derived from set
sizes keep the rest away:

* equal sets are one row, whatever the number of copies;
* a set of ``a`` shingles needs an overlap of at least ``percent * a / 100``
  with any partner, so a row with fewer repeated columns links with nothing;
* of the repeated columns, taken from the rarest on, only so many are needed
  that two linked rows must share one; rows that share such a column form a
  family, and only rows of one family are multiplied;
* a family larger than a block is cut into blocks, and each pair of blocks is
  multiplied on its own.

In a block, overlap counts accumulate per row against those rows, not linked
yet, that share one of its rarest columns.  Only a spanning tree of the links
leaves the task, never all pairs.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidepool.llm.components import components
from tidepool.llm.folders import written
from tidepool.llm.repeats import is_repeated, repeated_keys
from tidepool.llm.wordhash import WordHasher, byte_classes, map_texts, mix, portions, whole_windows, windows

SIZE = 5
PERCENT = 80
# Shingles in one block of the product; a pair of blocks is in memory at once.
BLOCK = 2_000_000


def _sets(column, hasher: WordHasher, size: int):
    """For each part of a column: first row, shingles of each row, counts per row.

    A text of fewer than ``size`` words has its whole word sequence as its
    only shingle.  The shingles of a row are distinct and ascending.
    """
    for words in hasher.words(column):
        _, counts = whole_windows(words.edges, size)
        grams = windows(words.hashes, size)
        sets = []
        for row, count in enumerate(counts.tolist()):
            low, high = words.edges[row], words.edges[row + 1]
            if count:
                sets.append(np.unique(grams[low:low + count]))
            elif high > low:
                sets.append(windows(words.hashes[low:high], int(high - low), seed=100 + int(high - low)))
            else:
                sets.append(grams[:0])
        yield words.first, sets


def _sketch_keys(size: int):
    hasher = None

    def keys(batch):
        nonlocal hasher
        hasher = hasher or WordHasher(byte_classes(lower=True))
        for _, sets in _sets(batch["text"], hasher, size):
            yield np.repeat(np.arange(len(sets)), [len(s) for s in sets]), np.concatenate(sets)
    return keys


def shingle_sets(docs: DataFrame, size: int = SIZE, percent: int = PERCENT,
                 id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per document: ``doc_id, document, n_shingles, high, low, shingles``.

    ``document`` is a hash of the row's id and text.
    ``high, low`` identify the set.  ``shingles`` is null where too few
    shingles can occur in another document for any link.
    """
    texts = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text"),
                        F.xxhash64(F.col(id_column).cast("long"), F.col(text_column)).alias("document"))
    sketch = repeated_keys(texts.select("text"), _sketch_keys(size), bits=28, depth=1)

    def describe(batches):
        hasher = WordHasher(byte_classes(lower=True))
        for batch in portions(batches):
            ids, documents = batch["doc_id"], batch["document"]
            for first, sets in _sets(batch["text"], hasher, size):
                counts = np.array([len(s) for s in sets])
                flat = np.concatenate(sets)
                edges = np.append(0, np.cumsum(counts))
                high, low = (_totals(mix(flat ^ np.uint64(salt)), edges) for salt in (0, 0x5DEECE66D))
                repeats = np.append(0, np.cumsum(is_repeated(sketch.value, flat)))[edges]
                enough = (100 * np.diff(repeats) >= percent * counts) & (counts > 1)
                keep = np.repeat(enough, counts)
                lists = pa.ListArray.from_arrays(
                    pa.array(np.append(0, np.cumsum(counts * enough)).astype(np.int32)),
                    pa.array(flat[keep].view(np.int64)), mask=pa.array(~enough))
                yield pa.RecordBatch.from_arrays(
                    [ids.slice(first, len(sets)), documents.slice(first, len(sets)), pa.array(counts, pa.int64()),
                     pa.array(high.view(np.int64)), pa.array(low.view(np.int64)), lists],
                    names=["doc_id", "document", "n_shingles", "high", "low", "shingles"])

    return map_texts(
        texts, describe, "doc_id long, document long, n_shingles long, high long, low long, shingles array<long>")


def _totals(values: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """Sum of each slice, modulo 2**64."""
    total = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values, out=total[1:])
    return total[edges[1:]] - total[edges[:-1]]


def _slices(begins: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The places of several slices, one after another."""
    return np.repeat(begins - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())


def spanning_links(sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Links (by position) that connect whatever the full product connects.

    Columns are numbered from rare to frequent.  Linked rows share one of
    the first few columns of both, so lists of the rows that begin with a
    column give the partners worth counting, and a column that all rows
    have gives none.  Rows are taken breadth first, and those already reached
    leave the lists when they have been met in vain often enough.
    """
    sizes = np.array([len(s) for s in sets])
    begins = np.cumsum(sizes) - sizes
    _, columns, often = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    number = np.empty(len(often), np.int64)
    number[np.argsort(often, kind="stable")] = np.arange(len(often))
    rows = np.repeat(np.arange(len(sets)), sizes)
    order = np.lexsort((number[columns], rows))
    columns = number[columns][order]
    first = sizes - -(-percent * sizes // 100) + 1  # how many columns a link must begin with
    leading = np.arange(len(columns)) - begins[rows] < first[rows]

    def listed() -> tuple[np.ndarray, np.ndarray]:
        """Rows not yet reached by leading column, and where each column's list begins."""
        kept = leading & ~reached[rows]
        by_column = np.argsort(columns[kept], kind="stable")
        return rows[kept][by_column], np.searchsorted(columns[kept][by_column], np.arange(len(often) + 1))

    reached, marks = np.zeros(len(sets), bool), np.zeros(len(often), np.int64)
    holders, lists = listed()
    links: list[tuple[int, int]] = []
    wasted = 0
    for start in range(len(sets)):
        queue = [] if reached[start] else [start]
        reached[start] = True
        while queue:
            row = queue.pop()
            own = columns[begins[row]:begins[row] + sizes[row]]
            low = lists[own[:first[row]]]
            met = holders[_slices(low, lists[own[:first[row]] + 1] - low)]
            new = np.unique(met[~reached[met]])
            wasted += len(met) - len(new)
            if len(new):
                marks[own] = 1
                overlap = np.add.reduceat(marks[columns[_slices(begins[new], sizes[new])]], np.cumsum(sizes[new]) - sizes[new])
                marks[own] = 0
                near = new[100 * overlap >= percent * (sizes[row] + sizes[new] - overlap)].tolist()
                reached[near] = True
                links.extend((row, other) for other in near)
                queue.extend(near)
            if wasted > len(columns):
                (holders, lists), wasted = listed(), 0
    return links


def near_duplicates(docs: DataFrame, size: int = SIZE, percent: int = PERCENT,
                    id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``doc_id, document, n_shingles, component_id`` for every row of ``docs``.

    ``component_id`` is the smallest document id that links lead to, the
    row's own included.  Words are lower-cased (A-Z) runs of anything but
    ASCII white space.  Documents without words, and null texts, have an
    empty set and link with nothing.  Rows with equal sets link, also when
    they repeat an id.  A row with a null id gets the component of its
    equals, or null if all of it has null ids.
    """
    sets = written(shingle_sets(docs, size, percent, id_column, text_column), "shingle-sets")
    full = sets.where("n_shingles > 0")
    # Equal sets are one row of the matrix, whatever the number of copies.
    matrix = written(full.where("shingles is not null")
                     .dropDuplicates(["high", "low"])
                     .select(F.col("high").alias("row"), "n_shingles", "shingles"), "shingle-rows")

    entries = matrix.select("row", "n_shingles", F.explode("shingles").alias("shingle"))
    often = entries.groupBy("shingle").agg(F.count("*").alias("often")).where("often > 1")
    # Columns that only this row has come first in the order from rare to
    # frequent.  A row may miss at most n - least of its columns in a partner, so
    # linked rows share one of the first n - least + 1; what follows the columns
    # of its own among those is posted.  The smaller row of a pair may miss fewer
    # columns, so the first one they share is even among its first n - close + 1.
    least = F.ceil(F.col("n_shingles") * percent / 100).cast("int")
    close = F.ceil(F.col("n_shingles") * 2 * percent / (100 + percent)).cast("int")
    posted = (entries.join(often, "shingle").groupBy("row", "n_shingles")
              .agg(F.sort_array(F.collect_list(F.struct("often", "shingle"))).alias("found"))
              .where(F.size("found") >= least)
              .select("row", "n_shingles", (F.size("found") - close).alias("early"),
                      F.posexplode(F.slice("found", F.lit(1), F.size("found") - least + 1)).alias("place", "entry"))
              .select("row", "n_shingles", F.col("entry.shingle").alias("shingle"),
                      (F.col("place") <= F.col("early")).alias("early")))
    posted = written(posted, "shingle-columns")
    # a column brings rows together only if it is an early one of a row no larger than they are
    meeting = (posted.where("early").groupBy("shingle").agg(F.min(F.struct("n_shingles", "row")).alias("smallest"))
               .select("shingle", F.col("smallest.n_shingles").alias("least_size"), F.col("smallest.row").alias("least")))
    posted = posted.join(meeting, "shingle").where("n_shingles >= least_size")
    families = components(posted.select("row", "least"))
    families = families.unionAll(families.select(F.col("component").alias("node"), "component").distinct())

    links = _block_links(matrix.join(families, matrix["row"] == families["node"])
                         .select("row", "n_shingles", "shingles", F.col("component").alias("family")),
                         percent)
    groups = components(links)
    groups = groups.unionAll(groups.select(F.col("component").alias("node"), "component").distinct())
    smallest = full.groupBy("high", "low").agg(F.min("doc_id").alias("smallest"))
    linked = smallest.join(groups, F.col("high") == F.col("node")).drop("node")
    heads = linked.groupBy("component").agg(F.min("smallest").alias("head"))
    named = (smallest.join(linked.join(heads, "component").select("high", "low", "head"),
                           ["high", "low"], "left")
             .select("high", "low", F.coalesce("head", "smallest").alias("component_id")))
    return (sets.join(named, ["high", "low"], "left")
            .select("doc_id", "document", "n_shingles",
                    F.when(F.col("n_shingles") > 0, F.col("component_id"))
                    .otherwise(F.col("doc_id")).alias("component_id")))


def without_near_duplicates(docs: DataFrame, size: int = SIZE, percent: int = PERCENT,
                            id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row of every group of near duplicates: the one with the smallest id.

    Columns stay as they are.  Documents without words are no duplicates of
    each other, but of rows that agree in id and text one stays.
    """
    groups = near_duplicates(docs, size, percent, id_column, text_column)
    # a group is named by its smallest id, or by the row itself where it links with nothing
    group = F.when((F.col("n_shingles") == 0) | F.col("component_id").isNull(), F.col("document"))
    kept = written(groups.groupBy("component_id", group.alias("alone"))
                   .agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "document")).alias("first"))
                   .select(F.col("first.document").alias("_document")).distinct()
                   .join(groups.groupBy(F.col("document").alias("_document")).agg(F.count("*").alias("_rows")),
                         "_document"), "kept-documents")
    keyed = docs.withColumn("_document", F.xxhash64(F.col(id_column).cast("long"), F.col(text_column)))
    once = keyed.join(kept.where("_rows = 1"), "_document", "left_semi")
    more = keyed.join(kept.where("_rows > 1"), "_document", "left_semi").dropDuplicates(["_document"])
    return once.unionByName(more).select(*(F.col(f"`{name}`") for name in docs.columns))


def _block_links(matrix: DataFrame, percent: int) -> DataFrame:
    """Links within families, one pair of blocks at a time."""
    sizes = matrix.groupBy("family").agg(
        F.ceil(F.sum("n_shingles") / BLOCK).cast("int").alias("blocks"), F.count("*").alias("members"))
    placed = (matrix.join(sizes.where("members > 1"), "family")
              .withColumn("block", F.pmod(F.xxhash64("row"), F.col("blocks")).cast("int"))
              .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
              .withColumn("unit", F.xxhash64("family", F.least("block", "other"),
                                             F.greatest("block", "other"))))

    def multiply(batches):
        unit, rows, sets = None, [], []
        for batch in batches:
            for key, row, shingles in zip(batch["unit"].to_pylist(), batch["row"].to_pylist(),
                                          batch["shingles"]):
                if key != unit:
                    yield from _as_rows(rows, sets, percent)
                    unit, rows, sets = key, [], []
                rows.append(row)
                sets.append(shingles.values.to_numpy())
        yield from _as_rows(rows, sets, percent)

    return (placed.select("unit", "row", "shingles").repartition("unit").sortWithinPartitions("unit")
            .mapInArrow(multiply, "first long, second long"))


def _as_rows(rows: list[int], sets: list[np.ndarray], percent: int):
    links = spanning_links(sets, percent) if len(sets) > 1 else []
    if links:
        yield pa.RecordBatch.from_arrays([pa.array([rows[a] for a, _ in links], pa.int64()),
                                          pa.array([rows[b] for _, b in links], pa.int64())],
                                         names=["first", "second"])

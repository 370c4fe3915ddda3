"""Which keys occur in more than one document: a count-min sketch.

Every task sketches its documents; the partition sketches travel as sorted
cell lists (two bytes a key) and are added up cell range by cell range in
parallel.  What remains for later passes is one bit per cell: "at least two
documents".  An estimate is never too low, so a key that two documents share
is always reported; a key of one document is reported only when other keys
fill all its cells.

The merged bits have a fixed size, ``depth * 2**bits / 8`` bytes (32 MB by
default), whatever the input, which is what makes them safe to broadcast.
When far more keys than cells are counted the estimates loosen, so later
exact steps get more to do, but they lose nothing.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.broadcast import Broadcast
from pyspark.sql import DataFrame

from tidepool.llm.wordhash import map_texts, mix, portions

BITS = 27
# Cells that one task gathers before it passes them on.
FLUSH = 2_000_000
_RANGE = 16  # log2 of the cells in one range
_SCHEMA = pa.schema([("part", pa.int32()), ("cells", pa.binary())])


def cells(keys: np.ndarray, row: int, bits: int) -> np.ndarray:
    """The cell of each key in one row of the sketch."""
    return (mix(keys + np.uint64(row * 0x632BE59BD9B4E019 % 2**64))
            >> np.uint64(64 - bits)).astype(np.uint32)


def repeated_keys(df: DataFrame,
                  keys: Callable[[pa.RecordBatch], Iterator[tuple[np.ndarray, np.ndarray]]],
                  bits: int = BITS, depth: int = 2) -> Broadcast:
    """Sketch the keys of all rows of ``df``; the bits :func:`is_repeated` reads.

    ``keys`` yields, for parts of a batch, the document index within the part
    and the 64-bit key of every occurrence.  Several occurrences in one
    document count once.
    """
    ranges = 1 << (bits - _RANGE)

    def sketch(batches):
        held: list[list[np.ndarray]] = [[] for _ in range(depth)]

        def flush():
            for row, parts in enumerate(held):
                found = np.sort(np.concatenate(parts)) if parts else np.empty(0, np.uint32)
                parts.clear()
                edges = np.searchsorted(found, np.arange(ranges + 1, dtype=np.uint64) << np.uint64(_RANGE))
                full = np.flatnonzero(np.diff(edges))
                if not len(full):
                    continue
                offsets = np.append(edges[full], edges[full[-1] + 1]).astype(np.int32) * 2
                payload = (found & np.uint32(0xFFFF)).astype(np.uint16)
                yield pa.RecordBatch.from_arrays([
                    pa.array((full + row * ranges).astype(np.int32)),
                    pa.Array.from_buffers(pa.binary(), len(full),
                                          [None, pa.py_buffer(offsets), pa.py_buffer(payload)])],
                    schema=_SCHEMA)

        size = 0
        for batch in portions(batches):
            for document, key in keys(batch):
                for row in range(depth):
                    packed = (document.astype(np.uint64) << np.uint64(32)) | cells(key, row, bits)
                    held[row].append(np.unique(packed).astype(np.uint32))
                size += len(key)
                if size >= FLUSH:
                    yield from flush()
                    size = 0
        yield from flush()

    def merge(batches):
        once: dict[int, np.ndarray] = {}
        twice: dict[int, np.ndarray] = {}
        for batch in batches:
            for part, found in zip(batch["part"].to_pylist(), batch["cells"]):
                offsets = np.frombuffer(found.as_buffer(), np.uint16)
                if part not in once:
                    once[part] = np.zeros(1 << _RANGE, bool)
                    twice[part] = np.zeros(1 << _RANGE, bool)
                seen = once[part]
                twice[part][offsets[seen[offsets]]] = True
                twice[part][offsets[1:][offsets[1:] == offsets[:-1]]] = True
                seen[offsets] = True
        full = [part for part, flags in twice.items() if flags.any()]
        yield pa.RecordBatch.from_arrays([
            pa.array(full, pa.int32()),
            pa.array([np.packbits(twice[part]).tobytes() for part in full], pa.binary())],
            schema=_SCHEMA)

    spark = df.sparkSession
    merged = (map_texts(df, sketch, "part int, cells binary").repartition("part")
              .mapInArrow(merge, "part int, cells binary"))
    bitmap = np.zeros((depth * ranges, (1 << _RANGE) // 8), np.uint8)
    for part, found in merged.collect():  # at most one row of 8 KB per cell range
        bitmap[part] = np.frombuffer(found, np.uint8)
    return spark.sparkContext.broadcast(bitmap.reshape(depth, -1))


def is_repeated(bitmap: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """For each key whether at least two documents may hold it."""
    depth, size = bitmap.shape
    bits = size.bit_length() + 2
    found = np.ones(len(keys), bool)
    for row in range(depth):
        cell = cells(keys, row, bits)
        found &= (bitmap[row][cell >> 3] >> (7 - (cell & 7)).astype(np.uint8)) & 1 == 1
    return found

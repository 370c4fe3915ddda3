"""Words of UTF-8 texts and their hashes, computed on whole Arrow columns.

Texts stay in Arrow's byte buffers: one table lookup turns every byte into a
word byte or a separator, and word hashes come from one cumulative sum over
the buffer.  No Python object is made per word.  Equal words have equal
64-bit hashes in every task and on every machine.
"""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

# Bytes of rows that Spark and a Python worker exchange at once, each holding copies of them.
BATCH_BYTES = 4 * 1024 * 1024
_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
# Bytes handled at once; bounds the temporary arrays (about 40 bytes a byte).
CHUNK_BYTES = 400_000
_SPACES = b" \t\n\x0b\x0c\r"


def byte_classes(lower: bool = False, alphanumeric: bool = False) -> np.ndarray:
    """For each byte value the byte it counts as, 0 for separators.

    Words are runs of anything but ASCII white space, or with
    ``alphanumeric`` of ASCII letters, digits and non-ASCII characters.
    ``lower`` maps A-Z to a-z.
    """
    table = np.arange(256, dtype=np.uint8)
    # byte 0 is a word character outside alphanumeric words; 0xFF never occurs in UTF-8
    table[0] = 0xFF
    if alphanumeric:
        for value in range(128):
            if not chr(value).isalnum():
                table[value] = 0
    table[list(_SPACES)] = 0
    if lower:
        table[65:91] = np.arange(97, 123)
    return table


def mix(values: np.ndarray) -> np.ndarray:
    """A bijective 64-bit scrambler (xor-shift and multiply)."""
    out = values.astype(np.uint64, copy=True)
    out ^= out >> np.uint64(33)
    out *= np.uint64(0xFF51AFD7ED558CCD)
    out ^= out >> np.uint64(33)
    out *= np.uint64(0xC4CEB9FE1A85EC53)
    out ^= out >> np.uint64(33)
    return out


def text_bytes(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string column and the len + 1 row boundaries; null is empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if column.null_count:
        column = column.fill_null("")
    wide = pa.types.is_large_string(column.type)
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, np.int64 if wide else np.int32)
    bounds = bounds[column.offset:column.offset + len(column) + 1].astype(np.int64)
    return np.frombuffer(data or b"", np.uint8), bounds


def map_texts(df: DataFrame, run: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
              schema: StructType | str) -> DataFrame:
    """``df.mapInArrow(run, schema)`` in batches of limited size, however long the texts are.

    Spark limits batches by a session setting, which stays as it is if the session has its own.
    """
    conf = df.sparkSession.conf
    if _BATCH_SETTING not in conf.getAll:
        conf.set(_BATCH_SETTING, str(BATCH_BYTES))
    return df.mapInArrow(run, schema)


def portions(batches: Iterable[pa.RecordBatch], rows: int = 1000) -> Iterator[pa.RecordBatch]:
    """The batches in slices of ``rows`` rows, which keeps copies of them small."""
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)
        release_memory()


def release_memory() -> None:
    """Give freed memory back to the system: worker processes live on between tasks."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
    if trim:
        trim(0)


@dataclass
class Words:
    """Words of the rows ``first`` .. ``first + len(counts) - 1`` of a batch.

    ``starts`` and ``ends`` are byte positions in the column's buffer;
    ``edges[i]:edges[i + 1]`` are the words of row ``first + i``.
    """
    first: int
    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    edges: np.ndarray

    @property
    def rows(self) -> np.ndarray:
        """For each word the index of its row, counted from ``first``."""
        return np.repeat(np.arange(len(self.edges) - 1), np.diff(self.edges))


class WordHasher:
    """Splits string columns into hashed words, part by part."""

    def __init__(self, classes: np.ndarray):
        rng = np.random.Generator(np.random.PCG64(20_240_601))
        values = rng.integers(1, 2**63, 256, dtype=np.uint64)
        self.classes = classes
        self.values = np.where(classes == 0, np.uint64(0), values[classes])
        self.base = np.uint64(0x9E3779B97F4A7C13)  # odd, so it has an inverse
        self.inverse = np.uint64(pow(int(self.base), -1, 2**64))
        self._grow(CHUNK_BYTES)

    def _grow(self, size: int) -> None:
        powers = np.empty((2, size + 1), np.uint64)
        powers[:, 0] = 1
        powers[0, 1:] = self.base
        powers[1, 1:] = self.inverse
        np.multiply.accumulate(powers, axis=1, out=powers)
        self.powers, self.inverses = powers

    def words(self, column) -> Iterator[Words]:
        """Words of all rows, in chunks of whole rows."""
        data, bounds = text_bytes(column)
        row, rows = 0, len(bounds) - 1
        while row < rows:
            last = max(row + 1, int(np.searchsorted(bounds, bounds[row] + CHUNK_BYTES, "right")) - 1)
            yield self._chunk(data, bounds[row:last + 1], row)
            row = last

    def _chunk(self, data: np.ndarray, bounds: np.ndarray, first: int) -> Words:
        low, high = int(bounds[0]), int(bounds[-1])
        part = data[low:high]
        if len(part) > len(self.powers) - 1:
            self._grow(len(part))
        inside = np.zeros(len(part) + 2, bool)
        inside[1:-1] = self.classes[part] != 0
        opens = inside[1:-1] & ~inside[:-2]
        closes = inside[1:-1] & ~inside[2:]
        cuts = bounds[1:-1] - low  # a word never runs from one row into the next
        cuts = cuts[(cuts > 0) & (cuts < len(part))]
        opens[cuts] = inside[cuts + 1]
        closes[cuts - 1] = inside[cuts]
        starts = np.flatnonzero(opens)
        ends = np.flatnonzero(closes) + 1
        total = np.zeros(len(part) + 1, np.uint64)
        np.cumsum(self.values[part] * self.powers[:len(part)], out=total[1:])
        hashes = mix((total[ends] - total[starts]) * self.inverses[starts])
        edges = np.searchsorted(starts, bounds - low)
        return Words(first, starts + low, ends + low, hashes, edges)


def windows(hashes: np.ndarray, size: int, seed: int = 1) -> np.ndarray:
    """Hash of ``size`` consecutive values from each position that has them."""
    count = max(0, len(hashes) - size + 1)
    out = np.zeros(count, np.uint64)
    if count:
        factors = np.random.Generator(np.random.PCG64(seed)).integers(
            1, 2**63, size, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
        for place, factor in enumerate(factors):
            out += hashes[place:place + count] * factor
    return mix(out)


def whole_windows(edges: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Start positions of windows inside one row, and the window count per row."""
    counts = np.maximum(np.diff(edges) - size + 1, 0)
    shift = np.repeat(edges[:-1] - (np.cumsum(counts) - counts), counts)
    return np.arange(counts.sum()) + shift, counts

"""Sets of 64-bit keys as bitmaps of a fixed size, to split a scan by membership.

A key that was added is always found.  Others may be found too, the more of
them the fuller the bitmap, so what is found needs an exact look; what is not
found needs none.  The size does not depend on the number of keys.
"""

from __future__ import annotations

import numpy as np
from pyspark.broadcast import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SIZE = 2**26
_BUCKET = 32_768  # bits in one bitmap of Spark's bitmap functions


def key_bitmap(keys: DataFrame) -> Broadcast:
    """The bitmap (8 MB) of the one column of ``keys``."""
    cell = F.pmod(F.col(keys.columns[0]), F.lit(SIZE))
    parts = (keys.select(cell.alias("cell")).groupBy(F.bitmap_bucket_number("cell").alias("bucket"))
             .agg(F.bitmap_construct_agg(F.bitmap_bit_position("cell")).alias("bits")))
    bitmap = np.zeros((SIZE // _BUCKET + 2, _BUCKET // 8), np.uint8)
    for bucket, bits in parts.collect():  # 4 KB each, one for every 32,768 cells at most
        bitmap[bucket] = np.frombuffer(bits, np.uint8)
    return keys.sparkSession.sparkContext.broadcast(bitmap)


def may_hold(bitmap: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """For each key whether it may have been added."""
    cell = keys % SIZE
    # Spark numbers buckets from 1 for positive values, and value 0 is in bucket 0
    bucket = np.where(cell > 0, 1 + (cell - 1) // _BUCKET, 0)
    place = np.where(cell > 0, (cell - 1) % _BUCKET, 0)
    return (bitmap[bucket, place // 8] >> (place % 8).astype(np.uint8)) & 1 == 1

"""Shuffle a dataset into shards: a two-pass external shuffle.

The first pass scatters all rows into buckets that fit in a task's memory,
uniformly, by a seeded hash of each row's content; copies of a very frequent
row are numbered and scattered by their number too.  The second pass shuffles
every bucket by itself (Fisher-Yates) and writes it.  One bucket after
another, the rows then stand in a random order, and cutting that order into
equal runs gives the shards.  Shard sizes differ by one row at most.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidepool.llm.folders import new_folder, written

SHARDS = 16
# Text bytes a bucket holds on average.
BUCKET_BYTES = 16_000_000
# What a row takes besides its text.
_ROW_BYTES = 64


def write_shards(docs: DataFrame, shards: int = SHARDS, seed: int = 1, path: str | None = None,
                 id_column: str = "doc_id", text_column: str = "text",
                 bucket_bytes: int = BUCKET_BYTES) -> DataFrame:
    """Write ``docs`` in random order to ``path``/shard=N and return what was written.

    All columns are kept; ``shard`` and ``slot`` (the row's place in its
    shard, from 0 without gaps) are added, replacing columns of those names.
    The same rows, seed and bucket count give the same order.  Null ids and
    texts are rows like others, and repeated rows stay repeated.  ``path``
    defaults to a new folder in the session's shared folder.
    """
    spark = docs.sparkSession
    docs = docs.drop("shard", "slot")
    size = F.coalesce(F.octet_length(text_column), F.lit(0)) + _ROW_BYTES
    total = docs.agg(F.sum(size)).first()[0] or 0
    buckets = max(1, math.ceil(total / bucket_bytes))
    key = F.xxhash64(F.lit(seed), F.col(id_column), F.crc32(F.col(text_column).cast("binary")))
    scattered = _scattered(docs.withColumn("_key", key), size, buckets, bucket_bytes)
    # Rows of all buckets before each one; a number per bucket.
    counts = np.zeros(buckets + 1, np.int64)
    for row in scattered.groupBy("_bucket").count().collect():
        counts[row["_bucket"] + 1] = row["count"]
    before = np.cumsum(counts)
    cuts = np.array([int(before[-1]) * shard // shards for shard in range(shards + 1)], np.int64)
    schema = docs.withColumn("shard", F.lit(0)).withColumn("slot", F.lit(0).cast("long")).schema

    def shuffle(batches):
        held = [batch for batch in batches if batch.num_rows]
        if not held:
            return
        bucket = held[0]["_bucket"][0].as_py()
        table = pa.Table.from_batches(held)
        # rows arrive in any order, so shuffle from an order that depends on content
        order = fisher_yates(np.argsort(table["_key"].to_numpy(), kind="stable"), seed + bucket)
        table = table.drop_columns(["_key", "_bucket"])
        place = before[bucket] + np.arange(len(order))
        shard = np.searchsorted(cuts, place, "right") - 1
        table = table.take(pa.array(order))
        table = table.append_column("shard", pa.array(shard.astype(np.int32)))
        yield from table.append_column("slot", pa.array(place - cuts[shard])).to_batches(10_000)

    path = path or new_folder(spark, "shards")
    (scattered.repartitionById(buckets, F.col("_bucket")).mapInArrow(shuffle, schema)
     .sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(path))
    return spark.read.schema(schema).parquet(path)


def _scattered(keyed: DataFrame, size: F.Column, buckets: int, bucket_bytes: int) -> DataFrame:
    """Add ``_bucket``, by the key; copies that would fill a quarter of a bucket are spread over all."""
    own = F.pmod("_key", F.lit(buckets)).cast("int")
    frequent = [tuple(row) for row in keyed.groupBy("_key").agg(F.sum(size).alias("size"))
                .where(F.col("size") > bucket_bytes / 4).select("_key").collect()]  # four per bucket at most
    if buckets == 1 or not frequent:
        return keyed.withColumn("_bucket", own)
    listed = F.broadcast(keyed.sparkSession.createDataFrame(frequent, "_key long"))
    # Written once, so that every later scan finds the same numbers.
    copies = written(keyed.join(listed, "_key", "left_semi").withColumn("_place", F.monotonically_increasing_id())
                     .withColumn("_task", F.shiftright("_place", 33)), "copies")
    # Numbers run from 1 for each key, whichever tasks read the copies.
    earlier = Window.partitionBy("_key").orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)
    before = (copies.groupBy("_key", "_task").count()
              .select("_key", "_task", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("_before")))
    number = F.col("_before") + F.row_number().over(Window.partitionBy("_key", "_task").orderBy("_place"))
    spread = (copies.join(F.broadcast(before), ["_key", "_task"]).withColumn("_number", number)
              .withColumn("_bucket", F.pmod(F.xxhash64("_key", "_number"), F.lit(buckets)).cast("int"))
              .drop("_task", "_place", "_before", "_number"))
    rest = keyed.join(listed, "_key", "left_anti").withColumn("_bucket", own)
    names = [f"`{name}`" for name in (*keyed.columns, "_bucket")]
    return rest.select(*names).unionByName(spread.select(*names))


def fisher_yates(items: np.ndarray, seed: int) -> np.ndarray:
    """``items`` in a random order, each order equally likely."""
    draw = np.random.Generator(np.random.PCG64(seed))
    out = items.tolist()
    picks = draw.integers(0, np.arange(1, len(out) + 1)).tolist()  # a partner at or below each place
    for place in range(len(out) - 1, 0, -1):
        other = picks[place]
        out[place], out[other] = out[other], out[place]
    return np.array(out, np.int64)

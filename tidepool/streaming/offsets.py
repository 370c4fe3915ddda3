"""Records of a topic once each, however often and however late they come again.

Spark's own de-duplication remembers every record id.  Offsets of a partition
are nearly consecutive, so here they are remembered as ranges: a handful per
partition, after any number of records.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidepool.operators.ordered import materialize
from tidepool.operators.sessions import merge_spans, spans
from tidepool.sources.kafka import distinct_records
from tidepool.streaming.state import state_before, write_state

_PARTITION = ["topic", "partition"]


def unseen(records: DataFrame, seen: DataFrame | None) -> DataFrame:
    """The distinct records whose offsets lie in none of the ranges ``seen``."""
    if seen is None:
        return distinct_records(records)
    # most records are new and lie behind all ranges, so few are compared with each of them
    last = seen.groupBy(*_PARTITION).agg(F.max("last_ms").alias("_last"))
    known = records.join(last, _PARTITION, "left")
    later = F.col("_last").isNull() | (F.col("offset") > F.col("_last"))
    ranges = seen.select(*[F.col(name).alias(f"_{name}") for name in _PARTITION], "first_ms", "last_ms")
    among = known.where(~later).join(
        ranges, (F.col("topic") == F.col("_topic")) & (F.col("partition") == F.col("_partition"))
        & F.col("offset").between(F.col("first_ms"), F.col("last_ms")), "left_anti")
    return distinct_records(known.where(later).unionByName(among).drop("_last"))


def take_once(batch: DataFrame, batch_id: int, state_root: str,
              decode: Callable[[DataFrame], DataFrame] = lambda records: records) -> DataFrame:
    """The records of a micro-batch that no earlier one had; remembers them under ``state_root``.

    They are kept as ``decode`` returns them, so several outputs can use what
    was decoded once.  It must keep every record and its id."""
    seen = state_before(batch.sparkSession, state_root, batch_id)
    new = materialize(decode(unseen(batch, seen)))
    ranges = spans(new, _PARTITION, "offset", 1, {})
    write_state(merge_spans(ranges if seen is None else ranges.unionByName(seen), _PARTITION, 1, {}), state_root, batch_id)
    return new

"""Tables that keep one state per key and take in changes batch by batch.

The rows are cut into a fixed number of parts by a hash of their key.  A batch
reads and writes again only the parts that its keys fall into.  A small
catalogue says which batch wrote the current version of each part.  It is
written last and in one step, so readers see a batch entirely or not at all.

Batches are numbered 0, 1, 2, ...  A batch that runs again, because it failed
or because its stream was restarted, starts from what the batch before it left
and writes the same parts once more, so nothing is lost or applied twice.
"""

from __future__ import annotations

import json
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.operators.ordered import materialize
from tidepool.sinks.storage import Storage

PART = "_part"
_KEPT_BATCHES = 2  # how long a replaced version stays, for readers that have begun with it


class KeyedTable:
    """A table of ``root`` whose rows stay together by the value of ``by``.

    ``by`` is the key, or what keys that change together have in common,
    such as the hour of a window: later batches then leave old hours alone.
    ``parts`` is chosen when the table is made: enough that one part is
    comfortable for a task.  Versions that a later batch replaced are
    removed once two more batches are in, if this object wrote them; what
    earlier runs left behind stays and is listed by :meth:`outdated`.
    """

    def __init__(self, spark: SparkSession, root: str, by: str, parts: int = 32):
        self.spark, self.by, self.parts = spark, by, parts
        self.storage = Storage(spark, root)
        self._written: set[str] = set()
        self._replaced: list[tuple[int, str]] = []

    def _batches(self) -> list[int]:
        return sorted(int(name) for name in self.storage.files("catalogue") if name.isdigit())

    def _versions(self, batch: int) -> dict[int, int]:
        """Which batch wrote each part, as of ``batch``."""
        if batch < 0:
            return {}
        found = json.loads(self.storage.read(f"catalogue/{batch}"))
        if found["parts"] != self.parts:
            raise ValueError(f"{self.storage.root} has {found['parts']} parts, not {self.parts}")
        return {int(part): wrote for part, wrote in found["versions"].items()}

    def _folder(self, part: int, batch: int) -> str:
        return f"rows/batch={batch}/{PART}={part}"

    def _rows(self, versions: dict[int, int]) -> DataFrame | None:
        """The rows of the given versions of parts; None without any."""
        folders = [f"{self.storage.root}/{self._folder(*version)}" for version in versions.items()]
        return self.spark.read.parquet(*folders) if folders else None

    def last_batch(self) -> int:
        """The newest batch that is complete, -1 for a new table."""
        return max(self._batches(), default=-1)

    def read(self) -> DataFrame | None:
        """The current rows; None before the first row was written."""
        return self._rows(self._versions(self.last_batch()))

    def rewritten(self, batch: int) -> DataFrame | None:
        """The rows of the parts that the newest batch, ``batch``, wrote; None if it wrote none."""
        return self._rows({part: wrote for part, wrote in self._versions(batch).items() if wrote == batch})

    def merge(self, batch: int, changes: DataFrame,
              combine: Callable[[DataFrame, DataFrame | None], DataFrame]) -> list[int]:
        """Take in ``changes`` as number ``batch``; returns the parts that were written again.

        ``combine`` gets the changes and the stored rows of the parts they
        fall into (None if there are none yet) and returns what these parts
        hold from now on.  It must keep rows with other values of ``by`` as they are.
        """
        if batch in self._batches():
            return []  # complete, though its stream didn't get to know
        before = self._versions(batch - 1)
        part = F.pmod(F.xxhash64(F.expr(self.by)), F.lit(self.parts)).cast("int")
        changes = materialize(changes)
        touched = sorted(row[0] for row in changes.select(part).distinct().collect())
        written = []
        if touched:
            stored = self._rows({number: before[number] for number in touched if number in before})
            (combine(changes, stored).withColumn(PART, part).repartition(len(touched), PART)
             .write.partitionBy(PART).mode("overwrite").parquet(f"{self.storage.root}/rows/batch={batch}"))
            written = [int(name.partition("=")[2]) for name in self.storage.folders(f"rows/batch={batch}")]
        self._written.update(self._folder(number, batch) for number in written)
        # a part of which nothing is left has no version
        versions = {number: wrote for number, wrote in before.items() if number not in touched}
        versions.update(dict.fromkeys(written, batch))
        self.storage.write(f"catalogue/{batch}", json.dumps({"parts": self.parts, "versions": versions}))
        self._replaced += [(batch, self._folder(number, before[number])) for number in touched if number in before]
        self._remove_replaced(batch)
        return touched

    def _remove_replaced(self, batch: int) -> None:
        for replaced, folder in self._replaced:
            if replaced <= batch - _KEPT_BATCHES and folder in self._written:
                self.storage.delete(folder)
        self._replaced = [entry for entry in self._replaced if entry[0] > batch - _KEPT_BATCHES]

    def outdated(self) -> list[str]:
        """Folders of replaced versions that are still there."""
        current = {self._folder(*version) for version in self._versions(self.last_batch()).items()}
        found = {f"rows/{batch}/{part}" for batch in self.storage.folders("rows")
                 for part in self.storage.folders(f"rows/{batch}")}
        return sorted(f"{self.storage.root}/{folder}" for folder in found - current)


def merge_stream(stream: DataFrame, take_in: Callable[[DataFrame, int], None], checkpoint: str,
                 trigger: dict | None = None):
    """Start a query that hands every micro-batch with its number to ``take_in``."""
    return (stream.writeStream.foreachBatch(take_in).option("checkpointLocation", checkpoint)
            .trigger(**(trigger or {"availableNow": True})).start())

"""Hourly folders that take in a stream and merge its small files.

Every folder is named after its UTC hour, ``yyyy-MM-dd--HH``, and holds plain
data files.  A small catalogue beside them lists the files that count.  It is
replaced in one step, both when a micro-batch adds files and when small files
have been merged, so readers get the old files or the new ones, never both.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.sinks.storage import Storage

BUCKET = "bucket"
LARGEST_FILE = 128 * 1024 * 1024
_CATALOGUE = "_files"  # names that begin so are no data to Spark


class HourlyFolders:
    """The hourly folders below ``root``, with ``parquet`` or ``text`` files of up to ``largest_file`` bytes."""

    def __init__(self, spark: SparkSession, root: str, file_format: str = "parquet", largest_file: int = LARGEST_FILE):
        self.spark, self.format, self.largest_file = spark, file_format, largest_file
        self.storage = Storage(spark, root)
        self._written: set[str] = set()
        self._replaced: set[str] = set()

    def hours(self) -> list[str]:
        """The names of all folders."""
        return sorted(name for name in self.storage.folders() if not name.startswith("_"))

    def _catalogue(self, hour: str) -> tuple[int, dict]:
        """Version and content of a folder's list of files."""
        versions = [int(name) for name in self.storage.files(f"{hour}/{_CATALOGUE}") if name.isdigit()]
        if not versions:
            return -1, {"batch": -1, "files": {}}
        return max(versions), json.loads(self.storage.read(f"{hour}/{_CATALOGUE}/{max(versions)}"))

    def _replace(self, hour: str, version: int, batch: int, files: dict[str, int]) -> None:
        name = f"{hour}/{_CATALOGUE}/{version + 1}"
        self.storage.write(name, json.dumps({"batch": batch, "files": files}))
        self._written.add(name)
        if version >= 0:
            self._replaced.add(f"{hour}/{_CATALOGUE}/{version}")

    def _take_over(self, folder: str, hour: str, prefix: str) -> dict[str, int]:
        """Move finished files into an hour's folder; returns their names and sizes."""
        moved = {}
        for name, size in self.storage.files(folder).items():
            if name.startswith("part-"):
                self.storage.move(f"{folder}/{name}", f"{hour}/{prefix}-{name}")
                self._written.add(f"{hour}/{prefix}-{name}")
                moved[f"{prefix}-{name}"] = size
        return moved

    def append(self, batch: int, rows: DataFrame) -> None:
        """Add ``rows`` to the folders named in their column ``bucket``, as micro-batch number ``batch``.

        A micro-batch that runs again adds nothing to folders that have it.
        """
        incoming = f"_incoming/batch={batch}"
        rows.write.partitionBy(BUCKET).mode("overwrite").format(self.format).save(f"{self.storage.root}/{incoming}")
        for folder in self.storage.folders(incoming):
            hour = folder.partition("=")[2]
            version, known = self._catalogue(hour)
            if known["batch"] < batch:
                added = self._take_over(f"{incoming}/{folder}", hour, f"batch-{batch}")
                self._replace(hour, version, batch, known["files"] | added)

    def merge(self) -> list[str]:
        """Merge small files folder by folder; returns the folders that changed.

        Neighbouring files are joined as long as they fit into one file of
        the largest size.  All folders are read and written by one job.
        """
        groups, known = [], {hour: self._catalogue(hour) for hour in self.hours()}
        for hour, (_, listed) in known.items():
            size, own = 0, []
            for name, length in [*sorted(listed["files"].items()), ("", self.largest_file + 1)]:
                if size + length > self.largest_file:
                    if len(own) > 1:
                        groups.append((hour, own))
                    size, own = 0, []
                size, own = size + length, [*own, name]
        if not groups:
            return []
        place = self.spark.createDataFrame(
            [(f"{hour}/{name}", number) for number, (hour, names) in enumerate(groups) for name in names],
            "file string, number int")
        paths = [f"{self.storage.root}/{hour}/{name}" for hour, names in groups for name in names]
        version = max(number for number, _ in known.values()) + 1
        merging = f"_incoming/merge={version}"
        (self._load(paths).withColumn("file", F.substring_index("_metadata.file_path", "/", -2))
         .join(place, "file").drop("file").repartitionById(len(groups), "number")
         .write.partitionBy("number").mode("overwrite").format(self.format).save(f"{self.storage.root}/{merging}"))
        changed: dict[str, dict[str, int]] = {}
        for number, (hour, names) in enumerate(groups):
            files = changed.setdefault(hour, dict(known[hour][1]["files"]))
            for name in names:
                del files[name]
                self._replaced.add(f"{hour}/{name}")
            files.update(self._take_over(f"{merging}/number={number}", hour, f"merged-{known[hour][0] + 1}-{number}"))
        for hour, files in changed.items():
            self._replace(hour, known[hour][0], known[hour][1]["batch"], files)
        return sorted(changed)

    def remove_replaced(self) -> None:
        """Delete the files that merging has replaced, once nobody reads them any more.

        Files that another run has written stay; no reader of this class
        looks at them.
        """
        for name in self._replaced & self._written:
            self.storage.delete(name)
        self._replaced -= self._written

    def _load(self, paths: list[str]) -> DataFrame:
        return self.spark.read.format(self.format).load(paths)

    def read(self, hours: list[str] | None = None) -> DataFrame:
        """The rows of all hours, or of those given, with their ``bucket`` and the name of their ``file``."""
        paths = [f"{self.storage.root}/{hour}/{name}" for hour in (self.hours() if hours is None else hours)
                 for name in self._catalogue(hour)[1]["files"]]
        if not paths:
            raise FileNotFoundError(f"no files in the hourly folders of {self.storage.root}")
        folder = F.substring_index(F.substring_index("_metadata.file_path", "/", -2), "/", 1)
        return self._load(paths).select("*", folder.alias(BUCKET),
                                        F.col("_metadata.file_name").alias("file"))

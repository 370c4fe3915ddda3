"""Folders of any file system that Spark can write to, through Spark's own connection to it."""

from __future__ import annotations

from pyspark.sql import SparkSession


class Storage:
    """Whole-file operations below ``root``, with names relative to it."""

    def __init__(self, spark: SparkSession, root: str):
        self.jvm = spark.sparkContext._jvm
        self.root = root.rstrip("/")
        self.system = self._path("").getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())

    def _path(self, name: str):
        return self.jvm.org.apache.hadoop.fs.Path(f"{self.root}/{name}" if name else self.root)

    def files(self, folder: str = "") -> dict[str, int]:
        """Names and sizes of the files directly in a folder; none if there is no such folder."""
        path = self._path(folder)
        if not self.system.exists(path):
            return {}
        return {found.getPath().getName(): found.getLen() for found in self.system.listStatus(path) if found.isFile()}

    def folders(self, folder: str = "") -> list[str]:
        path = self._path(folder)
        if not self.system.exists(path):
            return []
        return [found.getPath().getName() for found in self.system.listStatus(path) if found.isDirectory()]

    def move(self, source: str, target: str) -> None:
        """Move a file; fails where the target exists."""
        path = self._path(target)
        self.system.mkdirs(path.getParent())
        if not self.system.rename(self._path(source), path):
            raise OSError(f"can't move {source} to {target} in {self.root}")

    def write(self, name: str, text: str) -> None:
        """Write a small file that readers see whole or not at all; fails where it exists."""
        hidden = f".{name.replace('/', '-')}.unfinished"
        out = self.system.create(self._path(hidden), True)
        try:
            out.write(bytearray(text.encode()))
        finally:
            out.close()
        self.move(hidden, name)

    def read(self, name: str) -> str:
        source = self.system.open(self._path(name))
        try:
            return bytes(source.readAllBytes()).decode()
        finally:
            source.close()

    def delete(self, name: str) -> None:
        self.system.delete(self._path(name), True)

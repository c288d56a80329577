"""Tables that are replaced as a whole, version by version, and are never seen half written.

Each version is a Parquet folder of its own. It counts only once Spark has marked it as
complete, so readers get the version before it while it is written. A write that failed is
written again under the same number. Everything goes through Hadoop's file system, so the folder may lie in any store.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


class VersionedTable:
    """Versions 0, 1, ... of a table below one folder; two writers must not share it."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder.rstrip("/")
        self._written: list[int] = []

    def _path(self, version: int) -> str:
        return f"{self.folder}/version={version}"

    def _files(self):
        path = self.spark._jvm.org.apache.hadoop.fs.Path(self.folder)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration())

    def versions(self) -> list[int]:
        """Complete versions in order."""
        marks = self._files().globStatus(self.spark._jvm.org.apache.hadoop.fs.Path(f"{self.folder}/version=*/_SUCCESS"))
        return sorted(int(mark.getPath().getParent().getName().split("=")[1]) for mark in marks or [])

    def read(self, before: int | None = None) -> DataFrame | None:
        """The newest version, or the newest one before a number; None if there is none."""
        found = [v for v in self.versions() if before is None or v < before]
        return self.spark.read.parquet(self._path(found[-1])) if found else None

    def write(self, rows: DataFrame, version: int | None = None) -> int:
        """Write a version, by default the next one, and remove those this object wrote that readers no longer need.

        ``rows`` may come from an earlier version. The version before stays for readers that still have it open.
        """
        number = version if version is not None else max(self.versions(), default=-1) + 1
        rows.write.mode("overwrite").parquet(self._path(number))
        self._written.append(number)
        while len(self._written) > 2:
            self._files().delete(self.spark._jvm.org.apache.hadoop.fs.Path(self._path(self._written.pop(0))), True)
        return number

"""Tables that are replaced as a whole, so that readers always see one whole version.

A version is a folder of its own.  It counts from the moment when Spark marks it
as complete, and is never changed afterwards: a write that breaks off leaves the
last version in place.  Older versions stay for readers that still use them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


class VersionedTable:
    """The Parquet table at ``root``, written version by version."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root

    def _folder(self, version: int) -> str:
        return f"{self.root}/version={version}"

    def versions(self) -> list[int]:
        """Numbers of the complete versions, ascending."""
        return [n for n, complete in self._present() if complete]

    def _present(self) -> list[tuple[int, bool]]:
        path_of = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path
        root = path_of(self.root)
        fs = root.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        if not fs.exists(root):
            return []
        names = [st.getPath().getName() for st in fs.listStatus(root) if st.isDirectory()]
        return sorted((int(n.removeprefix("version=")), fs.exists(path_of(f"{self.root}/{n}/_SUCCESS")))
                      for n in names if n.startswith("version="))

    def current(self) -> DataFrame | None:
        """The last complete version; None before the first one."""
        versions = self.versions()
        return self.spark.read.parquet(self._folder(versions[-1])) if versions else None

    def replace(self, rows: DataFrame, version: int | None = None) -> int:
        """Write ``rows`` as the next version, or as a given later one; they may come from the current one."""
        present = self._present()
        version = (present[-1][0] + 1 if present else 1) if version is None else version
        if (version, True) in present:
            return version
        rows.write.mode("overwrite").option("partitionOverwriteMode", "static").parquet(self._folder(version))
        return version

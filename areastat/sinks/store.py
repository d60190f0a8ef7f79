"""A folder of tables, each a series of immutable Parquet snapshots.

Writing a table creates the next numbered snapshot folder; readers take the
newest snapshot whose write committed (Spark's ``_SUCCESS`` marker). A
snapshot is therefore visible completely or not at all, a failed or killed
job leaves the previous snapshot in place, and a job may read a table and
write its next snapshot in the same plan. Old snapshots are kept.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_SNAPSHOT = re.compile(r"^v(\d{9})$")


class TableStore:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        jvm = spark.sparkContext._jvm
        self._Path = jvm.org.apache.hadoop.fs.Path
        self._fs = self._Path(self.root).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())

    def table_folder(self, name: str) -> str:
        return f"{self.root}/{name}"

    def snapshots(self, name: str) -> list[int]:
        """Numbers of the committed snapshots of ``name``, oldest first."""
        folder = self._Path(self.table_folder(name))
        if not self._fs.exists(folder):
            return []
        found = []
        for status in self._fs.listStatus(folder):
            match = _SNAPSHOT.match(status.getPath().getName())
            if match and status.isDirectory() and self._fs.exists(
                    self._Path(status.getPath(), "_SUCCESS")):
                found.append(int(match.group(1)))
        return sorted(found)

    def snapshot_path(self, name: str, number: int) -> str:
        return f"{self.table_folder(name)}/v{number:09d}"

    def current_path(self, name: str) -> str | None:
        found = self.snapshots(name)
        return self.snapshot_path(name, found[-1]) if found else None

    def exists(self, name: str) -> bool:
        return self.current_path(name) is not None

    def read(self, name: str, schema: T.StructType | None = None,
             snapshot: int | None = None) -> DataFrame:
        """The newest committed snapshot (or a given one); an empty frame of
        ``schema`` when the table has none."""
        path = self.snapshot_path(name, snapshot) if snapshot is not None else self.current_path(name)
        if path is None:
            if schema is None:
                raise FileNotFoundError(f"table {name} has no committed snapshot in {self.root}")
            return self.spark.createDataFrame([], schema)
        reader = self.spark.read
        if schema is not None:
            reader = reader.schema(schema)
        df = reader.parquet(path)
        return df.select(schema.fieldNames()) if schema is not None else df

    def write(self, name: str, df: DataFrame, partition_by: list[str] | None = None) -> DataFrame:
        """Write ``df`` as the next snapshot of ``name`` and return it read back."""
        found = self.snapshots(name)
        number = (found[-1] + 1) if found else 1
        path = self.snapshot_path(name, number)
        while self._fs.exists(self._Path(path)):  # a folder left by a failed write
            number += 1
            path = self.snapshot_path(name, number)
        writer = df.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(path)
        return self.spark.read.schema(df.schema).parquet(path).select(df.columns)

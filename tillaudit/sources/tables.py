"""Where the audit's input tables live.

A ``TableSet`` maps table names to Parquet locations under one root, so a job can be
pointed at a warehouse folder, an object-store prefix or a test folder alike.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession


@dataclass(frozen=True)
class TableSet:
    root: str

    def path(self, name: str) -> str:
        return f"{self.root.rstrip('/')}/{name}.parquet"

    def read(self, spark: SparkSession, name: str) -> DataFrame:
        return spark.read.parquet(self.path(name))

    def stream_location(self, spark: SparkSession, name: str) -> tuple[str, str | None]:
        """Folder and file filter to stream a table's files from: the table's own folder
        when it is one, else the root with a filter on the table's file name."""
        jvm = spark.sparkContext._jvm
        hpath = jvm.org.apache.hadoop.fs.Path(self.path(name))
        fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        if fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory():
            return self.path(name), None
        return self.root.rstrip("/"), f"{name}.parquet"

    def exists(self, spark: SparkSession, name: str) -> bool:
        jvm = spark.sparkContext._jvm
        hpath = jvm.org.apache.hadoop.fs.Path(self.path(name))
        fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        return bool(fs.exists(hpath))


"""Intermediate tables in the folder that all executors share."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, functions as F

from yearlens.session import work_root


class Scratch:
    """Writes intermediate results as Parquet, so that lost executors cost no lineage.

    Each instance owns one new folder below the session's checkpoint folder and deletes
    only tables that it wrote there itself.
    """

    def __init__(self, spark: SparkSession, name: str):
        self.spark = spark
        self.folder = f"{work_root(spark)}/{name}-{uuid.uuid4().hex}"
        self.written: set[str] = set()

    def save(self, frame: DataFrame, name: str) -> DataFrame:
        """Write a frame once and return it as read back."""
        path = f"{self.folder}/{name}"
        frame.write.parquet(path)
        self.written.add(name)
        return self.spark.read.schema(frame.schema).parquet(path)

    def drop(self, *names: str) -> None:
        """Delete tables of this instance that nothing reads any more."""
        for name in names:
            if name in self.written:
                path = self.spark._jvm.org.apache.hadoop.fs.Path(f"{self.folder}/{name}")
                path.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(path, True)
                self.written.discard(name)


def broadcast_when_small(saved: DataFrame, max_rows: int = 1_000_000) -> DataFrame:
    """Hint a broadcast for a saved table of few, narrow rows; larger ones are shuffled."""
    return F.broadcast(saved) if saved.count() <= max_rows else saved

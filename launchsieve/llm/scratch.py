"""Intermediate tables in the cluster's shared folder."""

from __future__ import annotations

import gc

from pyspark.sql import DataFrame, SparkSession

from launchsieve.sources.store import run_folder


class Scratch:
    """One run's folder for intermediate tables.

    Tables are Parquet under the folder that ``spark.checkpoint.dir`` names, so
    every executor can read them, a lost executor costs only a re-read, and
    lineage ends there. ``drop`` deletes a table this run wrote once nothing
    reads it any more.
    """

    def __init__(self, spark: SparkSession, job: str):
        self.spark = spark
        self.root = run_folder(spark, job)
        self._made: set[str] = set()

    def store(self, df: DataFrame, name: str) -> DataFrame:
        path = f"{self.root}/{name}"
        df.write.parquet(path, compression="zstd")
        self._made.add(name)
        return self.spark.read.schema(df.schema).parquet(path)

    def drop(self, *names: str) -> None:
        jvm = self.spark.sparkContext._jvm
        for name in names:
            if name in self._made:
                path = jvm.org.apache.hadoop.fs.Path(f"{self.root}/{name}")
                path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)
                self._made.remove(name)

    def free_shuffles(self) -> None:
        """Let Spark delete the shuffle files of finished steps now, not when the driver next collects garbage."""
        gc.collect()
        self.spark.sparkContext._jvm.System.gc()

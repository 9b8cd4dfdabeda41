"""A keyed occurrence snapshot kept as an append-only log of merged batches.

Merging appends a batch under its own ``batch`` partition (overwritten if the same batch is
merged again, so a replay after a failure adds nothing); reading reduces the log to each
record's latest version with a partially aggregated ``max_by``. Merging the same rows
twice, or in another order, gives the same current table. ``compact`` rewrites the log as
one batch when it grows long.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.occurrences import current_versions
from ..sources.io import table_exists


class SnapshotLog:
    def __init__(self, spark: SparkSession, path: str, key: str = "gbifID"):
        self.spark = spark
        self.path = path
        self.key = key

    def merge(self, rows: DataFrame, batch_id: str | int) -> None:
        (
            rows.withColumn("batch", F.lit(str(batch_id)))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("batch")
            .parquet(self.path)
        )

    def log(self) -> DataFrame:
        return self.spark.read.parquet(self.path).drop("batch")

    def current(self) -> DataFrame:
        """One row per key: the latest lastInterpreted, ties by the latest fetched_at."""
        if not table_exists(self.spark, self.path):
            raise FileNotFoundError(self.path)
        return current_versions(self.log())

    def compact(self, target: str) -> "SnapshotLog":
        """Write the current rows as a single batch of a new log at ``target``."""
        out = SnapshotLog(self.spark, target, self.key)
        out.merge(self.current(), "compacted")
        return out

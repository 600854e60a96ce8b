"""Checkpoint intermediate DataFrames to shared storage so that they survive executor loss."""

from __future__ import annotations

from typing import Self

from pyspark.sql import DataFrame, SparkSession

from rackrank.sources.files import HadoopPath, ManagedFolder
from rackrank.sources.scratch import get_shared_folder

SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


class CheckpointWorkspace:
    """A new folder below `spark.checkpoint.dir`. Used in a `with` block, it is removed when the block ends."""

    def __init__(self, spark: SparkSession, prefix: str):
        self._spark = spark
        self._folder = ManagedFolder(
            HadoopPath(spark, get_shared_folder(spark)), prefix
        )

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_: object) -> None:
        self._folder.remove()

    def store(self, name: str, rows: DataFrame) -> DataFrame:
        """Write `rows` as Parquet and read them back. The write's shuffle files are cleaned up immediately."""
        path = str(ManagedFolder(self._folder, name))
        conf = self._spark.conf
        cleanup_was_disabled = conf.get(SHUFFLE_CLEANUP_KEY) == "false"
        conf.set(SHUFFLE_CLEANUP_KEY, "true")
        try:
            rows.write.parquet(path)
        finally:
            if cleanup_was_disabled:
                conf.set(SHUFFLE_CLEANUP_KEY, "false")
        return self._spark.read.schema(rows.schema).parquet(path)


def materialize_result(name: str, rows: DataFrame) -> DataFrame:
    """Checkpoint rows that must stay readable after an operator returns, because its result depends on them."""
    return CheckpointWorkspace(rows.sparkSession, name).store("rows", rows)

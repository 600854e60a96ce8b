"""Persist intermediate results on shared storage so that they survive executor loss."""

from __future__ import annotations

import atexit
import logging
import shutil
import tempfile
import threading
from collections.abc import Iterator
from contextlib import contextmanager
from typing import Any
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession

from rackrank.errors import JobError
from rackrank.sources.files import HadoopPath, ManagedFolder
from rackrank.sources.measures import ObservedFrame

logger = logging.getLogger(__name__)

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_shared_folder_lock = threading.Lock()


def get_shared_folder(spark: SparkSession) -> str:
    """This application's own folder below `spark.checkpoint.dir`.

    Only a local session may leave the setting out; it then gets a temporary folder, removed when Python exits.
    """
    sc = spark.sparkContext
    with _shared_folder_lock:
        configured_dir = spark.conf.get(SHARED_FOLDER_SETTING, None)
        checkpoint_dir = sc.getCheckpointDir()
        if configured_dir:
            if not (checkpoint_dir or "").startswith(
                f"{HadoopPath(spark, configured_dir)}/"
            ):
                sc.setCheckpointDir(configured_dir)
        elif checkpoint_dir is None:
            if not sc.master.startswith("local"):
                raise JobError(
                    f"Set {SHARED_FOLDER_SETTING} to a folder that every executor can reach."
                )
            temp_dir = tempfile.mkdtemp(prefix="rackrank-")
            atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
            sc.setCheckpointDir(temp_dir)
        return sc.getCheckpointDir()


def new_scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Return a unique path in the shared folder."""
    return f"{get_shared_folder(spark)}/{purpose}-{uuid4().hex[:12]}"


def resolve_model_folder(spark: SparkSession, name: str, path: str | None) -> str:
    """Log and return the model output path: `path` if given, otherwise a new scratch folder."""
    path = path or new_scratch_folder(spark, name)
    logger.info("The %s model goes to %s", name, path)
    return path


def materialize(frame: DataFrame) -> DataFrame:
    """Materialize a DataFrame to a reliable checkpoint, truncating its lineage."""
    get_shared_folder(frame.sparkSession)
    return frame.checkpoint()


def materialize_with_metrics(
    frame: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize a DataFrame and compute aggregate metrics in the same pass."""
    observed = ObservedFrame(frame, metrics)
    materialized_df = materialize(observed.rows)
    return materialized_df, observed.values(lambda: materialized_df)


@contextmanager
def staged(frame: DataFrame) -> Iterator[DataFrame]:
    """Stage a DataFrame as temporary Parquet so that each action in the block scans only the data it needs."""
    spark = frame.sparkSession
    staging_dir = ManagedFolder(HadoopPath(spark, get_shared_folder(spark)), "staged")
    try:
        frame.write.parquet(str(staging_dir))
        yield spark.read.schema(frame.schema).parquet(str(staging_dir))
    finally:
        staging_dir.remove()

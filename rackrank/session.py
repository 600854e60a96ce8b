"""SparkSession configuration and concurrent execution of independent steps within a session."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

RECOMMENDED_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.sql.parquet.compression.codec": "zstd",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}
# Unix sockets start short Python tasks faster than TCP. Local only: cluster paths may exceed the socket path limit.
LOCAL_SETTINGS = {
    "spark.python.unix.domain.socket.enabled": str(os.name == "posix").lower()
}
BATCH_ROWS_SETTING = "spark.sql.execution.arrow.maxRecordsPerBatch"
BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
UNLIMITED_BATCH_BYTES = str(2**31 - 1)


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Return a session with the recommended settings. Results do not depend on any of them."""
    builder = SparkSession.builder.appName("rackrank")
    if master:
        builder = builder.master(master).config(
            map=LOCAL_SETTINGS if master.partition("[")[0] == "local" else {}
        )
    return builder.config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    ).getOrCreate()


@contextmanager
def batches_by_rows(spark: SparkSession) -> Iterator[None]:
    """Temporarily limit the session's Arrow batches by row count only. Intended for narrow, fixed-size rows.

    Enforcing a byte limit makes Spark recompute the batch size after every row. An explicitly set limit is preserved.
    """
    if (
        spark.conf.get(BATCH_BYTES_SETTING, None) is not None
        or int(spark.conf.get(BATCH_ROWS_SETTING)) <= 0
    ):
        yield
        return
    spark.conf.set(BATCH_BYTES_SETTING, UNLIMITED_BATCH_BYTES)
    try:
        yield
    finally:
        spark.conf.unset(BATCH_BYTES_SETTING)


def run_concurrently(spark: SparkSession, *steps: Callable[[], Any]) -> list[Any]:
    """Run independent steps concurrently and return their results in input order.

    This lets Spark schedule one step's tasks on the slots that another leaves idle between stages.
    """
    with ThreadPoolExecutor(max_workers=len(steps)) as pool:
        futures = [
            pool.submit(copy_context().run, _inherit_job_group(spark, step))
            for step in steps
        ]
        return [future.result() for future in futures]


def _inherit_job_group(
    spark: SparkSession, step: Callable[[], Any]
) -> Callable[[], Any]:
    """Wrap a step to inherit the caller's job group so that cancellation propagates. Requires pinned thread mode."""
    decorator = inheritable_thread_target(spark)
    return decorator(step) if callable(decorator) else step

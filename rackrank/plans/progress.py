"""Checkpoint multi-stage jobs so they can resume after an interruption."""

from __future__ import annotations

import logging
import threading
from collections.abc import Callable
from typing import Any

from pyspark.sql import SparkSession

from rackrank.sources.store import Store

logger = logging.getLogger(__name__)

Report = dict[str, Any]


class JobProgress:
    """Persisted reports of a job's completed stages, reset whenever the `inputs` fingerprint changes.

    A stage interrupted after publishing but before its report is recorded runs again, so stages must be
    idempotent.
    """

    def __init__(self, spark: SparkSession, path: str, inputs: str):
        self._store = Store(spark, path)
        self._recording = threading.Lock()
        metadata = self._store.latest().notes
        self._reports: dict[str, Report] = (
            metadata["stages"] if metadata.get("inputs") == inputs else {}
        )
        if metadata.get("inputs") != inputs:
            with self._store.commit() as commit:
                commit.notes.update(inputs=inputs, stages={})

    def finished(self, stage: str) -> bool:
        """Return whether a report has been recorded for the stage."""
        return stage in self._reports

    def once(self, stage: str, stage_fn: Callable[[], Report]) -> Report:
        """Return the recorded report if the stage has already completed; otherwise run it."""
        if self.finished(stage):
            logger.info("Stage %s is already finished", stage)
            return self._reports[stage]
        return self.run(stage, stage_fn)

    def run(self, stage: str, stage_fn: Callable[[], Report]) -> Report:
        """Run a stage, even if it has already completed, and record its report."""
        report = stage_fn()
        logger.info("Stage %s: %s", stage, report)
        with self._recording, self._store.commit() as commit:
            self._reports[stage] = report
            commit.notes["stages"] = self._reports
        return report

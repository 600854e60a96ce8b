"""Collect aggregate metrics while a DataFrame is written, without a second pass."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from queue import Empty, SimpleQueue
from threading import Thread
from typing import Any

from pyspark.sql import Column, DataFrame, Observation

PATIENCE_SECONDS = 60


class ObservedFrame:
    """A DataFrame wrapper that collects named aggregate metrics during the first action on `rows`."""

    def __init__(self, frame: DataFrame, metrics: Mapping[str, Column]):
        self._aggregates = [metric.alias(name) for name, metric in metrics.items()]
        self._observation = Observation()
        self.rows = frame.observe(self._observation, *self._aggregates)

    def values(self, read_output: Callable[[], DataFrame]) -> dict[str, Any]:
        """Return the observed metrics after the action has completed.

        Metrics arrive as a listener event, which a busy application may drop. To avoid blocking
        indefinitely, they are recomputed from `read_output()` after a timeout.
        """
        result_queue = SimpleQueue()
        Thread(
            target=lambda: result_queue.put(self._observation.get), daemon=True
        ).start()
        try:
            return result_queue.get(timeout=PATIENCE_SECONDS)
        except Empty:
            return read_output().agg(*self._aggregates).first().asDict()

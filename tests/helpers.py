"""Helpers for comparing Spark results with expected rows and reference SQL queries."""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from pathlib import Path
from threading import Event

import duckdb
import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession

from rackrank.models.trees import Node
from rackrank.operators.distribution import BROADCAST_LIMIT_KEY

NO_BROADCAST_SETTINGS = {
    BROADCAST_LIMIT_KEY: "-1",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}
# Maps DuckDB type names to Spark type names where the two differ.
SPARK_TYPES = {"integer": "int", "varchar": "string"}


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each table in `data_dir`."""
    connection = duckdb.connect()
    for table in Path(data_dir).glob("*.parquet"):
        files = f"{table}/*.parquet" if table.is_dir() else table
        connection.execute(f"CREATE VIEW {table.stem} AS SELECT * FROM '{files}'")
    return connection


def fetch_sql_rows(data_dir: str, sql: str) -> list[tuple]:
    return connect_duckdb(data_dir).execute(sql).fetchall()


def collect_rows(df: DataFrame) -> list[tuple]:
    return list(zip(*(column.to_pylist() for column in df.toArrow().columns)))


def _row_sort_key(row: Sequence) -> list:
    """Build a sort key with exact values first, so that floating-point error cannot reorder rows."""
    values = sorted(row, key=lambda value: value is None or isinstance(value, float))
    return [
        f"{value:.5g}" if isinstance(value, float) else repr(value) for value in values
    ] + [v is None for v in row]


def _values_match(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, int | float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
    return left == right


def assert_rows_equal(
    actual: DataFrame, expected: DataFrame | Iterable[Sequence]
) -> None:
    """Assert that the rows match in any order, including duplicates."""
    expected_rows = sorted(
        (
            collect_rows(expected)
            if isinstance(expected, DataFrame)
            else map(tuple, expected)
        ),
        key=_row_sort_key,
    )
    actual_rows = sorted(collect_rows(actual), key=_row_sort_key)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), (actual_row, expected_row)
    assert len(actual_rows) == len(expected_rows), (
        len(actual_rows),
        len(expected_rows),
    )


def assert_matches_sql(actual: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that the column names, types and rows match the result of a DuckDB query."""
    result = connect_duckdb(data_dir).execute(sql)
    duckdb_dtypes = [
        (name, str(dtype).lower()) for name, dtype, *_ in result.description
    ]
    expected_dtypes = [
        (name, SPARK_TYPES.get(dtype, dtype)) for name, dtype in duckdb_dtypes
    ]
    assert actual.dtypes == expected_dtypes, (actual.dtypes, expected_dtypes)
    assert_rows_equal(actual, result.fetchall())


def collect_values_by_key(
    df: DataFrame, key_column: str, value_column: str
) -> dict[object, list]:
    """Collect the values for each key in ascending order."""
    groups: dict[object, list] = {}
    for key, value in sorted(collect_rows(df.select(key_column, value_column))):
        groups.setdefault(key, []).append(value)
    return groups


def get_executed_plan(df: DataFrame) -> str:
    """Execute the query and return its final physical plan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@contextmanager
def losing_shuffle_output(spark: SparkSession) -> Iterator[None]:
    """Simulate executor loss by unregistering all shuffle output once during every job.

    Fails unless at least one stage was retried.
    """
    tracker = spark.sparkContext.statusTracker()
    spark_env = getattr(spark._jvm, "org.apache.spark.SparkEnv").get()
    disrupted_job_ids = set()
    stage_ids = set()
    stop_event = Event()

    def inject_shuffle_loss() -> None:
        while not stop_event.wait(0.01):
            stage_ids.update(tracker.getActiveStageIds())
            if new_job_ids := set(tracker.getActiveJobsIds()) - disrupted_job_ids:
                disrupted_job_ids.update(new_job_ids)
                spark_env.mapOutputTracker().removeOutputsOnExecutor(
                    spark_env.executorId()
                )

    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(inject_shuffle_loss)
        try:
            yield
        finally:
            stop_event.set()
        future.result()
    assert any(
        stage and stage.currentAttemptId > 0
        for stage in map(tracker.getStageInfo, stage_ids)
    )


def route_rows_to_leaves(
    nodes: Sequence[Node], features: pd.DataFrame
) -> list[tuple[Node, np.ndarray]]:
    """Traverse one tree and return each leaf with the indices of the rows that reach it."""
    nodes_by_id = {node.node: node for node in nodes}
    leaves = []
    stack = [(nodes_by_id[0], np.arange(len(features)))]
    while stack:
        node, indices = stack.pop()
        if node.feature is None:
            leaves.append((node, indices))
        else:
            values = features[node.feature].to_numpy()[indices].astype(float)
            left_mask = np.where(
                np.isnan(values), node.missing_left, values <= node.threshold
            )
            stack += [
                (nodes_by_id[node.left_node], indices[left_mask]),
                (nodes_by_id[node.right_node], indices[~left_mask]),
            ]
    return leaves

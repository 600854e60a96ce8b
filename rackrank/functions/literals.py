"""Helpers for embedding small Python values, such as a bestseller list or a report row, in a Spark plan."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_position, col, expr, lit, nullif
from pyspark.sql.types import StructType


def _format_long_literals(values: Iterable[int]) -> str:
    return ", ".join(f"{value:d}L" for value in values)


def long_array(values: Iterable[int]) -> Column:
    """Build an array<bigint> literal, which may be empty."""
    return expr(f"array({_format_long_literals(values)})").cast("array<bigint>")


def is_in(column: str, values: Sequence[int]) -> Column:
    """Build an IN predicate on a bigint column. Evaluates to false if `values` is empty."""
    return (
        expr(f"{column} IN ({_format_long_literals(values)})") if values else lit(False)
    )


def array_position_or_null(values: Column, value: Column | str) -> Column:
    """Return the 1-based position of the first occurrence of `value` in an array, or null if absent."""
    value_col = col(value) if isinstance(value, str) else value
    return nullif(array_position(values, value_col), lit(0)).cast("int")


def create_local_df(
    spark: SparkSession, rows: Sequence[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame backed by a local relation, which Spark can read without launching a task."""
    struct_type = StructType.fromDDL(schema)
    columns = {
        name: [row[index] for row in rows]
        for index, name in enumerate(struct_type.names)
    }
    return spark.createDataFrame(pa.table(columns), struct_type)


def create_report_df(
    spark: SparkSession, reports: Iterable[Mapping], schema: str
) -> DataFrame:
    """Create a DataFrame with one row per job report, selecting the fields in `schema`."""
    names = StructType.fromDDL(schema).names
    return create_local_df(
        spark, [[report[name] for name in names] for report in reports], schema
    )

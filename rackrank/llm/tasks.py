"""Helpers for running vectorized functions in Spark tasks on size-bounded batches of text."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, struct
from pyspark.sql.types import StructType

from rackrank.llm.arrays import run_start_mask, lengths_to_offsets
from rackrank.operators.distribution import get_parallelism
from rackrank.sources.shipping import ship_package

SLICE_BYTES = 1 << 19


def iter_text_slices(
    batch: pa.RecordBatch, slice_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Yield slices of whole rows with about `slice_bytes` of `text`. Only a slice's last row can push it over that size."""
    byte_offsets = lengths_to_offsets(pc.binary_length(batch["text"]).to_numpy())[:-1]
    for start, end in pairwise(
        [*np.flatnonzero(run_start_mask(byte_offsets // slice_bytes)), len(batch)]
    ):
        yield batch[start:end]


def map_texts(
    df: DataFrame, func: Callable[[pa.RecordBatch], pa.RecordBatch], schema: str
) -> DataFrame:
    """Apply `func` to each slice of a DataFrame with a `text` column. It may return any number of rows."""
    ship_package(df.sparkSession)
    return df.mapInArrow(
        lambda batches: (
            func(text_slice)
            for batch in batches
            for text_slice in iter_text_slices(batch)
        ),
        schema,
    )


def text_udf_column(
    spark: SparkSession,
    func: Callable[[pa.RecordBatch], pa.Array],
    return_type: str,
    slice_bytes: int = SLICE_BYTES,
    **inputs: Column,
) -> Column:
    """Apply `func` as a scalar Arrow UDF over slices of `inputs`, which must include `text`."""

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield from map(
                func,
                iter_text_slices(pa.RecordBatch.from_struct_array(batch), slice_bytes),
            )

    ship_package(spark)
    return arrow_udf(apply, return_type)(
        struct(*(column.alias(name) for name, column in inputs.items()))
    )


def map_shards(
    df: DataFrame,
    shard_id: Column,
    func: Callable[[int, pa.Table], pa.Table],
    schema: str | StructType,
) -> DataFrame:
    """Assign shards to partitions round-robin and call `func` with each shard's id and rows."""
    ship_package(df.sparkSession)
    column_names = df.columns

    def apply(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        return func(key[0].as_py(), table.drop(["shard"]).rename_columns(column_names))

    # Rename columns by position, because grouped map functions do not support every column name.
    renamed_df = df.select("*", shard_id.cast("int")).toDF(
        *(f"column_{i}" for i in range(len(column_names))), "shard"
    )
    return (
        renamed_df.repartitionById(get_parallelism(df.sparkSession), "shard")
        .groupBy("shard")
        .applyInArrow(apply, schema)
    )

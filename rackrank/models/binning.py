"""Feature binning: compute candidate split thresholds for trees and pack features as bin codes."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    col,
    count,
    expr,
    floor,
    log2,
    posexplode,
    shiftleft,
    signum,
    when,
)

GRID_STEPS_PER_DOUBLING = 64
BALANCING_ITERATIONS = 20
# A packed column's name lists its feature indices, starting from the least significant byte.
PACKED_PREFIX = "_bins_"
CODES_PER_WORD = 8


def find_cuts(rows: DataFrame, inputs: Sequence[str], bins: int) -> list[np.ndarray]:
    """Compute up to `bins - 1` ascending bin edges for each double feature, using all labelled rows.

    Spark builds a histogram on a logarithmic grid with about 1% spacing. Unlike a quantile sketch,
    it does not depend on row order, and the grid bounds the data collected to the driver.
    """
    value = col("value")
    feature_values = rows.select(
        "label", posexplode(array(*inputs)).alias("input", "value")
    )
    value_counts = feature_values.groupBy("input", "value").agg(
        count("*").alias("rows"), F.sum("label").alias("bought")
    )
    grid_index = floor(log2(F.abs(value)) * GRID_STEPS_PER_DOUBLING)
    grouped_by_cell = value_counts.filter(F.abs(value) < float("inf")).groupBy(
        "input", signum(value), grid_index
    )
    cell_stats = grouped_by_cell.agg(
        F.min(value).alias("low"),
        F.max(value).alias("high"),
        F.sum("rows").alias("rows"),
        F.sum("bought").alias("bought"),
    )
    histogram = (
        cell_stats.select("input", "low", "high", "rows", "bought")
        .toArrow()
        .sort_by("low")
    )
    feature_indices, *columns = (column.to_numpy() for column in histogram.columns)
    return [
        _compute_balanced_bin_edges(
            *(column[feature_indices == index] for column in columns), bins
        )
        for index in range(len(inputs))
    ]


def _compute_balanced_bin_edges(
    cell_min: np.ndarray,
    cell_max: np.ndarray,
    rows: np.ndarray,
    purchases: np.ndarray,
    bins: int,
) -> np.ndarray:
    """Choose edges between grid cells for equal-weight bins, giving the rare purchases the same total weight as all rows.

    This produces finer bins where purchases are concentrated, such as among the top bestsellers.
    """
    midpoints = cell_max[:-1] / 2 + cell_min[1:] / 2
    if len(cell_min) <= bins:
        return midpoints
    weights = rows / rows.sum() + purchases / max(purchases.sum(), 1)
    for _ in range(BALANCING_ITERATIONS):
        # A cell cannot be split, so cap its weight at that of one bin.
        weights = np.minimum(weights, weights.sum() / bins)
    bin_indices = np.floor((np.cumsum(weights) - weights / 2) / weights.sum() * bins)
    return midpoints[np.diff(bin_indices) > 0]


def pack_bin_codes(
    df: DataFrame, inputs: Sequence[str], bin_edges: Sequence[np.ndarray]
) -> DataFrame:
    """Replace the features in `df` with one bigint of single-byte bin codes. Features that do not fit are left unchanged."""
    packable_indices = [
        index
        for index, edges in enumerate(bin_edges)
        if len(edges) < np.iinfo(np.uint8).max
    ]
    feature_indices = [
        index for index in packable_indices if inputs[index] in df.columns
    ][:CODES_PER_WORD]
    if not feature_indices:
        return df
    shifted_codes = (
        shiftleft(_bin_code(inputs[index], bin_edges[index]), 8 * byte)
        for byte, index in enumerate(feature_indices)
    )
    packed_codes = reduce(lambda acc, code: acc.bitwiseOR(code), shifted_codes)
    packed_df = df.withColumn(
        PACKED_PREFIX + "_".join(map(str, feature_indices)), packed_codes
    )
    return packed_df.drop(*(inputs[index] for index in feature_indices))


def _bin_code(column_name: str, edges: np.ndarray) -> Column:
    """Return an expression for a column's bin code, consistent with `kernels.encode`."""
    value = col(column_name).cast("double")
    edge_literals = ", ".join(f"'{edge!r}'" for edge in edges.tolist())
    edges_below = F.filter(
        expr(f"array({edge_literals})").cast("array<double>"), lambda edge: edge < value
    )
    return (
        when(value.isNull() | value.isNaN(), 0)
        .otherwise(array_size(edges_below) + 1)
        .cast("bigint")
    )


def get_packed_feature_indices(columns: Sequence[str]) -> dict[str, list[int]]:
    """Map each column created by `pack_bin_codes` to its feature indices."""
    packed_columns = (name for name in columns if name.startswith(PACKED_PREFIX))
    return {
        name: list(map(int, name.removeprefix(PACKED_PREFIX).split("_")))
        for name in packed_columns
    }


def unpack_bin_codes(rows: pa.Table) -> dict[int, np.ndarray]:
    """Return bin codes by feature index. A null from an outer join marks all features in that column as missing."""
    codes = {}
    for name, feature_indices in get_packed_feature_indices(rows.column_names).items():
        packed_codes = rows[name].fill_null(0).to_numpy().astype("<i8", copy=False)
        codes.update(
            zip(
                feature_indices,
                packed_codes.view(np.uint8).reshape(-1, CODES_PER_WORD).T,
            )
        )
    return codes

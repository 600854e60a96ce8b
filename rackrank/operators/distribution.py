"""Skew-tolerant joins, top-k selection and running totals."""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence
from functools import reduce
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    lit,
    octet_length,
    row_number,
    spark_partition_id,
)

from rackrank.functions.literals import long_array
from rackrank.sources.scratch import materialize, materialize_with_metrics

BROADCAST_LIMIT_KEY = "spark.rackrank.broadcastLimitBytes"
DEFAULT_BROADCAST_LIMIT = 64 * 1024 * 1024
ROWS_PER_TASK_KEY = "spark.rackrank.rowsPerTask"
DEFAULT_ROWS_PER_TASK = 500_000


class Lookup:
    """The smaller side of a join, materialized and sized in a single pass.

    Within the broadcast limit it is broadcast, so the larger side is not shuffled and key skew has
    no effect. Above the limit both sides are shuffled; because this side is materialized, adaptive
    query execution (AQE) can split the other side's skewed partitions.
    The size estimate covers string and fixed-width columns; pass other columns' per-row size as `extra_bytes`.
    """

    def __init__(self, rows: DataFrame, extra_bytes: Column | int = 0):
        string_sizes = [
            coalesce(octet_length(name), lit(0))
            for name, dtype in rows.dtypes
            if dtype == "string"
        ]
        row_bytes = sum(string_sizes, lit(8 * (len(rows.columns) + 1)) + extra_bytes)
        self.rows, metrics = materialize_with_metrics(
            rows, count=F.count("*"), size=F.sum(row_bytes)
        )
        limit = int(
            rows.sparkSession.conf.get(
                BROADCAST_LIMIT_KEY, str(DEFAULT_BROADCAST_LIMIT)
            )
        )
        self.count: int = metrics["count"]
        self.fits_broadcast: bool = (metrics["size"] or 0) <= limit

    @property
    def side(self) -> DataFrame:
        """The DataFrame to pass directly to `join`, with a broadcast hint if it fits the limit."""
        return broadcast(self.rows) if self.fits_broadcast else self.rows


def get_parallelism(spark: SparkSession) -> int:
    """Return the number of tasks a stage needs to fully use the cluster."""
    initial_partitions = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return max(
        spark.sparkContext.defaultParallelism,
        int(initial_partitions or spark.conf.get("spark.sql.shuffle.partitions")),
    )


def repartition_for_fanout(
    rows: DataFrame, *keys: Column | str, count: int = 0
) -> DataFrame:
    """Repartition before a fan-out, since AQE would size tasks by their input rather than their output.

    Pass the expected row `count` to scale the number of partitions and keep per-task memory bounded.
    """
    rows_per_task = int(
        rows.sparkSession.conf.get(ROWS_PER_TASK_KEY, str(DEFAULT_ROWS_PER_TASK))
    )
    return rows.repartition(
        max(get_parallelism(rows.sparkSession), math.ceil(count / rows_per_task)), *keys
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def top_per_group(
    rows: DataFrame, group_cols: Sequence[str], order: Sequence[Column | str], k: int
) -> DataFrame:
    """Return the top `k` rows of each group, with a 1-based `rank`.

    Spark applies the limit within each task before the shuffle, so even a skewed group shuffles at
    most `k` rows per task.
    """
    rank = row_number().over(Window.partitionBy(*group_cols).orderBy(*order))
    return rows.withColumn("rank", rank).filter(col("rank") <= k)


def with_running_totals(
    rows: DataFrame, order: Sequence[Column | str], **amounts: Column
) -> DataFrame:
    """Add a global running total for each integer amount. `order` must define a total ordering.

    An unpartitioned window would send the whole table through one task. Instead, each range partition
    computes local running totals and adds an offset, derived from one collected sum per partition.
    """
    num_partitions = get_parallelism(rows.sparkSession)
    partitioned = materialize(
        rows.repartitionByRange(num_partitions, *order).withColumn(
            "_range", spark_partition_id()
        )
    )
    partition_sums = (
        partitioned.groupBy("_range")
        .agg(*(F.sum(amount).alias(name) for name, amount in amounts.items()))
        .collect()
    )
    running_window = (
        Window.partitionBy("_range")
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    totals = {}
    for name, amount in amounts.items():
        sum_by_partition = {row["_range"]: row[name] for row in partition_sums}
        offsets = long_array(
            accumulate(
                (
                    sum_by_partition.get(partition_id, 0)
                    for partition_id in range(num_partitions)
                ),
                initial=0,
            )
        )
        totals[name] = offsets[col("_range")] + F.sum(amount).over(running_window)
    return partitioned.withColumns(totals).drop("_range")

"""Ranker training: gradient-boosted trees with the LambdaRank objective, which MLlib does not offer.

Rows are shuffled once, by customer, and then cached on the executors as compact binned blocks. In
each pass, every task ranks its customers' candidates and returns histograms whose size depends
only on the settings. Spark merges them by tree aggregation, and the totals determine the next splits.

Growing trees sequentially takes one pass per level, or 1800 passes with the default settings. With a
`split_lag`, several trees are pipelined, each at a different depth, and every pass grows all of them by
one level. A tree's upper splits then use gradients that are a few trees stale. Its final splits and leaf
values always use gradients recomputed after all preceding trees have finished.

Each customer is one ranking group, regardless of size, and every row counts towards leaf sizes.
"""

from __future__ import annotations

import logging
import math
from collections import deque
from collections.abc import Callable, Sequence
from contextvars import ContextVar
from functools import partial, reduce
from typing import Any

import numpy as np
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count_if, xxhash64

from rackrank.models import kernels
from rackrank.models.binning import find_cuts
from rackrank.models.ranker import Ranker
from rackrank.models.settings import RankerSettings
from rackrank.models.trees import GrowingTree, stack_routes, stack_leaf_values
from rackrank.operators.assembly import summarize_ranking_groups, select_ranker_columns
from rackrank.operators.features import MODEL_INPUTS
from rackrank.session import batches_by_rows, run_concurrently
from rackrank.sources.shipping import ship_package

logger = logging.getLogger(__name__)

MIN_TASK_ROWS = 10_000
MAX_TASK_ROWS = 2_000_000
SUMS_PER_MERGE = 32
MAX_COLLECTED_SUMS = 8
TREES_PER_STORED_SCORES = 5
STORED_SCORES_PER_CHECKPOINT = 16

_concurrent_fits = ContextVar("concurrent_fits", default=1)


def fit_ranker(
    table: DataFrame,
    settings: RankerSettings = RankerSettings(),
    inputs: Sequence[str] = MODEL_INPUTS,
) -> Ranker:
    """Fit a ranker to the `label` column of a materialized table, with one ranking group per customer.

    The same rows and settings produce the same model, regardless of partitioning.
    """
    return fit_rankers(table, [settings], inputs)[0]


def fit_rankers(
    table: DataFrame,
    grid: Sequence[RankerSettings],
    inputs: Sequence[str] = MODEL_INPUTS,
) -> list[Ranker]:
    """Fit one ranker per `grid` entry, as in `fit_ranker`. Entries with equal `bins` share cut points and a shuffle."""
    spark = table.sparkSession
    rows = select_ranker_columns(table, inputs)
    ship_package(spark)
    bin_counts = sorted({settings.bins for settings in grid})
    (num_rows, num_trainable_groups), *cut_results = run_concurrently(
        spark,
        partial(_count_rows_and_trainable_groups, rows),
        *(partial(find_cuts, rows, inputs, bins - 1) for bins in bin_counts),
    )
    cuts = dict(zip(bin_counts, cut_results))
    cores_per_fit = math.ceil(
        spark.sparkContext.defaultParallelism / (_concurrent_fits.get() * len(grid))
    )
    packed = {
        bins: _pack(rows, inputs, _tasks_per_pass(num_rows, cores_per_fit), cuts[bins])
        for bins in cuts
        if num_trainable_groups
    }

    def fit(settings: RankerSettings) -> Ranker:
        rng = np.random.default_rng(settings.seed)
        cut_points = cuts[settings.bins]
        trees = [GrowingTree(len(inputs), settings, rng) for _ in range(settings.trees)]
        if num_trainable_groups:
            blocks = _ScoredBlocks(
                packed[settings.bins].map(kernels.unpack_block), settings
            )
            try:
                _boost(blocks, trees, settings)
            finally:
                blocks.release()
        else:
            logger.warning(
                "No customer has both bought and unbought candidates, so every score will be 0"
            )
        nodes = [
            node
            for tree_id, tree in enumerate(trees, start=1)
            for node in tree.to_nodes(tree_id, inputs, cut_points)
        ]
        return Ranker(tuple(inputs), nodes, settings)

    return fit_side_by_side(spark, *(partial(fit, settings) for settings in grid))


def fit_side_by_side(spark: SparkSession, *steps: Callable[[], Any]) -> list[Any]:
    """Run steps that each fit rankers in parallel, using `run_concurrently`.

    Every task in every pass has a fixed overhead, so concurrent fits split both the available cores
    and the limit on histograms collected without merging.
    """
    if len(steps) == 1:
        return [steps[0]()]
    num_fits = _concurrent_fits.get() * len(steps)

    def run_step(step: Callable[[], Any]) -> Any:
        _concurrent_fits.set(num_fits)
        return step()

    return run_concurrently(spark, *(partial(run_step, step) for step in steps))


def _count_rows_and_trainable_groups(rows: DataFrame) -> tuple[int | None, int]:
    """Return the total row count and the number of groups with both positive and negative labels."""
    is_trainable = col("positives").between(1, col("group_size") - 1)
    return (
        summarize_ranking_groups(rows)
        .agg(F.sum("group_size"), count_if(is_trainable))
        .first()
    )


def _tasks_per_pass(rows: int, cores: int) -> int:
    """Choose a task count that fills whole waves, since a pass waits for its last task. Use fewer for small inputs."""
    waves = math.ceil(rows / MAX_TASK_ROWS / cores)
    return max(2, min(waves * cores, math.ceil(rows / MIN_TASK_ROWS)))


def _pack(
    rows: DataFrame, inputs: Sequence[str], tasks: int, cuts: list[np.ndarray]
) -> RDD:
    """Repartition rows by customer and encode them into blocks. Group size is bounded by the catalogue size.

    Return an RDD, since the training loop reads the blocks too often to plan a query each time.
    """
    tiebreaker = xxhash64("customer_id", "article_id").alias("lot")
    features = array(*inputs).alias("inputs")
    partitioned = rows.select("customer_id", tiebreaker, "label", features).repartition(
        tasks, "customer_id"
    )
    with batches_by_rows(rows.sparkSession):
        return partitioned.mapInArrow(
            partial(kernels.pack_blocks, cuts),
            "codes binary, labels binary, sizes binary",
        ).rdd


def _merge_histograms(sums: RDD) -> RDD:
    """Tree-aggregate histograms on the executors, so that the data collected does not grow with the table.

    Skip the merge when there are too few partitions to justify an extra stage.
    """
    if sums.getNumPartitions() <= min(
        math.ceil(MAX_COLLECTED_SUMS / _concurrent_fits.get()), SUMS_PER_MERGE
    ):
        return sums
    while (num_partitions := sums.getNumPartitions()) > 1:
        keyed = sums.mapPartitionsWithIndex(
            lambda index, partition: ((index, packed) for packed in partition)
        )
        shuffled = keyed.partitionBy(
            math.ceil(num_partitions / SUMS_PER_MERGE), int
        ).values()
        sums = shuffled.map(kernels.unpack_histograms).mapPartitions(kernels.total_of)
    return sums


class _ScoredBlocks:
    """Cached training blocks with each row's running score.

    Tasks add the latest trees' predictions on the fly, and the updated scores are persisted every few passes.
    All steps are pure functions of a reliable checkpoint, so losing an executor needs little recomputation.
    """

    def __init__(self, blocks: RDD, settings: RankerSettings):
        self._settings = settings
        self._cached: list[RDD] = []
        self._unstored: list[GrowingTree] = []
        self._stores = 0
        self._store(blocks)

    def add(self, finished_tree: GrowingTree) -> None:
        self._unstored.append(finished_tree)
        if len(self._unstored) >= TREES_PER_STORED_SCORES:
            update_scores = partial(
                kernels.add_trees,
                stack_routes(self._unstored),
                stack_leaf_values(self._unstored),
            )
            self._store(self._cached[-1].map(update_scores))
            self._unstored = []

    def summarize(self, growing: Sequence[GrowingTree]) -> kernels.Histograms:
        training_pass = kernels.TrainingPass(
            routes=stack_routes([*self._unstored, *growing]),
            values=stack_leaf_values(self._unstored),
            growing=[(tree.leaves, tree.drawn) for tree in growing],
            truncation=self._settings.truncation,
        )
        block_histograms = self._cached[-1].map(
            partial(kernels.summarize, training_pass)
        )
        collected = _merge_histograms(
            block_histograms.mapPartitions(kernels.total_of)
        ).collect()
        self.release(keep=1)
        return reduce(
            kernels.merge_histograms, map(kernels.unpack_histograms, collected)
        )

    def release(self, keep: int = 0) -> None:
        while len(self._cached) > keep:
            self._cached.pop(0).unpersist()

    def _store(self, blocks: RDD) -> None:
        # The blocks are already pickled; serializing them again would only add a copy to every pass.
        self._cached.append(blocks.persist(StorageLevel.MEMORY_AND_DISK_DESER))
        if self._stores % STORED_SCORES_PER_CHECKPOINT == 0:
            blocks.checkpoint()
        self._stores += 1


def _boost(
    blocks: _ScoredBlocks, trees: Sequence[GrowingTree], settings: RankerSettings
) -> None:
    pending, growing = deque(trees), deque()
    while pending or growing:
        if pending and len(growing) <= settings.split_lag:
            growing.append(pending.popleft())
        for tree, histogram in zip(growing, blocks.summarize(growing)):
            tree.grow(histogram)
        if growing[0].depth == settings.max_depth:
            blocks.add(growing.popleft())

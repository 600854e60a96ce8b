"""Candidate scoring and persistence for a trained ranker."""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Callable, Container, Iterable, Iterator, Mapping, Sequence
from dataclasses import asdict, dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, arrow_udf, col, desc

from rackrank.errors import InputError
from rackrank.functions.literals import create_local_df
from rackrank.models.binning import (
    pack_bin_codes,
    get_packed_feature_indices,
    unpack_bin_codes,
)
from rackrank.models.bitsets import PaddedTrees
from rackrank.models.kernels import (
    find_top_k_union,
    encode,
    raise_mmap_threshold,
    staged_scores,
)
from rackrank.models.settings import RankerSettings
from rackrank.models.trees import (
    NODE_SCHEMA,
    Node,
    Tree,
    stack_routes,
    stack_leaf_values,
)
from rackrank.operators.distribution import top_per_group
from rackrank.operators.lists import LIST_LENGTH, top_k
from rackrank.operators.timeline import PAIR_KEY
from rackrank.sources.shipping import ship_package
from rackrank.sources.store import MAIN, Store
from rackrank.sources.tables import enforce_schema

SCORING_BATCH_SIZE = 100_000


def _coalesce_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Combine small batches to amortize tree routing across rows that share feature values."""
    pending, num_rows = [], 0
    for batch in batches:
        pending.append(batch)
        if (num_rows := num_rows + len(batch)) >= SCORING_BATCH_SIZE:
            yield pa.Table.from_batches(pending)
            pending, num_rows = [], 0
    if num_rows:
        yield pa.Table.from_batches(pending)


def _to_list_array(values: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        np.arange(0, values.size + 1, values.shape[1]), values.ravel()
    )


@dataclass(frozen=True)
class Ranker:
    """Gradient-boosted trees over the features in `inputs`. A row's score is the sum of its leaf values.

    Scores rank candidates within a customer; they are not probabilities. `fit_week` is the week the
    training labels came from, if known.
    """

    inputs: tuple[str, ...]
    nodes: list[Node]
    settings: RankerSettings
    fit_week: int | None = None

    def score(self, table: DataFrame) -> DataFrame:
        """Add a `score` column without a shuffle. Scores are finite for all feature values, including nulls."""
        scored_df = self.score_in_stages(table, [self.settings.trees])
        return scored_df.withColumn("score", col("scores")[0]).drop("scores")

    def score_in_stages(self, table: DataFrame, stages: Sequence[int]) -> DataFrame:
        """Add a `scores` array with one score for each of the ascending tree counts in `stages`."""
        evaluate = self._evaluator(stages)

        def score_batches(feature_batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for rows in _coalesce_batches(
                pa.record_batch({"inputs": batch}) for batch in feature_batches
            ):
                yield _to_list_array(evaluate(rows["inputs"]))

        return table.withColumn(
            "scores", arrow_udf(score_batches, "array<double>")(self.input_array(table))
        )

    def recommend(self, table: DataFrame, k: int = LIST_LENGTH) -> DataFrame:
        """Return each customer's top `k` candidates as `customer_id`, `rank`, `article_id` and `score`.

        Equivalent to `top_k(score(table))`, but prunes each batch before sending rows back to the JVM.
        """
        candidates_df = self.contenders(table, [self.settings.trees], k=k)
        return top_k(candidates_df.withColumn("score", col("scores")[0]), k=k)

    def recommend_with_inputs(
        self, table: DataFrame, k: int = LIST_LENGTH
    ) -> DataFrame:
        """Return the same rows as `recommend`, with the input features appended as double columns."""
        candidates_df = self.contenders(
            table, [self.settings.trees], "inputs", k=k
        ).withColumn("score", col("scores")[0])
        top_k_df = top_per_group(
            candidates_df, ["customer_id"], [desc("score"), "article_id"], k
        )
        feature_cols = (
            col("inputs")[index].alias(name) for index, name in enumerate(self.inputs)
        )
        return top_k_df.select(
            "customer_id", "rank", "article_id", "score", *feature_cols
        )

    def contenders(
        self,
        table: DataFrame,
        stages: Sequence[int],
        *passthrough_cols: str,
        k: int = LIST_LENGTH,
    ) -> DataFrame:
        """Return the pair key, `passthrough_cols` and staged `scores` of rows that may be in a customer's top `k`.

        A row is pruned only if, at every stage, `k` rows for the same customer outrank it within its batch.
        """
        evaluate = self._evaluator(stages)

        def score_and_prune(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for rows in _coalesce_batches(batches):
                customer_indices = (
                    rows["customer_id"]
                    .combine_chunks()
                    .dictionary_encode(null_encoding="encode")
                    .indices
                )
                article_ids = rows["article_id"].fill_null(np.iinfo(np.int64).min)
                scores = evaluate(rows["inputs"], unpack_bin_codes(rows))
                top_indices = find_top_k_union(
                    customer_indices.to_numpy(), scores, article_ids.to_numpy(), k
                )
                top_rows = rows.select([*PAIR_KEY, *passthrough_cols]).take(top_indices)
                yield from top_rows.append_column(
                    "scores", _to_list_array(scores[top_indices])
                ).to_batches()

        packed_cols = get_packed_feature_indices(table.columns)
        input_df = table.withColumn(
            "inputs", self.input_array(table, set().union(*packed_cols.values()))
        )
        input_df = input_df.select(
            *(col(key).cast("bigint") for key in PAIR_KEY),
            *packed_cols,
            *sorted({*passthrough_cols, "inputs"}),
        )
        return input_df.mapInArrow(
            score_and_prune,
            f"{input_df.select(*PAIR_KEY, *passthrough_cols).schema.toDDL()}, scores array<double>",
        )

    def binned(self, table: DataFrame) -> DataFrame:
        """Replace the features in a customer or article table with packed bin codes, which are all the trees need.

        `recommend` accepts the codes in place of raw features, so binning runs once rather than per candidate.
        """
        return pack_bin_codes(table, self.inputs, self._cuts())

    def input_array(
        self, table: DataFrame, packed_indices: Container[int] = ()
    ) -> Column:
        """Assemble the features that are not already packed into one array column for the tree kernels.

        A single array column converts to Arrow faster than many separate columns.
        """
        ship_package(table.sparkSession)
        if feature_names := [
            name
            for index, name in enumerate(self.inputs)
            if index not in packed_indices
        ]:
            enforce_schema(
                table,
                ", ".join(f"{name} double" for name in feature_names),
                "the table to be scored",
            )
        return (
            array(*(col(name).cast("double") for name in feature_names))
            .cast("array<double>")
            .alias("inputs")
        )

    def laid_out(
        self, num_trees: int | None = None
    ) -> tuple[list[np.ndarray], list[Tree]]:
        """Return each feature's thresholds and the first `num_trees` trees (all by default) in slot layout."""
        bin_edges = self._cuts()
        nodes_by_tree = defaultdict(dict)
        for node in self.nodes:
            nodes_by_tree[node.tree][node.node] = node
        tree_ids = range(1, (num_trees or self.settings.trees) + 1)
        return bin_edges, [
            Tree.from_nodes(nodes_by_tree[tree_id], self.inputs, bin_edges)
            for tree_id in tree_ids
        ]

    def _cuts(self) -> list[np.ndarray]:
        thresholds = defaultdict(set)
        for node in self.nodes:
            thresholds[node.feature].add(node.threshold)
        return [np.array(sorted(thresholds[name]), float) for name in self.inputs]

    def _evaluator(self, stages: Sequence[int]) -> Callable[..., np.ndarray]:
        """Build an executor-side function that maps raw features and any precomputed bin codes to [row, stage] scores."""
        if list(stages) != sorted(stages) or not 0 < stages[-1] <= self.settings.trees:
            raise ValueError(
                f"stages must ascend to at most {self.settings.trees} trees"
            )
        bin_edges, trees = self.laid_out(stages[-1])
        if padded_trees := PaddedTrees.of(trees, stages):
            score_fn = padded_trees.scores
        else:
            score_fn = partial(
                staged_scores,
                routes=stack_routes(trees),
                values=stack_leaf_values(trees),
                stages=stages,
            )

        def evaluate(
            raw_features: pa.ChunkedArray,
            precomputed_codes: Mapping[int, np.ndarray] | None = None,
        ) -> np.ndarray:
            raise_mmap_threshold()
            bin_codes = dict(precomputed_codes or {})
            if raw_feature_edges := {
                index: edges
                for index, edges in enumerate(bin_edges)
                if index not in bin_codes
            }:
                bin_codes.update(
                    zip(
                        raw_feature_edges,
                        np.hstack(
                            [
                                encode(batch, [*raw_feature_edges.values()])
                                for batch in raw_features.chunks
                            ]
                        ),
                    )
                )
            return score_fn(
                np.stack([bin_codes[index] for index in range(len(bin_edges))])
            )

        return evaluate

    def importances(self) -> list[tuple[str, int]]:
        """Return (feature, split count) pairs by descending count. Ties keep the input order."""
        split_counts = Counter(node.feature for node in self.nodes)
        return sorted(
            ((name, split_counts[name]) for name in self.inputs),
            key=lambda entry: -entry[1],
        )

    def importance_table(self, spark: SparkSession) -> DataFrame:
        """Return the feature importances as a DataFrame, with each feature's 1-based input position and rank."""
        rows = [
            (name, self.inputs.index(name) + 1, split_count, rank)
            for rank, (name, split_count) in enumerate(self.importances(), start=1)
        ]
        return create_local_df(
            spark, rows, "feature string, input_no int, splits bigint, rank int"
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model as a Parquet table of nodes, with its feature order and settings as commit metadata."""
        with Store(spark, path).commit() as commit:
            commit.replace(MAIN, create_local_df(spark, self.nodes, NODE_SCHEMA))
            commit.notes.update(
                inputs=self.inputs,
                settings=asdict(self.settings),
                fit_week=self.fit_week,
            )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Ranker:
        """Load a saved model onto the driver. Its size is bounded by its settings, regardless of data volume."""
        snapshot = Store(spark, path).latest()
        if "fit_week" not in snapshot.notes:
            raise InputError(f"No ranker has been saved at {path}.")
        nodes = list(
            map(
                Node,
                *(column.to_pylist() for column in snapshot.read().toArrow().columns),
            )
        )
        known_settings = asdict(RankerSettings())
        settings = RankerSettings(
            **{
                name: value
                for name, value in snapshot.notes["settings"].items()
                if name in known_settings
            }
        )
        return cls(
            tuple(snapshot.notes["inputs"]), nodes, settings, snapshot.notes["fit_week"]
        )

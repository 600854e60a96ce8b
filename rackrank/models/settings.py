"""Ranker hyperparameters."""

from __future__ import annotations

from dataclasses import dataclass

from rackrank.models.kernels import SLOTS


@dataclass(frozen=True)
class RankerSettings:
    """Hyperparameters for training the gradient-boosted trees.

    trees, learning_rate: the number of trees, and the shrinkage applied to each Newton step.
    max_leaves, max_depth: tree size limits. Trees grow level-wise, highest-gain splits first.
    splits_per_pass: the maximum number of leaves a tree splits in each of its `max_depth` passes; by
        default, all leaves with positive gain. Use 1 with a `max_depth` of `max_leaves - 1` for
        leaf-wise growth with no depth limit.
    min_leaf_rows: the minimum number of training rows per leaf.
    input_share, seed: the fraction of features sampled per tree, and the random seed. Rows are never sampled.
    leaf_penalty: the L2 penalty on leaf values, which keeps leaves with few purchases near zero.
    bins: the maximum number of bins per feature, including the missing-value bin.
    truncation: the number of top-ranked positions that the objective considers.
    split_lag: how many earlier trees may still be growing when a tree chooses its root split. With 0,
        trees are trained sequentially, with one pass over the data per level. With
        `max_depth - 1` or more, every pass completes a tree. The lag never applies to leaf values.
    """

    trees: int = 300
    learning_rate: float = 0.05
    max_leaves: int = 63
    max_depth: int = 6
    splits_per_pass: int = SLOTS
    min_leaf_rows: int = 50
    input_share: float = 0.8
    seed: int = 42
    leaf_penalty: float = 50.0
    bins: int = 32
    truncation: int = 30
    split_lag: int = 5

    def __post_init__(self) -> None:
        checks = {
            "trees must be at least 1": self.trees >= 1,
            "learning_rate must be positive": self.learning_rate > 0,
            f"max_leaves must lie in 2 to {SLOTS}": 2 <= self.max_leaves <= SLOTS,
            "max_depth must be at least 1": self.max_depth >= 1,
            "splits_per_pass must be at least 1": self.splits_per_pass >= 1,
            "min_leaf_rows must be at least 1": self.min_leaf_rows >= 1,
            "input_share must be above 0 and at most 1": 0 < self.input_share <= 1,
            "leaf_penalty must be positive": self.leaf_penalty > 0,
            "bins must lie in 3 to 256": 3 <= self.bins <= 256,
            "truncation must be at least 1": self.truncation >= 1,
            "split_lag must not be negative": self.split_lag >= 0,
        }
        errors = [message for message, is_valid in checks.items() if not is_valid]
        if errors:
            raise ValueError("; ".join(errors))

    def inputs_per_tree(self, num_features: int) -> int:
        """Return the number of features to sample for each tree."""
        return max(1, int(self.input_share * num_features + 0.5))

"""Histogram-based regression trees and their conversion to and from node table rows."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from rackrank.models.kernels import SLOTS, quantize
from rackrank.models.settings import RankerSettings

# Sentinel threshold for splits that only separate missing from non-missing values.
MAX_THRESHOLD = 1e300
MIN_GAIN = 1e-12
ALL_SLOTS_MASK = (1 << SLOTS) - 1


class Node(NamedTuple):
    """A node table row. Split nodes send values <= `threshold` left; leaf nodes have only a `leaf_value`."""

    tree: int
    node: int
    feature: str | None = None
    threshold: float | None = None
    missing_left: bool | None = None
    left_node: int | None = None
    right_node: int | None = None
    leaf_value: float | None = None


NODE_SCHEMA = (
    "tree int, node int, feature string, threshold double, missing_left boolean, "
    "left_node int, right_node int, leaf_value double"
)


class Branch(NamedTuple):
    """A split on bin codes. Its left subtree covers the leaf slots in [`left_slot`, `right_slot`)."""

    input: int
    last_left_code: int
    missing_left: bool
    left_slot: int
    right_slot: int


class Tree:
    """A tree stored as leaf slots and routing bitmasks for evaluation on executors."""

    def __init__(self, inputs: int, bins: int):
        self.routes = np.full((inputs, bins), ALL_SLOTS_MASK, np.uint64)
        self.values = np.zeros(SLOTS)
        self.branches: list[Branch] = []

    @property
    def leaves(self) -> int:
        """The number of leaves, which occupy the leftmost slots."""
        return len(self.branches) + 1

    def add(self, branch: Branch) -> None:
        """Add a split, clearing its left subtree's slots from the bitmask of every bin code that goes right."""
        keep_mask = ~np.uint64((1 << branch.right_slot) - (1 << branch.left_slot))
        self.routes[branch.input, branch.last_left_code + 1 :] &= keep_mask
        if not branch.missing_left:
            self.routes[branch.input, 0] &= keep_mask
        self.branches.append(branch)

    @classmethod
    def from_nodes(
        cls,
        nodes: dict[int, Node],
        inputs: Sequence[str],
        bin_edges: Sequence[np.ndarray],
    ) -> Tree:
        """Build a tree from stored nodes. Every split threshold must appear in `bin_edges`."""
        tree = cls(len(inputs), max(map(len, bin_edges)) + 2)

        def assign_slots(node: Node, slot: int) -> int:
            if node.feature is None:
                tree.values[slot] = node.leaf_value
                return slot + 1
            feature_index = inputs.index(node.feature)
            right_slot = assign_slots(nodes[node.left_node], slot)
            bin_code = int(bin_edges[feature_index].searchsorted(node.threshold)) + 1
            tree.add(
                Branch(feature_index, bin_code, node.missing_left, slot, right_slot)
            )
            return assign_slots(nodes[node.right_node], right_slot)

        assign_slots(nodes[0], 0)
        return tree


class GrowingTree(Tree):
    """A tree in training. It grows at most one level per pass and splits only on the sampled features in `drawn`."""

    def __init__(self, inputs: int, settings: RankerSettings, rng: np.random.Generator):
        super().__init__(inputs, settings.bins)
        self.settings = settings
        self.drawn = np.sort(
            rng.choice(inputs, settings.inputs_per_tree(inputs), replace=False)
        )
        self.depth = 0

    def grow(self, histogram: np.ndarray) -> None:
        """Split the highest-gain leaves within the configured limits, then set each leaf value with a Newton step.

        `histogram` holds negative gradient sums, Hessian sums and row counts, indexed by
        [statistic, sampled feature, leaf, bin code]. An unsplit leaf may still be split in a later pass.
        """
        gains = self._gains(histogram).swapaxes(0, 1)
        flat_gains = gains.reshape(len(gains), -1)
        best_gains = flat_gains.max(axis=1)
        best_splits = np.stack(
            np.unravel_index(flat_gains.argmax(axis=1), gains.shape[1:]), axis=1
        )
        max_splits = min(
            self.settings.max_leaves - self.leaves, self.settings.splits_per_pass
        )
        leaves_to_split = np.argsort(-best_gains, kind="stable")[
            : min(max_splits, (best_gains > MIN_GAIN).sum())
        ]
        slots = self._make_room(leaves_to_split)
        leaf_stats = np.zeros((len(histogram), SLOTS))
        leaf_stats[:, slots] = histogram[:, 0].sum(axis=-1)
        for leaf in leaves_to_split.tolist():
            sampled_index, bin_index, missing_left = best_splits[leaf].tolist()
            self.add(
                Branch(
                    int(self.drawn[sampled_index]),
                    bin_index + 1,
                    bool(missing_left),
                    slots[leaf],
                    slots[leaf] + 1,
                )
            )
            left_stats = histogram[
                :, sampled_index, leaf, 1 - missing_left : bin_index + 2
            ].sum(axis=-1)
            leaf_stats[:, slots[leaf] + 1] = leaf_stats[:, slots[leaf]] - left_stats
            leaf_stats[:, slots[leaf]] = left_stats
        self.values = quantize(
            self.settings.learning_rate
            * leaf_stats[0]
            / (leaf_stats[1] + self.settings.leaf_penalty)
        )
        self.depth += 1

    def _make_room(self, leaves_to_split: np.ndarray) -> list[int]:
        """Free the slot to the right of each leaf being split, and return every leaf's new slot."""
        old_slots = np.arange(self.leaves)
        new_slots = (
            old_slots + np.sort(leaves_to_split).searchsorted(old_slots)
        ).tolist()
        branches, self.branches = self.branches, []
        self.routes.fill(ALL_SLOTS_MASK)
        for branch in branches:
            self.add(
                branch._replace(
                    left_slot=new_slots[branch.left_slot],
                    right_slot=new_slots[branch.right_slot],
                )
            )
        return new_slots

    def _gains(self, histogram: np.ndarray) -> np.ndarray:
        """Return each split's loss reduction, indexed by [sampled feature, leaf, last_left_code - 1, missing_left]."""
        non_missing_stats = histogram[..., 1:].cumsum(axis=-1)
        left_stats = np.stack(
            [non_missing_stats, non_missing_stats + histogram[..., :1]], axis=-1
        )
        parent_stats = left_stats[..., -1:, 1:]
        right_stats = parent_stats - left_stats

        def score_leaf(stats: np.ndarray) -> np.ndarray:
            return stats[0] ** 2 / (stats[1] + self.settings.leaf_penalty)

        has_min_rows = (
            np.minimum(left_stats[2], right_stats[2]) >= self.settings.min_leaf_rows
        )
        return np.where(
            has_min_rows,
            score_leaf(left_stats) + score_leaf(right_stats) - score_leaf(parent_stats),
            0.0,
        )

    def to_nodes(
        self, tree_id: int, inputs: Sequence[str], bin_edges: Sequence[np.ndarray]
    ) -> list[Node]:
        """Serialize the tree to node table rows, with node 0 as the root."""
        nodes, node_id_by_slot = [], {0: 0}
        for branch in self.branches:
            left_id = 2 * len(nodes) + 1
            right_id = 2 * len(nodes) + 2
            edges = bin_edges[branch.input]
            threshold = (
                edges[branch.last_left_code - 1]
                if branch.last_left_code <= len(edges)
                else MAX_THRESHOLD
            )
            parent_id = node_id_by_slot[branch.left_slot]
            nodes.append(
                Node(
                    tree_id,
                    parent_id,
                    inputs[branch.input],
                    float(threshold),
                    branch.missing_left,
                    left_id,
                    right_id,
                )
            )
            node_id_by_slot[branch.left_slot], node_id_by_slot[branch.right_slot] = (
                left_id,
                right_id,
            )
        return nodes + [
            Node(tree_id, leaf_id, leaf_value=float(self.values[slot]))
            for slot, leaf_id in node_id_by_slot.items()
        ]


def stack_routes(trees: Sequence[Tree]) -> np.ndarray:
    """Stack the trees' routing bitmasks into an array indexed by [feature, bin code, tree]."""
    return np.stack([tree.routes for tree in trees], axis=-1)


def stack_leaf_values(trees: Sequence[Tree]) -> np.ndarray:
    """Stack the trees' leaf values into an array indexed by [tree, slot]."""
    return np.array([tree.values for tree in trees]).reshape(-1, SLOTS)

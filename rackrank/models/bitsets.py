"""Bit-parallel scoring of shallow trees, with 64 rows per machine word.

Each distinct split condition is evaluated once for all rows and stored as a bitset. The bitsets are
then propagated through every tree, level by level. A row's branch decisions in a pair of trees form
a path code, which indexes a lookup table of summed leaf values.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np

from rackrank.models.kernels import take_unchecked
from rackrank.models.trees import Tree

# Trees are padded to the same depth, so each additional level doubles the work.
MAX_DEPTH = 7
PATH_BITS = 16
WORD_BITS = 64
ROWS_PER_CHUNK = 256 * WORD_BITS
TREE_PAIRS_PER_CHUNK = 8


class PaddedTrees(NamedTuple):
    """Pairs of trees padded to the same depth; `stages` lists the pair counts at which to output a score.

    `questions` lists the distinct splits as (feature index, last left code, missing goes left). `asked`
    holds each node's split index as [node, tree], and `values` the leaf values as [tree, path]. Bit `d`
    of a path is set if it branches right at level `d`; its node index at level `d` is `2**d - 1 + path`.
    """

    questions: list[tuple[int, int, bool]]
    asked: np.ndarray
    values: np.ndarray
    stages: list[int]

    @classmethod
    def of(cls, trees: Sequence[Tree], stages: Sequence[int]) -> PaddedTrees | None:
        """Build the layout for scoring at each ascending tree count in `stages`. Return None if a tree exceeds `MAX_DEPTH`."""
        node_positions = [_get_node_positions(tree) for tree in trees]
        depth = max(1, *(level for _, leaves in node_positions for level, _ in leaves))
        if depth > MAX_DEPTH:
            return None
        tree_order, stage_ends = [], []
        for start, end in pairwise([0, *stages]):
            tree_order += [*range(start, end), *[None] * ((end - start) % 2)]
            stage_ends.append(len(tree_order) // 2)
        split_to_index = {(0, 0, True): 0}
        split_indices = np.zeros((2**depth - 1, len(tree_order)), np.intp)
        leaf_values = np.zeros((len(tree_order), 2**depth))
        for position, tree_index in enumerate(tree_order):
            if tree_index is not None:
                splits, leaves = node_positions[tree_index]
                for (level, path), split in splits.items():
                    split_indices[2**level - 1 + path, position] = (
                        split_to_index.setdefault(split, len(split_to_index))
                    )
                for (level, path), value in zip(leaves, trees[tree_index].values):
                    leaf_values[position, path :: 2**level] = value
        return cls(list(split_to_index), split_indices, leaf_values, stage_ends)

    def scores(self, codes: np.ndarray) -> np.ndarray:
        """Score rows from their bin codes, returning an array indexed [row, stage]."""
        scores = np.empty((codes.shape[1], len(self.stages)))
        split_bitsets = self._answers(codes)
        pair_sums = (self.values[1::2, :, None] + self.values[::2, None, :]).reshape(
            len(self.values) // 2, -1
        )
        for start in range(0, len(scores), ROWS_PER_CHUNK):
            rows = slice(start, start + ROWS_PER_CHUNK)
            goes_right = split_bitsets[
                :, rows.start // WORD_BITS : rows.stop // WORD_BITS
            ].copy()
            total, leaf_buffer = np.zeros(
                (2, PATH_BITS, goes_right.shape[1] * WORD_BITS // PATH_BITS)
            )
            for stage, (stage_start, stage_end) in enumerate(
                pairwise([0, *self.stages])
            ):
                for pair_start, pair_end in pairwise(
                    [*range(stage_start, stage_end, TREE_PAIRS_PER_CHUNK), stage_end]
                ):
                    branch_bitsets = _compute_branch_bitsets(
                        goes_right, self.asked[:, 2 * pair_start : 2 * pair_end]
                    )
                    for sums_by_path, path_codes in zip(
                        pair_sums[pair_start:pair_end],
                        _transpose_to_path_codes(branch_bitsets),
                    ):
                        total += take_unchecked(sums_by_path, path_codes, leaf_buffer)
                scores[rows, stage] = total.T.ravel()[: len(scores[rows])]
        return scores

    def _answers(self, codes: np.ndarray) -> np.ndarray:
        """Return the bitset of rows that go right at each split, indexed [split, word]."""
        codes = np.pad(
            np.ascontiguousarray(codes), [(0, 0), (0, -codes.shape[1] % WORD_BITS)]
        )
        missing = np.packbits(codes == 0, axis=1, bitorder="little")
        split_bitsets = np.empty((len(self.questions), missing.shape[1]), np.uint8)
        for bitset, (feature_index, last_left_code, missing_left) in zip(
            split_bitsets, self.questions
        ):
            above_threshold = np.packbits(
                codes[feature_index] > last_left_code, bitorder="little"
            )
            bitset[:] = (
                above_threshold
                if missing_left
                else above_threshold | missing[feature_index]
            )
        return split_bitsets.view("<u8")


def _get_node_positions(
    tree: Tree,
) -> tuple[dict[tuple[int, int], tuple[int, int, bool]], list[tuple[int, int]]]:
    """Return a tree's splits keyed by (level, path), and the (level, path) of each leaf from left to right."""
    splits = {}
    leaves = []
    branches_by_left_slot = [[] for _ in range(tree.leaves)]
    for branch in sorted(tree.branches, key=lambda branch: branch.right_slot):
        branches_by_left_slot[branch.left_slot].append(branch)
    stack = [(0, 0)]
    for branches in branches_by_left_slot:
        level, path = stack.pop()
        for branch in reversed(branches):
            splits[level, path] = (
                branch.input,
                branch.last_left_code,
                bool(branch.missing_left),
            )
            stack.append((level + 1, path + 2**level))
            level += 1
        leaves.append((level, path))
    return splits, leaves


def _compute_branch_bitsets(
    goes_right: np.ndarray, split_indices: np.ndarray
) -> np.ndarray:
    """Return the bitset of rows that branch right at each level of each tree, indexed [level, tree, word]."""
    depth = len(split_indices).bit_length()
    shape = (split_indices.shape[1], goes_right.shape[1])
    branch_bitsets, node_bitsets = (
        np.empty((length, *shape), goes_right.dtype) for length in (depth, 2**depth)
    )
    node_bitsets[0] = ~np.uint64(0)
    for level, level_bitsets in enumerate(branch_bitsets):
        left = node_bitsets[: 2**level]
        right = node_bitsets[2**level : 2 ** (level + 1)]
        take_unchecked(
            goes_right, split_indices[2**level - 1 : 2 ** (level + 1) - 1], right
        )
        right &= left
        np.bitwise_or.reduce(right, out=level_bitsets)
        if level + 1 < depth:
            left ^= right
    return branch_bitsets


def _transpose_to_path_codes(branch_bitsets: np.ndarray) -> np.ndarray:
    """Convert branch bitsets to one path code per row and tree pair, indexed [pair, row % 16, row // 16].

    Transposes 16x16 bit matrices by swapping successively smaller blocks (Warren, "Hacker's Delight", 7-3).
    """
    depth, num_trees, num_words = branch_bitsets.shape
    bits = np.zeros((PATH_BITS, num_trees // 2, num_words), branch_bitsets.dtype)
    bits[:depth], bits[depth : 2 * depth] = (
        branch_bitsets[:, ::2],
        branch_bitsets[:, 1::2],
    )
    for block_size in (8, 4, 2, 1):
        halves = bits.reshape(PATH_BITS // block_size // 2, 2, -1)
        upper, lower = halves[:, 0], halves[:, 1]
        swap_mask = upper >> block_size
        swap_mask ^= lower
        swap_mask &= (2**WORD_BITS - 1) // (2**block_size + 1)
        lower ^= swap_mask
        swap_mask <<= block_size
        upper ^= swap_mask
    return bits.view("<u2").swapaxes(0, 1)

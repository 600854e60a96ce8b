"""NumPy kernels for training and scoring the ranker within a partition.

Features are stored as bin codes: 0 for a missing value, and from 1 upwards for the ranges between
cut points. A tree's leaves map left to right onto 64 slots. `routes[feature, code]` is a bitmask of the
slots still reachable with that code, so a bitwise AND over all features finds a row's leaf in many
trees at once (Lucchese et al., "QuickScorer", 2015).
"""

from __future__ import annotations

import math
import operator
from collections.abc import Iterable, Iterator, Sequence
from functools import reduce
from itertools import islice, pairwise
from typing import TypedDict

import numpy as np
import pyarrow as pa

SLOTS = 64
# Target rows per block. Groups are never split, so the last group may exceed this by any amount.
BLOCK_ROWS = 750_000
CELLS_IN_CACHE = 1 << 14
ROWS_IN_CACHE = 1 << 14
ROWS_SORTED_TOGETHER = 256
ROWS_PER_COMBINATION = 100
FEW_COMBINATIONS = 4096
JOINT_LEAVES = 32
TEAMS_PER_OVERLAY = 3
MAX_REGIONS = 512
STEADY_RUN_ROWS = 16
LEAF_SIZE_STRIDE = 61
WORKING_BYTES = 31 << 20
# Multiples of this step add up exactly, so a model does not depend on how the rows were partitioned.
EXACT_STEP = 2.0**-21

# Per growing tree: negative gradient sum, hessian sum and row count, as [statistic, sampled feature, leaf, code].
Histograms = list[np.ndarray]
PackedHistograms = list[tuple[tuple[int, ...], bytes]]


class FeatureBundle(TypedDict):
    """Jointly dictionary-encoded features: `codes` is [feature, combination] and `choice` is each row's combination."""

    inputs: np.ndarray
    codes: np.ndarray
    choice: np.ndarray


class TrainingBlock(TypedDict):
    """Complete ranking groups stored contiguously, with each feature in one of the `bundles`.

    Groups with both positive and negative labels come first; `labels` and `sizes` cover only those.
    The remaining rows have no gradient, but still count towards leaf sizes.
    """

    bundles: list[FeatureBundle]
    labels: np.ndarray
    sizes: np.ndarray
    scores: np.ndarray


class TrainingPass(TypedDict):
    """Parameters for one training pass over the blocks.

    `routes` covers the finished trees whose `values` are not yet in the cached scores, followed by
    the `growing` trees, each described by its leaf count and sampled features.
    """

    routes: np.ndarray
    values: np.ndarray
    growing: list[tuple[int, np.ndarray]]
    truncation: int


def quantize(values: np.ndarray) -> np.ndarray:
    """Round values to multiples of `EXACT_STEP` so that their sums are exact."""
    return np.rint(values * (1 / EXACT_STEP)) * EXACT_STEP


def take_unchecked(
    table: np.ndarray, indices: np.ndarray, out: np.ndarray | None = None
) -> np.ndarray:
    """Return `table[indices]`, assuming valid indices. NumPy's "wrap" mode is twice as fast and avoids a copy."""
    return table.take(indices, axis=0, out=out, mode="wrap")


def raise_mmap_threshold() -> None:
    """Allocate and free a large, untouched array so glibc reuses memory for smaller ones, avoiding page faults."""
    np.empty(WORKING_BYTES, np.uint8)


def encode(inputs: pa.ListArray, cuts: Sequence[np.ndarray]) -> np.ndarray:
    """Encode rows of doubles as bin codes, indexed [feature, row]. Cut points are inclusive upper bounds."""
    columns = inputs.flatten().to_numpy(zero_copy_only=False).reshape(-1, len(cuts)).T
    codes = np.empty(columns.shape, np.min_scalar_type(max(map(len, cuts)) + 1))
    for feature_codes, values, cut_points in zip(codes, columns, cuts):
        feature_codes[:] = _bin_codes(values.copy(), cut_points)
    return codes


def _bin_codes(values: np.ndarray, cut_points: np.ndarray) -> np.ndarray:
    """Bin one feature. Long runs of equal values, as in customer-level features, are looked up once per run."""

    def find_bins(raw_values: np.ndarray) -> np.ndarray:
        codes = np.searchsorted(cut_points, raw_values) + 1
        codes[np.isnan(raw_values)] = 0
        return codes

    bits = values.view(f"u{values.itemsize}")
    changes = bits[1:] != bits[:-1]
    if np.count_nonzero(changes) * STEADY_RUN_ROWS >= len(values):
        return find_bins(values)
    run_offsets = np.flatnonzero(np.concatenate([[True], changes, [True]]))
    return find_bins(values.take(run_offsets[:-1])).repeat(np.diff(run_offsets))


def _iter_group_ranges(offsets: np.ndarray, rows: int) -> Iterator[tuple[int, int]]:
    """Iterate over group ranges of about `rows` rows each. `offsets` holds each group's start, then the row count."""
    return pairwise(
        [*np.unique(offsets[:-1] // rows, return_index=True)[1], len(offsets) - 1]
    )


def pack_blocks(
    cuts: Sequence[np.ndarray], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Encode a partition of (customer_id, lot, label, inputs) rows into blocks of complete groups.

    Rows within a group are sorted by `lot`, a hash that later breaks ties between equal scores.
    """
    encoded_batches = [
        (
            np.stack([column.to_numpy() for column in batch.columns[:3]]),
            encode(batch["inputs"], cuts),
        )
        for batch in batches
    ]
    if not encoded_batches:
        return
    (customer_ids, tiebreakers, labels), codes = (
        np.hstack(arrays) for arrays in zip(*encoded_batches)
    )
    order = np.lexsort((tiebreakers, customer_ids))
    offsets = np.flatnonzero(np.r_[1, np.diff(customer_ids[order]), 1])
    for start, end in _iter_group_ranges(offsets, BLOCK_ROWS):
        rows = order[offsets[start] : offsets[end]]
        arrays = {
            "codes": codes[:, rows],
            "labels": labels[rows] == 1,
            "sizes": np.diff(offsets[start : end + 1]),
        }
        yield pa.record_batch(
            {name: [array.tobytes()] for name, array in arrays.items()}
        )


def unpack_block(packed: Sequence[bytes]) -> TrainingBlock:
    """Deserialize a row from `pack_blocks` into a training block with scores initialized to zero."""
    codes, labels, sizes = (
        np.frombuffer(raw, dtype)
        for raw, dtype in zip(packed, (np.uint8, bool, np.int64))
    )
    positive_counts = np.add.reduceat(labels, np.cumsum(sizes) - sizes, dtype=np.int64)
    is_trainable = (positive_counts > 0) & (positive_counts < sizes)
    row_mask = np.repeat(is_trainable, sizes)
    bundles = _bundle_features(
        codes.reshape(-1, len(labels)).take(
            np.argsort(~row_mask, kind="stable"), axis=1
        )
    )
    return {
        "bundles": bundles,
        "labels": labels[row_mask],
        "sizes": sizes[is_trainable],
        "scores": np.zeros(row_mask.sum()),
    }


def _bundle_features(
    codes: np.ndarray, max_combinations: int | None = None
) -> list[FeatureBundle]:
    """Bundle features that vary together, such as article-level or customer-level features.

    A pass then reads each row once per bundle instead of once per feature.
    """
    max_combinations = max_combinations or max(
        FEW_COMBINATIONS, codes.shape[1] // ROWS_PER_COMBINATION
    )
    empty = FeatureBundle(
        inputs=np.empty(0, int),
        codes=np.empty((0, 1), codes.dtype),
        choice=np.zeros(codes.shape[1], int),
    )
    bundles: list[FeatureBundle] = []
    for feature, feature_codes in enumerate(codes):
        for i in reversed(range(len(bundles))):
            if extended := _try_add_feature(
                bundles[i], feature, feature_codes, max_combinations
            ):
                bundles[i] = extended
                break
        else:
            bundles.append(
                _try_add_feature(empty, feature, feature_codes, len(feature_codes))
            )
    return bundles


def _try_add_feature(
    bundle: FeatureBundle, number: int, feature_codes: np.ndarray, max_combinations: int
) -> FeatureBundle | None:
    """Return the bundle extended with feature `number`, or None if that would exceed `max_combinations`."""
    num_bins = int(feature_codes.max(initial=0)) + 1
    keys = bundle["choice"].astype(np.intp) * num_bins + feature_codes
    is_present = np.zeros(bundle["codes"].shape[1] * num_bins, bool)
    is_present[keys] = True
    if len(distinct_keys := np.flatnonzero(is_present)) > max_combinations:
        return None
    key_to_index = np.zeros(len(is_present), np.min_scalar_type(len(distinct_keys)))
    key_to_index[distinct_keys] = np.arange(len(distinct_keys))
    return {
        "inputs": np.append(bundle["inputs"], number),
        "codes": np.vstack(
            [
                bundle["codes"].take(distinct_keys // num_bins, axis=1),
                (distinct_keys % num_bins).astype(feature_codes.dtype),
            ]
        ),
        "choice": take_unchecked(key_to_index, keys),
    }


def _fold_steady_inputs(
    codes: np.ndarray, routes: np.ndarray
) -> list[tuple[np.ndarray, np.ndarray]]:
    """Build bitmask lookup tables, each paired with every row's index into it.

    Features that rarely change between rows, such as customer-level ones, share one run-length encoded
    table. The others are bundled, which keeps the tables few and small.
    """
    changes = codes[:, 1:] != codes[:, :-1]
    has_long_runs = np.count_nonzero(changes, axis=1) * STEADY_RUN_ROWS < codes.shape[1]
    tables = [
        (_bundle_routes(bundle, routes[~has_long_runs]), bundle["choice"])
        for bundle in _bundle_features(codes[~has_long_runs])
    ]
    if has_long_runs.any():
        is_run_start = np.r_[True, changes[has_long_runs].any(axis=0)]
        runs = FeatureBundle(
            inputs=np.flatnonzero(has_long_runs),
            codes=codes[:, is_run_start][has_long_runs],
            choice=is_run_start.cumsum() - 1,
        )
        tables.append((_bundle_routes(runs, routes), runs["choice"]))
    return tables


def find_leaves(codes: np.ndarray, routes: np.ndarray) -> np.ndarray:
    """Return each row's leaf slot, as [tree, row]. `routes` is indexed [feature, code, tree]."""
    return _find_leftmost_slots(_fold_steady_inputs(codes, routes))


def _block_leaves(
    block: TrainingBlock, routes: np.ndarray, rows: int | None = None
) -> np.ndarray:
    """Like `find_leaves`, for the first `rows` rows of a block."""
    num_trees = routes.shape[2]
    # NumPy gathers rows of two or four words much faster than rows of three.
    routes = routes[:, :, [0, 1, 2, 2]] if num_trees == 3 else routes
    tables = [
        (_bundle_routes(bundle, routes), bundle["choice"][:rows])
        for bundle in block["bundles"]
    ]
    return _find_leftmost_slots(tables)[:num_trees]


def _bundle_routes(bundle: FeatureBundle, routes: np.ndarray) -> np.ndarray:
    """Return the bitmask of reachable slots for each combination in a bundle, as [combination, tree]."""
    feature_masks = (
        take_unchecked(routes[feature], codes)
        for feature, codes in zip(bundle["inputs"], bundle["codes"])
    )
    return reduce(operator.iand, feature_masks)


def _find_leftmost_slots(tables: list[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
    (first_table, first_indices), *other_tables = tables
    leaves = np.empty((len(first_indices), first_table.shape[1]), np.uint8)
    chunk_size = max(1, CELLS_IN_CACHE // first_table.shape[1])
    for start in range(0, len(leaves), chunk_size):
        rows = slice(start, start + chunk_size)
        reachable = take_unchecked(first_table, first_indices[rows])
        for table, indices in other_tables:
            reachable &= take_unchecked(table, indices[rows])
        # Counting bits up to the lowest set bit gives the 1-based index of the leftmost reachable slot.
        reachable ^= reachable - 1
        np.bitwise_count(reachable, out=leaves[rows])
    return np.subtract(leaves.T, 1, order="C")


def sum_leaf_values(leaves: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Sum each row's leaf values over the first `len(values)` trees."""
    total = np.zeros(leaves.shape[1])
    for slots, tree_values in zip(leaves, values):
        total += take_unchecked(tree_values, slots)
    return total


def staged_scores(
    codes: np.ndarray, routes: np.ndarray, values: np.ndarray, stages: Sequence[int]
) -> np.ndarray:
    """Return each row's score at each of the ascending tree counts in `stages`, as [row, stage].

    Rows are scored against all trees in small chunks, so that their leaves stay in the CPU cache.
    """
    (first_table, first_indices), *other_tables = _fold_steady_inputs(codes, routes)
    scores = np.empty((len(first_indices), len(stages)))
    chunk_size = max(1, 2 * CELLS_IN_CACHE // len(values))
    buffers = np.empty((2, chunk_size, len(values)), np.uint64)
    padded_values = np.r_[0.0, values.ravel()]
    offsets = np.tile(
        np.arange(0, values.size, SLOTS, np.min_scalar_type(values.size)),
        (chunk_size, 1),
    )
    for start in range(0, len(scores), chunk_size):
        rows = slice(start, start + chunk_size)
        reachable, scratch = buffers[:, : len(first_indices[rows])]
        take_unchecked(first_table, first_indices[rows], reachable)
        for table, indices in other_tables:
            reachable &= take_unchecked(table, indices[rows], scratch)
        reachable ^= np.subtract(reachable, 1, out=scratch)
        leaves = reachable.view(np.int64)
        leaves[:] = np.bitwise_count(reachable) + offsets[: len(leaves)]
        leaf_values = take_unchecked(padded_values, leaves, scratch.view(float))
        for stage, (start_tree, end_tree) in enumerate(pairwise([0, *stages])):
            scores[rows, stage] = leaf_values[:, start_tree:end_tree].sum(axis=1)
    return scores.cumsum(axis=1)


def add_trees(
    routes: np.ndarray, values: np.ndarray, block: TrainingBlock
) -> TrainingBlock:
    """Return the block with the predictions of any finished trees added to its scores, without mutating it."""
    if not len(values):
        return block
    return {
        **block,
        "scores": block["scores"]
        + sum_leaf_values(_block_leaves(block, routes, len(block["scores"])), values),
    }


def _get_positions_in_groups(lengths: np.ndarray) -> np.ndarray:
    return np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)


def find_top_k_rows(
    group_ids: np.ndarray, scores: np.ndarray, tiebreakers: np.ndarray, k: int
) -> np.ndarray:
    """Return the row indices of each group's top `k` scores, breaking ties by ascending `tiebreakers`."""
    order = np.lexsort((tiebreakers, -scores, group_ids))
    return order[
        _get_positions_in_groups(np.unique(group_ids, return_counts=True)[1]) < k
    ]


def _argsort_within_groups(scores: np.ndarray, group_ids: np.ndarray) -> np.ndarray:
    """Return indices that stably sort each group by descending score. `group_ids` must be ascending.

    When group, score and row index fit into one integer, sorting those packed keys is several times faster.
    """
    scaled = scores * (-1 / EXACT_STEP)
    row_bits = len(scores).bit_length()
    score_bits = int(scaled.max() - (min_scaled := scaled.min())).bit_length()
    if (
        score_bits > min(53, 63 - int(group_ids[-1]).bit_length() - row_bits)
        or (np.rint(scaled) != scaled).any()
    ):
        return np.lexsort((-scores, group_ids))
    keys = (scaled - min_scaled).astype(np.int64)
    keys |= group_ids << score_bits
    keys <<= row_bits
    keys |= np.arange(len(scores))
    for start, end in pairwise(
        [*group_ids.searchsorted(group_ids[::ROWS_SORTED_TOGETHER]).tolist(), len(keys)]
    ):
        keys[start:end].sort()
    return keys & ((1 << row_bits) - 1)


def find_top_k_union(
    group_ids: np.ndarray, scores: np.ndarray, tiebreakers: np.ndarray, k: int
) -> np.ndarray:
    """Return the union of `find_top_k_rows` over the columns of `scores`. Groups are numbered from 0."""
    order = np.lexsort((tiebreakers, group_ids))
    sorted_group_ids = group_ids[order].astype(np.int64)
    is_top_k = _get_positions_in_groups(np.bincount(group_ids)) < k
    is_selected = np.zeros(len(order), bool)
    for score_column in scores.T:
        is_selected[
            _argsort_within_groups(score_column[order], sorted_group_ids)[is_top_k]
        ] = True
    return order[is_selected]


def compute_lambda_gradients(
    scores: np.ndarray, labels: np.ndarray, sizes: np.ndarray, truncation: int
) -> tuple[np.ndarray, np.ndarray]:
    """Compute each row's LambdaRank negative gradient and hessian. A positive lambda raises the score.

    Each positive-negative pair is weighted by the change in NDCG from swapping the two rows
    (Burges, "From RankNet to LambdaRank to LambdaMART", 2010). Only pairs with a row in
    the top `truncation` positions count, so the cost is linear in the group size.
    """
    gradients = _compute_packed_gradients(scores, labels, sizes, truncation)
    return gradients.real, gradients.imag


def _compute_packed_gradients(
    scores: np.ndarray, labels: np.ndarray, sizes: np.ndarray, truncation: int
) -> np.ndarray:
    """Compute negative gradients (real part) and hessians (imaginary part), so one complex addition sums both."""
    gradients = np.empty(len(scores), complex)
    offsets = np.r_[0, np.cumsum(sizes)]
    discounts = 1 / np.log2(np.arange(sizes.max(initial=truncation)) + 2)
    for start, end in _iter_group_ranges(offsets, ROWS_IN_CACHE):
        rows = slice(offsets[start], offsets[end])
        group_ids = np.repeat(np.arange(end - start), sizes[start:end])
        order = _argsort_within_groups(scores[rows], group_ids)
        ranked = take_unchecked(scores[rows], order), take_unchecked(
            labels[rows], order
        )
        gradients[rows][order] = _compute_ranked_gradients(
            *ranked, group_ids, sizes[start:end], discounts, truncation
        )
    return gradients


def _compute_ranked_gradients(
    score: np.ndarray,
    bought: np.ndarray,
    group_ids: np.ndarray,
    sizes: np.ndarray,
    discounts: np.ndarray,
    truncation: int,
) -> np.ndarray:
    """Compute packed gradients for groups already sorted by descending score."""
    ranks = _get_positions_in_groups(sizes)
    positives = np.flatnonzero(bought)
    row_discounts = take_unchecked(discounts, ranks)
    ideal_dcg = np.cumsum(discounts[:truncation])[
        np.minimum(np.bincount(group_ids[positives]), truncation) - 1
    ]
    pair_counts = np.where(
        ranks[positives] < truncation, sizes[group_ids[positives]], truncation
    )
    pair_offsets = np.cumsum(pair_counts) - pair_counts
    paired_rows = np.repeat(
        positives - ranks[positives] - pair_offsets, pair_counts
    ) + np.arange(pair_counts.sum())

    pair_lambdas = np.abs(
        row_discounts[positives].repeat(pair_counts)
        - take_unchecked(row_discounts, paired_rows)
    )
    pair_lambdas /= ideal_dcg[group_ids[positives]].repeat(pair_counts)
    pair_lambdas[take_unchecked(bought, paired_rows)] = 0
    score_diff = score[positives].repeat(pair_counts) - take_unchecked(
        score, paired_rows
    )
    with np.errstate(over="ignore"):
        misorder_prob = 1 / (1 + np.exp(score_diff, out=score_diff))
    pair_lambdas *= misorder_prob
    pair_hessians = pair_lambdas * (1 - misorder_prob)
    lambdas = -np.bincount(paired_rows, pair_lambdas, len(score))
    hessians = np.bincount(paired_rows, pair_hessians, len(score))
    lambdas[positives], hessians[positives] = np.add.reduceat(
        pair_lambdas, pair_offsets
    ), np.add.reduceat(pair_hessians, pair_offsets)
    gradients = np.empty(len(score), complex)
    gradients.real, gradients.imag = quantize(lambdas), quantize(hessians)
    return gradients


def summarize(work: TrainingPass, block: TrainingBlock) -> Histograms:
    """Build one block's histograms, used to grow each in-progress tree by one level."""
    raise_mmap_threshold()
    finished_routes, growing_routes = np.split(
        work["routes"], [len(work["values"])], axis=2
    )
    scores = add_trees(finished_routes, work["values"], block)["scores"]
    gradients = _compute_packed_gradients(
        scores, block["labels"], block["sizes"], work["truncation"]
    )
    leaf_counts, sampled_features = zip(*work["growing"])
    tree_groups = [
        (group, [leaf_counts[tree] for tree in group])
        for group in _group_trees(leaf_counts)
    ]
    joint_routes = np.dstack(
        [
            _combine_routes(growing_routes[:, :, group], shape)
            for group, shape in tree_groups
        ]
    )
    if max(leaf_counts) <= JOINT_LEAVES:
        joint_routes = joint_routes.astype(np.min_scalar_type((1 << JOINT_LEAVES) - 1))
    histograms = {}
    group_sums = [
        np.zeros((3, len(growing_routes), math.prod(shape), growing_routes.shape[1]))
        for _, shape in tree_groups
    ]
    _accumulate_histograms(
        group_sums, block["bundles"], _block_leaves(block, joint_routes), gradients
    )
    for (group, shape), sums in zip(tree_groups, group_sums):
        joint_histogram = sums.reshape(3, len(growing_routes), *shape, -1)
        for position, tree in enumerate(group):
            other_axes = tuple(
                2 + other for other in range(len(group)) if other != position
            )
            histograms[tree] = joint_histogram[:, sampled_features[tree]].sum(
                axis=other_axes
            )
    return [histograms[tree] for tree in range(len(leaf_counts))]


def _group_trees(leaf_counts: Sequence[int]) -> list[list[int]]:
    """Group trees with few leaf combinations, so that each group needs only one scan of the rows."""
    tree_groups: list[list[int]] = []
    for tree in sorted(range(len(leaf_counts)), key=lambda tree: -leaf_counts[tree]):
        for group in tree_groups:
            if (
                math.prod(leaf_counts[member] for member in (*group, tree))
                <= JOINT_LEAVES
            ):
                group.append(tree)
                break
        else:
            tree_groups.append([tree])
    return tree_groups


def _combine_routes(routes: np.ndarray, leaf_counts: Sequence[int]) -> np.ndarray:
    """Combine several trees' routes into those of a single tree with one slot per leaf combination."""
    slots = np.indices(leaf_counts, np.uint64).reshape(len(leaf_counts), -1)
    reachable = np.bitwise_and.reduce(routes[..., None] >> slots, axis=2) & np.uint64(1)
    return np.bitwise_or.reduce(
        reachable << np.arange(slots.shape[1], dtype=np.uint64), axis=2
    )


def _accumulate_histograms(
    group_sums: list[np.ndarray],
    bundles: list[FeatureBundle],
    leaves: np.ndarray,
    gradients: np.ndarray,
) -> None:
    """Fill each tree group's histogram in place from `leaves`, indexed [tree group, row].

    Only the most balanced tree bundle sums all rows. The others derive their largest region by histogram
    subtraction from the total. Region sizes are estimated from a sample, which affects only performance.
    """
    tree_bundles = list(
        _bundle_tree_groups(leaves, [sums.shape[2] for sums in group_sums])
    )
    region_sizes = [
        np.bincount(tree_bundle["choice"][::LEAF_SIZE_STRIDE])
        for tree_bundle in tree_bundles
    ]
    (num_stats, num_features, _, num_bins), total = group_sums[0].shape, None
    for tree_bundle, sizes in sorted(
        zip(tree_bundles, region_sizes), key=lambda pair: pair[1].max()
    ):
        regions, sums = tree_bundle["choice"], np.zeros(
            (num_stats, num_features, tree_bundle["codes"].shape[1], num_bins)
        )
        if total is None:
            for bundle in bundles:
                _add_up(sums, bundle, regions, gradients)
            total = sums.sum(axis=2)
        else:
            rows = np.flatnonzero(regions != (largest_region := int(sizes.argmax())))
            row_regions = take_unchecked(regions, rows)
            row_gradients = take_unchecked(
                gradients, rows[: rows.searchsorted(len(gradients))]
            )
            for bundle in bundles:
                _add_up(
                    sums,
                    {**bundle, "choice": take_unchecked(bundle["choice"], rows)},
                    row_regions,
                    row_gradients,
                )
            sums[:, :, largest_region] = total - sums.sum(axis=2)
        for group, region_to_leaf in zip(tree_bundle["inputs"], tree_bundle["codes"]):
            np.matmul(
                np.eye(group_sums[group].shape[2])[:, region_to_leaf],
                sums,
                out=group_sums[group],
            )


def _bundle_tree_groups(
    leaves: np.ndarray, leaf_counts: Sequence[int]
) -> Iterator[FeatureBundle]:
    """Yield bundles of tree groups, where each combination is a region: an intersection of their leaves.

    Consecutive trees have similar splits, so most leaf combinations are empty. With few non-empty
    regions, several tree groups can share one scan of the rows.
    """
    for start in range(0, len(leaves), TEAMS_PER_OVERLAY):
        groups = slice(start, start + TEAMS_PER_OVERLAY)
        is_present = np.zeros(math.prod(leaf_counts[groups]), bool)
        keys = np.zeros(leaves.shape[1], np.min_scalar_type(len(is_present)))
        for group_leaves, num_leaves in zip(leaves[groups], leaf_counts[groups]):
            keys *= num_leaves
            keys += group_leaves
        is_present[keys] = True
        distinct_keys = np.flatnonzero(is_present)
        for bundle in _bundle_features(
            np.array(np.unravel_index(distinct_keys, leaf_counts[groups])), MAX_REGIONS
        ):
            key_to_region = np.zeros(len(is_present), bundle["choice"].dtype)
            key_to_region[distinct_keys] = bundle["choice"]
            yield FeatureBundle(
                inputs=bundle["inputs"] + start,
                codes=bundle["codes"],
                choice=take_unchecked(key_to_region, keys),
            )


def _add_up(
    sums: np.ndarray, bundle: FeatureBundle, regions: np.ndarray, gradients: np.ndarray
) -> None:
    """Fill `sums` for a bundle's features by aggregating rows per (combination, region) cell, then per bin code.

    Rows are counted first, so that the wider gradient accumulators are allocated only for non-empty cells.
    """
    num_regions, num_bins = sums.shape[2:]
    table = np.zeros(bundle["codes"].shape[1] * num_regions, np.int32)
    cells = np.multiply(
        bundle["choice"], num_regions, dtype=np.min_scalar_type(len(table))
    )
    cells += regions
    for chunk in _iter_row_slices(len(cells)):
        np.add.at(table, cells[chunk].astype(np.intp), np.int32(1))
    used_cells = np.flatnonzero(table != 0)
    row_counts = take_unchecked(table, used_cells)
    gradient_sums = np.zeros(len(used_cells), complex)
    table[used_cells] = np.arange(len(used_cells), dtype=table.dtype)
    for chunk in _iter_row_slices(len(gradients)):
        np.add.at(
            gradient_sums,
            take_unchecked(table, cells[chunk]).astype(np.intp),
            gradients[chunk],
        )
    combination = used_cells // num_regions
    bin_offsets = (used_cells - combination * num_regions) * num_bins
    statistics = np.array([gradient_sums.real, gradient_sums.imag, row_counts])
    for feature, codes in zip(bundle["inputs"], bundle["codes"]):
        bin_indices = bin_offsets + take_unchecked(codes, combination)
        for bin_sums, cell_sums in zip(sums[:, feature], statistics):
            bin_sums[:] = np.bincount(
                bin_indices, cell_sums, num_regions * num_bins
            ).reshape(num_regions, num_bins)


def _iter_row_slices(rows: int) -> Iterator[slice]:
    return (
        slice(start, min(start + ROWS_IN_CACHE, rows))
        for start in range(0, rows, ROWS_IN_CACHE)
    )


def merge_histograms(left: Histograms, right: Histograms) -> Histograms:
    """Add two lists of histograms element-wise."""
    return [a + b for a, b in zip(left, right)]


def total_of(parts: Iterable[Histograms]) -> list[PackedHistograms]:
    """Merge and compress histograms for transfer. Return a one-element list, or an empty list for empty input."""
    parts = iter(parts)
    return [
        [_compress_histogram(sums) for sums in reduce(merge_histograms, parts, first)]
        for first in islice(parts, 1)
    ]


def _compress_histogram(sums: np.ndarray) -> tuple[tuple[int, ...], bytes]:
    """Compress losslessly with zstd. Bytes are grouped by significance, since the low-order ones are mostly zero."""
    return sums.shape, pa.compress(
        sums.reshape(-1, 1).view(np.uint8).T.tobytes(), "zstd", asbytes=True
    )


def unpack_histograms(packed: PackedHistograms) -> Histograms:
    """Decompress histograms packed by `total_of`."""
    planes = (
        np.frombuffer(pa.decompress(raw, 8 * math.prod(shape), "zstd"), np.uint8)
        for shape, raw in packed
    )
    return [
        plane.reshape(8, -1).T.copy().view(float).reshape(shape)
        for plane, (shape, _) in zip(planes, packed)
    ]

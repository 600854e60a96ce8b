"""Tests for the learning-to-rank model: gradients, trees, scoring, and invariance to partitioning and batching."""

from __future__ import annotations

import math
import tracemalloc
from dataclasses import replace
from itertools import product

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, posexplode, sequence, xxhash64

from rackrank.errors import InputError
from rackrank.functions.literals import create_local_df
from rackrank.models import bitsets, kernels, lambdamart
from rackrank.models.binning import find_cuts
from rackrank.models.lambdamart import fit_ranker
from rackrank.models.ranker import Ranker
from rackrank.models.settings import RankerSettings
from rackrank.models.trees import GrowingTree, Node, stack_routes, stack_leaf_values
from rackrank.operators.evaluation import compare_model_scores
from rackrank.operators.lists import top_k
from rackrank.sources.shipping import ship_package
from tests.helpers import assert_rows_equal, route_rows_to_leaves, session_settings

FEATURE_COLUMNS = ("signal", "gap", "noise")
SMALL_RANKER_SETTINGS = RankerSettings(
    trees=24,
    max_leaves=7,
    max_depth=3,
    min_leaf_rows=20,
    learning_rate=0.2,
    leaf_penalty=1.0,
)


@pytest.fixture(scope="module")
def table(spark):
    """Training data where a high signal or null gap makes a purchase likely. One customer has a third of the rows."""
    rng = np.random.default_rng(1)
    rows = []
    for article in range(3000):
        signal = float(rng.integers(-10, 10))
        gap = None if rng.random() < 0.05 else rng.random()
        is_purchased = rng.random() < (0.8 if signal > 7 or gap is None else 0.01)
        rows.append(
            (
                -(2**63) if article % 3 == 0 else article % 101,
                article,
                signal,
                gap,
                rng.normal(),
                int(is_purchased),
            )
        )
    return create_local_df(
        spark,
        rows,
        "customer_id long, article_id long, signal double, gap double, noise double, label int",
    )


@pytest.fixture(scope="module")
def ranker(table):
    return fit_ranker(table, SMALL_RANKER_SETTINGS, FEATURE_COLUMNS)


def test_initial_gradients_match_hand_computed_values():
    lambdas, hessians = kernels.compute_lambda_gradients(
        np.zeros(3), np.array([False, True, False]), np.array([3]), 30
    )
    assert lambdas == pytest.approx([-0.184535, 0.25, -0.065465], abs=1e-6)
    assert hessians == pytest.approx([0.092268, 0.125, 0.032732], abs=1e-6)


@pytest.mark.parametrize("truncation", [1, 5, 100])
def test_gradients_match_pairwise_reference(truncation):
    rng = np.random.default_rng(truncation)
    group_sizes = np.array([1, 2, 40, 7, 25])
    scores = rng.integers(-4, 4, group_sizes.sum()) / 2
    labels = rng.random(group_sizes.sum()) < 0.3
    expected = np.zeros((2, group_sizes.sum()))
    for indices in np.split(np.arange(group_sizes.sum()), group_sizes.cumsum()[:-1]):
        ranks = {
            row: rank
            for rank, row in enumerate(sorted(indices, key=lambda row: -scores[row]), 1)
        }
        ideal_dcg = sum(
            1 / math.log2(p + 2) for p in range(min(truncation, labels[indices].sum()))
        )
        for pos, neg in product(indices[labels[indices]], indices[~labels[indices]]):
            if min(ranks[pos], ranks[neg]) <= truncation:
                delta_ndcg = (
                    abs(1 / math.log2(1 + ranks[pos]) - 1 / math.log2(1 + ranks[neg]))
                    / ideal_dcg
                )
                misorder_prob = 1 / (1 + math.exp(scores[pos] - scores[neg]))
                expected[0, [pos, neg]] += (
                    delta_ndcg * misorder_prob,
                    -delta_ndcg * misorder_prob,
                )
                expected[1, [pos, neg]] += (
                    delta_ndcg * misorder_prob * (1 - misorder_prob)
                )
    assert np.allclose(
        kernels.compute_lambda_gradients(scores, labels, group_sizes, truncation),
        expected,
        atol=1e-6,
    )


def test_bin_edges_fall_between_values_and_isolate_rare_positive_value(spark):
    df = spark.range(20_000).selectExpr(
        "double(id % 3 - 1) AS few",
        "pow(1.1, id % 200) AS many",
        "double(NULL) AS none",
        "int(id % 200 = 150) AS label",
    )
    few_cuts, many_cuts, null_cuts = find_cuts(df, ["few", "many", "none"], 16)
    assert (few_cuts.tolist(), null_cuts.tolist()) == ([-0.5, 0.5], [])
    assert 12 <= len(many_cuts) <= 15
    assert (
        np.searchsorted(many_cuts, 1.1 ** np.arange(200))
        == np.searchsorted(many_cuts, 1.1**150)
    ).sum() <= 10


def test_stump_uses_best_split_and_newton_step(table):
    settings = replace(SMALL_RANKER_SETTINGS, trees=1, max_leaves=2, input_share=1.0)
    root, left, right = fit_ranker(table, settings, ["signal"]).nodes
    pdf = table.orderBy("customer_id", xxhash64("customer_id", "article_id")).toPandas()
    group_sizes = pdf.groupby("customer_id").size().to_numpy()
    lambdas, hessians = kernels.compute_lambda_gradients(
        np.zeros(len(pdf)), pdf.label.to_numpy() == 1, group_sizes, settings.truncation
    )

    def newton_step(mask):
        return lambdas[mask].sum() / (hessians[mask].sum() + settings.leaf_penalty)

    def split_at(threshold):
        return pdf.signal <= threshold, pdf.signal > threshold

    best_threshold = max(
        np.arange(-9.5, 9),
        key=lambda cut: sum(
            newton_step(mask) * lambdas[mask].sum() for mask in split_at(cut)
        ),
    )
    assert root.threshold == best_threshold
    assert [left.leaf_value, right.leaf_value] == pytest.approx(
        [0.2 * newton_step(mask) for mask in split_at(best_threshold)], abs=1e-6
    )


def test_trees_respect_limits_and_scores_equal_sum_of_leaf_values(table, ranker):
    scored_pdf = ranker.score(table).toPandas()
    expected = np.zeros(len(scored_pdf))
    for tree in range(1, SMALL_RANKER_SETTINGS.trees + 1):
        nodes = [node for node in ranker.nodes if node.tree == tree]
        assert len({node.feature for node in nodes} - {None}) <= 2
        leaves = route_rows_to_leaves(nodes, scored_pdf)
        assert 1 < len(leaves) <= SMALL_RANKER_SETTINGS.max_leaves
        for leaf, row_indices in leaves:
            assert len(row_indices) >= SMALL_RANKER_SETTINGS.min_leaf_rows
            expected[row_indices] += leaf.leaf_value
    assert (scored_pdf.score == expected).all()


def test_ranker_learns_synthetic_signals_including_missing_values(table, ranker):
    scored_pdf = ranker.score(table).toPandas()
    baseline_p99 = scored_pdf[
        (scored_pdf.signal <= 7) & scored_pdf.gap.notna()
    ].score.quantile(0.99)
    assert scored_pdf[scored_pdf.signal > 7].score.median() > baseline_p99
    assert scored_pdf[scored_pdf.gap.isna()].score.median() > baseline_p99


def test_model_is_invariant_to_partitioning_and_cache_eviction(
    table, ranker, monkeypatch
):
    original_summarize = lambdamart._ScoredBlocks.summarize
    sc = table.sparkSession.sparkContext

    def evict_cache_and_summarize(blocks, *trees):
        for rdd in sc._jsc.getPersistentRDDs().values():
            rdd.unpersist(True)
        return original_summarize(blocks, *trees)

    monkeypatch.setattr(lambdamart, "_tasks_per_pass", lambda *_: 7)
    monkeypatch.setattr(lambdamart, "SUMS_PER_MERGE", 3)
    monkeypatch.setattr(kernels, "BLOCK_ROWS", 100)
    monkeypatch.setattr(
        lambdamart._ScoredBlocks, "summarize", evict_cache_and_summarize
    )
    assert (
        fit_ranker(table.repartition(5), SMALL_RANKER_SETTINGS, FEATURE_COLUMNS).nodes
        == ranker.nodes
    )


def test_tasks_per_pass_avoids_underutilized_final_wave():
    assert [
        lambdamart._tasks_per_pass(num_rows, 8)
        for num_rows in (10, 35_000, 10**6, 17 * 10**6)
    ] == [2, 4, 8, 16]


def test_large_query_group_is_ranked_without_splitting(spark):
    customer_df = spark.range(100_000).selectExpr(
        "1L AS customer_id",
        "id AS article_id",
        "double(id % 2) AS signal",
        "int(id % 14 = 1 OR id = 4) AS label",
    )
    root, left, right = fit_ranker(
        customer_df, replace(SMALL_RANKER_SETTINGS, trees=1, max_depth=1), ["signal"]
    ).nodes
    pdf = (
        customer_df.orderBy(xxhash64("customer_id", "article_id")).toArrow().to_pandas()
    )
    discount, lambdas, hessians = (
        1 / np.log2(np.arange(len(pdf)) + 2),
        np.zeros(len(pdf)),
        np.zeros(len(pdf)),
    )
    for rank in range(SMALL_RANKER_SETTINGS.truncation):
        label_diff = (pdf.label[rank] - pdf.label.to_numpy()) * (
            np.arange(len(pdf)) > rank
        )
        pair_lambdas = (
            label_diff
            * (discount[rank] - discount)
            / discount[: SMALL_RANKER_SETTINGS.truncation].sum()
            / 2
        )
        lambdas, hessians = lambdas - pair_lambdas, hessians + abs(pair_lambdas) / 2
        lambdas[rank], hessians[rank] = (
            lambdas[rank] + pair_lambdas.sum(),
            hessians[rank] + abs(pair_lambdas).sum() / 2,
        )
    expected = [
        0.2
        * lambdas[pdf.signal == value].sum()
        / (hessians[pdf.signal == value].sum() + 1)
        for value in (0, 1)
    ]
    assert root.threshold == 0.5 and [
        left.leaf_value,
        right.leaf_value,
    ] == pytest.approx(expected, abs=1e-5)


def test_zero_gradient_rows_count_towards_min_leaf_rows(spark):
    df = spark.range(80).selectExpr(
        "id div 4 AS customer_id",
        "id AS article_id",
        "double(id % 2) AS signal",
        "int(id = 1) AS label",
    )
    settings = replace(SMALL_RANKER_SETTINGS, trees=1, max_depth=1, min_leaf_rows=40)
    assert len(fit_ranker(df, settings, ["signal"]).nodes) == 3
    assert (
        len(fit_ranker(df.filter("customer_id < 19"), settings, ["signal"]).nodes) == 1
    )


def test_zero_split_lag_matches_sequential_boosting(table):
    settings = replace(
        SMALL_RANKER_SETTINGS, trees=4, max_depth=2, split_lag=0, input_share=1.0
    )
    rounded_df = table.withColumn("noise", F.round("noise"))
    model = fit_ranker(rounded_df, settings, ["signal", "noise"])
    pdf = (
        model.score(rounded_df)
        .orderBy("customer_id", xxhash64("customer_id", "article_id"))
        .toPandas()
    )
    group_sizes = pdf.groupby("customer_id").size().to_numpy()
    scores = np.zeros(len(pdf))
    left_masks = [
        (pdf[name] <= cut).to_numpy()
        for name in ("signal", "noise")
        for cut in sorted(set(pdf[name]))
    ]

    def newton_step(mask):
        return lambdas[mask].sum() / (hessians[mask].sum() + settings.leaf_penalty)

    def find_best_split(leaf):
        splits = [[leaf & left, leaf & ~left] for left in left_masks]
        candidates = [
            [leaf],
            *(
                split
                for split in splits
                if min(map(np.sum, split)) >= settings.min_leaf_rows
            ),
        ]
        return max(
            candidates,
            key=lambda split: sum(
                newton_step(mask) * lambdas[mask].sum() for mask in split
            ),
        )

    for _ in range(settings.trees):
        lambdas, hessians = kernels.compute_lambda_gradients(
            scores, pdf.label.to_numpy() == 1, group_sizes, settings.truncation
        )
        for leaf in (
            mask
            for child in find_best_split(np.ones(len(pdf), bool))
            for mask in find_best_split(child)
        ):
            scores[leaf] += settings.learning_rate * newton_step(leaf)
    assert np.allclose(pdf.score, scores, atol=1e-5)


def test_one_split_per_pass_matches_leaf_wise_growth_at_any_depth(table):
    settings = replace(
        SMALL_RANKER_SETTINGS,
        trees=1,
        max_leaves=24,
        max_depth=23,
        splits_per_pass=1,
        input_share=1.0,
    )
    rounded_df = table.withColumn("noise", F.round(col("noise") * 2))
    model = fit_ranker(rounded_df, settings, ["signal", "noise"])
    pdf = (
        model.score(rounded_df)
        .orderBy("customer_id", xxhash64("customer_id", "article_id"))
        .toPandas()
    )
    group_sizes = pdf.groupby("customer_id").size().to_numpy()
    labels = pdf.label.to_numpy() == 1
    lambdas, hessians = kernels.compute_lambda_gradients(
        np.zeros(len(pdf)), labels, group_sizes, settings.truncation
    )
    left_masks = [
        (pdf[name] <= cut).to_numpy()
        for name in ("signal", "noise")
        for cut in sorted(set(pdf[name]))
    ]

    def newton_step(mask):
        return lambdas[mask].sum() / (hessians[mask].sum() + settings.leaf_penalty)

    def compute_gain(split):
        left, right, parent = (
            newton_step(mask) * lambdas[mask].sum()
            for mask in (*split, split[0] | split[1])
        )
        return left + right - parent

    leaf_ids, depth = np.zeros((2, len(pdf)), int)
    for new_leaf in range(1, settings.max_leaves):
        splits = [
            ((leaf_ids == leaf) & left, (leaf_ids == leaf) & ~left)
            for leaf in range(new_leaf)
            for left in left_masks
        ]
        left, right = max(
            (
                split
                for split in splits
                if min(map(np.sum, split)) >= settings.min_leaf_rows
            ),
            key=compute_gain,
        )
        leaf_ids[right] = new_leaf
        depth[left | right] += 1
    assert depth.max() > 6
    assert np.allclose(
        pdf.score,
        [settings.learning_rate * newton_step(leaf_ids == leaf) for leaf in leaf_ids],
        atol=1e-5,
    )


def test_split_lag_approximates_sequential_boosting(table, ranker):
    sequential_ranker = fit_ranker(
        table, replace(SMALL_RANKER_SETTINGS, split_lag=0), FEATURE_COLUMNS
    )
    scored_df = ranker.score(
        sequential_ranker.score(table).withColumnRenamed("score", "plain")
    )
    assert scored_df.corr("score", "plain") > 0.95


def test_recommend_matches_top_k_of_scores(table, ranker):
    assert_rows_equal(
        ranker.recommend(table.repartition(3), k=5), top_k(ranker.score(table), k=5)
    )


def test_staged_score_uses_only_first_n_trees(table, ranker):
    truncated_ranker = replace(ranker, settings=replace(SMALL_RANKER_SETTINGS, trees=3))
    staged_df = ranker.score_in_stages(
        truncated_ranker.score(table), [3, SMALL_RANKER_SETTINGS.trees]
    )
    assert staged_df.filter("scores[0] != score OR scores[1] = score").isEmpty()


def test_ranker_round_trips_and_requires_all_features(spark, table, ranker, tmp_path):
    ranker.save(spark, str(tmp_path))
    loaded = Ranker.load(spark.newSession(), str(tmp_path))
    reordered_df = table.select(*reversed(table.columns))
    assert_rows_equal(
        loaded.score(reordered_df).select("article_id", "score"),
        ranker.score(table).select("article_id", "score"),
    )
    with pytest.raises(InputError, match="column gap is missing"):
        loaded.score(table.drop("gap"))
    with pytest.raises(InputError, match="No ranker"):
        Ranker.load(spark, str(tmp_path / "absent"))


def test_scores_are_zero_without_positive_labels(table, caplog):
    model = fit_ranker(
        table.withColumn("label", lit(0)), SMALL_RANKER_SETTINGS, FEATURE_COLUMNS
    )
    assert (
        len(model.nodes) == SMALL_RANKER_SETTINGS.trees
        and "every score will be 0" in caplog.text
    )
    assert_rows_equal(model.score(table).select("score").distinct(), [(0.0,)])


def test_rejects_invalid_settings():
    with pytest.raises(ValueError, match="max_leaves.*input_share"):
        RankerSettings(max_leaves=65, input_share=0)


def test_six_growing_trees_get_exact_histograms_from_three_scans(monkeypatch):
    rng = np.random.default_rng(2)
    group_sizes = np.full(400, 50)
    scans = []
    original_add_up = kernels._add_up
    codes = rng.integers(0, 32, (5, group_sizes.sum()), np.uint8)
    labels = np.arange(group_sizes.sum()) % 50 == 7
    labels[17_000:] = False
    block = kernels.unpack_block(
        [codes.tobytes(), labels.tobytes(), group_sizes.tobytes()]
    )
    statistics = [
        *kernels.compute_lambda_gradients(
            np.zeros(len(labels)), labels, group_sizes, 30
        ),
        None,
    ]
    monkeypatch.setattr(
        kernels, "_add_up", lambda *args: scans.append(original_add_up(*args))
    )
    trees = []
    for _ in range(6):
        trees.append(
            GrowingTree(
                len(codes), RankerSettings(leaf_penalty=0.01, min_leaf_rows=5), rng
            )
        )
        routes = stack_routes(trees)
        growing = [(tree.leaves, tree.drawn) for tree in trees]
        training_pass = kernels.TrainingPass(
            routes=routes, values=stack_leaf_values([]), growing=growing, truncation=30
        )
        scans.clear()
        for tree, leaf_ids, histogram in zip(
            trees,
            kernels.find_leaves(codes, routes),
            kernels.summarize(training_pass, block),
        ):
            cells = leaf_ids.astype(int) * 32 + codes[tree.drawn]
            expected = [
                [np.bincount(cell, weights, tree.leaves * 32) for cell in cells]
                for weights in statistics
            ]
            assert np.array_equal(histogram.ravel(), np.ravel(expected))
            tree.grow(histogram)
    assert trees[0].leaves > 16 and len(scans) <= 3 * len(block["bundles"])


@pytest.mark.parametrize("step", [0.25, 1e-9, 2.0**40])
def test_argsort_within_groups_is_exact_at_any_score_scale(step):
    scores = np.random.default_rng(3).integers(-5, 5, 300) * step
    group_ids = np.arange(300) // 40
    assert kernels._argsort_within_groups(scores, group_ids).tolist() == sorted(
        range(300), key=lambda row: (group_ids[row], -scores[row])
    )


def test_scoring_does_not_materialize_full_leaf_index_matrix(ranker):
    nodes = [
        node._replace(tree=node.tree + copy * SMALL_RANKER_SETTINGS.trees)
        for copy in range(20)
        for node in ranker.nodes
    ]
    large_ranker = replace(
        ranker,
        nodes=nodes,
        settings=replace(SMALL_RANKER_SETTINGS, trees=20 * SMALL_RANKER_SETTINGS.trees),
    )
    features = pa.array(
        np.random.default_rng(4).integers(-4, 4, (50_000, 3)).astype(float).tolist()
    )
    cuts, trees = large_ranker.laid_out()
    codes = kernels.encode(features, cuts)
    routes = stack_routes(trees)
    leaf_values = stack_leaf_values(trees)
    tracemalloc.start()
    scores = kernels.staged_scores(codes, routes, leaf_values, [len(trees)])
    peak_bytes = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak_bytes < len(features) * len(trees) / 4
    assert (
        scores[:, 0]
        == kernels.sum_leaf_values(kernels.find_leaves(codes, routes), leaf_values)
    ).all()


def test_scores_stay_aligned_with_rows_across_combined_arrow_batches(
    spark, table, ranker
):
    replicated_df = table.withColumn(
        "copy", explode(sequence(lit(1), lit(40)))
    ).coalesce(1)
    with session_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "777"}
    ):
        assert_rows_equal(
            ranker.score(replicated_df).drop("copy").distinct(), ranker.score(table)
        )


def test_candidate_pruning_reduces_rows_and_preserves_map_at_every_stage(table, ranker):
    stages = [1, 5, SMALL_RANKER_SETTINGS.trees]
    truth_df = table.filter("label = 1").select("customer_id", "article_id")
    pruned_df = ranker.contenders(table.repartition(2), stages, "label", k=3)
    assert pruned_df.count() < table.count() / 2
    actual_df, expected_df = (
        compare_model_scores(truth_df, df, len(stages), k=3).select(
            "buyers", posexplode("maps")
        )
        for df in (pruned_df, ranker.score_in_stages(table, stages))
    )
    assert_rows_equal(actual_df, expected_df)


def test_recommend_with_inputs_returns_features_including_nulls(table, ranker):
    actual_df = ranker.recommend_with_inputs(table.repartition(3), k=5)
    assert_rows_equal(
        actual_df,
        top_k(ranker.score(table), k=5)
        .join(table, ["customer_id", "article_id"])
        .select(actual_df.columns),
    )
    assert not actual_df.filter("gap IS NULL").isEmpty()


def test_partial_histograms_merge_into_one_compact_exact_total(spark):
    ship_package(spark)
    histograms = (
        np.random.default_rng(5).integers(-9999, 9999, (35, 3, 12, 4, 32))
        * kernels.EXACT_STEP
    )
    partials_rdd = spark.sparkContext.parallelize(
        [[histogram] for histogram in histograms], 40
    ).mapPartitions(kernels.total_of)
    (packed,) = lambdamart._merge_histograms(partials_rdd).collect()
    assert np.array_equal(kernels.unpack_histograms(packed), [histograms.sum(axis=0)])
    assert len(packed[0][1]) < histograms[0].nbytes / 2


def test_scoring_routes_customer_features_once_per_run_of_rows(monkeypatch):
    rng = np.random.default_rng(6)
    bundled_routes = []
    original_bundle_routes = kernels._bundle_routes
    article_codes, customer_codes = rng.integers(0, 32, (2, 2, 100), np.uint8)
    codes = np.vstack([np.tile(article_codes, 100), customer_codes.repeat(100, axis=1)])
    routes = rng.integers(0, 2**63, (4, 32, 9), np.uint64) | np.uint64(2**63)
    leaf_values = kernels.quantize(rng.random((9, kernels.SLOTS)))
    reachable = np.bitwise_and.reduce(
        [route_table[code] for route_table, code in zip(routes, codes)]
    )
    expected = leaf_values[
        np.arange(9), np.bitwise_count(~reachable & (reachable - 1))
    ].sum(axis=1)
    monkeypatch.setattr(
        kernels,
        "_bundle_routes",
        lambda *args: bundled_routes.append(original_bundle_routes(*args))
        or bundled_routes[-1],
    )
    assert np.array_equal(
        kernels.staged_scores(codes, routes, leaf_values, [9])[:, 0], expected
    )
    assert sum(map(len, bundled_routes)) <= 200


def test_grid_search_reuses_packed_rows_and_matches_separate_fits(table, monkeypatch):
    grid = [
        replace(SMALL_RANKER_SETTINGS, trees=2, **overrides)
        for overrides in ({}, {"max_depth": 1}, {"bins": 8})
    ]
    expected = [fit_ranker(table, settings, FEATURE_COLUMNS) for settings in grid]
    pack_calls, original_pack = [], lambdamart._pack
    monkeypatch.setattr(
        lambdamart,
        "_pack",
        lambda *args: pack_calls.append(args) or original_pack(*args),
    )
    assert lambdamart.fit_rankers(table, grid, FEATURE_COLUMNS) == expected
    assert len(pack_calls) == 2


def test_concurrent_fits_split_available_cores(spark, table, monkeypatch):
    cores_per_fit = []
    monkeypatch.setattr(
        lambdamart,
        "_tasks_per_pass",
        lambda _, cores: cores_per_fit.append(cores) or cores,
    )

    def fit():
        return fit_ranker(
            table, replace(SMALL_RANKER_SETTINGS, trees=1), FEATURE_COLUMNS
        )

    assert lambdamart.fit_side_by_side(spark, fit, fit) == [fit()] * 2
    assert cores_per_fit == [2, 2, 4]


@pytest.mark.filterwarnings("error")
def test_gradients_are_invariant_to_sort_batch_size(monkeypatch):
    rng = np.random.default_rng(7)
    group_sizes = np.array([1, 700, 3, 3, 90, 256, 40])
    scores = rng.choice([-900, -0.5, 0, 2, 900], group_sizes.sum())
    labels = rng.random(group_sizes.sum()) < 0.1
    results = []
    for batch_size in (1, 100, group_sizes.sum()):
        monkeypatch.setattr(kernels, "ROWS_SORTED_TOGETHER", batch_size)
        results.append(
            kernels.compute_lambda_gradients(scores, labels, group_sizes, 30)
        )
    assert np.isfinite(results).all() and (np.array(results) == results[-1]).all()


@pytest.mark.parametrize(("leaves", "word_bytes"), [(32, 4), (33, 8)])
def test_growing_trees_use_32_bit_masks_for_up_to_32_leaves(
    monkeypatch, leaves, word_bytes
):
    codes = np.arange(leaves, dtype=np.uint8)
    bitmasks = []
    original_block_leaves = kernels._block_leaves
    block = kernels.unpack_block(
        [codes.tobytes(), (codes == 0).tobytes(), np.int64(leaves).tobytes()]
    )
    routes = (np.uint64(1) << codes).reshape(1, leaves, 1)
    monkeypatch.setattr(
        kernels,
        "_block_leaves",
        lambda *args: bitmasks.append(args[1]) or original_block_leaves(*args),
    )
    training_pass = kernels.TrainingPass(
        routes=routes,
        values=stack_leaf_values([]),
        growing=[(leaves, np.array([0]))],
        truncation=30,
    )
    assert np.array_equal(
        kernels.summarize(training_pass, block)[0][2, 0], np.eye(leaves)
    )
    assert [bitmask.itemsize for bitmask in bitmasks] == [word_bytes]


def test_encode_searches_once_per_run_of_equal_values_including_nulls(monkeypatch):
    search_sizes = []
    original_searchsorted = np.searchsorted
    monkeypatch.setattr(
        np,
        "searchsorted",
        lambda cuts, values: search_sizes.append(len(values))
        or original_searchsorted(cuts, values),
    )
    features = pa.array(
        [
            [run_value, float(row % 3)]
            for run_value in (None, 1.0, 1.5, math.inf)
            for row in range(30)
        ]
    )
    run_codes, varying_codes = kernels.encode(
        features, [np.array([1.0, 2.0]), np.array([0.5])]
    ).tolist()
    assert (run_codes, varying_codes) == (sorted([0, 1, 2, 3] * 30), [1, 2, 2] * 40)
    assert search_sizes == [4, 120]


def make_random_ranker(rng, depths):
    """Build a ranker with one random tree per depth. One path always reaches that depth; others may end early."""
    nodes = []

    def grow(tree, node, remaining_depth, on_longest_path):
        if not remaining_depth or (not on_longest_path and rng.random() < 0.4):
            nodes.append(
                Node(tree, node, leaf_value=float(kernels.quantize(rng.normal())))
            )
            return
        split = (
            FEATURE_COLUMNS[rng.integers(3)],
            float(rng.integers(-9, 9)),
            bool(rng.integers(2)),
        )
        children = 2 * node + 1, 2 * node + 2
        nodes.append(Node(tree, node, *split, *children))
        deepest_child = rng.choice(children)
        for child in children:
            grow(
                tree,
                child,
                remaining_depth - 1,
                on_longest_path and child == deepest_child,
            )

    for tree, depth in enumerate(depths, start=1):
        grow(tree, 0, depth, True)
    return Ranker(
        FEATURE_COLUMNS, nodes, replace(SMALL_RANKER_SETTINGS, trees=len(depths))
    )


@pytest.mark.parametrize("rows", [1, 65, bitsets.ROWS_PER_CHUNK + 17])
@pytest.mark.parametrize("depth", [0, 1, 6, 7, 8])
def test_scores_match_tree_traversal_and_only_deep_trees_use_row_wise_routing(
    monkeypatch, depth, rows
):
    rng = np.random.default_rng(depth)
    stages = [1, 4, 4, 13]
    fold_calls = []
    original_fold = kernels._fold_steady_inputs
    model = make_random_ranker(rng, [depth, 0, depth // 2, *[depth] * 10])
    features = np.where(
        rng.random((rows, 3)) < 0.2, np.nan, rng.integers(-10, 10, (rows, 3))
    )
    tree_scores = np.zeros((rows, stages[-1] + 1))
    features_pdf = pd.DataFrame(features, columns=FEATURE_COLUMNS)
    for tree in range(1, stages[-1] + 1):
        for leaf, row_indices in route_rows_to_leaves(
            [node for node in model.nodes if node.tree == tree], features_pdf
        ):
            tree_scores[row_indices, tree] = leaf.leaf_value
    monkeypatch.setattr(
        kernels,
        "_fold_steady_inputs",
        lambda *args: fold_calls.append(args) or original_fold(*args),
    )
    scores = model._evaluator(stages)(pa.chunked_array([features.tolist()]))
    assert np.array_equal(scores, tree_scores.cumsum(axis=1)[:, stages])
    assert bool(fold_calls) == (depth > 7)


@pytest.mark.parametrize("rare_rows", [0, 40])
def test_later_scans_skip_largest_leaf_and_keep_histograms_exact(
    monkeypatch, rare_rows
):
    rng = np.random.default_rng(8)
    group_sizes = np.full(80, 50)
    scan_sizes = []
    original_add_up = kernels._add_up
    codes = rng.integers(0, 20, (2, group_sizes.sum()), np.uint8)
    labels = np.arange(group_sizes.sum()) % 100 == 7
    codes[1, rng.permutation(len(labels))[rare_rows:]] = 5
    block = kernels.unpack_block(
        [codes.tobytes(), labels.tobytes(), group_sizes.tobytes()]
    )
    routes = np.full((2, 20, 2), ~np.uint64(0))
    routes[0, :, 0] = routes[1, :, 1] = 1 << np.arange(20)
    training_pass = kernels.TrainingPass(
        routes=routes,
        values=stack_leaf_values([]),
        growing=[(20, np.arange(2))] * 2,
        truncation=30,
    )
    statistics = [
        *kernels.compute_lambda_gradients(
            np.zeros(len(labels)), labels, group_sizes, 30
        ),
        None,
    ]
    monkeypatch.setattr(
        kernels,
        "_add_up",
        lambda *args: scan_sizes.append(len(args[-2])) or original_add_up(*args),
    )
    for leaf_ids, histogram in zip(codes, kernels.summarize(training_pass, block)):
        cells = leaf_ids.astype(int) * 20 + codes
        expected = [
            [np.bincount(cell, weights, 400) for cell in cells]
            for weights in statistics
        ]
        assert np.array_equal(histogram.ravel(), np.ravel(expected))
    assert sum(scan_sizes) <= (len(labels) + rare_rows) * len(block["bundles"])


@pytest.mark.parametrize(
    ("trees", "most_regions", "sweeps"),
    [(3, 512, 1), (5, 512, 2), (3, 60, 2), (3, 20, 3)],
)
def test_trees_with_similar_splits_share_scans_and_get_exact_histograms(
    monkeypatch, trees, most_regions, sweeps
):
    rng = np.random.default_rng(9)
    group_sizes = np.full(800, 50)
    scan_sizes = []
    original_add_up = kernels._add_up
    codes = (
        rng.integers(0, 19, group_sizes.sum())
        + rng.integers(0, 2, (trees, group_sizes.sum()))
    ).astype(np.uint8)
    labels = np.arange(group_sizes.sum()) % 100 == 7
    block = kernels.unpack_block(
        [codes.tobytes(), labels.tobytes(), group_sizes.tobytes()]
    )
    routes = np.full((trees, 20, trees), ~np.uint64(0))
    routes[range(trees), :, range(trees)] = 1 << np.arange(20)
    training_pass = kernels.TrainingPass(
        routes=routes,
        values=stack_leaf_values([]),
        growing=[(20, np.arange(trees))] * trees,
        truncation=30,
    )
    statistics = [
        *kernels.compute_lambda_gradients(
            np.zeros(len(labels)), labels, group_sizes, 30
        ),
        None,
    ]
    monkeypatch.setattr(kernels, "MAX_REGIONS", most_regions)
    monkeypatch.setattr(
        kernels,
        "_add_up",
        lambda *args: scan_sizes.append(len(args[-2])) or original_add_up(*args),
    )
    for leaf_ids, histogram in zip(
        codes, kernels.summarize(training_pass, block), strict=True
    ):
        cells = leaf_ids.astype(int) * 20 + codes
        expected = [
            [np.bincount(cell, weights, 400) for cell in cells]
            for weights in statistics
        ]
        assert np.array_equal(histogram.ravel(), np.ravel(expected))
    assert len(scan_sizes) == sweeps * len(block["bundles"]) and scan_sizes.count(
        len(labels)
    ) == len(block["bundles"])


@pytest.mark.parametrize("of_articles", [[], ["gap"], ["gap", "noise"]])
def test_binning_features_before_join_preserves_recommendations(spark, of_articles):
    values = [None, math.nan, -math.inf, -9.0, -0.0, 0.5, 3.0, 8.0, math.inf]
    values_df = create_local_df(spark, list(enumerate(values)), "id long, value double")
    customers_df = values_df.toDF("customer_id", "signal")
    articles_df = values_df.selectExpr(
        "id AS article_id", *(f"value AS {name}" for name in of_articles)
    )
    pairs_df = spark.range(100).selectExpr(
        "id div 10", "id % 10", "id % 7", "id % 13 - 6"
    )
    pairs_df = pairs_df.toDF("customer_id", "article_id", "gap", "noise").drop(
        *of_articles
    )
    model = make_random_ranker(np.random.default_rng(10), [6] * 12)
    unbinned_df = pairs_df.join(customers_df, "customer_id", "left").join(
        articles_df, "article_id", "left"
    )
    binned_df = pairs_df.join(model.binned(customers_df), "customer_id", "left")
    binned_df = binned_df.join(model.binned(articles_df), "article_id", "left")
    assert not {"signal", *of_articles} & set(binned_df.columns)
    assert sorted(model.recommend(binned_df).collect()) == sorted(
        top_k(model.score(unbinned_df)).collect()
    )


@pytest.mark.parametrize(("thresholds", "unpacked"), [(254, 1), (255, 9)])
def test_features_that_do_not_fit_packed_column_stay_unpacked(
    spark, thresholds, unpacked
):
    feature_names = tuple(f"input_{index}" for index in range(9))
    nodes = []
    for tree, (name, cut) in enumerate(
        product(feature_names, range(thresholds)), start=1
    ):
        nodes.append(Node(tree, 0, name, cut / 3, False, 1, 2))
        nodes += [Node(tree, 1, leaf_value=0.0), Node(tree, 2, leaf_value=float(tree))]
    model = Ranker(
        feature_names, nodes, replace(SMALL_RANKER_SETTINGS, trees=len(nodes) // 3)
    )
    feature_exprs = (
        f"(id + {7 * index}) % 260 / 3 AS {name}"
        for index, name in enumerate(feature_names)
    )
    df = spark.range(260, numPartitions=1).selectExpr(
        "id div 10 AS customer_id", "id AS article_id", *feature_exprs
    )
    assert len(set(feature_names) & set(model.binned(df).columns)) == unpacked
    assert sorted(model.recommend(model.binned(df)).collect()) == sorted(
        model.recommend(df).collect()
    )

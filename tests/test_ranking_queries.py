"""Tests for queries that depend on a trained model, using default settings on the sample dataset."""

from __future__ import annotations

from collections import Counter
from functools import cache
from itertools import groupby

import numpy as np
import pytest

from rackrank.models.trees import Node
from rackrank.operators.features import MODEL_INPUTS
from rackrank.queries import (
    evaluation_sql,
    features_sql,
    maintenance_sql,
    ranking,
    ranking_sql,
    timeline_sql,
)
from rackrank.queries.listing import get_all_queries
from tests import shops
from tests.helpers import (
    connect_duckdb,
    route_rows_to_leaves,
    collect_rows,
    fetch_sql_rows,
)

PAIR_KEY = ["customer_id", "article_id"]


@pytest.fixture(scope="module")
def nodes(spark, sample_dir):
    return sorted(
        Node(*row) for row in collect_rows(ranking.train_ranker(spark, sample_dir))
    )


@pytest.fixture(scope="module")
def result(spark, sample_dir, nodes):
    return cache(
        lambda name: get_all_queries()[name](spark, sample_dir).toArrow().to_pandas()
    )


@pytest.fixture(scope="module")
def baseline(sample_dir):
    return fetch_sql_rows(sample_dir, evaluation_sql.POPULARITY_BASELINE)[0][-1]


@pytest.fixture(scope="module")
def map_of(sample_dir):
    """Return a function that computes MAP@12 for scored customer-article pairs in pandas."""
    ground_truth = (
        connect_duckdb(sample_dir).execute(timeline_sql.GET_HOLDOUT_GROUND_TRUTH).df()
    )

    def compute_map(scored):
        ordered = scored.sort_values(["score", "article_id"], ascending=[False, True])
        hits = (
            ordered.assign(place=ordered.groupby("customer_id").cumcount() + 1)
            .query("place <= 12")
            .merge(ground_truth)
        )
        precision = hits.groupby("customer_id").place.rank() / hits.place
        return (
            precision / hits.actual_count.clip(upper=12)
        ).sum() / ground_truth.customer_id.nunique()

    return compute_map


def test_scores_match_node_table_and_trees_respect_default_limits(nodes, result):
    scored = result("training_table").merge(result("score_candidates"), validate="1:1")
    expected_scores = np.zeros(len(scored))
    trees = {
        tree_id: list(tree_nodes)
        for tree_id, tree_nodes in groupby(nodes, lambda node: node.tree)
    }
    assert list(trees) == list(range(1, 301)) and len(scored) == len(
        result("training_table")
    )
    for tree_nodes in trees.values():
        leaves = route_rows_to_leaves(tree_nodes, scored)
        assert len(leaves) <= 63 and len(tree_nodes) == 2 * len(leaves) - 1
        assert len({node.feature for node in tree_nodes} - {None}) <= 12
        for leaf, row_indices in leaves:
            assert len(row_indices) >= 50
            expected_scores[row_indices] += leaf.leaf_value
    assert (scored.score == expected_scores).all()


def test_feature_importance_matches_split_counts(nodes, result):
    split_counts = Counter(node.feature for node in nodes)
    importance = result("feature_importance").sort_values("input_no")
    assert list(zip(importance.feature, importance.splits)) == [
        (name, split_counts[name]) for name in MODEL_INPUTS
    ]
    assert (
        importance["rank"].tolist()
        == importance.splits.rank(method="first", ascending=False).tolist()
    )


def test_in_sample_map_is_between_baseline_and_ceiling(
    result, baseline, map_of, sample_dir
):
    report = result("ranker_map").iloc[0]
    ceiling = {
        row[0]: row[-1]
        for row in fetch_sql_rows(sample_dir, evaluation_sql.SEGMENT_CEILING)
    }["all"]
    assert (report.protocol, report.fit_week) == ("in_sample", report.eval_week)
    assert [report.baseline_map, report.ceiling_map] == pytest.approx(
        [baseline, ceiling]
    )
    assert report.map_at_12 == pytest.approx(map_of(result("score_candidates")))
    assert 1.25 * baseline <= report.map_at_12 <= ceiling


def test_all_customers_get_twelve_articles_and_buyer_lists_match_candidate_scores(
    result, sample_dir
):
    recs = result("recommend_all").sort_values(["customer_id", "rank"])
    assert set(recs.customer_id) == {
        row[0] for row in fetch_sql_rows(sample_dir, "FROM customers")
    }
    assert recs["rank"].tolist() == list(range(1, 13)) * recs.customer_id.nunique()
    assert not recs.duplicated(PAIR_KEY).any()
    buyer_recs = result("score_candidates").sort_values(
        ["customer_id", "score", "article_id"], ascending=[True, False, True]
    )
    buyer_recs = (
        buyer_recs[buyer_recs.customer_id.isin(recs.customer_id)]
        .groupby("customer_id")
        .head(12)
    )
    assert (
        buyer_recs.article_id.tolist()
        == recs[recs.customer_id.isin(buyer_recs.customer_id)].article_id.tolist()
    )


def test_explanations_cover_all_recommendations_and_sum_to_scores(result):
    explained = result("explain_recommendations")
    assert (
        len(explained.merge(result("recommend_all")))
        == len(explained)
        == len(result("recommend_all"))
    )
    assert np.allclose(
        explained.base_score + explained.filter(like="from_").sum(axis=1),
        explained.score,
        atol=1e-9,
    )
    assert np.allclose(explained.base_score, result("score_candidates").score.mean())


def test_cold_start_customers_get_identical_recommendations(result, sample_dir):
    recs = result("recommend_all")
    ids_with_history = [
        row[0] for row in fetch_sql_rows(sample_dir, features_sql.CUSTOMER_FEATURES)
    ]
    assert (
        len(
            recs[~recs.customer_id.isin(ids_with_history)].drop_duplicates(
                ["rank", "article_id"]
            )
        )
        == 12
    )


def test_list_churn_accounts_for_every_slot_in_both_weeks(result):
    churn = result("list_churn")
    assert sorted(churn.customer_id) == sorted(
        result("recommend_all").customer_id.unique()
    )
    assert set(churn.kept + churn.added) == set(churn.kept + churn.dropped) == {12}
    assert 0 < churn.churn.mean() < 1


def test_catalogue_coverage_matches_recommendations(result, sample_dir):
    selling_ids = (
        connect_duckdb(sample_dir).execute(ranking_sql.SELLING_ARTICLES).df().article_id
    )
    recs = result("recommend_all")
    counts = (
        recs.article_id.value_counts().reindex(selling_ids, fill_value=0).to_numpy()
    )
    total, covered = counts.sum(), counts > 0
    gini = np.abs(counts[:, None] - counts).mean() / (2 * counts.mean())
    expected = [
        len(counts),
        covered.sum(),
        total,
        len(recs) - total,
        covered.mean(),
        gini,
        total**2 / (counts**2).sum(),
    ]
    assert result("catalogue_coverage").iloc[0].tolist() == pytest.approx(expected)


def test_all_customer_map_scales_buyer_map_to_population(result, baseline, map_of):
    report = result("all_customer_map").iloc[0]
    assert (
        report.map_buyers == pytest.approx(map_of(result("recommend_all")))
        and report.map_buyers > baseline
    )
    assert report.map_all * report.population == pytest.approx(
        report.map_buyers * report.buyers
    )


def test_submission_has_one_list_of_zero_padded_articles_per_accepted_raw_id(
    result, sample_dir
):
    submission = result("next_week_submission")
    assert sorted(submission.customer_id) == sorted(
        row[-1]
        for row in fetch_sql_rows(sample_dir, maintenance_sql.ACCEPTED_POPULATION)
    )
    assert (
        submission.prediction.str.fullmatch(r"\d{10}( \d{10}){11}").all()
        and (submission.list_length == 12).all()
    )
    assert all(
        len(set(article_ids)) == 12 for article_ids in submission.prediction.str.split()
    )


def test_ranker_beats_baseline_out_of_time(result, baseline):
    report = result("ranker_out_of_time").iloc[0]
    assert (report.protocol, report.fit_week) == ("out_of_time", report.eval_week - 1)
    assert report.eval_rows == len(result("training_table"))
    assert baseline < report.map_at_12 < result("ranker_map").map_at_12[0]


def test_learning_curve_ends_at_out_of_time_map(result):
    expected = result("ranker_out_of_time").map_at_12[0]
    curve = result("ranker_learning_curve").set_index("trees")
    assert curve.index.tolist() == [1, 5, 25, 50, 100, 200, 300]
    assert (
        curve.eval_map[300] == pytest.approx(expected)
        and curve.fit_map[300] > curve.fit_map[1]
    )


def test_weighted_segment_average_matches_out_of_time_map(result, baseline, sample_dir):
    overall = [result("ranker_out_of_time").map_at_12[0], baseline]
    segments = result("ranker_segments").set_index("segment")
    assert segments.buyers.to_dict() == {
        row[0]: row[1]
        for row in fetch_sql_rows(sample_dir, evaluation_sql.SEGMENT_CEILING)
    }
    per_segment = segments.drop("all")
    metric_columns = ["map_at_12", "baseline_map"]
    assert np.average(
        per_segment[metric_columns], axis=0, weights=per_segment.buyers
    ) == pytest.approx(overall)
    assert segments.loc["all", metric_columns].tolist() == pytest.approx(overall)


def test_stage_comparison_reports_counts_and_map_per_stage(
    result, baseline, sample_dir
):
    stages = result("stage_comparison").set_index("stage")
    overlap = connect_duckdb(sample_dir).execute(evaluation_sql.STRATEGY_OVERLAP).df()
    two_source_overlap = overlap[overlap.from_repurchase | overlap.from_popular]
    assert stages.inputs.to_dict() == {
        "baseline": 0,
        "two_sources": 12,
        "three_sources": 12,
        "affinity": 15,
    }
    for stage, sources in {
        "two_sources": two_source_overlap,
        "three_sources": overlap,
        "affinity": overlap,
    }.items():
        assert (stages.candidate_rows[stage], stages.positives[stage]) == (
            sources.pairs.sum(),
            sources.hits.sum(),
        )
        assert stages.map_at_12[stage] >= 0.9 * baseline
    assert stages.map_at_12["baseline"] == pytest.approx(baseline)
    assert stages.map_at_12["affinity"] == pytest.approx(
        result("ranker_out_of_time").map_at_12[0]
    )


def test_purchase_probabilities_meet_auc_and_calibration_bounds(result):
    scored = result("purchase_probability").merge(
        result("training_table"), validate="1:1"
    )
    num_positives = scored.label.sum()
    num_negatives = (1 - scored.label).sum()
    auc = (
        scored.probability.rank()[scored.label == 1].mean() - (num_positives + 1) / 2
    ) / num_negatives
    assert (
        len(scored) == len(result("training_table"))
        and scored.probability.between(0, 1).all()
    )
    assert (
        auc >= 0.7
        and num_positives / 2 <= scored.probability.sum() <= 2 * num_positives
    )
    assert (
        scored.groupby(list(MODEL_INPUTS), dropna=False).probability.nunique().max()
        == 1
    )


def test_cached_steps_are_invalidated_when_input_table_changes(spark, tmp_path):
    tables = shops.make_tiny_tables()
    assert ranking.score_candidates(
        spark, shops.write_data_folder(tmp_path, tables | {"purchases": []})
    ).isEmpty()
    tables["purchases"] = tables["purchases"][:12]
    assert not ranking.score_candidates(
        spark, shops.write_data_folder(tmp_path, tables)
    ).isEmpty()

"""End-to-end tests on 18 purchases, with hand-computed results from the purchase log through to evaluation."""

from __future__ import annotations

import pytest
from pyspark.sql.functions import col, date_add, lit

from rackrank.errors import ConsistencyError
from rackrank.operators import (
    assembly,
    cooccurrence,
    evaluation,
    features,
    lists,
    profiles,
    recall,
    retrieval,
)
from rackrank.operators.timeline import PAIR_KEY, PurchaseLog
from rackrank.queries.folder import DataFolder
from rackrank.queries.listing import get_all_queries
from rackrank.sources.scratch import materialize
from tests.helpers import assert_rows_equal, collect_values_by_key
from tests.shops import make_date, make_tiny_tables, write_data_folder

QUERIES = get_all_queries()
INTERACTION_FEATURES = ["cust_art_prior_buys", *features.AFFINITIES]


@pytest.fixture(scope="module")
def shop(spark, tiny_dir):
    return DataFolder(spark, tiny_dir).shop()


@pytest.fixture(scope="module")
def split(shop):
    return shop.log.split()


@pytest.fixture(scope="module")
def table(shop, split):
    return materialize(shop.training_table(split))


def test_partial_last_week_is_held_out(split):
    assert_rows_equal(split.summary(), [(8, 12, 4)])
    assert_rows_equal(
        split.truth_lists(), [(1, [101, 105]), (2, [106]), (3, [102]), (4, [104])]
    )


def test_split_excludes_rows_after_explicit_holdout_week(shop):
    assert_rows_equal(shop.log.split(6).summary(), [(6, 8, 2)])


def test_week_index_is_invariant_to_date_shift(shop):
    shifted_log = PurchaseLog.index(
        shop.log.rows.withColumn("t_dat", date_add("t_dat", 1003))
    )
    assert_rows_equal(shifted_log.rows.drop("t_dat"), shop.log.rows.drop("t_dat"))


def test_trailing_window_ends_at_last_week_with_purchases(shop):
    history = PurchaseLog.index(shop.log.rows.filter("week != 7")).split().history
    assert history.last_week == 6
    assert_rows_equal(
        history.trailing(2).select("t_dat"),
        [(make_date(5, 6),), (make_date(6),), (make_date(6, 1),)],
    )


def test_retrieval_strategies_respect_parameters(split):
    history, buyers = split.history, split.buyers
    assert collect_values_by_key(
        retrieval.repurchase_candidates(history, 4), *PAIR_KEY
    ) == {1: [102], 3: [103, 104], 5: [102, 103]}
    assert_rows_equal(retrieval.rank_bestsellers(history), [(1, 103, 1), (2, 104, 1)])
    assert collect_values_by_key(
        retrieval.popularity_candidates(history, buyers, 1, 4), *PAIR_KEY
    ) == dict.fromkeys([1, 2, 3, 4], [102])
    top_partners_df = cooccurrence.top_partners(history.trailing(6), 1)
    assert collect_values_by_key(top_partners_df, "seed", "partner") == {
        101: [102],
        102: [101],
        103: [102],
        104: [103],
    }
    assert collect_values_by_key(
        retrieval.item2item_candidates(history, buyers), *PAIR_KEY
    ) == {1: [101, 103], 3: [102, 103, 104]}


def test_recall_per_strategy(split):
    assert_rows_equal(
        recall.recall_report(split).select(
            "method", "recall", "avg_candidates_per_customer"
        ),
        [
            ("repurchase", 0.4, 2.5),
            ("popular", 0.2, 2.0),
            ("item2item", 0.4, 2.5),
            ("combined", 0.8, 4.6),
        ],
    )
    assert_rows_equal(
        recall.candidate_recall(
            recall.retrieve_standalone_candidates(split).tagged(), split.truth
        ),
        [(0.8, 5, 4, 4.6)],
    )


def test_incremental_recall_counts_only_hits_missed_by_existing_strategies(
    spark, split
):
    pairs_df = spark.createDataFrame([(1, 105), (1, 101), (4, 103), (4, 106)], PAIR_KEY)
    candidates = retrieval.Candidates.retrieve(split.history, split.buyers)
    assert_rows_equal(
        recall.compute_incremental_recall(candidates, split.truth, {"hunch": pairs_df}),
        [("hunch", 4, 2, 2, 1, 0.2)],
    )


def test_article_and_customer_features(shop, split):
    assert_rows_equal(
        features.article_features(split.history),
        [
            (101, 2, 2, 0.375, 2, 5, 0),
            (102, 4, 3, 0.3125, 5, 2, 3),
            (103, 3, 2, 0.25, 7, 0, 3),
            (104, 1, 1, 1.0, 7, 0, 1),
            (106, 2, 2, 0.5, 1, 6, 0),
        ],
    )
    assert_rows_equal(
        features.customer_features(split.history, shop.customers),
        [
            (1, 3, 2, 0.25, 4, 5 / 3, 3, 25.0),
            (2, 3, 3, 0.5, 3, 5 / 3, 4, None),
            (3, 2, 2, 0.5625, 7, 2.0, 0, 40.0),
            (5, 4, 3, 0.34375, 7, 1.5, 0, 58.0),
        ],
    )


def test_interaction_features_and_labels(table):
    assert_rows_equal(
        table.select(*PAIR_KEY, *INTERACTION_FEATURES, "label"),
        [
            (1, 101, 1, 3, 1, 1, 1),
            (1, 102, 2, 3, 2, 2, 0),
            (1, 103, 0, 0, 2, 2, 0),
            (1, 104, 0, 0, 0, 0, 0),
            (2, 101, 1, 2, 1, 1, 0),
            (2, 102, 1, 2, 1, 1, 0),
            (2, 103, 0, 0, 1, 1, 0),
            (2, 104, 0, 0, 0, 0, 0),
            (2, 106, 1, 0, 0, 0, 1),
            (3, 102, 0, 0, 1, 1, 1),
            (3, 103, 1, 2, 1, 1, 0),
            (3, 104, 1, 2, 1, 0, 0),
            (4, 103, 0, 0, 0, 0, 0),
            (4, 104, 0, 0, 0, 0, 1),
        ],
    )


def test_affinities_are_unchanged_when_vocabulary_exceeds_profile_limit(
    shop, split, table
):
    catalogue = features.Catalogue(shop.articles, max_profile_values=3)
    assert not catalogue.fits_profile
    affinities_df = assembly.CandidateContext.of(
        split.history, split.buyers
    ).with_affinities(catalogue)
    assert_rows_equal(affinities_df, table.select(*PAIR_KEY, *features.AFFINITIES))


def test_cold_start_customer_features_are_null_including_age(table):
    assert_rows_equal(
        table.filter("customer_id = 4").select(*features.CUSTOMER_FEATURES).distinct(),
        [(None,) * 7],
    )


def test_holdout_purchases_do_not_leak_into_features(shop, split, table):
    altered_holdout_df = split.held_out.withColumns(
        {"article_id": lit(103).cast("bigint"), "price": col("price") * 9}
    )
    log = PurchaseLog.index(split.history.rows.unionByName(altered_holdout_df))
    assert_rows_equal(
        shop.training_table(log.split()).drop("label"), table.drop("label")
    )


def test_ranking_by_heuristic_score(split, table):
    ranked_df = lists.top_k(
        table.withColumn("fit", sum(map(col, INTERACTION_FEATURES))), score="fit"
    )
    expected = [
        (1, [102, 101, 103, 104]),
        (2, [101, 102, 103, 106, 104]),
        (3, [103, 104, 102]),
        (4, [103, 104]),
    ]
    assert_rows_equal(lists.collect_ranked_lists(ranked_df), expected)
    assert_rows_equal(
        evaluation.mean_average_precision(split, lists.collect_ranked_lists(ranked_df)),
        [(8, 4, 4, 1 / 3)],
    )


def test_ranker_columns_follow_model_input_order_and_groups_must_cover_all_rows(table):
    assert assembly.select_ranker_columns(table).columns == [
        *PAIR_KEY,
        "label",
        *features.MODEL_INPUTS,
    ]
    assert_rows_equal(
        assembly.summarize_ranking_groups(table),
        [(1, 4, 1), (2, 5, 1), (3, 3, 1), (4, 2, 1)],
    )
    with pytest.raises(ConsistencyError, match="10 of 14"):
        assembly.summarize_ranking_groups(table.withColumn("label", col("label") * 2))


def test_repeat_rate(shop):
    assert_rows_equal(profiles.repeat_rate(shop.log.rows), [(18, 4, 4 / 18)])


def test_recall_sweep_and_missed_purchases(spark, tiny_dir):
    expected = [
        ("repurchase", 4, 3, 0, 0.0),
        *(("repurchase", weeks, 7, 2, 0.4) for weeks in (12, 26, 52)),
    ]
    expected += [("popular", size, 8, 1, 0.2) for size in (12, 50, 100, 200)]
    expected += [
        ("item2item", num_partners, 5, 2, 0.4) for num_partners in (3, 6, 12, 24)
    ]
    assert_rows_equal(QUERIES["recall_sweep"](spark, tiny_dir), expected)
    assert_rows_equal(
        QUERIES["missed_purchases"](spark, tiny_dir), [(1, 105, "new_article")]
    )


def test_recency_profile_reports_customer_and_article_return_rates(spark, tiny_dir):
    expected = [
        ("customer", 0, 2, 1, 0.5),
        ("customer", 3, 1, 1, 1.0),
        ("customer", 4, 1, 1, 1.0),
    ]
    expected += [
        ("article", 0, 2, 1, 0.5),
        *(("article", weeks, 1, 1, 1.0) for weeks in (2, 5, 6)),
    ]
    assert_rows_equal(QUERIES["recency_profile"](spark, tiny_dir), expected)


def test_invalid_lists_are_reported_and_repaired(spark, tmp_path):
    folder = write_data_folder(
        tmp_path,
        make_tiny_tables()
        | {"served_lists": [(1, [104, None, 104, 999]), (2, None), (9, [])]},
    )
    violations = [
        (1, "too_short", 8),
        (1, "null_entry", 1),
        (1, "repeated_entry", 1),
        (1, "unknown_article", 1),
    ]
    violations += [
        (9, "unknown_customer", 1),
        (9, "too_short", 12),
        *((customer_id, "no_list", 1) for customer_id in range(2, 7)),
    ]
    assert_rows_equal(QUERIES["list_audit"](spark, folder), violations)
    fallback = [
        (customer_id, rank, 102 + rank, "popular")
        for customer_id in range(2, 7)
        for rank in (1, 2)
    ]
    assert_rows_equal(
        QUERIES["complete_lists"](spark, folder),
        [(1, 1, 104, "list"), (1, 2, 103, "popular"), *fallback],
    )

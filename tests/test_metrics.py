"""Tests for average precision, using hand-computed cases and property-based checks against a reference loop."""

from __future__ import annotations

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from rackrank.functions.literals import create_local_df
from rackrank.operators import evaluation
from tests.helpers import assert_rows_equal

CASES = {
    "hit in first place": ([7], [7, 8, 9], 1),
    "hit in second place": ([7], [8, 7, 9], 1 / 2),
    "two hits with a miss between": ([7, 8], [7, 1, 8], 5 / 6),
    "no hit": ([7, 8], [1, 2, 3], 0),
    "more purchases than places": (range(30), range(12), 1),
    "a repeat scores once": ([7], [7, 7], 1),
    "a repeat uses up a place": ([7, 8], [7, 7, 8], 5 / 6),
    "a null uses up a place": ([7], [None, 7], 1 / 2),
    "empty list": ([7], [], 0),
    "hit just beyond the cut": ([12], range(13), 0),
}


def scores(spark, cases, k=12):
    truth_rows = [
        (customer_id, article)
        for customer_id, (purchased, _) in enumerate(cases)
        for article in purchased
    ]
    prediction_rows = [
        (customer_id, list(predicted))
        for customer_id, (_, predicted) in enumerate(cases)
    ]
    scored_df = evaluation.score_lists(
        create_local_df(spark, truth_rows, "customer_id bigint, article_id bigint"),
        create_local_df(
            spark, prediction_rows, "customer_id bigint, preds array<bigint>"
        ),
        k,
    )
    return [row.ap for row in sorted(scored_df.collect())]


def test_average_precision_matches_hand_computed_values(spark):
    actual = dict(zip(CASES, scores(spark, [case[:2] for case in CASES.values()])))
    assert actual == pytest.approx({name: case[2] for name, case in CASES.items()})


articles = st.integers(0, 15)
customers = st.tuples(
    st.sets(articles, min_size=1), st.lists(st.none() | articles, max_size=20)
)


@settings(max_examples=12, deadline=None, database=None, derandomize=True)
@given(st.lists(customers, min_size=10, max_size=30), st.integers(1, 14))
def test_average_precision_matches_reference_implementation(spark, cases, k):
    def reference_average_precision(purchased, predicted):
        hits = [len(purchased & set(predicted[:length])) for length in range(k + 1)]
        return sum(
            hits[rank] / rank for rank in range(1, k + 1) if hits[rank] > hits[rank - 1]
        ) / min(len(purchased), k)

    actual = scores(spark, cases, k)
    assert actual == pytest.approx(
        [reference_average_precision(*case) for case in cases]
    )
    assert all(0 <= score <= 1 for score in actual)


def test_population_map_scores_customers_without_predictions_or_purchases_as_zero(
    spark,
):
    truth_df = create_local_df(
        spark, [(1, 7), (2, 7), (9, 7)], "customer_id bigint, article_id bigint"
    )
    ranked_df = create_local_df(
        spark,
        [(1, 1, 7), (2, 1, 8), (2, 2, 7), (3, 1, 7)],
        "customer_id long, rank int, article_id long",
    )
    population_df = spark.range(1, 6).toDF("customer_id")
    assert_rows_equal(
        evaluation.population_map(truth_df, ranked_df, population_df),
        [(5, 3, 2, 1.5 / 3, 1.5 / 5)],
    )


def test_map_per_model_and_upper_bound(spark):
    truth_df = create_local_df(
        spark, [(1, 7), (1, 99), (2, 8)], "customer_id bigint, article_id bigint"
    )
    rows = [
        (1, 7, 1, [2.0, 0.0, 1.0]),
        (1, 6, 0, [1.0, 1.0, 1.0]),
        (2, 6, 0, [0.0, 0.0, 0.0]),
    ]
    scored_df = create_local_df(
        spark,
        rows,
        "customer_id bigint, article_id bigint, label int, scores array<double>",
    )
    assert_rows_equal(
        evaluation.compare_model_scores(truth_df, scored_df, 3),
        [(2, [0.25, 0.125, 0.125])],
    )
    assert_rows_equal(evaluation.ceiling_map(truth_df, scored_df), [(0.25,)])

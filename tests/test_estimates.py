"""Accuracy tests for sketches, approximate quantiles and the auxiliary models."""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
import pytest

from rackrank.functions.literals import create_local_df
from rackrank.models import least_squares
from rackrank.models.factors import LatentFactors, recommend_top_k
from rackrank.models.propensity import PropensityModel
from rackrank.operators import sketches
from rackrank.operators.cooccurrence import Baskets
from rackrank.operators.distribution import Lookup
from rackrank.queries import (
    features,
    features_sql,
    ranking,
    ranking_sql,
    retrieval,
    retrieval_sql,
    timeline_sql,
)
from rackrank.sources.scratch import materialize
from rackrank.sources.shipping import ship_package
from tests.helpers import (
    NO_BROADCAST_SETTINGS,
    assert_rows_equal,
    connect_duckdb,
    get_executed_plan,
    collect_rows,
    session_settings,
    fetch_sql_rows,
)


@pytest.mark.parametrize("folder", ["sample_dir", "awkward_dir"])
def test_approx_unique_buyers_is_within_tolerance_with_exact_purchase_counts(
    spark, request, folder
):
    data_dir = request.getfixturevalue(folder)
    actual = np.array(
        sorted(collect_rows(features.approx_unique_buyers(spark, data_dir)))
    )
    exact = np.array(sorted(fetch_sql_rows(data_dir, features_sql.EXACT_UNIQUE_BUYERS)))
    assert (actual[:, :3] == exact[:, :3]).all()
    assert (abs(actual[:, 3] - exact[:, 3]) <= np.maximum(1, 0.05 * exact[:, 3])).all()


def test_sketches_have_bounded_size_and_deduplicate_buyers_across_weeks(spark):
    purchases_df = spark.range(600_000).selectExpr(
        "1L AS article_id",
        "int(id % 3) AS week",
        "xxhash64(id % 200000) AS customer_id",
    )
    sketches_df = sketches.build_weekly_buyer_sketches(purchases_df)
    assert max(len(row.sketch) for row in sketches_df.collect()) < 20_000
    assert sketches.estimate_buyers_by_window(
        sketches_df, 2, [3]
    ).first().buyers == pytest.approx(200_000, rel=0.03)


@pytest.mark.parametrize("folder", ["sample_dir", "awkward_dir"])
def test_quantiles_are_within_rank_error_bound(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    training_pdf = connect_duckdb(data_dir).execute(ranking_sql.TRAINING_TABLE).df()
    quantiles = features.feature_quantiles(spark, data_dir).collect()
    assert len(quantiles) == 105
    for feature, percentile, count, estimate in quantiles:
        values = np.sort(training_pdf[feature].dropna().to_numpy(float))
        min_rank, max_rank = np.searchsorted(
            values, [estimate - 1e-9, estimate + 1e-9]
        ) + [1, 0]
        tolerance = 0.001 * count + 1
        assert (
            count == len(values)
            and min_rank <= max_rank
            and min_rank - tolerance <= count * percentile / 100 <= max_rank + tolerance
        )


@pytest.mark.parametrize("shelf_size", [8, 1000])
def test_recommend_top_k_matches_brute_force_scoring(spark, shelf_size):
    rng = np.random.default_rng(4)
    customer_factors = np.vstack([rng.integers(-3, 4, (30, 3)), np.zeros((1, 3))])
    article_factors = rng.integers(-3, 4, (90, 3)) * rng.choice(
        [0.25, 1.0, 4.0], (90, 1)
    )
    factors = LatentFactors(
        create_local_df(
            spark,
            list(enumerate(customer_factors.tolist())),
            "customer_id bigint, vector array<float>",
        ),
        create_local_df(
            spark,
            list(enumerate(article_factors.tolist())),
            "article_id bigint, vector array<float>",
        ),
    )
    expected = [
        (customer, rank, int(article), float(scores[article]))
        for customer, scores in list(enumerate(customer_factors @ article_factors.T))[
            5:
        ]
        for rank, article in enumerate(np.argsort(-scores, kind="stable")[:6], 1)
    ]
    actual_df = recommend_top_k(
        factors, spark.range(5, 99).toDF("customer_id"), 6, shelf_size
    )
    assert_rows_equal(actual_df, expected)
    assert not any(
        node in get_executed_plan(actual_df)
        for node in ("NestedLoop", "Cartesian", "SinglePartition")
    )


def test_skewed_article_is_salted_and_solved_exactly(spark, monkeypatch):
    ratings = [
        (customer, article, 1.0 + article)
        for customer in range(60)
        for article in {0, customer % 7}
    ]
    ratings_df = create_local_df(
        spark, ratings, "customer_id bigint, article_id bigint, confidence double"
    )
    add_salt = partial(least_squares.with_shares, ratings_per_share=10)
    assert (
        add_salt(ratings_df)
        .groupBy("article_id", "share")
        .count()
        .agg({"count": "max"})
        .first()[0]
        < 20
    )
    monkeypatch.setattr(least_squares, "with_shares", add_salt)
    factor_dfs = least_squares.factorize(
        ratings_df, size=3, iterations=1, penalty=0.1, seed=1
    )
    customer_factors, article_factors = (
        np.array([vector for _, vector in sorted(collect_rows(df))])
        for df in factor_dfs
    )
    for article, vector in enumerate(article_factors):
        confidence = np.array(
            [(1.0 + article) * (article in (0, customer % 7)) for customer in range(60)]
        )
        lhs = customer_factors.T * (
            1 + confidence
        ) @ customer_factors + 0.1 * np.count_nonzero(confidence) * np.eye(3)
        assert np.allclose(
            vector,
            np.linalg.solve(
                lhs, customer_factors.T @ ((1 + confidence) * (confidence > 0))
            ),
            atol=1e-5,
        )


def test_feature_drift_matches_empirical_cdf_comparison(spark, awkward_dir):
    connection = connect_duckdb(awkward_dir)
    serve_pdf = connection.execute(ranking_sql.TRAINING_TABLE).df()
    connection.execute(
        f"CREATE TABLE past AS SELECT * EXCLUDE (week) FROM ({timeline_sql.GET_TRAIN_SPLIT})"
    )
    fit_pdf = connection.execute(
        ranking_sql.TRAINING_TABLE.replace("FROM purchases", "FROM past")
    ).df()
    rows = features.feature_drift(spark, awkward_dir).collect()
    assert len(rows) == 15
    for row in rows:
        baseline, current = (
            np.sort(pdf[row.feature].dropna().to_numpy(float))
            for pdf in (fit_pdf, serve_pdf)
        )
        baseline_cdf, current_cdf = (
            sample.searchsorted(np.r_[baseline, current], "right") / len(sample)
            for sample in (baseline, current)
        )
        counts = [
            59,
            61,
            len(fit_pdf),
            len(serve_pdf),
            len(fit_pdf) - len(baseline),
            len(serve_pdf) - len(current),
        ]
        assert list(row[1:]) == pytest.approx(
            [
                *counts,
                baseline.mean(),
                current.mean(),
                abs(baseline_cdf - current_cdf).max(),
            ]
        )


def test_factor_candidates_holdout_recall_is_comparable_to_popularity_baseline(
    spark, sample_dir
):
    candidates_pdf = (
        retrieval.factor_candidates(spark, sample_dir).toArrow().to_pandas()
    )
    connection = connect_duckdb(sample_dir)
    truth_pdf, popular_pdf, customers_pdf = (
        connection.execute(sql).df()
        for sql in (
            timeline_sql.GET_HOLDOUT_GROUND_TRUTH,
            retrieval_sql.POPULARITY_CANDIDATES,
            features_sql.CUSTOMER_FEATURES,
        )
    )
    truth_pdf = truth_pdf[
        truth_pdf.customer_id.isin(
            customers_pdf.query("cust_weeks_since_last_buy < 12").customer_id
        )
    ]
    assert candidates_pdf.groupby(
        "customer_id"
    ).article_id.nunique().to_dict() == dict.fromkeys(truth_pdf.customer_id, 100)
    assert candidates_pdf.article_id.nunique() > 100
    assert len(truth_pdf.merge(candidates_pdf)) >= 0.7 * len(
        truth_pdf.merge(popular_pdf)
    )


def test_extra_strategies_cover_purchases_missed_by_standard_strategies(
    spark, sample_dir
):
    gains = retrieval.extra_strategy_gain(spark, sample_dir).collect()
    assert sorted(row.method for row in gains) == ["factors", "random_walk"]
    assert all(
        0 < row.newly_covered < row.covered and row.new_pairs < row.pairs
        for row in gains
    )


def test_propensity_model_round_trips_with_and_without_positive_labels(spark, tmp_path):
    features_df = spark.range(200).selectExpr(
        "id AS customer_id", "id AS article_id", "nullif(id % 50, 0) AS cust_age"
    )
    for label_expr in ("int(article_id % 50 > 40 OR article_id % 7 = 0)", "0"):
        labelled_df = features_df.selectExpr("*", f"{label_expr} AS label")
        model = PropensityModel.fit(labelled_df, ["cust_age"])
        model.save(spark, str(tmp_path))
        predictions_df = PropensityModel.load(spark, str(tmp_path)).predict(labelled_df)
        assert_rows_equal(predictions_df, model.predict(labelled_df))
        predicted_purchases, actual_purchases = predictions_df.selectExpr(
            "sum(probability)", "sum(label)"
        ).first()
        assert predicted_purchases == pytest.approx(actual_purchases, abs=1)
    empty_model = PropensityModel.fit(labelled_df.limit(0), ["cust_age"])
    assert_rows_equal(
        empty_model.predict(features_df).select("probability").distinct(), [(0.5,)]
    )


@pytest.mark.parametrize("settings", [{}, NO_BROADCAST_SETTINGS])
def test_customer_factor_update_is_exact_across_batches_and_shuffles_only_without_broadcast(
    spark, monkeypatch, settings
):
    ship_package(spark)
    article_factors = (
        np.random.default_rng(1).normal(size=(12, 3)).astype(np.float32).astype(float)
    )
    plans = []
    ratings = [
        (customer, article, 0, 1.0 + article)
        for customer in range(12)
        for article in range(customer + 1)
    ]
    ratings_df = create_local_df(
        spark,
        ratings,
        "customer_id bigint, article_id bigint, share bigint, confidence double",
    )
    article_factors_df = create_local_df(
        spark,
        list(enumerate(article_factors.tolist())),
        "article_id bigint, vector array<float>",
    )
    monkeypatch.setattr(
        least_squares,
        "materialize",
        lambda df: plans.append(get_executed_plan(df)) or df,
    )
    with session_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "5", **settings}
    ):
        partitioned_df = materialize(ratings_df.repartition(3, "customer_id"))
        customer_factors = least_squares._update_customer_factors(
            partitioned_df, len(ratings), Lookup(article_factors_df), 3, 0.1
        ).collect()
    assert sorted(row.customer_id for row in customer_factors) == list(range(12))
    assert ("Exchange hashpartitioning" in plans[0]) == bool(settings)
    for customer, vector, _ in customer_factors:
        confidence = (1.0 + np.arange(12)) * (np.arange(12) <= customer)
        lhs = article_factors.T * (1 + confidence) @ article_factors + 0.1 * (
            customer + 1
        ) * np.eye(3)
        assert np.allclose(
            vector,
            np.linalg.solve(
                lhs, article_factors.T @ ((1 + confidence) * (confidence > 0))
            ),
            atol=1e-5,
        )


def test_purchase_probability_checkpoints_only_the_fit_table(
    spark, tiny_dir, monkeypatch
):
    dataframe_cls = type(spark.range(0))
    checkpointed_columns = []
    original_checkpoint = dataframe_cls.checkpoint
    monkeypatch.setattr(
        dataframe_cls,
        "checkpoint",
        lambda df: checkpointed_columns.extend(df.columns) or original_checkpoint(df),
    )
    pairs_df = (
        ranking.purchase_probability(spark, tiny_dir)
        .filter("probability BETWEEN 0 AND 1")
        .drop("probability")
    )
    assert_rows_equal(
        pairs_df,
        fetch_sql_rows(
            tiny_dir,
            f"SELECT customer_id, article_id, label FROM ({ranking_sql.TRAINING_TABLE})",
        ),
    )
    assert checkpointed_columns.count("label") == 1


def test_frequent_articles_are_preaggregated_without_changing_totals():
    rng = np.random.default_rng(2)
    articles = np.repeat([3, 5, 8, 9], [1, 500, 2, 40])
    vectors = pa.array(
        rng.integers(-4, 4, (len(articles), 16)).tolist(), pa.list_(pa.float32())
    )
    ratings = pa.record_batch(
        [articles, articles * 0, articles / 2, vectors],
        [*least_squares.RATING, "vector"],
    )
    preaggregated = pa.Table.from_batches(
        least_squares._preaggregate_ratings(16, iter([ratings[:498], ratings[498:]]))
    )
    assert len(preaggregated) == 8
    (totals,) = least_squares._sum_equations(
        16, preaggregated.sort_by("article_id").combine_chunks().to_batches()
    )
    assert totals["article_id"].to_pylist() == [3, 5, 8, 9]
    actual = [np.frombuffer(sums) for sums in totals["sums"].to_pylist()]
    assert np.array_equal(actual, least_squares._build_normal_equations(ratings, 16)[1])


def test_standard_and_random_walk_candidates_reuse_cooccurrence_counts(
    spark, tiny_dir, monkeypatch
):
    calls = []
    original_top_partners = Baskets.top_partners
    monkeypatch.setattr(
        Baskets,
        "top_partners",
        lambda *args: calls.append(args) or original_top_partners(*args),
    )
    pair_counts = {
        row.method: row.pairs
        for row in retrieval.extra_strategy_gain(spark, tiny_dir).collect()
    }
    assert len(calls) == 1
    assert (
        pair_counts["random_walk"]
        == retrieval.random_walk_candidates(spark, tiny_dir).count()
    )

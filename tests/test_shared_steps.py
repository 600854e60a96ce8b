"""Tests that intermediate steps shared between queries are computed only once."""

from __future__ import annotations

from functools import partial
from threading import Barrier

import pytest

from rackrank.models.ranker import Ranker
from rackrank.models.settings import RankerSettings
from rackrank.operators import features
from rackrank.plans import serving, training
from rackrank.queries import ranking
from tests import shops


@pytest.fixture
def fresh_dir(tmp_path, monkeypatch):
    """Create a data folder with no cached steps, and limit the ranker to one tree for fast training."""
    monkeypatch.setattr(
        training,
        "train_ranker",
        partial(training.train_ranker, settings=RankerSettings(trees=1)),
    )
    return shops.write_data_folder(tmp_path, shops.make_tiny_tables())


def test_history_is_aggregated_once_for_training_and_serving(
    spark, fresh_dir, monkeypatch
):
    calls, pair_totals = [], features.pair_totals
    monkeypatch.setattr(
        features,
        "pair_totals",
        lambda history: calls.append(history) or pair_totals(history),
    )
    assert ranking.all_customer_map(spark, fresh_dir).first().population == len(
        shops.make_tiny_tables()["customers"]
    )
    assert len(calls) == 1


def test_list_churn_computes_both_weeks_concurrently(spark, fresh_dir, monkeypatch):
    barrier = Barrier(2, timeout=120)
    recommend = serving.recommend

    def recommend_after_barrier(*args, **kwargs):
        barrier.wait()
        return recommend(*args, **kwargs)

    monkeypatch.setattr(serving, "recommend", recommend_after_barrier)
    assert ranking.list_churn(spark, fresh_dir).count() == len(
        shops.make_tiny_tables()["customers"]
    )


def test_submission_bins_customer_and_article_features_before_candidate_join(
    spark, fresh_dir, monkeypatch
):
    input_dfs, recommend = [], Ranker.recommend
    monkeypatch.setattr(
        Ranker,
        "recommend",
        lambda model, df: input_dfs.append(df) or recommend(model, df),
    )
    ranking.next_week_submission(spark, fresh_dir)
    assert set(input_dfs[0].columns) & set(features.MODEL_INPUTS) == {
        "cust_art_prior_buys",
        *features.AFFINITIES,
    }

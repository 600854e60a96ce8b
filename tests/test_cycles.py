"""Tests for ranker tuning, out-of-time evaluation and stage comparison on synthetic data with a learnable signal."""

from __future__ import annotations

from dataclasses import asdict, replace

import pytest

from rackrank.errors import InputError
from rackrank.models import lambdamart
from rackrank.models.ranker import Ranker
from rackrank.models.settings import RankerSettings
from rackrank.plans import experiments
from rackrank.queries import features_sql, ranking
from rackrank.sources.tables import InputTablePaths
from tests import shops
from tests.helpers import fetch_sql_rows

FAST_RANKER_SETTINGS = RankerSettings(
    trees=15, max_leaves=8, max_depth=3, learning_rate=0.2
)


@pytest.fixture(scope="module")
def tables():
    return shops.make_loyal_customer_tables()


@pytest.fixture(scope="module")
def loyal_dir(tmp_path_factory, tables):
    return shops.write_data_folder(
        tmp_path_factory.mktemp("loyal"), tables | shops.to_raw_tables(tables)
    )


def stop(*_):
    raise InterruptedError


def test_tuning_saves_best_settings_and_holds_out_last_week(spark, loyal_dir, tmp_path):
    underfit_settings = replace(FAST_RANKER_SETTINGS, trees=1, min_leaf_rows=10**6)
    trials = experiments.tune_ranker(
        spark,
        InputTablePaths.in_folder(spark, loyal_dir),
        str(tmp_path),
        [underfit_settings, FAST_RANKER_SETTINGS],
    )
    saved_ranker = Ranker.load(spark, str(tmp_path))
    assert [trial["saved"] for trial in trials] == [True, False, False, False]
    assert trials[0]["mean_map"] > trials[-1]["mean_map"] and trials[-1]["trees"] == 1
    assert saved_ranker.settings == replace(
        FAST_RANKER_SETTINGS, trees=trials[0]["trees"]
    )
    assert saved_ranker.fit_week == trials[0]["last_valid_week"] == 8


def test_tuning_query_compares_defaults_with_single_parameter_variants(
    spark, loyal_dir, tmp_path
):
    defaults, *variants = (
        set(asdict(settings).items()) for settings in experiments.TUNING_GRID
    )
    assert experiments.TUNING_GRID[0] == RankerSettings() and all(
        len(variant - defaults) == 1 for variant in variants
    )
    trials = ranking.tune_ranker(spark, loyal_dir, str(tmp_path)).collect()
    assert (300, 0.05, 63, 6, 50.0) in [trial[1:6] for trial in trials]
    saved_settings = Ranker.load(spark, str(tmp_path)).settings
    assert (
        saved_settings.trees,
        saved_settings.max_depth,
        saved_settings.leaf_penalty,
    ) == (trials[0].trees, *trials[0][4:6])


def test_fit_week_must_precede_eval_week(spark, loyal_dir, tmp_path):
    trial = experiments.OutOfTimeTrial(
        spark, InputTablePaths.in_folder(spark, loyal_dir), str(tmp_path)
    )
    with pytest.raises(InputError, match="precede week 5"):
        trial.fit(FAST_RANKER_SETTINGS, fit_week=5, eval_week=5)


def test_evaluation_before_fit_week_reports_fitted_later_protocol(
    spark, loyal_dir, tmp_path
):
    trial = experiments.OutOfTimeTrial(
        spark, InputTablePaths.in_folder(spark, loyal_dir), str(tmp_path)
    )
    trial.fit(replace(FAST_RANKER_SETTINGS, trees=1))
    replace(Ranker.load(spark, trial.model_path), fit_week=10).save(
        spark, trial.model_path
    )
    assert trial.evaluate()["protocol"] == "fitted_later"


def test_compare_stages_splits_cores_and_does_not_checkpoint_training_tables(
    spark, loyal_dir, monkeypatch
):
    df_class = type(spark.range(0))
    checkpointed_columns = []
    core_counts = []
    original_checkpoint = df_class.checkpoint
    monkeypatch.setattr(
        df_class,
        "checkpoint",
        lambda df: checkpointed_columns.extend(df.columns) or original_checkpoint(df),
    )
    monkeypatch.setattr(
        lambdamart,
        "_tasks_per_pass",
        lambda _, cores: core_counts.append(cores) or cores,
    )
    stages = experiments.compare_stages(
        spark,
        InputTablePaths.in_folder(spark, loyal_dir),
        replace(FAST_RANKER_SETTINGS, trees=1),
    )
    assert [stage["stage"] for stage in stages] == [
        "baseline",
        *experiments.ABLATION_STAGES,
    ]
    assert (
        stages[-1]["candidate_rows"]
        == fetch_sql_rows(loyal_dir, features_sql.LABEL_BALANCE)[0][0]
    )
    assert core_counts == [2, 2, 2] and "label" not in checkpointed_columns

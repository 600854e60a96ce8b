"""Out-of-time experiments: train the ranker on one week and evaluate it on a later, unseen week."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import ExitStack, contextmanager
from dataclasses import replace
from functools import partial
from statistics import fmean

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, avg, col, count, lit

from rackrank.errors import InputError
from rackrank.models.lambdamart import fit_ranker, fit_rankers, fit_side_by_side
from rackrank.models.ranker import Ranker
from rackrank.models.settings import RankerSettings
from rackrank.operators import evaluation, profiles, retrieval
from rackrank.operators.assembly import RetailDataset, compute_label_balance
from rackrank.operators.features import AFFINITIES, MODEL_INPUTS
from rackrank.operators.timeline import TemporalSplit
from rackrank.plans import training
from rackrank.plans.inputs import read_retail_dataset, read_split
from rackrank.plans.progress import Report
from rackrank.session import run_concurrently
from rackrank.sources.scratch import staged
from rackrank.sources.tables import InputTablePaths

LEARNING_CURVE_TREE_COUNTS = (1, 5, 25, 50, 100, 200, 300)
# The default settings, plus two variants that each change one hyperparameter.
TUNING_GRID = (
    RankerSettings(),
    RankerSettings(max_depth=4),
    RankerSettings(leaf_penalty=10.0),
)
_NON_AFFINITY_FEATURES = tuple(name for name in MODEL_INPUTS if name not in AFFINITIES)
# Ablation stage -> (feature columns, whether item2item candidates are included).
ABLATION_STAGES = {
    "two_sources": (_NON_AFFINITY_FEATURES, False),
    "three_sources": (_NON_AFFINITY_FEATURES, True),
    "affinity": (MODEL_INPUTS, True),
}


def get_train_eval_splits(
    shop: RetailDataset, fit_week: int | None = None, eval_week: int | None = None
) -> tuple[TemporalSplit, TemporalSplit]:
    """Return the training split and a later evaluation split, by default the last two weeks with purchases."""
    eval_split = shop.log.split(eval_week)
    if fit_week is not None and fit_week not in eval_split.history.weeks:
        raise InputError(
            f"The fit week must have purchases and precede week {eval_split.week}; {fit_week} does not."
        )
    return eval_split.history.split(fit_week), eval_split


def staged_map(
    ranker: Ranker, table: DataFrame, split: TemporalSplit, stages: Sequence[int]
) -> tuple[int, list[float]]:
    """Return the split's buyer count and the MAP@12 at each tree count in `stages`, using one scoring pass."""
    scored_candidates = ranker.contenders(table, stages, "label")
    buyer_count, map_scores = evaluation.compare_model_scores(
        split.truth, scored_candidates, len(stages)
    ).first()
    return buyer_count, map_scores


@contextmanager
def _materialize_training_tables(
    shop: RetailDataset, splits: Sequence[TemporalSplit], with_sources: bool = False
) -> Iterator[list[DataFrame]]:
    """Materialize each split's training table as temporary Parquet, since every fit scans its columns repeatedly."""
    with ExitStack() as stack:

        def materialize(split: TemporalSplit) -> DataFrame:
            return stack.enter_context(staged(shop.training_table(split, with_sources)))

        yield run_concurrently(
            shop.articles.sparkSession,
            *(partial(materialize, split) for split in splits),
        )


class OutOfTimeTrial:
    """An out-of-time experiment that stores its ranker, training table and evaluation table in `folder`."""

    def __init__(self, spark: SparkSession, paths: InputTablePaths, folder: str):
        self.spark = spark
        self.paths = paths
        self.model_path = f"{folder}/ranker"
        self.table_paths = (f"{folder}/fit_table", f"{folder}/eval_table")

    def fit(
        self,
        settings: RankerSettings = RankerSettings(),
        fit_week: int | None = None,
        eval_week: int | None = None,
    ) -> Report:
        """Publish the training and evaluation tables, fit the ranker on the training table and save it."""
        dataset = read_retail_dataset(self.spark, self.paths)
        train_split, eval_split = get_train_eval_splits(dataset, fit_week, eval_week)
        train_path, eval_path = self.table_paths

        def publish_and_train() -> Report:
            report = training.publish_training_table(dataset, train_split, train_path)
            training.train_ranker(self.spark, train_path, self.model_path, settings)
            return report

        train_report, eval_report = run_concurrently(
            self.spark,
            publish_and_train,
            lambda: training.publish_training_table(dataset, eval_split, eval_path),
        )
        return {"fit_rows": train_report["rows"], "eval_rows": eval_report["rows"]}

    def evaluate(self, challenger_path: str | None = None) -> Report:
        """Evaluate this trial's model, or the model at `challenger_path`, on the evaluation week."""
        model_path = challenger_path or self.model_path
        return training.evaluate_ranker(
            self.spark, model_path, self.table_paths[1], self.paths.purchases
        )

    def segment_scores(self) -> DataFrame:
        """Return the evaluation week's scores, segmented by buyers' purchase recency."""
        eval_df, week = training.read_training_table(self.spark, self.table_paths[1])
        ranked_df = Ranker.load(self.spark, self.model_path).recommend(eval_df)
        return evaluation.segment_scores(
            read_split(self.spark, self.paths.purchases, week), ranked_df
        )

    def learning_curve(
        self, stages: Sequence[int] = LEARNING_CURVE_TREE_COUNTS
    ) -> list[Report]:
        """Return training and evaluation MAP@12 by tree count. Diverging curves indicate overfitting."""
        ranker = Ranker.load(self.spark, self.model_path)
        stages = sorted({min(num_trees, ranker.settings.trees) for num_trees in stages})

        def evaluate_table(path: str) -> tuple[int, list[float]]:
            labelled_df, week = training.read_training_table(self.spark, path)
            return staged_map(
                ranker,
                labelled_df,
                read_split(self.spark, self.paths.purchases, week),
                stages,
            )

        (train_buyers, train_scores), (eval_buyers, eval_scores) = run_concurrently(
            self.spark, *(partial(evaluate_table, path) for path in self.table_paths)
        )
        return [
            {
                "trees": num_trees,
                "fit_buyers": train_buyers,
                "eval_buyers": eval_buyers,
                "fit_map": train_score,
                "eval_map": eval_score,
            }
            for num_trees, train_score, eval_score in zip(
                stages, train_scores, eval_scores
            )
        ]


def measure_drift(
    spark: SparkSession,
    paths: InputTablePaths,
    fit_week: int | None = None,
    serve_week: int | None = None,
) -> DataFrame:
    """Measure feature drift between the training tables of two weeks, by default the last two."""
    dataset = read_retail_dataset(spark, paths)
    train_split, serve_split = get_train_eval_splits(dataset, fit_week, serve_week)
    weekly_dfs = run_concurrently(
        spark,
        partial(dataset.training_table, train_split),
        partial(dataset.training_table, serve_split),
    )
    drift_df = profiles.feature_drift(*weekly_dfs)
    week_cols = train_split.week_column.alias(
        "fit_week"
    ), serve_split.week_column.alias("serve_week")
    return drift_df.select("feature", *week_cols, *drift_df.columns[1:])


def compare_stages(
    spark: SparkSession,
    paths: InputTablePaths,
    settings: RankerSettings = RankerSettings(),
) -> list[Report]:
    """Run an out-of-time ablation of ranking, item2item candidates and affinity features against the baseline."""
    dataset = read_retail_dataset(spark, paths)
    train_split, eval_split = get_train_eval_splits(dataset)

    def evaluate_baseline() -> tuple:
        bestseller_ids = retrieval.collect_bestseller_ids(eval_split.history)
        scores_df = evaluation.score_baseline_list(eval_split.truth, bestseller_ids)
        buyer_count, hit_count, map_score = scores_df.agg(
            count("*"), F.sum(array_size("hit_positions")), avg("ap")
        ).first()
        return (
            "baseline",
            0,
            buyer_count * len(bestseller_ids),
            hit_count or 0,
            map_score,
        )

    def evaluate_stage(stage: str) -> tuple:
        feature_cols, with_item2item = ABLATION_STAGES[stage]
        candidate_filter = (
            col("from_repurchase") | col("from_popular") | lit(with_item2item)
        )
        train_df, eval_df = (df.filter(candidate_filter) for df in weekly_dfs)
        _, (map_score,) = staged_map(
            fit_ranker(train_df, settings, feature_cols),
            eval_df,
            eval_split,
            [settings.trees],
        )
        label_balance = compute_label_balance(eval_df).first()
        return (
            stage,
            len(feature_cols),
            label_balance.candidate_rows,
            label_balance.positives,
            map_score,
        )

    with _materialize_training_tables(
        dataset, [train_split, eval_split], with_sources=True
    ) as weekly_dfs:
        evaluate_all_stages = partial(
            fit_side_by_side,
            spark,
            *(partial(evaluate_stage, stage) for stage in ABLATION_STAGES),
        )
        baseline_result, stage_results = run_concurrently(
            spark, evaluate_baseline, evaluate_all_stages
        )
    results = [baseline_result, *stage_results]
    return [
        dict(
            zip(("stage", "inputs", "candidate_rows", "positives", "map_at_12"), result)
        )
        for result in results
    ]


def tune_ranker(
    spark: SparkSession,
    paths: InputTablePaths,
    model_path: str,
    grid: Sequence[RankerSettings] = TUNING_GRID,
    num_folds: int = 2,
) -> list[Report]:
    """Grid search with rolling validation, then refit the best settings on the last history week and save the model.

    Each fold trains on one week and validates on the next. Each model is also evaluated with a quarter and
    half of its trees, which needs no retraining. The log's last week is held out and never used.
    Returns one report per trial, best first.
    """
    dataset = read_retail_dataset(spark, paths)
    history = dataset.log.split().history
    splits = [history.split(week) for week in history.weeks[1:][-num_folds - 1 :]]
    if len(splits) < 2:
        raise InputError("Tuning needs a log with purchases in at least four weeks.")

    def get_tree_counts(settings: RankerSettings) -> list[int]:
        return sorted({max(1, settings.trees // divisor) for divisor in (4, 2, 1)})

    def evaluate_fold(
        train_df: DataFrame, eval_df: DataFrame, split: TemporalSplit
    ) -> list[list[float]]:
        rankers = fit_rankers(train_df, grid)
        scoring_jobs = (
            partial(
                staged_map, ranker, eval_df, split, get_tree_counts(ranker.settings)
            )
            for ranker in rankers
        )
        return [map_scores for _, map_scores in run_concurrently(spark, *scoring_jobs)]

    with _materialize_training_tables(dataset, splits) as weekly_dfs:
        folds = list(zip(weekly_dfs, weekly_dfs[1:], splits[1:]))
        scores_by_fold = fit_side_by_side(
            spark, *(partial(evaluate_fold, *fold) for fold in folds)
        )
        trial_scores = {
            replace(settings, trees=num_trees): [
                fold_scores[grid_idx][stage_idx] for fold_scores in scores_by_fold
            ]
            for grid_idx, settings in enumerate(grid)
            for stage_idx, num_trees in enumerate(get_tree_counts(settings))
        }
        ranked_settings = sorted(
            trial_scores,
            key=lambda settings: (
                -fmean(trial_scores[settings]),
                settings.trees,
                settings.max_depth,
            ),
        )
        replace(
            fit_ranker(weekly_dfs[-1], ranked_settings[0]), fit_week=splits[-1].week
        ).save(spark, model_path)
    return [
        {
            "rank": rank,
            "trees": settings.trees,
            "learning_rate": settings.learning_rate,
            "max_leaves": settings.max_leaves,
            "max_depth": settings.max_depth,
            "leaf_penalty": settings.leaf_penalty,
            "folds": len(folds),
            "last_valid_week": splits[-1].week,
            "mean_map": fmean(trial_scores[settings]),
            "worst_map": min(trial_scores[settings]),
            "saved": rank == 1,
            "model_path": model_path if rank == 1 else None,
        }
        for rank, settings in enumerate(ranked_settings, start=1)
    ]

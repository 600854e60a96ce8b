"""Jobs to build the training table, train the ranker and evaluate it. Steps exchange data through storage."""

from __future__ import annotations

import logging
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, count, count_if

from rackrank.models.lambdamart import fit_ranker
from rackrank.models.ranker import Ranker
from rackrank.models.settings import RankerSettings
from rackrank.operators import evaluation, retrieval
from rackrank.operators.assembly import HistoryAggregates, RetailDataset
from rackrank.operators.timeline import TemporalSplit
from rackrank.plans.inputs import read_retail_dataset, read_split
from rackrank.plans.progress import Report
from rackrank.session import run_concurrently
from rackrank.sources import tables
from rackrank.sources.store import MAIN, Store
from rackrank.sources.tables import InputTablePaths

logger = logging.getLogger(__name__)


def baseline_map(split: TemporalSplit) -> float | None:
    """Return the MAP@12 of the baseline that recommends the previous week's bestsellers."""
    scores_df = evaluation.score_baseline_list(
        split.truth, retrieval.collect_bestseller_ids(split.history)
    )
    return scores_df.agg(avg("ap")).first()[0]


def publish_training_table(
    dataset: RetailDataset,
    split: TemporalSplit,
    target: str,
    digest: HistoryAggregates | None = None,
) -> Report:
    """Overwrite `target` with the split's training table, reusing the history aggregates in `digest` if provided."""
    train_df = dataset.training_table(split, digest=digest)
    with Store(train_df.sparkSession, target).commit() as commit:
        write_metrics = commit.replace(
            MAIN,
            train_df,
            positives=count_if(col("label") == 1),
            positive_share=avg("label"),
        )
        report = {"week": split.week, **write_metrics}
        commit.notes.update(report)
    logger.info("Built the training table: %s", report)
    return report


def build_training_table(
    spark: SparkSession,
    paths: InputTablePaths,
    target: str,
    week: int | None = None,
    digest: HistoryAggregates | None = None,
) -> Report:
    """Build and publish candidates, features and labels, holding out `week` (the last week by default)."""
    dataset = read_retail_dataset(spark, paths)
    return publish_training_table(dataset, dataset.log.split(week), target, digest)


def read_training_table(spark: SparkSession, path: str) -> tuple[DataFrame, int | None]:
    """Return a stored training table and its label week, which is None if it was not recorded."""
    return tables.read_table(spark, path, tables.LABELLED_SCHEMA), Store(
        spark, path
    ).latest().notes.get("week")


def train_ranker(
    spark: SparkSession,
    table_path: str,
    model_path: str,
    settings: RankerSettings = RankerSettings(),
) -> Report:
    """Fit the ranker on a stored training table, save it and report split-based feature importances."""
    train_df, week = read_training_table(spark, table_path)
    ranker = replace(fit_ranker(train_df, settings), fit_week=week)
    ranker.save(spark, model_path)
    report = {
        "fit_week": week,
        "trees": settings.trees,
        "importances": dict(ranker.importances()),
    }
    logger.info("Trained the ranker: %s", report)
    return report


def evaluate_ranker(
    spark: SparkSession, model_path: str, table_path: str, log_path: str
) -> Report:
    """Report a saved ranker's MAP@12 on a stored training table, along with the baseline and the upper bound.

    `protocol` indicates how reliable the score is. Evaluating on the training week is 'in_sample' and gives an
    optimistic estimate; only a later week, 'out_of_time', reflects production performance. An earlier
    week, 'fitted_later', is subject to leakage because it was part of the model's training history.
    """
    eval_df, week = read_training_table(spark, table_path)
    ranker, split = run_concurrently(
        spark,
        lambda: Ranker.load(spark, model_path),
        lambda: read_split(spark, log_path, week),
    )
    scores_df = evaluation.score_ranked(split.truth, ranker.recommend(eval_df))
    (buyer_count, map_score), baseline_score, ceiling_score = run_concurrently(
        spark,
        lambda: scores_df.agg(count("*"), avg("ap")).first(),
        lambda: baseline_map(split),
        lambda: evaluation.ceiling_map(split.truth, eval_df).first()[0],
    )
    return {
        "fit_week": ranker.fit_week,
        "eval_week": split.week,
        "protocol": _classify_eval_protocol(ranker.fit_week, split.week),
        "buyers": buyer_count,
        "map_at_12": map_score,
        "baseline_map": baseline_score,
        "ceiling_map": ceiling_score,
    }


def _classify_eval_protocol(fit_week: int | None, eval_week: int | None) -> str:
    if fit_week is None or eval_week is None:
        return "unknown"
    if fit_week == eval_week:
        return "in_sample"
    return "out_of_time" if fit_week < eval_week else "fitted_later"

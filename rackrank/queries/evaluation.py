"""Queries that evaluate recommendation lists and candidates against the held-out week."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_size

from rackrank.operators import evaluation, lists, recall, retrieval
from rackrank.operators.lists import LIST_LENGTH
from rackrank.operators.retrieval import DEFAULT_RETRIEVAL_SETTINGS
from rackrank.queries.folder import DataFolder


def popularity_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the baseline a model must beat: recommending last week's 12 bestsellers to every customer."""
    return evaluation.popularity_baseline(DataFolder(spark, data_dir).split())


def baseline_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the popularity baseline on every week to show how much a single week's score varies."""
    return evaluation.baseline_backtest(DataFolder(spark, data_dir).log())


def average_precision(
    spark: SparkSession, data_dir: str, k: int = LIST_LENGTH
) -> DataFrame:
    """Compute the average precision (AP@k) of each buyer's served list."""
    data = DataFolder(spark, data_dir)
    scores_df = evaluation.score_lists(data.split().truth, data.served_lists(), k)
    return scores_df.select(
        "customer_id", "actual_count", array_size("hit_positions").alias("hits"), "ap"
    )


def map_at_k(spark: SparkSession, data_dir: str, k: int = LIST_LENGTH) -> DataFrame:
    """Compute the mean average precision (MAP@k) of the served lists."""
    data = DataFolder(spark, data_dir)
    return evaluation.mean_average_precision(data.split(), data.served_lists(), k)


def ranking_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision, recall, hit rate, MAP and NDCG for the served lists at several cutoffs."""
    data = DataFolder(spark, data_dir)
    return evaluation.ranking_metrics(data.split().truth, data.served_lists())


def map_gain_interval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the served lists' MAP gain over the popularity baseline, with a confidence interval."""
    data = DataFolder(spark, data_dir)
    split = data.split()
    return evaluation.compute_gain_over_baseline(
        split.truth,
        data.served_lists(),
        retrieval.collect_bestseller_ids(split.history),
    )


def article_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare exposure in the served lists with purchases to find over- and under-recommended articles."""
    data = DataFolder(spark, data_dir)
    return evaluation.article_exposure(data.split().truth, data.served_lists())


def list_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report served list violations: every customer should have a list of 12 distinct, known articles."""
    data = DataFolder(spark, data_dir)
    return lists.audit_lists(data.served_lists(), data.customers(), data.articles())


def complete_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean each customer's served list and pad it to 12 valid articles with recent bestsellers."""
    data = DataFolder(spark, data_dir)
    fallback_ids = retrieval.collect_bestseller_ids(
        data.split().history,
        DEFAULT_RETRIEVAL_SETTINGS.popular_size,
        DEFAULT_RETRIEVAL_SETTINGS.popular_weeks,
    )
    return lists.complete_lists(
        data.served_lists(), data.customers(), data.articles(), fallback_ids
    )


def candidate_recall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of held-out purchases that appear anywhere in the served lists."""
    data = DataFolder(spark, data_dir)
    return recall.candidate_recall(
        lists.explode_lists(data.served_lists()), data.split().truth
    )


def recall_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report recall on held-out purchases for each retrieval strategy and for all strategies combined."""
    return recall.recall_report(DataFolder(spark, data_dir).split())


def recall_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest recall over four rolling temporal splits."""
    return recall.recall_backtest(DataFolder(spark, data_dir).log())


def recall_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute recall and candidate volume at four size settings for each retrieval strategy."""
    return recall.recall_sweep(DataFolder(spark, data_dir).split())


def strategy_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the overlap between retrieval strategies and each one's unique contribution to recall."""
    return recall.strategy_overlap(DataFolder(spark, data_dir).split())


def missed_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the held-out purchases that retrieval missed, with a reason, to help choose new strategies."""
    return recall.missed_purchases(DataFolder(spark, data_dir).split())


def segment_ceiling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the upper bound on any ranker's MAP@12 for new, active and lapsed customers."""
    return recall.segment_ceiling(DataFolder(spark, data_dir).split())

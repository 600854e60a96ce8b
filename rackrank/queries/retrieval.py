"""Candidate retrieval queries for the holdout week's buyers, per strategy and combined."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rackrank.models.factors import recommend_top_k
from rackrank.operators import cooccurrence, graph, recall, retrieval, similarity
from rackrank.operators.retrieval import (
    DEFAULT_RETRIEVAL_SETTINGS,
    Candidates,
    GlobalRetrievalStats,
)
from rackrank.operators.timeline import TemporalSplit
from rackrank.plans import alternatives
from rackrank.queries.folder import DataFolder
from rackrank.session import run_concurrently
from rackrank.sources.scratch import resolve_model_folder


def _get_cooccurrence_window(split: TemporalSplit) -> DataFrame:
    return split.history.trailing(DEFAULT_RETRIEVAL_SETTINGS.partner_weeks)


def repurchase_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the articles each customer purchased in the last year of history."""
    return retrieval.repurchase_candidates(
        DataFolder(spark, data_dir).split().history,
        DEFAULT_RETRIEVAL_SETTINGS.repurchase_weeks,
    )


def most_popular(
    spark: SparkSession, data_dir: str, size: int = 12, weeks: int = 1
) -> DataFrame:
    """Return the top `size` bestsellers over the last `weeks` weeks of history."""
    return retrieval.rank_bestsellers(
        DataFolder(spark, data_dir).split().history, size, weeks
    )


def popularity_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return recent bestsellers for every buyer. This is the only candidate source for cold-start customers."""
    split = DataFolder(spark, data_dir).split()
    return retrieval.popularity_candidates(split.history, split.buyers)


def item_cooccurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each article pair, count the customers who recently purchased both."""
    return cooccurrence.count_cooccurrences(
        _get_cooccurrence_window(DataFolder(spark, data_dir).split())
    )


def top_partners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 12 most frequently co-purchased articles for each article."""
    return cooccurrence.top_partners(
        _get_cooccurrence_window(DataFolder(spark, data_dir).split())
    )


def customer_seeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each buyer's recently purchased articles, which seed item2item retrieval."""
    split = DataFolder(spark, data_dir).split()
    return retrieval.customer_seeds(split.history, split.buyers)


def item2item_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the articles co-purchased with each buyer's seed articles."""
    split = DataFolder(spark, data_dir).split()
    return retrieval.item2item_candidates(split.history, split.buyers)


def tagged_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the candidates from all three strategies, tagged with their source."""
    return recall.retrieve_standalone_candidates(
        DataFolder(spark, data_dir).split()
    ).tagged()


def candidate_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct (customer, article) pairs passed to the ranker."""
    split = DataFolder(spark, data_dir).split()
    return Candidates.retrieve(split.history, split.buyers).pairs()


def candidate_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each candidate's source strategies and retrieval scores."""
    split = DataFolder(spark, data_dir).split()
    return Candidates.retrieve(split.history, split.buyers).sources()


def new_article_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return articles with no sales history for buyers of other colour variants of the same product."""
    data = DataFolder(spark, data_dir)
    split = data.split()
    return retrieval.new_article_candidates(
        split.history, data.articles(), split.buyers
    )


def random_walk_candidates(
    spark: SparkSession, data_dir: str, known: GlobalRetrievalStats | None = None
) -> DataFrame:
    """Return articles within three hops of each buyer's seeds in the co-purchase graph."""
    split = DataFolder(spark, data_dir).split()
    seeds_df = retrieval.customer_seeds(split.history, split.buyers)
    return graph.random_walk(
        seeds_df,
        (
            known.partners.rows
            if known
            else cooccurrence.top_partners(_get_cooccurrence_window(split))
        ),
    )


def article_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group substitutes and complements into connected components of strong mutual co-purchase edges."""
    recent_purchases_df = _get_cooccurrence_window(DataFolder(spark, data_dir).split())
    return graph.article_families(
        recent_purchases_df, cooccurrence.top_partners(recent_purchases_df)
    )


def approx_top_partners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each article's top co-purchases by sampling its buyers, to within 2% of its buyer count."""
    return similarity.estimate_top_partners(
        _get_cooccurrence_window(DataFolder(spark, data_dir).split())
    )


def similar_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return article pairs whose buyer sets meet the Jaccard similarity threshold."""
    return similarity.similar_articles(
        _get_cooccurrence_window(DataFolder(spark, data_dir).split())
    )


def factor_candidates(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Train a latent factor model as a fourth strategy and return each recently active buyer's top 100 articles."""
    split = DataFolder(spark, data_dir).split()
    model_path = resolve_model_folder(spark, "tastes", model_path)
    alternatives.train_latent_factors(split.history, model_path)
    return recommend_top_k(
        alternatives.load_latent_factors(spark, model_path), split.buyers
    )


def extra_strategy_gain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the pairs and recall that random walks and latent factors each add to the three baseline strategies."""
    split = DataFolder(spark, data_dir).split()

    def retrieve_baseline_and_random_walk() -> tuple[Candidates, DataFrame]:
        global_stats = GlobalRetrievalStats.of(split.history)
        baseline = Candidates.retrieve(split.history, split.buyers, known=global_stats)
        return baseline, random_walk_candidates(spark, data_dir, global_stats)

    (candidates, random_walk_df), factor_df = run_concurrently(
        spark,
        retrieve_baseline_and_random_walk,
        lambda: factor_candidates(spark, data_dir),
    )
    return recall.compute_incremental_recall(
        candidates, split.truth, {"random_walk": random_walk_df, "factors": factor_df}
    )

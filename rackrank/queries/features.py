"""Feature and label queries for the candidates of buyers in the held-out week."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from rackrank.operators import assembly, features, lists, profiles
from rackrank.operators.assembly import CandidateContext
from rackrank.operators.retrieval import Candidates
from rackrank.plans import alternatives, experiments
from rackrank.queries.folder import DataFolder
from rackrank.session import run_concurrently
from rackrank.sources.scratch import new_scratch_folder


def _build_candidate_context(data: DataFolder) -> CandidateContext:
    split = data.split()
    return CandidateContext.of(split.history, split.buyers)


def _build_context_and_catalogue(data: DataFolder) -> list:
    return run_concurrently(
        data.spark,
        lambda: _build_candidate_context(data),
        lambda: features.Catalogue(data.articles()),
    )


def _build_training_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    dataset = DataFolder(spark, data_dir).shop()
    return dataset.training_table(dataset.log.split())


def article_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute sales volume, distinct buyer, recency and price features for each article."""
    return features.article_features(DataFolder(spark, data_dir).split().history)


def customer_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute activity, spending, channel, recency and age features for each customer."""
    data = DataFolder(spark, data_dir)
    return features.customer_features(data.split().history, data.customers())


def prior_buys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count prior purchases for each candidate customer-article pair."""
    context = _build_candidate_context(DataFolder(spark, data_dir))
    return context.candidates.pairs(context.prior_buys)


def attribute_affinity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the customer's prior purchases of each candidate's product type, department and colour."""
    context, catalogue = _build_context_and_catalogue(DataFolder(spark, data_dir))
    return context.with_affinities(catalogue)


def top_k(spark: SparkSession, data_dir: str, k: int = lists.LIST_LENGTH) -> DataFrame:
    """Return each buyer's top k candidates by a heuristic score: prior purchases plus the three affinities."""
    context, catalogue = _build_context_and_catalogue(DataFolder(spark, data_dir))
    features_df = context.with_affinities(catalogue, context.prior_buys)
    return lists.top_k(
        features_df.withColumn(
            "score", sum(map(col, ["cust_art_prior_buys", *features.AFFINITIES]))
        ),
        k=k,
    )


def label_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each candidate by whether it was purchased in the held-out week."""
    split = DataFolder(spark, data_dir).split()
    return Candidates.retrieve(split.history, split.buyers).pairs(
        assembly.labels(split.truth)
    )


def label_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the training table's row count and class balance."""
    return assembly.compute_label_balance(label_candidates(spark, data_dir))


def ranking_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the candidates and positive labels in each customer's ranking group."""
    return assembly.summarize_ranking_groups(label_candidates(spark, data_dir))


def feature_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each feature's null count, range, mean by label and within-customer variation."""
    return profiles.feature_profile(_build_training_rows(spark, data_dir))


def feature_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each feature's quantiles, for choosing bin boundaries and detecting drift."""
    return profiles.feature_quantiles(_build_training_rows(spark, data_dir))


def feature_drift(
    spark: SparkSession,
    data_dir: str,
    fit_week: int | None = None,
    serve_week: int | None = None,
) -> DataFrame:
    """Measure each feature's distribution drift between the training week and the serving week."""
    return experiments.measure_drift(
        spark, DataFolder(spark, data_dir).shop_paths(), fit_week, serve_week
    )


def approx_unique_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each article's distinct buyers over 4, 12 and 52 weeks from stored weekly sketches."""
    sketch_path = new_scratch_folder(spark, "buyer-sketches")
    alternatives.store_buyer_sketches(
        DataFolder(spark, data_dir).split().history, sketch_path
    )
    return alternatives.estimate_buyers(spark, sketch_path)

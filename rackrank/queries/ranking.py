"""Queries that train the ranker, evaluate it and generate recommendations.

These queries depend on each other through persisted tables and models. Each query always reruns its
own step. Upstream outputs are reused if this Spark application has already computed them and the
input tables are unchanged.
"""

from __future__ import annotations

from functools import cached_property
from hashlib import sha256

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, regexp_count

from rackrank.functions.literals import create_report_df
from rackrank.models.propensity import PropensityModel
from rackrank.models.ranker import Ranker
from rackrank.operators import monitoring
from rackrank.operators.assembly import HistoryAggregates
from rackrank.operators.timeline import PAIR_KEY
from rackrank.plans import experiments, serving, training
from rackrank.plans.inputs import read_split
from rackrank.plans.progress import JobProgress, Report
from rackrank.queries.folder import DataFolder
from rackrank.session import run_concurrently
from rackrank.sources.deliveries import POPULATION_FEED
from rackrank.sources.scratch import (
    materialize,
    resolve_model_folder,
    new_scratch_folder,
    get_shared_folder,
)
from rackrank.sources.store import Store


class ArtifactCache:
    """Cache of pipeline artifacts for one data folder, stored in this application's shared folder."""

    def __init__(self, spark: SparkSession, data_dir: str):
        cache_dir = f"{get_shared_folder(spark)}/workbench-{sha256(str(data_dir).encode()).hexdigest()[:12]}"
        self.spark = spark
        self.paths = DataFolder(spark, data_dir).shop_paths()
        self.table_path = f"{cache_dir}/training_table"
        self.model_path = f"{cache_dir}/ranker"
        self.lists_path = f"{cache_dir}/recommendations"
        self.trial = experiments.OutOfTimeTrial(
            spark, self.paths, f"{cache_dir}/out_of_time"
        )
        self.progress = JobProgress(
            spark, f"{cache_dir}/progress", self.paths.fingerprint(spark)
        )

    @cached_property
    def digest(self) -> HistoryAggregates:
        """Aggregates of the history before the last week, computed once for both training and serving."""
        return HistoryAggregates.of(
            read_split(self.spark, self.paths.purchases).history
        )

    def build_table(self) -> Report:
        """Build and write the training table for the last week."""
        return training.build_training_table(
            self.spark, self.paths, self.table_path, digest=self.digest
        )

    def train(self) -> Report:
        """Train and save the ranker, building the training table first if needed."""
        self.progress.once("training_table", self.build_table)
        return training.train_ranker(self.spark, self.table_path, self.model_path)

    def trained(self) -> ArtifactCache:
        """Ensure the training table and ranker are saved, then return this cache."""
        self.progress.once("ranker", self.train)
        return self

    def recommend(self) -> Report:
        """Write every registered customer's recommendations for the held-out week."""
        model_path = self.trained().model_path
        customers_path = self.paths.customers
        return serving.recommend(
            self.spark,
            self.paths,
            model_path,
            customers_path,
            self.lists_path,
            hold_out=True,
            digest=self.digest,
        )


def training_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the ranker's training table of candidates, features and labels."""
    cache = ArtifactCache(spark, data_dir)
    cache.progress.run("training_table", cache.build_table)
    return Store(spark, cache.table_path).read()


def train_ranker(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the ranker on the stored training table, save it and return its tree nodes."""
    cache = ArtifactCache(spark, data_dir)
    cache.progress.run("ranker", cache.train)
    return Store(spark, cache.model_path).read()


def feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the saved ranker's feature importance, measured by split count."""
    return Ranker.load(
        spark, ArtifactCache(spark, data_dir).trained().model_path
    ).importance_table(spark)


def score_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every customer-article pair in the training table with the saved ranker."""
    cache = ArtifactCache(spark, data_dir).trained()
    scored_df = Ranker.load(spark, cache.model_path).score(
        Store(spark, cache.table_path).read()
    )
    return scored_df.select(*PAIR_KEY, "label", "score")


def ranker_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the saved ranker's MAP@12 on its training week, marked as in-sample."""
    cache = ArtifactCache(spark, data_dir).trained()
    return create_report_df(
        spark,
        [
            training.evaluate_ranker(
                spark, cache.model_path, cache.table_path, cache.paths.purchases
            )
        ],
        "fit_week int, eval_week int, protocol string, buyers bigint, "
        "map_at_12 double, baseline_map double, ceiling_map double",
    )


def recommend_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate every registered customer's top 12 recommendations for the held-out week."""
    cache = ArtifactCache(spark, data_dir)
    cache.progress.run("lists", cache.recommend)
    return Store(spark, cache.lists_path).read()


def explain_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each recommended article's score into feature contributions."""
    cache = ArtifactCache(spark, data_dir).trained()
    output_path = new_scratch_folder(spark, "explanations")
    customers_path = cache.paths.customers
    serving.explain(
        spark,
        cache.paths,
        cache.model_path,
        cache.table_path,
        customers_path,
        output_path,
        hold_out=True,
    )
    return Store(spark, output_path).read()


def all_customer_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute MAP@12 for all stored recommendations, averaged over buyers and over all customers."""
    cache = ArtifactCache(spark, data_dir)
    cache.progress.once("lists", cache.recommend)
    return serving.score_population(
        spark, cache.lists_path, cache.paths.purchases, cache.paths.customers
    )


def list_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure churn in each customer's top 12 between the held-out week and the next, using the same ranker."""
    cache = ArtifactCache(spark, data_dir).trained()
    next_week_path = new_scratch_folder(spark, "coming-lists")
    run_concurrently(
        spark,
        lambda: cache.progress.once("lists", cache.recommend),
        lambda: serving.recommend(
            spark, cache.paths, cache.model_path, cache.paths.customers, next_week_path
        ),
    )
    return monitoring.list_churn(
        Store(spark, cache.lists_path).read(), Store(spark, next_week_path).read()
    )


def catalogue_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the stored recommendations' coverage of recently sold articles and their exposure concentration."""
    cache = ArtifactCache(spark, data_dir)
    data = DataFolder(spark, data_dir)
    cache.progress.once("lists", cache.recommend)
    active_articles_df = monitoring.selling_articles(
        data.split().history, data.articles()
    )
    return monitoring.catalogue_coverage(
        Store(spark, cache.lists_path).read(), active_articles_df
    )


def next_week_submission(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export and return next week's top 12 for every customer in the population feed, using the original IDs."""
    cache = ArtifactCache(spark, data_dir).trained()
    output_path = new_scratch_folder(spark, "submission")
    population_path = DataFolder(spark, data_dir).delivery_path(POPULATION_FEED)
    serving.export_submission(
        spark, cache.paths, cache.model_path, population_path, output_path
    )
    submission_df = Store(spark, output_path).read().fillna("", subset="prediction")
    list_length = regexp_count("prediction", lit(r"\S+")).alias("list_length")
    return submission_df.select("customer_id", list_length, "prediction")


def ranker_out_of_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the ranker out of time: train on the last history week and score on the held-out week."""
    cache = ArtifactCache(spark, data_dir)
    fit_report = cache.progress.run("out_of_time", cache.trial.fit)
    return create_report_df(
        spark,
        [fit_report | cache.trial.evaluate()],
        "fit_week int, eval_week int, protocol string, fit_rows bigint, eval_rows bigint, buyers bigint, "
        "map_at_12 double, baseline_map double",
    )


def ranker_learning_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report in-sample and out-of-time MAP@12 by number of trees to detect overfitting."""
    cache = ArtifactCache(spark, data_dir)
    cache.progress.once("out_of_time", cache.trial.fit)
    schema = "trees int, fit_buyers bigint, eval_buyers bigint, fit_map double, eval_map double"
    return create_report_df(spark, cache.trial.learning_curve(), schema)


def ranker_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the ranker's out-of-time MAP@12 with the baseline for new, active and lapsed buyers."""
    cache = ArtifactCache(spark, data_dir)
    cache.progress.once("out_of_time", cache.trial.fit)
    return cache.trial.segment_scores()


def stage_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the incremental gain over the baseline from ranking, item2item candidates and affinity features."""
    stage_results = experiments.compare_stages(
        spark, DataFolder(spark, data_dir).shop_paths()
    )
    schema = "stage string, inputs int, candidate_rows bigint, positives bigint, map_at_12 double"
    return create_report_df(spark, stage_results, schema)


def tune_ranker(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Rank hyperparameter settings on earlier temporal splits, best first, then refit and save the best model."""
    paths = DataFolder(spark, data_dir).shop_paths()
    return create_report_df(
        spark,
        experiments.tune_ranker(
            spark, paths, resolve_model_folder(spark, "tuned-ranker", model_path)
        ),
        "rank int, trees int, learning_rate double, max_leaves int, max_depth int, leaf_penalty double, folds int, "
        "last_valid_week int, mean_map double, worst_map double, saved boolean",
    )


def purchase_probability(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Predict each held-out candidate's purchase probability with a model trained on the previous week."""
    dataset = DataFolder(spark, data_dir).shop()
    train_split, eval_split = experiments.get_train_eval_splits(dataset)
    model, eval_df = run_concurrently(
        spark,
        lambda: PropensityModel.fit(materialize(dataset.training_table(train_split))),
        lambda: dataset.training_table(eval_split),
    )
    model.save(spark, resolve_model_folder(spark, "propensity", model_path))
    return model.predict(eval_df).select(*PAIR_KEY, "label", "probability")

"""Batch inference: generate recommendations for a customer population with a saved ranker.

Candidates are partitioned by customer and scored within each partition, so no batch loop is
needed and each customer's recommendations are independent of the rest of the population.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    bit_xor,
    col,
    concat_ws,
    count,
    count_if,
    transform,
    xxhash64,
)

from rackrank.errors import ConsistencyError
from rackrank.functions.parsing import format_article_id
from rackrank.models.explanation import Explainer
from rackrank.models.ranker import Ranker
from rackrank.operators import evaluation, lists, validation
from rackrank.operators.assembly import HistoryAggregates
from rackrank.plans.ingest import QUARANTINE, sorted_out
from rackrank.plans.inputs import read_retail_dataset, read_split
from rackrank.plans.progress import Report
from rackrank.session import batches_by_rows, run_concurrently
from rackrank.sources import tables
from rackrank.sources.deliveries import POPULATION_FEED, read_delivery
from rackrank.sources.store import MAIN, Store
from rackrank.sources.tables import InputTablePaths


def recommend(
    spark: SparkSession,
    paths: InputTablePaths,
    model_path: str,
    population_path: str,
    target: str,
    hold_out: bool = False,
    digest: HistoryAggregates | None = None,
) -> Report:
    """Publish the top 12 recommendations for every customer in the population, including cold-start customers.

    With `hold_out`, the log's last week is excluded so the recommendations can be evaluated against it.
    Pass `digest` to reuse precomputed aggregates, which must cover the same history.
    """
    dataset, ranker = run_concurrently(
        spark,
        lambda: read_retail_dataset(spark, paths),
        lambda: Ranker.load(spark, model_path),
    )
    history = dataset.log.split().history if hold_out else dataset.log
    population_df = tables.read_table(spark, population_path, tables.POPULATION_SCHEMA)
    ranked_df = ranker.recommend(
        dataset.feature_table(
            history, population_df, digest=digest, condense=ranker.binned
        )
    )
    with batches_by_rows(spark), Store(spark, target).commit() as commit:
        write_metrics = commit.replace(
            MAIN, ranked_df, served=count_if(col("rank") == 1)
        )
        report = {"last_history_week": history.last_week, **write_metrics}
        commit.notes.update(report)
    return report


def explain(
    spark: SparkSession,
    paths: InputTablePaths,
    model_path: str,
    table_path: str,
    population_path: str,
    target: str,
    hold_out: bool = False,
) -> Report:
    """Publish the `recommend` output with per-feature score contributions, relative to the stored training table."""
    dataset, ranker = run_concurrently(
        spark,
        lambda: read_retail_dataset(spark, paths),
        lambda: Ranker.load(spark, model_path),
    )
    history = dataset.log.split().history if hold_out else dataset.log
    explainer, candidates_df = run_concurrently(
        spark,
        lambda: Explainer.fit(
            ranker, tables.read_table(spark, table_path, tables.LABELLED_SCHEMA)
        ),
        lambda: dataset.feature_table(
            history, tables.read_table(spark, population_path, tables.POPULATION_SCHEMA)
        ),
    )
    explanations_df = explainer.explain(ranker.recommend_with_inputs(candidates_df))
    with Store(spark, target).commit() as commit:
        return commit.replace(MAIN, explanations_df.drop(*ranker.inputs)) | {
            "base_score": explainer.base_score
        }


def read_lists(spark: SparkSession, path: str) -> DataFrame:
    """Read one `preds` array per customer from either a predictions table or ranked recommendations."""
    df = tables.read_table(spark, path, tables.POPULATION_SCHEMA)
    if "rank" in df.columns:
        return lists.collect_ranked_lists(
            tables.enforce_schema(df, tables.RANKED_SCHEMA, path)
        )
    return tables.enforce_schema(df, tables.PREDICTIONS_SCHEMA, path)


def score_population(
    spark: SparkSession, lists_path: str, log_path: str, population_path: str
) -> DataFrame:
    """Return one row with the stored lists' MAP@12 on the log's last week, over buyers and over the population."""
    ranked_df = tables.read_table(spark, lists_path, tables.RANKED_SCHEMA)
    population_df = tables.read_table(spark, population_path, tables.POPULATION_SCHEMA)
    return evaluation.population_map(
        read_split(spark, log_path).truth, ranked_df, population_df
    )


def export_submission(
    spark: SparkSession,
    paths: InputTablePaths,
    model_path: str,
    customer_list: str,
    target: str,
) -> Report:
    """Export next week's recommendations as CSV, preserving the raw customer IDs from `customer_list`."""
    dataset, ranker = run_concurrently(
        spark,
        lambda: read_retail_dataset(spark, paths),
        lambda: Ranker.load(spark, model_path),
    )
    raw_df = read_delivery(spark, customer_list, POPULATION_FEED).withColumn(
        "listed_id", col("customer_id")
    )
    with sorted_out(raw_df, POPULATION_FEED) as validated_df, Store(
        spark, target
    ).commit() as commit:
        population_df = validation.accepted(validated_df).select(
            "customer_id", "listed_id"
        )
        predictions_df = lists.collect_ranked_lists(
            ranker.recommend(
                dataset.feature_table(
                    dataset.log, population_df, condense=ranker.binned
                )
            )
        )
        prediction_col = concat_ws(" ", transform("preds", format_article_id))
        submission_df = (
            population_df.join(predictions_df, "customer_id", "left")
            .select("listed_id", prediction_col)
            .toDF("customer_id", "prediction")
        )
        with batches_by_rows(spark):
            write_metrics = commit.replace(
                MAIN,
                submission_df,
                format="csv",
                digest=bit_xor(xxhash64("customer_id")),
            )
        expected_metrics = population_df.agg(
            count("*").alias("rows"), bit_xor(xxhash64("listed_id")).alias("digest")
        ).first()
        if write_metrics != expected_metrics.asDict():
            raise ConsistencyError(
                f"The {write_metrics['rows']} rows are not one each for the {expected_metrics.rows} customers."
            )
        quarantine_metrics = commit.replace(
            QUARANTINE, validation.rejected(validated_df).drop("listed_id")
        )
        return {
            "rows": write_metrics["rows"],
            "rows_rejected": quarantine_metrics["rows"],
            "folder": commit.folders()[0],
        }

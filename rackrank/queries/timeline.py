"""Week indexing and temporal train/holdout split queries for the purchase log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rackrank.queries.folder import DataFolder


def load_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the typed purchase log and validate its schema."""
    return DataFolder(spark, data_dir).purchases()


def add_week_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add a week index to each purchase, relative to the first date in the log."""
    return DataFolder(spark, data_dir).log().rows


def get_train_split(
    spark: SparkSession, data_dir: str, week: int | None = None
) -> DataFrame:
    """Return the purchases before the holdout week. To avoid leakage, retrieval and features may use only these."""
    return DataFolder(spark, data_dir).log().split(week).history.rows


def get_holdout_ground_truth(
    spark: SparkSession, data_dir: str, week: int | None = None
) -> DataFrame:
    """Return the articles each customer purchased in the holdout week."""
    return DataFolder(spark, data_dir).log().split(week).counted_truth()


def get_trailing_weeks(spark: SparkSession, data_dir: str, weeks: int = 4) -> DataFrame:
    """Return the last `weeks` weeks of history, the lookback window used by all recency rules."""
    return DataFolder(spark, data_dir).split().history.trailing(weeks)


def summarize_split(
    spark: SparkSession, data_dir: str, week: int | None = None
) -> DataFrame:
    """Return the holdout week, the history row count and the number of buyers to score."""
    return DataFolder(spark, data_dir).log().split(week).summary()

"""Queries that profile the purchase log to help choose lookback windows, candidate pools and features."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rackrank.operators import profiles
from rackrank.queries.folder import DataFolder


def repeat_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the repeat purchase rate, which limits the recall of repurchase retrieval."""
    return profiles.repeat_rate(DataFolder(spark, data_dir).purchases())


def repurchase_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the distribution of weeks between repeat purchases, for choosing the repurchase window."""
    return profiles.repurchase_gaps(DataFolder(spark, data_dir).purchases())


def weekly_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize weekly sales volume, buyers and articles sold, including first-time buyers and articles."""
    return profiles.weekly_profile(DataFolder(spark, data_dir).log())


def long_tail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank articles by sales with their cumulative share of purchases, for sizing the bestseller pool."""
    return profiles.long_tail(DataFolder(spark, data_dir).purchases())


def age_channel_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate purchases by age band and sales channel."""
    data = DataFolder(spark, data_dir)
    return profiles.age_channel_profile(data.purchases(), data.customers())


def age_band_bestsellers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank recent bestsellers per age band, a better fallback for cold-start customers with a known age."""
    data = DataFolder(spark, data_dir)
    return profiles.age_band_bestsellers(data.split().history, data.customers())


def recency_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the rate at which customers buy again and articles sell again, by weeks since last purchase."""
    return profiles.recency_profile(DataFolder(spark, data_dir).split())


def orphan_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find IDs in the purchase log that are missing from the customers or articles table."""
    data = DataFolder(spark, data_dir)
    return profiles.find_orphan_keys(
        data.purchases(), data.customers(), data.articles()
    )

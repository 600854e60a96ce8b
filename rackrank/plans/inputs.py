"""Readers for the typed input tables used by jobs."""

from __future__ import annotations

from datetime import date

from pyspark.sql import SparkSession

from rackrank.operators.assembly import RetailDataset
from rackrank.operators.timeline import PurchaseLog, TemporalSplit
from rackrank.session import run_concurrently
from rackrank.sources import tables
from rackrank.sources.store import Store
from rackrank.sources.tables import InputTablePaths


def read_log(spark: SparkSession, path: str) -> PurchaseLog:
    """Read a typed purchase log, validate its schema and add the week index.

    An incrementally loaded log reuses its stored origin, so week numbers stay stable across appends.
    """
    metadata = Store(spark, path).latest().notes
    origin = date.fromisoformat(metadata["origin"]) if "origin" in metadata else None
    days = (
        list(map(date.fromisoformat, metadata["days"])) if "days" in metadata else None
    )
    return PurchaseLog.index(tables.read_purchases(spark, path), origin, days)


def read_split(
    spark: SparkSession, log_path: str, week: int | None = None
) -> TemporalSplit:
    """Read a typed purchase log and hold out `week`, which defaults to the last week."""
    return read_log(spark, log_path).split(week)


def read_retail_dataset(spark: SparkSession, paths: InputTablePaths) -> RetailDataset:
    """Read the purchases, customers and articles tables and validate their schemas."""
    log, customers_df, articles_df = run_concurrently(
        spark,
        lambda: read_log(spark, paths.purchases),
        lambda: tables.read_table(spark, paths.customers, tables.CUSTOMERS_SCHEMA),
        lambda: tables.read_table(spark, paths.articles, tables.ARTICLES_SCHEMA),
    )
    return RetailDataset(log, customers_df, articles_df)

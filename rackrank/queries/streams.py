"""Queries that run each streaming job over a data folder's purchase files and return its stored output."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rackrank.operators.retrieval import build_partner_lookup
from rackrank.queries.folder import DataFolder
from rackrank.sources.deliveries import TRANSACTIONS_FEED
from rackrank.sources.scratch import new_scratch_folder
from rackrank.sources.store import Store
from rackrank.streaming import bestsellers, customers, live_score, partners, suggestions
from rackrank.streaming.ingest import StreamingIngest, read_delivery_stream
from rackrank.streaming.runtime import read_purchase_stream


def _read_purchases(data: DataFolder) -> DataFrame:
    return read_purchase_stream(data.spark, data.table_path("purchases"))


def stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run streaming ingestion and return the accepted and rejected row counts per purchase file."""
    stream_df = read_delivery_stream(
        spark, DataFolder(spark, data_dir).delivery_path(TRANSACTIONS_FEED)
    )
    job = StreamingIngest(stream_df, new_scratch_folder(spark, "live-ingest"))
    job.start().awaitTermination()
    return job.files()


def stream_bestsellers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each week's bestsellers over a two-week sliding window."""
    data = DataFolder(spark, data_dir)
    output_path = new_scratch_folder(spark, "live-bestsellers")
    bestsellers.start(
        _read_purchases(data), data.log().calendar, output_path
    ).awaitTermination()
    return Store(spark, output_path).read()


def stream_customer_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest features for each customer."""
    data = DataFolder(spark, data_dir)
    output_path = new_scratch_folder(spark, "live-customers")
    customers.start(
        _read_purchases(data), data.log().calendar, output_path
    ).awaitTermination()
    return customers.read(output_path, data.customers())


def stream_top_partners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each article's top co-purchased articles over the latest six weeks."""
    data = DataFolder(spark, data_dir)
    output_path = new_scratch_folder(spark, "live-partners")
    partners.start(
        _read_purchases(data), data.log().calendar, output_path
    ).awaitTermination()
    return Store(spark, output_path).read()


def stream_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the co-purchase suggestions triggered by the last week's purchases."""
    data = DataFolder(spark, data_dir)
    output_path = new_scratch_folder(spark, "live-suggestions")
    split = data.split()
    lookup = build_partner_lookup(split.history)
    suggestions.start(
        _read_purchases(data), split.history.calendar, split.week, lookup, output_path
    ).awaitTermination()
    return Store(spark, output_path).read()


def stream_live_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cumulative MAP@12 of the served recommendations after each day of the last week."""
    data = DataFolder(spark, data_dir)
    output_path = new_scratch_folder(spark, "live-score")
    purchase_log = data.log()
    live_score.start(
        _read_purchases(data),
        purchase_log.calendar,
        purchase_log.last_week,
        data.served_lists(),
        output_path,
    ).awaitTermination()
    return Store(spark, output_path).read()

"""Read the tables in a data folder by their standard names."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rackrank.operators.assembly import RetailDataset
from rackrank.operators.timeline import PurchaseLog, TemporalSplit
from rackrank.plans.inputs import read_log, read_retail_dataset
from rackrank.sources import tables
from rackrank.sources.deliveries import Feed, find_delivery, read_delivery
from rackrank.sources.tables import InputTablePaths


class DataFolder:
    """Reader for a folder of typed tables (`purchases`, `customers`, `articles`, `served_lists`) and raw feeds.

    A table only needs to exist if a query reads it.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def table_path(self, name: str) -> str:
        return tables.table_path(self.spark, self.path, name)

    def shop_paths(self) -> InputTablePaths:
        return InputTablePaths.in_folder(self.spark, self.path)

    def shop(self) -> RetailDataset:
        return read_retail_dataset(self.spark, self.shop_paths())

    def purchases(self) -> DataFrame:
        return tables.read_purchases(self.spark, self.table_path("purchases"))

    def log(self) -> PurchaseLog:
        return read_log(self.spark, self.table_path("purchases"))

    def split(self) -> TemporalSplit:
        """Split the purchase log, holding out its last week."""
        return self.log().split()

    def customers(self) -> DataFrame:
        return tables.read_table(
            self.spark, self.table_path("customers"), tables.CUSTOMERS_SCHEMA
        )

    def articles(self) -> DataFrame:
        return tables.read_table(
            self.spark, self.table_path("articles"), tables.ARTICLES_SCHEMA
        )

    def served_lists(self) -> DataFrame:
        return tables.read_table(
            self.spark, self.table_path("served_lists"), tables.PREDICTIONS_SCHEMA
        )

    def delivery_path(self, feed: Feed) -> str:
        return find_delivery(self.spark, self.path, feed)

    def delivery(self, feed: Feed) -> DataFrame:
        return read_delivery(self.spark, self.delivery_path(feed), feed)

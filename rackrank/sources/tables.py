"""Schemas, readers and schema validation for the recommender's input tables."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import (
    ArrayType,
    DataType,
    FractionalType,
    IntegralType,
    NumericType,
    StructType,
)

from rackrank.errors import InputError
from rackrank.sources.files import HadoopPath, fingerprint
from rackrank.sources.store import MAIN, Snapshot, Store

PURCHASES_SCHEMA = "t_dat date, customer_id bigint, article_id bigint, price float, sales_channel_id tinyint"
CUSTOMERS_SCHEMA = "customer_id bigint, age float"
ARTICLES_SCHEMA = "article_id bigint, product_type_name string, department_name string, colour_group_name string"
POPULATION_SCHEMA = "customer_id bigint"
PREDICTIONS_SCHEMA = "customer_id bigint, preds array<bigint>"
LABELLED_SCHEMA = "customer_id bigint, article_id bigint, label int"
RANKED_SCHEMA = "customer_id bigint, rank int, article_id bigint"
INGEST_BATCH_COLUMN = "ingest_batch"


def _is_compatible_type(actual: DataType, expected: DataType) -> bool:
    if isinstance(expected, ArrayType):
        return isinstance(actual, ArrayType) and _is_compatible_type(
            actual.elementType, expected.elementType
        )
    if isinstance(expected, IntegralType):
        return isinstance(actual, IntegralType)
    if isinstance(expected, FractionalType):
        return isinstance(actual, NumericType)
    return actual == expected


def enforce_schema(df: DataFrame, required_schema: str, table_name: str) -> DataFrame:
    """Validate the required columns against a DDL schema and cast them to the declared types.

    Other columns pass through. `table_name` identifies the table in the error message.
    """
    actual_types = {field.name: field.dataType for field in df.schema}
    errors, casts = [], {}
    for field in StructType.fromDDL(required_schema):
        if field.name not in actual_types:
            errors.append(f"column {field.name} is missing")
        elif not _is_compatible_type(actual_types[field.name], field.dataType):
            actual = actual_types[field.name].simpleString()
            expected = field.dataType.simpleString()
            errors.append(f"column {field.name} is {actual}, not {expected}")
        elif actual_types[field.name] != field.dataType:
            casts[field.name] = col(field.name).cast(field.dataType)
    if errors:
        raise InputError(f"Cannot use {table_name}: {'; '.join(errors)}.")
    return df.withColumns(casts)


def find_streaming_ingest_path(spark: SparkSession, path: str) -> str | None:
    """Return the data folder, partitioned by batch and `status`, if `path` is streaming ingest output."""
    return (
        f"{path}/{MAIN}"
        if HadoopPath(spark, f"{path}/{MAIN}").last_match(
            f"{INGEST_BATCH_COLUMN}=*/status=*"
        )
        else None
    )


def _get_latest_snapshot(spark: SparkSession, path: str) -> Snapshot:
    store = Store(spark, path)
    if not store.root.exists():
        raise InputError(f"There is no table at {path}.")
    return store.latest()


def resolve_table_folders(spark: SparkSession, path: str) -> list[str]:
    """Return a table's data folders, whether it is plain Parquet or a job's committed output."""
    snapshot = _get_latest_snapshot(spark, path)
    return snapshot.folders() if snapshot.tables else [path]


def read_table(spark: SparkSession, path: str, required_schema: str) -> DataFrame:
    """Read plain Parquet, a job's committed output or streaming ingest output, and enforce the schema."""
    snapshot = _get_latest_snapshot(spark, path)
    if snapshot.tables:
        df = snapshot.read()
    elif ingest_path := find_streaming_ingest_path(spark, path):
        df = spark.read.parquet(ingest_path).filter(col("status") == "accepted")
    else:
        df = spark.read.parquet(path)
    return enforce_schema(df, required_schema, path)


def read_purchases(spark: SparkSession, path: str) -> DataFrame:
    """Read a purchase log, selecting only the columns in `PURCHASES_SCHEMA`."""
    return read_table(spark, path, PURCHASES_SCHEMA).select(
        *StructType.fromDDL(PURCHASES_SCHEMA).names
    )


def table_path(spark: SparkSession, data_dir: str, name: str) -> str:
    """Return a table's path in a data folder: `<name>.parquet` if it exists, otherwise `<name>`."""
    parquet_path = f"{data_dir}/{name}.parquet"
    return (
        parquet_path
        if HadoopPath(spark, parquet_path).exists()
        else f"{data_dir}/{name}"
    )


@dataclass(frozen=True)
class InputTablePaths:
    """Paths of the three input tables that every model uses."""

    purchases: str
    customers: str
    articles: str

    @classmethod
    def in_folder(cls, spark: SparkSession, data_dir: str) -> InputTablePaths:
        """Resolve the paths in a data folder that uses the standard table names."""
        return cls(
            *(
                table_path(spark, data_dir, name)
                for name in ("purchases", "customers", "articles")
            )
        )

    def fingerprint(self, spark: SparkSession) -> str:
        """Return a short fingerprint that changes whenever any of the tables changes."""
        paths = (self.purchases, self.customers, self.articles)
        return fingerprint(
            spark,
            [folder for path in paths for folder in resolve_table_folders(spark, path)],
        )

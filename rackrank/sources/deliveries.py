"""Definitions of the four raw feeds, and readers that load their deliveries as string columns.

A delivery is a CSV file with a header, a folder of such files, or a Parquet landing table that an
upstream loader populated with either string fields or unparsed CSV records.
"""

from __future__ import annotations

import csv
from collections import Counter, defaultdict
from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import partial
from itertools import compress
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, get, lit, when
from pyspark.sql.types import StringType, StructField, StructType

from rackrank.errors import InputError
from rackrank.functions import parsing
from rackrank.functions.literals import create_local_df
from rackrank.operators.distribution import union_all
from rackrank.sources.files import HadoopPath, is_damaged
from rackrank.sources.records import UNSPLIT_RECORD, read_records
from rackrank.sources.tables import enforce_schema

CORRUPT_RECORD = "broken_record"
SOURCE_FILE = "source_file"
HEADER_READER_THREADS = 16


@dataclass(frozen=True)
class Field:
    """A required column of a feed. It remains a string if no parser is given."""

    name: str
    parse: Callable[[Column], Column] | None = None
    nullable: bool = True


@dataclass(frozen=True)
class Feed:
    """The declared schema of an input feed. Columns not in `fields` pass through as strings.

    A `multiline` feed contains free text, so its files are split into records using strict CSV quoting rules.
    """

    name: str
    file_names: tuple[str, ...]
    fields: tuple[Field, ...]
    key: str | None = None
    multiline: bool = False
    record_layout: tuple[str, ...] = ()

    @property
    def text_columns(self) -> str:
        """The DDL schema of the required columns, all typed as strings."""
        return ", ".join(f"{field.name} string" for field in self.fields)


_CUSTOMER_ID = Field("customer_id", parsing.parse_customer_id, nullable=False)
_ARTICLE_ID = Field("article_id", parsing.parse_article_id, nullable=False)

TRANSACTIONS_FEED = Feed(
    name="transactions",
    file_names=("raw_purchases", "transactions_train.csv"),
    fields=(
        Field("t_dat", parsing.parse_date, nullable=False),
        _CUSTOMER_ID,
        _ARTICLE_ID,
        Field("price", parsing.parse_float),
        Field("sales_channel_id", parsing.parse_tinyint),
    ),
)
CUSTOMERS_FEED = Feed(
    name="customers",
    file_names=("raw_customers", "customers.csv"),
    fields=(_CUSTOMER_ID, Field("age", parsing.parse_float)),
    key="customer_id",
)
ARTICLES_FEED = Feed(
    name="articles",
    file_names=("raw_articles", "articles.csv"),
    fields=(
        _ARTICLE_ID,
        Field("product_type_name"),
        Field("department_name"),
        Field("colour_group_name"),
    ),
    key="article_id",
    multiline=True,
    record_layout=(
        "article_id",
        "product_code",
        "prod_name",
        "product_type_name",
        "department_name",
        "colour_group_name",
        "description",
    ),
)
POPULATION_FEED = Feed(
    name="population",
    file_names=("raw_submission", "sample_submission.csv"),
    fields=(_CUSTOMER_ID,),
    key="customer_id",
)
FEEDS = {
    feed.name: feed
    for feed in (ARTICLES_FEED, CUSTOMERS_FEED, POPULATION_FEED, TRANSACTIONS_FEED)
}


def find_delivery(spark: SparkSession, input_dir: str, feed: Feed) -> str:
    """Return the path of a feed's delivery in `input_dir`."""
    candidate_names = [
        name + suffix
        for name in feed.file_names
        for suffix in (("",) if "." in name else (".parquet", ".csv", ""))
    ]
    for name in candidate_names:
        if HadoopPath(spark, f"{input_dir}/{name}").exists():
            return f"{input_dir}/{name}"
    raise InputError(
        f"The {feed.name} delivery is missing: {input_dir} has none of {', '.join(candidate_names)}."
    )


def is_parquet(spark: SparkSession, path: str) -> bool:
    """Return whether a delivery is a Parquet landing table rather than CSV."""
    return (
        path.rstrip("/").endswith(".parquet")
        or HadoopPath(spark, path).last_match("*.parquet") is not None
    )


def read_delivery(
    spark: SparkSession, path: str, feed: Feed, multiline: bool = False
) -> DataFrame:
    """Read a delivery as string columns, resolving columns by name from each file's header.

    Set `multiline` if quoted fields may contain line breaks; the articles feed always allows them.
    This makes the other feeds' files unsplittable, so large deliveries should arrive as multiple files.
    """
    if not HadoopPath(spark, path).exists():
        raise InputError(
            f"The {feed.name} delivery is missing: there is nothing at {path}."
        )
    if is_parquet(spark, path):
        return normalize_delivery(spark.read.parquet(path), feed, path)
    files_by_header = _group_files_by_header(
        spark, sorted(map(unquote, spark.read.text(path).inputFiles()))
    )
    if not files_by_header:
        raise InputError(
            f"The {feed.name} delivery at {path} has no file with a header."
        )
    for header, files in files_by_header.items():
        if errors := _find_header_errors(header, feed):
            raise InputError(f"Cannot use {files[0]}: {'; '.join(errors)}.")
    return union_all(
        _read_csv_with_header(
            spark,
            files if len(files_by_header) > 1 else [path],
            header,
            feed,
            multiline,
        )
        for header, files in files_by_header.items()
    )


def read_files_permissive(
    spark: SparkSession, files: Sequence[str], feed: Feed
) -> DataFrame:
    """Read like `read_delivery`, but mark all rows of a file with an invalid header as corrupt instead of failing."""
    dfs = [
        (
            _read_as_corrupt_records(spark, paths)
            if _find_header_errors(header, feed)
            else _read_csv_with_header(spark, paths, header, feed)
        )
        for header, paths in _group_files_by_header(spark, files).items()
    ]
    empty_df = create_local_df(
        spark, [], f"{feed.text_columns}, {CORRUPT_RECORD} string, {SOURCE_FILE} string"
    )
    return union_all([empty_df, *dfs])


def read_files_with_integrity_check(
    spark: SparkSession, files: Sequence[str], feed: Feed
) -> DataFrame:
    """Read like `read_files_permissive`, but check each file's integrity first.

    A file that fails to decompress yields a single corrupt record containing its path.
    """
    with ThreadPoolExecutor(HEADER_READER_THREADS) as pool:
        corrupt_files = set(
            compress(files, pool.map(partial(is_damaged, spark), files))
        )
    readable_df = read_files_permissive(
        spark, [file for file in files if file not in corrupt_files], feed
    )
    if not corrupt_files:
        return readable_df
    corrupt_files_df = spark.read.format("binaryFile").load(sorted(corrupt_files))
    return union_all(
        [
            readable_df,
            corrupt_files_df.select("path", "_metadata.file_name").toDF(
                CORRUPT_RECORD, SOURCE_FILE
            ),
        ]
    )


def _group_files_by_header(
    spark: SparkSession, files: Sequence[str]
) -> dict[tuple[str, ...], list[str]]:
    """Group CSV files by header, since Spark applies a schema by position. Only headers are read."""
    files_by_header = defaultdict(list)
    with ThreadPoolExecutor(HEADER_READER_THREADS) as pool:
        for file, line in zip(
            files, pool.map(lambda file: HadoopPath(spark, file).first_line(), files)
        ):
            if line:
                files_by_header[tuple(next(csv.reader([line])))].append(file)
    return files_by_header


def _find_header_errors(header: Sequence[str], feed: Feed) -> list[str]:
    missing_column_errors = [
        f"column {field.name} is missing"
        for field in feed.fields
        if field.name not in header
    ]
    name_counts = Counter(map(str.lower, header))
    return missing_column_errors + [
        f"column {name} is repeated" for name in name_counts if name_counts[name] > 1
    ]


def _read_csv_with_header(
    spark: SparkSession,
    files: list[str],
    header: tuple[str, ...],
    feed: Feed,
    multiline: bool = False,
) -> DataFrame:
    """Read all columns as strings to avoid type inference. Rows with the wrong field count become corrupt records."""
    if feed.multiline:
        return normalize_delivery(
            _split_records(read_records(spark, files, len(header)), header),
            feed,
            files[0],
        )
    df = spark.read.csv(
        files,
        StructType(
            [StructField(name, StringType()) for name in [*header, CORRUPT_RECORD]]
        ),
        header=True,
        enforceSchema=False,
        escape='"',
        multiLine=multiline,
        columnNameOfCorruptRecord=CORRUPT_RECORD,
    )
    return normalize_delivery(df, feed, files[0])


def _read_as_corrupt_records(spark: SparkSession, files: list[str]) -> DataFrame:
    lines_df = spark.read.csv(
        files, f"{CORRUPT_RECORD} string", header=True, sep="\x1f", quote=""
    )
    return lines_df.withColumn(SOURCE_FILE, col("_metadata.file_name"))


def normalize_delivery(df: DataFrame, feed: Feed, source_name: str) -> DataFrame:
    """Normalize a raw batch or streaming DataFrame to the schema that validation expects.

    `broken_record` holds the raw text of a record that could not be split into fields. Feeds
    without a key also get `source_file`, since their exactly-once loading is tracked per file.
    """
    if feed.key is None:
        source_file = (
            coalesce(SOURCE_FILE, lit(""))
            if SOURCE_FILE in df.columns
            else col("_metadata.file_name")
        )
        df = df.withColumn(SOURCE_FILE, source_file)
    if feed.record_layout and UNSPLIT_RECORD in df.columns:
        df = _split_records(df, feed.record_layout)
    if CORRUPT_RECORD not in df.columns:
        df = df.withColumn(CORRUPT_RECORD, lit(None).cast("string"))
    return enforce_schema(df, feed.text_columns, source_name)


def _split_records(records_df: DataFrame, column_names: tuple[str, ...]) -> DataFrame:
    split_df = records_df.withColumn(
        "_fields", parsing.split_csv_record(col(UNSPLIT_RECORD), len(column_names))
    )
    columns = {name: get("_fields", index) for index, name in enumerate(column_names)}
    columns[CORRUPT_RECORD] = when(
        col("_fields").isNull(), coalesce(UNSPLIT_RECORD, lit(""))
    )
    return split_df.withColumns(columns).drop("_fields", UNSPLIT_RECORD)

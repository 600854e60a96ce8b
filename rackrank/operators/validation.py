"""Parse raw deliveries into typed rows and assign a reject reason to each invalid row."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    lower,
    struct,
    when,
    xxhash64,
)

from rackrank.functions import parsing
from rackrank.operators.distribution import Lookup
from rackrank.sources.deliveries import CORRUPT_RECORD, SOURCE_FILE, Feed

REJECT_REASON_COL = "reject_reason"
RAW_ROW_COL = "raw_row"
ROW_HASH_COL = "raw_hash"


def _quoted_col(name: str) -> Column:
    return col("`" + name.replace("`", "``") + "`")


def row_hash(feed: Feed) -> Column:
    """Hash the raw values of a row's required fields, independent of the input column order."""
    return xxhash64(*(coalesce(field.name, lit("")) for field in feed.fields)).alias(
        ROW_HASH_COL
    )


def validate_fields(raw_df: DataFrame, feed: Feed) -> DataFrame:
    """Parse each field and apply row-level validation.

    `reject_reason` is null for a valid row and otherwise names the first failed check: 'malformed_record',
    'missing_<column>' or 'invalid_<column>'. `raw_row` retains the raw values of rows that are rejected or
    may fail a later check. Non-string columns, such as a loader's record numbers, are kept only in `raw_row`.
    """
    parsers = {field.name: field.parse for field in feed.fields if field.parse}

    def parse_column(name: str) -> Column:
        return (
            _quoted_col(name)
            if name == SOURCE_FILE
            else parsers.get(name, parsing.empty_as_null)(_quoted_col(name))
        )

    parsed_df = raw_df.select(
        *(
            parse_column(name).alias(name)
            for name, dtype in raw_df.dtypes
            if dtype == "string" and name != CORRUPT_RECORD
        ),
        struct("*").alias(RAW_ROW_COL),
        row_hash(feed),
    )
    reason = when(col(RAW_ROW_COL)[CORRUPT_RECORD].isNotNull(), "malformed_record")
    for field in feed.fields:
        is_missing = parsing.empty_as_null(col(RAW_ROW_COL)[field.name]).isNull()
        if not field.nullable:
            reason = reason.when(is_missing, f"missing_{field.name}")
        if field.parse:
            reason = reason.when(
                ~is_missing & col(field.name).isNull(), f"invalid_{field.name}"
            )
    validated_df = parsed_df.withColumn(REJECT_REASON_COL, reason)
    return (
        validated_df
        if feed.key
        else validated_df.withColumn(
            RAW_ROW_COL, when(col(REJECT_REASON_COL).isNotNull(), col(RAW_ROW_COL))
        )
    )


def validate_unique_keys(validated_df: DataFrame, feed: Feed) -> DataFrame:
    """Reject all otherwise valid rows with a duplicate key as 'repeated_key', since the correct one is unknown.

    Scans `validated_df` twice, so materialize it first.
    """
    if feed.key is None:
        return validated_df
    flagged_df = _flag_duplicates(validated_df, accepted(validated_df), feed.key)
    reason = coalesce(REJECT_REASON_COL, when(col("_repeated"), "repeated_key"))
    return flagged_df.withColumn(REJECT_REASON_COL, reason).select(
        *map(_quoted_col, validated_df.columns)
    )


def accepted(validated_df: DataFrame) -> DataFrame:
    """Return the typed rows that passed validation, without the validation columns."""
    return validated_df.filter(col(REJECT_REASON_COL).isNull()).drop(
        REJECT_REASON_COL, RAW_ROW_COL, ROW_HASH_COL
    )


def rejected(validated_df: DataFrame) -> DataFrame:
    """Return the rejected rows with their raw values and reject reason."""
    return validated_df.filter(col(REJECT_REASON_COL).isNotNull()).select(
        f"{RAW_ROW_COL}.*", REJECT_REASON_COL
    )


def count_hashes(ids_df: DataFrame) -> DataFrame:
    """Count `occurrences` per lowercased customer hash, `hex_id`. Malformed hashes are grouped under null."""
    raw_id = col("customer_id")
    hex_id = when(parsing.is_customer_hash(raw_id), lower(raw_id)).alias("hex_id")
    return ids_df.groupBy(hex_id).agg(count("*").alias("occurrences"))


def map_hashes_to_keys(hashes_df: DataFrame) -> DataFrame:
    """Map distinct customer hashes to compact keys and flag key collisions."""
    keyed_df = hashes_df.dropna(subset="hex_id").select(
        "hex_id", parsing.parse_customer_id(col("hex_id")).alias("customer_id")
    )
    return _flag_duplicates(keyed_df, keyed_df, "customer_id").select(
        "hex_id",
        "customer_id",
        parsing.as_unsigned(col("customer_id")).alias("unsigned_id"),
        col("_repeated").isNotNull().alias("collides"),
    )


def _flag_duplicates(df: DataFrame, reference_df: DataFrame, key: str) -> DataFrame:
    """Set `_repeated` for keys duplicated in `reference_df`. Aggregating avoids shuffling a key's rows to one task."""
    duplicate_keys_df = (
        reference_df.groupBy(key)
        .count()
        .filter(col("count") > 1)
        .select(key, lit(True).alias("_repeated"))
    )
    return df.join(Lookup(duplicate_keys_df).side, key, "left")

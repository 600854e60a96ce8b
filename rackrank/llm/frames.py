"""DataFrame helpers for keying documents and adding result columns without name collisions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    inline,
    lit,
    sequence,
    struct,
    transform,
    when,
    xxhash64,
)

from rackrank.operators.distribution import Lookup

WHITE_SPACE = " \t\n\v\f\r"
MAX_ID = 2**63 - 1
# Composite key that identifies and orders documents even when ids are duplicated or null.
DOC_KEY = ["doc", "version"]


def text_or_empty(name: str = "text") -> Column:
    """Cast a column to string, replacing null with an empty string."""
    return coalesce(col(name).cast("string"), lit(""))


def document_key() -> dict[str, Column]:
    """Return the expression for each `DOC_KEY` column."""
    return {
        "doc": coalesce(col("doc_id").cast("long"), lit(MAX_ID)),
        "version": xxhash64(text_or_empty()),
    }


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    """Select only `DOC_KEY`, `doc_id` and `text`, so input columns cannot collide with an operator's own."""
    key_cols = [expr.alias(name) for name, expr in document_key().items()]
    return docs.select(
        *key_cols,
        col("doc_id").cast("long").alias("doc_id"),
        text_or_empty().alias("text"),
    )


def named(name: str) -> Column:
    """Reference a column by its exact name, which may contain dots or backticks."""
    return col("`" + name.replace("`", "``") + "`")


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that is not already used in `df`."""
    while name in map(str.lower, df.columns):
        name += "_"
    return name


def let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate `value` once and pass it to `func`. Inlined in an array function, it would be evaluated per element."""
    return transform(array(value), lambda bound: func(bound))[0]


def index_range(end: Column) -> Column:
    """Return an array of the integers from 0 to `end`, exclusive."""
    return when(end > 0, sequence(lit(0), end - 1)).otherwise(
        array().cast("array<int>")
    )


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add a struct's fields as columns, replacing existing columns with the same names.

    The struct passes through a generator, so it is evaluated once per row even if a filter on it follows.
    """
    fields = inline(array(struct_col))
    field_names = df.select(fields).columns
    input_names = [
        name.lower() if name.lower() in field_names else name for name in df.columns
    ]
    extended = df.select(
        *(named(name) for name in input_names if name not in field_names), fields
    )
    return extended.select(*map(named, dict.fromkeys(input_names + field_names)))


def join_findings(
    docs: DataFrame, findings: DataFrame, build_result: Callable[[Column], Column]
) -> DataFrame:
    """Left join `findings` and add the fields of `build_result`, which receives the matched row as a struct or null."""
    name = unique_column_name(docs, "finding")
    joined = docs.join(
        findings.select(struct("*").alias(name)),
        _key_join_conditions(col(name)),
        "left",
    )
    return with_struct_fields(joined, build_result(col(name))).drop(name)


def filter_by_key(docs: DataFrame, keys: DataFrame, keep: bool) -> DataFrame:
    """Keep or drop the documents whose `DOC_KEY` is in `keys`. No text is shuffled as long as `keys` is small."""
    name = unique_column_name(docs, "listed")
    key_lookup = Lookup(keys.select(*DOC_KEY)).side.select(struct("*").alias(name))
    return docs.join(
        key_lookup,
        _key_join_conditions(col(name)),
        "left_semi" if keep else "left_anti",
    )


def _key_join_conditions(key_struct: Column) -> list[Column]:
    return [expr == key_struct[name] for name, expr in document_key().items()]

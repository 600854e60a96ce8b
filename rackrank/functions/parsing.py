"""Strict parsers for the string fields of a raw delivery.

Each parser returns null for invalid input. Spark's built-in casts are too lenient for validation:
they trim whitespace, parse "NaN" as a number and stop at the first invalid hex digit.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    conv,
    format_string,
    length,
    lit,
    lpad,
    octet_length,
    regexp_count,
    regexp_extract_all,
    replace,
    right,
    transform,
    unhex,
    when,
)

# Regex patterns for the valid format of each field type.
ISO_DATE = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
ARTICLE_CODE = r"[0-9]{1,10}"
INTEGER = r"-?[0-9]+"
NUMBER = r"-?[0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?"
# Possessive quantifiers prevent a stack overflow in the regex engine on long fields.
CSV_FIELD = r'(?:"(?:[^"]++|"")*+"|[^",\r\n]*+)'

HASH_DIGITS = 64
KEY_DIGITS = 16


def _matches_fully(text: Column, pattern: str) -> Column:
    return text.rlike(rf"\A{pattern}\z")


def empty_as_null(text: Column) -> Column:
    """Convert empty strings to null."""
    return when(text != "", text)


def parse_date(text: Column) -> Column:
    """Parse a valid calendar date in yyyy-MM-dd format."""
    return when(_matches_fully(text, ISO_DATE), text.try_cast("date"))


def is_customer_hash(text: Column) -> Column:
    """Check whether the text is exactly 64 hex digits (case-insensitive)."""
    return (octet_length(text) == HASH_DIGITS) & unhex(text).isNotNull()


def parse_customer_id(text: Column) -> Column:
    """Parse the last 16 hex digits of a customer hash as a signed 64-bit key, an eighth of the hash's size."""
    return when(
        is_customer_hash(text),
        conv(right(text, lit(KEY_DIGITS)), 16, -10).cast("bigint"),
    )


def as_unsigned(key: Column) -> Column:
    """Reinterpret a signed 64-bit key as an unsigned integer."""
    return conv(F.hex(key), 16, 10).cast("decimal(20,0)")


def parse_article_id(text: Column) -> Column:
    """Parse an article code of up to ten digits as a 32-bit integer, returning null on overflow."""
    return when(_matches_fully(text, ARTICLE_CODE), text.try_cast("int"))


def format_article_id(article_id: Column) -> Column:
    """Format an article ID as the zero-padded code used in raw deliveries."""
    padded = when(
        article_id.between(0, 10**10 - 1), lpad(article_id.cast("string"), 10, "0")
    )
    return padded.otherwise(format_string("%010d", article_id))


def parse_float(text: Column) -> Column:
    """Parse a decimal number with an optional exponent as a finite 32-bit float."""
    value = text.try_cast("float")
    return when(_matches_fully(text, NUMBER) & (F.abs(value) < float("inf")), value)


def parse_tinyint(text: Column) -> Column:
    """Parse an integer in the range -128 to 127."""
    return when(_matches_fully(text, INTEGER), text.try_cast("tinyint"))


def split_csv_record(record: Column, num_fields: int) -> Column:
    """Split a CSV record into unquoted fields. Return null if it is malformed or has the wrong field count."""
    fields = regexp_extract_all(concat(record, lit(",")), lit(f"({CSV_FIELD}),"))
    is_well_formed = _matches_fully(record, ",".join([CSV_FIELD] * num_fields))
    return when(is_well_formed, transform(fields, _unquote))


def count_csv_fields(record: Column) -> Column:
    """Count the fields in a CSV record, or return null if it is malformed."""
    num_fields = regexp_count(concat(record, lit(",")), lit(f"{CSV_FIELD},"))
    return when(_matches_fully(record, f"{CSV_FIELD}(?:,{CSV_FIELD})*+"), num_fields)


def _unquote(field: Column) -> Column:
    inner = field.substr(lit(2), length(field) - 2)
    return when(field.startswith('"'), replace(inner, lit('""'), lit('"'))).otherwise(
        field
    )

"""Split CSV files into records using strict quoting rules, regardless of input split boundaries.

Line breaks within a record only occur inside quotes. A record whose first line has an even quote count
therefore ends on that line, while one whose first line has an odd count ends on the next such line.
Each line is validated as the start, middle or end of such a span, and the results are aggregated per span.
Lines are concatenated only once known to form a record, so an unclosed quote invalidates only its own line.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    bit_or,
    col,
    collect_list,
    concat,
    count,
    inline,
    lit,
    monotonically_increasing_id,
    regexp_count,
    regexp_replace,
    sort_array,
    stack,
    struct,
    when,
)

from rackrank.functions.parsing import count_csv_fields
from rackrank.operators.distribution import Lookup, with_running_totals

UNSPLIT_RECORD = "csv_record"
RECORD_POSITION = "record_place"


def read_records(
    spark: SparkSession, files: Sequence[str], num_fields: int
) -> DataFrame:
    """Read CSV files, assigning each non-header line to exactly one `csv_record`.

    Lines that together form `num_fields` fields are merged into one row. Any other line becomes its own row,
    and parsing resumes after it. `record_place` holds the `file`, 1-based `first_line` and `last_line`, and `text`.
    """
    lines_df = _read_numbered_lines(spark, files)
    assigned_df = lines_df.join(
        Lookup(_assign_spans_to_records(lines_df, num_fields)).side,
        ["span", "odd"],
        "left",
    )
    sorted_lines = sort_array(collect_list(struct("line", "text")))["text"]
    lines_by_record = assigned_df.dropna(subset="record").groupBy("file", "record")
    multiline_df = lines_by_record.agg(
        F.min("line"), F.max("line"), array_join(sorted_lines, "\n")
    ).drop("record")
    single_line_df = assigned_df.filter(col("record").isNull()).select(
        "file", "line", "line", "text"
    )
    records_df = multiline_df.union(single_line_df).toDF(
        "file", "first_line", "last_line", "text"
    )
    trimmed_df = records_df.withColumn("text", regexp_replace("text", r"\r\z", ""))
    return trimmed_df.select(
        col("text").alias(UNSPLIT_RECORD), struct("*").alias(RECORD_POSITION)
    )


def _read_numbered_lines(spark: SparkSession, files: Sequence[str]) -> DataFrame:
    """Read non-header lines as `file`, `line`, `text`, `odd` (odd quote count) and `span` (running count of `odd`)."""
    raw_df = spark.read.text(list(files), lineSep="\n").select(
        col("_metadata.file_path").alias("file"),
        col("_metadata.file_block_start").alias("block"),
        monotonically_increasing_id().alias("arrival"),
        col("value").alias("text"),
        (regexp_count("value", lit('"')) % 2 == 1).alias("odd"),
    )
    indexed_df = with_running_totals(
        raw_df, ["file", "block", "arrival"], line=lit(1), span=col("odd").cast("int")
    )
    header_lookup = Lookup(
        indexed_df.groupBy("file").agg(F.min("line").alias("header"))
    )
    numbered_df = indexed_df.join(header_lookup.side, "file").withColumn(
        "line", col("line") - col("header") + 1
    )
    return numbered_df.filter(col("line") > 1).select(
        "file", "line", "text", "odd", "span"
    )


def _find_well_formed_spans(lines_df: DataFrame, num_fields: int) -> DataFrame:
    """Return each `span` whose lines, from one `odd` line through the next, form exactly `num_fields` fields."""

    def build_segment(span: Column, boundary_flag: int, *text_parts: Column) -> Column:
        """Build a struct of a line's span, boundary flag and delimiter count once its quotes are balanced.

        `boundary_flag` is 1 for the span's opening line, 2 for its closing line and 0 otherwise.
        """
        return struct(
            span.alias("span"),
            lit(boundary_flag).alias("end"),
            (count_csv_fields(concat(*text_parts)) - 1).alias("n"),
        )

    span = col("span")
    text = col("text")
    quote = lit('"')
    opening = build_segment(span, 1, text, quote)
    closing = build_segment(span - 1, 2, quote, regexp_replace(text, r"\r\z", ""))
    segments = when(col("odd"), array(opening, closing)).otherwise(
        array(build_segment(span, 0, quote, text, quote))
    )
    is_well_formed = (
        (bit_or("end") == 3)
        & (count("n") == count("*"))
        & (F.sum("n") == num_fields - 1)
    )
    return (
        lines_df.select("file", inline(segments))
        .groupBy("file", "span")
        .agg(is_well_formed.alias("whole"))
        .filter("whole")
    )


def _assign_spans_to_records(lines_df: DataFrame, num_fields: int) -> DataFrame:
    """Map (`span`, `odd`) join keys to the multiline `record` that their lines belong to.

    Consecutive spans overlap by one line, which goes to the earlier span, so every other span in a run is selected.
    """
    spans_df = with_running_totals(
        _find_well_formed_spans(lines_df, num_fields).select("span"),
        ["span"],
        rank=lit(1),
    )
    span = col("span")
    offset_in_run = span - F.min("span").over(Window.partitionBy(span - col("rank")))
    selected_df = spans_df.withColumn("taken", offset_in_run % 2 == 0).filter("taken")
    join_keys = stack(
        lit(3), span, lit(True), span, lit(False), span + 1, lit(True)
    ).alias("span", "odd")
    return selected_df.select(span.alias("record"), join_keys)

"""Tests for splitting catalogue CSV files into records. The malformed lines are synthetic."""

from __future__ import annotations

import random
import re

import pyarrow.parquet as pq
import pytest
from rackrank.sources.records import read_records
from tests.helpers import assert_rows_equal, session_settings

HEADER = "article_id,product_type_name,department_name,colour_group_name,detail"


def parse_records_sequentially(text, num_columns):
    """Yield (first line number, last line number, text) for each record or malformed line, in file order."""
    pattern = re.compile(
        "("
        + ",".join([r'(?:"(?:[^"]|"")*"|[^",\r\n]*)'] * num_columns)
        + r"|[^\n]*?)\r?\n"
    )
    offset, line_number = text.index("\n") + 1, 2
    while offset < len(text):
        match = pattern.match(text, offset)
        yield line_number, line_number + match[1].count("\n"), match[1]
        offset = match.end()
        line_number = line_number + match[0].count("\n")


def test_partitioned_read_matches_sequential_parse(spark, tmp_path):
    rng, expected = random.Random(2), []
    for name in ("a.csv", "b.csv"):
        text = (
            "x,y\n"
            + "".join(
                rng.choices(['"', '"', ",", ',"', "a", "\n", "\n", "\r\n"], k=30_000)
            )
            + ',"\n'
        )
        text += '"\n",a\n' * 3
        (tmp_path / name).write_bytes(text.encode())
        expected += [(name, *record) for record in parse_records_sequentially(text, 2)]
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "9000"}):
        locations_df = read_records(spark, [str(tmp_path)], 2).select("record_place.*")
        assert_rows_equal(
            locations_df.selectExpr(
                "right(file, 5)", "first_line", "last_line", "text"
            ),
            expected,
        )
    assert sum(first_line < last_line for _, first_line, last_line, _ in expected) > 100

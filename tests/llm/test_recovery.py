"""Tests that results are unchanged when shuffle output is lost and tasks are retried."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pytest

from rackrank.llm import queries, repeats
from tests.helpers import losing_shuffle_output

SHUFFLING_QUERIES = [
    queries.benchmark_leaks,
    queries.packed_sequences,
    queries.token_totals,
    queries.substring_dedup,
    queries.line_dedup,
    queries.jaccard_groups,
    queries.token_files,
]


@pytest.mark.parametrize("query", SHUFFLING_QUERIES)
def test_query_recovers_from_lost_shuffle_output(spark, sample_dir, query):
    expected = Counter(query(spark, sample_dir).collect())
    with losing_shuffle_output(spark):
        assert Counter(query(spark, sample_dir).collect()) == expected


def test_shuffle_blocks_are_independent_of_input_row_order(spark):
    def emit_keys(batch):
        row_ids = batch["id"].to_numpy()
        yield (row_ids % 7).astype(np.uint64), row_ids

    ascending_df = spark.range(0, 100, 1, 1)
    descending_df = spark.range(99, -1, -1, 1)
    assert (
        repeats._build_shuffle_blocks(ascending_df, ["id"], emit_keys, 8).collect()
        == repeats._build_shuffle_blocks(descending_df, ["id"], emit_keys, 8).collect()
    )

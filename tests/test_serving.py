"""Tests for scoring batch size limits and article ID formatting in exports."""

from __future__ import annotations

import pytest
from pyspark.sql.functions import col

from rackrank.functions.literals import create_local_df
from rackrank.functions.parsing import format_article_id
from rackrank.session import (
    BATCH_BYTES_SETTING,
    BATCH_ROWS_SETTING,
    UNLIMITED_BATCH_BYTES,
    batches_by_rows,
)


def test_article_ids_are_zero_padded_without_truncation(spark):
    ids = [0, 7, -7, 10**9, 10**10 - 1, 10**10, 2**63 - 1, -(2**63)]
    df = create_local_df(
        spark, [(article_id,) for article_id in ids], "id long"
    ).select(format_article_id(col("id")))
    assert [formatted_id for (formatted_id,) in df.collect()] == [
        f"{article_id:010d}" for article_id in ids
    ]


def test_batch_byte_limit_is_restored_after_exception(spark):
    session = spark.newSession()
    original_limit = session.conf.get(BATCH_BYTES_SETTING)
    with pytest.raises(InterruptedError), batches_by_rows(session):
        assert session.conf.get(BATCH_BYTES_SETTING) == UNLIMITED_BATCH_BYTES
        raise InterruptedError
    assert session.conf.get(BATCH_BYTES_SETTING) == original_limit


@pytest.mark.parametrize(
    ("setting", "value"), [(BATCH_BYTES_SETTING, "1000000"), (BATCH_ROWS_SETTING, "0")]
)
def test_batch_byte_limit_is_preserved_when_set_explicitly_or_rows_are_unlimited(
    spark, setting, value
):
    session = spark.newSession()
    session.conf.set(setting, value)
    original_limit = session.conf.get(BATCH_BYTES_SETTING)
    with batches_by_rows(session):
        assert session.conf.get(BATCH_BYTES_SETTING) == original_limit
    assert session.conf.get(BATCH_BYTES_SETTING) == original_limit

"""Tests that erasing customers produces the same tables as a full recompute without them."""

from __future__ import annotations

from unittest.mock import Mock

import pytest

from rackrank.errors import InputError
from rackrank.functions.literals import create_local_df
from rackrank.operators import cooccurrence, features
from rackrank.plans import erasure
from rackrank.queries import features_sql, ranking_sql, retrieval_sql
from rackrank.queries.folder import DataFolder
from rackrank.sources.store import Store
from tests import shops
from tests.helpers import assert_matches_sql, assert_rows_equal, connect_duckdb

REFERENCE_SQL = {
    "article_features": features_sql.ARTICLE_FEATURES,
    "customer_features": features_sql.CUSTOMER_FEATURES,
    "top_partners": retrieval_sql.TOP_PARTNERS,
    "training_table": ranking_sql.TRAINING_TABLE,
}


def without(tables, erased_ids):
    customer_id_indexes = {"purchases": 1, "customers": 0, "served_lists": 0}
    filtered_tables = {
        name: [row for row in tables.get(name, []) if row[index] not in erased_ids]
        for name, index in customer_id_indexes.items()
    }
    return tables | filtered_tables


def test_erasing_first_and_last_buyer_matches_full_recompute_and_is_idempotent(
    spark, tiny_dir, tmp_path
):
    tables = shops.make_tiny_tables()
    data = DataFolder(spark, tiny_dir)
    erased_ids = {
        max(tables["purchases"], key=lambda row: row[0])[1],
        min(tables["purchases"], key=lambda row: row[0])[1],
    }
    ids_df = create_local_df(
        spark, [(customer,) for customer in erased_ids], "customer_id bigint"
    )
    source = str(tmp_path / "stored")
    target = str(tmp_path / "corrected")
    erasure.store_customer_tables(
        spark, data.shop_paths(), data.table_path("served_lists"), source
    )
    report = erasure.erase_customers(spark, source, ids_df, target)

    expected_dir = shops.write_data_folder(
        tmp_path / "rest", without(tables, erased_ids)
    )
    for name, sql in (
        REFERENCE_SQL | {name: f"FROM {name}" for name in erasure.SOURCE_TABLES}
    ).items():
        assert_rows_equal(
            Store(spark, target).read(name),
            connect_duckdb(expected_dir).execute(sql).fetchall(),
        )
    assert_matches_sql(
        Store(spark, source).read("purchases"), "FROM purchases", tiny_dir
    )
    assert (
        erasure.erase_customers(spark, source, ids_df, target) == report
        and Store(spark, target).latest().number == 1
    )
    with pytest.raises(InputError, match="Choose a new folder"):
        erasure.erase_customers(spark, source, ids_df, source)


def test_derived_tables_compute_pair_totals_and_cooccurrences_once(
    spark, tiny_dir, tmp_path, monkeypatch
):
    data = DataFolder(spark, tiny_dir)
    monkeypatch.setattr(features, "pair_totals", Mock(wraps=features.pair_totals))
    monkeypatch.setattr(
        cooccurrence, "count_meetings", Mock(wraps=cooccurrence.count_meetings)
    )
    erasure.store_customer_tables(
        spark, data.shop_paths(), data.table_path("served_lists"), str(tmp_path)
    )
    assert (
        features.pair_totals.call_count,
        cooccurrence.count_meetings.call_count,
    ) == (1, 1)


def test_diff_matches_null_values_but_not_null_keys_and_counts_duplicate_keys(spark):
    old_df = create_local_df(
        spark,
        [(1, None), (2, 5), (2, 6), (3, 1), (None, 1), (5, None)],
        "id bigint, buys int",
    )
    new_df = create_local_df(
        spark,
        [(1, None), (2, 6), (2, 7), (4, 1), (None, 1), (5, 0)],
        "id bigint, buys int",
    )
    assert erasure._diff_tables(old_df, new_df, ["id"], 12) == {
        "rows_removed": 2,
        "rows_added": 2,
        "rows_changed": 4,
    }

"""Erase customers from the stored tables and recompute every table derived from their purchases.

All seven tables are published in one atomic commit, so readers never see a partial update.
The output goes to a new directory, so no version in its history contains an erased row. The
source directory is never modified; its owner is responsible for deleting it.
"""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    col,
    collect_list,
    flatten,
    least,
    lit,
    size,
    struct,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.types import IntegralType

from rackrank.errors import ConsistencyError, InputError
from rackrank.operators import features
from rackrank.operators.assembly import HistoryAggregates, RetailDataset
from rackrank.operators.distribution import Lookup, repartition_for_fanout, union_all
from rackrank.operators.timeline import PAIR_KEY, PurchaseLog
from rackrank.plans.progress import Report
from rackrank.session import run_concurrently
from rackrank.sources import tables
from rackrank.sources.store import Commit, Store

SOURCE_TABLES = ("purchases", "customers", "served_lists")
# Key columns used to diff each derived table.
DERIVED_TABLE_KEYS = {
    "article_features": ["article_id"],
    "customer_features": ["customer_id"],
    "top_partners": ["seed", "rank"],
    "training_table": PAIR_KEY,
}


def store_customer_tables(
    spark: SparkSession, paths: tables.InputTablePaths, lists_path: str, target: str
) -> Report:
    """Publish the purchase log, customers and served lists, along with the four derived tables."""
    source_dfs = {
        "purchases": tables.read_table(spark, paths.purchases, tables.PURCHASES_SCHEMA),
        "customers": tables.read_table(spark, paths.customers, tables.CUSTOMERS_SCHEMA),
        "served_lists": tables.read_table(spark, lists_path, tables.POPULATION_SCHEMA),
    }
    with Store(spark, target).commit() as commit:
        commit.notes.update(
            articles=paths.articles,
            origin=Store(spark, paths.purchases).latest().notes.get("origin"),
        )
        return _write_all_tables(source_dfs, commit)


def erase_customers(
    spark: SparkSession, source: str, erased_customers_df: DataFrame, target: str
) -> list[Report]:
    """Publish the `source` tables to `target` without the given customers, and report the changes per table.

    An interrupted run publishes nothing and is safe to retry. Repeating a completed run returns its saved report.
    """
    source_snapshot = Store(spark, source).latest()
    target_store = Store(spark, target)
    if missing_tables := [
        name
        for name in (*SOURCE_TABLES, *DERIVED_TABLE_KEYS)
        if name not in source_snapshot.tables
    ]:
        raise InputError(f"{source} lacks the tables {', '.join(missing_tables)}.")
    erased_ids = Lookup(
        tables.enforce_schema(
            erased_customers_df, tables.POPULATION_SCHEMA, "the customers to erase"
        )
        .select("customer_id")
        .distinct()
    )
    idempotency_key = f"{source_snapshot.store.root} {source_snapshot.number} {erased_ids.rows.agg(bit_xor(xxhash64('customer_id'))).first()[0]}"
    if (target_snapshot := target_store.latest()).number:
        if target_snapshot.notes.get("request") != idempotency_key:
            raise InputError(
                f"{target} holds earlier tables, which could keep erased rows. Choose a new folder."
            )
        return target_snapshot.notes["report"]

    with target_store.commit() as commit:
        commit.notes.update(source_snapshot.notes, request=idempotency_key)
        new_row_counts = _write_all_tables(
            {
                name: _exclude_customers(source_snapshot.read(name), erased_ids)
                for name in SOURCE_TABLES
            },
            commit,
        )
        customer_id_dfs = [
            df.select("customer_id")
            for df in map(commit.read, new_row_counts)
            if "customer_id" in df.columns
        ]
        if (
            not union_all(customer_id_dfs)
            .join(erased_ids.side, "customer_id", "left_semi")
            .isEmpty()
        ):
            raise ConsistencyError("An erased customer is still in a corrected table.")
        old_row_counts = source_snapshot.notes["sizes"]

        def diff_derived_table(name: str) -> Report:
            return _diff_tables(
                source_snapshot.read(name),
                commit.read(name),
                DERIVED_TABLE_KEYS[name],
                old_row_counts[name] + new_row_counts[name],
            )

        changes = dict(
            zip(
                DERIVED_TABLE_KEYS,
                run_concurrently(
                    spark,
                    *(partial(diff_derived_table, name) for name in DERIVED_TABLE_KEYS),
                ),
            )
        )
        for name in SOURCE_TABLES:
            changes[name] = {
                "rows_removed": old_row_counts[name] - new_row_counts[name],
                "rows_added": 0,
                "rows_changed": 0,
            }
        commit.notes["report"] = [
            {
                "table_name": name,
                "rows_before": old_row_counts[name],
                **changes[name],
                "rows_after": new_row_counts[name],
            }
            for name in new_row_counts
        ]
    return commit.notes["report"]


def _exclude_customers(df: DataFrame, erased_ids: Lookup) -> DataFrame:
    return df.join(
        erased_ids.side.toDF("erased_id"),
        col("customer_id") == col("erased_id"),
        "left_anti",
    )


def _write_all_tables(
    source_dfs: Mapping[str, DataFrame], commit: Commit
) -> dict[str, int]:
    """Write the source tables and fully recompute the derived ones, since erasure can shift the first or last week."""
    spark = commit.store.spark
    pinned_origin = commit.notes["origin"]
    write_metrics = run_concurrently(
        spark,
        *(partial(commit.replace, name, source_dfs[name]) for name in SOURCE_TABLES),
    )
    log = PurchaseLog.index(
        commit.read("purchases"),
        date.fromisoformat(pinned_origin) if pinned_origin else None,
    )
    dataset = RetailDataset(
        log,
        commit.read("customers"),
        tables.read_table(spark, commit.notes["articles"], tables.ARTICLES_SCHEMA),
    )
    split = log.split()
    aggregates = HistoryAggregates.of(split.history, dataset.retrieval)
    last_week = split.history.last_week
    write_metrics += run_concurrently(
        spark,
        lambda: commit.replace(
            "article_features",
            features.build_article_features(aggregates.totals, last_week),
        ),
        lambda: commit.replace(
            "customer_features",
            features.build_customer_features(
                aggregates.totals, last_week, dataset.customers
            ),
        ),
        lambda: commit.replace("top_partners", aggregates.trends.partners.rows),
        lambda: commit.replace(
            "training_table", dataset.training_table(split, digest=aggregates)
        ),
    )
    commit.notes["sizes"] = {
        name: metrics["rows"]
        for name, metrics in zip((*SOURCE_TABLES, *DERIVED_TABLE_KEYS), write_metrics)
    }
    return commit.notes["sizes"]


def _diff_tables(
    old_df: DataFrame, new_df: DataFrame, key_cols: list[str], total_rows: int
) -> Report:
    """Count removed, added and changed rows by key. Only integer columns are compared for changes.

    The union of both tables, with `total_rows` rows, is repartitioned by the first key column only. This
    keeps each customer's candidates co-located, so their shared values compress well.
    """
    integer_cols = [
        field.name
        for field in old_df.drop(*key_cols).schema
        if isinstance(field.dataType, IntegralType)
    ]
    combined_df = old_df.withColumn("is_old", lit(True)).unionByName(
        new_df.withColumn("is_old", lit(False))
    )
    versions_df = (
        repartition_for_fanout(
            combined_df.select(*key_cols, *integer_cols, "is_old"),
            key_cols[0],
            count=total_rows,
        )
        .groupBy(*key_cols)
        .agg(
            collect_list(when(col("is_old"), struct(*integer_cols))).alias("old"),
            collect_list(when(~col("is_old"), struct(*integer_cols))).alias("new"),
        )
    )
    is_matched = least(
        size("old") > 0, size("new") > 0, *(col(name).isNotNull() for name in key_cols)
    )
    changed_rows = flatten(
        transform(
            "old", lambda old_row: F.filter("new", lambda new_row: old_row != new_row)
        )
    )
    changes_df = versions_df.agg(
        F.sum(when(~is_matched, size("old"))).alias("rows_removed"),
        F.sum(when(~is_matched, size("new"))).alias("rows_added"),
        F.sum(when(is_matched, size(changed_rows))).alias("rows_changed"),
    )
    return changes_df.fillna(0).first().asDict()

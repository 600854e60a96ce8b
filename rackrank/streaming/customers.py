"""Streaming updates to customer features."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count
from pyspark.sql.streaming import StreamingQuery

from rackrank.operators import features
from rackrank.operators.timeline import PAIR_KEY, Calendar, max_known_week
from rackrank.sources.store import MAIN, Commit, Store
from rackrank.streaming.runtime import publish_batches, union_first_occurrences


def start(
    purchases: DataFrame, calendar: Calendar, target: str, interval: str | None = None
) -> StreamingQuery:
    """Maintain each customer's running totals. A micro-batch upserts only the customers with purchases in it."""
    events = union_first_occurrences(
        purchases.withColumn("week", calendar.week), PAIR_KEY
    )
    totals = events.groupBy("customer_id").agg(
        *features.build_purchase_aggregates(), count("is_first").alias("articles")
    )

    def upsert_totals(updates_df: DataFrame, commit: Commit) -> None:
        latest_week = commit.upsert(
            MAIN, updates_df, ["customer_id"], week=F.max("last_week")
        )["week"]
        commit.notes["last_week"] = max_known_week(
            commit.notes.get("last_week"), latest_week
        )

    return publish_batches(totals, target, upsert_totals, interval)


def read(target: str, customers: DataFrame) -> DataFrame:
    """Read the current features. Recency and age are added at read time, so inactive customers need no rewrite."""
    snapshot = Store(customers.sparkSession, target).latest()
    return features.build_customer_features(
        snapshot.read(), snapshot.notes["last_week"], customers, col("articles")
    )

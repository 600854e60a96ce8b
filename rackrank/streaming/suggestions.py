"""Streaming 'also bought' suggestions for each new purchase."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    lit,
    pmod,
    sequence,
    spark_partition_id,
)
from pyspark.sql.streaming import StreamingQuery

from rackrank.operators.distribution import Lookup
from rackrank.operators.timeline import PAIR_KEY, Calendar
from rackrank.sources.store import MAIN
from rackrank.streaming.runtime import publish_batches, union_first_occurrences

NUM_SALT_BUCKETS = 32


def start(
    purchases: DataFrame,
    calendar: Calendar,
    week: int,
    partners: Lookup,
    target: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain suggestions by joining each customer's purchases in `week` to a historical partner table.

    `seed_count` is the number of distinct purchased articles that lead to a suggestion, and
    `first_day` is the date of the earliest such purchase.
    """
    seeds = (
        purchases.filter(calendar.in_week(week))
        .select(*PAIR_KEY, "t_dat")
        .withColumnRenamed("article_id", "seed")
    )
    candidates = _look_up(
        union_first_occurrences(seeds, ["customer_id", "seed"]), partners
    )
    suggestions = candidates.groupBy(
        "customer_id", col("partner").alias("article_id")
    ).agg(count("is_first").alias("seed_count"), F.min("t_dat").alias("first_day"))
    return publish_batches(
        suggestions,
        target,
        lambda updates_df, commit: commit.upsert(MAIN, updates_df, PAIR_KEY),
        interval,
    )


def _look_up(seeds: DataFrame, partners: Lookup) -> DataFrame:
    """Join seeds to partners. Stateful streams run without AQE, so the shuffle join is salted for bestseller skew."""
    if partners.fits_broadcast:
        return seeds.join(partners.side, "seed")
    salted_partners = partners.rows.withColumn(
        "salt", explode(sequence(lit(0), lit(NUM_SALT_BUCKETS - 1)))
    )
    # Every salt value matches the same partners, so the salt need not be deterministic across batch replays.
    salt = pmod(F.hash("customer_id", spark_partition_id()), lit(NUM_SALT_BUCKETS))
    return seeds.withColumn("salt", salt).join(salted_partners, ["seed", "salt"])

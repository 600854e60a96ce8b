"""Daily cumulative MAP@12 of the served recommendations, updated as a week's purchases arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    count,
    date_add,
    explode,
    lit,
    sequence,
    sort_array,
)
from pyspark.sql.streaming import StreamingQuery

from rackrank.functions.literals import array_position_or_null
from rackrank.functions.metrics import average_precision
from rackrank.operators.distribution import union_all
from rackrank.operators.lists import LIST_LENGTH
from rackrank.operators.timeline import DAYS_PER_WEEK, PAIR_KEY, Calendar
from rackrank.sources.store import MAIN, Commit
from rackrank.streaming.runtime import deduplicate_stream, publish_batches

BUYER_SCORES_TABLE = "buyer_scores"


def start(
    purchases: DataFrame,
    calendar: Calendar,
    week: int,
    predictions: DataFrame,
    target: str,
    k: int = LIST_LENGTH,
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain the cumulative buyer count and mean AP@k for each date of `week` that has purchases.

    A purchase counts towards its own day and the rest of the week, so a late-arriving one corrects every
    affected day. The state per buyer and day is a count and at most `k` hit positions.
    """
    week_purchases = purchases.filter(calendar.in_week(week)).select(*PAIR_KEY, "t_dat")
    rest_of_week = sequence(
        "t_dat", date_add(calendar.first_day(week), DAYS_PER_WEEK - 1)
    )
    ground_truth = deduplicate_stream(
        week_purchases.withColumn("t_dat", explode(rest_of_week))
    )
    joined_df = ground_truth.join(
        predictions.select("customer_id", F.slice("preds", 1, k).alias("preds")),
        "customer_id",
        "left",
    )
    events = union_all(
        [joined_df, week_purchases.withColumn("bought_that_day", lit(True))]
    )
    hit_ranks = sort_array(
        collect_list(array_position_or_null(col("preds"), "article_id"))
    )
    scores = events.groupBy("customer_id", "t_dat").agg(
        average_precision(hit_ranks, count("is_first"), k).alias("ap"),
        F.max("bought_that_day").alias("bought_that_day"),
    )

    def update_scores(updates_df: DataFrame, commit: Commit) -> None:
        commit.upsert(BUYER_SCORES_TABLE, updates_df, ["customer_id", "t_dat"])
        daily_scores = (
            commit.read(BUYER_SCORES_TABLE)
            .groupBy("t_dat")
            .agg(
                count("*").alias("buyers"),
                avg("ap").alias(f"map_at_{k}"),
                F.max("bought_that_day").alias("is_active"),
            )
        )
        commit.replace(MAIN, daily_scores.filter("is_active").drop("is_active"))

    return publish_batches(scores, target, update_scores, interval)

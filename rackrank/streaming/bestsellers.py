"""Streaming updates to each week's bestseller ranking."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, desc, explode, sequence
from pyspark.sql.streaming import StreamingQuery

from rackrank.operators.distribution import top_per_group
from rackrank.operators.retrieval import DEFAULT_RETRIEVAL_SETTINGS
from rackrank.operators.timeline import Calendar
from rackrank.sources.store import MAIN, Commit
from rackrank.streaming.runtime import publish_batches

WEEKLY_SALES_TABLE = "weekly_sales"


def start(
    purchases: DataFrame,
    calendar: Calendar,
    target: str,
    top_n: int = DEFAULT_RETRIEVAL_SETTINGS.popular_size,
    window_weeks: int = DEFAULT_RETRIEVAL_SETTINGS.popular_weeks,
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain the bestsellers (`week`, `rank`, `article_id`, `purchases`) of the sliding window ending each week.

    The state is one count per week and article. Each micro-batch reranks only the windows it affects,
    so late-arriving rows also correct earlier weeks.
    """

    def update_rankings(updates_df: DataFrame, commit: Commit) -> None:
        updated_weeks = commit.upsert(
            WEEKLY_SALES_TABLE,
            updates_df,
            ["week", "article_id"],
            weeks=collect_set("week"),
        )["weeks"]
        commit.notes["weeks"] = active_weeks = sorted(
            {*commit.notes.get("weeks", []), *updated_weeks}
        )
        stale_weeks = [
            week
            for week in active_weeks
            if any(week - window_weeks < updated <= week for updated in updated_weeks)
        ]
        input_weeks = sorted(
            {week - offset for week in stale_weeks for offset in range(window_weeks)}
        )

        sales = commit.read(WEEKLY_SALES_TABLE).filter(col("week").isin(input_weeks))
        window_sales = sales.withColumn(
            "week", explode(sequence("week", col("week") + window_weeks - 1))
        )
        window_totals = (
            window_sales.filter(col("week").isin(stale_weeks))
            .groupBy("week", "article_id")
            .agg(F.sum("count").alias("purchases"))
        )
        rankings = top_per_group(
            window_totals, ["week"], [desc("purchases"), "article_id"], top_n
        )
        if MAIN in commit.tables:
            rankings = rankings.unionByName(
                commit.read().filter(~col("week").isin(stale_weeks))
            )
        commit.replace(MAIN, rankings.select("week", "rank", "article_id", "purchases"))

    weekly_counts = purchases.groupBy(calendar.week.alias("week"), "article_id").count()
    return publish_batches(weekly_counts, target, update_rankings, interval)

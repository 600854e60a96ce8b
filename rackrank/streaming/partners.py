"""Incremental updates to the 'also bought' table over a sliding window, using signed count deltas.

The state holds each week's distinct customer-article pairs and the co-occurrence count (shared customers)
of each article pair. A micro-batch appends its new pairs and the count deltas from articles entering or
leaving a basket. Expired weeks are dropped in full. As in the batch job, wide customers (those with the
largest baskets) are excluded from the counts and added back from bitmasks during top-k selection.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, desc, lit
from pyspark.sql.streaming import StreamingQuery

from rackrank.functions.literals import is_in, create_local_df
from rackrank.operators import cooccurrence
from rackrank.operators.cooccurrence import (
    ARTICLE_PAIR,
    MASK_BITS,
    TILE_SIZE,
    TILES_OF_A_WIDE_ACCOUNT,
    Baskets,
)
from rackrank.operators.distribution import Lookup, union_all
from rackrank.operators.retrieval import DEFAULT_RETRIEVAL_SETTINGS
from rackrank.operators.timeline import PAIR_KEY, Calendar, max_known_week
from rackrank.session import run_concurrently
from rackrank.sources.scratch import materialize, materialize_with_metrics
from rackrank.sources.store import MAIN, Commit, Snapshot
from rackrank.streaming.runtime import publish_batches

COUNTS = "counts"
WEEK_PREFIX = "week_"
MAX_FOLDERS = 32


def start(
    purchases: DataFrame,
    calendar: Calendar,
    target: str,
    weeks: int = DEFAULT_RETRIEVAL_SETTINGS.partner_weeks,
    k: int = DEFAULT_RETRIEVAL_SETTINGS.partners,
    interval: str | None = None,
    tile_size: int = TILE_SIZE,
) -> StreamingQuery:
    """Maintain `seed`, `rank`, `partner`, `cooc` over the `weeks` weeks up to the latest purchase."""

    def process_batch(batch_df: DataFrame, commit: Commit) -> None:
        baskets = _advance_window(batch_df, commit, weeks)
        _update_pair_counts(baskets, commit, tile_size)
        _update_top_partners(baskets, commit, k, tile_size)

    return publish_batches(
        purchases.select(*PAIR_KEY, calendar.week.alias("week")),
        target,
        process_batch,
        interval,
        once=True,
    )


def read_window(stored: Snapshot) -> DataFrame:
    """Return the distinct `customer_id`, `article_id` and `week` of the purchases in the window."""
    empty_df = create_local_df(
        stored.store.spark, [], "customer_id bigint, article_id bigint, week int"
    )
    return union_all(
        [
            empty_df,
            *(
                stored.read(name)
                for name in stored.tables
                if name.startswith(WEEK_PREFIX)
            ),
        ]
    )


def _advance_window(batch_df: DataFrame, commit: Commit, weeks: int) -> DataFrame:
    """Update the weekly tables and return the affected baskets, with old (`was`) and new (`is`) article membership."""
    incoming_df, metrics = materialize_with_metrics(
        batch_df.distinct(), weeks=collect_set("week")
    )
    last_week = commit.notes["last_week"] = max_known_week(
        commit.notes.get("last_week"), *metrics["weeks"]
    )
    in_window = col("week") > lit(last_week) - weeks
    window_df = read_window(commit)
    affected_customers = Lookup(
        incoming_df.filter(in_window)
        .unionByName(window_df.filter(~in_window))
        .select("customer_id")
        .distinct()
    )
    existing_df = materialize(
        window_df.join(affected_customers.side, "customer_id", "left_semi")
    )

    def append_week(week: int) -> None:
        new_pairs = incoming_df.filter(col("week") == week).join(
            existing_df, [*PAIR_KEY, "week"], "left_anti"
        )
        _compact_and_append(
            commit,
            f"{WEEK_PREFIX}{week}",
            new_pairs,
            lambda rows: rows.hint("rebalance"),
        )

    if retained_weeks := [
        week for week in metrics["weeks"] if week > last_week - weeks
    ]:
        run_concurrently(
            batch_df.sparkSession,
            *(partial(append_week, week) for week in retained_weeks),
        )
    for name in [name for name in commit.tables if name.startswith(WEEK_PREFIX)]:
        if int(name.removeprefix(WEEK_PREFIX)) <= last_week - weeks:
            del commit.tables[name]
    combined_df = existing_df.withColumn("was", lit(True)).unionByName(
        incoming_df.filter(in_window).withColumn("was", lit(False))
    )
    return materialize(
        combined_df.groupBy(*PAIR_KEY).agg(
            F.max("was").alias("was"), F.max(in_window).alias("is")
        )
    )


def _update_pair_counts(baskets: DataFrame, commit: Commit, tile_size: int) -> None:
    """Append the co-occurrence deltas, subtracting the pairs of customers who have just become wide."""
    previous_wide_ids = commit.notes.get("wide", [])
    wide_ids = commit.notes["wide"] = [
        *previous_wide_ids,
        *_find_new_wide_customers(baskets, previous_wide_ids, tile_size),
    ]
    counted_baskets = baskets.withColumns(
        {
            name: col(name) & ~is_in("customer_id", ids)
            for name, ids in (("was", previous_wide_ids), ("is", wide_ids))
        }
    )
    _compact_and_append(
        commit,
        COUNTS,
        cooccurrence.compute_cooccurrence_deltas(counted_baskets, tile_size),
        _sum_count_deltas,
    )


def _find_new_wide_customers(
    baskets: DataFrame, wide_ids: Sequence[int], tile_size: int
) -> list[int]:
    basket_sizes = (
        baskets.filter(col("is") & ~is_in("customer_id", wide_ids))
        .groupBy("customer_id")
        .count()
    )
    oversized_df = basket_sizes.filter(
        col("count") > TILES_OF_A_WIDE_ACCOUNT * tile_size
    ).orderBy(desc("count"), "customer_id")
    return [
        row.customer_id
        for row in oversized_df.limit(MASK_BITS - len(wide_ids)).collect()
    ]


def _update_top_partners(
    baskets: DataFrame, commit: Commit, k: int, tile_size: int
) -> None:
    """Recompute the top `k` partners from the stored counts for seeds whose counts or bitmasks changed."""
    wide_ids = commit.notes["wide"]
    bitmask_articles = baskets.filter(is_in("customer_id", wide_ids)).select(
        "article_id"
    )
    affected_seeds = Lookup(
        commit.read_newest(COUNTS).select("seed").union(bitmask_articles).distinct()
    )
    counts = _sum_count_deltas(
        commit.read(COUNTS).join(affected_seeds.side, "seed", "left_semi")
    )
    top_partners = Baskets.without(
        read_window(commit), wide_ids, None, tile_size
    ).best_partners(counts, k)
    partner_dfs = [top_partners.join(affected_seeds.side, "seed", "left_semi")]
    if MAIN in commit.tables:
        partner_dfs.append(commit.read().join(affected_seeds.side, "seed", "left_anti"))
    commit.replace(MAIN, union_all(partner_dfs))


def _sum_count_deltas(changes: DataFrame) -> DataFrame:
    return (
        changes.groupBy(*ARTICLE_PAIR)
        .agg(F.sum("cooc").alias("cooc"))
        .filter(col("cooc") > 0)
    )


def _compact_and_append(
    commit: Commit,
    name: str,
    rows: DataFrame,
    compact: Callable[[DataFrame], DataFrame],
) -> None:
    """Append to a table, compacting it first if it has reached `MAX_FOLDERS` folders."""
    if name in commit.tables and len(commit.folders(name)) >= MAX_FOLDERS:
        commit.replace(name, compact(commit.read(name)))
    commit.append(name, rows)

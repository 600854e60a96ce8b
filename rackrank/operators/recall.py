"""Retrieval recall on the held-out week. The ranker cannot recover purchases that retrieval misses."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import replace
from functools import partial

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_if,
    explode,
    greatest,
    inline,
    lit,
    struct,
    try_divide,
    when,
)

from rackrank.functions import metrics
from rackrank.functions.literals import long_array, array_position_or_null
from rackrank.operators import retrieval
from rackrank.operators.distribution import Lookup, repartition_for_fanout, union_all
from rackrank.operators.lists import LIST_LENGTH
from rackrank.operators.retrieval import (
    METHODS,
    SOURCE_FLAGS,
    DEFAULT_RETRIEVAL_SETTINGS,
    Candidates,
    RetrievalSettings,
)
from rackrank.operators.timeline import PAIR_KEY, PurchaseLog, TemporalSplit
from rackrank.session import run_concurrently

# Parameter grid for the sweep: repurchase lookback in weeks, number of bestsellers, and partners per seed.
SWEEP_GRID = {
    "repurchase": (4, 12, 26, 52),
    "popular": (12, 50, 100, 200),
    "item2item": (3, 6, 12, 24),
}


def _sum_or_zero(column: Column | str) -> Column:
    return coalesce(F.sum(column), lit(0))


def _is_proposed() -> Column:
    return greatest(*SOURCE_FLAGS)


def _recall() -> Column:
    return try_divide("covered", "true_purchases").alias("recall")


def _recall_columns() -> list[Column | str]:
    avg_candidates = try_divide("proposals", "customers").alias(
        "avg_candidates_per_customer"
    )
    return [_recall(), "true_purchases", "covered", avg_candidates]


def candidate_recall(candidates: DataFrame, truth: DataFrame) -> DataFrame:
    """Return one row with the recall of `truth` pairs and the average number of candidates per customer.

    The average covers only customers with candidates. Duplicate rows count towards it but do not affect recall.
    """
    combined = union_all(
        [
            candidates.select(*PAIR_KEY, lit(1).alias("offer")),
            truth.withColumn("bought", lit(1)),
        ]
    )
    pair_counts = combined.groupBy(*PAIR_KEY).agg(
        count("offer").alias("offers"), F.max("bought").alias("bought")
    )
    customer_counts = pair_counts.groupBy("customer_id").agg(
        F.sum("offers").alias("offers"),
        count("bought").alias("bought"),
        count(when(col("offers") > 0, col("bought"))).alias("covered"),
    )
    totals = customer_counts.agg(
        _sum_or_zero("bought").alias("true_purchases"),
        _sum_or_zero("covered").alias("covered"),
        _sum_or_zero("offers").alias("proposals"),
        count_if(col("offers") > 0).alias("customers"),
    )
    return totals.select(*_recall_columns())


def _count_by_method(candidates: Candidates, truth: DataFrame) -> DataFrame:
    """Count, per strategy and for 'combined': `true_purchases`, `covered`, distinct `pairs`,
    `customers` with candidates, and `proposals`, which counts a pair once per strategy that retrieves it.

    The candidates must have been retrieved for exactly the buyers in `truth`.
    """
    bought = col("bought")
    from_repurchase = col("from_repurchase")
    from_item2item = col("from_item2item")
    method_flags = {
        **dict(zip(METHODS, map(col, SOURCE_FLAGS))),
        "combined": _is_proposed(),
    }
    popular_count = F.max(bought).cast("bigint") * len(candidates.popular)
    customer_counts = (
        candidates.against(truth)
        .groupBy("customer_id")
        .agg(
            count_if(bought).alias("bought"),
            count_if(from_repurchase).alias("repurchase"),
            popular_count.alias("popular"),
            count_if(from_item2item).alias("item2item"),
            (
                popular_count
                + count_if((from_repurchase | from_item2item) & ~col("from_popular"))
            ).alias("combined"),
            *(
                count_if(bought & flag).alias(f"{method}_hits")
                for method, flag in method_flags.items()
            ),
        )
    )

    def summarize_method(method: str) -> Column:
        candidate_count = (
            sum(map(col, METHODS)) if method == "combined" else col(method)
        )
        return struct(
            lit(method).alias("method"),
            _sum_or_zero("bought").alias("true_purchases"),
            _sum_or_zero(f"{method}_hits").alias("covered"),
            _sum_or_zero(method).alias("pairs"),
            count_if(candidate_count > 0).alias("customers"),
            _sum_or_zero(candidate_count).alias("proposals"),
        )

    return customer_counts.agg(
        array(*map(summarize_method, method_flags)).alias("methods")
    ).select(inline("methods"))


def retrieve_standalone_candidates(
    split: TemporalSplit, settings: RetrievalSettings = DEFAULT_RETRIEVAL_SETTINGS
) -> Candidates:
    """Run each strategy as it runs standalone: repurchase for all customers, the others for held-out buyers."""
    all_repurchases = retrieval.repurchase_candidates(
        split.history, settings.repurchase_weeks
    ).drop("method")
    return replace(
        Candidates.retrieve(split.history, split.buyers, settings),
        repurchases=all_repurchases,
    )


def recall_report(
    split: TemporalSplit, settings: RetrievalSettings = DEFAULT_RETRIEVAL_SETTINGS
) -> DataFrame:
    """Return the `candidate_recall` metrics for each standalone strategy and for their combined rows."""
    return _count_by_method(
        retrieve_standalone_candidates(split, settings), split.truth
    ).select("method", *_recall_columns())


def recall_backtest(
    log: PurchaseLog,
    weeks: int = 4,
    settings: RetrievalSettings = DEFAULT_RETRIEVAL_SETTINGS,
) -> DataFrame:
    """Compute recall and candidate counts per strategy, holding out each of the last `weeks` active weeks in turn."""

    def evaluate_week(week: int | None) -> DataFrame:
        split = log.split(week)
        counts = _count_by_method(
            Candidates.retrieve(split.history, split.buyers, settings), split.truth
        )
        return counts.select(
            split.week_column, "method", "true_purchases", "pairs", "covered", _recall()
        )

    if not log.weeks:
        return evaluate_week(None).limit(0)
    return union_all(
        run_concurrently(
            log.rows.sparkSession,
            *(partial(evaluate_week, week) for week in log.weeks[-weeks:]),
        )
    )


def strategy_overlap(
    split: TemporalSplit, settings: RetrievalSettings = DEFAULT_RETRIEVAL_SETTINGS
) -> DataFrame:
    """Count candidate pairs and hits for each combination of source strategies."""
    candidates, true_purchases = run_concurrently(
        split.held_out.sparkSession,
        lambda: Candidates.retrieve(split.history, split.buyers, settings),
        lambda: split.truth.count(),
    )
    hits = F.sum("bought")
    return (
        candidates.sources(split.truth.withColumn("bought", lit(1)))
        .groupBy(*SOURCE_FLAGS)
        .agg(
            count("*").alias("pairs"),
            hits.alias("hits"),
            (hits / count("*")).alias("hit_share"),
            try_divide(hits, lit(true_purchases)).alias("recall_share"),
        )
    )


def compute_incremental_recall(
    candidates: Candidates, truth: DataFrame, strategies: Mapping[str, DataFrame]
) -> DataFrame:
    """Compute the new pairs and recall that each extra strategy, given as distinct pairs, would add to `candidates`."""
    baseline = candidates.against(truth).select(
        *PAIR_KEY, "bought", _is_proposed().alias("proposed")
    )
    extra_pairs = union_all(
        pairs.select(*PAIR_KEY, lit(name).alias("method"))
        for name, pairs in strategies.items()
    )
    is_new = ~coalesce("proposed", candidates.is_popular)
    counts = (
        extra_pairs.join(baseline, PAIR_KEY, "left")
        .groupBy("method")
        .agg(
            count("*").alias("pairs"),
            count_if("bought").alias("covered"),
            count_if(is_new).alias("new_pairs"),
            count_if(is_new & col("bought")).alias("newly_covered"),
        )
    )
    return counts.withColumn(
        "recall_gain", try_divide("newly_covered", truth.select(count("*")).scalar())
    )


def recall_sweep(
    split: TemporalSplit,
    sizes: Mapping[str, Sequence[int]] = SWEEP_GRID,
    settings: RetrievalSettings = DEFAULT_RETRIEVAL_SETTINGS,
) -> DataFrame:
    """Compute candidate counts and recall for each strategy at several sizes.

    Each strategy runs once, at its largest size, and records the minimum size that would retrieve
    each pair. Pairs are aggregated only after being shuffled into partitions of bounded size.
    """
    history = split.history
    max_settings = replace(
        settings, popular_size=max(sizes["popular"]), partners=max(sizes["item2item"])
    )
    candidates = Candidates.retrieve(history, split.buyers, max_settings)
    required_weeks = history.weeks_since(col("week")) + 1
    repurchases = history.trailing(max(sizes["repurchase"])).select(
        *PAIR_KEY, required_weeks.alias("repurchase")
    )
    combined = union_all(
        [
            repurchases.join(candidates.served.side, "customer_id", "left_semi"),
            candidates.hops.select(*PAIR_KEY, col("rank").alias("item2item")),
            split.truth.withColumns(
                {
                    "bought": lit(True),
                    "popular": array_position_or_null(
                        long_array(candidates.popular), "article_id"
                    ),
                }
            ),
        ]
    )
    by_pair = repartition_for_fanout(
        combined, *PAIR_KEY, count=combined.count()
    ).groupBy(*PAIR_KEY)
    min_sizes = by_pair.agg(*(F.min(name).alias(name) for name in (*METHODS, "bought")))

    def summarize_trial(method: str, size: int) -> Column:
        is_retrieved = col(method) <= size
        popular_count = lit(
            candidates.served.count * min(size, len(candidates.popular))
        ).cast("bigint")
        return struct(
            lit(method).alias("method"),
            lit(size).alias("setting"),
            (popular_count if method == "popular" else count_if(is_retrieved)).alias(
                "pairs"
            ),
            count_if(is_retrieved & col("bought")).alias("covered"),
        )

    trials = array(
        *(summarize_trial(method, size) for method in METHODS for size in sizes[method])
    )
    totals = min_sizes.agg(
        trials.alias("trials"), count("bought").alias("true_purchases")
    )
    by_trial = totals.select(inline("trials"), "true_purchases")
    return by_trial.select("method", "setting", "pairs", "covered", _recall())


def _compute_recency_weeks(
    history: PurchaseLog, key: str, output_col: str
) -> DataFrame:
    return history.rows.groupBy(key).agg(
        history.weeks_since(F.max("week")).alias(output_col)
    )


def _purchases_with_sources(
    split: TemporalSplit, settings: RetrievalSettings
) -> DataFrame:
    return (
        Candidates.retrieve(split.history, split.buyers, settings)
        .against(split.truth)
        .filter("bought")
    )


def missed_purchases(
    split: TemporalSplit, settings: RetrievalSettings = DEFAULT_RETRIEVAL_SETTINGS
) -> DataFrame:
    """Return the held-out pairs that no strategy retrieves, each with the first matching `reason`."""
    purchases, article_recency = run_concurrently(
        split.held_out.sparkSession,
        lambda: _purchases_with_sources(split, settings),
        lambda: Lookup(
            _compute_recency_weeks(split.history, "article_id", "article_idle")
        ),
    )
    customer_recency = _compute_recency_weeks(
        split.history, "customer_id", "customer_idle"
    )
    missed = purchases.filter(~_is_proposed()).join(
        customer_recency, "customer_id", "left"
    )
    article_idle_weeks = col("article_idle")
    customer_idle_weeks = col("customer_idle")
    reason = (
        when(article_idle_weeks.isNull(), "new_article")
        .when(customer_idle_weeks.isNull(), "new_customer")
        .when(article_idle_weeks >= settings.partner_weeks, "stale_article")
        .when(customer_idle_weeks >= settings.seed_weeks, "lapsed_customer")
        .otherwise("outranked")
    )
    return missed.join(article_recency.side, "article_id", "left").select(
        *PAIR_KEY, reason.alias("reason")
    )


def group_by_segment(
    customers: DataFrame,
    history: PurchaseLog,
    active_weeks: int = DEFAULT_RETRIEVAL_SETTINGS.seed_weeks,
) -> GroupedData:
    """Group customers, one row each, by `segment`: 'new' (no history), 'active' or 'lapsed', plus an 'all' rollup."""
    idle_weeks = col("idle")
    segment = (
        when(idle_weeks.isNull(), "new")
        .when(idle_weeks < active_weeks, "active")
        .otherwise("lapsed")
    )
    with_recency = customers.join(
        _compute_recency_weeks(history, "customer_id", "idle"), "customer_id", "left"
    )
    return with_recency.withColumn(
        "segment", explode(array(segment, lit("all")))
    ).groupBy("segment")


def segment_ceiling(
    split: TemporalSplit,
    k: int = LIST_LENGTH,
    settings: RetrievalSettings = DEFAULT_RETRIEVAL_SETTINGS,
) -> DataFrame:
    """Compute recall and the MAP@k upper bound for 'new', 'active' and 'lapsed' buyers, and for 'all'."""
    buyer_counts = (
        _purchases_with_sources(split, settings)
        .groupBy("customer_id")
        .agg(count("*").alias("bought"), count_if(_is_proposed()).alias("found"))
    )
    return group_by_segment(buyer_counts, split.history, settings.seed_weeks).agg(
        count("*").alias("buyers"),
        F.sum("bought").alias("true_purchases"),
        F.sum("found").alias("covered"),
        (F.sum("found") / F.sum("bought")).alias("recall"),
        avg(metrics.best_average_precision(col("found"), col("bought"), k)).alias(
            "ceiling_map"
        ),
    )

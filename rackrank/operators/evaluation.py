"""Evaluation of ranked recommendations against ground-truth purchases.

The ground truth stays at one row per customer and article. Each row is annotated with its position
in the customer's list, and only the hit positions (at most `k`) are collected per customer.
"""

from __future__ import annotations

from collections.abc import Sequence
from statistics import NormalDist

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_size,
    avg,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    desc,
    inline,
    lit,
    posexplode,
    signum,
    sort_array,
    sqrt,
    stddev_samp,
    struct,
    try_divide,
    try_element_at,
    when,
)

from rackrank.functions import metrics
from rackrank.functions.literals import long_array, array_position_or_null
from rackrank.operators.distribution import Lookup, top_per_group, union_all
from rackrank.operators.lists import LIST_LENGTH, explode_lists
from rackrank.operators.recall import group_by_segment
from rackrank.operators.retrieval import collect_bestseller_ids
from rackrank.operators.timeline import PAIR_KEY, PurchaseLog, TemporalSplit


def _collect_hit_positions(position: Column) -> Column:
    return sort_array(collect_list(position))


def _compute_ap_per_buyer(
    truth: DataFrame, position: Column, k: int, *extra_group_cols: str
) -> DataFrame:
    """Return `actual_count`, `hit_positions` and `ap` for each buyer."""
    buyers = truth.groupBy("customer_id", *extra_group_cols).agg(
        count("*").alias("actual_count"),
        _collect_hit_positions(position).alias("hit_positions"),
    )
    return buyers.withColumn(
        "ap", metrics.average_precision(col("hit_positions"), col("actual_count"), k)
    )


def _join_recommendations(
    truth: DataFrame, recommendations: DataFrame, k: int
) -> DataFrame:
    return truth.join(
        recommendations.select("customer_id", F.slice("preds", 1, k).alias("preds")),
        "customer_id",
        "left",
    )


def score_lists(
    truth: DataFrame, recommendations: DataFrame, k: int = LIST_LENGTH
) -> DataFrame:
    """Compute AP@k per buyer from one `preds` list per customer.

    Null and duplicate entries occupy a position but never count as hits. Buyers without a list
    score 0, and lists for non-buyers are ignored.
    """
    joined = _join_recommendations(truth, recommendations, k).withColumn(
        "has_list", array_size("preds") > 0
    )
    return _compute_ap_per_buyer(
        joined, array_position_or_null(col("preds"), "article_id"), k, "has_list"
    )


def score_ranked(
    truth: DataFrame, ranked: DataFrame, k: int = LIST_LENGTH
) -> DataFrame:
    """Compute AP@k per buyer from rows with a `rank`, unique per customer and article."""
    truth_with_rank = truth.join(
        ranked.filter(col("rank") <= k).select(*PAIR_KEY, "rank"), PAIR_KEY, "left"
    )
    return _compute_ap_per_buyer(truth_with_rank, col("rank"), k)


def score_baseline_list(
    truth: DataFrame, article_ids: list[int], k: int = LIST_LENGTH
) -> DataFrame:
    """Compute AP@k per buyer when every customer is recommended the same articles."""
    return _compute_ap_per_buyer(
        truth, array_position_or_null(long_array(article_ids[:k]), "article_id"), k
    )


def mean_average_precision(
    split: TemporalSplit, recommendations: DataFrame, k: int = LIST_LENGTH
) -> DataFrame:
    """Return one row with MAP@k over all held-out buyers and the number of buyers who had a list."""
    return score_lists(split.truth, recommendations, k).agg(
        split.week_column,
        count("*").alias("buyers"),
        count_if("has_list").alias("buyers_with_list"),
        avg("ap").alias(f"map_at_{k}"),
    )


def popularity_baseline(split: TemporalSplit, k: int = LIST_LENGTH) -> DataFrame:
    """Return one row with the MAP@k of the last history week's bestsellers, the baseline any model should beat."""
    bestseller_ids = collect_bestseller_ids(split.history, k, weeks=1)
    return score_baseline_list(split.truth, bestseller_ids, k).agg(
        split.week_column,
        count("*").alias("buyers"),
        lit(" ".join(map(str, bestseller_ids))).alias("top_articles"),
        avg("ap").alias(f"map_at_{k}"),
    )


def baseline_backtest(log: PurchaseLog, k: int = LIST_LENGTH) -> DataFrame:
    """Backtest the bestseller baseline on every week except the first, in a single query plan."""
    sales = log.rows.groupBy("week", "article_id").count()
    weekly_bestsellers = top_per_group(
        sales, ["week"], [desc("count"), "article_id"], k
    )
    recommendations = Lookup(
        weekly_bestsellers.select(
            col("week").alias("source_week"), "article_id", "rank"
        )
    )

    previous_week_position = array_position_or_null(
        long_array(log.weeks[1:]), col("week").cast("bigint")
    )
    source_week = try_element_at(long_array(log.weeks), previous_week_position).cast(
        "int"
    )
    truth = (
        log.rows.select("week", *PAIR_KEY)
        .distinct()
        .withColumn("source_week", source_week)
    )
    truth_with_rank = truth.dropna(subset="source_week").join(
        recommendations.side, ["source_week", "article_id"], "left"
    )
    buyers = _compute_ap_per_buyer(
        truth_with_rank, col("rank"), k, "week", "source_week"
    )
    return buyers.groupBy(col("week").alias("valid_week"), "source_week").agg(
        count("*").alias("buyers"), avg("ap").alias(f"map_at_{k}")
    )


def ranking_metrics(
    truth: DataFrame, recommendations: DataFrame, cutoffs: Sequence[int] = (1, 3, 6, 12)
) -> DataFrame:
    """Compute precision, recall, hit rate, MAP and NDCG over all buyers, with one row per cutoff."""
    hit_positions = col("hit_positions")
    actual_count = col("actual_count")

    def build_metrics_at_k(k: int) -> Column:
        hits = array_size(metrics.hits_at_k(hit_positions, k))
        return struct(
            lit(k).alias("k"),
            avg(hits / k).alias("precision_at_k"),
            avg(hits / actual_count).alias("recall_at_k"),
            avg(signum(hits)).alias("hit_rate"),
            avg(metrics.average_precision(hit_positions, actual_count, k)).alias(
                "map_at_k"
            ),
            avg(metrics.ndcg(hit_positions, actual_count, k)).alias("ndcg_at_k"),
        )

    mean_metrics = score_lists(truth, recommendations, max(cutoffs)).agg(
        array(*map(build_metrics_at_k, cutoffs)).alias("cutoffs")
    )
    return mean_metrics.select(inline("cutoffs"))


def compute_gain_over_baseline(
    truth: DataFrame,
    recommendations: DataFrame,
    baseline: list[int],
    k: int = LIST_LENGTH,
    confidence: float = 0.95,
) -> DataFrame:
    """Return one row with the MAP@k gain over a fixed baseline list and its confidence interval.

    Both are scored on the same buyers, so the interval is for the mean paired difference.
    """

    def compute_ap(article_ids: Column) -> Column:
        return metrics.average_precision(
            _collect_hit_positions(array_position_or_null(article_ids, "article_id")),
            count("*"),
            k,
        )

    buyers = (
        _join_recommendations(truth, recommendations, k)
        .groupBy("customer_id")
        .agg(
            compute_ap(col("preds")).alias("list_ap"),
            compute_ap(long_array(baseline[:k])).alias("baseline_ap"),
        )
    )
    difference = col("list_ap") - col("baseline_ap")
    margin = NormalDist().inv_cdf((1 + confidence) / 2) * try_divide(
        stddev_samp(difference), sqrt(count("*"))
    )
    return buyers.agg(
        count("*").alias("buyers"),
        avg("list_ap").alias("list_map"),
        avg("baseline_ap").alias("baseline_map"),
        avg(difference).alias("gain"),
        (avg(difference) - margin).alias("gain_low"),
        (avg(difference) + margin).alias("gain_high"),
    )


def article_exposure(
    truth: DataFrame, recommendations: DataFrame, k: int = LIST_LENGTH
) -> DataFrame:
    """Count top-`k` impressions, buyers and hits for each recommended or purchased article.

    A low `hit_rate` indicates wasted list slots; a low `reach` indicates demand the recommendations miss.
    """
    impressions = explode_lists(
        recommendations.withColumn("preds", array_distinct(F.slice("preds", 1, k)))
    )
    hit_position = array_position_or_null(col("preds"), "article_id")
    purchases = _join_recommendations(truth, recommendations, k).select(
        "article_id", lit(1).alias("bought"), hit_position.alias("hit")
    )
    events = union_all(
        [impressions.select("article_id", lit(1).alias("shown")), purchases]
    )
    counts = events.groupBy("article_id").agg(
        count("shown").alias("shown_to"),
        count("bought").alias("buyers"),
        count("hit").alias("hits"),
    )
    return counts.withColumns(
        {
            "hit_rate": try_divide("hits", "shown_to"),
            "reach": try_divide("hits", "buyers"),
        }
    )


def segment_scores(
    split: TemporalSplit, ranked: DataFrame, k: int = LIST_LENGTH
) -> DataFrame:
    """Compare the MAP@k of `ranked` with the bestseller baseline for 'new', 'active', 'lapsed' and 'all' buyers."""
    baseline = score_baseline_list(
        split.truth, collect_bestseller_ids(split.history, k), k
    )
    buyers = score_ranked(split.truth, ranked, k).join(
        baseline.select("customer_id", col("ap").alias("baseline_ap")), "customer_id"
    )
    return group_by_segment(buyers, split.history).agg(
        count("*").alias("buyers"),
        avg("ap").alias(f"map_at_{k}"),
        avg("baseline_ap").alias("baseline_map"),
    )


def population_map(
    truth: DataFrame, ranked: DataFrame, population: DataFrame, k: int = LIST_LENGTH
) -> DataFrame:
    """Return one row with MAP@k over buyers and over the whole population, where non-buyers score 0."""
    members = population.select("customer_id", lit(True).alias("is_member"))
    customer_scores = score_ranked(truth, ranked, k).join(
        members, "customer_id", "full"
    )
    return customer_scores.agg(
        count("is_member").alias("population"),
        count("ap").alias("buyers"),
        count(when(col("is_member"), col("ap"))).alias("served_buyers"),
        avg("ap").alias("map_buyers"),
        avg(when(col("is_member"), coalesce("ap", lit(0.0)))).alias("map_all"),
    )


def compare_model_scores(
    truth: DataFrame, scored: DataFrame, num_models: int, k: int = LIST_LENGTH
) -> DataFrame:
    """Return one row with the `buyers` count and a `maps` array holding each model's MAP@k.

    `scored` contains labelled candidates with one score per model in the `scores` array.
    """
    model_scores = scored.select(
        *PAIR_KEY, "label", posexplode("scores").alias("rival", "score")
    )
    top_candidates = top_per_group(
        model_scores, ["customer_id", "rival"], [desc("score"), "article_id"], k
    )
    hit_positions = (
        _collect_hit_positions(when(col("rival") == model_index, col("rank")))
        for model_index in range(num_models)
    )
    hits = (
        top_candidates.filter(col("label") == 1)
        .groupBy("customer_id")
        .agg(array(*hit_positions).alias("hits"))
    )
    buyers = (
        truth.groupBy("customer_id")
        .agg(count("*").alias("bought"))
        .join(hits, "customer_id", "left")
    )
    ap_scores = (
        metrics.average_precision(col("hits")[model_index], col("bought"), k)
        for model_index in range(num_models)
    )
    map_scores = array(*(avg(coalesce(ap, lit(0.0))) for ap in ap_scores))
    return buyers.agg(count("*").alias("buyers"), map_scores.alias("maps"))


def ceiling_map(
    truth: DataFrame, labelled: DataFrame, k: int = LIST_LENGTH
) -> DataFrame:
    """Return one row with the MAP@k upper bound, reached by ranking every purchased candidate first."""
    truth_with_label = truth.join(
        labelled.filter(col("label") == 1).select(*PAIR_KEY, "label"), PAIR_KEY, "left"
    )
    best_ap = metrics.best_average_precision(count("label"), count("*"), k)
    return (
        truth_with_label.groupBy("customer_id")
        .agg(best_ap.alias("best"))
        .agg(avg("best").alias("ceiling_map"))
    )

"""Co-purchase table variants: Jaccard similarity to reduce popularity bias, and a cheaper sampled estimate."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    bit_count,
    ceil,
    col,
    count,
    count_distinct,
    count_if,
    greatest,
    least,
    pmod,
    struct,
    try_divide,
    xxhash64,
)

from rackrank.operators.cooccurrence import (
    ARTICLE_PAIR,
    TILE_SIZE,
    Baskets,
    count_meetings,
    generate_basket_pairs,
)
from rackrank.operators.distribution import Lookup
from rackrank.operators.timeline import PAIR_KEY
from rackrank.session import run_concurrently
from rackrank.sources.scratch import materialize


def count_distinct_buyers(purchases: DataFrame) -> DataFrame:
    """Return the exact number of distinct `buyers` per article."""
    return purchases.groupBy("article_id").agg(
        count_distinct("customer_id").alias("buyers")
    )


def _build_baskets_and_buyer_counts(purchases: DataFrame, tile_size: int) -> list:
    return run_concurrently(
        purchases.sparkSession,
        lambda: Baskets.of(purchases, tile_size),
        lambda: Lookup(count_distinct_buyers(purchases)),
    )


def similar_articles(
    purchases: DataFrame,
    min_shared: int = 2,
    min_jaccard: float = 0.1,
    tile_size: int = TILE_SIZE,
) -> DataFrame:
    """Return exactly the article pairs, smaller id first, whose buyer sets meet `min_shared` and `min_jaccard`.

    An intersection cannot exceed the smaller set, so pairs whose buyer counts differ too much are pruned early.
    """
    baskets, buyer_counts = _build_baskets_and_buyer_counts(purchases, tile_size)
    is_ascending = col("seed") < col("partner")
    article_struct = struct("article_id", "buyers")
    eligible_items = baskets.ordinary.join(buyer_counts.side, "article_id").filter(
        col("buyers") >= min_shared
    )
    size_ratio = least("seed.buyers", "partner.buyers") / greatest(
        "seed.buyers", "partner.buyers"
    )
    candidate_pairs = generate_basket_pairs(
        eligible_items, article_struct, baskets.large, tile_size, article_struct
    ).filter(size_ratio >= min_jaccard)
    pair_ids = candidate_pairs.select("seed.article_id", "partner.article_id").toDF(
        *ARTICLE_PAIR
    )
    pairs = count_meetings(pair_ids.filter(is_ascending))
    if baskets.masks is not None:
        # A pair can qualify through wide accounts alone only if they are a large share of both articles' buyers.
        wide_buyers = bit_count("accounts")
        wide_dominated_articles = baskets.masks.rows.join(
            buyer_counts.side, "article_id"
        ).filter(
            (wide_buyers >= min_shared) & (wide_buyers / col("buyers") >= min_jaccard)
        )
        wide_pairs = baskets.wide_counts(
            wide_dominated_articles, col("article_id")
        ).filter(is_ascending & (col("cooc") >= min_shared))
        pairs = baskets.add_wide_accounts(pairs, wide_pairs)
    for join_key in ARTICLE_PAIR:
        pairs = pairs.join(
            buyer_counts.side.toDF(join_key, f"{join_key}_buyers"), join_key
        )
    jaccard = col("cooc") / (col("seed_buyers") + col("partner_buyers") - col("cooc"))
    similar_pairs = pairs.filter((col("cooc") >= min_shared) & (jaccard >= min_jaccard))
    return similar_pairs.select(*ARTICLE_PAIR, "cooc", jaccard).toDF(
        "article_a", "article_b", "shared", "jaccard"
    )


def estimate_top_partners(
    purchases: DataFrame,
    k: int = 12,
    error: float = 0.02,
    risk: float = 0.01,
    tile_size: int = TILE_SIZE,
) -> DataFrame:
    """Estimate the co-purchase table from a sample of each seed's buyers, with exact `seed_buyers`.

    For all but a fraction `risk` of seeds, all `k` estimates are within `error` times the seed's buyer
    count. Sample sizes follow from Serfling's inequality: nearly all buyers for small seeds, and by
    default at most 9,730, so the number of pairs to count stops growing with the customer count.
    Wide accounts, and seeds whose sample yields fewer than `k` partners, are counted exactly.
    """
    if not (0 < error < 1 and 0 < risk < 1):
        raise ValueError("error and risk must lie between 0 and 1")
    baskets, buyer_counts = _build_baskets_and_buyer_counts(purchases, tile_size)
    max_sample_size = math.log(2 * k / risk) / (2 * error**2)
    sample_size = ceil(
        col("buyers") * max_sample_size / (col("buyers") + max_sample_size - 1)
    )
    is_sampled = pmod(xxhash64(*PAIR_KEY), "buyers") < sample_size
    flagged = baskets.ordinary.join(buyer_counts.side, "article_id").select(
        *PAIR_KEY, is_sampled.alias("is_seed")
    )
    scale = try_divide(count("*"), count_if("is_seed")).alias("scale")
    scale_factors = Lookup(
        flagged.distinct().groupBy(col("article_id").alias("seed")).agg(scale)
    )
    sample_counts = baskets.ordinary_counts(flagged).join(scale_factors.side, "seed")
    estimated_top_k = materialize(
        baskets.best_partners(
            sample_counts.selectExpr(*ARTICLE_PAIR, "cooc * scale AS cooc"), k
        )
    )

    sampled_seeds = scale_factors.rows.filter(~col("scale").eqNullSafe(1))
    incomplete_seeds = sampled_seeds.join(
        estimated_top_k.filter(col("rank") == k), "seed", "left_anti"
    )
    fallback_seeds = Lookup(incomplete_seeds.select(col("seed").alias("article_id")))
    top_k = estimated_top_k.join(
        fallback_seeds.side.toDF("seed"), "seed", "left_anti"
    ).unionByName(baskets.top_partners(k, fallback_seeds))
    return top_k.join(buyer_counts.side.toDF("seed", "seed_buyers"), "seed")

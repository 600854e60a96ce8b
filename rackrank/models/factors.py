"""Candidate retrieval with customer and article latent factors learned from implicit feedback."""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_size,
    col,
    collect_list,
    count,
    desc,
    explode,
    floor,
    lit,
    log1p,
    pmod,
    sqrt,
    transform,
    when,
    xxhash64,
)

from rackrank.models.kernels import find_top_k_rows
from rackrank.models.least_squares import factorize
from rackrank.operators.distribution import (
    Lookup,
    repartition_for_fanout,
    with_running_totals,
)
from rackrank.operators.lists import top_k
from rackrank.operators.timeline import PAIR_KEY, PurchaseLog
from rackrank.session import run_concurrently
from rackrank.sources.scratch import materialize, materialize_with_metrics
from rackrank.sources.shipping import ship_package

ARTICLES_PER_BLOCK = 2048
CUSTOMERS_PER_BATCH = 1024
# Allow for floating-point error when bounding a dot product by the product of the two norms.
BOUND_SAFETY_FACTOR = 1.000001
MATCH_SCHEMA = "customer_id bigint, score double, article_id bigint"


@dataclass(frozen=True)
class FactorSettings:
    """ALS hyperparameters and time decay. A purchase's weight halves every `half_life_weeks`."""

    weeks: int = 12
    half_life_weeks: float = 3.0
    size: int = 16
    iterations: int = 5
    penalty: float = 0.3
    confidence: float = 10.0
    seed: int = 42


@dataclass(frozen=True)
class LatentFactors:
    """A factor `vector` per `customer_id` and per `article_id`. Their dot product is the affinity score."""

    customers: DataFrame
    articles: DataFrame


def fit_latent_factors(
    history: PurchaseLog, settings: FactorSettings = FactorSettings()
) -> LatentFactors:
    """Fit latent factors to time-decayed recent purchase counts with alternating least squares (ALS)."""
    weight = F.pow(0.5, history.weeks_since(col("week")) / settings.half_life_weeks)
    confidence = (settings.confidence * log1p(F.sum(weight))).alias("confidence")
    interactions = history.trailing(settings.weeks).groupBy(*PAIR_KEY).agg(confidence)
    feedback, metrics = materialize_with_metrics(interactions, pairs=count("*"))
    if not metrics["pairs"]:
        return LatentFactors(
            *(
                feedback.select(key, lit(None).cast("array<float>").alias("vector"))
                for key in PAIR_KEY
            )
        )
    return LatentFactors(
        *factorize(
            feedback,
            settings.size,
            settings.iterations,
            settings.penalty,
            settings.seed,
        )
    )


def _l2_norm(vector_col: str) -> Column:
    return sqrt(aggregate(vector_col, lit(0.0), lambda acc, x: acc + F.pow(x, 2)))


def recommend_top_k(
    factors: LatentFactors,
    target_customers: DataFrame,
    k: int = 100,
    block_size: int = ARTICLES_PER_BLOCK,
) -> DataFrame:
    """Return the exact top `k` articles by dot product for each target customer with a factor vector.

    Articles are split into blocks by descending L2 norm, and all customers are scored against the first
    block. A dot product cannot exceed the product of the two norms, so blocks that cannot reach a
    customer's k-th score from the first block are pruned (Teflioudi et al., "LEMP", 2015).
    """
    ship_package(target_customers.sparkSession)
    customers, (article_blocks, max_norms) = run_concurrently(
        target_customers.sparkSession,
        lambda: _assign_customer_batches(
            factors.customers.join(target_customers, "customer_id", "left_semi")
        ),
        lambda: _assign_article_blocks(factors.articles, max(block_size, k)),
    )
    first_block_scores = _score_first_block(customers, article_blocks, k)
    if len(max_norms) <= 1:
        return top_k(first_block_scores, k=k)
    first_block_scores = materialize(first_block_scores)
    thresholds = (
        first_block_scores.groupBy("customer_id")
        .agg(F.min("score").alias("bar"))
        .join(customers, "customer_id")
    )
    customer_bounds = thresholds.withColumn(
        "reach", _l2_norm("vector") * BOUND_SAFETY_FACTOR
    )
    candidate_norms = F.filter(
        lit(max_norms[1:]), lambda norm: norm * col("reach") >= col("bar")
    )
    candidate_blocks = customer_bounds.withColumn(
        "shelf", explode(transform(candidate_norms, lambda _, i: i + 1))
    )
    return top_k(
        first_block_scores.unionByName(
            _score_remaining_blocks(candidate_blocks, article_blocks, k)
        ),
        k=k,
    )


def _assign_customer_batches(customers: DataFrame) -> DataFrame:
    materialized, metrics = materialize_with_metrics(customers, count=count("*"))
    num_batches = max(1, math.ceil(metrics["count"] / CUSTOMERS_PER_BATCH))
    return materialized.withColumn(
        "batch", pmod(xxhash64("customer_id"), lit(num_batches))
    )


def _assign_article_blocks(
    articles: DataFrame, block_size: int
) -> tuple[DataFrame, list[float]]:
    """Return the articles with their block ID (`shelf`), and the maximum vector norm of each block."""
    with_norms = articles.withColumn("length", _l2_norm("vector"))
    ranked = with_running_totals(
        with_norms, [desc("length"), "article_id"], place=lit(1)
    )
    row_index = col("place") - 1
    max_norms = collect_list(when(row_index % block_size == 0, col("length")))
    article_blocks, metrics = materialize_with_metrics(
        ranked.withColumn("shelf", floor(row_index / block_size).cast("int")),
        longest=max_norms,
    )
    return article_blocks.select("shelf", "article_id", "vector"), sorted(
        metrics["longest"], reverse=True
    )


def _score_first_block(
    customers: DataFrame, article_blocks: DataFrame, k: int
) -> DataFrame:
    """Return each customer's top `k` articles in the first block, which is broadcast since its size is fixed."""
    first_block = customers.sparkSession.sparkContext.broadcast(
        article_blocks.filter(col("shelf") == 0).toArrow()
    )

    def score_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches if len(first_block.value) else ():
            for start in range(0, len(batch), CUSTOMERS_PER_BATCH):
                yield _select_block_top_k(
                    pa.table(batch.slice(start, CUSTOMERS_PER_BATCH)),
                    first_block.value,
                    k,
                )

    partitioned = repartition_for_fanout(customers, "customer_id").select(
        "customer_id", "vector", lit(-math.inf).alias("bar")
    )
    return partitioned.mapInArrow(score_partition, MATCH_SCHEMA)


def _score_remaining_blocks(
    candidate_blocks: DataFrame, article_blocks: DataFrame, k: int
) -> DataFrame:
    """Return up to `k` articles per customer and candidate block that meet the score threshold (`bar`).

    The (block, batch) pairs are distributed across tasks before the article blocks are replicated to them.
    """
    batches = candidate_blocks.select("shelf", "batch", "customer_id", "vector", "bar")
    block_batch_pairs = repartition_for_fanout(
        batches.select("shelf", "batch").distinct().toDF("at", "by"), "at", "by"
    )
    replicated = block_batch_pairs.join(
        Lookup(article_blocks, 4 * array_size("vector")).side.withColumnRenamed(
            "shelf", "at"
        ),
        "at",
    )
    left = repartition_for_fanout(batches, "shelf", "batch")
    right = repartition_for_fanout(replicated, "at", "by")
    cogrouped = left.groupBy("shelf", "batch").cogroup(right.groupBy("at", "by"))
    return cogrouped.applyInArrow(
        lambda customers, articles: pa.table(
            _select_block_top_k(customers, articles, k)
        ),
        MATCH_SCHEMA,
    )


def _select_block_top_k(
    customers: pa.Table, articles: pa.Table, k: int
) -> pa.RecordBatch:
    """Score a customer batch against an article block, keeping each customer's top `k` that meet the threshold."""
    customer_vectors, article_vectors = (
        table["vector"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .astype(float)
        .reshape(len(table), -1)
        for table in (customers, articles)
    )
    scores = customer_vectors @ article_vectors.T
    effective_k = min(k, len(article_vectors))
    thresholds = np.maximum(
        customers["bar"].to_numpy(),
        np.partition(scores, -effective_k, axis=1)[:, -effective_k],
    )
    rows, columns = np.nonzero(scores >= thresholds[:, None])
    matches = {
        "customer_id": customers["customer_id"].to_numpy()[rows],
        "score": scores[rows, columns],
        "article_id": articles["article_id"].to_numpy()[columns],
    }
    return pa.record_batch(matches).take(find_top_k_rows(*matches.values(), k))

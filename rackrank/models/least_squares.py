"""Alternating least squares for implicit feedback (Hu, Koren and Volinsky, 2008).

MLlib keeps all ratings of an article in one block, so a bestseller causes a straggler task. Since a
vector's normal equations are a sum over its ratings, this implementation salts hot articles across
several tasks, computes partial sums and merges only those. Ratings are partitioned by customer up
front, so the customer equations, which are larger than the ratings, are solved without being shuffled.
Articles with many ratings in a customer partition are pre-aggregated map-side to reduce shuffle size.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    ceil,
    coalesce,
    col,
    collect_list,
    inline,
    lit,
    pmod,
    xxhash64,
)

from rackrank.operators.distribution import Lookup, repartition_for_fanout
from rackrank.sources.scratch import materialize
from rackrank.sources.shipping import ship_package

RATINGS_PER_SHARE = 50_000
RATING = ["article_id", "share", "confidence"]
CONDENSED_COLUMNS = (
    "article_id long, share long, confidence double, vector array<float>, sums binary"
)


def factorize(
    feedback: DataFrame, size: int, iterations: int, penalty: float, seed: int
) -> tuple[DataFrame, DataFrame]:
    """Fit a latent factor `vector` for each customer and each article.

    `feedback` must have one positive `confidence` per purchased pair. The regularization `penalty`
    is scaled by each vector's number of ratings.
    """
    ship_package(feedback.sparkSession)
    count = feedback.count()
    ratings = materialize(
        repartition_for_fanout(with_shares(feedback), "customer_id", count=count)
    )
    random_values = (
        xxhash64("article_id", lit(seed), lit(dim)) / 2.0**63 for dim in range(size)
    )
    initial_vector = (
        array(*(value * (3 / size) ** 0.5 for value in random_values))
        .cast("array<float>")
        .alias("vector")
    )
    articles = Lookup(
        feedback.select("article_id").distinct().select("article_id", initial_vector),
        4 * size,
    )
    for _ in range(iterations):
        customers = _update_customer_factors(ratings, count, articles, size, penalty)
        articles = _update_article_factors(customers, count, size, penalty)
    return customers.select("customer_id", "vector"), articles.rows


def with_shares(
    feedback: DataFrame, ratings_per_share: int = RATINGS_PER_SHARE
) -> DataFrame:
    """Add a `share` salt column that splits the ratings of hot articles into buckets.

    Customers need no salting because their rating count is bounded by the catalogue size.
    """
    salt_counts = feedback.groupBy("article_id").agg(
        ceil(F.count("*") / ratings_per_share).alias("shares")
    )
    joined_df = feedback.join(
        Lookup(salt_counts.filter(col("shares") > 1)).side, "article_id", "left"
    )
    return joined_df.withColumn(
        "share", pmod(xxhash64("customer_id"), coalesce("shares", lit(1)))
    ).drop("shares")


def _update_customer_factors(
    ratings: DataFrame, count: int, articles: Lookup, size: int, penalty: float
) -> DataFrame:
    """Solve for each customer's `vector` with article factors fixed, and collect their `ratings` into an array."""
    gram = _compute_gram_matrix(articles.rows, size)

    def solve_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _align_batches_by_key(batches):
            offsets, sums = _build_normal_equations(batch, size)
            customer_ratings = pa.ListArray.from_arrays(
                offsets, batch.select(RATING).to_struct_array()
            )
            vectors = _solve_normal_equations(gram, penalty, sums)
            yield pa.record_batch(
                {
                    "customer_id": batch[0].take(offsets[:-1]),
                    "vector": vectors,
                    "ratings": customer_ratings,
                }
            )

    joined_df = ratings.join(articles.side, "article_id").select(
        "customer_id", *RATING, "vector"
    )
    partitioned_df = (
        joined_df
        if articles.fits_broadcast
        else repartition_for_fanout(joined_df, "customer_id", count=count)
    )
    output_schema = f"customer_id long, vector array<float>, ratings array<{joined_df.select(RATING).schema.simpleString()}>"
    return materialize(
        partitioned_df.sortWithinPartitions("customer_id").mapInArrow(
            solve_partition, output_schema
        )
    )


def _update_article_factors(
    customers: DataFrame, count: int, size: int, penalty: float
) -> Lookup:
    """Solve for each article's `vector` with customer factors fixed."""
    gram = _compute_gram_matrix(customers, size)

    def merge_and_solve(partial_sums: pa.Array) -> pa.Array:
        counts = partial_sums.value_lengths().to_numpy()
        decoded_sums = np.frombuffer(
            b"".join(partial_sums.flatten().to_pylist())
        ).reshape(counts.sum(), -1)
        return _solve_normal_equations(
            gram, penalty, np.add.reduceat(decoded_sums, np.cumsum(counts) - counts)
        )

    ratings_df = customers.select(inline("ratings"), "vector").sortWithinPartitions(
        "article_id"
    )
    preaggregated_df = ratings_df.mapInArrow(
        partial(_preaggregate_ratings, size), CONDENSED_COLUMNS
    )
    sorted_df = repartition_for_fanout(
        preaggregated_df, "article_id", "share", count=count
    ).sortWithinPartitions("article_id")
    sums_df = sorted_df.mapInArrow(
        partial(_sum_equations, size), "article_id long, sums binary"
    )
    grouped_df = sums_df.groupBy("article_id").agg(collect_list("sums").alias("shares"))
    return Lookup(
        grouped_df.select(
            "article_id",
            arrow_udf(merge_and_solve, "array<float>")("shares").alias("vector"),
        ),
        4 * size,
    )


def _compute_gram_matrix(factors_df: DataFrame, size: int) -> np.ndarray:
    partials_df = factors_df.select("vector").mapInArrow(
        partial(_compute_partial_gram, size), "cell long, value double"
    )
    totals = (
        partials_df.groupBy("cell")
        .agg(F.sum("value").alias("value"))
        .toArrow()
        .sort_by("cell")
    )
    return totals["value"].to_numpy().reshape(size, size)


def _align_batches_by_key(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Rebatch rows so that no key spans two batches. The input must be sorted by its first column, the key."""
    pending: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        (combined,) = (
            pa.Table.from_batches([*pending, batch]).combine_chunks().to_batches()
        )
        keys = combined[0].to_numpy()
        if last_key_start := int(keys.searchsorted(keys[-1])):
            yield combined.slice(0, last_key_start)
        pending = [combined.slice(last_key_start)]
    yield from pending


def _to_factor_matrix(batch: pa.RecordBatch, size: int) -> np.ndarray:
    return batch["vector"].flatten().to_numpy().astype(float).reshape(-1, size)


def _compute_partial_gram(
    size: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    gram = np.zeros((size, size))
    for batch in batches:
        vectors = _to_factor_matrix(batch, size)
        gram += vectors.T @ vectors
    yield pa.record_batch({"cell": np.arange(gram.size), "value": gram.ravel()})


def _build_normal_equations(
    batch: pa.RecordBatch, size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the group offsets and the summed normal equations for each run of equal keys.

    Each row of sums holds the upper triangle of the left-hand side, the right-hand side and the rating count.
    """
    keys = batch[0].to_numpy()
    vectors = _to_factor_matrix(batch, size)
    confidence = batch["confidence"].to_numpy()
    weighted = vectors * confidence[:, None]
    offsets = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1], True])
    lhs = np.array(
        [
            weighted[start:end].T @ vectors[start:end]
            for start, end in pairwise(offsets.tolist())
        ]
    )
    rhs = np.add.reduceat(weighted + vectors, offsets[:-1])
    return offsets, np.column_stack(
        [lhs[:, *np.triu_indices(size)], rhs, np.diff(offsets)]
    )


def _build_equation_batch(ratings: pa.RecordBatch, size: int) -> pa.RecordBatch:
    """Aggregate each article's consecutive ratings into one row of `sums`, with null `confidence` and `vector`."""
    offsets, sums = _build_normal_equations(ratings, size)
    key_columns = {
        name: ratings[name].take(offsets[:-1]) for name in ("article_id", "share")
    }
    null_columns = {
        name: pa.nulls(len(sums), ratings[name].type)
        for name in ("confidence", "vector")
    }
    return pa.record_batch(
        {**key_columns, **null_columns, "sums": [row.tobytes() for row in sums]}
    )


def _preaggregate_ratings(
    size: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Replace an article's ratings in each batch with their summed normal equations when that reduces shuffle size."""
    sum_bytes = 4 * (size + 1) * (size + 2)
    rating_bytes = 4 * size + 8
    for batch in batches:
        rating_counts = np.unique(batch[0].to_numpy(), return_counts=True)[1]
        is_frequent = np.repeat(
            rating_counts * rating_bytes >= sum_bytes, rating_counts
        )
        if len(frequent := batch.filter(is_frequent)):
            yield _build_equation_batch(frequent, size)
        if len(rare := batch.filter(~is_frequent)):
            yield rare.append_column("sums", pa.nulls(len(rare), pa.binary()))


def _sum_equations(
    size: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Merge the raw ratings and partial sums from `_preaggregate_ratings` into one row per article per batch."""
    for batch in batches:
        equations = pa.table(batch.filter(batch["sums"].is_valid()))
        if len(raw_ratings := batch.filter(batch["sums"].is_null())):
            equations = pa.concat_tables(
                [equations, pa.table(_build_equation_batch(raw_ratings, size))]
            ).sort_by("article_id")
        article_ids, offsets = np.unique(
            equations["article_id"].to_numpy(), return_index=True
        )
        decoded_sums = np.frombuffer(b"".join(equations["sums"].to_pylist())).reshape(
            len(equations), -1
        )
        sums = [row.tobytes() for row in np.add.reduceat(decoded_sums, offsets)]
        yield pa.record_batch({"article_id": article_ids, "sums": sums})


def _solve_normal_equations(
    gram: np.ndarray, penalty: float, sums: np.ndarray
) -> pa.Array:
    size, (row_indices, col_indices) = len(gram), np.triu_indices(len(gram))
    upper_triangle, rhs, rating_counts = np.split(sums, [len(row_indices), -1], axis=1)
    lhs = np.empty((len(sums), size, size))
    lhs[:, row_indices, col_indices] = lhs[:, col_indices, row_indices] = upper_triangle
    vectors = np.linalg.solve(
        lhs + gram + penalty * rating_counts[:, :, None] * np.eye(size), rhs[:, :, None]
    )
    return pa.ListArray.from_arrays(
        np.arange(0, vectors.size + 1, size), vectors.astype(np.float32).ravel()
    )

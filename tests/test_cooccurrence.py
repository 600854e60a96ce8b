"""Compare co-occurrence counts with a brute-force reference on every code path selected by basket size."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from itertools import permutations

import pytest
from pyspark.sql.functions import bit_or, col, lit

from rackrank.functions.literals import create_local_df
from rackrank.operators.cooccurrence import (
    Baskets,
    compute_cooccurrence_deltas,
    count_cooccurrences,
    top_partners,
)
from rackrank.operators.distribution import Lookup
from rackrank.operators.similarity import estimate_top_partners, similar_articles
from rackrank.queries import retrieval, retrieval_sql
from tests.helpers import (
    assert_rows_equal,
    collect_values_by_key,
    connect_duckdb,
    get_executed_plan,
)

SCHEMA = "customer_id bigint, article_id bigint"
TILE_SIZES = {
    "whole_baskets": 1000,
    "tiles": 25,
    "masks": 11,
    "masks_and_tiles": 5,
    "more_accounts_than_bits": 1,
}


def expected_pair_counts(purchases):
    baskets = defaultdict(set)
    for customer, article in purchases:
        baskets[customer].add(article)
    return Counter(
        pair for basket in baskets.values() for pair in permutations(basket, 2)
    )


def expected_top_partners(counts, k):
    partners = defaultdict(list)
    for (seed, partner), count in sorted(
        counts.items(), key=lambda entry: (-entry[1], entry[0])
    ):
        partners[seed].append((partner, count))
    return [
        (seed, rank, *entry)
        for seed, entries in partners.items()
        for rank, entry in enumerate(entries[:k], 1)
    ]


@pytest.fixture(scope="module")
def purchases():
    rng = random.Random(5)
    rows = [
        (customer, int(40 * rng.random() ** 2))
        for customer in range(160)
        for _ in range(rng.randrange(1, 12))
    ]
    rows += [
        (-(2**63) + bulk_buyer, article)
        for bulk_buyer in range(4)
        for article in rng.sample(range(110), 65)
    ]
    return rows + [(-(2**63), 1)] * 60 + [(501, 999)]


@pytest.fixture(scope="module")
def frame(spark, purchases):
    return create_local_df(spark, purchases, SCHEMA)


@pytest.fixture(params=TILE_SIZES)
def tile_size(request):
    return TILE_SIZES[request.param]


def test_tile_sizes_cover_every_code_path(frame):
    basket_variants = [Baskets.of(frame, size) for size in TILE_SIZES.values()]
    assert [baskets.large is not None for baskets in basket_variants] == [
        False,
        True,
        False,
        True,
        True,
    ]
    bitmasks = [
        baskets.masks and baskets.masks.rows.agg(bit_or("accounts")).first()[0]
        for baskets in basket_variants
    ]
    assert bitmasks == [None, None, 0b1111, 0b1111, -1]


def test_only_baskets_with_many_distinct_articles_are_tiled(spark, frame):
    assert Baskets.of(frame, TILE_SIZES["tiles"]).large.count == 4
    repeat_purchases_df = create_local_df(
        spark, [(1, 1)] * 600 + [(1, 2), (2, 1), (2, 2)], SCHEMA
    )
    assert "Window" not in get_executed_plan(count_cooccurrences(repeat_purchases_df))


def test_applying_deltas_matches_full_recount(spark, purchases):
    rng = random.Random(3)
    states = [
        (*pair, *rng.choice([(True, True)] * 3 + [(True, False), (False, True)]))
        for pair in set(purchases)
    ]
    deltas_df = compute_cooccurrence_deltas(
        create_local_df(spark, states, f"{SCHEMA}, was boolean, is boolean"),
        tile_size=25,
    )
    counts = expected_pair_counts(row[:2] for row in states if row[2])
    for seed, partner, delta in deltas_df.collect():
        counts[seed, partner] += delta
    assert counts == expected_pair_counts(row[:2] for row in states if row[3])


def test_count_cooccurrences(frame, purchases, tile_size):
    assert_rows_equal(
        count_cooccurrences(frame, tile_size),
        [(*pair, count) for pair, count in expected_pair_counts(purchases).items()],
    )


@pytest.mark.parametrize("k", [1, 12])
def test_top_partners(frame, purchases, tile_size, k):
    assert_rows_equal(
        top_partners(frame, k, tile_size=tile_size),
        expected_top_partners(expected_pair_counts(purchases), k),
    )


def test_top_partners_for_selected_seeds(spark, frame, purchases, tile_size):
    seeds = Lookup(spark.range(0, 110, 7).toDF("article_id"))
    expected = [
        row
        for row in expected_top_partners(expected_pair_counts(purchases), 3)
        if row[0] % 7 == 0
    ]
    assert_rows_equal(top_partners(frame, 3, seeds, tile_size), expected)


def test_similar_articles(frame, purchases, tile_size):
    buyer_counts = Counter(article for _, article in set(purchases))
    pairs = [
        (a, b, count, count / (buyer_counts[a] + buyer_counts[b] - count))
        for (a, b), count in expected_pair_counts(purchases).items()
    ]
    expected = [
        pair for pair in pairs if pair[0] < pair[1] and pair[2] >= 2 and pair[3] >= 0.1
    ]
    assert_rows_equal(similar_articles(frame, tile_size=tile_size), expected)


def test_top_partners_avoids_pair_explosion_for_huge_basket(spark):
    huge_basket_df = spark.range(100_000).select(
        lit(1).cast("bigint").alias("customer_id"), col("id").alias("article_id")
    )
    partners_df = top_partners(
        huge_basket_df.unionByName(
            create_local_df(spark, [(2, 500), (2, 900)], SCHEMA)
        ),
        2,
    )
    assert collect_values_by_key(
        partners_df.filter("seed IN (0, 500, 777)"), "seed", "partner"
    ) == {0: [1, 2], 500: [0, 900], 777: [0, 1]}
    assert partners_df.count() == 200_000


def test_estimates_are_exact_for_seeds_with_few_buyers(frame, purchases):
    expected = [
        (*row[:3], float(row[3]))
        for row in expected_top_partners(expected_pair_counts(purchases), 12)
    ]
    assert_rows_equal(estimate_top_partners(frame).drop("seed_buyers"), expected)


def test_estimates_for_popular_seeds_stay_within_two_percent(spark):
    rng = random.Random(8)
    purchases = [
        (customer, article)
        for customer in range(30_000)
        for article in range(1, 7)
        if rng.random() < 1 / article
    ]
    purchases += [(-1, article) for article in range(600)]
    pair_counts = expected_pair_counts(purchases)
    buyer_counts = Counter(article for _, article in purchases)
    estimates = estimate_top_partners(
        create_local_df(spark, purchases, SCHEMA), k=3
    ).collect()
    assert {row[:3] for row in estimates} == {
        row[:3] for row in expected_top_partners(pair_counts, 3)
    }
    errors = [
        abs(row.cooc - pair_counts[row.seed, row.partner]) / row.seed_buyers
        for row in estimates
    ]
    assert 0 < max(errors) <= 0.02
    assert all(row.seed_buyers == buyer_counts[row.seed] for row in estimates)


def test_falls_back_to_exact_counts_when_sample_has_too_few_partners(spark):
    purchases = [(customer, 1) for customer in range(2000)] + [(7, 2), (8, 3)]
    estimates_df = estimate_top_partners(
        create_local_df(spark, purchases, SCHEMA), error=0.6
    )
    assert_rows_equal(
        estimates_df.filter("seed = 1"), [(1, 1, 2, 1.0, 2000), (1, 2, 3, 1.0, 2000)]
    )


def test_approx_top_partners_query_samples_and_stays_within_error_bound(
    spark, sample_dir
):
    estimates_pdf = (
        retrieval.approx_top_partners(spark, sample_dir).toArrow().to_pandas()
    )
    exact_pdf = connect_duckdb(sample_dir).execute(retrieval_sql.ITEM_COOCCURRENCE).df()
    joined_pdf = exact_pdf.merge(
        estimates_pdf, "left", on=["seed", "partner"], suffixes=("", "_estimate")
    )
    matched_pdf = joined_pdf.dropna()
    unmatched_pdf = joined_pdf[joined_pdf["rank"].isna()]
    assert (
        estimates_pdf.groupby("seed")
        .size()
        .equals(exact_pdf.groupby("seed").size().clip(upper=12))
    )
    assert len(matched_pdf) == len(estimates_pdf)
    assert (
        0
        < (
            abs(matched_pdf.cooc - matched_pdf.cooc_estimate) / matched_pdf.seed_buyers
        ).max()
        <= 0.02
    )
    misranking_gap = (
        unmatched_pdf.groupby("seed").cooc.max()
        - matched_pdf.groupby("seed").cooc.min()
    )
    assert (
        misranking_gap / matched_pdf.groupby("seed").seed_buyers.first()
    ).max() <= 0.04

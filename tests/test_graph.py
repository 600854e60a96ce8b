"""Tests for random walks and connected components on the co-purchase graph."""

from __future__ import annotations

import random
from collections import defaultdict
from itertools import pairwise

import pytest

from rackrank.functions.literals import create_local_df
from rackrank.operators import graph
from rackrank.queries import retrieval, retrieval_sql
from rackrank.sources.scratch import materialize
from tests.helpers import (
    assert_rows_equal,
    get_executed_plan,
    collect_rows,
    session_settings,
    fetch_sql_rows,
)

# Evaluates to node 0. A literal would let the optimizer constant-fold the key and drop the join.
HUB_ID_EXPR = "id div 50000"


def test_random_walk_matches_hand_computed_scores(spark):
    partners_df = create_local_df(
        spark,
        [(1, 2, 3), (1, 3, 1), (2, 1, 3)],
        "seed bigint, partner bigint, cooc bigint",
    )
    seeds_df = create_local_df(
        spark, [(7, 1), (7, 99), (8, 99)], "customer_id bigint, seed bigint"
    )
    expected = [
        (7, 1, 2, 3 / 16 + 9 / 256),
        (7, 2, 1, 3 / 32),
        (7, 3, 3, 1 / 16 + 3 / 256),
    ]
    assert_rows_equal(graph.random_walk(seeds_df, partners_df), expected)


@pytest.mark.parametrize("folder", ["sample_dir", "awkward_dir"])
def test_random_walk_candidates_are_top_50_by_exact_score(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    expected = defaultdict(dict)
    actual = defaultdict(list)
    for customer, article, score in fetch_sql_rows(
        data_dir, retrieval_sql.RANDOM_WALK_SCORES
    ):
        expected[customer][article] = score
    for customer, rank, article, score in sorted(
        collect_rows(retrieval.random_walk_candidates(spark, data_dir))
    ):
        actual[customer].append(score)
        assert (rank, score) == (
            len(actual[customer]),
            pytest.approx(expected[customer][article]),
        )
    for customer, scores in expected.items():
        assert actual[customer] == pytest.approx(
            sorted(scores.values(), reverse=True)[:50]
        )


def test_connected_components_of_long_paths_cycles_and_stars(spark):
    cycle_nodes = random.Random(2).sample(range(1000, 1200), 200)
    components = [
        list(pairwise(range(-150, 150))),
        list(pairwise([*cycle_nodes, cycle_nodes[0]])),
        [(5000, leaf) for leaf in range(4000, 4100)],
        [(9000, 9001)],
    ]
    edges_df = create_local_df(
        spark,
        [(max(edge), min(edge)) for edges in components for edge in edges],
        "high long, low long",
    )
    component_nodes = [
        sorted({node for edge in edges for node in edge}) for edges in components
    ]
    assert_rows_equal(
        graph.connected_components(edges_df),
        [(node, root) for root, *rest in component_nodes for node in rest],
    )


@pytest.mark.parametrize(
    ("step", "ends"),
    [
        (graph._small_star, (HUB_ID_EXPR, "-id")),
        (graph._large_star, ("id", HUB_ID_EXPR)),
    ],
)
def test_skew_join_splits_hub_edges_across_tasks(spark, no_broadcasts, step, ends):
    edges_df = materialize(
        spark.range(1, 50_000, 1, 4).selectExpr(*ends).toDF("high", "low")
    )
    skew_settings = {
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
    }
    with session_settings(spark, skew_settings):
        plan = get_executed_plan(step(edges_df))
    assert "skew=true" in plan and "Window" not in plan


def test_random_walk_partition_count_scales_with_seed_count(spark):
    partners_df = create_local_df(
        spark, [(1, 2, 3), (2, 1, 3)], "seed bigint, partner bigint, cooc bigint"
    )
    seeds_df = (
        spark.range(90)
        .selectExpr("id AS customer_id", "1 + id % 2 AS seed")
        .repartition("customer_id")
    )
    with session_settings(spark, {"spark.rackrank.rowsPerTask": "1000"}):
        walks_df = graph.random_walk(seeds_df, partners_df)
        assert (walks_df.rdd.getNumPartitions(), walks_df.count()) == (9, 180)

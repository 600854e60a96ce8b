"""Random walks and connected components on the co-purchase graph."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_size,
    bit_xor,
    coalesce,
    col,
    collect_list,
    count,
    explode_outer,
    greatest,
    least,
    lit,
    struct,
    when,
    xxhash64,
)

from rackrank.operators.distribution import Lookup, repartition_for_fanout, union_all
from rackrank.operators.lists import top_k
from rackrank.operators.timeline import PAIR_KEY
from rackrank.sources.scratch import materialize_with_metrics

# Estimated fan-out per seed. Only used to size the partitions of a random walk.
ROWS_PER_SEED = 100


def random_walk(
    seeds: DataFrame,
    partners: DataFrame,
    steps: int = 3,
    decay: float = 0.5,
    k: int = 50,
) -> DataFrame:
    """Return the top `k` articles per customer, scored by a short random walk from the customer's seeds.

    The walk starts uniformly over the seeds, with transition probabilities proportional to `cooc`.
    `score` is the exact sum over all steps of `decay ** step` times the visit probability.
    Paths are aggregated after every step, so a customer has at most one row per article. If the
    graph is small enough to broadcast, the rows are shuffled only once.
    """
    adjacency_lists = partners.groupBy(col("seed").alias("article_id")).agg(
        collect_list(struct("partner", "cooc")).alias("edges"),
        F.sum("cooc").alias("all_cooc"),
    )
    graph = Lookup(adjacency_lists, extra_bytes=array_size("edges") * 32)
    initial_mass = 1 / count("*").over(Window.partitionBy("customer_id"))
    # Materialize the seeds, or Spark may reuse their upstream shuffle and coalesce its few rows into one partition.
    seeds, metrics = materialize_with_metrics(seeds, count=count("*"))
    walk = repartition_for_fanout(
        seeds, "customer_id", count=metrics["count"] * ROWS_PER_SEED
    ).select(
        "customer_id",
        col("seed").alias("article_id"),
        initial_mass.alias("mass"),
        lit(0.0).alias("score"),
    )
    retained_state = struct("article_id", lit(0.0).alias("mass"), "score")
    propagated_mass = col("mass") * decay * col("edge.cooc") / col("all_cooc")
    propagated_state = struct(
        col("edge.partner").alias("article_id"),
        propagated_mass.alias("mass"),
        propagated_mass.alias("score"),
    )
    for _ in range(steps):
        # Append a null sentinel edge to preserve the article's accumulated score.
        transitions = walk.join(graph.side, "article_id", "left").withColumn(
            "edge", explode_outer(array_append("edges", lit(None)))
        )
        next_states = transitions.select(
            "customer_id",
            when(col("edge").isNull(), retained_state)
            .otherwise(propagated_state)
            .alias("next"),
        )
        walk = (
            next_states.select("customer_id", "next.*")
            .groupBy(*PAIR_KEY)
            .agg(F.sum("mass").alias("mass"), F.sum("score").alias("score"))
        )
    return top_k(walk.filter(col("score") > 0), k=k)


def find_mutual_edges(partners: DataFrame, min_cooccurrences: int = 2) -> DataFrame:
    """Return (`high`, `low`) edges between mutual partners that share at least `min_cooccurrences` customers."""
    endpoints = greatest("seed", "partner").alias("high"), least(
        "seed", "partner"
    ).alias("low")
    edge_counts = (
        partners.filter(col("cooc") >= min_cooccurrences).groupBy(*endpoints).count()
    )
    return edge_counts.filter(col("count") == 2).drop("count")


def connected_components(links: DataFrame) -> DataFrame:
    """Reduce edges (`high` > `low`) to one per non-root node, pointing to its component's smallest node.

    Alternates the large-star and small-star steps of Kiveris et al., "Connected Components in
    MapReduce and Beyond" (2014). Paths shrink geometrically and the edge count never grows.
    Adjacency lists are never collected: only the minimum neighbour is computed and joined back as a `Lookup`.
    """
    previous_metrics = None
    while True:
        links, metrics = materialize_with_metrics(
            links, count=count("*"), digest=bit_xor(xxhash64("high", "low"))
        )
        if metrics == previous_metrics:
            return links
        previous_metrics = metrics
        links = _small_star(_large_star(links))


def _large_star(links: DataFrame) -> DataFrame:
    """Replace each edge's `low` endpoint with that node's minimum neighbour, if it is smaller."""
    return _with_min_neighbour(links, "low").select(
        "high", coalesce("smallest", "low").alias("low")
    )


def _small_star(links: DataFrame) -> DataFrame:
    """Connect each node and all its smaller neighbours to the smallest of them."""
    new_high = when(col("low") == col("smallest"), col("high")).otherwise(col("low"))
    return (
        _with_min_neighbour(links, "high")
        .select(new_high.alias("high"), col("smallest").alias("low"))
        .distinct()
    )


def _with_min_neighbour(links: DataFrame, endpoint_col: str) -> DataFrame:
    """Add the minimum neighbour of `endpoint_col` as `smallest`, or null if it has no smaller neighbour."""
    min_neighbours = (
        links.groupBy("high").agg(F.min("low")).toDF(endpoint_col, "smallest")
    )
    return links.join(Lookup(min_neighbours).side, endpoint_col, "left")


def article_families(
    purchases: DataFrame, partners: DataFrame, min_cooccurrences: int = 2
) -> DataFrame:
    """Assign each purchased article a `family_id`: the smallest id in its connected component of mutual edges."""
    components = connected_components(
        find_mutual_edges(partners, min_cooccurrences)
    ).toDF("article_id", "family_id")
    sizes = Lookup(
        components.groupBy("family_id").agg((count("*") + 1).alias("family_size"))
    )
    members = union_all(
        [
            components.join(sizes.side, "family_id"),
            sizes.rows.withColumn("article_id", col("family_id")),
        ]
    )
    return (
        purchases.select("article_id")
        .distinct()
        .join(members, "article_id", "left")
        .select(
            "article_id",
            coalesce("family_id", "article_id").alias("family_id"),
            coalesce("family_size", lit(1)).alias("family_size"),
        )
    )

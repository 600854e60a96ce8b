"""Verify candidate pairs by exact Jaccard similarity without enumerating every pair in a cluster.

Each set is first compared with one centre, the most typical set on the posting lists it probes. This
resolves a near-duplicate cluster of any size with one comparison per member. If a large group fails
to match its centre, as a second edition of a common text would, new centres are chosen from within
that group. Sets with the same centre and match status form a star.

The stars are then split into tiles of bounded size. Each set (the guest, or probe side) is compared
with the members (the hosts, or build side) of the tiles on the posting lists it probes, unless they
are already linked through a common centre or the whole star overlaps too little with it. This covers
every candidate pair, and each task emits only links that merge separate components.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Collection, Hashable, Iterable
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    max_by,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from rackrank.llm.jaccard.segments import Similarity, list_shingles
from rackrank.llm.tasks import text_udf_column
from rackrank.llm.workspace import CheckpointWorkspace
from rackrank.operators.distribution import Lookup, repartition_for_fanout, union_all

# Target weight of a tile, or of one salted bucket of its guests. A set's weight is its shingle count plus SET_WEIGHT.
TILE_WEIGHT = 200_000
SET_WEIGHT = 200
# Reassign centres only while each round shrinks the oversized unmatched groups by this fraction. Tiles verify the rest.
MIN_PROGRESS = 0.05
STAR_BYTES = 64
LINK = pa.struct({"guest": pa.int64(), "host": pa.int64(), "jaccard": pa.float64()})


def find_connecting_links(
    workspace: CheckpointWorkspace,
    sets: DataFrame,
    similarity: Similarity,
    tile_weight: int,
) -> DataFrame:
    """Return enough similar pairs (`high`, `low`, `jaccard`) to preserve the similarity graph's connected components.

    `sets` holds each node's `text`, `n_shingles`, `probes`, `entries` and `typical` score.
    """
    comparisons = _choose_centres(workspace, sets, similarity, tile_weight)
    centre_links = comparisons.filter(
        ~col("star.loose") & (col("node") != col("centre"))
    )
    stars = comparisons.groupBy("node", "n_shingles").agg(
        max_by("star", "round").alias("star")
    )
    hosts, guests = _plan_tile_comparisons(
        workspace, sets, stars, similarity, tile_weight
    )
    tile_links = _verify_visits(
        sets, partial(_verify_tile_pairs, similarity, False), tile_weight, hosts, guests
    )
    return _to_undirected(
        tile_links.union(centre_links.select("node", "centre", "jaccard"))
    )


def find_all_links(
    workspace: CheckpointWorkspace,
    sets: DataFrame,
    similarity: Similarity,
    tile_weight: int,
) -> DataFrame:
    """Return all similar pairs (`high`, `low`, `jaccard`), including those already connected transitively."""
    stars = workspace.store("centres", _assign_centres(workspace, sets)).withColumn(
        "star", _star_struct(lit(True))
    )
    hosts, guests = _plan_tile_comparisons(
        workspace, sets, stars, similarity, tile_weight
    )
    return _to_undirected(
        _verify_visits(
            sets,
            partial(_verify_tile_pairs, similarity, True),
            tile_weight,
            hosts,
            guests,
        )
    )


def _to_undirected(links: DataFrame) -> DataFrame:
    endpoints = greatest("guest", "host").alias("high"), least("guest", "host").alias(
        "low"
    )
    return links.select(*endpoints, "jaccard").distinct()


def _star_struct(is_unmatched: Column) -> Column:
    """Build a node's star key: its `centre` and a `loose` flag, true if it is not yet linked to that centre."""
    return struct(is_unmatched.alias("loose"), "centre")


def _choose_centres(
    workspace: CheckpointWorkspace,
    sets: DataFrame,
    similarity: Similarity,
    tile_weight: int,
) -> DataFrame:
    """Assign centres iteratively and return every node-centre comparison with its `round` and resulting `star`."""
    rounds = []
    previous_count = math.inf
    star = _star_struct(col("jaccard") < float(similarity.fraction))
    while True:
        comparisons = _compare_with_centres(
            workspace, sets, similarity, tile_weight
        ).withColumn("star", star)
        rounds.append(comparisons.withColumn("round", lit(len(rounds))))
        to_reassign = comparisons.join(
            _find_oversized_groups(
                comparisons.filter("star.loose"), "star", tile_weight
            ),
            "star",
            "left_semi",
        )
        remaining_count = to_reassign.count()
        if not 0 < remaining_count < (1 - MIN_PROGRESS) * previous_count:
            return union_all(rounds)
        sets = workspace.store("crowds", sets.join(to_reassign, "node", "left_semi"))
        previous_count = remaining_count


def _compare_with_centres(
    workspace: CheckpointWorkspace,
    sets: DataFrame,
    similarity: Similarity,
    tile_weight: int,
) -> DataFrame:
    """Assign each node a `centre`, which may be the node itself, and compute their `jaccard` similarity."""
    centres = workspace.store("centres", _assign_centres(workspace, sets))
    guests = centres.filter(col("node") != col("centre")).withColumnRenamed(
        "centre", "tile"
    )
    hosts = guests.select("tile", col("tile").alias("node")).distinct()
    scores = _verify_visits(
        sets,
        partial(_compute_centre_similarities, similarity),
        tile_weight,
        hosts,
        guests,
    )
    comparisons = centres.join(
        scores.select(col("guest").alias("node"), "jaccard"), "node", "left"
    )
    return workspace.store("compared", comparisons.fillna({"jaccard": 1.0}))


def _assign_centres(workspace: CheckpointWorkspace, sets: DataFrame) -> DataFrame:
    rank_key = struct("typical", "node").alias("standing")
    entries = sets.select(rank_key, explode("entries").alias("list"))
    top_entries = workspace.store(
        "leaders", entries.groupBy("list").agg(F.max("standing").alias("leader"))
    )
    probes = sets.select(
        "node", "n_shingles", rank_key, explode("probes").alias("list")
    )
    centre = F.max(greatest("leader", "standing"))["node"].alias("centre")
    return (
        probes.join(top_entries, "list", "left")
        .groupBy("node", "n_shingles")
        .agg(centre)
    )


def _plan_tile_comparisons(
    workspace: CheckpointWorkspace,
    sets: DataFrame,
    stars: DataFrame,
    similarity: Similarity,
    tile_weight: int,
) -> tuple[DataFrame, DataFrame]:
    """Split each `star` into tiles and return the hosts and guests of every probed tile."""
    tile = struct("star", _node_salt().alias("part")).alias("tile")
    tiles = stars.join(
        _find_oversized_groups(stars, "star", tile_weight), "star", "left"
    ).select("node", tile)
    tiled_sets = workspace.store("tiles", tiles.join(sets.drop("text"), "node"))
    guests = workspace.store(
        "visits",
        _find_probe_tiles(
            workspace, sets.select("node", "text"), tiled_sets, similarity
        ),
    )
    return tiled_sets.select("tile", "node").join(guests, "tile", "left_semi"), guests


def _find_probe_tiles(
    workspace: CheckpointWorkspace,
    texts: DataFrame,
    tiled_sets: DataFrame,
    similarity: Similarity,
) -> DataFrame:
    """Return the tiles each node must probe. Matches are symmetric, so a node probes only its own and earlier tiles.

    Probes are joined to whole stars first, then expanded to tiles only for the stars that survive pruning.
    """
    postings = workspace.store(
        "postings",
        tiled_sets.select("tile.*", explode("entries").alias("list")).distinct(),
    )
    probes = tiled_sets.select(
        "node", "n_shingles", col("tile").alias("own"), explode("probes").alias("list")
    )
    is_connected = (col("own.star") == col("star")) & ~col("star.loose")
    star_matches = probes.join(postings.select("list", "star").distinct(), "list")
    candidates = star_matches.filter((col("own.star") >= col("star")) & ~is_connected)
    unpruned = candidates.join(
        _find_prunable_stars(workspace, texts, tiled_sets, candidates, similarity),
        ["node", "star"],
        "left_anti",
    )
    tile_matches = unpruned.join(postings, ["list", "star"]).withColumn(
        "tile", struct("star", "part")
    )
    return (
        tile_matches.filter(col("own") >= col("tile"))
        .select("tile", "node", "n_shingles")
        .distinct()
    )


def _find_prunable_stars(
    workspace: CheckpointWorkspace,
    texts: DataFrame,
    tiled_sets: DataFrame,
    candidates: DataFrame,
    similarity: Similarity,
) -> DataFrame:
    """Return the (`node`, `star`) pairs where the node cannot match any member of a multi-tile star.

    A set's overlap with the union of a star's shingles is an upper bound on its overlap with any one member.
    """
    star_stats = F.min("n_shingles").alias("smallest"), F.max("tile.part").alias(
        "last_part"
    )
    large_stars = Lookup(
        tiled_sets.groupBy("tile.star").agg(*star_stats).filter(col("last_part") > 0),
        STAR_BYTES,
    )
    cross_star_candidates = candidates.filter(col("own.star") != col("star")).join(
        large_stars.side, "star"
    )
    pairs = workspace.store(
        "callers",
        cross_star_candidates.select(
            "node", "n_shingles", "star", "smallest"
        ).distinct(),
    )
    if pairs.isEmpty():
        return pairs
    shingles = text_udf_column(
        texts.sparkSession,
        partial(list_shingles, similarity),
        "array<long>",
        text=col("text"),
    )

    def explode_shingles(rows: DataFrame) -> DataFrame:
        return rows.join(texts, "node").select(
            *rows.columns, explode(shingles).alias("shingle")
        )

    probed_stars = Lookup(pairs.select("star").distinct(), STAR_BYTES)
    members = tiled_sets.select("node", "tile.star").join(probed_stars.side, "star")
    star_shingles = workspace.store(
        "pooled", explode_shingles(members).select("star", "shingle").distinct()
    )
    overlaps = (
        explode_shingles(pairs)
        .join(star_shingles, ["star", "shingle"], "left_semi")
        .groupBy(*pairs.columns)
        .count()
    )
    min_union_size = col("n_shingles") + col("smallest") - col("count")
    threshold = similarity.fraction
    return workspace.store(
        "unlike",
        overlaps.filter(
            col("count") * threshold.denominator < min_union_size * threshold.numerator
        ),
    )


def _find_oversized_groups(
    members: DataFrame, group_col: str, tile_weight: int
) -> DataFrame:
    """Return the groups that exceed `tile_weight`, with the number of `parts` to split each into."""
    num_parts = ceil(F.sum(col("n_shingles") + SET_WEIGHT) / tile_weight).alias("parts")
    return Lookup(
        members.groupBy(group_col).agg(num_parts).filter(col("parts") > 1), STAR_BYTES
    ).side


def _node_salt() -> Column:
    return pmod(xxhash64("node"), coalesce("parts", lit(1)))


def _verify_visits(
    sets: DataFrame,
    compare: Callable[[pa.Table], pa.Table],
    tile_weight: int,
    hosts: DataFrame,
    guests: DataFrame,
) -> DataFrame:
    """Salt each tile's guests into buckets, replicate its hosts to every bucket, and apply `compare` per bucket."""
    salt_counts = _find_oversized_groups(guests, "tile", tile_weight)
    all_salts = explode(sequence(lit(0), coalesce("parts", lit(1)) - 1)).alias("party")
    replicated_hosts = hosts.join(salt_counts, "tile", "left").select(
        "tile", "node", all_salts, lit(True).alias("hosts")
    )
    salted_guests = guests.join(salt_counts, "tile", "left").select(
        "tile", "node", _node_salt(), lit(False)
    )
    combined = replicated_hosts.union(salted_guests).join(
        sets.select("node", "text", "probes", "entries"), "node"
    )
    list_ids = (
        when(col("hosts"), col("entries")).otherwise(col("probes")).alias("lists")
    )
    members = combined.select(
        xxhash64("tile", "party").alias("meeting"), "node", "hosts", "text", list_ids
    )
    grouped = repartition_for_fanout(members, "meeting").groupBy("meeting")
    return grouped.applyInArrow(
        lambda rows: compare(rows), "guest long, host long, jaccard double"
    )


def _compute_centre_similarities(similarity: Similarity, members: pa.Table) -> pa.Table:
    """Compute each guest's Jaccard similarity to the single host, without applying the threshold."""
    nodes = members["node"].to_pylist()
    texts = members["text"].cast(pa.binary()).to_pylist()
    host_index = members["hosts"].to_pylist().index(True)
    host = nodes.pop(host_index)
    host_shingles = _build_shingles(texts.pop(host_index), similarity.shingle_words)
    scores = []
    for guest, text in zip(nodes, texts):
        shingles = _build_shingles(text, similarity.shingle_words)
        overlap = len(shingles & host_shingles)
        scores.append(
            (guest, host, overlap / (len(shingles) + len(host_shingles) - overlap))
        )
    return pa.Table.from_struct_array(pa.array(scores, LINK))


def _verify_tile_pairs(
    similarity: Similarity, every_pair: bool, members: pa.Table
) -> pa.Table:
    nodes = members["node"].to_numpy()
    is_host = members["hosts"].to_numpy()
    texts = members["text"].cast(pa.binary()).to_pylist()
    shingle_bitsets, sizes = _to_bitsets(
        _build_shingles(text, similarity.shingle_words) for text in texts
    )
    list_bitsets, _ = _to_bitsets(
        row.values.to_numpy().tolist() for row in members["lists"]
    )
    hosts = np.flatnonzero(is_host)
    components = nodes.copy()
    threshold = similarity.fraction
    links = []
    for guest in np.flatnonzero(~is_host):
        unlinked_hosts = hosts[components[hosts] != components[guest]]
        candidates = unlinked_hosts[
            (list_bitsets[unlinked_hosts] & list_bitsets[guest]).any(axis=1)
        ]
        overlaps = np.bitwise_count(
            shingle_bitsets[candidates] & shingle_bitsets[guest]
        ).sum(axis=1, dtype=np.int64)
        union_sizes = sizes[candidates] + sizes[guest] - overlaps
        is_similar = (
            overlaps * threshold.denominator >= union_sizes * threshold.numerator
        )
        for host, jaccard in zip(
            candidates[is_similar], overlaps[is_similar] / union_sizes[is_similar]
        ):
            if components[host] != components[guest]:
                links.append((nodes[guest], nodes[host], jaccard))
                if not every_pair:
                    components[components == components[host]] = components[guest]
    return pa.Table.from_struct_array(pa.array(links, LINK))


def _build_shingles(text: bytes, width: int) -> set[tuple[bytes, ...]]:
    words = text.lower().split()
    return set(zip(*(words[offset:] for offset in range(min(width, len(words))))))


def _to_bitsets(rows: Iterable[Collection[Hashable]]) -> tuple[np.ndarray, np.ndarray]:
    """Return each collection as a bitset over the elements that occur more than once, along with its full size."""
    element_ids: dict[Hashable, int] = {}
    encoded_rows = [
        np.array(
            [element_ids.setdefault(element, len(element_ids)) for element in row],
            np.int64,
        )
        for row in rows
    ]
    sizes = np.array([len(row) for row in encoded_rows])
    elements = np.concatenate(encoded_rows)
    is_repeated = np.bincount(elements) > 1
    keep_mask = is_repeated[elements]
    row = np.repeat(np.arange(len(sizes)), sizes)[keep_mask]
    column = (np.cumsum(is_repeated) - 1)[elements[keep_mask]]
    bitsets = np.zeros((len(sizes), is_repeated.sum() // 64 + 1), np.uint64)
    np.bitwise_or.at(
        bitsets, (row, column >> 6), np.uint64(1) << (column & 63).astype(np.uint64)
    )
    return bitsets, sizes

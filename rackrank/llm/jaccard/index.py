"""Build the inverted index of segments and plan each set's cheapest probes with full recall.

Based on Deng, Li, Wen and Feng, "An Efficient Partition Based Method for Exact Set Similarity Joins"
(2015). Each set allocates probe units to its segments. One unit finds the sets with an equal segment;
a second finds those whose segment differs by one shingle. Any set not found differs in that segment by
at least the units allocated. Allocating one more unit than the allowed number of differences therefore
finds every similar set under any allocation, so units are assigned to the shortest posting lists.

Posting lists are keyed by signature: the signature itself for sets that contain the segment, and its
bitwise complement for sets that contain it after one deletion.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    avg,
    bitwise_not,
    coalesce,
    col,
    collect_list,
    explode,
    expr,
    first,
    flatten,
    greatest,
    inline,
    lit,
    log1p,
    posexplode,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from rackrank.llm.arrays import from_binary
from rackrank.llm.frames import DOC_KEY
from rackrank.llm.jaccard.segments import (
    SEGMENT_SCHEMA,
    SLOTS,
    Similarity,
    list_segments,
)
from rackrank.llm.repeats import find_duplicate_keys
from rackrank.llm.tasks import map_texts
from rackrank.llm.workspace import CheckpointWorkspace
from rackrank.operators.distribution import union_all

SETS_PER_CHUNK = 256


def find_candidate_sets(profiles: DataFrame, similarity: Similarity) -> DataFrame:
    """Return `node`, `DOC_KEY`, `n_shingles` and `slots` for distinct sets that may have a match in those bands.

    Most sets can allocate all their units to segments that no other set has. They cannot match, so
    their one-deletion neighbourhoods, the bulk of a full index, are never built.
    """
    sets = profiles.groupBy("digest").agg(
        F.min("node").alias("node"), first("signatures").alias("signatures")
    )
    bands = sets.select("node", posexplode("signatures").alias("slot", "signatures"))
    total_shingles = profiles.agg(F.sum("n_shingles")).first()[0] or 0
    estimated_signatures = int(SLOTS * total_shingles * (1 / similarity.fraction - 1))
    shared_signatures = find_duplicate_keys(
        bands, ["node", "slot"], _signatures_by_holder, estimated_signatures
    )
    counts = (
        shared_signatures.groupBy("holder")
        .count()
        .select(_node_from_holder(), _slot(), "count")
    )
    candidates = counts.join(profiles, "node").filter(
        col("count") >= col("min_equal")[col("slot")]
    )
    return candidates.groupBy("node", *DOC_KEY, "n_shingles").agg(
        collect_list("slot").alias("slots")
    )


def plan_probes(
    workspace: CheckpointWorkspace, sets: DataFrame, similarity: Similarity
) -> DataFrame:
    """Return the `probes`, index `entries` and `typical` score of each `node` with a posting list to probe.

    Every set that is similar to a node has one of the node's probes among its own entries.
    """
    segments = map_texts(
        sets.select("node", "slots", "text"),
        partial(list_segments, similarity),
        SEGMENT_SCHEMA,
    )
    segment_counts = workspace.store(
        "contents", segments.groupBy("signature", "shingles").count()
    )
    costs = workspace.store("costs", _posting_list_lengths(segment_counts))
    bands = (
        segments.join(costs, "signature")
        .groupBy("holder", "spare")
        .agg(
            collect_list(struct("signature", "equal", "near", "deletions")).alias(
                "shared"
            ),
            F.sum(log1p("equal") / col("spare")).alias("typical"),
        )
    )
    entries = transform(
        "shared",
        lambda segment: array_append(
            transform(segment["deletions"], _invert_signature), segment["signature"]
        ),
    )
    plans = bands.select(
        _node_from_holder(),
        "typical",
        _select_cheapest_probes().alias("probes"),
        flatten(entries).alias("entries"),
    )
    node_plans = plans.groupBy("node").agg(
        avg("typical").alias("typical"),
        *(flatten(collect_list(name)).alias(name) for name in ("probes", "entries")),
    )
    return node_plans.filter(size("probes") > 0)


def _posting_list_lengths(segment_counts: DataFrame) -> DataFrame:
    """Per shared signature, count other sets with an `equal` or `near` segment and list the `deletions` that exist."""
    deletions = segment_counts.select(
        "signature", "count", explode("shingles").alias("shingle")
    ).select(
        "signature",
        "count",
        col("signature").bitwiseXOR(col("shingle")).alias("deletion"),
    )
    neighbours = deletions.join(
        segment_counts.select("signature", "count").toDF("deletion", "smaller"),
        "deletion",
    )

    def build_near_match(
        signature_col: str, count_col: str, deletion: Column
    ) -> Column:
        return struct(
            col(signature_col).alias("signature"),
            col(count_col).alias("near"),
            deletion.alias("deletion"),
        )

    near_matches = array(
        build_near_match("signature", "smaller", col("deletion")),
        build_near_match("deletion", "count", lit(None)),
    )
    exact_matches = segment_counts.filter(col("count") > 1).select(
        "signature", (col("count") - 1).alias("equal")
    )
    return (
        union_all([exact_matches, neighbours.select(inline(near_matches))])
        .groupBy("signature")
        .agg(
            *(coalesce(F.sum(name), lit(0)).alias(name) for name in ("equal", "near")),
            collect_list("deletion").alias("deletions"),
        )
    )


def _select_cheapest_probes() -> Column:
    """Return the posting lists to probe after skipping the `spare` most expensive units of the `shared` segments."""

    def build_unit(
        cost: Column,
        signature: Column,
        level: int,
        match_count: Column,
        posting_keys: Column,
    ) -> Column:
        fields = (
            cost.alias("cost"),
            signature.alias("signature"),
            lit(level).alias("level"),
        )
        return struct(
            *fields,
            when(match_count > 0, posting_keys).otherwise(array()).alias("lists"),
        )

    def build_segment_units(segment: Column) -> Column:
        signature = segment["signature"]
        equal_count = segment["equal"]
        near_count = segment["near"]
        # The second unit requires the first, so its cost must be at least as high.
        return array(
            build_unit(equal_count, signature, 1, equal_count, array(signature)),
            build_unit(
                greatest(equal_count, near_count),
                signature,
                2,
                near_count,
                array_append(segment["deletions"], _invert_signature(signature)),
            ),
        )

    units_by_cost = sort_array(flatten(transform("shared", build_segment_units)))
    num_units = greatest(2 * size("shared") - col("spare"), lit(0)).cast("int")
    return flatten(F.slice(units_by_cost, 1, num_units)["lists"])


def _invert_signature(signature: Column) -> Column:
    return bitwise_not(signature)


def _node_from_holder() -> Column:
    return expr(f"holder div {SLOTS}").alias("node")


def _slot() -> Column:
    return (col("holder") % SLOTS).cast("int").alias("slot")


def _signatures_by_holder(
    batch: pa.RecordBatch,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    for start in range(0, len(batch), SETS_PER_CHUNK):
        bands = batch[start : start + SETS_PER_CHUNK]
        signatures, offsets = from_binary(bands["signatures"], np.uint64)
        yield signatures, np.repeat(
            bands["node"].to_numpy() * SLOTS + bands["slot"].to_numpy(),
            np.diff(offsets),
        )

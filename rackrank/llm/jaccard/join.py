"""Group near-duplicate documents: build profiles, index them, verify candidates and find connected components."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    inline,
    least,
    monotonically_increasing_id,
    row_number,
    struct,
    unhex,
    when,
)

from rackrank.llm.frames import (
    DOC_KEY,
    document_key,
    filter_by_key,
    select_keyed_texts,
    named,
    unique_column_name,
)
from rackrank.llm.jaccard.index import plan_probes, find_candidate_sets
from rackrank.llm.jaccard.segments import PROFILE_SCHEMA, Similarity, profile_sets
from rackrank.llm.jaccard.verification import (
    TILE_WEIGHT,
    find_connecting_links,
    find_all_links,
)
from rackrank.llm.tasks import text_udf_column
from rackrank.llm.workspace import CheckpointWorkspace, materialize_result
from rackrank.operators.graph import connected_components


def near_duplicate_groups(
    docs: DataFrame,
    similarity: Similarity = Similarity(),
    tile_weight: int = TILE_WEIGHT,
) -> DataFrame:
    """Return `doc_id`, `n_shingles`, `component_id`, `component_size` and `set_id` for every row.

    Text is split into words on ASCII whitespace, with A to Z lowercased. A text shorter than the
    shingle size forms a single shingle. Similar rows are linked into connected components, each
    identified by its smallest `doc_id`. There are no false negatives, the threshold is inclusive,
    and `tile_weight` only affects task size. Identical sets are deduplicated by a 128-bit digest
    before the join; `set_id` is the smallest `doc_id` among them.

    A null text or one without words has no shingles and matches nothing. Repeated rows count as ordinary
    duplicates. `component_id` is null only if all ids in the component are null. Other columns are ignored.
    """
    members = _compute_memberships(docs, similarity, tile_weight)
    return members.select(
        "doc_id", "n_shingles", "component_id", "component_size", "set_id"
    )


def similar_sets(
    docs: DataFrame,
    similarity: Similarity = Similarity(),
    tile_weight: int = TILE_WEIGHT,
) -> DataFrame:
    """Return similar pairs of distinct sets: `set_a` and `set_b`, smaller id first, and their `jaccard` similarity.

    Sets are identified by the `set_id` of `near_duplicate_groups`, so exact duplicates add no rows, but
    near-duplicates do. If only the groups are needed, that function finds them without generating these pairs.
    """
    with CheckpointWorkspace(docs.sparkSession, "jaccard-join") as workspace:
        profiles, sets = _build_index(workspace, docs, similarity)
        links = workspace.store(
            "links", find_all_links(workspace, sets, similarity, tile_weight)
        )
        set_ids = workspace.store(
            "names", _deduplicate_sets(profiles).select("node", "set_id")
        )
        for endpoint in ("high", "low"):
            links = links.join(set_ids.toDF(endpoint, f"{endpoint}_id"), endpoint)
        pair_cols = least("high_id", "low_id").alias("set_a"), greatest(
            "high_id", "low_id"
        ).alias("set_b")
        return materialize_result("similar-sets", links.select(*pair_cols, "jaccard"))


def drop_near_duplicates(
    docs: DataFrame, similarity: Similarity = Similarity()
) -> DataFrame:
    """Keep the row with the smallest id, unchanged, from each component of `near_duplicate_groups`.

    Null ids sort last. Ties are broken by a hash of the text, then by the other columns.
    """
    duplicates = _compute_memberships(docs, similarity, TILE_WEIGHT).filter(
        col("component_size") > 1
    )
    representatives = filter_by_key(
        docs, duplicates.filter(struct(*DOC_KEY) == col("leader")), keep=True
    )
    tiebreaker = struct(
        *(named(name) for name in docs.columns if name.lower() != "text")
    ).cast("string")
    rank_col = unique_column_name(docs, "copy")
    key_window = Window.partitionBy(*document_key().values()).orderBy(tiebreaker)
    ranked = representatives.withColumn(rank_col, row_number().over(key_window))
    return filter_by_key(docs, duplicates, keep=False).union(
        ranked.filter(col(rank_col) == 1).drop(rank_col)
    )


def _compute_memberships(
    docs: DataFrame, similarity: Similarity, tile_weight: int
) -> DataFrame:
    with CheckpointWorkspace(docs.sparkSession, "jaccard-join") as workspace:
        profiles, sets = _build_index(workspace, docs, similarity)
        links = workspace.store(
            "links",
            find_connecting_links(workspace, sets, similarity, tile_weight).drop(
                "jaccard"
            ),
        )
        return materialize_result(
            "near-duplicates",
            _label_components(
                workspace, profiles, connected_components(links).toDF("node", "root")
            ),
        )


def _build_index(
    workspace: CheckpointWorkspace, docs: DataFrame, similarity: Similarity
) -> tuple[DataFrame, DataFrame]:
    """Return every row's profile, and the distinct candidate sets with their text, probes and index entries."""
    profiles = workspace.store("profiles", _build_profiles(docs, similarity))
    candidates = workspace.store("possible", find_candidate_sets(profiles, similarity))
    texts = (
        select_keyed_texts(filter_by_key(docs, candidates, keep=True))
        .dropDuplicates(DOC_KEY)
        .join(candidates, DOC_KEY)
    )
    texts = workspace.store(
        "texts", texts.select("node", "n_shingles", "slots", "text")
    )
    return profiles, workspace.store(
        "sets",
        plan_probes(workspace, texts, similarity).join(texts.drop("slots"), "node"),
    )


def _build_profiles(docs: DataFrame, similarity: Similarity) -> DataFrame:
    """Profile each row and assign it a node id. Empty sets get a unique digest so that they never match."""
    profile = text_udf_column(
        docs.sparkSession,
        partial(profile_sets, similarity),
        PROFILE_SCHEMA,
        text=col("text"),
    )
    profiles = select_keyed_texts(docs).select(
        *DOC_KEY, "doc_id", inline(array(profile))
    )
    digest = when(col("n_shingles") > 0, col("digest")).otherwise(unhex(F.hex("node")))
    return profiles.withColumn("node", monotonically_increasing_id()).withColumn(
        "digest", digest
    )


def _deduplicate_sets(profiles: DataFrame) -> DataFrame:
    return profiles.groupBy("digest").agg(
        F.min("node").alias("node"), F.min("doc_id").alias("set_id")
    )


def _label_components(
    workspace: CheckpointWorkspace, profiles: DataFrame, roots: DataFrame
) -> DataFrame:
    """Label each row with its component. Join inputs are materialized so that AQE can split skewed partitions."""
    sets = _deduplicate_sets(profiles).join(roots, "node", "left")
    set_roots = workspace.store(
        "roots", sets.select("digest", "set_id", coalesce("root", "node").alias("root"))
    )
    members = workspace.store(
        "members",
        profiles.select(*DOC_KEY, "doc_id", "n_shingles", "digest").join(
            set_roots, "digest"
        ),
    )
    components = members.groupBy("root").agg(
        F.min("doc_id").alias("component_id"),
        count("*").alias("component_size"),
        F.min(struct(*DOC_KEY)).alias("leader"),
    )
    return members.join(workspace.store("components", components), "root").drop(
        "root", "digest"
    )

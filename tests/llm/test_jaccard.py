"""Tests for the Jaccard similarity join against a brute-force all-pairs reference."""

from __future__ import annotations

import math
from collections import Counter
from itertools import combinations
from random import Random

import pytest

from rackrank.llm.jaccard import (
    Similarity,
    drop_near_duplicates,
    near_duplicate_groups,
    similar_sets,
    verification,
)
from rackrank.llm.jaccard.segments import SLOTS, bands_of
from tests.llm import plain
from tests.llm.corpora import (
    apply_random_edits,
    frame,
    preserves_conflicting_columns,
    generate_text,
    add_conflicting_columns,
)


@pytest.mark.parametrize("threshold", [0.5, 0.8, 0.85, 0.95])
def test_compatible_set_sizes_share_a_band_with_enough_units(threshold):
    similarity = Similarity(threshold=threshold)
    for small_size in range(1, 250):
        max_differences = math.floor(small_size / similarity.fraction) - small_size
        for large_size in (
            range(small_size, small_size + max_differences + 1)
            if max_differences
            else ()
        ):
            small_bands, large_bands = (
                {
                    band[:2]
                    for band in bands_of(size, similarity)
                    if max_differences < band.units <= band.segments
                }
                for size in (small_size, large_size)
            )
            assert (
                small_bands & large_bands
                and len(bands_of(large_size, similarity)) <= SLOTS
            )


@pytest.mark.parametrize(
    ("width", "percent", "tile_weight"), [(4, 85, 200_000), (5, 80, 2000), (1, 60, 900)]
)
def test_components_match_all_pairs_reference(
    spark, no_broadcasts, width, percent, tile_weight
):
    rng = Random(width)
    texts = [None, "", " \n", "One", "oNE", "É", "é", "a b", "a  B\n", "b a"]
    for seed, size in enumerate([3, 6, 9, 14, 25, 40, 60, 90, 140, 400] * 2):
        variants = [generate_text(seed, size)]
        for _ in range(14):
            variants.append(
                apply_random_edits(
                    rng.choice(variants), rng, rng.randint(0, 2 + size // (7 * width))
                )
            )
        texts += variants
    texts += [
        apply_random_edits(generate_text(50, 100), rng, rng.randint(0, 12 // width))
        for _ in range(150)
    ]
    texts += [
        generate_text(60, 40_000),
        apply_random_edits(generate_text(60, 40_000), rng, 200),
        f"{generate_text(61, 200)} {generate_text(50, 100)}",
    ]
    docs = list(zip(rng.sample(range(-500, 500), len(texts)), texts))
    similarity = Similarity(width, percent / 100)
    rows = near_duplicate_groups(
        frame(spark, docs).repartition(3), similarity, tile_weight
    ).collect()
    assert {row.doc_id: row[1:3] for row in rows} == plain.components(
        docs, width, percent
    )
    component_sizes = Counter(row.component_id for row in rows)
    assert all(row.component_size == component_sizes[row.component_id] for row in rows)


def test_index_finds_all_similar_pairs_of_distinct_sets(spark):
    rng = Random(9)
    texts = [
        apply_random_edits(generate_text(size, size), rng, rng.randint(0, 5))
        for size in range(20, 140, 7)
        for _ in range(25)
    ]
    min_id_by_set = {
        frozenset(plain.shingles(text, 2)): doc_id
        for doc_id, text in reversed(list(enumerate(texts)))
    }
    all_pairs = [
        (*sorted((min_id_by_set[a], min_id_by_set[b])), len(a & b) / len(a | b))
        for a, b in combinations(min_id_by_set, 2)
    ]
    actual_pairs = similar_sets(
        frame(spark, enumerate(texts)), Similarity(2, 0.8), tile_weight=2000
    ).collect()
    assert sorted(actual_pairs) == sorted(pair for pair in all_pairs if pair[2] >= 0.8)


@pytest.fixture
def guests(monkeypatch) -> list[int]:
    """Record the number of sets sent for comparison in each verification step."""
    original_verify = verification._verify_visits
    counts = []

    def verify_spy(*args):
        counts.append(args[-1].count())
        return original_verify(*args)

    monkeypatch.setattr(verification, "_verify_visits", verify_spy)
    return counts


def test_large_near_duplicate_group_needs_about_one_comparison_per_document(
    spark, guests
):
    rng, text = Random(1), generate_text(1, 200)
    docs_df = frame(
        spark,
        [
            (doc_id, apply_random_edits(f"{text} {doc_id}", rng, 1))
            for doc_id in range(1500)
        ],
    )
    assert near_duplicate_groups(docs_df).select(
        "component_id", "component_size"
    ).distinct().collect() == [(0, 1500)]
    assert guests == [1499, 0]


def test_large_groups_with_overlap_below_threshold_get_separate_pivots(spark, guests):
    rng = Random(2)
    base_texts = [
        f"{generate_text(1, 300)} {generate_text(seed, 42)}" for seed in (2, 3, 4)
    ]
    texts = [
        apply_random_edits(f"{base_texts[doc_id % 3]} {doc_id}", rng, 1)
        for doc_id in range(900)
    ]
    groups_df = near_duplicate_groups(
        frame(spark, enumerate(texts)), tile_weight=10_000
    )
    assert sorted(
        groups_df.select("component_id", "component_size").distinct().collect()
    ) == [(n, 300) for n in range(3)]
    assert sum(guests) <= 2 * len(texts)


def test_single_bridge_document_merges_two_large_components(spark):
    prefix = generate_text(1, 300)
    suffixes = [generate_text(2, 42), generate_text(3, 42)]
    rng = Random(3)
    texts = [
        apply_random_edits(f"{prefix} {suffixes[doc_id % 2]} {doc_id}", rng, 1)
        for doc_id in range(200)
    ]
    docs = list(enumerate([*texts, " ".join([prefix, *suffixes])]))
    assert (
        len({component for _, component in plain.components(docs[:-1], 5, 80).values()})
        == 2
    )
    groups_df = near_duplicate_groups(frame(spark, docs), tile_weight=5000)
    assert groups_df.select("component_id", "component_size").distinct().collect() == [
        (0, 201)
    ]


def test_pivot_search_terminates_when_no_edges_are_found(spark, guests):
    texts = [
        f"{generate_text(1, 300)} {generate_text(doc_id + 2, 40)}"
        for doc_id in range(60)
    ]
    groups_df = near_duplicate_groups(frame(spark, enumerate(texts)), tile_weight=3000)
    assert (
        groups_df.filter("component_id = doc_id").count() == len(texts)
        and len(guests) == 3
    )


def test_handles_threshold_boundary_nulls_and_duplicate_rows(spark):
    def make_range_text(start, end):
        return " ".join(map(str, range(start, end)))

    docs = [
        (1, make_range_text(0, 17)),
        (2, make_range_text(0, 20)),
        (3, make_range_text(100, 116)),
        (4, make_range_text(100, 119)),
    ]
    docs += [
        (None, make_range_text(0, 17)),
        (None, "alone"),
        (5, "twice"),
        (5, "twice"),
        (5, "other"),
        (6, None),
        (7, None),
    ]
    rows = near_duplicate_groups(
        add_conflicting_columns(frame(spark, docs), "n_shingles"), Similarity(1, 0.85)
    ).collect()
    expected = [
        (1, 17, 1, 3),
        (2, 20, 1, 3),
        (3, 16, 3, 1),
        (4, 19, 4, 1),
        (None, 17, 1, 3),
        (None, 1, None, 1),
    ]
    expected += [(5, 1, 5, 2), (5, 1, 5, 2), (5, 1, 5, 1), (6, 0, 6, 1), (7, 0, 7, 1)]
    assert Counter(row[:4] for row in rows) == Counter(expected)


def test_deduplication_keeps_one_unmodified_row_per_group(spark):
    text = generate_text(1, 100)
    other_text = generate_text(2, 100)
    docs = [
        (None, text),
        (4, f"{text} More."),
        (4, f"{text} More."),
        (9, text.upper().lower()),
        (9, other_text),
        (3, None),
    ]
    rows = drop_near_duplicates(add_conflicting_columns(frame(spark, docs))).collect()
    assert sorted(row[:2] for row in rows) == [
        (3, None),
        (4, f"{text} More."),
        (9, other_text),
    ] and preserves_conflicting_columns(rows)

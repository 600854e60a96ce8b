"""Tests for local alignment and the detection of edited copies of benchmark items."""

from __future__ import annotations

from collections import Counter

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from rackrank.llm.alignment import align, score_upper_bound
from rackrank.llm.decontamination import decontaminate, find_leaks
from tests.llm import plain
from tests.llm.corpora import (
    frame,
    preserves_conflicting_columns,
    generate_text,
    add_conflicting_columns,
)

BENCHMARK_ITEM = generate_text(1000, 30)
SEQUENCES = st.lists(st.integers(0, 3), max_size=25)


def benchmark(spark, items):
    return frame(spark, items, "item_id")


def replace_every_nth_word(text, n):
    return " ".join(
        "other" if i % n == n - 1 else word for i, word in enumerate(text.split())
    )


@given(SEQUENCES, SEQUENCES)
@settings(deadline=None)
def test_alignment_score_matches_reference_and_span_reproduces_score(item, passage):
    alignment = align(np.array(item), np.array(passage))
    assert (alignment.score if alignment else 0) == plain.alignment_score(item, passage)
    assert (
        not alignment
        or plain.alignment_score(item, passage[alignment.start : alignment.end])
        == alignment.score
    )


@given(
    st.lists(st.integers(0, 5), max_size=25), st.lists(st.integers(0, 9), max_size=40)
)
@settings(deadline=None, max_examples=500)
def test_alignment_score_never_exceeds_upper_bound(item, passage):
    upper_bound = score_upper_bound(
        np.array(item, np.uint64), np.array(passage, np.uint64)
    )
    assert (
        plain.alignment_score(item, passage)
        <= upper_bound
        <= 2 * sum(word in item for word in passage) + 1
    )


def test_detects_edited_copies_and_ignores_incidental_overlaps(spark):
    words = BENCHMARK_ITEM.split()
    long_item = generate_text(1001, 300)
    contaminated_texts = {
        1: BENCHMARK_ITEM,
        2: "“" + ",\n".join(words).upper() + "”",
        3: replace_every_nth_word(BENCHMARK_ITEM, 4),
        4: " ".join([*words[:10], "as", "they", "say", *words[10:20], *words[22:]]),
        5: " ".join(long_item.split()[100:120]),
    }
    clean_texts = {
        6: " ".join(words[:8]),
        7: " ".join(reversed(words)),
        8: replace_every_nth_word(BENCHMARK_ITEM, 2),
        9: "",
    }
    docs = [
        (doc_id, f"{generate_text(doc_id, 50)} {text} {generate_text(-doc_id, 9)}")
        for doc_id, text in (contaminated_texts | clean_texts).items()
    ]
    docs.append(
        (
            10,
            f"{generate_text(10, 100_000)} {BENCHMARK_ITEM} {generate_text(11, 500)} {BENCHMARK_ITEM}",
        )
    )
    rows = find_leaks(
        frame(spark, docs), benchmark(spark, [(70, BENCHMARK_ITEM), (71, long_item)])
    ).collect()
    assert sorted(
        (row.doc_id, row.item_id, row.score, row.start, row.end) for row in rows
    ) == [
        (1, 70, 60, 50, 80),
        (2, 70, 60, 50, 80),
        (3, 70, 39, 50, 80),
        (4, 70, 51, 50, 81),
        (5, 71, 40, 50, 70),
        (10, 70, 60, 100_000, 100_030),
    ]


def test_detects_frequently_copied_items(spark, no_broadcasts):
    passages = [
        BENCHMARK_ITEM,
        replace_every_nth_word(generate_text(1002, 30), 4),
        " ".join(BENCHMARK_ITEM.split()[:4]),
    ]
    docs_df = frame(
        spark,
        [
            (n, f"{generate_text(n, 5)} {passages[n % 3]} {generate_text(n + 5000, 5)}")
            for n in range(600)
        ],
    )
    leaks = find_leaks(
        docs_df, benchmark(spark, [(0, BENCHMARK_ITEM), (1, generate_text(1002, 30))])
    ).collect()
    assert sorted(row[:2] for row in leaks) == [
        (n, n % 3) for n in range(600) if n % 3 < 2
    ]


def test_detects_many_copies_with_distinct_substitutions(spark, no_broadcasts):
    def make_edited_copy(n, positions):
        return " ".join(
            f"x{n}y{i}" if i in positions else word
            for i, word in enumerate(BENCHMARK_ITEM.split())
        )

    # These synthetic edits leave seven seeds, one seed, and a common phrase that is not a leak, respectively.
    edit_positions = [range(3, 30, 4), range(3, 30, 3), range(3, 30)]
    docs_df = frame(
        spark,
        [
            (
                n,
                f"{generate_text(n, 5)} {make_edited_copy(n, edit_positions[n % 3])} {generate_text(n + 5000, 5)}",
            )
            for n in range(900)
        ],
    )
    benchmark_df = benchmark(spark, [(0, BENCHMARK_ITEM)])
    leaks = sorted(
        (row.doc_id, row.score, row.start, row.end)
        for row in find_leaks(docs_df, benchmark_df).collect()
    )
    assert leaks == [(n, (39, 33)[n % 3], 5, 35) for n in range(900) if n % 3 < 2]
    assert sorted(
        row.doc_id for row in decontaminate(docs_df, benchmark_df).collect()
    ) == list(range(2, 900, 3))


def test_handles_nulls_duplicates_conflicting_columns_and_empty_benchmark(spark):
    docs_df = add_conflicting_columns(
        frame(
            spark,
            [
                (None, BENCHMARK_ITEM),
                (1, BENCHMARK_ITEM),
                (1, BENCHMARK_ITEM),
                (1, "Clean."),
                (2, None),
                (2, None),
            ],
        ),
        "item",
    )
    benchmark_df = add_conflicting_columns(
        benchmark(
            spark,
            [
                (None, BENCHMARK_ITEM),
                (None, BENCHMARK_ITEM),
                (5, None),
                (6, ""),
                (7, "Clean"),
            ],
        ),
        "item",
    )
    assert Counter(row[:2] for row in find_leaks(docs_df, benchmark_df).collect()) == {
        (None, None): 1,
        (1, None): 1,
    }
    rows = decontaminate(docs_df, benchmark_df).collect()
    assert sorted(row[:2] for row in rows) == [
        (1, "Clean."),
        (2, None),
        (2, None),
    ] and preserves_conflicting_columns(rows)
    assert decontaminate(docs_df, benchmark(spark, [])).count() == 6

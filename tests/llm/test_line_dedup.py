"""Tests for deduplicating sliding windows of lines."""

from __future__ import annotations

from collections import Counter
from random import Random

from rackrank.llm.line_dedup import remove_repeated_lines
from tests.llm import plain
from tests.llm.corpora import (
    frame,
    preserves_conflicting_columns,
    uses_python_udf,
    add_conflicting_columns,
)


def test_removes_duplicate_windows_and_preserves_other_lines(spark):
    texts = [
        "a\nb\nc\nd",
        "x\n\n a\r\n\nb\nc\nd\n\ny ",
        "a\nb\nq\nc\nd",
        "p\np\np\np",
        "a\nb",
        "ab\nc\nd",
    ]
    deduplicated_df = remove_repeated_lines(frame(spark, enumerate(texts)))
    assert sorted(deduplicated_df.collect()) == [
        (0, texts[0], 4, 0),
        (1, "x\n\n\ny ", 6, 4),
        (2, texts[2], 5, 0),
        (3, "p", 4, 3),
        (4, texts[4], 2, 0),
        (5, texts[5], 3, 0),
    ]
    assert not uses_python_udf(deduplicated_df)


def test_matches_reference_on_skewed_windows_and_long_text(spark):
    rng = Random(5)
    texts = {
        doc_id: "\n".join(rng.choices("abcdef ", k=rng.randrange(12)))
        for doc_id in range(-50, 150)
    }
    texts |= {doc_id: f"menu\nof\nsite\n{doc_id}" for doc_id in range(200, 300)}
    texts[170] = "\n".join(str(rng.randrange(50)) for _ in range(100_000))
    rows = remove_repeated_lines(frame(spark, texts.items()).repartition(3)).collect()
    expected = plain.remove_duplicate_ngrams(
        {doc_id: plain.content_lines(text) for doc_id, text in texts.items()}, 3
    )
    assert {row.doc_id: plain.content_lines(row.text) for row in rows} == expected


def test_handles_nulls_duplicates_ties_conflicting_columns_and_empty_input(spark):
    docs = [
        (None, "a\nb\nc"),
        (1, "a\nb\nc"),
        (1, "a\nb\nc"),
        (2, None),
        (3, "x\ny\nz"),
        (3, "x\ny\nz "),
    ]
    rows = remove_repeated_lines(
        add_conflicting_columns(frame(spark, docs), "N_LINES")
    ).collect()
    expected = [(None, 3, 3), (1, 3, 0), (1, 3, 0), (2, 0, 0), (3, 3, 0), (3, 3, 3)]
    assert Counter(
        (row.doc_id, row.n_lines, row.n_removed_lines) for row in rows
    ) == Counter(expected)
    assert preserves_conflicting_columns(rows)
    assert remove_repeated_lines(frame(spark, [])).collect() == []

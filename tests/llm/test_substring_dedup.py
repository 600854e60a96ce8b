"""Tests for the FM-index and the substring deduplication built on it."""

from __future__ import annotations

from collections import Counter
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from rackrank.llm import repeats
from rackrank.llm.arrays import from_binary
from rackrank.llm.fm_index import SEPARATOR, FMIndex, WaveletTree
from rackrank.llm.substring_dedup import remove_repeated_passages
from tests.llm import plain
from tests.llm.corpora import (
    apply_random_edits,
    frame,
    preserves_conflicting_columns,
    generate_text,
    add_conflicting_columns,
)


@given(st.lists(st.integers(0, 20), min_size=1, max_size=200))
@settings(deadline=None, max_examples=40)
def test_wavelet_tree_ranks_match_linear_scan(symbols):
    rows = np.arange(len(symbols) + 1)
    target_symbol = symbols[0]
    sorted_positions = WaveletTree(np.array(symbols)).sorted_place(
        np.full(len(rows), target_symbol), rows
    )
    assert sorted_positions.tolist() == [
        sum(s < target_symbol for s in symbols) + symbols[:row].count(target_symbol)
        for row in rows
    ]


@given(
    st.lists(
        st.lists(st.integers(1, 3), min_size=1, max_size=30), min_size=1, max_size=6
    ),
    st.integers(1, 7),
)
@settings(deadline=None)
def test_matching_statistics_equal_brute_force_search_of_earlier_text(passages, depth):
    text = bytes(symbol for passage in passages for symbol in (*passage, SEPARATOR))
    suffixes = [
        text[start : text.index(SEPARATOR, start)][:depth] for start in range(len(text))
    ]
    expected = [
        sum(text.find(suffix[: n + 1]) < start for n in range(len(suffix)))
        for start, suffix in enumerate(suffixes)
    ]
    symbols = np.array(list(text))
    assert FMIndex(symbols, depth).matching_statistics(symbols).tolist() == expected


@pytest.mark.parametrize(
    ("window", "shard_words"), [(20, 400_000), (20, 300), (3, 4000)]
)
def test_matches_reference_on_skewed_passages_duplicates_and_long_text(
    spark, window, shard_words
):
    rng = Random(window)
    shared_passage = generate_text(0, 60)
    texts = {
        doc_id: f"{generate_text(doc_id, rng.randrange(300))}\n{shared_passage} {doc_id}"
        for doc_id in range(1, 40)
    }
    texts |= {
        doc_id: apply_random_edits(generate_text(99, 700), rng, doc_id % 9)
        for doc_id in range(-20, 0)
    }
    texts |= {
        50: "la " * 3000,
        51: " ".join(rng.choices("ab", k=3000)),
        52: generate_text(7, 60_000) + generate_text(7, 900),
    }
    texts |= {
        60: generate_text(98, 20),
        61: generate_text(98, 20).replace(" ", "\t\r\n"),
        62: generate_text(98, 20).upper(),
        63: "\xa0 \v",
    }
    texts |= {
        64: generate_text(97, 19),
        65: generate_text(97, 19),
        66: "x" * 100_000 + " y",
    }
    rows = remove_repeated_passages(
        frame(spark, texts.items()).repartition(3), window, shard_words
    ).collect()
    expected = plain.remove_duplicate_ngrams(
        {doc_id: plain.words(text) for doc_id, text in texts.items()}, window
    )
    assert {row.doc_id: plain.words(row.text) for row in rows} == expected
    assert all(row.n_words - row.n_removed == len(expected[row.doc_id]) for row in rows)


def test_reports_spans_and_handles_whitespace_nulls_duplicates_ties_and_conflicting_columns(
    spark,
):
    docs = [
        (None, "a b c"),
        (1, "a b c"),
        (1, "a b c"),
        (2, None),
        (3, " p\n a  b c\n\nq\tr "),
    ]
    docs += [(4, "x y z"), (4, "x y  z")]
    rows = remove_repeated_passages(
        add_conflicting_columns(frame(spark, docs), "removed"), window=3
    ).collect()
    expected = [(None, (0, 3)), (1,), (1,), (2,), (3, (1, 4)), (4,), (4, (0, 3))]
    assert Counter((row.doc_id, *map(tuple, row.removed)) for row in rows) == Counter(
        expected
    )
    assert {row.text for row in rows if row.doc_id in (2, 3)} == {
        "",
        " p\n q\tr ",
    } and preserves_conflicting_columns(rows)


def test_handles_empty_input_and_null_text(spark):
    assert remove_repeated_passages(frame(spark, [])).collect() == []
    assert remove_repeated_passages(frame(spark, [(1, None)])).collect() == [
        (1, "", 0, 0, [])
    ]


def test_hot_key_is_distributed_across_all_buckets():
    packed = repeats._pack_by_bucket(
        np.full(8000, 7, np.uint64), np.arange(8000), buckets=8
    )
    records, offsets = from_binary(packed["records"], repeats.RECORD_DTYPE)
    assert (
        len(records) == 8000
        and records["repeats"].all()
        and np.diff(offsets).max() < 1200
    )

"""Tests for encoding, packing, counting and storing token ids."""

from __future__ import annotations

from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException

from rackrank.functions.literals import create_local_df
from rackrank.llm import simple8b, token_counts, tokenization
from rackrank.llm.packing import (
    SequenceCapacity,
    assemble_sequences,
    best_fit,
    split_into_pieces,
    pack_pieces,
)
from rackrank.llm.token_counts import TokenLedger, count_tokens
from rackrank.llm.token_files import read_token_files, write_token_files
from rackrank.llm.tokenization import Encoder, Vocabulary
from rackrank.sources.files import HadoopPath
from tests.helpers import assert_rows_equal
from tests.llm import plain
from tests.llm.corpora import (
    assert_valid_packing,
    frame,
    preserves_conflicting_columns,
    generate_text,
    add_conflicting_columns,
)

TEXT_FRAGMENTS = [
    *"aZ7é.ΣİΑ中😀 \n\t\x1c\x85\xa0\u0301\u2003\0",
    "'s",
    "the",
    "<|endoftext|>",
]
EDGE_CASE_ROWS = [
    (5, generate_text(1, 3000)),
    (None, "no id"),
    (-3, None),
    (7, ""),
    (8, "twice"),
    (8, "twice"),
    (2**62, "a " * 2047),
]


@pytest.fixture(scope="module")
def vocabulary(spark):
    return Vocabulary(spark)


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_encoder_matches_tokenizer_under_cache_eviction(name, monkeypatch):
    monkeypatch.setattr(tokenization, "REMEMBERED_BYTES", 2000)
    encoder = Encoder(plain.tokenizer(name))

    @given(
        st.lists(
            st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=30).map("".join),
            min_size=1,
            max_size=5,
        )
    )
    @settings(deadline=None, max_examples=200)
    def assert_matches_tokenizer(texts):
        ids, offsets = encoder.encode(pa.array(["skipped", *texts])[1:])
        assert [part.tolist() for part in np.split(ids, offsets[1:-1])] == [
            plain.token_ids(t, name) for t in texts
        ]

    assert_matches_tokenizer()


def test_best_fit_matches_hand_computed_placements_for_both_metrics():
    lengths = np.array([7, 6, 3])
    assert np.array(best_fit(lengths, SequenceCapacity(tokens=10))).tolist() == [
        [0, 1, 0],
        [0, 0, 7],
    ]
    assert np.array(
        best_fit(lengths, SequenceCapacity(tokens=10, fit="dot"))
    ).tolist() == [[0, 1, 1], [0, 0, 6]]
    assert best_fit(lengths, SequenceCapacity(tokens=10, attention_share=0.5))[
        0
    ].tolist() == [0, 1, 1]
    assert best_fit(np.ones(5, int), SequenceCapacity(tokens=10, documents=2))[
        0
    ].tolist() == [0, 0, 1, 1, 2]
    with pytest.raises(ValueError, match="fits no sequence"):
        best_fit(lengths, SequenceCapacity(tokens=6))


@pytest.mark.parametrize(
    "capacity",
    [
        SequenceCapacity(),
        SequenceCapacity(tokens=64, documents=3, attention_share=0.3, fit="dot"),
    ],
)
def test_packs_each_token_once_within_capacity_limits(spark, vocabulary, capacity):
    docs = EDGE_CASE_ROWS + [(i, generate_text(i, i % 40)) for i in range(100, 200)]
    pieces_df = split_into_pieces(
        add_conflicting_columns(frame(spark, docs), "ids"), vocabulary, 0, capacity
    )
    packed_df = pack_pieces(
        add_conflicting_columns(pieces_df.drop("start"), "offset"),
        capacity,
        shard_pieces=60,
    )
    rows = packed_df.collect()
    expected = Counter()
    for doc_id, text in docs:
        ids, step = [*plain.token_ids(text), 0], capacity.longest_piece
        expected.update(
            (doc_id, i // step, plain.pack_token_ids(ids[i : i + step]))
            for i in range(0, len(ids), step)
        )
    assert Counter(
        (row.doc_id, row.piece, row.ids) for row in rows
    ) == expected and preserves_conflicting_columns(rows)
    sequences = {
        row.sequence_id: row.ids for row in assemble_sequences(packed_df).collect()
    }
    assert assert_valid_packing(rows, capacity) == len(sequences)
    assert all(
        sequences[row.sequence_id][4 * row.offset :].startswith(row.ids) for row in rows
    )


def test_packing_is_partition_independent_and_distributes_hot_key(spark):
    pieces_df = spark.range(900).selectExpr(
        "id AS doc_id", "0 AS piece", "1 + id * 37 % 900 AS length"
    )
    assert_rows_equal(
        pack_pieces(pieces_df.repartition(5), shard_pieces=100),
        pack_pieces(pieces_df, shard_pieces=100),
    )
    rows = pack_pieces(
        pieces_df.selectExpr("bigint(NULL) AS doc_id", "piece", "length"),
        shard_pieces=100,
    ).collect()
    assert (
        len(rows) == 900
        and max(Counter(row.sequence_id >> 32 for row in rows).values()) < 150
    )


@pytest.mark.parametrize(
    ("length", "fewest"), [(16, 5), (100, 30), (600, 200), (1100, 600), (2048, 600)]
)
def test_partially_filled_sequences_are_merged_across_shards(
    spark, no_broadcasts, length, fewest
):
    pieces_df = spark.range(600).selectExpr(
        "id AS doc_id", "0 AS piece", f"{length} AS length"
    )
    rows = pack_pieces(pieces_df, shard_pieces=60).collect()
    assert sorted(row.doc_id for row in rows) == list(range(600))
    assert assert_valid_packing(rows) == fewest


@given(st.integers(0, 5000), st.sampled_from([1.01, 1.5, 3.0, 12.0]), st.data())
@settings(deadline=None, max_examples=40)
def test_simple8b_round_trips_any_slice(count, skew, data):
    ids = (np.random.default_rng(count).zipf(skew, count) * 2_654_435_761).astype(
        np.uint32
    )
    start, end = sorted(data.draw(st.integers(0, count)) for _ in range(2))
    encoded = simple8b.encode(ids)
    assert (simple8b.decode(encoded, 0, count) == ids).all()
    assert (simple8b.decode(encoded, start, end) == ids[start:end]).all()


def test_simple8b_words_and_escapes_match_hand_computed_values():
    encoded = simple8b.encode(np.array([9] * 240 + [5, 9, 2**32 - 1, 5], np.uint32))
    assert (encoded.dictionary.tolist(), encoded.escapes.tolist()) == (
        [9, 5],
        [2**32 - 1],
    )
    assert encoded.words[:3].tolist() == [0, 3 << 60 | 0b01_10_00_01, 0]
    high_cardinality_ids = np.tile(np.arange(40_000, dtype=np.uint32), 2)
    encoded = simple8b.encode(high_cardinality_ids)
    assert len(encoded.escapes) == 2 * (40_000 - simple8b.MAX_DICTIONARY_SIZE)
    assert (
        simple8b.decode(encoded, 0, len(high_cardinality_ids)) == high_cardinality_ids
    ).all()


def test_token_files_round_trip_in_order_detect_corruption_and_overwrite_on_rerun(
    spark, vocabulary, tmp_path
):
    path = str(tmp_path / "token files")
    write_token_files(
        add_conflicting_columns(frame(spark, EDGE_CASE_ROWS), "ids").repartition(3),
        path,
        vocabulary,
        end_id=1,
    )
    expected, start = [], 0
    for doc_id, text in sorted(
        EDGE_CASE_ROWS, key=lambda row: (row[0] is None, row[0])
    ):
        ids = [*plain.token_ids(text), 1]
        expected.append((doc_id, start, len(ids), plain.pack_token_ids(ids)))
        start += len(ids)
    files = list(Path(path).glob("*/*.s8b"))
    files[0].with_name("part-00000-of-a-lost-attempt.s8b").write_bytes(b"half a frame")
    assert_rows_equal(read_token_files(spark, path), expected)
    assert sum(file.stat().st_size for file in files) < 2 * start

    # Flip one bit to simulate storage corruption.
    content = files[0].read_bytes()
    files[0].write_bytes(content[:-1] + bytes([content[-1] ^ 1]))
    with pytest.raises(PythonException, match="damaged"):
        read_token_files(spark, path).collect()
    write_token_files(frame(spark, []), path, vocabulary, end_id=1)
    assert read_token_files(spark, path).collect() == []


def test_count_tokens_handles_nulls_duplicates_long_texts_and_conflicting_columns(
    spark, vocabulary
):
    docs_df = add_conflicting_columns(
        frame(spark, EDGE_CASE_ROWS), "source", "tokenizer", "n_tokens"
    )
    expected = [
        (doc_id, "source", None, vocabulary.version, len(plain.token_ids(text)))
        for doc_id, text in EDGE_CASE_ROWS
    ]
    assert_rows_equal(
        count_tokens(docs_df.selectExpr("*", "string(NULL) AS lang"), vocabulary),
        expected,
    )


def test_ledger_applies_inserts_revisions_and_deletes_exactly_once(
    spark, tmp_path, monkeypatch
):
    def make_counts_df(*rows):
        return create_local_df(
            spark,
            rows,
            "doc_id long, source string, lang string, tokenizer string, n_tokens long",
        )

    def raise_interrupted(*_):
        raise InterruptedError

    monkeypatch.setattr(token_counts, "MAX_JOURNAL_FOLDERS", 2)
    ledger = TokenLedger(spark, str(tmp_path))
    assert (
        ledger.commit("nothing", inserts=make_counts_df())
        and ledger.totals().collect() == []
    )
    initial_df = make_counts_df(
        (1, "web", "en", "v1", 10),
        (1, "web", "en", "v2", 8),
        (2, "web", "en", "v1", 20),
        (2, "web", "en", "v1", 20),
        (3, "news", "de", "v1", 5),
        (None, None, None, "v1", None),
    )
    assert ledger.commit(
        "first", inserts=add_conflicting_columns(initial_df, "n_documents")
    )
    changes = {
        "revisions": make_counts_df(
            (1, "books", "en", "v1", 11),
            (9, "web", "en", "v1", 1),
            (None, None, None, "v1", 4),
        ),
        "deletes": spark.range(3, 6).toDF("doc_id"),
    }
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(HadoopPath, "create_text", raise_interrupted)
        ledger.commit("second", **changes)
    assert ledger.totals().filter("source = 'news'").count() == 1
    assert ledger.commit("second", **changes)
    assert not ledger.commit("second", **changes) and not ledger.commit(
        "first", inserts=initial_df
    )

    expected_totals = [
        ("web", "en", "v1", 3, 41),
        ("web", "en", "v2", 1, 8),
        ("books", "en", "v1", 1, 11),
    ]
    assert_rows_equal(
        TokenLedger(spark, str(tmp_path)).totals(),
        [*expected_totals, (None, None, "v1", 1, 4)],
    )
    overall_df = (
        ledger.rollup()
        .filter("all_sources AND all_langs")
        .select("tokenizer", "n_documents", "n_tokens")
    )
    assert_rows_equal(overall_df, [("v1", 5, 56), ("v2", 1, 8)])

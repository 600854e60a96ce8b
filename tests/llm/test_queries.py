"""Tests for the named corpus queries on the sample tables, checked against pure-Python references."""

from __future__ import annotations

import json
import re
from collections import Counter
from itertools import accumulate

import pyarrow.parquet as pq
import pytest

from rackrank.llm import queries
from rackrank.llm.__main__ import main
from tests.llm import plain
from tests.llm.corpora import assert_valid_packing


def table(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


@pytest.fixture(scope="module")
def texts(sample_dir) -> dict[int, str]:
    return {row["doc_id"]: row["text"] for row in table(sample_dir, "documents")}


def test_personal_data(spark, sample_dir, texts):
    rows = queries.personal_data(spark, sample_dir).collect()
    assert sorted(row.doc_id for row in rows) == sorted(texts)
    for row in rows:
        text = texts[row.doc_id]
        base_spans = [
            f"{kind}:{start}:{end}" for kind, start, end in plain.find_pii_spans(text)
        ]
        assert list(row[1:5]) == [
            sum(span.startswith(kind) for span in base_spans)
            for kind in plain.PII_PATTERNS
        ]
        assert row.base_sha256 == plain.sha256(",".join(base_spans))
        assert set(base_spans) <= set(row.spans.split(","))
        assert bool(row.spans) == bool(
            re.search(r"@|\d{4}|\d\.\d+\.\d|[0-9a-fA-F]{40}", text or "")
        )


def test_benchmark_leaks(spark, sample_dir, texts):
    def extract_ngrams(text: str | None, width: int) -> set[tuple]:
        return set(
            plain.sliding_windows(re.findall(r"[^\W_]+", (text or "").lower()), width)
        )

    def find_overlapping_pairs(width: int) -> set[tuple[int, int]]:
        item_ngrams = {
            row["item_id"]: extract_ngrams(row["text"], width)
            for row in table(sample_dir, "benchmark")
        }
        doc_ngrams = {
            doc_id: extract_ngrams(text, width) for doc_id, text in texts.items()
        }
        return {
            (doc_id, item_id)
            for doc_id in doc_ngrams
            for item_id in item_ngrams
            if not item_ngrams[item_id].isdisjoint(doc_ngrams[doc_id])
        }

    actual_pairs = {
        (row.doc_id, row.item_id)
        for row in queries.benchmark_leaks(spark, sample_dir).collect()
    }
    assert (
        set() < find_overlapping_pairs(13) <= actual_pairs <= find_overlapping_pairs(5)
    )


def test_page_text(spark, sample_dir):
    pages = {row["page_id"]: row["html"] for row in table(sample_dir, "pages")}
    rows = queries.page_text(spark, sample_dir).collect()
    assert len(rows) == len(pages)
    for row in rows:
        assert (
            "track(" not in row.text
            and "margin" not in row.text
            and "</" not in row.text
        )
        for paragraph in re.findall(r"<p>([^<&]+)</p>", pages[row.page_id] or ""):
            assert " ".join(paragraph.split()) in row.text.split("\n")


def test_cli_publishes_query_result(spark, sample_dir, tmp_path, capsys):
    main(["page_text", "--data", sample_dir, "--output", str(tmp_path)])
    report = json.loads(capsys.readouterr().out)
    assert (
        spark.read.parquet(report["folder"]).count()
        == report["rows"]
        == len(table(sample_dir, "pages"))
    )


def test_packed_sequences(spark, sample_dir, texts):
    rows = queries.packed_sequences(spark, sample_dir).collect()
    expected = []
    for doc_id, text in sorted(texts.items()):
        token_ids = [*plain.token_ids(text), 0]
        chunks = [
            token_ids[start : start + 2048] for start in range(0, len(token_ids), 2048)
        ]
        expected += [
            (doc_id, i, i * 2048, len(chunk), plain.crc32(chunk))
            for i, chunk in enumerate(chunks)
        ]
    assert sorted(row[:5] for row in rows) == expected
    assert assert_valid_packing(rows) <= 1.01 * sum(row.length for row in rows) / 2048


def test_token_totals(spark, sample_dir):
    doc_counts, token_counts = Counter(), Counter()
    for row in table(sample_dir, "documents"):
        if n_tokens := len(plain.token_ids(row["text"])):
            doc_counts[row["source"], row["lang"]] += 1
            token_counts[row["source"], row["lang"]] += n_tokens
    rows = queries.token_totals(spark, sample_dir).collect()
    assert {row[:2]: row[3:] for row in rows} == {
        group: (doc_counts[group], token_counts[group]) for group in doc_counts
    }


def test_quality_verdicts(spark, sample_dir, texts):
    rows_by_id = {
        row.doc_id: row for row in queries.quality_verdicts(spark, sample_dir).collect()
    }
    assert {doc_id: row[1:7] for doc_id, row in rows_by_id.items()} == {
        doc_id: plain.base_measures(texts[doc_id]) for doc_id in texts
    }
    eval_labels = [
        label
        for label in table(sample_dir, "labels")
        if not rows_by_id[label["doc_id"]].base_failed
    ]
    assert sum(
        rows_by_id[label["doc_id"]].kept == label["quality"] for label in eval_labels
    ) >= 0.98 * len(eval_labels)


def test_substring_dedup(spark, sample_dir, texts):
    words = {doc_id: plain.words(text) for doc_id, text in texts.items()}
    expected = [
        (
            doc_id,
            len(words[doc_id]),
            len(words[doc_id]) - len(retained_words),
            plain.sha256(" ".join(retained_words)),
        )
        for doc_id, retained_words in plain.remove_duplicate_ngrams(words, 20).items()
    ]
    assert sorted(queries.substring_dedup(spark, sample_dir).collect()) == expected


def test_line_dedup(spark, sample_dir, texts):
    expected = plain.remove_duplicate_ngrams(
        {doc_id: plain.content_lines(text) for doc_id, text in texts.items()}, 3
    )
    rows = queries.line_dedup(spark, sample_dir).collect()
    assert {row.doc_id: plain.content_lines(row.text) for row in rows} == expected
    assert all(
        row.n_lines - row.n_removed_lines == len(expected[row.doc_id]) for row in rows
    )


def test_jaccard_groups(spark, sample_dir, texts):
    rows = queries.jaccard_groups(spark, sample_dir).collect()
    assert {row.doc_id: row[1:3] for row in rows} == plain.components(
        list(texts.items()), 4, 85
    )


def test_token_files(spark, sample_dir, texts):
    token_ids = {
        doc_id: [*plain.token_ids(text), 1] for doc_id, text in sorted(texts.items())
    }
    offsets = accumulate(map(len, token_ids.values()), initial=0)
    expected = [
        (doc_id, offset, len(token_ids[doc_id]), plain.crc32(token_ids[doc_id]))
        for doc_id, offset in zip(token_ids, offsets)
    ]
    assert sorted(queries.token_files(spark, sample_dir).collect()) == expected

"""Tests for line-level quality rules, document filtering and base quality metrics."""

from __future__ import annotations

from random import Random

from rackrank.llm.quality import QualityRules, apply_quality_rules
from tests.helpers import get_executed_plan
from tests.llm import plain
from tests.llm.corpora import (
    frame,
    preserves_conflicting_columns,
    generate_text,
    uses_python_udf,
    add_conflicting_columns,
)


def test_rules_remove_matching_lines_and_preserve_prose(spark):
    prose = [
        generate_text(1, 80),
        "",
        'She asked: "Is R&D worth $5?"',
        "Stop!",
        "It ends here. And then breaks of",
        "你好。",
    ]
    navigation = ["Home | Shop | Contact.", "Men > Shoes"]
    boilerplate = ["© 2020. All Rights Reserved.", "This site uses cookies."]
    punctuation = ["Read more", "BUY!! NOW!! CHEAP!!", "win$$$ big### today."]
    text = "\n".join(
        [
            navigation[0],
            *prose[:3],
            *boilerplate,
            *punctuation,
            *prose[3:],
            navigation[1],
        ]
    )
    row = apply_quality_rules(frame(spark, [(1, text)])).first()
    assert row.text == "\n".join(prose) and row.kept
    assert (
        row.n_navigation_lines,
        row.n_boilerplate_lines,
        row.n_punctuation_lines,
    ) == (2, 2, 3)


def test_rejects_document_only_when_removed_fraction_exceeds_threshold(spark):
    docs = [
        (n_removed, f"{'a' * (99 - n_removed)}.\n{'b' * n_removed}")
        for n_removed in (39, 40, 41)
    ]
    rows = apply_quality_rules(frame(spark, docs), QualityRules(min_words=1)).collect()
    assert {row.doc_id: (row.lost_share, row.kept) for row in rows} == {
        39: (0.39, True),
        40: (0.4, True),
        41: (0.41, False),
    }


def test_base_metrics_match_reference_on_edge_cases_and_long_texts(spark):
    rng, alphabet = Random(3), [
        "a",
        "b",
        "é",
        "𝄞",
        "#",
        "\xa0",
        " ",
        " ",
        " ",
        "\n",
        "\r",
        "\v",
        "\x1f",
        "\u2028",
    ]
    texts = ["".join(rng.choices(alphabet, k=rng.randrange(400))) for _ in range(100)]
    texts += [
        None,
        "",
        " \n\t",
        "a b c a b c",
        generate_text(1, 49),
        generate_text(1, 50),
        generate_text(2, 100_000),
        "a b\n" * 50_000,
    ]
    texts += [
        f"{generate_text(3, n_prefix_words)} {generate_text(4, 25)} {generate_text(4, 25)}"
        for n_prefix_words in (49, 50)
    ]
    rows = apply_quality_rules(frame(spark, enumerate(texts))).drop("text").collect()
    assert [row[1:7] for row in sorted(rows)] == list(map(plain.base_measures, texts))
    assert not any(row.kept for row in rows if row.base_failed)


def test_handles_nulls_duplicates_conflicting_columns_and_empty_input(spark):
    docs_df = add_conflicting_columns(
        frame(spark, [(None, generate_text(1, 60)), (2, None), (2, None)]),
        "KEPT",
        "n_words",
    )
    rows = apply_quality_rules(docs_df).collect()
    assert [(row.doc_id, row.n_words, row.kept) for row in rows] == [
        (None, 60, True),
        (2, 0, False),
        (2, 0, False),
    ]
    assert preserves_conflicting_columns(rows) and rows[1].text == ""
    assert apply_quality_rules(frame(spark, [])).collect() == []


def test_plan_has_no_python_udf_or_shuffle(spark):
    filtered_df = apply_quality_rules(frame(spark, [(1, "A text.")])).filter("kept")
    assert not uses_python_udf(filtered_df) and "Exchange" not in get_executed_plan(
        filtered_df
    )

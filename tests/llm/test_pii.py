"""Tests for the PII regex patterns and CRF tagger. All names, numbers and secrets are synthetic."""

from __future__ import annotations

import numpy as np
import pyarrow.compute as pc
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from rackrank.llm.pii import (
    SemiMarkovCRF,
    find_personal_data,
    fit_tagger,
    mask_personal_data,
)
from rackrank.llm.pii.crf import LABELS
from rackrank.llm.pii.detection import tag_texts
from rackrank.llm.pii.examples import generate_labelled_sentences
from rackrank.llm.pii.features import (
    CUE_PATTERN,
    PROPER_NOUN_PATTERN,
    FEATURE_BITS,
    find_candidate_segments,
    tokenize,
)
from rackrank.llm.pii.patterns import KINDS, Span, find_pattern_spans
from tests.llm import plain
from tests.llm.corpora import (
    frame,
    preserves_conflicting_columns,
    generate_text,
    add_conflicting_columns,
)

TEXT_FRAGMENTS = [
    "@",
    "a",
    "b.c",
    ".",
    "-",
    " ",
    "+1",
    "(",
    "é",
    "0",
    "255",
    "256",
    "1.2",
    "555 0100",
    "4111 1111",
    "٣",
]


@pytest.fixture(scope="module")
def tagger(spark):
    return fit_tagger(
        frame(
            spark,
            [(doc_id, generate_text(doc_id, 40).capitalize()) for doc_id in range(50)]
            + [(None, None)],
        )
    )


@given(st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=25).map("".join))
@settings(deadline=None, max_examples=500)
def test_linear_time_patterns_match_reference(text):
    assert find_pattern_spans(text) == plain.find_pii_spans(text)


def test_invalid_match_is_not_retried():
    assert find_pattern_spans(
        "4111 1111 1111 1111; 9 4111 1111 1111 1111; 300.1.2.3.4"
    ) == [("card", 0, 19)]


def test_decoding_and_gradient_match_brute_force_enumeration():
    rng = np.random.default_rng(0)
    token_features = tokenize("12 ab 7").traits
    weights = rng.normal(0, 0.2, (1 << FEATURE_BITS, len(KINDS)))
    model = SemiMarkovCRF(weights, rng.normal(size=(len(LABELS),) * 2))

    def enumerate_labellings(scores, start=0, prev_label=0):
        if start == len(token_features):
            yield model.transitions[prev_label, 0], []
        for end in range(start + 1, len(token_features) + 1):
            for label in range(end > start + 1, len(LABELS)):
                segment_score = (
                    model.transitions[prev_label, label]
                    + scores[end - 1, end - start - 1, label, 0]
                )
                for suffix_score, spans in enumerate_labellings(scores, end, label):
                    yield segment_score + suffix_score, [
                        Span(LABELS[label], start, end)
                    ] * (label > 0) + spans

    def log_likelihood():
        labellings = list(
            enumerate_labellings(model.score(find_candidate_segments([token_features])))
        )
        return next(
            score for score, spans in labellings if spans == gold_spans
        ) - np.logaddexp.reduce([s for s, _ in labellings])

    assert model.decode([token_features]) == [
        max(
            enumerate_labellings(model.score(find_candidate_segments([token_features])))
        )[1]
    ]
    gold_spans = [Span("phone", 0, 2)]
    feature_ids, feature_grads, transition_grads = model.gradient(
        [(token_features, gold_spans)]
    )
    checks = [
        (model.weights, (feature_ids[i], 3), feature_grads[i, 3])
        for i in range(0, len(feature_ids), 9)
    ]
    checks += [
        (model.transitions, index, transition_grads[index])
        for index in [(0, 0), (0, 4), (4, 0), (2, 5)]
    ]
    for params, index, analytic_grad in checks:
        baseline = log_likelihood()
        params[index] += 1e-6
        assert (log_likelihood() - baseline) / 1e-6 == pytest.approx(
            analytic_grad, abs=1e-3
        )


def test_exact_span_precision_and_recall_on_held_out_sentences(tagger):
    texts, gold_spans = zip(
        *generate_labelled_sentences(
            [generate_text(seed, 40).capitalize() for seed in range(100, 130)],
            600,
            seed=7,
        )
    )
    predicted_spans = tag_texts(tagger, texts)
    true_positives = sum(
        len(set(spans) & set(expected))
        for spans, expected in zip(predicted_spans, gold_spans)
    )
    assert true_positives >= 0.95 * sum(
        map(len, gold_spans)
    ) and true_positives >= 0.95 * sum(map(len, predicted_spans))


def test_tagger_supplements_patterns_and_ignores_non_pii_numbers(spark, tagger):
    cases = {
        "𝄞 Write to kim.lee@example.org or +44 20 7946 0000 today.": "𝄞 Write to [EMAIL] or [PHONE] today.",
        "You can call (202) 555-0143 or mail kim at example dot org now.": "You can call [PHONE] or mail [EMAIL] now.",
        "We met Dr. Ada Quill at 12 Elm Street, with SSN 078-05-1120.": (
            "We met Dr. [PERSON] at [ADDRESS], with SSN [NATIONAL_ID]."
        ),
        f'Set token = "{"3fa9" * 10}" and pay by 1234567812345678 at 10.0.0.1': (
            'Set token = "[SECRET]" and pay by [CARD] at [IP]'
        ),
    }
    non_pii_text = (
        "Version 2.0 of 2021-03-04 costs $19.99, up 15% since 1998; see pages 10-12."
    )
    masked_df = mask_personal_data(
        find_personal_data(frame(spark, enumerate([*cases, non_pii_text])), tagger)
    )
    assert [row.text for row in sorted(masked_df.collect())] == [
        *cases.values(),
        non_pii_text,
    ]


def test_detects_names_without_cues_and_ignores_other_capitalized_words(spark, tagger):
    cases = {
        "Please ask Jane Doe": "Please ask [PERSON]",
        "The parcel was signed for by Émile Quarrow last night.": "The parcel was signed for by [PERSON] last night.",
        "It rained. Tamsin Okoro said so to Piet van Dalen.": "It rained. [PERSON] said so to [PERSON].",
        f"{generate_text(1, 3000)} We met Ada Quill there.": f"{generate_text(1, 3000)} We met [PERSON] there.",
    }
    non_pii_texts = [
        "It is under the General Public License.",
        "They live in New York. Nobody minds.",
    ]
    masked_df = mask_personal_data(
        find_personal_data(frame(spark, enumerate([*cases, *non_pii_texts])), tagger)
    )
    assert [row.text for row in sorted(masked_df.collect())] == [
        *cases.values(),
        *non_pii_texts,
    ]


def test_learns_names_without_cues_from_manual_label(spark):
    labelled = [("Please ask Jane Doe", [Span("person", 11, 19)])]
    trained_tagger = fit_tagger(frame(spark, []), sentences=0, labelled=labelled)
    assert tag_texts(trained_tagger, ["Please ask Ada Quill"]) == [
        [Span("person", 11, 20)]
    ]


@given(
    st.lists(st.sampled_from([*"AÉǅb.!-, \n\xa0", "Ab", "de", "Dr"]), max_size=8).map(
        "".join
    )
)
@settings(deadline=None, max_examples=500)
def test_prefilter_never_skips_text_with_candidate_segments(text):
    if not any(
        pc.match_substring_regex(text, pattern).as_py()
        for pattern in (CUE_PATTERN, PROPER_NOUN_PATTERN)
    ):
        assert not len(find_candidate_segments([tokenize(text).traits]).last)


def test_handles_long_texts_nulls_duplicates_conflicting_columns_and_empty_input(
    spark, tagger
):
    docs = [
        (1, "x" * 500_000 + " a@b.co"),
        (2, "or call (202) 555-0143 " * 800),
        (None, None),
        (3, ""),
        (3, ""),
    ]
    docs_df = add_conflicting_columns(frame(spark, docs), "spans")
    rows = find_personal_data(docs_df, tagger).collect()
    assert rows[0].spans == [("email", 500_001, 500_007, True)]
    assert rows[1].spans == [
        ("phone", 23 * i + 8, 23 * i + 22, False) for i in range(800)
    ]
    assert [row.spans for row in rows[2:]] == [
        []
    ] * 3 and preserves_conflicting_columns(rows)
    assert (
        find_personal_data(
            docs_df.limit(0), fit_tagger(docs_df.limit(0), sentences=20)
        ).collect()
        == []
    )


def test_rejects_manual_label_without_matching_candidate_segment(spark):
    with pytest.raises(ValueError, match="near a cue"):
        fit_tagger(
            frame(spark, []),
            sentences=0,
            labelled=[("Just plain words", [Span("person", 0, 4)])],
        )

"""Line-level quality filtering using only built-in Spark functions.

Each line is evaluated independently and failing lines are removed. A document is rejected if too much
of its text is removed. All rules are row-local, so there is no shuffle and no skew by source or text.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    coalesce,
    concat_ws,
    flatten,
    get,
    greatest,
    isnotnull,
    isnull,
    lit,
    lower,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    sequence,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_divide,
    when,
)

from rackrank.llm.frames import index_range, let, text_or_empty, with_struct_fields

WORD = r"[^\x20\x09-\x0D]+"
SYMBOL = r"[#*$%&|<>]"
# Matches symbols, or two or more consecutive exclamation or question marks.
NOISE = r"[#*$%&|<>]+|[!?]{2,}"
SENTENCE_END = r"""[.!?…؟।]["'”’»)\]]*(?:\s|$)|[。！？]"""
MENU_SEPARATOR = r" [|>›•·] "
REPEAT_WINDOW = 3
LINE_RULES = ("navigation", "boilerplate", "punctuation")

# Lowercase phrases typical of legal footers, consent banners and site UI.
BOILERPLATE_PHRASES = (
    "all rights reserved",
    "licensed under",
    "released under the",
    "terms of use",
    "terms of service",
    "privacy policy",
    "cookie policy",
    "uses cookies",
    "use cookies",
    "enable javascript",
    "subscribe to our",
    "sign in to",
    "skip to content",
    "click here",
    "lorem ipsum",
    "alle rechte vorbehalten",
    "tous droits réservés",
    "todos los derechos reservados",
)


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for the line-level and document-level quality rules.

    max_label_chars: a line with menu separators is navigation if its parts average at most this length.
    boilerplate, max_notice_chars: a line up to this length that contains one of the phrases is boilerplate.
    max_noise_share, free_noise_chars: a line fails the punctuation rule if it has no sentence terminator,
        or if its symbols and repeated marks exceed both this fraction of its length and this count.
    max_lost_share: a document is rejected if failing lines exceed this fraction of its characters.
    min_words, max_repeat_percent: the base rules, which are evaluated on the original text.
    """

    max_label_chars: int = 30
    boilerplate: tuple[str, ...] = BOILERPLATE_PHRASES
    max_notice_chars: int = 160
    max_noise_share: float = 0.1
    free_noise_chars: int = 2
    max_lost_share: float = 0.4
    min_words: int = 50
    max_repeat_percent: int = 50


def apply_quality_rules(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Remove failing lines from `text`, and add quality metrics and a `kept` flag to every row.

    Metrics on the original text: `n_words`, `word_chars`, `n_symbols`, `n_dup_lines` (non-blank lines
    that duplicate an earlier line), `n_repeat_words` (words covered by a repeated trigram) and
    `base_failed`. Metrics from the line rules: `n_navigation_lines`, `n_boilerplate_lines` and
    `n_punctuation_lines`, each line counted under the first rule it fails, and `lost_share`.

    Blank lines never fail. A null or empty text has zero counts and is rejected. Duplicate rows get the
    same result. Other columns, null or not, pass through unless an output column has the same name.
    """
    evaluated_lines = transform(
        split(text_or_empty(), "\n"),
        lambda line: struct(
            line.alias("line"), _first_failed_rule(line, rules).alias("rule")
        ),
    )
    metrics = struct(
        let(
            regexp_extract_all(text_or_empty(), lit(WORD), 0), _compute_word_metrics
        ).alias("words"),
        let(evaluated_lines, _compute_line_metrics).alias("lines"),
    )
    return with_struct_fields(
        docs,
        let(metrics, lambda m: _build_quality_result(m["words"], m["lines"], rules)),
    )


def _first_failed_rule(line: Column, rules: QualityRules) -> Column:
    """Return the first rule in `LINE_RULES` that the line fails, or null if it passes."""
    length = F.length(line)
    num_separators = regexp_count(line, lit(MENU_SEPARATOR))
    boilerplate_pattern = "|".join(map(re.escape, rules.boilerplate)) or "(?!)"
    noise_chars = length - F.length(regexp_replace(line, NOISE, ""))
    is_noisy = noise_chars > greatest(
        lit(rules.free_noise_chars), length * rules.max_noise_share
    )
    return (
        when(~line.rlike(WORD), lit(None).cast("string"))
        .when(
            (num_separators > 0)
            & (length / (num_separators + 1) <= rules.max_label_chars),
            "navigation",
        )
        .when(
            (length <= rules.max_notice_chars) & lower(line).rlike(boilerplate_pattern),
            "boilerplate",
        )
        .when(~line.rlike(SENTENCE_END) | is_noisy, "punctuation")
    )


def _compute_line_metrics(judged: Column) -> Column:
    def filter_lines(predicate: Callable[[Column], Column]) -> Column:
        return F.filter(judged, lambda entry: predicate(entry["rule"]))["line"]

    def count_failures(rule_name: str) -> Column:
        return size(filter_lines(lambda rule: rule == rule_name)).alias(rule_name)

    def count_chars(lines: Column) -> Column:
        return F.length(array_join(lines, ""))

    non_blank_lines = F.filter(judged["line"], lambda line: line.rlike(WORD))
    lost_share = try_divide(
        count_chars(filter_lines(isnotnull)), count_chars(non_blank_lines)
    )
    return struct(
        array_join(filter_lines(isnull), "\n").alias("text"),
        (size(non_blank_lines) - size(array_distinct(non_blank_lines))).alias(
            "repeated"
        ),
        coalesce(lost_share, lit(0.0)).alias("lost_share"),
        *map(count_failures, LINE_RULES),
    )


def _compute_word_metrics(words: Column) -> Column:
    return struct(
        size(words).cast("long").alias("count"),
        F.length(array_join(words, "")).cast("long").alias("chars"),
        _count_repeated_words(words).cast("long").alias("repeated"),
    )


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by an n-gram that occurs more than once.

    Candidates are found by sorting longs that pack an n-gram's hash (high bits) and start index (low bits).
    Only the candidates are then sorted by their text, which rules out hash collisions and makes the count exact.
    """

    def get_ngram(start: Column) -> list[Column]:
        return [
            words[start],
            *(words[start + offset] for offset in range(1, REPEAT_WINDOW)),
        ]

    def build_ngram_struct(start: Column) -> Column:
        return struct(
            concat_ws(" ", *get_ngram(start)).alias("words"), start.alias("start")
        )

    starts = index_range(size(words) - REPEAT_WINDOW + 1)
    packed_hashes = transform(
        starts,
        lambda start: shiftleft(F.hash(*get_ngram(start)).cast("long"), 32) + start,
    )
    candidates = _find_duplicates_by_key(
        packed_hashes, lambda packed: shiftright(packed, 32)
    )
    ngrams = transform(
        candidates,
        lambda packed: build_ngram_struct(packed.bitwiseAND(0xFFFFFFFF).cast("int")),
    )
    duplicate_starts = _find_duplicates_by_key(ngrams, lambda ngram: ngram["words"])[
        "start"
    ]
    covered_indices = transform(
        duplicate_starts, lambda start: sequence(start, start + REPEAT_WINDOW - 1)
    )
    return size(array_distinct(flatten(covered_indices)))


def _find_duplicates_by_key(values: Column, key: Callable[[Column], Column]) -> Column:
    """Sort `values` and return the elements that have the same key as an adjacent element."""

    def keep_duplicates(ordered: Column, keys: Column) -> Column:
        return F.filter(
            ordered,
            lambda _, i: (keys[i] == get(keys, i + 1)) | (keys[i] == get(keys, i - 1)),
        )

    return let(
        sort_array(values),
        lambda ordered: let(
            transform(ordered, key), lambda keys: keep_duplicates(ordered, keys)
        ),
    )


def _build_quality_result(words: Column, lines: Column, rules: QualityRules) -> Column:
    is_repetitive = 100 * words["repeated"] > rules.max_repeat_percent * words["count"]
    base_failed = (words["count"] < rules.min_words) | is_repetitive
    return struct(
        lines["text"].alias("text"),
        words["count"].alias("n_words"),
        words["chars"].alias("word_chars"),
        regexp_count(text_or_empty(), lit(SYMBOL)).cast("long").alias("n_symbols"),
        lines["repeated"].cast("long").alias("n_dup_lines"),
        words["repeated"].alias("n_repeat_words"),
        base_failed.alias("base_failed"),
        (~base_failed & (lines["lost_share"] <= rules.max_lost_share)).alias("kept"),
        *(lines[rule].cast("long").alias(f"n_{rule}_lines") for rule in LINE_RULES),
        lines["lost_share"].alias("lost_share"),
    )

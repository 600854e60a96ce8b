"""Deduplicate runs of lines across a corpus using only built-in Spark functions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_intersect,
    array_join,
    array_remove,
    btrim,
    coalesce,
    collect_list,
    flatten,
    lit,
    posexplode,
    sequence,
    size,
    split,
    struct,
    transform,
    xxhash64,
)

from rackrank.llm.frames import (
    DOC_KEY,
    WHITE_SPACE,
    index_range,
    select_keyed_texts,
    let,
    text_or_empty,
    join_findings,
)
from rackrank.llm.workspace import materialize_result


def remove_repeated_lines(docs: DataFrame, window: int = 3) -> DataFrame:
    """Remove from `text` every run of `window` consecutive lines that also occurs earlier in the corpus.

    Windows overlap and are all evaluated on the original input; a line is removed if any duplicate window
    covers it. Lines are trimmed before comparison. Blank lines do not count towards a window and are only
    removed inside a duplicate one. Adds `n_lines` and `n_removed_lines`, both excluding blank lines.

    Windows are grouped by 128-bit hash, and map-side aggregation keeps only the earliest occurrence, so a
    window that appears in every document does not become a hot key. First occurrences are then joined
    back to the documents; all other windows are duplicates.

    Null text becomes empty, and text with too few lines is unchanged. Null ids sort last, and rows with the
    same id and text get the same result. Other columns pass through unless an output column has the same name.
    """
    if window < 1:
        raise ValueError("window must be at least 1")
    non_blank_lines = array_remove(transform(split("text", "\n"), _trim_line), "")
    hashes = let(non_blank_lines, lambda lines: _window_hashes(lines, window))
    windows = select_keyed_texts(docs).select(
        *DOC_KEY, posexplode(hashes).alias("start", "hash")
    )
    first_occurrences = windows.groupBy("hash.high", "hash.low").agg(
        F.min(struct(*DOC_KEY, "start")).alias("place")
    )
    first_starts_by_doc = (
        first_occurrences.select("place.*")
        .groupBy(*DOC_KEY)
        .agg(collect_list("start").alias("starts"))
    )
    materialized = materialize_result("first-windows", first_starts_by_doc)
    return join_findings(
        docs,
        materialized,
        lambda findings: _remove_duplicate_windows(findings["starts"], window),
    )


def _trim_line(line: Column) -> Column:
    return btrim(line, lit(WHITE_SPACE))


def _window_hashes(lines: Column, window: int) -> Column:
    def hash_window(start: Column) -> Column:
        window_lines = F.slice(lines, start + 1, window)
        return struct(
            xxhash64(window_lines).alias("high"),
            xxhash64(lit(window), window_lines).alias("low"),
        )

    return transform(index_range(size(lines) - window + 1), hash_window)


def _remove_duplicate_windows(first_starts: Column, window: int) -> Column:
    def build_result(lines: Column, non_blank_indices: Column) -> Column:
        duplicate_starts = array_except(
            index_range(size(non_blank_indices) - window + 1),
            coalesce(first_starts, array()),
        )
        removed_indices = flatten(
            transform(
                duplicate_starts,
                lambda start: sequence(
                    non_blank_indices[start], non_blank_indices[start + window - 1]
                ),
            )
        )
        retained_lines = transform(
            array_except(index_range(size(lines)), removed_indices), lambda i: lines[i]
        )
        return struct(
            array_join(retained_lines, "\n").alias("text"),
            size(non_blank_indices).cast("long").alias("n_lines"),
            size(array_intersect(non_blank_indices, removed_indices))
            .cast("long")
            .alias("n_removed_lines"),
        )

    def deduplicate_lines(lines: Column) -> Column:
        non_blank_indices = F.filter(
            index_range(size(lines)), lambda i: _trim_line(lines[i]) != ""
        )
        return let(non_blank_indices, lambda indices: build_result(lines, indices))

    return let(split(text_or_empty(), "\n"), deduplicate_lines)

"""Exact substring deduplication: remove long repeated word sequences using one FM-index per shard.

Matching every document against every shard would be quadratic in the corpus size, so text is routed
only to the shard that could contain a match:

1. Each window of words has an anchor, the minimum hash of its shorter n-grams. Equal windows have
   equal anchors, so a window whose anchor occurs once in the corpus is unique.
2. Each duplicate anchor is assigned a routing key (`home`): the id of one section that contains it.
   Consecutive windows with the same routing key form a passage, which is sharded by that key.
3. Each shard indexes its passages in corpus order, streams them through the index, and reports the
   intervals whose matching statistics reach the window length.

Shard size does not grow with the number of duplicates. An anchor that occurs in too many sections is
its own routing key. Identical passages are deduplicated within each task, keeping the earliest, and
a key that still exceeds the shard size is redistributed as individual windows. Hashes are used only
for routing; the index compares the actual words.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    collect_set,
    count,
    lit,
    octet_length,
    pmod,
    posexplode,
    shiftright,
    size,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from rackrank.llm.arrays import (
    run_start_mask,
    ngram_hashes,
    merge_spans,
    lengths_to_offsets,
    sliding_reduce,
    to_structs,
    find_true_runs,
)
from rackrank.llm.fm_index import SEPARATOR, FMIndex
from rackrank.llm.frames import (
    DOC_KEY,
    index_range,
    select_keyed_texts,
    let,
    text_or_empty,
    join_findings,
)
from rackrank.llm.repeats import find_duplicate_keys
from rackrank.llm.tasks import map_shards, map_texts, text_udf_column, iter_text_slices
from rackrank.llm.words import Words
from rackrank.llm.workspace import CheckpointWorkspace, materialize_result
from rackrank.operators.distribution import Lookup, get_parallelism, union_all

ANCHOR_FRACTION = 0.4
SECTION_WORDS = 256
# A section id is the document hash with the section index in this many low bits.
SECTION_BITS = 22
# Approximate upper bound on passage words per section, allowing for overlapping passages.
WORDS_PER_SECTION = 4 * SECTION_WORDS
SHARD_WORDS = 400_000
BYTES_PER_WORD = 5

POSITION_COLUMNS = [*DOC_KEY, "start"]
SPANS_SCHEMA = "array<struct<start: long, end: long>>"
SPAN_LIST_TYPE = pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()}))


def remove_repeated_passages(
    docs: DataFrame, window: int = 20, shard_words: int = SHARD_WORDS
) -> DataFrame:
    """Remove from `text` every sequence of `window` consecutive words that also starts earlier in the corpus.

    Words are split on ASCII whitespace and compared without normalization. All windows are evaluated
    against the original input. Each word is removed with its trailing whitespace; other whitespace is
    preserved. Adds `n_words`, `n_removed` and `removed` (zero-based, end-exclusive word spans).
    `shard_words` sets the size of each index and does not affect the result.

    Null text becomes empty, and text shorter than `window` is unchanged. Null ids sort last, and rows with
    the same id and text get the same result. Other columns pass through unless an output column has the same name.
    """
    if window < 1:
        raise ValueError("window must be at least 1")
    with CheckpointWorkspace(docs.sparkSession, "substring-dedup") as workspace:
        passages = _route_passages(
            workspace, docs, window, shard_words // WORDS_PER_SECTION
        )
        duplicate_spans = materialize_result(
            "repeated-spans", _search_shards(workspace, passages, window, shard_words)
        )

    def deduplicate_text(findings: Column) -> Column:
        result_schema = (
            f"text string, n_words long, n_removed long, removed {SPANS_SCHEMA}"
        )
        spans = coalesce(findings["spans"], array())
        return text_udf_column(
            docs.sparkSession,
            _remove_spans,
            result_schema,
            text=text_or_empty(),
            spans=spans,
        )

    return join_findings(docs, duplicate_spans, deduplicate_text)


def _route_passages(
    workspace: CheckpointWorkspace, docs: DataFrame, window: int, max_sections: int
) -> DataFrame:
    """Return candidate duplicate passages with `route`, `text`, `POSITION_COLUMNS` and the `end` word offset."""
    texts = select_keyed_texts(docs).select(
        *DOC_KEY, "text", shiftright(xxhash64(*DOC_KEY), SECTION_BITS).alias("owner")
    )
    estimated_words = (
        texts.agg(F.sum(octet_length("text"))).first()[0] or 0
    ) // BYTES_PER_WORD
    estimated_anchors = 2 * estimated_words // (window - _anchor_length(window) + 2)
    duplicate_anchors = workspace.store(
        "anchors",
        find_duplicate_keys(
            texts, DOC_KEY, partial(_anchors_by_section, window), estimated_anchors
        ),
    )
    routing_key = when(count("*") <= max_sections, F.min("holder")).otherwise(
        col("key")
    )
    anchor_routes = workspace.store(
        "homes", duplicate_anchors.groupBy("key").agg(routing_key.alias("home"))
    )
    grouped_by_doc = duplicate_anchors.join(anchor_routes, "key").groupBy(
        shiftright("holder", SECTION_BITS).alias("owner")
    )
    doc_routes = workspace.store(
        "routes", grouped_by_doc.agg(collect_set(struct("key", "home")).alias("homes"))
    )
    schema = "route long, text string, doc long, version long, start long, end long"
    return workspace.store(
        "passages",
        map_texts(
            texts.join(doc_routes, "owner"), partial(_extract_passages, window), schema
        ),
    )


def _search_shards(
    workspace: CheckpointWorkspace, passages: DataFrame, window: int, shard_words: int
) -> DataFrame:
    """Return each document's duplicate `spans`, which may overlap. Later copies of an indexed passage match in full."""
    distinct_passages = workspace.store("distinct", _earliest(passages))
    word_count = F.sum(col("end") - col("start"))
    skewed_routes = Lookup(
        distinct_passages.groupBy("route")
        .agg(word_count.alias("words"))
        .filter(col("words") > shard_words)
    ).side
    windows = _explode_windows(
        distinct_passages.join(skewed_routes, "route", "left_semi"), window
    )
    distinct_windows = workspace.store("distinct-windows", _earliest(windows))

    indexed_passages = distinct_passages.join(
        skewed_routes, "route", "left_anti"
    ).unionByName(distinct_windows)
    num_shards = max(
        get_parallelism(passages.sparkSession),
        math.ceil((indexed_passages.agg(word_count).first()[0] or 0) / shard_words),
    )
    shard_id = pmod(xxhash64("route"), lit(num_shards))
    search = partial(_search_shard, window)
    matches = [
        map_shards(
            indexed_passages,
            shard_id,
            search,
            "doc long, version long, start long, end long",
        ),
        passages.join(distinct_passages, POSITION_COLUMNS, "left_anti"),
        windows.join(distinct_windows, POSITION_COLUMNS, "left_anti"),
    ]
    return (
        union_all(matches)
        .groupBy(*DOC_KEY)
        .agg(collect_set(struct("start", "end")).alias("spans"))
    )


def _earliest(passages: DataFrame) -> DataFrame:
    first_occurrences = passages.groupBy("route", "text").agg(
        F.min(struct(*POSITION_COLUMNS, "end")).alias("place")
    )
    return first_occurrences.select("route", "text", "place.*")


def _explode_windows(passages: DataFrame, window: int) -> DataFrame:
    """Explode passages into one row per window, routed by a hash of the window's text."""

    def build_window_texts(words: Column) -> Column:
        starts = index_range(size(words) - window + 1)
        return transform(
            starts, lambda start: array_join(F.slice(words, start + 1, window), " ")
        )

    windows = passages.select(
        *POSITION_COLUMNS,
        posexplode(let(split("text", " "), build_window_texts)).alias("step", "text"),
    )
    start = col("start") + col("step")
    return windows.withColumns(
        {"route": xxhash64("text"), "start": start, "end": start + window}
    ).drop("step")


def _anchor_length(window: int) -> int:
    return math.ceil(window * ANCHOR_FRACTION)


class _Windows:
    """Sliding windows over a batch of texts: whether a full window starts at each word, and its anchor."""

    def __init__(self, texts: pa.Array, window: int):
        self.words = Words(texts)
        self.whole = np.arange(len(self.words)) + window <= np.repeat(
            self.words.offsets[1:], self.words.counts
        )
        self._grams = ngram_hashes(
            np.pad(self.words.hashes, (0, window - 1)), _anchor_length(window)
        )
        self._reach = window - _anchor_length(window) + 1
        self.anchors = sliding_reduce(self._grams, self._reach, np.minimum) * self.whole

    def anchor_places(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the hash and starting word index of each n-gram that is the minimum of a window containing it."""
        max_anchors = sliding_reduce(
            np.pad(self.anchors, self._reach - 1), self._reach, np.maximum
        )
        word_indices = np.flatnonzero((self._grams == max_anchors)[: len(self.words)])
        return self._grams[word_indices], word_indices


def _anchors_by_section(
    window: int, batch: pa.RecordBatch
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    for docs in iter_text_slices(batch):
        windows = _Windows(docs["text"], window)
        anchors, word_indices = windows.anchor_places()
        doc_indices, positions = windows.words.locate(word_indices)
        yield anchors, (
            docs["owner"].to_numpy()[doc_indices] << SECTION_BITS
        ) + positions // SECTION_WORDS


def _window_routes(
    windows: _Windows, anchor_routes: pa.StructArray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the starting word index and routing key of each window whose anchor is in `anchor_routes`."""
    route_indices = (
        pc.index_in(windows.anchors.view(np.int64), anchor_routes.field("key"))
        .fill_null(-1)
        .to_numpy()
    )
    starts = np.flatnonzero((route_indices >= 0) & windows.whole)
    return starts, anchor_routes.field("home").to_numpy()[route_indices[starts]]


def _extract_passages(window: int, docs: pa.RecordBatch) -> pa.RecordBatch:
    windows = _Windows(docs["text"], window)
    words = windows.words
    starts, routes = _window_routes(windows, docs["homes"].flatten())
    doc_indices, positions = words.locate(starts)
    after_gap = run_start_mask(starts - np.arange(len(starts)))
    first_windows = np.flatnonzero(
        after_gap
        | run_start_mask(routes)
        | run_start_mask(doc_indices)
        | run_start_mask(positions // SECTION_WORDS)
    )
    lengths = np.diff(first_windows, append=len(starts)) + window - 1
    byte_ranges = zip(
        words.starts[starts[first_windows]].tolist(),
        words.ends[starts[first_windows] + lengths - 1].tolist(),
    )
    texts = pa.array(
        [b" ".join(words.data[start:end].split()) for start, end in byte_ranges],
        pa.string(),
    )
    key_columns = {
        name: docs[name].take(doc_indices[first_windows]) for name in DOC_KEY
    }
    return pa.record_batch(
        {
            "route": routes[first_windows],
            "text": texts,
            **key_columns,
            "start": positions[first_windows],
            "end": positions[first_windows] + lengths,
        }
    )


def _search_shard(window: int, _: int, passages: pa.Table) -> pa.Table:
    passages = passages.sort_by([(name, "ascending") for name in POSITION_COLUMNS])
    words = pc.split_pattern(passages["text"].combine_chunks(), " ")
    offsets = words.offsets.to_numpy()
    symbols = np.insert(
        words.flatten().dictionary_encode().indices.to_numpy() + 1,
        offsets[1:],
        SEPARATOR,
    )
    passage_offsets = offsets + np.arange(len(offsets))
    run_starts, run_ends = find_true_runs(
        FMIndex(symbols, window).matching_statistics(symbols) >= window
    )
    passage_indices = passage_offsets.searchsorted(run_starts, side="right") - 1
    shift = (
        passages["start"].to_numpy()[passage_indices] - passage_offsets[passage_indices]
    )
    key_columns = {name: passages[name].take(passage_indices) for name in DOC_KEY}
    return pa.table(
        key_columns
        | {"start": run_starts + shift, "end": run_ends + shift + window - 1}
    )


def _remove_spans(docs: pa.RecordBatch) -> pa.Array:
    words = Words(docs["text"])
    flat_spans = docs["spans"].flatten()
    spans = list(
        zip(
            flat_spans.field("start").to_numpy().tolist(),
            flat_spans.field("end").to_numpy().tolist(),
        )
    )
    span_offsets = lengths_to_offsets(docs["spans"].value_lengths().to_numpy())
    removed_spans = [
        merge_spans(spans[start:end]) for start, end in pairwise(span_offsets)
    ]
    texts = []
    for doc_index, doc_spans in enumerate(removed_spans):
        word_starts = words.starts[
            words.offsets[doc_index] : words.offsets[doc_index + 1]
        ]
        segments = []
        cursor = words.bounds[doc_index]
        text_end = words.bounds[doc_index + 1] - 1
        for start, end in doc_spans:
            segments.append(words.data[cursor : word_starts[start]])
            cursor = word_starts[end] if end < len(word_starts) else text_end
        texts.append(b"".join([*segments, words.data[cursor:text_end]]))
    return to_structs(
        text=pa.array(texts, pa.string()),
        n_words=words.counts,
        n_removed=pa.array(
            [
                sum(end - start for start, end in doc_spans)
                for doc_spans in removed_spans
            ],
            pa.int64(),
        ),
        removed=pa.array(removed_spans, SPAN_LIST_TYPE),
    )

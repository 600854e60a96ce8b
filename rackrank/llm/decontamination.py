"""Detect benchmark contamination in training text, including edited copies of test items.

Uses seed-and-extend matching: short n-grams from the benchmark items are joined to their occurrences
in a single pass over the corpus, and only the passages around those positions are aligned with the item.
Words are lowercased alphanumeric runs.

Frequent seeds are not pruned, because the seeds that survive in edited copies become frequent as a result.
Most passages that share only a common phrase are skipped before alignment using an upper bound on their score.

The benchmark can be arbitrarily large: only a size-capped Bloom filter is broadcast, to drop
non-seed n-grams before the joins.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    bit_or,
    call_function,
    col,
    collect_list,
    collect_set,
    inline,
    lit,
    monotonically_increasing_id,
    shiftright,
    struct,
)

from rackrank.llm.alignment import MATCH, Alignment, align, score_upper_bound
from rackrank.llm.arrays import ngram_hashes, merge_spans
from rackrank.llm.frames import (
    DOC_KEY,
    filter_by_key,
    select_keyed_texts,
    text_or_empty,
)
from rackrank.llm.tasks import map_texts, text_udf_column
from rackrank.llm.words import LETTERS_AND_DIGITS, Words
from rackrank.llm.workspace import CheckpointWorkspace, materialize_result

NON_ASCII_PUNCTUATION = r"[^\x00-\x7F\pL\pN\pM]"
FILTER_BYTES_PER_SEED = 256
MAX_FILTER_BYTES = 32 << 20
LEAKS_SCHEMA = (
    "array<struct<item: long, score: long, similarity: double, start: long, end: long>>"
)
LEAK_TYPE = pa.struct(
    {
        "item": pa.int64(),
        "score": pa.int64(),
        "similarity": pa.float64(),
        "start": pa.int64(),
        "end": pa.int64(),
    }
)


@dataclass(frozen=True)
class LeakRules:
    """Seed length and leak thresholds. A matching word scores 2; a substitution, insertion or deletion costs 1.

    seed_words: seed n-gram length. Shorter items have no seeds and are never detected.
    min_similarity: fraction of the item's maximum score at which an alignment counts as a leak.
    min_words: minimum score, expressed in matching words. Shorter items must match in full.
    sure_words: score, expressed in matching words, that counts as a leak regardless of item length.
    """

    seed_words: int = 3
    min_similarity: float = 0.5
    min_words: int = 7
    sure_words: int = 13

    def min_score(self, item_length: int) -> int:
        """Return the minimum alignment score that counts as a leak for an item of `item_length` words."""
        required_words = min(
            item_length,
            self.sure_words,
            max(self.min_words, self.min_similarity * item_length),
        )
        return math.ceil(MATCH * required_words)


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, rules: LeakRules = LeakRules()
) -> DataFrame:
    """Return one row per matching pair of document and `benchmark` item (`item_id`, `text`).

    The output has `doc_id`, `item_id`, and the best alignment's `score`, `similarity` (0 to 1)
    and word span [`start`, `end`) in the document. Ties resolve to the first passage.

    Null or empty text on either side never matches. Null IDs are preserved. Duplicate rows in
    either table count once, empty input yields no rows, and other columns are ignored.
    """
    return _find_keyed_leaks(docs, benchmark, rules).select(
        "doc_id", "item_id", "score", "similarity", "start", "end"
    )


def decontaminate(
    docs: DataFrame, benchmark: DataFrame, rules: LeakRules = LeakRules()
) -> DataFrame:
    """Return uncontaminated rows unchanged, including those that share an ID with a contaminated row."""
    return filter_by_key(docs, _find_keyed_leaks(docs, benchmark, rules), keep=False)


def _find_keyed_leaks(
    docs: DataFrame, benchmark: DataFrame, rules: LeakRules
) -> DataFrame:
    with CheckpointWorkspace(docs.sparkSession, "decontamination") as workspace:
        distinct_items_df = benchmark.select(
            "item_id", text_or_empty().alias("text")
        ).distinct()
        items_df = workspace.store(
            "items", distinct_items_df.withColumn("item", monotonically_increasing_id())
        )
        texts_df = select_keyed_texts(docs).drop("doc_id")
        seeds_df = workspace.store(
            "seeds",
            _grams(items_df.select("item", "text"), rules)
            .select("item", "seed")
            .distinct(),
        )
        hits_df = _grams(texts_df, rules, _build_seed_filter(seeds_df)).join(
            seeds_df, "seed"
        )
        positions_df = workspace.store(
            "places",
            hits_df.groupBy(*DOC_KEY, "item").agg(collect_set("place").alias("places")),
        )
        candidate_items_df = (
            positions_df.join(items_df, "item")
            .groupBy(*DOC_KEY)
            .agg(collect_list(struct("item", "text", "places")).alias("items"))
        )
        candidates_df = (
            select_keyed_texts(filter_by_key(docs, positions_df, keep=True))
            .dropDuplicates(DOC_KEY)
            .join(candidate_items_df, DOC_KEY)
        )
        udf_inputs = {name: col(name) for name in ("text", "items")}
        leaks_col = text_udf_column(
            docs.sparkSession, partial(_align_items, rules), LEAKS_SCHEMA, **udf_inputs
        )
        leaks_df = candidates_df.select(*DOC_KEY, "doc_id", inline(leaks_col))
        return materialize_result("leaks", leaks_df.join(items_df.drop("text"), "item"))


def _build_seed_filter(seeds_df: DataFrame) -> Broadcast:
    """Broadcast a Bloom filter indexed by each seed's low bits. Saturation adds work but no false negatives."""
    num_bytes = min(
        MAX_FILTER_BYTES,
        1 << (FILTER_BYTES_PER_SEED * (seeds_df.count() + 1)).bit_length(),
    )
    bit_index = col("seed").bitwiseAND(8 * num_bytes - 1)
    mask = call_function("shiftleft", lit(1).cast("long"), (bit_index % 64).cast("int"))
    cells = (
        seeds_df.groupBy(shiftright(bit_index, 6).alias("cell"))
        .agg(bit_or(mask).alias("bits"))
        .toArrow()
    )
    bitmap = np.zeros(num_bytes // 8, "<i8")
    bitmap[cells["cell"].to_numpy()] = cells["bits"].to_numpy()
    return seeds_df.sparkSession.sparkContext.broadcast(bitmap.view(np.uint8))


def _grams(
    texts_df: DataFrame, rules: LeakRules, wanted: Broadcast | None = None
) -> DataFrame:
    """Explode `text` into n-gram hashes (`seed`) and positions (`place`), optionally filtered by `wanted`."""
    passthrough_fields = [
        f"{name} {dtype}" for name, dtype in texts_df.dtypes if name != "text"
    ]
    schema = ", ".join([*passthrough_fields, "seed long, place long"])
    return map_texts(
        texts_df, partial(_find_seed_ngrams, rules.seed_words, wanted), schema
    )


def _normalize_words(texts: pa.Array) -> Words:
    return Words(
        pc.replace_substring_regex(pc.utf8_lower(texts), NON_ASCII_PUNCTUATION, " "),
        LETTERS_AND_DIGITS,
    )


def _find_seed_ngrams(
    width: int, wanted: Broadcast | None, batch: pa.RecordBatch
) -> pa.RecordBatch:
    words = _normalize_words(batch["text"])
    ngrams = ngram_hashes(words.hashes, width).view(np.int64)
    if wanted is None:
        starts = np.arange(len(ngrams))
    else:
        filter_bytes = wanted.value.take(ngrams >> 3 & (len(wanted.value) - 1))
        starts = np.flatnonzero(filter_bytes >> (ngrams.astype(np.uint8) & 7) & 1)
    row_indices, positions = words.locate(starts)
    in_bounds = positions + width <= words.counts[row_indices]
    starts, row_indices, positions = (
        starts[in_bounds],
        row_indices[in_bounds],
        positions[in_bounds],
    )
    passthrough_columns = {
        name: batch[name].take(row_indices)
        for name in batch.schema.names
        if name != "text"
    }
    return pa.record_batch(
        passthrough_columns | {"seed": ngrams[starts], "place": positions}
    )


def _align_items(rules: LeakRules, docs: pa.RecordBatch) -> pa.Array:
    def hash_words(texts: pa.Array) -> list[np.ndarray]:
        words = _normalize_words(texts)
        return np.split(words.hashes, words.offsets[1:-1])

    items = docs["items"].flatten()
    doc_word_hashes = hash_words(docs["text"])
    doc_indices = np.repeat(
        np.arange(len(docs)), docs["items"].value_lengths().to_numpy()
    )
    item_keys = items.field("item").to_pylist()
    seed_positions = items.field("places").to_pylist()
    leaks: list[list[tuple]] = [[] for _ in doc_word_hashes]
    for doc_index, item_key, item, positions in zip(
        doc_indices, item_keys, hash_words(items.field("text")), seed_positions
    ):
        if best := _find_best_alignment(
            item, doc_word_hashes[doc_index], positions, rules.min_score(len(item))
        ):
            leaks[doc_index].append(
                (
                    item_key,
                    best.score,
                    best.score / (MATCH * len(item)),
                    best.start,
                    best.end,
                )
            )
    return pa.array(leaks, pa.list_(LEAK_TYPE))


def _find_best_alignment(
    item: np.ndarray, text: np.ndarray, positions: list[int], min_score: int
) -> Alignment | None:
    """Return the best alignment around the seed positions, using windows wide enough for any qualifying match."""
    radius = (MATCH + 1) * len(item) - min_score
    alignments = [
        Alignment(match.score, start + match.start, start + match.end)
        for start, end in merge_spans(
            (max(0, position - radius), position + radius) for position in positions
        )
        if score_upper_bound(item, text[start:end]) >= min_score
        and (match := align(item, text[start:end], min_score))
    ]
    return max(alignments, key=lambda alignment: alignment.score, default=None)

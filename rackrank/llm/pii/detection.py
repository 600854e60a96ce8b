"""Detect PII in documents using pattern matching and a CRF tagger. Tagging requires no shuffle."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import partial
from itertools import batched, groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, substring, xxhash64

from rackrank.llm.arrays import merge_spans, sliding_reduce, to_structs, find_true_runs
from rackrank.llm.frames import text_or_empty, with_struct_fields
from rackrank.llm.pii.crf import Example, SemiMarkovCRF
from rackrank.llm.pii.examples import generate_labelled_sentences
from rackrank.llm.pii.features import (
    CUE_PATTERN,
    PROPER_NOUN_PATTERN,
    CUE_WINDOW,
    MAX_ENTITY_TOKENS,
    Tokens,
    find_candidate_segments,
    tokenize,
)
from rackrank.llm.pii.patterns import KINDS, Span, find_pattern_spans
from rackrank.llm.tasks import text_udf_column

SPANS_SCHEMA = (
    "spans array<struct<kind: string, start: long, end: long, by_pattern: boolean>>"
)
SPAN_TYPE = pa.struct(
    {
        "kind": pa.string(),
        "start": pa.int64(),
        "end": pa.int64(),
        "by_pattern": pa.bool_(),
    }
)
MARGIN_TOKENS = MAX_ENTITY_TOKENS + CUE_WINDOW + 2
CHUNK_TOKENS = 1024
BATCH_TOKENS = 1 << 13
SLICE_BYTES = 2 << 20


class _TokenChunk(NamedTuple):
    """Tokens decoded together, from the text at index `text`. Only entities starting in the `owned` range are kept."""

    text: int
    tokens: Tokens
    owned: range


def fit_tagger(
    docs: DataFrame,
    sample_documents: int = 200,
    sample_chars: int = 400,
    sentences: int = 4000,
    labelled: Sequence[tuple[str, Sequence[Span]]] = (),
    epochs: int = 2,
    seed: int = 42,
) -> SemiMarkovCRF:
    """Train the CRF on a bounded dataset: `sentences` synthetic sentences plus any manually `labelled` examples.

    Synthetic sentences mix fake PII and non-PII numbers with words sampled from the corpus, using
    the first `sample_chars` characters of up to `sample_documents` texts selected by hash.
    An empty DataFrame still yields a model. Raises ValueError if a labelled span is not a candidate segment.
    """
    sample_key = xxhash64("doc_id", "text") / 2.0**64 + 0.5
    # Prefilter by hash; otherwise every task would send a full sample of its own.
    prefiltered = docs.filter(sample_key * docs.count() <= 2 * sample_documents)
    excerpts = prefiltered.select(
        sample_key.alias("lot"),
        substring(text_or_empty(), 1, sample_chars).alias("text"),
    )
    sample = excerpts.distinct().orderBy("lot").limit(sample_documents)
    synthetic = generate_labelled_sentences(
        [row.text for row in sample.collect()], sentences, seed
    )
    examples = [_build_example(*sentence) for sentence in synthetic] + [
        _validate_example(_build_example(*sentence)) for sentence in labelled
    ]
    return SemiMarkovCRF.fit(examples, epochs, seed)


def find_personal_data(docs: DataFrame, tagger: SemiMarkovCRF) -> DataFrame:
    """Add PII `spans`, each with a `kind`, `start` and exclusive `end` in code points, ordered by kind and start.

    Email addresses, IPv4 addresses, card numbers and international phone numbers that pass validation
    are always reported, with `by_pattern` set. The tagger adds entities that do not overlap those matches:
    other formats of the same kinds, national ids, secrets, person names and street addresses.

    Texts are never truncated, and null or empty text has no spans. Duplicate rows get the same result.
    Other columns, null or not, pass through unless named `spans`.
    """
    model = docs.sparkSession.sparkContext.broadcast(
        (tagger.weights, tagger.transitions)
    )
    return with_struct_fields(
        docs,
        text_udf_column(
            docs.sparkSession,
            partial(_tag_batch, model),
            SPANS_SCHEMA,
            SLICE_BYTES,
            text=text_or_empty(),
        ),
    )


def mask_personal_data(tagged: DataFrame) -> DataFrame:
    """Replace `spans` in `text` with placeholders like [EMAIL]. Overlapping or adjacent spans merge under the first kind."""
    masked = text_udf_column(
        tagged.sparkSession,
        _mask_batch,
        "text string",
        text=text_or_empty(),
        spans=col("spans"),
    )
    return with_struct_fields(tagged, masked)


def tag_texts(tagger: SemiMarkovCRF, texts: Sequence[str]) -> list[list[Span]]:
    """Return the entities the CRF finds in each text. Chunks are bucketed by length for batched decoding."""
    entities: list[list[Span]] = [[] for _ in texts]
    chunks = [
        chunk
        for text_index, text in enumerate(texts)
        for chunk in _iter_candidate_chunks(text_index, tokenize(text))
    ]
    chunks.sort(key=lambda chunk: len(chunk.tokens.traits))
    for length_bits, bucket in groupby(
        chunks, lambda chunk: len(chunk.tokens.traits).bit_length()
    ):
        for batch in batched(bucket, max(1, BATCH_TOKENS >> length_bits)):
            for (text_index, tokens, owned), spans in zip(
                batch, tagger.decode([chunk.tokens.traits for chunk in batch])
            ):
                entities[text_index] += [
                    Span(kind, int(tokens.starts[start]), int(tokens.ends[end - 1]))
                    for kind, start, end in spans
                    if start in owned
                ]
    return [sorted(spans, key=lambda span: span.start) for spans in entities]


def _iter_candidate_chunks(text: int, tokens: Tokens) -> Iterator[_TokenChunk]:
    """Yield the tokens near cues and proper nouns, where all candidates lie. Long runs become overlapping chunks."""
    is_anchor = tokens.traits["cue"] + tokens.traits["proper"] > 0
    is_near_anchor = sliding_reduce(
        np.pad(is_anchor, MARGIN_TOKENS), 2 * MARGIN_TOKENS + 1, np.logical_or
    )
    for start, end in zip(*find_true_runs(is_near_anchor)):
        for owned_start in range(start, end, CHUNK_TOKENS):
            chunk_start, chunk_end = max(start, owned_start - MARGIN_TOKENS), min(
                end, owned_start + CHUNK_TOKENS + MARGIN_TOKENS
            )
            chunk_tokens = Tokens(
                *(column[chunk_start:chunk_end].copy() for column in tokens)
            )
            yield _TokenChunk(
                text,
                chunk_tokens,
                range(
                    owned_start - chunk_start, owned_start - chunk_start + CHUNK_TOKENS
                ),
            )


def _build_example(text: str, spans: Sequence[Span]) -> Example:
    tokens = tokenize(text)
    sorted_spans = sorted(spans, key=lambda span: span[1])
    return tokens.traits, [
        Span(kind, *tokens.starts.searchsorted(bounds).tolist())
        for kind, *bounds in sorted_spans
    ]


def _validate_example(example: Example) -> Example:
    segments = find_candidate_segments([example[0]])
    candidate_bounds = set(
        zip(
            (segments.last + 1 - segments.length).tolist(), (segments.last + 1).tolist()
        )
    )
    if any(
        kind not in KINDS or (start, end) not in candidate_bounds
        for kind, start, end in example[1]
    ):
        raise ValueError(
            f"A labelled span must be of a known kind, up to {MAX_ENTITY_TOKENS} tokens, "
            "and near a cue or a run of capitalized words other than a sentence's first word alone."
        )
    return example


def _tag_batch(model: Broadcast, docs: pa.RecordBatch) -> pa.Array:
    candidate_mask = pc.or_(
        *(
            pc.match_substring_regex(docs["text"], pattern)
            for pattern in (CUE_PATTERN, PROPER_NOUN_PATTERN)
        )
    )
    texts = docs["text"].filter(candidate_mask).to_pylist()
    tagged = map(
        _merge_pattern_spans, texts, tag_texts(SemiMarkovCRF(*model.value), texts)
    )
    return to_structs(
        spans=pa.array(
            [
                next(tagged) if is_candidate else []
                for is_candidate in candidate_mask.to_pylist()
            ],
            pa.list_(SPAN_TYPE),
        )
    )


def _merge_pattern_spans(
    text: str, entities: list[Span]
) -> list[tuple[str, int, int, bool]]:
    spans, is_covered = [], np.zeros(len(text), bool)
    for by_pattern, matches in ((True, find_pattern_spans(text)), (False, entities)):
        for kind, start, end in matches:
            if by_pattern or not is_covered[start:end].any():
                is_covered[start:end] = True
                spans.append((kind, start, end, by_pattern))
    return sorted(spans, key=lambda span: (KINDS.index(span[0]), span[1]))


def _mask_batch(docs: pa.RecordBatch) -> pa.Array:
    masked = []
    for text, spans in zip(docs["text"].to_pylist(), docs["spans"].to_pylist()):
        kind_by_start = {span["start"]: span["kind"] for span in reversed(spans or [])}
        parts, cursor = [], 0
        for start, end in merge_spans(
            (span["start"], span["end"]) for span in spans or []
        ):
            parts += [text[cursor:start], f"[{kind_by_start[start].upper()}]"]
            cursor = end
        masked.append("".join([*parts, text[cursor:]]))
    return to_structs(text=pa.array(masked, pa.string()))

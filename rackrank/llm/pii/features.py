"""Tokenization, candidate segment generation and segment-level feature hashing for PII detection."""

from __future__ import annotations

import re
import unicodedata
import zlib
from collections.abc import Sequence
from functools import lru_cache
from typing import NamedTuple

import numpy as np

from rackrank.llm.arrays import GOLDEN_GAMMA

MAX_ENTITY_TOKENS = 16
FEATURE_BITS = 17
# A segment is near a cue if it contains one or starts at most this many tokens after one. Tokens with a digit are cues.
CUE_WINDOW = 4
CUE_WORDS = frozenset(
    "dot mr mrs ms mx dr prof herr frau mme sra name password passwd secret token key".split()
)
# Prefilter: a text that does not match this pattern contains no cues.
CUE_PATTERN = rf"(?i)[0-9@]|(^|[^a-z])({'|'.join(sorted(CUE_WORDS))})([^a-z]|$)"
# A run of capitalized words is a candidate even without a cue. A text that does not match this RE2 pattern has
# capital letters only at the start of sentences.
PROPER_NOUN_PATTERN = r"([^.!?\s]|[\p{Lu}\p{Lt}][.!?])\s*[\p{Lu}\p{Lt}]"
NAME_CONNECTORS = frozenset(
    "- ' ’ . al bin da de del den der di dos du el la le van von".split()
)
# Used only as a feature: unlisted names are detected from their word shape and context.
GIVEN_NAMES = frozenset("""
    ahmed aisha alice ali amir ana andrea andrew anna anne antonio barbara carlos carmen charles claire daniel david
    elena elizabeth emily emma eva fatima francisco george hannah hans helen hiroshi ibrahim isabel ivan james jane
    javier jean jennifer jessica john jorge josé joseph juan julia jürgen karen klaus laura linda lisa lucas luis
    manuel margaret maria maría marie mary matthew mei michael michel miguel mohammed monika nathalie nicolas olga
    olivia omar patricia paul pedro peter philippe pierre priya rahul richard robert sabine sara sarah sofia sophie
    stefan steven susan thomas ursula wei william wolfgang yuki
    """.split())

TOKEN = re.compile(r"[^\W_]+|\S")
HEXADECIMAL = re.compile(r"[0-9a-fA-F]+")
# A segment's class bitmask has one bit per token class listed here, one for all other classes and one for whitespace.
TOKEN_CLASSES = (
    "number",
    "mixed",
    "lower",
    "title",
    "upper",
    "at",
    "dot",
    *"@.,:-_/+()[]=\"'",
)
SPACE_BIT = 1 << len(TOKEN_CLASSES) + 1

# `proper` marks a capitalized token that does not start a sentence. The period after an initial does not end one.
TRAITS_DTYPE = np.dtype(
    [
        (name, "<u4")
        for name in (
            "word",
            "shape",
            "kind",
            "chars",
            "digits",
            "alphanumeric",
            "opens",
            "cue",
            "spaced",
        )
    ]
    + [(name, "<u4") for name in ("capital", "joint", "given", "stop", "proper")]
)


class Tokens(NamedTuple):
    """A tokenized text: each token's `TRAITS_DTYPE` record and code point offsets."""

    traits: np.ndarray
    starts: np.ndarray
    ends: np.ndarray


class Segments(NamedTuple):
    """Candidate segments for a batch of token sequences padded to `shape`. `features` has one row per template."""

    shape: tuple[int, int]
    sequence: np.ndarray
    last: np.ndarray
    length: np.ndarray
    features: np.ndarray


def tokenize(text: str) -> Tokens:
    """Split text into alphanumeric runs, with every other non-whitespace character as its own token."""
    starts, ends = np.fromiter(
        (match.span() for match in TOKEN.finditer(text)), (np.int64, 2)
    ).T
    traits = np.frombuffer(
        bytearray().join(map(_encode_traits, TOKEN.findall(text))), TRAITS_DTYPE
    )
    traits["spaced"][1:] = starts[1:] > ends[:-1]
    ends_sentence = traits["stop"] > 0
    is_initial = (traits["capital"] > 0) & (traits["chars"] == 1)
    ends_sentence[1:] &= ~is_initial[:-1] | (traits["spaced"][1:] > 0)
    traits["proper"][1:] = traits["capital"][1:] * ~ends_sentence[:-1]
    traits["joint"][ends_sentence] = False
    return Tokens(traits, starts, ends)


@lru_cache(maxsize=1 << 16)
def _encode_traits(token: str) -> bytes:
    word = token.lower()
    num_digits = len(re.findall("[0-9]", token))
    if num_digits == len(token):
        kind = "number"
        shape = f"number {min(num_digits, 20)} {num_digits == 3 and token > '255'}"
    elif num_digits:
        kind = "mixed"
        shape = f"mixed {min(len(token).bit_length(), 6)} {bool(HEXADECIMAL.fullmatch(token))}"
    elif word in ("at", "dot") or not token.isalnum():
        kind = shape = word
    else:
        kind = shape = (
            "title" if token.istitle() else "upper" if token.isupper() else "lower"
        )
    class_bit = 1 << (
        TOKEN_CLASSES.index(kind) if kind in TOKEN_CLASSES else len(TOKEN_CLASSES)
    )
    is_cue = num_digits > 0 or token == "@" or word in CUE_WORDS
    hashes = zlib.crc32(word.encode()), zlib.crc32(shape.encode())
    flags = token.isalnum(), token.isalnum() or token in "+(", is_cue, True
    is_capitalized = unicodedata.category(token[0]) in ("Lu", "Lt")
    name_flags = (
        is_capitalized,
        word in NAME_CONNECTORS,
        is_capitalized and word in GIVEN_NAMES,
        token in ".!?",
        False,
    )
    return np.array(
        (*hashes, class_bit, len(token), num_digits, *flags, *name_flags), "<u4"
    ).tobytes()


def find_candidate_segments(sequences: Sequence[np.ndarray]) -> Segments:
    """Find all segments near a cue that have valid entity boundaries, and all runs of capitalized words.

    A single word at the start of a sentence does not count as a run. Every sequence gets at least one padding token.
    """
    padded = np.zeros((len(sequences), max(map(len, sequences)) + 1), TRAITS_DTYPE)
    padded["spaced"] = True
    for row, traits in zip(padded, sequences):
        row[: len(traits)] = traits
    token = {name: padded[name].ravel().astype(np.int64) for name in TRAITS_DTYPE.names}
    width = padded.shape[1]

    last = np.repeat(np.flatnonzero(token["alphanumeric"]), MAX_ENTITY_TOKENS)
    first = last - np.resize(np.arange(MAX_ENTITY_TOKENS), len(last))
    seq_start = last - last % width
    near_cue = _last_true_indices(token["cue"])[last] >= np.maximum(
        first - CUE_WINDOW, seq_start
    )
    only_name_tokens = (
        _last_true_indices(token["capital"] + token["joint"] == 0)[last] < first
    )
    capitalized_ends = (
        token["capital"].take(first, mode="clip") * token["capital"][last] > 0
    )
    name_like = (
        only_name_tokens
        & capitalized_ends
        & (_last_true_indices(token["proper"])[last] >= first)
    )
    is_candidate = (
        (first >= seq_start)
        & (near_cue | name_like)
        & (token["opens"].take(first, mode="clip") > 0)
    )
    first = first[is_candidate]
    last = last[is_candidate]
    seq_start = seq_start[is_candidate]
    templates = _apply_feature_templates(
        token,
        first,
        last,
        seq_start,
        near_cue[is_candidate] + 2 * name_like[is_candidate],
    )
    features = np.stack(
        [
            _hash_features(template_id, parts)
            for template_id, parts in enumerate(templates)
        ]
    )
    return Segments(
        padded.shape, last // width, last % width, last - first + 1, features
    )


def _apply_feature_templates(
    token: dict[str, np.ndarray],
    first: np.ndarray,
    last: np.ndarray,
    seq_start: np.ndarray,
    reason_flags: np.ndarray,
) -> list[tuple[np.ndarray, ...]]:
    """Return, for each template, the per-segment values that are hashed together into one feature.

    `reason_flags` records why each segment is a candidate: 1 = near a cue, 2 = run of capitalized words, 3 = both.
    """
    word, shape, kind, spaced = (
        token[name] for name in ("word", "shape", "kind", "spaced")
    )
    last_offset = last - first

    def sum_segments(field: str) -> np.ndarray:
        prefix_sums = np.cumsum(token[field])
        return prefix_sums[last] - prefix_sums[first] + token[field][first]

    def reduce_segments(
        initial: np.ndarray, values: np.ndarray, combine: np.ufunc, multiplier: int = 1
    ) -> np.ndarray:
        by_length = [initial]
        for offset in range(1, MAX_ENTITY_TOKENS):
            by_length.append(
                combine(by_length[-1] * multiplier, np.roll(values, -offset))
            )
        return np.stack(by_length)[last_offset, first]

    shape_hash = reduce_segments(shape, 2 * shape + spaced, np.add, 1_000_003)
    class_hash = reduce_segments(kind, 2 * kind + spaced, np.add, 1_000_003)
    class_mask = reduce_segments(kind, kind | spaced * SPACE_BIT, np.bitwise_or)
    num_digits = np.minimum(sum_segments("digits"), 21)
    log_length = np.log2(sum_segments("chars")).astype(np.int64)
    # Find the nearest word before the segment, skipping punctuation.
    prev_idx = np.r_[-1, _last_true_indices(token["alphanumeric"])][first]
    prev_word = np.where(prev_idx >= seq_start, word[prev_idx], 0)
    follows_cue_word = np.where(
        prev_idx >= seq_start,
        token["cue"][prev_idx] * (token["digits"][prev_idx] == 0),
        0,
    )
    name_like = reason_flags >> 1
    is_given_name = token["given"][first]
    proper = token["proper"]
    follows_initial = token["joint"][first - 1] * token["stop"][first - 1]
    maximal_run = name_like * (
        token["capital"][first - 1] + follows_initial + token["capital"][last + 1] == 0
    )
    full_name = maximal_run * (last_offset > 0)
    return [
        (shape_hash,),
        (class_hash,),
        (class_mask,),
        (class_mask, num_digits),
        (class_mask, log_length),
        (num_digits,),
        (last_offset,),
        (word[first],),
        (word[last],),
        (kind[first], kind[last]),
        (prev_word,),
        (prev_word, kind[first]),
        (follows_cue_word, np.minimum(sum_segments("cue"), 1)),
        (spaced[first], kind[first - 1]),
        (spaced[first], shape[first - 1], shape[first]),
        (spaced[last + 1], kind[last + 1], spaced.take(last + 2, mode="clip")),
        (spaced[last + 1], shape[last], shape[last + 1]),
        (reason_flags, follows_cue_word),
        (name_like, is_given_name),
        (
            name_like,
            is_given_name,
            proper[first],
            follows_cue_word,
            np.minimum(last_offset, 1),
        ),
        (name_like, proper[first - 1], follows_initial, proper[last + 1]),
        (maximal_run, full_name, proper[first], follows_cue_word),
        (maximal_run, class_hash, proper[first], follows_cue_word),
        (full_name, full_name * prev_word),
        (full_name, full_name * word[last + 1]),
        (full_name, proper[first], full_name * word[last + 1]),
    ]


def _last_true_indices(mask: np.ndarray) -> np.ndarray:
    """Return the index of the last true value at or before each position, or -1 if there is none."""
    return np.maximum.accumulate(np.where(mask, np.arange(len(mask)), -1))


def _hash_features(template_id: int, parts: tuple[np.ndarray, ...]) -> np.ndarray:
    state = np.full(len(parts[0]), template_id + 1, np.uint64) << np.uint64(48)
    for part in parts:
        state = (state ^ state >> np.uint64(32) ^ part.view(np.uint64)) * GOLDEN_GAMMA
    return (state >> np.uint64(64 - FEATURE_BITS)).astype(np.int32)

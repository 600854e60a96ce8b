"""Naive reference implementations of the corpus operators, used to verify the Spark jobs."""

from __future__ import annotations

import hashlib
import os
import re
import struct
import zlib
from collections import Counter
from collections.abc import Sequence
from functools import cache
from itertools import combinations
from pathlib import Path

from tokenizers import Tokenizer

Documents = Sequence[tuple[int, str | None]]

PII_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def sliding_windows(items: Sequence, width: int) -> list[tuple]:
    return [
        tuple(items[start : start + width]) for start in range(len(items) - width + 1)
    ]


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def pack_token_ids(ids: Sequence[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


def crc32(ids: Sequence[int]) -> int:
    return zlib.crc32(pack_token_ids(ids))


def tokenizer_path(name: str) -> str:
    return str(Path(os.environ["TOKENIZER_DIR"], name))


@cache
def tokenizer(name: str) -> Tokenizer:
    return Tokenizer.from_file(tokenizer_path(name))


@cache
def token_ids(text: str | None, name: str = "word_bpe_49k.json") -> list[int]:
    return tokenizer(name).encode(text or "", add_special_tokens=False).ids


def find_pii_spans(text: str | None) -> list[tuple[str, int, int]]:
    def is_valid(kind: str, value: str) -> bool:
        digits = [int(char) for char in reversed(value) if char.isdigit()]
        if kind == "ip":
            return all(int(octet) <= 255 for octet in value.split("."))
        if kind == "card":
            doubled = [2 * digit - 9 * (digit > 4) for digit in digits[1::2]]
            return (
                13 <= len(digits) <= 19 and (sum(digits[::2]) + sum(doubled)) % 10 == 0
            )
        return kind == "email" or 9 <= len(digits) <= 15

    matches = [
        (kind, match)
        for kind, pattern in PII_PATTERNS.items()
        for match in re.finditer(pattern, text or "")
    ]
    return [
        (kind, *match.span()) for kind, match in matches if is_valid(kind, match[0])
    ]


def base_measures(text: str | None) -> tuple[int, int, int, int, int, bool]:
    """Count words, word characters, symbols, duplicate lines and repeated words, and flag base rule failures."""
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    trigram_counts = Counter(sliding_windows(tokens, 3))
    repeated_positions = {
        start + offset
        for start, trigram in enumerate(sliding_windows(tokens, 3))
        if trigram_counts[trigram] > 1
        for offset in range(3)
    }
    n_symbols = sum(char in "#*$%&|<>" for char in text or "")
    failed = len(tokens) < 50 or 100 * len(repeated_positions) > 50 * len(tokens)
    return (
        len(tokens),
        len("".join(tokens)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
        failed,
    )


def remove_duplicate_ngrams(
    sequences: dict[int, list[str]], width: int
) -> dict[int, list[str]]:
    """Remove items covered by a previously seen n-gram, scanning sequences in document ID order."""
    seen, deduplicated = set(), {}
    for doc_id, items in sorted(sequences.items()):
        duplicate_positions = set()
        for start, ngram in enumerate(sliding_windows(items, width)):
            if ngram in seen:
                duplicate_positions.update(range(start, start + width))
            seen.add(ngram)
        deduplicated[doc_id] = [
            item for i, item in enumerate(items) if i not in duplicate_positions
        ]
    return deduplicated


def content_lines(text: str | None) -> list[str]:
    return [line.strip(" \t\v\f\r") for line in (text or "").split("\n") if words(line)]


def shingles(text: str | None, width: int) -> set[tuple]:
    tokens = words(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
    return set(sliding_windows(tokens, min(width, len(tokens)))) if tokens else set()


def components(
    docs: Documents, width: int, threshold_percent: int
) -> dict[int, tuple[int, int]]:
    """Return each document's shingle count and connected component ID using all-pairs Jaccard similarity."""
    shingle_sets = {
        doc_id: {hash(shingle) for shingle in shingles(text, width)}
        for doc_id, text in docs
    }
    labels = {doc_id: doc_id for doc_id in shingle_sets}
    for (small_id, small_set), (large_id, large_set) in combinations(
        sorted(shingle_sets.items(), key=lambda entry: len(entry[1])), 2
    ):
        if (
            small_set
            and 100 * len(small_set) >= threshold_percent * len(large_set)
            and labels[small_id] != labels[large_id]
        ):
            overlap = len(small_set & large_set)
            if 100 * overlap >= threshold_percent * (
                len(small_set) + len(large_set) - overlap
            ):
                min_label, max_label = sorted((labels[small_id], labels[large_id]))
                labels = {
                    doc_id: min_label if label == max_label else label
                    for doc_id, label in labels.items()
                }
    return {
        doc_id: (len(shingle_sets[doc_id]), labels[doc_id]) for doc_id in shingle_sets
    }


def alignment_score(item: Sequence, passage: Sequence) -> int:
    """Compute the Smith-Waterman local alignment score without vectorization."""
    best_score, prev_row = 0, [0] * (len(passage) + 1)
    for item_word in item:
        row = [0]
        for i, passage_word in enumerate(passage):
            row.append(
                max(
                    0,
                    prev_row[i] + (2 if item_word == passage_word else -1),
                    prev_row[i + 1] - 1,
                    row[i] - 1,
                )
            )
        best_score, prev_row = max(best_score, *row), row
    return best_score

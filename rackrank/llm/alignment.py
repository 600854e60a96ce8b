"""Smith-Waterman local alignment of word sequences, computing the scoring matrix one row at a time."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from rackrank.llm.arrays import GOLDEN_GAMMA, lengths_to_offsets

MATCH = 2
MISMATCH = -1
GAP = -1


class Alignment(NamedTuple):
    """Score of the best local alignment and its word span [`start`, `end`) in the passage."""

    score: int
    start: int
    end: int


def align(
    item: np.ndarray, passage: np.ndarray, min_score: int = 1
) -> Alignment | None:
    """Return the best local alignment, or None if below `min_score`. Memory is linear in the passage length."""
    score, item_end, end = _find_best_end(item, passage)
    if score < min_score:
        return None
    length = _find_best_end(item[:item_end][::-1], passage[:end][::-1])[2]
    return Alignment(score, end - length, end)


def score_upper_bound(item: np.ndarray, passage: np.ndarray) -> int:
    """Return an upper bound on the alignment score of unsigned word hashes without computing the scoring matrix.

    Only words present in the item can match. A bigram of such words that is absent from the item incurs a gap
    penalty, unless one word is left unmatched, which costs more than the gaps on both sides of it.
    """
    word_in_item = _isin(passage, item)
    bigram_in_item = _isin(
        passage[:-1] * GOLDEN_GAMMA + passage[1:], item[:-1] * GOLDEN_GAMMA + item[1:]
    )
    word_scores = np.where(word_in_item, MATCH, max(MISMATCH, GAP))
    word_scores[1:] += GAP * (word_in_item[:-1] & word_in_item[1:] & ~bigram_in_item)
    prefix_sums = lengths_to_offsets(word_scores)
    # No gap penalty applies before the first word of an alignment.
    return int((prefix_sums - np.minimum.accumulate(prefix_sums)).max()) - GAP


def _isin(values: np.ndarray, test_values: np.ndarray) -> np.ndarray:
    """Test membership like `np.isin`, but faster on short arrays."""
    test_values = np.sort(test_values)
    return test_values.searchsorted(values) < test_values.searchsorted(values, "right")


def _find_best_end(item: np.ndarray, passage: np.ndarray) -> tuple[int, int, int]:
    """Return the best score and its exclusive end offsets in the item and passage, using the first cell on ties."""
    gap_penalties = GAP * np.arange(len(passage) + 1)
    row = np.zeros(len(passage) + 1, np.int64)
    best = 0, 0, 0
    for item_end, word in enumerate(item, start=1):
        row[1:] = np.maximum(
            np.maximum(
                row[:-1] + np.where(passage == word, MATCH, MISMATCH), row[1:] + GAP
            ),
            0,
        )
        # With a linear gap penalty, scoring horizontal gaps reduces to a cumulative maximum.
        row = np.maximum.accumulate(row - gap_penalties) + gap_penalties
        end = int(row.argmax())
        if row[end] > best[0]:
            best = int(row[end]), item_end, end
    return best

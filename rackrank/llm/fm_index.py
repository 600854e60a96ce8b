"""An FM-index over the words of one shard, with search vectorized across passages.

The index does not store the text or its suffix array. It stores the Burrows-Wheeler transform as a
wavelet tree, in about log2(vocabulary) bits per word, and the LCP interval hierarchy down to a
fixed depth. Matching statistics follow Ohlebusch, Gog and Kügel, "Computing Matching Statistics and
Maximal Exact Matches on Compressed Full-Text Indexes" (2010).
"""

from __future__ import annotations

import numpy as np

from rackrank.llm.arrays import lengths_to_offsets, sliding_reduce

SEPARATOR = 0
LOW_BIT_MASKS = (np.uint64(1) << np.arange(64, dtype=np.uint64)) - np.uint64(1)


class WaveletTree:
    """A symbol sequence stored as one packed bit vector per level, in the pointerless wavelet matrix layout."""

    def __init__(self, symbols: np.ndarray):
        self._levels = []
        for level in range(int(symbols.max(initial=0)).bit_length()):
            ones = (symbols & (1 << level)).astype(bool)
            bits = np.packbits(
                np.pad(ones, (0, 64 - len(ones) % 64)), bitorder="little"
            ).view("<u8")
            ones_before = lengths_to_offsets(np.bitwise_count(bits)).astype(np.int32)
            self._levels.append((bits, ones_before, len(ones) - ones_before[-1]))
            symbols = np.concatenate([symbols.compress(~ones), symbols.compress(ones)])

    def sorted_place(self, symbols: np.ndarray, rows: np.ndarray) -> np.ndarray:
        """Compute the LF mapping: per symbol, count stored symbols that are smaller, or equal and before its row."""
        for level, (bits, ones_before, num_zeros) in enumerate(self._levels):
            word_idx = rows >> 6
            rank1 = ones_before.take(word_idx) + np.bitwise_count(
                bits.take(word_idx) & LOW_BIT_MASKS.take(rows & 63)
            )
            rows = np.where(symbols & (1 << level), num_zeros + rank1, rows - rank1)
        return rows


class FMIndex:
    """An index over `SEPARATOR`-terminated passages of positive symbols, for matches of up to `depth` symbols.

    A row is a suffix in sorted order, and a pattern's occurrences form an interval of rows.
    """

    def __init__(self, text: np.ndarray, depth: int):
        self._depth, self._rows = depth, len(text)
        padded = np.pad(text, (0, depth - 1))
        suffix_array = np.argsort(sliding_reduce(padded, depth, _rank_pairs)).astype(
            np.int32
        )
        self._transform = WaveletTree(text[suffix_array - 1])
        self._shared = _build_lcp_array(padded, suffix_array, depth)
        # Precompute the smallest interval spanning each row boundary, and each interval's first occurrence.
        self._spanning = np.repeat(
            np.array([[0], [len(text)]], np.int32), len(text) + 1, axis=1
        )
        self._earliest = np.zeros(len(text), np.int32)
        for length in range(1, depth + 1):
            inner = np.flatnonzero(self._shared == length)
            outer = np.flatnonzero(self._shared < length)
            interval = outer.searchsorted(inner) - 1
            low, high = outer[interval], outer[interval + 1]
            self._spanning[:, inner] = low, high
            self._earliest[self._slot(low, high)] = np.minimum.reduceat(
                suffix_array, outer[:-1]
            )[interval]

    def matching_statistics(self, text: np.ndarray) -> np.ndarray:
        """Return the length of the longest earlier match at each position of the indexed text, capped at `depth`.

        All passages are scanned right to left in lockstep. Backward search prepends one symbol to the
        current match, which is then truncated from the right until it has an earlier occurrence.
        """
        statistics = np.zeros(len(text), self._shared.dtype)
        positions = np.flatnonzero(text == SEPARATOR)
        intervals = np.repeat([[0], [self._rows]], len(positions), axis=1)
        match_lengths = np.zeros(len(positions), np.int64)
        while (active := text[positions - 1] != SEPARATOR).any():
            positions = positions[active] - 1
            intervals = self._transform.sorted_place(
                text[positions], intervals.compress(active, axis=1)
            )
            match_lengths = np.minimum(match_lengths[active] + 1, self._depth)
            self._shorten(positions, intervals, match_lengths)
            statistics[positions] = match_lengths
        return statistics

    def _shorten(
        self, positions: np.ndarray, intervals: np.ndarray, match_lengths: np.ndarray
    ) -> None:
        """Widen each interval in place until it is a complete LCP interval with an occurrence before its position."""
        pending = np.arange(len(positions))
        while len(pending):
            low, high = intervals[:, pending]
            boundary = np.where(self._shared[low] > self._shared[high], low, high)
            is_complete = self._shared[boundary] < match_lengths[pending]
            resolved = (
                is_complete
                & (high - low > 1)
                & (self._earliest[self._slot(low, high)] < positions[pending])
            )
            pending = pending[~resolved]
            boundary = boundary[~resolved]
            intervals[:, pending], match_lengths[pending] = (
                self._spanning[:, boundary],
                self._shared[boundary],
            )
            pending = pending[self._shared[boundary] > 0]

    def _slot(self, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        """Return a unique representative row per multi-row interval: its first if it is a last child, else its last."""
        return np.where(self._shared[low] > self._shared[high], low, high - 1)


def _rank_pairs(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return np.unique(left.astype(np.int64) << 32 | right, return_inverse=True)[1]


def _build_lcp_array(
    text: np.ndarray, suffix_array: np.ndarray, depth: int
) -> np.ndarray:
    """Return each row's common prefix length with the previous row, within one passage; 0 at both ends."""
    lcp = np.zeros(len(suffix_array) + 1, np.min_scalar_type(depth))
    prefix_matches = np.ones(len(suffix_array[1:]), bool)
    for offset in range(depth):
        symbols = text[offset:].take(suffix_array)
        prefix_matches &= (symbols[1:] == symbols[:-1]) & (symbols[1:] != SEPARATOR)
        lcp[1:-1] += prefix_matches
    return lcp

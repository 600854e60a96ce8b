"""Simple-8b encoding of token ids (Anh and Moffat, "Index compression using 64-bit words", 2010).

Each 64-bit word has a selector in its top four bits that sets how many equal-width codes the 60-bit
payload holds. Ids are dictionary-encoded by frequency rank, so common ids need fewer bits. Ids left out
of the dictionary share one escape code and are stored separately, uncompressed. Words never cross block
boundaries, and each block's word and escape offsets are stored, so any range of blocks can be decoded
independently.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from rackrank.llm.arrays import lengths_to_offsets

# Codes per word and bits per code, indexed by selector.
SELECTOR_COUNTS = (240, 120, 60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1)
SELECTOR_BIT_WIDTHS = (0, 0, 1, 2, 3, 4, 5, 6, 7, 8, 10, 12, 15, 20, 30, 60)
PAYLOAD_BITS = 60
IDS_PER_BLOCK = 1024
# Ensures that every code, including the escape code, fits in 15 bits.
MAX_DICTIONARY_SIZE = (1 << 15) - 1


class EncodedIds(NamedTuple):
    """Encoded token ids. Both offset arrays have one entry per block plus a final end offset."""

    words: np.ndarray
    word_offsets: np.ndarray
    escape_offsets: np.ndarray
    dictionary: np.ndarray
    escapes: np.ndarray


def encode(ids: np.ndarray) -> EncodedIds:
    """Encode unsigned 32-bit ids. The last block is padded with zero codes."""
    dict_array = pa.array(ids).dictionary_encode()
    values = dict_array.dictionary.to_numpy()
    indices = dict_array.indices.to_numpy()
    counts = np.bincount(indices, minlength=len(values))
    top_idx = np.argsort(-counts, kind="stable")[
        : np.clip(np.count_nonzero(counts > 1), 1, MAX_DICTIONARY_SIZE)
    ]
    code_lookup = np.full(len(values), len(top_idx), np.uint16)
    code_lookup[top_idx] = np.arange(len(top_idx))
    codes = np.pad(code_lookup[indices], (0, -len(ids) % IDS_PER_BLOCK))
    escape_idx = np.flatnonzero(codes == len(top_idx))
    words, starts = _pack(codes)
    block_offsets = np.arange(0, len(codes) + 1, IDS_PER_BLOCK)
    return EncodedIds(
        words,
        starts.searchsorted(block_offsets),
        escape_idx.searchsorted(block_offsets),
        values[top_idx],
        ids[escape_idx],
    )


def decode(encoded: EncodedIds, start: int, end: int) -> np.ndarray:
    """Decode the ids in the range [`start`, `end`), reading only the blocks that contain them."""
    start_block = start // IDS_PER_BLOCK
    end_block = -(-end // IDS_PER_BLOCK)
    codes = _unpack(
        encoded.words[
            encoded.word_offsets[start_block] : encoded.word_offsets[end_block]
        ]
    )
    ids = np.pad(encoded.dictionary, (0, 1))[codes]
    ids[codes == len(encoded.dictionary)] = encoded.escapes[
        encoded.escape_offsets[start_block] : encoded.escape_offsets[end_block]
    ]
    return ids[start - start_block * IDS_PER_BLOCK : end - start_block * IDS_PER_BLOCK]


def _densest_selectors(codes: np.ndarray) -> np.ndarray:
    """Return, for each start position, the selector that packs the most codes without crossing a block boundary."""
    window_max = codes.reshape(-1, IDS_PER_BLOCK)
    selectors = np.full(window_max.shape, len(SELECTOR_COUNTS) - 1, np.uint8)
    for selector in reversed(range(len(SELECTOR_COUNTS) - 1)):
        step = SELECTOR_COUNTS[selector] - SELECTOR_COUNTS[selector + 1]
        window_max = np.maximum(window_max[:, :-step], window_max[:, step:])
        fits = window_max < 1 << SELECTOR_BIT_WIDTHS[selector]
        if not fits.any():
            break
        selectors[:, : fits.shape[1]] -= fits
    return selectors.ravel()


def _pack(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Bit-pack codes and return the words and the index of each word's first code. Vectorized across blocks."""
    best_selectors = _densest_selectors(codes)
    counts = np.array(SELECTOR_COUNTS)
    is_word_start = np.zeros(len(codes), bool)
    positions = np.arange(0, len(codes), IDS_PER_BLOCK)
    while len(positions):
        is_word_start[positions] = True
        positions = positions + counts[best_selectors[positions]]
        positions = positions[positions % IDS_PER_BLOCK != 0]
    starts = np.flatnonzero(is_word_start)
    selectors = best_selectors[starts]
    words = selectors.astype(np.uint64) << PAYLOAD_BITS
    for selector in np.flatnonzero(np.bincount(selectors)):
        word_idx = np.flatnonzero(selectors == selector)
        slots = np.arange(SELECTOR_COUNTS[selector])[:, None]
        shifted = codes[starts[word_idx] + slots].astype(np.uint64) << (
            slots * SELECTOR_BIT_WIDTHS[selector]
        ).astype(np.uint64)
        words[word_idx] |= np.bitwise_or.reduce(shifted)
    return words, starts


def _unpack(words: np.ndarray) -> np.ndarray:
    selectors = (words >> PAYLOAD_BITS).astype(np.uint8)
    starts = lengths_to_offsets(np.array(SELECTOR_COUNTS)[selectors])
    codes = np.zeros(starts[-1], np.uint16)
    for selector in np.flatnonzero(np.bincount(selectors)):
        word_idx = np.flatnonzero(selectors == selector)
        width = SELECTOR_BIT_WIDTHS[selector]
        slots = np.arange(SELECTOR_COUNTS[selector])[:, None]
        codes[starts[word_idx] + slots] = words[word_idx] >> (slots * width).astype(
            np.uint64
        ) & ((1 << width) - 1)
    return codes

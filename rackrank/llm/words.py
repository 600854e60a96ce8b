"""Vectorized word splitting and hashing for batches of texts."""

from __future__ import annotations

from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from rackrank.llm.arrays import (
    GOLDEN_GAMMA,
    from_binary,
    lengths_to_offsets,
    positions_within_runs,
    mix64,
    find_true_runs,
)

# Lookup tables that flag which byte values can be part of a word.
NOT_WHITE_SPACE = bytes(not bytes([value]).isspace() for value in range(256))
LETTERS_AND_DIGITS = bytes(
    value > 127 or bytes([value]).isalnum() for value in range(256)
)

LOW_BYTE_MASKS = np.array(
    [(1 << 8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64
)


class Words:
    """The words in a batch of texts, indexed consecutively across the batch.

    `data` holds the texts, each followed by a space, and `bounds` holds their byte offsets. `starts` and
    `ends` are the words' byte offsets in `data`. Text `i` spans words `offsets[i]` to `offsets[i + 1]`.
    """

    def __init__(self, texts: pa.Array, word_byte_table: bytes = NOT_WHITE_SPACE):
        content, self.bounds = from_binary(
            pc.binary_join_element_wise(texts, "", " "), np.uint8
        )
        self.data: bytes = content.tobytes()
        self.starts, self.ends = find_true_runs(
            np.frombuffer(self.data.translate(word_byte_table), bool)
        )
        self.offsets = np.searchsorted(self.starts, self.bounds)
        self.counts = np.diff(self.offsets)

    def __len__(self) -> int:
        return len(self.starts)

    def locate(self, word_indices: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Map each batch-wide word index to its text index and its position within that text."""
        text_indices = np.searchsorted(self.offsets, word_indices, side="right") - 1
        return text_indices, word_indices - self.offsets[text_indices]

    @cached_property
    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each full word, computed in 8-byte chunks."""
        chunks = np.ndarray(len(self.data), "<u8", self.data + bytes(8), strides=(1,))
        lengths = self.ends - self.starts
        hashes = (
            chunks[self.starts] & LOW_BYTE_MASKS.take(lengths, mode="clip")
        ) + lengths.view(np.uint64) * GOLDEN_GAMMA
        long_word_indices = np.flatnonzero(lengths > 8)
        tail_chunk_counts = (lengths[long_word_indices] - 1) // 8
        word_indices = np.repeat(long_word_indices, tail_chunk_counts)
        byte_offsets = 8 * (positions_within_runs(tail_chunk_counts) + 1)
        tail_chunks = chunks[
            self.starts[word_indices] + byte_offsets
        ] & LOW_BYTE_MASKS.take(lengths[word_indices] - byte_offsets, mode="clip")
        hashes[long_word_indices] += np.add.reduceat(
            mix64(tail_chunks + byte_offsets.view(np.uint64) * GOLDEN_GAMMA),
            lengths_to_offsets(tail_chunk_counts)[:-1],
        )
        return mix64(hashes)

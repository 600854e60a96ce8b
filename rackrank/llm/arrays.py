"""NumPy and Arrow helpers shared by the executor-side code of several operators."""

from __future__ import annotations

from collections.abc import Callable, Iterable

import numpy as np
import pyarrow as pa

# Constants from the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
MIX_MULTIPLIER_1 = np.uint64(0xBF58476D1CE4E5B9)
MIX_MULTIPLIER_2 = np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection on unsigned 64-bit integers with full avalanche."""
    values = values ^ (values >> np.uint64(30))
    values *= MIX_MULTIPLIER_1
    values ^= values >> np.uint64(27)
    values *= MIX_MULTIPLIER_2
    values ^= values >> np.uint64(31)
    return values


def sliding_reduce(
    values: np.ndarray,
    width: int,
    combine: Callable[[np.ndarray, np.ndarray], np.ndarray],
) -> np.ndarray:
    """Reduce each sliding window of `width` values by doubling. The subwindows passed to `combine` may overlap."""
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = combine(values[:-step], values[step:])
        current_width += step
    return values


def ngram_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Compute an order-sensitive hash for each n-gram of `width` consecutive hashes."""
    return sliding_reduce(
        hashes, width, lambda left, right: mix64(left * GOLDEN_GAMMA + right)
    )


def lengths_to_offsets(lengths: np.ndarray | list[int]) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the end offset of the last run."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, dtype=np.int64, out=offsets[1:])
    return offsets


def positions_within_runs(lengths: np.ndarray) -> np.ndarray:
    """Return the 0-based index of each element within its run."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], lengths)


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a mask that is true for the first value and for each value that differs from the previous one."""
    is_run_start = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=is_run_start[1:])
    return is_run_start


def find_true_runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and exclusive end indices of each run of true values."""
    edges = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return edges[0::2].copy(), edges[1::2].copy()


def merge_spans(spans: Iterable[tuple[int, int]]) -> list[tuple[int, int]]:
    """Sort half-open intervals and merge those that are adjacent or overlapping."""
    merged: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if merged and start <= merged[-1][1]:
            merged[-1] = merged[-1][0], max(end, merged[-1][1])
        else:
            merged.append((start, end))
    return merged


def from_binary(
    values: pa.Array, dtype: np.dtype | type
) -> tuple[np.ndarray, np.ndarray]:
    """Convert an Arrow string or binary array to a flat NumPy array and row offsets."""
    if not len(values):
        return np.empty(0, dtype), lengths_to_offsets([])
    _, byte_offsets, data_buffer = values.buffers()
    byte_offsets = np.frombuffer(
        byte_offsets, np.int32, len(values) + 1, values.offset * 4
    ).astype(np.int64)
    data = np.frombuffer(data_buffer or b"", np.uint8)[
        byte_offsets[0] : byte_offsets[-1]
    ].view(dtype)
    return data, (byte_offsets - byte_offsets[0]) // data.itemsize


def to_binary(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from flat data and row offsets."""
    byte_offsets = pa.array(offsets * data.itemsize, pa.int32()).buffers()[1]
    return pa.Array.from_buffers(
        pa.binary(),
        len(offsets) - 1,
        [None, byte_offsets, pa.py_buffer(data.view(np.uint8))],
    )


def to_lists(data: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow list array from flat data and row offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), data)


def to_structs(**fields: np.ndarray | pa.Array) -> pa.Array:
    """Build an Arrow struct array from equal-length columns."""
    return pa.record_batch(fields).to_struct_array()

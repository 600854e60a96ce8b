"""Shingle sets and their segment signatures for partition-based similarity joins.

Sets are grouped into size bands, and a pair is compared in the band of the smaller set. Each band
partitions the shingle hash space into slightly more segments than the maximum symmetric difference
of two similar sets in that band. A segment's signature is the XOR of its shingle hashes and an id for
the band and segment, so the signature with one shingle deleted takes just one more XOR.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import lru_cache
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from rackrank.llm.arrays import (
    run_start_mask,
    ngram_hashes,
    lengths_to_offsets,
    mix64,
    to_lists,
)
from rackrank.llm.words import Words

BAND_GROWTH = Fraction(3, 2)
# Extra segments let a set skip those that are empty or contain only boilerplate.
SEGMENTS_PER_UNIT = Fraction(8, 7)
# A set is assigned to at most two bands: its own and the one below.
SLOTS = 2

PROFILE_SCHEMA = (
    "n_shingles long, digest binary, min_equal array<long>, signatures array<binary>"
)
PROFILE_TYPE = pa.struct(
    {
        "n_shingles": pa.int64(),
        "digest": pa.binary(),
        "min_equal": pa.list_(pa.int64()),
        "signatures": pa.list_(pa.binary()),
    }
)
SEGMENT_SCHEMA = "holder long, spare long, signature long, shingles array<long>"


@dataclass(frozen=True)
class Similarity:
    """Near-duplicate criteria: the shingle width in words and the minimum Jaccard similarity to link two texts."""

    shingle_words: int = 5
    threshold: float = 0.8

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 < self.fraction <= 1:
            raise ValueError(
                "shingle_words must be at least 1, and threshold above 0 and at most 1"
            )

    @property
    def fraction(self) -> Fraction:
        """The threshold as a fraction, for exact comparisons."""
        return Fraction(self.threshold).limit_denominator(1_000_000)


class SizeBand(NamedTuple):
    """A band's minimum set size and segment count, plus `units`: a given set's maximum symmetric difference + 1."""

    floor: int
    segments: int
    units: int


@lru_cache(maxsize=1 << 14)
def bands_of(size: int, similarity: Similarity) -> tuple[SizeBand, ...]:
    """Return the bands in which a set of this size can match a similar, non-identical set."""
    threshold = similarity.fraction

    def required_units(smaller_size: int) -> int:
        return math.floor(smaller_size * (1 - threshold) / threshold) + 1

    bands, min_size = [], 1
    while min_size <= size:
        max_size = math.floor(min_size * max(BAND_GROWTH, 1 / threshold))
        if max_size >= threshold * size and required_units(min(size, max_size)) > 1:
            bands.append(
                SizeBand(
                    min_size,
                    math.ceil(required_units(max_size) * SEGMENTS_PER_UNIT) + 1,
                    required_units(min(size, max_size)),
                )
            )
        min_size = max_size + 1
    return tuple(bands)


def profile_sets(similarity: Similarity, docs: pa.RecordBatch) -> pa.Array:
    """Build a `PROFILE_SCHEMA` struct per text, with each band's signatures and how many a similar set must share."""
    profiles = []
    for shingles in _hash_shingle_sets(docs["text"], similarity.shingle_words):
        bands = bands_of(len(shingles), similarity)
        min_equal = [band.segments - band.units + 1 for band in bands]
        signatures = [
            _partition_shingles(shingles, band)[0].tobytes() for band in bands
        ]
        profiles.append(
            (len(shingles), xxhash.xxh3_128_digest(shingles), min_equal, signatures)
        )
    return pa.array(profiles, PROFILE_TYPE)


def list_segments(similarity: Similarity, sets: pa.RecordBatch) -> pa.RecordBatch:
    """Return a `SEGMENT_SCHEMA` row per segment in each node's `slots`. `spare` is how many units may go unused."""
    holder_ids = []
    spare_units = []
    signatures = []
    sizes = []
    shingle_arrays = []
    shingle_sets = _hash_shingle_sets(sets["text"], similarity.shingle_words)
    for node, slots, shingles in zip(
        sets["node"].to_pylist(), sets["slots"].to_pylist(), shingle_sets
    ):
        for slot in slots:
            band = bands_of(len(shingles), similarity)[slot]
            signature, offsets = _partition_shingles(shingles, band)
            holder_ids.append(np.full(band.segments, node * SLOTS + slot))
            spare_units.append(np.full(band.segments, 2 * band.segments - band.units))
            signatures.append(signature.view(np.int64))
            sizes.append(np.diff(offsets))
            shingle_arrays.append(shingles.view(np.int64))
    holder, spare, signature, size, flat_shingles = map(
        np.concatenate, (holder_ids, spare_units, signatures, sizes, shingle_arrays)
    )
    return pa.record_batch(
        {
            "holder": holder,
            "spare": spare,
            "signature": signature,
            "shingles": to_lists(flat_shingles, lengths_to_offsets(size)),
        }
    )


def list_shingles(similarity: Similarity, sets: pa.RecordBatch) -> pa.Array:
    """Return the distinct shingle hashes of each text."""
    shingle_sets = _hash_shingle_sets(sets["text"], similarity.shingle_words)
    return pa.array(
        [shingles.view(np.int64) for shingles in shingle_sets], pa.list_(pa.int64())
    )


def _hash_shingle_sets(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    """Yield each text's sorted, distinct shingle hashes. A text with fewer than `width` words is one shingle."""
    words = Words(pc.ascii_lower(texts))
    ngrams = ngram_hashes(words.hashes, width)
    for start, end in pairwise(words.offsets.tolist()):
        if end - start < width:
            yield ngram_hashes(words.hashes[start:end], end - start) + np.uint64(
                end - start
            )
        else:
            shingles = np.sort(ngrams[start : end - width + 1])
            yield shingles[run_start_mask(shingles)]


@lru_cache(maxsize=64)
def _segment_bounds_and_ids(floor: int, segments: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each segment's lower hash bound and band-specific id."""
    indices = np.arange(segments, dtype=np.uint64)
    return indices * np.uint64(2**64 // segments), mix64(
        indices + np.uint64(floor << 32)
    )


def _partition_shingles(
    shingles: np.ndarray, band: SizeBand
) -> tuple[np.ndarray, np.ndarray]:
    """Range-partition sorted shingle hashes and return the segment signatures and offsets."""
    lower_bounds, segment_ids = _segment_bounds_and_ids(band.floor, band.segments)
    offsets = np.append(shingles.searchsorted(lower_bounds), len(shingles))
    prefix_xor = np.zeros(len(shingles) + 1, np.uint64)
    np.bitwise_xor.accumulate(shingles, out=prefix_xor[1:])
    boundary_xor = prefix_xor[offsets]
    return boundary_xor[1:] ^ boundary_xor[:-1] ^ segment_ids, offsets

"""Duplicate key detection for large datasets in which most keys are unique."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from rackrank.llm.arrays import run_start_mask, from_binary, mix64, to_binary
from rackrank.llm.tasks import map_shards
from rackrank.operators.distribution import get_parallelism
from rackrank.sources.shipping import ship_package

RECORD_DTYPE = np.dtype([("key", "<u8"), ("holder", "<i8"), ("repeats", "?")])
MAX_BUFFERED_RECORDS = 1 << 19

# Yields a batch's uniformly distributed unsigned keys and their holder ids. Each holder's keys must be contiguous.
Emitter = Callable[[pa.RecordBatch], Iterable[tuple[np.ndarray, np.ndarray]]]


def find_duplicate_keys(
    df: DataFrame, sort_cols: Sequence[str], emit: Emitter, expected_records: int
) -> DataFrame:
    """Return the (`key`, `holder`) pairs of keys emitted more than once. `expected_records` sets the bucket count.

    Records are packed into one binary value per bucket for the shuffle. A key that repeats within
    a task is flagged as a duplicate on the map side: one record goes to the key's bucket and the
    rest are salted across buckets, so hot keys do not cause skew.

    Bucket assignment depends on row order, so each partition is first sorted by `sort_cols`, which
    must uniquely identify distinct rows. This keeps the shuffle output deterministic when a task
    is retried after executor loss.
    """
    buckets = max(
        get_parallelism(df.sparkSession),
        math.ceil(expected_records / MAX_BUFFERED_RECORDS),
    )
    return map_shards(
        _build_shuffle_blocks(df, sort_cols, emit, buckets),
        col("bucket"),
        _keep_duplicate_keys,
        "key long, holder long",
    )


def _build_shuffle_blocks(
    df: DataFrame, sort_cols: Sequence[str], emit: Emitter, buckets: int
) -> DataFrame:
    ship_package(df.sparkSession)
    return df.sortWithinPartitions(*sort_cols).mapInArrow(
        partial(_pack, emit, buckets), "bucket long, records binary"
    )


def _pack(
    emit: Emitter, buckets: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    buffer, num_buffered = [], 0
    for batch in batches:
        for keys, holders in emit(batch):
            buffer.append((keys, holders))
            num_buffered += len(keys)
            if num_buffered >= MAX_BUFFERED_RECORDS:
                yield _pack_by_bucket(*map(np.concatenate, zip(*buffer)), buckets)
                buffer, num_buffered = [], 0
    if num_buffered:
        yield _pack_by_bucket(*map(np.concatenate, zip(*buffer)), buckets)


def _pack_by_bucket(
    keys: np.ndarray, holders: np.ndarray, buckets: int
) -> pa.RecordBatch:
    sort_idx = np.argsort(keys, kind="stable")
    keys, holders = keys[sort_idx], holders[sort_idx]
    is_first = run_start_mask(keys)
    salted_keys = np.where(is_first, keys, keys + mix64(holders.view(np.uint64)))
    bucket_ids = (salted_keys % np.uint64(buckets)).astype(np.min_scalar_type(buckets))
    distinct_idx = np.flatnonzero(is_first | run_start_mask(holders))
    out_idx = distinct_idx[np.argsort(bucket_ids[distinct_idx], kind="stable")]
    records = np.rec.fromarrays(
        [keys[out_idx], holders[out_idx], _duplicate_mask(keys)[out_idx]],
        dtype=RECORD_DTYPE,
    )
    bucket_starts = np.flatnonzero(run_start_mask(bucket_ids[out_idx]))
    blocks = to_binary(np.asarray(records), np.r_[bucket_starts, len(out_idx)])
    return pa.record_batch(
        {
            "bucket": bucket_ids[out_idx[bucket_starts]].astype(np.int64),
            "records": blocks,
        }
    )


def _keep_duplicate_keys(_: int, blocks: pa.Table) -> pa.Table:
    records = from_binary(blocks["records"].combine_chunks(), RECORD_DTYPE)[0]
    keys = records["key"].copy()
    sort_idx = np.argsort(keys)
    duplicate_idx = sort_idx[
        _duplicate_mask(keys[sort_idx]) | records["repeats"][sort_idx]
    ]
    return pa.table(
        {
            "key": keys[duplicate_idx].view(np.int64),
            "holder": records["holder"][duplicate_idx],
        }
    )


def _duplicate_mask(sorted_keys: np.ndarray) -> np.ndarray:
    is_first = run_start_mask(sorted_keys)
    return ~(is_first & np.roll(is_first, -1))

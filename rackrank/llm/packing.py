"""Pack documents into training sequences using best-fit vector bin packing.

A piece of `n` tokens consumes three resources in a sequence: `n` tokens, one document slot, and `n * n`
of attention cost, since attention does not cross documents. Pieces are placed longest first, each into
the best-fitting sequence with enough capacity in all three dimensions (Panigrahy et al., "Heuristics
for Vector Bin Packing", 2011).
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import partial
from typing import Literal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    count,
    count_distinct,
    floor,
    inline,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    shiftright,
    sort_array,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from rackrank.llm.arrays import (
    lengths_to_offsets,
    positions_within_runs,
    to_binary,
    to_lists,
    to_structs,
)
from rackrank.llm.frames import unique_column_name, text_or_empty
from rackrank.llm.tasks import map_shards, text_udf_column
from rackrank.llm.tokenization import TOKENIZER_SLICE_BYTES, Vocabulary
from rackrank.llm.workspace import CheckpointWorkspace, materialize_result
from rackrank.operators.distribution import Lookup, union_all, with_running_totals

PIECES_SCHEMA = "array<struct<piece: int, start: long, length: long, ids: binary>>"
PLACEMENT_COLUMNS = ["sequence_id", "offset"]
PIECES_PER_SHARD = 4096
MAX_UNSALTED_REPEATS = 64
# Approximate minimum number of sequences per repacking shard, even if each holds a full shard's worth of pieces.
MIN_SHARD_SEQUENCES = 16


@dataclass(frozen=True)
class SequenceCapacity:
    """Per-sequence capacity limits and best-fit scoring options.

    tokens, documents: the maximum number of tokens and pieces.
    attention_share: the maximum attention cost, as a fraction of the cost of one piece of `tokens` tokens.
        Lower values make training step times more uniform but produce shorter pieces.
    weights: the weights of tokens, documents and attention, each normalized by its limit.
    fit: "norm" minimizes the weighted squared capacity remaining after placement; "dot" maximizes
        the weighted dot product of the remaining capacity and the piece's demand.
    """

    tokens: int = 2048
    documents: int = 128
    attention_share: float = 1.0
    weights: tuple[float, float, float] = (1.0, 0.01, 0.01)
    fit: Literal["norm", "dot"] = "norm"

    def __post_init__(self) -> None:
        if (
            self.limits.min() < 1
            or min(self.weights) < 0
            or self.fit not in ("norm", "dot")
        ):
            raise ValueError(
                "limits must admit one token, weights must not be negative, and fit is norm or dot"
            )

    @property
    def limits(self) -> np.ndarray:
        """The limits on tokens, documents and attention cost, in that order."""
        return np.array(
            [self.tokens, self.documents, int(self.attention_share * self.tokens**2)]
        )

    @property
    def longest_piece(self) -> int:
        """The maximum piece length that fits in an empty sequence."""
        return min(self.tokens, math.isqrt(self.limits[2]))


def split_into_pieces(
    docs: DataFrame,
    vocabulary: Vocabulary,
    end_id: int,
    capacity: SequenceCapacity = SequenceCapacity(),
) -> DataFrame:
    """Tokenize each text, append `end_id`, and split only the documents that are too long for one sequence.

    Returns one row per piece: `doc_id`, `piece` (zero-based), `start` (token offset in the document), `length`
    and `ids` (little-endian uint32). Null or empty text yields one piece containing only the end id.
    Every row is encoded, including duplicates and rows with a null id; other columns are ignored.
    """
    split_batch = partial(_encode_and_split, vocabulary, end_id, capacity.longest_piece)
    pieces = text_udf_column(
        docs.sparkSession,
        split_batch,
        PIECES_SCHEMA,
        TOKENIZER_SLICE_BYTES,
        text=text_or_empty(),
    )
    return docs.select("doc_id", inline(pieces))


def pack_pieces(
    pieces: DataFrame,
    capacity: SequenceCapacity = SequenceCapacity(),
    shard_pieces: int = PIECES_PER_SHARD,
) -> DataFrame:
    """Assign each piece a `sequence_id` and an `offset`, laying out each sequence contiguously from 0.

    Pieces are hash-partitioned into shards of about `shard_pieces`, regardless of source, and each shard is
    packed independently. Underfilled sequences are then repacked across shards. Ties in length are broken
    by `doc_id` and `piece`, so with unique ids the result does not depend on input partitioning.
    Hot ids, including null, are salted across shards. Other columns, such as `ids`, pass through; they
    are joined to the final placements, so they are shuffled at most once.
    """
    row_id_col = unique_column_name(pieces, "row")
    materialized = materialize_result(
        "pieces",
        pieces.drop(*PLACEMENT_COLUMNS).withColumn(
            row_id_col, monotonically_increasing_id()
        ),
    )
    num_shards = max(1, math.ceil(materialized.count() / shard_pieces))
    with CheckpointWorkspace(pieces.sparkSession, "packing") as workspace:
        piece_lengths = materialized.select(
            col(row_id_col).alias("row"), "doc_id", "piece", "length"
        )
        packed = workspace.store(
            "placed", _pack_hash_shards(piece_lengths, capacity, num_shards)
        )
        placements = materialize_result(
            "places",
            _repack(workspace, packed, capacity, num_shards, shard_pieces).select(
                "row", *PLACEMENT_COLUMNS
            ),
        )
    return materialized.join(
        placements.withColumnRenamed("row", row_id_col), row_id_col
    ).drop(row_id_col)


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence: its `ids`, plus its pieces' `doc_ids` and `lengths` for the attention mask."""
    pieces = sort_array(
        collect_list(struct("offset", "doc_id", "length", "ids"))
    ).alias("pieces")
    return (
        packed.groupBy("sequence_id")
        .agg(pieces)
        .select(
            "sequence_id",
            aggregate("pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
                "ids"
            ),
            col("pieces.doc_id").alias("doc_ids"),
            col("pieces.length").alias("lengths"),
        )
    )


def best_fit(
    lengths: np.ndarray, capacity: SequenceCapacity
) -> tuple[np.ndarray, np.ndarray]:
    """Pack pieces in input order and return their sequence ids and offsets. Ties go to the earliest sequence."""
    if lengths.max(initial=0) > capacity.longest_piece:
        raise ValueError(f"A piece of {lengths.max()} tokens fits no sequence.")
    limits = capacity.limits
    scale = np.array(capacity.weights) / limits.astype(float) ** 2
    demands = np.stack([lengths, np.ones_like(lengths), lengths**2], axis=1).astype(
        float
    )
    remaining = np.tile(limits.astype(float)[:, None], len(lengths))
    sequence_ids, offsets = np.empty((2, len(lengths)), np.int64)
    num_sequences = 0
    for piece, demand in enumerate(demands):
        fits_tokens, fits_documents, fits_attention = (
            remaining[:, :num_sequences] >= demand[:, None]
        )
        candidates = np.flatnonzero(fits_tokens & fits_documents & fits_attention)
        if not len(candidates):
            chosen = num_sequences
            num_sequences = num_sequences + 1
        elif capacity.fit == "norm":
            chosen = candidates[
                np.argmin(scale @ (remaining[:, candidates] - demand[:, None]) ** 2)
            ]
        else:
            chosen = candidates[np.argmax((scale * demand) @ remaining[:, candidates])]
        sequence_ids[piece], offsets[piece] = chosen, limits[0] - remaining[0, chosen]
        remaining[:, chosen] -= demand
    return sequence_ids, offsets


def _encode_and_split(
    vocabulary: Vocabulary, end_id: int, longest: int, batch: pa.RecordBatch
) -> pa.Array:
    ids, offsets = vocabulary.encode(batch["text"], end_id)
    piece_counts = -(-np.diff(offsets) // longest)
    piece_indices = positions_within_runs(piece_counts)
    bounds = np.r_[
        np.repeat(offsets[:-1], piece_counts) + piece_indices * longest, len(ids)
    ]
    pieces = to_structs(
        piece=piece_indices.astype(np.int32),
        start=piece_indices * longest,
        length=np.diff(bounds),
        ids=to_binary(ids, bounds),
    )
    return to_lists(pieces, lengths_to_offsets(piece_counts))


def _pack_hash_shards(
    pieces: DataFrame, capacity: SequenceCapacity, num_shards: int
) -> DataFrame:
    key_hash = xxhash64("doc_id", "piece")
    hot_keys = (
        pieces.groupBy(key_hash.alias("hot"))
        .count()
        .filter(col("count") > MAX_UNSALTED_REPEATS)
    )
    flagged = pieces.join(
        Lookup(hot_keys.select("hot")).side, key_hash == col("hot"), "left"
    )
    shard = pmod(
        when(col("hot").isNull(), key_hash).otherwise(xxhash64("row")), lit(num_shards)
    )
    schema = (
        StructType(list(pieces.schema)).add("sequence_id", "long").add("offset", "long")
    )
    return map_shards(
        flagged, shard, partial(_pack_shard, capacity, pieces.columns), schema
    )


def _repack(
    workspace: CheckpointWorkspace,
    packed: DataFrame,
    capacity: SequenceCapacity,
    num_shards: int,
    shard_pieces: int,
) -> DataFrame:
    """Reshard whole underfilled sequences by token count so that the emptiest are repacked together.

    Shards that reduce their sequence count can still leave underfilled ones, so repeat until at most one shard remains.
    """
    usage_exprs = {
        "tokens": F.sum("length"),
        "documents": count("*"),
        "attention": F.sum(F.pow("length", 2)),
    }
    weight = least("documents", lit(math.ceil(shard_pieces / MIN_SHARD_SEQUENCES)))
    finalized, next_shard_id = [], num_shards
    while num_shards > 1:
        sequences = packed.groupBy("sequence_id").agg(
            *(expr.alias(name) for name, expr in usage_exprs.items())
        )
        for name, limit in zip(usage_exprs, capacity.limits.tolist()):
            sequences = sequences.filter(col(name) < limit)
        running_totals = with_running_totals(
            sequences, ["tokens", "sequence_id"], so_far=weight
        )
        shard = next_shard_id + floor((col("so_far") - 1) / shard_pieces)
        to_repack = packed.join(
            running_totals.select("sequence_id", "so_far"), "sequence_id"
        )
        repack = partial(
            _repack_shard, capacity, packed.drop(*PLACEMENT_COLUMNS).columns
        )
        repacked = workspace.store(
            "moved", map_shards(to_repack, shard, repack, packed.schema)
        )
        finalized.append(packed.join(repacked, "row", "left_anti"))
        shard_id = shiftright("sequence_id", 32)
        num_shards, next_shard_id = repacked.agg(
            count_distinct(shard_id), F.max(shard_id) + 1
        ).first()
        packed = repacked
    return union_all([*finalized, packed])


def _pack_shard(
    capacity: SequenceCapacity, columns: list[str], shard: int, pieces: pa.Table
) -> pa.Table:
    pieces = pieces.select(columns).sort_by(
        [("length", "descending"), ("doc_id", "ascending"), ("piece", "ascending")]
    )
    sequence_ids, offsets = best_fit(
        pieces["length"].to_numpy().astype(np.int64), capacity
    )
    return pieces.append_column(
        "sequence_id", [(shard << 32) + sequence_ids]
    ).append_column("offset", [offsets])


def _repack_shard(
    capacity: SequenceCapacity, columns: list[str], shard: int, pieces: pa.Table
) -> pa.Table:
    """Return the repacked pieces if they use fewer sequences, otherwise an empty table."""
    packed = _pack_shard(capacity, columns, shard, pieces)
    return (
        packed
        if len(packed["sequence_id"].unique()) < len(pieces["sequence_id"].unique())
        else packed[:0]
    )

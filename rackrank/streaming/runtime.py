"""Shared streaming utilities: the purchase source, deduplication and the transactional sink.

No job sets a watermark, because late-arriving purchases must still count. Replaying a micro-batch after a
restart is idempotent: it either writes absolute values, or is recognized by its batch ID and skipped.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import DataStreamReader, DataStreamWriter, StreamingQuery

from rackrank.operators.distribution import union_all
from rackrank.sources import tables
from rackrank.sources.files import HadoopPath
from rackrank.sources.store import Commit, Store


def build_stream_reader(
    spark: SparkSession, path: str, files_per_batch: int | None = None
) -> DataStreamReader:
    """Build a file stream reader for a folder. A single file is treated as a folder that receives no more files."""
    if HadoopPath(spark, path).is_file():
        # The file source requires a folder or a glob, so use a glob that matches only this file.
        path = f"{path[:-1]}[{path[-1]}]"
    reader = spark.readStream.option("path", path)
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    )


def read_purchase_stream(
    spark: SparkSession, path: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream typed purchases from a folder of Parquet files or from streaming ingest output."""
    ingest_path = tables.find_streaming_ingest_path(spark, path)
    reader = build_stream_reader(spark, ingest_path or path, files_per_batch).format(
        "parquet"
    )
    if ingest_path is None:
        return reader.schema(tables.PURCHASES_SCHEMA).load()
    stream_df = reader.schema(
        f"{tables.PURCHASES_SCHEMA}, {tables.INGEST_BATCH_COLUMN} int, status string"
    ).load()
    return stream_df.filter(col("status") == "accepted").drop(
        tables.INGEST_BATCH_COLUMN, "status"
    )


def deduplicate_stream(stream_df: DataFrame) -> DataFrame:
    """Return the first occurrence of each distinct row, flagged with `is_first`.

    Duplicates are dropped within each task before the shuffle, so that a hot key does not overload one
    state partition.
    """

    def drop_local_duplicates(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from pa.table(batch).group_by(
                batch.schema.names, use_threads=False
            ).aggregate([]).to_batches()

    return (
        stream_df.mapInArrow(drop_local_duplicates, stream_df.schema)
        .dropDuplicates()
        .withColumn("is_first", lit(True))
    )


def union_first_occurrences(stream_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Union the stream with each key's first occurrence. Streaming lacks distinct counts, so count these instead."""
    return union_all([stream_df, deduplicate_stream(stream_df.select(*keys))])


def start_query(
    writer: DataStreamWriter, target: str, interval: str | None
) -> StreamingQuery:
    """Start a streaming query, checkpointing its offsets and state under `target`.

    The query triggers every `interval`, such as '1 minute'. Without an interval, it processes the
    available files and stops.
    """
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return (
        writer.option("checkpointLocation", f"{target}/stream_state")
        .trigger(**trigger)
        .start()
    )


def publish_batches(
    stream_df: DataFrame,
    target: str,
    process_batch: Callable[[DataFrame, Commit], object],
    interval: str | None,
    once: bool = False,
) -> StreamingQuery:
    """Start a query that writes each micro-batch of updated rows as one commit at `target`.

    With `once`, already committed batches are skipped, so `process_batch` can safely append deltas.
    """
    store = Store(stream_df.sparkSession, target)

    def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
        if not once or store.latest().notes.get("batch_id") != batch_id:
            with store.commit() as commit:
                process_batch(batch_df, commit)
                if once:
                    commit.notes["batch_id"] = batch_id

    return start_query(
        stream_df.writeStream.outputMode("update").foreachBatch(commit_batch),
        target,
        interval,
    )

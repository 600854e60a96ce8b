"""Exactly-once streaming ingestion of purchase files."""

from __future__ import annotations

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, when
from pyspark.sql.streaming import StreamingQuery

from rackrank.operators import validation
from rackrank.sources import deliveries, tables
from rackrank.sources.deliveries import SOURCE_FILE, TRANSACTIONS_FEED
from rackrank.sources.files import HadoopPath, ManagedFolder, is_decompression_failure
from rackrank.sources.store import MAIN
from rackrank.streaming.runtime import start_query, build_stream_reader

BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length long, content binary"
)


def read_delivery_stream(
    spark: SparkSession, path: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream a purchase delivery: the rows of a Parquet landing table, or the `path` of each CSV file."""
    reader = build_stream_reader(spark, path, files_per_batch)
    if not deliveries.is_parquet(spark, path):
        return (
            reader.format("binaryFile").schema(BINARY_FILE_SCHEMA).load().select("path")
        )
    raw_df = reader.format("parquet").schema(spark.read.parquet(path).schema).load()
    return deliveries.normalize_delivery(raw_df, TRANSACTIONS_FEED, path)


class StreamingIngest:
    """Writes a typed purchase log and its quarantine to one Parquet folder partitioned by batch and `status`.

    Each micro-batch goes through the batch reader, so every file is parsed using its own header. A file
    with a missing column is quarantined in full. If a file fails to decompress, none of its rows are ingested
    and its path is quarantined instead. Each batch is staged and then published with a single rename, which
    must be atomic, as the stream's offset log also requires. Batches that are already published are skipped.
    """

    def __init__(self, stream_df: DataFrame, target: str):
        self._arrivals = stream_df
        self._spark = stream_df.sparkSession
        self._target = target

    def start(self, interval: str | None = None) -> StreamingQuery:
        """Start or resume the query; see `start_query` for `interval`."""
        return start_query(
            self._arrivals.writeStream.foreachBatch(self._publish),
            self._target,
            interval,
        )

    def log(self) -> DataFrame:
        """Return the accepted, typed rows ingested so far."""
        return validation.accepted(
            self._stored().filter(col("status") == "accepted").drop("status")
        )

    def quarantine(self) -> DataFrame:
        """Return the rejected rows with their raw values and rejection reason."""
        return validation.rejected(self._stored().filter(col("status") == "rejected"))

    def files(self) -> DataFrame:
        """Return the accepted and rejected row counts and the accepted date range for each source file."""
        is_accepted = col("status") == "accepted"
        return (
            self._stored()
            .groupBy(SOURCE_FILE)
            .agg(
                count_if(is_accepted).alias("accepted"),
                count_if(~is_accepted).alias("rejected"),
                F.min(when(is_accepted, col("t_dat"))).alias("first_day"),
                F.max(when(is_accepted, col("t_dat"))).alias("last_day"),
            )
        )

    def _publish(self, batch_df: DataFrame, batch_id: int) -> None:
        batch_path = (
            HadoopPath(self._spark, self._target)
            / f"{MAIN}/{tables.INGEST_BATCH_COLUMN}={batch_id}"
        )
        if batch_path.exists():
            return
        if SOURCE_FILE in batch_df.columns:
            self._write(batch_df, batch_path)
            return
        files = [row.path for row in batch_df.collect()]
        try:
            self._write(
                deliveries.read_files_permissive(self._spark, files, TRANSACTIONS_FEED),
                batch_path,
            )
        except Py4JJavaError as error:
            if not is_decompression_failure(error):
                raise
            self._write(
                deliveries.read_files_with_integrity_check(
                    self._spark, files, TRANSACTIONS_FEED
                ),
                batch_path,
            )

    def _write(self, raw_df: DataFrame, batch_path: HadoopPath) -> None:
        staging_dir = ManagedFolder(HadoopPath(self._spark, self._target), "_draft")
        sorted_df = _add_validation_status(raw_df).sortWithinPartitions(
            "status", "t_dat"
        )
        try:
            sorted_df.write.partitionBy("status").parquet(str(staging_dir))
            staging_dir.move_to(batch_path)
        finally:
            staging_dir.remove()

    def _stored(self) -> DataFrame:
        if ingest_path := tables.find_streaming_ingest_path(self._spark, self._target):
            return (
                self._spark.read.option("mergeSchema", True)
                .parquet(ingest_path)
                .drop(tables.INGEST_BATCH_COLUMN)
            )
        return _add_validation_status(
            deliveries.read_files_permissive(self._spark, [], TRANSACTIONS_FEED)
        )


def _add_validation_status(raw_df: DataFrame) -> DataFrame:
    status = when(col(validation.REJECT_REASON_COL).isNull(), "accepted").otherwise(
        "rejected"
    )
    return validation.validate_fields(raw_df, TRANSACTIONS_FEED).withColumn(
        "status", status
    )

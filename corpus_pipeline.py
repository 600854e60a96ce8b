"""Build packed training sequences from raw documents: clean, deduplicate, decontaminate, pack.

    spark-submit --conf spark.checkpoint.dir=SHARED corpus_pipeline.py DATA_FOLDER OUTPUT_FOLDER

Each stage consumes the full output of the previous one, and all but the last preserve the input columns.
Null text is treated as empty, nulls in other columns pass through, and empty input yields empty output.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, length, lit, struct

from rackrank.llm.decontamination import decontaminate
from rackrank.llm.frames import named
from rackrank.llm.jaccard import drop_near_duplicates
from rackrank.llm.line_dedup import remove_repeated_lines
from rackrank.llm.packing import assemble_sequences, split_into_pieces, pack_pieces
from rackrank.llm.quality import apply_quality_rules
from rackrank.llm.queries import PACKED_END_ID, read_table
from rackrank.llm.tokenization import Vocabulary
from rackrank.llm.workspace import CheckpointWorkspace, materialize_result
from rackrank.session import build_session
from rackrank.sources.store import MAIN, Store


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out lines and documents that fail the quality rules, including empty documents."""
    return _restore_with_cleaned_text(
        apply_quality_rules(_wrap_original_columns(docs)).filter("kept")
    )


def line_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate three-line windows, keeping the first occurrence, and drop documents that lose every line."""
    deduped_df = remove_repeated_lines(_wrap_original_columns(docs))
    n_removed_lines = col("n_removed_lines")
    return _restore_with_cleaned_text(
        deduped_df.filter((n_removed_lines == 0) | (n_removed_lines < col("n_lines")))
    )


def jaccard_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop duplicate rows and keep the first document per cluster (Jaccard threshold 0.8, five-word shingles)."""
    return drop_near_duplicates(docs)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents contaminated by an item from the `benchmark` table in `sf_dir`."""
    return decontaminate(docs, read_table(spark, sf_dir, "benchmark"))


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into 2048-token sequences, returning one row per piece with its `ids` and position."""
    pieces_df = split_into_pieces(docs, Vocabulary(spark), PACKED_END_ID)
    return pack_pieces(pieces_df.withColumn("ids_crc32", crc32("ids")))


STAGES = [
    ("quality_rules", quality_rules),
    ("line_dedup", line_dedup),
    ("jaccard_dedup", jaccard_dedup),
    ("decontamination", decontamination),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`, checkpointing each result to shared storage."""
    *filter_stages, (last_name, last_stage) = STAGES
    docs = read_table(spark, sf_dir)
    with CheckpointWorkspace(spark, "corpus-pipeline") as workspace:
        for name, stage in filter_stages:
            docs = workspace.store(name, stage(spark, docs, sf_dir))
        return materialize_result(last_name, last_stage(spark, docs, sf_dir))


def _wrap_original_columns(docs: DataFrame) -> DataFrame:
    """Nest the original columns in a struct so that columns added by an operator cannot overwrite them."""
    columns = (
        lit("").alias(name) if name.lower() == "text" else named(name)
        for name in docs.columns
    )
    return docs.select("doc_id", "text", struct(*columns).alias("given"))


def _restore_with_cleaned_text(cleaned_df: DataFrame) -> DataFrame:
    """Restore the original columns, using the cleaned `text` and recomputing `n_chars` if present."""
    overrides = {"text": col("text"), "n_chars": length("text").cast("long")}
    names = cleaned_df.schema["given"].dataType.names
    return cleaned_df.select(
        *(overrides.get(name.lower(), col("given")[name]).alias(name) for name in names)
    )


def main() -> None:
    """Run the pipeline on a data directory and publish the training sequences."""
    parser = argparse.ArgumentParser(
        description="Turn a folder's documents into packed training sequences."
    )
    parser.add_argument(
        "data", help="folder with the Parquet tables documents and benchmark"
    )
    parser.add_argument(
        "output", help="folder in which to publish one row per sequence"
    )
    args, spark = parser.parse_args(), build_session()
    with Store(spark, args.output).commit() as commit:
        commit.replace(MAIN, assemble_sequences(run(spark, args.data)))


if __name__ == "__main__":
    main()

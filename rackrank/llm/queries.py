"""Queries that run each corpus operator with production settings on the full tables in a data directory."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    regexp_replace,
    sha2,
    size,
    transform,
    trim,
)

from rackrank.llm.decontamination import find_leaks
from rackrank.llm.frames import WHITE_SPACE
from rackrank.llm.html import extract_text
from rackrank.llm.jaccard import Similarity, near_duplicate_groups
from rackrank.llm.line_dedup import remove_repeated_lines
from rackrank.llm.packing import split_into_pieces, pack_pieces
from rackrank.llm.pii import find_personal_data, fit_tagger
from rackrank.llm.pii.patterns import PATTERN_KINDS
from rackrank.llm.quality import apply_quality_rules
from rackrank.llm.substring_dedup import remove_repeated_passages
from rackrank.llm.token_counts import TokenLedger, count_tokens, estimate_tokens
from rackrank.llm.token_files import read_token_files, write_token_files
from rackrank.llm.tokenization import Vocabulary
from rackrank.llm.workspace import CheckpointWorkspace
from rackrank.sources.scratch import new_scratch_folder
from rackrank.sources.tables import table_path

PACKED_END_ID = 0
STORED_END_ID = 1


def read_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read a Parquet table from `data_dir`: `documents`, `pages` or `benchmark`."""
    return spark.read.parquet(table_path(spark, data_dir, name))


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document regex match counts by PII kind, a hash of those matches, and all spans as kind:start:end."""
    docs = read_table(spark, data_dir).select("doc_id", "text")
    pattern_spans = F.filter("spans", lambda span: span["by_pattern"])

    def count_matches(kind: str) -> Column:
        return (
            size(F.filter(pattern_spans, lambda span: span["kind"] == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    def format_spans(spans: Column | str) -> Column:
        return array_join(
            transform(spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])),
            ",",
        )

    return find_personal_data(docs, fit_tagger(docs)).select(
        "doc_id",
        *map(count_matches, PATTERN_KINDS),
        sha2(format_spans(pattern_spans), 256).alias("base_sha256"),
        format_spans("spans").alias("spans"),
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the documents contaminated by a benchmark item, with the matching item and alignment."""
    return find_leaks(
        read_table(spark, data_dir), read_table(spark, data_dir, "benchmark")
    )


def page_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the title and visible text of each page."""
    return extract_text(read_table(spark, data_dir, "pages")).select(
        "page_id", "url", "title", "text"
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 2048-token sequences and return each piece's position and token id checksum."""
    pieces = split_into_pieces(
        read_table(spark, data_dir), Vocabulary(spark), PACKED_END_ID
    )
    return pack_pieces(pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"))


def token_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count non-empty documents and their tokens by source, language and tokenizer version.

    Commits three batches to the ledger: insert estimated counts on ingestion, update them with
    exact counts after tokenization, and delete the documents that have no tokens.
    """
    docs = read_table(spark, data_dir)
    vocabulary = Vocabulary(spark)
    ledger = TokenLedger(spark, new_scratch_folder(spark, "token-ledger"))
    ledger.commit("arrived", inserts=estimate_tokens(docs, vocabulary))
    with CheckpointWorkspace(spark, "token-counts") as workspace:
        token_counts = workspace.store("counts", count_tokens(docs, vocabulary))
        ledger.commit("tokenized", revisions=token_counts)
        doc_lengths = token_counts.groupBy("doc_id").agg(
            F.max("n_tokens").alias("n_tokens")
        )
        ledger.commit("emptied", deletes=doc_lengths.filter(col("n_tokens") == 0))
    return ledger.totals()


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics, removed line counts per rule and `kept` flag."""
    return apply_quality_rules(
        read_table(spark, data_dir).select("doc_id", "text")
    ).drop("text")


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate 20-word windows and return per-document total and removed word counts and a hash of the kept text."""
    normalized_text = trim(regexp_replace("text", f"[{WHITE_SPACE}]+", " "))
    return remove_repeated_passages(
        read_table(spark, data_dir).select("doc_id", "text")
    ).select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(normalized_text, 256).alias("kept_sha256"),
    )


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove previously seen three-line windows and return each document with its original and removed line counts."""
    return remove_repeated_lines(read_table(spark, data_dir).select("doc_id", "text"))


def jaccard_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate group using a Jaccard threshold of 0.85 on four-word shingles."""
    return near_duplicate_groups(
        read_table(spark, data_dir), Similarity(shingle_words=4, threshold=0.85)
    )


def token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus as Simple-8b files, read them back and return each document's location and checksum."""
    path = new_scratch_folder(spark, "token-files")
    write_token_files(
        read_table(spark, data_dir), path, Vocabulary(spark), STORED_END_ID
    )
    return (
        read_token_files(spark, path).withColumn("ids_crc32", crc32("ids")).drop("ids")
    )

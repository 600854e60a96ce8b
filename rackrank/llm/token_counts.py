"""Token totals by source, language and tokenizer version, maintained incrementally from signed deltas."""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, coalesce, col, grouping, lit, octet_length

from rackrank.llm.frames import text_or_empty
from rackrank.llm.tasks import text_udf_column
from rackrank.llm.tokenization import TOKENIZER_SLICE_BYTES, Vocabulary
from rackrank.operators.distribution import Lookup, union_all
from rackrank.sources.store import Snapshot, Store

GROUP = ["source", "lang", "tokenizer"]
AMOUNTS = ["n_documents", "n_tokens"]
TOTAL_COLUMNS = (
    "source string, lang string, tokenizer string, n_documents long, n_tokens long"
)
TABLES = {"totals": TOTAL_COLUMNS, "journal": f"doc_id long, {TOTAL_COLUMNS}"}
BYTES_PER_TOKEN = 4
# Compact the journal to its net entries after this many batches.
MAX_JOURNAL_FOLDERS = 64


def count_tokens(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Return each row's `doc_id`, `source`, `lang`, `tokenizer` version and exact `n_tokens` (0 for null text)."""
    count_batch = partial(_count, vocabulary)
    tokens = text_udf_column(
        docs.sparkSession,
        count_batch,
        "long",
        TOKENIZER_SLICE_BYTES,
        text=text_or_empty(),
    )
    return _select_counts(docs, vocabulary, tokens)


def estimate_tokens(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Like `count_tokens`, but estimate from the byte length, for use until exact counts are available."""
    return _select_counts(
        docs, vocabulary, ceil(octet_length(text_or_empty()) / BYTES_PER_TOKEN)
    )


class TokenLedger:
    """A folder that stores the current totals and the journal of signed deltas that produced them.

    Each batch adds its net changes to the previous totals, without rereading text or recomputing
    totals. The journal, totals and batch id are committed atomically, so a failed batch has no
    effect and replaying a batch is idempotent.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._store = Store(spark, path)

    def commit(
        self,
        batch_id: str,
        *,
        inserts: DataFrame | None = None,
        revisions: DataFrame | None = None,
        deletes: DataFrame | None = None,
    ) -> bool:
        """Apply a batch unless its id is already committed, and return whether it was applied.

        `inserts` are rows from `count_tokens`; each counts as a new document, including duplicates.
        `revisions` have the same schema and are upserted on `doc_id` and `tokenizer`, even if the
        source or language differs. `deletes` lists each `doc_id` to remove across all tokenizers.
        Revisions and deletes apply to the state before this batch, so deleting an unknown id is a
        no-op and revising one inserts it. Null is a valid id, source or language, a null count is
        treated as 0, and other columns are ignored.
        """
        if batch_id in self._store.latest().notes.get("batches", []):
            return False
        with self._store.commit() as commit:
            if (
                "journal" in commit.tables
                and len(commit.folders("journal")) >= MAX_JOURNAL_FOLDERS
            ):
                commit.replace(
                    "journal",
                    _aggregate_net_changes(
                        [commit.read("journal")], ["doc_id", *GROUP]
                    ),
                )
            existing_entries = self._read(commit, "journal")
            deltas = [
                existing_entries.limit(0),
                *(
                    _to_ledger_entries(counts)
                    for counts in (inserts, revisions)
                    if counts is not None
                ),
            ]
            for changes, key in (
                (deletes, ["doc_id"]),
                (revisions, ["doc_id", "tokenizer"]),
            ):
                if changes is not None:
                    retracted_entries, existing_entries = _split_by_keys(
                        existing_entries, changes.select(*key)
                    )
                    deltas.append(
                        retracted_entries.withColumns(
                            {name: -col(name) for name in AMOUNTS}
                        )
                    )
            commit.append("journal", _aggregate_net_changes(deltas, ["doc_id", *GROUP]))
            commit.replace(
                "totals",
                _aggregate_net_changes(
                    [self._read(commit, "totals"), commit.read_newest("journal")], GROUP
                ),
            )
            commit.notes["batches"] = [*commit.notes.get("batches", []), batch_id]
        return True

    def totals(self) -> DataFrame:
        """Return `n_documents` and `n_tokens` for each `source`, `lang` and `tokenizer` that has documents."""
        return self._read(self._store.latest(), "totals")

    def rollup(self) -> DataFrame:
        """Return the totals plus subtotals across sources, languages and both, flagged by `all_sources` and `all_langs`."""
        grouping_sets = [
            GROUP,
            ["source", "tokenizer"],
            ["lang", "tokenizer"],
            ["tokenizer"],
        ]
        grouping_flags = [
            grouping(name).cast("boolean").alias(f"all_{name}s")
            for name in ("source", "lang")
        ]
        return (
            self.totals()
            .groupingSets(grouping_sets, *GROUP)
            .agg(*_sum_amounts(), *grouping_flags)
        )

    def _read(self, snapshot: Snapshot, table: str) -> DataFrame:
        if table in snapshot.tables:
            return snapshot.read(table)
        return self._store.spark.createDataFrame([], TABLES[table]).limit(0)


def _count(vocabulary: Vocabulary, batch: pa.RecordBatch) -> pa.Array:
    return pa.array(np.diff(vocabulary.encode(batch["text"])[1]))


def _select_counts(
    docs: DataFrame, vocabulary: Vocabulary, tokens: Column
) -> DataFrame:
    return docs.select(
        "doc_id", "source", "lang", lit(vocabulary.version), tokens
    ).toDF("doc_id", *GROUP, "n_tokens")


def _to_ledger_entries(counts: DataFrame) -> DataFrame:
    return counts.select(
        col("doc_id").cast("long"),
        *(col(name).cast("string") for name in GROUP),
        lit(1).alias("n_documents"),
        coalesce(col("n_tokens").cast("long"), lit(0)).alias("n_tokens"),
    )


def _split_by_keys(entries: DataFrame, keys: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split entries into those that match `keys` and those that do not. Small batches avoid shuffling the journal."""
    lookup_df = Lookup(keys.distinct()).side.toDF(
        *(f"listed_{name}" for name in keys.columns)
    )
    join_condition = [
        col(name).eqNullSafe(col(f"listed_{name}")) for name in keys.columns
    ]
    return entries.join(lookup_df, join_condition, "left_semi"), entries.join(
        lookup_df, join_condition, "left_anti"
    )


def _sum_amounts() -> list[Column]:
    return [F.sum(name).alias(name) for name in AMOUNTS]


def _aggregate_net_changes(deltas: list[DataFrame], key: list[str]) -> DataFrame:
    """Sum signed deltas by key using partial aggregation, and drop groups that net to zero."""
    return (
        union_all(deltas)
        .groupBy(*key)
        .agg(*_sum_amounts())
        .filter((col("n_documents") != 0) | (col("n_tokens") != 0))
    )

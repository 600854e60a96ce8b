"""End-to-end pipeline tests on a corpus that exercises every stage."""

from __future__ import annotations

import pyarrow as pa
import pyarrow.parquet as pq

import corpus_pipeline
from rackrank.llm.queries import read_table
from rackrank.llm.workspace import materialize_result
from tests.llm import plain
from tests.llm.corpora import (
    assert_valid_packing,
    preserves_conflicting_columns,
    generate_text,
    add_conflicting_columns,
)

SCHEMA = pa.schema(
    {
        "doc_id": "int64",
        "text": "string",
        "lang": "string",
        "source": "string",
        "n_chars": "int64",
    }
)
BENCHMARK_ITEM = generate_text(99, 30)
THREE_LINES = "\n".join(generate_text(seed, 20) for seed in (90, 91, 92))
TEXTS = [
    (1, f"Home | Shop | Help\n{generate_text(1, 80)}"),
    (2, generate_text(2, 80).replace(" ", " | ")),
    (3, None),
    (4, THREE_LINES),
    (5, f"{generate_text(5, 60)}\n{THREE_LINES}"),
    (6, THREE_LINES),
    (7, f"{generate_text(1, 80)} One more."),
    (8, f"{generate_text(8, 60)} {BENCHMARK_ITEM}"),
    (9, generate_text(9, 3000)),
    (9, generate_text(9, 3000)),
    (None, generate_text(10, 70)),
]


def write_data_folder(data_dir, docs):
    rows = [{"doc_id": doc_id, "text": text, "source": "web"} for doc_id, text in docs]
    pq.write_table(pa.Table.from_pylist(rows, SCHEMA), data_dir / "documents.parquet")
    pq.write_table(
        pa.table({"item_id": [1], "text": [BENCHMARK_ITEM]}),
        data_dir / "benchmark.parquet",
    )
    return str(data_dir)


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    data_dir = write_data_folder(tmp_path, TEXTS)
    docs_df = add_conflicting_columns(read_table(spark, data_dir), "kept", "n_lines")
    expected_ids_by_stage = [
        [0, 1, 4, 5, 6, 7, 8, 9, 9],
        [0, 1, 4, 5, 7, 8, 9, 9],
        [0, 1, 4, 5, 8, 9],
        [0, 1, 4, 5, 9],
    ]
    for (name, stage), expected_ids in zip(
        corpus_pipeline.STAGES, expected_ids_by_stage
    ):
        input_dtypes = docs_df.dtypes
        docs_df = materialize_result(name, stage(spark, docs_df, data_dir))
        rows = docs_df.collect()
        assert (
            docs_df.dtypes == input_dtypes
            and sorted(row.doc_id or 0 for row in rows) == expected_ids
        )
        assert preserves_conflicting_columns(rows) and all(
            (row.n_chars, row.kept) == (len(row.text), "kept") for row in rows
        )

    texts = {row.doc_id: row.text for row in rows}
    assert (texts[1], texts[5]) == (generate_text(1, 80), generate_text(5, 60))
    chunks = sorted(
        corpus_pipeline.packing(spark, docs_df, data_dir).collect(),
        key=lambda row: row.piece,
    )
    assert_valid_packing(chunks)
    for doc_id, text in texts.items():
        assert b"".join(
            row.ids for row in chunks if row.doc_id == doc_id
        ) == plain.pack_token_ids([*plain.token_ids(text), 0])


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    packed_df = corpus_pipeline.run(spark, write_data_folder(tmp_path, []))
    assert packed_df.collect() == [] and {
        "doc_id",
        "ids",
        "sequence_id",
        "offset",
    } <= set(packed_df.columns)

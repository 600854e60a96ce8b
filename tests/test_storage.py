"""Tests for table commits, schema enforcement and checkpoint directory selection."""

from __future__ import annotations

from pathlib import Path
from unittest.mock import Mock

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from rackrank.errors import InputError, JobError
from rackrank.functions.literals import create_local_df
from rackrank.sources import measures, scratch, tables
from rackrank.sources import store as storage
from rackrank.sources.files import fingerprint
from rackrank.sources.scratch import (
    SHARED_FOLDER_SETTING,
    materialize,
    get_shared_folder,
)
from rackrank.sources.store import MAIN, Store
from tests.helpers import assert_rows_equal


@pytest.fixture
def store(spark, tmp_path):
    return Store(spark, str(tmp_path / "out"))


def test_commit_is_atomic_across_tables(spark, store):
    with store.commit() as commit:
        commit.replace(MAIN, spark.range(2))
        assert not store.latest().tables
    with pytest.raises(InterruptedError), store.commit() as commit:
        commit.replace(MAIN, spark.range(5))
        commit.replace("other", spark.range(5))
        raise InterruptedError
    assert list(store.latest().tables) == [MAIN]
    assert_rows_equal(store.read(), [(0,), (1,)])


def test_uncommitted_writes_are_not_visible_to_readers(spark, store):
    storage.Commit(store.latest()).replace(MAIN, spark.range(9))
    with store.commit() as commit:
        commit.append(MAIN, spark.range(1))
    assert_rows_equal(tables.read_table(spark, str(store.root), "id bigint"), [(0,)])


def test_second_concurrent_commit_fails(spark, store):
    with pytest.raises(FileExistsError), store.commit() as slow_commit:
        slow_commit.notes["by"] = "slower"
        with Store(spark, str(store.root)).commit() as fast_commit:
            fast_commit.notes["by"] = "faster"
    assert store.latest().notes == {"by": "faster"}


def test_upserts_keep_latest_row_per_key_and_are_compacted(spark, store, monkeypatch):
    monkeypatch.setattr(storage, "MAX_UPSERT_FOLDERS", 3)
    for batch_id in range(6):
        with store.commit() as commit:
            updates_df = create_local_df(
                spark,
                [(batch_id, batch_id), (batch_id + 1, None)],
                "key int, value int",
            )
            commit.upsert(MAIN, updates_df, ["key"])
    assert_rows_equal(store.read(), [*((key, key) for key in range(6)), (6, None)])
    assert len(store.latest().folders()) <= 3


def test_writer_removes_only_its_own_superseded_folders(spark, store, tmp_path):
    with Store(spark, str(store.root)).commit() as previous_commit:
        previous_commit.replace(MAIN, spark.range(1))
    for _ in range(4):
        with store.commit() as commit:
            commit.replace(MAIN, spark.range(2))
    assert sorted(
        int(folder.name[:8]) for folder in (tmp_path / "out" / MAIN).iterdir()
    ) == [1, 4, 5]


def test_write_metrics_are_returned_when_listener_event_is_dropped(
    spark, store, monkeypatch
):
    monkeypatch.setattr(measures, "PATIENCE_SECONDS", 0)
    monkeypatch.setattr(measures, "Thread", Mock())
    with store.commit() as commit:
        assert commit.replace(MAIN, spark.range(4), largest=F.max("id")) == {
            "rows": 4,
            "largest": 3,
        }


def test_input_errors_identify_missing_tables_and_schema_mismatches(spark, tmp_path):
    with pytest.raises(InputError, match="no table at"):
        tables.read_purchases(spark, str(tmp_path / "absent"))
    invalid_df = spark.range(1).select(
        lit("2020-01-01").alias("t_dat"), lit(1.5).alias("customer_id")
    )
    with pytest.raises(
        InputError,
        match="t_dat is string, not date; column customer_id is double.*article_id is missing",
    ):
        tables.enforce_schema(invalid_df, tables.PURCHASES_SCHEMA, "the log")


def test_enforce_schema_widens_int_ids_and_preserves_extra_columns(spark):
    df = create_local_df(spark, [(1, "x")], "customer_id int, note string")
    assert tables.enforce_schema(df, tables.POPULATION_SCHEMA, "it").dtypes == [
        ("customer_id", "bigint"),
        ("note", "string"),
    ]


def test_fingerprint_changes_only_when_files_change(spark, tmp_path):
    (tmp_path / "a.csv").write_text("one")
    before = fingerprint(spark, [str(tmp_path)])
    assert fingerprint(spark, [str(tmp_path)]) == before
    (tmp_path / "a.csv").write_text("three")
    assert fingerprint(spark, [str(tmp_path)]) != before


def test_checkpoints_are_written_to_configured_folder(spark):
    shared_folder = Path(spark.conf.get(SHARED_FOLDER_SETTING))
    existing_checkpoints = set(shared_folder.glob("*/rdd-*"))
    checkpointed_df = materialize(spark.range(3))
    assert set(shared_folder.glob("*/rdd-*")) - existing_checkpoints
    assert checkpointed_df.count() == 3


def test_cluster_session_requires_shared_folder_setting():
    cluster_session = Mock(
        **{
            "conf.get.return_value": None,
            "sparkContext.getCheckpointDir.return_value": None,
        }
    )
    cluster_session.sparkContext.master = "yarn"
    with pytest.raises(JobError, match=SHARED_FOLDER_SETTING):
        get_shared_folder(cluster_session)
    cluster_session.sparkContext.setCheckpointDir.assert_not_called()


def test_local_session_removes_only_its_own_temp_folder_at_exit(tmp_path, monkeypatch):
    local_session = Mock(
        **{
            "conf.get.return_value": None,
            "sparkContext.getCheckpointDir.return_value": None,
        }
    )
    local_session.sparkContext.master = "local[2]"
    monkeypatch.setattr(scratch.tempfile, "tempdir", str(tmp_path))
    monkeypatch.setattr(scratch, "atexit", Mock())
    (tmp_path / "other").mkdir()
    get_shared_folder(local_session)
    assert Path(local_session.sparkContext.setCheckpointDir.call_args.args[0]).is_dir()
    (exit_handler, *args), kwargs = scratch.atexit.register.call_args
    exit_handler(*args, **kwargs)
    assert [path.name for path in tmp_path.iterdir()] == ["other"]

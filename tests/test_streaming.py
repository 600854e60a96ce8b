"""Tests that streaming jobs match batch results despite late data, restarts and micro-batch replay."""

from __future__ import annotations

import gzip
import random
from datetime import date

import pytest
from pyspark.errors import StreamingQueryException

from rackrank.operators.retrieval import build_partner_lookup
from rackrank.operators.timeline import Calendar
from rackrank.queries import maintenance_sql, streams_sql
from rackrank.queries.folder import DataFolder
from rackrank.sources.files import HadoopPath
from rackrank.sources.store import Store
from rackrank.streaming import bestsellers, customers, live_score, partners, suggestions
from rackrank.streaming.ingest import StreamingIngest, read_delivery_stream
from rackrank.streaming.runtime import read_purchase_stream
from tests import shops
from tests.helpers import assert_matches_sql, assert_rows_equal

CALENDAR = Calendar(shops.ORIGIN)
LIVE_WEEK = 61
HEADER = "t_dat,customer_id,article_id,price,sales_channel_id"


@pytest.fixture(scope="module")
def data(spark, awkward_dir):
    return DataFolder(spark, awkward_dir)


@pytest.fixture
def target(tmp_path):
    return str(tmp_path / "live")


@pytest.fixture
def feed(spark, tmp_path, monkeypatch):
    """Return a function that runs a streaming job over three input files.

    The files hold older weeks, the latest weeks, and late-arriving rows from all weeks, in that order.
    The second micro-batch fails just after committing its output, so Spark replays it on restart.
    """
    rng, batches = random.Random(6), [[], [], []]
    for row in shops.make_edge_case_tables()["purchases"]:
        batches[2 if rng.random() < 0.2 else row[0] >= shops.make_date(56)].append(row)
    input_dir = tmp_path / "inbox"
    create_text = HadoopPath.create_text

    def create_text_then_fail(*args):
        create_text(*args)
        raise InterruptedError

    def run_job(start_query):
        for index, rows in enumerate(batches):
            shops.write_table(input_dir / f"{index}.parquet", "purchases", rows)
            stream_df = read_purchase_stream(spark, str(input_dir), files_per_batch=1)
            if index == 1:
                with monkeypatch.context() as patch, pytest.raises(
                    StreamingQueryException
                ):
                    patch.setattr(HadoopPath, "create_text", create_text_then_fail)
                    start_query(stream_df).awaitTermination()
            else:
                start_query(stream_df).awaitTermination()

    return run_job


def test_bestsellers_match_batch_result(spark, data, feed, target):
    feed(lambda stream_df: bestsellers.start(stream_df, CALENDAR, target))
    assert_matches_sql(
        Store(spark, target).read(), streams_sql.STREAM_BESTSELLERS, data.path
    )


def test_customer_features_write_only_changed_customers(spark, data, feed, target):
    feed(lambda stream_df: customers.start(stream_df, CALENDAR, target))
    assert_matches_sql(
        customers.read(target, data.customers()),
        streams_sql.STREAM_CUSTOMER_FEATURES,
        data.path,
    )
    snapshot = Store(spark, target).latest()
    assert snapshot.read_newest().count() < snapshot.read().count()


def test_partners_evict_weeks_outside_window(spark, data, feed, target, monkeypatch):
    monkeypatch.setattr(partners, "MAX_FOLDERS", 2)
    feed(lambda stream_df: partners.start(stream_df, CALENDAR, target, tile_size=4))
    assert Store(spark, target).latest().notes["wide"]
    assert_matches_sql(
        Store(spark, target).read(), streams_sql.STREAM_TOP_PARTNERS, data.path
    )
    window_df = partners.read_window(Store(spark, target).latest())
    assert_rows_equal(window_df.select("week").distinct(), [(56,), (58,), (59,), (61,)])


def test_small_purchase_batch_appends_only_incremental_changes(spark, target, tmp_path):
    def process_batch(name, pairs):
        rows = [
            (shops.make_date(3), customer_id, article_id, None, None)
            for customer_id, article_id in pairs
        ]
        shops.write_table(tmp_path / "inbox" / f"{name}.parquet", "purchases", rows)
        partners.start(
            read_purchase_stream(spark, str(tmp_path / "inbox")), CALENDAR, target
        ).awaitTermination()
        return Store(spark, target).latest()

    before = process_batch(
        "many", [(1, 10), (1, 11), (2, 10), (2, 11), (3, 20), (3, 21)]
    )
    after = process_batch("few", [(1, 10), (1, 12)])
    assert all(
        after.folders(name)[:-1] == before.folders(name)
        for name in ("week_3", partners.COUNTS)
    )
    assert_rows_equal(after.read_newest("week_3"), [(1, 12, 3)])
    assert_rows_equal(
        after.read_newest(partners.COUNTS),
        [(12, 10, 1), (12, 11, 1), (10, 12, 1), (11, 12, 1)],
    )
    assert_rows_equal(
        after.read().filter("seed IN (10, 20)"),
        [(10, 1, 11, 2), (10, 2, 12, 1), (20, 1, 21, 1)],
    )


def test_suggestions_match_batch_result(spark, data, feed, target):
    lookup = build_partner_lookup(data.split().history)
    feed(
        lambda stream_df: suggestions.start(
            stream_df, CALENDAR, LIVE_WEEK, lookup, target
        )
    )
    assert_matches_sql(
        Store(spark, target).read(), streams_sql.STREAM_SUGGESTIONS, data.path
    )


def test_live_score_matches_batch_result(spark, data, feed, target):
    feed(
        lambda stream_df: live_score.start(
            stream_df, CALENDAR, LIVE_WEEK, data.served_lists(), target
        )
    )
    assert_matches_sql(
        Store(spark, target).read(), streams_sql.STREAM_LIVE_MAP, data.path
    )


def test_ingest_across_restarts_equals_batch_ingest(spark, data, target, tmp_path):
    rows = shops.make_edge_case_tables()["raw_purchases"]
    input_dir = tmp_path / "inbox"
    for index in range(3):
        shops.write_table(
            input_dir / f"{index}.parquet", "raw_purchases", rows[index::3]
        )
        job = StreamingIngest(read_delivery_stream(spark, str(input_dir)), target)
        job.start().awaitTermination()
    assert_matches_sql(job.log(), maintenance_sql.ACCEPTED_PURCHASES, data.path)
    assert_matches_sql(job.files(), streams_sql.STREAM_INGEST, data.path)


def test_ingested_csv_rows_reach_downstream_stream(spark, target, tmp_path):
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    # Synthetic data: one valid record and one malformed record.
    lines = [
        HEADER,
        f"2020-01-09,{shops.make_raw_customer_id(4)},7,,1",
        "2020-01-09,cut",
    ]
    (input_dir / "thursday.csv").write_text("\n".join(lines))
    job = StreamingIngest(read_delivery_stream(spark, str(input_dir)), target)
    job.start().awaitTermination()
    assert_rows_equal(job.log(), [(date(2020, 1, 9), 4, 7, None, 1, "thursday.csv")])
    assert_rows_equal(
        job.quarantine().select("broken_record", "reject_reason"),
        [(lines[2], "malformed_record")],
    )

    bestsellers_path = str(tmp_path / "charts")
    bestsellers.start(
        read_purchase_stream(spark, target), CALENDAR, bestsellers_path
    ).awaitTermination()
    assert_rows_equal(Store(spark, bestsellers_path).read(), [(1, 1, 7, 1)])


def test_headers_are_resolved_per_file_and_files_missing_columns_are_quarantined(
    spark, target, tmp_path
):
    input_dir = tmp_path / "inbox"
    customer_id = shops.make_raw_customer_id(4)
    input_dir.mkdir()
    reordered_header = "price,till,t_dat,article_id,sales_channel_id,customer_id"
    (input_dir / "a b.csv").write_text(
        f"{reordered_header}\n2,K,2020-01-09,7,1,{customer_id}"
    )
    (input_dir / "lacking.csv").write_text('t_dat,customer_id\n2020-01-09,"x"\n')
    (input_dir / "only_header.csv").write_text(HEADER)
    (input_dir / "plain.csv").write_text(f"{HEADER}\n2020-01-10,{customer_id},8,3,2")
    job = StreamingIngest(
        read_delivery_stream(spark, str(input_dir), files_per_batch=1), target
    )
    job.start().awaitTermination()
    assert_rows_equal(
        job.log().select("article_id", "price", "till"), [(7, 2.0, "K"), (8, 3.0, None)]
    )
    assert_rows_equal(
        job.quarantine().select("source_file", "broken_record"),
        [("lacking.csv", '2020-01-09,"x"')],
    )


@pytest.mark.parametrize("damage", ["start", "end", "checksum"])
def test_corrupt_gzip_file_is_quarantined_without_failing_batch(
    spark, target, tmp_path, damage
):
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    rows = "".join(
        f"2020-01-10,{shops.make_raw_customer_id(i)},{i},3,2\n"
        for i in range(1, 20_001)
    )
    compressed = gzip.compress(f"{HEADER}\n{rows}".encode())
    # Synthetic corruption: missing gzip header, truncated stream or invalid checksum.
    corrupted = {
        "start": b"never compressed",
        "end": compressed[:-1000],
        "checksum": compressed[:-8] + bytes(8),
    }
    (input_dir / "damaged.csv.gz").write_bytes(corrupted[damage])
    (input_dir / "sound.csv.gz").write_bytes(compressed)
    job = StreamingIngest(read_delivery_stream(spark, str(input_dir)), target)
    job.start().awaitTermination()
    file_stats_df = job.files().select("source_file", "accepted", "rejected")
    assert_rows_equal(
        file_stats_df, [("damaged.csv.gz", 0, 1), ("sound.csv.gz", 20_000, 0)]
    )

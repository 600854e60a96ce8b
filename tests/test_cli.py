"""End-to-end tests for the CLI commands."""

from __future__ import annotations

import csv
import json
from pathlib import Path

import pytest

from rackrank.cli import main
from tests import shops

pytestmark = pytest.mark.usefixtures("spark")


@pytest.fixture
def run(capsys):
    def run_command(*args, **options):
        option_args = [
            f"--{option.replace('_', '-')}={value}" for option, value in options.items()
        ]
        assert main([*args, *option_args]) == 0
        return json.loads(capsys.readouterr().out or "null")

    return run_command


def test_pipeline_runs_from_ingest_to_export(run, tmp_path):
    input_dir = shops.write_data_folder(
        tmp_path / "inbox", shops.to_raw_tables(shops.make_tiny_tables())
    )
    typed_dir, table_path, model_path, lists_path = (
        tmp_path / name for name in ("typed", "table", "model", "lists")
    )
    purchases_path = typed_dir / "transactions"
    population_path = typed_dir / "population"
    input_paths = {
        "purchases": purchases_path,
        "customers": typed_dir / "customers",
        "articles": typed_dir / "articles",
    }

    assert (
        run("ingest", "--strict", input=input_dir, output=typed_dir)["transactions"][
            "rows_written"
        ]
        == 18
    )
    assert run("split", purchases=purchases_path, week=6) == [
        {"valid_week": 6, "history_rows": 8, "buyers": 2}
    ]
    assert run("baseline", purchases=purchases_path)[0]["map_at_12"] == 0.125
    table_summary = run("training-table", **input_paths, output=table_path)
    assert table_summary == {
        "week": 8,
        "rows": 14,
        "positives": 4,
        "positive_share": 4 / 14,
    }
    assert (
        len(
            run(
                "train",
                table=table_path,
                model=model_path,
                trees=5,
                max_leaves=4,
                min_leaf_rows=1,
            )["importances"]
        )
        == 15
    )
    model_metrics = run(
        "score", model=model_path, table=table_path, purchases=purchases_path
    )
    assert (
        run(
            "recommend",
            "--hold-out",
            **input_paths,
            model=model_path,
            population=population_path,
            output=lists_path,
        )["served"]
        == 6
    )
    (list_metrics,) = run(
        "score-lists",
        lists=lists_path,
        purchases=purchases_path,
        population=population_path,
    )
    assert list_metrics["map_buyers"] == pytest.approx(model_metrics["map_at_12"])

    export = run(
        "export",
        **input_paths,
        model=model_path,
        input=f"{input_dir}/raw_submission.parquet",
        output=tmp_path / "export",
    )
    files = Path(export["folder"].removeprefix("file:")).glob("*.csv")
    predictions = {
        row["customer_id"]: row["prediction"]
        for file in files
        for row in csv.DictReader(file.read_text().splitlines())
    }
    assert len(predictions) == 6 and sorted(
        predictions[shops.make_raw_customer_id(6)].split()
    ) == [f"0000000{article}" for article in range(101, 107)]


def test_named_queries_are_listed_and_published(run, tiny_dir, tmp_path, capsys):
    assert main(["queries"]) == 0 and "recall_report" in capsys.readouterr().out
    published = run("query", name="most_popular", data=tiny_dir, output=tmp_path)
    assert published["rows"] == 2
    assert run("describe", output=tmp_path)["tables"] == {"rows": [published["folder"]]}


def test_stream_processes_available_files_and_terminates(run, tiny_dir, tmp_path):
    run(
        "stream-bestsellers",
        purchases=f"{tiny_dir}/purchases.parquet",
        origin=shops.ORIGIN,
        output=tmp_path,
    )
    assert run("describe", output=tmp_path)["notes"] == {"weeks": list(range(9))}


def test_missing_input_prints_error_and_exits_nonzero(tmp_path, capsys):
    assert main(["baseline", f"--purchases={tmp_path}/absent"]) == 1
    assert "There is no table at" in capsys.readouterr().err

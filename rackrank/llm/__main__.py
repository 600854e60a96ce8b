"""Run one corpus query over a data folder and publish its result."""

from __future__ import annotations

import json
from argparse import ArgumentParser
from collections.abc import Sequence

from rackrank.llm import queries
from rackrank.queries.listing import get_module_queries
from rackrank.session import build_session
from rackrank.sources.store import MAIN, Store


def main(argv: Sequence[str] | None = None) -> None:
    """Run the selected query, publish its result, and print the row count and output path."""
    registry = {
        name: query
        for name, query in get_module_queries(queries).items()
        if query is not queries.read_table
    }
    parser = ArgumentParser(prog="python -m rackrank.llm", description=__doc__)
    parser.add_argument("name", choices=registry)
    parser.add_argument(
        "--data",
        required=True,
        help="a folder with documents, pages and benchmark as Parquet",
    )
    parser.add_argument("--output", required=True, help="the folder to publish to")
    args = parser.parse_args(argv)
    spark = build_session()
    with Store(spark, args.output).commit() as commit:
        report = commit.replace(MAIN, registry[args.name](spark, args.data)) | {
            "folder": commit.folders()[0]
        }
    print(json.dumps(report, indent=2))


if __name__ == "__main__":
    main()

"""Command-line interface. Each command runs one job and prints its report as JSON."""

from __future__ import annotations

import json
import logging
import sys
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from dataclasses import asdict, fields
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from rackrank.errors import InputError, JobError
from rackrank.models.settings import RankerSettings
from rackrank.operators import evaluation, recall, retrieval
from rackrank.operators.timeline import Calendar, PurchaseLog
from rackrank.plans import erasure, experiments, ingest, maintenance, serving, training
from rackrank.plans.cycles import Warehouse
from rackrank.plans.inputs import read_split
from rackrank.queries.listing import get_all_queries
from rackrank.session import build_session
from rackrank.sources import tables
from rackrank.sources.deliveries import FEEDS, TRANSACTIONS_FEED, read_delivery
from rackrank.sources.store import MAIN, Store
from rackrank.streaming import bestsellers, customers, live_score, partners, suggestions
from rackrank.streaming.ingest import StreamingIngest, read_delivery_stream
from rackrank.streaming.runtime import read_purchase_stream

Job = Callable[[SparkSession, Namespace], object]

OPTIONS = {
    "input": {
        "required": True,
        "help": "the raw delivery, or the folder with one per feed",
    },
    "output": {"required": True, "help": "the folder to publish to"},
    "purchases": {"required": True, "help": "the typed purchase log"},
    "customers": {"required": True, "help": "the typed customer table"},
    "articles": {"required": True, "help": "the typed catalogue"},
    "population": {"required": True, "help": "a typed table of the customers to serve"},
    "table": {"required": True, "help": "the stored training table"},
    "model": {"required": True, "help": "the ranker's folder"},
    "lists": {"required": True, "help": "the stored recommendations"},
    "data": {"required": True, "help": "a folder of tables with the standard names"},
    "name": {
        "required": True,
        "choices": sorted(get_all_queries()),
        "metavar": "NAME",
        "help": "one of the 'queries'",
    },
    "feed": {"required": True, "choices": sorted(FEEDS)},
    "start-from": {
        "help": "a typed table that the stored one begins as, if it has not begun"
    },
    "week": {"type": int, "help": "the week to hold out (default: the last)"},
    "fit-week": {
        "type": int,
        "help": "the week to fit on (default: the one before the held-out week)",
    },
    "hold-out": {
        "action": "store_true",
        "help": "hide the last week, so that the lists can be scored",
    },
    "strict": {"action": "store_true", "help": "fail on any rejected row"},
    "multiline": {
        "action": "store_true",
        "help": "allow line breaks in quoted fields of every feed",
    },
    "origin": {
        "required": True,
        "type": date.fromisoformat,
        "help": "the first day of week 0",
    },
    "live-week": {
        "required": True,
        "type": int,
        "help": "the week whose purchases are answered or scored",
    },
    "interval": {
        "help": "how often to look for files, such as '1 minute' (default: stop when none is left)"
    },
    "files-per-batch": {
        "type": int,
        "default": 1000,
        "help": "the most files in one batch (default: 1000)",
    },
    "stored": {
        "required": True,
        "help": "the folder that 'customer-tables' or an earlier 'erase' published",
    },
    "erase": {"required": True, "help": "a typed table of the customers to erase"},
    "conf": {
        "action": "append",
        "default": [],
        "metavar": "KEY=VALUE",
        "help": "a Spark setting; may be repeated",
    },
}
SETTING_OPTIONS = {
    name.replace("_", "-"): {
        "type": type(default),
        "default": default,
        "help": f"(default: {default})",
    }
    for name, default in asdict(RankerSettings()).items()
}
SHOP_OPTIONS = ("purchases", "customers", "articles")
STREAM_OPTIONS = ("purchases", "origin", "output", "interval", "files-per-batch")

_commands: dict[str, tuple[Job, Sequence[str]]] = {}


def command(name: str, *options: str) -> Callable[[Job], Job]:
    """Register a job as a subcommand with the given shared options. Its docstring is used as the help text."""

    def register(job: Job) -> Job:
        _commands[name] = (job, options)
        return job

    return register


def _get_shop_paths(args: Namespace) -> tables.InputTablePaths:
    return tables.InputTablePaths(args.purchases, args.customers, args.articles)


def _settings(args: Namespace) -> RankerSettings:
    try:
        return RankerSettings(
            **{
                field.name: getattr(args, field.name)
                for field in fields(RankerSettings)
            }
        )
    except ValueError as error:
        raise InputError(str(error)) from error


def _arrivals(spark: SparkSession, args: Namespace) -> tuple[DataFrame, Calendar]:
    return read_purchase_stream(spark, args.purchases, args.files_per_batch), Calendar(
        args.origin
    )


@command("build", "input", "output", "multiline", *SETTING_OPTIONS)
def _build(spark: SparkSession, args: Namespace) -> object:
    """Run everything from raw files to a ranker, scores and recommendations; resumes after a stop."""
    return Warehouse(spark, args.output).build(
        args.input, _settings(args), args.multiline
    )


@command("refresh", "input", "output", "multiline", *SETTING_OPTIONS)
def _refresh(spark: SparkSession, args: Namespace) -> object:
    """Merge a week's delivery into a built folder, retrain and republish; resumes after a stop."""
    return Warehouse(spark, args.output).refresh(
        args.input, _settings(args), args.multiline
    )


@command("ingest", "input", "output", "strict", "multiline")
def _ingest(spark: SparkSession, args: Namespace) -> object:
    """Turn the deliveries of all four feeds into typed tables."""
    return ingest.ingest_folder(
        spark, args.input, args.output, args.strict, args.multiline
    )


@command("ingest-one", "feed", "input", "output", "strict", "multiline")
def _ingest_one(spark: SparkSession, args: Namespace) -> object:
    """Turn one delivery into a typed table."""
    return ingest.ingest_table(
        spark, FEEDS[args.feed], args.input, args.output, args.strict, args.multiline
    )


@command("merge", "feed", "input", "output", "start-from", "multiline")
def _merge(spark: SparkSession, args: Namespace) -> object:
    """Merge one delivery into its stored table, exactly once."""
    if args.start_from:
        maintenance.start_table(spark, args.start_from, args.output)
    feed = FEEDS[args.feed]
    return maintenance.merge_delivery(
        read_delivery(spark, args.input, feed, args.multiline), feed, args.output
    )


@command("article-features", "input", "output", "start-from", "multiline")
def _article_features(spark: SparkSession, args: Namespace) -> object:
    """Update stored article features with a purchase delivery."""
    if args.start_from:
        maintenance.start_article_features(spark, args.start_from, args.output)
    delivery = read_delivery(spark, args.input, TRANSACTIONS_FEED, args.multiline)
    return maintenance.refresh_article_features(delivery, args.output)


@command("split", "purchases", "week")
def _split(spark: SparkSession, args: Namespace) -> object:
    """Report the held-out week, the size of history and the buyers to score."""
    return read_split(spark, args.purchases, args.week).summary()


@command("baseline", "purchases", "week")
def _baseline(spark: SparkSession, args: Namespace) -> object:
    """Score last week's bestsellers, recommended to everyone."""
    return evaluation.popularity_baseline(read_split(spark, args.purchases, args.week))


@command("recall", "purchases", "week")
def _recall(spark: SparkSession, args: Namespace) -> object:
    """Measure what each retrieval strategy finds of the held-out week."""
    return recall.recall_report(read_split(spark, args.purchases, args.week))


@command("training-table", *SHOP_OPTIONS, "output", "week")
def _training_table(spark: SparkSession, args: Namespace) -> object:
    """Store candidates, features and labels."""
    return training.build_training_table(
        spark, _get_shop_paths(args), args.output, args.week
    )


@command("train", "table", "model", *SETTING_OPTIONS)
def _train(spark: SparkSession, args: Namespace) -> object:
    """Train the ranker on a stored training table and save it."""
    return training.train_ranker(spark, args.table, args.model, _settings(args))


@command("score", "model", "table", "purchases")
def _score(spark: SparkSession, args: Namespace) -> object:
    """Score a saved ranker on a stored training table."""
    return training.evaluate_ranker(spark, args.model, args.table, args.purchases)


@command("out-of-time", *SHOP_OPTIONS, "output", "fit-week", "week", *SETTING_OPTIONS)
def _out_of_time(spark: SparkSession, args: Namespace) -> object:
    """Fit on one week, and report the score and learning curve on a later one."""
    trial = experiments.OutOfTimeTrial(spark, _get_shop_paths(args), args.output)
    sizes = trial.fit(_settings(args), args.fit_week, args.week)
    return sizes | trial.evaluate() | {"learning_curve": trial.learning_curve()}


@command("tune", *SHOP_OPTIONS, "model")
def _tune(spark: SparkSession, args: Namespace) -> object:
    """Search ranker settings on earlier time splits and save the best model."""
    return experiments.tune_ranker(spark, _get_shop_paths(args), args.model)


@command("recommend", *SHOP_OPTIONS, "model", "population", "output", "hold-out")
def _recommend(spark: SparkSession, args: Namespace) -> object:
    """Publish the top 12 of every customer in a population."""
    return serving.recommend(
        spark,
        _get_shop_paths(args),
        args.model,
        args.population,
        args.output,
        args.hold_out,
    )


@command("explain", *SHOP_OPTIONS, "model", "table", "population", "output", "hold-out")
def _explain(spark: SparkSession, args: Namespace) -> object:
    """Publish everyone's top 12 with each score split among the ranker's inputs."""
    return serving.explain(
        spark,
        _get_shop_paths(args),
        args.model,
        args.table,
        args.population,
        args.output,
        args.hold_out,
    )


@command("drift", *SHOP_OPTIONS, "fit-week", "week")
def _drift(spark: SparkSession, args: Namespace) -> object:
    """Measure how far each model input has moved between two weeks."""
    return experiments.measure_drift(
        spark, _get_shop_paths(args), args.fit_week, args.week
    )


@command("customer-tables", *SHOP_OPTIONS, "lists", "output")
def _customer_tables(spark: SparkSession, args: Namespace) -> object:
    """Store the log, customers and lists together with the tables derived from them."""
    return erasure.store_customer_tables(
        spark, _get_shop_paths(args), args.lists, args.output
    )


@command("erase", "stored", "erase", "output")
def _erase(spark: SparkSession, args: Namespace) -> object:
    """Publish the stored customer tables anew, without some customers and corrected for their purchases."""
    customers_to_erase_df = tables.read_table(
        spark, args.erase, tables.POPULATION_SCHEMA
    )
    return erasure.erase_customers(
        spark, args.stored, customers_to_erase_df, args.output
    )


@command("score-lists", "lists", "purchases", "population")
def _score_lists(spark: SparkSession, args: Namespace) -> object:
    """Score stored recommendations per buyer and per customer."""
    return serving.score_population(spark, args.lists, args.purchases, args.population)


@command("export", *SHOP_OPTIONS, "model", "input", "output")
def _export(spark: SparkSession, args: Namespace) -> object:
    """Export the coming week's lists as CSV for a raw customer list, under its own ids."""
    return serving.export_submission(
        spark, _get_shop_paths(args), args.model, args.input, args.output
    )


@command("stream-ingest", "input", "output", "interval", "files-per-batch")
def _stream_ingest(spark: SparkSession, args: Namespace) -> None:
    """Ingest purchase files as they land."""
    delivery_stream = read_delivery_stream(spark, args.input, args.files_per_batch)
    StreamingIngest(delivery_stream, args.output).start(
        args.interval
    ).awaitTermination()


@command("stream-bestsellers", *STREAM_OPTIONS)
def _stream_bestsellers(spark: SparkSession, args: Namespace) -> None:
    """Keep the bestseller pool current."""
    bestsellers.start(
        *_arrivals(spark, args), args.output, interval=args.interval
    ).awaitTermination()


@command("stream-customers", *STREAM_OPTIONS)
def _stream_customers(spark: SparkSession, args: Namespace) -> None:
    """Keep every customer's features current."""
    customers.start(
        *_arrivals(spark, args), args.output, interval=args.interval
    ).awaitTermination()


@command("stream-partners", *STREAM_OPTIONS)
def _stream_partners(spark: SparkSession, args: Namespace) -> None:
    """Keep the 'also bought' table current."""
    partners.start(
        *_arrivals(spark, args), args.output, interval=args.interval
    ).awaitTermination()


@command("stream-suggestions", *STREAM_OPTIONS, "live-week")
def _stream_suggestions(spark: SparkSession, args: Namespace) -> None:
    """Answer a week's purchases with 'also bought' articles from the weeks before."""
    purchase_log = PurchaseLog.index(
        tables.read_purchases(spark, args.purchases), args.origin
    )
    lookup = retrieval.build_partner_lookup(purchase_log.split(args.live_week).history)
    suggestions.start(
        *_arrivals(spark, args), args.live_week, lookup, args.output, args.interval
    ).awaitTermination()


@command("stream-score", *STREAM_OPTIONS, "live-week", "lists")
def _stream_score(spark: SparkSession, args: Namespace) -> None:
    """Track the MAP@12 of served lists day by day."""
    recs_df = serving.read_lists(spark, args.lists)
    query = live_score.start(
        *_arrivals(spark, args),
        args.live_week,
        recs_df,
        args.output,
        interval=args.interval,
    )
    query.awaitTermination()


@command("query", "name", "data", "output")
def _query(spark: SparkSession, args: Namespace) -> object:
    """Run a named query over a data folder and publish its result."""
    with Store(spark, args.output).commit() as commit:
        return commit.replace(MAIN, get_all_queries()[args.name](spark, args.data)) | {
            "folder": commit.folders()[0]
        }


@command("describe", "output")
def _describe(spark: SparkSession, args: Namespace) -> object:
    """Show what is published in an output folder, and where its files are."""
    snapshot = Store(spark, args.output).latest()
    return {
        "notes": snapshot.notes,
        "tables": {name: snapshot.folders(name) for name in snapshot.tables},
    }


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="rackrank", description="Two-stage product recommendation on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, (job, options) in _commands.items():
        subparser = subparsers.add_parser(
            name, help=job.__doc__, description=job.__doc__
        )
        for option in (*options, "conf"):
            subparser.add_argument(f"--{option}", **(OPTIONS | SETTING_OPTIONS)[option])
    subparsers.add_parser("queries", help="List the named queries.")
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the process exit code."""
    args = _build_parser().parse_args(argv)
    if args.command == "queries":
        print(
            "\n".join(
                f"{name:26}{query.__doc__}" for name, query in get_all_queries().items()
            )
        )
        return 0
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("rackrank").setLevel(logging.INFO)
    job, _ = _commands[args.command]
    spark_conf = {
        key: value for key, _, value in (entry.partition("=") for entry in args.conf)
    }
    try:
        report = job(build_session(settings=spark_conf), args)
    except JobError as error:
        print(f"rackrank: {error}", file=sys.stderr)
        return 1
    if isinstance(report, DataFrame):
        report = [row.asDict() for row in report.collect()]
    if report is not None:
        print(json.dumps(report, indent=2))
    return 0

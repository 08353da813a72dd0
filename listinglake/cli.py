"""The command line: set up a warehouse, run its steps and streams, maintain it and query it."""

import argparse
import logging
from collections.abc import Callable, Sequence
from dataclasses import fields
from pkgutil import resolve_name

from pyspark.sql import DataFrame, SparkSession

from listinglake.ml.forest import ForestSettings
from listinglake.plans import maintenance, validation
from listinglake.plans.runs import ANALYTICS_STEPS, STEPS, run_steps
from listinglake.plans.settings import RunSettings
from listinglake.plans.streams import STREAMS, run_stream
from listinglake.session import build_session
from listinglake.sources.documents import JSON_LINES, read_documents
from listinglake.sources.exports import import_tables
from listinglake.sources.services import read_mongodb_documents, get_kafka_topic
from listinglake.sources.topics import FolderTopic, Topic
from listinglake.warehouse import Warehouse
from listinglake.warehouse.catalogs import Metastore
from listinglake.warehouse.schemas import TOPIC

MAINTENANCE_JOBS = {
    "compact-bronze": maintenance.compact_bronze,
    "backfill-dates": maintenance.backfill_posted_dates,
    "resolve-alerts": lambda warehouse: maintenance.resolve_stale_alerts(
        warehouse, RunSettings().run_ts
    ),
    "apply-updates": lambda warehouse: maintenance.apply_listing_updates(
        warehouse, RunSettings()
    ),
    "validate": lambda warehouse: validation.validate(warehouse, RunSettings().run_ts),
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command. Errors in any step propagate, so the process exits with a nonzero status."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("listinglake").setLevel(logging.INFO)
    args.command(build_session(), args)


def _setup(spark: SparkSession, args: argparse.Namespace) -> None:
    warehouse = _create_warehouse(spark, args)
    warehouse.setup()
    if args.import_from:
        import_tables(warehouse, args.import_from)


def _run(spark: SparkSession, args: argparse.Namespace) -> None:
    warehouse = _create_warehouse(spark, args)
    steps = [
        step for step in args.steps if not (args.skip_publish and step == "publish")
    ]
    documents = _load_documents(spark, args) if "publish" in steps else None
    run_steps(warehouse, _build_settings(args), steps, documents, _get_topic(warehouse))


def _stream(spark: SparkSession, args: argparse.Namespace) -> None:
    warehouse = _create_warehouse(spark, args)
    run_stream(args.name, warehouse, _build_settings(args), _get_topic(warehouse))


def _maintain(spark: SparkSession, args: argparse.Namespace) -> None:
    MAINTENANCE_JOBS[args.job](_create_warehouse(spark, args))


def _sql(spark: SparkSession, args: argparse.Namespace) -> None:
    warehouse = _create_warehouse(spark, args)
    warehouse.setup()
    params = dict(pair.split("=", 1) for pair in args.param)
    _write_or_show(warehouse.query_tables(args.statement, params), args.output)


def _query(spark: SparkSession, args: argparse.Namespace) -> None:
    _write_or_show(args.function(spark, args.export), args.output)


def _create_warehouse(spark: SparkSession, args: argparse.Namespace) -> Warehouse:
    catalog = Metastore(spark, args.warehouse) if args.metastore else None
    return Warehouse(spark, args.warehouse, catalog)


def _build_settings(args: argparse.Namespace) -> RunSettings:
    field_names = [field.name for field in fields(RunSettings)]
    return RunSettings(
        **{name: value for name, value in vars(args).items() if name in field_names}
    )


def _load_documents(spark: SparkSession, args: argparse.Namespace) -> DataFrame | None:
    if args.documents:
        return read_documents(spark, args.documents, args.documents_format)
    return read_mongodb_documents(spark)


def _get_topic(warehouse: Warehouse) -> Topic:
    return get_kafka_topic(warehouse.spark) or FolderTopic(
        warehouse.table(TOPIC), warehouse.bronze
    )


def _write_or_show(df: DataFrame, output_path: str | None) -> None:
    if output_path:
        df.write.parquet(output_path)
    else:
        df.show(truncate=False)


def _parse_forest_settings(max_ranges: str) -> ForestSettings:
    return ForestSettings(max_ranges=int(max_ranges))


def _resolve_query_function(name: str) -> Callable[[SparkSession, str], DataFrame]:
    try:
        return resolve_name(f"listinglake.queries.{name}")
    except AttributeError as error:
        raise argparse.ArgumentTypeError(f"no query {name}") from error


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="listinglake", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, handler: Callable, help_text: str, **defaults
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(name, help=help_text, description=help_text)
        subparser.add_argument("warehouse", help="the warehouse's root folder")
        subparser.add_argument(
            "--metastore",
            action="store_true",
            help="keep tables and views in Spark's metastore",
        )
        subparser.set_defaults(command=handler, **defaults)
        return subparser

    def add_setting(
        subparser: argparse.ArgumentParser, flag: str, help_text: str, **options
    ) -> None:
        subparser.add_argument(
            flag, help=help_text, default=argparse.SUPPRESS, **options
        )

    setup = add_command("setup", _setup, "create missing tables and views")
    setup.add_argument(
        "--import-from", metavar="DIR", help="load the tables of this export"
    )

    run = add_command("run", _run, "run all steps, or the named ones")
    run.add_argument("--steps", nargs="+", choices=STEPS, default=STEPS)
    run.add_argument("--skip-publish", action="store_true", help="start from the topic")
    run.add_argument(
        "--documents", metavar="PATH", help="read documents from here, not MongoDB"
    )
    run.add_argument(
        "--documents-format", default=JSON_LINES, help="jsonl (default), parquet, ..."
    )
    add_setting(
        run, "--max-documents", "publish no more new documents than this", type=int
    )
    add_setting(
        run,
        "--republish",
        "send known documents too",
        dest="skip_known",
        action="store_false",
    )
    add_setting(run, "--rewind", "load the whole topic again", action="store_true")

    help_text = "refresh everything downstream of Bronze"
    refresh = add_command(
        "refresh", _run, help_text, steps=ANALYTICS_STEPS, skip_publish=True
    )
    for subparser in (run, refresh):
        add_setting(subparser, "--date-key", "the payload member with the posting date")
        add_setting(
            subparser,
            "--min-score",
            "the quality score needed to reach Gold (0.6)",
            type=float,
        )
        add_setting(
            subparser,
            "--z-threshold",
            "the deviations that raise an alert (3)",
            type=float,
        )
        add_setting(
            subparser,
            "--model-version",
            "the version to record the model under (v1.0.0)",
        )
        add_setting(subparser, "--model-path", "a new folder to save the model in")
        help_text = "the ranges that a tree may divide each input into (32)"
        add_setting(
            subparser,
            "--max-ranges",
            help_text,
            dest="forest",
            metavar="N",
            type=_parse_forest_settings,
        )

    stream = add_command("stream", _stream, "let a streaming job catch up")
    stream.add_argument("name", choices=STREAMS)
    add_setting(stream, "--model-path", "the saved model that 'estimates' scores with")
    for subparser in (run, stream):
        add_setting(
            subparser,
            "--drain-seconds",
            "start no further batch after this long",
            type=float,
        )

    maintain = add_command("maintain", _maintain, "run an occasional upkeep job")
    maintain.add_argument("job", choices=MAINTENANCE_JOBS)

    sql = add_command("sql", _sql, "query the tables and views")
    sql.add_argument("statement", help="SQL, with :name for each parameter")
    sql.add_argument("--param", action="append", default=[], metavar="NAME=VALUE")

    query = subparsers.add_parser("query", help="run a ready-made query on an export")
    query.add_argument(
        "function", type=_resolve_query_function, help="such as markets.market_rollup"
    )
    query.add_argument(
        "export", help="a folder with one <table name>.parquet per table"
    )
    query.set_defaults(command=_query)
    for subparser in (sql, query):
        subparser.add_argument(
            "--output", metavar="DIR", help="write all rows here, not the first few"
        )
    return parser

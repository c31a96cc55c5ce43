"""Run the flow, query its tables and roll it back from a shell, for example under `spark-submit`."""

from __future__ import annotations

import argparse
import logging
import sys
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession

from tallydock.functions.file_names import DEFAULT_PREFIX, format_drop_file_name
from tallydock.operators.enrichment import Tagger, get_configured_model
from tallydock.plans.flow import run_flow
from tallydock.plans.insights import build_tables, build_insight_steps
from tallydock.plans.inventory import describe_tables
from tallydock.plans.outcomes import RunFailed
from tallydock.plans.tagging import retry_failed_rows
from tallydock.schema import COLUMN_TYPES, IMPORTED_TABLES
from tallydock.session import get_session
from tallydock.sources.warehouse import NotFoundError, StaleRunError, Warehouse


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command, and return 1 if a run failed, a query is invalid, or a resource was not found."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tallydock").setLevel(logging.INFO)
    try:
        args.command(Warehouse(get_session(), args.root, args.namespace), args)
    except (RunFailed, StaleRunError, NotFoundError, AnalysisException) as error:
        print(
            f"{error}: {error.__cause__}" if error.__cause__ else error, file=sys.stderr
        )
        return 1
    return 0


def _cmd_run(warehouse: Warehouse, args: argparse.Namespace) -> None:
    release = run_flow(
        warehouse,
        args.landing,
        args.files
        or [
            format_drop_file_name(args.drop, table, args.prefix)
            for table in IMPORTED_TABLES
        ],
        build_insight_steps(_create_tagger(warehouse.spark, args.tags)),
        prefix=args.prefix,
        flow_id=args.flow_id,
        types=None if args.infer_types else COLUMN_TYPES,
    )
    print(f"published {len(release.tables)} tables as release {release.number}")
    if release.failed_rows:
        print(
            f"tagging failed for {release.failed_rows} products; `repair` asks for them again"
        )


def _cmd_build(warehouse: Warehouse, args: argparse.Namespace) -> None:
    steps = build_insight_steps(_create_tagger(warehouse.spark, args.tags))
    existing_id = args.run and warehouse.run(args.run).id
    print(
        build_tables(warehouse, steps, publish=not args.preview, run_id=existing_id).id
    )


def _cmd_repair(warehouse: Warehouse, args: argparse.Namespace) -> None:
    print(
        f"{retry_failed_rows(warehouse, _create_tagger(warehouse.spark, 'hosted')).failed_rows} rows still failed"
    )


def _cmd_query(warehouse: Warehouse, args: argparse.Namespace) -> None:
    warehouse.sql(args.sql, args.run).show(args.rows, truncate=False)


def _cmd_tables(warehouse: Warehouse, args: argparse.Namespace) -> None:
    snapshot = warehouse.at(args.run)
    describe_tables(snapshot).orderBy("table_name").show(
        len(snapshot.tables), truncate=False
    )


def _schema(warehouse: Warehouse, args: argparse.Namespace) -> None:
    warehouse.at(args.run).table(args.table).printSchema()


def _cmd_history(warehouse: Warehouse, args: argparse.Namespace) -> None:
    releases = warehouse.releases()
    for release in releases:
        print(f"release {release.number}\t{release.run_id}")
    for run_id in sorted(
        set(warehouse.run_ids()) - {release.run_id for release in releases}
    ):
        print(f"unpublished\t{run_id}")


def _cmd_rollback(warehouse: Warehouse, args: argparse.Namespace) -> None:
    print(f"rolled back as release {warehouse.roll_back(args.run).number}")


def _create_tagger(spark: SparkSession, mode: str) -> Tagger | None:
    if mode != "hosted":
        return Tagger.offline() if mode == "offline" else None
    model = get_configured_model(spark)
    if model is None:
        raise SystemExit(
            "set spark.tallydock.chat.url and spark.tallydock.chat.model, or pass --tags offline or none"
        )
    return Tagger(model)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tallydock", description=__doc__)
    parser.add_argument(
        "--root",
        required=True,
        help="the warehouse folder, on storage that all executors share",
    )
    parser.add_argument("--namespace", default="sales")
    subparsers = parser.add_subparsers(required=True)

    tags_option = argparse.ArgumentParser(add_help=False)
    tags_option.add_argument(
        "--tags",
        choices=["hosted", "offline", "none"],
        default="hosted",
        help="who tags the products",
    )
    run_option = argparse.ArgumentParser(add_help=False)
    run_option.add_argument(
        "--run", help="use this run's tables instead of the published ones"
    )

    def add_command(
        name: str, handler, summary: str, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=summary, description=summary, parents=parents
        )
        subparser.set_defaults(command=handler)
        return subparser

    run_parser = add_command(
        "run",
        _cmd_run,
        "import, audit and publish a drop, then build and publish the insights",
        tags_option,
    )
    run_parser.add_argument("landing", help="the folder with the CSV files")
    input_group = run_parser.add_mutually_exclusive_group(required=True)
    input_group.add_argument(
        "--drop", metavar="DATE", help="import the five files of this drop"
    )
    input_group.add_argument(
        "--files", nargs="+", metavar="NAME", help="import these files"
    )
    run_parser.add_argument(
        "--prefix", default=DEFAULT_PREFIX, help="what file names have before the date"
    )
    run_parser.add_argument(
        "--flow-id", help="give the same id again to carry on after a stop"
    )
    run_parser.add_argument(
        "--infer-types", action="store_true", help="take column types from the values"
    )

    build_parser = add_command(
        "build", _cmd_build, "build the insights again", tags_option, run_option
    )
    build_parser.add_argument(
        "--preview", action="store_true", help="leave the result unpublished"
    )

    query_parser = add_command("query", _cmd_query, "run a SQL query", run_option)
    query_parser.add_argument("sql")
    query_parser.add_argument(
        "--rows", type=int, default=20, help="how many rows to show"
    )

    add_command(
        "repair",
        _cmd_repair,
        "ask the hosted model again for the products whose tagging failed",
    )
    add_command(
        "tables", _cmd_tables, "list the tables with their rows and columns", run_option
    )
    add_command(
        "schema", _schema, "show the columns and types of a table", run_option
    ).add_argument("table")
    add_command(
        "history",
        _cmd_history,
        "list the releases, newest first, and the unpublished runs",
    )
    add_command(
        "rollback",
        _cmd_rollback,
        "go back to how things were after a run was published",
    ).add_argument("run")
    return parser

"""Command-line interface: load a landing area, query a warehouse, or run a job over an archive."""

from __future__ import annotations

import argparse
import logging
import sys
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.errors import WarehouseError
from tallyhouse.jobs import AREAS, discover_all_jobs, discover_jobs
from tallyhouse.quality.gate import check_mart
from tallyhouse.schemas import FINAL_ORDERS
from tallyhouse.session import get_session
from tallyhouse.sources.database import URL_SETTING, Database
from tallyhouse.sources.landing import LandingArea
from tallyhouse.warehouse.catalog import Warehouse
from tallyhouse.warehouse.landing_load import LandingLoader
from tallyhouse.warehouse.publishing import CatalogTarget, DatabaseTarget, Target
from tallyhouse.warehouse.quarantine_load import QuarantineLoader


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command. Return exit code 1 if a batch or check fails, so schedulers can detect it."""
    arguments = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    logging.getLogger("tallyhouse").setLevel(
        logging.INFO if arguments.verbose else logging.WARNING
    )
    try:
        return arguments.command(arguments)
    except WarehouseError as error:
        print(f"error: {error}", file=sys.stderr)
        return 1


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tallyhouse", description=__doc__)
    parser.add_argument(
        "-v", "--verbose", action="store_true", help="log every table write"
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(name: str, handler) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(command=handler)
        return subparser

    load_parser = add_command("load", _load)
    load_parser.add_argument("--landing", required=True, metavar="URI")
    load_parser.add_argument("--warehouse", required=True, metavar="URI")
    load_parser.add_argument(
        "--gated", action="store_true", help="publish only a mart that passes"
    )
    load_parser.add_argument(
        "--quarantine", action="store_true", help="set bad records aside and go on"
    )
    load_parser.add_argument(
        "--publish",
        metavar="TABLE",
        help=f"hand each mart to this table of the catalog, or of the database at {URL_SETTING}",
    )
    load_parser.add_argument(
        "--batch",
        type=date.fromisoformat,
        action="append",
        metavar="DATE",
        help="load this batch, even again, unless a later one is in",
    )

    check_parser = add_command("check", _run_quality_gate)
    check_parser.add_argument("--warehouse", required=True, metavar="URI")

    sql_parser = add_command("sql", _run_sql)
    sql_parser.add_argument("statement")
    sql_parser.add_argument("--warehouse", required=True, metavar="URI")

    run_parser = add_command("run", _run_job)
    run_parser.add_argument("job", choices=discover_all_jobs(), metavar="JOB")
    run_parser.add_argument("--archive", required=True, metavar="URI")

    for command_parser in (sql_parser, run_parser):
        command_parser.add_argument(
            "--output", metavar="URI", help="a new folder to write Parquet to"
        )

    add_command("jobs", _list_jobs)
    return parser


def _load(arguments: argparse.Namespace) -> int:
    """Load the pending batches of a landing area into a warehouse."""
    spark = get_session()
    landing = LandingArea(spark, arguments.landing)
    warehouse = Warehouse(spark, arguments.warehouse)
    loader_cls = QuarantineLoader if arguments.quarantine else LandingLoader
    target = _resolve_target(spark, arguments.publish) if arguments.publish else None
    results = loader_cls(landing, warehouse, arguments.gated, target).run(
        arguments.batch
    )
    for result in results:
        print(
            f"{result.batch_date}  {result.outcome:<16}  {result.cause or ''}".rstrip()
        )
    return int(any(result.failed for result in results))


def _resolve_target(spark: SparkSession, table_name: str) -> Target:
    url = spark.conf.get(URL_SETTING, None)
    return (
        DatabaseTarget(Database(spark, url), table_name)
        if url
        else CatalogTarget(spark, table_name)
    )


def _run_quality_gate(arguments: argparse.Namespace) -> int:
    """Run data quality checks on a warehouse's mart."""
    report = check_mart(
        Warehouse.existing(get_session(), arguments.warehouse)[FINAL_ORDERS].read()
    )
    for rule, violations in report.violations.items():
        print(f"{rule:<24}{violations}")
    report.enforce()
    return 0


def _run_sql(arguments: argparse.Namespace) -> int:
    """Run a Spark SQL query over a warehouse's tables."""
    spark = get_session()
    Warehouse.existing(spark, arguments.warehouse).register_views()
    return _output_result(spark.sql(arguments.statement), arguments.output)


def _run_job(arguments: argparse.Namespace) -> int:
    """Run a job over an export archive."""
    return _output_result(
        discover_all_jobs()[arguments.job](get_session(), arguments.archive),
        arguments.output,
    )


def _list_jobs(arguments: argparse.Namespace) -> int:
    """List the jobs."""
    lines = []
    for area in AREAS:
        lines.append(area)
        for name, job in discover_jobs(area).items():
            lines.append(f"  {name:<32}{job.__doc__.splitlines()[0]}")
    sys.stdout.write("\n".join(lines) + "\n")
    return 0


def _output_result(df: DataFrame, output_path: str | None) -> int:
    if output_path:
        df.write.parquet(output_path)
    else:
        df.show(truncate=60)
    return 0

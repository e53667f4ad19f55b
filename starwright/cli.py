"""Command-line interface for scheduled jobs and ad hoc warehouse queries."""

from __future__ import annotations

import argparse
import json
import sys
from collections.abc import Sequence
from datetime import datetime
from pathlib import Path

from pyspark.sql import SparkSession

from starwright.functions.dates import register_quarter_function, utc_now
from starwright.plans.erasure import erase_customers
from starwright.plans.export import EXPORT_VIEW, export_sales
from starwright.plans.incremental import update
from starwright.plans.runs import refresh
from starwright.plans.stars import ALL_STARS, pruning
from starwright.quality.source_checks import write_check_results
from starwright.session import build_session
from starwright.sources.database import Database, land_tables
from starwright.sources.extracts import SourceSchemaError, Sources
from starwright.sources.tables import SOURCE_TABLES
from starwright.warehouse.namespace import register_views, unused_paths
from starwright.warehouse.writes import LoadValidationError

STARS = {star.name: star for star in ALL_STARS}
TABLES = {spec.name: spec for spec in SOURCE_TABLES}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one command. Return exit code 1 if source schema or load validation fails."""
    arguments = _build_parser().parse_args(argv)
    try:
        arguments.command(spark or build_session(), arguments)
    except (SourceSchemaError, LoadValidationError) as error:
        print(error, file=sys.stderr)
        return 1
    return 0


def _run_ingest(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Copy source tables from a database into a new source folder, and print their row counts."""
    database = Database(spark, **json.loads(arguments.database.read_text()))
    specs = [TABLES[name] for name in arguments.table or TABLES]
    land_tables(database, specs, arguments.sources).show(len(specs), truncate=False)


def _run_checks(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Look for nulls, repeated keys, orphans and unfit values in the sources; store and count the findings."""
    sources = _create_sources(spark, arguments)
    sources.verify(SOURCE_TABLES)
    print(json.dumps(write_check_results(sources, arguments.findings), indent=2))


def _run_full_refresh(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Refresh stars in full and print the rows affected."""
    stars = [STARS[name] for name in arguments.star or STARS]
    row_counts = refresh(
        [pruning(star) for star in stars] if arguments.prune else stars,
        _create_sources(spark, arguments),
        arguments.root,
        arguments.load_time,
        enforce_text_limits=arguments.enforce_text_limits,
    )
    print(json.dumps(row_counts, indent=2))


def _run_incremental_update(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Rebuild only the days or quarters that new or late rows touch, and print how many those were."""
    sources = _create_sources(spark, arguments)
    enforce_limits = arguments.enforce_text_limits
    for name in arguments.star or STARS:
        periods = update(
            STARS[name],
            sources,
            arguments.root,
            arguments.load_time,
            enforce_text_limits=enforce_limits,
        )
        print(f"Periods rebuilt in {name}: {len(periods)}")


def _run_erasure(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Erase customers' personal data, and print the superseded paths that must be deleted to complete that."""
    erasure = erase_customers(
        spark, arguments.root, spark.read.parquet(arguments.customers)
    )
    print(json.dumps(erasure._asdict(), indent=2))


def _run_sales_export(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Publish the wide sales table and print its yearly folders."""
    export = export_sales(
        _create_sources(spark, arguments), arguments.root, arguments.view
    )
    for folder in export.folders:
        print(f"{export.path}/{folder}")


def _run_sql(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Run Spark SQL over the stored tables, which are named like sales_Fact_Sales or retail_ETL_Status."""
    register_quarter_function(spark)
    register_views(spark, arguments.root)
    spark.sql(arguments.statement).show(arguments.rows, truncate=False)


def _list_unused_paths(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Print the files and folders that no table needs any more, for a retention job to delete."""
    for path in unused_paths(spark, arguments.root):
        print(path)


def _create_sources(spark: SparkSession, arguments: argparse.Namespace) -> Sources:
    return Sources(
        spark, arguments.sources, arguments.extract, arguments.recorded_before
    )


def _build_parser() -> argparse.ArgumentParser:
    warehouse_parser = argparse.ArgumentParser(add_help=False)
    warehouse_parser.add_argument(
        "--root", required=True, help="the folder that holds the warehouses"
    )
    source_parser = argparse.ArgumentParser(add_help=False)
    source_parser.add_argument(
        "--sources", required=True, help="the folder of source tables"
    )
    source_parser.add_argument(
        "--extract",
        required=True,
        type=int,
        help="which extract of the master tables to read",
    )
    source_parser.add_argument(
        "--recorded-before",
        type=datetime.fromisoformat,
        help="ignore transactions from then on",
    )
    load_parser = argparse.ArgumentParser(
        add_help=False, parents=[source_parser, warehouse_parser]
    )
    load_parser.add_argument(
        "--star", action="append", choices=STARS, help="may be repeated; default: all"
    )
    load_parser.add_argument(
        "--load-time",
        type=datetime.fromisoformat,
        default=utc_now(),
        help="default: now, in UTC",
    )
    load_parser.add_argument(
        "--enforce-text-limits", action="store_true", help="reject overlong text"
    )

    parser = argparse.ArgumentParser(
        prog="starwright", description="Build and refresh star-schema warehouses."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    commands = {}
    for name, handler, parent_parsers in (
        ("land", _run_ingest, []),
        ("check", _run_checks, [source_parser]),
        ("refresh", _run_full_refresh, [load_parser]),
        ("update", _run_incremental_update, [load_parser]),
        ("erase", _run_erasure, [warehouse_parser]),
        ("export-sales", _run_sales_export, [source_parser, warehouse_parser]),
        ("sql", _run_sql, [warehouse_parser]),
        ("unused", _list_unused_paths, [warehouse_parser]),
    ):
        summary = handler.__doc__
        commands[name] = subparsers.add_parser(
            name, parents=parent_parsers, help=summary, description=summary
        )
        commands[name].set_defaults(command=handler)

    commands["land"].add_argument(
        "--database",
        required=True,
        type=Path,
        help="a JSON file with url and properties",
    )
    commands["land"].add_argument(
        "--sources", required=True, help="the folder to copy the tables to"
    )
    commands["land"].add_argument(
        "--table", action="append", choices=TABLES, help="may be repeated; default: all"
    )
    commands["check"].add_argument(
        "--findings", required=True, help="a new folder for what is found"
    )
    commands["refresh"].add_argument(
        "--prune", action="store_true", help="delete fact rows that the source has lost"
    )
    commands["erase"].add_argument(
        "--customers", required=True, help="a Parquet table with the column customer_id"
    )
    commands["export-sales"].add_argument(
        "--view", default=EXPORT_VIEW, help="the catalog view that shows the export"
    )
    commands["sql"].add_argument("statement")
    commands["sql"].add_argument(
        "--rows", type=int, default=20, help="how many rows to show"
    )
    return parser

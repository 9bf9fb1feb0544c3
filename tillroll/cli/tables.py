"""Publish the four result tables, keep them current, or export one as JSON records."""

from __future__ import annotations

import argparse
import json
import sys
from collections.abc import Sequence
from pathlib import Path

from pyspark.sql import SparkSession

from tillroll.cli.streams import add_trigger_options, run_until_stopped
from tillroll.plans.reports.serving import (
    SERVED_TABLES,
    export_json_records,
    publish_reports,
)
from tillroll.session import open_session
from tillroll.sinks.sql_tables import CatalogTables, JdbcTables, SqlTables
from tillroll.sources.csv_folder import load_sales, stream_sales
from tillroll.streaming.reports import keep_result_tables
from tillroll.streaming.runner import start


def _publish(
    spark: SparkSession, tables: SqlTables, options: argparse.Namespace
) -> None:
    publish_reports(load_sales(spark, options.folder), tables)


def _watch(spark: SparkSession, tables: SqlTables, options: argparse.Namespace) -> None:
    sales_stream = stream_sales(spark, options.landing, options.files)
    query = start(
        lambda sales_df: keep_result_tables(sales_df, tables),
        sales_stream,
        options.checkpoint,
        options.seconds,
    )
    run_until_stopped(query)


def _export(_: SparkSession, tables: SqlTables, options: argparse.Namespace) -> None:
    export_json_records(tables, options.table, options.folder)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tillroll-tables", description=__doc__)
    target_group = parser.add_mutually_exclusive_group()
    target_group.add_argument(
        "--database",
        default="default",
        help="a database of Spark's catalog (default: %(default)s)",
    )
    target_group.add_argument("--jdbc-url", help="an outside database instead")
    parser.add_argument(
        "--jdbc-properties",
        type=Path,
        metavar="FILE",
        help="a JSON object of user, password and so on",
    )
    subparsers = parser.add_subparsers(required=True)

    publish_parser = subparsers.add_parser(
        "publish",
        help="replace the tables with the reports over a folder of shop files",
    )
    publish_parser.add_argument("folder")
    publish_parser.set_defaults(command=_publish)

    watch_parser = subparsers.add_parser(
        "watch", help="replace the tables after every batch of landed files"
    )
    watch_parser.add_argument("landing")
    watch_parser.add_argument("checkpoint")
    add_trigger_options(watch_parser)
    watch_parser.set_defaults(command=_watch)

    export_parser = subparsers.add_parser(
        "export", help="write one table as JSON records to FOLDER/TABLE"
    )
    export_parser.add_argument("table", choices=SERVED_TABLES)
    export_parser.add_argument("folder")
    export_parser.set_defaults(command=_export)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    options = _build_parser().parse_args(argv)
    spark = open_session("tillroll tables")
    if options.jdbc_url:
        properties = (
            json.loads(options.jdbc_properties.read_text("utf-8"))
            if options.jdbc_properties
            else {}
        )
        tables: SqlTables = JdbcTables(spark, options.jdbc_url, properties)
    else:
        tables = CatalogTables(spark, options.database)
    options.command(spark, tables, options)
    return 0


if __name__ == "__main__":
    sys.exit(main())

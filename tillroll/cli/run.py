"""Run any job on a folder of the chain's Parquet tables, and print or save its result."""

from __future__ import annotations

import argparse
import inspect
import sys
from collections.abc import Sequence

from tillroll.jobs import JOBS
from tillroll.session import open_session
from tillroll.sinks.parquet_tables import replace_table
from tillroll.sinks.sql_tables import CatalogTables

_HELP_FOR_OPTIONAL = {
    "output": "the folder for what the job writes, and from which it resumes (default: a temporary one)",
    "tables": "the catalog database to publish in (default: a temporary one)",
    "only_month": "rebuild just this month of an existing table",
    "sales_table": "the ingested table to work on (default: a temporary one, ingested first)",
    "folder": "a folder to list instead of reading the stored listing",
}


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tillroll-run", description=__doc__)
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for job_name, job in JOBS.items():
        summary = inspect.getdoc(job)
        command = subparsers.add_parser(job_name, help=summary, description=summary)
        command.add_argument("data_dir", help="the folder that holds the tables")
        command.add_argument(
            "--save", metavar="PATH", help="replace this Parquet table with the result"
        )
        for parameter in inspect.signature(job).parameters.values():
            if parameter.default is not parameter.empty:
                _add_option(command, parameter)
    return parser


def _add_option(command: argparse.ArgumentParser, parameter: inspect.Parameter) -> None:
    flag = "--" + parameter.name.replace("_", "-")
    if parameter.default is None:
        command.add_argument(flag, help=_HELP_FOR_OPTIONAL[parameter.name])
    else:
        command.add_argument(
            flag,
            type=type(parameter.default),
            default=parameter.default,
            help="default: %(default)s",
        )


def main(argv: Sequence[str] | None = None) -> int:
    options = vars(_build_parser().parse_args(argv))
    job_name = options.pop("job")
    save_path = options.pop("save")
    spark = open_session(f"tillroll {job_name}")
    if options.get("tables"):
        options["tables"] = CatalogTables(spark, options["tables"])
    result_df = JOBS[job_name](spark, **options)
    (replace_table(result_df, save_path) if save_path else result_df).show(
        truncate=False
    )
    return 0


if __name__ == "__main__":
    sys.exit(main())

"""Run one report over a folder of shop CSV files, print its first rows and save it as CSV."""

from __future__ import annotations

import argparse
import sys
from collections.abc import Sequence

from tillroll.plans.reports.calls import MODES, InvalidCallError, parse_call
from tillroll.plans.reports.job import run_report
from tillroll.session import open_session
from tillroll.sources.csv_folder import CSV_FILES


def _build_parser() -> argparse.ArgumentParser:
    mode_help_lines = [
        f"  {' '.join([letter, *mode.parameters]):<12}{mode.summary}"
        for letter, mode in MODES.items()
    ]
    parser = argparse.ArgumentParser(
        prog="tillroll",
        usage="%(prog)s MODE ARGUMENT... [--input FOLDER] [--results FOLDER] [--names GLOB] [--by-header]",
        description=__doc__,
        epilog="\n".join(["modes (MONTH is YYYY-MM or YYYYMM):", *mode_help_lines]),
        formatter_class=argparse.RawDescriptionHelpFormatter,
        allow_abbrev=False,
    )
    parser.add_argument(
        "--input",
        default="/data",
        metavar="FOLDER",
        help="the shop files (default: %(default)s)",
    )
    parser.add_argument(
        "--results",
        default="/results",
        metavar="FOLDER",
        help="the reports (default: %(default)s)",
    )
    parser.add_argument(
        "--names",
        default=CSV_FILES,
        metavar="GLOB",
        help="the files to read (default: %(default)s)",
    )
    parser.add_argument(
        "--by-header",
        action="store_true",
        help="find the columns by name, and report the files that lack one",
    )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run the report and return the exit code. Invalid report arguments return 1 without starting Spark."""
    parser = _build_parser()
    options, report_args = parser.parse_known_args(argv)
    try:
        call = parse_call(report_args)
    except InvalidCallError as error:
        print(f"{error}\n\n{parser.format_help()}")
        return 1
    run_report(
        open_session("tillroll report"),
        call,
        options.input,
        options.results,
        options.names,
        options.by_header,
    )
    return 0


if __name__ == "__main__":
    sys.exit(main())

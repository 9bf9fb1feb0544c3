"""Append the shop files that land in a folder to a sales table, each file name once."""

from __future__ import annotations

import argparse
import sys
from collections.abc import Sequence

from tillroll.cli.streams import add_trigger_options, run_until_stopped
from tillroll.session import open_session
from tillroll.streaming.ingest import start_ingest


def main(argv: Sequence[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="tillroll-ingest", description=__doc__)
    parser.add_argument("landing", help="the folder in which CSV files land")
    parser.add_argument(
        "target",
        help="the Parquet sales table; a later run resumes where this one stops",
    )
    add_trigger_options(parser)
    options = parser.parse_args(argv)
    spark = open_session("tillroll ingest")
    run_until_stopped(
        start_ingest(
            spark, options.landing, options.target, options.files, options.seconds
        )
    )
    return 0


if __name__ == "__main__":
    sys.exit(main())

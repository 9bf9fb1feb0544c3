"""Shared helpers for commands that run a streaming query."""

from __future__ import annotations

import argparse
import signal
import threading

from pyspark.sql.streaming import StreamingQuery

from tillroll.plans.feed.manifest import FILES_PER_BATCH
from tillroll.streaming.runner import stop_after_batch

FEED_INTERVAL_SECONDS = 3600


def add_trigger_options(parser: argparse.ArgumentParser) -> None:
    """Add the ``files`` and ``seconds`` options. ``--once`` sets ``seconds`` to None to drain the backlog and stop."""
    parser.add_argument(
        "--files",
        type=int,
        default=FILES_PER_BATCH,
        metavar="N",
        help="most files per batch (default: %(default)s)",
    )
    trigger_group = parser.add_mutually_exclusive_group()
    trigger_group.add_argument(
        "--seconds",
        type=float,
        default=FEED_INTERVAL_SECONDS,
        metavar="T",
        help="time between batches (default: %(default)s)",
    )
    trigger_group.add_argument(
        "--once",
        dest="seconds",
        action="store_const",
        const=None,
        help="drain the backlog, then stop",
    )


def run_until_stopped(query: StreamingQuery) -> None:
    """Block until the query terminates. On SIGINT or SIGTERM, stop gracefully after the current micro-batch."""
    stop_requested = threading.Event()
    previous_handlers = {
        signum: signal.signal(signum, lambda *_: stop_requested.set())
        for signum in (signal.SIGINT, signal.SIGTERM)
    }
    try:
        while not query.awaitTermination(0.5):
            if stop_requested.is_set():
                stop_after_batch(query)
    finally:
        for signum, handler in previous_handlers.items():
            signal.signal(signum, handler)

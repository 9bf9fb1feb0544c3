import os
import time
from datetime import datetime

import pyarrow.parquet as pq
import pytest

from tests.samples import CLEAN_FILES
from tests.support import (
    OrderLine,
    arrow_table,
    assert_same_rows,
    csv_text,
    rows,
    table,
    utc,
    write_files,
    write_tables,
)
from tillroll.functions.dates import Grain
from tillroll.sources.sales import enrich
from tillroll.sources.tables import SCHEMAS
from tillroll.streaming import alerts, distinct
from tillroll.streaming.replay import Replay
from tillroll.streaming.runner import start


class StreamHarness:
    """Sends rows to a streaming job, one micro-batch at a time.

    The job is restarted for every batch, and each batch runs twice to simulate a crash just before its commit.
    """

    def __init__(self, spark, folder, table_name, job):
        self.spark = spark
        self.folder = folder
        self.table_name = table_name
        self.job = job
        self.n_batches = 0
        (folder / "landing").mkdir()

    def send(self, *records):
        pq.write_table(
            arrow_table(self.table_name, records),
            self.folder / "landing" / f"{self.n_batches}.parquet",
        )
        self.drain()
        for commit_file in (self.folder / "checkpoint" / "commits").glob(
            f"*{self.n_batches}*"
        ):
            commit_file.unlink()
        self.drain()
        self.n_batches += 1

    def drain(self):
        source_df = self.spark.readStream.schema(SCHEMAS[self.table_name]).parquet(
            str(self.folder / "landing")
        )
        query = start(self.job, source_df, str(self.folder / "checkpoint"))
        query.awaitTermination()
        assert query.recentProgress[0].batchId == self.n_batches


class FlakySqlTables:
    """Wraps SQL tables to simulate a single connection failure right after a table is replaced."""

    def __init__(self, tables, fail_at_call):
        self.tables = tables
        self.read = tables.read
        self.at_call = fail_at_call
        self.n_calls = 0

    def replace(self, name, report_df):
        self.tables.replace(name, report_df)
        self.n_calls += 1
        if self.n_calls == self.at_call:
            raise OSError("connection lost")


@pytest.fixture
def sales_feed(spark, tmp_path):
    return lambda job: StreamHarness(
        spark, tmp_path, "order_lines", lambda lines_df: job(enrich(lines_df))
    )


def write_late_files(landing_dir):
    """Write the last two clean files, one with a backdated mtime, and a modified version of the first."""
    first, _, *rest = CLEAN_FILES
    write_files(
        landing_dir,
        {name: CLEAN_FILES[name] for name in rest}
        | {first: csv_text("2021010107001000,1,Tea,9,1,0")},
    )
    os.utime(landing_dir / rest[0], (0, time.time() - 300 * 86_400))


def test_replay_emits_multiple_batches_in_arrival_order(spark, tmp_path):
    days = [
        "1970-01-01",
        *["2021-01-01"] * 50,
        "2021-01-02",
        "2021-01-03",
        "2021-01-04",
        "2021-01-05",
    ]
    batches = []
    replay = Replay(
        spark,
        write_tables(
            tmp_path,
            order_lines=[OrderLine(arrived_at=utc(day)) for day in reversed(days)],
        ),
    )
    replay.run(
        lambda df: df.writeStream.foreachBatch(
            lambda batch_df, _: batches.append(rows(batch_df.select("arrived_at")))
        ),
        replay.stream("order_lines"),
    )
    assert len(batches) == 3
    assert [
        f"{arrived_at:%Y-%m-%d}" for batch in batches for (arrived_at,) in sorted(batch)
    ] == days


def test_order_spanning_batches_is_counted_once_in_hourly_sales(
    spark, sales_feed, tmp_path
):
    hourly_table = distinct.hourly_sales_table(spark, str(tmp_path / "hourly"))
    harness = sales_feed(
        lambda df: distinct.maintain_hourly_shop_sales(
            df, str(tmp_path / "hourly"), Grain.HOUR
        )
    )
    harness.send(OrderLine(), OrderLine("2021020107001000"), OrderLine("VOID"))
    february_files = set(
        (tmp_path / "hourly" / "shop_hours" / "order_ym=202102").iterdir()
    )
    harness.send(
        OrderLine(arrived_at=utc("2021-01-01 09:00")),
        OrderLine("2021010107001001", arrived_at=utc("2021-01-01 09:00:01")),
    )
    expected = [
        ("1", datetime(2021, 1, 1, 7), 2, 3, 300.0, 1),
        ("1", datetime(2021, 2, 1, 7), 1, 1, 100.0, 0),
    ]
    assert_same_rows(hourly_table.read().drop("order_ym"), expected)
    assert (
        set((tmp_path / "hourly" / "shop_hours" / "order_ym=202102").iterdir())
        == february_files
    )


def test_each_alert_is_stored_exactly_once(spark, sales_feed, tmp_path):
    menu_df = table(spark, "menu_products", [(1, "Tea", 90.0, 120.0)])
    path = str(tmp_path / "alerts")
    harness = sales_feed(lambda df: alerts.write_price_alerts(df, menu_df, path))
    harness.send(
        OrderLine(price=89.0),
        OrderLine(price=89.0),
        OrderLine(price=90.0),
        OrderLine(product_id=2, price=1.0),
    )
    harness.send(
        OrderLine(price=120.5),
        OrderLine(price=None),
        OrderLine(price=float("nan")),
        OrderLine(price=float("-inf")),
    )
    alerts_df = spark.read.parquet(path).select("price", "price_limit", "alert")
    assert_same_rows(
        alerts_df,
        [(89.0, 90.0, "below"), (89.0, 90.0, "below"), (120.5, 120.0, "above")],
    )

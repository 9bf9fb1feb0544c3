"""Test that jobs resuming from their own output process the rows appended since the last run."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.support import OrderLine, arrow_table, csv_text, rows, utc, write_tables
from tillroll.jobs import JOBS
from tillroll.sources.tables import table_path

EARLIER, FIRST, LATER = (utc(f"2021-01-0{day} 08:05") for day in (1, 2, 3))


def make_tables_for_timestamps(timestamps):
    """Build one row per timestamp in each append-only table. Equal timestamps give duplicates if the table allows."""
    files = [
        (n, f"Shop-{n % 3}-20210101-0{n}.csv", ts) for n, ts in enumerate(timestamps)
    ]
    return {
        "order_lines": [OrderLine(arrived_at=ts) for ts in timestamps],
        "resent_lines": [
            OrderLine(input_file="/data/Shop-2-20210101-07.csv", arrived_at=ts)
            for ts in timestamps
        ],
        "file_deliveries": [
            (n, name, ts, csv_text("2021010107001000,1,Tea,1,9,0"), ts)
            for n, name, ts in files
        ],
        "archive_listing": [(name, 53, ts) for _, name, ts in files],
        "menu_products": [(1, "Tea", 1.0, 2.0)],
    }


@pytest.mark.parametrize("name", ["incremental_monthly_totals"])
def test_multi_file_table_is_streamed_in_place_and_must_be_append_only(
    spark, tmp_path, name
):
    lines_dir = Path(table_path(str(tmp_path), "order_lines"))
    output_dir = tmp_path / "output"
    lines_dir.mkdir()

    def ingest_and_get_total(**files):
        for file_name, ts in files.items():
            pq.write_table(
                arrow_table("order_lines", [OrderLine(arrived_at=ts)]),
                lines_dir / f"{file_name}.parquet",
            )
        return (
            JOBS[name](spark, str(tmp_path), output=str(output_dir), batch_bytes=1)
            .first()
            .total_amount
        )

    assert [
        ingest_and_get_total(a=FIRST),
        ingest_and_get_total(b=EARLIER, c=FIRST, d=LATER),
    ] == [1, 4]
    assert len(list(output_dir.rglob("commits/[0-9]"))) == 4 and not list(
        output_dir.rglob("loads")
    )
    (lines_dir / "a.parquet").rename(lines_dir / "renamed.parquet")
    with pytest.raises(ValueError, match="no longer holds"):
        ingest_and_get_total()


def test_resumed_job_keeps_existing_partition_grain(spark, tmp_path):
    for n_lines, grain in ((1, "hour"), (2, "month")):
        data_dir = write_tables(tmp_path / "data", order_lines=[OrderLine()] * n_lines)
        units_df = JOBS["live_deduplicated_units"](
            spark, data_dir, output=str(tmp_path / "output"), grain=grain
        )
    assert rows(units_df) == [(1, 1, 1, 1)]
    assert [
        path.name for path in (tmp_path / "output" / "seen_lines").glob("period=*")
    ] == ["period=2021010107"]

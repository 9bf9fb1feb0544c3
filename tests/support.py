"""Helpers to build small input tables and to compare results."""

from __future__ import annotations

import math
import os
from collections.abc import Iterable, Sequence
from datetime import UTC, datetime
from pathlib import Path
from typing import NamedTuple

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tillroll.definitions import with_shared_views
from tillroll.sources.sales import enrich
from tillroll.sources.tables import SCHEMAS, table_path

HEADER = "OrderID,ProductID,ProductName,Amount,Price,Discount"

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "timestamp": pa.timestamp("us", "UTC"),
    "array<string>": pa.list_(pa.string()),
}


def get_dataset_dir(scale_factor: str) -> str:
    """Return the directory of pre-generated tables for a scale factor, such as ``sf0.01``."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale_factor)


def utc(iso_timestamp: str) -> datetime:
    return datetime.fromisoformat(iso_timestamp).replace(tzinfo=UTC)


class OrderLine(NamedTuple):
    """An ``order_lines`` row with defaults, so tests only need to set the relevant fields."""

    order_id: str | None = "2021010107001000"
    product_id: int | None = 1
    product_name: str | None = "Tea"
    amount: int | None = 1
    price: float | None = 100.0
    discount: float | None = 0.0
    input_file: str = "/data/Shop-1-20210101-07.csv"
    arrived_at: datetime = utc("2021-01-01 08:05")


def csv_text(*lines: str) -> str:
    """Return the contents of a shop CSV file: the header followed by the given data lines."""
    return "".join(f"{line}\r\n" for line in (HEADER, *lines))


def write_files(directory: Path, contents: dict[str, str]) -> str:
    directory.mkdir(parents=True, exist_ok=True)
    for name, content in contents.items():
        (directory / name).write_bytes(content.encode())
    return str(directory)


def arrow_table(name: str, records: Iterable[Sequence]) -> pa.Table:
    columns = [column.split() for column in SCHEMAS[name].split(", ")]
    schema = pa.schema(
        [(column, _ARROW_TYPES[data_type]) for column, data_type in columns]
    )
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in records], schema
    )


def table(spark: SparkSession, name: str, records: Iterable[Sequence]) -> DataFrame:
    """Create a DataFrame from the records using the schema of the named input table."""
    return spark.createDataFrame(arrow_table(name, records), SCHEMAS[name])


def make_sales_df(spark: SparkSession, lines: Iterable[OrderLine]) -> DataFrame:
    """Create a DataFrame of enriched order lines, matching the output of ``read_sales_history``."""
    return enrich(table(spark, "order_lines", lines))


def write_tables(data_dir: Path, **records_by_table: Iterable[Sequence]) -> str:
    """Write all input tables to ``data_dir`` as Parquet. Unspecified tables are written empty."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for name in SCHEMAS:
        pq.write_table(
            arrow_table(name, records_by_table.get(name, [])),
            table_path(str(data_dir), name),
        )
    return str(data_dir)


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a statement in DuckDB with the tables in ``data_dir`` registered as views."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {path.stem} AS FROM '{files}'")
        return connection.sql(sql).to_arrow_table()


def query(data_dir: str, sql: str) -> list[tuple]:
    """Return the rows of a DuckDB query, which may reference the shared views from the SQL definitions."""
    return rows(run_sql(with_shared_views(sql), data_dir))


def rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect rows as tuples, preserving their order and converting timestamps to naive UTC."""
    arrow_result = result.toArrow() if isinstance(result, DataFrame) else result
    columns = [
        (
            column.cast(pa.timestamp("us"))
            if pa.types.is_timestamp(column.type)
            else column
        )
        for column in arrow_result
    ]
    return list(zip(*(column.to_pylist() for column in columns), strict=True))


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: Iterable[Sequence]
) -> None:
    """Assert that the rows match, ignoring row order and allowing for floating-point error."""
    actual_rows = sorted(rows(actual), key=_sort_key)
    expected_rows = sorted(map(tuple, expected), key=_sort_key)
    for left, right in zip(actual_rows, expected_rows, strict=False):
        assert len(left) == len(right) and all(
            map(_same_value, left, right)
        ), f"{left} != {right}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    assert (
        actual.column_names == expected.column_names
    ), f"{actual.column_names} != {expected.column_names}"
    assert_same_rows(actual, rows(expected))


def _sort_key(row: tuple) -> tuple:
    non_float_key = [repr(value) for value in row if not isinstance(value, float)]
    return non_float_key, [
        (math.isnan(value), value if value == value else 0)
        for value in row
        if isinstance(value, float)
    ]


def _same_value(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-7) or (
            math.isnan(left) and math.isnan(right)
        )
    return type(left) is type(right) and left == right

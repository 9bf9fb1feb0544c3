"""Sales line schema, derived columns and period filters."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.csv_text import to_double, to_int
from tillroll.functions.dates import parse_day_prefix, starts_with_day
from tillroll.functions.file_names import shop_id
from tillroll.functions.money import finite_or_null, revenue
from tillroll.sources.tables import read_table

# Sales line fields in file order, mapped to their CSV header names.
HEADER_NAMES = {
    "order_id": "OrderID",
    "product_id": "ProductID",
    "product_name": "ProductName",
    "amount": "Amount",
    "price": "Price",
    "discount": "Discount",
}
HEADER_LINE = ",".join(HEADER_NAMES.values())
LINE_FIELDS = tuple(HEADER_NAMES)

# The feed's CSV dialect for reads and writes: a header row, quotes escaped by doubling, and whitespace preserved.
CSV_DIALECT = {
    "header": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# Read every field as a string first, so a malformed value affects only that field and order ids stay unchanged.
TEXT_SCHEMA = ", ".join(f"{name} string" for name in LINE_FIELDS)

# Reports group products by id and name, so a renamed product produces two rows.
PRODUCT_COLUMNS = ("product_id", "product_name")

# Source columns needed to derive a line's period, shop and revenue.
SHOP_REVENUE_FIELDS = ("order_id", "input_file", "amount", "price", "discount")


def parse_numbers(raw_lines: DataFrame) -> DataFrame:
    """Cast the four numeric fields to their types. Unparseable values become null."""
    return raw_lines.withColumns(
        {
            "product_id": to_int("product_id"),
            "amount": to_int("amount"),
            "price": to_double("price"),
            "discount": to_double("discount"),
        }
    )


def with_finite_prices(lines: DataFrame) -> DataFrame:
    """Replace NaN and infinite prices and discounts with null."""
    return lines.withColumns(
        {"price": finite_or_null("price"), "discount": finite_or_null("discount")}
    )


def enrich(lines: DataFrame, file_column: str = "input_file") -> DataFrame:
    """Add the derived columns to batch or streaming lines, and null out non-finite prices and discounts."""
    return with_finite_prices(with_derived_columns(lines, file_column))


def with_derived_columns(
    lines: DataFrame, file_column: str = "input_file"
) -> DataFrame:
    """Add ``order_ym``, ``order_year``, ``shop_id`` and ``revenue``.

    The period is extracted from the order id without validation. The shop id comes from the file name, even
    if it conflicts with the order id.
    """
    return lines.withColumns(
        {
            "order_ym": F.substring("order_id", 1, 6),
            "order_year": F.substring("order_id", 1, 4),
            "shop_id": shop_id(file_column),
            "revenue": revenue(),
        }
    )


def read_sales_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and enrich the ``order_lines`` table."""
    return enrich(read_table(spark, data_dir, "order_lines"))


def filter_by_month(sales: DataFrame, month: str) -> DataFrame:
    """Filter sales to one month, given as ``2021-01`` or ``202101``."""
    return _filter_by_period(sales, "order_ym", month_key(month))


def filter_by_year(sales: DataFrame, year: int | str) -> DataFrame:
    """Filter sales to one year."""
    return _filter_by_period(sales, "order_year", str(year))


def month_key(month: str) -> str:
    """Strip the dashes from a month. Only the length is validated, as with the order ids it is compared against."""
    key = month.replace("-", "")
    if len(key) != 6:
        raise ValueError(f"A month is written YYYY-MM or YYYYMM, not {month!r}.")
    return key


def _filter_by_period(sales: DataFrame, period_column: str, period: str) -> DataFrame:
    # The equality filter enables partition pruning. The implied prefix filter also prunes Parquet row groups.
    filtered = sales.where(F.col(period_column) == period)
    return (
        filtered.where(F.col("order_id").startswith(period))
        if "order_id" in sales.columns
        else filtered
    )


def filter_by_date_range(
    sales: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Filter sales to an inclusive date range, using an order id predicate that is pushed down to the scan."""
    lower_bound, upper_bound = (
        day.isoformat().replace("-", "")
        for day in (start_date, end_date + timedelta(days=1))
    )
    return sales.where(f"order_id >= '{lower_bound}' AND order_id < '{upper_bound}'")


def with_order_day(sales: DataFrame) -> DataFrame:
    """Keep the lines whose order id starts with a valid date, and add that date as ``order_day``."""
    return sales.where(starts_with_day("order_id")).withColumn(
        "order_day", parse_day_prefix("order_id")
    )


def filter_sold_lines(sales: DataFrame) -> DataFrame:
    """Keep the lines with a non-null product id and a positive amount, excluding returns and empty lines."""
    return sales.where("product_id IS NOT NULL AND amount > 0")


def line_totals() -> list[Column]:
    """Return the ``n_lines``, ``total_amount`` and ``total_revenue`` aggregate expressions for enriched lines."""
    return [
        F.count("*").alias("n_lines"),
        F.sum("amount").alias("total_amount"),
        F.sum("revenue").alias("total_revenue"),
    ]


def combined_totals() -> list[Column]:
    """Return the aggregate expressions that roll up partial ``line_totals`` results."""
    return [
        F.sum(name).alias(name) for name in ("n_lines", "total_amount", "total_revenue")
    ]

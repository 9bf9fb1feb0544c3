"""Parse and validate report calls (``a K``, ``b K MONTH``, ``c YEAR``, ``d MONTH``), individually or in bulk."""

from __future__ import annotations

import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.plans.reports import standard
from tillroll.sources.sales import month_key
from tillroll.sources.tables import read_table

K_PATTERN = "[0-9]{1,9}"


@dataclass(frozen=True)
class Mode:
    """A report type. Its output folder is ``folder_prefix`` followed by the period, or by K if it has no period."""

    parameters: tuple[str, ...]
    folder_prefix: str
    report: Callable[..., DataFrame]
    summary: str


MODES = {
    "a": Mode(
        ("K",), "top_k_products_", standard.top_products, "the K best-selling products"
    ),
    "b": Mode(
        ("K", "MONTH"),
        "top_k_products_month_",
        standard.top_products_in_month,
        "the same for one month",
    ),
    "c": Mode(
        ("YEAR",),
        "revenue_per_product_",
        standard.product_revenue_in_year,
        "revenue per product in a year",
    ),
    "d": Mode(
        ("MONTH",),
        "revenue_per_shop_",
        standard.shop_revenue_in_month,
        "revenue per shop in a month",
    ),
}


class InvalidCallError(ValueError):
    """Raised when a report call fails validation. ``outcome`` is ``usage``, ``bad_k`` or ``bad_month``."""

    def __init__(self, outcome: str, message: str):
        super().__init__(message)
        self.outcome = outcome


@dataclass(frozen=True)
class ReportCall:
    """A validated report call."""

    mode: str
    k: int | None
    period: str | None
    output_folder: str

    def report(self, sales: DataFrame) -> DataFrame:
        """Compute the requested report from enriched sales lines."""
        arguments = [value for value in (self.k, self.period) if value is not None]
        return MODES[self.mode].report(sales, *arguments)


def parse_call(args: Sequence[str]) -> ReportCall:
    """Parse and validate one command line before any data is read, using the same rules as ``validate_calls``."""
    mode = MODES.get(args[0]) if args else None
    if mode is None or len(args) != 1 + len(mode.parameters) or None in args:
        raise InvalidCallError(
            "usage", "Give one of the modes below with exactly its arguments."
        )
    params = dict(zip(mode.parameters, args[1:], strict=True))

    k = params.get("K")
    if k is not None and not re.fullmatch(K_PATTERN, k):
        raise InvalidCallError(
            "bad_k", f"K is a whole number of up to nine digits, not {k!r}."
        )
    try:
        period = month_key(params["MONTH"]) if "MONTH" in params else params.get("YEAR")
    except ValueError as error:
        raise InvalidCallError("bad_month", str(error)) from error

    output_folder = mode.folder_prefix + (k if period is None else period)
    return ReportCall(args[0], None if k is None else int(k), period, output_folder)


def validate_calls(calls: DataFrame) -> DataFrame:
    """Validate each (``call_id``, ``args``) row and return its ``outcome``, with the parsed parameters if ``ok``."""
    parsed_calls = calls.select(
        "call_id",
        F.get("args", 0).alias("mode"),
        (
            F.size("args") == _lookup_by_mode(lambda mode: 1 + len(mode.parameters))
        ).alias("right_count"),
        (F.array_compact("args") == F.col("args")).alias("all_given"),
        _get_argument("K").alias("k"),
        F.replace(_get_argument("MONTH"), F.lit("-")).alias("month"),
        _get_argument("YEAR").alias("year"),
        _lookup_by_mode(lambda mode: mode.folder_prefix).alias("folder_prefix"),
    )
    outcome = rf"""CASE
        WHEN (right_count AND all_given) IS NOT TRUE THEN 'usage'
        WHEN k NOT RLIKE r'^{K_PATTERN}\z' THEN 'bad_k'
        WHEN length(month) != 6 THEN 'bad_month'
        ELSE 'ok' END"""
    return parsed_calls.withColumn("outcome", F.expr(outcome)).selectExpr(
        "call_id",
        "outcome",
        "if(outcome = 'ok', mode, NULL) AS mode",
        "if(outcome = 'ok', try_cast(k AS INT), NULL) AS k",
        "if(outcome = 'ok', coalesce(month, year), NULL) AS period",
        "if(outcome = 'ok', folder_prefix || coalesce(month, year, k), NULL) AS output_folder",
    )


def _lookup_by_mode(get_value: Callable[[Mode], int | str | None]) -> Column:
    map_literals = [
        F.lit(item)
        for mode_key, mode in MODES.items()
        for item in (mode_key, get_value(mode))
    ]
    return F.try_element_at(F.create_map(*map_literals), F.get("args", 0))


def _get_argument(name: str) -> Column:
    return F.get(
        "args",
        _lookup_by_mode(
            lambda mode: (
                1 + mode.parameters.index(name) if name in mode.parameters else None
            )
        ),
    )


def report_call_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the stored report calls and derive their parameters and output folders."""
    return validate_calls(read_table(spark, data_dir, "report_calls"))

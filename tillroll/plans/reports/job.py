"""Batch job that reads a folder of shop CSV files and writes reports to a results folder."""

from __future__ import annotations

from functools import reduce
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.plans.feed.layouts import parse_lines_by_header, refused_files
from tillroll.plans.feed.loading import restore_shop_folder
from tillroll.plans.reports.calls import ReportCall, parse_call
from tillroll.plans.reports.standard import (
    report_order,
    report_subtotals,
    with_published_names,
)
from tillroll.session import session_defaults, small_file_settings
from tillroll.sources.csv_folder import CSV_FILES, load_file_chunks, load_sales
from tillroll.sources.files import split_in_place
from tillroll.sources.sales import CSV_DIALECT, PRODUCT_COLUMNS, enrich
from tillroll.workspace import cached, materialize, create_scratch_folder

PREVIEW_ROWS = 20
REJECTED_FILES_FOLDER = "refused_files"


def run_report(
    spark: SparkSession,
    call: ReportCall,
    input_folder: str,
    results_folder: str,
    file_pattern: str = CSV_FILES,
    by_header: bool = False,
) -> DataFrame:
    """Compute one report, print a preview, save it and return the saved result.

    Columns are mapped by position, or by header name if ``by_header`` is set (see ``load_sales_by_header``).
    """
    with session_defaults(spark, small_file_settings(spark)):
        if by_header:
            return _publish_report(
                call,
                load_sales_by_header(spark, input_folder, results_folder, file_pattern),
                results_folder,
            )
        return _publish_report(
            call, load_sales(spark, input_folder, file_pattern), results_folder
        )


def load_sales_by_header(
    spark: SparkSession,
    input_folder: str,
    results_folder: str,
    file_pattern: str = CSV_FILES,
) -> DataFrame:
    """Load and enrich the sales lines in a folder, mapping columns by name from each file's header.

    Files with missing columns are rejected. They are printed, and listed with those columns in ``refused_files``.
    """
    chunks = load_file_chunks(spark, input_folder, file_pattern, with_empty=True)
    rejected_files = (
        refused_files(chunks)
        .distinct()
        .withColumn("missing_columns", F.array_join("missing_columns", " "))
    )
    with cached(rejected_files):
        rejected_files.write.mode("overwrite").options(**CSV_DIALECT).csv(
            f"{results_folder}/{REJECTED_FILES_FOLDER}"
        )
        if n_rejected := rejected_files.count():
            print(f"Files that lack a column and are left out: {n_rejected}")
            rejected_files.orderBy("file_name").show(PREVIEW_ROWS, truncate=False)
    return enrich(parse_lines_by_header(chunks, split_in_place), "file_name")


def _publish_report(
    call: ReportCall, sales: DataFrame, results_folder: str
) -> DataFrame:
    # The period is free text, so escape it to prevent path traversal from overwriting data outside the results folder.
    path = f"{results_folder}/{quote(call.output_folder, safe=' ')}"
    report = call.report(sales)
    with cached(with_published_names(report)) as published:
        published.show(PREVIEW_ROWS, truncate=False)
        save_report(published, path)
    saved = (
        sales.sparkSession.read.options(**CSV_DIALECT)
        .csv(path, schema=published.schema)
        .toDF(*report.columns)
    )
    # Files without a shop have an empty shop id, which the CSV reader converts to null.
    return saved.fillna({"shop_id": ""}) if "shop_id" in saved.columns else saved


def save_report(report: DataFrame, path: str, single_file: bool = True) -> None:
    """Write the sorted report as CSV, overwriting ``path``.

    Writes a single file by default, since a report has one row per product or shop regardless of input size.
    """
    order = report_order(report)
    sorted_report = (
        report.repartition(1).sortWithinPartitions(*order)
        if single_file
        else report.orderBy(*order)
    )
    sorted_report.write.mode("overwrite").options(**CSV_DIALECT).csv(path)


def _run_on_shop_files(
    spark: SparkSession, data_dir: str, args: list[str], output: str | None
) -> DataFrame:
    call = parse_call(args)
    return run_report(
        spark,
        call,
        restore_shop_folder(spark, data_dir),
        output or create_scratch_folder(spark, "results"),
    )


def top_products_job(
    spark: SparkSession, data_dir: str, k: int = 10, output: str | None = None
) -> DataFrame:
    """Compute and save the top ``k`` products by units sold from the stored shop files."""
    return _run_on_shop_files(spark, data_dir, ["a", str(k)], output)


def top_products_in_month_job(
    spark: SparkSession,
    data_dir: str,
    k: int = 5,
    month: str = "2021-01",
    output: str | None = None,
) -> DataFrame:
    """Compute and save one month's top ``k`` products by units sold from the stored shop files."""
    return _run_on_shop_files(spark, data_dir, ["b", str(k), month], output)


def product_revenue_in_year_job(
    spark: SparkSession, data_dir: str, year: str = "2021", output: str | None = None
) -> DataFrame:
    """Compute and save one year's revenue per product from the stored shop files."""
    return _run_on_shop_files(spark, data_dir, ["c", year], output)


def shop_revenue_in_month_job(
    spark: SparkSession,
    data_dir: str,
    month: str = "2021-01",
    output: str | None = None,
) -> DataFrame:
    """Compute and save one month's revenue per shop from the stored shop files."""
    return _run_on_shop_files(spark, data_dir, ["d", month], output)


def reports_by_header_job(
    spark: SparkSession,
    data_dir: str,
    year: str = "2021",
    month: str = "2021-01",
    output: str | None = None,
) -> DataFrame:
    """Compute and save all four reports from the stored files with schema drift, mapping columns by header name."""
    input_folder = restore_shop_folder(spark, data_dir, "drifted_files")
    results_folder = output or create_scratch_folder(spark, "results")
    with session_defaults(spark, small_file_settings(spark)):
        subtotals = materialize(
            report_subtotals(load_sales_by_header(spark, input_folder, results_folder))
        )
    products = subtotals.where("shop_id IS NULL")
    shops = subtotals.where("shop_id IS NOT NULL")
    calls = [
        (["a", "10"], products),
        (["b", "5", month], products),
        (["c", year], products),
        (["d", month], shops),
    ]
    reports = [
        _publish_report(parse_call(args), totals, results_folder).withColumn(
            "mode", F.lit(args[0])
        )
        for args, totals in calls
    ]
    combined = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), reports
    )
    return combined.select(
        "mode", *PRODUCT_COLUMNS, "shop_id", "total_amount", "total_revenue"
    )

"""Export sales lines in the feed format: one CSV file per shop and hour."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.file_names import shop_hour_name
from tillroll.functions.order_ids import is_well_formed
from tillroll.operators.upsert import filter_latest_version
from tillroll.sinks.landing import land_lines
from tillroll.sinks.parquet_tables import replace_table
from tillroll.sources.csv_folder import CSV_READ_OPTIONS
from tillroll.sources.sales import (
    CSV_DIALECT,
    HEADER_LINE,
    LINE_FIELDS,
    with_finite_prices,
)
from tillroll.sources.tables import read_table
from tillroll.workspace import create_scratch_folder


def export_shop_hours(lines: DataFrame, output_dir: str) -> DataFrame:
    """Overwrite the export and read its lines back, each with the ``shop_hour`` of its file.

    File names such as ``Shop-7-20210101-07.csv`` are derived from the order id, so any job that consumes the feed
    can read the directory. Lines with a null or malformed order id are quarantined in the same directory
    as Parquet, which the loaders ignore.
    """
    has_valid_order_id = F.ifnull(is_well_formed(), F.lit(False))
    # Write the rejected lines first, because this write clears the previous export.
    replace_table(lines.where(~has_valid_order_id), output_dir)

    valid_lines = with_finite_prices(lines.where(has_valid_order_id)).select(
        *LINE_FIELDS
    )
    file_name = F.concat(shop_hour_name(), F.lit(".csv"))
    csv_line = F.to_csv(F.struct(*LINE_FIELDS), CSV_DIALECT)
    land_lines(
        valid_lines.select(file_name.alias("file_name"), csv_line.alias("line")),
        output_dir,
        HEADER_LINE,
    )

    exported_lines = lines.sparkSession.read.options(**CSV_READ_OPTIONS).csv(
        output_dir, schema=valid_lines.schema, multiLine=True
    )
    return exported_lines.selectExpr(
        "replace(_metadata.file_name, '.csv') AS shop_hour", *LINE_FIELDS
    )


def read_rejected_lines(spark: SparkSession, export_dir: str) -> DataFrame:
    """Read the lines that an export rejected for a null or malformed order id."""
    return spark.read.parquet(export_dir, pathGlobFilter="*.parquet")


def export_shop_hour_files(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export the latest version of each resent file as shop files, and read them back."""
    latest_lines = filter_latest_version(
        read_table(spark, data_dir, "resent_lines"), "input_file", "arrived_at"
    )
    return export_shop_hours(
        latest_lines, output or create_scratch_folder(spark, "export")
    )

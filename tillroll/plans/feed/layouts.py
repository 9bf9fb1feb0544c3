"""Schema drift handling for files whose columns differ from the feed schema.

Spark's CSV reader applies one schema to a whole folder, so this module parses each file using its own header.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.csv_text import (
    DECIMAL_PATTERN,
    field_text,
    field_texts,
    split_fields,
)
from tillroll.functions.money import revenue
from tillroll.sinks.parquet_tables import replace_table
from tillroll.sources.files import data_lines, header_line, with_text_fields
from tillroll.sources.sales import HEADER_NAMES, LINE_FIELDS, parse_numbers
from tillroll.sources.tables import read_file_table
from tillroll.workspace import create_scratch_folder

# Ordered from narrowest to widest. A column's inferred type is the widest type among its values.
_TYPES = "array('int', 'bigint', 'double', 'string')"
_TYPE_INDEX = rf"""CASE
    WHEN value RLIKE r'^[+-]?0*[0-9]{{1,19}}\z' THEN CASE
        WHEN try_cast(value AS DOUBLE) BETWEEN {-(2**31)} AND {2**31 - 1} THEN 0
        WHEN try_cast(value AS BIGINT) IS NOT NULL THEN 1
        ELSE 2 END
    WHEN value RLIKE r'^(?:{DECIMAL_PATTERN}|NaN)\z' THEN 2
    ELSE 3 END"""


def with_column_names(files: DataFrame) -> DataFrame:
    """Add ``column_names``: the trimmed header fields, or an empty array for an empty file."""
    names = F.transform(
        field_texts("column_names"), lambda name: F.trim(F.ifnull(name, F.lit("")))
    )
    return files.withColumn("column_names", split_fields(header_line())).withColumn(
        "column_names",
        F.when(F.col("content").isin("", "\ufeff"), F.array()).otherwise(names),
    )


def column_types(files: DataFrame) -> DataFrame:
    """Return one row per file and column, with its non-empty value count and narrowest compatible type."""
    columns = with_column_names(files).select(
        "file_name", F.posexplode("column_names").alias("index", "column_name")
    )
    column_stats = (
        data_lines(files)
        .select(
            "file_name",
            F.posexplode(split_fields(F.col("line"))).alias("index", "field"),
        )
        .withColumn("value", F.trim(field_text("field")))
        .where("value != ''")
        .groupBy("file_name", "index")
        .agg(
            F.count("*").alias("n_values"),
            F.expr(f"max({_TYPE_INDEX})").alias("type_index"),
        )
    )
    return columns.join(column_stats, ["file_name", "index"], "left").selectExpr(
        "file_name",
        "index + 1 AS column_no",
        "column_name",
        "coalesce(n_values, 0) AS n_values",
        f"get({_TYPES}, coalesce(type_index, 3)) AS inferred_type",
    )


def _with_field_positions(files: DataFrame) -> DataFrame:
    """Add ``positions``: each sales field's first zero-based header index (case-insensitive), or -1 if missing."""
    positions = ", ".join(
        f"int(array_position(lowered, '{name.lower()}')) - 1"
        for name in HEADER_NAMES.values()
    )
    return (
        with_column_names(files)
        .withColumn("lowered", F.expr("transform(column_names, name -> lower(name))"))
        .withColumn("positions", F.expr(f"array({positions})"))
    )


def parse_lines_by_header(
    files: DataFrame, split_lines: Callable[..., DataFrame] = data_lines
) -> DataFrame:
    """Return typed lines, with revenue, from files whose header contains all six sales fields in any order."""
    accepted_files = _with_field_positions(files).where(
        "NOT array_contains(positions, -1)"
    )
    raw_lines = with_text_fields(
        split_lines(accepted_files, ["file_name", "positions"]), "positions"
    )
    return parse_numbers(raw_lines).select(
        "file_name", *LINE_FIELDS, revenue().alias("revenue")
    )


def refused_files(files: DataFrame) -> DataFrame:
    """Return the files that ``parse_lines_by_header`` rejects, with their ``missing_columns``."""
    missing_columns = F.filter(
        F.lit(list(HEADER_NAMES.values())),
        lambda _, index: F.get("positions", index) < 0,
    )
    rejected_files = _with_field_positions(files).where("array_contains(positions, -1)")
    return rejected_files.select("file_name", missing_columns.alias("missing_columns"))


def infer_column_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each drifted file's column names and types to detect schema changes that would break a load."""
    return column_types(read_file_table(spark, data_dir, "drifted_files"))


def load_by_header_names(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load the drifted files by header name, and write a table of the files rejected for missing columns."""
    files = read_file_table(spark, data_dir, "drifted_files")
    replace_table(
        refused_files(files), output or create_scratch_folder(spark, "refused-files")
    )
    return parse_lines_by_header(files)

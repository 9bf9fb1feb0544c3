"""File-level checks for skipped, empty, truncated and duplicate files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.csv_text import split_fields
from tillroll.functions.file_names import is_csv
from tillroll.sources.files import data_line_array
from tillroll.sources.sales import LINE_FIELDS
from tillroll.sources.tables import read_file_table
from tillroll.workspace import checkpoint

_STATUS = r"""CASE
    WHEN NOT is_csv THEN 'skipped'
    WHEN content = '' THEN 'empty'
    WHEN NOT endswith(content, '\n') THEN 'cut_off'
    WHEN size(widths) = 0 THEN 'header_only'
    ELSE 'ok' END"""


def audit_files(files: DataFrame) -> DataFrame:
    """Return each file's ``status``, size, line count, and counts of lines with too few or too many fields."""
    field_counts = F.transform(
        data_line_array(), lambda line: F.size(split_fields(line))
    )
    return files.withColumns({"widths": field_counts, "is_csv": is_csv()}).selectExpr(
        "file_name",
        f"{_STATUS} AS status",
        "bigint(octet_length(content)) AS size_bytes",
        "bigint(size(widths)) AS n_lines",
        f"bigint(size(filter(widths, width -> width < {len(LINE_FIELDS)}))) AS n_short",
        f"bigint(size(filter(widths, width -> width > {len(LINE_FIELDS)}))) AS n_long",
    )


def find_duplicate_files(files: DataFrame) -> DataFrame:
    """Return CSV files with the same data lines, in any order, as an older file, given as ``original_name``.

    Only file digests are shuffled, and each duplicate is joined to its original, never to other duplicates.
    """
    digests = checkpoint(
        files.where(is_csv())
        .withColumn("lines", data_line_array())
        .selectExpr(
            "file_name",
            "modified_at",
            "bigint(size(lines)) AS n_lines",
            r"unhex(sha2(array_join(sort_array(lines), '\n'), 256)) AS digest",
        )
    )
    originals = (
        digests.where("n_lines > 0")
        .groupBy("digest")
        .agg(
            F.expr("min(struct(modified_at, file_name)).file_name AS original_name"),
            F.count("*").alias("n_files"),
        )
        .where("n_files > 1")
    )
    duplicates = digests.join(originals, "digest").where("file_name != original_name")
    return duplicates.select("file_name", "original_name", "n_lines")


def file_load_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit every shop file, including skipped, empty and truncated ones."""
    return audit_files(read_file_table(spark, data_dir, "shop_files"))


def duplicate_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find shop files that duplicate another file under a different name."""
    return find_duplicate_files(read_file_table(spark, data_dir, "shop_files"))

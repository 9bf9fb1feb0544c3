"""Strict loading: valid lines go to a clean table and invalid lines are quarantined with a failure reason."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.csv_text import to_double
from tillroll.functions.file_names import is_csv
from tillroll.functions.order_ids import identifies_order
from tillroll.sinks.parquet_tables import replace_partitioned_table
from tillroll.sources.files import data_lines, with_text_fields
from tillroll.sources.sales import LINE_FIELDS
from tillroll.sources.tables import read_file_table
from tillroll.workspace import create_scratch_folder

# Maps each failure reason to a predicate that valid lines must satisfy. Only the first failed rule is reported.
_VALIDATION_RULES = {
    "field_count": f"size(fields) = {len(LINE_FIELDS)}",
    "order_id": "identifies_order",
    "product_id": "product_id = try_cast(product_id AS INT)",
    "product_name": "trim(product_name) != ''",
    "amount": "amount = try_cast(amount AS INT)",
    "price": "price >= 0",
    "discount": "discount BETWEEN 0 AND 100",
}


class ValidatedLoad(NamedTuple):
    """Load result: the typed valid lines, and the raw invalid lines with their failure reason."""

    clean: DataFrame
    quarantine: DataFrame


def validate_lines(files: DataFrame) -> DataFrame:
    """Return every CSV data line, raw and typed, with a failure ``reason`` that is null for valid lines."""
    numeric_columns = {
        name: to_double(name) for name in ("product_id", "amount", "price", "discount")
    }
    when_clauses = " ".join(
        f"WHEN ({rule}) IS NOT TRUE THEN '{reason}'"
        for reason, rule in _VALIDATION_RULES.items()
    )
    return (
        with_text_fields(data_lines(files.where(is_csv())))
        .withColumns({**numeric_columns, "identifies_order": identifies_order()})
        .withColumn("reason", F.expr(f"CASE {when_clauses} END"))
        .withColumns(
            {
                name: F.expr(f"try_cast({name} AS INT)")
                for name in ("product_id", "amount")
            }
        )
        .select(
            "file_name",
            "line_no",
            "reason",
            F.col("line").alias("raw_line"),
            *LINE_FIELDS,
        )
    )


def load_with_quarantine(files: DataFrame, folder: str) -> ValidatedLoad:
    """Overwrite the tables ``folder/table=clean`` and ``folder/table=quarantine``, and read them back.

    A single partitioned write produces both, so the files are parsed once and each line lands in exactly one table.
    """
    routed_lines = validate_lines(files).selectExpr(
        "file_name",
        "line_no",
        "reason",
        "if(reason IS NULL, NULL, raw_line) AS raw_line",
        *(f"if(reason IS NULL, {name}, NULL) AS {name}" for name in LINE_FIELDS),
        "if(reason IS NULL, 'clean', 'quarantine') AS `table`",
    )
    replace_partitioned_table(routed_lines, folder, "table")
    stored_lines = files.sparkSession.read.schema(routed_lines.schema).parquet(folder)
    return ValidatedLoad(
        clean=stored_lines.where("`table` = 'clean'").select(
            "file_name", "line_no", *LINE_FIELDS
        ),
        quarantine=stored_lines.where("`table` = 'quarantine'").select(
            "file_name", "line_no", "reason", "raw_line"
        ),
    )


def quarantine_bad_lines(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Split the shop files' lines into clean and quarantine tables, and return the quarantined lines."""
    files = read_file_table(spark, data_dir, "shop_files")
    return load_with_quarantine(
        files, output or create_scratch_folder(spark, "checked-lines")
    ).quarantine

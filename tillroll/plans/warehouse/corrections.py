"""Corrections from resent files. Rows with the same ``input_file`` and ``arrived_at`` form one full file version."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.dates import Grain
from tillroll.functions.file_names import file_period
from tillroll.functions.money import revenue
from tillroll.operators.upsert import UpsertTable, filter_latest_version, replace_by_key
from tillroll.sources.sales import LINE_FIELDS, with_finite_prices
from tillroll.sources.tables import SCHEMAS, read_table
from tillroll.workspace import create_scratch_folder


class CorrectableSales:
    """A sales history table in which a resent file replaces all lines previously loaded from that file."""

    def __init__(self, spark: SparkSession, path: str, grain: Grain):
        schema = f"{SCHEMAS['order_lines']}, file_period string"
        self._table = UpsertTable(spark, path, schema, "file_period", grain.name)
        self._period = file_period("input_file", grain)

    def start_with(self, lines: DataFrame) -> None:
        """Overwrite the sales history with ``lines``."""
        self._table.create(lines.withColumn("file_period", self._period))

    def merge(self, resent_lines: DataFrame) -> None:
        """Upsert the latest version of each resent file. Idempotent and safe to retry after a partial failure."""
        latest_lines = filter_latest_version(resent_lines, "input_file", "arrived_at")
        self._table.upsert(
            latest_lines.withColumn("file_period", self._period),
            replace_by_key("input_file"),
        )

    def read(self) -> DataFrame:
        """Return the current lines with the ``order_lines`` schema."""
        return self._table.read().drop("file_period")


def compare_versions(lines: DataFrame, resent_lines: DataFrame) -> DataFrame:
    """Diff each resent file's latest version against the loaded lines, returning changes per order and product."""
    old_lines = lines.join(
        resent_lines.select("input_file").distinct(), "input_file", "left_semi"
    )
    new_lines = filter_latest_version(resent_lines, "input_file", "arrived_at")
    combined = old_lines.withColumn("side", F.lit("old")).unionByName(
        new_lines.withColumn("side", F.lit("new"))
    )
    measures = {
        f"{side}_{name}": f"{agg_expr} FILTER (WHERE side = '{side}')"
        for name, agg_expr in (
            ("lines", "count(*)"),
            ("amount", "sum(amount)"),
            ("revenue", "sum(revenue)"),
        )
        for side in ("old", "new")
    }
    group_keys = ["input_file", "order_id", "product_id"]
    change_expr = "CASE WHEN old_lines = 0 THEN 'added' WHEN new_lines = 0 THEN 'removed' ELSE 'changed' END AS change"
    return (
        with_finite_prices(combined.withColumn("revenue", revenue()))
        .groupBy("input_file", *LINE_FIELDS)
        .agg(*(F.expr(f"{agg_expr} AS {name}") for name, agg_expr in measures.items()))
        .groupBy(*group_keys)
        .agg(
            F.expr("bool_or(old_lines != new_lines) AS differs"),
            *(F.sum(name).alias(name) for name in measures),
        )
        .where("differs")
        .selectExpr(*group_keys, change_expr, *measures)
    )


def merge_resent_files(
    spark: SparkSession, data_dir: str, output: str | None = None, grain: str = "month"
) -> DataFrame:
    """Write the sales history, merge the resent files into it, and return the merged table."""
    history = CorrectableSales(
        spark,
        output or create_scratch_folder(spark, "corrected-sales"),
        Grain.named(grain),
    )
    history.start_with(read_table(spark, data_dir, "order_lines"))
    history.merge(read_table(spark, data_dir, "resent_lines"))
    return history.read()


def resent_file_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report what the latest version of each resent file adds, removes or changes."""
    return compare_versions(
        read_table(spark, data_dir, "order_lines"),
        read_table(spark, data_dir, "resent_lines"),
    )

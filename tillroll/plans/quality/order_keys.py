"""Data quality checks for order ids: malformed ids, file name mismatches and sequence gaps."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.dates import parse_hour_prefix, parse_hour_of_day
from tillroll.functions.file_names import shop_hour_name
from tillroll.functions.order_ids import (
    decode_order_id,
    is_well_formed,
    extract_order_sequence,
    extract_order_shop,
)
from tillroll.sources.tables import read_table

_SHOP_HOUR_IN_PATH = "Shop-[0-9]+-[0-9]{8}-[0-9]{1,2}"

_PROBLEM = """CASE
    WHEN well_formed IS NOT TRUE THEN 'bad_id'
    WHEN size(named) < 4 THEN 'bad_file_name'
    WHEN try_cast(get(named, 1) AS INT) IS DISTINCT FROM shop THEN 'other_shop'
    WHEN get(named, 2) != left(order_id, 8) OR try_cast(get(named, 3) AS INT) != hour THEN 'other_hour' END"""


def audit_order_ids(lines: DataFrame) -> DataFrame:
    """Return the (file, order id) pairs where the id is malformed or does not match the file name."""
    path_shop_hour = F.regexp_extract("input_file", _SHOP_HOUR_IN_PATH, 0)
    validation_columns = {
        "well_formed": is_well_formed(),
        "shop": extract_order_shop(),
        "hour": parse_hour_of_day("order_id"),
        "named": F.split(path_shop_hour, "-"),
    }
    # Nearly all order ids match their file name exactly, so filter those lines out before the detailed checks.
    return (
        lines.where(~path_shop_hour.eqNullSafe(shop_hour_name()))
        .withColumns(validation_columns)
        .withColumn("problem", F.expr(_PROBLEM))
        .where("problem IS NOT NULL")
        .groupBy("input_file", "order_id", "problem")
        .agg(F.count("*").alias("n_lines"))
        .withColumn("decoded", decode_order_id())
        .selectExpr(
            "input_file",
            "order_id",
            "problem",
            "decoded.shop AS order_shop",
            "decoded.order_hour",
            "n_lines",
        )
    )


def find_sequence_gaps(lines: DataFrame) -> DataFrame:
    """Return the contiguous ranges of missing sequence numbers below the highest one seen, per shop and hour."""
    # Sequence numbers have three digits, so collect_set holds at most 1000 values per shop and hour.
    sequences = (
        lines.where(is_well_formed())
        .groupBy(
            extract_order_shop().alias("shop"),
            F.substring("order_id", 1, 10).alias("hour"),
        )
        .agg(F.sort_array(F.collect_set(extract_order_sequence())).alias("seen"))
    )
    preceding_gap = "struct(coalesce(get(seen, index - 1) + 1, 0) AS first_missing, number - 1 AS last_missing)"
    return (
        sequences.selectExpr(
            "shop",
            "hour",
            f"inline(transform(seen, (number, index) -> {preceding_gap}))",
        )
        .where("first_missing <= last_missing")
        .withColumn("order_hour", parse_hour_prefix("hour"))
        .selectExpr(
            "shop",
            "order_hour",
            "first_missing",
            "last_missing",
            "last_missing - first_missing + 1 AS n_missing",
        )
    )


def order_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the orders whose id is malformed or does not match the shop or hour of their source file."""
    return audit_order_ids(read_table(spark, data_dir, "order_lines"))


def order_sequence_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect missing orders from gaps in each shop's hourly sequence numbers."""
    return find_sequence_gaps(read_table(spark, data_dir, "order_lines"))

"""Conversion of an external system's normalised order tables to sales lines."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.money import finite_or_null
from tillroll.functions.order_ids import encode_order_id


def to_sales_lines(
    items: DataFrame, orders: DataFrame, products: DataFrame
) -> DataFrame:
    """Return one sales line, including ``shop_id``, per item with a matching order and product.

    Args:
        items: ``order_key``, ``product_id``, ``quantity`` and ``discount_rate`` (0.15 is 15%).
        orders: ``order_key``, ``order_day`` (a date), ``hour_of_day``, ``shop`` and ``sequence_no``.
        products: ``product_id``, ``product_name`` and ``price``.

    Quantities are truncated toward zero and discounts rounded to whole percentages. Missing, non-finite
    or out-of-range values become null.
    """
    orders_with_ids = orders.select(
        "order_key",
        encode_order_id("order_day", "hour_of_day", "shop", "sequence_no").alias(
            "order_id"
        ),
        F.col("shop").cast("string").alias("shop_id"),
    )
    return (
        items.join(orders_with_ids, "order_key")
        .join(products, "product_id")
        .select(
            "order_id",
            "product_id",
            "product_name",
            finite_or_null("quantity").try_cast("int").alias("amount"),
            finite_or_null("price").alias("price"),
            F.round(finite_or_null("discount_rate * 100")).alias("discount"),
            "shop_id",
        )
    )

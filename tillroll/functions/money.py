"""Column expressions for prices, discounts and revenue."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _is_finite(col_name: str) -> str:
    # Spark orders NaN above infinity, so one comparison rules out both.
    return f"abs({col_name}) < double('inf')"


def finite_or_null(col_name: str) -> Column:
    """Replace NaN and infinity with null. Adding 0 normalizes -0.0 to 0.0, as streaming treats them as distinct."""
    return F.expr(f"if({_is_finite(col_name)}, {col_name} + 0, NULL)")


def revenue(
    amount: str = "amount", price: str = "price", discount: str = "discount"
) -> Column:
    """Compute quantity times unit price, net of the percentage discount; null unless all three are finite."""
    revenue_expr = f"{amount} * {price} * (1 - {discount} / 100)"
    return F.expr(
        f"if({_is_finite(price)} AND {_is_finite(discount)}, {revenue_expr}, NULL)"
    )


def exact_revenue(
    amount: str = "amount", price: str = "price", discount: str = "discount"
) -> Column:
    """Compute revenue as a decimal, so that totals do not depend on summation order.

    Like ``revenue``, but also null if casting the price or discount to decimal overflows or loses precision.
    """
    decimal_price = f"try_cast({price} AS DECIMAL(16, 6))"
    decimal_discount = f"try_cast({discount} AS DECIMAL(8, 4))"
    discount_multiplier = f"cast(1 - {decimal_discount} * 0.01 AS DECIMAL(9, 6))"
    is_lossless = (
        f"double({decimal_price}) = {price} AND double({decimal_discount}) = {discount}"
    )
    return F.expr(
        f"if({is_lossless}, {amount} * {decimal_price} * {discount_multiplier}, NULL)"
    )

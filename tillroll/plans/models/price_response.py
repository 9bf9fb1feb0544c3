"""Price elasticity and discount effect on units sold per order line."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.sources.sales import read_sales_history, filter_sold_lines
from tillroll.sources.tables import read_table

# Above this squared correlation, price and discount are collinear and their effects cannot be separated.
MAX_SQUARED_CORRELATION = 0.999999


def fit_price_response(sales: DataFrame, menu: DataFrame, min_lines: int) -> DataFrame:
    """Fit a least-squares regression of ``ln(amount)`` on ``ln(price)`` and ``discount / 100`` per menu product.

    Only lines priced within the menu's range and discounted by 0 to 100 percent are used. The coefficients
    are computed from means and covariances, which avoids shuffling all of a product's lines to one task. They are
    null if price or discount is constant, or if the two are collinear.
    """
    observations = (
        filter_sold_lines(sales)
        .join(menu.select("product_id", "min_price", "max_price"), "product_id")
        .where(
            "price > 0 AND price BETWEEN min_price AND max_price AND discount BETWEEN 0 AND 100"
        )
        .selectExpr(
            "product_id",
            "ln(amount) AS units",
            "ln(price) AS price",
            "discount / 100 AS discount",
        )
    )
    moments = observations.groupBy("product_id").agg(
        F.expr("count(*) AS n_lines"),
        F.expr(
            "min(price) < max(price) AND min(discount) < max(discount) AS both_vary"
        ),
        *(
            F.expr(f"avg({name}) AS mean_{name}")
            for name in ("units", "price", "discount")
        ),
        *(F.expr(f"var_pop({name}) AS var_{name}") for name in ("price", "discount")),
        *(
            F.expr(f"covar_pop({name}, units) AS cov_{name}")
            for name in ("price", "discount")
        ),
        F.expr("covar_pop(price, discount) AS overlap"),
    )
    is_solvable = f"both_vary AND overlap * overlap <= {MAX_SQUARED_CORRELATION} * var_price * var_discount"
    return (
        moments.where(F.col("n_lines") >= min_lines)
        .selectExpr(
            "*",
            f"if({is_solvable}, var_price * var_discount - overlap * overlap, NULL) AS determinant",
        )
        .selectExpr(
            "*",
            "try_divide(cov_price * var_discount - cov_discount * overlap, determinant) AS price_elasticity",
            "try_divide(cov_discount * var_price - cov_price * overlap, determinant) AS discount_effect",
        )
        .selectExpr(
            "product_id",
            "n_lines",
            "mean_units - price_elasticity * mean_price - discount_effect * mean_discount AS intercept",
            "price_elasticity",
            "discount_effect",
        )
    )


def price_response_model(
    spark: SparkSession, data_dir: str, min_lines: int = 30
) -> DataFrame:
    """Estimate each menu product's price elasticity and discount effect on units per order line."""
    return fit_price_response(
        read_sales_history(spark, data_dir),
        read_table(spark, data_dir, "menu_products"),
        min_lines,
    )

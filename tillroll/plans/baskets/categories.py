"""Product categories inferred by community detection on the co-purchase graph, as the source data has none."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators.communities import find_communities
from tillroll.operators.itemsets import (
    ITEMS_PER_STRIP,
    Baskets,
    symmetrize_pairs,
    count_items,
    deduplicate_baskets,
    count_narrow_pairs,
    explode_wide_baskets,
)
from tillroll.plans.baskets.associations import build_order_baskets
from tillroll.sinks.parquet_tables import replace_table
from tillroll.sources.sales import PRODUCT_COLUMNS, enrich
from tillroll.sources.tables import read_table
from tillroll.workspace import checkpoint, materialize, create_scratch_folder


def learn_categories(lines: DataFrame, resolution: float = 1.5) -> DataFrame:
    """Return one row per ordered product, with its most common name, category, ``n_orders`` and ``affinity``.

    A category takes the id and name of its most ordered product; a product only ever ordered alone has none.
    ``affinity`` is the fraction of the product's co-purchases that fall within its own category. A higher
    ``resolution`` gives more, smaller categories.
    """
    baskets = deduplicate_baskets(build_order_baskets(lines))
    products = (
        count_items(baskets)
        .toDF("product_id", "n_orders")
        .join(_most_common_names(lines), "product_id", "left")
    )
    communities = find_communities(
        materialize(_build_copurchase_edges(baskets)), resolution
    ).toDF("node", "community", "affinity")
    assignments = checkpoint(
        products.withColumn("node", F.xxhash64("product_id")).join(
            communities, "node", "left"
        )
    )
    top_products = assignments.groupBy("community").agg(
        F.expr("min(struct(-n_orders, product_id, product_name)) AS leader")
    )
    return assignments.join(top_products, "community", "left").selectExpr(
        *PRODUCT_COLUMNS,
        "leader.product_id AS category_id",
        "leader.product_name AS category_name",
        "n_orders",
        "affinity",
    )


def _build_copurchase_edges(baskets: Baskets) -> DataFrame:
    """Build the weighted edges of the co-purchase graph, using hashed product ids as nodes.

    Each order adds a total edge weight of 1 per product, so that bulk orders do not dominate. A wide basket becomes
    its own node, connected to each of its products, with the same total weight as the largest narrow basket.
    """
    normalized_rows = baskets.rows.where("size(items) > 1").selectExpr(
        "items", "weight / (size(items) - 1) AS weight"
    )
    normalized_baskets = baskets._replace(rows=normalized_rows)
    edges = count_narrow_pairs(normalized_baskets).selectExpr(
        "xxhash64(item) AS item", "xxhash64(partner) AS partner", "weight"
    )
    if (memberships := explode_wide_baskets(normalized_baskets)) is not None:
        edges = edges.union(
            memberships.selectExpr(
                "xxhash64(item)", "xxhash64(basket)", f"weight * {ITEMS_PER_STRIP}"
            )
        )
    return symmetrize_pairs(edges).toDF("node", "neighbour", "weight")


def _most_common_names(lines: DataFrame) -> DataFrame:
    name_counts = (
        lines.where("product_name IS NOT NULL").groupBy(*PRODUCT_COLUMNS).count()
    )
    return name_counts.groupBy("product_id").agg(
        F.expr("min(struct(-count, product_name)).product_name AS product_name")
    )


def revenue_by_category(
    sales: DataFrame, categories: DataFrame, output_dir: str
) -> DataFrame:
    """Overwrite the ``by_year`` and ``by_shop_month`` reports in ``output_dir`` and return the per-product detail.

    ``categories`` has one ``category_id`` per ``product_id``. Uncategorized revenue is summed under a null category,
    so each report reconciles with the total revenue of the enriched lines.
    """
    monthly_revenue = sales.groupBy("order_ym", "shop_id", "product_id").agg(
        F.sum("revenue").alias("revenue")
    )
    reports_expr = "stack(2, 'year', left(order_ym, 4), NULL, 'shop_month', order_ym, shop_id) AS (report, period, shop_id)"
    product_totals = materialize(
        monthly_revenue.selectExpr(reports_expr, "product_id", "revenue")
        .groupBy("report", "period", "shop_id", "product_id")
        .agg(F.sum("revenue").alias("product_revenue"))
        .join(categories.select("product_id", "category_id"), "product_id", "left")
        .withColumn("total_of", F.struct("report", "period", "shop_id", "category_id"))
    )
    category_totals = materialize(
        product_totals.groupBy("total_of").agg(
            F.sum("product_revenue").alias("category_revenue")
        )
    )
    report_rows = category_totals.select("total_of.*", "category_revenue")
    replace_table(
        report_rows.where("report = 'year'").drop("report", "shop_id"),
        f"{output_dir}/by_year",
    )
    replace_table(
        report_rows.where("report = 'shop_month'").drop("report"),
        f"{output_dir}/by_shop_month",
    )
    return product_totals.join(category_totals, "total_of").select(
        "report",
        "period",
        "shop_id",
        "product_id",
        "product_revenue",
        "category_id",
        "category_revenue",
    )


def product_categories_from_baskets(
    spark: SparkSession, data_dir: str, resolution: float = 1.5
) -> DataFrame:
    """Infer product categories from co-purchases, for use in report rollups."""
    return learn_categories(read_table(spark, data_dir, "order_lines"), resolution)


def category_revenue(
    spark: SparkSession,
    data_dir: str,
    resolution: float = 1.5,
    output: str | None = None,
) -> DataFrame:
    """Aggregate revenue by inferred category, per year and per shop and month, alongside each product's revenue."""
    lines = read_table(spark, data_dir, "order_lines")
    output_dir = output or create_scratch_folder(spark, "category-revenue")
    return revenue_by_category(
        enrich(lines), learn_categories(lines, resolution), output_dir
    )

"""Shop similarity and product recommendations by collaborative filtering."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators.neighbours import nearest_neighbours
from tillroll.operators.ranking import ranking_order, top_k_per_group
from tillroll.sources.sales import read_sales_history, filter_sold_lines
from tillroll.sources.tables import read_table
from tillroll.workspace import checkpoint

# Downweight peers with no sales of a product, since this usually means they did not stock it.
NON_STOCKIST_WEIGHT = 0.2


def _units_by_shop_and_product(sales: DataFrame) -> DataFrame:
    return (
        filter_sold_lines(sales)
        .where("shop_id != ''")
        .groupBy("shop_id", "product_id")
        .agg(F.sum("amount").alias("units"))
    )


def find_similar_shops(sales: DataFrame, k: int) -> DataFrame:
    """Return each shop's ``k`` nearest neighbours by cosine similarity of units sold per product."""
    entries = _units_by_shop_and_product(sales).toDF("id", "feature", "value")
    return nearest_neighbours(entries, k).toDF(
        "shop_id", "peer_shop_id", "similarity", "peer_rank"
    )


def recommend_products(
    sales: DataFrame, menu: DataFrame, k: int, n_peers: int = 8
) -> DataFrame:
    """Return the top ``k`` menu products that each shop has never sold, ranked by expected sales.

    A shop's preferences are estimated from the product mix of its ``n_peers`` nearest shops, weighted by similarity
    and size. ``expected_share`` is a product's share of that mix, ``expected_units`` is that share of the shop's own
    units, and ``n_peers_selling`` counts the peers that sell it. Leading zeros are stripped from shop ids, so
    ``007`` and ``7`` are treated as one shop and are not recommended each other's products.
    """
    normalized_shop_id = F.regexp_replace("shop_id", "^0+(?=.)", "")
    units_sold = checkpoint(
        _units_by_shop_and_product(sales.withColumn("shop_id", normalized_shop_id))
    )
    shop_totals = units_sold.groupBy("shop_id").agg(F.sum("units").alias("shop_units"))

    # The square root transform keeps chain-wide best sellers from dominating the similarity.
    # Cosine similarities of full product mixes are all close to 1, so a high power is used to separate them.
    peers = (
        nearest_neighbours(
            units_sold.selectExpr(
                "shop_id AS id", "product_id AS feature", "sqrt(units) AS value"
            ),
            n_peers,
        )
        .join(shop_totals.toDF("neighbour", "peer_units"), "neighbour")
        .selectExpr(
            "id AS shop_id",
            "neighbour AS peer",
            "pow(similarity, 8) AS trust",
            "peer_units",
        )
        .selectExpr(
            "*", "trust / sum(trust * peer_units) OVER (PARTITION BY shop_id) AS weight"
        )
    )
    stockist_share = "sum(weight * peer_units)"
    expected_share = f"sum(weight * units) / ({stockist_share} + {NON_STOCKIST_WEIGHT} * (1 - {stockist_share}))"
    candidates = (
        peers.join(units_sold.withColumnRenamed("shop_id", "peer"), "peer")
        .groupBy("shop_id", "product_id")
        .agg(
            F.expr(f"round({expected_share}, 12) AS expected_share"),
            F.count("*").alias("n_peers_selling"),
        )
        .join(units_sold, ["shop_id", "product_id"], "left_anti")
        .join(menu, "product_id")
    )
    return (
        top_k_per_group(
            candidates,
            ["shop_id"],
            ranking_order("expected_share", ["product_id"]),
            k,
            "product_rank",
        )
        .join(shop_totals, "shop_id")
        .selectExpr(
            "shop_id",
            "product_rank",
            "product_id",
            "product_name",
            "expected_share",
            "expected_share * shop_units AS expected_units",
            "n_peers_selling",
        )
    )


def approx_similar_shops(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """Find the shops with the most similar product mix to each shop, for peer benchmarking."""
    return find_similar_shops(read_sales_history(spark, data_dir), k)


def assortment_recommendations(
    spark: SparkSession, data_dir: str, k: int = 10
) -> DataFrame:
    """Recommend menu products that each shop does not stock but that sell well in similar shops."""
    return recommend_products(
        read_sales_history(spark, data_dir),
        read_table(spark, data_dir, "menu_products"),
        k,
    )

"""Order anomaly scoring to detect till errors and abuse.

The model is one histogram per feature (Goldstein and Dengel, "Histogram-based Outlier Score", 2012). It is
fitted from counts, its size is independent of the number of orders, and its scores can be attributed to features.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.dates import parse_hour_of_day
from tillroll.functions.order_ids import is_well_formed, extract_order_shop
from tillroll.sources.sales import read_sales_history
from tillroll.workspace import materialize

# Each feature is binned into a level from 0 to at most about 100, where higher is more anomalous.
_FEATURES = {
    "many_lines": "ceil(4 * log2(n_lines))",
    "many_units": "ceil(2 * log2(greatest(most_units, 1)))",
    "returns": "ceil(2 * log2(1 + least(units_returned, 1e9)))",
    "price": "least(floor(8 * coalesce(price_deviation, 0)), 100)",
    "discount": "if(lowest_discount < 0, 30, ceil(least(coalesce(highest_discount, 0), 150) / 5))",
    "missing_values": "least(n_incomplete, 100)",
    "malformed_id": "int(shop IS NULL)",
}

# Values with a tail probability at or above this threshold are considered normal and add nothing to the score.
RARE_SHARE_THRESHOLD = 0.05
_SURPRISAL = f"if(tail < {RARE_SHARE_THRESHOLD}, -ln(tail), 0)"

# Penalty per level above the normal range. Without it, 10x price errors would go unflagged because they are common.
SCORE_PER_LEVEL = 0.4

# Minimum score that flags an order for review: roughly the surprisal of a 1-in-1,000 feature value.
REVIEW_THRESHOLD = 7.0


def compute_order_metrics(sales: DataFrame) -> DataFrame:
    """Return one row per order id with the metrics used to derive the features."""
    priced_lines = sales.where("product_id IS NOT NULL AND price > 0")
    mean_log_prices = materialize(
        priced_lines.groupBy("product_id").agg(
            F.expr("avg(ln(price)) AS usual_log_price")
        )
    )
    well_formed = is_well_formed()
    return (
        sales.where("order_id IS NOT NULL")
        .join(mean_log_prices, "product_id", "left")
        .groupBy("order_id")
        .agg(
            F.expr("count(*) AS n_lines"),
            F.expr("sum(revenue) AS total_revenue"),
            F.expr("max(amount) AS most_units"),
            F.expr("-sum(least(amount, 0)) AS units_returned"),
            F.expr(
                "max(if(price <= 0, 100, abs(ln(price) - usual_log_price))) AS price_deviation"
            ),
            F.expr("min(discount) AS lowest_discount"),
            F.expr("max(discount) AS highest_discount"),
            F.expr("count_if(revenue IS NULL OR product_id IS NULL) AS n_incomplete"),
        )
        .withColumns(
            {
                "shop": F.when(well_formed, extract_order_shop()),
                "hour": F.when(well_formed, parse_hour_of_day("order_id")),
            }
        )
    )


def score_orders(sales: DataFrame) -> DataFrame:
    """Return each order's anomaly ``score``, top contributing feature (``main_reason``) and ``needs_review`` flag.

    Each rare feature value contributes its negative log tail probability, plus a penalty for its distance from
    the normal range. The hour is scored within the order's own shop, and all other features chain-wide.
    """
    levels = ", ".join(f"int({level})" for level in _FEATURES.values())
    orders = materialize(
        compute_order_metrics(sales).selectExpr(
            "order_id",
            "shop",
            "hour",
            "n_lines",
            "total_revenue",
            f"array({levels}) AS levels",
        )
    )
    reasons = ", ".join(f"'{name}'" for name in (*_FEATURES, "hour"))
    feature_scores = "transform(levels, (level, trait) -> histograms[trait][level])"
    return (
        orders.join(materialize(_hour_surprisals(orders)), ["shop", "hour"], "left")
        .withColumn("histograms", _feature_surprisals(orders).scalar())
        .selectExpr(
            "*",
            f"array_append({feature_scores}, coalesce(hour_surprise, 0)) AS surprises",
        )
        .selectExpr(
            "*",
            "aggregate(surprises, 0D, (total, surprise) -> total + surprise) AS score",
        )
        .selectExpr(
            "order_id",
            "shop",
            "n_lines",
            "total_revenue",
            "score",
            f"if(score > 0, elt(array_position(surprises, array_max(surprises)), {reasons}), NULL) AS main_reason",
            f"score >= {REVIEW_THRESHOLD} AS needs_review",
        )
    )


def _feature_surprisals(orders: DataFrame) -> DataFrame:
    """Return a single row with a small lookup map from feature and level to score contribution."""
    tail_prob = "sum(count) OVER (PARTITION BY trait ORDER BY level DESC) / sum(count) OVER (PARTITION BY trait)"
    max_normal_level = f"max(if(tail >= {RARE_SHARE_THRESHOLD}, level, NULL)) OVER (PARTITION BY trait)"
    return (
        orders.selectExpr("posexplode(levels) AS (trait, level)")
        .groupBy("trait", "level")
        .count()
        .withColumn("tail", F.expr(tail_prob))
        .withColumn(
            "surprise",
            F.expr(
                f"{_SURPRISAL} + {SCORE_PER_LEVEL} * greatest(level - {max_normal_level}, 0)"
            ),
        )
        .groupBy("trait")
        .agg(
            F.expr(
                "map_from_entries(sort_array(collect_list((level, surprise)))) AS by_level"
            )
        )
        .selectExpr("map_from_entries(collect_list((trait, by_level)))")
    )


def _hour_surprisals(orders: DataFrame) -> DataFrame:
    """Compute the surprisal per shop and hour, from the share of the shop's orders in equally or less busy hours."""
    tail_prob = "sum(count) OVER (PARTITION BY shop ORDER BY count) / sum(count) OVER (PARTITION BY shop)"
    hourly_counts = (
        orders.groupBy("shop", "hour").count().withColumn("tail", F.expr(tail_prob))
    )
    return hourly_counts.selectExpr("shop", "hour", f"{_SURPRISAL} AS hour_surprise")


def unusual_order_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the anomaly model and score every order, flagging possible till errors or abuse for review."""
    return score_orders(read_sales_history(spark, data_dir))

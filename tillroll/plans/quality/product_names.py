"""Entity resolution for misspelt, renamed or renumbered products that the reports split across rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.operators.components import connected_components
from tillroll.operators.ranking import ranking_order, top_k, top_k_per_group
from tillroll.sinks.parquet_tables import replace_table
from tillroll.sources.sales import PRODUCT_COLUMNS, with_order_day
from tillroll.sources.tables import read_table
from tillroll.workspace import checkpoint, materialize, create_scratch_folder

_HAS_ID_AND_NAME = "product_id IS NOT NULL AND product_name IS NOT NULL"


def normalize_name(column: str) -> Column:
    """Normalise a name to Unicode NFC and lower case, collapse repeated spaces and trim it.

    Spark has no Unicode normalisation, so this uses a pandas UDF: apply it to distinct names, not to every line.
    """
    nfc_name = F.pandas_udf(lambda names: names.str.normalize("NFC"), "string")(column)
    return F.trim(F.regexp_replace(F.lower(nfc_name), " +", " "))


def find_spelling_variants(lines: DataFrame) -> DataFrame:
    """Map each product's spellings that differ only in case, spaces or Unicode form to the most frequent one."""
    spellings = checkpoint(
        lines.where(_HAS_ID_AND_NAME)
        .groupBy(*PRODUCT_COLUMNS)
        .agg(F.count("*").alias("n_lines"), F.sum("amount").alias("total_amount"))
        .withColumn("clean_name", normalize_name("product_name"))
    )
    canonical_names = (
        spellings.groupBy("product_id", "clean_name")
        .agg(
            F.expr("min(struct(-n_lines, product_name)).product_name AS usual_name"),
            F.count("*").alias("n_spellings"),
        )
        .where("n_spellings > 1")
    )
    return spellings.join(canonical_names, ["product_id", "clean_name"]).select(
        *PRODUCT_COLUMNS, "clean_name", "usual_name", "n_lines", "total_amount"
    )


def build_name_history(lines: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of product names from each product's most frequent name per day.

    A version is valid from its first day up to the first day of the next; ``n_days`` counts its days with lines.
    """
    counts = (
        with_order_day(lines.where(_HAS_ID_AND_NAME))
        .groupBy(*PRODUCT_COLUMNS, "order_day")
        .count()
    )
    daily_names = top_k_per_group(
        counts,
        ["product_id", "order_day"],
        ranking_order("count", ["product_name"]),
        1,
        "rank",
    )
    day_window = Window.partitionBy("product_id").orderBy("order_day")
    return (
        daily_names.select(
            *PRODUCT_COLUMNS,
            "order_day",
            F.lag("product_name").over(day_window).alias("previous_name"),
            F.row_number().over(day_window).alias("day_no"),
            F.count("*").over(Window.partitionBy("product_id")).alias("all_days"),
        )
        .where("product_name IS DISTINCT FROM previous_name")
        .select(
            "product_id",
            F.row_number().over(day_window).alias("version"),
            "product_name",
            F.col("order_day").alias("valid_from"),
            F.lead("order_day").over(day_window).alias("valid_to"),
            (
                F.coalesce(F.lead("day_no").over(day_window), F.expr("all_days + 1"))
                - F.col("day_no")
            ).alias("n_days"),
        )
    )


def resolve_identity_groups(lines: DataFrame) -> DataFrame:
    """Group product ids that are transitively linked by shared names. The group id is the lowest product id."""
    name_totals = checkpoint(
        lines.where("product_id IS NOT NULL")
        .groupBy(*PRODUCT_COLUMNS)
        .agg(F.sum("amount").alias("amount"))
    )
    # Linking each id to the lowest id with the same name gives the same connected components as linking all pairs.
    min_ids = name_totals.groupBy("product_name").agg(
        F.min("product_id").alias("neighbour")
    )
    components = connected_components(
        name_totals.join(min_ids, "product_name").selectExpr(
            "product_id AS node", "neighbour"
        )
    )
    members = (
        name_totals.groupBy("product_id")
        .agg(F.sum("amount").alias("amount"))
        .join(components.withColumnRenamed("node", "product_id"), "product_id", "left")
        .selectExpr(
            "product_id", "coalesce(component, product_id) AS group_id", "amount"
        )
    )
    totals = members.groupBy("group_id").agg(
        F.count("*").alias("group_size"), F.sum("amount").alias("group_amount")
    )
    return members.join(totals, "group_id").select(
        "product_id", "group_id", "group_size", "group_amount"
    )


def best_selling_groups(lines: DataFrame, k: int) -> DataFrame:
    """Return the top ``k`` identity groups by units sold, each labelled with its most frequent name.

    Names are normalised first, so ids are also linked by names that differ only in case, spaces or Unicode form.
    """
    name_totals = materialize(
        lines.groupBy(*PRODUCT_COLUMNS).agg(
            F.sum("amount").alias("amount"), F.count("*").alias("n_lines")
        )
    )
    named_groups = (
        name_totals.join(
            resolve_identity_groups(
                name_totals.withColumn("product_name", normalize_name("product_name"))
            ),
            "product_id",
        )
        .groupBy("group_id", "group_size", "group_amount", "product_name")
        .agg(F.sum("n_lines").alias("n_lines"))
        .groupBy("group_id", "group_size", "group_amount")
        .agg(
            F.expr(
                "min(struct(product_name IS NULL, -n_lines, product_name)).product_name AS usual_name"
            )
        )
        .select("group_id", "usual_name", "group_size", "group_amount")
    )
    return top_k(named_groups, ranking_order("group_amount", ["group_id"]), k)


def product_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the spelling variants that split one product across several report rows."""
    return find_spelling_variants(read_table(spark, data_dir, "order_lines"))


def product_name_history(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write a product dimension table that records when each product was renamed."""
    history = build_name_history(read_table(spark, data_dir, "order_lines"))
    return replace_table(
        history, output or create_scratch_folder(spark, "name-history")
    )


def product_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group renamed and renumbered products so that they can be reported as one."""
    return resolve_identity_groups(read_table(spark, data_dir, "order_lines"))


def top_product_groups(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """List the best sellers with renamed, misspelt and renumbered products counted as one."""
    return best_selling_groups(read_table(spark, data_dir, "order_lines"), k)

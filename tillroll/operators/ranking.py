"""Ranks and running totals that never sort a whole group in one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.workspace import checkpoint

# For orderBy().limit(k), every task allocates a buffer of 2 * k rows regardless of the input size.
_MAX_BUFFERED_LIMIT = 100_000


def ranking_order(total_column: str, tie_breakers: Sequence[str]) -> list[Column]:
    """Return the sort order for all rankings: total descending, then tie breakers ascending, nulls last."""
    return [
        F.desc_nulls_last(total_column),
        *(F.asc_nulls_last(name) for name in tie_breakers),
    ]


def top_k(df: DataFrame, order_by: Sequence[Column | str], k: int) -> DataFrame:
    """Return the first ``k`` rows in sort order. Supports arbitrarily large ``k``."""
    if k <= _MAX_BUFFERED_LIMIT:
        return df.orderBy(*order_by).limit(k)
    return (
        with_rank(df, [], order_by, "_rank")
        .where(F.col("_rank") <= k)
        .orderBy("_rank")
        .drop("_rank")
    )


def top_k_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    k: int,
    rank_column: str,
) -> DataFrame:
    """Return the first ``k`` rows of each group, ranked from 1.

    Spark applies a limit of up to 1000 before the shuffle, so each task shuffles at most ``k`` rows per group.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank_column, row_number).where(F.col(rank_column) <= k)


def with_rank(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    rank_column: str,
) -> DataFrame:
    """Add a 1-based bigint row number within each group, or over the whole table if ``keys`` is empty."""
    ranked = with_running_totals(df, keys, order_by, rows_counted=F.lit(1))
    return ranked.select(*df.columns, F.col("rows_counted_so_far").alias(rank_column))


def with_running_totals(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    **weights: Column,
) -> DataFrame:
    """Add an inclusive running total ``<name>_so_far`` and a group total ``<name>_in_group`` for each weight.

    ``order_by`` must be unique within a group. Rows are range-partitioned evenly, regardless of group skew.
    Each partition is summed independently and then offset by the group's total in the preceding partitions.
    """
    helper_columns = {
        "_range": F.spark_partition_id(),
        "_group": F.struct(*keys) if keys else F.lit(0),
    }
    helper_columns |= {f"_{name}": weight for name, weight in weights.items()}
    # Range boundaries are sampled, so checkpoint to give both downstream branches the same partitioning.
    partitioned = checkpoint(
        df.repartitionByRange(*keys, *order_by).withColumns(helper_columns)
    )

    partition_window = Window.partitionBy("_range", *keys)
    running_window = partition_window.orderBy(*order_by).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    totals = {}
    for name in weights:
        totals[f"{name}_so_far"] = F.zeroifnull(f"_{name}_before") + F.sum(
            f"_{name}"
        ).over(running_window)
        totals[f"{name}_in_group"] = F.coalesce(
            f"_{name}_in_group", F.sum(f"_{name}").over(partition_window)
        )
    with_offsets = partitioned.join(
        F.broadcast(_compute_range_offsets(partitioned, list(weights))),
        ["_group", "_range"],
        "left",
    )
    return with_offsets.withColumns(totals).select(*df.columns, *totals)


def _compute_range_offsets(
    partitioned: DataFrame, weight_names: Sequence[str]
) -> DataFrame:
    """Return the totals over preceding partitions and over all partitions, for groups that span more than one.

    A range partition has two boundaries, so there are at most two rows per partition for any number of groups.
    """
    group_window = "PARTITION BY _group"
    preceding_window = f"{group_window} ORDER BY _range ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    return (
        partitioned.groupBy("_group", "_range")
        .agg(*(F.expr(f"sum(_{name}) AS _{name}") for name in weight_names))
        .selectExpr(
            "_group",
            "_range",
            f"count(*) OVER ({group_window}) AS _n_ranges",
            *(
                f"sum(_{name}) OVER ({preceding_window}) AS _{name}_before"
                for name in weight_names
            ),
            *(
                f"sum(_{name}) OVER ({group_window}) AS _{name}_in_group"
                for name in weight_names
            ),
        )
        .where("_n_ranges > 1")
    )

"""Exact quantiles for groups of any size.

Spark's built-in ``median`` and ``percentile`` hold all distinct values of a group in one task's memory. This
module counts each value first and accumulates the counts by range partition, spreading a large group over many
tasks. Group the result of ``cumulative_value_counts`` by its keys and aggregate with ``quantile`` or ``median``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.operators.ranking import with_running_totals


def cumulative_value_counts(
    df: DataFrame, keys: Sequence[str], value_column: str, *extra_aggregates: Column
) -> DataFrame:
    """Return one row per group and distinct value, with its count ``n_values``, cumulative count and group total.

    Nulls get a row so that ``extra_aggregates`` cover all input, but are excluded from the counts.
    """
    value_counts = df.groupBy(*keys, value_column).agg(
        F.count(value_column).alias("n_values"), *extra_aggregates
    )
    return with_running_totals(
        value_counts, keys, [value_column], values=F.col("n_values")
    )


def quantile(value_column: str, probability: float) -> Column:
    """Return the value at position ``ceil(probability * n)`` of a group's ``n`` values in ascending order."""
    return _value_at(value_column, f"ceil({probability}BD * values_in_group)")


def median(value_column: str) -> Column:
    """Return a group's middle value, or the mean of the two middle values."""
    return (
        _value_at(value_column, "(values_in_group + 1) div 2")
        + _value_at(value_column, "values_in_group div 2 + 1")
    ) / 2


def _value_at(value_column: str, position_expr: str) -> Column:
    return F.expr(
        f"min({value_column}) FILTER (WHERE values_so_far >= {position_expr})"
    )

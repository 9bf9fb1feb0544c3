"""Outlier capping for daily totals, so that a replayed file or a mistyped price does not distort a forecast."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Default cap on a daily total, as a multiple of the 90th percentile of the shop's positive daily totals.
PEAK_MULTIPLE = 3.0


def daily_outlier_cap(daily_total: str, peak_multiple: float) -> Column:
    """Return the upper bound for a shop's daily total. Expects one row per ``shop_id`` and day."""
    p90 = f"percentile_disc(0.9) WITHIN GROUP (ORDER BY if({daily_total} > 0, {daily_total}, NULL))"
    return peak_multiple * F.expr(f"{p90} OVER (PARTITION BY shop_id)")

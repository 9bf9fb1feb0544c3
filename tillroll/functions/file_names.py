"""Column expressions for feed file names: ``Shop-<number>-<yyyyMMdd>-<HH>.csv``."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillroll.functions.dates import DAY_PATTERN, Grain
from tillroll.functions.order_ids import is_well_formed, extract_order_shop

# Spark's file streams skip names that start with "_" or ".", and Hadoop cannot open names that contain a colon.
# Such files are stored in the landing folder with this prefix, and with colons and percent signs escaped.
_ALIAS_PREFIX = "alias%"


def to_stored_name(delivered_name: str) -> Column:
    """Convert a delivered file name to its name in the landing folder, escaping it if needed."""
    escaped = f"'{_ALIAS_PREFIX}' || replace(replace({delivered_name}, '%', '%25'), ':', '%3A')"
    return F.expr(
        f"if({delivered_name} RLIKE '^[_.]|^{_ALIAS_PREFIX}|:', {escaped}, {delivered_name})"
    )


def to_delivered_name(stored_name: str) -> Column:
    """Recover the delivered file name. Inverse of ``to_stored_name``."""
    unescaped = f"replace(replace(substr({stored_name}, {len(_ALIAS_PREFIX) + 1}), '%3A', ':'), '%25', '%')"
    return F.expr(
        f"if(startswith({stored_name}, '{_ALIAS_PREFIX}'), {unescaped}, {stored_name})"
    )


def shop_id(path: str) -> Column:
    """Extract the digits of the first ``Shop-<digits>-`` match, preserving leading zeros, or ``''`` if none."""
    return F.regexp_extract(path, "Shop-([0-9]+)-", 1)


def is_csv(file_name: str = "file_name") -> Column:
    """Check whether the file name has the ``.csv`` extension that the loaders require."""
    return F.expr(f"endswith({file_name}, '.csv')")


def base_name(path: str) -> Column:
    """Return the part of the path after the last slash."""
    return F.substring_index(path, "/", -1)


def percent_decode(uri: str) -> Column:
    """Decode a percent-encoded file URI, preserving plus signs."""
    return F.expr(
        f"if(contains({uri}, '%'), url_decode(replace({uri}, '+', '%2B')), {uri})"
    )


def shop_hour_name(order_id: str = "order_id") -> Column:
    """Return the expected file name for an order, without ``.csv``, or null if the id is malformed."""
    day = F.substring(order_id, 1, 8)
    hour = F.substring(order_id, 9, 2)
    file_stem = F.concat_ws(
        "-", F.lit("Shop"), extract_order_shop(order_id).cast("string"), day, hour
    )
    return F.when(is_well_formed(order_id), file_stem)


def file_period(path: str, grain: Grain) -> Column:
    """Extract the period from a file name at the given grain, defaulting to ``undated``.

    Tables that support file replacement are partitioned by this value rather than by order date, so every
    version of a file maps to the same partition and a batch of recent files touches few partitions.
    """
    timestamp_expr = f"regexp_extract({path}, '(?<![0-9]){DAY_PATTERN}(?![0-9])(?:[-_][0-9][0-9])?', 0)"
    return F.expr(
        f"coalesce(nullif(left(translate({timestamp_expr}, '-_', ''), {grain.value}), ''), 'undated')"
    )

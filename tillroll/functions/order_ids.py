"""Column expressions for order ids: ``yyyyMMddHH``, a 3- to 9-digit shop number and a 3-digit sequence number."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillroll.functions.dates import HOUR_PATTERN, Grain, parse_hour_prefix

_ORDER_ID_PATTERN = rf"r'^{HOUR_PATTERN}[0-9]{{6,12}}\z'"


def is_well_formed(order_id: str = "order_id") -> Column:
    """Check whether the id consists of exactly a valid hour, a shop number and a sequence number."""
    return F.expr(f"{order_id} RLIKE {_ORDER_ID_PATTERN}")


def identifies_order(order_id: str = "order_id") -> Column:
    """Check whether the id is 16 or more digits. Placeholder ids such as ``VOID`` are shared by unrelated orders."""
    return F.expr(rf"{order_id} RLIKE r'^[0-9]{{16,}}\z'")


def extract_order_shop(order_id: str = "order_id") -> Column:
    """Extract the shop number from a well-formed id."""
    return F.expr(f"try_cast(substr({order_id}, 11, length({order_id}) - 13) AS INT)")


def extract_order_sequence(order_id: str = "order_id") -> Column:
    """Extract the sequence number from a well-formed id."""
    return F.expr(f"try_cast(right({order_id}, 3) AS INT)")


def order_period(grain: Grain, order_id: str = "order_id") -> Column:
    """Return the id's period prefix as a partition key. Ids without one are hashed into ``undated<n>`` buckets."""
    undated_bucket = (
        f"'undated' || pmod(xxhash64({order_id}), {4 ** (grain - Grain.MONTH + 1)})"
    )
    return F.expr(
        f"if({order_id} RLIKE '^{HOUR_PATTERN}', left({order_id}, {grain.value}), {undated_bucket})"
    )


def decode_order_id(order_id: str = "order_id") -> Column:
    """Parse the id into a struct of ``order_hour``, ``shop`` and ``sequence_no``, or null if it is malformed."""
    parts = F.struct(
        parse_hour_prefix(order_id).alias("order_hour"),
        extract_order_shop(order_id).alias("shop"),
        extract_order_sequence(order_id).alias("sequence_no"),
    )
    return F.when(is_well_formed(order_id), parts)


def encode_order_id(day: str, hour_of_day: str, shop: str, sequence_no: str) -> Column:
    """Build an order id, or null if any part is null. Shop numbers above 999 lengthen the id and are not truncated."""
    padded_parts = [
        f"lpad(string({part}), greatest({width}, length(string({part}))), '0')"
        for part, width in ((hour_of_day, 2), (shop, 3), (sequence_no, 3))
    ]
    return F.expr(f"concat(replace(string({day}), '-', ''), {', '.join(padded_parts)})")

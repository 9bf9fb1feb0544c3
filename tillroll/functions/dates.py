"""Validation and parsing of ``yyyyMMddHH``-style strings, independent of the session time zone."""

from __future__ import annotations

from enum import IntEnum

from pyspark.sql import Column
from pyspark.sql import functions as F

# These patterns match exactly the valid Gregorian months, days and hours of the years 0001 to 9999,
# so a single regex match validates a row and invalid dates never reach a parser.
_YEAR = "(?!0000)[0-9]{4}"
_MULTIPLE_OF_FOUR = "(?:0[48]|[2468][048]|[13579][26])"
_LEAP_YEAR = f"(?:[0-9][0-9]{_MULTIPLE_OF_FOUR}|{_MULTIPLE_OF_FOUR}00)"
_MONTH_OF_YEAR = "(?:0[1-9]|1[0-2])"
_DAY_OF_COMMON_YEAR = (
    f"(?!0229|0230|(?:02|04|06|09|11)31){_MONTH_OF_YEAR}(?:0[1-9]|[12][0-9]|3[01])"
)

MONTH_PATTERN = _YEAR + _MONTH_OF_YEAR
DAY_PATTERN = f"(?:{_YEAR}{_DAY_OF_COMMON_YEAR}|{_LEAP_YEAR}0229)"
HOUR_PATTERN = f"{DAY_PATTERN}(?:[01][0-9]|2[0-3])"

SECONDS_PER_HOUR = 3600


class Grain(IntEnum):
    """Partition granularity. Each value is the length of the ``yyyyMMddHH`` prefix used as the partition key."""

    MONTH = 6
    DAY = 8
    HOUR = 10

    @classmethod
    def named(cls, name: str) -> Grain:
        """Look up a grain by name: ``month``, ``day`` or ``hour``."""
        if name.upper() not in cls.__members__:
            raise ValueError(f"A grain is month, day or hour, not {name!r}.")
        return cls[name.upper()]


def starts_with_month(col_name: str) -> Column:
    """Check whether the string starts with a valid ``yyyyMM``."""
    return F.expr(f"{col_name} RLIKE '^{MONTH_PATTERN}'")


def starts_with_day(col_name: str) -> Column:
    """Check whether the string starts with a valid ``yyyyMMdd``."""
    return F.expr(f"{col_name} RLIKE '^{DAY_PATTERN}'")


def starts_with_hour(col_name: str) -> Column:
    """Check whether the string starts with a valid ``yyyyMMddHH``."""
    return F.expr(f"{col_name} RLIKE '^{HOUR_PATTERN}'")


def parse_month_index(col_name: str) -> Column:
    """Parse a valid ``yyyyMM`` prefix into a month index counted from year 0. Consecutive months differ by 1."""
    return F.expr(
        f"try_cast(substr({col_name}, 1, 4) AS INT) * 12 + try_cast(substr({col_name}, 5, 2) AS INT)"
    )


def parse_month_prefix(col_name: str) -> Column:
    """Parse a valid ``yyyyMM`` prefix into the first day of that month."""
    return F.expr(
        f"try_cast(concat(substr({col_name}, 1, 4), '-', substr({col_name}, 5, 2)) AS DATE)"
    )


def parse_day_prefix(col_name: str) -> Column:
    """Parse a valid ``yyyyMMdd`` prefix into a date."""
    parts = f"substr({col_name}, 1, 4), '-', substr({col_name}, 5, 2), '-', substr({col_name}, 7, 2)"
    return F.expr(f"try_cast(concat({parts}) AS DATE)")


def parse_hour_of_day(col_name: str) -> Column:
    """Extract the hour (0 to 23) from a valid ``yyyyMMddHH`` prefix."""
    return F.expr(f"try_cast(substr({col_name}, 9, 2) AS INT)")


def parse_hour_prefix(col_name: str) -> Column:
    """Parse a valid ``yyyyMMddHH`` prefix into a UTC timestamp."""
    return utc_hour(parse_day_prefix(col_name), parse_hour_of_day(col_name))


def utc_hour(day: Column, hour_of_day: Column) -> Column:
    """Return the timestamp at the start of the given UTC date and hour."""
    return F.timestamp_seconds(
        (F.unix_date(day).cast("long") * 24 + hour_of_day) * SECONDS_PER_HOUR
    )

"""Small column helpers shared by the modules."""

from __future__ import annotations

from functools import lru_cache

from pyspark.sql import Column
from pyspark.sql import functions as F

HOUR_MICROS = 3_600_000_000
DAY_SECONDS = 86_400


@lru_cache(maxsize=1024)
def q(name: str) -> Column:
    """Reference a column by its exact name, dots and all."""
    return F.col(f"`{name.replace('`', '``')}`")


def utc_day(ts: Column) -> Column:
    """The UTC calendar date holding a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / (DAY_SECONDS * 1_000_000)).cast("int"))


def utc_hour_start(ts: Column) -> Column:
    """Start of the UTC hour holding a timestamp (floor, also before 1970)."""
    micros = F.unix_micros(ts)
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(HOUR_MICROS)))


def byte_length(value: Column) -> Column:
    """Length in bytes of a binary or UTF-8 string column."""
    return F.octet_length(value)

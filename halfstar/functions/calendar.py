"""UTC calendar fields, independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    floor,
    lit,
    pmod,
    unix_micros,
    unix_seconds,
)

SECONDS_PER_DAY = 86_400
MICROS_PER_SECOND = 1_000_000


def utc_date(seconds: Column) -> Column:
    """Convert Unix seconds to a UTC date, or null if the day number overflows a 32-bit integer."""
    return date_from_unix_date(floor(seconds / SECONDS_PER_DAY).try_cast("int"))


def is_more_than_one_day_after(timestamp: Column, seconds: Column) -> Column:
    """Check whether ``timestamp`` is more than 86,400 seconds after the Unix time ``seconds``."""
    # Rounding the timestamp up keeps the comparison exact without scaling ``seconds``, which
    # could overflow.
    has_fraction = pmod(unix_micros(timestamp), lit(MICROS_PER_SECOND)) > 0
    return (
        unix_seconds(timestamp) + has_fraction.cast("int") - SECONDS_PER_DAY > seconds
    )

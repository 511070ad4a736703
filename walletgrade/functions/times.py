"""Epoch conversion and UTC date helpers, all independent of the session time zone."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_HOUR = 3_600_000_000
MICROS_PER_DAY = 24 * MICROS_PER_HOUR

# Epochs above this are treated as milliseconds; in seconds they would be 30,000 years away.
MILLISECOND_THRESHOLD = 1e12
# Epochs of greater magnitude fall outside the years 1677 to 2262 and are considered invalid.
MAX_EPOCH_SECONDS = 9_223_372_036


def epoch_to_timestamp(epoch: Column, is_millis: Column) -> Column:
    """Convert an epoch to a timestamp, rounded to the microsecond, or null if out of range."""
    micros_per_unit = F.when(is_millis, 1_000).otherwise(1_000_000)
    max_epoch = F.when(is_millis, MAX_EPOCH_SECONDS * 1_000).otherwise(
        MAX_EPOCH_SECONDS
    )
    # Scale the integer part separately, because the product can exceed double precision.
    int_part = F.floor(epoch)
    micros = int_part * micros_per_unit + F.rint(
        (epoch - int_part) * micros_per_unit
    ).cast("long")
    return F.when(F.abs(epoch) <= max_epoch, F.timestamp_micros(micros))


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp) / 86_400).cast("int")
    )


def start_of(day: date) -> Column:
    """Return a timestamp literal for midnight UTC at the start of ``day``."""
    return F.expr(f"TIMESTAMP_LTZ '{day:%Y-%m-%d} 00:00:00Z'")


def within(column: str, start: date | None, end: date | None) -> Column:
    """Return a predicate for timestamps in ``[start, end)``. A ``None`` bound is open-ended."""
    condition = F.lit(True)
    if start is not None:
        condition &= F.col(column) >= start_of(start)
    if end is not None:
        condition &= F.col(column) < start_of(end)
    return condition

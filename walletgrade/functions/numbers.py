"""Numeric parsing for untrusted strings."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Matches a decimal with optional sign, exponent and surrounding spaces. A plain cast would also
# accept "1d", "0x1p3", "NaN" and "Infinity".
DECIMAL_PATTERN = r"\A *+[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)? *+\z"


def parse_number(text: Column) -> Column:
    """Parse a decimal string as a double, returning null if it is invalid or not finite."""
    number = text.try_cast("double")
    return F.when(text.rlike(DECIMAL_PATTERN) & (F.abs(number) < math.inf), number)


def sql_double(number: float) -> str:
    """Format a Python float as a SQL double expression without losing precision."""
    return f"double('{float(number)!r}')"

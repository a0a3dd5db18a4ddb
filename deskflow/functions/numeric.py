"""Null-safe ratios and exact fixed-point flooring."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def ratio(num: Column | str, den: Column | str) -> Column:
    """``num / den`` as a double; NULL when either side is NULL or the divisor is 0.

    ``try_divide`` keeps the job alive under ANSI mode, where a plain division by zero raises.
    """
    n = F.col(num) if isinstance(num, str) else num
    d = F.col(den) if isinstance(den, str) else den
    return F.try_divide(n.cast("double"), d.cast("double"))


def floor_micros(value: Column | str) -> Column:
    """``floor(value * 1,000,000)`` computed in decimal arithmetic, NULL counted as 0.

    Flooring a double would turn 1.005 into 1004999; decimals keep it at 1005000.
    """
    v = F.col(value) if isinstance(value, str) else value
    scaled = F.coalesce(v.cast("decimal(38,7)"), F.lit(0).cast("decimal(38,7)")) * F.lit(1000000)
    return F.floor(scaled).cast("decimal(38,0)")


def micros_to_double(value: Column | str) -> Column:
    """Divide a sum of floored micro-units back to a double."""
    v = F.col(value) if isinstance(value, str) else value
    return v.cast("double") / F.lit(1000000.0)

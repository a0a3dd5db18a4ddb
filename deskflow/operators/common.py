"""Dimension lookups shared by the fact operators."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def located(fact: DataFrame, locations: DataFrame, exclude: Sequence[str] = ()) -> DataFrame:
    """Attach each fact row's region. Rows at unknown or NULL locations drop, and so do rows
    whose region is NULL or listed in ``exclude`` (exact text).

    The location dimension is small; Spark broadcasts it when its size is under the
    broadcast threshold and falls back to a shuffle join otherwise.
    """
    loc = locations.select("location_uuid", "region").where(F.col("region").isNotNull())
    if exclude:
        loc = loc.where(~F.col("region").isin(list(exclude)))
    return fact.join(loc, "location_uuid", "inner")


def bom_rows(occ_cap: DataFrame) -> DataFrame:
    """Beginning-of-month rows of the live occupancy table."""
    return occ_cap.where(F.col("bom_or_eom") == F.lit("bom"))

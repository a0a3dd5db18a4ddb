"""Month close: the desk balance of each region, and live months frozen into the snapshots."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deskflow.functions.dates import month_start
from deskflow.operators.common import bom_rows


def occupancy_rollforward(occ_cap: DataFrame, transactions: DataFrame, locations: DataFrame) -> DataFrame:
    """Opening desks plus the month's transactions against closing desks, per month and region.

    ``transactions`` holds each transaction once. Rows without a known region form their own group,
    so every column adds up to the total of its table.
    """
    live = occ_cap.where(F.col("bom_or_eom").isin("bom", "eom"))
    at = {k: F.when(F.col("bom_or_eom") == k, F.col("desk_occ")) for k in ("bom", "eom")}
    per_location = ["month", "location_uuid"]
    held = live.groupBy(month_start("month").alias("month"), "location_uuid").agg(F.sum(at["bom"]).alias("opening"), F.sum(at["eom"]).alias("closing"))
    changed = transactions.groupBy(month_start("date_reserved_local").alias("month"), "location_uuid").agg(F.sum("desks_changed").alias("net"))
    rows = held.unionByName(changed, allowMissingColumns=True).select(*per_location, "opening", "net", "closing")
    sums = rows.join(locations.select("location_uuid", "region"), "location_uuid", "left").groupBy("month", "region").agg(
        *[F.coalesce(F.sum(c), F.lit(0)).alias(f"{c}_desks") for c in ("opening", "net", "closing")])
    expected = F.col("opening_desks") + F.col("net_desks")
    return sums.select("month", "region", "opening_desks", "net_desks", expected.alias("expected_desks"), "closing_desks",
                       (F.col("closing_desks") - expected).alias("unexplained_desks"))


def live_after(occ_cap: DataFrame, last: date | None) -> DataFrame:
    """Beginning-of-month rows of the months after ``last``, or of all months."""
    rows = bom_rows(occ_cap).withColumn("month", month_start("month"))
    if last is None:
        return rows
    return rows.where(F.col("month") > F.lit(last.isoformat()).cast("date"))


def frozen_capacity(live: DataFrame) -> DataFrame:
    """Capacity snapshot rows of live months."""
    return live.groupBy("month", "location_uuid", "reservable_uuid").agg(F.coalesce(F.sum("capacity"), F.lit(0)).alias("capacity"))


def frozen_occupancy(live: DataFrame, accounts: DataFrame) -> DataFrame:
    """Occupancy snapshot rows of live months: those with desks, with the account's organization."""
    keys = ["month", "location_uuid", "reservable_uuid", "account_uuid"]
    held = live.groupBy(*keys).agg(F.sum("desk_occ").alias("real_capacity")).where("real_capacity <> 0")
    return held.join(accounts.select("account_uuid", "organization_uuid"), "account_uuid", "left").select(*keys, "organization_uuid", "real_capacity")

"""Capacity and occupancy per month and region: frozen snapshots, live occupancy and the
monthly spine that prefers snapshots, plus occupancy targets."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deskflow.functions.dates import month_start, months_before, utc_day
from deskflow.functions.numeric import ratio
from deskflow.operators.common import bom_rows, located
from deskflow.operators.retention import account_desks

# Column order of the occupancy spine.
SPINE_COLUMNS = (
    "month", "series_month", "region", "desk_cap_bom", "desk_occ_bom", "desk_occ_perc_bom",
    "res_occ_perc_bom", "nonhd_cap_bom", "nonhd_occ_bom", "nonhd_desk_occ_perc_bom",
    "accounts_count", "orgs_count",
)


def snapshot_capacity(snapshot_desks: DataFrame, locations: DataFrame,
                      exclude: Sequence[str]) -> DataFrame:
    """Desks and distinct reservables per stored snapshot month and region."""
    return (
        located(snapshot_desks, locations, exclude)
        .groupBy("month", "region")
        .agg(
            F.sum("capacity").alias("desk_cap_bom"),
            F.count_distinct("reservable_uuid").alias("res_cap_bom"),
        )
    )


def snapshot_occupancy(snapshot_occupied: DataFrame, locations: DataFrame,
                       exclude: Sequence[str]) -> DataFrame:
    """Occupied desks and distinct reservables, accounts and organizations per stored
    snapshot month and region."""
    return (
        located(snapshot_occupied, locations, exclude)
        .groupBy("month", "region")
        .agg(
            F.sum("real_capacity").alias("desk_occ_bom"),
            F.count_distinct("reservable_uuid").alias("res_occ_bom"),
            F.count_distinct("account_uuid").alias("accounts_count"),
            F.count_distinct("organization_uuid").alias("orgs_count"),
        )
    )


def snapshot_utilization(capacity: DataFrame, occupancy: DataFrame, as_of: datetime) -> DataFrame:
    """Snapshot capacity rows with their occupancy, ratios and month index. Snapshots hold no
    non-hot-desk split, so those measures are 0."""
    day = utc_day(as_of)
    zero = F.lit(0.0)
    return capacity.join(occupancy, ["month", "region"], "left").select(
        "month",
        months_before(day, "month").alias("series_month"),
        "region",
        "desk_cap_bom",
        "desk_occ_bom",
        ratio("desk_occ_bom", "desk_cap_bom").alias("desk_occ_perc_bom"),
        ratio("res_occ_bom", "res_cap_bom").alias("res_occ_perc_bom"),
        zero.alias("nonhd_cap_bom"),
        zero.alias("nonhd_occ_bom"),
        zero.alias("nonhd_desk_occ_perc_bom"),
        "accounts_count",
        "orgs_count",
    )


def live_utilization(occ_cap: DataFrame, locations: DataFrame, accounts: DataFrame,
                     exclude: Sequence[str], as_of: datetime,
                     covered_months: DataFrame | None = None,
                     account_occ: DataFrame | None = None) -> DataFrame:
    """Spine measures from beginning-of-month live rows, with real non-hot-desk values.

    ``covered_months`` (one date column) removes months before aggregating, with SQL
    ``NOT IN`` semantics: a NULL among them removes every row. Account and organization
    counts come from ``account_occ`` (``retention.account_occupancy`` of the same rows),
    computed here when not given.
    """
    rows = bom_rows(occ_cap).withColumn("month", month_start("month"))
    if covered_months is not None:
        rows = rows.where(~F.col("month").isin(covered_months))
    rows = located(rows, locations, exclude)
    measures = rows.groupBy("month", "region").agg(
        F.sum("capacity").alias("desk_cap_bom"),
        F.sum("desk_occ").alias("desk_occ_bom"),
        F.sum("non_hotdesk_capacity").cast("double").alias("nonhd_cap_bom"),
        F.sum("non_hotdesk_occ").cast("double").alias("nonhd_occ_bom"),
        F.count_distinct(F.when(F.col("desk_occ") > 0, F.col("reservable_uuid"))).alias("_occ_res"),
        F.count_distinct("reservable_uuid").alias("_all_res"),
    )
    # Accounts and organizations are counted from one row per (month, region, account), so
    # the account lookup never sees fact rows: a dominant account or the NULL-account share
    # is one row per month and region by the time it is joined.
    if account_occ is None:
        account_occ = account_desks(occ_cap, locations, exclude)
    per_account = account_occ.where(F.col("account_uuid").isNotNull()).select(
        month_start("month").alias("month"), "region", "account_uuid")
    if covered_months is not None:
        per_account = per_account.where(~F.col("month").isin(covered_months))
    per_account = per_account.distinct()
    orgs = accounts.select("account_uuid", "organization_uuid")
    counts = (
        per_account.join(orgs, "account_uuid", "left")
        .groupBy("month", "region")
        .agg(F.count_distinct("account_uuid").alias("accounts_count"),
             F.count_distinct("organization_uuid").alias("orgs_count"))
    )
    zero = F.lit(0).cast("bigint")
    grouped = measures.join(counts, ["month", "region"], "left").select(
        *measures.columns,
        F.coalesce("accounts_count", zero).alias("accounts_count"),
        F.coalesce("orgs_count", zero).alias("orgs_count"),
    )
    return grouped.select(
        "month",
        months_before(utc_day(as_of), "month").alias("series_month"),
        "region",
        "desk_cap_bom",
        "desk_occ_bom",
        ratio("desk_occ_bom", "desk_cap_bom").alias("desk_occ_perc_bom"),
        ratio("_occ_res", "_all_res").alias("res_occ_perc_bom"),
        "nonhd_cap_bom",
        "nonhd_occ_bom",
        ratio("nonhd_occ_bom", "nonhd_cap_bom").alias("nonhd_desk_occ_perc_bom"),
        "accounts_count",
        "orgs_count",
    )


def prefer_snapshot(snapshot: DataFrame, live_uncovered: DataFrame) -> DataFrame:
    """The monthly spine: snapshot rows plus live rows of months no snapshot covers, with
    fully identical rows kept once. ``live_uncovered`` is ``live_utilization`` with the
    snapshot's months removed."""
    cols = list(SPINE_COLUMNS)
    return snapshot.select(*cols).unionByName(live_uncovered.select(*cols)).distinct()


def covered_months(snapshot_desks: DataFrame) -> DataFrame:
    """Months a capacity snapshot exists for, over all its rows before any filter.

    The set is broadcast for the NULL-aware ``NOT IN``, so it is made distinct first: its
    size is bounded by the calendar, not by the snapshot's row count. A NULL month stays in
    the set and, by ``NOT IN`` semantics, removes every live row.
    """
    return snapshot_desks.select("month").distinct()


def occupancy_spine(snapshot_desks: DataFrame, snapshot_occupied: DataFrame, occ_cap: DataFrame,
                    locations: DataFrame, accounts: DataFrame, exclude: Sequence[str],
                    as_of: datetime, account_occ: DataFrame | None = None) -> DataFrame:
    """Snapshot utilization where snapshots exist, live utilization elsewhere."""
    snap = snapshot_utilization(
        snapshot_capacity(snapshot_desks, locations, exclude),
        snapshot_occupancy(snapshot_occupied, locations, exclude),
        as_of,
    )
    live = live_utilization(occ_cap, locations, accounts, exclude, as_of,
                            covered_months=covered_months(snapshot_desks), account_occ=account_occ)
    return prefer_snapshot(snap, live)


def target_attainment(spine: DataFrame, targets: DataFrame) -> DataFrame:
    """Spine rows with the region's occupancy target and occupied desks over that target."""
    t = targets.select(
        F.col("month_start_date").alias("month"),
        F.col("region_name").alias("region"),
        F.col("members_target_amt").alias("occ_target"),
    ).distinct()
    return spine.join(t, ["month", "region"], "left").select(
        *SPINE_COLUMNS[:10],
        "accounts_count",
        "orgs_count",
        "occ_target",
        ratio("desk_occ_bom", "occ_target").alias("occ_perc_to_target"),
    )

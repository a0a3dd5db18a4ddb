"""Churn and forward-looking net desk retention per month and region."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deskflow.functions.dates import month_start
from deskflow.functions.numeric import ratio
from deskflow.operators.common import bom_rows, located


def churn_rate(churn_events: DataFrame, account_occ: DataFrame, locations: DataFrame,
               exclude: Sequence[str], target: int) -> DataFrame:
    """Churned desks per month and region over live beginning-of-month occupied desks.

    The occupied desks are summed from ``account_occupancy`` rows, which the report already
    computes for retention, so the live table is not aggregated again; pairs meet only
    where both sides exist, so the region exclusion of those rows changes nothing. The
    target columns are fixed placeholders.
    """
    churned = (
        located(churn_events, locations, exclude)
        .groupBy(month_start("month").alias("month"), "region")
        .agg(F.sum("real_capacity").alias("desk_churn"))
    )
    occupied = (
        account_occ.groupBy(month_start("month").alias("month"), "region")
        .agg(F.sum("desk_occ").alias("_desk_occ_bom"))
    )
    return churned.join(occupied, ["month", "region"], "inner").select(
        "month",
        "region",
        "desk_churn",
        ratio("desk_churn", "_desk_occ_bom").alias("churn_perc"),
        F.lit(target).cast("bigint").alias("churn_target"),
        F.lit(0.0).alias("churn_perc_to_target"),
    )


def account_desks(occ_cap: DataFrame, locations: DataFrame, exclude: Sequence[str]) -> DataFrame:
    """Occupied desks per stored month, account and region: the shared base of retention,
    the churn denominator and the live account counts. Built from one frame, identical
    uses of it share one shuffle."""
    return (
        located(bom_rows(occ_cap), locations, exclude)
        .groupBy("month", "account_uuid", "region")
        .agg(F.sum("desk_occ").alias("desk_occ"))
    )


def account_occupancy(occ_cap: DataFrame, locations: DataFrame,
                      exclude: Sequence[str]) -> DataFrame:
    """Occupied and non-hot-desk occupied desks per stored month, account and region."""
    return (
        located(bom_rows(occ_cap), locations, exclude)
        .groupBy("month", "account_uuid", "region")
        .agg(
            F.sum("desk_occ").alias("desk_occ"),
            F.sum("non_hotdesk_occ").alias("nonhd_desk_occ"),
        )
    )


def forward_retention(holdings: DataFrame, holder: str) -> DataFrame:
    """Share of each month's desks whose holder holds desks in the same region next month.

    ``holdings`` has one row per (month, holder, region) with ``desk_occ``. Each row is matched
    with the row one calendar month after its date, whatever dates lie between; a NULL holder
    matches nothing. Both sides are aggregated rows, never facts. The result is NULL when nothing
    matched or the month holds no desks.
    """
    held = holdings.select("month", "region", "desk_occ", holder, F.add_months("month", 1).alias("_next"))
    after = holdings.select(F.col("month").alias("_next"), holder, "region", F.col("desk_occ").alias("_next_desk_occ"))
    return (
        held.join(after, ["_next", holder, "region"], "left")
        .groupBy("month", "region")
        .agg(F.sum("_next_desk_occ").alias("_kept"), F.sum("desk_occ").alias("_held"))
        .select("month", "region", ratio("_kept", "_held").alias("retention_perc"))
    )


def net_retention(account_occ: DataFrame) -> DataFrame:
    """Forward-looking net desk retention at account grain."""
    return forward_retention(account_occ.select("month", "account_uuid", "region", "desk_occ"),
                             "account_uuid")


def organization_holdings(occ_cap: DataFrame, locations: DataFrame, accounts: DataFrame,
                          exclude: Sequence[str]) -> DataFrame:
    """Beginning-of-month desks per stored month, organization and region. Desks are summed
    per account first, so the organization lookup joins one row per account, month and
    region rather than every fact row."""
    orgs = accounts.select("account_uuid", "organization_uuid")
    return (
        account_occupancy(occ_cap, locations, exclude)
        .join(orgs, "account_uuid", "left")
        .groupBy("month", "organization_uuid", "region")
        .agg(F.sum("desk_occ").alias("desk_occ"))
    )


def retention_by_organization(occ_cap: DataFrame, locations: DataFrame, accounts: DataFrame,
                              exclude: Sequence[str]) -> DataFrame:
    """Net desk retention at organization grain, so moves between sister accounts count as
    kept."""
    return forward_retention(organization_holdings(occ_cap, locations, accounts, exclude),
                             "organization_uuid")

"""Maintenance of the transaction feed: one current version per transaction, late
arrivals, and restatements of reported sales."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from deskflow.functions.dates import month_start
from deskflow.operators.sales import MOVE_IN, sales_rows


def latest_versions(transactions: DataFrame, key: str = "transaction_id", order: str = "recorded_at") -> DataFrame:
    """One row per key: the version with the greatest ``order`` value, columns unchanged.

    A first-row filter over a ranking window lets Spark keep only the latest row per key
    inside each task before the shuffle, so repeated deliveries of one hot key never travel
    together; equal (key, order) rows are identical copies, so any of them may win.
    """
    w = Window.partitionBy(key).orderBy(F.col(order).desc())
    return transactions.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def late_transactions(transactions: DataFrame) -> DataFrame:
    """Per event month: rows recorded in a later calendar month than they happened, their
    net desks and the longest delay in whole days."""
    ev, rec = month_start("date_reserved_local"), month_start("recorded_at")
    delay = F.timestamp_diff("DAY", F.col("date_reserved_local"), F.col("recorded_at"))
    return (
        transactions.where(rec > ev)
        .groupBy(ev.alias("month"))
        .agg(
            F.count(F.lit(1)).alias("late_rows"),
            F.sum("desks_changed").alias("late_net_desks"),
            F.max(delay).cast("int").alias("max_delay_days"),
        )
    )


def sales_restatement(transactions: DataFrame, locations: DataFrame, cutoff: datetime,
                      include_jv: bool = False) -> DataFrame:
    """Region-months whose desk sales differ between the rows recorded before ``cutoff``
    and all rows.

    Both versions come from one pass: each account group sums its measures twice, once
    over early rows only, and clamps each net transfer on its own.
    """
    early = F.col("recorded_at") < F.lit(cutoff.isoformat(sep=" ")).cast("timestamp_ntz")
    moved_in = F.col("action_type") == F.lit(MOVE_IN)
    transfer = F.col("transfer_type").isNotNull()
    d = F.col("desks_changed")

    def clamp(c):
        return F.when(c > 0, c).otherwise(F.lit(0))

    acct = (
        sales_rows(transactions, locations, include_jv)
        .withColumn("month", month_start("date_reserved_local"))
        .groupBy("month", "account_uuid", "account_name", "region")
        .agg(
            F.sum(F.when(early & moved_in, d)).alias("_new_b"),
            F.sum(F.when(moved_in, d).otherwise(0)).alias("_new_a"),
            F.sum(F.when(early & transfer, d)).alias("_net_b"),
            F.sum(F.when(transfer, d).otherwise(0)).alias("_net_a"),
        )
    )
    out = acct.groupBy("region", "month").agg(
        F.coalesce(F.sum("_new_b"), F.lit(0)).cast("bigint").alias("new_sales_before"),
        F.sum("_new_a").cast("bigint").alias("new_sales_after"),
        F.sum(clamp(F.coalesce("_net_b", F.lit(0)))).cast("bigint").alias("upgrades_before"),
        F.sum(clamp(F.col("_net_a"))).cast("bigint").alias("upgrades_after"),
    )
    return out.where(
        (F.col("new_sales_before") != F.col("new_sales_after")) | (F.col("upgrades_before") != F.col("upgrades_after"))
    )

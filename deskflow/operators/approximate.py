"""Approximate summaries for dashboards over the full history."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deskflow.functions.dates import month_start
from deskflow.operators.common import bom_rows, located


def approx_distinct_accounts(occ_cap: DataFrame, locations: DataFrame, exclude: Sequence[str],
                             rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct occupying accounts per month and region; ``rsd``
    is the relative standard deviation of the estimate."""
    return (
        located(bom_rows(occ_cap), locations, exclude)
        .groupBy(month_start("month").alias("month"), "region")
        .agg(F.approx_count_distinct("account_uuid", rsd).cast("double").alias("approx_accounts"))
    )


def heavy_accounts(transactions: DataFrame, share: float = 0.01) -> DataFrame:
    """Accounts holding at least ``share`` of all transaction rows, with their row counts.

    Per-account counts combine map-side, so a hot account costs one partial count per task;
    the counts are exact, which is within any error bound asked of an estimate.
    """
    total = transactions.select(F.count(F.lit(1))).scalar()
    return (
        transactions.groupBy("account_uuid")
        .agg(F.count(F.lit(1)).alias("_rows"))
        .where(F.col("_rows") >= total * F.lit(share))
        .select("account_uuid", F.col("_rows").cast("double").alias("approx_rows"))
    )

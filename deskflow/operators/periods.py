"""Distinct accounts over any span of months, from one small stored summary per month and region."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from deskflow.functions.dates import month_start
from deskflow.operators.common import bom_rows, located

# Two to this power registers: about 0.6 % standard error and 32 KB at most for each summary.
SKETCH_SIZE = 15


def account_summaries(occ_cap: DataFrame, locations: DataFrame, exclude: Sequence[str], size: int = SKETCH_SIZE) -> DataFrame:
    """A mergeable sketch of the accounts of each month and region; no account gives an empty one."""
    return located(bom_rows(occ_cap), locations, exclude).groupBy(month_start("month").alias("month"), "region").agg(
        F.hll_sketch_agg("account_uuid", size).alias("accounts"))


def period_account_counts(summaries: DataFrame, all_label: str = "(All)") -> DataFrame:
    """Estimated distinct accounts of every period between two months of ``summaries``, per region and
    for all regions together. A region is listed for the periods in which it has a month.

    Each period is the one before it and one more month, so its sketch comes from a running union.
    """
    regions = summaries.unionByName(summaries.groupBy("month").agg(F.hll_union_agg("accounts").alias("accounts")).withColumn("region", F.lit(all_label)))
    months = summaries.select(F.collect_set("month")).scalar()
    grid = regions.select("region").distinct().withColumn("months", months).select("*", F.explode("months").alias("month"))
    periods = grid.join(regions, ["month", "region"], "left").withColumn("first_month", F.explode(F.filter("months", lambda m: m <= F.col("month"))))
    so_far = Window.partitionBy("region", "first_month").orderBy("month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    merged = periods.select("first_month", F.col("month").alias("last_month"), "region", F.count("accounts").over(so_far).alias("n"), F.hll_union_agg("accounts").over(so_far).alias("merged"))
    return merged.where("n > 0").select("first_month", "last_month", "region", F.hll_sketch_estimate("merged").cast("double").alias("approx_accounts"))

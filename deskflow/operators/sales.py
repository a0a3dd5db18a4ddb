"""Desk sales from the transaction feed and sales goals counted once per goal id."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from deskflow.functions.dates import month_start
from deskflow.functions.numeric import floor_micros, micros_to_double

MOVE_IN = "Move In"


def sales_rows(transactions: DataFrame, locations: DataFrame, include_jv: bool) -> DataFrame:
    """Transactions with their location's region. Without ``include_jv`` only rows at
    locations flagged as not joint ventures remain: JV locations, NULL flags and unknown or
    NULL locations drop."""
    loc = locations.select("location_uuid", "region", "is_joint_venture")
    if include_jv:
        return transactions.join(loc, "location_uuid", "left")
    return transactions.join(loc.where(~F.col("is_joint_venture")), "location_uuid", "inner")


def _sales_measures(rows: DataFrame, keys: Sequence[str | Column]) -> DataFrame:
    net_transfer = F.sum(
        F.when(F.col("transfer_type").isNotNull(), F.col("desks_changed")).otherwise(F.lit(0))
    )
    return (
        rows.groupBy(*keys)
        .agg(
            net_transfer.alias("_net_transfer"),
            F.sum(
                F.when(F.col("action_type") == F.lit(MOVE_IN), F.col("desks_changed")).otherwise(F.lit(0))
            ).alias("new_sales"),
        )
        .withColumn(
            "upgrades",
            F.when(F.col("_net_transfer") > 0, F.col("_net_transfer")).otherwise(F.lit(0)).cast("bigint"),
        )
        .drop("_net_transfer")
    )


def account_sales(transactions: DataFrame, locations: DataFrame, by_region: bool,
                  include_jv: bool = False, extra_keys: Sequence[str] = (), with_id: bool = False) -> DataFrame:
    """Move-in desks and clamped net transfer desks per month, account and account name,
    and per region when ``by_region``.

    Net transfers are clamped at zero per group, so a transfer out of one region never
    reduces another region's upgrades; company-wide there is no region key and moves
    between regions cancel. Hot accounts are safe: the aggregation combines map-side.
    """
    rows = sales_rows(transactions, locations, include_jv).withColumn(
        "month", month_start("date_reserved_local")
    )
    keys = ["month", "account_uuid", "account_name", *extra_keys] + (["region"] if by_region else [])
    out = _sales_measures(rows, keys).select(*keys, "upgrades", "new_sales")
    return with_dense_id(out, "month", keys[1:]) if with_id else out


def with_dense_id(df: DataFrame, part: str, order: Sequence[str], name: str = "id") -> DataFrame:
    """Add ids 1..n, dense and deterministic: rows are numbered within each ``part`` value by
    ``order`` and shifted by the number of rows of earlier ``part`` values. The numbering
    window is partitioned by ``part``; only the per-``part`` counts (one row per month) pass
    through a single ordered window."""
    within = Window.partitionBy(part).orderBy(*[F.col(c).asc_nulls_first() for c in order])
    counts = df.groupBy(part).agg(F.count(F.lit(1)).alias("_n"))
    running = Window.orderBy(F.col(part).asc_nulls_first()).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(part, F.coalesce(F.sum("_n").over(running), F.lit(0)).alias("_offset"))
    return (
        df.withColumn("_rn", F.row_number().over(within))
        .join(offsets, df[part].eqNullSafe(offsets[part]), "left")
        .drop(offsets[part])
        .withColumn(name, (F.col("_offset") + F.col("_rn")).cast("bigint"))
        .drop("_rn", "_offset")
    )


def in_month_window(ts_col: str, lo: date, hi: date) -> Column:
    """``lo <= ts < hi`` on a zone-less timestamp with first-of-month bounds; a plain range
    on the stored column, so it reaches the Parquet scan."""
    c = F.col(ts_col)
    return (c >= F.lit(lo.isoformat()).cast("timestamp_ntz")) & (
        c < F.lit(hi.isoformat()).cast("timestamp_ntz")
    )


def sum_once(df: DataFrame, keys: Sequence[str], id_col: str, value_col: str,
             out: str = "goal_micros") -> DataFrame:
    """Fan-out-safe sum: each id's value counts once per group however often a join repeated
    it. Values are floored to six decimals exactly and returned as a decimal number of
    millionths; NULL values count 0 and NULL ids add nothing. Every group of ``df`` keeps a
    row.
    """
    return (
        df.select(*keys, id_col, floor_micros(value_col).alias("_micros"))
        .distinct()
        .groupBy(*keys)
        .agg(
            F.coalesce(
                F.sum(F.when(F.col(id_col).isNotNull(), F.col("_micros"))),
                F.lit(0).cast("decimal(38,0)"),
            ).alias(out)
        )
    )


def goal_sum_once(goals: DataFrame) -> DataFrame:
    """Monthly goal per grouping and selection, each goal id once, floored to six decimals."""
    keys = ["select_grouping", "user_selection", "month"]
    return sum_once(goals, keys, "id", "goal").select(
        *keys, micros_to_double("goal_micros").alias("sales_goal")
    )


def _region_totals(account_rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    return account_rows.groupBy(*keys).agg(
        F.sum("new_sales").alias("new_sales"), F.sum("upgrades").alias("upgrades")
    )


def regional_sales(account_sales_by_region: DataFrame, goals: DataFrame) -> DataFrame:
    """New, upgraded and total desks and the regional goal per region and month.

    Sales and goals are each reduced to one row per (region, month) before they meet, so
    neither side can multiply the other. Sales without a goal show goal 0; all other
    goals, company-wide ones included, fall into a single row with region and month NULL, as a
    full outer match grouped by the sales keys would give.
    """
    sales = _region_totals(account_sales_by_region, ["region", "month"])
    all_goals = sum_once(goals, ["select_grouping", "user_selection", "month"], "id", "goal")
    joined = sales.join(
        all_goals,
        (all_goals["select_grouping"] == F.lit("Region")) & (sales["region"] == all_goals["user_selection"])
        & (sales["month"] == all_goals["month"]),
        "full",
    )
    # Goal rows without sales have NULL sales keys, so they fall into one (NULL, NULL) group.
    zero = F.lit(0).cast("bigint")
    out = joined.groupBy(sales["region"], sales["month"]).agg(
        F.coalesce(F.sum(sales["new_sales"]), zero).alias("new_sales"),
        F.coalesce(F.sum(sales["upgrades"]), zero).alias("upgrades"),
        F.coalesce(F.sum("goal_micros"), F.lit(0).cast("decimal(38,0)")).alias("goal_micros"),
    )
    return out.select(
        "region", "month", "new_sales", "upgrades",
        (F.col("new_sales") + F.col("upgrades")).alias("total_desk_sales"),
        micros_to_double("goal_micros").alias("sales_goal"),
    )


def global_sales(account_sales_global: DataFrame, goals: DataFrame, label: str,
                 window: tuple[date, date] | None = None) -> DataFrame:
    """Company-wide desks sold and the global goal per month, optionally limited to a
    half-open month window. Goals of months without sales drop."""
    sales = account_sales_global
    if window is not None:
        lo, hi = window
        sales = sales.where((F.col("month") >= F.lit(lo)) & (F.col("month") < F.lit(hi)))
    totals = _region_totals(sales, ["month"])
    global_goals = sum_once(
        goals.where(
            (F.col("select_grouping") == F.lit("Global")) & (F.col("user_selection") == F.lit("Global"))
        ),
        ["month"], "id", "goal",
    )
    return totals.join(global_goals, "month", "left").select(
        F.lit(label).alias("region"),
        F.col("month").alias("report_month"),
        "new_sales",
        "upgrades",
        (F.col("new_sales") + F.col("upgrades")).alias("total_desk_sales"),
        micros_to_double(F.coalesce("goal_micros", F.lit(0).cast("decimal(38,0)"))).alias("sales_goal"),
    )

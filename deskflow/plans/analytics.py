"""Drill-down, trend and cohort queries around the growth report."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deskflow.config import ReportConfig
from deskflow.functions.dates import month_start, trailing_window
from deskflow.functions.numeric import ratio
from deskflow.operators import analytics, approximate, occupancy, retention, sales
from deskflow.operators.common import bom_rows
from deskflow.sources.tables import Tables


def _cfg(config: ReportConfig | None) -> ReportConfig:
    return config or ReportConfig()


def location_utilization(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Beginning-of-month capacity and occupancy per month and location."""
    t = Tables(spark, tables_dir)
    return analytics.location_utilization(t.occ_cap, t.locations)


def region_occupancy_trend(spark: SparkSession, tables_dir: str, config: ReportConfig | None = None) -> DataFrame:
    """Month-over-month change of occupied desks per region."""
    c, t = _cfg(config), Tables(spark, tables_dir)
    live = occupancy.live_utilization(t.occ_cap, t.locations, t.accounts, c.exclude, c.as_of)
    return analytics.month_over_month(live, ["region"], "desk_occ_bom")


def _region_month_totals(spark: SparkSession, tables_dir: str, c: ReportConfig) -> DataFrame:
    t = Tables(spark, tables_dir)
    rows = sales.account_sales(t.desk_transactions, t.locations, by_region=True, include_jv=c.include_jv)
    return (
        rows.where(F.col("region").isNotNull())
        .groupBy("region", "month")
        .agg((F.sum("new_sales") + F.sum("upgrades")).alias("total_desk_sales"))
    )


def trailing_sales_by_region(spark: SparkSession, tables_dir: str, config: ReportConfig | None = None) -> DataFrame:
    """Rolling twelve-month desk sales per region and month."""
    c = _cfg(config)
    return analytics.trailing_sum(_region_month_totals(spark, tables_dir, c), ["region"], "total_desk_sales",
                                  c.sales_months, "trailing_12m_sales")


def sales_goal_attainment_ytd(spark: SparkSession, tables_dir: str, config: ReportConfig | None = None) -> DataFrame:
    """Year-to-date desk sales against year-to-date goals per region and month."""
    c, t = _cfg(config), Tables(spark, tables_dir)
    rows = sales.account_sales(t.desk_transactions, t.locations, by_region=True, include_jv=c.include_jv)
    regional = sales.regional_sales(rows, t.sales_goals).where(
        F.col("region").isNotNull() & F.col("month").isNotNull())
    ytd = analytics.year_to_date(regional, ["region"], {"total_desk_sales": "ytd_sales", "sales_goal": "ytd_goal"})
    return ytd.select("region", "month", "ytd_sales", "ytd_goal",
                      ratio("ytd_sales", "ytd_goal").alias("ytd_perc_to_goal"))


def top_accounts_by_region(spark: SparkSession, tables_dir: str, config: ReportConfig | None = None) -> DataFrame:
    """The ten accounts occupying the most desks per month and region."""
    c, t = _cfg(config), Tables(spark, tables_dir)
    occ = retention.account_occupancy(t.occ_cap, t.locations, c.exclude).where(
        F.col("account_uuid").isNotNull() & (F.col("desk_occ") > 0))
    top = analytics.top_per_group(occ, ["month", "region"], [F.desc("desk_occ"), F.asc("account_uuid")], 10)
    return top.select("month", "region", F.col("rank").cast("int"), "account_uuid", "desk_occ")


def account_tenure(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First and last occupied month and active months per account."""
    return analytics.account_tenure(analytics.active_months(Tables(spark, tables_dir).occ_cap))


def account_occupancy_streaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Maximal runs of consecutive occupied months per account."""
    return analytics.account_streaks(analytics.active_months(Tables(spark, tables_dir).occ_cap))


def account_retention_cohorts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of each starting-month cohort still occupying desks up to a year later."""
    occ = Tables(spark, tables_dir).occ_cap
    last = bom_rows(occ).select(month_start("month").alias("month"))
    return analytics.retention_cohorts(analytics.active_months(occ), last)


def organization_occupancy(spark: SparkSession, tables_dir: str, config: ReportConfig | None = None) -> DataFrame:
    """Occupied desks and active accounts per month and organization."""
    c, t = _cfg(config), Tables(spark, tables_dir)
    return analytics.organization_occupancy(t.occ_cap, t.locations, t.accounts, c.exclude)


def hot_desk_share(spark: SparkSession, tables_dir: str, config: ReportConfig | None = None) -> DataFrame:
    """Hot-desk capacity, occupancy and share of capacity per month and region."""
    c, t = _cfg(config), Tables(spark, tables_dir)
    return analytics.hot_desk_share(t.occ_cap, t.locations, c.exclude)


def net_desk_change(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Desks moved in, out, transferred and net per month and region."""
    t = Tables(spark, tables_dir)
    return analytics.net_desk_change(t.desk_transactions, t.locations)


def vacancy_by_location(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Vacant desks and reservables per location in the latest month."""
    t = Tables(spark, tables_dir)
    return analytics.vacancy_by_location(t.occ_cap, t.locations)


def sales_by_location(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly desk sales per location."""
    t = Tables(spark, tables_dir)
    rows = sales.account_sales(t.desk_transactions, t.locations, by_region=False, extra_keys=["location_uuid"])
    return analytics.sales_by_location(rows, t.locations)


def account_sales_rank(spark: SparkSession, tables_dir: str, config: ReportConfig | None = None) -> DataFrame:
    """The hundred accounts with the most new desk sales in the trailing sales window."""
    c, t = _cfg(config), Tables(spark, tables_dir)
    window = trailing_window(c.as_of, c.sales_months, c.sales_tz)
    tx = t.desk_transactions.where(sales.in_month_window("date_reserved_local", *window))
    rows = sales.account_sales(tx, t.locations, by_region=False, include_jv=c.include_jv)
    return analytics.account_sales_rank(rows, window, 100)


def approx_distinct_accounts(spark: SparkSession, tables_dir: str, config: ReportConfig | None = None) -> DataFrame:
    """Estimated distinct occupying accounts per month and region."""
    c, t = _cfg(config), Tables(spark, tables_dir)
    return approximate.approx_distinct_accounts(t.occ_cap, t.locations, c.exclude)


def approx_top_accounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accounts holding at least one percent of the transaction feed."""
    return approximate.heavy_accounts(Tables(spark, tables_dir).desk_transactions)


def retention_decomposition(spark: SparkSession, tables_dir: str, config: ReportConfig | None = None) -> DataFrame:
    """Kept, expanded, contracted, lost and new desks from each month to the next, per region."""
    c, t = _cfg(config), Tables(spark, tables_dir)
    return analytics.retention_decomposition(retention.account_occupancy(t.occ_cap, t.locations, c.exclude))


def location_churn(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Churned desks over live occupancy per month and location."""
    t = Tables(spark, tables_dir)
    return analytics.location_churn(t.churn_events, t.occ_cap, t.locations)


def organization_sales(spark: SparkSession, tables_dir: str, config: ReportConfig | None = None) -> DataFrame:
    """Company-wide desk sales per month and organization."""
    c, t = _cfg(config), Tables(spark, tables_dir)
    rows = sales.account_sales(t.desk_transactions, t.locations, by_region=False, include_jv=c.include_jv)
    return analytics.organization_sales(rows, t.accounts)


def jv_sales_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Joint-venture and other desk sales and the joint-venture share per month and region."""
    t = Tables(spark, tables_dir)
    rows = sales.account_sales(t.desk_transactions, t.locations, by_region=True, include_jv=True,
                               extra_keys=["is_joint_venture"])
    return analytics.jv_sales_share(rows)

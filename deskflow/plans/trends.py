"""Queries on how accounts stay and move, how locations fill, and what the report should expect."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deskflow.config import ReportConfig
from deskflow.functions.dates import month_ordinal, month_start
from deskflow.functions.numeric import ratio
from deskflow.operators import movement, outlook, periods, retention, sales
from deskflow.operators.common import bom_rows
from deskflow.plans import report
from deskflow.sources.sinks import default_output
from deskflow.sources.tables import Tables
from deskflow.sources.versions import VersionedTable

# Ratios of the scorecard that are compared with their season.
WATCHED = ("desk_occ_perc_bom", "res_occ_perc_bom", "occ_perc_to_target", "sales_perc_to_goal", "churn_perc", "retention_perc")


def _holdings(spark: SparkSession, tables_dir: str, config: ReportConfig | None) -> DataFrame:
    t = Tables(spark, tables_dir)
    return retention.account_desks(t.occ_cap, t.locations, (config or ReportConfig()).exclude)


def account_survival(spark: SparkSession, tables_dir: str, config: ReportConfig | None = None) -> DataFrame:
    """Share of accounts still there k months after their first month, per region and company-wide."""
    return movement.account_survival(_holdings(spark, tables_dir, config), (config or ReportConfig()).total_label)


def region_relocations(spark: SparkSession, tables_dir: str, config: ReportConfig | None = None) -> DataFrame:
    """Desks that accounts moved from one region to another, per month."""
    return movement.region_relocations(_holdings(spark, tables_dir, config))


def expected_late_sales(spark: SparkSession, tables_dir: str, config: ReportConfig | None = None) -> DataFrame:
    """Final new desk sales expected of each region and month, since some are recorded late."""
    c, t = config or ReportConfig(), Tables(spark, tables_dir)
    move_ins = sales.sales_rows(t.desk_transactions, t.locations, c.include_jv).where(F.col("action_type") == sales.MOVE_IN)
    return outlook.expected_late_sales(move_ins, date(c.as_of.year, c.as_of.month, 1))


def unusual_scorecard_months(spark: SparkSession, tables_dir: str, config: ReportConfig | None = None) -> DataFrame:
    """Scorecard ratios against the region's usual value for the season, to be checked before the
    report goes out."""
    return outlook.unusual_months(report.regional_scorecard(spark, tables_dir, config), WATCHED)


def period_account_counts(spark: SparkSession, tables_dir: str, config: ReportConfig | None = None,
                          summaries_path: str | None = None) -> DataFrame:
    """Distinct accounts over every span of months, per region and company-wide. Writes one summary
    per month and region and answers from these."""
    c, t = config or ReportConfig(), Tables(spark, tables_dir)
    stored = VersionedTable(spark, summaries_path or default_output(spark, "account_summaries", tables_dir))
    stored.publish(periods.account_summaries(t.occ_cap, t.locations, c.exclude), "monthly", inputs=[t.path("occ_cap"), t.path("locations")])
    return periods.period_account_counts(stored.read(), c.total_label)


def location_ramp_up(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Capacity and occupancy by months since opening, per opening year."""
    t = Tables(spark, tables_dir)
    per_location = bom_rows(t.occ_cap).groupBy(month_start("month").alias("month"), "location_uuid").agg(
        F.sum("capacity").alias("capacity"), F.sum("desk_occ").alias("desk_occ"))
    opened = t.locations.where("opened_month IS NOT NULL").select("location_uuid", "opened_month")
    months_open = (month_ordinal("month") - month_ordinal("opened_month")).cast("int")
    sums = per_location.join(opened, "location_uuid").groupBy(F.year("opened_month").alias("opened_year"), months_open.alias("months_open")).agg(
        F.count_distinct("location_uuid").alias("locations"), F.sum("capacity").alias("desk_cap_bom"), F.sum("desk_occ").alias("desk_occ_bom"))
    return sums.withColumn("desk_occ_perc_bom", ratio("desk_occ_bom", "desk_cap_bom"))


def region_target_history(spark: SparkSession, tables_dir: str, config: ReportConfig | None = None) -> DataFrame:
    """Every planned occupancy target with the desks reached, where the occupancy spine has them."""
    targets = Tables(spark, tables_dir).occupancy_targets.select(
        F.col("month_start_date").alias("month"), F.col("region_name").alias("region"), F.col("members_target_amt").alias("occ_target"))
    reached = report.prefer_snapshot(spark, tables_dir, config).select("month", "region", "desk_occ_bom")
    return targets.join(reached, ["month", "region"], "left").withColumn("occ_perc_to_target", ratio("desk_occ_bom", "occ_target"))

"""Data-quality and reconciliation queries over the report's inputs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from deskflow.config import ReportConfig
from deskflow.operators import occupancy, quality, sales
from deskflow.sources.sinks import default_output, replace_table
from deskflow.sources.tables import Tables


def repeated_occ_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows of the live occupancy table that occur more than once."""
    return quality.repeated_rows(Tables(spark, tables_dir).occ_cap)


def feed_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Calendar months missing inside each feed's time span."""
    t = Tables(spark, tables_dir)
    return quality.feed_gaps(quality.feed_months(
        t.snapshot_desks, t.snapshot_occupied, t.churn_events, t.occ_cap, t.desk_transactions))


def unknown_location_transactions(spark: SparkSession, tables_dir: str,
                                  out_path: str | None = None) -> DataFrame:
    """Quarantine transactions whose location is NULL or unknown: write them to a
    quarantine table (replaced on each run) and return it."""
    t = Tables(spark, tables_dir)
    path = out_path or default_output(spark, "unknown_location_transactions", tables_dir)
    rows = quality.unknown_location_transactions(t.desk_transactions, t.locations)
    replace_table(rows, path, inputs=[t.path("desk_transactions"), t.path("locations")])
    return spark.read.parquet(path)


def capacity_reconciliation(spark: SparkSession, tables_dir: str, config: ReportConfig | None = None) -> DataFrame:
    """Snapshot against live capacity per month and region where both exist."""
    c, t = config or ReportConfig(), Tables(spark, tables_dir)
    return quality.capacity_reconciliation(
        occupancy.snapshot_capacity(t.snapshot_desks, t.locations, c.exclude),
        occupancy.live_utilization(t.occ_cap, t.locations, t.accounts, c.exclude, c.as_of),
    )


def goal_coverage(spark: SparkSession, tables_dir: str, config: ReportConfig | None = None) -> DataFrame:
    """Region-months with sales but no goal, and goals with no sales."""
    c, t = config or ReportConfig(), Tables(spark, tables_dir)
    rows = sales.account_sales(t.desk_transactions, t.locations, by_region=True, include_jv=c.include_jv)
    return quality.goal_coverage(rows, t.sales_goals)


def target_coverage(spark: SparkSession, tables_dir: str, config: ReportConfig | None = None) -> DataFrame:
    """Spine region-months without a usable target, and target regions no location has."""
    c, t = config or ReportConfig(), Tables(spark, tables_dir)
    spine = occupancy.occupancy_spine(t.snapshot_desks, t.snapshot_occupied, t.occ_cap, t.locations,
                                      t.accounts, c.exclude, c.as_of)
    return quality.target_coverage(spine, t.occupancy_targets, t.locations)


def domain_collisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Domains that several accounts of the override sheet point to."""
    return quality.domain_collisions(Tables(spark, tables_dir).override_sheet)


def override_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accounts mapped to more than one organization."""
    return quality.override_conflicts(Tables(spark, tables_dir).org_overrides)


def override_edits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Recorded overrides whose sheet request has since changed domain."""
    t = Tables(spark, tables_dir)
    return quality.override_edits(t.override_sheet, t.org_overrides)


def churn_moveout_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Churn feed against move-outs of the transaction feed per month and region."""
    t = Tables(spark, tables_dir)
    return quality.churn_moveout_reconciliation(t.churn_events, t.desk_transactions, t.locations)


def account_name_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accounts with several spellings of their name in the transaction feed."""
    t = Tables(spark, tables_dir)
    return quality.account_name_variants(t.desk_transactions, t.accounts)

"""Named input tables, one Parquet dataset per table under a folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

# Columns of the inputs the jobs read. Reads select them explicitly, so a scan only carries
# what the plan uses and extra columns in a landed file do not leak into results.
COLUMNS: dict[str, tuple[str, ...]] = {
    "locations": ("location_uuid", "location_name", "region", "is_joint_venture", "opened_month"),
    "accounts": ("account_uuid", "account_name", "organization_uuid"),
    "occ_cap": (
        "month", "bom_or_eom", "location_uuid", "reservable_uuid", "account_uuid",
        "capacity", "desk_occ", "non_hotdesk_capacity", "non_hotdesk_occ",
    ),
    "snapshot_desks": ("month", "location_uuid", "reservable_uuid", "capacity"),
    "snapshot_occupied": (
        "month", "location_uuid", "reservable_uuid", "account_uuid", "organization_uuid",
        "real_capacity",
    ),
    "churn_events": ("month", "location_uuid", "reservable_uuid", "account_uuid", "real_capacity"),
    "desk_transactions": (
        "transaction_id", "date_reserved_local", "account_uuid", "account_name", "location_uuid",
        "action_type", "transfer_type", "desks_changed", "recorded_at",
    ),
    "occupancy_targets": ("month_start_date", "region_name", "members_target_amt"),
    "sales_goals": ("id", "select_grouping", "user_selection", "month", "goal"),
    "override_sheet": ("uuid", "name", "parent_domain", "decided_by"),
    "override_requests": ("request_id", "requested_at", "uuid", "name", "parent_domain", "decided_by"),
    "org_overrides": ("decided_by", "organization_uuid", "parent_domain", "company_uuid"),
    "company_profiles": ("domain", "payload", "fetched_at"),
}


def table_path(tables_dir: str, name: str) -> str:
    return os.path.join(tables_dir, f"{name}.parquet")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Scan one input table; the known columns are selected in their documented order."""
    df = spark.read.parquet(table_path(tables_dir, name))
    cols = COLUMNS.get(name)
    return df.select(*cols) if cols else df


class Tables:
    """Lazy access to the input tables of one folder: ``Tables(spark, d).occ_cap``."""

    def __init__(self, spark: SparkSession, tables_dir: str):
        self.spark = spark
        self.tables_dir = tables_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_table(self.spark, self.tables_dir, name)

    def path(self, name: str) -> str:
        return table_path(self.tables_dir, name)


class OverlaidTables(Tables):
    """Tables of a folder with some replaced by given frames, e.g. a feed as of an earlier
    time."""

    def __init__(self, base: Tables, **frames: DataFrame):
        super().__init__(base.spark, base.tables_dir)
        self._base = base
        self._frames = frames

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return self._frames[name] if name in self._frames else getattr(self._base, name)


def as_tables(spark: SparkSession, tables: "str | Tables") -> Tables:
    """Accept a folder of tables or a ``Tables`` view of one."""
    return tables if isinstance(tables, Tables) else Tables(spark, tables)

"""The growth report and its parts, read from a folder of input tables."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from deskflow.config import ReportConfig
from deskflow.functions.dates import in_months, month_start, trailing_window
from deskflow.operators import occupancy, retention, sales, scorecard
from deskflow.sources.schemas import struct
from deskflow.sources.sinks import check_not_input, checkpoint, default_output, run_id_of
from deskflow.sources.tables import OverlaidTables, Tables, as_tables
from deskflow.sources.versions import VersionedTable

# Tables the growth report reads.
REPORT_INPUTS = (
    "snapshot_desks", "snapshot_occupied", "occ_cap", "locations", "accounts",
    "occupancy_targets", "churn_events", "desk_transactions", "sales_goals",
)


def _cfg(config: ReportConfig | None) -> ReportConfig:
    return config or ReportConfig()


def snapshot_capacity(spark: SparkSession, tables_dir: str, config: ReportConfig | None = None) -> DataFrame:
    """Desk capacity and distinct reservables per snapshot month and region."""
    c, t = _cfg(config), as_tables(spark, tables_dir)
    return occupancy.snapshot_capacity(t.snapshot_desks, t.locations, c.exclude)


def snapshot_occupancy(spark: SparkSession, tables_dir: str, config: ReportConfig | None = None) -> DataFrame:
    """Occupied desks and distinct reservables, accounts and organizations per snapshot month."""
    c, t = _cfg(config), as_tables(spark, tables_dir)
    return occupancy.snapshot_occupancy(t.snapshot_occupied, t.locations, c.exclude)


def snapshot_utilization(spark: SparkSession, tables_dir: str, config: ReportConfig | None = None) -> DataFrame:
    """Occupancy ratios and month index of snapshot months."""
    c, t = _cfg(config), as_tables(spark, tables_dir)
    return occupancy.snapshot_utilization(
        occupancy.snapshot_capacity(t.snapshot_desks, t.locations, c.exclude),
        occupancy.snapshot_occupancy(t.snapshot_occupied, t.locations, c.exclude),
        c.as_of,
    )


def live_utilization(spark: SparkSession, tables_dir: str, config: ReportConfig | None = None) -> DataFrame:
    """Spine measures of every month from the live occupancy table."""
    c, t = _cfg(config), as_tables(spark, tables_dir)
    return occupancy.live_utilization(t.occ_cap, t.locations, t.accounts, c.exclude, c.as_of)


def prefer_snapshot(spark: SparkSession, tables_dir: str, config: ReportConfig | None = None) -> DataFrame:
    """The monthly occupancy spine: snapshots where they exist, live rows elsewhere."""
    c, t = _cfg(config), as_tables(spark, tables_dir)
    return occupancy.occupancy_spine(t.snapshot_desks, t.snapshot_occupied, t.occ_cap,
                                     t.locations, t.accounts, c.exclude, c.as_of)


def target_attainment(spark: SparkSession, tables_dir: str, config: ReportConfig | None = None) -> DataFrame:
    """Spine rows with the occupancy target and occupied desks over target."""
    t = as_tables(spark, tables_dir)
    return occupancy.target_attainment(prefer_snapshot(spark, tables_dir, config), t.occupancy_targets)


def churn_rate(spark: SparkSession, tables_dir: str, config: ReportConfig | None = None) -> DataFrame:
    """Churned desks over live beginning-of-month occupancy per month and region."""
    c, t = _cfg(config), as_tables(spark, tables_dir)
    acct = retention.account_desks(t.occ_cap, t.locations, c.exclude)
    return retention.churn_rate(t.churn_events, acct, t.locations, c.exclude, c.churn_target)


def account_occupancy(spark: SparkSession, tables_dir: str, config: ReportConfig | None = None) -> DataFrame:
    """Occupied desks per month, account and region."""
    c, t = _cfg(config), as_tables(spark, tables_dir)
    return retention.account_occupancy(t.occ_cap, t.locations, c.exclude)


def net_retention(spark: SparkSession, tables_dir: str, config: ReportConfig | None = None) -> DataFrame:
    """Forward-looking net desk retention per month and region."""
    return retention.net_retention(account_occupancy(spark, tables_dir, config))


def retention_by_organization(spark: SparkSession, tables_dir: str,
                              config: ReportConfig | None = None) -> DataFrame:
    """Net desk retention at organization grain."""
    c, t = _cfg(config), as_tables(spark, tables_dir)
    return retention.retention_by_organization(t.occ_cap, t.locations, t.accounts, c.exclude)


def account_sales_by_region(spark: SparkSession, tables_dir: str,
                            config: ReportConfig | None = None) -> DataFrame:
    """Move-in and clamped net transfer desks per month, account, name and region."""
    c, t = _cfg(config), as_tables(spark, tables_dir)
    return sales.account_sales(t.desk_transactions, t.locations, by_region=True, include_jv=c.include_jv)


def account_sales_global(spark: SparkSession, tables_dir: str,
                         config: ReportConfig | None = None) -> DataFrame:
    """Move-in and clamped net transfer desks per month, account and name, company-wide."""
    c, t = _cfg(config), as_tables(spark, tables_dir)
    return sales.account_sales(t.desk_transactions, t.locations, by_region=False, include_jv=c.include_jv)


def goal_sum_once(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly goal per grouping and selection, each goal id counted once."""
    return sales.goal_sum_once(as_tables(spark, tables_dir).sales_goals)


def regional_sales(spark: SparkSession, tables_dir: str, config: ReportConfig | None = None) -> DataFrame:
    """Desk sales and the regional goal per region and month."""
    t = as_tables(spark, tables_dir)
    return sales.regional_sales(account_sales_by_region(spark, tables_dir, config), t.sales_goals)


def regional_sales_with_jv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Regional desk sales with joint-venture locations included."""
    return regional_sales(spark, tables_dir, ReportConfig(include_jv=True))


def _global_sales(t: Tables, c: ReportConfig, windowed: bool) -> DataFrame:
    tx = t.desk_transactions
    window = None
    if windowed:
        window = trailing_window(c.as_of, c.sales_months, c.sales_tz)
        # Month-aligned bounds on the stored timestamp reach the scan as a range filter.
        tx = tx.where(sales.in_month_window("date_reserved_local", *window))
    rows = sales.account_sales(tx, t.locations, by_region=False, include_jv=c.include_jv)
    return sales.global_sales(rows, t.sales_goals, c.total_label, window)


def global_sales(spark: SparkSession, tables_dir: str, config: ReportConfig | None = None) -> DataFrame:
    """Company-wide desk sales and global goal for the trailing twelve calendar months."""
    return _global_sales(as_tables(spark, tables_dir), _cfg(config), windowed=True)


def global_sales_history(spark: SparkSession, tables_dir: str, config: ReportConfig | None = None) -> DataFrame:
    """Company-wide desk sales and global goal for every month with sales."""
    return _global_sales(as_tables(spark, tables_dir), _cfg(config), windowed=False)


def regional_scorecard(spark: SparkSession, tables_dir: str, config: ReportConfig | None = None) -> DataFrame:
    """All regional measures on the occupancy spine.

    Occupied desks per (month, account, region) are written once and feed the live account
    counts, the churn denominator and retention, so the live table is scanned twice in
    all: for the spine's measures and for these account rows. Each use prunes and filters
    the rows differently, so without materializing them Catalyst would rebuild them from
    the live table for every use.
    """
    c, t = _cfg(config), as_tables(spark, tables_dir)
    acct = checkpoint(retention.account_desks(t.occ_cap, t.locations, c.exclude))
    spine = occupancy.occupancy_spine(t.snapshot_desks, t.snapshot_occupied, t.occ_cap, t.locations,
                                      t.accounts, c.exclude, c.as_of, account_occ=acct)
    return scorecard.regional_scorecard(
        occupancy.target_attainment(spine, t.occupancy_targets),
        retention.churn_rate(t.churn_events, acct, t.locations, c.exclude, c.churn_target),
        retention.net_retention(acct),
        regional_sales(spark, t, c),
    )


def total_scorecard(spark: SparkSession, tables_dir: str, config: ReportConfig | None = None) -> DataFrame:
    """The company-wide row of each month."""
    c = _cfg(config)
    return scorecard.total_scorecard(regional_scorecard(spark, tables_dir, c),
                                     global_sales(spark, tables_dir, c), c.total_label)


def _tables_for_months(t: Tables, months: list) -> Tables:
    """The growing tables reduced to what the given report months need: their own rows and, for
    retention, the desks of the month after each. Snapshots stay whole, since the months that they
    cover decide which live months count."""
    return OverlaidTables(
        t,
        occ_cap=t.occ_cap.where(in_months("month", months, ahead=1)),
        churn_events=t.churn_events.where(in_months("month", months)),
        desk_transactions=t.desk_transactions.where(in_months("date_reserved_local", months, "timestamp_ntz")),
    )


def build_growth_report(spark: SparkSession, tables_dir: str, config: ReportConfig | None = None,
                        months: list | None = None) -> DataFrame:
    """The report: regional rows, company-wide rows and padding rows, optionally only for
    the given report months. Then the live occupancy, churn and transaction tables are read for
    those months and the ones after them only."""
    c, t = _cfg(config), as_tables(spark, tables_dir)
    if months is not None:
        t = _tables_for_months(t, months)
    regional = regional_scorecard(spark, t, c)
    sales_rows = global_sales(spark, t, c)
    pads = scorecard.pad_periods(spark, c.pad_region, c.pad_months, c.as_of)
    if months is not None:
        regional = regional.where(F.col("report_month").isin(months))
        sales_rows = sales_rows.where(F.col("report_month").isin(months))
        pads = pads.where(F.col("report_month").isin(months))
    # The regional rows feed both the report and its company-wide rows; materializing the
    # small scorecard once keeps the fact scans and shuffles behind it from running twice.
    regions = checkpoint(regional)
    totals = scorecard.total_scorecard(regions, sales_rows, c.total_label)
    return scorecard.union_report(regions, totals, pads)


def write_growth_report(spark: SparkSession, tables_dir: str, out_path: str,
                        config: ReportConfig | None = None) -> None:
    """Publish the whole report as a new version of the table at ``out_path``, newest month first.
    Readers see the version before until this one is complete; refuses to write onto an input."""
    t = as_tables(spark, tables_dir)
    publish_report(build_growth_report(spark, tables_dir, config), out_path, _cfg(config),
                   inputs=[t.path(n) for n in REPORT_INPUTS])


def publish_report(report: DataFrame, path: str, config: ReportConfig, inputs=()) -> None:
    """Publish report rows in the order in which they are read."""
    check_not_input(path, inputs)
    ordered = report.orderBy(F.desc_nulls_last("report_month"), F.asc_nulls_last("region"))
    VersionedTable(report.sparkSession, path).publish(ordered, run_id_of(config.as_of))


def read_growth_report(spark: SparkSession, path: str) -> DataFrame:
    """The report that was published last."""
    return VersionedTable(spark, path).read()


def growth_report(spark: SparkSession, tables_dir: str, config: ReportConfig | None = None,
                  out_path: str | None = None) -> DataFrame:
    """Daily job: rebuild the growth report table and return it as written.

    The table goes to ``out_path``, by default a ``growth_report`` table for these inputs
    under the session's shared work folder.
    """
    path = out_path or default_output(spark, "growth_report", as_tables(spark, tables_dir).tables_dir)
    write_growth_report(spark, tables_dir, path, config)
    return read_growth_report(spark, path)


def write_report_by_month(report: DataFrame, path: str, inputs=()) -> None:
    """Replace the whole report table at ``path``, stored one partition per report month so
    single months can be rewritten later."""
    check_not_input(path, inputs)
    # Clustering by month first gives one file per month instead of one per task and month.
    report.repartition("report_month").write.mode("overwrite").partitionBy("report_month").parquet(path)


def read_report_by_month(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(report_table_schema()).parquet(path).select(*scorecard.REPORT_COLUMNS)


def touched_months(transactions: DataFrame, since: datetime) -> list:
    """Event months of transactions recorded at or after ``since``: the report months late
    or corrected rows can change. The list is bounded by the calendar, not by the data."""
    recorded_late = F.col("recorded_at") >= F.lit(since.isoformat(sep=" ")).cast("timestamp_ntz")
    rows = transactions.where(recorded_late).select(month_start("date_reserved_local").alias("m")).distinct()
    return sorted(r["m"] for r in rows.collect())


def refresh_report_months(spark: SparkSession, tables_dir: str, path: str, since: datetime,
                          config: ReportConfig | None = None) -> list:
    """Rewrite only the report months whose sales can have changed since ``since``; other
    months keep their rows. Returns the months rewritten.

    Only the touched months are built, from the rows of these months and the ones after them.

    The refresh is exact for the ``as_of`` the table was built with. A new as_of moves
    every row's ``series_month`` and the company-wide sales window, so a new reporting day
    needs ``write_report_by_month`` over all months instead.
    """
    t = as_tables(spark, tables_dir)
    months = touched_months(t.desk_transactions, since)
    if months:
        report = build_growth_report(spark, t, config, months=months)
        check_not_input(path, [t.path(n) for n in REPORT_INPUTS])
        (report.repartition("report_month").write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("report_month").parquet(path))
    return months


def report_table_schema() -> StructType:
    return struct(scorecard.REPORT_SCHEMA)

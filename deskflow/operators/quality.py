"""Data-quality checks and reconciliations of the report's inputs: repeated rows, missing
months, unknown locations, coverage gaps between plans and actuals, and disagreements
between feeds that should tell the same story."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deskflow.functions.dates import month_start
from deskflow.functions.profiles import normalize_domain
from deskflow.operators.common import bom_rows


def repeated_rows(df: DataFrame) -> DataFrame:
    """Rows that occur more than once (NULL equal to NULL), with their number of copies.

    Rows are dealt out before they are counted. Most occur once, so counting them where they are
    read would keep nearly all rows of a file's part in memory."""
    return df.repartition(*df.columns).groupBy(*df.columns).agg(F.count(F.lit(1)).alias("copies")).where(F.col("copies") > 1)


def feed_gaps(feeds: Mapping[str, DataFrame]) -> DataFrame:
    """Calendar months missing inside each feed's own span. ``feeds`` maps a feed name to a
    frame with one date column ``month`` (already truncated or not)."""
    present = None
    for name, df in feeds.items():
        part = df.select(F.lit(name).alias("feed"), month_start("month").alias("month")).where(
            F.col("month").isNotNull()
        ).distinct()
        present = part if present is None else present.unionByName(part)
    spans = present.groupBy("feed").agg(F.min("month").alias("lo"), F.max("month").alias("hi"))
    calendar = spans.select(
        "feed", F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 MONTH"))).alias("month")
    )
    return calendar.join(present, ["feed", "month"], "left_anti")


def unknown_location_transactions(transactions: DataFrame, locations: DataFrame) -> DataFrame:
    """Transactions the sales measures drop for their location: NULL or not a known
    location (exact text). All columns kept, with a reason."""
    known = locations.select("location_uuid")
    return transactions.join(known, "location_uuid", "left_anti").select(
        *transactions.columns,
        F.when(F.col("location_uuid").isNull(), F.lit("null_location"))
        .otherwise(F.lit("unknown_location")).alias("reason"),
    )


def capacity_reconciliation(snapshot_capacity: DataFrame, live_utilization: DataFrame) -> DataFrame:
    """Snapshot against live capacity for (month, region) pairs both sources hold."""
    snap = snapshot_capacity.select("month", "region", F.col("desk_cap_bom").alias("snapshot_capacity"))
    live = live_utilization.select("month", "region", F.col("desk_cap_bom").alias("live_capacity"))
    return snap.join(live, ["month", "region"], "inner").select(
        "month", "region", "snapshot_capacity", "live_capacity",
        (F.col("live_capacity") - F.col("snapshot_capacity")).alias("difference"),
    )


def goal_coverage(account_sales_by_region: DataFrame, goals: DataFrame) -> DataFrame:
    """Region-months with sales but no regional goal ('sales_only') and regional goals with
    no sales ('goal_only')."""
    sales = account_sales_by_region.where(F.col("region").isNotNull()).select("region", "month").distinct()
    goal = (
        goals.where(F.col("select_grouping") == F.lit("Region"))
        .select(F.col("user_selection").alias("region"), "month")
        .distinct()
    )
    return (
        sales.join(goal, ["region", "month"], "left_anti").withColumn("side", F.lit("sales_only"))
        .unionByName(goal.join(sales, ["region", "month"], "left_anti").withColumn("side", F.lit("goal_only")))
    )


def target_coverage(spine: DataFrame, targets: DataFrame, locations: DataFrame) -> DataFrame:
    """Spine (month, region) pairs without a target or with a zero target, and target
    regions that name no location region."""
    pairs = spine.select("region", "month").distinct()
    t = targets.select(
        F.col("region_name").alias("region"), F.col("month_start_date").alias("month"), "members_target_amt"
    )
    missing = pairs.join(t, ["region", "month"], "left_anti").withColumn("issue", F.lit("missing_target"))
    zero = (
        pairs.join(t.where(F.col("members_target_amt") == 0), ["region", "month"], "left_semi")
        .withColumn("issue", F.lit("zero_target"))
    )
    regions = locations.select("region").where(F.col("region").isNotNull()).distinct()
    unknown = (
        t.select("region").distinct().join(regions, "region", "left_anti")
        .select("region", F.lit(None).cast("date").alias("month"), F.lit("unknown_region").alias("issue"))
    )
    return missing.unionByName(zero).unionByName(unknown)


def domain_collisions(sheet: DataFrame) -> DataFrame:
    """Normalized domains that two or more distinct accounts of the sheet name."""
    rows = sheet.select("uuid", normalize_domain("parent_domain").alias("domain")).where(
        F.col("uuid").isNotNull() & F.col("domain").isNotNull() & (F.col("domain") != F.lit(""))
    )
    return (
        rows.groupBy("domain")
        .agg(F.count_distinct("uuid").alias("accounts"), F.count(F.lit(1)).alias("requests"))
        .where(F.col("accounts") >= 2)
    )


def override_conflicts(overrides: DataFrame) -> DataFrame:
    """Accounts mapped to more than one organization."""
    return (
        overrides.where(F.col("company_uuid").isNotNull())
        .groupBy("company_uuid")
        .agg(F.count_distinct("organization_uuid").alias("organizations"),
             F.count(F.lit(1)).alias("override_rows"))
        .where(F.col("organizations") >= 2)
    )


def override_edits(sheet: DataFrame, overrides: DataFrame) -> DataFrame:
    """Recorded overrides whose sheet request now names another domain. Both sides are
    reduced to distinct (account, domain) pairs before they meet."""
    s = sheet.where(F.col("uuid").isNotNull()).select("uuid", F.col("parent_domain").alias("sheet_domain")).distinct()
    o = (
        overrides.where(F.col("company_uuid").isNotNull())
        .select(F.col("company_uuid").alias("uuid"), F.col("parent_domain").alias("recorded_domain"))
        .distinct()
    )
    sn, rn = normalize_domain("sheet_domain"), normalize_domain("recorded_domain")
    differs = sn.isNull() | (sn == F.lit("")) | ~sn.eqNullSafe(rn)
    return s.join(o, "uuid", "inner").where(differs).select("uuid", "sheet_domain", "recorded_domain")


def churn_moveout_reconciliation(churn_events: DataFrame, transactions: DataFrame,
                                 locations: DataFrame) -> DataFrame:
    """Churned desks against move-out desks per month and region (regions non-NULL, none
    excluded); a side without the pair counts 0."""
    loc = locations.select("location_uuid", "region").where(F.col("region").isNotNull())
    churn = (
        churn_events.join(loc, "location_uuid")
        .groupBy(month_start("month").alias("month"), "region")
        .agg(F.sum("real_capacity").alias("churn_desks"))
    )
    moves = (
        transactions.where(F.col("action_type") == F.lit("Move Out"))
        .join(loc, "location_uuid")
        .groupBy(month_start("date_reserved_local").alias("month"), "region")
        .agg((-F.sum("desks_changed")).alias("moveout_desks"))
    )
    both = churn.join(moves, ["month", "region"], "full")
    c, m = F.coalesce("churn_desks", F.lit(0)), F.coalesce("moveout_desks", F.lit(0))
    return both.select("month", "region", c.alias("churn_desks"), m.alias("moveout_desks"),
                       (c - m).alias("difference"))


def account_name_variants(transactions: DataFrame, accounts: DataFrame) -> DataFrame:
    """Accounts whose transactions carry several spellings of the account name."""
    per = (
        transactions.groupBy("account_uuid")
        .agg(F.count_distinct("account_name").alias("variants"), F.count(F.lit(1)).alias("transaction_rows"))
        .where(F.col("variants") >= 2)
    )
    names = accounts.select("account_uuid", F.col("account_name").alias("canonical_name"))
    return per.join(names, "account_uuid", "left").select(
        "account_uuid", "variants", "canonical_name", "transaction_rows"
    )


def feed_months(snapshot_desks: DataFrame, snapshot_occupied: DataFrame, churn_events: DataFrame,
                occ_cap: DataFrame, transactions: DataFrame) -> dict[str, DataFrame]:
    """The month column of each feed, for ``feed_gaps``."""
    return {
        "snapshot_desks": snapshot_desks.select("month"),
        "snapshot_occupied": snapshot_occupied.select("month"),
        "churn_events": churn_events.select("month"),
        "occ_cap": bom_rows(occ_cap).select("month"),
        "desk_transactions": transactions.select(F.col("date_reserved_local").alias("month")),
    }

"""Drill-downs and trends around the growth report: location grain, month-over-month and
rolling views, account tenure, streaks and cohorts, hot desks and net desk flows."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from deskflow.functions.dates import month_ordinal, month_start
from deskflow.functions.numeric import ratio
from deskflow.operators.common import bom_rows, located
from deskflow.operators.sales import MOVE_IN


def location_utilization(occ_cap: DataFrame, locations: DataFrame) -> DataFrame:
    """Beginning-of-month capacity, occupancy and reservables per month and location."""
    loc = locations.select("location_uuid", "region")
    return (
        bom_rows(occ_cap).join(loc, "location_uuid", "inner")
        .groupBy(month_start("month").alias("month"), "location_uuid", "region")
        .agg(
            F.sum("capacity").alias("desk_cap_bom"),
            F.sum("desk_occ").alias("desk_occ_bom"),
            F.count_distinct("reservable_uuid").alias("reservables"),
            F.count_distinct(F.when(F.col("desk_occ") > 0, F.col("reservable_uuid"))).alias("occupied_reservables"),
        )
        .select("month", "location_uuid", "region", "desk_cap_bom", "desk_occ_bom",
                ratio("desk_occ_bom", "desk_cap_bom").alias("desk_occ_perc_bom"),
                "reservables", "occupied_reservables")
    )


def month_over_month(df: DataFrame, keys: Sequence[str], measure: str) -> DataFrame:
    """Each row with the measure of the same keys one calendar month earlier (NULL when that
    month has no row), the change and the relative change."""
    prev = df.select(F.add_months("month", 1).alias("month"), *keys, F.col(measure).alias("_prev"))
    out = df.select("month", *keys, measure).join(prev, ["month", *keys], "left")
    change = F.col(measure) - F.col("_prev")
    return out.select(
        "month", *keys, measure, F.col("_prev").alias(f"prev_{measure}"),
        change.alias("change"), ratio(change, F.col("_prev")).alias("change_perc"),
    )


def trailing_sum(df: DataFrame, keys: Sequence[str], measure: str, months: int, out: str) -> DataFrame:
    """Sum of ``measure`` over the trailing ``months`` calendar months (absent months count
    0) and the number of those months present, per keys. The frame is a range over month
    ordinals, so gaps are not mistaken for adjacent months."""
    w = Window.partitionBy(*keys).orderBy(month_ordinal("month")).rangeBetween(-(months - 1), 0)
    return df.select(
        *keys, "month", measure,
        F.sum(measure).over(w).alias(out),
        F.count(F.lit(1)).over(w).cast("int").alias("months_present"),
    )


def year_to_date(df: DataFrame, keys: Sequence[str], measures: dict[str, str]) -> DataFrame:
    """Running sums of measures within each calendar year, per keys."""
    w = (Window.partitionBy(*keys, F.year("month")).orderBy("month")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return df.select(*keys, "month", *[F.sum(src).over(w).alias(dst) for src, dst in measures.items()])


def top_per_group(df: DataFrame, groups: Sequence[str], order: Sequence, k: int) -> DataFrame:
    """The first ``k`` rows of each group by ``order`` with their rank. Spark applies the
    rank limit inside each task before the shuffle, so only ``k`` rows per group and task
    travel."""
    w = Window.partitionBy(*groups).orderBy(*order)
    return df.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)


def active_months(occ_cap: DataFrame) -> DataFrame:
    """Distinct (account, month) pairs in which an account occupies desks at the beginning
    of the month, any location."""
    return (
        bom_rows(occ_cap)
        .where(F.col("account_uuid").isNotNull() & (F.col("desk_occ") > 0))
        .select("account_uuid", month_start("month").alias("month"))
        .distinct()
    )


def account_tenure(active: DataFrame) -> DataFrame:
    """First and last active month, active months and months skipped in between."""
    return active.groupBy("account_uuid").agg(
        F.min("month").alias("first_month"),
        F.max("month").alias("last_month"),
        F.count(F.lit(1)).cast("int").alias("active_months"),
        (F.max(month_ordinal("month")) - F.min(month_ordinal("month")) + 1 - F.count(F.lit(1))).cast("int").alias("gap_months"),
    )


def account_streaks(active: DataFrame) -> DataFrame:
    """Maximal runs of consecutive active months per account (gaps and islands: month
    ordinal minus rank is constant within a run)."""
    w = Window.partitionBy("account_uuid").orderBy("month")
    island = month_ordinal("month") - F.row_number().over(w)
    return (
        active.withColumn("_island", island)
        .groupBy("account_uuid", "_island")
        .agg(F.min("month").alias("streak_start"), F.max("month").alias("streak_end"),
             F.count(F.lit(1)).cast("int").alias("months"))
        .drop("_island")
    )


def retention_cohorts(active: DataFrame, last_month: DataFrame, horizon: int = 12) -> DataFrame:
    """Share of each first-active-month cohort active again k = 0..horizon months later, for
    the k whose month is not after ``last_month`` (a one-row frame, column ``month``)."""
    first = active.groupBy("account_uuid").agg(F.min("month").alias("cohort_month"))
    sizes = first.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_size"))
    k = month_ordinal("month") - month_ordinal("cohort_month")
    retained = (
        active.join(first, "account_uuid")
        .where((k >= 0) & (k <= horizon))
        .groupBy("cohort_month", k.cast("int").alias("months_after"))
        .agg(F.count(F.lit(1)).alias("retained_accounts"))
    )
    grid = sizes.select(
        "cohort_month", "cohort_size",
        F.explode(F.sequence(F.lit(0), F.lit(horizon))).alias("months_after"),
    ).where(F.add_months("cohort_month", F.col("months_after")) <= last_month.select(F.max("month")).scalar())
    return grid.join(retained, ["cohort_month", "months_after"], "left").select(
        "cohort_month", "months_after", "cohort_size",
        F.coalesce("retained_accounts", F.lit(0)).cast("bigint").alias("retained_accounts"),
        ratio(F.coalesce("retained_accounts", F.lit(0)), F.col("cohort_size")).alias("retained_share"),
    )


def organization_occupancy(occ_cap: DataFrame, locations: DataFrame, accounts: DataFrame,
                           exclude: Sequence[str]) -> DataFrame:
    """Beginning-of-month occupied desks and active accounts per month and organization.

    Rows are first reduced to one per (month, account) with their desks and whether any
    desk was occupied; only those rows meet the account lookup.
    """
    orgs = accounts.select("account_uuid", "organization_uuid")
    per_account = (
        located(bom_rows(occ_cap), locations, exclude)
        .groupBy(month_start("month").alias("month"), "account_uuid")
        .agg(F.sum("desk_occ").alias("desk_occ"), F.max(F.col("desk_occ") > 0).alias("_active"))
    )
    return (
        per_account.join(orgs, "account_uuid", "left")
        .groupBy("month", "organization_uuid")
        .agg(
            F.sum("desk_occ").alias("desk_occ"),
            F.count_distinct(F.when(F.col("_active"), F.col("account_uuid"))).alias("accounts_count"),
        )
    )


def hot_desk_share(occ_cap: DataFrame, locations: DataFrame, exclude: Sequence[str]) -> DataFrame:
    """Hot-desk capacity and occupancy and their share of capacity per month and region."""
    z = F.lit(0)
    hot_cap = F.sum(F.coalesce("capacity", z) - F.coalesce("non_hotdesk_capacity", z))
    hot_occ = F.sum(F.coalesce("desk_occ", z) - F.coalesce("non_hotdesk_occ", z))
    return (
        located(bom_rows(occ_cap), locations, exclude)
        .groupBy(month_start("month").alias("month"), "region")
        .agg(hot_cap.alias("hot_desk_capacity"), hot_occ.alias("hot_desk_occupied"),
             F.sum("capacity").alias("_cap"))
        .select("month", "region", "hot_desk_capacity", "hot_desk_occupied",
                ratio("hot_desk_capacity", "_cap").alias("hot_desk_share"))
    )


def net_desk_change(transactions: DataFrame, locations: DataFrame) -> DataFrame:
    """Desks moved in, out, transferred and net per month and region; every row counts and
    unknown locations fall under a NULL region."""
    loc = locations.select("location_uuid", "region")

    def by_action(action: str):
        return F.sum(F.when(F.col("action_type") == F.lit(action), F.col("desks_changed")).otherwise(0))

    return (
        transactions.join(loc, "location_uuid", "left")
        .groupBy(month_start("date_reserved_local").alias("month"), "region")
        .agg(by_action(MOVE_IN).alias("move_in_desks"), by_action("Move Out").alias("move_out_desks"),
             by_action("Transfer").alias("transfer_desks"), F.sum("desks_changed").alias("net_desks"))
    )


def vacancy_by_location(occ_cap: DataFrame, locations: DataFrame) -> DataFrame:
    """Reservables, fully vacant reservables and vacant desks per location in the latest
    beginning-of-month month of live occupancy."""
    bom = bom_rows(occ_cap).withColumn("month", month_start("month"))
    latest = bom.select(F.max("month")).scalar()
    per_res = (
        bom.where(F.col("month") == latest)
        .join(locations.select("location_uuid", "region"), "location_uuid", "inner")
        .groupBy("location_uuid", "region", "reservable_uuid")
        .agg(F.sum("desk_occ").alias("_occ"), F.sum(F.col("capacity") - F.col("desk_occ")).alias("_vacant"))
    )
    return per_res.groupBy("location_uuid", "region").agg(
        F.count_distinct("reservable_uuid").alias("reservables"),
        F.count_distinct(F.when(F.col("_occ") == 0, F.col("reservable_uuid"))).alias("vacant_reservables"),
        F.sum("_vacant").alias("vacant_desks"),
    )


def sales_by_location(account_sales_by_location: DataFrame, locations: DataFrame) -> DataFrame:
    """Monthly desk sales per location from account rows keyed by location."""
    loc = locations.select("location_uuid", "region")
    return (
        account_sales_by_location.groupBy("month", "location_uuid")
        .agg(F.sum("new_sales").alias("new_sales"), F.sum("upgrades").alias("upgrades"))
        .join(loc, "location_uuid", "left")
        .select("month", "location_uuid", "region", "new_sales", "upgrades",
                (F.col("new_sales") + F.col("upgrades")).alias("total_desk_sales"))
    )


def account_sales_rank(account_sales_global: DataFrame, window: tuple[date, date], k: int) -> DataFrame:
    """The ``k`` accounts with the most new desk sales in a month window, name variants
    merged; ties go to the smaller account id. The top-k is taken per task and merged, so
    no single task sees every account."""
    lo, hi = window
    per = (
        account_sales_global.where((F.col("month") >= F.lit(lo)) & (F.col("month") < F.lit(hi)))
        .groupBy("account_uuid")
        .agg(F.sum("new_sales").alias("new_sales"), F.sum("upgrades").alias("upgrades"))
    )
    top = per.orderBy(F.desc("new_sales"), F.asc("account_uuid")).limit(k)
    w = Window.orderBy(F.desc("new_sales"), F.asc("account_uuid"))
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "account_uuid", "new_sales", "upgrades")


def retention_decomposition(account_occ: DataFrame) -> DataFrame:
    """How each month's occupied desks carry into the next calendar month, per region:
    desks kept, expansions and contractions of staying accounts, desks of accounts that
    leave and desks of accounts that arrive. ``start_desks = kept + contraction + lost`` and
    ``end_desks = kept + expansion + new``.

    Each account's desks this month and next month are brought together by one grouping
    on (month, account, region) over this month's rows and the rows dated one calendar month
    later, so accounts are never joined with themselves. NULL accounts are left out. Only months whose next month
    holds rows are reported.
    """
    rows = account_occ.where(F.col("account_uuid").isNotNull()).select("month", "account_uuid", "region", "desk_occ")
    now = rows.select("month", "account_uuid", "region", F.col("desk_occ").alias("_a"), F.lit(None).cast("bigint").alias("_b"))
    # Dates and the dates a month later: one row per stored date. A date that follows none has the
    # same day of the month before it, where all of its desks are new.
    dates = rows.select("month").distinct()
    follows = dates.select("month", F.add_months("month", 1).alias("_next")).join(dates.select(F.col("month").alias("_next")), "_next")
    first = dates.join(follows.select(F.col("_next").alias("month")), "month", "left_anti")
    follows = follows.select("month", "_next").unionByName(first.select(F.add_months("month", -1).alias("month"), F.col("month").alias("_next")))
    nxt = rows.withColumnRenamed("month", "_next").join(follows, "_next").select(
        "month", "account_uuid", "region", F.lit(None).cast("bigint").alias("_a"), F.col("desk_occ").alias("_b"))
    pairs = (
        now.unionByName(nxt)
        .groupBy("month", "account_uuid", "region")
        .agg(F.coalesce(F.sum("_a"), F.lit(0)).alias("a"), F.coalesce(F.sum("_b"), F.lit(0)).alias("b"))
    )
    a, b = F.col("a"), F.col("b")
    stays = (a > 0) & (b > 0)
    measures = pairs.groupBy("month", "region").agg(
        F.sum("a").alias("start_desks"),
        F.sum(F.when(stays, F.least(a, b)).otherwise(0)).alias("kept_desks"),
        F.sum(F.when(stays & (b > a), b - a).otherwise(0)).alias("expansion_desks"),
        F.sum(F.when(stays & (a > b), a - b).otherwise(0)).alias("contraction_desks"),
        F.sum(F.when(b <= 0, a).otherwise(0)).alias("lost_desks"),
        F.sum(F.when(a <= 0, b).otherwise(0)).alias("new_desks"),
        F.sum("b").alias("end_desks"),
    )
    return measures.join(follows, "month", "left_semi")


def location_churn(churn_events: DataFrame, occ_cap: DataFrame, locations: DataFrame) -> DataFrame:
    """Churned desks per month and known location against that location's live
    beginning-of-month occupied desks; the ratio is NULL without occupancy."""
    loc = locations.select("location_uuid", "region")
    churned = (
        churn_events.join(loc.select("location_uuid"), "location_uuid", "left_semi")
        .groupBy(month_start("month").alias("month"), "location_uuid")
        .agg(F.sum("real_capacity").alias("desk_churn"))
    )
    occupied = (
        bom_rows(occ_cap)
        .groupBy(month_start("month").alias("month"), "location_uuid")
        .agg(F.sum("desk_occ").alias("desk_occ_bom"))
    )
    return (
        churned.join(occupied, ["month", "location_uuid"], "left")
        .join(loc, "location_uuid", "left")
        .select("month", "location_uuid", "region", "desk_churn", "desk_occ_bom",
                ratio("desk_churn", "desk_occ_bom").alias("churn_perc"))
    )


def organization_sales(account_sales_global: DataFrame, accounts: DataFrame) -> DataFrame:
    """Company-wide desk sales per month and organization: account rows (clamped per month,
    account and name) rolled up through the accounts table; accounts it does not know, or
    that have no organization, fall under a NULL organization."""
    orgs = accounts.select("account_uuid", "organization_uuid")
    return (
        account_sales_global.join(orgs, "account_uuid", "left")
        .groupBy("month", "organization_uuid")
        .agg(F.sum("new_sales").alias("new_sales"), F.sum("upgrades").alias("upgrades"),
             F.count_distinct("account_uuid").alias("accounts"))
        .select("month", "organization_uuid", "new_sales", "upgrades",
                (F.col("new_sales") + F.col("upgrades")).alias("total_desk_sales"), "accounts")
    )


def jv_sales_share(account_sales_by_flag: DataFrame) -> DataFrame:
    """Desk sales at joint-venture and at other locations per month and region, and the
    joint-venture share: what the report's joint-venture switch decides. Account rows are
    clamped per (month, account, name, region, flag); rows of unknown locations, NULL
    regions or NULL flags are left out."""
    rows = account_sales_by_flag.where(F.col("region").isNotNull() & F.col("is_joint_venture").isNotNull())
    total = F.col("new_sales") + F.col("upgrades")
    out = rows.groupBy("month", "region").agg(
        F.sum(F.when(F.col("is_joint_venture"), total).otherwise(0)).alias("jv_desk_sales"),
        F.sum(F.when(~F.col("is_joint_venture"), total).otherwise(0)).alias("other_desk_sales"),
    )
    return out.select("month", "region", "jv_desk_sales", "other_desk_sales",
                      ratio("jv_desk_sales", F.col("jv_desk_sales") + F.col("other_desk_sales")).alias("jv_share"))

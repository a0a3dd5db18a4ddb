"""How long accounts stay, and where their desks go when they leave a region."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from deskflow.functions.dates import month_ordinal, month_start


def account_survival(holdings: DataFrame, all_label: str = "(All)") -> DataFrame:
    """Share of accounts still present k months after their first month, per region and company-wide.

    A product-limit estimate: accounts that are present in the latest month are counted as long as
    they were observed and then leave the count without being lost. ``holdings`` has ``month``,
    ``account_uuid``, ``region`` and ``desk_occ``. A stay runs from the first to the last month with
    desks; gaps don't end it.
    """
    latest = holdings.select(F.max(month_ordinal("month"))).scalar()
    active = holdings.where("desk_occ > 0 AND account_uuid IS NOT NULL")
    stays = active.withColumn("region", F.explode(F.array("region", F.lit(all_label)))).groupBy("region", "account_uuid").agg(
        F.min(month_ordinal("month")).alias("first"), F.max(month_ordinal("month")).alias("last"))
    stays = stays.withColumn("latest", latest)
    observed = F.least(F.col("last") + 1, F.col("latest")) - F.col("first")
    ends = stays.groupBy("region", observed.alias("months_after")).agg(
        F.count(F.lit(1)).alias("ended"), F.count_if(F.col("last") < F.col("latest")).alias("lost"))
    # From here on there is a row for each region and number of months.
    every = ends.groupBy("region").agg(F.max("months_after").alias("most")).select("region", F.explode(F.sequence(F.lit(0), "most")).alias("months_after"))
    onwards = Window.partitionBy("region").orderBy("months_after")
    counts = every.join(ends, ["region", "months_after"], "left").select(
        "region", "months_after", F.coalesce("lost", F.lit(0)).alias("lost"),
        F.sum("ended").over(onwards.rowsBetween(Window.currentRow, Window.unboundedFollowing)).alias("at_risk"))
    kept = F.product(1 - F.col("lost") / F.col("at_risk")).over(onwards.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return counts.select("region", F.col("months_after").cast("int").alias("months_after"), "at_risk", "lost", kept.alias("survival"))


def region_relocations(holdings: DataFrame) -> DataFrame:
    """Desks that accounts moved between regions from one month to the next.

    An account's lost desks stand in one line and its gained desks in another, both by region name;
    the nth lost desk moves to the place of the nth gained one. So each region takes a stretch of a
    line, and the overlap of two stretches is what moved between them. What is left over on the
    longer line didn't move.
    """
    held = holdings.where("account_uuid IS NOT NULL").select("account_uuid", "region", month_start("month").alias("month"), F.coalesce("desk_occ", F.lit(0)).alias("desks"))
    # Each month's desks count for the month itself and against the one after it.
    both = F.explode(F.array(F.struct("month", "desks"), F.struct(F.add_months("month", 1).alias("month"), (-F.col("desks")).alias("desks"))))
    change = held.select("account_uuid", "region", both.alias("x")).groupBy("account_uuid", F.col("x.month").alias("month"), "region").agg(
        F.sum("x.desks").alias("change")).where("change <> 0")
    line = Window.partitionBy("account_uuid", "month", "gained").orderBy("region").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    stretches = change.withColumn("gained", F.col("change") > 0).withColumn("end", F.sum(F.abs("change")).over(line))
    stretches = stretches.withColumn("start", F.col("end") - F.abs("change"))
    lost = stretches.where("NOT gained").select("account_uuid", "month", F.col("region").alias("from_region"), F.col("start").alias("a"), F.col("end").alias("b"))
    gained = stretches.where("gained").select("account_uuid", "month", F.col("region").alias("to_region"), "start", "end")
    moved = F.least("b", "end") - F.greatest("a", "start")
    return lost.join(gained, ["account_uuid", "month"]).where(moved > 0).groupBy("month", "from_region", "to_region").agg(
        F.count(F.lit(1)).alias("accounts"), F.sum(moved).alias("moved_desks"))

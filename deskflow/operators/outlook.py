"""What to expect of late sales, and which scorecard values to look at twice."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from deskflow.functions.dates import month_ordinal, month_start


def expected_late_sales(sales: DataFrame, closing: date) -> DataFrame:
    """Final desk sales expected of each region and month, from those recorded before ``closing``.

    Sales arrive up to many months late. The run-off triangle of event month by delay gives, for each
    delay, the factor by which sales grow in the next month of waiting; a month's known sales are
    multiplied by the factors still ahead of it. ``sales`` holds move-ins with their region, of
    months before ``closing`` (the first day of a month). ``actual_sales`` adds what came later.
    """
    last = closing.year * 12 + closing.month - 1
    known = F.col("recorded_at") < F.lit(closing.isoformat()).cast("timestamp_ntz")
    event = month_ordinal("date_reserved_local")
    rows = sales.where(F.col("date_reserved_local") < F.lit(closing.isoformat()).cast("timestamp_ntz")).select(
        "region", month_start("date_reserved_local").alias("month"), (F.lit(last) - event).alias("age"), "desks_changed",
        F.when(known, F.greatest(month_ordinal("recorded_at") - event, F.lit(0))).alias("delay"))
    # The widest table from here on has a row for each region, month and delay.
    cells = rows.groupBy("region", "month", "age", "delay").agg(F.sum("desks_changed").alias("desks"))

    triangle = cells.groupBy("age", "delay").agg(F.sum("desks").alias("desks"))
    step = F.sequence(F.greatest(F.col("delay") - 1, F.lit(0)), F.col("age") - 1)
    growth = triangle.where("delay IS NOT NULL AND age > greatest(delay - 1, 0)").select("delay", "desks", F.explode(step).alias("step")).groupBy("step").agg(
        F.sum("desks").alias("after"), F.sum(F.when(F.col("delay") <= F.col("step"), F.col("desks"))).alias("before"))
    steps = triangle.agg(F.max("age").alias("oldest")).select(F.explode(F.sequence(F.lit(0), "oldest")).alias("age"), "oldest")
    factor = F.when(F.col("age") == F.col("oldest"), 1.0).otherwise(F.coalesce(F.try_divide(F.col("after").cast("double"), F.col("before")), F.lit(1.0)))
    ahead = Window.orderBy(F.desc("age")).rowsBetween(Window.unboundedPreceding, Window.currentRow)  # a row for each month
    factors = steps.join(growth, F.col("age") == F.col("step"), "left").select("age", F.product(factor).over(ahead).alias("factor"))

    totals = cells.groupBy("region", "month", "age").agg(
        F.coalesce(F.sum(F.when(F.col("delay").isNotNull(), F.col("desks"))), F.lit(0)).alias("known_sales"), F.sum("desks").alias("actual_sales"))
    return totals.join(factors, "age").select("region", "month", "known_sales", (F.col("known_sales") * F.col("factor")).alias("expected_sales"), "actual_sales")


def unusual_months(scorecard: DataFrame, measures: tuple[str, ...], limit: float = 5.0, least_season: int = 3, least_series: int = 24) -> DataFrame:
    """Each value of some measures against what is usual for its region and time of the year.

    ``usual`` is the median of a region's values in the same month of all years. ``score`` is the
    distance from it in units of the series' median distance, so that a few wild values don't hide
    each other. Null where there are too few values, or no spread. Series are short: one value a month.
    """
    long = scorecard.unpivot(["report_month", "region"], list(measures), "measure", "value").where("value IS NOT NULL")
    series = Window.partitionBy("region", "measure")
    season = Window.partitionBy("region", "measure", F.month("report_month"))
    usual = F.when(F.count("value").over(season) >= least_season, F.median("value").over(season))
    out = long.withColumn("usual", usual).withColumn("distance", F.col("value") - F.col("usual"))
    spread = F.median(F.abs("distance")).over(series)
    score = F.when(F.count("value").over(series) >= least_series, F.try_divide("distance", spread))
    return out.withColumn("score", score).select("report_month", "region", "measure", "value", "usual", "score", (F.abs("score") > limit).alias("unusual"))

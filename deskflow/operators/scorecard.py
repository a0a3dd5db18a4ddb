"""The regional scorecard, its company-wide subtotal row and the dashboard padding rows."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deskflow.functions.dates import months_before, utc_day
from deskflow.functions.numeric import ratio

# Report columns and their types, in output order.
REPORT_SCHEMA: tuple[tuple[str, str], ...] = (
    ("report_month", "date"),
    ("series_month", "int"),
    ("region", "string"),
    ("desk_cap_bom", "bigint"),
    ("desk_occ_bom", "bigint"),
    ("desk_occ_perc_bom", "double"),
    ("res_occ_perc_bom", "double"),
    ("nonhd_cap_bom", "double"),
    ("nonhd_occ_bom", "double"),
    ("nonhd_desk_occ_perc_bom", "double"),
    ("occ_target", "bigint"),
    ("occ_perc_to_target", "double"),
    ("churn_target", "bigint"),
    ("churn_perc_to_target", "double"),
    ("new_sales", "bigint"),
    ("upgrades", "bigint"),
    ("total_desk_sales", "bigint"),
    ("sales_goal", "double"),
    ("sales_perc_to_goal", "double"),
    ("accounts_count", "bigint"),
    ("orgs_count", "bigint"),
    ("desk_churn", "bigint"),
    ("churn_perc", "double"),
    ("retention_perc", "double"),
)
REPORT_COLUMNS = tuple(name for name, _ in REPORT_SCHEMA)

# How the company-wide row reduces each regional measure. The non-hot-desk ratio is summed,
# not averaged, as the production report does; pass other reducers to correct it.
TOTAL_REDUCERS: Mapping[str, str] = {
    "desk_cap_bom": "sum",
    "desk_occ_bom": "sum",
    "desk_occ_perc_bom": "avg",
    "res_occ_perc_bom": "avg",
    "nonhd_cap_bom": "sum",
    "nonhd_occ_bom": "sum",
    "nonhd_desk_occ_perc_bom": "sum",
    "occ_target": "sum",
    "occ_perc_to_target": "avg",
    "churn_target": "sum",
    "churn_perc_to_target": "avg",
    "accounts_count": "sum",
    "orgs_count": "sum",
    "desk_churn": "sum",
    "churn_perc": "avg",
    "retention_perc": "avg",
}

_SALES = ("new_sales", "upgrades", "total_desk_sales", "sales_goal")


def _typed(df: DataFrame) -> DataFrame:
    return df.select(*[F.col(n).cast(t).alias(n) for n, t in REPORT_SCHEMA])


def regional_scorecard(attainment: DataFrame, churn: DataFrame, retention: DataFrame,
                       sales: DataFrame) -> DataFrame:
    """All regional measures on the occupancy spine; each measure table has one row per
    (month, region), so the left joins never multiply spine rows."""
    out = (
        attainment.withColumnRenamed("month", "report_month")
        .join(churn.withColumnRenamed("month", "report_month"), ["report_month", "region"], "left")
        .join(retention.withColumnRenamed("month", "report_month"), ["report_month", "region"], "left")
        .join(
            sales.select(F.col("month").alias("report_month"), "region", *_SALES),
            ["report_month", "region"],
            "left",
        )
        .withColumn("sales_perc_to_goal", ratio("total_desk_sales", "sales_goal"))
    )
    return _typed(out)


def total_scorecard(scorecard: DataFrame, global_sales: DataFrame, label: str,
                    reducers: Mapping[str, str] = TOTAL_REDUCERS) -> DataFrame:
    """One company-wide row per month: regional measures reduced per ``reducers`` and the
    company-wide sales of that month."""
    aggs = []
    for name, how in reducers.items():
        col = F.col(name)
        if how == "sum":
            agg = F.sum(col.cast("double") if name.startswith("nonhd") else col)
        elif how == "avg":
            agg = F.avg(col)
        else:
            raise ValueError(f"unknown reducer {how!r} for {name}")
        aggs.append(agg.alias(name))
    totals = scorecard.groupBy("report_month", "series_month").agg(*aggs).withColumn(
        "region", F.lit(label)
    )
    sales = global_sales.select("report_month", *_SALES)
    out = totals.join(sales, "report_month", "left").withColumn(
        "sales_perc_to_goal", ratio("total_desk_sales", "sales_goal")
    )
    return _typed(out)


def pad_periods(spark: SparkSession, region: str, months: Sequence[date], as_of: datetime) -> DataFrame:
    """Placeholder rows that show a region before it opened: measures NULL, churn and
    retention 0. The months come from a calendar generated over their span."""
    if not months:
        return spark.createDataFrame([], ", ".join(f"{n} {t}" for n, t in REPORT_SCHEMA))
    lo, hi = min(months), max(months)
    calendar = spark.range(1).select(
        F.explode(F.sequence(F.lit(lo), F.lit(hi), F.expr("INTERVAL 1 MONTH"))).alias("report_month")
    )
    zeros = {"churn_target": 0, "churn_perc_to_target": 0.0, "desk_churn": 0,
             "churn_perc": 0.0, "retention_perc": 0.0}
    cols = []
    for name, typ in REPORT_SCHEMA:
        if name == "report_month":
            cols.append(F.col("report_month"))
        elif name == "series_month":
            cols.append(months_before(utc_day(as_of), "report_month").alias(name))
        elif name == "region":
            cols.append(F.lit(region).alias(name))
        elif name in zeros:
            cols.append(F.lit(zeros[name]).cast(typ).alias(name))
        else:
            cols.append(F.lit(None).cast(typ).alias(name))
    return calendar.where(F.col("report_month").isin(list(months))).select(*cols)


def union_report(*parts: DataFrame) -> DataFrame:
    """Union of report parts with fully identical rows kept once."""
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.distinct()

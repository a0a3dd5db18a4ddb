"""Plan checks: every query runs on built-in expressions, with no Python UDF, cartesian
product or nested-loop join, and its scans carry pushed filters where it filters."""

from __future__ import annotations

import re

import pytest

from deskflow.plans import analytics, closing, enrichment, feed, matching, profiles, quality, report, trends

PLANS = [
    (m, n) for m in (report, enrichment, quality, feed, analytics, profiles, matching, trends, closing)
    for n in sorted(dir(m))
    if not n.startswith("_") and callable(getattr(m, n)) and getattr(getattr(m, n), "__module__", "") == m.__name__
    and n not in {"write_growth_report", "build_growth_report", "write_report_by_month", "read_report_by_month",
                  "touched_months", "refresh_report_months", "report_table_schema", "org_domain_clusters",
                  "unknown_location_transactions", "growth_report", "publish_report", "read_growth_report"}
]
FORBIDDEN = re.compile(r"PythonUDF|BatchEvalPython|ArrowEvalPython|CartesianProduct|BroadcastNestedLoopJoin")


@pytest.mark.parametrize("mod,name", PLANS, ids=[n for _, n in PLANS])
def test_plan_is_native(spark, sf01, mod, name):
    df = getattr(mod, name)(spark, sf01)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert not FORBIDDEN.search(plan), name


def test_sales_scan_pushes_the_window_and_prunes(spark, sf01):
    plan = report.global_sales(spark, sf01)._jdf.queryExecution().executedPlan().toString()
    scan = [ln for ln in plan.splitlines() if "desk_transactions" in ln][0]
    assert "GreaterThanOrEqual(date_reserved_local,2018-07-01" in scan and "recorded_at" not in scan.split("ReadSchema:")[1]


def test_live_scan_reads_bom_rows_and_needed_columns(spark, sf01):
    plan = report.live_utilization(spark, sf01)._jdf.queryExecution().executedPlan().toString()
    scan = [ln for ln in plan.splitlines() if "occ_cap" in ln][0]
    assert "EqualTo(bom_or_eom,bom)" in scan
    assert "eom" not in scan.split("ReadSchema:")[1].replace("bom_or_eom", "")


def test_results_do_not_depend_on_partitioning(spark, sf01):
    from tests.compare import assert_same_bag

    def rows():
        return [tuple(r) for r in report.build_growth_report(spark, sf01).collect()]

    base = rows()
    old = {k: spark.conf.get(k) for k in ("spark.sql.shuffle.partitions", "spark.sql.adaptive.enabled")}
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        spark.conf.set("spark.sql.adaptive.enabled", "false")
        assert_same_bag(rows(), base, "partitioning")
    finally:
        for k, v in old.items():
            spark.conf.set(k, v)


def test_repeated_rows_are_dealt_out_before_they_are_counted(spark, sf01):
    plan = quality.repeated_occ_rows(spark, sf01)._jdf.queryExecution().executedPlan().toString()
    counted, read = plan.split("Exchange")
    assert "HashAggregate" in counted and "Aggregate" not in read

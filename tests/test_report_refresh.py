"""Refreshing single months of the report gives what a full rebuild gives, from fewer rows."""

from __future__ import annotations

from datetime import date

import pytest
from pyspark.sql import functions as F

from deskflow.__main__ import main
from deskflow.functions.dates import in_months
from deskflow.plans import report
from deskflow.sources.tables import read_table
from tests.compare import assert_same_bag


@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_report_of_some_months_equals_those_of_the_full_report(spark, folder, request):
    tables = request.getfixturevalue(folder)
    # A snapshot month, one that live rows fill, two in a row, and one outside the sales window.
    months = [date(2016, 3, 1), date(2016, 8, 1), date(2018, 12, 1), date(2019, 1, 1), date(2019, 12, 1)]
    full = report.build_growth_report(spark, tables).where(F.col("report_month").isin(months))
    some = report.build_growth_report(spark, tables, months=months)
    assert_same_bag([tuple(r) for r in some.collect()], [tuple(r) for r in full.collect()], folder)


@pytest.mark.parametrize("table,column,kind", [("occ_cap", "month", "date"), ("desk_transactions", "date_reserved_local", "timestamp_ntz")])
def test_month_ranges_reach_the_scan(spark, sf01, table, column, kind):
    rows = read_table(spark, sf01, table).where(in_months(column, [date(2019, 3, 1), date(2018, 11, 1)], kind, ahead=1))
    plan = rows._jdf.queryExecution().executedPlan().toString()
    pushed = plan.split("PushedFilters:")[1].split("ReadSchema")[0]
    assert f"GreaterThanOrEqual({column}," in pushed and f"LessThan({column}," in pushed
    found = {(d.year, d.month) for (d,) in rows.select(F.col(column).cast("date")).distinct().collect()}
    assert found == {(2018, 11), (2018, 12), (2019, 3), (2019, 4)}


def test_in_months_without_months_holds_for_no_row(spark):
    assert spark.sql("SELECT DATE'2019-01-01' AS d").where(in_months("d", [])).count() == 0


def test_command_line_writes_a_table_that_it_can_refresh(spark, sf01, tmp_path):
    out = str(tmp_path / "report")
    as_of = "2019-07-01T02:00:00"
    assert main(["growth-report", "--tables", sf01, "--out", out, "--as-of", as_of, "--by-month"]) == 0
    before = [tuple(r) for r in report.read_report_by_month(spark, out).collect()]
    assert main(["refresh-report", "--tables", sf01, "--out", out, "--as-of", as_of, "--since", "2019-05-01T00:00:00"]) == 0
    assert_same_bag([tuple(r) for r in report.read_report_by_month(spark, out).collect()], before, "refreshed")

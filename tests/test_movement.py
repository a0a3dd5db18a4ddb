"""Stays, moves, late sales, unusual values, period counts and month close on hand-built rows."""

from __future__ import annotations

import os
from datetime import date, datetime

import pytest

from deskflow.operators.movement import account_survival, region_relocations
from deskflow.operators.outlook import expected_late_sales, unusual_months
from deskflow.operators.periods import account_summaries, period_account_counts
from deskflow.plans.closing import snapshot_freeze
from deskflow.sources.versions import VersionedTable

HOLDINGS = "month date, account_uuid string, region string, desk_occ long"


def month(n: int) -> date:
    return date(2018 + (n - 1) // 12, (n - 1) % 12 + 1, 1)


def test_survival_of_a_hand_computed_curve(spark):
    # Months seen, in a region observed from month 1 to 6; D's gap doesn't end its stay.
    seen = {"A": [1, 2], "B": [1], "C": [3, 4, 5, 6], "D": [1, 5], "E": [6]}
    rows = [(month(m), a, "X", 1) for a, months in seen.items() for m in months] + [(month(2), None, "X", 9), (month(3), "Z", "X", 0)]
    got = {(r.region, r.months_after): (r.at_risk, r.lost, r.survival) for r in account_survival(spark.createDataFrame(rows, HOLDINGS)).collect()}
    curve = {0: (5, 0, 1.0), 1: (4, 1, 3 / 4), 2: (3, 1, 3 / 4 * 2 / 3), 3: (2, 0, 1 / 2), 4: (1, 0, 1 / 2), 5: (1, 1, 0.0)}
    assert got == {(region, k): pytest.approx(v) for region in ("X", "(All)") for k, v in curve.items()}


def test_survival_counts_an_account_once_company_wide(spark):
    rows = [(month(1), "A", "X", 1), (month(2), "A", "Y", 1), (month(3), "B", "Y", 1)]
    got = {(r.region, r.months_after): (r.at_risk, r.lost) for r in account_survival(spark.createDataFrame(rows, HOLDINGS)).collect()}
    assert got == {("X", 0): (1, 0), ("X", 1): (1, 1), ("Y", 0): (2, 0), ("Y", 1): (1, 1),
                   ("(All)", 0): (2, 0), ("(All)", 1): (1, 0), ("(All)", 2): (1, 1)}


def test_relocations_pair_lost_and_gained_desks_in_order(spark):
    rows = [(month(1), "A", "R1", 5), (month(1), "A", "R2", 4), (month(2), "A", "R3", 3), (month(2), "A", "R4", 4), (month(2), "A", "R2", 0),
            (month(1), "B", "R1", 2), (month(2), "B", "R3", 9), (month(4), "B", "R1", 9),  # no move across the empty month
            (month(1), None, "R1", 5), (month(2), None, "R3", 5)]
    got = {(r.month, r.from_region, r.to_region): (r.accounts, r.moved_desks) for r in region_relocations(spark.createDataFrame(rows, HOLDINGS)).collect()}
    assert got == {(month(2), "R1", "R3"): (2, 5), (month(2), "R1", "R4"): (1, 2), (month(2), "R2", "R4"): (1, 2)}


def sale(region, event, recorded, desks):
    return (region, datetime(event.year, event.month, 15), datetime(recorded.year, recorded.month, 20), desks)


def test_late_sales_follow_the_run_off_triangle(spark):
    rows = [sale("X", month(1), month(1), 10), sale("X", month(1), month(2), 5), sale("X", month(1), month(3), 3),
            sale("X", month(2), month(2), 20), sale("Y", month(2), month(3), 20), sale("X", month(3), month(3), 7), sale("X", month(3), month(9), 4),
            sale(None, month(2), month(9), 1), sale("X", month(4), month(4), 99)]
    sales = spark.createDataFrame(rows, "region string, date_reserved_local timestamp_ntz, recorded_at timestamp_ntz, desks_changed long")
    got = {(r.region, r.month): (r.known_sales, r.expected_sales, r.actual_sales) for r in expected_late_sales(sales, month(4)).collect()}
    first, second = (15 + 40) / (10 + 20), 18 / 15
    assert got == {("X", month(1)): (18, 18.0, 18), ("X", month(2)): (20, pytest.approx(20 * second), 20), ("Y", month(2)): (20, pytest.approx(20 * second), 20),
                   ("X", month(3)): (7, pytest.approx(7 * first * second), 11), (None, month(2)): (0, 0.0, 1)}


def test_a_planted_outlier_is_unusual_and_short_series_are_left_alone(spark):
    rows = [(month(n), "X", 0.5 + (n % 12) / 100 + (n // 12) / 1000, None) for n in range(1, 49)] + [(month(n), "Y", n / 10, 1.0) for n in range(1, 24)]
    rows[29] = (month(30), "X", 0.95, None)
    found = unusual_months(spark.createDataFrame(rows, "report_month date, region string, a double, b double"), ("a", "b")).collect()
    assert [(r.report_month, r.region, r.measure) for r in found if r.unusual] == [(month(30), "X", "a")]
    assert {r.unusual for r in found if r.region == "Y"} == {None} and len(found) == 48 + 2 * 23


def test_summaries_answer_periods_within_five_percent(spark):
    counts = [(1, "X", 0, 9000), (2, "X", 6000, 20000), (2, "Y", 0, 3000), (4, "Y", 0, 0)]
    rows = [(month(m), "bom", f"l{region}", f"a{i}") for m, region, a, b in counts for i in range(a, b)] + [(month(4), "bom", "lY", None), (month(4), "eom", "lX", "a1")]
    live = spark.createDataFrame(rows, "month date, bom_or_eom string, location_uuid string, account_uuid string")
    places = spark.createDataFrame([("lX", "X"), ("lY", "Y")], "location_uuid string, region string")
    got = {(r.first_month.month, r.last_month.month, r.region): r.approx_accounts for r in period_account_counts(account_summaries(live, places, ())).collect()}
    want = {(1, 1, "X"): 9000, (1, 2, "X"): 20000, (1, 4, "X"): 20000, (2, 2, "X"): 14000, (2, 4, "X"): 14000,
            (1, 2, "Y"): 3000, (1, 4, "Y"): 3000, (2, 2, "Y"): 3000, (2, 4, "Y"): 3000, (4, 4, "Y"): 0,
            (1, 1, "(All)"): 9000, (1, 2, "(All)"): 20000, (1, 4, "(All)"): 20000, (2, 2, "(All)"): 17000, (2, 4, "(All)"): 17000, (4, 4, "(All)"): 0}
    assert got == {k: pytest.approx(v, rel=0.05) for k, v in want.items()}


def test_freezing_twice_adds_nothing_and_corrections_stay_out(spark, sf01, tmp_path):
    first = snapshot_freeze(spark, sf01, str(tmp_path))
    desks, occupied = (VersionedTable(spark, os.path.join(tmp_path, t)).read() for t in ("snapshot_desks", "snapshot_occupied"))
    given = spark.read.parquet(os.path.join(sf01, "snapshot_occupied.parquet"))
    assert first.count() > 0 and occupied.count() == given.count() + first.count()
    assert desks.exceptAll(spark.read.parquet(os.path.join(sf01, "snapshot_desks.parquet"))).agg({"month": "min"}).first()[0] == date(2017, 10, 1)
    assert snapshot_freeze(spark, sf01, str(tmp_path)).count() == 0
    assert VersionedTable(spark, os.path.join(tmp_path, "snapshot_occupied")).read().count() == occupied.count()

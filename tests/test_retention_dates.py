"""Retention looks one calendar month ahead, whatever days the stored dates fall on."""

from __future__ import annotations

from datetime import date

from deskflow.operators.analytics import retention_decomposition
from deskflow.operators.retention import net_retention

HELD = "month date, account_uuid string, region string, desk_occ bigint"


def test_dates_between_and_month_ends(spark):
    rows = [(date(2019, 1, 1), "A", "East", 4), (date(2019, 1, 15), "A", "East", 9), (date(2019, 2, 1), "A", "East", 4),
            (date(2019, 1, 31), "B", "West", 10), (date(2019, 2, 28), "B", "West", 5), (date(2019, 1, 1), None, "East", 4), (date(2019, 2, 1), None, "East", 4)]
    held = spark.createDataFrame(rows, HELD)
    got = {(r.region, r.month): r.retention_perc for r in net_retention(held).collect()}
    assert got == {("East", date(2019, 1, 1)): 0.5, ("East", date(2019, 1, 15)): None, ("East", date(2019, 2, 1)): None,
                   ("West", date(2019, 1, 31)): 0.5, ("West", date(2019, 2, 28)): None}
    parts = {(r.region, r.month): (r.start_desks, r.kept_desks, r.contraction_desks, r.new_desks) for r in retention_decomposition(held).collect()}
    assert parts["West", date(2019, 1, 31)] == (10, 5, 5, 0)
    assert parts["East", date(2019, 1, 1)] == (4, 4, 0, 0)

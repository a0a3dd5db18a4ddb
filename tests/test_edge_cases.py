"""Edge cases of the report operators on small hand-built tables."""

from __future__ import annotations

from datetime import date, datetime
from decimal import Decimal

import pytest

from deskflow.functions.dates import trailing_window
from deskflow.operators import occupancy, retention, sales, scorecard

AS_OF = datetime(2001, 7, 1, 2, 0, 0)
LOC = "location_uuid string, location_name string, region string, is_joint_venture boolean, opened_month date"
OCC = ("month date, bom_or_eom string, location_uuid string, reservable_uuid string, account_uuid string, "
       "capacity bigint, desk_occ bigint, non_hotdesk_capacity bigint, non_hotdesk_occ bigint")
SNAP_D = "month date, location_uuid string, reservable_uuid string, capacity bigint"
SNAP_O = ("month date, location_uuid string, reservable_uuid string, account_uuid string, "
          "organization_uuid string, real_capacity bigint")
ACC = "account_uuid string, account_name string, organization_uuid string"
TX = ("transaction_id bigint, date_reserved_local timestamp_ntz, account_uuid string, account_name string, "
      "location_uuid string, action_type string, transfer_type string, desks_changed bigint, recorded_at timestamp_ntz")
GOALS = "id bigint, select_grouping string, user_selection string, month date, goal decimal(18,7)"

J, F_, M = date(2001, 1, 1), date(2001, 2, 1), date(2001, 3, 1)


@pytest.fixture()
def locs(spark):
    return spark.createDataFrame([
        ("east", "E", "East", False, None), ("west", "W", "West", False, None),
        ("jv", "J", "East", True, None), ("india", "I", "India", False, None),
        ("nullflag", "N", "East", None, None),
    ], LOC)


def occ_row(month, loc, res, acct, cap, occ, nh_cap=0, nh_occ=0, kind="bom"):
    return (month, kind, loc, res, acct, cap, occ, nh_cap, nh_occ)


def ts(d: date, hour: int = 12) -> datetime:
    return datetime(d.year, d.month, d.day, hour)


def test_zero_target_gives_null_ratio(spark, locs):
    spine = spark.createDataFrame([(J, 6, "East", 10, 5, 0.5, 0.5, 0.0, 0.0, 0.0, 1, 1)],
                                  ", ".join(f"{c} {t}" for c, t in zip(occupancy.SPINE_COLUMNS, [
                                      "date", "int", "string", "bigint", "bigint", "double", "double", "double",
                                      "double", "double", "bigint", "bigint"])))
    targets = spark.createDataFrame([(J, "East", 0)], "month_start_date date, region_name string, members_target_amt bigint")
    row = occupancy.target_attainment(spine, targets).collect()[0]
    assert row["occ_target"] == 0 and row["occ_perc_to_target"] is None


def _spine(spark, locs, snap_rows, live_rows):
    snap_d = spark.createDataFrame(snap_rows, SNAP_D)
    snap_o = spark.createDataFrame([], SNAP_O)
    occ = spark.createDataFrame(live_rows, OCC)
    accounts = spark.createDataFrame([], ACC)
    return occupancy.occupancy_spine(snap_d, snap_o, occ, locs, accounts, ["India"], AS_OF)


def test_snapshot_of_excluded_region_hides_whole_live_month(spark, locs):
    live = [occ_row(J, "east", "r1", "a", 4, 2), occ_row(F_, "east", "r1", "a", 4, 2)]
    spine = _spine(spark, locs, [(J, "india", "r9", 3)], live)
    assert sorted(r["month"] for r in spine.collect()) == [F_]


def test_null_snapshot_month_removes_every_live_row(spark, locs):
    live = [occ_row(J, "east", "r1", "a", 4, 2), occ_row(F_, "east", "r1", "a", 4, 2)]
    spine = _spine(spark, locs, [(None, "east", "r9", 3)], live)
    assert [r["month"] for r in spine.collect()] == [None]


def test_mid_month_snapshot_keeps_its_date_and_hides_nothing(spark, locs):
    live = [occ_row(J, "east", "r1", "a", 4, 2)]
    spine = _spine(spark, locs, [(date(2001, 1, 15), "east", "r9", 3)], live)
    assert sorted(r["month"] for r in spine.collect()) == [J, date(2001, 1, 15)]


def test_live_counts_accounts_without_desks_but_not_their_units(spark, locs):
    occ = spark.createDataFrame([occ_row(J, "east", "u1", "A", 2, 2), occ_row(J, "east", "u2", "B", 1, 0)], OCC)
    accounts = spark.createDataFrame([("A", "a", "O1"), ("B", "b", "O2")], ACC)
    row = occupancy.live_utilization(occ, locs, accounts, ["India"], AS_OF).collect()[0]
    assert row["accounts_count"] == 2 and row["orgs_count"] == 2
    assert row["res_occ_perc_bom"] == 0.5
    assert row["series_month"] == 6


def test_churn_divides_by_live_occupancy(spark, locs):
    churn = spark.createDataFrame([(date(2001, 1, 15), "east", "u1", "A", 2)],
                                  "month date, location_uuid string, reservable_uuid string, account_uuid string, real_capacity bigint")
    occ = spark.createDataFrame([occ_row(J, "east", "u1", "A", 10, 8)], OCC)
    acct = retention.account_occupancy(occ, locs, ["India"])
    row = retention.churn_rate(churn, acct, locs, ["India"], 1000).collect()[0]
    assert (row["month"], row["desk_churn"], row["churn_perc"], row["churn_target"], row["churn_perc_to_target"]) == (
        J, 2, 0.25, 1000, 0.0)
    # Without live occupancy the pair is absent, so the report shows NULL churn.
    assert retention.churn_rate(churn, acct.limit(0), locs, ["India"], 1000).count() == 0


def test_retention_looks_forward_and_ignores_new_accounts(spark, locs):
    occ = spark.createDataFrame([
        occ_row(J, "east", "u1", "A", 10, 10), occ_row(J, "east", "u2", "B", 10, 10),
        occ_row(F_, "east", "u1", "A", 25, 25), occ_row(F_, "east", "u3", "C", 7, 7),
        occ_row(J, "east", "u4", None, 5, 5), occ_row(F_, "east", "u4", None, 5, 5),
    ], OCC)
    got = {r["month"]: r["retention_perc"] for r in
           retention.net_retention(retention.account_occupancy(occ, locs, ["India"])).collect()}
    assert got == {J: pytest.approx(25 / 25), F_: None}


def test_retention_needs_the_next_calendar_month(spark, locs):
    occ = spark.createDataFrame([occ_row(J, "east", "u1", "A", 10, 10), occ_row(M, "east", "u1", "A", 9, 9)], OCC)
    got = {r["month"]: r["retention_perc"] for r in
           retention.net_retention(retention.account_occupancy(occ, locs, ["India"])).collect()}
    assert got == {J: None, M: None}


def test_upgrades_clamp_per_region_but_cancel_globally(spark, locs):
    tx = spark.createDataFrame([
        (1, ts(J), "A", "Acme", "east", "Transfer", "Upgrade", 5, ts(J)),
        (2, ts(J), "A", "Acme", "west", "Transfer", "Downgrade", -3, ts(J)),
    ], TX)
    by_region = {r["region"]: r["upgrades"] for r in sales.account_sales(tx, locs, by_region=True).collect()}
    assert by_region == {"East": 5, "West": 0}
    assert [r["upgrades"] for r in sales.account_sales(tx, locs, by_region=False).collect()] == [2]


def test_sales_drop_jv_null_flags_and_unknown_locations_but_keep_excluded_region(spark, locs):
    tx = spark.createDataFrame([
        (1, ts(J), "A", "n", "east", "Move In", None, 1, ts(J)),
        (2, ts(J), "A", "n", "jv", "Move In", None, 2, ts(J)),
        (3, ts(J), "A", "n", "nowhere", "Move In", None, 4, ts(J)),
        (4, ts(J), "A", "n", "india", "Move In", None, 8, ts(J)),
        (5, ts(J), "A", "n", "nullflag", "Move In", None, 16, ts(J)),
        (6, ts(J), "A", "n", None, "Move In", None, 32, ts(J)),
    ], TX)
    rows = sales.account_sales(tx, locs, by_region=False).collect()
    assert [r["new_sales"] for r in rows] == [9]
    with_jv = sales.account_sales(tx, locs, by_region=False, include_jv=True).collect()
    assert [r["new_sales"] for r in with_jv] == [63]


def test_move_in_with_transfer_type_counts_twice(spark, locs):
    tx = spark.createDataFrame([(1, ts(J), "A", "n", "east", "Move In", "Internal", 3, ts(J))], TX)
    row = sales.account_sales(tx, locs, by_region=True).collect()[0]
    assert (row["new_sales"], row["upgrades"]) == (3, 3)


def test_unmatched_goals_collapse_into_one_null_row(spark, locs):
    tx = spark.createDataFrame([(1, ts(J), "A", "n", "west", "Move In", None, 4, ts(J))], TX)
    goals = spark.createDataFrame([(1, "Region", "East", J, Decimal("50")), (2, "Region", "North", F_, Decimal("7")),
                                   (3, "Global", "Global", J, Decimal("100")), (3, "Global", "Global", J, Decimal("100")),
                                   (4, "Global", "West", J, Decimal("1000"))],
                                  GOALS)
    rows = {(r["region"], r["month"]): r for r in
            sales.regional_sales(sales.account_sales(tx, locs, by_region=True), goals).collect()}
    assert rows[("West", J)]["sales_goal"] == 0.0 and rows[("West", J)]["total_desk_sales"] == 4
    assert rows[(None, None)]["sales_goal"] == 1157.0 and rows[(None, None)]["new_sales"] == 0
    assert len(rows) == 2


def test_goals_count_once_per_id_and_floor_exactly(spark):
    goals = spark.createDataFrame([
        (1, "Region", "East", J, Decimal("10.5")), (1, "Region", "East", J, Decimal("10.5")),
        (2, "Region", "East", J, Decimal("10.5")), (3, "Region", "East", J, None),
        (4, "Region", "West", J, Decimal("0.1234567")), (5, "Region", "West", F_, Decimal("1.005")),
        (None, "Region", "North", J, Decimal("3")),
    ], GOALS)
    got = {(r["user_selection"], r["month"]): r["sales_goal"] for r in sales.goal_sum_once(goals).collect()}
    assert got == {("East", J): 21.0, ("West", J): 0.123456, ("West", F_): 1.005, ("North", J): 0.0}


def test_goal_sum_ignores_join_fan_out(spark):
    goals = spark.createDataFrame([(1, "Region", "East", J, Decimal("2.5")), (2, "Region", "East", J, Decimal("1"))],
                                  GOALS)
    fanned = goals.unionByName(goals).unionByName(goals.where("id = 1"))
    assert [r["sales_goal"] for r in sales.goal_sum_once(fanned).collect()] == [3.5]


def test_trailing_window_uses_local_time():
    assert trailing_window(AS_OF, 12, "America/New_York") == (date(2000, 7, 1), date(2001, 7, 1))
    assert trailing_window(datetime(2001, 7, 1, 5, 0), 12, "America/New_York") == (date(2000, 8, 1), date(2001, 8, 1))


def _score(spark, rows):
    cols = ", ".join(f"{n} {t}" for n, t in scorecard.REPORT_SCHEMA)
    return spark.createDataFrame(rows, cols)


def _region_row(region, cap, occ, nh_cap, nh_occ, accounts):
    return (J, 6, region, cap, occ, occ / cap, occ / cap, float(nh_cap), float(nh_occ), nh_occ / nh_cap,
            None, None, None, None, None, None, None, None, None, accounts, accounts, None, None, None)


def test_company_row_averages_ratios_and_sums_the_non_hot_desk_ratio(spark):
    regions = _score(spark, [_region_row("East", 2, 1, 2, 1, 1), _region_row("West", 100, 90, 100, 90, 1)])
    empty_sales = spark.createDataFrame([], "region string, report_month date, new_sales bigint, upgrades bigint, "
                                            "total_desk_sales bigint, sales_goal double")
    row = scorecard.total_scorecard(regions, empty_sales, "(All)").collect()[0]
    assert row["desk_occ_perc_bom"] == pytest.approx(0.7)
    assert row["nonhd_desk_occ_perc_bom"] == pytest.approx(1.4)
    assert row["accounts_count"] == 2 and row["region"] == "(All)" and row["new_sales"] is None


def test_padding_rows_coexist_with_real_rows(spark):
    pads = scorecard.pad_periods(spark, "East", [J, F_], AS_OF)
    real = _score(spark, [_region_row("East", 2, 1, 2, 1, 1)])
    report = scorecard.union_report(real, pads, pads)
    rows = [r for r in report.collect() if r["report_month"] == J and r["region"] == "East"]
    assert len(rows) == 2
    pad = [r for r in rows if r["desk_cap_bom"] is None][0]
    assert (pad["churn_target"], pad["desk_churn"], pad["churn_perc"], pad["retention_perc"], pad["series_month"]) == (
        0, 0, 0.0, 0.0, 6)
    assert report.count() == 3


def test_dense_ids_number_rows_once_in_month_order(spark, locs):
    tx = spark.createDataFrame([
        (i, ts(m), acct, "n", "east", "Move In", None, 1, ts(m))
        for i, (m, acct) in enumerate([(F_, "B"), (J, "C"), (J, "A"), (F_, "A"), (M, "Z")])
    ], TX)
    rows = sales.account_sales(tx, locs, by_region=True, with_id=True).collect()
    got = sorted((r["id"], r["month"], r["account_uuid"]) for r in rows)
    assert got == [(1, J, "A"), (2, J, "C"), (3, F_, "A"), (4, F_, "B"), (5, M, "Z")]

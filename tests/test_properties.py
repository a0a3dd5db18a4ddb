"""Property tests of the fan-out-safe goal sum and the dense ids."""

from __future__ import annotations

import math
from datetime import date
from decimal import Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from deskflow.operators import sales
from deskflow.sources.tables import Tables

GOALS = "id bigint, select_grouping string, user_selection string, month date, goal decimal(18,7)"
MONTHS = [date(2019, 1, 1), date(2019, 2, 1)]

goal_values = st.one_of(st.none(), st.decimals(min_value=0, max_value=100000, places=7, allow_nan=False))
goal_rows = st.lists(
    st.tuples(st.one_of(st.none(), st.integers(0, 12)), st.sampled_from(["East", "West"]),
              st.sampled_from(MONTHS), goal_values),
    min_size=0, max_size=25,
)


def brute_force(rows):
    value_of = {}
    for gid, sel, month, goal in rows:
        key = (sel, month)
        value_of.setdefault(key, {})
        if gid is not None:
            value_of[key][gid] = goal
    out = {}
    for key, ids in value_of.items():
        micros = sum(math.floor((v if v is not None else Decimal(0)) * 1000000) for v in ids.values())
        out[key] = micros / 1000000.0
    return out


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(goal_rows, st.integers(1, 3))
def test_sum_once_equals_brute_force_under_repetition(spark, rows, repeat):
    # One value per id, as the goal table promises; the repetition mimics a join fan-out.
    first = {}
    rows = [(g, s, m, first.setdefault(g, v) if g is not None else v) for g, s, m, v in rows]
    df = spark.createDataFrame([(g, "Region", s, m, v) for g, s, m, v in rows] * repeat, GOALS)
    want = brute_force(rows)
    got = {(r["user_selection"], r["month"]): r["sales_goal"] for r in sales.goal_sum_once(df).collect()}
    assert got == want


def test_dense_ids_cover_one_to_n(spark, sf01):
    t = Tables(spark, sf01)
    rows = sales.account_sales(t.desk_transactions, t.locations, by_region=True, with_id=True)
    ids = sorted(r["id"] for r in rows.select("id").collect())
    assert ids == list(range(1, len(ids) + 1))


def test_retention_decomposition_adds_up(spark, sf01, odd):
    from deskflow.plans import analytics
    for d in (sf01, odd):
        rows = analytics.retention_decomposition(spark, d).collect()
        assert rows
        by_key = {(r["month"], r["region"]): r for r in rows}
        for r in rows:
            assert r["start_desks"] == r["kept_desks"] + r["contraction_desks"] + r["lost_desks"]
            assert r["end_desks"] == r["kept_desks"] + r["expansion_desks"] + r["new_desks"]
            nxt = by_key.get((date(r["month"].year + r["month"].month // 12, r["month"].month % 12 + 1, 1), r["region"]))
            if nxt is not None:
                assert nxt["start_desks"] == r["end_desks"]

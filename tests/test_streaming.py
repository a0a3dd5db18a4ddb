"""Streaming jobs: restart from the checkpoint, replay of a batch, late rows and corrections.
Accounts, names and domains are made up for the tests."""

from __future__ import annotations

import json
import os
import tempfile
from datetime import date, datetime

from deskflow.operators import sales
from deskflow.sources.sheet import SHEET_SCHEMA, write_sheet
from deskflow.streaming.dedup import KeyedTransactions
from deskflow.streaming.overrides import OverrideRequestStream
from deskflow.streaming.sales import RegionalSalesStream
from tests.compare import assert_same_bag

TX = ("transaction_id bigint, date_reserved_local timestamp_ntz, account_uuid string, account_name string, "
      "location_uuid string, action_type string, transfer_type string, desks_changed bigint, recorded_at timestamp_ntz")
LOC = "location_uuid string, location_name string, region string, is_joint_venture boolean, opened_month date"


def _locs(spark):
    return spark.createDataFrame([("e", "E", "East", False, None), ("w", "W", "West", False, None),
                                  ("j", "J", "East", True, None)], LOC)


def _tx_rows():
    jan, feb = datetime(2019, 1, 10), datetime(2019, 2, 10)
    return [
        [(1, jan, "A", "Acme", "e", "Move In", None, 4, datetime(2019, 1, 11)),
         (2, jan, "A", "Acme", "e", "Transfer", "Upgrade", 5, datetime(2019, 1, 12)),
         (3, jan, "B", "Beta", "w", "Move In", None, 2, datetime(2019, 1, 13))],
        [(4, feb, "A", "Acme", "e", "Transfer", "Downgrade", -7, datetime(2019, 2, 11)),
         (5, feb, "C", "Cee", "j", "Move In", None, 9, datetime(2019, 2, 12))],
        # Late rows for January and a repeated delivery.
        [(6, jan, "A", "Acme", "e", "Transfer", "Downgrade", -3, datetime(2019, 5, 1)),
         (3, jan, "B", "Beta", "w", "Move In", None, 2, datetime(2019, 1, 13)),
         (7, jan, None, None, None, "Move In", None, 1, datetime(2019, 5, 2))],
    ]


def _stream(spark, landing):
    return spark.readStream.schema(TX).option("maxFilesPerTrigger", 1).option("recursiveFileLookup", "true").parquet(landing)


def test_regional_sales_stream_survives_restart_and_replay(spark):
    root = tempfile.mkdtemp(prefix="stream-")
    landing = os.path.join(root, "landing")
    chunks = _tx_rows()
    job = RegionalSalesStream(spark, os.path.join(root, "state"), _locs(spark))
    for i, rows in enumerate(chunks):
        # One file per arrival, so stream batch i is arrival i.
        spark.createDataFrame(rows, TX).coalesce(1).write.parquet(os.path.join(landing, f"arrival-{i}"))
        q = job.start(_stream(spark, landing), availableNow=True)
        q.processAllAvailable()
        q.stop()
    # A batch replayed after a failure replaces its own ledger rows.
    job._apply(spark.createDataFrame(chunks[2], TX), 2)
    all_rows = spark.createDataFrame([r for c in chunks for r in c], TX)
    batch = (sales.account_sales(all_rows, _locs(spark), by_region=True).groupBy("region", "month")
             .sum("new_sales", "upgrades").collect())
    want = [(r[0], r[1], r[2], r[3], r[2] + r[3]) for r in batch]
    assert_same_bag([tuple(r) for r in job.totals().collect()], want, "stream")
    got = {(r["region"], r["month"]): r for r in job.totals().collect()}
    assert got[("East", date(2019, 1, 1))]["upgrades"] == 2
    assert got[("West", date(2019, 1, 1))]["new_sales"] == 4


def test_keyed_table_keeps_latest_version(spark):
    root = tempfile.mkdtemp(prefix="stream-")
    landing = os.path.join(root, "landing")
    day = datetime(2019, 1, 10)
    batches = [
        [(1, day, "A", "n", "e", "Move In", None, 4, datetime(2019, 1, 11)),
         (2, day, "B", "n", "e", "Move In", None, 1, datetime(2019, 1, 11))],
        [(1, day, "A", "n", "e", "Move In", None, 6, datetime(2019, 1, 20)),
         (2, day, "B", "n", "e", "Move In", None, 9, datetime(2019, 1, 5))],
        [(1, day, "A", "n", "e", "Move In", None, 6, datetime(2019, 1, 20)),
         (3, day, "C", "n", "e", "Move In", None, 2, datetime(2019, 2, 1))],
    ]
    job = KeyedTransactions(spark, os.path.join(root, "state"))
    for i, rows in enumerate(batches):
        # One file per arrival, so that the batch replayed below is arrival 1.
        spark.createDataFrame(rows, TX).coalesce(1).write.parquet(os.path.join(landing, f"arrival-{i}"))
        q = job.start(_stream(spark, landing), availableNow=True)
        q.processAllAvailable()
        q.stop()
    job._apply(spark.createDataFrame(batches[1], TX), 1)
    cols = spark.createDataFrame([], TX).columns
    got = {r["transaction_id"]: r["desks_changed"] for r in job.table(cols).collect()}
    assert got == {1: 6, 2: 1, 3: 2}


def test_keyed_table_takes_new_columns_and_keeps_stored_rows(spark):
    job = KeyedTransactions(spark, tempfile.mkdtemp(prefix="stream-"))
    job._apply(spark.createDataFrame([(i, 1, "a") for i in range(20)], "transaction_id long, recorded_at long, x string"), 0)
    job._apply(spark.createDataFrame([(i, 2, "b", "new") for i in range(3)], "transaction_id long, recorded_at long, x string, y string"), 1)
    rows = job.table(["transaction_id", "x", "y"]).collect()
    assert sorted(tuple(r) for r in rows) == [(i, "b", "new") if i < 3 else (i, "a", None) for i in range(20)]


def test_compacted_keyed_table_goes_on_with_later_batches(spark):
    job, schema = KeyedTransactions(spark, tempfile.mkdtemp(prefix="stream-")), "transaction_id long, recorded_at long, x string"
    job.compact()  # nothing to write down yet
    for batch, rows in enumerate([[(1, 1, "a"), (2, 5, "a")], [(1, 2, "b")], [], [(2, 4, "late"), (3, 1, "c")]]):
        job._apply(spark.createDataFrame(rows, schema), batch)
        before = sorted(job.table(["transaction_id", "x"]).collect())
        job.compact()
        job.compact()
        assert sorted(job.table(["transaction_id", "x"]).collect()) == before
    job._apply(spark.createDataFrame([(1, 2, "b")], schema), 1)  # replayed after it was compacted
    assert sorted(map(tuple, job.table(["transaction_id", "x"]).collect())) == [(1, "b"), (2, "a"), (3, "c")]


def _doc(i):
    return json.dumps({"id": f"org-{i}", "name": f"Co {i}", "metrics": {"employees": i}})


def test_override_requests_are_recorded_once(spark):
    root = tempfile.mkdtemp(prefix="stream-")
    landing = os.path.join(root, "landing")
    overrides = spark.createDataFrame([("earlier", "org-0", "c0.example", "R0")],
                                      "decided_by string, organization_uuid string, parent_domain string, company_uuid string")
    profiles = spark.createDataFrame([(f"c{i}.example", _doc(i)) for i in range(1, 4)], "domain string, payload string")
    job = OverrideRequestStream(spark, os.path.join(root, "state"), overrides, profiles)
    sheets = [[("A1", "Acme", "c1.example", "t"), ("R0", "Rec", "c2.example", "t")],
              [("A1", "Acme", "c1.example", "t"), ("A2", "Beta", "nowhere.example", "t")],
              [("A2", "Beta", "c2.example", "t")]]
    for i, rows in enumerate(sheets):
        write_sheet(spark.createDataFrame(rows, SHEET_SCHEMA), os.path.join(landing, f"arrival-{i}"))
        q = job.start(landing, availableNow=True)
        q.processAllAvailable()
        q.stop()
    got = sorted(tuple(r) for r in job.overrides().collect())
    assert got == sorted([("earlier", "org-0", "c0.example", "R0"), ("t", "org-1", "c1.example", "A1"),
                          ("t", "org-2", "c2.example", "A2")])
    assert job.rejects().count() == 1 and job.history().count() == 2
    # Several requests for one account in one batch are recorded once, and the usable one wins.
    requests = [("A3", "Gamma", "nowhere.example", "t"), ("A3", "Gamma", "c3.example", "t"), ("A3", "Gamma", "c3.example", "t")]
    job._apply(spark.createDataFrame(requests, SHEET_SCHEMA), 9)
    assert job.overrides().where("company_uuid = 'A3'").collect() == [("t", "org-3", "c3.example", "A3")]

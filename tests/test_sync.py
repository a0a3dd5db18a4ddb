"""The override sync on small hand-built inputs: gate, duplicates, restart and the CSV
export of the sheet. Names, domains and payloads below are made up for the tests."""

from __future__ import annotations

import json
import os
import tempfile
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from deskflow.config import SyncConfig
from deskflow.operators import enrichment
from deskflow.plans.sync import OverrideSync
from deskflow.sources.sheet import read_sheet, write_sheet

SHEET = "uuid string, name string, parent_domain string, decided_by string"
OVERRIDES = "decided_by string, organization_uuid string, parent_domain string, company_uuid string"
PROFILES = "domain string, payload string, fetched_at timestamp_ntz"
FETCHED = datetime(2019, 6, 1)


def doc(i, metrics, **extra):
    d = {"id": f"org-{i}", "name": f"Company {i}", "domain": f"c{i}.example", "geo": {"city": "Town", "lat": 1.5}}
    if metrics is not ...:
        d["metrics"] = metrics
    d.update(extra)
    return json.dumps(d)


def profiles_df(spark):
    return spark.createDataFrame([
        ("c1.example", doc(1, {"employees": 3}), FETCHED),
        ("c2.example", doc(2, {"employees": None}), FETCHED),
        ("c3.example", doc(3, {}), FETCHED),
        ("c4.example", doc(4, None), FETCHED),
        ("c5.example", doc(5, "n/a"), FETCHED),
        ("c6.example", doc(6, ...), FETCHED),
        ("c7.example", doc(7, {"employees": 9}, geo=None), FETCHED),
        ("c8.example", '{"id": "org-8", "metrics": {"employees": 1', FETCHED),  # truncated on purpose
    ], PROFILES)


def test_gate_tests_key_presence_not_value(spark):
    got = {r["domain"]: (r["parsed"], r["accepted"], r["company_id"])
           for r in enrichment.profile_gate(profiles_df(spark)).collect()}
    assert got["c1.example"] == (True, True, "org-1")
    assert got["c2.example"] == (True, True, "org-2")
    for d in ("c3.example", "c4.example", "c5.example", "c6.example"):
        assert got[d][:2] == (True, False)
    assert got["c8.example"] == (False, False, None)


def test_enrichment_normalizes_only_case_and_surrounding_space(spark):
    sheet = spark.createDataFrame([
        ("A1", "Acme", "  C1.Example \t", "team"), ("A2", "Beta", "www.c1.example", "team"),
        ("A3", "Gamma", "", "team"), ("A4", "Delta", None, "team"),
    ], SHEET)
    got = {r["uuid"]: r["accepted"] for r in enrichment.enrich_by_domain(sheet, profiles_df(spark)).collect()}
    assert got == {"A1": True, "A2": False, "A3": False, "A4": False}


def test_null_geo_flattens_to_null_columns(spark):
    sheet = spark.createDataFrame([("A7", "Eta", "c7.example", "team")], SHEET)
    staged = enrichment.enrich_by_domain(sheet, profiles_df(spark))
    row = enrichment.flatten_profiles(staged.where("accepted"), datetime(2019, 7, 1, 3)).collect()[0]
    assert row["company_id"] == "org-7" and row["city"] is None and row["latitude"] is None
    assert row["employees"] == 9 and row["tech"] is None and row["_run_at"] == datetime(2019, 7, 1, 3)


def test_recorded_and_new_partition_the_sheet_null_safely(spark):
    sheet = spark.createDataFrame([("A1", "x", "c1.example", "t"), ("A1", "x", "c1.example", "t"),
                                   (None, "y", "c2.example", "t"), ("A9", "z", "c2.example", "t")], SHEET)
    overrides = spark.createDataFrame([("t", "o", "d", "A1"), ("t", "o2", "d", "A1"), ("t", "o3", "d", None)], OVERRIDES)
    rec = enrichment.recorded_overrides(sheet, overrides).collect()
    new = enrichment.new_overrides(sheet, overrides).collect()
    assert sorted((r["uuid"] or "") for r in rec) == ["", "A1", "A1"]
    assert [r["uuid"] for r in new] == ["A9"]


def test_alert_body_holds_sorted_compact_json_raw_text_or_null(spark):
    rejected = spark.createDataFrame([
        ("A3", "Gamma", "c3.example", "t", '{"b": 1, "a": {"d": null, "c": "é"}}', False),
        ("A8", "Theta", "c8.example", "t", '{"id": "org-8"', False),
        ("A0", "Zero", "none.example", "t", None, False),
    ], SHEET + ", payload string, accepted boolean")
    rows = {r["uuid"]: r for r in enrichment.rejection_alerts(rejected, "subject").collect()}
    assert '{"a":{"c":"é","d":null},"b":1}' in rows["A3"]["body"]
    assert '{"id": "org-8"' in rows["A8"]["body"]
    assert "\nnull\n" in rows["A0"]["body"] and "Zero" in rows["A0"]["body"] and "A0" in rows["A0"]["body"]
    assert "500" not in rows["A3"]["body"] and rows["A3"]["subject"] == "subject"


def _inputs(spark, folder, sheet_rows, override_rows):
    sheet_path = os.path.join(folder, "sheet")
    write_sheet(spark.createDataFrame(sheet_rows, SHEET), sheet_path)
    ov_path = os.path.join(folder, "org_overrides.parquet")
    spark.createDataFrame(override_rows, OVERRIDES).write.parquet(ov_path)
    prof_path = os.path.join(folder, "company_profiles.parquet")
    profiles_df(spark).write.parquet(prof_path)
    return sheet_path, ov_path, prof_path


def test_sync_duplicates_restart_and_second_run(spark):
    folder = tempfile.mkdtemp(prefix="sync-")
    sheet_rows = [("A1", "Acme", "c1.example", "team"), ("A1", "Acme", "c1.example", "team"),
                  ("A2", "Beta", "c2.example", "team"), ("B1", "Bee", "c1.example", "team"),
                  ("A3", "Gamma", "c3.example", "team"), ("R1", "Rec", "new.example", "team")]
    paths = _inputs(spark, folder, sheet_rows, [("earlier", "org-x", "old.example", "R1")])
    out = os.path.join(folder, "out")
    first = OverrideSync(spark, *paths, out)
    first.write_history(first.stage())  # stop after the history write
    job = OverrideSync(spark, *paths, out)
    table = job.run()
    rows = sorted(tuple(r) for r in table.collect())
    assert rows == sorted([("earlier", "org-x", "old.example", "R1"), ("team", "org-1", "c1.example", "A1"),
                           ("team", "org-1", "c1.example", "A1"), ("team", "org-2", "c2.example", "A2"),
                           ("team", "org-1", "c1.example", "B1")])
    assert job.history().count() == 4 and job.rejects().count() == 1
    # Next day: the new table is the input; only the rejected request comes back.
    nxt = OverrideSync(spark, paths[0], os.path.join(out, "org_overrides"), paths[2], out, SyncConfig(run_at=datetime(2019, 7, 2, 3)))
    assert nxt.run().count() == table.count()
    assert nxt.rejects().count() == 1 and nxt.history().count() == 0


def test_rerun_without_rows_clears_its_partition_and_keeps_others(spark):
    from deskflow.sources.sinks import UnsafeWriteError, latest_run, read_run, run_path, run_written, write_run
    path = os.path.join(tempfile.mkdtemp(prefix="runs-"), "t")
    rows = spark.range(3)
    write_run(rows, path, "a")
    write_run(rows, path, "b")
    write_run(rows.limit(0), path, "b")
    assert read_run(spark, path, "a", rows.schema).count() == 3 and read_run(spark, path, "b", rows.schema).count() == 0
    assert run_written(spark, path, "b") and not run_written(spark, path, "c") and latest_run(spark, path, "b") == "a"
    with pytest.raises(UnsafeWriteError):
        write_run(read_run(spark, path, "a", rows.schema), path, "a", [run_path(path, "a")])


def test_work_tables_are_deleted(spark):
    from deskflow.sources.sinks import write_work_table
    table = write_work_table(spark.range(3))
    assert table.frame.count() == 3 and os.path.exists(table.path.removeprefix("file:"))
    table.drop()
    assert not os.path.exists(table.path.removeprefix("file:"))


@pytest.mark.parametrize("payload, parsed", [('{"a":1}', True), (' {"a": [1]}\n', True), ('{"a":1} xyz', False), ('{"a":1}{"b":2}', False),
                                             ('{"a":1},{"b":2}', False), ('{"a":1},"b":2', False), ('{"a":1', False), ("[1]", False), (None, False)])
def test_gate_accepts_one_json_object_only(spark, payload, parsed):
    from deskflow.functions.profiles import parse_payload
    df = spark.createDataFrame([(payload,)], "payload string")
    assert df.select(parse_payload("payload").isNotNull()).first()[0] == parsed


def test_history_and_alerts_are_recorded_by_run(spark, sf01):
    from deskflow.plans.enrichment import flatten_profiles, rejection_alerts
    root = tempfile.mkdtemp(prefix="records-")
    for query, name in ((flatten_profiles, "history_path"), (rejection_alerts, "rejects_path")):
        path = os.path.join(root, name)
        rows = [query(spark, sf01, **{name: path}).count() for _ in range(2)]
        stored = spark.read.parquet(path)
        assert rows[0] == rows[1] == stored.count() > 0 and stored.select("run_id").distinct().count() == 1


def test_empty_batch_keeps_table_and_schema(spark):
    folder = tempfile.mkdtemp(prefix="sync-")
    paths = _inputs(spark, folder, [("R1", "Rec", "c1.example", "team")], [("earlier", "org-x", "old.example", "R1")])
    job = OverrideSync(spark, *paths, os.path.join(folder, "out"))
    table = job.run()
    assert table.columns == ["decided_by", "organization_uuid", "parent_domain", "company_uuid"]
    assert [tuple(r) for r in table.collect()] == [("earlier", "org-x", "old.example", "R1")]
    assert job.history().count() == 0 and len(job.history().columns) == 58


def test_sheet_export_round_trip_keeps_values_as_typed(spark):
    folder = tempfile.mkdtemp(prefix="sheet-")
    rows = [("u1", " Acme, Inc. ", '"quoted" domain', "line\nbreak"), ("u2", "Ünïcødé 株式会社 شركة", "", None),
            (None, "trailing  ", "  www.X.example", "team")]
    write_sheet(spark.createDataFrame(rows, SHEET), os.path.join(folder, "export"))
    got = sorted((tuple(r) for r in read_sheet(spark, os.path.join(folder, "export")).collect()), key=str)
    want = sorted([("u1", " Acme, Inc. ", '"quoted" domain', "line\nbreak"), ("u2", "Ünïcødé 株式会社 شركة", None, None),
                   (None, "trailing  ", "  www.X.example", "team")], key=str)
    assert got == want


def test_sync_laws_on_sf001(spark, sf01):
    sheet = spark.read.parquet(os.path.join(sf01, "override_sheet.parquet"))
    overrides = spark.read.parquet(os.path.join(sf01, "org_overrides.parquet"))
    profiles = spark.read.parquet(os.path.join(sf01, "company_profiles.parquet"))
    rec, new = enrichment.recorded_overrides(sheet, overrides), enrichment.new_overrides(sheet, overrides)
    assert rec.count() + new.count() == sheet.count()
    assert rec.unionByName(new).exceptAll(sheet).count() == 0
    staged = enrichment.enrich_by_domain(new, profiles)
    assert staged.count() == new.count()
    assert staged.where(F.col("accepted")).count() + staged.where(~F.col("accepted")).count() == new.count()


def test_gate_quarantines_unparsable_payloads(spark):
    from deskflow.plans.enrichment import profile_gate
    folder = tempfile.mkdtemp(prefix="gate-")
    profiles_df(spark).write.parquet(os.path.join(folder, "company_profiles.parquet"))
    quarantine = os.path.join(folder, "quarantine")
    gate = profile_gate(spark, folder, quarantine_path=quarantine)
    assert gate.count() == 8
    assert [r["domain"] for r in spark.read.parquet(quarantine).collect()] == ["c8.example"]


def test_profiles_read_from_json_lines(spark):
    from deskflow.sources.profiles import read_profiles
    folder = tempfile.mkdtemp(prefix="profiles-")
    lines = [json.dumps({"domain": "c1.example", "payload": json.loads(doc(1, {"employees": 3})),
                         "fetched_at": "2019-06-01 00:00:00"}),
             json.dumps({"domain": "c3.example", "payload": json.loads(doc(3, {})), "fetched_at": "2019-06-01 00:00:00"}),
             ""]
    spark.createDataFrame([(ln,) for ln in lines], "value string").write.text(os.path.join(folder, "landing"))
    prof = read_profiles(spark, os.path.join(folder, "landing"), "jsonl")
    got = {r["domain"]: (r["accepted"], r["company_id"]) for r in enrichment.profile_gate(prof).collect()}
    assert got == {"c1.example": (True, "org-1"), "c3.example": (False, "org-3")}
    assert prof.where("fetched_at IS NULL").count() == 0

"""Versioned result tables: failed writes, versions without rows and runs that follow each other."""

from __future__ import annotations

from datetime import datetime, timedelta

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from deskflow.config import ReportConfig, SyncConfig
from deskflow.plans import report
from deskflow.plans.sync import OverrideSync, sync_request_log
from deskflow.sources.sinks import UnsafeWriteError
from deskflow.sources.versions import NoVersionError, VersionedTable
from tests.test_sync import OVERRIDES, SHEET, profiles_df


def values(df):
    return sorted(r[0] for r in df.collect())


def test_readers_see_the_last_complete_version(spark, tmp_path):
    table = VersionedTable(spark, f"{tmp_path}/t")
    with pytest.raises(NoVersionError):
        table.read()
    table.publish(spark.range(3), "a")
    opened = table.read()
    broken = spark.range(0, 1000, 1, 4).select(F.when(F.col("id") == 999, F.raise_error(F.lit("stop")).cast("long")).otherwise(F.col("id")).alias("id"))
    with pytest.raises(PySparkException, match="stop"):
        table.publish(broken, "b")
    assert values(table.read()) == [0, 1, 2]
    table.publish(table.read().where("id > 0"), "b")  # from the table itself
    table.publish(spark.range(9).where("id > 9"), "c")
    assert values(opened) == [0, 1, 2] and values(table.read("b")) == [1, 2] and values(table.read()) == []
    table.publish(spark.range(1), "a")  # an older run is repeated
    assert table.folder(before="c") == table.folder("b") and table.folder(before="b") == table.folder("a") == table.folder()
    assert [p[1] for p in table.publications()] == ["a", "b", "c", "a"]
    with pytest.raises(ValueError):
        table.publish(spark.range(1), "a/b")


def test_failed_refresh_leaves_the_report(spark, tmp_path):
    path, config = f"{tmp_path}/report", ReportConfig()
    rows = spark.createDataFrame([(datetime(2019, m, 1).date(), "US East", m) for m in range(1, 7)], "report_month date, region string, new_sales long")
    report.publish_report(rows, path, config)
    fails = rows.withColumn("new_sales", F.when(F.col("new_sales") == 2, F.raise_error(F.lit("stop")).cast("long")).otherwise(0))
    with pytest.raises(PySparkException, match="stop"):
        report.publish_report(fails, path, config)
    assert [r.new_sales for r in report.read_growth_report(spark, path).collect()] == [6, 5, 4, 3, 2, 1]
    with pytest.raises(UnsafeWriteError):
        report.publish_report(rows, path, config, inputs=[path])


def test_day_without_rows_does_not_stop_the_next(spark, tmp_path):
    spark.createDataFrame([], OVERRIDES).write.parquet(f"{tmp_path}/overrides")
    profiles_df(spark).write.parquet(f"{tmp_path}/profiles")
    out, own = f"{tmp_path}/out", f"{tmp_path}/out/org_overrides"
    first = OverrideSync(spark, spark.createDataFrame([], SHEET), f"{tmp_path}/overrides", f"{tmp_path}/profiles", out, SyncConfig(run_at=datetime(2019, 7, 1, 3)))
    assert first.run().count() == 0
    sheet = spark.createDataFrame([("A1", "Acme", "c1.example", "team")], SHEET)
    second = OverrideSync(spark, sheet, own, f"{tmp_path}/profiles", out, SyncConfig(run_at=datetime(2019, 7, 2, 3)))
    assert [r.organization_uuid for r in second.run().collect()] == ["org-1"]


def test_request_log_is_worked_off_day_by_day(spark, tmp_path):
    spark.createDataFrame([("old", "org-9", "x.example", "R1")] * 2, OVERRIDES).write.parquet(f"{tmp_path}/overrides")
    profiles_df(spark).write.parquet(f"{tmp_path}/profiles")
    rows = [  # made-up requests: id, hours after the first run, account, domain
        (1, -5, "A1", "c3.example"), (1, -5, "A1", "c3.example"), (2, 1, "A1", "c1.example"), (3, 2, "A1", " C2.example"), (4, 30, "A1", "c7.example"),
        (5, 0, "A2", "c2.example"), (6, 100, "A3", "c1.example"), (7, -1, "R1", "c1.example"), (8, -1, None, "c1.example"), (9, 5, None, "c2.example"),
    ]
    start = datetime(2019, 6, 18, 3)
    log = spark.createDataFrame([(i, start + timedelta(hours=h), a, "Name", d, "team") for i, h, a, d in rows],
                                "request_id long, requested_at timestamp_ntz, uuid string, name string, parent_domain string, decided_by string")
    days = [start + timedelta(days=n) for n in range(3)]
    for _ in range(2):  # repeating the period changes nothing
        table = sync_request_log(spark, log, f"{tmp_path}/overrides", f"{tmp_path}/profiles", f"{tmp_path}/out", days)
        got = sorted((r.company_uuid or "", r.organization_uuid) for r in table.collect())
        assert got == [("", "org-1"), ("A1", "org-1"), ("A1", "org-2"), ("A2", "org-2"), ("R1", "org-9"), ("R1", "org-9")]
        history = spark.read.parquet(f"{tmp_path}/out/profile_history").groupBy("run_id").count()
        assert {str(r.run_id): r["count"] for r in history.collect()} == {"20190618T030000": 1, "20190619T030000": 3}
    with pytest.raises(ValueError):
        sync_request_log(spark, log, f"{tmp_path}/overrides", f"{tmp_path}/profiles", f"{tmp_path}/out", [])

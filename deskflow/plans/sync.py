"""The daily override sync as a restartable job.

Order of work, each step keyed by the run id (the run's wall-clock time):

1. ``stage``: classify the new requests (anti join against recorded overrides, join to the
   landed profiles, gate) and write the batch. A restart reuses a written stage, so every
   later step sees the same batch even if the inputs moved on.
2. ``write_history``: the accepted requests' flattened profiles, replacing this run's
   partition of the history table.
3. ``write_rejects``: alert rows of the rejected requests, replacing this run's partition.
4. ``write_overrides``: the recorded overrides plus this run's entries, written last as
   this run's version of the override table.

The output folder's own override table may be the input: each day then goes on from the
version that the run before it wrote, whether that version or the run has rows or not.

A stop after any step is repaired by running the job again with the same ``run_at``; no
step appends twice, and no step writes onto a path the run reads.
"""

from __future__ import annotations

import os
from collections.abc import Iterable
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deskflow.config import SyncConfig
from deskflow.functions.profiles import PROFILE_FIELDS
from deskflow.operators import enrichment
from deskflow.sources.profiles import read_profiles
from deskflow.sources.schemas import struct
from deskflow.sources.sheet import read_sheet
from deskflow.sources.sinks import checkpoint, read_run, run_id_of, run_written, write_run
from deskflow.sources.versions import VersionedTable

STAGED_SCHEMA = struct([("uuid", "string"), ("name", "string"), ("parent_domain", "string"),
                        ("decided_by", "string"), ("payload", "string"), ("accepted", "boolean")])
HISTORY_SCHEMA = struct([(c, t) for c, _, t in PROFILE_FIELDS] + [("tech", "string"), ("_run_at", "timestamp_ntz")])
REJECTS_SCHEMA = struct([("uuid", "string"), ("name", "string"), ("parent_domain", "string"),
                         ("subject", "string"), ("body", "string")])
OVERRIDES_SCHEMA = struct([("decided_by", "string"), ("organization_uuid", "string"),
                           ("parent_domain", "string"), ("company_uuid", "string")])


class OverrideSync:
    """One run of the sync: inputs, output folder and the run time. The sheet is the path of its CSV
    export or a frame with the sheet's columns."""

    def __init__(self, spark: SparkSession, sheet: str | DataFrame, overrides_path: str,
                 profiles_path: str, out_root: str, config: SyncConfig | None = None,
                 profiles_format: str = "parquet"):
        self.spark = spark
        self.config = config or SyncConfig()
        self.run_at: datetime = self.config.run_at
        self.run_id = run_id_of(self.run_at)
        self.sheet = sheet
        self.overrides_path = overrides_path
        self.profiles_path = profiles_path
        self.profiles_format = profiles_format
        self.out_root = out_root.rstrip("/")
        self.staged_path = os.path.join(self.out_root, "staged_requests")
        self.history_path = os.path.join(self.out_root, "profile_history")
        self.rejects_path = os.path.join(self.out_root, "rejects")
        self.overrides_out = VersionedTable(spark, os.path.join(self.out_root, "org_overrides"))
        if os.path.normpath(overrides_path) == os.path.normpath(self.overrides_out.path):
            # The sync's own table has a version for each run: go on from the one before.
            self.overrides_path = self.overrides_out.folder(before=self.run_id)

    @property
    def inputs(self) -> list[str]:
        sheet = [self.sheet] if isinstance(self.sheet, str) else []
        return [*sheet, self.overrides_path, self.profiles_path]

    def _overrides(self) -> DataFrame:
        return self.spark.read.parquet(self.overrides_path).select(*OVERRIDES_SCHEMA.fieldNames())

    def classify(self) -> DataFrame:
        """New requests with their payload and the gate's decision (not written)."""
        sheet = read_sheet(self.spark, self.sheet) if isinstance(self.sheet, str) else self.sheet
        profiles = read_profiles(self.spark, self.profiles_path, self.profiles_format)
        return enrichment.enrich_by_domain(enrichment.new_overrides(sheet, self._overrides()), profiles)

    def staged(self) -> DataFrame:
        return read_run(self.spark, self.staged_path, self.run_id, STAGED_SCHEMA)

    def stage(self) -> DataFrame:
        """Write the classified batch once per run and return it as written."""
        if not run_written(self.spark, self.staged_path, self.run_id):
            write_run(self.classify(), self.staged_path, self.run_id, self.inputs)
        return self.staged()

    def write_history(self, staged: DataFrame) -> None:
        rows = enrichment.flatten_profiles(staged.where(F.col("accepted")), self.run_at)
        write_run(rows, self.history_path, self.run_id, self.inputs)

    def write_rejects(self, staged: DataFrame) -> None:
        rows = enrichment.rejection_alerts(staged.where(~F.col("accepted")), self.config.alert_subject)
        write_run(rows, self.rejects_path, self.run_id, self.inputs)

    def write_overrides(self, staged: DataFrame) -> None:
        entries = enrichment.override_entries(staged.where(F.col("accepted")))
        table = self._overrides().unionByName(entries)
        self.overrides_out.publish(table, self.run_id, self.inputs)

    def history(self) -> DataFrame:
        return read_run(self.spark, self.history_path, self.run_id, HISTORY_SCHEMA)

    def rejects(self) -> DataFrame:
        return read_run(self.spark, self.rejects_path, self.run_id, REJECTS_SCHEMA)

    def overrides(self) -> DataFrame:
        """This run's version of the override table."""
        return self.overrides_out.read(self.run_id, OVERRIDES_SCHEMA)

    def run(self) -> DataFrame:
        staged = self.stage()
        self.write_history(staged)
        self.write_rejects(staged)
        self.write_overrides(staged)
        return self.overrides()


def sync_request_log(spark: SparkSession, requests: DataFrame, overrides_path: str, profiles_path: str,
                     out_root: str, run_times: Iterable[datetime]) -> DataFrame:
    """Run the sync once for each of ``run_times``, on the sheet as it stood then, and return the last
    override table. Catches up on missed days, or replays a period.

    ``requests`` logs the rows added to the sheet: the sheet's columns, ``request_id`` and
    ``requested_at``. Deliveries of one ``request_id`` count once. The first run starts from
    ``overrides_path`` and each other one from the version of the run before it.
    """
    logged = checkpoint(requests.dropDuplicates(["request_id"]))
    job = None
    for run_at in sorted(run_times):
        sheet = logged.where(F.col("requested_at") < F.lit(run_at.isoformat(sep=" ")).cast("timestamp_ntz"))
        start = job.overrides_out.path if job else overrides_path
        job = OverrideSync(spark, sheet.select(*enrichment.SHEET_COLUMNS), start, profiles_path, out_root, SyncConfig(run_at=run_at))
        job.run()
    if job is None:
        raise ValueError("no run times given")
    return job.overrides()


def override_sync(spark: SparkSession, sheet_path: str, overrides_path: str, profiles_path: str,
                  out_root: str, config: SyncConfig | None = None) -> DataFrame:
    """Run the sync and return the new override table."""
    return OverrideSync(spark, sheet_path, overrides_path, profiles_path, out_root, config).run()


def override_sync_retry(spark: SparkSession, sheet_path: str, overrides_path: str,
                        profiles_path: str, out_root: str, config: SyncConfig | None = None) -> DataFrame:
    """Recovery drill: a run that stops after writing its history, then a full rerun with
    the same run time. Returns the final override table; raises if the history or the
    rejects hold anything but one clean run's rows."""
    first = OverrideSync(spark, sheet_path, overrides_path, profiles_path, out_root, config)
    first.write_history(first.stage())
    job = OverrideSync(spark, sheet_path, overrides_path, profiles_path, out_root, config)
    result = job.run()
    staged = job.staged()
    accepted = staged.where(F.col("accepted")).count()
    if job.history().count() != accepted or job.rejects().count() != staged.count() - accepted:
        raise RuntimeError("sync restart left duplicate or missing history or reject rows")
    return result

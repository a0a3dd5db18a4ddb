"""Queries over the override sheet, the recorded overrides and the landed profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deskflow.config import SyncConfig
from deskflow.operators import enrichment
from deskflow.plans.sync import HISTORY_SCHEMA, REJECTS_SCHEMA
from deskflow.sources.sinks import default_output, read_run, replace_table, run_id_of, write_run
from deskflow.sources.tables import Tables


def recorded_overrides(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sheet requests whose account already has a recorded override."""
    t = Tables(spark, tables_dir)
    return enrichment.recorded_overrides(t.override_sheet, t.org_overrides)


def new_overrides(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sheet requests whose account has no recorded override yet."""
    t = Tables(spark, tables_dir)
    return enrichment.new_overrides(t.override_sheet, t.org_overrides)


def profile_gate(spark: SparkSession, tables_dir: str, quarantine_path: str | None = None) -> DataFrame:
    """Parse and gate every landed company payload. Unparsable payloads are written with
    their domain to a quarantine table (replaced on each run) before the gate's results
    are returned."""
    t = Tables(spark, tables_dir)
    path = quarantine_path or default_output(spark, "profile_quarantine", tables_dir)
    replace_table(enrichment.unparsable_profiles(t.company_profiles), path, inputs=[t.path("company_profiles")])
    return enrichment.profile_gate(t.company_profiles)


def enrich_by_domain(spark: SparkSession, tables_dir: str) -> DataFrame:
    """New requests with their domain's payload and the gate's decision."""
    t = Tables(spark, tables_dir)
    return enrichment.enrich_by_domain(new_overrides(spark, tables_dir), t.company_profiles)


def _accepted(spark: SparkSession, tables_dir: str) -> DataFrame:
    return enrich_by_domain(spark, tables_dir).where(F.col("accepted"))


def history_rows(spark: SparkSession, tables_dir: str, config: SyncConfig | None = None) -> DataFrame:
    """History rows of the accepted new requests, without recording them."""
    return enrichment.flatten_profiles(_accepted(spark, tables_dir), (config or SyncConfig()).run_at)


def flatten_profiles(spark: SparkSession, tables_dir: str, config: SyncConfig | None = None,
                     history_path: str | None = None) -> DataFrame:
    """Record the history rows of the accepted new requests under the run and return them as
    written. A retry of the run replaces its rows."""
    c = config or SyncConfig()
    path = history_path or default_output(spark, "profile_history", tables_dir)
    write_run(history_rows(spark, tables_dir, c), path, run_id_of(c.run_at))
    return read_run(spark, path, run_id_of(c.run_at), HISTORY_SCHEMA)


def override_entries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Override rows of the accepted new requests."""
    return enrichment.override_entries(_accepted(spark, tables_dir))


def rejection_alerts(spark: SparkSession, tables_dir: str, config: SyncConfig | None = None,
                     rejects_path: str | None = None) -> DataFrame:
    """Record alerts for the rejected new requests under the run and return them as written. A
    retry of the run replaces them."""
    c = config or SyncConfig()
    rejected = enrich_by_domain(spark, tables_dir).where(~F.col("accepted"))
    path = rejects_path or default_output(spark, "rejects", tables_dir)
    write_run(enrichment.rejection_alerts(rejected, c.alert_subject), path, run_id_of(c.run_at))
    return read_run(spark, path, run_id_of(c.run_at), REJECTS_SCHEMA)

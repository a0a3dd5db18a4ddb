"""Incremental enrichment of account-to-organization override requests.

New requests (sheet rows whose account has no recorded override) are joined to the landed
company profile of their domain, gated on the profile's content, and split into accepted
rows (history + override entries) and rejected rows (alerts). Everything is set-based: the
anti join runs first so only new requests are enriched, and JSON is parsed after the join.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deskflow.functions.profiles import (
    PROFILE_FIELDS, field, has_employees_key, normalize_domain, parse_payload, text_id,
)

SHEET_COLUMNS = ("uuid", "name", "parent_domain", "decided_by")
OVERRIDE_COLUMNS = ("decided_by", "organization_uuid", "parent_domain", "company_uuid")


def _recorded_accounts(overrides: DataFrame) -> DataFrame:
    return overrides.select("company_uuid").distinct()


def recorded_overrides(sheet: DataFrame, overrides: DataFrame) -> DataFrame:
    """Sheet rows whose account already has an override (NULL matches NULL)."""
    rec = _recorded_accounts(overrides)
    return sheet.join(rec, sheet["uuid"].eqNullSafe(rec["company_uuid"]), "left_semi").select(*SHEET_COLUMNS)


def new_overrides(sheet: DataFrame, overrides: DataFrame) -> DataFrame:
    """Sheet rows whose account has no override yet: the work of this run."""
    rec = _recorded_accounts(overrides)
    return sheet.join(rec, sheet["uuid"].eqNullSafe(rec["company_uuid"]), "left_anti").select(*SHEET_COLUMNS)


def profile_gate(profiles: DataFrame) -> DataFrame:
    """Per landed profile: whether the payload parses as a JSON object, whether it passes
    the gate (``metrics`` holds an ``employees`` key) and its text id."""
    doc = parse_payload("payload")
    return profiles.select("domain", doc.alias("_doc")).select(
        "domain",
        F.col("_doc").isNotNull().alias("parsed"),
        (F.col("_doc").isNotNull() & has_employees_key(F.col("_doc"))).alias("accepted"),
        text_id(F.col("_doc")).alias("company_id"),
    )


def unparsable_profiles(profiles: DataFrame) -> DataFrame:
    """Landed profiles whose payload is not a single well-formed JSON object, with their
    domain and raw text, for quarantine."""
    return profiles.where(parse_payload("payload").isNull()).select("domain", "payload", "fetched_at")


def enrich_by_domain(requests: DataFrame, profiles: DataFrame) -> DataFrame:
    """Each request with the payload of its domain's profile and the gate's decision.

    Requests match profiles on the trimmed, lower-cased typed domain. Only profiles of
    requested domains are read, and each is parsed and gated once however many requests
    name it; profiles are unique per domain, so requests are never multiplied.
    """
    req = requests.withColumn("_domain", normalize_domain("parent_domain"))
    wanted = req.select("_domain").where(F.col("_domain").isNotNull()).distinct()
    prof = profiles.select(F.col("domain").alias("_domain"), "payload").join(wanted, "_domain", "left_semi")
    doc = parse_payload("payload")
    gated = prof.select("_domain", "payload", (doc.isNotNull() & has_employees_key(doc)).alias("_ok"))
    return req.join(gated, "_domain", "left").select(
        *SHEET_COLUMNS, "payload", F.coalesce(F.col("_ok"), F.lit(False)).alias("accepted")
    )


def flatten_profiles(accepted: DataFrame, run_at: datetime) -> DataFrame:
    """One history row per accepted request: the document's fields as typed columns, a NULL
    ``tech`` column and the run time."""
    doc = F.col("_doc")
    return accepted.select(parse_payload("payload").alias("_doc")).select(
        *[field(doc, path, typ).alias(col) for col, path, typ in PROFILE_FIELDS],
        F.lit(None).cast("string").alias("tech"),
        F.lit(run_at.isoformat(sep=" ")).cast("timestamp_ntz").alias("_run_at"),
    )


def override_entries(accepted: DataFrame) -> DataFrame:
    """Account -> organization rows; the organization is the profile's id as text and the
    domain stays as typed in the sheet."""
    return accepted.select(
        "decided_by",
        field(parse_payload("payload"), "id", "string").alias("organization_uuid"),
        "parent_domain",
        F.col("uuid").alias("company_uuid"),
    )


ALERT_TEMPLATE = (
    "Hello!\n"
    "The organization override requested for account %s (uuid: %s) was not applied: the "
    "domain %s found no company profile with an employee count.\n"
    "The domain may be wrong. The profile lookup returned:\n%s\n"
    "Please correct the domain in the sheet; the request is retried on the next run."
)


def rejection_alerts(rejected: DataFrame, subject: str) -> DataFrame:
    """Alert rows for rejected requests. The body holds the payload as compact JSON with
    keys sorted at every level, the raw text when it does not parse, and ``null`` when the
    domain had no profile."""
    shown = F.when(F.col("payload").isNull(), F.lit("null")).otherwise(
        F.coalesce(F.to_json(F.try_parse_json("payload")), F.col("payload"))
    )
    return rejected.select(
        "uuid",
        "name",
        "parent_domain",
        F.lit(subject).alias("subject"),
        F.format_string(ALERT_TEMPLATE, F.col("name"), F.col("uuid"), F.col("parent_domain"), shown).alias("body"),
    )


"""Queries that help with rejected override requests, and the reach into mapped companies."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deskflow.functions.dates import month_start
from deskflow.operators import matching
from deskflow.operators.common import bom_rows
from deskflow.operators.profiles import profile_alias_index
from deskflow.sources.sinks import checkpoint
from deskflow.sources.tables import Tables


def _accepted(t: Tables) -> DataFrame:
    """The accepted profiles without their documents, parsed once for all uses."""
    return checkpoint(matching.accepted_profiles(t.company_profiles))


def domain_suggestions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Known company domains at most one typing mistake from each rejected domain."""
    t = Tables(spark, tables_dir)
    accepted = _accepted(t)
    return matching.domain_suggestions(matching.rejected_requests(t.override_requests, accepted), accepted, profile_alias_index(t.company_profiles))


def rejected_name_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Known companies whose name resembles the account name of a rejected request."""
    t = Tables(spark, tables_dir)
    accepted = _accepted(t)
    return matching.name_matches(matching.rejected_requests(t.override_requests, accepted), accepted)


def company_penetration(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Desks that each mapped company occupies per month, against its number of employees."""
    t = Tables(spark, tables_dir)
    occupied = bom_rows(t.occ_cap).where("desk_occ > 0").groupBy(month_start("month").alias("month"), "account_uuid").agg(F.sum("desk_occ").alias("desk_occ"))
    return matching.company_penetration(matching.accepted_profiles(t.company_profiles), t.org_overrides, occupied)

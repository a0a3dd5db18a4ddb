"""Queries over the landed company profiles and the profile history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from deskflow.functions.profiles import HISTORY_COLUMNS
from deskflow.operators import profiles
from deskflow.plans import enrichment
from deskflow.sources.tables import Tables


def profile_alias_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every domain and alias of a valid profile mapped to its company id."""
    return profiles.profile_alias_index(Tables(spark, tables_dir).company_profiles)


def org_domain_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Domains grouped into organizations through shared profiles and aliases."""
    return profiles.domain_clusters(profile_alias_index(spark, tables_dir), spark)


def approx_employee_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of company size per sector."""
    return profiles.employee_quantiles(Tables(spark, tables_dir).company_profiles)


def profile_field_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of this run's profile history rows that fill each field."""
    fields = [c for c in HISTORY_COLUMNS if c not in ("tech", "_run_at")]
    return profiles.field_coverage(enrichment.history_rows(spark, tables_dir), fields)

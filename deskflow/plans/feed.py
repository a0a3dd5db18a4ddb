"""Transaction feed queries: the clean feed, late arrivals and restated sales."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from deskflow.operators import feed
from deskflow.sources.tables import Tables

# Cutoff of the bundled restatement check: sales as reported at the start of 2019.
RESTATEMENT_CUTOFF = datetime(2019, 1, 1, 0, 0, 0)


def transaction_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per transaction id, its latest delivered version."""
    return feed.latest_versions(Tables(spark, tables_dir).desk_transactions)


def late_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Late arrivals per event month."""
    return feed.late_transactions(Tables(spark, tables_dir).desk_transactions)


def sales_restatement(spark: SparkSession, tables_dir: str, cutoff: datetime = RESTATEMENT_CUTOFF) -> DataFrame:
    """Region-months whose desk sales changed since ``cutoff``."""
    t = Tables(spark, tables_dir)
    return feed.sales_restatement(t.desk_transactions, t.locations, cutoff)

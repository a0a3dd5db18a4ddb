"""Landed answers of the company lookup.

Profiles land either as a table (``domain``, ``payload`` text, ``fetched_at``) or as JSON
lines, one ``{"domain": ..., "payload": {...}, "fetched_at": ...}`` object per line. JSON
lines are read as text and split with ``get_json_object``, so the payload keeps its exact
content as JSON text and no schema is inferred from the documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_profiles(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Profiles as (domain, payload, fetched_at); ``fmt`` is 'parquet' or 'jsonl'."""
    if fmt == "parquet":
        return spark.read.parquet(path).select("domain", "payload", "fetched_at")
    if fmt == "jsonl":
        line = F.col("value")
        return spark.read.text(path).where(F.trim(line) != F.lit("")).select(
            F.get_json_object(line, "$.domain").alias("domain"),
            F.get_json_object(line, "$.payload").alias("payload"),
            F.get_json_object(line, "$.fetched_at").cast("timestamp_ntz").alias("fetched_at"),
        )
    raise ValueError(f"unknown profile format {fmt!r}")

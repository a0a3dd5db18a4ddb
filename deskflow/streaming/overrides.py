"""Override requests processed as they are added to the sheet.

New sheet export files arrive in a folder and are read as a stream with the sheet's fixed
schema. Each micro-batch is one sync run keyed by its batch id: its requests are checked
against the base override table plus the entries of earlier batches, enriched, and its
history, rejects and override entries replace that batch's partitions. A request whose
account was mapped by an earlier batch is not recorded again; a replayed batch rewrites
only its own partitions.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from deskflow.config import SyncConfig
from deskflow.operators import enrichment
from deskflow.sources.sheet import CSV_OPTIONS, SHEET_SCHEMA
from deskflow.sources.sinks import read_if_written, write_run
from deskflow.plans.sync import HISTORY_SCHEMA, OVERRIDES_SCHEMA, REJECTS_SCHEMA


class OverrideRequestStream:
    """Stream state and output tables under one folder."""

    def __init__(self, spark: SparkSession, root: str, overrides: DataFrame, profiles: DataFrame,
                 config: SyncConfig | None = None):
        self.spark = spark
        self.config = config or SyncConfig()
        self.base = overrides.select(*OVERRIDES_SCHEMA.fieldNames())
        self.profiles = profiles.select("domain", "payload")
        self.entries_path = os.path.join(root, "override_entries")
        self.history_path = os.path.join(root, "profile_history")
        self.rejects_path = os.path.join(root, "rejects")
        self.checkpoint = os.path.join(root, "_checkpoint")

    def _entries(self) -> DataFrame:
        return read_if_written(self.spark, self.entries_path, StructType(list(OVERRIDES_SCHEMA.fields)).add("run_id", "string"))

    @staticmethod
    def run_id(batch_id: int) -> str:
        return f"batch{batch_id:012d}"

    def _apply(self, batch: DataFrame, batch_id: int) -> None:
        rid = self.run_id(batch_id)
        earlier = self._entries().where(F.col("run_id") < F.lit(rid)).drop("run_id")
        recorded = self.base.unionByName(earlier)
        staged = enrichment.enrich_by_domain(enrichment.new_overrides(batch, recorded), self.profiles)
        # One request for each account, as if they had come in batches of their own; one that is
        # accepted comes first.
        best = Window.partitionBy("uuid").orderBy(F.desc("accepted"), "parent_domain", "name", "decided_by")
        staged = staged.withColumn("_rank", F.row_number().over(best)).where("_rank = 1 OR uuid IS NULL").drop("_rank").persist()
        try:
            accepted, rejected = staged.where(F.col("accepted")), staged.where(~F.col("accepted"))
            write_run(enrichment.flatten_profiles(accepted, self.config.run_at), self.history_path, rid)
            write_run(enrichment.rejection_alerts(rejected, self.config.alert_subject), self.rejects_path, rid)
            write_run(enrichment.override_entries(accepted), self.entries_path, rid)
        finally:
            staged.unpersist()

    def start(self, sheet_folder: str, **trigger) -> StreamingQuery:
        requests = (self.spark.readStream.schema(SHEET_SCHEMA).options(**CSV_OPTIONS)
                    .option("maxFilesPerTrigger", 1).option("recursiveFileLookup", "true").csv(sheet_folder))
        return (requests.writeStream.foreachBatch(self._apply)
                .option("checkpointLocation", self.checkpoint).trigger(**trigger).start())

    def overrides(self) -> DataFrame:
        """The override table: the base rows plus every batch's entries."""
        return self.base.unionByName(self._entries().drop("run_id"))

    def history(self) -> DataFrame:
        return self.spark.read.schema(HISTORY_SCHEMA).parquet(self.history_path)

    def rejects(self) -> DataFrame:
        return self.spark.read.schema(REJECTS_SCHEMA).parquet(self.rejects_path)


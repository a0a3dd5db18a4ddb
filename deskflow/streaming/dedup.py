"""Streaming upsert of the transaction feed into a table keyed by transaction id.

Each batch only appends: it writes its latest version of every id as a partition of its own, so a
batch costs what it holds, however large the table is. Reading the table picks the latest version
of each id over all batches. ``compact`` writes that state down from time to time, and later reads
start from it. A replayed batch replaces its own partition, so a failure at any point leaves the
same table.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from deskflow.operators.feed import latest_versions
from deskflow.sources.sinks import latest_run, run_written, write_run


class KeyedTransactions:
    """The keyed table and its stream state under one folder."""

    def __init__(self, spark: SparkSession, root: str, key: str = "transaction_id", order: str = "recorded_at"):
        self.spark = spark
        self.key = key
        self.order = order
        self.batches_path = os.path.join(root, "batches")
        self.compacted_path = os.path.join(root, "compacted")
        self.checkpoint = os.path.join(root, "_checkpoint")

    def _apply(self, batch: DataFrame, batch_id: int) -> None:
        write_run(latest_versions(batch, self.key, self.order), self.batches_path, f"batch{batch_id:012d}")

    def start(self, transactions: DataFrame, **trigger) -> StreamingQuery:
        return (transactions.writeStream.foreachBatch(self._apply)
                .option("checkpointLocation", self.checkpoint).trigger(**trigger).start())

    def _last_written(self, path: str) -> str | None:
        """The last partition at ``path`` that was written to the end."""
        run = latest_run(self.spark, path, before="~")
        while run and not run_written(self.spark, path, run):
            run = latest_run(self.spark, path, before=run)
        return run

    def _latest(self) -> DataFrame:
        """Latest versions of all ids, with the columns of all batches so far."""
        def read(path: str) -> DataFrame:
            return self.spark.read.option("mergeSchema", "true").parquet(path)

        rows, compacted = read(self.batches_path), self._last_written(self.compacted_path)
        if compacted:
            stored = read(self.compacted_path).where(F.col("run_id") == compacted)
            rows = rows.where(F.col("run_id") > compacted).unionByName(stored, allowMissingColumns=True)
        return latest_versions(rows.drop("run_id"), self.key, self.order)

    def compact(self) -> None:
        """Write down the table as of the last batch. Run it while the stream is stopped. Files of
        earlier batches and compactions are no longer read; remove them by the store's own rules."""
        last = self._last_written(self.batches_path)
        if last and last != self._last_written(self.compacted_path):
            write_run(self._latest(), self.compacted_path, last)

    def table(self, columns: list[str]) -> DataFrame:
        """One row per id: its latest version."""
        return self._latest().select(*columns)

"""Regional monthly desk sales kept current from the transaction feed read as a stream.

Upgrades are clamped per (month, account, name, region) group, so totals cannot simply add
batch results. Each batch instead writes its account-group partial sums to a ledger
partitioned by (month, batch id), then recomputes the regional totals of the months it
touched from the ledger, replacing those months' partitions of the totals table. Late rows,
however late, just touch an older month.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from deskflow.functions.dates import month_start
from deskflow.operators.sales import MOVE_IN, sales_rows

KEYS = ["month", "account_uuid", "account_name", "region"]


def batch_partials(batch: DataFrame, locations: DataFrame, include_jv: bool) -> DataFrame:
    """Account-group sums of one batch: move-in desks and net transfer desks."""
    d = F.col("desks_changed")
    return (
        sales_rows(batch, locations, include_jv)
        .withColumn("month", month_start("date_reserved_local"))
        .groupBy(*KEYS)
        .agg(
            F.sum(F.when(F.col("action_type") == F.lit(MOVE_IN), d).otherwise(0)).alias("new_sales"),
            F.sum(F.when(F.col("transfer_type").isNotNull(), d).otherwise(0)).alias("net_transfer"),
        )
    )


def totals_from_ledger(ledger: DataFrame) -> DataFrame:
    """Regional totals from account-group partial sums of any number of batches."""
    net = F.col("net_transfer")
    return (
        ledger.groupBy(*KEYS)
        .agg(F.sum("new_sales").alias("new_sales"), F.sum("net_transfer").alias("net_transfer"))
        .groupBy("region", "month")
        .agg(F.sum("new_sales").alias("new_sales"),
             F.sum(F.when(net > 0, net).otherwise(0)).alias("upgrades"))
        .select("region", "month", "new_sales", "upgrades",
                (F.col("new_sales") + F.col("upgrades")).alias("total_desk_sales"))
    )


class RegionalSalesStream:
    """Tables of the streaming regional sales under one folder."""

    def __init__(self, spark: SparkSession, root: str, locations: DataFrame, include_jv: bool = False):
        self.spark = spark
        self.locations = locations
        self.include_jv = include_jv
        self.ledger_path = os.path.join(root, "ledger")
        self.totals_path = os.path.join(root, "totals")
        self.checkpoint = os.path.join(root, "_checkpoint")

    def _apply(self, batch: DataFrame, batch_id: int) -> None:
        # Each partitioned write below is clustered by month first, so a batch adds a few files
        # per month rather than one per task and month. Accounts split a month over several tasks.
        partials = batch_partials(batch, self.locations, self.include_jv).withColumn(
            "batch_id", F.lit(batch_id)).persist()
        try:
            (partials.repartition("month", F.pmod(F.xxhash64("account_uuid"), F.lit(8))).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
             .partitionBy("month", "batch_id").parquet(self.ledger_path))
            # The touched months are a calendar-bounded list; filtering on them as literals
            # prunes the ledger to those month partitions.
            months = [r["month"] for r in partials.select("month").distinct().collect()]
            if not months:
                return
            # Read back with the declared schema: an empty batch leaves no data files.
            ledger = self.spark.read.schema(partials.schema).parquet(self.ledger_path).where(
                F.col("month").isin(months))
            (totals_from_ledger(ledger).repartition("month").write.mode("overwrite")
             .option("partitionOverwriteMode", "dynamic").partitionBy("month").parquet(self.totals_path))
        finally:
            partials.unpersist()

    def start(self, transactions: DataFrame, **trigger) -> StreamingQuery:
        """Start consuming a streaming frame of transactions; ``trigger`` is passed to
        ``DataStreamWriter.trigger``."""
        return (transactions.writeStream.foreachBatch(self._apply)
                .option("checkpointLocation", self.checkpoint).trigger(**trigger).start())

    def totals(self) -> DataFrame:
        """Current regional totals: region, month, new_sales, upgrades, total_desk_sales."""
        schema = "region string, new_sales bigint, upgrades bigint, total_desk_sales bigint, month date"
        return self.spark.read.schema(schema).parquet(self.totals_path).select(
            "region", F.col("month").cast("date").alias("month"),
            F.col("new_sales").cast("bigint"), F.col("upgrades").cast("bigint"),
            F.col("total_desk_sales").cast("bigint"),
        )

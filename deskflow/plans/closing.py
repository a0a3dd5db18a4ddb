"""Month close: check the desk balance and freeze live months."""

from __future__ import annotations

import os
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deskflow.functions.dates import month_start
from deskflow.operators import closing, feed
from deskflow.operators.common import bom_rows
from deskflow.sources.sinks import new_work_folder
from deskflow.sources.tables import Tables
from deskflow.sources.versions import VersionedTable


def occupancy_rollforward(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Opening desks plus the month's transactions against the desks at month end, per region."""
    t = Tables(spark, tables_dir)
    return closing.occupancy_rollforward(t.occ_cap, feed.latest_versions(t.desk_transactions), t.locations)


def snapshot_freeze(spark: SparkSession, tables_dir: str, out_path: str | None = None) -> DataFrame:
    """Add the live months after the last snapshot to both snapshot tables, so that later corrections
    of live data can't change them; returns the rows added to the occupancy snapshot.

    The extended tables are published under ``out_path`` and named after the last frozen month. Each
    run goes on from there and the first one from the input tables, so rows once frozen stay as they
    are and a second run adds none. Without ``out_path`` the tables last as long as the process.
    """
    t = Tables(spark, tables_dir)
    root = out_path or new_work_folder(spark)
    given = [getattr(t, name).agg(F.max(month_start("month"))).first()[0] for name in ("snapshot_desks", "snapshot_occupied")]
    newest = bom_rows(t.occ_cap).agg(F.max(month_start("month"))).first()[0]

    def freeze(name: str, rows_of) -> DataFrame:
        """Extend one table; each has its own log, so a run that stopped between them is made good."""
        stored = VersionedTable(spark, os.path.join(root, name))
        frozen = stored.publications()
        until = date.fromisoformat(frozen[-1][1]) if frozen else max((m for m in given if m), default=None)
        rows = rows_of(closing.live_after(t.occ_cap, until))
        if newest is None or until and newest <= until:
            return rows  # without rows
        stored.publish((stored.read() if frozen else getattr(t, name)).unionByName(rows), newest.isoformat(), inputs=[t.path("occ_cap"), t.path("accounts")])
        return stored.read().where(F.lit(True) if until is None else month_start("month") > F.lit(until.isoformat()).cast("date"))

    freeze("snapshot_desks", closing.frozen_capacity)
    added = freeze("snapshot_occupied", lambda live: closing.frozen_occupancy(live, t.accounts))
    return added.select("month", "location_uuid", "reservable_uuid", "account_uuid", "organization_uuid", "real_capacity")

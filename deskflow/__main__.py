"""Command line: run the daily jobs or any query against a folder of tables.

    python -m deskflow growth-report --tables DIR --out PATH [--as-of 2019-07-01T02:00:00] [--by-month]
    python -m deskflow current --table PATH       (the folder of the version that readers should open)
    python -m deskflow refresh-report --tables DIR --out PATH --since 2019-05-01T00:00:00  (a table written --by-month)
    python -m deskflow override-sync --sheet CSV_DIR --overrides PATH --profiles PATH --out DIR [--run-at ...]
    python -m deskflow query NAME --tables DIR --out PATH

Run it with ``spark-submit -m``-style launchers or plain ``python`` where pyspark is
installed; the session takes its settings from the environment (spark-defaults, --conf).
"""

from __future__ import annotations

import argparse
import sys
from datetime import datetime

from pyspark.sql import SparkSession

from deskflow.config import ReportConfig, SyncConfig
from deskflow.plans import analytics, closing, enrichment, feed, matching, profiles, quality, report, sync, trends
from deskflow.sources.tables import table_path
from deskflow.sources.versions import VersionedTable

QUERY_MODULES = (report, enrichment, quality, feed, analytics, profiles, matching, trends, closing)


def _query(name: str):
    for mod in QUERY_MODULES:
        fn = getattr(mod, name, None)
        if callable(fn) and getattr(fn, "__module__", "") == mod.__name__ and not name.startswith("_"):
            return fn
    raise SystemExit(f"unknown query {name!r}")


def main(argv: list[str] | None = None) -> int:
    p = argparse.ArgumentParser(prog="deskflow")
    sub = p.add_subparsers(dest="cmd", required=True)
    g = sub.add_parser("growth-report")
    g.add_argument("--tables", required=True)
    g.add_argument("--out", required=True)
    g.add_argument("--as-of", type=datetime.fromisoformat, default=None)
    g.add_argument("--by-month", action="store_true", help="store one partition per month, which refresh-report needs")
    v = sub.add_parser("current")
    v.add_argument("--table", required=True, help="a growth report or an org_overrides table of the sync")
    r = sub.add_parser("refresh-report")
    r.add_argument("--tables", required=True)
    r.add_argument("--out", required=True)
    r.add_argument("--since", type=datetime.fromisoformat, required=True)
    r.add_argument("--as-of", type=datetime.fromisoformat, default=None)
    s = sub.add_parser("override-sync")
    s.add_argument("--sheet", required=True)
    s.add_argument("--overrides", required=True)
    s.add_argument("--profiles", required=True)
    s.add_argument("--out", required=True)
    s.add_argument("--run-at", type=datetime.fromisoformat, default=None)
    s.add_argument("--profiles-format", choices=["parquet", "jsonl"], default="parquet")
    q = sub.add_parser("query")
    q.add_argument("name")
    q.add_argument("--tables", required=True)
    q.add_argument("--out", required=True)
    args = p.parse_args(argv)

    spark = SparkSession.builder.appName(f"deskflow-{args.cmd}").getOrCreate()
    if args.cmd in ("growth-report", "refresh-report"):
        cfg = ReportConfig(as_of=args.as_of) if args.as_of else ReportConfig()
        if args.cmd == "growth-report" and args.by_month:
            inputs = [table_path(args.tables, n) for n in report.REPORT_INPUTS]
            report.write_report_by_month(report.build_growth_report(spark, args.tables, cfg), args.out, inputs)
        elif args.cmd == "growth-report":
            report.write_growth_report(spark, args.tables, args.out, cfg)
        else:
            months = report.refresh_report_months(spark, args.tables, args.out, args.since, cfg)
            print("rewrote months:", ", ".join(m.isoformat() for m in months) or "none")
    elif args.cmd == "current":
        print(VersionedTable(spark, args.table).folder())
    elif args.cmd == "override-sync":
        cfg = SyncConfig(run_at=args.run_at) if args.run_at else SyncConfig()
        sync.OverrideSync(spark, args.sheet, args.overrides, args.profiles, args.out, cfg,
                          profiles_format=args.profiles_format).run()
    else:
        _query(args.name)(spark, args.tables).write.mode("overwrite").parquet(args.out)
    return 0


if __name__ == "__main__":
    sys.exit(main())

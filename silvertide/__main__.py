"""Command line: run a Silver job against landed tables.

    python -m silvertide refresh --root /data/bronze --as-of 2024-07-01T00:00:00Z \\
        --run-id 2024-07-01 [--group staging|snapshots|all] [--env dev]
    python -m silvertide stage order_headers --root ... --as-of ... --run-id ...
    python -m silvertide snapshot customers --root ... --as-of ... --run-id ... [--appended-only]
    python -m silvertide freshness --root ... --as-of ...

On a cluster, submit this file with the package zipped in ``--py-files``.

Silver tables go to ``silvertide.lake.root`` (or under spark.checkpoint.dir).
Results are printed as JSON lines.
"""

from __future__ import annotations

import argparse
import json
import sys
from datetime import datetime

from pyspark.sql import SparkSession

from silvertide import specs
from silvertide.context import CORRECTED, PARITY, SYNCED, RunContext
from silvertide.operators.quality import failed_rules
from silvertide.plans.history import run_snapshot
from silvertide.plans.monitoring import freshness
from silvertide.plans.refresh import ALL, SNAPSHOTS, STAGING, refresh
from silvertide.plans.replicas import sync_extracts
from silvertide.plans.staging import run_staging
from silvertide.plans.storage import Lake, configure
from silvertide.sources.bronze import read_landed


def _clock(text: str) -> datetime:
    return datetime.fromisoformat(text.replace("Z", "+00:00"))


def _parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="silvertide")
    sub = p.add_subparsers(dest="command", required=True)
    for name in ("refresh", "stage", "snapshot", "freshness"):
        c = sub.add_parser(name)
        if name in ("stage", "snapshot"):
            c.add_argument("table")
        c.add_argument("--root", required=True, help="folder of landed tables")
        c.add_argument("--as-of", required=True, type=_clock, help="run clock, ISO 8601 (UTC if no offset)")
        if name != "freshness":
            c.add_argument("--run-id", required=True)
            c.add_argument("--env", default="prod")
            c.add_argument("--mode", default=PARITY, choices=[PARITY, CORRECTED])
        if name == "refresh":
            c.add_argument("--group", default=ALL, choices=[ALL, STAGING, SNAPSHOTS])
            c.add_argument("--fail-on-error", action=argparse.BooleanOptionalAction, default=True,
                           help="exit with 1 if an error-severity rule fails")
        if name == "snapshot":
            c.add_argument("--appended-only", action="store_true")
    return p


def _print(df) -> None:
    for row in df.toLocalIterator():
        print(json.dumps(row.asDict(), default=str))


def main(argv: list[str] | None = None, spark: SparkSession | None = None) -> int:
    args = _parser().parse_args(argv)
    spark = configure(spark or SparkSession.builder.appName("silvertide").getOrCreate())
    if args.command == "freshness":
        tables = {s.name: (read_landed(spark, args.root, s),
                           specs.EXTRACTED_AT if s is specs.CAMPAIGN_EXTRACTS else SYNCED, s.system)
                  for s in specs.LANDED_SPECS}
        _print(freshness(tables, args.as_of))
        return 0
    ctx = RunContext(args.as_of, args.run_id, env=args.env, mode=args.mode)
    lake = Lake(spark)
    if args.command == "refresh":
        bronze = {s.name: read_landed(spark, args.root, s) for s in specs.LANDED_SPECS
                  if s is not specs.CAMPAIGN_EXTRACTS}
        extracts = read_landed(spark, args.root, specs.CAMPAIGN_EXTRACTS)
        bronze["campaigns"] = sync_extracts(lake, extracts, specs.CAMPAIGNS, specs.EXTRACTED_AT)
        counts, graded = refresh(lake, bronze, ctx, group=args.group)
        _print(counts)
        if args.fail_on_error and failed_rules(graded):
            return 1
    elif args.command == "stage":
        spec = specs.spec(args.table)
        result = run_staging(lake, read_landed(spark, args.root, spec), spec, ctx)
        print(json.dumps({"table": f"{result.schema}.{result.model}", "skipped": result.skipped,
                          "rows": result.table.count()}))
    else:
        spec = specs.spec(args.table)
        h = run_snapshot(lake, read_landed(spark, args.root, spec), spec, ctx, appended_only=args.appended_only)
        print(json.dumps({"table": spec.model, "versions": h.count()}))
    return 0


if __name__ == "__main__":
    sys.exit(main())

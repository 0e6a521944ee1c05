"""Command line: ``python -m hiremart <command>`` (or through spark-submit).

Commands:

* ``refresh SOURCE DEST [--marts ...]`` - refresh the marts of a destination
  tenant from a source tenant and print one status row per mart.
* ``load-batches SOURCE DEST [--mart M] [--batch-size N] [--batches-per-wave N] [--max-waves N]`` -
  batch-wise, resumable load of one mart; prints the per-batch audit.
* ``report NAME SOURCE OUT`` - run one report or building block and write
  its rows as Parquet to OUT.

The session comes from the environment (spark-submit options or
``spark-defaults.conf``); set ``spark.checkpoint.dir`` to a shared folder.
"""

from __future__ import annotations

import argparse
import sys

from hiremart.jobs.batched import BATCHES_PER_WAVE, load_in_batches, run_audit
from hiremart.jobs.refresh import MARTS, RefreshFailed, refresh_tenant
from hiremart.plans import blocks, ingest, offer_backtest, offers, quality, reports, timelines
from hiremart.session import build_session

REPORT_MODULES = (reports, timelines, quality, blocks, ingest, offers, offer_backtest)


def _report(name: str):
    for module in REPORT_MODULES:
        fn = getattr(module, name, None)
        if callable(fn) and getattr(fn, "__module__", "") == module.__name__:
            return fn
    raise SystemExit(f"unknown report {name!r}")


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="hiremart", description="Recruiting marts and reports on Spark")
    commands = parser.add_subparsers(dest="command", required=True)
    refresh = commands.add_parser("refresh", help="refresh marts into a destination tenant")
    refresh.add_argument("source")
    refresh.add_argument("dest")
    refresh.add_argument("--marts", nargs="+", choices=MARTS, default=list(MARTS))
    batches = commands.add_parser("load-batches", help="batch-wise, resumable load of one mart")
    batches.add_argument("source")
    batches.add_argument("dest")
    batches.add_argument("--mart", choices=MARTS, default="qualified_apls")
    batches.add_argument("--batch-size", type=int, default=500)
    batches.add_argument("--batches-per-wave", type=int, default=BATCHES_PER_WAVE)
    batches.add_argument("--max-waves", type=int, default=None)
    report = commands.add_parser("report", help="write one report as Parquet")
    report.add_argument("name")
    report.add_argument("source")
    report.add_argument("out")
    args = parser.parse_args(argv)

    spark = build_session()
    if args.command == "refresh":
        try:
            refresh_tenant(spark, args.source, args.dest, tuple(args.marts)).show(truncate=False)
        except RefreshFailed as failure:
            if failure.report is not None:
                failure.report.show(truncate=False)
            print(f"refresh failed: {failure}", file=sys.stderr)
            return 1
    elif args.command == "load-batches":
        run_dir, done = load_in_batches(spark, args.source, args.dest, args.mart, args.batch_size,
                                        args.batches_per_wave, args.max_waves)
        run_audit(spark, run_dir).orderBy("batch_id").show(truncate=False)
        print(f"run {run_dir}: {'complete' if done else 'stopped, rerun to continue'}")
    else:
        _report(args.name)(spark, args.source).write.mode("errorifexists").parquet(args.out)
    return 0


if __name__ == "__main__":
    sys.exit(main())

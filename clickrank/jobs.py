"""Command-line jobs, for ``spark-submit`` or ``python -m clickrank.jobs``.

    category-top10 INPUT --store DIR [--quarantine DIR] [--strict] [--as-written] [-n 10]
    area-top3      INPUT --store DIR [--quarantine DIR] [--strict] [--as-written] [-n 3] [--sep S]
    load-events    INPUT --out DIR [--strict]
    funnel-update  INPUT --state DIR               (count newly landed files once into running totals)
    store-refresh  INPUT --state DIR               (nightly: count new files, publish both rankings together)
    query          NAME --tables DIR --out DIR     (any query of clickrank.plans.catalog)

INPUT is a folder (or glob) of JSON-lines files.  The reports publish their
ranking to the cell store as a full refresh that replaces the old table only
after the run succeeds; invalid lines are set aside with their file name and
line number, or fail the job under ``--strict``.  Checkpoints go to
``spark.checkpoint.dir``.
"""

from __future__ import annotations

import argparse
import sys

from clickrank.plans.catalog import QUERIES
from clickrank.plans.raw_reports import run_area_report, run_category_report, run_load
from clickrank.session import build_session
from clickrank.sinks.incremental import IncrementalFunnel
from clickrank.sinks.nightly import StoreRefresh
from clickrank.sources.lines import input_paths, read_numbered_lines, scan_lines


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="clickrank.jobs", description=__doc__,
                                     formatter_class=argparse.RawDescriptionHelpFormatter)
    sub = parser.add_subparsers(dest="job", required=True)
    for name, default_n in (("category-top10", 10), ("area-top3", 3)):
        p = sub.add_parser(name)
        p.add_argument("input")
        p.add_argument("--store", required=True)
        p.add_argument("--quarantine")
        p.add_argument("--strict", action="store_true")
        p.add_argument("--as-written", action="store_true")
        p.add_argument("-n", type=int, default=default_n)
        if name == "area-top3":
            p.add_argument("--sep", default="")
    p = sub.add_parser("load-events")
    p.add_argument("input")
    p.add_argument("--out", required=True)
    p.add_argument("--strict", action="store_true")
    p = sub.add_parser("funnel-update")
    p.add_argument("input")
    p.add_argument("--state", required=True)
    p = sub.add_parser("store-refresh")
    p.add_argument("input")
    p.add_argument("--state", required=True)
    p = sub.add_parser("query")
    p.add_argument("name", choices=sorted(QUERIES))
    p.add_argument("--tables", required=True, help="folder holding <table>.parquet inputs")
    p.add_argument("--out", required=True)
    return parser


def main(argv: list[str] | None = None) -> int:
    args = _parser().parse_args(argv)
    spark = build_session(f"clickrank-{args.job}")
    if args.job == "query":
        QUERIES[args.name](spark, args.tables).write.mode("errorifexists").parquet(args.out)
        return 0
    if args.job == "store-refresh":
        job = StoreRefresh(spark, args.state)
        print(f"{job.run(args.input)} new files; {job.lost_rows().count()} area rows lost to a shared row key")
        return 0
    if args.job in ("category-top10", "area-top3"):
        lines = scan_lines(spark, input_paths(args.input))
    else:
        lines = read_numbered_lines(spark, args.input, full_names=args.job == "funnel-update")
    if args.job == "funnel-update":
        job = IncrementalFunnel(spark, args.state)
        job.update(lines)
        job.totals().orderBy("category_id").show(50, truncate=False)
        return 0
    if args.job == "category-top10":
        ranking = run_category_report(lines, args.store, args.quarantine, strict=args.strict, n=args.n,
                                      as_written=args.as_written)
    elif args.job == "area-top3":
        ranking = run_area_report(lines, args.store, args.quarantine, strict=args.strict, n=args.n,
                                  as_written=args.as_written, sep=args.sep)
    else:
        ranking = run_load(lines, args.out, strict=args.strict)
    ranking.show(50, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())

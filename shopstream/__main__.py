"""Command-line entry point, for ``spark-submit`` or ``python -m shopstream``.

    python -m shopstream job top_viewed_report --tables /data/feed --out /out/top_viewed
    python -m shopstream report-flow --drops /drops --work /work --reports /reports
    python -m shopstream publish --drops /drops --work /work [--archive /archive] [--continuous]
    python -m shopstream compact --log /work/product_totals --keys productid
    python -m shopstream list
"""

from __future__ import annotations

import argparse
import sys

from shopstream.plans import activity, feeds, flows, insights, streams, text
from shopstream.session import build_session
from shopstream.streaming.feeds import publish_drop_files
from shopstream.streaming.sinks import compact_changelog

MODULES = (activity, feeds, flows, insights, streams, text)


def batch_jobs() -> dict:
    """Every job of the form (spark, tables_dir) -> DataFrame, by name."""
    jobs = {}
    for module in MODULES:
        for name in dir(module):
            fn = getattr(module, name)
            if name.startswith("_") or not callable(fn) or getattr(fn, "__module__", None) != module.__name__:
                continue
            code = getattr(fn, "__code__", None)
            if code is not None and code.co_varnames[:2] == ("spark", "tables_dir"):
                jobs[name] = fn
    return jobs


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="shopstream")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the batch jobs")
    job = sub.add_parser("job", help="run one batch job and write its result as Parquet")
    job.add_argument("name")
    job.add_argument("--tables", required=True, help="folder of <table>.parquet")
    job.add_argument("--out", help="output folder; prints the first rows when omitted")
    flow = sub.add_parser("report-flow", help="dropped files to the three reports")
    flow.add_argument("--drops", required=True)
    flow.add_argument("--work", required=True)
    flow.add_argument("--reports", required=True)
    flow.add_argument("--max-files-per-trigger", type=int, default=None)
    flow.add_argument("--archive")
    publish = sub.add_parser("publish", help="publish dropped files to the topic folders")
    publish.add_argument("--drops", required=True)
    publish.add_argument("--work", required=True)
    publish.add_argument("--archive")
    publish.add_argument("--continuous", action="store_true", help="keep polling every 60 seconds")
    compact = sub.add_parser("compact", help="compact a changelog folder to its latest row per key")
    compact.add_argument("--log", required=True, help="changelog folder of batch_id=<n> folders")
    compact.add_argument("--keys", required=True, help="comma-separated key columns")
    args = parser.parse_args(argv)

    jobs = batch_jobs()
    if args.command == "list":
        print("\n".join(sorted(jobs)))
        return 0
    spark = build_session()
    if args.command == "job":
        if args.name not in jobs:
            parser.error(f"unknown job {args.name!r}; see 'list'")
        result = jobs[args.name](spark, args.tables)
        if args.out:
            result.write.mode("overwrite").parquet(args.out)
        else:
            result.show(20, truncate=False)
    elif args.command == "report-flow":
        flows.run_report_flow(
            spark, args.drops, args.work, out_dir=args.reports,
            max_files_per_trigger=args.max_files_per_trigger, archive_dir=args.archive,
        ).show(40, truncate=False)
    elif args.command == "compact":
        covered = compact_changelog(spark, args.log, [k.strip() for k in args.keys.split(",") if k.strip()])
        print("nothing to compact" if covered is None else f"compacted through batch {covered}")
    elif args.command == "publish":
        publish_drop_files(spark, args.drops, args.work, archive_dir=args.archive, continuous=args.continuous)
        if args.continuous:
            spark.streams.awaitAnyTermination()
    return 0


if __name__ == "__main__":
    sys.exit(main())

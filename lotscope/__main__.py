"""Run one job or query on a table folder from the command line.

    python -m lotscope daily_report_run /data/crawl --show 20
    python -m lotscope scrape_run_listings /data/crawl --output /data/out/listings

Without ``--output`` the first ``--show`` rows are printed; with it the
result is written there as Parquet (the folder must not exist yet).  Jobs that report on
a day take ``--as-of``, and those with filters ``--models``, ``--scope`` and ``--years``;
``crawl_cycle_run`` keeps its tables in ``--folder`` from one run to the next.
"""

from __future__ import annotations

import argparse
import inspect

from lotscope.plans import crawl, cycle, ingest_runs, reporting, streams
from lotscope.session import local_session

MODULES = (reporting, ingest_runs, crawl, streams, cycle)
OPTIONS = ("as_of", "models", "scope", "years", "folder")


def _job(name: str):
    for module in MODULES:
        fn = getattr(module, name, None)
        if callable(fn) and not name.startswith("_"):
            return fn
    raise SystemExit(f"unknown job {name!r}")


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m lotscope", description=__doc__.splitlines()[0])
    parser.add_argument("job", help="query or job name, e.g. daily_report_run")
    parser.add_argument("root", help="folder holding the base tables")
    parser.add_argument("--output", help="write the result here as Parquet")
    parser.add_argument("--show", type=int, default=20, help="rows to print without --output")
    parser.add_argument("--cores", type=int, default=8, help="local cores when no cluster is set")
    parser.add_argument("--as-of", help="report day, e.g. 2025-06-30")
    parser.add_argument("--models", nargs="+", help="report on these models only")
    parser.add_argument("--scope", help="report on this search scope only, e.g. local")
    parser.add_argument("--years", nargs="+", help="report on these model years only")
    parser.add_argument("--folder", help="folder for tables that later runs go on from")
    args = parser.parse_args(argv)
    job = _job(args.job)
    options = {name: getattr(args, name) for name in OPTIONS if getattr(args, name) is not None}
    if unknown := options.keys() - inspect.signature(job).parameters.keys():
        parser.error(f"{args.job} takes no {', '.join(sorted(unknown))}")
    spark = local_session(cores=args.cores)
    result = job(spark, args.root, **options)
    if args.output:
        result.write.mode("errorifexists").parquet(args.output)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()

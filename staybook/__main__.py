"""Command line: list the jobs, or run one over a database folder.

    python -m staybook list
    python -m staybook run top_customers_by_spend /data/hotel --show 20
    python -m staybook run revenue_by_origin /data/hotel --out /data/reports/revenue
"""

from __future__ import annotations

import argparse
import inspect

from staybook import jobs


def job_names() -> list[str]:
    return sorted(
        name for name, fn in inspect.getmembers(jobs, inspect.isfunction)
        if not name.startswith("_") and fn.__module__ == jobs.__name__
        and list(inspect.signature(fn).parameters)[:2] == ["spark", "root"])


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="staybook")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job")
    run.add_argument("job", choices=job_names())
    run.add_argument("tables", help="folder with one Parquet table per name")
    run.add_argument("--show", type=int, default=20, help="rows to print")
    run.add_argument("--out", help="write the result as Parquet to this new folder")
    run.add_argument("--master", default=None, help="Spark master when run outside a cluster")
    run.add_argument("--strict", action="store_true", help="fail a load, before anything is written, if any request is bad")
    args = parser.parse_args(argv)
    if args.command == "list":
        print("\n".join(job_names()))
        return
    job = getattr(jobs, args.job)
    if args.strict and "on_error" not in inspect.signature(job).parameters:
        parser.error(f"{args.job} does not load requests, so it has no --strict")
    from pyspark.sql import SparkSession

    from staybook.session import configure, local_session

    if args.master and args.master.startswith("local"):
        cores = args.master[len("local["):-1] if args.master.startswith("local[") else "*"
        spark = local_session(cores or "*")
    else:
        spark = configure(SparkSession.builder.getOrCreate())
    df = job(spark, args.tables, **({"on_error": "raise"} if args.strict else {}))
    if args.out:
        df.write.mode("errorifexists").parquet(args.out)
    else:
        df.show(args.show, truncate=False)


if __name__ == "__main__":
    main()

"""Run one job from the command line and save its result.

    python -m cellwise feature_table /data/city /data/out/feature_table
    python -m cellwise --list

The result is written as Parquet (or ``--format csv``) to a new folder; an
existing folder is never replaced.  Spark settings come from ``spark-submit``
or ``spark-defaults.conf`` as usual.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from cellwise import jobs


def available_jobs() -> dict:
    return {name: fn for name, fn in inspect.getmembers(jobs, inspect.isfunction)
            if not name.startswith("_") and fn.__module__ == jobs.__name__
            and list(inspect.signature(fn).parameters)[:2] == ["spark", "tables_dir"]}


def main(argv=None) -> int:
    parser = argparse.ArgumentParser(prog="python -m cellwise", description="Run one cellwise job.")
    parser.add_argument("job", nargs="?", help="job name, for example feature_table")
    parser.add_argument("tables_dir", nargs="?", help="folder holding the four raw tables")
    parser.add_argument("output", nargs="?", help="new folder for the result")
    parser.add_argument("--format", default="parquet", choices=("parquet", "csv"), help="result format")
    parser.add_argument("--input-format", default="parquet", choices=("parquet", "delimited"),
                        help="raw tables as Parquet or as the original tab/comma-separated exports")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)

    found = available_jobs()
    if args.list:
        for name, fn in sorted(found.items()):
            print(f"{name:36s} {(inspect.getdoc(fn) or '').splitlines()[0] if fn.__doc__ else ''}")
        return 0
    if not (args.job and args.tables_dir and args.output):
        parser.error("job, tables_dir and output are required")
    if args.job not in found:
        parser.error(f"unknown job {args.job!r}; see --list")

    from cellwise.session import build_session
    spark = build_session(app_name=f"cellwise-{args.job}")
    job = found[args.job]
    if args.input_format != "parquet":
        if "fmt" not in inspect.signature(job).parameters:
            parser.error(f"{args.job} reads Parquet raw tables only")
        result = job(spark, args.tables_dir, fmt=args.input_format)
    else:
        result = job(spark, args.tables_dir)
    writer = result.write.mode("errorifexists")
    if args.format == "csv":
        writer = writer.option("header", True)
    writer.format(args.format).save(args.output)
    return 0


if __name__ == "__main__":
    sys.exit(main())

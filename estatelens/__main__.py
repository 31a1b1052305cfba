"""Command line: run one job over a folder of raw exports.

    python -m estatelens --list
    python -m estatelens time_on_market_report /data/exports --show 20
    python -m estatelens settlement_report /data/exports --out /data/dash --format csv

With ``--out`` the result is published as a new version of a table named
after the job under that folder (see :mod:`estatelens.sources.sinks`);
otherwise the first rows are printed. Use ``spark-submit`` to run it on a
cluster; the master and resources come from there.
"""

from __future__ import annotations

import argparse
import inspect

from estatelens.plans import jobs


def job_names() -> list[str]:
    """Public functions of :mod:`estatelens.plans.jobs` that take
    ``(spark, data_dir)``."""
    names = []
    for name, fn in inspect.getmembers(jobs, inspect.isfunction):
        if name.startswith("_") or fn.__module__ != jobs.__name__:
            continue
        params = list(inspect.signature(fn).parameters)
        if params[:2] == ["spark", "data_dir"]:
            names.append(name)
    return sorted(names)


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="estatelens", description=__doc__.split("\n\n")[0])
    parser.add_argument("job", nargs="?", help="job name (see --list)")
    parser.add_argument("data_dir", nargs="?", help="folder holding <table>.parquet exports")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    parser.add_argument("--out", help="publish the result under this folder")
    parser.add_argument("--format", default="parquet", help="output format for --out")
    parser.add_argument("--show", type=int, default=20, help="rows to print without --out")
    args = parser.parse_args(argv)
    if args.list:
        print("\n".join(job_names()))
        return
    if not args.job or not args.data_dir:
        parser.error("give a job and a data folder, or --list")
    if args.job not in job_names():
        parser.error(f"unknown job {args.job!r}; see --list")

    from estatelens.session import build_session
    from estatelens.sources.sinks import publish_table

    spark = build_session(app_name=f"estatelens-{args.job}")
    result = getattr(jobs, args.job)(spark, args.data_dir)
    if args.out:
        _, rows = publish_table(result, args.out, args.job, args.format)
        print(f"{args.job}: {rows} rows published under {args.out}")
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()

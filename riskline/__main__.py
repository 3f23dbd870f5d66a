"""Run one job from the command line.

    python -m riskline JOB --tables DIR [--as-of TIME] [--output PATH] [--master local[8]]

Without ``--output`` the first rows are printed; with it the result is
written as Parquet.  ``--as-of`` applies to jobs evaluated at a moment
(monitoring and lifecycle reports).
"""

from __future__ import annotations

import argparse
import inspect

from riskline.plans import jobs
from riskline.session import build_session


def _jobs() -> dict:
    names = {}
    for name, fn in inspect.getmembers(jobs, inspect.isfunction):
        params = list(inspect.signature(fn).parameters)
        if not name.startswith("_") and fn.__module__ == jobs.__name__ and params[:2] == ["spark", "tables_dir"]:
            names[name] = fn
    return names


def main(argv: list[str] | None = None) -> None:
    available = _jobs()
    parser = argparse.ArgumentParser(prog="python -m riskline", description="Run a riskline job.")
    parser.add_argument("job", choices=sorted(available))
    parser.add_argument("--tables", required=True, help="folder holding one Parquet table per input name")
    parser.add_argument("--as-of", help="ISO time the job is evaluated at (default: now)")
    parser.add_argument("--output", help="write the result as Parquet here instead of printing it")
    parser.add_argument("--master", help="Spark master, when not set by spark-submit")
    args = parser.parse_args(argv)

    spark = build_session("riskline-" + args.job, master=args.master)
    fn = available[args.job]
    kwargs = {}
    if args.as_of and "as_of" in inspect.signature(fn).parameters:
        kwargs["as_of"] = args.as_of
    result = fn(spark, args.tables, **kwargs)
    if args.output:
        result.write.mode("overwrite").parquet(args.output)
    else:
        result.show(20, truncate=False)


if __name__ == "__main__":
    main()

"""Run one job from the command line and write its result.

    spark-submit quarry/cli.py forum.unanswered_questions /data/warehouse \\
        --output /data/out/unanswered --format parquet

The job is named ``<module>.<function>`` inside :mod:`quarry.plans`; extra
``--param key=value`` pairs are passed to it as keyword arguments (numbers are
converted).  Without ``--output`` the first rows are printed instead.
"""

from __future__ import annotations

import argparse
import importlib
import os
import sys

if __package__ in (None, ""):
    sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))

from quarry.session import build_session


def _value(text: str):
    for cast in (int, float):
        try:
            return cast(text)
        except ValueError:
            pass
    return text


def resolve(job: str):
    """The job function for '<module>.<function>' in quarry.plans."""
    module_name, _, function_name = job.partition(".")
    if not function_name:
        raise SystemExit("name the job as <module>.<function>, e.g. retail.daily_sales")
    module = importlib.import_module(f"quarry.plans.{module_name}")
    fn = getattr(module, function_name, None)
    defined_here = getattr(fn, "__module__", None) == module.__name__
    if fn is None or function_name.startswith("_") or not callable(fn) or not defined_here:
        raise SystemExit(f"no job {job!r}")
    return fn


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description="Run one quarry job.")
    parser.add_argument("job", help="<module>.<function>, e.g. activity.top_pushers")
    parser.add_argument("data_dir", help="folder holding <table>.parquet inputs")
    parser.add_argument("--output", help="where to write the result")
    parser.add_argument("--format", default="parquet", help="json, csv, parquet or orc")
    parser.add_argument("--mode", default="errorifexists", help="save mode of the result")
    parser.add_argument("--param", action="append", default=[], help="key=value for the job")
    parser.add_argument("--show", type=int, default=20, help="rows to print without --output")
    args = parser.parse_args(argv)

    params = {}
    for item in args.param:
        key, _, value = item.partition("=")
        params[key] = _value(value)
    fn = resolve(args.job)
    spark = build_session(app_name=f"quarry {args.job}")
    result = fn(spark, args.data_dir, **params)
    if args.output:
        from quarry.sources.files import write_format
        write_format(result, args.output, args.format, args.mode)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()

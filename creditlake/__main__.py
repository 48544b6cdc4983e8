"""Run one job from the command line.

    python -m creditlake list
    python -m creditlake run clv_segments /data/raw --output /data/out/clv

Without ``--output`` the first rows are shown.  Jobs that keep tables
accept ``--lake-root`` to use a persistent lake.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import SparkSession

from creditlake.plans import (
    backtest, clv, cost, current_state, customer_history, data_export, governance, loads, loan_flow, modelling, pipeline, upkeep,
)

JOBS = {
    name: fn
    for module in (backtest, cost, clv, current_state, customer_history, data_export, governance, loads, loan_flow, modelling, upkeep)
    for name, fn in vars(module).items()
    if inspect.isfunction(fn) and fn.__module__ == module.__name__ and not name.startswith("_")
    and list(inspect.signature(fn).parameters)[:2] == ["spark", "source_dir"]
    and all(option.default is not option.empty for option in list(inspect.signature(fn).parameters.values())[2:])
    and "DataFrame" in str(inspect.signature(fn).return_annotation)
}


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="creditlake", description="Lending analytics jobs on Spark")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job")
    run.add_argument("job", choices=sorted(JOBS) + ["refresh"])
    run.add_argument("source_dir", help="folder holding the raw tables as <name>.parquet")
    run.add_argument("--lake-root", help="persistent lake for tables and stream checkpoints")
    run.add_argument("--output", help="write the result as Parquet here")
    args = parser.parse_args(argv)

    if args.command == "list":
        for name in sorted(JOBS):
            summary = (JOBS[name].__doc__ or "").strip().splitlines()
            print(f"{name:32s} {summary[0] if summary else ''}")
        return 0

    spark = SparkSession.builder.appName(f"creditlake-{args.job}").getOrCreate()
    if args.job == "refresh":
        if not args.lake_root:
            parser.error("refresh needs --lake-root")
        for name, table in pipeline.refresh(spark, args.source_dir, args.lake_root).items():
            print(f"{name}: {table.count()} rows")
        return 0
    fn = JOBS[args.job]
    kwargs = {"lake_root": args.lake_root} if args.lake_root and "lake_root" in inspect.signature(fn).parameters else {}
    result = fn(spark, args.source_dir, **kwargs)
    if args.output:
        result.write.mode("errorifexists").parquet(args.output)
    else:
        result.show(20, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())

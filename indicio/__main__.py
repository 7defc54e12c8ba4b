"""Run one job from the command line.

    python -m indicio clean_to_monthly /data/inputs --out /data/out/monthly
    python -m indicio inflation_thermometer /data/inputs --show 20

The job's result is written as Parquet to a new folder (``--out``) or its
first rows are printed (``--show``). Jobs that write files of their own put
them under ``spark.checkpoint.dir`` (``--work`` sets it for this run).
"""

from __future__ import annotations

import argparse
import inspect

from indicio import jobs
from indicio.session import build_session


def available_jobs() -> dict:
    return {name: fn for name, fn in vars(jobs).items()
            if inspect.isfunction(fn) and not name.startswith("_") and fn.__module__ == jobs.__name__
            and list(inspect.signature(fn).parameters)[:2] == ["spark", "data_dir"]}


def main(argv: list[str] | None = None) -> None:
    known = available_jobs()
    parser = argparse.ArgumentParser(prog="python -m indicio", description="Run one indicio job.")
    parser.add_argument("job", choices=sorted(known))
    parser.add_argument("data_dir", help="folder holding one <table>.parquet per input table")
    parser.add_argument("--out", help="new folder for the result as Parquet")
    parser.add_argument("--show", type=int, default=0, help="print this many result rows")
    parser.add_argument("--master", help="Spark master, e.g. local[8] (default: from the environment)")
    parser.add_argument("--work", help="shared folder for files the job writes (spark.checkpoint.dir)")
    parser.add_argument("--warehouse", help="lasting warehouse folder, for jobs that load, change or export one")
    args = parser.parse_args(argv)
    options = {"warehouse": args.warehouse} if args.warehouse else {}
    if options and "warehouse" not in inspect.signature(known[args.job]).parameters:
        parser.error(f"{args.job} does not work on a warehouse folder")

    conf = {"spark.checkpoint.dir": args.work} if args.work else {}
    spark = build_session(args.master, app_name=f"indicio-{args.job}", **conf)
    if args.work:
        spark.sparkContext.setCheckpointDir(args.work)
    result = known[args.job](spark, args.data_dir, **options)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    if args.show or not args.out:
        result.show(args.show or 20, truncate=False)
    spark.stop()


if __name__ == "__main__":
    main()

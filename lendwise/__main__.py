"""Run one named job over a data folder: python -m lendwise JOB DATA_DIR [--show N] [--out PATH]."""

from __future__ import annotations

import argparse

from lendwise import plans
from lendwise.session import build_session


def main() -> None:
    parser = argparse.ArgumentParser(prog="lendwise", description=__doc__)
    parser.add_argument("job", help="job name, e.g. branch_performance or apply_late_fines")
    parser.add_argument("data_dir", help="folder holding one <table>.parquet per table")
    parser.add_argument("--master", default=None, help="Spark master; default: from the environment")
    parser.add_argument("--show", type=int, default=20, help="rows to print (0: none)")
    parser.add_argument("--out", default=None, help="also write the result as Parquet to this new folder")
    args = parser.parse_args()
    spark = build_session(args.master, app_name=f"lendwise-{args.job}")
    df = plans.job(args.job)(spark, args.data_dir)
    if args.out:
        df.write.parquet(args.out)
    if args.show:
        df.show(args.show, truncate=False)


if __name__ == "__main__":
    main()

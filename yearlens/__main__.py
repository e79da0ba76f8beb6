"""Command line: run one named job over a folder of tables and print or save its result.

    python -m yearlens yearly_report /data/city --master local[8]
    python -m yearlens incidents_by_area_year /data/city --output /data/out/by_area
    python -m yearlens --list
"""

from __future__ import annotations

import argparse
import sys

from yearlens.jobs import JOBS
from yearlens.session import build_session


def main(argv=None) -> int:
    parser = argparse.ArgumentParser(prog="yearlens", description=__doc__,
                                     formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("job", nargs="?", help="job name (see --list)")
    parser.add_argument("data_dir", nargs="?", help="folder holding <table>.parquet")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    parser.add_argument("--master", default=None, help="Spark master, e.g. local[8]")
    parser.add_argument("--output", default=None, help="write the result as Parquet here")
    parser.add_argument("--show", type=int, default=20, help="rows to print (default 20)")
    args = parser.parse_args(argv)
    if args.list or not args.job:
        for name, fn in JOBS.items():
            print(f"{name:36s} {(fn.__doc__ or '').strip().splitlines()[0]}")
        return 0
    if args.job not in JOBS or not args.data_dir:
        parser.error("give a job name from --list and a data folder")
    spark = build_session(args.master)
    result = JOBS[args.job](spark, args.data_dir)
    if args.output:
        result.write.mode("errorifexists").parquet(args.output)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())

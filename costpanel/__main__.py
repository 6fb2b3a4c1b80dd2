"""Command line: ``python -m costpanel list`` or ``python -m costpanel run JOB INPUT_DIR [OUTPUT_DIR]``.

``run`` executes one named job over a folder of raw tables and either shows the
first rows or writes the result as Parquet to OUTPUT_DIR.
"""

from __future__ import annotations

import argparse
import sys

from costpanel.plans.catalog import jobs


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="costpanel")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the named jobs")
    run = sub.add_parser("run", help="run one job")
    run.add_argument("job")
    run.add_argument("input_dir")
    run.add_argument("output_dir", nargs="?")
    run.add_argument("--master", default=None, help="Spark master for a local run, e.g. local[8]")
    args = parser.parse_args(argv)
    catalog = jobs()
    if args.command == "list":
        for name, fn in sorted(catalog.items()):
            print(f"{name}: {(fn.__doc__ or '').strip().splitlines()[0]}")
        return 0
    from pyspark.sql import SparkSession

    builder = SparkSession.builder.appName(f"costpanel-{args.job}")
    if args.master:
        builder = builder.master(args.master)
    spark = builder.getOrCreate()
    df = catalog[args.job](spark, args.input_dir)
    if args.output_dir:
        df.write.mode("overwrite").parquet(args.output_dir)
    else:
        df.show(20, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())

"""Command line: ``python -m omnisales <job> <data_dir> [--rows N] [--out PATH]``.

Runs one job over a folder of raw Parquet tables on the session that
``spark-submit`` provides (or a local one), then shows its first rows or
writes the whole result as Parquet.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from omnisales.jobs import JOBS


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="omnisales")
    parser.add_argument("job", choices=sorted(JOBS))
    parser.add_argument("data_dir")
    parser.add_argument("--rows", type=int, default=20, help="rows to show when no --out is given")
    parser.add_argument("--out", help="write the whole result as Parquet here")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"omnisales-{args.job}").getOrCreate()
    df = JOBS[args.job](spark, args.data_dir)
    if args.out:
        df.write.mode("overwrite").parquet(args.out)
    else:
        df.show(args.rows, truncate=False)


if __name__ == "__main__":
    main()

"""Command line: ``python -m marketlens <job> <root> [--out DIR] [--format parquet|csv] [--show N]``.

``full-run`` cleans, builds the fact, computes every report, ABC and segments,
and writes the BI folders under ``--out``; ``clean`` writes the cleaned tables;
any job name from :mod:`marketlens.plans.jobs` (for example
``monthly_revenue``) prints its first rows. Submit it with ``spark-submit``
to run on a cluster; the session's own settings apply.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from marketlens.plans import jobs, pipeline


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="marketlens", description=__doc__.split("\n\n")[0])
    parser.add_argument("job", help="full-run, clean, or a job name such as monthly_revenue")
    parser.add_argument("root", help="folder (any Hadoop-compatible URI) holding the raw tables")
    parser.add_argument("--out", help="output folder for full-run and clean")
    parser.add_argument("--format", default="parquet", choices=["parquet", "csv"], help="format of the raw tables")
    parser.add_argument("--show", type=int, default=20, help="rows to print for a single job")
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName(f"marketlens {args.job}").getOrCreate()
    if args.job in ("full-run", "clean"):
        if not args.out:
            parser.error("--out is required for full-run and clean")
        run = pipeline.full_report_run if args.job == "full-run" else pipeline.clean_dataset
        run(spark, args.root, args.out, fmt=args.format).show(truncate=False)
        return
    job = getattr(jobs, args.job, None)
    if job is None or args.job.startswith("_"):
        parser.error(f"unknown job {args.job!r}")
    job(spark, args.root).show(args.show, truncate=False)


if __name__ == "__main__":
    main()

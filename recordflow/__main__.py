"""Run one job and persist its result.

    python -m recordflow <module>.<job> <data_dir> <out_dir> [--format parquet|text] [--preview N]

<module> is one of the modules of recordflow.plans (ratings, customers,
orders, sessions, products, text_lines, recommend); <job> is a function of
it taking (spark, data_dir). Text output needs a one-column string result
(for example customers.export_customers_delimited).
"""

from __future__ import annotations

import argparse
import importlib

from pyspark.sql import SparkSession

from recordflow.sources.writers import show_preview, write_lines


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m recordflow")
    parser.add_argument("job", help="<module>.<function> under recordflow.plans")
    parser.add_argument("data_dir")
    parser.add_argument("out_dir")
    parser.add_argument("--format", choices=["parquet", "text"], default="parquet")
    parser.add_argument("--preview", type=int, default=0, help="print this many result rows first")
    args = parser.parse_args(argv)
    module_name, func_name = args.job.rsplit(".", 1)
    job = getattr(importlib.import_module(f"recordflow.plans.{module_name}"), func_name)
    spark = SparkSession.builder.appName(f"recordflow {args.job}").getOrCreate()
    result = job(spark, args.data_dir)
    if args.preview:
        show_preview(result, args.preview)
    if args.format == "text":
        if len(result.columns) != 1:
            parser.error(f"text output needs a job with one column; {args.job} returns {', '.join(result.columns)}")
        write_lines(result, args.out_dir, column=result.columns[0])
    else:
        result.write.mode("error").parquet(args.out_dir)


if __name__ == "__main__":
    main()

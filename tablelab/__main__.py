r"""Run one job and write its result.

    python -m tablelab messages.message_tf_idf /data/tables /data/out/tf_idf --format parquet
    spark-submit --master ... --py-files tablelab.zip tablelab/__main__.py \
        prices.yearly_average_close /data/tables /data/out/yearly_close

The job is ``<module>.<function>`` from ``tablelab.plans`` (or
``ingest.<function>`` from ``tablelab.sources``); it is called with the
session and the tables folder, and its result is written to a new folder.
"""

from __future__ import annotations

import argparse
import importlib
import sys

from pyspark.sql import DataFrame, SparkSession


def resolve(job: str):
    """The job function named ``module.function``."""
    module, _, name = job.partition(".")
    if not name:
        raise SystemExit(f"job must look like module.function, got {job!r}")
    package = "tablelab.sources" if module == "ingest" else "tablelab.plans"
    fn = getattr(importlib.import_module(f"{package}.{module}"), name, None)
    if fn is None or name.startswith("_"):
        raise SystemExit(f"no job {job!r}")
    return fn


def run(spark: SparkSession, job: str, tables: str, output: str, fmt: str = "parquet") -> DataFrame:
    """Run ``job`` on ``tables`` and write the result to ``output`` (which must not exist)."""
    result = resolve(job)(spark, tables)
    result.write.mode("errorifexists").format(fmt).save(output)
    return result


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m tablelab", description=__doc__.splitlines()[0])
    parser.add_argument("job", help="module.function, e.g. prices.yearly_average_close")
    parser.add_argument("tables", help="folder holding one <table>.parquet per table")
    parser.add_argument("output", help="new folder for the result")
    parser.add_argument("--format", default="parquet", help="output format (parquet, json, csv, ...)")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"tablelab {args.job}").getOrCreate()
    run(spark, args.job, args.tables, args.output, args.format)
    return 0


if __name__ == "__main__":
    sys.exit(main())

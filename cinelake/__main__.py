"""Run one job over a folder of tables and write its result.

    python -m cinelake catalog.search_catalog /data/tables /data/out/search --format parquet

The job is `<module>.<function>` from `cinelake.plans` (for example
`cleaning.clean_catalog`, `storage.daily_ingest`, `runs.run_report`). The
session comes from `SparkSession.builder.getOrCreate()`, so `spark-submit`
settings apply.
"""

from __future__ import annotations

import argparse
import importlib

from pyspark.sql import SparkSession

FORMATS = ("parquet", "json", "csv", "noop")


def resolve(job: str):
    module, _, name = job.rpartition(".")
    if not module or not name:
        raise SystemExit(f"job must be <module>.<function>, got {job!r}")
    fn = getattr(importlib.import_module(f"cinelake.plans.{module}"), name, None)
    if not callable(fn):
        raise SystemExit(f"no job {job!r} in cinelake.plans")
    return fn


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="cinelake", description=__doc__.splitlines()[0])
    parser.add_argument("job", help="<module>.<function> in cinelake.plans")
    parser.add_argument("tables", help="folder holding the input tables as <name>.parquet")
    parser.add_argument("output", nargs="?", help="where to write the result (not needed for noop)")
    parser.add_argument("--format", choices=FORMATS, default="parquet")
    args = parser.parse_args(argv)
    if args.format != "noop" and not args.output:
        parser.error("an output path is needed unless --format noop")
    spark = SparkSession.builder.appName(f"cinelake {args.job}").getOrCreate()
    result = resolve(args.job)(spark, args.tables)
    writer = result.write.mode("errorifexists").format(args.format)
    if args.format == "csv":
        writer = writer.option("header", True).option("escape", '"')
    if args.format == "noop":
        writer.mode("overwrite").save()
    else:
        writer.save(args.output)


if __name__ == "__main__":
    main()

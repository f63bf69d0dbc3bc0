"""Run one job or report from the command line, e.g. under ``spark-submit``::

    spark-submit --py-files cuvee.zip --conf spark.checkpoint.dir=hdfs:///shared/cuvee \\
        cuvee/__main__.py train_and_evaluate hdfs:///tables --output hdfs:///results/run1

The job's result is written as Parquet to ``--output`` when given, otherwise shown.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from cuvee.plans import arrivals, deployed, jobs, samples, selection, stored_scores, training, uploads
from cuvee.streaming import tables as streams

MODULES = (jobs, training, selection, samples, stored_scores, arrivals, deployed, uploads, streams)


def available_jobs() -> dict:
    """Every ``(spark, tables_dir)`` job, by name, from the job modules."""
    found = {}
    for module in MODULES:
        for name in dir(module):
            fn = getattr(module, name)
            code = getattr(fn, "__code__", None)
            if (
                callable(fn)
                and not name.startswith("_")
                and getattr(fn, "__module__", "") == module.__name__
                and code is not None
                and code.co_varnames[:2] == ("spark", "tables_dir")
                and code.co_argcount - len(fn.__defaults__ or ()) == 2
                and fn.__annotations__.get("return") in ("DataFrame", DataFrame)
            ):
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> None:
    registry = available_jobs()
    parser = argparse.ArgumentParser(prog="cuvee", description="Run a cuvee job over a tables folder.")
    parser.add_argument("job", choices=sorted(registry))
    parser.add_argument("tables_dir", help="folder holding the job's Parquet tables")
    parser.add_argument("--output", help="write the result here as Parquet instead of showing it")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"cuvee-{args.job}").getOrCreate()
    result = registry[args.job](spark, args.tables_dir)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(50, truncate=False)


if __name__ == "__main__":
    main()

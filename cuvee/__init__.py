"""cuvee: wine-quality classification on Spark.

The package reads lab measurements and uploaded delimited files, validates and
de-duplicates them, trains an elastic-net logistic regression as a fitted Spark ML
pipeline, scores tables and streams with it, and reports classification metrics as
DataFrames.  Everything runs as Spark DataFrame, SQL, MLlib or Structured Streaming
work; the caller owns the SparkSession and all paths.

Layout:

* ``cuvee.sources``   -- reading tables, delimited files and landed uploads.
* ``cuvee.functions`` -- column expressions: validity checks, line parsing, UTC time parts.
* ``cuvee.operators`` -- DataFrame -> DataFrame building blocks (preparation, metrics,
  de-duplication, profiling, upload checks).
* ``cuvee.plans``     -- complete jobs and reports, each a function of
  ``(spark, tables_dir)`` over the sample tables.
* ``cuvee.streaming`` -- Structured Streaming jobs with restart-safe sinks.
"""

__version__ = "0.1.0"

"""Reading delimited sample files with Spark's CSV reader.

Files carry a header line, which is skipped; columns are taken by position.  With a
declared schema nothing is inferred: an empty, absent or unparsable field is null,
surplus fields are ignored and blank lines give no row.  Quoting is switched off, so
a field holding a double quote is unparsable rather than silently unquoted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cuvee.columns import FEATURES, INTEGER_FEATURES, LABEL
from cuvee.functions.text import typed_value

# Declared schema of a sample file: the features by position, then the grade.
SAMPLE_FILE_SCHEMA = T.StructType(
    [T.StructField(f, T.IntegerType() if f in INTEGER_FEATURES else T.DoubleType()) for f in FEATURES]
    + [T.StructField(LABEL, T.IntegerType())]
)


def with_file_name(df: DataFrame) -> DataFrame:
    """Name each row's source file.

    Uploads landed in a folder per file (``file_name=<name>/``) carry the name as a
    partition column; otherwise the file's full path is used.
    """
    if "file_name" in df.columns:
        return df
    return df.withColumn("file_name", F.col("_metadata.file_path"))


def scan_delimited(
    spark: SparkSession,
    path: str,
    sep: str = ";",
    schema: T.StructType | None = SAMPLE_FILE_SCHEMA,
    suffix: str | None = None,
    quote: str | None = None,
) -> DataFrame:
    """Read delimited files with a header; ``schema=None`` infers types instead.

    ``quote`` is the character that encloses fields; without one, quotes are ordinary text.

    With a schema every field is read as text first; see ``typed_value`` for what is a valid number.
    Returns ``file_name`` followed by the schema's columns.  With ``suffix`` only files
    whose name ends with it are read (a partition filter for landed uploads).
    """
    reader = (
        spark.read.option("header", True)
        .option("sep", sep)
        .option("mode", "PERMISSIVE")
        .option("quote", quote or "\u0000")
        .option("ignoreLeadingWhiteSpace", True)
        .option("ignoreTrailingWhiteSpace", True)
    )
    if schema is None:
        reader = reader.option("inferSchema", True)
    else:
        reader = reader.schema(T.StructType([T.StructField(field.name, T.StringType()) for field in schema]))
    df = with_file_name(reader.csv(path))
    if suffix is not None:
        df = df.where(F.col("file_name").endswith(suffix))
    if schema is not None:
        return df.select("file_name", *(typed_value(F.col(f"`{f.name}`"), f.dataType).alias(f.name) for f in schema))
    return df.select("file_name", *(c for c in df.columns if c != "file_name"))


def scan_csv(
    spark: SparkSession, path: str, schema: T.StructType | None = SAMPLE_FILE_SCHEMA, suffix: str | None = None
) -> DataFrame:
    """Read comma-delimited files with a header; see ``scan_delimited``.

    When types are inferred, fields may be enclosed in double quotes.
    """
    return scan_delimited(spark, path, ",", schema, suffix, quote='"' if schema is None else None)

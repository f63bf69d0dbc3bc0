"""Preparing sample tables for fitting and scoring."""

from __future__ import annotations

from collections import Counter
from typing import Iterable, Sequence

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cuvee.columns import EXCLUDED_GRADE, FEATURES, LABEL, SAMPLE_ID_COLUMNS
from cuvee.functions import checks


class ColumnNameError(ValueError):
    """Raised when column names cannot be used as features."""


def clean_column_names(df: DataFrame) -> DataFrame:
    """Remove every double quote from every column name in one projection.

    Spaces and case are kept.  Names that become equal are rejected, naming them, since
    any later reference to them would be ambiguous.
    """
    cleaned = [name.replace('"', "") for name in df.columns]
    repeated = sorted(name for name, n in Counter(cleaned).items() if n > 1)
    if repeated:
        raise ColumnNameError(f"column names collide once quotes are removed: {repeated}")
    return df.toDF(*cleaned)


def exclude_label(df: DataFrame, label: str = LABEL, value: float | None = EXCLUDED_GRADE) -> DataFrame:
    """Drop rows of one grade and rows with no grade (``value=None`` drops only the latter).

    A grade read as text (a file whose grade column holds words) is compared as a
    number; text that is not a number counts as no grade and is dropped too.
    """
    grade = F.col(label)
    if isinstance(df.schema[label].dataType, T.StringType):
        grade = grade.try_cast("double")
    if value is None:
        return df.where(grade.isNotNull())
    return df.where(grade.isNotNull() & (grade != F.lit(value)))


def feature_columns(df: DataFrame, label: str = LABEL, ignore: Iterable[str] = ()) -> list[str]:
    """Every column but the label and ignored ones, in table order, compared exactly."""
    skip = {label, *ignore}
    return [c for c in df.columns if c not in skip]


def select_features(df: DataFrame, label: str = LABEL, ignore: Iterable[str] = SAMPLE_ID_COLUMNS) -> DataFrame:
    """Project the feature columns, values and types unchanged."""
    return df.select(*[F.col(f"`{c}`") for c in feature_columns(df, label, ignore)])


def check_feature_names(columns: Sequence[str]) -> None:
    dotted = [c for c in columns if "." in c]
    if dotted:
        raise ColumnNameError(f"feature names may not contain dots: {dotted}")


def assembler(columns: Sequence[str] = FEATURES, output: str = "features") -> VectorAssembler:
    """The vector-assembly stage; null or NaN features fail the job when it runs."""
    check_feature_names(columns)
    return VectorAssembler(inputCols=list(columns), outputCol=output, handleInvalid="error")


def assemble_features(df: DataFrame, columns: Sequence[str] = FEATURES, output: str = "features") -> DataFrame:
    """Add one vector column packing ``columns`` in order."""
    return assembler(columns, output).transform(df)


def features_array(df: DataFrame, column: str = "features") -> DataFrame:
    """Replace a vector column by an ``array<double>`` of the same slots."""
    return df.withColumn(column, vector_to_array(F.col(column)))


def project_label(df: DataFrame, label: str = LABEL, keep: Sequence[str] = ("features",)) -> DataFrame:
    """Keep ``keep`` and the grade as a double column ``label``; grades that are not
    numbers become null instead of failing the cast."""
    return df.select(*keep, F.col(label).try_cast("double").alias("label"))


def split_valid(df: DataFrame, features: Sequence[str] = FEATURES, label: str | None = LABEL) -> tuple[DataFrame, DataFrame]:
    """Split rows into (valid, quarantined-with-reasons).

    Valid rows have every feature present and a number and, when ``label`` is given,
    a grade that is present and at least 0.  Quarantined rows keep all their columns
    plus ``reasons``, an array of every reason that applies.
    """
    if label is None:
        ok = checks.features_complete(features)
        why = F.filter(
            F.array(
                F.when(checks.has_null_feature(features), F.lit(checks.NULL_FEATURE)),
                F.when(checks.has_nan_feature(features), F.lit(checks.NAN_FEATURE)),
            ),
            lambda r: r.isNotNull(),
        )
    else:
        ok = checks.row_valid(features, label)
        why = checks.reasons(features, label)
    return df.where(ok), df.where(~ok).withColumn("reasons", why)

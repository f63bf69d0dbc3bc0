"""Row validity of sample tables: which rows can be fitted or scored, and why not."""

from __future__ import annotations

from functools import reduce
from typing import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from cuvee.columns import FEATURES, LABEL

# Quarantine reasons, in the order they are reported.
NULL_FEATURE = "null_feature"
NAN_FEATURE = "nan_feature"
NULL_LABEL = "null_label"
NEGATIVE_LABEL = "negative_label"
REASONS = (NULL_FEATURE, NAN_FEATURE, NULL_LABEL, NEGATIVE_LABEL)


def _any(conditions: Iterable[Column]) -> Column:
    return reduce(lambda a, b: a | b, conditions)


def has_null_feature(features: Iterable[str] = FEATURES) -> Column:
    return _any(F.col(c).isNull() for c in features)


def has_nan_feature(features: Iterable[str] = FEATURES) -> Column:
    # isnan is false for null, so this only sees real NaN values.
    return _any(F.isnan(F.col(c)) for c in features)


def features_complete(features: Iterable[str] = FEATURES) -> Column:
    """True when every feature is present and a number (not null, not NaN)."""
    features = tuple(features)
    return ~(has_null_feature(features) | has_nan_feature(features))


def label_usable(label: str = LABEL) -> Column:
    """A grade usable as a class index: present and at least 0."""
    return F.col(label).isNotNull() & (F.col(label) >= 0)


def row_valid(features: Iterable[str] = FEATURES, label: str = LABEL) -> Column:
    """Rows that training accepts: complete features and a usable grade."""
    return features_complete(features) & label_usable(label)


def reasons(features: Iterable[str] = FEATURES, label: str = LABEL) -> Column:
    """Array of every quarantine reason that applies to a row (empty when valid)."""
    features = tuple(features)
    tagged = F.array(
        F.when(has_null_feature(features), F.lit(NULL_FEATURE)),
        F.when(has_nan_feature(features), F.lit(NAN_FEATURE)),
        F.when(F.col(label).isNull(), F.lit(NULL_LABEL)),
        F.when(F.col(label) < 0, F.lit(NEGATIVE_LABEL)),
    )
    return F.filter(tagged, lambda r: r.isNotNull())

import math

import pytest
from pyspark.sql import functions as F

from cuvee.columns import FEATURES
from cuvee.operators import prepare


def test_clean_column_names_removes_every_quote(spark):
    df = spark.createDataFrame([(1.5, 10, 5)], ['"""x one"""', '"""x two"""', '"""quality"""'])
    cleaned = prepare.clean_column_names(df)
    assert cleaned.columns == ["x one", "x two", "quality"]
    assert prepare.clean_column_names(cleaned).columns == cleaned.columns


def test_clean_column_names_rejects_collisions(spark):
    df = spark.createDataFrame([(1, 2)], ['"a"', "a"])
    with pytest.raises(prepare.ColumnNameError, match="collide"):
        prepare.clean_column_names(df)


def test_exclude_label_drops_grade_and_nulls(spark):
    df = spark.createDataFrame([(1, 5), (2, 3), (3, None), (4, -1), (4, -1)], "id int, quality int")
    assert sorted(r.id for r in prepare.exclude_label(df).collect()) == [1, 4, 4]
    assert sorted(r.id for r in prepare.exclude_label(df, value=None).collect()) == [1, 2, 4, 4]


def test_select_features_keeps_order_and_compares_names_exactly(spark):
    df = spark.createDataFrame([(1, 2.0, 3)], "sample_id int, b double, Quality int")
    assert prepare.select_features(df).columns == ["b", "Quality"]
    df = spark.createDataFrame([(1, 2.0, 3)], "sample_id int, b double, quality int")
    assert prepare.select_features(df).columns == ["b"]


def test_assemble_fails_on_null_and_nan(spark):
    cols = ", ".join(f"{f} double" for f in FEATURES)
    good = tuple(float(i) for i in range(11))
    with_null = (None,) + good[1:]
    with_nan = (math.nan,) + good[1:]
    df = spark.createDataFrame([good], cols)
    out = prepare.features_array(prepare.assemble_features(df)).collect()[0]["features"]
    assert out == list(good)
    for bad in (with_null, with_nan):
        with pytest.raises(Exception, match="(?i)null|nan"):
            prepare.assemble_features(spark.createDataFrame([good, bad], cols)).collect()


def test_dotted_feature_name_is_rejected():
    with pytest.raises(prepare.ColumnNameError, match="dots"):
        prepare.assembler(["a.b", "c"])


def test_project_label_casts_and_keeps_bad_grades(spark):
    df = spark.createDataFrame([("x", 5), ("y", None), ("z", -1)], "features string, quality int")
    got = sorted((r.features, r.label) for r in prepare.project_label(df).collect())
    assert got == [("x", 5.0), ("y", None), ("z", -1.0)]
    text = spark.createDataFrame([("x", "six")], "features string, quality string")
    assert prepare.project_label(text).collect()[0]["label"] is None


def test_split_valid_lists_every_reason(spark):
    cols = ", ".join(f"{f} double" for f in FEATURES) + ", quality int"
    base = [1.0] * 11
    rows = [
        tuple(base) + (5,),
        tuple([None] + base[1:]) + (5,),
        tuple([None, math.nan] + base[2:]) + (None,),
        tuple(base) + (-1,),
    ]
    valid, bad = prepare.split_valid(spark.createDataFrame(rows, cols))
    assert valid.count() == 1
    reasons = sorted(tuple(r.reasons) for r in bad.collect())
    assert reasons == [("negative_label",), ("null_feature",), ("null_feature", "nan_feature", "null_label")]


def test_exclude_label_on_text_grades_drops_words(spark):
    df = spark.createDataFrame([(1, "5"), (2, "3"), (3, "six"), (4, None), (5, " 7")], "id int, quality string")
    assert sorted(r.id for r in prepare.exclude_label(df).collect()) == [1, 5]

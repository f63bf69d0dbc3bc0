import os

from cuvee.columns import FEATURES
from cuvee.sources import delimited


def _write(folder, name, text):
    path = os.path.join(folder, name)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", newline="") as fh:
        fh.write(text)
    return path


def test_scan_csv_infers_types_like_a_header_read(spark, scratch):
    path = _write(scratch, "a.csv", "x1,x2,x3,quality\n1.5,10,0.25,5\n2.5,20,0.5,6\n3.5,30,0.75,3\n0.0,0,0.0,8\n")
    df = delimited.scan_csv(spark, path, schema=None)
    types = dict(df.dtypes)
    assert (types["x1"], types["x2"], types["x3"], types["quality"]) == ("double", "int", "double", "int")
    assert df.count() == 4


def test_scan_delimited_tolerates_dirty_lines(spark, scratch):
    header = ";".join(f'"""{n}"""' for n in range(12))
    good = "7.4;0.7;0;1.9;0.076;11;34;0.9978;3.51;0.56;9.4;5"
    lines = [
        header,
        good,
        "",
        "   ",
        "#comment;with;fields",
        "7.4;NA;0;1.9;0.076;11;34;0.9978;3.51;0.56;9.4;six",
        "7.4;0.7;0;1.9;0.076;11;34;0.9978;3.51;0.56;9.4;5.5",
        "7.4;0.7",
        good + ";99;100",
        " 7.4 ;0.7;0;1.9;0.076;11;34;0.9978;3.51;0.56;9.4; 7\r",
        good,
    ]
    path = _write(scratch, "up/x_holdout.csv", "\n".join(lines) + "\n")
    rows = delimited.scan_delimited(spark, path, ";").collect()
    assert len(rows) == 8  # blank lines give no row; every other data line gives one
    assert rows[0]["quality"] == 5 and rows[0]["total_sulfur_dioxide"] == 34
    assert all(rows[1][c] is None for c in FEATURES + ("quality",))  # comment line
    assert rows[2]["volatile_acidity"] is None and rows[2]["quality"] is None
    assert rows[3]["quality"] is None  # fractional grade in an int column
    assert rows[4]["fixed_acidity"] == 7.4 and rows[4]["volatile_acidity"] == 0.7 and rows[4]["citric_acid"] is None
    assert rows[5]["quality"] == 5  # surplus fields ignored
    assert rows[6]["fixed_acidity"] == 7.4 and rows[6]["quality"] == 7  # spaces and CR trimmed


def test_generic_training_and_holdout_files(spark, scratch):
    from pyspark.ml.functions import vector_to_array

    from cuvee.plans.uploads import read_holdout_csv, read_training_csv

    train = _write(scratch, "t/a.csv", "x1,x2,x3,quality\n1.5,10,0.25,5\n2.5,20,0.5,6\n3.5,30,0.75,3\n0.0,0,0.0,8\n")
    rows = read_training_csv(spark, train).select(vector_to_array("features").alias("f"), "label").collect()
    assert rows[0].f == [1.5, 10.0, 0.25] and rows[0].label == 5.0
    assert rows[3].f == [0.0, 0.0, 0.0] and len(rows) == 4
    # Header names wrapped in stray quotes, as some uploads carry them.
    hold = _write(scratch, "h/b.csv", '"""x one""";"""x two""";"""quality"""\n1.5;10;5\n2.5;20;3\n3.5;30;\n4.5;;6\n')
    df = read_holdout_csv(spark, hold)
    assert df.columns == ["x one", "x two", "quality"]
    assert sorted(tuple(r) for r in df.collect()) == [(1.5, 10, 5), (4.5, None, 6)]


def test_wrong_delimiter_reads_one_text_column(spark, scratch):
    path = _write(scratch, "w/x.csv", "a;b;quality\n1;2;5\n")
    df = delimited.scan_csv(spark, path, schema=None)
    assert [c for c in df.columns if c != "file_name"] == ["a;b;quality"]
    assert dict(df.dtypes)["a;b;quality"] == "string"


def test_text_feature_is_rejected_by_the_assembler(spark):
    import pytest

    from cuvee.operators.prepare import assemble_features

    df = spark.createDataFrame([(1.0, "x")], "a double, b string")
    with pytest.raises(Exception, match="(?i)string|unsupported|data type"):
        assemble_features(df, ["a", "b"]).collect()


def test_quoted_comma_files_read_like_plain_ones(spark, scratch):
    import os

    os.makedirs(f"{scratch}/quoted")
    with open(f"{scratch}/quoted/a.csv", "w") as file:
        file.write('"x1","quality"\n"1.5","6"\n"2.5","5"\n')
    found = delimited.scan_csv(spark, f"{scratch}/quoted", schema=None).drop("file_name")
    want = spark.read.csv(f"{scratch}/quoted", header=True, inferSchema=True)
    assert found.dtypes == want.dtypes and found.collect() == want.collect()


def test_only_plain_numbers_in_range_are_read(spark, scratch):
    fields = ["5d", "7f", "0x1p3", "1e999", "NaN", " 1e-2 ", "5.0", "+.5", "99999999999"]
    schema = delimited.T.StructType([delimited.T.StructField(f"x{i}", delimited.T.DoubleType()) for i in range(6)]
                                    + [delimited.T.StructField("n", delimited.T.IntegerType()), delimited.T.StructField("y", delimited.T.DoubleType()),
                                       delimited.T.StructField("m", delimited.T.IntegerType())])
    for sep in ",;":
        path = _write(scratch, f"numbers{ord(sep)}.csv", f"header\n{sep.join(fields)}\n")
        (row,) = delimited.scan_delimited(spark, path, sep, schema).collect()
        assert tuple(row)[1:] == (None, None, None, None, None, 0.01, None, 0.5, None)


def test_prepared_tables_read_numbers_by_the_same_rule_and_each_file_once(spark, scratch):
    from cuvee.columns import UPLOAD_HEADER
    from cuvee.plans import uploads

    good = ["7.4", "0.7", "0", "1.9", "0.076", "11", "34", "0.9978", "3.51", "0.56", "9.4", "5"]
    lines = [good, ["5d", *good[1:]], [*good[:3], "1e999", *good[4:]], [*good[:-1], "0x1p3"], [*good[:-1], "3"], good[:4]]
    for suffix, sep in (("train", ","), ("holdout", ";")):
        text = "\n".join(sep.join(fields) for fields in [UPLOAD_HEADER, *lines, [" "]]) + "\r\n"
        _write(scratch, f"file_name=a_{suffix}.csv/part.txt", text)
        _write(scratch, f"file_name=b_{suffix}.csv/part.txt", text.replace("pH", "PH"))
    train = uploads.prepare_training_table(spark, scratch)
    assert sorted((tuple(r.features), r.label) for r in train.collect()) == [(tuple(map(float, good[:-1])), g) for g in (3.0, 5.0)]
    holdout = uploads.prepare_holdout_table(spark, scratch)
    assert [(r.fixed_acidity, r.residual_sugar, r.quality) for r in holdout.collect()] == [(7.4, 1.9, 5), (None, 1.9, 5), (7.4, None, 5)]
    for table in (train, holdout):
        assert table._jdf.queryExecution().optimizedPlan().toString().count("Relation [") == 1

import os

from cuvee.columns import FEATURES, UPLOAD_HEADER
from cuvee.operators.discriminant import DiscriminantModel
from cuvee.plans import file_scores


def _land(folder, name, lines):
    path = os.path.join(folder, f"file_name={name}")
    os.makedirs(path, exist_ok=True)
    with open(os.path.join(path, "part.txt"), "w", newline="") as file:
        file.write("\n".join(lines) + "\n")


def test_files_are_scored_by_column_name_and_reruns_replace(spark, scratch):
    # A made-up model: grade 6 above 10% alcohol, else 5.  Made-up uploads.
    alcohol = tuple(float(f == "alcohol") for f in FEATURES)
    pipeline = DiscriminantModel(FEATURES, (5.0, 6.0), (10.0, 0.0), ((0.0,) * 11, alcohol)).pipeline()
    header = ",".join(UPLOAD_HEADER)
    weak, strong = ("7.4,0.7,0,1.9,0.076,11,34,0.9978,3.51,0.56," + end for end in ("9.4", "12"))
    turned = ";".join(f'"{name}"' for name in reversed(UPLOAD_HEADER))
    landing, table = f"{scratch}/landing", f"{scratch}/table"
    _land(landing, "a_train.csv", [header + "\r", f"{weak},5\r", f"{strong},junk", f" {strong} ,", weak, f"{weak.replace('7.4', '5d')},5", ""])
    _land(landing, "b_holdout.csv", [turned, ";".join(reversed(f"{strong},5".split(",")))])
    _land(landing, "c_train.csv", [header.replace("pH", "ph").replace("quality", "alcohol"), f"{weak},5"])
    found = file_scores.score_uploads(spark, landing, pipeline, table).collect()
    assert sorted(map(tuple, found)) == [("a_train.csv", 2, 5.0), ("a_train.csv", 3, 6.0), ("a_train.csv", 4, 6.0), ("b_holdout.csv", 2, 6.0)]
    assert sorted(r.line_no for r in spark.read.parquet(f"{table}/bad_lines").collect()) == [5, 6, 7]
    files = {r.file_name: r.missing for r in spark.read.parquet(f"{table}/files").collect()}
    assert files == {"a_train.csv": [], "b_holdout.csv": [], "c_train.csv": ["pH", "alcohol"]}

    later = f"{scratch}/later"
    _land(later, "a_train.csv", [header, f"{strong},5"])
    found = file_scores.score_uploads(spark, later, pipeline, table).collect()
    assert sorted(map(tuple, found)) == [("a_train.csv", 2, 6.0), ("b_holdout.csv", 2, 6.0)]

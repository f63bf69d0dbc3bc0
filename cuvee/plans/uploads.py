"""Reports and jobs over uploaded delimited files.

The reports read the uploads as stored line by line (the ``raw_lines`` table).  The
jobs (``ingest_files``, ``train_from_files``, ``holdout_from_files``) read files
landed in a folder, each file with its own dialect.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cuvee.columns import EXCLUDED_GRADE, FEATURES, LABEL
from cuvee.operators import metrics
from cuvee.operators import uploads as U
from cuvee.operators.prepare import features_array, assemble_features
from cuvee.plans import model as M
from cuvee.plans.jobs import train, train_then_evaluate
from cuvee.sources.delimited import SAMPLE_FILE_SCHEMA, scan_delimited
from cuvee.sources.landing import one_per_name, read_uploads, split_lines
from cuvee.sources.tables import load_table, write_table


def _raw_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load_table(spark, tables_dir, "raw_lines").select("file_name", "line_no", "line")


def clean_column_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Header names of every upload with quotes removed, flagging collisions and dots."""
    return U.header_names(_raw_lines(spark, tables_dir))


def detect_dialect(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Delimiter, quoted header, line endings, header width and line counts per upload."""
    return U.file_dialects(_raw_lines(spark, tables_dir))


def bad_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every data line of the uploads that cannot become a valid sample, with why."""
    return U.line_problems(_raw_lines(spark, tables_dir))


def infer_file_schema(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The column types a header-and-infer read would give each upload."""
    return U.inferred_types(_raw_lines(spark, tables_dir))


# ------------------------------------------------------------ jobs over landed files


def staged_lines(spark: SparkSession, landing: str, output: str, suffix: str | None = None) -> DataFrame:
    """Read the landed uploads once into tables at ``output/uploads`` and ``output/lines``.

    Small files are slow to open, so each is read once and kept with its checksum; which
    uploads were skipped then takes names and checksums only.  Samples, bad lines and rejected
    files all derive from the split lines, which are kept for the same reason.
    """
    landed, skipped = one_per_name(write_table(read_uploads(spark, landing, suffix), f"{output}/uploads"))
    write_table(skipped, f"{output}/skipped_uploads")
    return write_table(split_lines(landed), f"{output}/lines")


def ingest_files(spark: SparkSession, landing: str, output: str) -> DataFrame:
    """Load every landed upload into a typed samples table at ``output/samples``.

    Files with unexpected headers are rejected whole and listed, and bad lines are
    written with file, line and reason, below ``output/quarantine``.
    """
    samples, bad, rejected = U.ingest(staged_lines(spark, landing, output))
    bad.write.parquet(f"{output}/quarantine/lines")
    rejected.write.parquet(f"{output}/quarantine/files")
    return write_table(samples, f"{output}/samples")


def train_from_files(
    spark: SparkSession,
    landing: str,
    model_path: str,
    output: str,
    overwrite: bool = False,
    **fit_params,
) -> DataFrame:
    """The training job over landed comma files: validate lines, fit, save, report.

    Bad lines and rejected files are written below ``output/quarantine`` and the
    metrics row ``(split 'train', files_rejected, lines_rejected, rows, f1, accuracy)``
    to ``output/metrics``, which is returned.
    """
    lines = staged_lines(spark, landing, output, suffix="_train.csv")
    samples, bad, rejected = U.ingest(lines, clean_quotes=False)
    bad = write_table(bad, f"{output}/quarantine/lines")
    rejected = write_table(rejected, f"{output}/quarantine/files")
    result = train(samples, model_path, overwrite=overwrite, **fit_params)
    return write_table(_with_rejections(result, rejected, bad), f"{output}/metrics")


def holdout_from_files(
    spark: SparkSession,
    landing: str,
    model_path: str,
    output: str,
    exclude: float | None = EXCLUDED_GRADE,
) -> DataFrame:
    """The evaluation job over landed semicolon files: clean header names, validate
    lines, drop the excluded grade, score with the saved pipeline and report.

    Bad lines and rejected files are written below ``output/quarantine`` and the
    metrics row ``(split 'holdout', files_rejected, lines_rejected, rows, f1,
    accuracy)`` to ``output/metrics``, which is returned.
    """
    pipeline = M.load_pipeline(model_path)
    samples, bad, rejected = U.ingest(staged_lines(spark, landing, output, suffix="_holdout.csv"), clean_quotes=True)
    bad = write_table(bad, f"{output}/quarantine/lines")
    rejected = write_table(rejected, f"{output}/quarantine/files")
    if exclude is not None:
        samples = samples.where(F.col(LABEL) != F.lit(exclude))
    scored = pipeline.transform(samples)
    result = metrics.metrics_report({"holdout": scored}, label=LABEL)
    return write_table(_with_rejections(result, rejected, bad), f"{output}/metrics")


def _with_rejections(result: DataFrame, rejected: DataFrame, bad: DataFrame) -> DataFrame:
    # Both tables were just written; their counts are two small reads.
    return result.select(
        "split",
        F.lit(rejected.count()).cast("long").alias("files_rejected"),
        F.lit(bad.count()).cast("long").alias("lines_rejected"),
        "rows",
        "f1",
        "accuracy",
    )


def _accepted_rows(spark: SparkSession, landing: str, suffix: str, clean_quotes: bool) -> DataFrame:
    """Typed rows of the uploads with the expected header, one upload per name.  Each file is read once."""
    uploads, _ = one_per_name(read_uploads(spark, landing, suffix))
    return U.typed_lines(split_lines(U.accepted_uploads(uploads, clean_quotes)), SAMPLE_FILE_SCHEMA)


def prepare_training_table(spark: SparkSession, landing: str) -> DataFrame:
    """Landed comma training files to ``(features, label)``.

    Rows come from files whose header is exactly the expected one, keeping rows whose every
    field is a valid number and whose grade is at least 0.
    """
    rows = _accepted_rows(spark, landing, "_train.csv", clean_quotes=False)
    complete = rows.where(
        F.col(LABEL).isNotNull() & (F.col(LABEL) >= 0) & ~F.exists(F.array(*FEATURES), lambda v: v.isNull())
    )
    vectors = features_array(assemble_features(complete))
    return vectors.select("features", F.col(LABEL).cast("double").alias("label"))


def prepare_holdout_table(spark: SparkSession, landing: str, exclude: float | None = EXCLUDED_GRADE) -> DataFrame:
    """Landed semicolon files to cleaned held-out rows without the excluded grade.

    Only files whose header names, with quotes removed, are exactly the expected ones
    are used.  Null features stay null; the scorer rejects them.
    """
    rows = _accepted_rows(spark, landing, "_holdout.csv", clean_quotes=True)
    kept = rows.where(F.col(LABEL).isNotNull())
    if exclude is not None:
        kept = kept.where(F.col(LABEL) != F.lit(exclude))
    return kept.select(*FEATURES, LABEL)


# ------------------------------------------------------------------ reference SQL
# DuckDB statements stating what the reports above return, over the tables registered
# as views under their own names.  The tests compare each report with its statement.

_LINES = r"""
WITH l AS (
    SELECT file_name, line_no, line,
           CASE WHEN ends_with(line, chr(13)) THEN left(line, length(line) - 1) ELSE line END AS t,
           CASE WHEN ends_with(file_name, '_holdout.csv') THEN ';' ELSE ',' END AS d
    FROM raw_lines
)
"""

CLEAN_COLUMN_NAMES_SQL = _LINES + r"""
, n AS (
    SELECT file_name, unnest(string_split(t, d)) AS raw_name,
           generate_subscripts(string_split(t, d), 1) AS position
    FROM l WHERE line_no = 1
)
SELECT file_name, CAST(position AS INTEGER) AS position, raw_name,
       replace(raw_name, '"', '') AS clean_name,
       count(*) OVER (PARTITION BY file_name, replace(raw_name, '"', '')) > 1 AS collides,
       contains(replace(raw_name, '"', ''), '.') AS has_dot
FROM n
"""

DETECT_DIALECT_SQL = _LINES + r"""
, h AS (SELECT file_name, line AS header, t AS header_text FROM l WHERE line_no = 1)
SELECT l.file_name,
       CASE WHEN contains(h.header, ';') THEN ';' ELSE ',' END AS delimiter,
       contains(h.header, '"') AS quoted_header,
       bool_and(ends_with(l.line, chr(13))) AS crlf,
       CAST(len(string_split(h.header_text, CASE WHEN contains(h.header, ';') THEN ';' ELSE ',' END)) AS INTEGER)
           AS header_fields,
       count(*) AS lines,
       count(*) FILTER (WHERE trim(l.t) = '') AS blank_lines,
       count(*) FILTER (WHERE length(l.t) > 1000) AS long_lines
FROM l JOIN h ON l.file_name = h.file_name
GROUP BY l.file_name, h.header, h.header_text
"""

_DECIMAL = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"

BAD_LINES_SQL = _LINES + r"""
, f AS (SELECT *, list_transform(string_split(t, d), lambda x: trim(x)) AS fs FROM l WHERE line_no > 1)
SELECT file_name, line_no, reason FROM (
    SELECT file_name, line_no, CASE
        WHEN trim(t) = '' THEN 'blank'
        WHEN len(fs) <> 12 THEN 'field_count'
        WHEN list_contains(fs, '') THEN 'empty_field'
        WHEN NOT list_bool_and(list_transform(fs[1:11], lambda x: regexp_full_match(x, '""" + _DECIMAL + r"""')))
            THEN 'not_numeric'
        WHEN NOT regexp_full_match(fs[12], '(\+?[0-9]+|-0+)') THEN 'bad_label'
    END AS reason
    FROM f
) WHERE reason IS NOT NULL
"""

INFER_FILE_SCHEMA_SQL = _LINES + r"""
, hdr AS (
    SELECT file_name, unnest(string_split(t, d)) AS name,
           generate_subscripts(string_split(t, d), 1) AS position
    FROM l WHERE line_no = 1
), vals AS (
    SELECT file_name, unnest(string_split(t, d)) AS v,
           generate_subscripts(string_split(t, d), 1) AS position
    FROM l WHERE line_no > 1 AND trim(t) <> ''
), k AS (
    SELECT file_name, position, max(CASE
        WHEN regexp_full_match(v, '[+-]?[0-9]+') AND TRY_CAST(v AS INTEGER) IS NOT NULL THEN 1
        WHEN regexp_full_match(v, '[+-]?[0-9]+') AND TRY_CAST(v AS BIGINT) IS NOT NULL THEN 2
        WHEN regexp_full_match(v, '""" + _DECIMAL + r"""') THEN 3
        ELSE 4 END) AS kind
    FROM vals WHERE v <> '' GROUP BY file_name, position
)
SELECT hdr.file_name, CAST(hdr.position AS INTEGER) AS position, hdr.name,
       CASE k.kind WHEN 1 THEN 'int' WHEN 2 THEN 'bigint' WHEN 3 THEN 'double' ELSE 'string' END AS type
FROM hdr LEFT JOIN k ON hdr.file_name = k.file_name AND hdr.position = k.position
"""


# ------------------------------------------------- generic delimited training files


def read_training_csv(
    spark: SparkSession,
    path: str,
    label: str = LABEL,
    sep: str = ",",
    ignore: tuple[str, ...] = (),
) -> DataFrame:
    """Any delimited file with a header to the training shape ``(features, label)``.

    Types are inferred, every column but the label and ``ignore`` becomes a feature in
    file order, and the label is cast to double.  Header names are cleaned of quotes
    first; a dotted or colliding name is rejected, naming it.
    """
    from cuvee.operators import prepare

    df = prepare.clean_column_names(scan_delimited(spark, path, sep, schema=None).drop("file_name"))
    columns = prepare.feature_columns(df, label, ignore)
    return prepare.project_label(prepare.assemble_features(df, columns), label)


def read_holdout_csv(
    spark: SparkSession,
    path: str,
    label: str = LABEL,
    sep: str = ";",
    exclude: float | None = EXCLUDED_GRADE,
) -> DataFrame:
    """Any delimited held-out file: types inferred, header names cleaned of quotes, rows
    of the excluded grade and ungraded rows dropped.  The raw columns are kept for a
    fitted pipeline to assemble."""
    from cuvee.operators import prepare

    df = prepare.clean_column_names(scan_delimited(spark, path, sep, schema=None).drop("file_name"))
    return prepare.exclude_label(df, label, exclude)


def train_on_any_files(
    spark: SparkSession,
    train_path: str,
    holdout_path: str,
    label: str,
    model_path: str,
    train_sep: str = ",",
    holdout_sep: str = ";",
    exclude: float | None = None,
    quarantine_dir: str | None = None,
) -> DataFrame:
    """Train, save and evaluate on delimited files of any numeric table with a header.

    Types are inferred and fields may be enclosed in double quotes, which are also removed
    from the column names.  Every column of the training files but ``label`` is a feature;
    the held-out files need the same columns, in any order.  Returns one row per split:
    ``split``, ``features`` (their number), ``rows``, ``f1`` and ``accuracy``.
    """
    training, holdout = (
        scan_delimited(spark, path, sep, schema=None, quote='"').drop("file_name")
        for path, sep in ((train_path, train_sep), (holdout_path, holdout_sep))
    )
    report = train_then_evaluate(
        training, holdout, model_path, exclude=exclude, label=label, features=None, quarantine_dir=quarantine_dir
    )
    features = len(M.feature_names(M.load_pipeline(model_path)))
    return report.select("split", F.lit(features).alias("features"), "rows", "f1", "accuracy")

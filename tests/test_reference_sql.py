"""Each report against its DuckDB reference statement, on the smallest tables and on
the copy with nulls, repeated rows and repeated keys."""

import os

import pytest

from cuvee.plans import arrivals, deployed, samples, stored_scores, training, uploads
from cuvee.streaming import tables as streams
from tests.conftest import tables_dir
from tests.reference import assert_same

CASES = [
    (stored_scores.top_confusions, stored_scores.TOP_CONFUSIONS_SQL),
    (stored_scores.log_loss, stored_scores.LOG_LOSS_SQL),
    (stored_scores.calibration_bins, stored_scores.CALIBRATION_BINS_SQL),
    (stored_scores.class_auc, stored_scores.CLASS_AUC_SQL),
    (stored_scores.prediction_distribution, stored_scores.PREDICTION_DISTRIBUTION_SQL),
    (stored_scores.model_agreement, stored_scores.MODEL_AGREEMENT_SQL),
    (stored_scores.weighted_f1, stored_scores.WEIGHTED_F1_SQL),
    (stored_scores.accuracy, stored_scores.ACCURACY_SQL),
    (stored_scores.evaluate, stored_scores.EVALUATE_SQL),
    (stored_scores.confusion_matrix, stored_scores.CONFUSION_MATRIX_SQL),
    (stored_scores.per_class_metrics, stored_scores.PER_CLASS_METRICS_SQL),
    (stored_scores.evaluate_by_producer, stored_scores.EVALUATE_BY_PRODUCER_SQL),
    (stored_scores.evaluate_by_lab, stored_scores.EVALUATE_BY_LAB_SQL),
    (stored_scores.evaluate_by_month, stored_scores.EVALUATE_BY_MONTH_SQL),
    (stored_scores.exclusion_effect, stored_scores.EXCLUSION_EFFECT_SQL),
    (stored_scores.merge_scores, stored_scores.MERGE_SCORES_SQL),
    (samples.class_distribution, samples.CLASS_DISTRIBUTION_SQL),
    (samples.validate_samples, samples.VALIDATE_SAMPLES_SQL),
    (samples.quarantine_summary, samples.QUARANTINE_SUMMARY_SQL),
    (samples.dedupe_samples, samples.DEDUPE_SAMPLES_SQL),
    (samples.latest_sample_rows, samples.LATEST_SAMPLE_ROWS_SQL),
    (samples.split_leakage, samples.SPLIT_LEAKAGE_SQL),
    (samples.select_features, samples.SELECT_FEATURES_SQL),
    (samples.exclude_label, samples.EXCLUDE_LABEL_SQL),
    (samples.assemble_features, samples.ASSEMBLE_FEATURES_SQL),
    (samples.project_label, samples.PROJECT_LABEL_SQL),
    (samples.feature_summary, samples.FEATURE_SUMMARY_SQL),
    (samples.feature_drift, samples.FEATURE_DRIFT_SQL),
    (training.standardize_features, training.STANDARDIZE_FEATURES_SQL),
    (training.majority_baseline, training.MAJORITY_BASELINE_SQL),
    (training.penalty_screen, training.PENALTY_SCREEN_SQL),
    (arrivals.late_arrivals, arrivals.LATE_ARRIVALS_SQL),
    (arrivals.grade_share_drift, arrivals.GRADE_SHARE_DRIFT_SQL),
    (arrivals.arrival_quarantine_summary, arrivals.ARRIVAL_QUARANTINE_SUMMARY_SQL),
    (deployed.live_model_metrics, deployed.LIVE_MODEL_METRICS_SQL),
    (deployed.retraining_trigger, deployed.RETRAINING_TRIGGER_SQL),
    (uploads.detect_dialect, uploads.DETECT_DIALECT_SQL),
    (uploads.bad_lines, uploads.BAD_LINES_SQL),
    (uploads.infer_file_schema, uploads.INFER_FILE_SCHEMA_SQL),
    (uploads.clean_column_names, uploads.CLEAN_COLUMN_NAMES_SQL),
    (streams.stream_daily_metrics, streams.STREAM_DAILY_METRICS_SQL),
    (streams.stream_dedupe_arrivals, streams.STREAM_DEDUPE_ARRIVALS_SQL),
    (streams.stream_feature_monitor, streams.STREAM_FEATURE_MONITOR_SQL),
    (streams.stream_lab_throughput, streams.STREAM_LAB_THROUGHPUT_SQL),
    (streams.stream_lab_alarm, streams.STREAM_LAB_ALARM_SQL),
]

SCALES = ["sf0.001"] + (["odd"] if os.path.isdir(os.path.join(os.environ["TEST_DATA_DIR"], "odd")) else [])


@pytest.mark.parametrize("scale", SCALES)
@pytest.mark.parametrize("report,sql", CASES, ids=[f.__name__ for f, _ in CASES])
def test_report_matches_reference(spark, report, sql, scale):
    folder = tables_dir(scale)
    assert_same(report(spark, folder), folder, sql)


@pytest.mark.parametrize(
    "report,sql",
    [
        (arrivals.late_arrivals, arrivals.LATE_ARRIVALS_SQL),
    (arrivals.grade_share_drift, arrivals.GRADE_SHARE_DRIFT_SQL),
        (stored_scores.evaluate_by_month, stored_scores.EVALUATE_BY_MONTH_SQL),
        (streams.stream_lab_throughput, streams.STREAM_LAB_THROUGHPUT_SQL),
    ],
    ids=["late_arrivals", "grade_share_drift", "evaluate_by_month", "stream_lab_throughput"],
)
def test_calendar_parts_are_utc_whatever_the_session_zone(spark, report, sql):
    folder = tables_dir("sf0.001")
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        assert_same(report(spark, folder), folder, sql)
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")

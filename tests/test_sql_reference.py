"""Jobs whose result SQL can state exactly, checked against DuckDB on the small and odd tables."""

from __future__ import annotations

import pytest

from clicklab.plans import cleaning, encoding, evaluation, profiling, runs, scoring
from tests.sqlcheck import run_sql, same_rows

CASES = [
    ("dataset_shape", profiling.dataset_shape, profiling.DATASET_SHAPE_SQL, ["split"]),
    ("click_rate", profiling.click_rate, profiling.CLICK_RATE_SQL, ["split"]),
    ("dense_profile", profiling.dense_profile, profiling.DENSE_PROFILE_SQL, ["feature"]),
    ("sparse_profile", profiling.sparse_profile, profiling.SPARSE_PROFILE_SQL, ["feature"]),
    ("value_counts", profiling.value_counts, profiling.VALUE_COUNTS_SQL, ["feature", "value"]),
    ("target_stats", profiling.target_stats, profiling.TARGET_STATS_SQL, ["feature", "value"]),
    ("preview", profiling.preview, profiling.PREVIEW_SQL, ["imp_id"]),
    ("coerce_numeric", cleaning.coerce_numeric, cleaning.COERCE_NUMERIC_SQL, ["imp_id"]),
    ("missing_indicator", cleaning.missing_indicator, cleaning.MISSING_INDICATOR_SQL, ["imp_id"]),
    ("fill_clip_log", cleaning.fill_clip_log, cleaning.FILL_CLIP_LOG_SQL, ["imp_id"]),
    ("clean_label", cleaning.clean_label, cleaning.CLEAN_LABEL_SQL, ["imp_id"]),
    ("top_k_vocab", encoding.top_k_vocab, encoding.TOP_K_VOCAB_SQL, ["feature", "value"]),
    ("top_k_encode", encoding.top_k_encode, encoding.TOP_K_ENCODE_SQL, ["imp_id"]),
    ("label_encode", encoding.label_encode, encoding.LABEL_ENCODE_SQL, ["imp_id"]),
    ("roc_auc", evaluation.roc_auc, evaluation.ROC_AUC_SQL, ["model"]),
    ("log_loss", evaluation.log_loss, evaluation.LOG_LOSS_SQL, ["model"]),
    ("cv_report", evaluation.cv_report, evaluation.CV_REPORT_SQL, ["model", "scope"]),
    ("fold_metrics", evaluation.fold_metrics, evaluation.FOLD_METRICS_SQL, ["fold"]),
    ("compare_models", evaluation.compare_models, evaluation.COMPARE_MODELS_SQL, ["model"]),
    ("auc_gain_test", evaluation.auc_gain_test, evaluation.AUC_GAIN_TEST_SQL, ["model_a", "model_b"]),
    ("segment_report", evaluation.segment_report, evaluation.SEGMENT_REPORT_SQL, ["model", "field", "value"]),
    ("read_predictions", evaluation.read_predictions, evaluation.READ_PREDICTIONS_SQL, ["row_id"]),
    ("seed_stability", runs.seed_stability, runs.SEED_STABILITY_SQL,
     ["model", "use_mi", "use_bin", "use_te", "use_sfm", "use_bn"]),
    ("ablation_gains", runs.ablation_gains, runs.ABLATION_GAINS_SQL,
     ["seed", "use_mi", "use_bin", "use_te", "use_sfm", "use_bn"]),
    ("fm_interaction", scoring.fm_interaction, scoring.FM_INTERACTION_SQL, ["imp_id"]),
    ("score_fixed_weights", scoring.score_fixed_weights, scoring.SCORE_FIXED_WEIGHTS_SQL, ["imp_id"]),
]


@pytest.mark.parametrize("folder", ["small", "odd"])
@pytest.mark.parametrize("name,job,sql,key", CASES, ids=[c[0] for c in CASES])
def test_job_matches_sql(request, spark, folder, name, job, sql, key):
    data_dir = request.getfixturevalue(folder)
    got = job(spark, data_dir).toPandas()
    want = run_sql(data_dir, sql)
    same_rows(got, want, key, rel=1e-9, abs_=1e-9)

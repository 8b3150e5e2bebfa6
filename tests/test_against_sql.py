"""Queries over the small data folders compared with their expected-result SQL run by DuckDB.

``odd`` holds NULLs, repeated rows and repeated keys.
"""

import pytest

from riskpanel.plans import feature_sql, prediction_sql, profile_sql, statement_sql, transform_sql
from riskpanel.plans import features as fp
from riskpanel.plans import predictions as pp
from riskpanel.plans import profiles as prof
from riskpanel.plans import statements as sp
from riskpanel.plans import transforms as tp
from tests.conftest import assert_same_rows, duck

CASES = {
    "denoised_panel": (sp.statement_denoise_ingest, statement_sql.DENOISED_PANEL_LONG_SQL),
    "quarantine": (sp.statement_quarantine, statement_sql.QUARANTINE_SQL),
    "upsert": (sp.statement_upsert_merge, statement_sql.UPSERT_MERGE_SQL),
    "csv_round_trip": (sp.statement_csv_export, statement_sql.STATEMENT_CSV_EXPORT_SQL),
    "baseline": (fp.baseline_feature_table, feature_sql.BASELINE_FEATURES_SQL),
    "numeric_set": (fp.numeric_feature_table, feature_sql.NUMERIC_FEATURE_SET_SQL),
    "categorical_set": (fp.categorical_feature_table, feature_sql.CATEGORICAL_FEATURE_SET_SQL),
    "diff_set": (fp.diff_feature_table, feature_sql.DIFF_FEATURE_SET_SQL),
    "last_k": (fp.last_k_statement_rows, feature_sql.LAST_K_STATEMENTS_SQL),
    "entity_rank": (fp.entity_rank_rows, feature_sql.ENTITY_PCT_RANK_SQL),
    "month_rank": (fp.month_rank_rows, feature_sql.MONTH_PCT_RANK_SQL),
    "consensus": (pp.consensus_vote_table, prediction_sql.CONSENSUS_VOTE_SQL),
    "pseudo_labels": (pp.consensus_label_table, prediction_sql.CONSENSUS_LABELS_SQL),
    "rank_blend": (pp.rank_blend, prediction_sql.RANK_ENSEMBLE_SQL),
    "blend_job": (pp.blend_predictions_job, prediction_sql.BLEND_PREDICTIONS_JOB_SQL),
    "global_rank": (pp.global_pct_rank, prediction_sql.GLOBAL_PCT_RANK_SQL),
    "histogram": (pp.score_histogram, prediction_sql.SCORE_HISTOGRAM_SQL),
    "risk_metric": (pp.risk_metric_table, prediction_sql.RISK_METRIC_SQL),
    "gains": (pp.cumulative_gains_table, prediction_sql.CUMULATIVE_GAINS_SQL),
    "classification": (pp.classification_metrics_table, prediction_sql.CLASSIFICATION_METRICS_SQL),
    "null_profile": (prof.null_profile, profile_sql.NULL_PROFILE_SQL),
    "describe": (prof.describe_columns, profile_sql.DESCRIBE_COLUMNS_SQL),
    "eda": (prof.eda_summary, profile_sql.EDA_SUMMARY_SQL),
    "leaderboard": (prof.trial_leaderboard, profile_sql.TRIAL_LEADERBOARD_SQL),
    "hot_customers": (prof.hot_customer_profile, profile_sql.HOT_CUSTOMER_PROFILE_SQL),
    "stratified": (prof.stratified_kfold_assign, profile_sql.STRATIFIED_KFOLD_ASSIGN_SQL),
    "ordered_split": (prof.ordered_split, profile_sql.ORDERED_SPLIT_SQL),
    "subsample": (prof.exact_subsample, profile_sql.EXACT_SUBSAMPLE_SQL),
    "ordinal": (tp.ordinal_encode, transform_sql.ORDINAL_ENCODE_SQL),
    "impute": (tp.impute_from_train, transform_sql.IMPUTE_FROM_TRAIN_SQL),
    "deciles": (tp.quantile_bin_features, transform_sql.QUANTILE_BIN_FEATURES_SQL),
}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_query_matches_sql(spark, data_root, folder, name):
    fn, sql = CASES[name]
    data_dir = f"{data_root}/{folder}"
    assert_same_rows(fn(spark, data_dir), duck(data_dir).execute(sql).df())

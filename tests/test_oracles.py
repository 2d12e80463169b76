"""Each query against reference SQL that states its result over the same tables."""

from __future__ import annotations

import pytest

from fraudlane.plans import analytics as A
from fraudlane.plans import feedback as FB
from fraudlane.plans import ledger as L
from fraudlane.plans import models as MD
from fraudlane.plans import monitoring as MO
from fraudlane.plans import risk as R
from tests.compare import assert_same_rows

CASES = {
    "count_ledger_rows": (A.count_ledger_rows, A.COUNT_LEDGER_ROWS_SQL),
    "primary_key_violations": (A.primary_key_violations, A.PRIMARY_KEY_VIOLATIONS_SQL),
    "verdict_orphans": (A.verdict_orphans, A.VERDICT_ORPHANS_SQL),
    "filter_ledger": (A.filter_ledger, A.FILTER_LEDGER_SQL),
    "flag_suspicious": (A.flag_suspicious_job, A.FLAG_SUSPICIOUS_SQL),
    "decision_summary": (A.decision_summary, A.DECISION_SUMMARY_SQL),
    "traffic_profile": (A.traffic_profile, A.TRAFFIC_PROFILE_SQL),
    "over_limit_transactions": (A.over_limit_transactions, A.OVER_LIMIT_TRANSACTIONS_SQL),
    "foreign_spend_by_client": (A.foreign_spend_by_client, A.FOREIGN_SPEND_BY_CLIENT_SQL),
    "top_clients_by_volume": (A.top_clients_by_volume, A.TOP_CLIENTS_BY_VOLUME_SQL),
    "decision_consistency": (A.decision_consistency, A.DECISION_CONSISTENCY_SQL),
    "client_velocity_features": (A.client_velocity_features, A.CLIENT_VELOCITY_FEATURES_SQL),
    "latest_verdicts": (FB.latest_verdicts, FB.LATEST_VERDICTS_SQL),
    "apply_verdicts": (FB.apply_verdicts, FB.APPLY_VERDICTS_SQL),
    "review_queue": (FB.review_queue, FB.REVIEW_QUEUE_SQL),
    "review_backlog": (FB.review_backlog, FB.REVIEW_BACKLOG_SQL),
    "customer_history": (FB.customer_history, FB.CUSTOMER_HISTORY_SQL),
    "reviewer_workload": (FB.reviewer_workload, FB.REVIEWER_WORKLOAD_SQL),
    "verdict_latency_profile": (FB.verdict_latency_profile, FB.VERDICT_LATENCY_PROFILE_SQL),
    "verdict_overturns": (FB.verdict_overturns, FB.VERDICT_OVERTURNS_SQL),
    "rule_precision_by_signal": (FB.rule_precision_by_signal, FB.RULE_PRECISION_BY_SIGNAL_SQL),
    "fraud_rate_by_segment": (FB.fraud_rate_by_segment, FB.FRAUD_RATE_BY_SEGMENT_SQL),
    "score_calibration": (FB.score_calibration, FB.SCORE_CALIBRATION_SQL),
    "normalize_metric_samples": (MO.normalize_metric_samples, MO.NORMALIZE_METRIC_SAMPLES_SQL),
    "score_average_series": (MO.score_average_series, MO.SCORE_AVERAGE_SERIES_SQL),
    "latency_quantile_series": (MO.latency_quantile_series, MO.LATENCY_QUANTILE_SERIES_SQL),
    "consumer_lag_series": (MO.consumer_lag_series, MO.CONSUMER_LAG_SERIES_SQL),
    "partition_lag_latest": (MO.partition_lag_latest, MO.PARTITION_LAG_LATEST_SQL),
    "metric_gap_report": (MO.metric_gap_report, MO.METRIC_GAP_REPORT_SQL),
    "sample_on_grid": (MO.sample_on_grid, MO.SAMPLE_ON_GRID_SQL),
    "avg_over_time_hourly": (MO.avg_over_time_hourly, MO.AVG_OVER_TIME_HOURLY_SQL),
    "evaluate_model_versions": (MD.evaluate_model_versions, MD.EVALUATE_MODEL_VERSIONS_SQL),
    "model_auc_by_version": (MD.model_auc_by_version, MD.MODEL_AUC_BY_VERSION_SQL),
    "threshold_sweep": (MD.threshold_sweep, MD.THRESHOLD_SWEEP_SQL),
    "shadow_model_comparison": (MD.shadow_model_comparison, MD.SHADOW_MODEL_COMPARISON_SQL),
    "score_drift_by_version": (MD.score_drift_by_version, MD.SCORE_DRIFT_BY_VERSION_SQL),
    "dedupe_redelivered_messages": (L.dedupe_redelivered_messages, L.DEDUPE_REDELIVERED_MESSAGES_SQL),
    "client_amount_outliers": (R.client_amount_outliers, R.CLIENT_AMOUNT_OUTLIERS_SQL),
    "impossible_travel": (R.impossible_travel, R.IMPOSSIBLE_TRAVEL_SQL),
    "shared_ip_clients": (R.shared_ip_clients, R.SHARED_IP_CLIENTS_SQL),
    "link_client_rings": (R.link_client_rings, R.LINK_CLIENT_RINGS_SQL),
    "fraud_loss_report": (R.fraud_loss_report, R.FRAUD_LOSS_REPORT_SQL),
    "feature_drift_report": (R.feature_drift_report, R.FEATURE_DRIFT_REPORT_SQL),
    "route_health_report": (MO.route_health_report, MO.ROUTE_HEALTH_REPORT_SQL),
    "build_case_files": (FB.build_case_files, FB.BUILD_CASE_FILES_SQL),
    "client_history_at_transaction": (R.client_history_at_transaction, R.CLIENT_HISTORY_AT_TRANSACTION_SQL),
    "fraud_link_distance": (R.fraud_link_distance, R.FRAUD_LINK_DISTANCE_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_query_matches_reference_sql(spark, sf01, name):
    fn, sql = CASES[name]
    assert_same_rows(fn(spark, sf01), sql, sf01, rel=1e-7)
